import pytest

from tests.llm.corpora import EDGE_CASE_DOCUMENTS, documents, with_conflicting_columns


@pytest.fixture
def awkward(spark):
    return with_conflicting_columns(documents(spark, EDGE_CASE_DOCUMENTS))


@pytest.fixture
def nothing(spark):
    return documents(spark, [])
