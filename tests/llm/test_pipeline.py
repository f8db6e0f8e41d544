"""End-to-end tests for the pipeline from raw documents to packed sequences."""

import random
from collections import Counter

import pyarrow as pa
import pytest

import corpus_pipeline
from feedmill.llm import queries
from feedmill.sources.scratch import Scratch, materialize
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    assert_other_columns_preserved,
    documents,
    encode_with_reference_tokenizer,
    prose,
    with_conflicting_columns,
    write_table,
)
from tests.support.results import collect_sorted

LABELS_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()}
)


@pytest.fixture(scope="module")
def outputs(spark, tmp_path_factory) -> dict:
    """Return each stage's output for good documents (IDs 100+), junk (200+), special cases (300+) and edge cases.

    All shuffle outputs are repeatedly discarded during the run to simulate executor loss.
    """
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    original_store = Scratch.store

    def store_after_shuffle_loss(scratch, df):
        spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
        return original_store(scratch, df)

    rng = random.Random(3)
    boilerplate = prose(rng, 25)
    original_text = prose(rng, 3000)
    rows = [
        (100 + n, f"{prose(rng, 60)}\n{boilerplate}", f"site{n % 6}") for n in range(30)
    ]
    rows += [(200 + n, prose(rng, 60).replace(" ", "$$$ "), "site0") for n in range(12)]
    rows += [
        (300, boilerplate, "site1"),
        (301, original_text, "site0"),
        (302, f"{original_text} more", "site2"),
    ]
    labels = [
        {"doc_id": doc_id, "quality": int(doc_id < 200)}
        for doc_id in (*range(100, 125), *range(200, 209))
    ]
    data_dir = write_table(
        tmp_path_factory.mktemp("corpus"),
        "labels",
        pa.Table.from_pylist(labels, LABELS_SCHEMA),
    )

    results = {
        "input": (
            docs := with_conflicting_columns(
                documents(spark, rows + EDGE_CASE_DOCUMENTS)
            )
        )
    }
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Scratch, "store", store_after_shuffle_loss)
        for name, stage in corpus_pipeline.STAGES:
            results[name] = docs = materialize(stage(spark, docs, data_dir))
    return results


def count_stage_doc_ids(outputs: dict, stage: str) -> Counter:
    return Counter(doc_id for (doc_id,) in collect_sorted(outputs[stage], "doc_id"))


def test_all_stages_except_last_preserve_input_columns(outputs):
    for name, _ in corpus_pipeline.STAGES[:-1]:
        assert outputs[name].dtypes == outputs["input"].dtypes
        assert_other_columns_preserved(outputs[name])


def test_quality_rules_drop_junk_and_short_documents(outputs):
    assert count_stage_doc_ids(outputs, "quality_rules") == Counter(
        [*range(100, 130), 300, 301, 302, 6, 8, 8, 8, 9, 9, None]
    )


def test_line_dedup_keeps_first_occurrence_and_drops_boilerplate_only_document(outputs):
    assert count_stage_doc_ids(outputs, "quality_rules") - count_stage_doc_ids(
        outputs, "line_dedup"
    ) == {300: 1}
    assert collect_sorted(
        outputs["line_dedup"].filter(r"text LIKE '%\n%' OR n_chars != length(text)"),
        "doc_id",
    ) == [(100,)]


def test_near_dedup_removes_near_and_exact_duplicates(outputs):
    assert count_stage_doc_ids(outputs, "line_dedup") - count_stage_doc_ids(
        outputs, "near_dedup"
    ) == {302: 1, 8: 2}


def test_packing_preserves_all_tokens_of_every_mixed_copy(outputs):
    assert set(count_stage_doc_ids(outputs, "source_mixing").values()) <= {1, 2, 3, 4}
    assert outputs["source_mixing"].count() > outputs["near_dedup"].count()
    mixed_rows = collect_sorted(outputs["source_mixing"], "doc_id", "text")
    token_counts = Counter()
    for (doc_id, _), token_ids in zip(
        mixed_rows,
        encode_with_reference_tokenizer(
            queries.PACKING_TOKENIZER, (text for _, text in mixed_rows)
        ),
    ):
        token_counts[doc_id] += len(token_ids)
    assert (
        dict(outputs["packing"].groupBy("doc_id").sum("length").collect())
        == token_counts
    )


def test_empty_corpus_returns_no_rows(spark, nothing, tmp_path):
    write_table(tmp_path, "documents", nothing.toArrow())
    assert (
        corpus_pipeline.run_pipeline(
            spark, write_table(tmp_path, "labels", LABELS_SCHEMA.empty_table())
        ).collect()
        == []
    )
