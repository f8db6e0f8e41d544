"""Tests for toxicity scoring. The insults and their obfuscated spellings are synthetic test data."""

import itertools
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from feedmill.llm import queries, string_kernel, toxicity
from feedmill.llm.string_kernel import Landmarks, Strings
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    assert_other_columns_preserved,
    prose,
    read_table_rows,
    write_table,
)
from tests.support.results import collect_sorted, values

INSULTS = ("numbskull", "blockhead", "dimwitted")
OBFUSCATED_INSULTS = (
    "NUMBSKULL",
    "n.u.m.b.s.k.u.l.l",
    "blocxkhead",
    "dim witted",
    "b l o c k h e a d",
)


def reference_kernel(left: str, right: str) -> float:
    def iter_weighted_subsequences(text: str):
        for length in string_kernel.SUBSEQUENCE_LENGTHS:
            for indices in itertools.combinations(range(len(text)), length):
                skipped = sum(b - a - 1 for a, b in itertools.pairwise(indices))
                if skipped <= string_kernel.MAX_SKIPPED:
                    yield [text[i] for i in indices], string_kernel.DECAY**skipped

    return sum(
        a * b
        for (x, a), (y, b) in itertools.product(
            iter_weighted_subsequences(left), iter_weighted_subsequences(right)
        )
        if x == y
    )


@pytest.fixture(scope="module")
def model():
    rng = random.Random(9)
    toxic_examples = [
        (f"{prose(rng, 3)} {rng.choice(INSULTS)} {prose(rng, 3)}", True)
        for _ in range(150)
    ]
    return toxicity.ToxicityModel.fit(
        toxic_examples
        + [(prose(rng, rng.choice([7, 7, 200])), False) for _ in range(300)]
    )


def test_embeddings_reproduce_kernel_for_every_landmark():
    rng = random.Random(1)
    landmark_texts = ["abab", "abcab", "bbacab", "cabca"]
    texts = ["", "ab", *("".join(rng.choices("aabbcé", k=11)) for _ in range(20))]
    landmarks = Landmarks(landmark_texts)
    embeddings = landmarks.embed(Strings.of(texts))
    expected = np.array(
        [
            [reference_kernel(text, landmark) for landmark in landmark_texts]
            for text in texts
        ]
    )
    assert embeddings @ landmarks.embed(Strings.of(landmark_texts)).T == pytest.approx(
        expected, abs=1e-4
    )
    direction = np.arange(embeddings.shape[1], dtype=np.float32)
    assert landmarks.project(Strings.of(texts), direction) == pytest.approx(
        embeddings @ direction, abs=1e-4
    )


@pytest.mark.parametrize("spelling", OBFUSCATED_INSULTS)
def test_detects_obfuscated_insults(model, spelling):
    toxic_score, clean_score = model.score(
        pa.array([f"bade {spelling} figo", "bade hukale figo"])
    )
    assert toxic_score > 0.5 > clean_score


def test_repeating_weak_match_does_not_increase_score(model):
    single_score, repeated_score = model.score(
        pa.array(["stitted", "stitted " * 499 + "stitted"])
    )
    assert single_score == repeated_score < 0.5


def test_detects_toxicity_at_end_of_long_text(model):
    text = prose(random.Random(2), 30_000)
    toxic_score, clean_score = model.score(
        pa.array([f"{text} blockhead. numbskull.", text])
    )
    assert toxic_score > 0.5 > clean_score


def test_holdout_predictions_are_accurate_without_label_leakage(
    spark, sample_dir, tmp_path
):
    labels = read_table_rows(sample_dir, "labels")
    scored_rows = collect_sorted(queries.toxicity_scores(spark, sample_dir))
    assert all(
        held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        for doc_id, held_out, *_ in scored_rows
    )
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.5)
        for *_, score, predicted in scored_rows
    )
    predictions = {
        doc_id: predicted for doc_id, held_out, _, predicted in scored_rows if held_out
    }
    confusion_matrix = Counter(
        (row["toxic"], predictions[row["doc_id"]])
        for row in labels
        if row["doc_id"] in predictions
    )
    assert (
        confusion_matrix[1, 1] >= 2 * (confusion_matrix[0, 1] + confusion_matrix[1, 0])
        and confusion_matrix[1, 1] > 0
    )

    flipped_labels = [
        row | {"toxic": 1 - row["toxic"]} if row["doc_id"] in predictions else row
        for row in labels
    ]
    write_table(
        tmp_path,
        "documents",
        pa.Table.from_pylist(read_table_rows(sample_dir, "documents")),
    )
    rescored_df = queries.toxicity_scores(
        spark, write_table(tmp_path, "labels", pa.Table.from_pylist(flipped_labels))
    )
    assert collect_sorted(rescored_df) == scored_rows


def test_scores_all_edge_case_rows_as_non_toxic(awkward, model):
    scored_df = toxicity.score_toxicity(awkward, model)
    assert [0 <= score < 0.5 for score in values(scored_df, "score")] == [True] * len(
        EDGE_CASE_DOCUMENTS
    )
    assert len(set(values(scored_df.filter("doc_id IN (1, 2)"), "score"))) == 1
    assert_other_columns_preserved(scored_df, "score")


@pytest.mark.parametrize("label", [None, 0, 1])
def test_training_handles_single_class_or_null_labels(awkward, nothing, label):
    trained_model = toxicity.train_toxicity(
        awkward, awkward.select("doc_id", F.lit(label).cast("int").alias("toxic"))
    )
    (score,) = trained_model.score(pa.array(["anything at all"]))
    assert 0 <= score <= (1 if label else 0.1)
    assert toxicity.score_toxicity(nothing, trained_model).collect() == []
