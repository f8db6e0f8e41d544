"""Tests for quality metrics and the decision lists learned from them."""

import random
from collections import Counter
from functools import partial

import numpy as np
import pytest
from pyspark.sql import functions as F

from feedmill.llm import quality, queries
from feedmill.llm.corpus import labelled_sample, read_documents, read_labels
from feedmill.llm.decision_lists import Condition, Rule, learn_decision_list
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    assert_other_columns_preserved,
    make_numbered_documents,
    prose,
    read_table_rows,
    split_words,
)
from tests.support.results import get_query_plan, collect_sorted
from tests.support.rows import make_df_from_tuples

BASE_COLUMNS = (*quality.REPORTED_COUNTS, "base_failed")


def compute_reference_base_metrics(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_word_count = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(8)
        }
    )
    symbol_count = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 20 or 100 * repeated_word_count > 30 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        repeated_word_count,
        failed,
    )


def test_sample_corpus_metrics_match_brute_force(spark, sample_dir):
    evaluated_df = queries.quality_verdicts(spark, sample_dir)
    expected = sorted(
        (doc["doc_id"], *compute_reference_base_metrics(doc["text"]))
        for doc in read_table_rows(sample_dir, "documents")
    )
    assert collect_sorted(evaluated_df, "doc_id", *BASE_COLUMNS) == expected
    assert not any(
        node in get_query_plan(evaluated_df) for node in ("Python", "Exchange")
    )


def test_handles_overlapping_ngrams_and_threshold_boundaries(spark):
    rng = random.Random(2)
    unique_words = [f"w{index}" for index in range(51)]
    texts = [
        "".join(rng.choices(["a ", "b\n", " "], k=rng.randrange(90)))
        for _ in range(200)
    ]
    texts += [
        " ".join(unique_words[:19]),
        " ".join(unique_words[:20]),
        " ".join(unique_words + unique_words[:9]),
        "a " * 8,
        "a " * 9,
    ]
    actual = collect_sorted(
        quality.evaluate_quality(make_numbered_documents(spark, texts), []),
        "doc_id",
        *BASE_COLUMNS,
    )
    assert [row[1:] for row in actual] == [
        compute_reference_base_metrics(text) for text in texts
    ]
    assert [row[-2:] for row in actual[200:]] == [
        (0, True),
        (0, False),
        (18, False),
        (0, True),
        (9, True),
    ]


def test_learned_rules_generalize_to_held_out_documents(spark, sample_dir):
    docs = read_documents(spark, sample_dir)
    labels = read_labels(spark, sample_dir)
    rules = quality.learn_quality_rules(docs, labels.filter("doc_id % 3 != 0"))
    evaluated_df = (
        quality.evaluate_quality(docs, rules)
        .filter("NOT base_failed")
        .join(labels.filter("doc_id % 3 = 0"), "doc_id")
    )
    confusion_matrix = Counter(collect_sorted(evaluated_df, "quality", "kept"))
    assert confusion_matrix[0, False] >= 4 * confusion_matrix[0, True] + 5
    assert confusion_matrix[1, False] <= 0.02 * confusion_matrix[1, True]


def test_lexical_diversity_rule_keeps_long_document_despite_recurring_words(spark):
    rng = random.Random(4)

    def generate_repetitive_text(word_count: int) -> str:
        return " ".join(rng.choices(prose(rng, 12).split(), k=word_count))

    short_texts = [
        generate(rng.randint(60, 300))
        for _ in range(60)
        for generate in (generate_repetitive_text, partial(prose, rng))
    ]
    train_docs = make_numbered_documents(spark, short_texts)
    rules = quality.learn_quality_rules(
        train_docs, train_docs.selectExpr("doc_id", "doc_id % 2 AS quality")
    )
    long_docs = make_numbered_documents(
        spark, [prose(rng, 200_000), generate_repetitive_text(5_000)]
    )
    assert collect_sorted(
        quality.evaluate_quality(long_docs, rules), "doc_id", "base_failed", "kept"
    ) == [(0, 0, 1), (1, 0, 0)]


def test_recovers_known_conjunctions_despite_label_noise():
    rng = np.random.default_rng(3)

    def generate_dataset() -> tuple[dict, np.ndarray]:
        features = {name: rng.random(3000) for name in ("a", "b", "c", "unrelated")}
        return features, (features["a"] > 0.7) & (features["b"] <= 0.4) | (
            features["c"] > 0.9
        )

    (train_features, train_labels), (test_features, test_labels) = (
        generate_dataset(),
        generate_dataset(),
    )
    rules = learn_decision_list(
        train_features, train_labels ^ (rng.random(3000) < 0.03)
    )
    assert (
        np.mean(
            np.any([rule.holds(test_features) for rule in rules], axis=0) == test_labels
        )
        > 0.98
    )
    assert sum(len(rule.conditions) for rule in rules) <= 12


@pytest.mark.parametrize(
    ("values", "labels"),
    [([], []), ([1, 2], [1, 1]), ([1, 2], [0, 0]), ([5] * 9, [0, 1, 1] * 3)],
)
def test_non_separable_examples_produce_no_rules(values, labels):
    assert (
        learn_decision_list({"a": np.array(values, float)}, np.array(labels, bool))
        == []
    )


def test_reports_first_matching_rule(spark):
    rules = [
        Rule((Condition("digit_share", True, 0.9),)),
        Rule((Condition("mean_word_length", False, 3),)),
    ]
    texts = [
        " ".join(f"{prefix}{index}" for index in range(30))
        for prefix in ("", "a", "longer")
    ]
    actual = collect_sorted(
        quality.evaluate_quality(make_numbered_documents(spark, texts), rules),
        "doc_id",
        "kept",
        "failed_rule",
    )
    assert actual == [
        (0, False, "digit_share > 0.9"),
        (1, False, "mean_word_length <= 3"),
        (2, True, None),
    ]


def test_handles_edge_case_rows_and_labels(spark, awkward):
    labels = make_df_from_tuples(
        spark,
        "doc_id long, quality int",
        [(None, 0), (6, None), (8, 0), (8, 1), (9, 0), (1, 1), (0, 0)],
    )
    assert collect_sorted(
        labelled_sample(awkward, labels, "quality", 9), "doc_id", "label"
    ) == [(1, 1), (8, 1), (9, 0)]
    assert labelled_sample(awkward, labels, "quality", 2).count() == 2
    evaluated_df = quality.evaluate_quality(
        awkward, quality.learn_quality_rules(awkward, labels)
    )
    assert Counter(collect_sorted(evaluated_df, *BASE_COLUMNS)) == Counter(
        compute_reference_base_metrics(text) for _, text, _ in EDGE_CASE_DOCUMENTS
    )
    assert_other_columns_preserved(evaluated_df, "kept", "n_words")


def test_empty_input_returns_no_rules_and_no_rows(nothing):
    assert (
        quality.learn_quality_rules(nothing, nothing.withColumn("quality", F.lit(1)))
        == []
    )
    assert quality.evaluate_quality(nothing, []).collect() == []
