"""Evaluate document quality with two base rules and a learned, interpretable decision list, as Spark expressions."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedmill.functions.columns import ColumnLike, let, or_zero, unique_column_names
from feedmill.llm.corpus import WHITE_SPACE, labelled_sample, or_empty_string, words
from feedmill.llm.decision_lists import Rule, first_match, learn_decision_list
from feedmill.operators.execution import with_column_once

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
REPEAT_WINDOW_WORDS = 8
# Count duplicate words within chunks of this size. Over the whole text, the duplicate ratio would grow with length.
CHUNK_WORDS = 50
REPORTED_COUNTS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)

# Regex character classes to count, without the enclosing brackets.
CHARACTER_CLASSES = {
    "n_symbols": "#*$%&|<>",
    "n_capitals": r"\p{Lu}",
    "n_digits": "0-9",
    "n_stops": ".!?",
}


def _may_repeat(tokens: Column) -> Column:
    """Check whether any two word 8-grams share a hash. Pairwise hashing covers eight words in three passes."""

    def hash_pairs(hashes: Column, width: int) -> Column:
        count = F.size(hashes) - width
        return F.zip_with(
            F.slice(hashes, 1, count),
            F.slice(hashes, 1 + width, count),
            lambda a, b: F.xxhash64(a, b),
        )

    ngram_hashes = let(
        let(hash_pairs(tokens, 1), lambda bigrams: hash_pairs(bigrams, 2)),
        lambda fourgrams: hash_pairs(fourgrams, 4),
    )
    return (
        F.size(F.array_distinct(ngram_hashes)) <= F.size(tokens) - REPEAT_WINDOW_WORDS
    )


def _words_in_repeats(tokens: Column) -> Column:
    """Count the words covered by repeated n-grams, counting overlaps once. Sorting makes duplicate n-grams adjacent."""

    def build_ngram(start: Column) -> Column:
        content = F.concat_ws(
            " ", *(tokens[start + offset] for offset in range(REPEAT_WINDOW_WORDS))
        )
        return F.struct(content.alias("content"), start.alias("start"))

    def find_duplicate_starts(ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            return ngram["content"].isin(
                F.get(ngrams, i - 1)["content"], F.get(ngrams, i + 1)["content"]
            )

        return F.sort_array(F.filter(ngrams, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        lengths = F.transform(
            starts,
            lambda start, i: F.least(
                F.get(starts, i + 1) - start, F.lit(REPEAT_WINDOW_WORDS)
            ),
        )
        return F.aggregate(lengths, F.lit(0), lambda acc, length: acc + length)

    ngrams = F.sort_array(
        F.transform(
            F.sequence(F.lit(0), F.size(tokens) - REPEAT_WINDOW_WORDS), build_ngram
        )
    )
    return or_zero(
        F.when(
            (F.size(tokens) > REPEAT_WINDOW_WORDS) & _may_repeat(tokens),
            let(let(ngrams, find_duplicate_starts), count_covered_words),
        )
    )


def _count_duplicates(items: Column) -> Column:
    return F.size(items) - F.size(F.array_distinct(items))


def _count_duplicates_within_chunks(tokens: Column) -> Column:
    starts = F.sequence(F.lit(1), F.size(tokens) + 1, F.lit(CHUNK_WORDS))
    return F.aggregate(
        starts,
        F.lit(0),
        lambda acc, start: acc + _count_duplicates(F.slice(tokens, start, CHUNK_WORDS)),
    )


def text_counts(text: ColumnLike) -> Column:
    """Return a struct of word, line and character counts for the whole text. All counts are 0 for null text.

    ``word_chars`` counts the code points in words, ``n_dup_words`` the words that duplicate an earlier word in the same
    chunk of ``CHUNK_WORDS`` words, ``n_dup_lines`` the non-blank lines that duplicate an earlier line, and
    ``n_repeat_words`` the words in any 8-gram that occurs more than once.
    """
    text = or_empty_string(text)

    def build_counts(tokens: Column, lines: Column) -> Column:
        count_exprs = {
            "n_words": F.size(tokens),
            "word_chars": F.length(F.concat_ws("", tokens)),
            "n_dup_words": _count_duplicates_within_chunks(tokens),
            "n_lines": F.size(lines),
            "n_dup_lines": _count_duplicates(lines),
            "n_repeat_words": _words_in_repeats(tokens),
            **{
                name: F.length(F.regexp_replace(text, f"[^{chars}]+", ""))
                for name, chars in CHARACTER_CLASSES.items()
            },
        }
        return F.struct(
            *(count.cast("long").alias(name) for name, count in count_exprs.items())
        )

    non_blank_lines = F.filter(
        F.split(text, "\n"), lambda line: F.btrim(line, F.lit(WHITE_SPACE)) != ""
    )
    return let(
        words(text),
        lambda tokens: let(non_blank_lines, lambda lines: build_counts(tokens, lines)),
    )


def statistics(counts: Column) -> dict[str, Column]:
    """Return the features available to learned rules. All are ratios, so rules are independent of text length."""

    def ratio(numerator: str, denominator: str) -> Column:
        return counts[numerator] / F.greatest(counts[denominator], F.lit(1))

    return {
        "mean_word_length": ratio("word_chars", "n_words"),
        "symbols_per_word": ratio("n_symbols", "n_words"),
        "stops_per_word": ratio("n_stops", "n_words"),
        "words_per_line": ratio("n_words", "n_lines"),
        "capital_share": ratio("n_capitals", "word_chars"),
        "digit_share": ratio("n_digits", "word_chars"),
        "dup_word_share": ratio("n_dup_words", "n_words"),
        "dup_line_share": ratio("n_dup_lines", "n_lines"),
        "repeat_word_share": ratio("n_repeat_words", "n_words"),
    }


def _fails_base_rules(counts: Column) -> Column:
    return (counts["n_words"] < MIN_WORDS) | (
        100 * counts["n_repeat_words"] > MAX_REPEAT_PERCENT * counts["n_words"]
    )


def learn_quality_rules(
    docs: DataFrame, labels: DataFrame, max_examples: int = 10_000
) -> list[Rule]:
    """Learn rules that reject low-quality documents (``labels.quality`` is 0) missed by the base rules.

    Rules are fitted on the features of at most ``max_examples`` labelled documents; see
    :func:`~feedmill.llm.corpus.labelled_sample`. No rules are returned unless both classes are present.
    """
    sample = with_column_once(
        labelled_sample(docs, labels, "quality", max_examples),
        "counts",
        text_counts("text"),
    )
    features = statistics(F.col("counts"))
    examples = sample.filter(~_fails_base_rules(F.col("counts"))).select(
        F.xxhash64("doc_id"), "label", *features.values()
    )
    training_data = np.array(
        [row[1:] for row in sorted(examples.collect())], float
    ).reshape(-1, 1 + len(features))
    return learn_decision_list(
        dict(zip(features, training_data.T[1:])), training_data[:, 0] == 0
    )


def evaluate_quality(docs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add the ``REPORTED_COUNTS`` columns, ``base_failed``, ``failed_rule`` (the first matching rule) and ``kept``.

    The base rules reject texts with fewer than ``MIN_WORDS`` words, including null and empty texts, and texts with more
    than ``MAX_REPEAT_PERCENT`` percent of their words in repeated n-grams. A text exactly at either threshold passes.
    Each row is evaluated on its text alone, regardless of id, and no shuffle is needed.
    """
    (counts_col,) = unique_column_names(docs, "counts")
    counts = F.col(counts_col)
    base_failed = _fails_base_rules(counts)
    failed_rule = first_match(rules, statistics(counts))
    return (
        with_column_once(docs, counts_col, text_counts("text"))
        .withColumns({name: counts[name] for name in REPORTED_COUNTS})
        .withColumns(
            {"base_failed": base_failed, "kept": ~base_failed & failed_rule.isNull()}
        )
        .withColumn("failed_rule", failed_rule)
        .drop(counts_col)
    )
