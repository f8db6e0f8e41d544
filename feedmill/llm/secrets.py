"""Detect passwords and keys in text using regex patterns and a CRF tagger that generalises from them.

The tagger needs no manual labels: the patterns label secrets in the corpus, and synthetic secrets inserted into corpus
passages cover other formats. Each example is also augmented with copies that mask about half of its features, so the
tagger learns to recognise a secret from its shape alone or from its context alone.
"""

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedmill.llm.crf import BEGIN, INSIDE, OUTSIDE, ChainModel
from feedmill.llm.secret_examples import generate_examples
from feedmill.llm.token_features import (
    FEATURE_COUNT,
    TEMPLATES,
    UNKNOWN_FEATURES,
    TokenSpans,
)
from feedmill.llm.workers import ship_library, iter_text_chunks

BATCH_BYTES = 1 << 19
WINDOW_TOKENS = 16
MASKED_COPIES = 3
# Sample one training window from background text per this many tokens.
BACKGROUND_STRIDE = 1009
PASSAGE_CHARACTERS = 800

# Secret kind -> (regex whose last group captures the secret, minimum secret length).
PATTERNS = {
    "assign": (
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 20),
    "hex": (r"([0-9a-f]{24,})", 24),
}
TAGGED = "tagged"
SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)


class Span(NamedTuple):
    kind: str
    start: int
    end: int


def _pattern_spans(
    texts: pa.Array, tokens: TokenSpans, bare: bool = False
) -> list[Span]:
    """Return each pattern's leftmost non-overlapping matches as byte spans in ``tokens.data``, grouped by kind.

    A span covers the full match. If ``bare`` is set, it covers only the secret, without the assignment keyword.
    """
    spans = []
    for kind, (pattern, min_length) in PATTERNS.items():
        # Prefilter with Arrow's regex engine, which finds the few matching texts much faster than ``re``.
        has_match = pc.match_substring_regex(texts, pattern).fill_null(False)
        find_matches = re.compile(pattern.encode()).finditer
        for row in np.flatnonzero(has_match):
            for match in find_matches(tokens.data, *tokens.offsets[row : row + 2]):
                start, end = match.span(match.lastindex)
                if end - start >= min_length:
                    spans.append(Span(kind, start if bare else match.start(), end))
    return spans


def _spans_to_tags(tokens: TokenSpans, spans: list[Span]) -> np.ndarray:
    """Convert spans to BIO tags, marking every token that overlaps a span."""
    tags = np.full(len(tokens.starts), OUTSIDE, np.int32)
    for span in sorted(spans, key=lambda span: -span.start):
        first = np.searchsorted(tokens.ends, span.start, "right")
        end = np.searchsorted(tokens.starts, span.end)
        tags[first:end] = INSIDE
        tags[first] = BEGIN
    return tags


def _windows(tokens: TokenSpans, tags: np.ndarray, anchors: np.ndarray) -> np.ndarray:
    """Extract the tags and features around each anchor token, indexed by window, template and position.

    A span truncated by the start of a window is retagged to start with ``BEGIN``.
    """
    tags_and_features = np.stack([tags, *tokens.features()]).astype(np.int32)
    indices = anchors[:, None] + np.arange(WINDOW_TOKENS) - WINDOW_TOKENS // 4
    clipped_indices = indices.clip(0, len(tags) - 1)
    is_valid = (indices == clipped_indices) & (
        tokens.owners[clipped_indices] == tokens.owners[anchors, None]
    )
    padding = np.array([OUTSIDE, *UNKNOWN_FEATURES], np.int32)
    windows = np.where(
        is_valid, tags_and_features[:, clipped_indices], padding[:, None, None]
    ).swapaxes(0, 1)
    windows[windows[:, 0, 0] == INSIDE, 0, 0] = BEGIN
    return windows


def _corpus_windows(texts: pa.Array) -> pa.RecordBatch:
    """Extract windows around pattern matches (stratum 0), other tokens with digits (1) and background text (2)."""
    tokens = TokenSpans(texts)
    tags = _spans_to_tags(tokens, _pattern_spans(texts, tokens, bare=True))
    positions = np.arange(len(tags)) - np.searchsorted(tokens.owners, tokens.owners)
    has_digit = np.zeros(len(tags), bool)
    has_digit[
        np.searchsorted(
            tokens.ends, np.flatnonzero(tokens.data - ord("0") < 10), "right"
        )
    ] = True
    is_background_sample = (
        positions + np.diff(tokens.offsets)[tokens.owners]
    ) % BACKGROUND_STRIDE == 0
    strata = np.select(
        [tags == BEGIN, tags == INSIDE, has_digit, is_background_sample],
        [0, -1, 1, 2],
        -1,
    )
    anchors = np.flatnonzero(strata >= 0)
    serialized = pa.array(
        [window.tobytes() for window in _windows(tokens, tags, anchors)], pa.binary()
    )
    return pa.record_batch({"stratum": strata[anchors], "window": serialized})


def _synthetic_windows(passages: list[str], count: int, is_secret: bool) -> np.ndarray:
    examples = generate_examples(passages, count, is_secret)
    tokens = TokenSpans(
        pa.array(["".join(example) for example in examples], pa.string())
    )
    starts = tokens.offsets[:-1] + np.array(
        [len(example.before.encode()) for example in examples], np.int64
    )
    spans = [
        Span(TAGGED, start, start + len(example.value))
        for start, example in zip(starts, examples)
        if is_secret
    ]
    return _windows(
        tokens, _spans_to_tags(tokens, spans), np.searchsorted(tokens.starts, starts)
    )


def _sample_passages(texts_df: DataFrame, count: int) -> list[str]:
    """Sample one short passage from each of up to ``count`` texts, selecting both texts and offsets by hash."""
    text_hash = F.xxhash64("text")
    start = (
        F.pmod(
            text_hash, F.greatest(F.length("text") - PASSAGE_CHARACTERS, F.lit(1))
        ).cast("int")
        + 1
    )
    passages_df = texts_df.dropna().select(
        text_hash.alias("draw"), F.substring("text", start, PASSAGE_CHARACTERS)
    )
    return [passage for _, passage in passages_df.orderBy("draw").take(count)]


def train_secret_tagger(
    docs: DataFrame, max_documents: int = 20_000, max_windows: int = 800
) -> ChainModel:
    """Train the tagger on about ``max_documents`` documents, sampled by id hash, plus synthetic examples.

    Training uses at most ``max_windows`` token windows from each of five strata: pattern matches, other tokens with
    digits, background text, synthetic credentials and synthetic non-secrets. If there are no documents, only the
    synthetic examples are used.
    """
    ship_library(docs.sparkSession)

    def extract_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from (
                _corpus_windows(batch["text"][chunk])
                for chunk in iter_text_chunks(batch["text"], BATCH_BYTES)
            )

    is_sampled = (
        F.pmod(F.xxhash64("doc_id"), F.lit(max(docs.count(), 1))) < max_documents
    )
    texts_df = docs.filter(is_sampled).select(F.col("text").alias("text"))
    sampled_windows_df = (
        texts_df.mapInArrow(extract_windows, "stratum long, window binary")
        .distinct()
        .withColumn(
            "draw",
            F.expr(
                "row_number() OVER (PARTITION BY stratum ORDER BY xxhash64(window))"
            ),
        )
        .filter(F.col("draw") <= max_windows)
    )
    passages = _sample_passages(texts_df, max_windows)
    synthetic = (
        _synthetic_windows(passages, max_windows, is_secret).tobytes()
        for is_secret in (False, True)
    )
    serialized = b"".join(
        [*sorted(row["window"] for row in sampled_windows_df.collect()), *synthetic]
    )
    windows = (
        np.frombuffer(serialized, np.int32)
        .reshape(-1, 1 + len(TEMPLATES), WINDOW_TOKENS)
        .transpose(1, 2, 0)
    )
    tags = np.tile(windows[0], 1 + MASKED_COPIES)
    features = np.tile(windows[1:], 1 + MASKED_COPIES)
    dropout_mask = (
        np.random.default_rng(0).random((len(TEMPLATES), 1, features.shape[2])) < 0.5
    )
    dropout_mask[..., : windows.shape[2]] = False
    return ChainModel.fit(
        np.where(dropout_mask, UNKNOWN_FEATURES[:, None, None], features),
        tags,
        FEATURE_COUNT,
    )


def _tagged_spans(
    tokens: TokenSpans, model: ChainModel, known_spans: list[Span]
) -> list[Span]:
    """Return the predicted spans that contain at least one token not covered by ``known_spans``."""
    tags = model.decode(tokens.features(), np.diff(tokens.owners, prepend=-1) > 0)
    first_tokens = np.flatnonzero(tags == BEGIN)
    last_tokens = np.flatnonzero(
        (tags != OUTSIDE) & (np.append(tags[1:], OUTSIDE) != INSIDE)
    )
    covered = _spans_to_tags(tokens, known_spans) != OUTSIDE
    new_spans = (
        (first, last)
        for first, last in zip(first_tokens, last_tokens)
        if not covered[first : last + 1].all()
    )
    return [
        Span(TAGGED, tokens.starts[first], tokens.ends[last])
        for first, last in new_spans
    ]


def _scan(texts: pa.Array, model: ChainModel) -> list[list[Span]]:
    tokens = TokenSpans(texts)
    known_spans = _pattern_spans(texts, tokens)
    continuation_offsets = np.flatnonzero(tokens.data & 0xC0 == 0x80)
    spans_by_row: list[list[Span]] = [[] for _ in range(len(texts))]
    for kind, start, end in sorted(
        known_spans + _tagged_spans(tokens, model, known_spans),
        key=lambda span: span.start,
    ):
        row = np.searchsorted(tokens.offsets, start, "right") - 1
        byte_offsets = np.array([tokens.offsets[row], start, end])
        text_start, start, end = (
            byte_offsets - np.searchsorted(continuation_offsets, byte_offsets)
        ).tolist()
        spans_by_row[row].append(Span(kind, start - text_start, end - text_start))
    return spans_by_row


def find_secrets(docs: DataFrame, model: ChainModel) -> DataFrame:
    """Add a ``secrets`` column with each detected span's ``kind``, ``start`` and exclusive ``end``.

    Offsets count code points in the full text. Every match of ``PATTERNS`` is reported in full, including any
    assignment keyword, even if it overlaps another kind. Additional spans from the tagger have kind ``tagged``. Spans
    are sorted by start, then by kind in ``PATTERNS`` order with ``tagged`` last. Null and empty texts have no spans,
    and identical texts have identical spans. No shuffle is required.
    """
    ship_library(docs.sparkSession)

    @F.arrow_udf("array<struct<kind: string, start: long, end: long>>")
    def detect_secrets(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                spans
                for chunk in iter_text_chunks(texts, BATCH_BYTES)
                for spans in _scan(texts[chunk], model)
            ],
            SPANS_TYPE,
        )

    return docs.withColumn("secrets", detect_secrets("text"))
