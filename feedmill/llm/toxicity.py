"""Score documents for toxicity with a sentence-level string-kernel support vector machine (SVM).

Labels are usually per document: every sentence of a clean document is clean, while a toxic document is only known to
contain some toxic sentences. Training therefore uses multiple-instance learning, alternating between fitting the SVM
and restricting the toxic label to each toxic document's highest-scoring sentences (based on Andrews, Tsochantaridis
and Hofmann, 2003). A single-sentence document is simply a labelled sentence.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedmill.llm.corpus import labelled_sample
from feedmill.llm.string_kernel import SUBSEQUENCE_LENGTHS, Landmarks, Strings
from feedmill.llm.workers import lengths_to_offsets, ship_library, iter_text_chunks
from feedmill.sources.scratch import Scratch

CHUNK_BYTES = 2 << 20
# Longer sentences are split into segments of this many words.
SENTENCE_WORDS = 16
# Cap on the occurrences of an n-gram that one document contributes to landmark selection.
MAX_OCCURRENCES = 8
# Log-likelihood ratio (LLR) threshold, exceeded by chance for about one n-gram in 100,000.
MIN_LLR_SCORE = 20
RELABEL_ITERATIONS = 3
NEWTON_STEPS = 30


def _collapse_repeated_words(sentences: pa.ListArray) -> pa.ListArray:
    """Deduplicate consecutive words, so that repeated weak matches cannot add up to a high toxicity score."""
    words = sentences.values
    offsets = sentences.offsets.to_numpy()
    keep_mask = np.append(
        True, pc.not_equal(words[1:], words[:-1]).to_numpy(zero_copy_only=False)
    )
    keep_mask[offsets[:-1]] = True
    return pa.ListArray.from_arrays(
        lengths_to_offsets(keep_mask)[offsets], words.filter(keep_mask)
    )


def split_sentences(texts: pa.Array) -> tuple[Strings, np.ndarray]:
    """Split each text into one or more sentences, and return them with the index of each sentence's source text.

    Sentences are normalized to lowercase words delimited by single spaces, and spaced-out letters are joined.
    """
    delimited = pc.utf8_lower(texts.fill_null("").cast(pa.string()))
    for terminator in ".!?":
        delimited = pc.replace_substring(delimited, f"{terminator} ", "\n")
    sentences = pc.split_pattern(
        pc.replace_substring_regex(delimited, r"[^\pL\pZ\s]+", ""), "\n"
    )
    words = _collapse_repeated_words(pc.utf8_split_whitespace(sentences.flatten()))
    offsets = words.offsets.to_numpy()
    counts = -(-np.diff(offsets) // SENTENCE_WORDS)
    parents = np.repeat(np.arange(len(counts)), counts)
    starts = offsets[parents] + SENTENCE_WORDS * (
        np.arange(len(parents)) - lengths_to_offsets(counts)[parents]
    )
    joined = pc.binary_join(
        pa.ListArray.from_arrays(np.append(starts, offsets[-1]), words.values), " "
    )
    padded = pc.binary_join_element_wise("", joined, "", " ")
    normalized = pc.replace_substring_regex(
        padded, r" (\S) (\S) (\S) (\S) ", r" \1\2\3\4 "
    )
    return (
        Strings.of(normalized.to_numpy(zero_copy_only=False)),
        sentences.value_parent_indices().to_numpy()[parents],
    )


def _compute_llr_scores(
    sentences: Strings, doc_idx: np.ndarray, labels: np.ndarray, length: int
) -> dict[str, float]:
    """Return LLR scores for the ``length``-character n-grams significantly overrepresented in toxic documents."""
    windows = sliding_window_view(sentences.characters, length)
    positions = np.flatnonzero(
        windows.all(axis=1) & (windows[:, 1:-1] != ord(" ")).all(axis=1)
    )
    hashes = np.zeros(len(positions), np.uint64)
    for offset in range(length):
        hashes = (
            hashes * np.uint64(1_114_121) + sentences.characters[positions + offset]
        )
    _, first_idx, ngram_ids = np.unique(hashes, return_index=True, return_inverse=True)
    ngram_doc_idx = doc_idx[np.searchsorted(sentences.offsets, positions, "right") - 1]
    pairs, counts = np.unique(
        ngram_ids * len(labels) + ngram_doc_idx, return_counts=True
    )
    ngram_ids = pairs // len(labels)
    in_toxic = labels[pairs % len(labels)]
    counts = np.minimum(counts, MAX_OCCURRENCES)
    totals = np.bincount(ngram_ids, counts)
    toxic_counts = np.bincount(ngram_ids, counts * in_toxic)
    base_rate = (toxic_counts.sum() + 0.5) / (totals.sum() + 1)
    rate = np.clip(toxic_counts / totals, 1e-9, 1 - 1e-9)
    llr = (
        2
        * totals
        * (
            rate * np.log(rate / base_rate)
            + (1 - rate) * np.log((1 - rate) / (1 - base_rate))
        )
    )
    significant_ids = np.flatnonzero((rate > base_rate) & (llr > MIN_LLR_SCORE))
    return {
        "".join(map(chr, windows[positions[first_idx[ngram_id]]])): llr[ngram_id]
        for ngram_id in significant_ids
    }


def _select_landmarks(
    sentences: Strings, doc_idx: np.ndarray, labels: np.ndarray, count: int
) -> Landmarks:
    """Select the top n-grams by LLR as landmarks. Toxic terms are too rare for a random sample to cover them."""
    llr_scores = {}
    for length in SUBSEQUENCE_LENGTHS:
        llr_scores |= _compute_llr_scores(sentences, doc_idx, labels, length)
    return Landmarks(sorted(llr_scores, key=llr_scores.get, reverse=True)[:count])


def fit_linear_svm(features: np.ndarray, is_positive: np.ndarray) -> np.ndarray:
    """Fit a linear SVM with squared hinge loss by Newton's method. Return the weights, with the bias last."""
    signs = np.where(is_positive, 1, -1).astype(np.float32)
    active_mask = np.ones(len(features), bool)
    for _ in range(NEWTON_STEPS):
        hessian = np.diag([1.0] * features.shape[1] + [1e-6])
        rhs = np.zeros(features.shape[1] + 1)
        for batch_idx in np.array_split(np.flatnonzero(active_mask), 16):
            support_vectors = np.pad(
                features[batch_idx], ((0, 0), (0, 1)), constant_values=1
            )
            hessian += support_vectors.T @ support_vectors
            rhs += signs[batch_idx] @ support_vectors
        weights = np.linalg.solve(hessian, rhs).astype(np.float32)
        previous_mask = active_mask
        active_mask = signs * (features @ weights[:-1] + weights[-1]) < 1
        if np.array_equal(previous_mask, active_mask):
            break
    return weights


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)


def _rank_sentences(margins: np.ndarray, doc_idx: np.ndarray) -> np.ndarray:
    """Return each sentence's zero-based rank within its document, by descending margin."""
    ranks = np.empty(len(margins), np.int64)
    ranks[np.lexsort((-margins, doc_idx))] = np.arange(len(margins)) - np.searchsorted(
        doc_idx, doc_idx
    )
    return ranks


def _pool_margins(margins: np.ndarray, doc_idx: np.ndarray) -> np.ndarray:
    """Build document features: the top two margins, log counts of suspect and of all sentences, and an intercept."""
    ranks = _rank_sentences(margins, doc_idx)
    counts = np.bincount(doc_idx)
    highest, second = (
        np.bincount(doc_idx, np.clip(margins + 1, 0, 2) * (ranks == rank))
        for rank in (0, 1)
    )
    suspect_counts = np.bincount(doc_idx, np.clip(margins + 0.7, 0, 1))
    return np.column_stack(
        [
            highest,
            second,
            np.log(suspect_counts + 0.3),
            np.log(counts + 10),
            np.ones(len(counts)),
        ]
    )


def _calibrate(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit logistic regression weights that map pooled margins to a probability, using Newton's method."""
    weights = np.zeros(features.shape[1])
    ridge = np.diag([1.0] * (features.shape[1] - 1) + [1e-3])
    for _ in range(NEWTON_STEPS):
        probabilities = _sigmoid(features @ weights)
        hessian = (
            features.T * (probabilities * (1 - probabilities))
        ) @ features + ridge
        weights += np.linalg.solve(
            hessian, (labels - probabilities) @ features - ridge @ weights
        )
    return weights


@dataclass(frozen=True)
class ToxicityModel:
    landmarks: Landmarks
    weights: np.ndarray
    calibration: np.ndarray

    @classmethod
    def fit(
        cls, examples: list[tuple[str, bool]], landmark_count: int = 192
    ) -> "ToxicityModel":
        """Train on ``(text, is_toxic)`` pairs. The empty string is always added as a clean example."""
        texts, labels = zip(("", False), *examples)
        is_toxic, (sentences, doc_idx) = np.array(labels), split_sentences(
            pa.array(texts)
        )
        landmarks = _select_landmarks(sentences, doc_idx, is_toxic, landmark_count)
        features = landmarks.embed(sentences)
        in_toxic = is_toxic[doc_idx]
        min_positives = np.ceil(np.bincount(doc_idx) / 20)[doc_idx]
        train_mask = np.ones(len(features), bool)
        for _ in range(RELABEL_ITERATIONS):
            weights = fit_linear_svm(features[train_mask], in_toxic[train_mask])
            margins = features @ weights[:-1] + weights[-1]
            train_mask = (
                ~in_toxic
                | (_rank_sentences(margins, doc_idx) < min_positives)
                | (margins > 0)
            )
        return cls(
            landmarks, weights, _calibrate(_pool_margins(margins, doc_idx), is_toxic)
        )

    def score(self, texts: pa.Array) -> np.ndarray:
        sentences, doc_idx = split_sentences(texts)
        margins = (
            self.landmarks.project(sentences, self.weights[:-1]) + self.weights[-1]
        )
        return _sigmoid(_pool_margins(margins, doc_idx) @ self.calibration)


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 5_000,
    max_bytes_per_label: int = 2_500_000,
) -> ToxicityModel:
    """Fit a model to ``labels.toxic``.

    Samples at most ``max_examples`` labelled documents (see :func:`~feedmill.llm.corpus.labelled_sample`), then keeps
    untruncated texts up to ``max_bytes_per_label`` for each label. Without toxic examples, all scores are near 0.
    """
    with Scratch(docs.sparkSession, "toxicity") as scratch:
        sample = scratch.store(labelled_sample(docs, labels, "toxic", max_examples))
        sizes = sample.select(
            F.xxhash64("doc_id"), "doc_id", "label", F.octet_length("text")
        )
        selected_ids = []
        remaining_bytes = dict.fromkeys((False, True), max_bytes_per_label)
        for _, doc_id, label, size in sorted(sizes.collect()):
            if size <= remaining_bytes[label]:
                remaining_bytes[label] -= size
                selected_ids.append(doc_id)
        examples = (
            sample.filter(F.col("doc_id").isin(selected_ids))
            .select("text", "label")
            .collect()
        )
    return ToxicityModel.fit(sorted(examples))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score``, the estimated probability that the text is toxic, using all its sentences and no other input.

    Null and empty texts score like a clean sentence. Identical texts get the same score. No shuffle is needed.
    """
    ship_library(docs.sparkSession)

    @F.arrow_udf("double")
    def toxicity(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.concatenate(
                [
                    [],
                    *(
                        model.score(texts[chunk])
                        for chunk in iter_text_chunks(texts, CHUNK_BYTES)
                    ),
                ]
            )
        )

    return docs.withColumn("score", toxicity("text"))
