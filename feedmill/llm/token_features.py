"""Tokenize texts and extract shape, context and document-level features for the secret tagger.

A token is an alphanumeric run or any other single visible character, so most secrets span several tokens. All
operations are vectorized over the UTF-8 bytes of a batch of texts.
"""

from collections.abc import Iterator
from string import ascii_lowercase, ascii_uppercase, digits

import numpy as np
import pyarrow as pa

from feedmill.llm.workers import to_utf8_buffer

TEMPLATE_BITS = 14
NEIGHBOURS = {f"word{offset:+}": offset for offset in (-3, -2, -1, 1)}
TEMPLATES = (
    *("word", "shape", "texture", "scrambled", "long_and_mixed"),
    *("joints", "joined-1", "joined+1", *NEIGHBOURS),
    *("file", "shape_in_file"),
)
FEATURE_COUNT = len(TEMPLATES) << TEMPLATE_BITS
# Each template's placeholder feature id, used for positions outside a text and for features masked in training.
UNKNOWN_FEATURES = np.arange(len(TEMPLATES), dtype=np.int32) << TEMPLATE_BITS

_DIGIT, _LOWER, _UPPER, _FOREIGN, _BEYOND_HEX, _MARK = (1 << bit for bit in range(6))


def _byte_kinds() -> np.ndarray:
    flags = np.zeros(256, np.uint8)
    flags[0x21:0x7F], flags[0x80:] = _MARK, _FOREIGN
    flags[list(digits.encode())] = _DIGIT
    for letters, case in ((ascii_lowercase, _LOWER), (ascii_uppercase, _UPPER)):
        flags[list(letters.encode())] = [case] * 6 + [case | _BEYOND_HEX] * 20
    return flags


_KINDS = _byte_kinds()
_MAGNITUDE_BUCKETS = np.searchsorted(
    [1, 2, 4, 7, 12, 20], np.arange(21), "right"
).astype(np.int32)
_PREFIX_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def _bucketize_counts(counts: np.ndarray) -> np.ndarray:
    return _MAGNITUDE_BUCKETS.take(counts, mode="clip")


class TokenSpans:
    """Tokenized texts: ``starts`` and ``ends`` are byte offsets in ``data``, and ``owners`` maps tokens to texts."""

    def __init__(self, texts: pa.Array):
        self.data, self.offsets = to_utf8_buffer(texts)
        self._kinds = np.append(_KINDS[self.data], np.uint8(0))
        in_word = (self._kinds > 0) & (self._kinds < _MARK)
        self._continues = in_word & np.roll(in_word, 1)
        self._continues[self.offsets] = False
        self.starts = np.flatnonzero((self._kinds > 0) & ~self._continues)
        self.ends = np.flatnonzero((self._kinds[:-1] > 0) & ~self._continues[1:]) + 1
        self._counts = np.diff(np.searchsorted(self.starts, self.offsets))
        self.owners = np.repeat(np.arange(len(texts), dtype=np.int32), self._counts)

    def neighbour(self, values: np.ndarray, offset: int) -> np.ndarray:
        """Return the value ``offset`` tokens ahead of each token, or zero if that position is outside its text."""
        indices = np.arange(len(values)) + offset
        same_text = (
            (indices >= 0)
            & (indices < len(values))
            & (np.roll(self.owners, -offset) == self.owners)
        )
        return np.roll(values, -offset) * same_text

    def _words(self, lengths: np.ndarray) -> np.ndarray:
        """Return a case-insensitive hash of each token's first eight bytes."""
        padded = np.append(self.data | 0x20, np.zeros(8, np.uint8))
        prefixes = np.ndarray(len(self.data), "<u8", padded, strides=1)[self.starts]
        prefixes &= _PREFIX_BYTE_MASKS.take(lengths, mode="clip")
        return (
            prefixes * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - TEMPLATE_BITS)
        ).astype(np.int32)

    def _files(self, flags: np.ndarray) -> np.ndarray:
        """Encode the density of digits and assignment operators in each token's text, to tell config from prose."""
        is_assignment = np.isin(self.data[self.starts], list(b"=:"))
        digit_density, assignment_density = (
            _bucketize_counts(
                30
                * np.bincount(self.owners[mask], minlength=len(self._counts))
                // (self._counts + 20)
            )
            for mask in (flags & _DIGIT > 0, is_assignment)
        )
        return np.repeat(digit_density << 3 | assignment_density, self._counts)

    def features(self) -> Iterator[np.ndarray]:
        """Yield an array of per-token feature ids for each template, in ``TEMPLATES`` order."""
        lengths = self.ends - self.starts
        classes = self._kinds & (_BEYOND_HEX - 1)
        flags = np.bitwise_or.reduceat(self._kinds, self.starts).astype(np.int32)
        transition_tokens = (
            np.searchsorted(
                self.starts,
                np.flatnonzero(self._continues & (classes != np.roll(classes, 1))),
            )
            - 1
        )
        transition_buckets = _bucketize_counts(
            np.bincount(transition_tokens, minlength=len(flags))
        )
        shapes = np.where(
            flags == _MARK,
            self.data[self.starts] + np.int32(256),
            flags << 3 | _bucketize_counts(lengths),
        )
        char_profiles = (
            flags & (_DIGIT | _FOREIGN | _MARK) | _LOWER
        ) << 3 | transition_buckets
        word_hashes = self._words(lengths)
        doc_features = self._files(flags)
        adjacent_to_prev = (self.neighbour(self.ends, -1) == self.starts) & (
            self.starts > 0
        )
        adjacent_to_next = self.neighbour(adjacent_to_prev, 1)
        values = {
            "shape": shapes,
            "texture": char_profiles,
            "scrambled": 1 + (transition_buckets > 2) * (1 + (flags & _DIGIT)),
            "long_and_mixed": 1
            + ((lengths >= 10) & (transition_buckets > 1) & (flags & _DIGIT > 0)),
            "word": word_hashes,
            "shape_in_file": shapes << 3 | doc_features & 7,
            "joints": 1 + adjacent_to_prev + 2 * adjacent_to_next,
            "joined-1": 1 + adjacent_to_prev * np.roll(char_profiles, 1),
            "joined+1": 1 + adjacent_to_next * np.roll(char_profiles, -1),
            "file": 1 + doc_features,
            **{
                name: self.neighbour(word_hashes, offset)
                for name, offset in NEIGHBOURS.items()
            },
        }
        return (
            values[name] + base_id for name, base_id in zip(TEMPLATES, UNKNOWN_FEATURES)
        )
