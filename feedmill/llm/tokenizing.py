"""Encode texts as token ids with a ``tokenizers`` vocabulary file, tokenizing each distinct word only once.

In common vocabularies, a token never spans a word and the space, comma or period after it. Texts are split at those
boundaries, the library encodes the words missing from the worker's cache, and Arrow reassembles the ids. The result
matches encoding the full text and is several times faster. A vocabulary that fails a check for this property falls
back to full-text encoding.
"""

import os
from array import array
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from feedmill.llm.workers import iter_text_chunks, to_utf8_buffer

CHUNK_BYTES = 6 << 20
MEMO_BYTES = 64 << 20
WORDS_PER_CALL = 100
# Delimits the words in one tokenizer call. No word can contain it, because texts are split before its space.
_SEPARATOR = "<| |>"
_ID_LIST_TYPE = pa.large_list(pa.int32())
_PROBE_TEXT = "It's one, two.Three  e.g.,\tfour...\n\n  Café é\u00a0 5,000.25 x.y (a) 'll\r\n世界 \u2003 of the end. "


def _build_byte_mask(byte_values: Iterable[int]) -> np.ndarray:
    return np.isin(np.arange(256), list(byte_values))


_WHITESPACE_MASK = _build_byte_mask(b" \t\n\r")
_COMMA_PERIOD_MASK = _build_byte_mask(b",.")
_LETTER_MASK = _build_byte_mask(code for code in range(128) if chr(code).isalpha())
_VISIBLE_ASCII_MASK = _build_byte_mask(range(0x21, 0x7F))
# The second-to-last byte in the UTF-8 encoding of any non-ASCII whitespace character.
_UNICODE_SPACE_PREFIX_MASK = _build_byte_mask(b"\xc2\x80\x81\x9a\xa0")


def _find_word_starts(data: np.ndarray) -> np.ndarray:
    """Return a mask of split points: whitespace after non-whitespace, and commas and periods after a letter."""
    is_start = _WHITESPACE_MASK[data] | _COMMA_PERIOD_MASK[data]
    is_start[:2] = False
    positions = np.flatnonzero(is_start)
    previous = data[positions - 1]
    after_visible = (
        _VISIBLE_ASCII_MASK[previous]
        | (previous >= 0x80) & ~_UNICODE_SPACE_PREFIX_MASK[data[positions - 2]]
    )
    is_start[positions] = np.where(
        _COMMA_PERIOD_MASK[data[positions]], _LETTER_MASK[previous], after_visible
    )
    return is_start


def _load(definition: str) -> Tokenizer:
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


class _CachingEncoder:
    """A tokenizer with a size-limited word cache. Clearing the cache affects only speed, never results."""

    def __init__(self, definition: str):
        self._tokenizer, self.encode = _load(definition), self._by_word
        self._forget()
        probe = pa.array([_PROBE_TEXT])
        expected = self._whole(probe)
        self._tokenizer.add_special_tokens([_SEPARATOR])
        if self._by_word(probe) != expected:
            self._tokenizer, self.encode = _load(definition), self._whole

    def _forget(self) -> None:
        self._words, self._ids = pa.array([], pa.large_string()), pa.array(
            [], _ID_LIST_TYPE
        )

    def _whole(self, texts: pa.Array) -> pa.LargeListArray:
        encodings = self._tokenizer.encode_batch_fast(
            texts.fill_null("").to_pylist(), add_special_tokens=False
        )
        return pa.array([encoding.ids for encoding in encodings], _ID_LIST_TYPE)

    def _each(self, words: pa.Array) -> pa.LargeListArray:
        id_buffer = array("i")
        for start in range(0, len(words), WORDS_PER_CALL):
            joined = _SEPARATOR.join(
                [
                    *words[start : start + WORDS_PER_CALL].to_numpy(
                        zero_copy_only=False
                    ),
                    "",
                ]
            )
            id_buffer.fromlist(
                self._tokenizer.encode_batch_fast([joined], add_special_tokens=False)[
                    0
                ].ids
            )
        ids = np.frombuffer(id_buffer, np.int32)
        ends = np.flatnonzero(ids == self._tokenizer.token_to_id(_SEPARATOR))
        return pa.LargeListArray.from_arrays(
            np.append(0, ends - np.arange(len(ends))), np.delete(ids, ends)
        )

    def _recall(self, words: pa.Array) -> pa.LargeListArray:
        """Look up the token ids of distinct words, encoding and caching any misses."""
        if self._words.nbytes + self._ids.nbytes > MEMO_BYTES:
            self._forget()
        word_indices = (
            pc.index_in(self._words, value_set=words).fill_null(-1).to_numpy()
        )
        cache_hits = np.flatnonzero(word_indices >= 0)
        cache_indices = np.full(len(words), -1)
        cache_indices[word_indices[cache_hits]] = cache_hits
        new_words = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(new_words))
        self._words, self._ids = (
            pa.concat_arrays([self._words, new_words]),
            pa.concat_arrays([self._ids, self._each(new_words)]),
        )
        return self._ids.take(cache_indices)

    def _by_word(self, texts: pa.Array) -> pa.LargeListArray:
        data, offsets = to_utf8_buffer(texts)
        is_boundary = np.append(_find_word_starts(data), True)
        is_boundary[offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = pa.LargeStringArray.from_buffers(
            len(word_offsets) - 1, pa.py_buffer(word_offsets), pa.py_buffer(data)
        )
        words = words.dictionary_encode()
        ids = self._recall(words.dictionary).take(words.indices)
        return pa.LargeListArray.from_arrays(
            ids.offsets.take(np.searchsorted(word_offsets, offsets)), ids.values
        )


_get_encoder = lru_cache(maxsize=1)(_CachingEncoder)


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer definition, serialized with the job, and its end-of-document token id."""

    definition: str
    end_id: int
    id_type: np.dtype

    @classmethod
    def load(cls, name: str, end_id: int, directory: str | None = None) -> "Vocabulary":
        """Load a tokenizer file from ``directory``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
        definition = Path(directory or os.environ["TOKENIZER_DIR"], name).read_text(
            encoding="utf-8"
        )
        max_id = max(end_id, *Tokenizer.from_str(definition).get_vocab().values())
        return cls(definition, end_id, np.dtype("<u2" if max_id < 1 << 16 else "<u4"))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and their offsets. A null text yields only ``end_id``."""
        encoded = _get_encoder(self.definition).encode(texts)
        offsets = encoded.offsets.to_numpy()
        ids = np.insert(
            encoded.values.to_numpy().astype(self.id_type), offsets[1:], self.end_id
        )
        return ids, offsets + np.arange(len(offsets))

    def encode_documents(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
        """Yield ``doc_id`` values, token ids and offsets for a task's documents, in chunks of a few megabytes."""
        for batch in batches:
            for chunk in iter_text_chunks(batch["text"], CHUNK_BYTES):
                yield batch["doc_id"][chunk], *self.encode(batch["text"][chunk])
