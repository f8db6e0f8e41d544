"""The gap-weighted subsequence kernel (Lodhi et al., 2002) between many strings and a few landmark strings.

Two strings are similar if they share subsequences, contiguous or not. An occurrence's weight is multiplied by ``DECAY``
for each skipped character, so a word still matches when extra characters are inserted into it.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np

from feedmill.llm.workers import lengths_to_offsets, iter_chunks

SUBSEQUENCE_LENGTHS = (4, 5)
MAX_SKIPPED = 2
DECAY = 0.5
# Appended to every string. It occurs in no landmark and is too long to skip, so no match spans two strings.
SEPARATOR = "\0" * (MAX_SKIPPED + 1)
CHARACTERS_PER_PASS = 1 << 16


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


@dataclass(frozen=True)
class Strings:
    """Strings concatenated into a code point array, each followed by ``SEPARATOR``, with their boundary offsets."""

    characters: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, strings: Sequence[str]) -> "Strings":
        lengths = np.fromiter(map(len, strings), np.int64) + len(SEPARATOR)
        return cls(
            code_points(SEPARATOR.join([*strings, ""])), lengths_to_offsets(lengths)
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1


def subsequences(string: str) -> Iterator[tuple[str, float]]:
    """Yield each subsequence occurrence that the kernel counts in a short string, with its weight."""
    for length in SUBSEQUENCE_LENGTHS:
        for positions in combinations(range(len(string)), length):
            if (skipped := positions[-1] - positions[0] + 1 - length) <= MAX_SKIPPED:
                yield "".join(
                    string[position] for position in positions
                ), DECAY**skipped


class Landmarks:
    """The Nystroem approximation of the kernel (Williams and Seeger, 2001), using short strings as landmarks.

    Only subsequences of the landmarks contribute to a kernel value. They are stored in a trie, which is traversed from
    all input positions at once. Most traversals end after a few characters.
    """

    def __init__(self, strings: Sequence[str]):
        self.strings = list(strings)
        occurrences = [
            (index, *match)
            for index, string in enumerate(strings)
            for match in subsequences(string)
        ]
        prefixes = sorted(
            {""}
            | {text[:end] for _, text, _ in occurrences for end in range(len(text) + 1)}
        )
        node_ids = {prefix: node_id for node_id, prefix in enumerate(prefixes)}
        alphabet = np.unique(code_points("".join(strings)))
        self._letters = np.zeros(alphabet.max(initial=0) + 2, np.int32)
        self._letters[alphabet] = 1 + np.arange(len(alphabet))
        self._children = np.zeros((len(node_ids), len(alphabet) + 1), np.int32)
        for prefix in prefixes[1:]:
            self._children[node_ids[prefix[:-1]], self._letters[ord(prefix[-1])]] = (
                node_ids[prefix]
            )

        features = np.zeros((len(node_ids), len(strings)), np.float32)
        for index, text, weight in occurrences:
            features[node_ids[text], index] += weight
        eigenvalues, eigenvectors = np.linalg.eigh(features.T.astype(float) @ features)
        nonzero = eigenvalues > 1e-6 * eigenvalues.max(initial=0)
        # Multiply the kernel values against the landmarks by the inverse square root of the landmark kernel matrix.
        self._coordinates = (
            features @ (eigenvectors[:, nonzero] / np.sqrt(eigenvalues[nonzero]))
        ).astype(np.float32)

    def _descend(
        self, char_ids: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
        """Yield the end positions, trie nodes and shared weight of all matches, grouped by length and skip count."""
        width = self._children.shape[1]
        children = self._children.ravel()
        positions = np.flatnonzero(children[char_ids])
        frontier = {0: (positions, children[char_ids[positions]])}
        for length in range(2, max(SUBSEQUENCE_LENGTHS) + 1):
            next_frontier = {}
            for skipped in range(MAX_SKIPPED + 1):
                prior_skips = [count for count in frontier if count <= skipped]
                positions = np.concatenate(
                    [
                        frontier[count][0] + (1 + skipped - count)
                        for count in prior_skips
                    ]
                )
                parents = np.concatenate([frontier[count][1] for count in prior_skips])
                nodes = children.take(parents * width + char_ids.take(positions))
                match_indices = np.flatnonzero(nodes > 0)
                next_frontier[skipped] = positions.take(match_indices), nodes.take(
                    match_indices
                )
                if length in SUBSEQUENCE_LENGTHS:
                    yield *next_frontier[skipped], DECAY**skipped
            frontier = next_frontier

    def _matches(
        self, strings: Strings
    ) -> Iterator[tuple[slice, np.ndarray, np.ndarray, float]]:
        for chunk in iter_chunks(strings.offsets, CHARACTERS_PER_PASS):
            offsets = strings.offsets[chunk.start : chunk.stop + 1]
            string_indices = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
            char_ids = self._letters.take(
                strings.characters[offsets[0] : offsets[-1]], mode="clip"
            )
            for positions, nodes, weight in self._descend(char_ids):
                yield chunk, string_indices[positions], nodes, weight

    def embed(self, strings: Strings) -> np.ndarray:
        """Return one embedding per string, such that the inner product of two embeddings approximates the kernel."""
        embeddings = np.zeros((len(strings), self._coordinates.shape[1]), np.float32)
        for chunk, string_indices, nodes, weight in self._matches(strings):
            while len(string_indices):
                rows, first_indices = np.unique(string_indices, return_index=True)
                embeddings[chunk.start + rows] += (
                    weight * self._coordinates[nodes[first_indices]]
                )
                string_indices = np.delete(string_indices, first_indices)
                nodes = np.delete(nodes, first_indices)
        return embeddings

    def project(self, strings: Strings, direction: np.ndarray) -> np.ndarray:
        """Compute ``embed(strings) @ direction`` at a per-string cost independent of the embedding dimension."""
        node_scores = self._coordinates @ direction
        totals = np.zeros(len(strings))
        for chunk, string_indices, nodes, weight in self._matches(strings):
            totals[chunk] += weight * np.bincount(
                string_indices, node_scores[nodes], chunk.stop - chunk.start
            )
        return totals
