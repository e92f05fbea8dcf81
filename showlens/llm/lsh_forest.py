"""A MinHash LSH forest (Bawa, Condie and Ganesan, 2005) over the word shingles of texts.

A text's signature has one path per tree, and each level of a path is 16 bits of a MinHash. Sorting
a tree's paths forms an implicit prefix trie in which texts that share a prefix are adjacent. Two
texts with Jaccard similarity s share a prefix of d levels in a given tree with probability s ** d.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from showlens.llm.arrays import lengths_to_bounds, element_row_indices, concat_ranges
from showlens.llm.words import Words, mix64, window_hashes

LEVEL_TYPE = np.dtype(">u2")
# Number of shingles (incidence matrix columns) per batch when counting intersections.
SHINGLES_PER_BATCH = 2048


class ShingleSets(NamedTuple):
    """The distinct shingles of a batch of texts."""

    hashes: np.ndarray
    # One entry per (shingle, text) pair, sorted by shingle: index into ``hashes`` and text index.
    shingle: np.ndarray
    text: np.ndarray
    # Number of distinct shingles per text.
    sizes: np.ndarray

    def of_text(self, index: int) -> np.ndarray:
        return self.hashes[self.shingle[self.text == index]]

    def holders(self, text_mask: np.ndarray) -> np.ndarray:
        """Return each shingle's document frequency among the selected texts."""
        return np.bincount(self.shingle, text_mask[self.text])

    def similarity_to(self, hashes: np.ndarray) -> np.ndarray:
        """Return each text's Jaccard similarity to a set of shingles."""
        is_shared = np.isin(self.hashes, hashes, assume_unique=True)
        intersections = np.bincount(self.text, is_shared[self.shingle], len(self.sizes))
        return intersections / (self.sizes + len(hashes) - intersections)


@dataclass(frozen=True)
class LshForest:
    threshold: float = 0.8
    shingle_words: int = 5
    # Minimum probability of finding a pair whose similarity is exactly the threshold.
    target_recall: float = 0.9999
    trees: int = 20
    depth: int = 8

    def recall(self, prefix_length: int) -> float:
        """Return the probability that a pair at the threshold shares a prefix this long in any tree."""
        return 1 - (1 - self.threshold**prefix_length) ** self.trees

    def shortest_prefix(self) -> int:
        """Return the shortest prefix length a search needs to probe to reach the target recall."""
        for prefix_length in range(self.depth, 0, -1):
            if self.recall(prefix_length) >= self.target_recall:
                return prefix_length
        raise ValueError(
            f"{self.trees} trees cannot reach a recall of {self.target_recall}"
        )

    def shingles(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return shingle hashes and per-text bounds. Texts shorter than a shingle are hashed whole."""
        starts, bounds = words.windows(self.shingle_words)
        shingles = window_hashes(words.hashes, self.shingle_words)[starts]
        word_counts = np.diff(words.bounds)
        is_short = (word_counts > 0) & (word_counts < self.shingle_words)
        short_indices = np.flatnonzero(is_short)
        short_hashes = [
            window_hashes(words.of_text(i), int(word_counts[i]))[0]
            for i in short_indices
        ]
        shingles = np.insert(
            shingles, bounds[short_indices], np.array(short_hashes, np.uint64)
        )
        return shingles, bounds + lengths_to_bounds(is_short)

    def shingle_sets(self, words: Words) -> ShingleSets:
        shingles, bounds = self.shingles(words)
        num_texts = len(bounds) - 1
        hashes, hash_indices = np.unique(shingles, return_inverse=True)
        pair_keys = np.unique(
            hash_indices * num_texts + element_row_indices(bounds), return_counts=True
        )[0]
        shingle_ids, text_ids = np.divmod(pair_keys, num_texts)
        return ShingleSets(
            hashes, shingle_ids, text_ids, np.bincount(text_ids, minlength=num_texts)
        )

    def signatures(self, shingles: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Compute MinHash signatures: one row per text, with its tree paths concatenated."""
        has_shingles = np.diff(bounds) > 0
        values = (mix64(shingles) >> 32).astype(np.uint32) | 1
        starts = bounds[:-1][has_shingles]
        multipliers = mix64(
            np.arange(1, self.trees * self.depth + 1, dtype=np.uint64)
        ).astype(np.uint32)
        min_hashes = [
            np.minimum.reduceat(values * multiplier, starts)
            for multiplier in multipliers | 1
        ]
        signatures = np.zeros((len(has_shingles), len(multipliers)), LEVEL_TYPE)
        signatures[has_shingles] = mix64(np.array(min_hashes, np.uint64)).T >> 48
        return signatures

    def links(
        self, signatures: np.ndarray, words: Words, left: slice, right: slice
    ) -> tuple[np.ndarray, np.ndarray]:
        """Find pairs i < j (i in ``left``, j in ``right``) that meet the similarity threshold."""
        _, shingle_ids, text_ids, sizes = self.shingle_sets(words)
        num_texts = len(sizes)
        rows = np.arange(num_texts)[left, None]
        columns = np.arange(num_texts)[None, right]
        size_ratio = np.minimum(sizes[rows], sizes[columns]) / np.maximum(
            sizes[rows], sizes[columns]
        )
        is_eligible = (rows < columns) & (size_ratio >= self.threshold)
        candidates = np.nonzero(self._candidates(signatures, left, right, is_eligible))
        left_ids = rows.ravel()[candidates[0]]
        right_ids = columns.ravel()[candidates[1]]

        intersections = _intersection_sizes(
            shingle_ids, text_ids, left_ids, right_ids, num_texts
        )
        is_similar = (
            intersections / (sizes[left_ids] + sizes[right_ids] - intersections)
            >= self.threshold
        )
        return left_ids[is_similar], right_ids[is_similar]

    def _candidates(
        self, signatures: np.ndarray, left: slice, right: slice, is_eligible: np.ndarray
    ) -> np.ndarray:
        """Return a candidate pair mask, shortening prefixes in all trees to reach the target recall.

        The search for a text stops once it has matched every text that passes the size filter, or
        once the prefix is short enough to reach the target recall for a pair at the threshold.
        """
        paths = (
            signatures.reshape(len(signatures), self.trees, self.depth)
            .swapaxes(0, 1)
            .copy()
        )
        order = paths.view(f"S{self.depth * LEVEL_TYPE.itemsize}")[..., 0].argsort(
            axis=1
        )
        sorted_paths = np.take_along_axis(paths, order[..., None], axis=1)
        shared_levels = np.cumprod(
            sorted_paths == np.roll(sorted_paths, 1, axis=1), axis=2
        ).sum(axis=2)
        ranks = order.argsort(axis=1)

        unmatched = is_eligible.copy()
        for prefix_length in range(self.depth, 0, -1):
            active_rows = np.flatnonzero(unmatched.any(axis=1))
            if not len(active_rows):
                break
            subtrees = np.cumsum(shared_levels < prefix_length, axis=1, dtype=np.int32)
            subtrees = np.take_along_axis(subtrees, ranks, axis=1)
            left_subtrees = subtrees[:, left][:, active_rows, None]
            right_subtrees = subtrees[:, None, right]
            unmatched[active_rows] &= (left_subtrees != right_subtrees).all(axis=0)
            if self.recall(prefix_length) >= self.target_recall:
                break
        return is_eligible & ~unmatched


def _intersection_sizes(
    shingle_ids: np.ndarray,
    text_ids: np.ndarray,
    left_ids: np.ndarray,
    right_ids: np.ndarray,
    num_texts: int,
) -> np.ndarray:
    """Return the exact number of shingles each pair shares. Entries must be sorted by shingle."""
    in_pair = np.zeros(num_texts, bool)
    in_pair[left_ids] = in_pair[right_ids] = True
    shingle_ids = shingle_ids[in_pair[text_ids]]
    text_ids = text_ids[in_pair[text_ids]]
    _, starts, doc_freqs = np.unique(shingle_ids, return_index=True, return_counts=True)
    shared_shingles = np.flatnonzero(doc_freqs > 1)
    # Shingles with the same first text tend to co-occur, so batching them keeps the matrices small.
    shared_shingles = shared_shingles[
        np.argsort(text_ids[starts[shared_shingles]], kind="stable")
    ]
    intersections = np.zeros((num_texts, num_texts), np.int32)
    for batch_start in range(0, len(shared_shingles), SHINGLES_PER_BATCH):
        batch = shared_shingles[batch_start : batch_start + SHINGLES_PER_BATCH]
        texts, rows = np.unique(
            text_ids[concat_ranges(starts[batch], doc_freqs[batch])],
            return_inverse=True,
        )
        incidence = np.zeros((len(texts), len(batch)), np.float32)
        incidence[rows, element_row_indices(lengths_to_bounds(doc_freqs[batch]))] = 1
        intersections[np.ix_(texts, texts)] += (incidence @ incidence.T).astype(
            np.int32
        )
    return intersections[left_ids, right_ids]
