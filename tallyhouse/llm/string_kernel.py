"""Gap-weighted subsequence kernel between words and a fixed list of landmark words.

Following Lodhi et al. (2002), similarity is based on shared three-character subsequences, with
each occurrence decayed once per skipped character. The start and end of a word count as
characters. As a result, "idxiot" remains similar to "idiot" even though they share few substrings.
"""

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyhouse.llm.texts import (
    GOLDEN_RATIO_64,
    to_byte_buffer,
    iter_chunks,
    to_code_points,
    expand_group_indices,
    mix64,
)

GAP_DECAY = 0.7
# Maximum total number of characters a subsequence may skip.
MAX_GAPS = 2
# The normalized kernel is raised to this power so that weak similarities do not accumulate.
DEGREE = 4

WORDS_PER_BATCH = 512
# Word index, subsequence hash and gap count are packed into 64 bits, so a single sort groups them.
GAP_BITS, KEY_BITS, SLOT_BITS = 4, 40, 17


def _build_subsequence_vectors(
    words: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return L2-normalized sparse vectors as (word index, subsequence key, weight) arrays."""
    padded = pc.binary_join_element_wise("<", words, ">", "")
    char_hashes = (
        to_code_points(to_byte_buffer(padded)[0].decode()).astype(np.uint64)
        * GOLDEN_RATIO_64
    )
    word_idx = expand_group_indices(pc.utf8_length(padded).to_numpy())[0].view(
        np.uint64
    )
    first, second, third = (
        mix64(char_hashes + i) >> (64 - KEY_BITS) << GAP_BITS for i in range(3)
    )
    first |= word_idx << (KEY_BITS + GAP_BITS)
    occurrences = []
    for middle, last in combinations(range(1, MAX_GAPS + 3), 2):
        packed = (
            first[:-last] ^ second[middle : middle - last] ^ third[last:] ^ (last - 2)
        )
        occurrences.append(packed[word_idx[:-last] == word_idx[last:]])
    packed = np.sort(np.concatenate(occurrences)).view(np.int64)

    entries = packed >> GAP_BITS
    decay_factors = GAP_DECAY ** np.arange(2**GAP_BITS)
    is_new = np.diff(entries, prepend=-1) > 0
    weights = np.bincount(
        np.cumsum(is_new) - 1, decay_factors[packed & (2**GAP_BITS - 1)]
    )
    word_idx = entries[is_new] >> KEY_BITS
    keys = entries[is_new] & (2**KEY_BITS - 1)
    return (
        word_idx,
        keys,
        weights / np.sqrt(np.bincount(word_idx, weights * weights))[word_idx],
    )


class LandmarkKernel:
    """An inverted index from subsequences to the landmark words that contain them."""

    def __init__(self, landmarks: pa.Array):
        self.size = len(landmarks)
        landmark_idx, keys, weights = _build_subsequence_vectors(landmarks)
        order = np.argsort(keys, kind="stable")
        self._landmark = landmark_idx[order]
        self._key = keys[order]
        self._weight = weights[order]
        slots = self._key >> (KEY_BITS - SLOT_BITS)
        self._bounds = np.searchsorted(slots, np.arange(2**SLOT_BITS + 1)).astype(
            np.int32
        )

    def rows(self, words: pa.Array) -> Iterator[np.ndarray]:
        """Yield the word-by-landmark kernel matrix in batches of rows."""
        for chunk in iter_chunks(words, max_rows=WORDS_PER_BATCH):
            word_idx, keys, weights = _build_subsequence_vectors(words[chunk])
            slots = keys >> (KEY_BITS - SLOT_BITS)
            slot_starts = self._bounds[slots]
            query_idx, slot_pos = expand_group_indices(
                self._bounds[slots + 1] - slot_starts
            )
            posting_idx = slot_starts[query_idx] + slot_pos
            products = (
                weights[query_idx]
                * self._weight[posting_idx]
                * (keys[query_idx] == self._key[posting_idx])
            )
            num_words = chunk.stop - chunk.start
            flat_idx = (word_idx * self.size)[query_idx] + self._landmark[posting_idx]
            cosines = np.bincount(flat_idx, products, num_words * self.size).reshape(
                num_words, self.size
            )
            values = cosines * cosines
            for _ in range(DEGREE - 2):
                values *= cosines
            yield values

    def times(self, words: pa.Array, factor: np.ndarray) -> np.ndarray:
        """Multiply the kernel matrix by a vector or matrix without materializing it in full."""
        empty = np.zeros((0, *factor.shape[1:]))
        return np.concatenate([empty, *(rows @ factor for rows in self.rows(words))])
