"""Word shingles, their MinHash bands and their exact overlaps, inside tasks."""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tallyhouse.llm.texts import (
    GOLDEN_RATIO_64,
    RollingHash,
    Words,
    to_lowercase,
    mix64,
)

# Overlaps are counted on bit sets, for this many 64-bit cells at a time.
MAX_CELLS_PER_BATCH = 1 << 20


def hash_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The text and the 64-bit hash of every run of ``width`` lower-cased words, in text order."""
    words = Words.of(to_lowercase(texts))
    text, first, end = words.windows(width, or_whole=True)
    return text, mix64(RollingHash(words.hashes()).between(first, end))


@dataclass(frozen=True)
class Banding:
    """Two texts become candidates if all ``rows`` minima of one of the ``bands`` agree."""

    bands: int
    rows: int

    @classmethod
    def for_recall(cls, threshold: float, recall: float, max_hashes: int) -> "Banding":
        """The most selective banding that finds a pair at ``threshold`` with chance ``recall``."""
        if not (0 < threshold <= 1 and 0 < recall < 1):
            raise ValueError(
                "The threshold must be in (0, 1] and the recall in (0, 1)."
            )
        for rows in range(max_hashes, 0, -1):
            for bands in range(1, max_hashes // rows + 1):
                if cls(bands, rows).recall_at(threshold) >= recall:
                    return cls(bands, rows)
        raise ValueError(
            f"{max_hashes} hashes cannot reach a recall of {recall} at {threshold}."
        )

    def recall_at(self, similarity: float) -> float:
        """The chance that two texts of this Jaccard similarity become candidates."""
        return 1 - (1 - similarity**self.rows) ** self.bands

    def hashes(self, shingle_hashes: np.ndarray, firsts: np.ndarray) -> np.ndarray:
        """A row of band hashes for each text, whose shingles start at its entry in ``firsts``."""
        values = (shingle_hashes >> 32).astype(np.uint32)
        seeds = (
            mix64(
                np.arange(1, self.bands * self.rows + 1, dtype=np.uint64)
                * GOLDEN_RATIO_64
            )
            | 1
        )
        # Multiplying by an odd number permutes the values, which are already well mixed.
        minima = [
            np.minimum.reduceat(values * odd, firsts) for odd in seeds.astype(np.uint32)
        ]
        terms = mix64(np.column_stack(minima) + seeds)
        return (
            terms.reshape(len(firsts), self.bands, self.rows).sum(axis=2).view(np.int64)
        )


def _build_shingle_sets(
    texts: pa.Array, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct hashes, and every distinct pair of a place among them and a text."""
    text, hashes = hash_shingles(texts, width)
    distinct, shingle = np.unique(hashes.view(np.int64), return_inverse=True)
    held = np.sort(shingle * len(texts) + text)
    return distinct, *np.divmod(held[np.diff(held, prepend=-1) > 0], len(texts))


def find_majority_shingles(texts: pa.Array, width: int) -> np.ndarray:
    """The hashes of the shingles that more than half of the texts have."""
    distinct, shingle, _ = _build_shingle_sets(texts, width)
    return distinct[2 * np.bincount(shingle) > len(texts)]


def similarity_lower_bound(
    texts: pa.Array, common: np.ndarray, width: int
) -> np.ndarray:
    """A value per text, such that any two texts are at least as similar as the lower of theirs.

    At worst two texts lack different shingles of the set ``common`` and add different ones to it.
    This holds for any set, and the values are high for texts that are close to it.
    """
    distinct, shingle, text = _build_shingle_sets(texts, width)
    held = np.bincount(text[np.isin(distinct, common)[shingle]], minlength=len(texts))
    lacking = len(common) - held
    added = np.bincount(text, minlength=len(texts)) - held
    return (len(common) - 2 * lacking) / np.maximum(len(common) + 2 * added, 1)


def jaccard_similarity(
    texts: pa.Array, left: np.ndarray, right: np.ndarray, width: int
) -> np.ndarray:
    """The similarity of the full shingle sets of each pair ``texts[left]``, ``texts[right]``."""
    _, shingle, text = _build_shingle_sets(texts, width)
    sizes = np.bincount(text, minlength=len(texts))

    # Only a shingle that several texts have can be in an intersection, so only those get a bit.
    shared = np.bincount(shingle) > 1
    bit = (np.cumsum(shared) - 1)[shingle[shared[shingle]]]
    text = text[shared[shingle]]
    cells = np.zeros((len(texts), shared.sum() // 64 + 1), np.uint64)
    np.add.at(
        cells.ravel(),
        text * cells.shape[1] + bit // 64,
        1 << (bit % 64).view(np.uint64),
    )

    steps = math.ceil(len(left) * cells.shape[1] / MAX_CELLS_PER_BATCH) or 1
    parts = zip(np.array_split(left, steps), np.array_split(right, steps), strict=True)
    both = np.concatenate(
        [np.bitwise_count(cells[a] & cells[b]).sum(1, int) for a, b in parts]
    )
    return both / (sizes[left] + sizes[right] - both)
