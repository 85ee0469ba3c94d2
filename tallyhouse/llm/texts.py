"""Cutting batches of texts into words and hashing them, inside tasks."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

# Working arrays are some thirty times the size of the text that they describe.
CHUNK_BYTES = 512 * 1024
CHUNK_ROWS = 10_000

# One flag per byte value: whether it belongs to a word when words are split at ASCII white space.
NON_WHITESPACE_MASK = bytes(byte not in b" \t\n\v\f\r" for byte in range(256))

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = 0x9E3779B97F4A7C15
SPLITMIX_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


def iter_chunks(
    texts: pa.Array, max_bytes: int = CHUNK_BYTES, max_rows: int = CHUNK_ROWS
) -> Iterator[slice]:
    """Runs of rows within both limits. A longer text is a run of its own and is never cut."""
    offsets = counts_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())
    start = 0
    while start < len(texts):
        fitting = int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1
        end = min(max(fitting, start + 1), start + max_rows)
        yield slice(start, end)
        start = end


def make_text_udf(
    compute: Callable[..., dict],
    fields: str,
    max_bytes: int = CHUNK_BYTES,
    max_rows: int = CHUNK_ROWS,
) -> Callable[..., Column]:
    """A column function that gives a struct of ``fields`` for a text and any further columns.

    ``compute`` gets one chunk at a time, without null texts, and returns its arrays by field name.
    """

    def apply(*columns: pa.Array) -> pa.Array:
        texts, *others = columns
        parts = []
        for rows in iter_chunks(texts, max_bytes, max_rows):
            found = compute(
                texts[rows].fill_null(""), *(other[rows] for other in others)
            )
            parts.append(pa.record_batch(found).to_struct_array())
        # Workers outlive their tasks, and Arrow would hold on to their largest working set.
        pa.default_memory_pool().release_unused()
        return pa.concat_arrays(parts)

    return arrow_udf(apply, fields)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Where consecutive groups of these sizes start, followed by where the last one ends."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def expand_group_indices(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every member of consecutive groups of these sizes, its group and its place in it."""
    group = np.repeat(np.arange(len(counts)), counts)
    return group, np.arange(len(group)) - counts_to_offsets(counts)[group]


def to_list_array(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.ListArray:
    """``values`` cut into one list between each two neighbouring ``bounds``."""
    return pa.ListArray.from_arrays(bounds.astype(np.int32), values)


def to_string_array(data: bytes, offsets: np.ndarray) -> pa.StringArray:
    """UTF-8 ``data`` cut into one string between each two neighbouring ``offsets``."""
    cuts = pa.py_buffer(offsets.astype(np.int32))
    return pa.StringArray.from_buffers(len(offsets) - 1, cuts, pa.py_buffer(data))


def to_byte_buffer(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """The bytes of texts without nulls laid end to end, and the offsets between them."""
    _, offsets, data = texts.cast(pa.binary()).buffers()
    offsets = np.frombuffer(offsets, np.int32, len(texts) + 1, 4 * texts.offset).astype(
        np.int64
    )
    return data[offsets[0] : offsets[-1]].to_pybytes(), offsets - offsets[0]


def sanitize_utf8(texts: pa.Array) -> pa.Array:
    """Texts without nulls, with U+FFFD in place of any bytes that are no UTF-8."""
    try:
        texts.validate(full=True)
    except pa.ArrowInvalid:
        raw = texts.cast(pa.binary()).to_pylist()
        return pa.array([text.decode(errors="replace") for text in raw], texts.type)
    return texts


def to_lowercase(texts: pa.Array) -> pa.Array:
    """Texts without nulls, well formed and in lower case."""
    return pc.utf8_lower(sanitize_utf8(texts))


def to_code_points(text: str) -> np.ndarray:
    """A text's characters as numbers."""
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values, one to one."""
    values = (values ^ (values >> 30)) * SPLITMIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * SPLITMIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


class RollingHash:
    """Rabin-Karp hashes, modulo 2**64, of any runs of a sequence of 64-bit values."""

    def __init__(self, values: np.ndarray, base: int = GOLDEN_RATIO_64):
        self._powers = np.cumprod(np.full(len(values) + 1, base, np.uint64))
        inverses = np.cumprod(np.full(len(values), pow(base, -1, 2**64), np.uint64))
        self._sums = np.cumulative_sum(values * inverses, include_initial=True)

    def between(self, firsts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The hash of each run ``values[first:end]``, in constant time whatever its length."""
        return (self._sums[ends] - self._sums[firsts]) * self._powers[ends]


@dataclass(frozen=True)
class Words:
    """The words of some texts, numbered throughout.

    Word ``w`` is ``data[starts[w]:ends[w]]``. Text ``t`` is ``data[offsets[t]:offsets[t + 1]]``
    and has the words from ``bounds[t]`` up to ``bounds[t + 1]``.
    """

    data: bytes
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, word_bytes: bytes = NON_WHITESPACE_MASK) -> "Words":
        """Words are the longest runs of bytes that ``word_bytes`` flags."""
        data, offsets = to_byte_buffer(texts)
        inside = np.frombuffer(data.translate(word_bytes), bool)
        joined = np.zeros(len(data) + 1, bool)
        joined[1:-1] = inside[:-1] & inside[1:]
        joined[offsets] = False
        starts = np.flatnonzero(inside & ~joined[:-1])
        ends = np.flatnonzero(inside & ~joined[1:]) + 1
        return cls(data, offsets, starts, ends, np.searchsorted(starts, offsets))

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, summed over its blocks of eight bytes."""
        blocks = (self.ends - self.starts + 7) >> 3
        word, place = expand_group_indices(blocks)
        at = self.starts[word] + 8 * place
        remaining = (self.ends[word] - at).view(np.uint64)
        octets = np.ndarray(len(self.data), "<u8", self.data + bytes(8), strides=(1,))
        own_bytes = octets[at] << (64 - 8 * np.minimum(remaining, 8))
        sums = np.cumulative_sum(
            mix64(own_bytes + remaining * GOLDEN_RATIO_64), include_initial=True
        )
        return np.diff(sums[counts_to_offsets(blocks)])

    def windows(
        self, width: int, or_whole: bool = False
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The text, first word and end of every run of ``width`` words within a text.

        With ``or_whole``, a text of fewer words, but not none, is one window.
        """
        fewest = np.minimum(self.counts, int(or_whole))
        text, place = expand_group_indices(np.maximum(self.counts - width + 1, fewest))
        first = self.bounds[text] + place
        return text, first, np.minimum(first + width, self.bounds[text + 1])
