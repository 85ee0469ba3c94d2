"""Utilities for merging word spans and removing them from texts.

A span is a struct of ``start`` and ``end``: a half-open range of zero-based word indices in a text.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, coalesce, get, lit, struct, zip_with

from tallyhouse.llm.texts import (
    NON_WHITESPACE_MASK,
    Words,
    to_string_array,
    make_text_udf,
)


def merge_spans(starts: Column, ends: Column) -> Column:
    """Merge overlapping or adjacent intervals into sorted, disjoint spans.

    Both arguments are array columns, sorted independently. There is a gap before the n-th start
    if and only if the n - 1 smallest ends are all less than it.
    """
    merged_starts = F.filter(
        starts, lambda pos, i: coalesce(pos > get(ends, i - 1), lit(True))
    )
    merged_ends = F.filter(
        ends, lambda pos, i: coalesce(pos < get(starts, i + 1), lit(True))
    )
    return zip_with(
        merged_starts,
        merged_ends,
        lambda start, end: struct(start.alias("start"), end.alias("end")),
    )


def count_covered_words(spans: Column) -> Column:
    """Return the total number of words covered by disjoint spans."""
    zero = lit(0).cast("bigint")
    return aggregate(
        spans, zero, lambda total, span: total + span["end"] - span["start"]
    )


def remove_spans(
    text: Column, spans: Column, word_mask: bytes = NON_WHITESPACE_MASK
) -> Column:
    """Return a struct of the original word count ``n_words`` and the ``text`` without the spans.

    Spans must be sorted and disjoint. The separators after each span's last word are removed with
    it; all other formatting is preserved.
    """

    def remove_from_batch(texts: pa.Array, span_lists: pa.ListArray) -> dict:
        words = Words.of(texts, word_mask)
        row_idx = np.repeat(
            np.arange(len(texts)), span_lists.value_lengths().fill_null(0).to_numpy()
        )

        def to_byte_offsets(field: str) -> np.ndarray:
            word_idx = (
                words.bounds[row_idx] + span_lists.flatten().field(field).to_numpy()
            )
            starts = np.append(words.starts, len(words.data))
            return np.minimum(
                starts.take(word_idx, mode="clip"), words.offsets[row_idx + 1]
            )

        byte_starts = to_byte_offsets("start")
        byte_ends = to_byte_offsets("end")
        kept_ranges = zip([0, *byte_ends], [*byte_starts, len(words.data)], strict=True)
        removed_bytes = np.cumulative_sum(byte_ends - byte_starts, include_initial=True)
        offsets = (
            words.offsets
            - removed_bytes[np.searchsorted(row_idx, np.arange(len(texts) + 1))]
        )
        cleaned = to_string_array(
            b"".join(words.data[start:end] for start, end in kept_ranges), offsets
        )
        return {"n_words": words.counts, "text": cleaned}

    return make_text_udf(remove_from_batch, "n_words bigint, text string")(text, spans)
