"""Substring deduplication: remove long passages that already occur in an earlier document.

Every fixed-size sliding window of words gets a Rabin-Karp hash. Spark groups windows by hash, and
any occurrence outside the earliest document is a duplicate. Each document's duplicate windows are
merged into maximal spans, which are removed from its text.

There is one window per word, so shuffle volume is reduced in two ways. First, duplicates within a
task's chunk of documents are resolved locally and cached for the next chunk. As in a partial
aggregation, a passage that occurs everywhere is then shuffled for only one document per task.
Second, the remaining windows are packed into arrays, one row per chunk and bucket.

The bucket comes from a second, independent hash. Two distinct windows collide only if both their
bucket and their 64-bit hash match, so the collision probability per window is the bucket size
divided by 2**64. It stays constant as long as the shuffle partition count scales with the corpus.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    inline,
    sort_array,
)

from tallyhouse.llm.lineage import checkpoint_and_release_shuffles
from tallyhouse.llm.spans import merge_spans, remove_spans, count_covered_words
from tallyhouse.llm.texts import (
    SPLITMIX_MULTIPLIERS,
    RollingHash,
    Words,
    to_list_array,
    iter_chunks,
    mix64,
)
from tallyhouse.runtime import SHUFFLE_PARTITIONS_KEY

WINDOW_WORDS = 50
COMBINED_BYTES = 2 * 1024 * 1024
BUCKETS_PER_PARTITION = 8
# Unresolved windows leave ``end`` empty; locally resolved duplicate spans leave ``hash`` empty.
PACKET = "bucket int, hash array<bigint>, doc_id array<bigint>, start array<int>, end array<int>"
_PACKED_TYPES = {
    "hash": np.int64,
    "doc_id": np.int64,
    "start": np.int32,
    "end": np.int32,
}


def _pack_by_bucket(bucket: np.ndarray, **columns: np.ndarray) -> pa.RecordBatch:
    """Pack the columns into arrays, one row per bucket. Omitted columns become empty arrays."""
    order = np.argsort(bucket, kind="stable")
    bucket_starts = np.flatnonzero(np.diff(bucket[order], prepend=-1))
    offsets = np.append(bucket_starts, len(bucket))
    packed = {
        name: (
            to_list_array(columns[name][order].astype(dtype), offsets)
            if name in columns
            else to_list_array(np.empty(0, dtype), np.zeros_like(offsets))
        )
        for name, dtype in _PACKED_TYPES.items()
    }
    return pa.record_batch({"bucket": bucket[order[bucket_starts]], **packed})


class _RepeatedWindowCache:
    """A cache of the windows duplicated in a task's previous chunk, with their earliest doc ids.

    A window is evicted as soon as a chunk does not repeat it, so the cache size is bounded by the
    number of windows in one chunk.
    """

    def __init__(self):
        self._known = (
            np.empty(0, np.uint64),
            np.empty(0, np.int32),
            np.empty(0, np.int64),
        )

    def among(
        self, hashes: np.ndarray, bucket: np.ndarray, doc_id: np.ndarray
    ) -> np.ndarray:
        """Flag the windows known to occur in a document with a smaller id, and update the cache."""
        num_cached = len(self._known[0])
        pairs = zip(self._known, (hashes, bucket, doc_id), strict=True)
        hashes, bucket, doc_id = map(np.concatenate, pairs)
        _, unique_idx, inverse = np.unique(
            hashes, return_index=True, return_inverse=True
        )
        first_idx = unique_idx[inverse]
        is_duplicate = (doc_id[first_idx] < doc_id) & (bucket[first_idx] == bucket)
        cache_idx = np.unique(first_idx[is_duplicate])
        self._known = hashes[cache_idx], bucket[cache_idx], doc_id[cache_idx]
        return is_duplicate[num_cached:]


def _hash_windows(texts: pa.Array, width: int, buckets: int) -> tuple[np.ndarray, ...]:
    """Return the text index, start position, hash and bucket of every window."""
    words = Words.of(texts)
    text_idx, starts, ends = words.windows(width)
    word_hashes = words.hashes()
    hashes = RollingHash(word_hashes).between(starts, ends)
    bucket_hashes = RollingHash(
        mix64(word_hashes), base=SPLITMIX_MULTIPLIERS[1]
    ).between(starts, ends)
    bucket = ((bucket_hashes >> 32) % buckets).astype(np.int32)
    return text_idx, starts - words.bounds[text_idx], hashes, bucket


def _iter_bucket_batches(
    chunk: pa.RecordBatch, width: int, buckets: int, cache: _RepeatedWindowCache
) -> Iterator[pa.RecordBatch]:
    text_idx, start, hashes, bucket = _hash_windows(chunk["text"], width, buckets)
    doc_id = chunk["doc_id"].to_numpy()[text_idx]
    is_duplicate = cache.among(hashes, bucket, doc_id)
    unresolved = np.flatnonzero(~is_duplicate)
    yield _pack_by_bucket(
        bucket[unresolved],
        hash=hashes[unresolved],
        doc_id=doc_id[unresolved],
        start=start[unresolved],
    )

    continues_span = np.zeros(len(is_duplicate) + 1, bool)
    continues_span[1:-1] = (
        is_duplicate[1:] & is_duplicate[:-1] & (text_idx[1:] == text_idx[:-1])
    )
    is_start = is_duplicate & ~continues_span[:-1]
    is_end = is_duplicate & ~continues_span[1:]
    yield _pack_by_bucket(
        bucket[is_start],
        doc_id=doc_id[is_start],
        start=start[is_start],
        end=start[is_end] + width,
    )


def task_packets(
    batches: Iterable[pa.RecordBatch], width: int, buckets: int, chunk_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield unresolved windows and locally resolved duplicate spans for documents sorted by id."""
    cache = _RepeatedWindowCache()
    for batch in batches:
        for rows in iter_chunks(batch["text"], chunk_bytes):
            yield from _iter_bucket_batches(batch[rows], width, buckets, cache)


def find_duplicate_spans(documents: DataFrame, width: int = WINDOW_WORDS) -> DataFrame:
    """Return ``doc_id`` and the maximal duplicate ``spans`` for each document that has any."""
    buckets = BUCKETS_PER_PARTITION * int(
        documents.sparkSession.conf.get(SHUFFLE_PARTITIONS_KEY)
    )
    pack_partition = partial(
        task_packets, width=width, buckets=buckets, chunk_bytes=COMBINED_BYTES
    )

    # Sorting also keeps chunk boundaries deterministic across task retries.
    sorted_df = (
        documents.select("doc_id", "text")
        .dropna()
        .sortWithinPartitions("doc_id", "text")
    )
    packed_df = sorted_df.mapInArrow(pack_partition, PACKET).repartition("bucket")
    windows_df = packed_df.select("bucket", inline(arrays_zip(*_PACKED_TYPES)))
    min_doc_id = F.min("doc_id").over(Window.partitionBy("hash", "bucket"))
    duplicates_df = windows_df.withColumn("earliest", min_doc_id).filter(
        col("hash").isNull() | (col("doc_id") > col("earliest"))
    )
    bounds_df = duplicates_df.groupBy("doc_id").agg(
        sort_array(collect_list("start")).alias("starts"),
        sort_array(collect_list(coalesce("end", col("start") + width))).alias("ends"),
    )
    return bounds_df.select(
        "doc_id", merge_spans(col("starts"), col("ends")).alias("spans")
    )


def remove_duplicate_spans(
    documents: DataFrame, width: int = WINDOW_WORDS
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_removed``, ``spans`` and the remaining ``text`` per row.

    Words are split on ASCII whitespace and compared without normalization. A word is removed if it
    is in a window of ``width`` words that also occurs in a document with a smaller id. Windows are
    matched against the original input, so the earliest occurrence is always kept, as are repeats
    within that document.

    Null texts are returned as empty strings. Rows with a null id are excluded from matching: they
    are not deduplicated and cause no removals from other rows. Rows with the same id are treated
    as one document and get the same spans.
    """
    spans_df = checkpoint_and_release_shuffles(find_duplicate_spans(documents, width))
    joined_df = documents.select("doc_id", "text").join(spans_df, "doc_id", "left")
    joined_df = joined_df.withColumn("spans", coalesce("spans", array()))
    return joined_df.withColumn("left", remove_spans(col("text"), col("spans"))).select(
        "doc_id",
        "left.n_words",
        count_covered_words(col("spans")).alias("n_removed"),
        "spans",
        "left.text",
    )
