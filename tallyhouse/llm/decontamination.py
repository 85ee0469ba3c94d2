"""Detect and remove benchmark contamination in training documents.

The benchmark's word n-grams are broadcast as a hash index. Each task computes the same rolling
hash over its documents and verifies every hash match word by word, so the search never shuffles
texts and hash collisions never cause false positives.

The benchmark's size is computed first. If it is too large for one broadcast, it is split into
shards and the documents are scanned once per shard.
"""

import math
import re
from collections import defaultdict
from collections.abc import Iterator
from functools import cache, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    broadcast,
    col,
    collect_set,
    concat_ws,
    flatten,
    lit,
    octet_length,
    pmod,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tallyhouse.llm.spans import merge_spans, remove_spans, count_covered_words
from tallyhouse.llm.texts import RollingHash, Words, make_text_udf
from tallyhouse.operators.joins import Lookup

NGRAM_SIZE = 10
SHARD_BYTES = 4 * 1024 * 1024
# Words consist of ASCII letters, ASCII digits and any non-ASCII bytes.
WORD_PATTERN = re.compile(rb"[0-9A-Za-z\x80-\xff]+")
WORD_BYTE_MASK = bytes(bool(WORD_PATTERN.match(bytes([byte]))) for byte in range(256))
# The leading bits of a hash index a bitmap prefilter, which rejects most n-grams in one lookup.
FLAG_BITS = 24


def _build_ngram_index(items: pa.Table, width: int) -> dict:
    """Build a hash-sorted index of benchmark n-grams, each with its item and byte offsets."""
    words = Words.of(pc.ascii_lower(items["text"].combine_chunks()), WORD_BYTE_MASK)
    item_indices, starts, ends = words.windows(width, or_whole=True)
    hashes = RollingHash(words.hashes()).between(starts, ends)
    bitmap = np.zeros(2**FLAG_BITS, bool)
    bitmap[hashes >> (64 - FLAG_BITS)] = True
    order = np.argsort(hashes)
    entries = np.column_stack(
        [item_indices, words.starts[starts], words.ends[ends - 1]]
    )
    return {
        "widths": np.unique(ends - starts).tolist(),
        "flags": np.packbits(bitmap, bitorder="little"),
        "hashes": hashes[order],
        "entries": entries[order].astype(np.int32),
        "data": words.data,
        "item_ids": items["item_id"].to_pylist(),
    }


def _find_hash_matches(
    hashes: np.ndarray, index: dict
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the positions of the ``hashes`` found in the index, and the entry range for each."""
    slots = (hashes >> (64 - FLAG_BITS)).view(np.int64)
    candidates = np.flatnonzero((index["flags"][slots >> 3] >> (slots & 7)) & 1)
    low = np.searchsorted(index["hashes"], hashes[candidates], "left")
    high = np.searchsorted(index["hashes"], hashes[candidates], "right")
    return candidates[low < high], low[low < high], high[low < high]


def _iter_verified_matches(
    words: Words, index: dict
) -> Iterator[tuple[int, int, int, frozenset]]:
    """Yield the row, start, end and item ids of each n-gram that matches an item word for word."""

    @cache
    def find_item_ids(ngram: bytes, low: int, high: int) -> frozenset:
        ngram_words = WORD_PATTERN.findall(ngram)
        return frozenset(
            index["item_ids"][item_index]
            for item_index, start, end in index["entries"][low:high].tolist()
            if WORD_PATTERN.findall(index["data"], start, end) == ngram_words
        )

    rolling_hash = RollingHash(words.hashes())
    for width in index["widths"]:
        rows, starts, ends = words.windows(width)
        matches, lows, highs = _find_hash_matches(
            rolling_hash.between(starts, ends), index
        )
        rows = rows[matches]
        starts = starts[matches]
        ends = ends[matches]
        positions = (
            rows,
            starts - words.bounds[rows],
            words.starts[starts],
            words.ends[ends - 1],
        )
        for row, start, byte_start, byte_end, low, high in np.column_stack(
            [*positions, lows, highs]
        ).tolist():
            if item_ids := find_item_ids(words.data[byte_start:byte_end], low, high):
                yield row, start, start + width, item_ids


def _match_shard(shard: Broadcast) -> Column:
    def match_batch(texts: pa.Array) -> dict:
        words = Words.of(pc.ascii_lower(texts), WORD_BYTE_MASK)
        starts = defaultdict(list)
        ends = defaultdict(list)
        item_id_sets = defaultdict(set)
        for row, start, end, matched_ids in _iter_verified_matches(words, shard.value):
            starts[row].append(start)
            ends[row].append(end)
            item_id_sets[row].add(matched_ids)
        rows = range(len(texts))
        item_ids = [list(set().union(*item_id_sets[row]) - {None}) for row in rows]
        return {
            "n_words": words.counts,
            "starts": pa.array([starts[row] for row in rows], pa.list_(pa.int32())),
            "ends": pa.array([ends[row] for row in rows], pa.list_(pa.int32())),
            "item_ids": pa.array(item_ids, pa.list_(pa.string())),
        }

    schema = (
        "n_words bigint, starts array<int>, ends array<int>, item_ids array<string>"
    )
    return make_text_udf(match_batch, schema)("text")


def _broadcast_benchmark_shards(
    benchmark: DataFrame, width: int, shard_bytes: int
) -> Iterator[Broadcast]:
    items = benchmark.select(col("item_id").cast("string"), "text")
    items = items.dropna(subset="text").distinct()
    total_bytes = (
        items.agg(F.sum(octet_length(concat_ws(" ", "item_id", "text")))).first()[0]
        or 1
    )
    num_shards = math.ceil(total_bytes / shard_bytes)
    for shard_id in range(num_shards):
        shard = items.filter(
            pmod(xxhash64("item_id", "text"), lit(num_shards)) == shard_id
        )
        yield benchmark.sparkSession.sparkContext.broadcast(
            _build_ngram_index(shard.toArrow(), width)
        )


def _document_fingerprint(documents: DataFrame) -> Column:
    """Return a key of id and text hash that distinguishes documents with null or duplicate ids."""
    return struct(documents["doc_id"], xxhash64(documents["text"]).alias("text_hash"))


def _find_overlaps(
    documents: DataFrame, benchmark: DataFrame, width: int, shard_bytes: int
) -> DataFrame:
    shard_matches = (
        documents.select(
            _document_fingerprint(documents).alias("document"),
            _match_shard(shard).alias("hits"),
        )
        for shard in _broadcast_benchmark_shards(benchmark, width, shard_bytes)
    )

    def collect_sorted(field: str) -> Column:
        return sort_array(flatten(collect_set("hits")[field])).alias(field)

    merged = reduce(DataFrame.union, shard_matches).groupBy("document")
    merged = merged.agg(
        F.max("hits.n_words").alias("n_words"),
        *map(collect_sorted, ("starts", "ends", "item_ids")),
    )
    return merged.select(
        "document",
        "n_words",
        merge_spans(col("starts"), col("ends")).alias("spans"),
        array_distinct("item_ids").alias("item_ids"),
    )


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    width: int = NGRAM_SIZE,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_hit``, matched ``spans`` and ``item_ids`` per document.

    ``benchmark`` has ``item_id`` and ``text`` columns. Matching ignores ASCII case and punctuation.
    An n-gram is ``width`` consecutive words of an item, or the whole item if it is shorter.
    ``n_hit`` counts the document's words covered by a matching n-gram. Item ids are distinct,
    sorted strings; an item with a null id still matches but is not listed. Null and empty texts
    have no words, in both the documents and the benchmark.

    Rows with the same id and text produce one result row. A null id is treated like any other id.
    """
    return _find_overlaps(documents, benchmark, width, shard_bytes).select(
        "document.doc_id",
        "n_words",
        count_covered_words(col("spans")).alias("n_hit"),
        "spans",
        "item_ids",
    )


def _find_contaminated_documents(
    documents: DataFrame, benchmark: DataFrame, width: int, shard_bytes: int
) -> DataFrame:
    """Return the documents with matches, with a broadcast hint if the result is small enough."""
    overlaps = _find_overlaps(documents, benchmark, width, shard_bytes)
    contaminated = Lookup.of(
        overlaps.filter(size("spans") > 0).select("document", "spans")
    )
    return broadcast(contaminated.rows) if contaminated.is_small else contaminated.rows


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    width: int = NGRAM_SIZE,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Return the rows with no ``find_contamination`` match, unchanged and including duplicates."""
    contaminated = _find_contaminated_documents(
        documents, benchmark, width, shard_bytes
    )
    return documents.join(
        contaminated,
        _document_fingerprint(documents) == contaminated["document"],
        "left_anti",
    )


def remove_contaminated_spans(
    documents: DataFrame,
    benchmark: DataFrame,
    width: int = NGRAM_SIZE,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Return all rows, with the spans matched by ``find_contamination`` removed from the text."""
    contaminated = _find_contaminated_documents(
        documents, benchmark, width, shard_bytes
    )
    keyed = documents.select(
        _document_fingerprint(documents).alias("document"), struct("*").alias("row")
    )
    contaminated_text = when(col("spans").isNotNull(), col("row.text"))
    cleaned_text = remove_spans(contaminated_text, col("spans"), WORD_BYTE_MASK)["text"]
    text = when(col("spans").isNull(), col("row.text")).otherwise(cleaned_text)
    joined = keyed.join(contaminated, "document", "left")
    return joined.select(col("row").withField("text", text).alias("row")).select(
        "row.*"
    )
