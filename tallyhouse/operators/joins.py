"""Joins that keep partitions balanced when the join key is skewed."""

import json
import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    from_json,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    xxhash64,
)
from pyspark.sql.types import NumericType

from tallyhouse.runtime import checkpoint, collect_bounded

BROADCAST_BYTES = 32 * 1024 * 1024
BYTES_PER_FIELD = 16
ROWS_PER_SALT = 50_000
# Keys are counted in this many hash buckets, so skew detection needs only a minimal shuffle.
KEY_BUCKETS = 8_192


@dataclass(frozen=True)
class Lookup:
    """A materialized lookup table and whether its measured size is small enough to broadcast."""

    rows: DataFrame
    is_small: bool

    @classmethod
    def of(cls, rows: DataFrame) -> "Lookup":
        """Checkpoint and measure ``rows``. Planner estimates are unreliable after aggregation."""
        rows = checkpoint(rows)
        size_bytes = rows.agg(F.sum(_estimate_row_bytes(rows))).first()[0] or 0
        return cls(rows, size_bytes <= BROADCAST_BYTES)

    def view(self, transform: Callable[[DataFrame], DataFrame]) -> "Lookup":
        """Apply ``transform`` without measuring again; it should roughly preserve the size."""
        return Lookup(transform(self.rows), self.is_small)


def _estimate_row_bytes(rows: DataFrame) -> Column:
    byte_lengths = [
        coalesce(octet_length(col(field.name).cast("string")), lit(0))
        for field in rows.schema
        if not isinstance(field.dataType, NumericType)
    ]
    return sum(byte_lengths, lit(BYTES_PER_FIELD * len(rows.columns)))


def join_lookup(
    rows: DataFrame, lookup: Lookup, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Use a broadcast join if the lookup is small, and a salted shuffle join otherwise."""
    if lookup.is_small:
        return rows.join(broadcast(lookup.rows), list(on), how)
    return join_salted(rows, lookup.rows, on, how)


def _key_hash(rows: DataFrame, keys: Sequence[str]) -> Column:
    """Hash the keys, cast to their types in ``rows`` so both sides of a join hash identically."""
    return xxhash64(*(col(key).try_cast(rows.schema[key].dataType) for key in keys))


def compute_skew_threshold(total_rows: int) -> float:
    """Return the row count above which one of the ``KEY_BUCKETS`` is considered skewed."""
    return max(ROWS_PER_SALT, 2 * total_rows / KEY_BUCKETS)


def join_salted(
    rows: DataFrame, other: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run an inner or left-sided join, salting the skewed keys of ``rows`` across several tasks.

    Only the rows of ``other`` in skewed buckets are replicated. The salt is a hash of the row
    rather than a random number, so a retried task sends every row to the same partition.
    """
    bucket = pmod(_key_hash(rows, on), lit(KEY_BUCKETS))
    bucket_sizes = dict(
        collect_bounded(rows.groupBy(bucket).count(), KEY_BUCKETS, "buckets")
    )
    skew_threshold = compute_skew_threshold(sum(bucket_sizes.values()))
    if all(size <= skew_threshold for size in bucket_sizes.values()):
        return rows.join(other, list(on), how)

    salts_per_bucket = [
        math.ceil(bucket_sizes.get(bucket_id, 1) / skew_threshold)
        for bucket_id in range(KEY_BUCKETS)
    ]
    num_salts = from_json(lit(json.dumps(salts_per_bucket)), "array<bigint>")[
        bucket.cast("int")
    ]
    salted_df = rows.withColumn("_salt", pmod(xxhash64(*rows.columns), num_salts))
    replicated_df = other.withColumn("_salt", explode(sequence(lit(0), num_salts - 1)))
    return salted_df.join(replicated_df, [*on, "_salt"], how).drop("_salt")


def prefilter_by_key_hash(
    rows: DataFrame, other: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Drop ``rows`` whose keys are definitely not in ``other``, without a shuffle (null-safe).

    Broadcasts one hash per row of ``other``, and returns ``rows`` unfiltered if that would exceed
    the broadcast limit. ``other`` is scanned more than once and should be cheap to read.
    """
    if other.count() * BYTES_PER_FIELD > BROADCAST_BYTES:
        return rows
    key_hash = _key_hash(rows, keys)
    hashes = broadcast(other.select(key_hash.alias("_hash")))
    return rows.join(hashes, key_hash == col("_hash"), "left_semi")


def split_by_key_presence(
    rows: DataFrame, other: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into those definitely not in ``other`` by key, and possible matches.

    Key comparison is null-safe, and only one hash per distinct key is shuffled. Hashes present on
    both sides are broadcast if their measured size allows; otherwise all rows are returned as
    possible matches. ``rows`` should be cheap to read, in which case the possible matches are too.
    """
    key_hash = _key_hash(other, keys)
    left_hashes = rows.select(key_hash.alias("_hash"), lit(0).alias("side"))
    shared_hashes = Lookup.of(
        left_hashes.union(other.select(key_hash, lit(1)))
        .groupBy("_hash")
        .agg((F.min("side") < F.max("side")).alias("on_both_sides"))
        .filter("on_both_sides")
        .select("_hash")
    )
    if not shared_hashes.is_small:
        return rows.limit(0), rows
    hashes = broadcast(shared_hashes.rows)
    join_condition = key_hash == col("_hash")
    possible_matches = checkpoint(rows.join(hashes, join_condition, "left_semi"))
    return rows.join(hashes, join_condition, "left_anti"), possible_matches


def not_yet_in(
    arrivals: DataFrame, history: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Anti-join ``arrivals`` against a much larger ``history``, using null-safe key comparison."""
    join_key = struct(*keys)
    existing_keys = prefilter_by_key_hash(
        history.select(*keys), arrivals, keys
    ).distinct()
    return arrivals.join(
        existing_keys.select(join_key.alias("_known")),
        join_key == col("_known"),
        "left_anti",
    )


def combine_single_rows(first: DataFrame, *others: DataFrame) -> DataFrame:
    """Combine the columns of several single-row DataFrames into one row."""
    struct_columns = {
        f"_part{index}": single_row_to_struct(other)
        for index, other in enumerate(others)
    }
    return first.withColumns(struct_columns).select(
        *first.columns, *(f"{name}.*" for name in struct_columns)
    )


def single_row_to_struct(df: DataFrame) -> Column:
    """Return a DataFrame's only row as a struct column, or null if it is empty."""
    return df.select(struct(*df.columns)).scalar()
