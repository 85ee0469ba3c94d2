"""Exact deduplication that avoids skew when one text dominates the corpus.

Duplicates are aggregated in three stages, all with built-in functions:

1. within each task, by Spark's partial aggregation, before the shuffle;
2. across tasks, by digest and salt, which spreads a hot key over many tasks;
3. across salts, using only the top-ranked row of each salt bucket.

The full text is part of the grouping key at every stage. The digest only speeds up comparing
different texts, so a hash collision never merges them.
"""

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    coalesce,
    col,
    collect_list,
    concat,
    inline,
    lit,
    max_by,
    pmod,
    sha2,
    size,
    struct,
    substring,
    to_json,
    xxhash64,
)

MIN_SALTS = 16
# Use enough salts to keep each salted group near this size even if all texts are identical.
ROWS_PER_SALT = 250_000


def sha256(text: Column) -> Column:
    """Return the SHA-256 digest of the text's UTF-8 bytes as lowercase hex."""
    return sha2(text, 256)


def _aggregate_by_salted_text(
    documents: DataFrame,
    payload: Column,
    agg_expr: Column,
    digest_fn: Callable[[Column], Column],
) -> DataFrame:
    """Run stages 1 and 2: group by text and salt, and aggregate ``payload`` with ``agg_expr``."""
    num_salts = max(MIN_SALTS, math.ceil(documents.count() / ROWS_PER_SALT))
    content = coalesce("text", lit(""))
    keyed = documents.select(
        digest_fn(content).alias("digest"),
        pmod(xxhash64("doc_id"), lit(num_salts)).alias("salt"),
        content.alias("content"),
        payload.alias("payload"),
    )
    return keyed.groupBy("digest", "salt", "content").agg(agg_expr)


def find_exact_duplicates(
    documents: DataFrame, digest_fn: Callable[[Column], Column] = sha256
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and the text ``digest`` per row.

    Texts must be identical to match, and null is treated as empty. Each duplicate group keeps its
    largest id; null ids rank lowest. Repeated rows all count toward ``group_size`` and get the
    same result.
    """
    members = collect_list("payload").alias("members")
    salted = _aggregate_by_salted_text(documents, struct("doc_id"), members, digest_fn)
    # Key each salted group by its max id. The content hash separates texts that share an id.
    max_id = array_max("members")["doc_id"]
    salted = salted.withColumn(
        "group", struct(max_id.alias("winner"), xxhash64("content"))
    )

    text_window = Window.partitionBy("digest", "content")
    group_stats = salted.select(
        "digest", "content", "group", size("members").alias("size")
    ).select(
        "group",
        F.max("group.winner").over(text_window).alias("keep_id"),
        F.sum("size").over(text_window).alias("group_size"),
    )
    joined = salted.select("group", "digest", "members").join(group_stats, "group")
    return joined.select(inline("members"), "keep_id", "group_size", "digest").select(
        "doc_id",
        "keep_id",
        "group_size",
        col("doc_id").eqNullSafe(col("keep_id")).alias("kept"),
        "digest",
    )


def drop_exact_duplicates(
    documents: DataFrame, digest_fn: Callable[[Column], Column] = sha256
) -> DataFrame:
    """Return exactly one unchanged row per distinct text, the one ``find_exact_duplicates`` keeps.

    Ties on text and id are broken by the JSON representation of the other columns.
    """
    # Shuffle the text only once, as the grouping key. The payload just records whether it was null.
    payload = struct("*").withField("text", substring("text", 1, 0))
    max_payload = max_by("payload", struct("payload.doc_id", to_json("payload"))).alias(
        "payload"
    )
    deduped = (
        _aggregate_by_salted_text(documents, payload, max_payload, digest_fn)
        .groupBy("digest", "content")
        .agg(max_payload)
    )
    restored_row = col("payload").withField("text", concat("payload.text", "content"))
    return deduped.select(restored_row.alias("row")).select("row.*")
