"""Validation, deduplication and pricing of raw invoice lines for downstream analysis.

Raw lines have the invoice fields and a unique ``line_id``; the lowest id is the first occurrence.
Strings are not trimmed or normalised, so whitespace and case are significant.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    inline,
    lit,
    struct,
    when,
)

from tallyhouse.functions.lines import (
    INVOICE_FIELDS,
    rejection_reason,
    is_valid_sale,
    total_price,
)
from tallyhouse.operators.grouping import aggregate_near_unique
from tallyhouse.operators.joins import Lookup, join_lookup, prefilter_by_key_hash
from tallyhouse.runtime import checkpoint

# Filter stages in reporting order, each mapped to the rejection reasons it covers.
FILTER_STAGES = {
    "with_customer": ("missing_customer",),
    "not_cancelled": ("cancelled",),
    "clean": ("invalid_amount", "missing_date"),
}


def _aggregate_by_distinct_line(lines: DataFrame, *aggregates: Column) -> DataFrame:
    # Co-locate each invoice's lines so they compress well and can later be aggregated in one task.
    partition_keys = ("customer_id", "invoice_no")
    return aggregate_near_unique(lines, INVOICE_FIELDS, partition_keys, aggregates)


def filter_valid_sales(raw_lines: DataFrame) -> DataFrame:
    """Return the valid sale lines with their ``total_price``, without deduplicating.

    This needs no shuffle. Prefer it to ``clean_sale_lines`` when duplicates cannot affect the
    result: dimensions, baskets, distinct counts, and first or latest values.
    """
    return raw_lines.filter(is_valid_sale()).withColumn("total_price", total_price())


def clean_sale_lines(raw_lines: DataFrame) -> DataFrame:
    """Deduplicate the valid sale lines, keeping the first occurrence, and add ``total_price``.

    Duplicates pass or fail the filters together, so filtering runs first to reduce the shuffle.
    Cancellations are dropped, but the original sale is kept.
    """
    deduplicated = _aggregate_by_distinct_line(
        raw_lines.filter(is_valid_sale()), F.min("line_id").alias("line_id")
    )
    return deduplicated.select(
        "line_id", *INVOICE_FIELDS, total_price().alias("total_price")
    )


def profile_distinct_lines(raw_lines: DataFrame) -> DataFrame:
    """Return each distinct line, valid or not, with first and last id, ``copies`` and ``defect``."""
    return _aggregate_by_distinct_line(
        raw_lines,
        F.min("line_id").alias("line_id"),
        F.max("line_id").alias("last_line_id"),
        F.count("*").alias("copies"),
    ).withColumn("defect", rejection_reason())


def find_duplicate_groups(line_profiles: DataFrame) -> DataFrame:
    """Return the lines that occur more than once, with the number of duplicates cleaning drops."""
    return line_profiles.filter(col("copies") > 1).select(
        col("line_id").alias("first_line_id"),
        "last_line_id",
        (col("copies") - 1).alias("extra_copies"),
    )


def compute_cleaning_funnel(line_profiles: DataFrame) -> DataFrame:
    """Count the rows remaining and removed at each of the five cleaning stages."""
    stage_counts = {
        "raw": coalesce(F.sum("copies"), lit(0)),
        "deduplicated": F.count("*"),
    }
    remaining = stage_counts["deduplicated"]
    for stage, reasons in FILTER_STAGES.items():
        remaining = stage_counts[stage] = remaining - count_if(
            col("defect").isin(*reasons)
        )

    stages = list(stage_counts)
    stage_structs = [
        struct(
            lit(index + 1).alias("stage_no"),
            lit(stage).alias("stage"),
            col(stage).alias("rows_left"),
            (col(stages[max(index - 1, 0)]) - col(stage)).alias("rows_removed"),
        )
        for index, stage in enumerate(stages)
    ]
    counts = line_profiles.agg(
        *(count.alias(stage) for stage, count in stage_counts.items())
    )
    return counts.select(inline(array(*stage_structs)))


def get_rejected_lines(raw_lines: DataFrame) -> DataFrame:
    """Return every raw line that cleaning drops, with the first applicable rejection reason.

    A window over the invoice fields would send all duplicates of a line to one task.
    ``profile_distinct_lines`` already provides the first and last occurrence, so only lines that
    occur three or more times are joined back to the raw data.
    """
    line_key = struct(*INVOICE_FIELDS)
    occurrence_count = col("copies")
    flagged_lines = checkpoint(
        profile_distinct_lines(raw_lines)
        .filter((occurrence_count > 1) | col("defect").isNotNull())
        .select(
            col("line_id").alias("first"),
            col("last_line_id").alias("last"),
            "defect",
            when(occurrence_count > 2, line_key).alias("line"),
        )
    )
    frequent_duplicates = Lookup.of(flagged_lines.filter(col("line").isNotNull()))
    keyed_lines = raw_lines.select("line_id", line_key.alias("line"))
    if not frequent_duplicates.is_small:
        keyed_lines = prefilter_by_key_hash(
            keyed_lines, frequent_duplicates.rows, ["line"]
        )
    middle_duplicates = (
        join_lookup(keyed_lines, frequent_duplicates, ["line"])
        .filter("first < line_id AND line_id < last")
        .select("line_id", "first")
    )
    duplicates = middle_duplicates.union(
        flagged_lines.filter("first < last").select("last", "first")
    ).select(
        "line_id", lit("duplicate").alias("reason"), col("first").alias("duplicate_of")
    )
    invalid_lines = flagged_lines.filter(col("defect").isNotNull())
    return duplicates.union(invalid_lines.select("first", "defect", lit(None)))
