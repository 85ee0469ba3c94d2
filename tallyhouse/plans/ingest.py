"""Ingest CSV export lines into a typed table, quarantining invalid records."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, when

from tallyhouse.functions.lines import INVOICE_FIELDS, rejection_reason, is_valid_sale
from tallyhouse.operators.exports import DEFAULT_FORMAT, ExportFormat, parse_exports
from tallyhouse.sources.stores import TableStore

QUARANTINE_DDL = "record_id bigint, file_name string, raw_line string, reason string"


class UnusableInputError(ValueError):
    """Raised when the exports contain no valid sales, so loading them would empty the warehouse."""


@dataclass(frozen=True)
class IngestResult:
    """Parsed records with a ``status`` of 'accepted' or 'quarantined'."""

    records: DataFrame

    @property
    def accepted(self) -> DataFrame:
        """The successfully parsed records, including duplicates."""
        accepted_df = self.records.filter(col("status") == "accepted")
        return accepted_df.select("record_id", "file_name", *INVOICE_FIELDS)

    @property
    def quarantined(self) -> DataFrame:
        """The rejected records, with their source file, raw text and rejection reason."""
        quarantined_df = self.records.filter(col("status") == "quarantined")
        return quarantined_df.select("record_id", "file_name", "raw_line", "reason")

    @property
    def raw_lines(self) -> DataFrame:
        """The accepted records in the schema that the cleaning step expects."""
        return self.accepted.select(col("record_id").alias("line_id"), *INVOICE_FIELDS)

    def require_clean_lines(self) -> None:
        """Raise ``UnusableInputError`` with counts per rejection reason if no sale is valid."""
        if self.accepted.filter(is_valid_sale()).isEmpty():
            reason_counts = (
                self.records.groupBy(coalesce("reason", rejection_reason()))
                .count()
                .collect()
            )
            reason_summary = ", ".join(
                f"{count} {reason}" for reason, count in sorted(reason_counts)
            )
            raise UnusableInputError(
                f"The exports hold no clean line ({reason_summary or 'no records'}); nothing was loaded."
            )


def parse_and_validate_records(
    export_lines: DataFrame, export_format: ExportFormat = DEFAULT_FORMAT
) -> DataFrame:
    """Parse records and add their ``status``. Only rejected records keep their raw text."""
    is_rejected = col("reason").isNotNull()
    return parse_exports(export_lines, export_format).withColumns(
        {
            "raw_line": when(is_rejected, col("raw_line")),
            "status": when(is_rejected, "quarantined").otherwise("accepted"),
        }
    )


def ingest_exports(
    export_lines: DataFrame,
    staging: TableStore,
    export_format: ExportFormat = DEFAULT_FORMAT,
) -> IngestResult:
    """Write records to staging partitioned by ``status``, so each is parsed only once."""
    return IngestResult(
        staging.write(
            "exports",
            parse_and_validate_records(export_lines, export_format),
            ["status"],
        )
    )
