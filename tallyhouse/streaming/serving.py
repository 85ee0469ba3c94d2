"""Streaming jobs that apply batch-trained models to incoming invoices and lookup requests."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    explode,
    inline,
    lit,
    pmod,
    struct,
)
from pyspark.sql.streaming import DataStreamWriter

from tallyhouse.functions.lines import is_valid_sale
from tallyhouse.operators.baskets import get_item_lines, collect_items_by_owner
from tallyhouse.operators.features import RFM_COLUMNS
from tallyhouse.operators.joins import Lookup, join_lookup
from tallyhouse.operators.recommendations import Recommender
from tallyhouse.operators.rules import get_rule_items
from tallyhouse.runtime import checkpoint
from tallyhouse.sources.tables import SCHEMAS
from tallyhouse.streaming.job import StreamJob, pre_deduplicate

PROFILE_COLUMNS = (*RFM_COLUMNS, "segment_name", "recommendations")
ITEM_SALT_BUCKETS = 64


class BasketCrossSell(StreamJob):
    """Upserts cross-sell recommendations for each invoice in a feed as its lines arrive.

    An invoice's state holds only the items that appear in the rules, so it stays small regardless
    of invoice size. The rules must therefore not change between runs on the same ``folder``.
    """

    def __init__(self, spark: SparkSession, folder: str, rules: DataFrame):
        super().__init__(spark, folder)
        self.recommender = Recommender(rules)
        self.suggestions = self._upserts(
            "suggestions",
            "invoice_no string, offers array<struct<rank: int, item: string, lift: double>>",
            "invoice_no",
        )

    def writers(self, stream_df: DataFrame) -> Mapping[str, DataStreamWriter]:
        items_df = get_item_lines(
            stream_df.filter(is_valid_sale() & col("invoice_no").isNotNull())
        )
        baskets_df = collect_items_by_owner(self._mentioned(items_df), "invoice_no")
        return {
            "baskets": baskets_df.writeStream.outputMode("update").foreachBatch(
                self._suggest
            )
        }

    def _mentioned(self, items_df: DataFrame) -> DataFrame:
        """Filter to the items that appear in the rules.

        Hot keys cannot be detected up front on a stream, so a non-broadcast join salts every key.
        """
        rule_items = get_rule_items(self.recommender.rules)
        if rule_items.is_small:
            return items_df.join(broadcast(rule_items.rows), "item", "left_semi")
        replicated_df = rule_items.rows.withColumn(
            "salt", explode(lit(list(range(ITEM_SALT_BUCKETS))))
        )
        salted_df = items_df.withColumn(
            "salt", pmod(F.hash("line_id"), lit(ITEM_SALT_BUCKETS))
        )
        return salted_df.join(replicated_df, ["item", "salt"], "left_semi")

    def _suggest(self, baskets_df: DataFrame, load_no: int) -> None:
        baskets_df = checkpoint(baskets_df)
        offers_df = (
            self.recommender.for_owners(baskets_df, "invoice_no")
            .groupBy("invoice_no")
            .agg(collect_list(struct("rank", "item", "lift")).alias("offers"))
        )
        # The left join keeps baskets without offers, so the upsert clears their previous offers.
        self.suggestions.write(
            baskets_df.drop("items").join(offers_df, "invoice_no", "left"), load_no
        )

    def result(self) -> DataFrame:
        return self.suggestions.current().select("invoice_no", inline("offers"))


class CustomerLookups(StreamJob):
    """Appends one response per profile lookup request, deduplicating redelivered requests.

    ``profiles_df`` has one row per ``customer_id`` with the ``PROFILE_COLUMNS``. It is scanned on
    every micro-batch, so it should be a materialized table.
    """

    table = "customer_lookups"

    def __init__(self, spark: SparkSession, folder: str, profiles_df: DataFrame):
        super().__init__(spark, folder)
        self.profiles = profiles_df.select("customer_id", *PROFILE_COLUMNS)
        self.answers = self._output(
            "answers",
            f"{SCHEMAS['customer_lookups']}, is_known boolean, recency bigint, frequency bigint,"
            " monetary double, segment_name string, recommendations array<string>",
        )

    def writers(self, stream_df: DataFrame) -> Mapping[str, DataStreamWriter]:
        requests_df = pre_deduplicate(stream_df).dropDuplicates(["lookup_id"])
        return {"answers": requests_df.writeStream.foreachBatch(self._answer)}

    def _answer(self, requests_df: DataFrame, load_no: int) -> None:
        requests_df = checkpoint(requests_df)
        requested_ids = Lookup.of(requests_df.select("customer_id").distinct())
        matched_profiles = Lookup.of(
            join_lookup(
                self.profiles, requested_ids, ["customer_id"], "left_semi"
            ).withColumn("is_known", lit(True))
        )
        responses_df = join_lookup(
            requests_df, matched_profiles, ["customer_id"], "left"
        ).fillna(False, ["is_known"])
        self.answers.write(
            responses_df.select(*requests_df.columns, "is_known", *PROFILE_COLUMNS),
            load_no,
        )

    def result(self) -> DataFrame:
        return self.answers.read().drop("load_no")
