"""Streaming jobs whose results are independent of arrival order, micro-batch boundaries and restarts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tillroll.functions.campaigns import (
    CAMPAIGN_THRESHOLD,
    LIST_THRESHOLD,
    campaign,
    on_winback_list,
)
from tillroll.functions.dates import month_start
from tillroll.functions.lines import is_sale, line_total
from tillroll.functions.numbers import round_to_cents
from tillroll.incremental.cohorts import COUNTS_SCHEMA, compute_count_changes
from tillroll.operators.cohorts import CELL_KEYS
from tillroll.operators.scores import LIVE_MODEL, get_latest_clv
from tillroll.operators.star_schema import (
    FACT_SCHEMA,
    build_audit_checks,
    fact_orders,
    union_batches,
)
from tillroll.schemas import INVOICE_LINE_SCHEMA
from tillroll.sources import workbooks
from tillroll.sources.commits import AppendTable
from tillroll.streaming.base import StreamJob, UpsertJob, deduplicate_stream


class WorkbookStream(StreamJob):
    """Append the lines of each uploaded workbook to the raw table, and quarantine rejected files."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        sheets: Sequence[str] = workbooks.YEARLY_SHEETS,
    ):
        super().__init__(spark, folder)
        self._sheets = sheets
        self._lines = AppendTable(
            spark,
            f"{folder}/lines",
            f"workbook_id bigint, sheet string, {INVOICE_LINE_SCHEMA}",
        )
        self._quarantine = AppendTable(
            spark, f"{folder}/quarantine", workbooks.LOAD_STATUS_SCHEMA
        )

    def writer(self, source_df: DataFrame) -> DataStreamWriter:
        return source_df.writeStream.foreachBatch(self._load)

    def read(self) -> DataFrame:
        return self._lines.read()

    def rejected(self) -> DataFrame:
        return self._quarantine.read()

    def _load(self, batch_df: DataFrame, batch_id: int) -> None:
        decoded_df = workbooks.decode_workbooks(batch_df, self._sheets).persist()
        try:
            self._quarantine.append(workbooks.rejected_workbooks(decoded_df), batch_id)
            self._lines.append(workbooks.get_invoice_lines(decoded_df), batch_id)
        finally:
            decoded_df.unpersist()


class FactStream(StreamJob):
    """Clean the at-least-once line feed into a fact table deduplicated by ``line_id``."""

    def writer(self, source_df: DataFrame) -> DataStreamWriter:
        facts_df = deduplicate_stream(
            fact_orders(source_df, keep=["line_id"]), ["line_id"]
        )
        return facts_df.writeStream.format("parquet").option(
            "path", f"{self.folder}/table"
        )

    def read(self) -> DataFrame:
        return self.spark.read.schema(f"line_id bigint, {FACT_SCHEMA}").parquet(
            f"{self.folder}/table"
        )


class QualityAuditStream(UpsertJob):
    """Audit the line feed by sent date: total delivered rows, plus data quality counts over deduplicated lines."""

    schema = (
        "sent_date date, delivered_rows bigint, total_raw_rows bigint, "
        "missing_customer_rows bigint, cancelled_rows bigint, valid_sales_rows bigint"
    )
    key = ("sent_date",)

    def updates(self, source_df: DataFrame) -> DataFrame:
        checks = build_audit_checks()
        flagged_df = source_df.withColumns(
            {"sent_date": F.to_date("sent_ts"), **checks}
        )
        delivered_df = flagged_df.select(
            "sent_date", F.lit(True).alias("delivered_rows")
        )
        deduplicated_df = deduplicate_stream(
            flagged_df.select("line_id", "sent_date", *checks), ["line_id"]
        )
        count_exprs = [
            F.count_if(name).alias(name) for name in ("delivered_rows", *checks)
        ]
        return (
            union_batches(delivered_df, deduplicated_df)
            .groupBy("sent_date")
            .agg(*count_exprs)
        )


class CustomerTotalsStream(UpsertJob):
    """Maintain each customer's first and last purchase time, order count and total spend.

    Each invoice has its own deduplication state key, and only its first occurrence counts as an order.
    No state row holds a set, so even the largest customer's state is distributed across all partitions.
    """

    schema = (
        "customer_id bigint, first_purchase_ts timestamp_ntz, last_purchase_ts timestamp_ntz, "
        "frequency bigint, monetary double"
    )
    key = ("customer_id",)

    def updates(self, source_df: DataFrame) -> DataFrame:
        sales_df = _filter_timestamped_sales(source_df)
        amounts_df = sales_df.select(
            "customer_id", "invoice_ts", line_total().alias("total_price")
        )
        orders_df = sales_df.select("customer_id", "invoice").dropna()
        return (
            union_batches(amounts_df, deduplicate_stream(orders_df, orders_df.columns))
            .groupBy("customer_id")
            .agg(
                F.min("invoice_ts").alias("first_purchase_ts"),
                F.max("invoice_ts").alias("last_purchase_ts"),
                F.count("invoice").alias("frequency"),
                round_to_cents(F.sum("total_price")).alias("monetary"),
            )
        )


class CohortStream(UpsertJob):
    """Maintain cohort counts over streaming lines, reassigning a customer when an earlier purchase arrives late.

    A customer's state lists their active months and the batch in which each first appeared. That is enough to
    decrement their old cohort cells and increment the new ones, so a batch never reads unaffected customers' history.
    """

    schema = COUNTS_SCHEMA
    key = CELL_KEYS

    def updates(self, source_df: DataFrame) -> DataFrame:
        # In a streaming query this is the micro-batch timestamp, which is stable across retries.
        batch_ts = F.current_timestamp()
        months_df = _filter_timestamped_sales(source_df).select(
            "customer_id", month_start("invoice_ts").alias("month")
        )
        new_months_df = deduplicate_stream(months_df, months_df.columns).withColumn(
            "batch", batch_ts
        )
        state_df = new_months_df.groupBy("customer_id").agg(
            F.collect_list(F.struct("month", "batch")).alias("months")
        )
        return state_df.select("customer_id", F.inline("months")).withColumn(
            "is_new", F.col("batch") == batch_ts
        )

    def rows_to_upsert(self, updates_df: DataFrame) -> DataFrame:
        return compute_count_changes(self.table, updates_df)


class CampaignStream(UpsertJob):
    """Reassign the campaign and win-back membership of segmented customers as new scores arrive."""

    schema = (
        "customer_id bigint, persona string, score_id bigint, predicted_clv double, "
        "campaign string, on_winback_list boolean"
    )
    key = ("customer_id",)

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        segments_df: DataFrame,
        model: str = LIVE_MODEL,
        campaign_threshold: float = CAMPAIGN_THRESHOLD,
        list_threshold: float = LIST_THRESHOLD,
    ):
        super().__init__(spark, folder)
        self._personas = segments_df.select("customer_id", "persona")
        self._model = model
        self._decisions = {
            "campaign": campaign(campaign_threshold),
            "on_winback_list": on_winback_list(list_threshold),
        }

    def updates(self, source_df: DataFrame) -> DataFrame:
        return (
            get_latest_clv(source_df, self._model)
            .join(self._personas, "customer_id")
            .withColumns(self._decisions)
        )


def _filter_timestamped_sales(lines: DataFrame) -> DataFrame:
    return lines.filter(is_sale() & F.col("invoice_ts").isNotNull())
