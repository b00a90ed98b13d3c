"""Storage layout and I/O for the batch jobs' tables, reports, exports and models."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.dates import date_literal, month_start
from tillroll.models.training import load_model, save_model
from tillroll.operators.star_schema import FACT_SCHEMA
from tillroll.sources import files
from tillroll.sources.csv_exports import export_csv
from tillroll.sources.tables import is_complete, read_table, write_table

log = logging.getLogger(__name__)

# Tables are named after the job or query that defines their rows.
RAW_LINES = "tables/raw_transactions"
QUARANTINE = "tables/rejected_workbooks"
FACTS = "tables/fact_orders"
CUSTOMERS = "tables/dim_customer"
PRODUCTS = "tables/dim_product"
RETENTION = "tables/cohort_retention_job"
CUTOFF = "tables/cutoff"
RFM = "tables/rfm_features_job"
SEGMENTS = "tables/rfm_segmentation_job"
LABELS = "tables/holdout_labels_job"
PREDICTIONS = "tables/lifetime_value_job"
FORWARD_PREDICTIONS = "tables/forward_clv_scoring"
MARKETING_MASTER = "tables/campaign_export_job"
COHORT_SKETCHES = "tables/cohort_sketches"
PROPOSED_ASSIGNMENTS = "tables/rule_change_job"
OFFERS = "tables/cross_sell_job"
CORRECTED_VALUES = "tables/clv_correction_job"

CHURN_MODEL = "models/churn"
SPEND_MODEL = "models/spend"
CORRECTION_MODEL = "models/correction"

LOGGED_REPORT_ROWS = 15

# An empty partitioned table has no data files to infer its schema from.
_DECLARED_SCHEMAS = {FACTS: f"{FACT_SCHEMA}, invoice_month date"}


@dataclass(frozen=True)
class Warehouse:
    """A root directory on any file system that Spark can write to. All writes overwrite existing data."""

    spark: SparkSession
    root: str

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    def has(self, name: str) -> bool:
        """Return whether a table or model has been fully written."""
        return is_complete(self.spark, self.path(name))

    def read(self, table: str) -> DataFrame:
        return read_table(self.spark, self.path(table), _DECLARED_SCHEMAS.get(table))

    def write(self, table: str, df: DataFrame) -> DataFrame:
        """Write ``df`` to ``table`` and return a DataFrame that reads it back."""
        write_table(df, self.path(table))
        return read_table(self.spark, self.path(table), df.schema)

    def write_facts(self, facts: DataFrame) -> None:
        """Write the fact table partitioned by invoice month, so that jobs on recent sales can prune partitions.

        Without the rebalance, every task would write a small file for every month. Adaptive query execution
        still splits a large month across tasks.
        """
        rebalanced = facts.withColumn("invoice_month", month_start("invoice_ts")).hint(
            "rebalance", "invoice_month"
        )
        write_table(rebalanced, self.path(FACTS), ["invoice_month"])

    def read_facts(self, months_from: date | None = None) -> DataFrame:
        """Read the fact table, optionally only the partitions from the month of ``months_from`` onward."""
        facts = self.read(FACTS)
        if months_from is not None:
            facts = facts.where(
                F.col("invoice_month") >= month_start(date_literal(months_from))
            )
        return facts.drop("invoice_month")

    def latest_fact_month(self) -> date | None:
        """Return the latest month in the fact table, using only the partition directory names."""
        partitions = files.find(self.spark, self.path(FACTS), "invoice_month=[0-9]*")
        return max(
            (
                date.fromisoformat(name.removeprefix("invoice_month="))
                for (name,) in partitions
            ),
            default=None,
        )

    def export(
        self, name: str, df: DataFrame, order_by: Sequence[Column | str] = ()
    ) -> None:
        export_csv(df, self.path(f"exports/{name}"), order_by)

    def report(self, name: str, df: DataFrame) -> DataFrame:
        """Write a report as a table under ``reports`` and log its first rows."""
        report_df = self.write(f"reports/{name}", df)
        if log.isEnabledFor(logging.INFO):
            log.info(
                "%s\n%s",
                name,
                report_df.limit(LOGGED_REPORT_ROWS).toPandas().to_string(index=False),
            )
        return report_df

    def save_model(self, name: str, model: PipelineModel) -> None:
        save_model(self.spark, model, self.path(name))

    def load_model(self, name: str) -> PipelineModel:
        return load_model(self.spark, self.path(name))
