"""Fact and dimension tables, updated incrementally from feed batches.

Each table is initialised once with ``load`` and then updated with ``merge``, which is idempotent and accepts
batches in any order. The result always matches a full rebuild, and merges never rescan historical invoice lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.incremental.ledger import (
    INITIAL_LOAD_BATCH,
    LineLedger,
    require_initial_load,
)
from tillroll.operators import star_schema
from tillroll.schemas import AMOUNT_TYPE, PRICE_TYPE
from tillroll.sources.commits import KeyedTable


class FactTable:
    """Order facts with the feed's ``line_id``, which is null for rows from the initial load."""

    def __init__(self, spark: SparkSession, path: str):
        self._facts = LineLedger(spark, path, star_schema.FACT_SCHEMA)

    def load(self, lines: DataFrame) -> None:
        self._facts.load(star_schema.fact_orders(lines))

    def merge(self, batch: DataFrame) -> None:
        require_initial_load(self._facts)
        self._facts.merge(star_schema.fact_orders(batch, keep=["line_id"]))

    def read(self) -> DataFrame:
        return self._facts.read()


class CustomerDimension:
    """First acquisition timestamp per customer and country. ``change`` compares each row with the initial load."""

    def __init__(self, spark: SparkSession, path: str):
        schema = "customer_id bigint, country string, first_acquisition_ts timestamp_ntz, change string"
        self._customers = KeyedTable(
            spark, path, schema, key=["customer_id", "country"]
        )

    def load(self, lines: DataFrame) -> None:
        self._customers.upsert(
            star_schema.dim_customer(lines).withColumn("change", F.lit("unchanged")),
            INITIAL_LOAD_BATCH,
        )

    def merge(self, batch: DataFrame) -> None:
        """Upsert the earliest timestamp per key. Duplicates cannot affect a minimum, so line ids are not tracked."""
        require_initial_load(self._customers)
        changed = self._customers.compare(star_schema.dim_customer(batch)).filter(
            "stored IS NULL OR stored.first_acquisition_ts IS DISTINCT FROM "
            "least(stored.first_acquisition_ts, incoming.first_acquisition_ts)"
        )
        change_type = F.expr(
            "if(stored IS NULL OR stored.change = 'inserted', 'inserted', 'updated') AS change"
        )
        self._customers.upsert(
            changed.select("customer_id", "country", "incoming.*", change_type)
        )

    def read(self) -> DataFrame:
        return self._customers.read()


class ProductDimension:
    """Product descriptions and mean prices. Stores exact sums and counts so rounding errors never accumulate."""

    def __init__(self, spark: SparkSession, path: str):
        self._lines = LineLedger(
            spark,
            f"{path}/lines",
            f"stock_code string, description string, price {PRICE_TYPE}",
        )
        schema = f"stock_code string, description string, price_total {AMOUNT_TYPE}, priced_lines bigint"
        self._totals = KeyedTable(spark, f"{path}/totals", schema, key=["stock_code"])

    def load(self, lines: DataFrame) -> None:
        self._totals.upsert(
            star_schema.compute_product_totals(lines), INITIAL_LOAD_BATCH
        )

    def merge(self, batch: DataFrame) -> None:
        """Append the batch's new lines, then apply every pending commit to the totals.

        Both tables share commit numbers, so the next merge recovers from a crash between the two
        writes without double counting.
        """
        require_initial_load(self._totals)
        self._lines.merge(batch)
        for commit in sorted(set(self._lines.commits()) - set(self._totals.commits())):
            deltas = star_schema.compute_product_totals(self._lines.read([commit]))
            partial_totals = self._totals.compare(deltas).selectExpr(
                "stock_code", "inline(array(incoming, stored))"
            )
            self._totals.upsert(
                star_schema.combine_product_totals(partial_totals), commit
            )

    def read(self) -> DataFrame:
        return self._totals.read().select(
            "stock_code", "description", star_schema.mean_unit_price(), "priced_lines"
        )
