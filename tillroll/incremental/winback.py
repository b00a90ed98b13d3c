"""Sync the CRM's stored win-back list with new predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.functions.campaigns import LIST_THRESHOLD, on_winback_list
from tillroll.session import materialize
from tillroll.sources.commits import DELETED_COLUMN, KeyedTable


class WinbackList:
    """Customers on the win-back list and their predicted CLV."""

    def __init__(
        self, spark: SparkSession, path: str, threshold: float = LIST_THRESHOLD
    ):
        self._threshold = threshold
        self._members = KeyedTable(
            spark, path, "customer_id bigint, predicted_clv double", key=["customer_id"]
        )

    def sync(self, predictions: DataFrame) -> DataFrame:
        """Update the list to match the eligible customers in ``predictions``, writing only the changed rows.

        Returns an ``action`` of add, keep or remove for every customer on the old or the new list.
        """
        eligible = predictions.filter(on_winback_list(self._threshold)).select(
            "customer_id", "predicted_clv"
        )
        comparison = materialize(self._members.compare(eligible, how="full"))
        changed = comparison.filter("incoming IS DISTINCT FROM stored")
        self._members.upsert(
            changed.selectExpr(
                "customer_id", "incoming.*", f"incoming IS NULL AS {DELETED_COLUMN}"
            )
        )
        action_sql = "CASE WHEN stored IS NULL THEN 'add' WHEN incoming IS NULL THEN 'remove' ELSE 'keep' END AS action"
        return comparison.selectExpr("customer_id", action_sql)

    def read(self) -> DataFrame:
        return self._members.read()
