"""Weekly job: merge incremental data, rescore every customer with the saved models and export changes for the CRM."""

from __future__ import annotations

from functools import cached_property, partial, reduce

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame

from tillroll.functions.campaigns import LIST_THRESHOLD, on_winback_list
from tillroll.incremental.ledger import INITIAL_LOAD_BATCH, require_initial_load
from tillroll.incremental.rfm import RfmTable
from tillroll.incremental.star_schema import FactTable
from tillroll.models.lifetime_value import predict_value
from tillroll.operators.marketing import Playbook
from tillroll.operators.rfm import MEASURES
from tillroll.operators.segments import SCORE_COLUMNS, segment
from tillroll.operators.value import clv_descending_order
from tillroll.plans.warehouse import CHURN_MODEL, SPEND_MODEL, Warehouse
from tillroll.session import run_concurrently, materialize
from tillroll.sources.commits import AppendTable

_COLUMNS = (
    "customer_id",
    *MEASURES,
    *SCORE_COLUMNS.values(),
    "persona",
    "prob_active",
    "predicted_clv",
)
_CHANGE_TYPE_SQL = "CASE WHEN last_campaign IS NULL THEN 'new' WHEN last_campaign != campaign THEN 'moved' ELSE 'same' END"


class WeeklyCampaigns:
    """Numbered runs under the warehouse's ``weekly`` directory. Run 0 is the initial load; each merge adds a run.

    ``models`` is the warehouse holding the saved churn and spend models and defaults to ``warehouse``. A run is
    committed by appending to the log as its last step, so a failed run is recovered by replaying its input.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        models: Warehouse | None = None,
        playbook: Playbook = Playbook(),
        list_threshold: float = LIST_THRESHOLD,
    ):
        self._warehouse = warehouse
        self._model_store = models or warehouse
        self._playbook = playbook
        self._list_threshold = list_threshold
        self.facts = FactTable(warehouse.spark, warehouse.path("incremental/facts"))
        # A holdout of -1 days puts the cutoff after the last day, so that no sale is held out.
        self._features = RfmTable(
            warehouse.spark, warehouse.path("weekly/rfm"), holdout_days=-1
        )
        self._log = AppendTable(
            warehouse.spark, warehouse.path("weekly/log"), "batch_no int"
        )

    def load(self, lines: DataFrame) -> None:
        """Run the initial load (run 0) from historical lines. No-op once it has been committed."""
        if not self._log.commits():
            run_concurrently(
                self._warehouse.spark,
                lambda: self.facts.load(lines),
                lambda: self._features.load(lines),
            )
            self._run(INITIAL_LOAD_BATCH, batches=self._log.read())

    def merge(self, batch_df: DataFrame) -> None:
        """Merge ``batch_df`` and execute the next run. No-op if every ``batch_no`` has already been processed."""
        require_initial_load(self._log)
        new_batches = materialize(
            batch_df.select("batch_no").distinct().subtract(self._log.read())
        )
        if not new_batches.isEmpty():
            merge_jobs = [
                partial(table.merge, batch_df) for table in (self.facts, self._features)
            ]
            run_concurrently(self._warehouse.spark, *merge_jobs)
            self._run(self._log.next_commit(), new_batches)

    def read(self) -> DataFrame:
        """Return the customer rows of all committed runs. ``change`` compares each campaign with the previous run."""
        require_initial_load(self._log)
        return reduce(
            DataFrame.union,
            [
                self._warehouse.read(_get_run_table_path(run_no))
                for run_no in self._log.commits()
            ],
        )

    @cached_property
    def _models(self) -> list[PipelineModel]:
        load_jobs = [
            partial(self._model_store.load_model, name)
            for name in (CHURN_MODEL, SPEND_MODEL)
        ]
        return run_concurrently(self._warehouse.spark, *load_jobs)

    def _run(self, run_no: int, batches: DataFrame) -> None:
        warehouse = self._warehouse
        playbook = self._playbook
        segmented = segment(
            materialize(self._features.read().drop("change")),
            playbook.levels,
            playbook.personas,
        )
        assignments = predict_value(*self._models, segmented).select(
            *_COLUMNS,
            playbook.campaigns.column().alias("campaign"),
            on_winback_list(self._list_threshold).alias("on_winback_list"),
        )
        previous = (
            assignments.limit(0)
            if run_no == INITIAL_LOAD_BATCH
            else warehouse.read(_get_run_table_path(run_no - 1))
        )
        joined = assignments.join(
            previous.selectExpr("customer_id", "campaign AS last_campaign"),
            "customer_id",
            "left",
        )
        snapshot = joined.selectExpr(
            f"{run_no} AS run_no", *assignments.columns, f"{_CHANGE_TYPE_SQL} AS change"
        )
        snapshot = warehouse.write(_get_run_table_path(run_no), snapshot)
        run_concurrently(
            warehouse.spark,
            lambda: warehouse.export(
                f"campaign_changes/run-{run_no}", snapshot.filter("change != 'same'")
            ),
            lambda: warehouse.export(
                "weekly_winback_list",
                snapshot.filter("on_winback_list"),
                clv_descending_order(),
            ),
        )
        self._log.append(batches, run_no)


def _get_run_table_path(run_no: int) -> str:
    return f"weekly/customers/run-{run_no}"
