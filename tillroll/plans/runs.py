"""Run pipeline stages in order and resume interrupted runs.

Each completed stage writes a marker under ``runs/<run>/<attempt>``. Table-level success markers are not
enough: they cannot distinguish this run's output from an earlier run's output at the same path.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import groupby

from pyspark.sql import DataFrame

from tillroll.functions.campaigns import LIST_THRESHOLD
from tillroll.models.training import TrainingSettings
from tillroll.operators.marketing import Playbook
from tillroll.operators.periods import HOLDOUT_DAYS
from tillroll.plans import analysis, campaigns, ingestion, modelling
from tillroll.plans import warehouse as layout
from tillroll.plans.warehouse import Warehouse
from tillroll.session import run_concurrently
from tillroll.sources import files
from tillroll.sources.workbooks import YEARLY_SHEETS

log = logging.getLogger(__name__)

_STARTED = "started"


@dataclass(frozen=True)
class Settings:
    """Configuration for a pipeline run."""

    sheets: Sequence[str] = YEARLY_SHEETS
    holdout_days: int = HOLDOUT_DAYS
    bins: int | None = None
    training: TrainingSettings = TrainingSettings()
    playbook: Playbook = Playbook()
    list_threshold: float = LIST_THRESHOLD


@dataclass(frozen=True)
class Stage:
    """A job and the output tables or models that downstream stages depend on.

    Consecutive stages with the same ``group`` are independent and run concurrently.
    """

    name: str
    job: Callable[[Warehouse], object]
    outputs: Sequence[str] = ()
    group: str | None = None


def run_stages(
    warehouse: Warehouse, stages: Sequence[Stage], resume: bool = False
) -> dict[str, int]:
    """Run ``stages`` in order and return, per stage, the attempt that produced its output.

    With ``resume``, continue the latest run: skip stages up to the first one that did not complete
    or is missing an output. That stage is rerun, as are all downstream stages, since they may depend on it.
    """
    run_no, attempt, completed = _start_attempt(warehouse, resume)

    def run_if_needed(stage: Stage, upstream_attempt: int) -> int:
        if completed.get(stage.name, 0) >= upstream_attempt and all(
            map(warehouse.has, stage.outputs)
        ):
            log.info("Run %d: keeping %s", run_no, stage.name)
            return completed[stage.name]
        log.info("Run %d, attempt %d: building %s", run_no, attempt, stage.name)
        stage.job(warehouse)
        files.touch(
            warehouse.spark, warehouse.path(f"runs/{run_no}/{attempt}/{stage.name}")
        )
        return attempt

    attempts = {}
    for _, stage_group in groupby(stages, lambda stage: stage.group or stage.name):
        jobs = {
            stage.name: partial(run_if_needed, stage, max(attempts.values(), default=1))
            for stage in stage_group
        }
        attempts.update(
            zip(jobs, run_concurrently(warehouse.spark, *jobs.values()), strict=True)
        )
    return attempts


def build_table_stages(
    read_lines: Callable[[Warehouse], DataFrame], settings: Settings = Settings()
) -> list[Stage]:
    """Build the stages from stored raw lines to labelled customers. Each stage's first output is its main table."""

    def make_star_schema_stage(
        name: str, build: Callable[[Warehouse, DataFrame], None], table: str
    ) -> Stage:
        return Stage(
            name, lambda wh: build(wh, read_lines(wh)), [table], group="star_schema"
        )

    build_rfm = partial(analysis.build_rfm, holdout_days=settings.holdout_days)
    return [
        make_star_schema_stage("fact_orders", ingestion.build_facts, layout.FACTS),
        make_star_schema_stage(
            "dim_customer", ingestion.build_customers, layout.CUSTOMERS
        ),
        make_star_schema_stage(
            "dim_product", ingestion.build_products, layout.PRODUCTS
        ),
        Stage(
            "cohort_retention_job",
            analysis.build_retention,
            [layout.RETENTION],
            group="from_facts",
        ),
        Stage(
            "rfm_features_job",
            build_rfm,
            [layout.RFM, layout.CUTOFF],
            group="from_facts",
        ),
        Stage(
            "rfm_segmentation_job",
            partial(analysis.build_segments, playbook=settings.playbook),
            [layout.SEGMENTS],
        ),
        Stage("holdout_labels_job", analysis.build_labels, [layout.LABELS]),
    ]


def full_run(
    warehouse: Warehouse,
    workbooks: DataFrame,
    notes: DataFrame,
    loaded_lines: Sequence[DataFrame] = (),
    settings: Settings = Settings(),
    resume: bool = False,
) -> DataFrame:
    """Run the end-to-end pipeline on ``workbooks`` and ``loaded_lines`` and return the marketing master."""

    def load(wh: Warehouse) -> None:
        ingestion.load_lines(wh, workbooks, loaded_lines, settings.sheets)

    def train(wh: Warehouse) -> None:
        modelling.train_models(wh, settings.training)

    def assign_campaigns(wh: Warehouse) -> None:
        campaigns.build_campaigns(
            wh, notes, settings.playbook.campaigns, settings.list_threshold
        )

    stages = [
        Stage("raw_transactions", load, [layout.RAW_LINES, layout.QUARANTINE]),
        *build_table_stages(lambda wh: wh.read(layout.RAW_LINES), settings),
        Stage("quality_audit", ingestion.audit, group="reports"),
        Stage("cohort_matrices", analysis.report_cohort_matrices, group="reports"),
        Stage(
            "rfm_distributions",
            partial(analysis.report_distributions, bins=settings.bins),
            group="reports",
        ),
        Stage("model_training", train, [layout.CHURN_MODEL, layout.SPEND_MODEL]),
        Stage("lifetime_value_job", modelling.build_predictions, [layout.PREDICTIONS]),
        Stage("campaign_export_job", assign_campaigns, [layout.MARKETING_MASTER]),
    ]
    run_stages(warehouse, stages, resume)
    return warehouse.read(layout.MARKETING_MASTER)


def _start_attempt(
    warehouse: Warehouse, resume: bool
) -> tuple[int, int, dict[str, int]]:
    """Record a new attempt. Return the run number, attempt number and latest successful attempt per stage."""
    markers = sorted(
        (int(run_no), int(attempt), name)
        for run_no, attempt, name in files.find(
            warehouse.spark, warehouse.path("runs"), "[0-9]*/[0-9]*/*"
        )
    )
    latest_run = markers[-1][0] if markers else 0
    current_run = latest_run if resume and markers else latest_run + 1
    completed = {
        name: attempt for run_no, attempt, name in markers if run_no == current_run
    }
    current_attempt = completed.pop(_STARTED, 0) + 1
    files.touch(
        warehouse.spark,
        warehouse.path(f"runs/{current_run}/{current_attempt}/{_STARTED}"),
    )
    return current_run, current_attempt, completed
