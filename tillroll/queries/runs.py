"""End-to-end pipeline runs and recovery from an interrupted run."""

from contextlib import suppress
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.segments import segment
from tillroll.operators.star_schema import union_batches
from tillroll.plans import runs
from tillroll.plans.warehouse import RFM, SEGMENTS, Warehouse
from tillroll.queries.shared import (
    WITH_CUSTOMERS,
    QueryInputs,
    create_scratch_warehouse,
)
from tillroll.queries.star_schema import DIM_CUSTOMER_SQL, DIM_PRODUCT_SQL
from tillroll.sources.tables import MARK_SUCCESS_KEY


def full_run_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run every job on the combined workbooks and raw invoice lines, and return the marketing master table."""
    inputs = QueryInputs(spark, data_dir)
    return runs.full_run(
        create_scratch_warehouse(spark),
        inputs.table("workbooks"),
        inputs.table("campaign_notes"),
        [inputs.lines],
    )


def resume_run_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a failure during the segment write, resume the run and report which attempt wrote each table."""
    lines_df = QueryInputs(spark, data_dir).lines
    warehouse = create_scratch_warehouse(spark)
    stages = runs.build_table_stages(lambda _: lines_df)
    stages_with_failure = [
        (
            replace(stage, job=_simulate_partial_write)
            if SEGMENTS in stage.outputs
            else stage
        )
        for stage in stages
    ]
    with suppress(_SimulatedFailure):
        runs.run_stages(warehouse, stages_with_failure)

    attempts = runs.run_stages(warehouse, stages, resume=True)
    return union_batches(
        *[_get_table_status(warehouse, stage, attempts[stage.name]) for stage in stages]
    )


RESUME_RUN_JOB_SQL = f"""{WITH_CUSTOMERS}
SELECT 'fact_orders' AS table_name, count(*) AS row_count, 1 AS attempt FROM facts
UNION ALL SELECT 'dim_customer', count(*), 1 FROM ({DIM_CUSTOMER_SQL})
UNION ALL SELECT 'dim_product', count(*), 1 FROM ({DIM_PRODUCT_SQL})
UNION ALL SELECT 'cohort_retention_job', count(*), 1 FROM cohort_cells
UNION ALL SELECT 'rfm_features_job', count(*), 1 FROM rfm
UNION ALL SELECT 'rfm_segmentation_job', count(*), 2 FROM segmented
UNION ALL SELECT 'holdout_labels_job', count(*), 2 FROM labelled"""


class _SimulatedFailure(Exception):
    """Raised to abort the first attempt in the recovery simulation."""


def _simulate_partial_write(warehouse: Warehouse) -> None:
    """Simulate a run killed mid-commit by writing a subset of the rows without a success marker."""
    partial_df = segment(warehouse.read(RFM)).filter("r_score <= 2")
    partial_df.write.option(MARK_SUCCESS_KEY, "false").parquet(warehouse.path(SEGMENTS))
    raise _SimulatedFailure


def _get_table_status(
    warehouse: Warehouse, stage: runs.Stage, attempt: int
) -> DataFrame:
    return warehouse.read(stage.outputs[0]).select(
        F.lit(stage.name).alias("table_name"),
        F.count("*").alias("row_count"),
        F.lit(attempt).alias("attempt"),
    )
