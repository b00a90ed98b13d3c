"""Jobs that build cohorts, RFM features, segments and churn labels from the fact table."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillroll.operators import cohorts, distributions, labels, periods, segments
from tillroll.operators.marketing import Playbook
from tillroll.operators.rfm import rfm_features
from tillroll.operators.star_schema import filter_valid_sales
from tillroll.plans.warehouse import (
    COHORT_SKETCHES,
    CUTOFF,
    LABELS,
    RETENTION,
    RFM,
    SEGMENTS,
    Warehouse,
)
from tillroll.session import run_concurrently


def build_retention(warehouse: Warehouse) -> DataFrame:
    """Write each monthly cohort's retention rate for each subsequent month."""
    counts = cohorts.cohort_counts(filter_valid_sales(warehouse.read_facts()))
    return warehouse.write(RETENTION, cohorts.compute_cohort_retention(counts))


def report_cohort_matrices(warehouse: Warehouse) -> DataFrame:
    """Report stored counts and retention pivoted by month offset; return both as arrays per cohort."""
    retention = warehouse.read(RETENTION)
    offsets = cohorts.collect_month_offsets(retention)

    def build_matrix(measure: str) -> DataFrame:
        return cohorts.build_cohort_matrix(retention, measure, offsets).orderBy(
            "cohort_month"
        )

    run_concurrently(
        warehouse.spark,
        lambda: warehouse.report(
            "cohort_count_matrix", build_matrix("active_customers")
        ),
        lambda: warehouse.report("cohort_retention_matrix", build_matrix("retention")),
    )
    return cohorts.build_cohort_series(retention, offsets)


def build_cohort_sketches(warehouse: Warehouse, sales: DataFrame) -> DataFrame:
    """Write a mergeable distinct-customer sketch per cohort and month, at most about 16 KB at any cardinality."""
    return warehouse.write(COHORT_SKETCHES, cohorts.cohort_sketches(sales))


def report_cohort_rollups(warehouse: Warehouse) -> DataFrame:
    """Report distinct active customers per cohort over any range of months, using only the stored sketches."""
    return warehouse.report(
        "cohort_rollups", cohorts.cohort_rollups(warehouse.read(COHORT_SKETCHES))
    )


def build_rfm(
    warehouse: Warehouse, holdout_days: int = periods.HOLDOUT_DAYS
) -> DataFrame:
    """Write and export the RFM features. Also write the cutoff date for the labelling job to use."""
    latest_facts = warehouse.read_facts(months_from=warehouse.latest_fact_month())
    cutoff = (
        warehouse.write(CUTOFF, periods.build_cutoff_table(latest_facts, holdout_days))
        .first()
        .cutoff_date
    )
    rfm = warehouse.write(
        RFM, rfm_features(filter_valid_sales(warehouse.read_facts()), cutoff)
    )
    warehouse.export("rfm_features", rfm)
    return rfm


def report_distributions(warehouse: Warehouse, bins: int | None = None) -> None:
    """Report a histogram and a density estimate for each stored RFM measure."""
    rfm = warehouse.read(RFM)
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.report(
            "rfm_histogram",
            distributions.compute_histogram(rfm, bins=bins).orderBy("feature", "bin"),
        ),
        lambda: warehouse.report(
            "rfm_density", distributions.density(rfm).orderBy("feature", "point")
        ),
    )


def build_segments(warehouse: Warehouse, playbook: Playbook = Playbook()) -> DataFrame:
    """Write and export scores and personas for the stored RFM table."""
    segmented = warehouse.write(
        SEGMENTS,
        segments.segment(warehouse.read(RFM), playbook.levels, playbook.personas),
    )
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.export("customer_segments", segmented),
        lambda: warehouse.report(
            "persona_distribution", segments.persona_distribution(segmented)
        ),
    )
    return segmented


def build_labels(warehouse: Warehouse) -> DataFrame:
    """Write and export the segmented customers, labelled with their holdout activity after the feature cutoff."""
    cutoff = warehouse.read(CUTOFF).first().cutoff_date
    holdout = labels.compute_holdout_activity(
        filter_valid_sales(warehouse.read_facts(months_from=cutoff)), cutoff
    )
    labelled = warehouse.write(
        LABELS, labels.labelled_dataset(warehouse.read(SEGMENTS), holdout)
    )
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.export("labelled_customers", labelled),
        lambda: warehouse.report("churn_rate", labels.churn_rate(labelled)),
        lambda: warehouse.report("churn_by_persona", labels.churn_by_persona(labelled)),
    )
    return labelled
