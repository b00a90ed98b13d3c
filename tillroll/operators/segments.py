"""RFM quintile scoring and persona segmentation.

Scoring only needs the four quintile boundaries. Once they are computed, it is a plain
projection with literals: no join, no window and no further shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.dates import Day
from tillroll.functions.personas import PERSONA_RULES, persona
from tillroll.functions.rules import RuleSet
from tillroll.operators.periods import find_scoring_cutoff
from tillroll.operators.quantiles import CutPoint, OrderStatistics
from tillroll.operators.rfm import MEASURES, compute_customer_history, rfm_features
from tillroll.operators.star_schema import filter_valid_sales
from tillroll.session import materialize

LEVELS = 5
SCORE_COLUMNS = {"recency": "r_score", "frequency": "f_score", "monetary": "m_score"}
SEGMENT_COLUMNS = (
    "customer_id",
    *MEASURES,
    *SCORE_COLUMNS.values(),
    "rfm_segment",
    "rfm_score_sum",
    "persona",
)

NOT_YET_ACQUIRED = "Not Yet Acquired"


def with_quantile_scores(
    rfm: DataFrame,
    measures: Sequence[str] = MEASURES,
    folds: int | None = None,
    levels: int = LEVELS,
) -> DataFrame:
    """Add an exact quantile score from 1 (worst) to ``levels`` (best) per measure. ``rfm`` should be materialized.

    Tied recency and monetary values get the same score. Frequency has too many ties for that, so they
    are broken by ``customer_id``. With ``folds``, each value of the ``fold`` column is scored independently.
    """
    fold_filters = (
        ["true"] if folds is None else [f"fold = {fold}" for fold in range(folds)]
    )
    measure_names = [measure for measure in measures for _ in fold_filters]
    value_exprs = [
        f"if({fold_filter}, {measure}, NULL)"
        for measure in measures
        for fold_filter in fold_filters
    ]
    boundaries = OrderStatistics(rfm, value_exprs).quantiles(
        _get_quantile_probabilities(levels)
    )

    scores = {measure: [] for measure in measures}
    for measure, value_expr, cut_points in zip(
        measure_names, value_exprs, boundaries, strict=True
    ):
        scores[measure].append(
            _build_score_column(measure, value_expr, cut_points, levels)
        )
    return rfm.withColumns(
        {SCORE_COLUMNS[measure]: F.coalesce(*scores[measure]) for measure in measures}
    )


def with_approximate_scores(
    rfm: DataFrame, relative_error: float = 0.0002
) -> DataFrame:
    """Return recency and monetary scores based on approximate quantiles computed in a single pass.

    Each boundary is within ``relative_error`` times the number of customers of its exact rank.
    """
    measures = ["recency", "monetary"]
    boundaries = rfm.approxQuantile(
        measures,
        [float(prob) for prob in _get_quantile_probabilities(LEVELS)],
        relative_error,
    )
    scores = [
        _build_score_column(
            measure, measure, [CutPoint(value) for value in values]
        ).alias(SCORE_COLUMNS[measure])
        for measure, values in zip(measures, boundaries, strict=True)
    ]
    return rfm.select("customer_id", *measures, *scores)


def with_composite_scores(scored: DataFrame) -> DataFrame:
    """Add the three-digit segment code, in R, F, M order, and the sum of the scores."""
    return scored.selectExpr(
        "*",
        "concat(string(r_score), string(f_score), string(m_score)) AS rfm_segment",
        "r_score + f_score + m_score AS rfm_score_sum",
    )


def segment(
    rfm: DataFrame, levels: int = LEVELS, persona_rules: RuleSet = PERSONA_RULES
) -> DataFrame:
    """Add quantile scores, composite scores and the persona to a materialized RFM table."""
    if levels != LEVELS and persona_rules == PERSONA_RULES:
        raise ValueError(
            f"The standard personas need {LEVELS} score levels; supply rules for {levels}"
        )
    return with_composite_scores(with_quantile_scores(rfm, levels=levels)).withColumn(
        "persona", persona_rules.column()
    )


def current_segments(
    facts: DataFrame, levels: int = LEVELS, persona_rules: RuleSet = PERSONA_RULES
) -> DataFrame:
    """Segment every purchasing customer as of the day after the data ends, with no holdout period."""
    return segment(
        materialize(
            rfm_features(filter_valid_sales(facts), find_scoring_cutoff(facts))
        ),
        levels,
        persona_rules,
    )


def with_persona(rfm: DataFrame, folds: int | None = None) -> DataFrame:
    """Add only the recency score, frequency score and persona. The ``monetary`` column is not required."""
    return with_quantile_scores(rfm, ("recency", "frequency"), folds).withColumn(
        "persona", persona()
    )


def persona_distribution(segmented: DataFrame) -> DataFrame:
    """Return the customer count and percentage per persona, largest first."""
    counts = segmented.groupBy("persona").agg(F.count("*").alias("customers"))
    return counts.selectExpr(
        "*", "100D * customers / sum(customers) OVER () AS pct"
    ).orderBy(F.desc("customers"), "persona")


def compute_persona_migration(
    sales: DataFrame, from_cutoff: Day, to_cutoff: Day
) -> DataFrame:
    """Count persona transitions between two cutoffs, with each transition's share of its source persona.

    Each cutoff is scored against its own customer population, but both use a single scan of the sales.
    """
    history = compute_customer_history(sales, [from_cutoff, to_cutoff]).select(
        "fold", "customer_id", "recency", "frequency"
    )
    snapshots = with_persona(materialize(history), folds=2)
    from_personas = snapshots.filter("fold = 0").selectExpr(
        "customer_id", "persona AS from_persona"
    )
    transitions = (
        snapshots.filter("fold = 1")
        .selectExpr("customer_id", "persona AS to_persona")
        .join(from_personas, "customer_id", "left")
        .fillna({"from_persona": NOT_YET_ACQUIRED})
        .groupBy("from_persona", "to_persona")
        .agg(F.count("*").alias("customers"))
    )
    return transitions.withColumn(
        "share",
        F.col("customers")
        / F.sum("customers").over(Window.partitionBy("from_persona")),
    )


def _get_quantile_probabilities(levels: int) -> list[Fraction]:
    if levels < 2:
        raise ValueError("Scores need at least two levels")
    return [Fraction(step, levels) for step in range(1, levels)]


def _build_score_column(
    measure: str, value_expr: str, cut_points: Sequence[CutPoint], levels: int = LEVELS
) -> Column:
    """Build a score from the number of cut points that a value exceeds.

    No customer falls between two adjacent sorted values, so the lower one can replace an interpolated boundary.
    """
    exceeds = CutPoint.followed_by if measure == "frequency" else CutPoint.exceeded_by
    num_exceeded_sql = (
        " + ".join(f"int({exceeds(cut_point, value_expr)})" for cut_point in cut_points)
        or "int(NULL)"
    )
    return F.expr(
        f"{levels} - ({num_exceeded_sql})"
        if measure == "recency"
        else f"1 + {num_exceeded_sql}"
    )
