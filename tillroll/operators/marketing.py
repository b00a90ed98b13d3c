"""Build campaign assignments and CRM lists from predictions."""

from __future__ import annotations

import json
from dataclasses import dataclass, replace

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.campaigns import (
    CAMPAIGN_RULES,
    CAMPAIGNS,
    LIST_THRESHOLD,
    on_winback_list,
)
from tillroll.functions.numbers import sum_or_zero
from tillroll.functions.personas import PERSONA_RULES
from tillroll.functions.rules import RuleSet
from tillroll.operators.labels import LABELLED_COLUMNS
from tillroll.operators.rfm import MEASURES
from tillroll.operators.segments import LEVELS, SCORE_COLUMNS, segment
from tillroll.operators.value import rank_by_value

MASTER_COLUMNS = (
    *LABELLED_COLUMNS,
    "prob_active",
    "predicted_clv",
    "campaign",
    "campaign_note",
)


@dataclass(frozen=True)
class Playbook:
    """Configuration for RFM scoring and for persona and campaign assignment.

    Persona rules may use the RFM measures and scores; campaign rules may also use ``persona`` and ``predicted_clv``.
    """

    levels: int = LEVELS
    personas: RuleSet = PERSONA_RULES
    campaigns: RuleSet = CAMPAIGN_RULES

    def revised(self, overrides_json: str) -> Playbook:
        """Return a copy with JSON overrides applied. Rules use ``{"cases": [[if, then]], "otherwise": name}``."""
        fields = json.loads(overrides_json)
        return replace(
            self,
            **{
                name: value if name == "levels" else RuleSet(**value)
                for name, value in fields.items()
            },
        )


def get_default_notes(spark: SparkSession) -> DataFrame:
    """Return the default note for each campaign."""
    return spark.createDataFrame(
        pa.table({"campaign": list(CAMPAIGNS), "note": list(CAMPAIGNS.values())})
    )


def marketing_master(
    predictions: DataFrame, notes: DataFrame, rules: RuleSet = CAMPAIGN_RULES
) -> DataFrame:
    """Assign each customer a campaign and add its marketing note, or null if there is none."""
    # Filter and deduplicate the notes so the broadcast has at most one row per campaign in the rules.
    relevant_notes = notes.filter(F.col("campaign").isin(rules.outcomes()))
    notes_lookup = relevant_notes.groupBy("campaign").agg(
        F.max("note").alias("campaign_note")
    )
    assigned = predictions.withColumn("campaign", rules.column())
    return assigned.join(F.broadcast(notes_lookup), "campaign", "left").select(
        *MASTER_COLUMNS
    )


def winback_list(master: DataFrame, threshold: float = LIST_THRESHOLD) -> DataFrame:
    """Return lapsing customers valued above ``threshold``, with ``position`` ranking them by descending value."""
    return rank_by_value(master.filter(on_winback_list(threshold))).rows


def summarize_campaign_outcomes(
    predictions: DataFrame, rules: RuleSet = CAMPAIGN_RULES
) -> DataFrame:
    """Return each campaign's churn rate, plus predicted and actual spend for customers with a prediction."""
    scored_spend = F.when(F.col("predicted_clv").isNotNull(), F.col("holdout_monetary"))
    return predictions.groupBy(rules.column().alias("campaign")).agg(
        F.count("*").alias("customers"),
        F.avg("is_churned").alias("churn_rate"),
        F.count("predicted_clv").alias("scored_customers"),
        sum_or_zero("predicted_clv").alias("predicted_total"),
        sum_or_zero(scored_spend).alias("actual_total"),
    )


def propose_assignments(master: DataFrame, playbook: Playbook) -> DataFrame:
    """Apply ``playbook`` to a materialized marketing master and return current and proposed personas and campaigns."""
    current = master.selectExpr(
        "customer_id",
        *MEASURES,
        "predicted_clv",
        "persona AS old_persona",
        "campaign AS old_campaign",
    )
    proposed = segment(current, playbook.levels, playbook.personas).withColumn(
        "campaign", playbook.campaigns.column()
    )
    comparison_exprs = (
        "old_persona",
        "persona",
        "old_campaign",
        "campaign",
        "campaign != old_campaign AS changed",
    )
    return proposed.selectExpr(
        "customer_id", *SCORE_COLUMNS.values(), "predicted_clv", *comparison_exprs
    )


def audience_changes(proposed: DataFrame) -> DataFrame:
    """Return each campaign's audience size before and after :func:`propose_assignments`."""
    unpivoted = proposed.selectExpr(
        "stack(2, old_campaign, false, campaign, true) AS (campaign, is_after)"
    )
    return unpivoted.groupBy("campaign").agg(
        F.expr("count_if(NOT is_after) AS customers_before"),
        F.expr("count_if(is_after) AS customers_after"),
    )
