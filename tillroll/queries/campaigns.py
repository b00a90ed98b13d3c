"""Customer lifetime value (CLV) and campaign queries based on the live model's logged scores."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.functions.campaigns import (
    CROSS_SELL,
    ONBOARDING,
    RETENTION,
    SUPPRESS,
    VIP,
    WIN_BACK,
)
from tillroll.functions.personas import AT_RISK, CHAMPIONS, LOYAL, NEW
from tillroll.functions.rules import RuleSet
from tillroll.operators import marketing, value
from tillroll.operators.scores import with_latest_clv
from tillroll.plans import campaigns, modelling
from tillroll.plans.warehouse import MARKETING_MASTER, PREDICTIONS
from tillroll.queries.shared import (
    WITH_SCORES,
    QueryInputs,
    score_sql,
    create_scratch_warehouse,
)

_MASTER_COLUMNS = "assigned.* EXCLUDE (score_id, conditional_spend, is_lapsing), note AS campaign_note"

# A simpler alternative for marketing to evaluate: quartile scores, five personas, and one CLV threshold.
QUARTILE_PLAYBOOK = marketing.Playbook(
    levels=4,
    personas=RuleSet(
        (
            ("r_score = 4 AND f_score = 4 AND m_score = 4", CHAMPIONS),
            ("r_score >= 3 AND f_score >= 3", LOYAL),
            ("r_score >= 3 AND f_score = 1", NEW),
            ("r_score <= 2 AND m_score >= 3", AT_RISK),
        ),
        otherwise="Occasional",
    ),
    campaigns=RuleSet(
        (
            (f"persona = '{CHAMPIONS}'", VIP),
            (f"persona = '{NEW}'", ONBOARDING),
            (f"persona = '{AT_RISK}' AND predicted_clv > 400", WIN_BACK),
            (f"persona = '{AT_RISK}'", RETENTION),
            ("predicted_clv > 400", CROSS_SELL),
        ),
        otherwise=SUPPRESS,
    ),
)


def expected_clv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's expected 90-day CLV as the probability of staying active times conditional spend."""
    inputs = QueryInputs(spark, data_dir)
    return _with_clv_predictions(inputs, inputs.rfm.select("customer_id"))


EXPECTED_CLV_SQL = f"{WITH_SCORES} SELECT customer_id, prob_active, conditional_spend, predicted_clv FROM valued"


def clv_by_persona(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank personas by mean predicted CLV."""
    inputs = QueryInputs(spark, data_dir)
    return value.clv_by_persona(_with_clv_predictions(inputs, inputs.personas()))


CLV_BY_PERSONA_SQL = f"{WITH_SCORES} SELECT persona, avg(predicted_clv) AS avg_clv FROM valued GROUP BY persona"


def at_risk_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all lapsing frequent buyers with their recency, historical spend and predicted CLV."""
    inputs = QueryInputs(spark, data_dir)
    return value.at_risk_customers(
        _with_clv_predictions(inputs, inputs.personas("monetary"))
    )


AT_RISK_CUSTOMERS_SQL = f"""{WITH_SCORES}
SELECT customer_id, persona, recency, monetary, predicted_clv FROM valued WHERE is_lapsing"""


def executive_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize customer count, recency, predicted CLV and share of total CLV by persona."""
    inputs = QueryInputs(spark, data_dir)
    return value.executive_summary(_with_clv_predictions(inputs, inputs.personas()))


EXECUTIVE_SUMMARY_SQL = f"""{WITH_SCORES}
SELECT persona, count(*) AS customers, avg(recency) AS avg_recency, coalesce(sum(predicted_clv), 0) AS total_clv,
       avg(predicted_clv) AS avg_clv,
       100 * total_clv / (SELECT nullif(sum(predicted_clv), 0) FROM valued) AS clv_share_pct
FROM valued GROUP BY persona"""


def clv_decile_gains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cumulative share of actual holdout spend by predicted CLV decile, highest CLV first."""
    inputs = QueryInputs(spark, data_dir)
    return value.compute_decile_gains(_with_clv_predictions(inputs, inputs.outcomes))


CLV_DECILE_GAINS_SQL = f"""{WITH_SCORES},
ranked AS (
    SELECT *, 10 * (row_number() OVER (ORDER BY predicted_clv DESC, customer_id) - 1) // count(*) OVER () + 1 AS tenth
    FROM valued WHERE predicted_clv IS NOT NULL
)
SELECT CAST(tenth AS INTEGER) AS decile, count(*) AS customers, avg(predicted_clv) AS avg_predicted_clv,
       avg(holdout_monetary) AS avg_actual_spend,
       sum(sum(holdout_monetary)) OVER (ORDER BY tenth) / nullif(sum(sum(holdout_monetary)) OVER (), 0)
           AS cumulative_spend_share
FROM ranked GROUP BY tenth"""


def campaign_export_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the predictions, then build the marketing master table and CRM exports from them."""
    inputs = QueryInputs(spark, data_dir)
    warehouse = create_scratch_warehouse(spark)
    warehouse.write(PREDICTIONS, _with_clv_predictions(inputs, inputs.labelled))
    return campaigns.build_campaigns(warehouse, inputs.table("campaign_notes"))


CAMPAIGN_EXPORT_JOB_SQL = f"""{WITH_SCORES}
SELECT {_MASTER_COLUMNS} FROM assigned LEFT JOIN campaign_notes USING (campaign)"""


def winback_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export lapsing frequent buyers with predicted CLV above 300, highest CLV first."""
    inputs = QueryInputs(spark, data_dir)
    master_df = marketing.marketing_master(
        _with_clv_predictions(inputs, inputs.labelled), inputs.table("campaign_notes")
    )
    return campaigns.export_winback_list(create_scratch_warehouse(spark), master_df)


WINBACK_LIST_SQL = f"""{WITH_SCORES}
SELECT {_MASTER_COLUMNS}, row_number() OVER (ORDER BY predicted_clv DESC, customer_id) AS "position"
FROM assigned LEFT JOIN campaign_notes USING (campaign) WHERE is_lapsing AND predicted_clv > 300"""


def campaign_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted and actual spend for each campaign's audience."""
    inputs = QueryInputs(spark, data_dir)
    return marketing.summarize_campaign_outcomes(
        _with_clv_predictions(inputs, inputs.labelled)
    )


CAMPAIGN_OUTCOMES_SQL = f"""{WITH_SCORES}
SELECT campaign, count(*) AS customers, avg(is_churned) AS churn_rate, count(predicted_clv) AS scored_customers,
       coalesce(sum(predicted_clv), 0) AS predicted_total,
       coalesce(sum(holdout_monetary) FILTER (predicted_clv IS NOT NULL), 0) AS actual_total
FROM assigned GROUP BY campaign"""


def rule_change_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview persona and campaign changes from replacing the standard playbook with the quartile playbook."""
    inputs = QueryInputs(spark, data_dir)
    warehouse = create_scratch_warehouse(spark)
    master_df = marketing.marketing_master(
        _with_clv_predictions(inputs, inputs.labelled),
        marketing.get_default_notes(spark),
    )
    warehouse.write(MARKETING_MASTER, master_df)
    return campaigns.preview_rules(warehouse, QUARTILE_PLAYBOOK)


RULE_CHANGE_JOB_SQL = f"""{WITH_SCORES},
rescored AS (
    SELECT customer_id, 5 - {score_sql("recency", 4)} AS r_score, {score_sql("frequency, customer_id", 4)} AS f_score,
           {score_sql("monetary", 4)} AS m_score, predicted_clv, persona AS old_persona, campaign AS old_campaign
    FROM assigned
)
SELECT * EXCLUDE (old_campaign),
       CASE
           WHEN r_score + f_score + m_score = 12 THEN 'Champions'
           WHEN r_score > 2 THEN ['New Customers', 'Occasional', 'Loyal Customers', 'Loyal Customers'][f_score]
           ELSE if(m_score > 2, 'At Risk', 'Occasional')
       END AS persona,
       old_campaign,
       CASE persona
           WHEN 'Champions' THEN 'VIP Loyalty Program'
           WHEN 'New Customers' THEN 'Onboarding Sequence'
           WHEN 'At Risk' THEN if(predicted_clv > 400, 'High-Value Win-Back', 'Standard Retention Push')
           ELSE if(predicted_clv > 400, 'Cross-Sell Drive', 'Suppress / Low-Cost Ads')
       END AS campaign,
       campaign != old_campaign AS changed
FROM rescored"""


def clv_correction_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calibrate the live model's probabilities and spend predictions on the holdout, and save the correction."""
    inputs = QueryInputs(spark, data_dir)
    return modelling.train_correction(
        create_scratch_warehouse(spark), _with_clv_predictions(inputs, inputs.outcomes)
    )


def _with_clv_predictions(inputs: QueryInputs, customers_df: DataFrame) -> DataFrame:
    return with_latest_clv(customers_df, inputs.table("model_scores"))
