"""Intermediate DataFrames and SQL fragments shared across queries."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tillroll.functions.dates import Day, add_days
from tillroll.functions.personas import PERSONA_GRID
from tillroll.operators import labels, periods, segments, star_schema
from tillroll.operators.rfm import rfm_features
from tillroll.plans.warehouse import Warehouse
from tillroll.session import materialize, scratch_folder
from tillroll.sources.tables import read_input


@dataclass
class QueryInputs:
    """Input tables and derived DataFrames for one query. Cached properties are built once, on first access."""

    spark: SparkSession
    data_dir: str

    def table(self, name: str) -> DataFrame:
        return read_input(self.spark, self.data_dir, name)

    @cached_property
    def lines(self) -> DataFrame:
        return self.table("raw_transactions")

    @cached_property
    def facts(self) -> DataFrame:
        return star_schema.fact_orders(self.lines)

    @cached_property
    def sales(self) -> DataFrame:
        return star_schema.filter_valid_sales(self.facts)

    @cached_property
    def cutoff(self) -> Day:
        return periods.find_cutoff(self.facts)

    @property
    def today(self) -> Day:
        """The day after the data ends."""
        return add_days(self.cutoff, periods.HOLDOUT_DAYS + 1)

    @cached_property
    def rfm(self) -> DataFrame:
        return rfm_features(self.sales, self.cutoff)

    @cached_property
    def outcomes(self) -> DataFrame:
        return labels.outcomes(self.sales, self.cutoff)

    @cached_property
    def labelled(self) -> DataFrame:
        return labels.segment_and_label(self.sales, self.cutoff)

    def personas(self, *extra_measures: str) -> DataFrame:
        """Return recency, frequency and persona per customer. Spend is only aggregated if requested."""
        rfm_df = self.rfm.select("customer_id", "recency", "frequency", *extra_measures)
        return segments.with_persona(materialize(rfm_df))


def create_scratch_warehouse(spark: SparkSession) -> Warehouse:
    return Warehouse(spark, scratch_folder(spark, "warehouse"))


def customer_ctes_sql(lines: str) -> str:
    """Build the CTEs that derive labelled customers from a relation of invoice lines."""
    return f"""
facts AS (
    SELECT invoice, stock_code, description, quantity, invoice_ts, price, customer_id,
           CAST(quantity * price AS DECIMAL(38, 4)) AS total_price,
           CASE WHEN left(invoice, 1) IN ('C', 'c') THEN 1 ELSE 0 END AS is_cancelled
    FROM {lines} WHERE customer_id IS NOT NULL AND price > 0
),
sales AS (SELECT * EXCLUDE (is_cancelled) FROM facts WHERE is_cancelled = 0 AND quantity > 0),
bounds AS (SELECT max(invoice_ts) AS max_ts, CAST(max(invoice_ts) AS DATE) - 90 AS cutoff_date FROM facts),
dated_sales AS (
    SELECT *, (SELECT cutoff_date FROM bounds) AS cutoff_date FROM sales WHERE invoice_ts IS NOT NULL
),
cohort_sales AS (
    SELECT *, CAST(date_diff('month', cohort_month, invoice_ts) AS INTEGER) AS cohort_index
    FROM (
        SELECT *, CAST(date_trunc('month', min(invoice_ts) OVER (PARTITION BY customer_id)) AS DATE) AS cohort_month
        FROM dated_sales
    )
),
cohort_cells AS (
    SELECT cohort_month, cohort_index, count(DISTINCT customer_id) AS active_customers FROM cohort_sales GROUP BY ALL
),
rfm AS ({rfm_sql("cutoff_date")}),
segmented AS ({segments_sql("rfm")}),
holdout AS (
    SELECT customer_id, count(DISTINCT invoice) AS holdout_orders,
           CAST(round(sum(total_price), 2) AS DOUBLE) AS holdout_monetary
    FROM dated_sales WHERE invoice_ts >= cutoff_date GROUP BY ALL
),
labelled AS (
    SELECT segmented.*, coalesce(holdout_orders, 0) AS holdout_orders,
           coalesce(holdout_monetary, 0) AS holdout_monetary,
           CASE WHEN holdout.holdout_orders > 0 THEN 0 ELSE 1 END AS is_churned
    FROM segmented LEFT JOIN holdout USING (customer_id)
)"""


def rfm_sql(cutoff: str) -> str:
    """Build SQL that computes RFM features from ``dated_sales`` before the date expression ``cutoff``."""
    return f"""
    SELECT customer_id,
           min(date_diff('microsecond', invoice_ts, CAST({cutoff} AS TIMESTAMP))) // 86400000000 AS recency,
           count(DISTINCT invoice) AS frequency,
           CAST(round(sum(total_price), 2) AS DOUBLE) AS monetary
    FROM dated_sales WHERE invoice_ts < {cutoff} GROUP BY customer_id"""


def measures_sql(rfm_table: str) -> str:
    """Build SQL that unpivots RFM features into ``feature`` and ``value`` columns."""
    return f"""
    SELECT unnest(['recency', 'frequency', 'monetary']) AS feature,
           unnest(CAST([recency, frequency, monetary] AS DOUBLE[])) AS value
    FROM {rfm_table}"""


def score_sql(order_by: str, levels: int = segments.LEVELS) -> str:
    """Build SQL for a quantile score from 1 to ``levels``, ranked by ``order_by``. Ties share their minimum rank."""
    scaled_rank = f"{levels} * (rank() OVER (ORDER BY {order_by}) - 1) / greatest(count(*) OVER () - 1, 1)"
    return f"CAST(greatest(1, ceil({scaled_rank})) AS INTEGER)"


def segments_sql(rfm_table: str) -> str:
    """Build SQL that adds scores and personas to a relation of RFM features."""
    grid = ", ".join(
        "[" + ", ".join(f"$${persona}$$" for persona in row) + "]"
        for row in PERSONA_GRID
    )
    return f"""
    SELECT *, concat(r_score, f_score, m_score) AS rfm_segment, r_score + f_score + m_score AS rfm_score_sum,
           [{grid}][r_score][f_score] AS persona
    FROM (
        SELECT *, 6 - {score_sql("recency")} AS r_score, {score_sql("frequency, customer_id")} AS f_score,
               {score_sql("monetary")} AS m_score
        FROM {rfm_table}
    )"""


WITH_CUSTOMERS = f"WITH {customer_ctes_sql('raw_transactions')}"

WITH_TODAY = f"""{WITH_CUSTOMERS},
rfm_today AS ({rfm_sql("cutoff_date + 91")}),
segmented_today AS ({segments_sql("rfm_today")})"""

WITH_SCORES = f"""{WITH_CUSTOMERS},
latest_scores AS (
    SELECT model, customer_id, score_id,
           CASE WHEN isfinite(churn_score) THEN churn_score END AS churn_score,
           CASE WHEN isfinite(spend_score) THEN spend_score END AS spend_score
    FROM model_scores
    QUALIFY row_number() OVER (PARTITION BY model, customer_id ORDER BY scored_ts DESC, score_id DESC) = 1
),
valued AS (
    SELECT labelled.*, score_id, 1 - churn_score AS prob_active, spend_score AS conditional_spend,
           (1 - churn_score) * spend_score AS predicted_clv,
           persona IN ('At Risk', 'Can''t Lose Them') AS is_lapsing
    FROM labelled LEFT JOIN (SELECT * FROM latest_scores WHERE model = 'live') USING (customer_id)
),
assigned AS (
    SELECT *, CASE persona
               WHEN 'Champions' THEN 'VIP Loyalty Program'
               WHEN 'Loyal Customers' THEN 'Cross-Sell Drive'
               WHEN 'Promising / Potential' THEN 'Cross-Sell Drive'
               WHEN 'New Customers' THEN 'Onboarding Sequence'
               WHEN 'At Risk' THEN if(predicted_clv > 500, 'High-Value Win-Back', 'Standard Retention Push')
               WHEN 'Can''t Lose Them' THEN 'Executive Outreach'
               ELSE 'Suppress / Low-Cost Ads'
           END AS campaign
    FROM valued
)"""
