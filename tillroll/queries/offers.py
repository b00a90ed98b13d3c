"""Product bundles and cross-sell recommendations from market basket analysis."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import bundles
from tillroll.plans import analysis, campaigns, ingestion
from tillroll.queries.shared import (
    WITH_CUSTOMERS,
    QueryInputs,
    create_scratch_warehouse,
)
from tillroll.queries.star_schema import DIM_PRODUCT_SQL
from tillroll.session import run_concurrently

_WITH_BUNDLES = f"""{WITH_CUSTOMERS},
items AS (
    SELECT *, count(*) OVER (PARTITION BY stock_code) AS baskets
    FROM (
        SELECT DISTINCT customer_id, invoice, stock_code FROM dated_sales
        WHERE invoice_ts < cutoff_date AND invoice IS NOT NULL AND stock_code IS NOT NULL
    )
),
pairs AS (
    SELECT one.stock_code, other.stock_code AS companion, one.baskets AS a, other.baskets AS b, count(*) AS shared
    FROM items one JOIN items other USING (customer_id, invoice) WHERE one.stock_code != other.stock_code GROUP BY ALL
),
bundles AS (
    SELECT stock_code,
           CAST(row_number() OVER (PARTITION BY stock_code ORDER BY shared DESC, companion) AS INTEGER) AS "position",
           companion, shared AS shared_baskets, shared / a AS confidence, shared * n / (a * b) AS lift
    FROM pairs, (SELECT count(DISTINCT (customer_id, invoice)) AS n FROM items)
    WHERE shared >= 5 AND shared * n > a * b QUALIFY "position" <= 10
)"""


def product_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten co-purchased products for each product, using pre-holdout baskets."""
    inputs = QueryInputs(spark, data_dir)
    return bundles.product_bundles(inputs.sales, inputs.cutoff)


PRODUCT_BUNDLES_SQL = f"{_WITH_BUNDLES} SELECT * FROM bundles"


def cross_sell_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write facts, products and segments, then recommend three unpurchased products per loyal or promising customer."""
    lines_df = QueryInputs(spark, data_dir).lines
    warehouse = create_scratch_warehouse(spark)
    builders = (ingestion.build_facts, ingestion.build_products)
    run_concurrently(
        spark, *[partial(build_fn, warehouse, lines_df) for build_fn in builders]
    )
    analysis.build_rfm(warehouse)
    analysis.build_segments(warehouse)
    return campaigns.build_cross_sell(warehouse)


CROSS_SELL_JOB_SQL = f"""{_WITH_BUNDLES},
owned AS (
    SELECT DISTINCT customer_id, stock_code FROM dated_sales JOIN segmented USING (customer_id)
    WHERE invoice_ts < cutoff_date AND persona IN ('Loyal Customers', 'Promising / Potential')
),
suggested AS (
    SELECT customer_id, companion AS stock_code, owned.stock_code AS because_of, confidence
    FROM owned JOIN bundles USING (stock_code)
    QUALIFY row_number() OVER (PARTITION BY customer_id, companion ORDER BY confidence DESC, owned.stock_code) = 1
),
later AS (SELECT DISTINCT customer_id, stock_code, true AS bought FROM dated_sales WHERE invoice_ts >= cutoff_date)
SELECT customer_id,
       CAST(row_number() OVER (PARTITION BY customer_id ORDER BY confidence DESC, stock_code) AS INTEGER) AS "position",
       stock_code, description, because_of, confidence, bought IS NOT NULL AS bought_in_holdout
FROM suggested ANTI JOIN owned USING (customer_id, stock_code)
LEFT JOIN later USING (customer_id, stock_code) LEFT JOIN ({DIM_PRODUCT_SQL}) USING (stock_code)
QUALIFY "position" <= 3"""
