"""Queries for the star schema, its data quality audit and sales reports."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import sales_reports, star_schema
from tillroll.queries.shared import WITH_CUSTOMERS, QueryInputs


def fact_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return invoice lines with a customer ID and a positive price, adding a line total and cancellation flag."""
    return QueryInputs(spark, data_dir).facts


FACT_ORDERS_SQL = f"{WITH_CUSTOMERS} SELECT * FROM facts"


def valid_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return non-cancelled fact rows with a positive quantity, which downstream analyses treat as sales."""
    return QueryInputs(spark, data_dir).sales


VALID_SALES_SQL = f"{WITH_CUSTOMERS} SELECT * FROM sales"


def dim_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest invoice timestamp per customer and country."""
    return star_schema.dim_customer(QueryInputs(spark, data_dir).lines)


DIM_CUSTOMER_SQL = """
SELECT customer_id, country, min(invoice_ts) AS first_acquisition_ts
FROM raw_transactions WHERE customer_id IS NOT NULL GROUP BY ALL"""


def dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one description and the mean unit price per stock code."""
    return star_schema.dim_product(QueryInputs(spark, data_dir).lines)


AVG_PRICE_SQL = """CAST(
    sign(sum(price)) * ((CAST(abs(sum(price)) * 10000 AS HUGEINT) + 50 * count(price)) // (100 * count(price)))
    AS DOUBLE) / 100"""

DIM_PRODUCT_SQL = f"""
SELECT stock_code, max(description) AS description, {AVG_PRICE_SQL} AS avg_unit_price
FROM raw_transactions WHERE stock_code IS NOT NULL GROUP BY stock_code"""


def quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total raw rows, rows without a customer ID, cancellations and valid sales."""
    return star_schema.quality_audit(QueryInputs(spark, data_dir).lines)


QUALITY_AUDIT_SQL = f"""{WITH_CUSTOMERS}
SELECT count(*) AS total_raw_rows, count(*) - count(customer_id) AS missing_customer_rows,
       count(*) FILTER (left(invoice, 1) IN ('C', 'c')) AS cancelled_rows,
       (SELECT count(*) FROM sales) AS valid_sales_rows
FROM raw_transactions"""


def revenue_by_acquisition_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate monthly buyers, orders and revenue by the country of each customer's first invoice."""
    inputs = QueryInputs(spark, data_dir)
    return sales_reports.compute_revenue_by_acquisition_country(
        inputs.sales, star_schema.dim_customer(inputs.lines)
    )


REVENUE_BY_ACQUISITION_COUNTRY_SQL = f"""{WITH_CUSTOMERS},
homes AS (
    SELECT customer_id, country FROM raw_transactions WHERE invoice_ts IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY invoice_ts, country NULLS LAST) = 1
)
SELECT CAST(date_trunc('month', invoice_ts) AS DATE) AS invoice_month, country,
       count(DISTINCT customer_id) AS customers, count(DISTINCT invoice) AS orders, sum(total_price) AS revenue
FROM dated_sales JOIN homes USING (customer_id) GROUP BY ALL"""


def persona_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products per persona, ranked by distinct buyers before the cutoff."""
    inputs = QueryInputs(spark, data_dir)
    top_products_df = sales_reports.get_top_products_by_persona(
        inputs.sales, inputs.personas(), inputs.cutoff
    )
    return sales_reports.with_descriptions(top_products_df, inputs.lines)


PERSONA_TOP_PRODUCTS_SQL = f"""{WITH_CUSTOMERS},
demand AS (
    SELECT persona, stock_code, count(DISTINCT customer_id) AS buyers, sum(total_price) AS revenue
    FROM dated_sales JOIN segmented USING (customer_id)
    WHERE invoice_ts < cutoff_date AND stock_code IS NOT NULL GROUP BY ALL
)
SELECT persona,
       CAST(row_number() OVER (PARTITION BY persona ORDER BY buyers DESC, revenue DESC, stock_code) AS INTEGER)
           AS "position",
       stock_code, description, buyers, revenue
FROM demand JOIN ({DIM_PRODUCT_SQL}) USING (stock_code) QUALIFY "position" <= 10"""
