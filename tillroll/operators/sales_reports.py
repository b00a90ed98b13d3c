"""Reports that join sales to customer attributes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.dates import Day, start_of_day, month_start
from tillroll.operators.joins import salted_join_customers, find_skewed_customers
from tillroll.operators.star_schema import dim_product
from tillroll.session import materialize

TOP_PRODUCTS = 10


def get_acquisition_country(customer_dimension: DataFrame) -> DataFrame:
    """Return the country where each customer was first seen, breaking ties alphabetically with nulls last."""
    first_country = F.expr(
        "min(struct(first_acquisition_ts, country IS NULL, country)).country AS country"
    )
    return (
        customer_dimension.filter("first_acquisition_ts IS NOT NULL")
        .groupBy("customer_id")
        .agg(first_country)
    )


def compute_revenue_by_acquisition_country(
    sales: DataFrame, customer_dimension: DataFrame
) -> DataFrame:
    """Aggregate customers, orders and revenue by month and acquisition country. Customers who moved count once."""
    orders = materialize(
        sales.filter("invoice_ts IS NOT NULL")
        .groupBy(
            "customer_id", "invoice", month_start("invoice_ts").alias("invoice_month")
        )
        .agg(F.sum("total_price").alias("revenue"))
    )
    orders_with_country = _join_customers(
        orders, get_acquisition_country(customer_dimension)
    )
    return orders_with_country.groupBy("invoice_month", "country").agg(
        F.count_distinct("customer_id").alias("customers"),
        F.count_distinct("invoice").alias("orders"),
        F.sum("revenue").alias("revenue"),
    )


def get_top_products_by_persona(
    sales: DataFrame, segmented: DataFrame, cutoff: Day, top_n: int = TOP_PRODUCTS
) -> DataFrame:
    """Return each persona's ``top_n`` products before the cutoff, by buyer count, then revenue, then stock code."""
    purchases = materialize(
        sales.filter(
            F.col("stock_code").isNotNull()
            & (F.col("invoice_ts") < start_of_day(cutoff))
        )
        .groupBy("customer_id", "stock_code")
        .agg(F.sum("total_price").alias("revenue"))
    )
    product_totals = (
        _join_customers(purchases, segmented.select("customer_id", "persona"))
        .groupBy("persona", "stock_code")
        .agg(F.count("*").alias("buyers"), F.sum("revenue").alias("revenue"))
    )
    # Spark applies the window group limit before and after the shuffle, so no task gets all of a persona's products.
    rank_window = Window.partitionBy("persona").orderBy(
        F.desc("buyers"), F.desc("revenue"), "stock_code"
    )
    return product_totals.withColumn(
        "position", F.row_number().over(rank_window)
    ).filter(F.col("position") <= top_n)


def with_descriptions(top_products: DataFrame, lines: DataFrame) -> DataFrame:
    """Add descriptions to the small result of :func:`get_top_products_by_persona`, reading only matching lines."""
    top_products = materialize(top_products)
    stock_codes = {code for (code,) in top_products.select("stock_code").collect()}
    descriptions = dim_product(
        lines.filter(F.col("stock_code").isin(sorted(stock_codes)))
    )
    return top_products.join(F.broadcast(descriptions), "stock_code", "left").select(
        "persona", "position", "stock_code", "description", "buyers", "revenue"
    )


def _join_customers(materialized: DataFrame, customers: DataFrame) -> DataFrame:
    return salted_join_customers(
        materialized,
        customers,
        find_skewed_customers(materialized.groupBy("customer_id").count()),
    )
