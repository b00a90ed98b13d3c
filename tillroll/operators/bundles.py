"""Market basket analysis and product recommendations for the cross-sell campaign."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.campaigns import CAMPAIGN_BY_PERSONA, CROSS_SELL
from tillroll.functions.dates import Day, start_of_day
from tillroll.operators.ordering import rank_rows
from tillroll.session import materialize_as_parquet

COMPANIONS = 10
MIN_SHARED_BASKETS = 5
OFFERS = 3
# Larger baskets are split into blocks of about this many products to spread pair generation across tasks.
BLOCK_PRODUCTS = 500
# Target number of pairs or recommendations per task, small enough to aggregate in memory.
ROWS_PER_TASK = 2_000_000
# Skew threshold: products in more baskets than this are salted so their pairs are counted across several tasks.
HEAVY_BASKETS = 200_000

_BASKET = ["customer_id", "invoice"]


def product_bundles(
    sales: DataFrame,
    cutoff: Day,
    top_n: int = COMPANIONS,
    min_shared: int = MIN_SHARED_BASKETS,
    block_products: int = BLOCK_PRODUCTS,
) -> DataFrame:
    """Return each product's top companions before the cutoff, ranked by co-occurrence count and then stock code.

    A basket is one customer's invoice. A companion must co-occur in at least ``min_shared`` baskets and have a
    ``lift`` above 1. ``confidence`` is the fraction of the product's baskets that also contain the companion.
    """
    prior_sales = sales.filter(F.col("invoice_ts") < start_of_day(cutoff))
    itemsets = (
        prior_sales.dropna(subset=[*_BASKET, "stock_code"])
        .groupBy(*_BASKET)
        .agg(F.collect_set("stock_code"))
    )
    baskets = materialize_as_parquet(
        itemsets.drop(*_BASKET)
        .toDF("codes")
        .withColumn("basket", F.monotonically_increasing_id())
    )
    counts = (
        baskets.select(F.explode("codes").alias("stock_code"))
        .groupBy("stock_code")
        .count()
    )
    ranked = rank_rows(
        materialize_as_parquet(counts.filter(F.col("count") >= min_shared)),
        ["count", "stock_code"],
        "number",
    )
    products = materialize_as_parquet(
        ranked.rows.selectExpr("int(number) AS number", "stock_code", "count")
    )

    pairs = _count_cooccurrences(baskets, products, min_shared, block_products)
    lift_numerator = f"CAST(shared_baskets AS decimal(18,0)) * {baskets.count()}"
    lift_denominator = "CAST(product_baskets AS decimal(18,0)) * CAST(companion_baskets AS decimal(18,0))"
    rules = (
        pairs.selectExpr(
            "stack(2, low, high, high, low) AS (one, other)", "shared_baskets"
        )
        .join(products.toDF("one", "stock_code", "product_baskets"), "one")
        .join(products.toDF("other", "companion", "companion_baskets"), "other")
        .filter(f"{lift_numerator} > {lift_denominator}")
    )
    return _top_n_per_group(
        rules, "stock_code", [F.desc("shared_baskets"), F.asc("companion")], top_n
    ).selectExpr(
        "stock_code",
        "position",
        "companion",
        "shared_baskets",
        "shared_baskets / product_baskets AS confidence",
        f"double({lift_numerator}) / double({lift_denominator}) AS lift",
    )


def select_cross_sell_audience(segmented: DataFrame) -> DataFrame:
    """Return the IDs of customers whose persona maps to the cross-sell campaign."""
    personas = [
        persona
        for persona, campaign in CAMPAIGN_BY_PERSONA.items()
        if campaign == CROSS_SELL
    ]
    return segmented.filter(F.col("persona").isin(personas)).select("customer_id")


def cross_sell_offers(
    sales: DataFrame,
    cutoff: Day,
    audience: DataFrame,
    products: DataFrame,
    offers: int = OFFERS,
) -> DataFrame:
    """Recommend the highest-confidence companions of each customer's purchases before the cutoff.

    Products the customer already bought are excluded. ``because_of`` is the purchase that triggered the offer.
    ``bought_in_holdout`` evaluates the offer against later sales, which do not affect the ranking.
    """
    group_keys = ["customer_id", "stock_code"]
    is_before_cutoff = F.col("invoice_ts") < start_of_day(cutoff)
    purchases = materialize_as_parquet(
        sales.dropna(subset=["stock_code", "invoice_ts"])
        .join(audience, "customer_id", "left_semi")
        .groupBy(*group_keys)
        .agg(F.bool_or(is_before_cutoff).alias("is_owned"))
    )
    bundles = (
        product_bundles(sales, cutoff)
        .groupBy("stock_code")
        .agg(F.expr("collect_list(struct(companion, confidence)) AS bundle"))
    )
    bundles = materialize_as_parquet(
        bundles.selectExpr(
            "stock_code", "bundle.companion AS codes", "bundle.confidence AS shares"
        )
    )
    num_partitions = _estimate_num_partitions(purchases, purchases.count() * COMPANIONS)
    # Each purchase is shuffled by customer once, before its bundle is exploded. Later steps reuse that partitioning.
    bundled = purchases.repartition(num_partitions, "stock_code").join(
        bundles.hint("merge"), "stock_code", "left"
    )
    # Entry 0 is the purchased product; the remaining entries are its recommendations.
    entries_sql = "posexplode(if(is_owned AND codes IS NOT NULL, array_prepend(codes, stock_code), array(stock_code)))"
    candidates = (
        bundled.repartition(num_partitions, "customer_id")
        .selectExpr("*", f"{entries_sql} AS (entry, candidate)")
        .withColumn("confidence", F.expr("get(shares, entry - 1)"))
        .groupBy("customer_id", "candidate")
        .agg(
            F.max("confidence").alias("confidence"),
            F.expr(
                "min(struct(-confidence, stock_code)) FILTER (WHERE entry > 0) AS reason"
            ),
            F.expr("bool_or(is_owned) FILTER (WHERE entry = 0) AS is_owned"),
        )
    )
    eligible = candidates.filter(
        "confidence IS NOT NULL AND is_owned IS NOT TRUE"
    ).selectExpr(
        "customer_id",
        "candidate AS stock_code",
        "reason.stock_code AS because_of",
        "confidence",
        "is_owned",
    )
    top_offers = _top_n_per_group(
        eligible, "customer_id", [F.desc("confidence"), F.asc("stock_code")], offers
    )
    details = (
        "description",
        "because_of",
        "confidence",
        "is_owned IS NOT NULL AS bought_in_holdout",
    )
    return top_offers.join(products, "stock_code", "left").selectExpr(
        "customer_id", "position", "stock_code", *details
    )


def summarize_offer_reach(audience: DataFrame, offers: DataFrame) -> DataFrame:
    """Return one row counting the audience, customers with an offer, and customers who bought an offered product."""
    customers = offers.groupBy("customer_id").agg(
        F.bool_or("bought_in_holdout").alias("bought")
    )
    return audience.join(customers, "customer_id", "left").agg(
        F.count("*").alias("audience"),
        F.count("bought").alias("offered"),
        F.count_if("bought").alias("bought"),
    )


def _count_cooccurrences(
    baskets: DataFrame, products: DataFrame, min_shared: int, block_products: int
) -> DataFrame:
    """Count baskets per pair of product indices (``low``, ``high``), keeping counts of at least ``min_shared``.

    Most pairs occur once or twice, so map-side aggregation saves little. Index arrays are shuffled instead, and
    each pair is generated, counted and usually filtered out in the partition of its less frequent product.
    """
    num_partitions = _estimate_num_partitions(
        baskets,
        baskets.selectExpr(
            "sum(bigint(size(codes)) * (size(codes) + 1) DIV 2)"
        ).first()[0]
        or 0,
    )
    min_skewed_index = (
        products.filter(F.col("count") > HEAVY_BASKETS).agg(F.min("number")).first()[0]
    )
    salt = F.when(
        F.col("low") >= F.lit(min_skewed_index),
        F.pmod(F.hash("basket"), F.lit(num_partitions)) + 1,
    ).otherwise(0)
    pair_blocks = _build_pair_blocks(
        baskets, products, block_products, num_partitions
    ).select("low", salt.alias("salt"), "higher")
    return (
        pair_blocks.repartition(
            num_partitions, *(["low"] if min_skewed_index is None else ["low", "salt"])
        )
        .select("low", "salt", F.explode("higher").alias("high"))
        .groupBy("low", "salt", "high")
        .count()
        .filter(f"salt > 0 OR count >= {min_shared}")
        .groupBy("low", "high")
        .agg(F.sum("count").alias("shared_baskets"))
        .filter(F.col("shared_baskets") >= min_shared)
    )


def _build_pair_blocks(
    baskets: DataFrame, products: DataFrame, block_products: int, num_partitions: int
) -> DataFrame:
    """Pair each product index ``low`` with the ``higher`` indices in its basket, as one array per pair of blocks."""
    tile_keys = ["basket", "first_block", "last_block"]
    tiles = (
        baskets.filter("size(codes) > 1")
        .selectExpr(
            "basket",
            f"int(ceil(size(codes) / {block_products})) AS blocks",
            "explode(codes) AS stock_code",
        )
        .join(products, "stock_code")
        .selectExpr(
            "basket",
            "number",
            "number % blocks AS block",
            "explode(sequence(0, blocks - 1)) AS other",
        )
        .selectExpr(
            "basket",
            "least(block, other)",
            "greatest(block, other)",
            "number",
            "block < other",
        )
        .toDF(*tile_keys, "number", "is_first")
        .repartition(num_partitions, *tile_keys)
        .groupBy(*tile_keys)
        .agg(
            F.expr("sort_array(collect_list(number)) AS numbers"),
            F.expr("collect_list(number) FILTER (WHERE is_first) AS firsts"),
        )
    )
    tail_sql = "slice(numbers, place + 2, size(numbers))"
    higher_sql = f"""CASE WHEN first_block = last_block THEN {tail_sql}
                      WHEN array_contains(firsts, low) THEN array_except({tail_sql}, firsts)
                      ELSE array_intersect({tail_sql}, firsts) END AS higher"""
    exploded = tiles.selectExpr("*", "posexplode(numbers) AS (place, low)").filter(
        "place + 1 < size(numbers)"
    )
    return exploded.selectExpr("basket", "low", higher_sql)


def _estimate_num_partitions(df: DataFrame, rows: int) -> int:
    return max(
        df.sparkSession.sparkContext.defaultParallelism, math.ceil(rows / ROWS_PER_TASK)
    )


def _top_n_per_group(
    rows: DataFrame, group: str, order_by: list[Column], n: int
) -> DataFrame:
    """Return the top ``n`` rows per group with their ``position``. Spark also applies the limit before the shuffle."""
    position = F.row_number().over(Window.partitionBy(group).orderBy(*order_by))
    return rows.withColumn("position", position).filter(F.col("position") <= n)
