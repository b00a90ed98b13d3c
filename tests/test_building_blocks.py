"""Test quantiles, ranks, running totals and salted joins against Python reference results."""

import random
from collections import Counter
from fractions import Fraction
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.samples import columns, to_sorted_tuples
from tillroll.operators.joins import (
    salted_join_customers,
    find_skewed_customers,
    null_safe_join,
)
from tillroll.operators.ordering import rank_rows, with_running_totals
from tillroll.operators.quantiles import OrderStatistics

pytestmark = pytest.mark.usefixtures("as_on_a_cluster")


def generate_edge_case_series(size):
    rng = random.Random(1)
    return {
        "tied": [rng.choice([1.0, 1.0, 1.0, 2.0, 900.0]) for _ in range(size)],
        "constant": [7.0] * size,
        "long_tail": [round(rng.paretovariate(0.3), 2) for _ in range(size)],
        "negative": [-rng.uniform(3e6, 9e7) for _ in range(size)],
        "bunched": [1e6 + rng.randrange(50) * 2**-32 for _ in range(size)],
        "around_zero": [
            rng.choice([-1, 1]) * rng.choice([0.0, 10.0 ** -rng.randrange(12)])
            for _ in range(size)
        ],
        "sparse": [rng.random() if rng.random() < 0.01 else None for _ in range(size)],
    }


@pytest.mark.parametrize("max_rows_to_sort", [1, 40, 10_000])
def test_order_statistics_match_full_sort(spark, max_rows_to_sort):
    ids = [-(2**63), 2**63 - 1, *range(2**60, 2**60 + 1500), *range(-750, 748)]
    series = generate_edge_case_series(len(ids))
    sorted_series = [
        sorted(row for row in zip(values, ids, strict=True) if row[0] is not None)
        for values in series.values()
    ]
    positions = [
        [0, len(rows) // 5, len(rows) // 2, len(rows) - 2, len(rows) - 1]
        for rows in sorted_series
    ]

    statistics = OrderStatistics(
        columns(spark, customer_id=ids, **series), list(series), max_rows_to_sort
    )
    assert statistics.sizes == [len(rows) for rows in sorted_series]
    assert statistics.at(positions) == [
        [rows[position] for position in series_positions]
        for rows, series_positions in zip(sorted_series, positions, strict=True)
    ]


def test_interpolated_quantiles_match_numpy(spark):
    series = generate_edge_case_series(1000)
    probabilities = [Fraction(0), Fraction(1, 4), Fraction(2, 3), Fraction(1)]
    statistics = OrderStatistics(
        columns(spark, customer_id=range(1000), **series), [*series, "NULL"]
    )
    *actual, null_column_quantiles = statistics.interpolated_quantiles(probabilities)
    assert null_column_quantiles == []
    for quantiles, values in zip(actual, series.values(), strict=True):
        non_null_values = [value for value in values if value is not None]
        assert quantiles == pytest.approx(
            np.quantile(non_null_values, list(map(float, probabilities))), rel=1e-12
        )


def test_ranks_are_global_and_skewed_sort_key_is_split_across_partitions(spark):
    df = spark.range(6000).selectExpr("id", "if(id % 3 > 0, 1, id % 50) AS orders")
    ranking = rank_rows(df, [F.desc("orders"), "id"], "place")
    ranked_rows = ranking.rows.withColumn("task", F.spark_partition_id()).collect()
    assert ranking.size == 6000
    assert [
        row.place for row in sorted(ranked_rows, key=lambda row: (-row.orders, row.id))
    ] == list(range(1, 6001))
    assert max(Counter(row.task for row in ranked_rows).values()) < 1500


def test_running_totals_restart_in_each_group(spark):
    df = spark.range(2000).selectExpr(
        "if(id % 2 = 0, 'big', string(id % 37)) AS name", "id", "id % 5 AS amount"
    )
    totals_df = with_running_totals(
        df, "name", F.desc("id"), {"amount": F.col("amount")}
    )
    totals = totals_df.withColumn("task", F.spark_partition_id()).collect()
    assert (
        len(totals) == 2000 and max(Counter(row.task for row in totals).values()) < 400
    )
    for name in {row.name for row in totals}:
        group = sorted(
            (row for row in totals if row.name == name), key=lambda row: -row.id
        )
        expected = list(accumulate(row.amount for row in group))
        assert [(row.amount_so_far, row.amount_in_all) for row in group] == [
            (x, expected[-1]) for x in expected
        ]


def test_salted_join_spreads_identical_rows_of_skewed_customer_across_partitions(spark):
    lines = spark.range(0, 90_000, numPartitions=40).selectExpr(
        "if(id % 2 = 0, 0L, id % 3000) AS customer_id"
    )
    customers = spark.range(2000).selectExpr("id AS customer_id", "id * 2 AS double_id")
    skewed_customers = find_skewed_customers(lines.groupBy("customer_id").count())
    assert list(skewed_customers) == [0]

    joined = (
        salted_join_customers(lines, customers, skewed_customers)
        .withColumn("task", F.spark_partition_id())
        .toPandas()
    )
    assert len(joined) == lines.where("customer_id < 2000").count()
    assert (joined.double_id == joined.customer_id * 2).all()
    assert joined.task.value_counts(normalize=True).max() < 0.3


def test_null_safe_join_matches_null_keys(spark):
    left = columns(spark, key=["a", None], x=[1, 2])
    right = columns(spark, key=[None, "b"], y=[3, 4])
    assert to_sorted_tuples(null_safe_join(left, right, ["key"], "full")) == [
        (None, 2, 3),
        ("a", 1, None),
        ("b", None, 4),
    ]
