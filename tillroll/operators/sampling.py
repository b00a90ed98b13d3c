"""Exact-size train/test splits and class weights.

Customers are sampled in order of a seeded hash of their id, so splits are deterministic. ``randomSplit``
and ``sampleBy`` would give approximate sizes that depend on the partitioning.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.ordering import rank_rows
from tillroll.operators.quantiles import OrderStatistics

TRAIN, TEST = "train", "test"
TEST_SHARE = Fraction(1, 5)
SEED = 42
TEST_FOLD = 0


def allocate_sample_sizes(class_sizes: Sequence[int], fraction: Fraction) -> list[int]:
    """Allocate ``fraction`` of all rows, rounded up, to classes by largest remainder. Ties go to earlier classes."""
    sample_size = math.ceil(sum(class_sizes) * fraction)
    total = sum(class_sizes) or 1
    allocations = [size * sample_size // total for size in class_sizes]
    by_remainder = sorted(
        range(len(class_sizes)),
        key=lambda index: -(class_sizes[index] * sample_size % total),
    )
    for index in by_remainder[: sample_size - sum(allocations)]:
        allocations[index] += 1
    return allocations


def random_split(
    customers: DataFrame, test_share: Fraction | float = TEST_SHARE, seed: int = SEED
) -> DataFrame:
    """Add ``split`` to materialized ``customers``, with exactly ``test_share`` of rows, rounded up, in the test set."""
    return _assign_split(customers, ["true"], test_share, seed)


def stratified_split(
    labelled: DataFrame, test_share: Fraction | float = TEST_SHARE, seed: int = SEED
) -> DataFrame:
    """Split like :func:`random_split`, stratifying by ``is_churned`` to preserve the churn rate in both sets."""
    return _assign_split(
        labelled, ["is_churned = 0", "is_churned = 1"], test_share, seed
    )


def with_folds(
    split_df: DataFrame, num_folds: int, strata: Sequence[str] = (), seed: int = SEED
) -> DataFrame:
    """Add a ``fold`` column: 0 for test rows and 1 to ``num_folds`` for training rows.

    Training folds are assigned round-robin in a seeded order, so sizes differ by at most one, also within ``strata``.
    """
    order_by = [
        "split",
        *strata,
        F.xxhash64(F.lit("fold"), F.lit(seed), "customer_id"),
        "customer_id",
    ]
    fold = F.when(F.col("split") == TRAIN, F.col("fold") % num_folds + 1).otherwise(
        TEST_FOLD
    )
    return rank_rows(split_df, order_by, "fold").rows.withColumn(
        "fold", fold.cast("int")
    )


def summarize_split(split_df: DataFrame) -> DataFrame:
    """Return the row count and churn rate of each split."""
    return split_df.groupBy("split").agg(
        F.count("*").alias("n_rows"), F.avg("is_churned").alias("churn_rate")
    )


def with_class_weights(train_df: DataFrame, label_col: str = "is_churned") -> DataFrame:
    """Add a balanced class ``weight`` with mean 1 and the same total for each class. ``train_df`` is read twice."""
    counts = dict(train_df.groupBy(label_col).count().collect())
    total = sum(counts.values())
    weights = [
        F.when(F.col(label_col) == label, total / (len(counts) * count))
        for label, count in counts.items()
    ]
    return train_df.withColumn(
        "weight", F.coalesce(*weights, F.lit(None).cast("double"))
    )


def _assign_split(
    customers: DataFrame, strata: Sequence[str], test_share: Fraction | float, seed: int
) -> DataFrame:
    """Assign rows up to each stratum's hash threshold to the test set, without shuffling the input rows."""
    if not 0 <= test_share <= 1:
        raise ValueError("The test share must be from 0 to 1")
    hash_sql = f"double(xxhash64({seed}, customer_id))"
    order_stats = OrderStatistics(
        customers, [f"if({stratum}, {hash_sql}, NULL)" for stratum in strata]
    )
    test_sizes = allocate_sample_sizes(order_stats.sizes, Fraction(str(test_share)))
    thresholds = order_stats.at([[size - 1] if size else [] for size in test_sizes])
    test_predicates = [
        f"{stratum} AND NOT {cut_point.followed_by(hash_sql)}"
        for stratum, cut_points in zip(strata, thresholds, strict=True)
        for cut_point in cut_points
    ]
    return customers.withColumn(
        "split",
        F.when(F.expr(" OR ".join(test_predicates) or "false"), TEST).otherwise(TRAIN),
    )
