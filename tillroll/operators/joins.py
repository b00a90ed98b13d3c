"""Join utilities for null-safe joins, Bloom filter pruning, and salting skewed keys."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Approximate maximum fraction of a table that a single key may send to one task.
MAX_KEY_SHARE = 1 / 2000
# Keys with fewer rows than this are not worth salting, even in a small table.
MIN_ROWS_PER_SALT = 2000
# Maximum Bloom filter size in 64-bit words. The false positive rate is 1% at 20 million keys and 10% at 50 million.
BLOOM_FILTER_WORDS = 1 << 22


def null_safe_join(
    left: DataFrame, right: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``join_keys`` like SQL ``USING``, but with null-safe equality."""
    right_aliases = {name: f"_right_{name}" for name in join_keys}
    conditions = [
        F.col(name).eqNullSafe(F.col(alias)) for name, alias in right_aliases.items()
    ]
    joined = left.join(right.withColumnsRenamed(right_aliases), conditions, how)
    if how in ("right", "full"):
        joined = joined.withColumns(
            {name: F.coalesce(name, alias) for name, alias in right_aliases.items()}
        )
    return joined.drop(*right_aliases.values())


def build_bloom_filter(
    keys_df: DataFrame, join_keys: Sequence[str]
) -> Callable[[DataFrame], DataFrame]:
    """Return a transform that drops most rows with no matching key in ``keys_df``, without shuffling its input.

    Uses a blocked Bloom filter, so matching rows are never dropped. Only non-zero words are broadcast.
    Keys may be null, but their types must match on both sides.
    """
    hash_sql = f"xxhash64({', '.join(join_keys)})"
    word_index = F.expr(f"pmod(shiftright({hash_sql}, 18), {BLOOM_FILTER_WORDS})")
    mask = F.expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright({hash_sql}, {shift}) & 63))"
            for shift in (0, 6, 12)
        )
    )
    bloom_filter = F.broadcast(
        keys_df.groupBy(word_index.alias("_word")).agg(F.bit_or(mask).alias("_bits"))
    )
    may_match = (word_index == F.col("_word")) & (
        mask.bitwiseAND(F.col("_bits")) == mask
    )
    return lambda df: df.join(bloom_filter, may_match, "left_semi")


def find_skewed_customers(row_counts: DataFrame) -> dict[int, int]:
    """Return the number of salt buckets for each customer with too many rows for one task.

    ``row_counts`` holds each customer's row ``count``. Fewer than ``1 / MAX_KEY_SHARE`` customers can qualify,
    regardless of table size.
    """
    rows_per_salt = row_counts.agg(
        F.greatest(F.sum("count") * MAX_KEY_SHARE, F.lit(MIN_ROWS_PER_SALT))
    ).scalar()
    salt_counts = row_counts.select(
        "customer_id", F.ceil(F.col("count") / rows_per_salt).alias("salts")
    )
    return dict(salt_counts.filter("salts > 1").collect())


def salted_join_customers(
    df: DataFrame, customers: DataFrame, salt_counts: Mapping[int, int]
) -> DataFrame:
    """Inner-join ``df`` to a table with one row per customer, salting the customers in ``salt_counts``.

    ``salt_counts`` affects only the partitioning, not the resulting rows.
    """
    if not salt_counts:
        return df.join(customers, "customer_id")
    salt_lookup = pa.table(
        {"customer_id": list(salt_counts), "_salts": list(salt_counts.values())}
    )
    salt_lookup = F.broadcast(df.sparkSession.createDataFrame(salt_lookup))
    num_salts = F.coalesce("_salts", F.lit(1))
    # Hashing the partition id spreads out duplicate rows. Unlike a random salt, it is stable across task retries.
    salt = F.pmod(F.xxhash64(F.spark_partition_id(), *df.columns), num_salts)
    salted = df.join(salt_lookup, "customer_id", "left").select(
        *df.columns, salt.alias("_salt")
    )
    replicated_customers = customers.join(salt_lookup, "customer_id", "left").select(
        *customers.columns,
        F.explode(F.sequence(F.lit(0), num_salts - 1)).alias("_salt"),
    )
    return salted.join(replicated_customers, ["customer_id", "_salt"]).drop("_salt")
