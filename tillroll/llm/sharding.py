"""Sharding by jump consistent hashing (Lamping and Veach, 2014), using only native Spark expressions.

Each key seeds a pseudorandom generator that produces increasing shard numbers, and the last one below the shard count
is its shard. No hash ring or lookup table is stored. Growing from ``n`` to ``m`` shards moves the minimum possible
fraction of keys, ``1 - n / m``, and moves them only to the new shards.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.documents import unwrap_rows
from tillroll.llm.expressions import named_struct
from tillroll.operators.ordering import rank_rows

# The multiplier of the published algorithm's 64-bit linear congruential generator.
_LCG_MULTIPLIER = 2862933555777941757
_LOW_32_BITS_MASK = 2**32 - 1


def jump_hash(key: Column, n_shards: int) -> Column:
    """Return the shard, from 0 to ``n_shards - 1``, for a non-null long ``key`` interpreted as unsigned."""
    if not 0 < n_shards < 2**31:
        raise ValueError("shards must be a positive 32-bit number")
    # A key needs about ln(n_shards) jumps, or n_shards at worst. Nested loops skip unused iterations in blocks.
    block = F.array_repeat(F.lit(0), math.isqrt(n_shards) + 1)

    def jump_once(state: Column, _: Column) -> Column:
        return F.when(state["target"] < n_shards, _jump_step(state)).otherwise(state)

    def jump_block(state: Column, _: Column) -> Column:
        return F.when(
            state["target"] < n_shards, F.aggregate(block, state, jump_once)
        ).otherwise(state)

    zero = F.lit(0).cast("long")
    initial_state = named_struct(
        high=F.shiftrightunsigned(key, 32),
        low=key.bitwiseAND(_LOW_32_BITS_MASK),
        shard=zero,
        target=zero,
    )
    return F.aggregate(
        block, initial_state, jump_block, lambda state: state["shard"].cast("int")
    )


def shard_for_key(key: Column | str, n_shards: int) -> Column:
    """Return the shard for a key of any type. The key is hashed first, so keep its type fixed; nulls share a shard."""
    return jump_hash(F.xxhash64(key), n_shards)


def assign_shards(df: DataFrame, n_shards: int, key: str = "doc_id") -> DataFrame:
    """Add ``shard`` and ``slot``, a contiguous zero-based row number within the shard, ordered by key.

    No rows are dropped. Rows with duplicate or null keys share a shard and get consecutive slots, nulls last, with
    ties broken deterministically by row content. Existing ``shard`` and ``slot`` columns are overwritten. Slots
    come from a range-partitioned sort, so a shard can span many tasks; only one offset per shard is broadcast.
    """
    sharded = df.select(
        shard_for_key(key, n_shards).alias("shard"),
        F.col(key).alias("key"),
        F.struct("*").alias("row"),
    )
    ranked = rank_rows(
        sharded,
        ["shard", F.asc_nulls_last("key"), F.xxhash64(F.to_json("row"))],
        "rank",
    ).rows
    shard_offsets = ranked.groupBy("shard").agg(F.min("rank").alias("first"))
    output_cols = {"shard": F.col("shard"), "slot": F.col("rank") - F.col("first")}
    return unwrap_rows(ranked.join(F.broadcast(shard_offsets), "shard"), output_cols)


def rows_to_move(
    df: DataFrame, n_shards: int, new_n_shards: int, key: str = "doc_id"
) -> DataFrame:
    """Return the rows that move from ``shard`` to ``grown_shard`` when shards are added. No shuffle is needed."""
    shard_cols = {
        "shard": shard_for_key(key, n_shards),
        "grown_shard": shard_for_key(key, new_n_shards),
    }
    return df.withColumns(shard_cols).filter("shard <> grown_shard")


def write_shards(df: DataFrame, path: str, n_shards: int, key: str = "doc_id") -> None:
    """Write a new Parquet table partitioned by shard. Large shards are split across multiple write tasks."""
    df.withColumn("shard", shard_for_key(key, n_shards)).hint(
        "rebalance", "shard"
    ).write.partitionBy("shard").parquet(path)


def _jump_step(state: Column) -> Column:
    """Move to the target shard, advance the generator, and compute the next target.

    Spark arithmetic raises on overflow, so the generator works on 32-bit halves. The multiplier's low half is
    represented as a negative number, which keeps every product within a signed long.
    """
    low_factor = (_LCG_MULTIPLIER & _LOW_32_BITS_MASK) - 2**32
    high_factor = (_LCG_MULTIPLIER >> 32) + 1
    low = state["low"] * low_factor + 1
    cross_terms = (state["high"] * low_factor).bitwiseAND(_LOW_32_BITS_MASK) + (
        state["low"] * high_factor
    ).bitwiseAND(_LOW_32_BITS_MASK)
    high = (F.shiftright(low, 32) + cross_terms).bitwiseAND(_LOW_32_BITS_MASK)
    target = (state["target"] + 1) * (2.0**31 / (F.shiftright(high, 1) + 1))
    return named_struct(
        high=high,
        low=low.bitwiseAND(_LOW_32_BITS_MASK),
        shard=state["target"],
        target=target.cast("long"),
    )
