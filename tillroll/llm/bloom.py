"""A blocked Bloom filter that drops rows before a shuffle, using only native Spark expressions.

The driver holds several copies of any broadcast data, so the filter is sized by key count, broadcast as dense pages
instead of one row per word, and capped at 8 MiB. Exceeding its capacity only raises the false positive rate.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.steps import stored

_PAGE_WORDS = 1024
# Spark doubles a broadcast table's buffer when it is full. This many pages, including headers, just fit in 8 MiB.
_MAX_PAGES = 1000
# Gives a false positive rate of about 0.5% until the filter reaches its maximum size.
_KEYS_PER_WORD = 4
# Key count at which the largest filter has a false positive rate of about 3%.
CAPACITY = 8 * _MAX_PAGES * _PAGE_WORDS


def bloom_filter_by_key(
    probe_df: DataFrame, build_df: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Return the rows of ``probe_df`` whose key is in ``build_df``, plus some false positives.

    ``build_df`` should be materialised, and ``key_cols`` must have the same types on both sides.
    """
    return bloom_filter_by_hash(
        probe_df, build_df, f"xxhash64({', '.join(key_cols)})", build_df.count()
    )


def bloom_filter_by_hash(
    probe_df: DataFrame, build_df: DataFrame, hash_sql: str, num_keys: int
) -> DataFrame:
    """Return the rows of ``probe_df`` whose hash is in ``build_df``, plus some false positives.

    ``hash_sql`` is a SQL expression for a 64-bit hash. ``num_keys`` is the number of keys in ``build_df``.
    """
    num_pages = min(
        max(math.ceil(num_keys / (_KEYS_PER_WORD * _PAGE_WORDS)), 1), _MAX_PAGES
    )
    page_sql = f"shiftright(shiftrightunsigned({hash_sql}, 34) * {num_pages}, 30)"
    word_sql = f"int(shiftright({hash_sql}, 24) & {_PAGE_WORDS - 1})"
    mask_sql = " | ".join(
        f"shiftleft(1L, int(shiftright({hash_sql}, {shift}) & 63))"
        for shift in (0, 6, 12, 18)
    )
    zero_words = probe_df.sparkSession.range(num_pages).selectExpr(
        "id AS _page", f"explode(sequence(0, {_PAGE_WORDS - 1})) AS word", "0L AS bits"
    )
    word_masks = zero_words.union(build_df.selectExpr(page_sql, word_sql, mask_sql))
    words = (
        word_masks.repartition("_page")
        .groupBy("_page", "word")
        .agg(F.bit_or("bits").alias("bits"))
    )
    pages = stored(
        words.groupBy("_page").agg(
            F.expr("sort_array(collect_list(struct(word, bits))).bits AS _words")
        )
    )
    may_match = f"_page = {page_sql} AND (({mask_sql}) & ~_words[{word_sql}]) = 0"
    # Avoid a semi join: Spark would push it below the hash projection and rehash for every reference to the key.
    return probe_df.join(F.broadcast(pages), F.expr(may_match)).select(
        *probe_df.columns
    )
