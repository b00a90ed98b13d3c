"""Sample a corpus to target token proportions by source, language and topic, using iterative proportional fitting.

Token counts are aggregated into a source by language by topic contingency table. Each category gets a scaling factor,
and the factors are raked one dimension at a time until the expected sample meets all three sets of targets (Deming and
Stephan, 1940). A document's sampling probability is the product of its three factors, capped at one. No step collects
a source's rows in one place, and the number of categories is unbounded: a small table is raked on the driver, and a
large one with the same algorithm in Spark.
"""

from __future__ import annotations

from collections.abc import Hashable, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.batches import apply_text_udf
from tillroll.llm.documents import DOC_KEY, key_columns, unwrap_rows, wrap_rows
from tillroll.llm.steps import stored
from tillroll.llm.tokenizing import encoder, resolve_vocabulary_path
from tillroll.llm.topics import fit_topics, word_vectors

DIMENSIONS = ("source", "lang", "topic")
_CELL_KEY_COLUMNS = [f"{dimension}_key" for dimension in DIMENSIONS]

MAX_SWEEPS = 1000
# Tables with up to this many cells (four numbers each) are raked on the driver and broadcast.
MAX_LOCAL_CELLS = 500_000
# For topic fitting, vectors are mean-centred per language for this many of the largest; the rest share one mean.
CENTRED_LANGUAGES = 250

# Raking has converged once a sweep changes no factor by more than this relative tolerance.
_TOLERANCE = 1e-9
# Conflicting targets make the factors diverge. This cap keeps them finite.
_MAX_FACTOR = 1e100


@dataclass(frozen=True)
class TemperedWeights:
    """Weights proportional to each value's token count raised to ``exponent``: 0 is uniform, 1 keeps the input mix.

    Every value is a category, including null. Set ``categories`` to keep that many of the largest values and group
    the rest with null.
    """

    exponent: float
    categories: int | None = None


# Weights by value. The key None covers null and all unlisted values, and its weight defaults to 0.
Targets = Mapping[Hashable, float] | TemperedWeights


@dataclass(frozen=True)
class Mixture:
    """The sampling plan returned by :func:`plan_mixture`.

    ``documents`` has, per input row: ``doc_id``, ``source``, ``lang``, ``topic``, ``n_tokens``, ``probability``,
    ``sampled`` and the document key. ``report`` has, per ``dimension`` and ``category``, the ``available`` and
    ``target`` token counts and the count ``expected`` in the sample, which falls short when targets conflict.
    """

    documents: DataFrame
    report: DataFrame

    def sample(self, docs: DataFrame) -> DataFrame:
        """Return the rows of ``docs`` that the plan sampled, with all columns unchanged."""
        return unwrap_rows(
            wrap_rows(docs).join(
                self.documents.filter("sampled").select(*DOC_KEY), DOC_KEY, "semi"
            )
        )


def plan_mixture(
    docs: DataFrame,
    *,
    sources: Targets = TemperedWeights(0.0),
    languages: Targets = TemperedWeights(0.7),
    topics: Targets = TemperedWeights(0.5),
    token_share: float = 0.5,
    topic_column: str | None = None,
    learned_topics: int = 8,
    vocabulary: str | None = None,
    seed: int = 42,
    max_sweeps: int = MAX_SWEEPS,
    max_local_cells: int = MAX_LOCAL_CELLS,
) -> Mixture:
    """Calibrate and draw a sample of ``token_share`` of all tokens, without replacement.

    Topics are read from ``topic_column`` if given, and otherwise learned from the texts. A category with fewer tokens
    than its weight requires is targeted in full, and the shortfall is redistributed among the others.
    ``max_local_cells`` only affects performance.

    A null or empty text has zero tokens and still gets its cell's probability. The random draw depends only on
    ``seed``, the id and the text, so duplicate rows are kept or dropped together and retries are deterministic. Other
    columns are ignored, and empty input produces an empty plan.
    """
    if not 0 < token_share <= 1:
        raise ValueError("token_share must be above 0 and at most 1")
    profiles = stored(
        _profile_documents(docs, topic_column, resolve_vocabulary_path(vocabulary))
    )
    if topic_column is None:
        top_languages = _top_values_by_tokens(profiles, "lang", CENTRED_LANGUAGES)
        profiles = profiles.withColumn(
            "language", _value_position(top_languages, "lang")
        )
        model = fit_topics(profiles, len(top_languages) + 1, learned_topics, seed=seed)
        profiles = stored(
            profiles.withColumn("topic", model.column()).drop("vector", "language")
        )

    targets = dict(zip(DIMENSIONS, (sources, languages, topics)))
    profiles = profiles.withColumn(
        "categories", F.array(*[_category(profiles, *item) for item in targets.items()])
    )
    profiles = profiles.withColumns(
        {
            key: F.xxhash64(F.col("categories")[axis])
            for axis, key in enumerate(_CELL_KEY_COLUMNS)
        }
    )
    cells = stored(
        profiles.groupBy(*_CELL_KEY_COLUMNS, "categories").agg(
            F.sum("n_tokens").alias("tokens")
        )
    )
    margins = _allocate_token_budget(
        _compute_margins(cells, list(targets.values())), token_share
    )

    fits_in_memory = cells.count() <= max_local_cells
    raked = (_rake_in_memory if fits_in_memory else _rake_in_spark)(
        cells.drop("categories"), margins, max_sweeps
    )
    # Round off floating-point differences caused by summation order.
    calibrated = raked.select(
        *_CELL_KEY_COLUMNS,
        F.round(F.least("factor", F.lit(1.0)), 12).alias("probability"),
    )
    uniform_draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), *DOC_KEY), 11) / 2.0**53
    documents = profiles.join(
        F.broadcast(calibrated) if fits_in_memory else calibrated, _CELL_KEY_COLUMNS
    ).select(
        "doc_id",
        *DIMENSIONS,
        "n_tokens",
        "probability",
        (uniform_draw < F.col("probability")).alias("sampled"),
        *DOC_KEY,
    )
    dimension = F.lit(list(DIMENSIONS))[F.col("axis")].alias("dimension")
    report = _with_expected(margins, raked).select(
        dimension, "category", "available", "target", "expected"
    )
    return Mixture(documents, report)


def rake(
    tokens: np.ndarray,
    categories: Sequence[np.ndarray],
    target_margins: Sequence[np.ndarray],
    max_sweeps: int = MAX_SWEEPS,
) -> np.ndarray:
    """Return per-cell probabilities whose expected tokens per category match ``target_margins`` where feasible.

    ``categories`` holds, for each dimension, the category index of every cell. The first dimension is raked last, so
    it takes precedence when the targets cannot all be met.
    """
    factors = np.ones(len(tokens))
    for _ in range(max_sweeps):
        prev_factors = factors
        for category_idx, targets in reversed(
            list(zip(categories, target_margins, strict=True))
        ):
            expected = np.bincount(
                category_idx, tokens * np.minimum(factors, 1), len(targets)
            )
            correction = np.divide(
                targets,
                expected,
                out=np.zeros(len(targets)),
                where=expected > 1 / _MAX_FACTOR,
            )
            factors = np.minimum(factors * correction[category_idx], _MAX_FACTOR)
        if np.allclose(factors, prev_factors, rtol=_TOLERANCE, atol=0):
            break
    return np.minimum(factors, 1)


def _rake_in_memory(cells: DataFrame, margins: DataFrame, max_sweeps: int) -> DataFrame:
    """Add ``factor`` to ``cells`` by raking on the driver. The caller must check that the table fits in memory."""
    table = cells.toArrow().sort_by([(key, "ascending") for key in _CELL_KEY_COLUMNS])
    targets = margins.select("axis", "key", "target").toArrow()
    axes = [
        targets.filter(pc.equal(targets["axis"], axis))
        for axis in range(len(_CELL_KEY_COLUMNS))
    ]
    categories = [
        pc.index_in(table[key], axis["key"].combine_chunks()).to_numpy()
        for key, axis in zip(_CELL_KEY_COLUMNS, axes)
    ]
    factors = rake(
        table["tokens"].to_numpy(),
        categories,
        [axis["target"].to_numpy() for axis in axes],
        max_sweeps,
    )
    return cells.sparkSession.createDataFrame(
        table.append_column("factor", pa.array(factors))
    )


def _rake_in_spark(cells: DataFrame, margins: DataFrame, max_sweeps: int) -> DataFrame:
    """Add ``factor`` to ``cells`` by running the :func:`rake` algorithm as materialized aggregations and joins."""
    cells = cells.withColumn("factor", F.lit(1.0))
    correction = F.when(
        F.col("expected") > 1 / _MAX_FACTOR, F.col("target") / F.col("expected")
    ).otherwise(0.0)
    corrected_factor = F.least(
        F.col("factor") * F.col("correction"), F.lit(_MAX_FACTOR)
    )
    for _ in range(max_sweeps):
        cells = cells.withColumn("before", F.col("factor"))
        for axis, key in reversed(list(enumerate(_CELL_KEY_COLUMNS))):
            margin = _with_expected(margins.filter(F.col("axis") == axis), cells)
            corrections = stored(
                margin.select(F.col("key").alias(key), correction.alias("correction"))
            )
            cells = stored(
                cells.join(corrections, key)
                .withColumn("factor", corrected_factor)
                .drop("correction")
            )
        if cells.filter(f"abs(factor - before) > {_TOLERANCE} * before").isEmpty():
            break
    return cells


def _with_expected(margins: DataFrame, cells: DataFrame) -> DataFrame:
    """Add each category's ``expected`` sampled token count, given the factors in ``cells``."""
    exploded = cells.select(
        F.posexplode(F.array(*_CELL_KEY_COLUMNS)).alias("axis", "key"),
        "tokens",
        "factor",
    )
    expected = exploded.groupBy("axis", "key").agg(
        F.expr("sum(tokens * least(factor, 1)) AS expected")
    )
    return margins.join(expected, ["axis", "key"])


def _profile_documents(
    docs: DataFrame, topic_column: str | None, vocabulary: str
) -> DataFrame:
    """Compute the per-row metadata needed for planning. This is the only pass over the texts."""

    def count_tokens(texts: pa.Array) -> pa.Array:
        return pa.array(np.diff(encoder(vocabulary).encode(texts)[1]))

    if topic_column is None:
        topic_input = apply_text_udf(word_vectors, "array<tinyint>").alias("vector")
    else:
        topic_input = F.col(topic_column).alias("topic")
    n_tokens = apply_text_udf(count_tokens, "long").alias("n_tokens")
    return docs.select(
        *key_columns(), "doc_id", "source", "lang", n_tokens, topic_input
    )


def _top_values_by_tokens(profiles: DataFrame, dimension: str, limit: int) -> list:
    token_counts = (
        profiles.dropna(subset=dimension)
        .groupBy(dimension)
        .agg(F.sum("n_tokens").alias("tokens"))
    )
    return [
        value
        for value, _ in token_counts.orderBy(F.desc("tokens"), dimension).take(limit)
    ]


def _value_position(values: list, column: str) -> Column:
    """Return the 1-based index of the column's value in ``values``, or 0 if it is null or not listed."""
    if not values:
        return F.lit(0).cast("long")
    return F.coalesce(F.array_position(F.lit(values), F.col(column)), F.lit(0))


def _category(profiles: DataFrame, dimension: str, targets: Targets) -> Column:
    """Return the dimension's value as a string, or null if ``targets`` puts it in the catch-all category."""
    if not isinstance(targets, TemperedWeights):
        listed_values = [value for value in targets if value is not None]
    elif targets.categories is not None:
        listed_values = _top_values_by_tokens(profiles, dimension, targets.categories)
    else:
        return F.col(dimension).cast("string")
    return F.lit([None, *map(str, listed_values)])[
        _value_position(listed_values, dimension)
    ].cast("string")


def _compute_margins(cells: DataFrame, targets: Sequence[Targets]) -> DataFrame:
    """Compute the ``key``, ``available`` tokens and ``weight`` per ``axis`` (dimension index) and ``category``."""
    exploded = cells.select(
        F.posexplode("categories").alias("axis", "category"), "tokens"
    )
    totals = exploded.groupBy("axis", "category").agg(
        F.sum("tokens").alias("available")
    )
    weight = F.array(*map(_weight, targets))[F.col("axis")]
    return stored(totals.withColumns({"key": F.xxhash64("category"), "weight": weight}))


def _weight(targets: Targets) -> Column:
    if isinstance(targets, TemperedWeights):
        return F.pow(F.greatest("available", F.lit(1)), float(targets.exponent))
    listed_values = [value for value in targets if value is not None]
    weights = np.array(
        [targets.get(value, 0) for value in (None, *listed_values)], float
    )
    if not np.isfinite(weights).all() or (weights < 0).any() or not weights.any():
        raise ValueError("Target weights must be finite, not negative and not all zero")
    return F.lit(weights.tolist())[
        _value_position(list(map(str, listed_values)), "category")
    ]


def _allocate_token_budget(margins: DataFrame, token_share: float) -> DataFrame:
    """Add ``target``: the token budget split in proportion to ``weight`` and capped at ``available`` per category.

    Each dimension has a tokens-per-weight rate, which is raised until no more of its categories reach their cap.
    """
    rates = [0.0] * len(DIMENSIONS)
    while True:
        requested = F.lit(rates)[F.col("axis")] * F.col("weight")
        is_capped = requested >= F.col("available")
        remaining_budget = token_share * F.sum("available") - F.sum(
            F.when(is_capped, F.col("available")).otherwise(0)
        )
        uncapped_weight = F.sum(F.when(~is_capped, F.col("weight")))
        new_rates = dict(
            margins.groupBy("axis")
            .agg(F.try_divide(remaining_budget, uncapped_weight))
            .collect()
        )
        prev_rates, rates = rates, [
            max(rate, new_rates.get(axis) or 0.0) for axis, rate in enumerate(rates)
        ]
        if np.allclose(rates, prev_rates, rtol=1e-12, atol=0):
            return margins.withColumn("target", F.least(requested, "available"))
