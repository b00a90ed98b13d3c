"""Topic clustering for an unlabelled corpus, using spherical k-means over the hashed content words of all documents."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.batches import from_matrix, to_matrix
from tillroll.llm.words import TokenizedTexts

DIMENSIONS = 64
# Shorter words are mostly stop words.
MIN_WORD_LENGTH = 4


def word_vectors(texts: pa.Array) -> pa.Array:
    """Return unit vectors quantized to int8, so that their sums do not depend on aggregation order."""
    return from_matrix(
        np.rint(
            127 * TokenizedTexts(texts).hashed_vectors(DIMENSIONS, MIN_WORD_LENGTH)
        ).astype(np.int8)
    )


@dataclass(frozen=True)
class TopicModel:
    """Topic centroids relative to each language's mean vector. Without centring, documents would cluster by language."""

    language_means: np.ndarray
    directions: np.ndarray

    def centred(self, vectors: pa.Array, languages: pa.Array) -> np.ndarray:
        return (
            to_matrix(vectors, DIMENSIONS) - self.language_means[languages.to_numpy()]
        )

    def nearest(self, vectors: pa.Array, languages: pa.Array) -> pa.Array:
        return pa.array(
            (self.centred(vectors, languages) @ self.directions.T).argmax(axis=1),
            pa.int32(),
        )

    def column(self) -> Column:
        """Return a column that assigns a topic from ``vector`` and ``language``. Ties go to the lowest topic id."""

        def assign_topic(vectors: pa.Array, languages: pa.Array) -> pa.Array:
            return self.nearest(vectors, languages)

        return F.arrow_udf(assign_topic, "int")("vector", "language")


def fit_topics(
    df: DataFrame,
    num_languages: int,
    num_topics: int,
    num_iterations: int = 4,
    seed: int = 42,
) -> TopicModel:
    """Cluster a materialized DataFrame with a ``vector`` and a ``language`` index from 0 to ``num_languages - 1``."""
    zero_means = np.zeros((num_languages, DIMENSIONS), np.int64)
    model = TopicModel(
        zero_means,
        _normalize_centroids(
            np.random.default_rng(seed).normal(size=(num_topics, DIMENSIONS))
        ),
    )
    sums, counts = _sum_vectors_by_group(
        df, model, num_languages, lambda _, language: language
    )
    model = TopicModel(
        np.rint(sums / np.maximum(counts, 1)).astype(np.int64), model.directions
    )
    for _ in range(num_iterations):
        sums, _ = _sum_vectors_by_group(df, model, num_topics, model.nearest)
        model = TopicModel(
            model.language_means,
            _normalize_centroids(
                np.where(sums.any(axis=1)[:, None], sums, model.directions)
            ),
        )
    return model


def _normalize_centroids(sums: np.ndarray) -> np.ndarray:
    return np.rint(
        2**16 * (sums / np.linalg.norm(sums, axis=1, keepdims=True))
    ).astype(np.int64)


def _sum_vectors_by_group(
    df: DataFrame,
    model: TopicModel,
    num_groups: int,
    assign_group: Callable[[pa.Array, pa.Array], pa.Array],
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sum and count of the centred vectors in each group. Each task emits one small partial aggregate."""
    shape = (num_groups, DIMENSIONS + 1)

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(shape, np.int64)
        for batch in batches:
            vectors_with_counts = np.column_stack(
                [model.centred(*batch.columns), np.ones(len(batch), np.int64)]
            )
            np.add.at(
                totals, assign_group(*batch.columns).to_numpy(), vectors_with_counts
            )
        yield pa.record_batch(
            {"place": np.arange(totals.size), "total": totals.ravel()}
        )

    partial_sums_df = df.select("vector", "language").mapInArrow(
        aggregate_partition, "place long, total long"
    )
    sums = np.zeros(shape, np.int64)
    for flat_idx, total in partial_sums_df.groupBy("place").sum("total").collect():
        sums.flat[flat_idx] = total
    return sums[:, :-1], sums[:, -1:]
