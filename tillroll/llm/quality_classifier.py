"""A quality classifier trained by positive-unlabelled (PU) learning on trusted documents and unlabelled web text.

The class prior, the fraction of good text in the corpus, is found by best-bin estimation (Garg et al., 2021).
Given the prior, the negative risk is the risk on all text minus the contribution of the positives. This estimate
is unbiased, and is clamped at zero because a negative value indicates overfitting (Kiryo et al., 2017).

Every statistic of the unlabelled text is a Spark aggregate over the materialized features of all documents. The risks
are minimised by Newton's method, which needs few passes over the data.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.batches import from_matrix, apply_text_udf, segment_sums, to_matrix
from tillroll.llm.descent import minimise_newton, sigmoid
from tillroll.llm.documents import DOC_KEY, key_columns, sample_documents
from tillroll.llm.steps import step_context, stored
from tillroll.llm.words import TokenizedTexts

THRESHOLD = 0.3
MAX_EXAMPLES = 10_000

_STYLE_FEATURES, _WORD_FEATURES = 15, 64
_NUM_FEATURES = _STYLE_FEATURES + _WORD_FEATURES
# All weights share one L2 penalty, so features with a larger scale are regularised less.
_SHARE_SCALE, _LENGTH_SCALE = 40.0, 0.5
_BLOCK_DOCUMENTS = 512
# Block sums are accumulated in fixed point at this resolution, so summation order cannot change the model.
_RESOLUTION = 2.0**-40

# Takes a function that sums a vector over a block of feature rows, and returns that vector's mean over all rows.
AverageFn = Callable[[Callable[[np.ndarray], np.ndarray]], np.ndarray]


@dataclass(frozen=True)
class QualityModel:
    """A logistic regression model over style and hashed word features, and the class ``prior`` it was fitted with."""

    weights: np.ndarray
    bias: float
    prior: float

    def scores(self, texts: pa.Array) -> pa.Array:
        return pa.array(
            sigmoid(
                (extract_text_features(texts) * self.weights).sum(axis=1) + self.bias
            )
        )


def fit(
    docs: DataFrame,
    trusted: DataFrame,
    *,
    max_examples: int = MAX_EXAMPLES,
    seed: int = 42,
) -> QualityModel:
    """Train with the documents whose ``doc_id`` is in ``trusted`` as positives and all ``docs`` as unlabelled data.

    At most ``max_examples`` trusted documents are sampled, and only their features are collected to the driver. Trusted
    ids are deduplicated and null ids ignored. Every distinct document is used as unlabelled data. With fewer than two
    trusted documents, training is skipped and the model scores every text 0.5.
    """
    vectors = apply_text_udf(
        lambda texts: from_matrix(extract_text_features(texts)), "array<double>"
    ).alias("features")
    trusted_ids = (
        docs.select("doc_id")
        .join(trusted.select("doc_id"), "doc_id", "semi")
        .distinct()
    )
    sample = (
        sample_documents(docs, trusted_ids, max_examples, seed)
        .select("doc_id", vectors)
        .toArrow()
        .sort_by("doc_id")
    )
    if len(sample) < 2:
        return QualityModel(np.zeros(_NUM_FEATURES), 0.0, 0.5)
    average_fn, n_unlabelled = _materialize_corpus_features(
        docs.select(*key_columns(), vectors), docs.count()
    )
    # Beyond the trusted sample size, more unlabelled data no longer reduces the noise that the L2 penalty controls.
    return _fit(
        to_matrix(sample["features"], _NUM_FEATURES),
        average_fn,
        n_unlabelled,
        min(n_unlabelled, max_examples),
    )


def score(
    docs: DataFrame, model: QualityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Add ``score``, the probability that the full text is good, and ``predicted``: 1 if >= ``threshold``, else 0.

    Only ``text`` is read, with null treated as empty, so every row is scored and identical texts score the same.
    Existing columns with the output names are overwritten.
    """
    scored = docs.withColumn("score", apply_text_udf(model.scores, "double"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Return one feature row per text: word trait ratios, word and line lengths, and hashed word counts."""
    words = TokenizedTexts(texts)
    n_words = np.maximum(np.diff(words.text_bounds), 1)
    masks = [
        *words.traits().values(),
        *(words.count_of(chars) > 0 for chars in (".", ",", "!?", "0123456789")),
    ]
    masks += [words.lengths <= 3, words.lengths >= 20]
    ratios = [segment_sums(mask, words.text_bounds) / n_words for mask in masks]
    lengths = [
        n_words,
        segment_sums(words.lengths, words.text_bounds) / n_words,
        n_words / np.diff(words.text_lines),
    ]
    style_features = [
        *(_SHARE_SCALE * np.sqrt(ratios)),
        *(_LENGTH_SCALE * np.log1p(lengths)),
    ]
    return np.column_stack([*style_features, words.hashed_vectors(_WORD_FEATURES)])


def fit_from_features(positive: np.ndarray, unlabelled: np.ndarray) -> QualityModel:
    """Train as in :func:`fit`, from in-memory feature matrices."""
    if min(len(positive), len(unlabelled)) < 2:
        return QualityModel(np.zeros(positive.shape[1]), 0.0, 0.5)
    rows = _add_intercept(unlabelled)
    return _fit(positive, lambda sum_fn: sum_fn(rows) / len(rows), len(rows), len(rows))


def estimate_prior(
    positive: np.ndarray, average_fn: AverageFn, n_unlabelled: int, penalty: np.ndarray
) -> float:
    """Estimate the fraction of positives among the unlabelled rows. The last feature must be the intercept, 1.

    A positive-versus-unlabelled discriminator gives its top scores only to positives. Above such a threshold, the
    unlabelled fraction equals the prior times the positive fraction. Scores come from two-fold cross-fitting.
    """
    models = []
    for train_fold in (0, 1):
        weights = _fit_discriminator(positive, average_fn, train_fold, 2**0.5 * penalty)
        scores = positive[1 - train_fold :: 2] @ weights
        models.append(
            (1 - train_fold, weights, np.median(scores), scores.std() + 1e-12)
        )

    def score_held_out(rows: np.ndarray) -> np.ndarray:
        return np.concatenate(
            [
                (rows[fold::2] @ coefs - median) / std
                for fold, coefs, median, std in models
            ]
        )

    def histogram(rows: np.ndarray) -> np.ndarray:
        return np.bincount(
            np.searchsorted(cutoffs, score_held_out(rows), "right"),
            minlength=len(cutoffs) + 1,
        )

    cutoffs = np.sort(score_held_out(positive))
    positive_tail = 1 - np.searchsorted(cutoffs, cutoffs) / len(cutoffs)
    unlabelled_tail = 1 - np.cumsum(average_fn(histogram))[:-1]
    error_bound = sum(
        np.sqrt(np.log(40) / (2 * size)) for size in (len(cutoffs), n_unlabelled)
    )
    best_bin = np.argmin((unlabelled_tail + error_bound) / positive_tail)
    return float(
        np.clip(unlabelled_tail[best_bin] / positive_tail[best_bin], 0.01, 0.99)
    )


def _materialize_corpus_features(
    features: DataFrame, n_rows: int
) -> tuple[AverageFn, int]:
    """Materialize features in blocks, deduplicated by document. Return an averaging function and the document count."""

    def build_block(group: pa.Table) -> pa.Table:
        unique_idx = np.unique(
            np.column_stack([group[name].to_numpy() for name in DOC_KEY]),
            axis=0,
            return_index=True,
        )[1]
        matrix = _add_intercept(to_matrix(group["features"], _NUM_FEATURES)[unique_idx])
        return pa.table({"size": [len(matrix)], "matrix": [matrix.tobytes()]})

    bucketed = features.withColumn(
        "block", F.pmod(DOC_KEY[1], F.lit(-(-n_rows // _BLOCK_DOCUMENTS)))
    )
    blocks = stored(
        bucketed.groupBy("block").applyInArrow(build_block, "size long, matrix binary")
    )
    n_docs = blocks.agg(F.sum("size")).first()[0]

    def average(sum_fn: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
        def sum_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            matrices = (
                np.frombuffer(block.as_py())
                for batch in batches
                for block in batch["matrix"]
            )
            terms = (
                sum_fn(matrix.reshape(-1, _NUM_FEATURES + 1)) / n_docs
                for matrix in matrices
            )
            total = np.atleast_1d(
                sum(np.rint(term / _RESOLUTION).astype(np.int64) for term in terms)
            )
            yield pa.record_batch({"at": np.arange(len(total)), "part": total})

        partial_sums = blocks.select("matrix").mapInArrow(
            sum_partition, "at long, part long"
        )
        with step_context(blocks.sparkSession):
            totals = (
                partial_sums.groupBy("at").agg(F.sum("part").alias("total")).toArrow()
            )
        return totals.sort_by("at")["total"].to_numpy() * _RESOLUTION

    return average, n_docs


def _fit(
    positive: np.ndarray, average_fn: AverageFn, n_unlabelled: int, n_examples: int
) -> QualityModel:
    """Estimate the class prior from ``n_unlabelled`` rows, then minimise the non-negative PU risk.

    The L2 penalty applies to the weights but not the bias. Like sampling noise, it scales as ``1 / sqrt(n_examples)``.
    """
    penalty = np.append(np.ones(positive.shape[1]), 0) / np.sqrt(n_examples)
    positive = _add_intercept(positive)
    prior = estimate_prior(positive, average_fn, n_unlabelled, penalty)

    def compute_loss_and_step(weights: np.ndarray) -> tuple[float, np.ndarray]:
        loss_as_pos, loss_as_neg = (
            prior * _loss_sums(sign * positive, weights) / len(positive)
            for sign in (-1, 1)
        )
        pos_risk = loss_as_pos + _l2_penalty_terms(weights, penalty)
        neg_risk = average_fn(lambda rows: _loss_sums(rows, weights)) - loss_as_neg
        # Lagrange multiplier on the negative risk: 1, or just enough to bring that risk down to zero.
        multiplier = 1.0
        for _ in range(5):
            pos_step, neg_step = _newton_steps(
                pos_risk + multiplier * neg_risk, pos_risk, neg_risk
            )
            neg_risk_grad = neg_risk[1 : len(weights) + 1]
            multiplier = np.clip(
                (neg_risk[0] + neg_risk_grad @ pos_step)
                / max(-neg_risk_grad @ neg_step, 1e-300),
                0,
                1,
            )
        return pos_risk[0] + max(neg_risk[0], 0), pos_step + multiplier * neg_step

    weights = minimise_newton(compute_loss_and_step, np.zeros(positive.shape[1]))
    return QualityModel(weights[:-1], float(weights[-1]), prior)


def _fit_discriminator(
    positive: np.ndarray, average_fn: AverageFn, fold: int, penalty: np.ndarray
) -> np.ndarray:
    def compute_loss_and_step(weights: np.ndarray) -> tuple[float, np.ndarray]:
        pos_risk = _loss_sums(-positive[fold::2], weights) / len(positive)
        risk = 2 * (
            pos_risk + average_fn(lambda rows: _loss_sums(rows[fold::2], weights))
        ) + _l2_penalty_terms(weights, penalty)
        return risk[0], _newton_steps(risk, risk)[0]

    return minimise_newton(compute_loss_and_step, np.zeros(positive.shape[1]))


def _add_intercept(rows: np.ndarray) -> np.ndarray:
    return np.column_stack([rows, np.ones(len(rows))])


def _loss_sums(rows: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return the summed logistic loss, gradient and Hessian as one flat vector, treating ``rows`` as negatives."""
    logits = rows @ weights
    probs = sigmoid(logits)
    weighted = rows * np.sqrt(probs * (1 - probs))[:, None]
    return np.concatenate(
        [[np.logaddexp(0, logits).sum()], probs @ rows, (weighted.T @ weighted).ravel()]
    )


def _l2_penalty_terms(weights: np.ndarray, penalty: np.ndarray) -> np.ndarray:
    """Return the L2 penalty, its gradient and its Hessian, in the same layout as :func:`_loss_sums`."""
    return np.concatenate(
        [[penalty @ weights**2 / 2], penalty * weights, np.diag(penalty).ravel()]
    )


def _newton_steps(hessian_terms: np.ndarray, *risks: np.ndarray) -> list[np.ndarray]:
    """Compute a Newton step for the gradient of each of ``risks``, using the Hessian packed in ``hessian_terms``."""
    dim = math.isqrt(len(hessian_terms))
    hessian = hessian_terms[dim + 1 :].reshape(dim, dim) + 1e-9 * np.eye(dim)
    return [-np.linalg.solve(hessian, risk[1 : dim + 1]) for risk in risks]
