import zlib

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    row_multiset,
    create_documents_df,
    generate_text,
    write_tables,
)
from tillroll.llm import quality_classifier, queries
from tillroll.llm.descent import sigmoid


def is_held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


@pytest.mark.parametrize("prior", [0.2, 0.5, 0.85])
def test_learns_class_prior_and_decision_boundary_without_negative_labels(prior):
    rng = np.random.default_rng(0)
    is_positive = rng.random(4000) < prior
    unlabelled = rng.normal(size=(4000, 6)) - 3 * np.outer(
        ~is_positive, [1, 1, 1, 0, 0, 0]
    )
    model = quality_classifier.fit_from_features(rng.normal(size=(2000, 6)), unlabelled)
    assert model.prior == pytest.approx(prior, abs=0.04)
    assert (
        np.mean(
            (sigmoid(unlabelled @ model.weights + model.bias) >= 0.5) == is_positive
        )
        > 0.97
    )


def test_training_includes_rare_low_quality_documents_despite_sampling(spark):
    texts = [generate_text(seed, 40) for seed in range(1200)]
    # Add a synthetic low-quality document, the only one that contains digits.
    texts.append(" ".join(map(str, range(40))))
    features = quality_classifier.extract_text_features(pa.array(texts))
    only_in_low_quality = ~features[:-1].any(axis=0) & (features[-1] > 0)
    docs = create_documents_df(spark, texts)
    model = quality_classifier.fit(docs, docs.filter("doc_id < 100"), max_examples=20)
    assert (
        only_in_low_quality.any() and (model.weights[only_in_low_quality] < -1e-4).all()
    )


def test_classifies_held_out_documents(spark, small_dir, corpus, quality):
    rows = queries.quality_scores(spark, small_dir).collect()
    assert sorted(row.doc_id for row in rows) == [row["doc_id"] for row in corpus]
    assert all(
        row.held_out == is_held_out(row.doc_id) and row.predicted == (row.score >= 0.3)
        for row in rows
    )
    for label in (0, 1):
        assert (
            np.mean(
                [
                    row.predicted == label
                    for row in rows
                    if row.held_out and quality.get(row.doc_id) == label
                ]
            )
            > 0.9
        )


def test_scores_are_independent_of_held_out_labels_language_and_source(
    spark, small_dir, corpus, quality, tmp_path
):
    labels = [
        (doc_id, 1 - label if is_held_out(doc_id) else label)
        for doc_id, label in quality.items()
    ]
    modified_dir = write_tables(
        tmp_path,
        [(row["doc_id"], row["text"], "xx", "same") for row in reversed(corpus)],
        labels,
    )
    assert row_multiset(queries.quality_scores(spark, modified_dir)) == row_multiset(
        queries.quality_scores(spark, small_dir)
    )


def test_handles_edge_case_rows_and_empty_table(spark, odd_dir, odd_docs, vacant_dir):
    rows = queries.quality_scores(spark, odd_dir).collect()
    assert len(rows) == len(EDGE_CASE_ROWS) and all(
        0 <= row.score <= 1 and row.held_out is not None for row in rows
    )
    assert len({row.score for row in rows if row.doc_id in (1, 2)}) == 1
    assert len({row.score for row in rows if row.doc_id in (3, 4)}) == 1
    untrained_scores_df = quality_classifier.score(
        odd_docs, quality_classifier.fit(odd_docs, odd_docs.limit(0))
    )
    assert set(row_multiset(untrained_scores_df, "score")) == {(0.5,)}
    assert_extra_columns_preserved(untrained_scores_df, replaced=("score",))
    assert queries.quality_scores(spark, vacant_dir).count() == 0
