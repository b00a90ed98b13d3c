"""Rule-based quality filtering on base statistics and the fraction of a text that a line labeller marks as content.

Assessment is a single pass over the texts with no shuffle. The labeller uses hand-written rules by default, and can
be refitted on documents labelled good or bad.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.batches import (
    sizes_to_offsets,
    apply_text_udf,
    segment_sums,
    to_lists,
)
from tillroll.llm.documents import sample_documents, unwrap_rows
from tillroll.llm.line_labels import (
    BOILERPLATE,
    CONTENT,
    RULE_WEIGHTS,
    RULE_BASED_LABELLER,
    UNKNOWN,
    LineLabeller,
    LineBatch,
)
from tillroll.llm.steps import stored
from tillroll.llm.words import TokenizedTexts

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
MIN_CONTENT_SHARE = 0.5

RESULT_TYPES = {
    "n_words": "long",
    "word_chars": "long",
    "n_symbols": "long",
    "n_dup_lines": "long",
    "n_repeat_words": "long",
    "base_failed": "boolean",
    "kept": "boolean",
    "content_share": "double",
    "boilerplate_lines": "array<int>",
}


def assess_quality(
    docs: DataFrame,
    labeller: LineLabeller = RULE_BASED_LABELLER,
    min_content_share: float = MIN_CONTENT_SHARE,
) -> DataFrame:
    """Add the columns in ``RESULT_TYPES``, each computed over the full text.

    Words are split on ASCII whitespace. ``word_chars`` counts their code points and ``n_symbols`` the characters
    ``#*$%&|<>``. ``n_dup_lines`` counts non-blank lines that duplicate an earlier one, and ``n_repeat_words`` the words
    in repeated 8-grams. ``base_failed`` is set if a text has fewer than 20 words or more than 30% repeated words.
    Otherwise it is ``kept`` if content lines hold at least ``min_content_share`` of its word characters.

    Null and blank texts get zero counts and fail. Rows are assessed independently, so duplicates and null ids
    need no special handling. Existing columns with the output names are overwritten.
    """
    rows = docs.select(
        F.struct("*").alias("row"),
        _assessment_column(labeller, min_content_share).alias("result"),
    )
    return unwrap_rows(rows, {name: F.col("result")[name] for name in RESULT_TYPES})


def drop_low_quality(
    docs: DataFrame,
    labeller: LineLabeller = RULE_BASED_LABELLER,
    min_content_share: float = MIN_CONTENT_SHARE,
) -> DataFrame:
    """Return the rows that :func:`assess_quality` marks as ``kept``, with the input columns unchanged."""
    return docs.filter(_assessment_column(labeller, min_content_share)["kept"])


def fit_labeller(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_documents: int = 2000,
    total_lines: int = 200_000,
    seed: int = 42,
) -> LineLabeller:
    """Refit the rule-based labeller on ``labels`` (``doc_id``, ``quality`` 0 or 1).

    Labelled documents are sampled, without truncation, until reaching ``max_documents`` documents or ``total_lines``
    non-blank lines. A document's label is applied to the longest lines that cover half of its characters, enough to
    determine whether it is kept. The rest stay unlabelled, since good pages also contain boilerplate such as menus.
    Null and conflicting labels are ignored; if no labels remain, the rule-based labeller is returned.
    """
    doc_labels = (
        labels.filter(F.col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.avg("quality").alias("quality"))
    )
    sample = sample_documents(
        docs, doc_labels.filter(F.col("quality").isin(0, 1)), max_documents, seed
    )
    lines = apply_text_udf(
        _build_training_examples, "features array<double>, decisive array<boolean>"
    )
    features_df = stored(
        sample.select("doc_id", "quality", lines.alias("lines")).select(
            "doc_id", "quality", "lines.*"
        )
    )
    sort_key = F.xxhash64("doc_id", F.lit(seed))
    doc_sizes = (
        features_df.select(sort_key.alias("turn"), F.size("decisive").alias("lines"))
        .toArrow()
        .sort_by("turn")
    )
    selected_keys = doc_sizes["turn"].to_numpy()[
        sizes_to_offsets(doc_sizes["lines"].to_numpy())[:-1] < total_lines
    ]
    if not len(selected_keys):
        return RULE_BASED_LABELLER
    examples = (
        features_df.filter(sort_key <= int(selected_keys[-1]))
        .toArrow()
        .sort_by("doc_id")
    )
    is_labelled = np.asarray(pc.list_flatten(examples["decisive"]))
    if not is_labelled.any():
        return RULE_BASED_LABELLER
    n_lines = pc.list_value_length(examples["decisive"]).to_numpy()
    line_labels = np.repeat(
        np.where(examples["quality"].to_numpy() == 1, CONTENT, BOILERPLATE), n_lines
    )
    features = np.asarray(pc.list_flatten(examples["features"])).reshape(
        -1, len(RULE_WEIGHTS)
    )
    return RULE_BASED_LABELLER.refit(
        features, sizes_to_offsets(n_lines), np.where(is_labelled, line_labels, UNKNOWN)
    )


def _assessment_column(labeller: LineLabeller, min_content_share: float) -> Column:
    schema = ", ".join(
        f"{name} {data_type}" for name, data_type in RESULT_TYPES.items()
    )
    return apply_text_udf(
        partial(_assess_batch, labeller=labeller, min_content_share=min_content_share),
        schema,
    )


def _assess_batch(
    texts: pa.Array, labeller: LineLabeller, min_content_share: float
) -> pa.Array:
    words = TokenizedTexts(texts)
    lines = LineBatch(words)
    is_boilerplate = labeller.decode(lines.features, lines.edges) == BOILERPLATE
    n_words = np.diff(words.text_bounds)
    word_chars = segment_sums(lines.chars, lines.edges)
    n_repeat_words = segment_sums(words.repeated, words.text_bounds)
    base_failed = (n_words < MIN_WORDS) | (
        100 * n_repeat_words > MAX_REPEAT_PERCENT * n_words
    )
    content_share = segment_sums(
        lines.chars * ~is_boilerplate, lines.edges
    ) / np.maximum(word_chars, 1)
    boilerplate_lines = lines.numbers[is_boilerplate].astype(np.int32)
    results = {
        "n_words": n_words,
        "word_chars": word_chars,
        "n_symbols": segment_sums(words.symbols, words.text_bounds),
        "n_dup_lines": segment_sums(lines.duplicate, lines.edges),
        "n_repeat_words": n_repeat_words,
        "base_failed": base_failed,
        "kept": ~base_failed & (content_share >= min_content_share),
        "content_share": content_share,
        "boilerplate_lines": to_lists(
            boilerplate_lines, sizes_to_offsets(is_boilerplate)[lines.edges]
        ),
    }
    return pa.record_batch(results).to_struct_array()


def _build_training_examples(texts: pa.Array) -> pa.Array:
    """Return each text's line features and a mask of the longest lines that cover half of its characters."""
    lines = LineBatch(TokenizedTexts(texts))
    n_lines = np.diff(lines.edges)
    longest_first = np.lexsort(
        (-lines.chars, np.repeat(np.arange(len(n_lines)), n_lines))
    )
    offsets = sizes_to_offsets(lines.chars[longest_first])
    is_labelled = np.empty(len(longest_first), bool)
    is_labelled[longest_first] = 2 * offsets[:-1] < np.repeat(
        offsets[lines.edges[:-1]] + offsets[lines.edges[1:]], n_lines
    )
    features = to_lists(lines.features.ravel(), lines.edges * len(RULE_WEIGHTS))
    return pa.record_batch(
        {"features": features, "decisive": to_lists(is_labelled, lines.edges)}
    ).to_struct_array()
