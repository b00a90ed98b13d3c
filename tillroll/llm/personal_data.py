"""PII detection by bootstrapped contextual extraction, using only native Spark expressions.

Emails, IP addresses, card and phone numbers are matched by format and serve as seeds. The one or two words before
or after an identifier-like token form a lexical pattern, and the token's value is an instance. Scores propagate
over the bipartite pattern-instance graph (Riloff and Jones 1999, Agichtein and Gravano 2000): a pattern's confidence
is the fraction of its uses across the corpus that match trusted instances, and an instance's score comes from the
confident patterns that match it. For example, "call 555 0134" is detected when "call +1 ..." is common.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.documents import DOC_KEY, key_columns, unwrap_rows, wrap_rows
from tillroll.llm.expressions import let, named_struct
from tillroll.llm.mentions import CANDIDATE_KIND, KINDS, context_words, extract_mentions
from tillroll.llm.steps import stored

MIN_CONFIDENCE = 0.5
MIN_SUPPORT = 3
MAX_PASSES = 6
# The length of a PIN.
MIN_CHARS = 4
# Shorter fragments of a well-known format, such as one digit group of a phone number, are not used as seeds.
MIN_PART_CHARS = 6
# Maximum number of phrase hashes to broadcast as a filter for the corpus count. Above this, all phrases are counted.
MAX_BROADCAST_PHRASES = 1_000_000

_IS_CANDIDATE = f"kind = {KINDS.index(CANDIDATE_KIND)}"


@dataclass(frozen=True)
class PiiFindings:
    """Result of :func:`find_personal_data`.

    ``documents`` has, per input row, ``doc_id`` and ``spans``: an array of ``kind``, ``start`` and ``end`` (code
    points, end exclusive), sorted by start and then in ``KINDS`` order. Discovered spans are of kind ``identifier``.
    ``patterns`` has each confident ``pattern``, with ``_`` for the identifier, its ``support`` and its ``confidence``.
    ``marked`` has the document key and ``spans`` of each distinct document with at least one span.
    """

    documents: DataFrame
    patterns: DataFrame
    marked: DataFrame

    def redact(self, docs: DataFrame) -> DataFrame:
        """Replace each span in the scanned documents with a placeholder such as ``<email>``, and update ``n_chars``.

        Overlapping spans merge into one placeholder with the first span's kind. Every row is returned with its other
        columns unchanged. Null, empty and PII-free texts are unchanged, and duplicate rows get the same text.
        """
        redacted = F.when(
            F.col("spans").isNotNull(), _redact_spans(F.col("row.text"), F.col("spans"))
        )
        rows = (
            wrap_rows(docs)
            .join(stored(self.marked), DOC_KEY, "left")
            .withColumn("text", F.coalesce(redacted, "row.text"))
        )
        updates = {"text": F.col("text")}
        if "n_chars" in docs.columns:
            updates["n_chars"] = F.length("text").cast(docs.schema["n_chars"].dataType)
        return unwrap_rows(rows, updates)


def find_personal_data(
    docs: DataFrame,
    seeds: DataFrame | None = None,
    *,
    min_confidence: float = MIN_CONFIDENCE,
    min_support: int = MIN_SUPPORT,
    max_passes: int = MAX_PASSES,
    min_chars: int = MIN_CHARS,
) -> PiiFindings:
    """Scan each full text for well-known PII formats, and discover other identifiers that share their contexts.

    ``seeds`` optionally supplies more known identifiers in a ``value`` column. A pattern is confident if it reaches
    ``min_confidence`` and has at least ``min_support`` distinct trusted instances, so duplicate texts add no support.
    Scores are updated until convergence, for at most ``max_passes`` iterations to limit semantic drift. Every
    occurrence of a supplied or discovered value is marked, unless it overlaps a well-known format.

    An identifier is a whole token containing a digit or an at sign. Discovered identifiers need at least ``min_chars``
    characters; supplied ones may have any length.

    Null and empty texts have no spans. Duplicate rows get identical results, ids may be null, other columns are
    ignored, and an empty input returns empty findings.
    """
    if max_passes < 1:
        raise ValueError("max_passes must be at least 1")
    mentions = stored(_explode_mentions(docs, min_chars if seeds is None else 1))
    tokens = _select_candidate_mentions(mentions)
    length = F.col("end") - F.col("start")
    candidates = tokens.filter(length >= min_chars)
    user_seeds = tokens.select("instance").limit(0)
    if seeds is not None:
        user_seeds = seeds.select(
            F.xxhash64(F.col("value").cast("string")).alias("instance")
        )
        candidates = candidates.unionByName(
            tokens.filter(length < min_chars).join(user_seeds, "instance", "semi")
        )
    candidates = stored(candidates)
    format_seeds = candidates.filter(F.col("is_known") & (length >= MIN_PART_CHARS))
    all_seeds = stored(format_seeds.select("instance").union(user_seeds).distinct())
    graph = stored(
        _build_pattern_graph(docs, candidates, all_seeds, min_confidence, min_support)
    )
    patterns, discovered = _bootstrap_patterns(
        graph, min_confidence, min_support, max_passes
    )

    span_cols = [*DOC_KEY, F.struct("start", "kind", "end").alias("span")]
    identifiers = all_seeds.union(discovered.select("instance"))
    identifier_spans = (
        candidates.filter("NOT is_known")
        .join(identifiers, "instance", "semi")
        .select(*span_cols)
    )
    spans = (
        mentions.filter(f"NOT {_IS_CANDIDATE}")
        .select(*span_cols)
        .union(identifier_spans)
    )
    sorted_spans = F.transform(
        F.sort_array(F.collect_set("span")),
        lambda span: named_struct(
            kind=F.lit(KINDS)[span["kind"]], start=span["start"], end=span["end"]
        ),
    )
    doc_rows = mentions.filter("coalesce(number, 0) = 0").select(*DOC_KEY, "doc_id")
    doc_spans = spans.groupBy(*DOC_KEY).agg(sorted_spans.alias("spans"))
    documents = doc_rows.join(doc_spans, DOC_KEY, "left")
    return PiiFindings(
        documents.select("doc_id", F.coalesce("spans", F.array()).alias("spans")),
        patterns,
        doc_spans,
    )


def _redact_spans(text: Column, spans: Column) -> Column:
    """Replace ``spans`` in ``text`` with placeholders. ``spans`` must be non-empty and sorted by start.

    With the ends also sorted, a span overlaps an earlier one if and only if it starts before the previous end. The
    text is split into characters once, because a substring would rescan it from the beginning for every span.
    """

    def splice(characters: Column, ends: Column) -> Column:
        def redact_segment(span: Column, i: Column) -> Column:
            prefix = F.array_join(
                F.slice(characters, ends[i] + 1, span["start"] - ends[i]), ""
            )
            return F.when(
                span["start"] >= ends[i],
                F.concat(prefix, F.lit("<"), span["kind"], F.lit(">")),
            )

        suffix = F.substr(text, F.element_at(ends, -1) + 1)
        return F.concat(F.array_join(F.transform(spans, redact_segment), ""), suffix)

    end_offsets = F.array_prepend(F.sort_array(spans["end"]), 0)
    return let(
        F.split(text, ""),
        lambda characters: let(end_offsets, lambda ends: splice(characters, ends)),
    )


def _explode_mentions(docs: DataFrame, min_chars: int) -> DataFrame:
    """Return one row per mention, numbered within its input row. A text with no mentions gets one null mention."""

    def build_patterns(words: Column, side: str) -> Column:
        ngrams = [F.slice(words, -n if side == "before" else 1, n) for n in (1, 2)]
        template = "%s _" if side == "before" else "_ %s"
        formatted = F.transform(
            F.array(*ngrams),
            lambda ngram: F.format_string(template, F.array_join(ngram, " ")),
        )
        return F.slice(formatted, 1, F.least(F.size(words), F.lit(2)))

    patterns = F.concat(
        let(
            context_words(F.col("before")),
            lambda words: build_patterns(words, "before"),
        ),
        let(
            context_words(F.col("after")), lambda words: build_patterns(words, "after")
        ),
    )
    exploded = F.posexplode_outer(extract_mentions(F.col("text"), min_chars)).alias(
        "number", "mention"
    )
    return (
        docs.select(*key_columns(), "doc_id", "text")
        .select(*DOC_KEY, "doc_id", exploded)
        .select(*DOC_KEY, "doc_id", "number", "mention.*")
        .withColumns(
            {
                "instance": F.xxhash64("value"),
                "patterns": F.when(F.expr(_IS_CANDIDATE), patterns),
            }
        )
        .drop("value", "before", "after")
    )


def _select_candidate_mentions(mentions: DataFrame) -> DataFrame:
    """Return the identifier-like mentions, with ``is_known`` flagging those that overlap a well-known format."""
    doc_window = Window.partitionBy(*DOC_KEY)
    is_format = ~F.expr(_IS_CANDIDATE)
    max_end = F.max(F.when(is_format, F.col("end"))).over(doc_window.orderBy("start"))
    next_start = F.min(F.when(is_format, F.col("start"))).over(
        doc_window.orderBy(F.desc("start"))
    )
    is_known = F.coalesce(
        (max_end > F.col("start")) | (next_start < F.col("end")), F.lit(False)
    )
    return (
        mentions.dropna(subset="kind")
        .withColumn("is_known", is_known)
        .filter(_IS_CANDIDATE)
        .drop("doc_id", "number")
    )


def _build_pattern_graph(
    docs: DataFrame,
    candidates: DataFrame,
    seeds: DataFrame,
    min_confidence: float,
    min_support: int,
) -> DataFrame:
    """Build (``pattern``, ``instance``) edges with an ``is_seed`` flag, for patterns that could become confident.

    ``trials`` is a pattern's distinct instance count, plus its occurrences with no identifier, plus one for smoothing.
    """
    matches = candidates.select("instance", F.explode("patterns").alias("pattern"))
    edges = stored(
        matches.groupBy("pattern", "instance").agg(F.count("*").alias("uses"))
    )
    supported = stored(
        edges.groupBy("pattern")
        .agg(F.count("*").alias("instances"), F.sum("uses").alias("uses"))
        .filter(F.col("instances") >= min_support)
        .withColumn("phrase", F.xxhash64(context_words(F.col("pattern"))))
    )
    unmatched_uses = F.greatest(F.col("occurrences") - F.col("uses"), F.lit(0))
    eligible_patterns = (
        supported.join(
            _count_phrases(docs, supported.select("phrase")), "phrase", "left"
        )
        .withColumn("trials", F.col("instances") + unmatched_uses + 1)
        .filter(F.col("instances") >= min_confidence * F.col("trials"))
    )
    graph = edges.join(
        stored(eligible_patterns.select("pattern", "trials")), "pattern"
    ).drop("uses")
    return graph.join(
        seeds.withColumn("is_seed", F.lit(True)), "instance", "left"
    ).fillna(False, "is_seed")


def _count_phrases(docs: DataFrame, target_phrases: DataFrame) -> DataFrame:
    """Count corpus-wide occurrences of the unigrams and bigrams whose hashes are in ``target_phrases``."""
    words = docs.select(context_words(F.col("text")).alias("words"))
    next_words = F.slice("words", 2, F.array_size("words")).alias("next")
    bigrams = words.select(F.inline_outer(F.arrays_zip("words", next_words)))
    hashes = F.stack(
        F.lit(2),
        F.xxhash64("words"),
        F.when(F.col("next").isNotNull(), F.xxhash64("words", "next")),
    )
    phrases = bigrams.select(hashes.alias("phrase"))
    if target_phrases.count() <= MAX_BROADCAST_PHRASES:
        phrases = phrases.join(F.broadcast(target_phrases), "phrase", "semi")
    return phrases.groupBy("phrase").agg(F.count("*").alias("occurrences"))


def _bootstrap_patterns(
    graph: DataFrame, min_confidence: float, min_support: int, max_passes: int
) -> tuple[DataFrame, DataFrame]:
    """Return the confident patterns, and the ``instance`` and ``score`` of each identifier they discovered."""
    discovered = graph.select("instance", F.lit(0.0).alias("score")).limit(0)
    total = 0.0
    for _ in range(max_passes):
        score = F.when(F.col("is_seed"), 1.0).otherwise(F.col("score"))
        patterns = stored(
            graph.join(discovered, "instance", "left")
            .groupBy("pattern", "trials")
            .agg(
                F.count(score).alias("support"),
                F.round(F.sum(score) / F.col("trials"), 9).alias("confidence"),
            )
            .filter(
                (F.col("support") >= min_support)
                & (F.col("confidence") >= min_confidence)
            )
            .drop("trials")
        )
        matches = graph.filter("NOT is_seed").join(patterns, "pattern")
        discovered = stored(
            matches.groupBy("instance").agg(
                (1 - F.product(1 - F.col("confidence"))).alias("score")
            )
        )
        # Convergence check: scores never decrease, and each new instance adds at least min_confidence.
        prev_total = total
        total = discovered.agg(F.sum("score")).first()[0] or 0.0
        if total - prev_total <= min_confidence / 100:
            break
    return patterns, discovered
