"""Pipeline from raw documents to packed training sequences. Part of ``tillroll.llm``.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of input tables. Its output is written
as Parquet to shared storage and read back as the next stage's ``docs``. Every stage except the last preserves its
input columns, regardless of their names, and every stage returns an empty DataFrame for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import line_dedup, mixing, packing, quality_rules, simhash
from tillroll.llm.queries import read
from tillroll.llm.steps import stored


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, too repetitive or mostly boilerplate; null and empty texts are too short.

    The line labeller is trained on the labelled documents in ``sf_dir``. Duplicate rows are kept or dropped together.
    """
    labeller = quality_rules.fit_labeller(
        read(spark, sf_dir, "documents"), read(spark, sf_dir, "labels")
    )
    return quality_rules.drop_low_quality(docs, labeller)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates of earlier lines, update ``n_chars``, and drop documents with no lines left.

    The edit distance threshold is about 5% of the shorter line's length, from 2 to 30 edits. Null and blank texts
    pass through unchanged. Null ids sort last, and duplicate rows get the same text.
    """
    return line_dedup.drop_repeated_lines(
        docs, chars_per_edit=line_dedup.CHARS_PER_EDIT
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each connected component of near duplicates.

    Documents are linked when their SimHash fingerprints over 3-word shingles are within Hamming distance 3.
    Null ids sort last. Duplicate rows collapse to one row, as do all texts that are null or contain no words.
    """
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample half the tokens, weighting sources equally and flattening the language and topic distributions.

    A null source or language is treated as a separate category. Duplicate rows are kept or dropped together.
    """
    return mixing.plan_mixture(docs).sample(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents and pack them into 2048-token sequences, returning one row per chunk.

    A null or empty text becomes a single end-of-text token. Each chunk retains its ``ids`` along with their
    checksum, so ``packing.assemble_sequences`` can build the sequences from the result.
    """
    return packing.pack(
        packing.tokenize_and_chunk(docs).withColumn("ids_crc32", F.crc32("ids"))
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", remove_near_duplicates),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table."""
    docs = read(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
