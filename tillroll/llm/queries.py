"""Queries that run each operator with production settings on full tables from a folder of ``<table>.parquet`` inputs."""

from __future__ import annotations

import zlib
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import (
    line_dedup,
    mixing,
    packing,
    quality_classifier,
    quality_rules,
    sharding,
    simhash,
)
from tillroll.llm.documents import DOC_KEY, text_or_empty
from tillroll.llm.embedding_dedup import find_near_duplicate_vectors
from tillroll.llm.mentions import CANDIDATE_KIND, KINDS
from tillroll.llm.personal_data import find_personal_data
from tillroll.llm.token_files import TokenFiles, write_token_files
from tillroll.session import scratch_folder

SHARDS = 24


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate component."""
    components = simhash.near_duplicates(read(spark, data_dir, "documents"))
    fingerprint_hex = F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    return components.select(
        "doc_id", fingerprint_hex.alias("fingerprint"), "component_id", "kept"
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove and count each text's lines that are within about 5% edit distance (2 to 30 edits) of an earlier line."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    return line_dedup.dedup_lines(docs, chars_per_edit=line_dedup.CHARS_PER_EDIT)


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampling probability and draw for a budget of half the tokens.

    Sources are weighted equally, and the language and topic distributions are flattened.
    """
    return mixing.plan_mixture(read(spark, data_dir, "documents")).documents.drop(
        *DOC_KEY
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, including discovered ones, with counts and a digest for well-known formats."""

    def serialize_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return F.array_join(formatted, ",")

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter("spans", lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    known_format_spans = F.filter("spans", lambda span: span["kind"] != CANDIDATE_KIND)
    return find_personal_data(read(spark, data_dir, "documents")).documents.select(
        "doc_id",
        *[count_spans(kind) for kind in KINDS if kind != CANDIDATE_KIND],
        F.sha2(serialize_spans(known_format_spans), 256).alias("base_sha256"),
        serialize_spans(F.col("spans")).alias("spans"),
        count_spans(CANDIDATE_KIND),
    )


def token_file_checksums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as compressed token files, and read back each document's location, length and checksum."""

    def compute_checksums(token_ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        return pa.array(
            [zlib.crc32(token_ids[start:end]) for start, end in pairwise(offsets)],
            pa.int64(),
        )

    path = f"{scratch_folder(spark, 'tokens')}/shards"
    write_token_files(read(spark, data_dir, "documents"), path)
    return TokenFiles(spark, path).summaries("ids_crc32 long", compute_checksums)


def shard_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's size, checksum, shard and slot with 24 shards, and its shard after resharding to 25."""
    digests = read(spark, data_dir, "documents").select(
        "doc_id",
        (F.octet_length(text_or_empty()).cast("long") + 8).alias("size"),
        F.crc32(text_or_empty().cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    return sharding.assign_shards(digests, SHARDS).withColumn(
        "grown_shard", sharding.shard_for_key("doc_id", SHARDS + 1)
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a quality model trained without the texts or labels of a 20% holdout set."""
    held_out = F.coalesce(
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False)
    )
    docs = read(spark, data_dir, "documents").select(
        "doc_id", held_out.alias("held_out"), "text"
    )
    trusted = read(spark, data_dir, "labels").filter(
        ~held_out & (F.col("quality") == 1)
    )
    return quality_classifier.score(
        docs, quality_classifier.fit(docs.filter("NOT held_out"), trusted)
    ).drop("text")


def packed_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document chunk after packing into 2048-token sequences."""
    return packing_plan(read(spark, data_dir, "documents"))


def packing_plan(docs: DataFrame) -> DataFrame:
    """Return the packed chunks of ``docs``, each with a checksum in place of its token ids."""
    return packing.pack(
        packing.tokenize_and_chunk(docs)
        .withColumn("ids_crc32", F.crc32("ids"))
        .drop("ids")
    )


def quality_assessments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's base statistics, its boilerplate lines, and whether it passes the quality filter."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    return quality_rules.assess_quality(
        docs, quality_rules.fit_labeller(docs, read(spark, data_dir, "labels"))
    ).drop("text")


def embedding_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's count of near duplicates with the same label, and the smallest id in its component."""
    return find_near_duplicate_vectors(read(spark, data_dir, "embeddings"))
