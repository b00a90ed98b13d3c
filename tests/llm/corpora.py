"""Synthetic test documents, including edge-case rows."""

from __future__ import annotations

import random
from collections import Counter
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu zé".split()

# Extra columns whose names collide with the operators' intermediate and output columns, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "row result doc_order doc_version id size length rank first key shard slot kept repeat number line place words "
    "fingerprint topic vector n_tokens probability sampled spans start score n_words n_lines offset part odd.name"
).split()


def generate_text(seed: int, n_words: int) -> str:
    """Generate a single line of synthetic sentences."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    ]
    return " ".join(
        " ".join(words[i : i + 9]).capitalize() + "." for i in range(0, n_words, 9)
    )


LONG_TEXT = "\n".join(generate_text(seed, 60) for seed in range(1000, 1700))

EDGE_CASE_ROWS = [
    (1, generate_text(1, 80), "en", "web"),
    (1, generate_text(1, 80), "en", "web"),
    (2, generate_text(1, 80), "de", "web"),
    (3, None, None, None),
    (4, "", "en", None),
    (5, " \t\n\x0b\f\r\n", None, "books"),
    (6, "One", "en", "web"),
    (7, "ÉCOLE Straße x \x1c\x00 😀😀\r\nit's  here <|endoftext|> .\n", "fr", "books"),
    (8, LONG_TEXT, "en", "books"),
    (9, "x" * 60_000, "en", "web"),
    (10, generate_text(2, 50), "en", "web"),
    (10, generate_text(3, 50), "en", "web"),
    (None, generate_text(4, 50), "de", "books"),
    (None, None, None, None),
    (-5, generate_text(5, 30) + "\n\n" + generate_text(6, 30), "en", "web"),
]
EDGE_CASE_LABELS = [
    (1, 1),
    (1, 1),
    (2, None),
    (3, 1),
    (4, 0),
    (8, 1),
    (9, 0),
    (10, 1),
    (10, 0),
    (None, 1),
    (99, 1),
    (-5, 1),
]


def documents_table(rows: list[tuple]) -> pa.Table:
    ids, texts, languages, sources = zip(*rows) if rows else [()] * 4
    return pa.table(
        {
            "doc_id": pa.array(ids, pa.int64()),
            "text": pa.array(texts, pa.string()),
            "lang": pa.array(languages, pa.string()),
            "source": pa.array(sources, pa.string()),
            "n_chars": pa.array(
                [None if text is None else len(text) for text in texts], pa.int64()
            ),
            **{
                name: pa.array(["theirs"] * len(rows), pa.string())
                for name in CONFLICTING_COLUMNS
            },
        }
    )


def write_tables(output_dir: Path, rows: list[tuple], labels: list[tuple]) -> str:
    ids, qualities = zip(*labels) if labels else [()] * 2
    embeddings_schema = pa.schema(
        {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32()), "label": pa.int32()}
    )
    tables = {
        "documents": documents_table(rows),
        "labels": pa.table(
            {
                "doc_id": pa.array(ids, pa.int64()),
                "quality": pa.array(qualities, pa.int32()),
            }
        ),
        "embeddings": embeddings_schema.empty_table(),
    }
    for name, table in tables.items():
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


def create_documents_df(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    """Create a documents DataFrame from ``texts``, with sequential ids starting at 0."""
    return spark.createDataFrame(
        pa.table({"doc_id": range(len(texts)), "text": pa.array(texts, pa.string())})
    )


def row_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect the given columns (all by default) as a multiset of row tuples."""
    return Counter(map(tuple, df.select(*columns or ["*"]).collect()))


def assert_extra_columns_preserved(
    df: DataFrame, replaced: tuple[str, ...] = ()
) -> None:
    """Assert that column names are unique and the conflicting columns are unchanged, except those in ``replaced``."""
    assert len(set(df.columns)) == len(df.columns)
    assert {
        row[name]
        for row in df.collect()
        for name in CONFLICTING_COLUMNS
        if name not in replaced
    } == {"theirs"}


def reference_component_roots(n_nodes: int, edges) -> list[int]:
    """Return the smallest node id in each node's connected component, using union-find."""
    parent = list(range(n_nodes))

    def find_root(node: int) -> int:
        while parent[node] != node:
            parent[node] = node = parent[parent[node]]
        return node

    for left, right in edges:
        low, high = sorted((find_root(left), find_root(right)))
        parent[high] = low
    return [find_root(node) for node in range(n_nodes)]
