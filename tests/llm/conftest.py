import pyarrow.parquet as pq
import pytest

from tests.llm import corpora


@pytest.fixture(scope="session")
def corpus(small_dir):
    """Return the sample documents as dictionaries, sorted by ``doc_id``."""
    return pq.read_table(f"{small_dir}/documents.parquet").sort_by("doc_id").to_pylist()


@pytest.fixture(scope="session")
def quality(small_dir):
    return {
        row["doc_id"]: row["quality"]
        for row in pq.read_table(f"{small_dir}/labels.parquet").to_pylist()
    }


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return corpora.write_tables(
        tmp_path_factory.mktemp("odd"), corpora.EDGE_CASE_ROWS, corpora.EDGE_CASE_LABELS
    )


@pytest.fixture(scope="session")
def vacant_dir(tmp_path_factory):
    return corpora.write_tables(tmp_path_factory.mktemp("vacant"), [], [])


@pytest.fixture(scope="session")
def odd_docs(spark, odd_dir):
    return spark.read.parquet(f"{odd_dir}/documents.parquet")
