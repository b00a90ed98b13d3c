"""Every query that has a SQL statement must return the same rows as DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.comparing import QUERIES, STATEMENTS, assert_same_rows, run_duckdb_query
from tests.conftest import CLUSTER_LIKE_CONF

# Maps each input dataset's fixture name to the Spark config overrides for its queries.
INPUTS = {"small_dir": {}, "awkward_dir": CLUSTER_LIKE_CONF, "empty_dir": {}}

# Reports that must be sorted by the given column in descending order.
SORT_COLUMNS = {
    "persona_distribution": "customers",
    "churn_by_persona": "churn_rate",
    "clv_by_persona": "avg_clv",
    "executive_summary": "total_clv",
}


@pytest.fixture(scope="module")
def results(request, spark):
    """Run the selected queries concurrently; on inputs this small, a single query leaves most cores idle."""

    def run_query(name, data_dir, conf):
        session = spark.newSession()
        for key, value in conf.items():
            session.conf.set(key, value)
        return QUERIES[name](session, data_dir).toArrow()

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        (name, inputs): pool.submit(
            run_query, name, request.getfixturevalue(inputs), INPUTS[inputs]
        )
        for name, inputs in ((case["name"], case["inputs"]) for case in cases)
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("inputs", INPUTS)
@pytest.mark.parametrize("name", STATEMENTS)
def test_query_matches_reference_sql(request, results, name, inputs):
    expected = run_duckdb_query(STATEMENTS[name], request.getfixturevalue(inputs))
    assert expected.num_rows > 0 or inputs == "empty_dir"
    actual = results[name, inputs].result()
    assert_same_rows(actual, expected)
    if name in SORT_COLUMNS:
        assert actual.equals(actual.sort_by([(SORT_COLUMNS[name], "descending")]))
