"""Test the physical plan properties that jobs need in order to scale to much larger inputs."""

import re
from datetime import date
from pathlib import Path

import pytest

from tests.comparing import QUERIES
from tests.conftest import settings
from tests.samples import columns, feed_line, create_df, line, to_sorted_tuples
from tillroll.incremental.ledger import LineLedger
from tillroll.operators import bundles, labels
from tillroll.operators.rfm import compute_customer_history
from tillroll.operators.sales_reports import get_top_products_by_persona
from tillroll.operators.star_schema import fact_orders
from tillroll.queries.shared import QueryInputs
from tillroll.sources.commits import KeyedTable

pytestmark = pytest.mark.usefixtures("as_on_a_cluster")


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        plan = capsys.readouterr().out
        assert not re.search("CartesianProduct|NestedLoopJoin|EvalPython", plan)
        return plan

    return explain


def steps(plan, operator):
    return len(re.findall(rf"^\(\d+\) {operator}\b", plan, re.MULTILINE))


def test_rfm_features_use_column_pruning_and_predicate_pushdown(
    spark, tiny_dir, plan_of
):
    plan = plan_of(QUERIES["rfm_features"](spark, tiny_dir))
    columns_read = re.findall(
        r"(\w+):", re.search(r"ReadSchema: struct<(.*)>", plan)[1]
    )
    assert columns_read == ["invoice", "quantity", "invoice_ts", "price", "customer_id"]
    assert "GreaterThan(price,0.0000)" in plan and "LessThan(invoice_ts" in plan


def test_multiple_cutoffs_share_one_scan_and_shuffle_by_invoice(
    spark, tiny_dir, plan_of
):
    plan = plan_of(
        compute_customer_history(
            QueryInputs(spark, tiny_dir).sales,
            [date(2011, month, 1) for month in range(1, 7)],
        )
    )
    assert (steps(plan, "Scan parquet"), steps(plan, "Exchange")) == (1, 2)
    assert re.search(r"hashpartitioning\(customer_id#\d+L, invoice#", plan)


def test_backtest_avoids_monetary_sums_and_shuffle_by_fold(
    spark, tiny_dir, plan_of, monkeypatch
):
    inputs = QueryInputs(spark, tiny_dir)
    materialize = labels.materialize
    plans = []
    monkeypatch.setattr(
        labels, "materialize", lambda df: plans.append(plan_of(df)) or materialize(df)
    )
    labels.backtest_churn(inputs.sales, inputs.cutoff)
    assert len(plans) == 1 and not re.search(r"sum\(|hashpartitioning\(fold", plans[0])


@pytest.mark.parametrize(
    "name", ["labelled_dataset", "stratified_split", "feature_vectors", "ordinal_rank"]
)
def test_scores_splits_and_ranks_are_applied_without_shuffle(
    spark, tiny_dir, plan_of, name
):
    assert not re.search(
        "Exchange|Window|Join|Sort|from_json", plan_of(QUERIES[name](spark, tiny_dir))
    )


def test_dim_product_aggregates_before_sorting(spark, tiny_dir, plan_of):
    plan = plan_of(QUERIES["dim_product"](spark, tiny_dir))
    assert plan.index(") Exchange") < plan.index(") Sort")


def test_top_products_apply_partial_limit_before_shuffle_by_persona(
    spark, tiny_dir, plan_of
):
    inputs = QueryInputs(spark, tiny_dir)
    plan = plan_of(
        get_top_products_by_persona(inputs.sales, inputs.personas(), inputs.cutoff)
    )
    assert "row_number(), 10, Partial" in plan


@pytest.mark.parametrize(
    "name", ["expected_clv", "classification_report", "cohort_revenue"]
)
def test_customer_level_data_is_not_broadcast(spark, tiny_dir, plan_of, name):
    assert "Broadcast" not in plan_of(QUERIES[name](spark, tiny_dir))


def test_read_facts_prunes_older_month_partitions(spark, warehouse, plan_of):
    warehouse.write_facts(fact_orders(create_df(spark, [line()])))
    plan = plan_of(warehouse.read_facts(months_from=date(2011, 8, 29)))
    assert re.search(r"PartitionFilters: .*invoice_month#\d+ >= 2011-08-01", plan)


def max_shuffled_rows(df, plan_of):
    df.collect()
    row_counts = re.findall(
        r"ShuffleQueryStage \(\d+\), Statistics\(.*?rowCount=([\d.E+]+)", plan_of(df)
    )
    return max(map(float, row_counts))


def test_bundles_avoid_shuffling_one_row_per_pair(spark, plan_of):
    sales = spark.range(2000).selectExpr(
        "id DIV 100 AS customer_id",
        "'1' AS invoice",
        "string(pmod(xxhash64(id), 400)) AS stock_code",
        "timestamp_ntz '2011-01-01' AS invoice_ts",
    )
    assert (
        max_shuffled_rows(bundles.product_bundles(sales, date(2011, 2, 1)), plan_of)
        <= 3000
    )


def test_merge_shuffles_only_stored_rows_matching_incoming_keys(
    spark, tmp_path, plan_of
):
    table = KeyedTable(spark, str(tmp_path), "id bigint, version int", key=["id"])
    for version, step in enumerate((1, 2, 3)):
        table.upsert(
            spark.range(0, 50_000, step).selectExpr("id", f"{version} AS version")
        )
    compared = table.compare(
        spark.createDataFrame(
            [(key, 9) for key in (1, 2, 6, None)], "id bigint, version int"
        )
    )
    assert max_shuffled_rows(compared, plan_of) <= 4
    assert to_sorted_tuples(compared, "id", "stored.version") == [
        (None, None),
        (1, 0),
        (2, 1),
        (6, 2),
    ]


def test_old_line_id_does_not_trigger_full_ledger_shuffle(spark, tmp_path, plan_of):
    ledger = LineLedger(spark, str(tmp_path), "batch_no int")
    ledger.merge(spark.range(50_000).selectExpr("id AS line_id", "1 AS batch_no"))
    new_lines = ledger.unseen(
        create_df(
            spark,
            [feed_line(line_id) for line_id in (3, 49_999, 50_000)],
            "transaction_feed",
        )
    )
    assert max_shuffled_rows(new_lines, plan_of) <= 3
    assert re.search(
        r"PushedFilters: .*LessThanOrEqual\(line_id,3\)", plan_of(new_lines)
    )
    assert to_sorted_tuples(new_lines, "line_id") == [(50_000,)]


def test_offers_avoid_shuffling_one_row_per_recommendation(spark, plan_of):
    sales = (
        spark.range(1200)
        .filter("id % 12 != (id DIV 24) % 12")
        .selectExpr(
            "id DIV 12 AS customer_id",
            "'1' AS invoice",
            "string(id % 24) AS stock_code",
            "timestamp_ntz '2011-01-01' AS invoice_ts",
        )
    )
    audience = spark.range(100).toDF("customer_id")
    products = columns(spark, stock_code=["0"], description=["BOWL"])
    offers = bundles.cross_sell_offers(sales, date(2011, 2, 1), audience, products)
    assert max_shuffled_rows(offers, plan_of) <= sales.count()


def test_write_facts_produces_one_file_per_month_unless_partition_is_large(
    spark, warehouse
):
    skewed_ts_expr = "timestamp_ntz '2011-01-01' + make_dt_interval(int(if(id % 20 = 0, id % 360, 5)))"
    lines = create_df(spark, [line()]).selectExpr(
        "* EXCEPT (invoice_ts, quantity)", "explode(sequence(1L, 100000L)) AS id"
    )
    facts = fact_orders(
        lines.selectExpr("*", "id AS quantity", f"{skewed_ts_expr} AS invoice_ts")
    )
    shuffled = warehouse.write("shuffled", facts.repartition(16))
    small_partition_conf = {
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256k",
        "spark.sql.shuffle.partitions": "64",
    }
    with settings(spark, small_partition_conf):
        warehouse.write_facts(shuffled)
    file_counts = [
        len(list(month.glob("part-*")))
        for month in sorted(Path(warehouse.root).glob("tables/*/invoice_month=*"))
    ]
    assert file_counts[0] > 1 and file_counts[1:] == [1] * 11
