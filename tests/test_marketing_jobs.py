"""Tests for bundles and offers, rule previews, cohort rollups, model tuning, CLV correction and the weekly job."""

import json
from datetime import date
from itertools import combinations_with_replacement
from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from tests.comparing import (
    QUERIES,
    STATEMENTS,
    assert_same_rows,
    read_csv_records,
    pairwise_auc,
    run_duckdb_query,
)
from tests.samples import columns, feed_line, create_df, line, to_sorted_tuples
from tests.test_worked_examples import create_sales_df
from tillroll import cli
from tillroll.incremental.ledger import split_into_batches
from tillroll.models import tuning
from tillroll.models.training import Ensemble, TrainingDataError, TrainingSettings
from tillroll.operators import bundles, sampling
from tillroll.plans import analysis, modelling, runs
from tillroll.plans import warehouse as layout
from tillroll.plans.warehouse import Warehouse
from tillroll.plans.weekly import WeeklyCampaigns
from tillroll.queries.shared import QueryInputs

CUTOFF = date(2011, 2, 1)


@pytest.fixture(scope="module")
def shop(spark, tiny_dir, tmp_path_factory):
    """Return a warehouse populated by a full pipeline run on the raw transactions, using small ensembles."""
    inputs = QueryInputs(spark, tiny_dir)
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("shop")))
    settings = runs.Settings(
        training=TrainingSettings(
            forest=Ensemble("forest", 9), boosting=Ensemble("boosting", 2)
        )
    )
    runs.full_run(
        warehouse,
        inputs.table("workbooks").limit(0),
        inputs.table("campaign_notes"),
        [inputs.lines],
        settings,
    )
    return warehouse


def test_bundles_and_offers_match_hand_computed_values(spark):
    baskets = {
        (1, "1"): "abc",
        (2, "1"): "ab",
        (2, "2"): "aabb",
        (3, "3"): "a",
        (4, "4"): "cd",
        (5, "5"): "cd",
    }
    lines = [
        line(customer_id, invoice=invoice, stock_code=code)
        for (customer_id, invoice), codes in baskets.items()
        for code in codes
    ]
    sales_df = create_sales_df(
        spark,
        *lines,
        line(3, invoice=None, stock_code="d"),
        line(3, "2011-02-01", "3", stock_code="b"),
    )
    assert to_sorted_tuples(
        bundles.product_bundles(sales_df, CUTOFF, min_shared=1)
    ) == [
        ("a", 1, "b", 3, 0.75, 1.5),
        ("b", 1, "a", 3, 1.0, 1.5),
        ("c", 1, "d", 2, 2 / 3, 2.0),
        ("d", 1, "c", 2, 1.0, 2.0),
    ]
    tripled_sales_df = sales_df.selectExpr(
        "* EXCEPT (invoice)",
        "explode(array(invoice, invoice || 'x', invoice || 'y')) AS invoice",
    )
    audience_df = columns(spark, customer_id=[2, 3])
    products_df = columns(spark, stock_code=["b"], description=["BOWL"])
    offers_df = bundles.cross_sell_offers(
        tripled_sales_df, CUTOFF, audience_df, products_df
    )
    assert to_sorted_tuples(offers_df) == [
        (3, 1, "c", None, "d", 1.0, False),
        (3, 2, "b", "BOWL", "a", 0.75, True),
    ]
    assert to_sorted_tuples(bundles.summarize_offer_reach(audience_df, offers_df)) == [
        (2, 1, 1)
    ]


def test_splitting_large_baskets_into_blocks_preserves_counts(spark, tiny_dir):
    inputs = QueryInputs(spark, tiny_dir)
    bundles_df = bundles.product_bundles(inputs.sales, inputs.cutoff, block_products=2)
    assert_same_rows(
        bundles_df, run_duckdb_query(STATEMENTS["product_bundles"], tiny_dir)
    )


def test_product_skew_handling_preserves_counts(spark, tiny_dir, monkeypatch):
    monkeypatch.setattr(bundles, "HEAVY_BASKETS", 20)
    assert_same_rows(
        QUERIES["product_bundles"](spark, tiny_dir),
        run_duckdb_query(STATEMENTS["product_bundles"], tiny_dir),
    )


def test_offers_command_overwrites_export_and_reports_reach(shop):
    for max_offers in (3, 1):
        cli.main(["offers", "--warehouse", shop.root, "--offers", str(max_offers)])
        exported = read_csv_records(shop.path("exports/cross_sell_offers"))
        assert max(int(record["position"]) for record in exported) == max_offers
    reach = shop.read("reports/cross_sell_reach").first()
    assert reach.audience >= reach.offered == len(exported)
    assert reach.bought == sum(
        record["bought_in_holdout"] == "true" for record in exported
    )


def test_preview_reports_audience_changes_without_modifying_master(shop, tmp_path):
    master_files = set(Path(shop.path(layout.MARKETING_MASTER)).iterdir())
    master_pdf = shop.read(layout.MARKETING_MASTER).toPandas()
    cli.main(["preview", "--warehouse", shop.root])
    assert (
        shop.read(layout.PROPOSED_ASSIGNMENTS)
        .where("changed OR persona != old_persona")
        .isEmpty()
    )

    persona_rules = {"cases": [["f_score = 2", "Regular"]], "otherwise": "Casual"}
    campaign_rules = {
        "cases": [
            ["persona = 'Regular'", "Club"],
            ["true", "Leaflet"],
            ["true", "Never"],
        ],
        "otherwise": "None",
    }
    (tmp_path / "rules.json").write_text(
        json.dumps(
            {"levels": 2, "personas": persona_rules, "campaigns": campaign_rules}
        )
    )
    cli.main(
        ["preview", "--warehouse", shop.root, "--rules", str(tmp_path / "rules.json")]
    )
    old_audiences = [
        (campaign, size, 0)
        for campaign, size in master_pdf.campaign.value_counts().items()
    ]
    new_audiences = [
        ("Club", 0, len(master_pdf) // 2),
        ("Leaflet", 0, -(-len(master_pdf) // 2)),
    ]
    assert to_sorted_tuples(shop.read("reports/audience_changes")) == sorted(
        old_audiences + new_audiences
    )
    assert set(Path(shop.path(layout.MARKETING_MASTER)).iterdir()) == master_files

    (tmp_path / "rules.json").write_text('{"levels": 3}')
    with pytest.raises(ValueError, match="standard personas need 5"):
        cli.main(
            [
                "preview",
                "--warehouse",
                shop.root,
                "--rules",
                str(tmp_path / "rules.json"),
            ]
        )


def test_rollups_count_distinct_customers_per_month_range(
    spark, awkward_dir, empty_dir
):
    sales_pdf = run_duckdb_query(STATEMENTS["cohort_index"], awkward_dir).to_pandas()
    expected = []
    for month, cohort_pdf in sales_pdf.groupby("cohort_month"):
        for start, end in combinations_with_replacement(
            sorted(set(cohort_pdf.cohort_index)), 2
        ):
            active_count = cohort_pdf[
                cohort_pdf.cohort_index.between(start, end)
            ].customer_id.nunique()
            cohort_size = cohort_pdf.customer_id.nunique()
            expected.append(
                (
                    month,
                    start,
                    end,
                    active_count,
                    cohort_size,
                    active_count / cohort_size,
                )
            )
    assert (
        to_sorted_tuples(QUERIES["cohort_rollup_job"](spark, awkward_dir)) == expected
    )
    assert QUERIES["cohort_rollup_job"](spark, empty_dir).isEmpty()


def test_large_cohort_rollups_use_only_compact_stored_sketches(spark, warehouse, shop):
    month_expr = "explode(array(0, 1 + id % 2, 1 + id % 3)) AS month"
    activity_df = spark.range(120_000).selectExpr("id AS customer_id", month_expr)
    sales_df = activity_df.selectExpr(
        "customer_id",
        "make_timestamp_ntz(2011, int(1 + month), 1, 0, 0, 0) AS invoice_ts",
    )
    assert all(
        len(row.buyers) < 17_000
        for row in analysis.build_cohort_sketches(warehouse, sales_df).collect()
    )
    assert [path.name for path in Path(warehouse.root).glob("*/*")] == [
        "cohort_sketches"
    ]
    rollups_df = analysis.report_cohort_rollups(warehouse).where("from_index = 2")
    assert dict(
        to_sorted_tuples(rollups_df, "to_index", "active_customers")
    ) == pytest.approx({2: 80_000, 3: 100_000}, rel=0.03)
    cli.main(["rollup", "--warehouse", shop.root])
    assert (
        shop.read("reports/cohort_rollups").where("from_index = to_index").count()
        == shop.read(layout.RETENTION).count()
    )


def test_clv_correction_matches_hand_computed_values_and_applies_to_new_scores(
    spark, warehouse
):
    predictions_df = columns(
        spark,
        customer_id=range(6),
        prob_active=[-0.5, 0.2, 0.4, 0.4, 1.5, 0.9],
        conditional_spend=[10.0, 30.0, 30.0, 30.0, 20.0, None],
        is_churned=[1, 0, 1, 1, 0, 1],
        holdout_monetary=[0.0, 60.0, 0.0, 0.0, 40.0, 999.0],
    ).selectExpr("*", "prob_active * conditional_spend AS predicted_clv")
    corrected_df = modelling.train_correction(warehouse, predictions_df)
    expected = [
        (0, 0, 2, 0),
        (1, 1 / 3, 2, 20),
        (2, 1 / 3, 2, 20),
        (3, 1 / 3, 2, 20),
        (4, 1, 2, 40),
    ]
    np.testing.assert_allclose(
        to_sorted_tuples(
            corrected_df,
            "customer_id",
            "corrected_prob",
            "spend_factor",
            "corrected_clv",
        ),
        expected,
    )
    new_scores_df = modelling.apply_clv_correction(
        warehouse, columns(spark, prob_active=[0.3, 7.0], conditional_spend=[3.0, 3.0])
    )
    np.testing.assert_allclose(
        to_sorted_tuples(new_scores_df, "corrected_clv"), [(2,), (6,)]
    )

    negative_spend_df = predictions_df.withColumn(
        "conditional_spend", -predictions_df.conditional_spend
    )
    assert (
        to_sorted_tuples(
            modelling.train_correction(warehouse, negative_spend_df),
            "spend_factor",
            "corrected_clv",
        )
        == [(None, None)] * 5
    )


def test_clv_correction_matches_pool_adjacent_violators_algorithm(
    spark, small_dir, empty_dir, shop, as_on_a_cluster
):
    labelled_pdf = run_duckdb_query(
        STATEMENTS["labelled_dataset"], small_dir
    ).to_pandas()
    corrected_pdf = (
        QUERIES["clv_correction_job"](spark, small_dir).toPandas().merge(labelled_pdf)
    )
    pools = []
    for _, group_pdf in corrected_pdf.groupby("prob_active"):
        pools.append(list(1 - group_pdf.is_churned))
        while len(pools) > 1 and np.mean(pools[-2]) >= np.mean(pools[-1]):
            pools[-2:] = [pools[-2] + pools[-1]]
    expected = [np.mean(pool) for pool in pools for _ in pool]
    np.testing.assert_allclose(
        corrected_pdf.sort_values("prob_active").corrected_prob, expected, atol=1e-12
    )
    assert corrected_pdf.corrected_clv.sum() == pytest.approx(
        corrected_pdf.holdout_monetary.sum()
    )
    assert (
        len(corrected_pdf)
        == run_duckdb_query(STATEMENTS["expected_clv"], small_dir).drop_null().num_rows
    )
    assert QUERIES["clv_correction_job"](spark, empty_dir).isEmpty()
    cli.main(["correct", "--warehouse", shop.root])
    assert (
        shop.read(layout.CORRECTED_VALUES).count()
        == shop.read(layout.PREDICTIONS).count()
    )


def test_tuning_balances_folds_and_selects_best_model_on_training_data(
    spark, small_dir, warehouse
):
    labelled_df = warehouse.write(layout.LABELS, QueryInputs(spark, small_dir).labelled)
    candidates = [
        Ensemble("forest", 1, 12),
        Ensemble("forest", 15, 3),
        Ensemble("boosting", 2, 1, rate=0.2),
    ]
    predictions_pdf = modelling.tune_models(
        warehouse, candidates, folds=3, test_share=0.25
    ).toPandas()
    for task, task_pdf in predictions_pdf.groupby("task"):
        report_pdf = (
            warehouse.read(f"reports/{task}_tuning")
            .toPandas()
            .set_index("candidate")
            .sort_index()
        )
        assert list(report_pdf.trees) == [1, 15, 2] and list(report_pdf.is_best) == [
            False,
            True,
            False,
        ]
        assert (task_pdf.groupby("customer_id").fold.nunique() == 1).all()
        for (candidate, is_test), split_pdf in task_pdf.groupby(
            ["candidate", task_pdf.fold == 0]
        ):
            r2 = 1 - (
                (split_pdf.predicted - split_pdf.actual) ** 2
            ).mean() / split_pdf.actual.var(ddof=0)
            expected_score = (
                pairwise_auc(split_pdf.actual, split_pdf.predicted)
                if task == "churn"
                else r2
            )
            assert report_pdf.loc[
                candidate, "test_score" if is_test else "cv_score"
            ] == pytest.approx(expected_score)
            fold_sizes = pd.crosstab(
                split_pdf.fold, split_pdf.actual if task == "churn" else 0
            )
            assert (
                len(fold_sizes) == (1 if is_test else 3)
                and (fold_sizes.max() - fold_sizes.min()).max() <= 1
            )

        tuning_task, model_name = (
            (tuning.CHURN_TASK, layout.CHURN_MODEL)
            if task == "churn"
            else (tuning.SPEND_TASK, layout.SPEND_MODEL)
        )
        saved_model_scores = dict(
            to_sorted_tuples(
                tuning_task.predict(warehouse.load_model(model_name), labelled_df),
                "customer_id",
                "predicted",
            )
        )
        test_pdf = task_pdf[task_pdf.is_best & (task_pdf.fold == 0)]
        assert list(test_pdf.customer_id.map(saved_model_scores)) == list(
            test_pdf.predicted
        ) and len(test_pdf) == -(-len(task_pdf) // 12)


def test_tuning_rejects_empty_or_single_class_folds(shop):
    with pytest.raises(TrainingDataError, match="empty or lacks a class"):
        cli.main(
            [
                "tune",
                "--warehouse",
                shop.root,
                "--folds",
                "500",
                "--candidates",
                "boosting:3:2:0.1",
            ]
        )
    with pytest.raises(TrainingDataError, match="empty or lacks a class"):
        tuning.cross_validate(
            tuning.CHURN_TASK,
            sampling.random_split(shop.read(layout.LABELS).where("is_churned = 1")),
        )


def test_weekly_job_merges_feed_idempotently_and_recovers_from_crashes(
    spark, tiny_dir, shop, warehouse, tmp_path, monkeypatch
):
    inputs = QueryInputs(spark, tiny_dir)
    weekly_job = WeeklyCampaigns(warehouse, shop, list_threshold=50)
    first_batch_df, second_batch_df = split_into_batches(
        inputs.table("transaction_feed")
    )[:2]
    weekly_job.load(inputs.lines)
    weekly_job.merge(first_batch_df)
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(Warehouse, "export", None)
        weekly_job.merge(second_batch_df)
    weekly_job.merge(second_batch_df)
    weekly_job.merge(
        create_df(
            spark, [feed_line(-1, batch_no=77, customer_id=None)], "transaction_feed"
        )
    )

    paths_before_replay = set(Path(warehouse.root).rglob("*"))
    first_batch_df.write.parquet(str(tmp_path / "again"))
    replay_args = [
        "--feed",
        str(tmp_path / "again"),
        "--history",
        f"{tiny_dir}/raw_transactions.parquet",
    ]
    cli.main(
        ["weekly", "--warehouse", warehouse.root, "--models", shop.root, *replay_args]
    )
    assert set(Path(warehouse.root).rglob("*")) == paths_before_replay

    ingested_df = inputs.lines.union(
        first_batch_df.union(second_batch_df).distinct().select(*inputs.lines.columns)
    )
    ingested_df.write.parquet(str(tmp_path / "raw_transactions.parquet"))
    assert (
        weekly_job.facts.read().count()
        == QueryInputs(spark, str(tmp_path)).facts.count()
    )
    common_columns = [
        "customer_id",
        "recency",
        "frequency",
        "monetary",
        "r_score",
        "f_score",
        "m_score",
        "persona",
    ]
    for run_no, data_dir in ((0, tiny_dir), (2, str(tmp_path))):
        expected = run_duckdb_query(STATEMENTS["current_segments"], data_dir).select(
            common_columns
        )
        assert_same_rows(
            weekly_job.read().where(f"run_no = {run_no}").select(*common_columns),
            expected,
        )

    campaign_by_customer, change_types = {}, []
    for run_no, run_pdf in weekly_job.read().toPandas().groupby("run_no"):
        prev_campaign = run_pdf.customer_id.map(campaign_by_customer)
        assert list(run_pdf.change) == list(
            np.select(
                [prev_campaign.isna(), prev_campaign != run_pdf.campaign],
                ["new", "moved"],
                "same",
            )
        )
        exported = read_csv_records(
            warehouse.path(f"exports/campaign_changes/run-{run_no}")
        )
        assert sorted(int(record["customer_id"]) for record in exported) == sorted(
            run_pdf[run_pdf.change != "same"].customer_id
        )
        campaign_by_customer = dict(
            zip(run_pdf.customer_id, run_pdf.campaign, strict=True)
        )
        change_types.append(set(run_pdf.change))
    assert (
        change_types[0] == {"new"}
        and "moved" in change_types[1]
        and change_types[3:] == [{"same"}]
    )
    winback_pdf = run_pdf[
        run_pdf.persona.isin(["At Risk", "Can't Lose Them"])
        & (run_pdf.predicted_clv > 50)
    ]
    exported_clv = [
        float(record["predicted_clv"])
        for record in read_csv_records(warehouse.path("exports/weekly_winback_list"))
    ]
    assert exported_clv and exported_clv == sorted(
        winback_pdf.predicted_clv, reverse=True
    )
