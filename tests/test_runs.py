"""Test end-to-end pipeline runs, resuming after failures, and the CLI."""

from dataclasses import replace
from fractions import Fraction
from pathlib import Path
from threading import Barrier

import pandas as pd
import pytest

from tests import samples
from tests.comparing import (
    QUERIES,
    STATEMENTS,
    assert_same_rows,
    read_csv_records,
    run_duckdb_query,
)
from tillroll import cli
from tillroll.functions.campaigns import build_campaign_rules
from tillroll.functions.rules import RuleSet
from tillroll.models.training import Ensemble, TrainingSettings
from tillroll.operators.labels import LABELLED_COLUMNS, segment_and_label
from tillroll.operators.marketing import MASTER_COLUMNS, Playbook
from tillroll.operators.periods import find_cutoff
from tillroll.operators.star_schema import filter_valid_sales
from tillroll.plans.runs import Settings, Stage, full_run, run_stages
from tillroll.plans.warehouse import (
    FORWARD_PREDICTIONS,
    MARKETING_MASTER,
    PREDICTIONS,
    RETENTION,
)
from tillroll.sources.tables import MARK_SUCCESS_KEY, IncompleteTableError, read_input
from tillroll.streaming.jobs import FactStream


class SimulatedCrash(Exception):
    """Raised to simulate an application crash."""


def stages(executed, crash_at=None):
    def make_stage(name):
        def job(warehouse):
            if name == crash_at:
                raise SimulatedCrash
            warehouse.write(name, warehouse.spark.range(1, numPartitions=1))
            executed.append(name)

        return Stage(name, job, [name])

    return [make_stage(name) for name in "abc"]


def test_resume_ignores_stale_tables_from_previous_run(warehouse):
    run_stages(warehouse, stages([]))
    with pytest.raises(SimulatedCrash):
        run_stages(warehouse, stages([], crash_at="b"))
    executed = []
    assert run_stages(warehouse, stages(executed), resume=True) == {
        "a": 1,
        "b": 2,
        "c": 2,
    }
    assert run_stages(warehouse, stages(executed), resume=True) == {
        "a": 1,
        "b": 2,
        "c": 2,
    }
    assert executed == ["b", "c"]


def test_resume_rebuilds_incomplete_table_and_downstream_stages_across_crashes(
    spark, warehouse
):
    run_stages(warehouse, stages([]), resume=True)
    spark.range(9).write.mode("overwrite").option(MARK_SUCCESS_KEY, "false").parquet(
        warehouse.path("a")
    )
    with pytest.raises(SimulatedCrash):
        run_stages(warehouse, stages([], crash_at="b"), resume=True)
    assert run_stages(warehouse, stages([]), resume=True) == {"a": 2, "b": 3, "c": 3}


def test_full_run_job_labels_union_of_workbooks_and_raw_transactions(
    spark, awkward_dir, tmp_path, few_trees
):
    master = QUERIES["full_run_job"](spark, awkward_dir)
    assert tuple(master.columns) == MASTER_COLUMNS

    workbook_lines = QUERIES["read_workbooks"](spark, awkward_dir).drop(
        "workbook_id", "sheet"
    )
    all_lines = read_input(spark, awkward_dir, "raw_transactions").unionByName(
        workbook_lines
    )
    all_lines.write.parquet(str(tmp_path / "raw_transactions.parquet"))
    assert_same_rows(
        master.select(*LABELLED_COLUMNS),
        run_duckdb_query(STATEMENTS["labelled_dataset"], str(tmp_path)),
    )
    campaign_by_persona = {
        "Champions": "VIP Loyalty Program",
        "Loyal Customers": "Cross-Sell Drive",
        "Promising / Potential": "Cross-Sell Drive",
        "New Customers": "Onboarding Sequence",
        "Can't Lose Them": "Executive Outreach",
    }
    for persona, clv, campaign in samples.to_sorted_tuples(
        master, "persona", "predicted_clv", "campaign"
    ):
        at_risk_campaign = (
            "High-Value Win-Back" if clv > 500 else "Standard Retention Push"
        )
        assert campaign == (campaign_by_persona | {"At Risk": at_risk_campaign}).get(
            persona, "Suppress / Low-Cost Ads"
        )


def test_second_full_run_overwrites_all_outputs_with_valid_reports(
    spark, tiny_dir, awkward_dir, warehouse
):
    training = TrainingSettings(
        forest=Ensemble("forest", 5, 3), boosting=Ensemble("boosting", 3, 2)
    )
    files_by_run = []
    for data_dir in (awkward_dir, tiny_dir):
        uploads, notes, lines = (
            read_input(spark, data_dir, name)
            for name in ("workbooks", "campaign_notes", "raw_transactions")
        )
        master = full_run(
            warehouse, uploads, notes, [lines], Settings(bins=7, training=training)
        ).toPandas()
        files_by_run.append(set(Path(warehouse.root).rglob("part-*")))
    assert not files_by_run[0] & files_by_run[1]

    def read_report(name):
        return warehouse.read(f"reports/{name}").toPandas()

    n_customers = len(master)
    n_churned = master.is_churned.sum()
    models = {"logistic", "forest", "boosting"}
    assert len(read_report("workbook_load")) == uploads.count()
    assert (
        read_report("quality_audit").total_raw_rows[0]
        == lines.count() + read_report("workbook_load").line_count.sum()
    )
    cohort_sizes = (
        warehouse.read(RETENTION).where("cohort_index = 0").toPandas().cohort_size
    )
    assert sorted(read_report("cohort_count_matrix")["0"]) == sorted(cohort_sizes)
    assert list(read_report("cohort_retention_matrix")["0"]) == [1.0] * len(
        cohort_sizes
    )
    assert (
        len(read_report("rfm_histogram")),
        read_report("rfm_histogram").customers.sum(),
    ) == (21, 3 * n_customers)
    assert len(read_report("rfm_density")) == 600
    for name in ("persona_distribution", "churn_by_persona", "executive_summary"):
        assert dict(read_report(name)[["persona", "customers"]].values) == dict(
            master.persona.value_counts()
        )
    assert read_report("churn_rate").churn_rate[0] == pytest.approx(
        n_churned / n_customers
    )
    assert dict(read_report("churn_split")[["split", "n_rows"]].values)["test"] == -(
        -n_customers // 5
    )
    assert (
        set(read_report("churn_leaderboard").model) == models
        and read_report("churn_leaderboard").is_best.sum() == 1
    )
    assert dict(
        read_report("churn_classification").model.value_counts()
    ) == dict.fromkeys(models, 5)
    assert dict(
        read_report("churn_roc_curve").groupby("model").tpr.max()
    ) == dict.fromkeys(models, 1.0)
    assert sorted(read_report("churn_feature_importance").position) == list(
        range(1, 11)
    )
    assert set(read_report("spend_leaderboard").model) == {
        "ridge",
        "forest",
        "boosting",
    }
    assert dict(read_report("clv_by_persona").values) == pytest.approx(
        dict(master.groupby("persona").predicted_clv.mean())
    )
    assert (
        len(read_report("at_risk_customers"))
        == master.persona.isin(["At Risk", "Can't Lose Them"]).sum()
    )


def test_grouped_stages_run_concurrently_and_only_failed_stage_is_retried(warehouse):
    start_barrier = Barrier(2, timeout=30)
    executed = []

    def wrap_with_barrier(job):
        return lambda store: (start_barrier.wait(), job(store))

    with pytest.raises(SimulatedCrash):
        run_stages(
            warehouse,
            [
                replace(stage, job=wrap_with_barrier(stage.job), group="g")
                for stage in stages([], "a")[:2]
            ],
        )
    resumed = [replace(stage, group="g") for stage in stages(executed)[:2]] + stages(
        executed
    )[2:]
    assert run_stages(warehouse, resumed, resume=True) == {
        "a": 2,
        "b": 1,
        "c": 2,
    } and executed == ["a", "c"]


def test_cli_builds_winback_list_and_forecast_from_workbook_directory(
    spark, tiny_dir, tmp_path, warehouse, few_trees
):
    upload_dir = tmp_path / "uploads"
    upload_dir.mkdir()
    for upload in pd.read_parquet(f"{tiny_dir}/workbooks.parquet").itertuples():
        (upload_dir / f"{upload.workbook_id}.xlsx").write_bytes(upload.content)
    command = [
        "run",
        "--warehouse",
        warehouse.root,
        "--workbooks",
        str(upload_dir),
        "--list-threshold",
        "50",
    ]
    command += ["--lines", f"{tiny_dir}/raw_transactions.parquet"]
    cli.main(command)

    master = warehouse.read(MARKETING_MASTER).toPandas()
    expected = master[
        master.persona.isin(["At Risk", "Can't Lose Them"])
        & (master.predicted_clv > 50)
    ]
    expected = expected.sort_values(
        ["predicted_clv", "customer_id"], ascending=[False, True]
    )
    exported = read_csv_records(warehouse.path("exports/winback_list"))
    assert [int(record["customer_id"]) for record in exported] == list(
        expected.customer_id
    )
    assert tuple(exported[0]) == MASTER_COLUMNS and master.campaign_note.notna().all()
    assert samples.to_sorted_tuples(warehouse.read("reports/winback_list_size")) == [
        (len(expected),)
    ]
    for name in (
        "rfm_features",
        "customer_segments",
        "labelled_customers",
        "customer_predictions",
        "marketing_master",
    ):
        assert len(read_csv_records(warehouse.path(f"exports/{name}"))) == len(master)

    files_before = set(Path(warehouse.root).rglob("part-*"))
    cli.main([*command, "--resume"])
    assert set(Path(warehouse.root).rglob("part-*")) == files_before

    cli.main(["campaign", "--warehouse", warehouse.root, "--list-threshold", "1e12"])
    assert read_csv_records(warehouse.path("exports/winback_list")) == []
    cli.main(["forecast", "--warehouse", warehouse.root])
    assert warehouse.read(FORWARD_PREDICTIONS).count() > len(master)


def test_individual_jobs_share_holdout_and_require_upstream_tables(
    spark, tiny_dir, warehouse, few_trees
):
    facts = QUERIES["fact_orders"](spark, tiny_dir)
    warehouse.write_facts(facts)
    with pytest.raises(IncompleteTableError):
        cli.main(["segment", "--warehouse", warehouse.root])

    for command in (
        ["cohorts"],
        ["rfm", "--holdout-days", "180"],
        ["segment"],
        ["label"],
        ["churn"],
        ["value"],
    ):
        cli.main([*command, "--warehouse", warehouse.root])
    expected = segment_and_label(
        filter_valid_sales(facts), find_cutoff(facts, holdout_days=180)
    )
    assert_same_rows(warehouse.read(PREDICTIONS).select(*LABELLED_COLUMNS), expected)


def test_cli_options_propagate_to_run_settings(spark, tmp_path, monkeypatch):
    captured_settings = []
    monkeypatch.setattr(
        cli.runs, "full_run", lambda *args: captured_settings.append(args[4])
    )
    (tmp_path / "rules.json").write_text(
        '{"levels": 3, "personas": {"cases": [], "otherwise": "Anyone"}}'
    )
    options = "--forest-trees 1 --forest-depth 2 --boosting-trees 3 --boosting-depth 4 --boosting-rate 0.5"
    options += f" --test-share 1/3 --seed 6 --bins 7 --campaign-threshold 8 --rules {tmp_path / 'rules.json'}"
    cli.main(
        [
            "run",
            "--warehouse",
            str(tmp_path),
            "--workbooks",
            str(tmp_path),
            *options.split(),
        ]
    )
    training = TrainingSettings(
        Fraction(1, 3), 6, Ensemble("forest", 1, 2), Ensemble("boosting", 3, 4, 0.5)
    )
    playbook = Playbook(3, RuleSet([], "Anyone"), build_campaign_rules(8))
    assert captured_settings == [Settings(bins=7, training=training, playbook=playbook)]


def test_merge_stream_and_query_commands(spark, tiny_dir, tmp_path, warehouse):
    history = f"{tiny_dir}/raw_transactions.parquet"
    feed = f"{tiny_dir}/transaction_feed.parquet"
    cli.main(
        [
            "merge",
            "customers",
            "--warehouse",
            warehouse.root,
            "--history",
            history,
            "--feed",
            feed,
        ]
    )
    merged = cli.MERGED_TABLES["customers"](
        spark, warehouse.path("incremental/customers")
    )
    assert_same_rows(
        merged.read(), run_duckdb_query(STATEMENTS["dim_customer_upsert"], tiny_dir)
    )
    files_before = set(Path(warehouse.root).rglob("*"))
    cli.main(
        [
            "merge",
            "customers",
            "--warehouse",
            warehouse.root,
            "--feed",
            feed,
            "--from-batch",
            "99",
        ]
    )
    assert set(Path(warehouse.root).rglob("*")) == files_before

    spark.read.parquet(feed).write.parquet(str(tmp_path / "inbox"))
    stream_args = ["--source", str(tmp_path / "inbox"), "--state-partitions", "3"]
    cli.main(["stream", "facts", "--warehouse", warehouse.root, *stream_args])
    assert (
        len(
            list(
                Path(warehouse.path("streams/facts/checkpoint/state/0")).glob("[0-9]*")
            )
        )
        == 3
    )
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"
    fact_stream = FactStream(spark, warehouse.path("streams/facts"))
    assert_same_rows(
        fact_stream.read(), run_duckdb_query(STATEMENTS["stream_fact_orders"], tiny_dir)
    )

    cli.main(
        ["query", "cutoff", "--data", tiny_dir, "--output", str(tmp_path / "cutoff")]
    )
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "cutoff")),
        run_duckdb_query(STATEMENTS["cutoff"], tiny_dir),
    )
