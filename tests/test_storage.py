"""Test table storage, CSV exports, commit tables and scratch directories."""

import itertools
import os
import subprocess
import sys
from datetime import date, datetime
from pathlib import Path
from types import SimpleNamespace

import pytest

from tests.comparing import read_csv_records
from tests.conftest import settings
from tests.samples import EDGE_CASE_TEXTS, columns, create_df, line, to_sorted_tuples
from tillroll.operators.star_schema import fact_orders
from tillroll.session import scratch_folder, shared_folder
from tillroll.sources.commits import DELETED_COLUMN, AppendTable, KeyedTable
from tillroll.sources.csv_exports import export_csv, read_csv
from tillroll.sources.tables import MARK_SUCCESS_KEY, IncompleteTableError, read_table


def test_csv_round_trips_special_characters_for_spark_and_external_readers(
    spark, tmp_path
):
    special_chars = "\",\n\r\\ \t#'a\0\N{LINE SEPARATOR}\N{BYTE ORDER MARK}"
    combinations = [
        "".join(chars)
        for size in (1, 2, 3)
        for chars in itertools.product(special_chars, repeat=size)
    ]
    texts = [*EDGE_CASE_TEXTS, None, *combinations]
    timestamp = datetime(2011, 10, 16, 0, 30, 1, 123456)
    df = columns(spark, first=texts, number=range(len(texts)), last=texts).selectExpr(
        "first", "number", f"TIMESTAMP_NTZ '{timestamp}' AS moment", "last"
    )
    export_csv(df, str(tmp_path / "out"))

    actual = sorted(
        read_csv(spark, str(tmp_path / "out"), df.schema).collect(),
        key=lambda row: row.number,
    )
    assert list(map(tuple, actual)) == [
        (text or None, i, timestamp, text or None) for i, text in enumerate(texts)
    ]
    records = sorted(
        read_csv_records(tmp_path / "out"), key=lambda record: int(record["number"])
    )
    assert [(record["first"], record["last"]) for record in records] == [
        (text or "", text or "") for text in texts
    ]


def test_sorted_export_preserves_order_across_files_and_overwrites_previous_export(
    spark, tmp_path, as_on_a_cluster
):
    export_csv(spark.range(5000, 5010), str(tmp_path / "out"))
    export_csv(
        spark.range(1000).selectExpr("id * 7 % 1000 AS id"),
        str(tmp_path / "out"),
        order_by=["id"],
    )
    assert [int(record["id"]) for record in read_csv_records(tmp_path / "out")] == list(
        range(1000)
    )
    assert len(list((tmp_path / "out").glob("part-*.csv"))) > 1


def test_overwriting_facts_removes_stale_month_partitions(spark, warehouse):
    with settings(spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}):
        warehouse.write_facts(fact_orders(create_df(spark, [line(when="2012-05-01")])))
        warehouse.write_facts(
            fact_orders(
                create_df(
                    spark,
                    [line(when=day) for day in ("2011-01-31", "2011-02-01", None)],
                )
            )
        )
    assert warehouse.read_facts().count() == 3
    assert warehouse.latest_fact_month() == date(2011, 2, 1)
    assert to_sorted_tuples(
        warehouse.read_facts(months_from=date(2011, 2, 20)), "invoice_ts"
    ) == [(datetime(2011, 2, 1),)]


def test_read_table_rejects_incomplete_table(spark, tmp_path):
    spark.range(3).write.option(MARK_SUCCESS_KEY, "false").parquet(
        str(tmp_path / "half")
    )
    with pytest.raises(IncompleteTableError):
        read_table(spark, str(tmp_path / "half"))


def test_incomplete_commit_is_ignored_and_completed_commit_is_immutable(
    spark, tmp_path
):
    table = AppendTable(spark, str(tmp_path / "with space"), "id bigint")
    assert table.read().isEmpty()
    table.append(spark.range(2))
    spark.range(50, 60).write.option(MARK_SUCCESS_KEY, "false").parquet(
        f"{table.path}/commit-0000000001"
    )
    assert to_sorted_tuples(table.read()) == [(0,), (1,)]

    assert table.append(spark.range(2, 3), commit=1)
    assert not table.append(spark.range(70, 80), commit=1)
    assert to_sorted_tuples(table.read()) == [(0,), (1,), (2,)]


def test_keyed_table_applies_upserts_and_deletes_across_snapshots(spark, tmp_path):
    changes = [
        {"a": 1, None: 2, "b": 3},
        {"a": 4, "b": None},
        {None: 5, "a": None, "never there": None},
        {"b": 6},
        {"a": 7, None: None},
        {"a": 8},
    ]
    expected, versions = {}, []
    for change in changes:
        table = KeyedTable(
            spark,
            str(tmp_path),
            "name string, amount bigint",
            ["name"],
            snapshot_every=3,
        )
        delete_flags = [amount is None for amount in change.values()]
        table.upsert(
            columns(
                spark,
                name=list(change),
                amount=list(change.values()),
                **{DELETED_COLUMN: delete_flags},
            )
        )
        expected = {
            name: amount
            for name, amount in (expected | change).items()
            if amount is not None
        }
        versions.append((table.read(), expected))
    for df, expected in versions:
        assert sorted(to_sorted_tuples(df), key=str) == sorted(
            expected.items(), key=str
        )
    assert not any(
        "changes/commit-0000000001" in path for path in versions[-1][0].inputFiles()
    )


def test_scratch_folders_are_unique_and_under_shared_folder(spark):
    first = scratch_folder(spark, "test")
    second = scratch_folder(spark, "test")
    assert first != second and first.startswith(shared_folder(spark))


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_package_ships_to_executors_and_local_scratch_folder_is_removed_on_exit(
    tmp_path,
):
    script = f"""
import sys
sys.path.insert(0, {str(Path(__file__).parents[1])!r})
from tillroll.session import build_session, shared_folder, ship_package
spark = build_session()
ship_package(spark)
ship_package(spark)
names = spark.sparkContext.range(1, numSlices=1).map(lambda _: __import__("tillroll").__name__)
print(names.first(), shared_folder(spark))
"""
    env = {name: value for name, value in os.environ.items() if name != "PYTHONPATH"}
    # Use an empty SPARK_CONF_DIR so the installed Spark config cannot set a shared folder.
    env |= {"TMPDIR": str(tmp_path), "SPARK_CONF_DIR": str(tmp_path)}
    process = subprocess.run(
        [sys.executable, "-c", script],
        cwd=tmp_path,
        env=env,
        capture_output=True,
        timeout=300,
    )
    assert (
        process.stdout.startswith(b"tillroll ")
        and f"{tmp_path}/tillroll-".encode() in process.stdout
    ), process.stderr
    assert not list(tmp_path.glob("tillroll-*"))
