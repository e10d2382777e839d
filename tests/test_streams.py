"""Streams over a table of several part files, stopped and started again."""

import datetime as dt
from pathlib import Path

import pytest

from tabletale import jobs
from tabletale.operators.corpus import CorpusBuild
from tabletale.streaming import jobs as streams

RELATIONS = "rel_oid long, schema_name string, table_name string, relkind string, is_partition boolean, comment string, view_definition string"
COLUMNS = "rel_oid long, schema_name string, table_name string, ordinal_position int, column_name string, data_type string, is_nullable string, column_default string"
CONSTRAINTS = (
    "con_oid long, rel_oid long, schema_name string, table_name string, constraint_name string, contype string, columns array<string>, "
    "target_rel_oid long, target_schema string, target_table string, target_columns array<string>, confdeltype string"
)


@pytest.fixture
def folder(spark, tmp_path):
    root = str(tmp_path)
    spark.createDataFrame([(1, "shop", "log", "r", False, None, None)], RELATIONS).write.parquet(f"{root}/catalog_relations.parquet")
    columns = [(1, "shop", "log", 1, "action", "text", "YES", None), (1, "shop", "log", 2, "received_at", "timestamp with time zone", "NO", None)]
    spark.createDataFrame(columns, COLUMNS).write.parquet(f"{root}/catalog_columns.parquet")
    spark.createDataFrame([], CONSTRAINTS).write.parquet(f"{root}/catalog_constraints.parquet")
    return root


def test_rows_in_any_order_and_after_a_restart_are_counted(spark, folder):
    table, state = f"{folder}/log.parquet", f"{folder}/state"
    day = lambda n: dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(days=n)
    add = lambda rows: spark.createDataFrame(rows, "action string, received_at timestamp").coalesce(1).write.mode("append").parquet(table)
    result = lambda: sorted((r.line, r.copies) for r in jobs.stream_activity_records(spark, folder, "log", root=state).collect())
    add([("late", day(300)), ("both", day(200))])
    add([("early", day(0)), ("both", day(200))])
    assert [n for _, n in result()] == [2, 1, 1]
    add([("early", day(0)), ("new", day(100))])
    again = result()
    assert [n for _, n in again] == [2, 2, 1, 1]
    assert again[0][0].startswith("log/") and "both" in again[0][0]


def test_a_row_keeps_the_run_in_which_it_first_came(spark, folder):
    build = CorpusBuild(spark, folder, "shop")
    day = lambda n: dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(days=n)
    found = []
    for run, rows in enumerate([[("old", day(0)), (None, day(1))], [("old", day(0)), ("new", day(0))], []], 1):
        if rows:
            spark.createDataFrame(rows, "action string, received_at timestamp").write.mode("append").parquet(f"{folder}/log.parquet")
        streams._run(streams.activity_records(build, "log", f"{folder}/sink", f"{folder}/state", run=run))
        found.append(sorted((r.copies, r.first_run) for r in streams.activity_result(build, "log", f"{folder}/sink").collect()))
    assert found == [[(1, 1), (1, 1)], [(1, 1), (1, 2), (2, 1)], [(1, 1), (1, 2), (2, 1)]]


def test_views_see_tables_that_are_not_selected(spark, data_dir):
    from tabletale.options import Options

    build = CorpusBuild(spark, f"{data_dir}/sf0.001", "shop", Options(skip=("accounts",)))
    assert "accounts" not in [p.table for p in build.plans]
    assert build.frame(build.plan("purchase_summary")).count() > 0


def batches(root, name="batch="):
    """The batches that a stream has written."""
    return sorted(p.name for p in Path(root).iterdir() if p.name.startswith(name))


def in_files(rows, schema, spark, table):
    """Writes each of the rows to a file of its own."""
    for row in rows:
        spark.createDataFrame([row], schema).coalesce(1).write.mode("append").parquet(table)


def test_documents_are_rebuilt_once_for_all_waiting_files(spark, folder):
    rows = [(name, dt.datetime(2024, 1, day, tzinfo=dt.timezone.utc)) for day, name in enumerate("cab", 1)]
    in_files(rows, "action string, received_at timestamp", spark, f"{folder}/log.parquet")
    found = jobs.stream_episode_documents(spark, folder, "log", root=f"{folder}/state").collect()
    assert [r.row_count for r in found] == [3]
    assert len(batches(f"{folder}/state/out/documents", "v")) == 1


def test_waiting_log_files_are_counted_in_one_batch(spark, folder):
    rows = [("same", dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc))] * 3
    in_files(rows, "action string, received_at timestamp", spark, f"{folder}/log.parquet")
    assert [r.copies for r in jobs.stream_activity_records(spark, folder, "log", root=f"{folder}/state").collect()] == [3]
    assert len(batches(f"{folder}/state/sink")) == 1


def test_waiting_polls_are_settled_in_one_batch(spark, tmp_path):
    polls = [("a", status, None, dt.datetime(2024, 1, day, tzinfo=dt.timezone.utc)) for day, status in ((2, "completed"), (3, "errored"), (1, "queued"))]
    in_files(polls, "item_id string, status string, error_message string, polled_at timestamp", spark, f"{tmp_path}/index_statuses.parquet")
    assert [r.status for r in jobs.stream_status_settlement(spark, str(tmp_path), root=f"{tmp_path}/state").collect()] == ["errored"]
    assert len(batches(f"{tmp_path}/state/sink")) == 1


def test_waiting_receipts_are_added_up_in_one_batch(spark, data_dir, tmp_path):
    receipts = spark.read.parquet(f"{data_dir}/sf0.001/delivery_receipts.parquet")
    for part in range(3):
        receipts.where(f"pmod(hash(item_id), 3) = {part}").coalesce(1).write.mode("append").parquet(f"{tmp_path}/delivery_receipts.parquet")
    found = jobs.stream_delivery_totals(spark, str(tmp_path), root=f"{tmp_path}/state").collect()
    assert sorted(found) == sorted(jobs.delivery_report(spark, f"{data_dir}/sf0.001").collect())
    assert len(batches(f"{tmp_path}/state/sink")) == 1
