import datetime as dt
import os
import sys
import tempfile
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

sys.path.insert(0, str(Path(__file__).resolve().parents[1]))


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .appName("tabletale-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tabletale-test-ckpt-"))
    yield session
    session.stop()


# All names and values of the small schema are made up.
CONSTRAINT_SCHEMA = (
    "con_oid long, rel_oid long, schema_name string, table_name string, constraint_name string, contype string, "
    "columns array<string>, target_rel_oid long, target_schema string, target_table string, "
    "target_columns array<string>, confdeltype string"
)


@pytest.fixture(scope="module")
def build(spark, tmp_path_factory):
    """A corpus build over a hand-built schema with odd rows."""
    from tabletale.operators.corpus import CorpusBuild

    folder = str(tmp_path_factory.mktemp("demo"))
    relations = [
        (1, "demo", "people", "r", False, None, None),
        (2, "demo", "tags", "r", False, "", None),
        (3, "demo", "links", "r", False, None, None),
        (4, "demo", "visits", "r", False, "Visits.\nOne per stop.", None),
        (5, "demo", "raw_log", "r", False, None, None),
        (6, "demo", "old_part", "r", True, None, None),
        (7, "demo", "cache", "m", False, None, None),
    ]
    spark.createDataFrame(
        relations,
        "rel_oid long, schema_name string, table_name string, relkind string, is_partition boolean, comment string, "
        "view_definition string",
    ).write.parquet(f"{folder}/catalog_relations.parquet")
    cols = [
        (1, "demo", "people", 1, "id", "bigint", "NO", "nextval('people_id_seq'::regclass)"),
        (1, "demo", "people", 2, "email", "text", "YES", None),
        (1, "demo", "people", 3, "full_name", "text", "YES", None),
        (1, "demo", "people", 5, "bio", "text", "YES", None),
        (1, "demo", "people", 6, "avatar", "bytea", "YES", None),
        (2, "demo", "tags", 1, "id", "bigint", "NO", None),
        (2, "demo", "tags", 2, "label", "text", "YES", "'none'::text"),
        (3, "demo", "links", 1, "person_id", "bigint", "NO", None),
        (3, "demo", "links", 2, "tag_id", "bigint", "YES", None),
        (4, "demo", "visits", 1, "id", "bigint", "NO", None),
        (4, "demo", "visits", 2, "person_id", "bigint", "YES", None),
        (4, "demo", "visits", 3, "updated_at", "timestamp with time zone", "YES", None),
        (4, "demo", "visits", 4, "happened_at", "timestamp with time zone", "YES", "now()"),
        (4, "demo", "visits", 5, "note", "text", "YES", None),
        (5, "demo", "raw_log", 1, "msg", "text", "YES", None),
    ]
    spark.createDataFrame(
        cols,
        "rel_oid long, schema_name string, table_name string, ordinal_position int, column_name string, "
        "data_type string, is_nullable string, column_default string",
    ).write.parquet(f"{folder}/catalog_columns.parquet")
    cons = [
        (10, 1, "demo", "people", "people_pkey", "p", ["id"], None, None, None, None, None),
        (11, 2, "demo", "tags", "tags_pkey", "p", ["id"], None, None, None, None, None),
        (12, 3, "demo", "links", "links_pkey", "p", ["person_id", "tag_id"], None, None, None, None, None),
        (13, 3, "demo", "links", "links_person_fkey", "f", ["person_id"], 1, "demo", "people", ["id"], "c"),
        (14, 3, "demo", "links", "links_tag_fkey", "f", ["tag_id"], 2, "demo", "tags", ["id"], "z"),
        (15, 4, "demo", "visits", "visits_pkey", "p", ["id"], None, None, None, None, None),
        (16, 4, "demo", "visits", "visits_person_fkey", "f", ["person_id"], 1, "demo", "people", ["id"], "n"),
    ]
    spark.createDataFrame(cons, CONSTRAINT_SCHEMA).write.parquet(f"{folder}/catalog_constraints.parquet")
    spark.createDataFrame(
        [(1, "a@x", "Ann", "hi\tthere", None), (2, None, None, "   ", bytearray(b"\x00"))],
        "id long, email string, full_name string, bio string, avatar binary",
    ).write.parquet(f"{folder}/people.parquet")
    spark.createDataFrame([(1, "x" * 401), (2, None)], "id long, label string").write.parquet(f"{folder}/tags.parquet")
    spark.createDataFrame([(1, 1), (2, None)], "person_id long, tag_id long").write.parquet(f"{folder}/links.parquet")
    t = dt.datetime(2024, 1, 1, 0, 0, 7, 179000, tzinfo=dt.timezone.utc)
    spark.createDataFrame(
        [(1, 1, None, None, "n"), (2, 1, None, t, None)],
        "id long, person_id long, updated_at timestamp, happened_at timestamp, note string",
    ).write.parquet(f"{folder}/visits.parquet")
    spark.createDataFrame([("hello",), ("hello",)], "msg string").write.parquet(f"{folder}/raw_log.parquet")
    return CorpusBuild(spark, folder, "demo")
