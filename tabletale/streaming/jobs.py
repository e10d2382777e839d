"""Structured Streaming versions of the row jobs.

Every job reads a table as a file stream with its declared columns, keeps
progress (and any state) in a checkpoint folder, and writes exactly once:

* ``episode_lines``: render each arriving row to its episode line (no
  state; the file sink's log makes output exactly once across restarts);
* ``activity_records``: count copies of each distinct row with a stateful
  aggregation, however far apart they arrive, and render each distinct row
  with the run in which it first came;
* ``status_settlement``: keep each item's chosen latest poll in state, so a
  poll arriving after a newer one never replaces it;
* ``delivery_totals``: drop repeated receipts in state and keep running
  totals per table and item kind;
* ``episode_documents``: collect arriving rows and, per micro-batch, rebuild
  the episode documents and write a new snapshot version in which changed
  documents are replaced and ids that no longer exist are gone.

Micro-batch outputs written by ``foreachBatch`` go to ``batch=<id>``
folders with overwrite, so a batch replayed after a restart replaces its
own output instead of duplicating it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tabletale.operators.audit import delivery_report, status_state
from tabletale.operators.corpus import CorpusBuild
from tabletale.operators.render import render
from tabletale.plans.profiles import TablePlan
from tabletale.sources.tables import TableSource


def _stream(build: CorpusBuild, plan: TablePlan) -> DataFrame:
    return build.source.stream(plan)


def keep_state_on_disk(spark: SparkSession) -> None:
    """Keep the state of queries that start from now on in RocksDB instead of the executors' heaps."""
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")


def _run(query: StreamingQuery, timeout_s: float | None = None) -> None:
    query.awaitTermination(timeout_s)
    if query.exception() is not None:
        raise query.exception()


def episode_lines(build: CorpusBuild, table: str, sink: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Start rendering a table's rows to episode lines into a Parquet sink."""
    plan = build.plan(table)
    rendered = render(plan, _stream(build, plan)).select("table_name", "record_key", "event_time", "line")
    writer = rendered.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start(sink)


def _batch_writer(sink: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{sink.rstrip('/')}/batch={batch_id}")

    return write


def activity_records(
    build: CorpusBuild,
    table: str,
    sink: str,
    checkpoint: str,
    available_now: bool = True,
    run: int = 1,
) -> StreamingQuery:
    """Start counting copies of each distinct row (all columns equal).

    ``run`` numbers the starts of the stream with the same ``checkpoint``; a
    row keeps the number under which it first came.

    Files may arrive in any order, so no row is ever too late: the counts stay
    in the state store, which keeps them on disk.
    """
    keep_state_on_disk(build.spark)
    plan = build.plan(table)
    cols = plan.column_names
    counts = _stream(build, plan).groupBy(*cols).agg(F.count(F.lit(1)).alias("copies"))
    counted = counts.withColumn("_run", F.lit(run))
    writer = counted.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(_batch_writer(sink))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def activity_result(build: CorpusBuild, table: str, sink: str) -> DataFrame:
    """Final rows of ``activity_records``: latest count and ``first_run`` per distinct row, rendered."""
    plan = build.plan(table)
    cols = plan.column_names
    updates = build.spark.read.parquet(sink)
    latest = updates.groupBy(*cols).agg(F.max("copies").alias("copies"), F.min("_run").alias("first_run"))
    rendered = render(plan, latest, keep=["copies", "first_run"])
    return rendered.select("record_key", "line", F.col("copies").cast("long").alias("copies"), "first_run")


def status_settlement(
    statuses: DataFrame, sink: str, checkpoint: str, require_graph: bool = False, available_now: bool = True
) -> StreamingQuery:
    """Start keeping each item's chosen latest poll (``statuses`` is a stream)."""
    keep_state_on_disk(statuses.sparkSession)
    state = status_state(F.col("status"), require_graph)
    score = F.when(state == "settled", 2).when(state == "failed", 1).otherwise(0)
    order = F.struct(F.col("polled_at"), score, F.col("status"), F.col("error_message"))
    latest = statuses.groupBy("item_id").agg(
        F.max_by(F.struct("status", "error_message", "polled_at"), order).alias("chosen")
    )
    writer = latest.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(
        _batch_writer(sink)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def settlement_result(spark: SparkSession, sink: str, require_graph: bool = False) -> DataFrame:
    """Final state per item: the update of the latest micro-batch."""
    updates = spark.read.parquet(sink)
    last = updates.groupBy("item_id").agg(F.max_by("chosen", "batch").alias("c"))
    return last.select(
        "item_id",
        F.col("c.status").alias("status"),
        F.col("c.error_message").alias("error_message"),
        F.col("c.polled_at").alias("polled_at"),
        status_state(F.col("c.status"), require_graph).alias("state"),
    )


def delivery_totals(receipts: DataFrame, sink: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Start collecting distinct receipts (``receipts`` is a stream)."""
    keep_state_on_disk(receipts.sparkSession)
    distinct = receipts.dropDuplicates()
    writer = distinct.writeStream.outputMode("append").option("checkpointLocation", checkpoint).foreachBatch(
        _batch_writer(sink)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def totals_result(spark: SparkSession, sink: str, namespace: str = "pg") -> DataFrame:
    """Running totals over the distinct receipts collected so far."""
    return delivery_report(spark.read.parquet(sink).drop("batch"), namespace)


class _AccumulatedSource(TableSource):
    """The source tables, with one table read from the rows collected so far."""

    def __init__(self, base: TableSource, table: str, path: str):
        super().__init__(base.spark, base.folder)
        self._tag = base._tag + "_acc"
        self._table, self._path = table, path

    def scan(self, plan):
        if plan.table != self._table:
            return super().scan(plan)
        schema = self.declared_schema(plan)
        return self.spark.read.schema(schema).parquet(self._path)


def episode_documents(
    build: CorpusBuild, table: str, out: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Start keeping a table's episode documents in sync with arriving rows.

    Rows are appended under ``{out}/rows``; after each micro-batch the
    documents are rebuilt from all rows so far (a late row shifts every later
    row number) and written as snapshot ``{out}/documents/v{batch}``.
    """
    plan = build.plan(table)
    root = out.rstrip("/")
    rows_path = f"{root}/rows"

    def sync(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{rows_path}/batch={batch_id}")
        source = _AccumulatedSource(build.source, table, rows_path)
        rebuilt = CorpusBuild(build.spark, build.folder, build.schema, build.options, source=source, catalog=build.catalog)
        docs = rebuilt.documents(rebuilt.plan(table))
        docs.write.mode("overwrite").parquet(f"{root}/documents/v{batch_id:09d}")

    writer = _stream(build, plan).writeStream.option("checkpointLocation", checkpoint).foreachBatch(sync)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def latest_documents(spark: SparkSession, out: str) -> DataFrame:
    """The newest document snapshot written by ``episode_documents``."""
    jvm = spark._jvm
    root = jvm.org.apache.hadoop.fs.Path(f"{out.rstrip('/')}/documents")
    fs = root.getFileSystem(spark._jsc.hadoopConfiguration())
    versions = sorted(s.getPath().getName() for s in fs.listStatus(root) if s.getPath().getName().startswith("v"))
    return spark.read.parquet(f"{out.rstrip('/')}/documents/{versions[-1]}")
