"""Dry run: preview what a migration would produce without delivering it.

For every selected relation the preview holds its definition and either its
first record document or, for a memory relation, the memory of its first row
by primary key. Only the first ``batch_size`` rows in document order are
needed for a first document, so the rows are cut with an ordered ``limit``
(Spark keeps a bounded top-k per task) before packing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabletale.operators.corpus import CorpusBuild, union_all
from tabletale.operators.pack import record_documents, segment_documents
from tabletale.operators.render import render, sort_columns, sort_order
from tabletale.plans.profiles import TablePlan
from tabletale.session import reliable_checkpoint


def first_rows(build: CorpusBuild, plan: TablePlan, n: int) -> DataFrame:
    """The first ``n`` rows of a relation in document order, rendered.

    Rows with a key are ordered before they are rendered, so that only these
    are; without one, the rendered line is part of the order.
    """
    if not plan.primary_key:
        return build.rendered(plan).orderBy(*sort_order(plan)).limit(n)
    order = [F.col(c).asc_nulls_last() for c in sort_columns(plan)]
    return render(plan, build.frame(plan).orderBy(*order).limit(n))


def first_document(build: CorpusBuild, plan: TablePlan) -> DataFrame:
    """The document with index 0 of a packed relation, from its first rows."""
    o = build.options
    head = first_rows(build, plan, o.batch_size)
    # At most batch_size rows: one segment, numbered inside one task.
    from pyspark.sql import Window

    numbered = head.withColumn("row_no", F.row_number().over(Window.orderBy(*sort_order(plan))).cast("long"))
    numbered = numbered.withColumn("segment", F.lit(0).cast("long"))
    docs = segment_documents(numbered, o).filter(F.col("doc_index") == 0)
    return record_documents(plan, docs, o).select("filename", "text")


def memory_sample(build: CorpusBuild, plan: TablePlan) -> DataFrame:
    """The memory line of the row with the smallest primary key."""
    first = first_rows(build, plan, 1)
    return first.select(F.lit(f"{plan.qualified_name} (memory sample).md").alias("filename"), F.col("line").alias("text"))


def _sample(build: CorpusBuild, plan: TablePlan) -> DataFrame:
    if plan.layer == "memory" and build.options.migrate_memories:
        return memory_sample(build, plan)
    return first_document(build, plan)


def preview_files(build: CorpusBuild) -> DataFrame:
    """One row per preview file: definitions first, then the samples."""
    defs = build.definitions().select("filename", "text", F.col("position"), F.lit(0).alias("_k"))
    samples = [
        _sample(build, p).select("filename", "text", F.lit(p.position).alias("position"), F.lit(1).alias("_k"))
        for p in build.plans
    ]
    return union_all([defs, *samples])


def dry_run(build: CorpusBuild, out_folder: str | None = None) -> DataFrame:
    """Per relation: definition file and text, sample file and text.

    With ``out_folder`` every text is also written as a markdown file named
    by its file name into that folder.
    """
    defs = build.definitions().select(
        F.col("table_name"), F.col("filename").alias("definition_file"), F.col("text").alias("definition_text")
    )
    samples = union_all(
        [
            _sample(build, p).select(
                F.lit(p.table).alias("table_name"), F.col("filename").alias("sample_file"), F.col("text").alias("sample_text")
            )
            for p in build.plans
        ]
    )
    result = defs.join(samples, "table_name", "left").select(
        F.concat(F.lit(f"{build.schema}."), "table_name").alias("qualified_name"),
        "definition_file", "definition_text", "sample_file", "sample_text",
    )
    if out_folder is not None:
        result = reliable_checkpoint(result)
        files = result.select(F.col("definition_file").alias("filename"), F.col("definition_text").alias("text")).unionByName(
            result.filter(F.col("sample_file").isNotNull()).select(
                F.col("sample_file").alias("filename"), F.col("sample_text").alias("text")
            )
        )
        write_markdown_files(files, out_folder)
    return result


def write_markdown_files(files: DataFrame, out_folder: str) -> list[str]:
    """Write each ``(filename, text)`` row as one file in ``out_folder``.

    A preview holds one or two files per relation, each bounded by the
    document budget, so rows are streamed to the driver one partition at a
    time and written through the Hadoop file system of the target path.
    """
    spark = files.sparkSession
    jvm = spark._jvm
    conf = spark._jsc.hadoopConfiguration()
    root = jvm.org.apache.hadoop.fs.Path(out_folder)
    fs = root.getFileSystem(conf)
    fs.mkdirs(root)
    written = []
    for row in files.toLocalIterator():
        path = jvm.org.apache.hadoop.fs.Path(root, row.filename)
        stream = fs.create(path, True)
        try:
            stream.write(bytearray(row.text.encode("utf-8")))
        finally:
            stream.close()
        written.append(row.filename)
    return written
