"""Order rendered rows, cut them into segments and pack lines into documents.

* **Order.** Rows are numbered from 1 in document order with the
  distributed numbering of ``tabletale.operators.numbering`` and cut into
  segments of ``batch_size`` rows.
* **Pack.** Inside a segment, lines join the current document until the
  next line would take its cost (UTF-8 bytes plus one per line) strictly
  over the budget; a line over the budget sits alone, and every segment
  ends its last document. Greedy packing is a sequential fold, but segments
  are independent, so the fold runs per segment in parallel on at most
  ``batch_size`` lines (``aggregate`` over the segment's sorted lines).
* **Index.** A document's 0-based index counts the relation's documents
  before it: an exclusive running sum of documents per segment.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabletale.operators.numbering import block_prefix_sum, number_rows
from tabletale.operators.render import sort_order
from tabletale.options import Options
from tabletale.plans.profiles import TablePlan


def ordered_records(plan: TablePlan, rendered: DataFrame, options: Options, num_partitions: int | None = None) -> DataFrame:
    """Rendered rows with ``row_no`` (from 1) and ``segment`` (row_no-1 div batch)."""
    numbered = number_rows(rendered, sort_order(plan), name="row_no", num_partitions=num_partitions)
    return numbered.withColumn("segment", F.floor((F.col("row_no") - 1) / options.batch_size).cast("long"))


_ACC_TYPE = "struct<cur:bigint,starts:array<bigint>>"


def _document_starts(items: Column, budget: int) -> Column:
    """Row numbers that start a document, folding over a segment's lines."""
    init = F.struct(F.lit(0).cast("long").alias("cur"), F.array().cast("array<bigint>").alias("starts"))

    def step(acc: Column, x: Column) -> Column:
        start_new = (F.size(acc["starts"]) == 0) | (acc["cur"] + x["cost"] > budget)
        return F.when(
            start_new,
            F.struct(x["cost"].alias("cur"), F.array_append(acc["starts"], x["row_no"]).alias("starts")),
        ).otherwise(F.struct((acc["cur"] + x["cost"]).alias("cur"), acc["starts"].alias("starts")))

    return F.aggregate(items, init, step, lambda acc: acc["starts"])


def _document_offsets(numbered: DataFrame, options: Options) -> DataFrame:
    """How many documents come before each ``segment``, from the lines' sizes alone."""
    cost = F.struct("row_no", (F.octet_length("line") + 1).cast("long").alias("cost"))
    sizes = numbered.select("segment", cost.alias("item")).groupBy("segment").agg(F.sort_array(F.collect_list("item")).alias("items"))
    counts = sizes.select("segment", F.size(_document_starts(F.col("items"), options.budget_bytes)).cast("long").alias("n_docs"))
    return block_prefix_sum(counts, "segment", "n_docs", "doc_offset").drop("n_docs")


def segment_documents(numbered: DataFrame, options: Options) -> DataFrame:
    """One row per document: its index, row range, lines, times and body bytes.

    ``numbered`` holds one relation's rows with ``row_no``, ``segment``,
    ``line`` and ``event_time``. The lines are shuffled once, by segment; each
    group holds at most ``batch_size`` lines.
    """
    items = numbered.select(
        "segment",
        F.struct(
            F.col("row_no").alias("row_no"),
            (F.octet_length("line") + 1).cast("long").alias("cost"),
            F.col("line").alias("line"),
            F.col("event_time").alias("event_time"),
        ).alias("item"),
    )
    segments = items.groupBy("segment").agg(F.sort_array(F.collect_list("item")).alias("items"))
    segments = segments.withColumn("starts", _document_starts(F.col("items"), options.budget_bytes))
    segments = segments.join(_document_offsets(numbered, options), "segment")
    docs = segments.select(
        "segment",
        "doc_offset",
        "items",
        F.col("items")[0]["row_no"].alias("_first"),
        F.element_at("items", -1)["row_no"].alias("_last"),
        "starts",
        F.posexplode("starts").alias("_j", "row_from"),
    )
    row_to = F.coalesce(F.get(F.col("starts"), F.col("_j") + 1) - 1, F.col("_last"))
    docs = docs.select(
        (F.col("doc_offset") + F.col("_j")).alias("doc_index"),
        "row_from",
        row_to.alias("row_to"),
        F.slice("items", F.col("row_from") - F.col("_first") + 1, row_to - F.col("row_from") + 1).alias("items"),
    )
    return docs.select(
        "doc_index",
        "row_from",
        "row_to",
        (F.col("row_to") - F.col("row_from") + 1).alias("row_count"),
        F.transform("items", lambda x: x["line"]).alias("lines"),
        F.aggregate("items", F.lit(0).cast("long"), lambda a, x: a + x["cost"]).alias("body_bytes"),
        F.array_min(F.transform("items", lambda x: x["event_time"])).alias("event_start"),
        F.array_max(F.transform("items", lambda x: x["event_time"])).alias("event_end"),
    )


def pack_assignments(docs: DataFrame) -> DataFrame:
    """One row per row: its ``row_no`` and the ``doc_index`` it lands in."""
    return docs.select("doc_index", F.explode(F.sequence("row_from", "row_to")).alias("row_no"))


def definition_id(options: Options, qualified_name: str | Column) -> Column:
    q = F.lit(qualified_name) if isinstance(qualified_name, str) else qualified_name
    return F.concat(F.lit(f"{options.namespace}::"), q, F.lit("::table"))


def document_relations(plan: TablePlan, options: Options) -> Column:
    """Own definition id first, then each related definition id."""
    ids = [plan.qualified_name, *plan.related_tables]
    return F.array(*[F.lit(f"{options.namespace}::{q}::table") for q in ids])


def metadata_map(plan: TablePlan, options: Options, part: str) -> Column:
    return F.create_map(
        F.lit("pg_schema"), F.lit(plan.schema),
        F.lit("pg_table"), F.lit(plan.table),
        F.lit("pg_kind"), F.lit(plan.kind),
        F.lit("pg_part"), F.lit(part),
        F.lit("pg_database"), F.lit(options.database),
    )


def record_documents(plan: TablePlan, docs: DataFrame, options: Options) -> DataFrame:
    """Turn packed documents into store documents with id, text and metadata."""
    q = plan.qualified_name
    part = plan.part
    heading = "Time-ordered events" if plan.layer == "episode" else "Records"
    identified = " and ".join(plan.primary_key) or "position"
    rng = F.concat(F.col("row_from").cast("string"), F.lit("-"), F.col("row_to").cast("string"))
    text = F.concat(
        F.lit(f"# {q} - {part} "),
        rng,
        F.lit(
            f"\n\n{heading} from {q}, a {options.source_label} {plan.kind}. "
            f"Each line is one row identified by {identified}.\n\n"
        ),
        F.array_join("lines", "\n"),
        F.lit("\n"),
    )
    is_episode = plan.layer == "episode"
    return docs.select(
        F.concat(F.lit(f"{options.namespace}::{q}::{part}::"), F.format_string("%05d", "doc_index")).alias("id"),
        F.concat(F.lit(f"{q} ({part} "), rng, F.lit(").md")).alias("filename"),
        text.alias("text"),
        "body_bytes",
        metadata_map(plan, options, "episode" if is_episode else "rows").alias("metadata"),
        F.lit(plan.layer).alias("source_layer"),
        "doc_index",
        "row_from",
        "row_to",
        "row_count",
        (F.col("event_start") if is_episode else F.lit(None).cast("string")).alias("event_start"),
        (F.col("event_end") if is_episode else F.lit(None).cast("string")).alias("event_end"),
        F.array(*[F.lit(t) for t in plan.related_tables]).cast("array<string>").alias("related_tables"),
        document_relations(plan, options).alias("relations"),
    )
