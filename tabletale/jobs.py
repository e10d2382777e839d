"""Ready-made jobs over a folder of exported tables.

Each function takes a ``SparkSession`` and the folder holding the Parquet
files (``{folder}/{table}.parquet``, including ``catalog_relations``,
``catalog_columns`` and ``catalog_constraints``) and returns a lazy
DataFrame. Jobs about rows work on one schema (``shop`` by default); catalog
jobs cover every schema in the catalog.
"""

from __future__ import annotations

import uuid
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabletale.functions.text import raw_text, readable_time, value_text
from tabletale.operators import audit, quality
from tabletale.operators.corpus import CorpusBuild, union_all
from tabletale.operators import database
from tabletale.operators.database import DatabaseBuild
from tabletale.operators.definitions import column_descriptions as _column_descriptions
from tabletale.operators.definitions import relationship_descriptions as _relationship_descriptions
from tabletale.operators.render import render
from tabletale.operators.snapshot import assert_unique_ids
from tabletale.options import Options
from tabletale.plans import classify, profiles, relations
from tabletale.session import ensure_checkpoint_dir, stage_columns
from tabletale.sources import catalog as cat

DEFAULT_SCHEMA = "shop"

# Reference SQL (DuckDB) of the flagship job, kept beside this module.
EPISODE_DOCUMENTS_SQL = (Path(__file__).with_name("episode_documents.sql")).read_text()


def _catalog(spark: SparkSession, folder: str) -> cat.Catalog:
    return cat.Catalog.from_folder(spark, folder)


def _build(spark: SparkSession, folder: str, schema: str = DEFAULT_SCHEMA, options: Options | None = None) -> CorpusBuild:
    return CorpusBuild(spark, folder, schema, options)


def _read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet")


def shop_and_support(spark: SparkSession, folder: str, options: Options | None = None) -> DatabaseBuild:
    """Both schemas of the shop's database; ``support_columns`` describes the tables of the second."""
    both = _catalog(spark, folder).union(cat.Catalog.described(_read(spark, folder, "support_columns")))
    # Planning reads the catalog many times.
    both = both.written(f"{ensure_checkpoint_dir(spark).rstrip('/')}/catalog-{uuid.uuid4().hex}")
    return DatabaseBuild(spark, folder, both, {"shop": "", "support": "support_"}, options)


# -- catalog --------------------------------------------------------------------
def catalog_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Tables, partitioned parents and views of every schema, in catalog order."""
    return cat.catalog_tables(_catalog(spark, folder))


def catalog_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Columns of every kept relation with ordinal, type, nullability, default."""
    return cat.catalog_columns(_catalog(spark, folder))


def catalog_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Primary and unique keys of every kept relation."""
    return cat.catalog_keys(_catalog(spark, folder))


def catalog_foreign_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Foreign keys of every kept relation with the decoded delete action."""
    return cat.catalog_foreign_keys(_catalog(spark, folder)).drop("con_oid")


def select_tables(spark: SparkSession, folder: str, include=(), skip=()) -> DataFrame:
    """Relations passing the include and skip lists; fails if none is left."""
    return classify.select_tables(_catalog(spark, folder), include, skip)


def time_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Each relation's event-time column."""
    return classify.time_columns(_catalog(spark, folder))


def person_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each relation describes people."""
    return classify.person_tables(_catalog(spark, folder))


def classify_tables(spark: SparkSession, folder: str, memory_tables=(), episode_tables=()) -> DataFrame:
    """Layer, time column and entity noun of every relation."""
    return classify.classify_tables(_catalog(spark, folder), memory_tables, episode_tables)


def table_shapes(spark: SparkSession, folder: str) -> DataFrame:
    """Columns, keys and view SQL nested per relation."""
    return profiles.table_shapes(_catalog(spark, folder)).drop("relkind")


def many_to_one(spark: SparkSession, folder: str) -> DataFrame:
    """Outgoing foreign keys per relation."""
    return relations.many_to_one(_catalog(spark, folder)).drop("con_oid")


def one_to_many(spark: SparkSession, folder: str) -> DataFrame:
    """Incoming foreign keys per relation."""
    return relations.one_to_many(_catalog(spark, folder)).drop("con_oid")


def junction_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each relation is a link table."""
    return relations.junction_tables(_catalog(spark, folder))


def many_to_many(spark: SparkSession, folder: str) -> DataFrame:
    """Ordered foreign-key pairs of each junction."""
    return relations.many_to_many(_catalog(spark, folder))


def related_tables(spark: SparkSession, folder: str, include=(), skip=()) -> DataFrame:
    """Ordered distinct neighbours of each selected relation."""
    return relations.related_tables(_catalog(spark, folder), include, skip)


def column_descriptions(spark: SparkSession, folder: str) -> DataFrame:
    """One plain-language line per column of every relation."""
    return _column_descriptions(_catalog(spark, folder))


def relationship_descriptions(spark: SparkSession, folder: str) -> DataFrame:
    """One sentence per relationship of every relation."""
    return _relationship_descriptions(_catalog(spark, folder))


def schema_layer_census(spark: SparkSession, folder: str) -> DataFrame:
    """Relations per layer and shape for every schema."""
    return profiles.schema_layer_census(_catalog(spark, folder))


def table_profiles(spark: SparkSession, folder: str, schema: str = DEFAULT_SCHEMA) -> DataFrame:
    """The planning table of one schema, with exact row counts."""
    b = _build(spark, folder, schema)
    p = b.profiles()
    return p.join(b.row_counts(), "qualified_name", "left").select(
        "qualified_name", "kind", "primary_key", "composite_key", "unique_keys", "junction", "self_referencing",
        "parents", "children", "related_tables", F.coalesce("row_count", F.lit(0)).cast("long").alias("row_count"),
        "layer", "time_column", "entity",
    )


# -- sources ----------------------------------------------------------------------
def scan_table(spark: SparkSession, folder: str, table: str = "activity_log", schema: str = DEFAULT_SCHEMA) -> DataFrame:
    """All stored rows of one table with its declared columns."""
    b = _build(spark, folder, schema)
    return b.source.scan(b.plan(table))


def scan_view(spark: SparkSession, folder: str, view: str = "purchase_summary", schema: str = DEFAULT_SCHEMA) -> DataFrame:
    """The rows of a view, evaluated from its catalog SQL."""
    b = _build(spark, folder, schema)
    return b.frame(b.plan(view))


def table_row_counts(spark: SparkSession, folder: str, schema: str = DEFAULT_SCHEMA) -> DataFrame:
    """Exact row count of every relation of the schema."""
    return _build(spark, folder, schema).row_counts()


def approx_table_row_counts(spark: SparkSession, folder: str, schema: str = DEFAULT_SCHEMA) -> DataFrame:
    """Quick row-count estimates: file metadata for tables, the plan for views."""
    b = _build(spark, folder, schema)
    return b.row_counts().select("qualified_name", F.col("row_count").cast("double").alias("estimated_rows"))


# -- rows -----------------------------------------------------------------------------
def _per_relation(b: CorpusBuild, make, plans=None) -> DataFrame:
    return union_all([make(p) for p in (plans if plans is not None else b.plans)])


def clean_values(spark: SparkSession, folder: str, schema: str = DEFAULT_SCHEMA) -> DataFrame:
    """Every non-empty cell of the schema's tables as tidy text."""
    b = _build(spark, folder, schema)

    def cells(plan):
        df = b.frame(plan)
        types = {f.name: f.dataType for f in df.schema.fields}
        staged = df.select(
            render_key(plan, df).alias("record_key"),
            F.explode(
                F.array(*[
                    F.struct(F.lit(c).alias("column_name"), value_text(F.col(c), types[c]).alias("value"))
                    for c in plan.column_names
                ])
            ).alias("x"),
        )
        return staged.select(F.lit(plan.table).alias("table_name"), "record_key", "x.column_name", "x.value").filter(
            F.col("value").isNotNull()
        )

    return _per_relation(b, cells, [p for p in b.plans if p.kind == "table"])


def render_key(plan, df) -> F.Column:
    """The record key of a row straight from its columns."""
    types = {f.name: f.dataType for f in df.schema.fields}
    cols = list(plan.primary_key) or plan.column_names[:1]
    return F.concat_ws("-", *[F.coalesce(value_text(F.col(c), types[c]), F.lit("null")) for c in cols])


def record_keys(spark: SparkSession, folder: str, schema: str = DEFAULT_SCHEMA) -> DataFrame:
    """Record key and label of every row of every relation."""
    b = _build(spark, folder, schema)
    return _per_relation(b, lambda p: b.rendered(p).select("table_name", "record_key", "label"))


def field_lists(spark: SparkSession, folder: str, schema: str = DEFAULT_SCHEMA) -> DataFrame:
    """The ``name: value`` list of every row."""
    b = _build(spark, folder, schema)
    return _per_relation(b, lambda p: b.rendered(p).select("table_name", "record_key", "fields"))


def event_times(spark: SparkSession, folder: str, schema: str = DEFAULT_SCHEMA) -> DataFrame:
    """ISO and readable event time of every episode row."""
    b = _build(spark, folder, schema)
    return _per_relation(
        b,
        lambda p: b.rendered(p).select("table_name", "record_key", "event_time", readable_time(F.col("event_time")).alias("readable")),
        b.plans_in("episode"),
    )


def record_links(spark: SparkSession, folder: str, schema: str = DEFAULT_SCHEMA) -> DataFrame:
    """The parents each row names through its own foreign-key values."""
    b = _build(spark, folder, schema)
    return _per_relation(b, lambda p: b.rendered(p).select("table_name", "record_key", "links"))


def render_knowledge(spark: SparkSession, folder: str, schema: str = DEFAULT_SCHEMA) -> DataFrame:
    """Lines of the knowledge relations."""
    b = _build(spark, folder, schema)
    return _per_relation(b, lambda p: b.rendered(p).select("table_name", "record_key", "line"), b.plans_in("knowledge"))


def render_episodes(spark: SparkSession, folder: str, schema: str = DEFAULT_SCHEMA) -> DataFrame:
    """Time-stamped lines of the episode relations."""
    b = _build(spark, folder, schema)
    return _per_relation(
        b, lambda p: b.rendered(p).select("table_name", "record_key", "event_time", "line"), b.plans_in("episode")
    )


def render_memories(spark: SparkSession, folder: str, schema: str = DEFAULT_SCHEMA) -> DataFrame:
    """Entity descriptions of the memory relations."""
    b = _build(spark, folder, schema)
    return _per_relation(b, lambda p: b.rendered(p).select("table_name", "record_key", "line"), b.plans_in("memory"))


def memory_items(spark: SparkSession, folder: str, schema: str = DEFAULT_SCHEMA, options: Options | None = None) -> DataFrame:
    """Memory items: id, collection, text and metadata per entity row."""
    b = _build(spark, folder, schema, options)
    return _per_relation(
        b,
        lambda p: b.memories(p).select("id", "collection", "text", "metadata", "source_layer", "entity", "related_tables"),
        b.plans_in("memory"),
    )


def render_records(spark: SparkSession, folder: str, schema: str = DEFAULT_SCHEMA) -> DataFrame:
    """The records table: every row's line with layer, label, time, position."""
    b = _build(spark, folder, schema)

    def records(p):
        numbered = b.memory_rank(p) if p.layer == "memory" and b.options.migrate_memories else b.ordered(p)
        return numbered.select(
            F.lit(p.qualified_name).alias("qualified_name"),
            F.lit(p.layer).alias("layer"),
            "record_key",
            "label",
            F.col("line").alias("text"),
            "event_time",
            F.col("row_no").cast("long").alias("row_no"),
        )

    return _per_relation(b, records)


def ordered_records(spark: SparkSession, folder: str, schema: str = DEFAULT_SCHEMA) -> DataFrame:
    """Rows of the packed relations in document order, numbered and segmented."""
    b = _build(spark, folder, schema)
    return _per_relation(
        b,
        lambda p: b.ordered(p).select("table_name", F.col("row_no").cast("long").alias("row_no"), "segment", "record_key", "line"),
        b.packed_plans(),
    )


def pack_records(spark: SparkSession, folder: str, schema: str = DEFAULT_SCHEMA) -> DataFrame:
    """The document each row of a packed relation lands in."""
    b = _build(spark, folder, schema)
    return _per_relation(
        b,
        lambda p: b.assignments(p).select("table_name", F.col("row_no").cast("long").alias("row_no"), F.col("doc_index").cast("long").alias("doc_index")),
        b.packed_plans(),
    )


RECORD_DOCUMENT_COLUMNS = [
    "id", "filename", "text", "body_bytes", "metadata", "source_layer", "row_from", "row_to", "row_count",
    "event_start", "event_end", "related_tables", "relations",
]


def record_documents(spark: SparkSession, folder: str, schema: str = DEFAULT_SCHEMA, options: Options | None = None) -> DataFrame:
    """Record documents of every packed relation."""
    b = _build(spark, folder, schema, options)
    return _per_relation(b, lambda p: b.documents(p).select(*RECORD_DOCUMENT_COLUMNS), b.packed_plans())


def episode_documents(spark: SparkSession, folder: str, table: str = "purchases", schema: str = DEFAULT_SCHEMA) -> DataFrame:
    """Episode documents of one table (purchases by default)."""
    b = _build(spark, folder, schema)
    return b.documents(b.plan(table)).select(
        "id", "filename", "text", "row_from", "row_to", "row_count", "event_start", "event_end", "relations"
    )


def definition_documents(spark: SparkSession, folder: str, schema: str = DEFAULT_SCHEMA, options: Options | None = None) -> DataFrame:
    """One definition document per selected relation."""
    b = _build(spark, folder, schema, options)
    return b.definitions().select(
        "id", "filename", "text", "metadata", "row_count", "rows_stored_as", "related_tables", "relations"
    )


def build_corpus(spark: SparkSession, folder: str, schema: str = DEFAULT_SCHEMA, options: Options | None = None) -> DataFrame:
    """The whole corpus: definitions, record documents and memories; repeated ids are an error."""
    corpus = _build(spark, folder, schema, options).corpus()
    # Written once, so that the check of the ids does not build it a second time.
    corpus = stage_columns(corpus.select("id", "item_kind", "source_layer", "table_name", "name", "text", "relations"))
    assert_unique_ids(corpus)
    return corpus


def partial_corpus(spark: SparkSession, folder: str, skip: tuple[str, ...] = ("accounts", "categories")) -> DataFrame:
    """The corpus of both schemas without the items of some tables, by default those of accounts and categories."""
    corpus = shop_and_support(spark, folder, Options(skip=skip)).corpus()
    return corpus.select("id", "item_kind", "qualified_name", "name", "text", "relations")


def document_edges(spark: SparkSession, folder: str, schema: str = DEFAULT_SCHEMA) -> DataFrame:
    """Graph edges: each document to the definitions it lists."""
    b = _build(spark, folder, schema)
    return edges_of(b.corpus())


def edges_of(corpus: DataFrame) -> DataFrame:
    return corpus.select("id", F.posexplode("relations").alias("_p", "dst_id")).select(
        F.col("id").alias("src_id"), "dst_id", (F.col("_p") + 1).cast("int").alias("position")
    )


def document_graph_degrees(spark: SparkSession, folder: str, schema: str = DEFAULT_SCHEMA) -> DataFrame:
    """In-degree of every definition, split by source kind."""
    b = _build(spark, folder, schema)
    corpus = b.corpus()
    edges = corpus.filter(F.col("item_kind") == "document").select(
        F.explode("relations").alias("definition_id"),
        (F.col("source_layer") == "ontology").alias("_from_def"),
    )
    counts = edges.groupBy("definition_id").agg(
        F.count_if("_from_def").alias("from_definitions"), F.count_if(~F.col("_from_def")).alias("from_documents")
    )
    defs = corpus.filter(F.col("source_layer") == "ontology").select(F.col("id").alias("definition_id"))
    return defs.join(counts, "definition_id", "left").select(
        "definition_id",
        F.coalesce("from_definitions", F.lit(0)).cast("long").alias("from_definitions"),
        F.coalesce("from_documents", F.lit(0)).cast("long").alias("from_documents"),
        (F.coalesce("from_definitions", F.lit(0)) + F.coalesce("from_documents", F.lit(0))).cast("long").alias("in_degree"),
    )


def document_mentions(spark: SparkSession, folder: str, schema: str = DEFAULT_SCHEMA) -> DataFrame:
    """Which record documents link to each parent record, and how often."""
    b = CorpusBuild(spark, folder, schema, with_parents=True)
    return union_all([b.mentions(p) for p in b.packed_plans()])


def corpus_totals(spark: SparkSession, folder: str, schema: str = DEFAULT_SCHEMA) -> DataFrame:
    """Rows, items, text bytes and edges per relation, plus an overall row."""
    b = _build(spark, folder, schema)
    corpus = b.corpus()
    per_table = corpus.groupBy("table_name").agg(
        F.count_if(F.col("source_layer") == "ontology").cast("long").alias("definitions"),
        F.count_if((F.col("item_kind") == "document") & (F.col("source_layer") != "ontology")).cast("long").alias("documents"),
        F.count_if(F.col("item_kind") == "memory").cast("long").alias("memories"),
        F.sum(F.octet_length("text")).cast("long").alias("text_bytes"),
        F.sum(F.size("relations")).cast("long").alias("edges"),
    )
    counts = b.row_counts().select(F.regexp_extract("qualified_name", r"^[^.]*\.(.*)$", 1).alias("table_name"), F.col("row_count").alias("rows"))
    joined = counts.join(per_table, "table_name", "left").select(
        "table_name", "rows",
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ["definitions", "documents", "memories", "text_bytes", "edges"]],
    )
    measures = ["rows", "definitions", "documents", "memories", "text_bytes", "edges"]
    return joined.rollup("table_name").agg(*[F.sum(c).cast("long").alias(c) for c in measures]).select(
        "table_name", *measures
    )


def preview_corpus(spark: SparkSession, folder: str, schema: str = DEFAULT_SCHEMA) -> DataFrame:
    """The dry-run files: every definition plus a first document or memory sample."""
    from tabletale.operators.preview import preview_files

    return preview_files(_build(spark, folder, schema)).select("filename", "text")


def dry_run_schema(spark: SparkSession, folder: str, schema: str = DEFAULT_SCHEMA, out_folder: str | None = None) -> DataFrame:
    """Per relation: definition file and text, first document or memory sample.

    The texts are also written as markdown files into ``out_folder``, or a new
    folder beside the session's checkpoints.
    """
    from tabletale.operators.preview import dry_run

    return dry_run(_build(spark, folder, schema), out_folder or f"{ensure_checkpoint_dir(spark).rstrip('/')}/preview-{uuid.uuid4().hex}")


# -- checks -----------------------------------------------------------------------
def validate_source_schemas(spark: SparkSession, folder: str, schema: str = DEFAULT_SCHEMA) -> DataFrame:
    """File columns against catalog columns for every table of the schema."""
    b = _build(spark, folder, schema)
    return quality.validate_source_schemas(b)


def validate_declared_keys(spark: SparkSession, folder: str, schema: str = DEFAULT_SCHEMA) -> DataFrame:
    """Whether each declared primary and unique key holds in the data."""
    return quality.validate_declared_keys(_build(spark, folder, schema))


def foreign_key_orphans(spark: SparkSession, folder: str, schema: str = DEFAULT_SCHEMA) -> DataFrame:
    """Child rows whose parent row is missing, per foreign key."""
    return quality.foreign_key_orphans(_build(spark, folder, schema))


def key_collisions(spark: SparkSession, folder: str, schema: str = DEFAULT_SCHEMA) -> DataFrame:
    """Record keys shared by different rows."""
    return quality.key_collisions(_build(spark, folder, schema))


def truncated_values(spark: SparkSession, folder: str, schema: str = DEFAULT_SCHEMA) -> DataFrame:
    """Per column: cells, cells cut at 400 characters and the longest text."""
    return quality.truncated_values(_build(spark, folder, schema))


def missing_parents(spark: SparkSession, folder: str) -> DataFrame:
    """Parent rows that foreign keys of both schemas point at but the tables lack."""
    return database.missing_parents(shop_and_support(spark, folder))


# -- store feeds ----------------------------------------------------------------
def latest_statuses(spark: SparkSession, folder: str, require_graph: bool = False) -> DataFrame:
    """The latest status answer per item."""
    return audit.latest_statuses(_read(spark, folder, "index_statuses"), require_graph)


def reconcile_statuses(spark: SparkSession, folder: str, schema: str = DEFAULT_SCHEMA) -> DataFrame:
    """Status of every submitted definition and record document."""
    b = _build(spark, folder, schema)
    ids = b.corpus().filter(F.col("item_kind") == "document").select("id")
    return audit.reconcile_statuses(ids, _read(spark, folder, "index_statuses"), b.options.require_graph)


def account_histories(spark: SparkSession, folder: str) -> DataFrame:
    """Every account's documents with all records of both schemas that lead to it."""
    from tabletale.operators.histories import histories

    return histories(shop_and_support(spark, folder), "shop.accounts")


def search_documents(spark: SparkSession, folder: str, schema: str = DEFAULT_SCHEMA) -> DataFrame:
    """For every support ticket, the five documents of the corpus that are most relevant to its subject."""
    from tabletale.operators.search import most_relevant

    documents = _build(spark, folder, schema).corpus().where("item_kind = 'document'").select(F.col("id").alias("document_id"), "text")
    tickets = _read(spark, folder, "support_tickets").select(F.col("ticket_id").alias("question_id"), F.col("subject").alias("text"))
    return most_relevant(documents, tickets).withColumnRenamed("question_id", "ticket_id")


def store_repairs(spark: SparkSession, folder: str, schema: str = DEFAULT_SCHEMA) -> DataFrame:
    """What to send, link again, wait for or delete so that the store matches the corpus."""
    b = _build(spark, folder, schema)
    return audit.store_repairs(b.corpus(), _read(spark, folder, "delivery_receipts"), _read(spark, folder, "index_statuses"), b.options.require_graph)


def audit_corpus(spark: SparkSession, folder: str, schema: str = DEFAULT_SCHEMA, collection: str | None = None) -> DataFrame:
    """Dirty items per corpus layer, with previews."""
    return audit.audit_corpus(_build(spark, folder, schema).corpus(), collection)


def dirty_items(spark: SparkSession, folder: str, schema: str = DEFAULT_SCHEMA) -> DataFrame:
    """Every corpus item with an envelope marker, and which markers."""
    return audit.dirty_items(_build(spark, folder, schema).corpus())


def delivery_report(spark: SparkSession, folder: str, namespace: str = "pg") -> DataFrame:
    """Delivery receipts summarised per table and item kind."""
    return audit.delivery_report(_read(spark, folder, "delivery_receipts"), namespace)


def verify_migration(spark: SparkSession, folder: str, schema: str = DEFAULT_SCHEMA) -> DataFrame:
    """Settled, failed, pending and dirty items per corpus layer."""
    b = _build(spark, folder, schema)
    return audit.verify_migration(b.corpus(), _read(spark, folder, "index_statuses"), b.options.require_graph)


# -- delivery ---------------------------------------------------------------------
def ingest_payloads(spark: SparkSession, folder: str, schema: str = DEFAULT_SCHEMA, options: Options | None = None) -> DataFrame:
    """Store requests: definitions and documents 20 per request, memories one each."""
    from tabletale.operators.delivery import ingest_payloads as _ingest

    return _ingest(_build(spark, folder, schema, options)).select(
        "phase", "table_name", "request_no", "request_type", "ids", "payload"
    )


def resume_delivery(spark: SparkSession, folder: str, schema: str = DEFAULT_SCHEMA) -> DataFrame:
    """Corpus items that no earlier receipt accepted, with their send phase."""
    from tabletale.operators.delivery import resume_plan

    b = _build(spark, folder, schema)
    return resume_plan(b.corpus(), _read(spark, folder, "delivery_receipts"))


# -- streaming ----------------------------------------------------------------------
def _stream_folder(spark: SparkSession, name: str, root: str | None) -> str:
    """Where a stream keeps its progress, state and results: ``root``, or a new folder of its own."""
    if root:
        return root.rstrip("/")
    return f"{ensure_checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def stream_episode_lines(spark: SparkSession, folder: str, table: str = "purchases", schema: str = DEFAULT_SCHEMA, root: str | None = None) -> DataFrame:
    """Stream a table's rows into episode lines until caught up; return the sink.

    A later call with the same ``root`` goes on where this one stopped.
    """
    from tabletale.streaming import jobs as streams

    b = _build(spark, folder, schema)
    root = _stream_folder(spark, "episode-lines", root)
    q = streams.episode_lines(b, table, f"{root}/sink", f"{root}/checkpoint")
    streams._run(q)
    return spark.read.parquet(f"{root}/sink")


def stream_activity_records(spark: SparkSession, folder: str, table: str = "activity_log", schema: str = DEFAULT_SCHEMA, root: str | None = None) -> DataFrame:
    """Stream the activity log, counting copies of each distinct row.

    A later call with the same ``root`` goes on where this one stopped.
    """
    from tabletale.streaming import jobs as streams

    b = _build(spark, folder, schema)
    root = _stream_folder(spark, "activity", root)
    streams._run(streams.activity_records(b, table, f"{root}/sink", f"{root}/checkpoint"))
    return streams.activity_result(b, table, f"{root}/sink").drop("first_run")


def stream_status_settlement(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Stream status polls, keeping each item's chosen latest poll.

    A later call with the same ``root`` goes on where this one stopped.
    """
    from tabletale.streaming import jobs as streams

    from tabletale.sources.tables import TableSource

    polls = TableSource(spark, folder).stream(table="index_statuses")
    root = _stream_folder(spark, "statuses", root)
    streams._run(streams.status_settlement(polls, f"{root}/sink", f"{root}/checkpoint"))
    return streams.settlement_result(spark, f"{root}/sink")


def stream_delivery_totals(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Stream receipts, dropping repeats, and report the running totals.

    A later call with the same ``root`` goes on where this one stopped.
    """
    from tabletale.streaming import jobs as streams

    from tabletale.sources.tables import TableSource

    receipts = TableSource(spark, folder).stream(table="delivery_receipts")
    root = _stream_folder(spark, "receipts", root)
    streams._run(streams.delivery_totals(receipts, f"{root}/sink", f"{root}/checkpoint"))
    return streams.totals_result(spark, f"{root}/sink")


def stream_episode_documents(spark: SparkSession, folder: str, table: str = "purchases", schema: str = DEFAULT_SCHEMA, root: str | None = None) -> DataFrame:
    """Stream a table's rows and keep its episode documents in sync.

    A later call with the same ``root`` goes on where this one stopped.
    """
    from tabletale.streaming import jobs as streams

    b = _build(spark, folder, schema)
    root = _stream_folder(spark, "episode-documents", root)
    streams._run(streams.episode_documents(b, table, f"{root}/out", f"{root}/checkpoint"))
    return streams.latest_documents(spark, f"{root}/out").select(
        "id", "filename", "text", "row_from", "row_to", "row_count", "event_start", "event_end", "relations"
    )
