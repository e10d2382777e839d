"""The corpus of one schema: definitions, record documents and memories.

``CorpusBuild`` wires the pieces together for one schema of one source:

1. the catalog gives each selected relation a profile (``plan_schema``);
2. each relation is scanned with its declared columns and rendered;
3. knowledge and episode relations are ordered, cut into segments and
   packed into documents; memory relations become one item per row;
4. every relation gets a definition document.

Every method returns a lazy DataFrame; the relations' jobs are unioned so
Spark runs them as one plan.
"""

from __future__ import annotations

from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabletale.operators.definitions import definition_documents
from tabletale.operators.numbering import number_rows
from tabletale.operators.pack import (
    metadata_map,
    ordered_records,
    pack_assignments,
    record_documents,
    segment_documents,
)
from tabletale.operators.render import render, sort_order
from tabletale.options import Options
from tabletale.plans.profiles import TablePlan, plan_schema, table_profiles
from tabletale.sources.catalog import Catalog
from tabletale.sources.tables import TableSource, row_counts

CORPUS_COLUMNS = ["id", "item_kind", "source_layer", "table_name", "name", "text", "relations"]


def definition_details() -> Column:
    """What a definition says of itself beside its metadata, as a JSON object."""
    return F.to_json(
        F.struct(
            F.lit("ontology").alias("source_layer"),
            F.col("primary_key"),
            F.col("composite_key"),
            F.transform("unique_keys", lambda u: F.array_join(u, ",")).alias("unique_keys"),
            F.col("column_names"),
            F.col("related_tables"),
            F.col("junction"),
            F.col("self_referencing"),
            F.col("row_count"),
            F.col("rows_stored_as"),
        )
    )


def document_details() -> Column:
    """The same for a record document."""
    return F.to_json(
        F.struct(
            F.col("source_layer"),
            F.col("doc_index").alias("batch_index"),
            F.col("row_from"),
            F.col("row_to"),
            F.col("row_count"),
            F.col("related_tables"),
            F.col("event_start"),
            F.col("event_end"),
        )
    )


def memory_details() -> Column:
    """The same for a memory."""
    return F.to_json(F.struct(F.col("source_layer"), F.col("entity"), F.col("related_tables")))


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


_PLAN_CACHE: dict[tuple, list[TablePlan]] = {}


def _fingerprint(catalog: Catalog) -> tuple:
    """Names, sizes and modification times of the catalog's input files."""
    spark = catalog.relations.sparkSession
    jvm = spark._jvm
    conf = spark._jsc.hadoopConfiguration()
    out = []
    for frame in (catalog.relations, catalog.columns, catalog.constraints):
        for f in sorted(frame.inputFiles()):
            path = jvm.org.apache.hadoop.fs.Path(f)
            status = path.getFileSystem(conf).getFileStatus(path)
            out.append((f, status.getLen(), status.getModificationTime()))
    return tuple(out)


class DuplicateIds(ValueError):
    """The corpus build holds an id more than once."""


class CorpusBuild:
    """Lazy corpus jobs for one schema of a folder of Parquet tables."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        options: Options | None = None,
        source: TableSource | None = None,
        catalog: Catalog | None = None,
        with_parents: bool = False,
    ):
        """``with_parents`` carries each row's parent records through the numbering, for :meth:`mentions`."""
        self.spark = spark
        self.folder = folder
        self.schema = schema
        self.options = options or Options()
        self.source = source or TableSource(spark, folder)
        self.catalog = catalog or Catalog.from_folder(spark, folder)
        self.with_parents = with_parents
        self._frames: dict[str, DataFrame] = {}
        self._ordered: dict[str, DataFrame] = {}

    # -- planning ---------------------------------------------------------
    @cached_property
    def plans(self) -> list[TablePlan]:
        """Selected relations of the schema, in catalog order.

        The collected plan is remembered per session, keyed by the catalog
        files' names, sizes and modification times, so repeated jobs over an
        unchanged catalog skip re-planning.
        """
        key = (id(self.spark), self.folder, self.schema, self.options, _fingerprint(self.catalog))
        if key not in _PLAN_CACHE:
            _PLAN_CACHE[key] = plan_schema(self.catalog.around(self.schema), self.options, self.schema)
        return _PLAN_CACHE[key]

    @cached_property
    def every_plan(self) -> list[TablePlan]:
        """All relations of the schema: views and key checks may need those that are not selected."""
        if not self.options.include and not self.options.skip:
            return self.plans
        return plan_schema(self.catalog.around(self.schema), self.options.with_(include=(), skip=()), self.schema)

    def plan(self, table: str) -> TablePlan:
        for p in self.plans:
            if p.table == table:
                return p
        raise KeyError(f"{self.schema}.{table} is not a selected relation")

    def plans_in(self, *layers: str) -> list[TablePlan]:
        return [p for p in self.plans if p.layer in layers]

    def packed_plans(self) -> list[TablePlan]:
        """Relations packed into documents (memories too when not migrated)."""
        if self.options.migrate_memories:
            return self.plans_in("knowledge", "episode")
        return list(self.plans)

    def profiles(self) -> DataFrame:
        return table_profiles(self.catalog, self.options, schema=self.schema)

    def row_counts(self) -> DataFrame:
        return row_counts(self.source, self.plans, self.every_plan)

    # -- rows ---------------------------------------------------------------
    def frame(self, plan: TablePlan) -> DataFrame:
        if plan.table not in self._frames:
            self._frames[plan.table] = self.source.frame(plan, self.every_plan)
        return self._frames[plan.table]

    def rendered(self, plan: TablePlan) -> DataFrame:
        return render(plan, self.frame(plan))

    def ordered(self, plan: TablePlan) -> DataFrame:
        """Rows numbered in document order (computed once per build).

        Only what later steps read is carried through the numbering: the
        record key, the line, the event time and the typed sort keys.
        """
        if plan.table not in self._ordered:
            slim = self.rendered(plan).drop("fields", "links", "label", *([] if self.with_parents else ["_parents"]))
            numbered = ordered_records(plan, slim, self.options)
            self._ordered[plan.table] = numbered.withColumn(
                "label", F.concat(F.lit(f"{plan.table}/"), F.col("record_key"))
            )
        return self._ordered[plan.table]

    def packed(self, plan: TablePlan) -> DataFrame:
        return segment_documents(self.ordered(plan), self.options)

    def documents(self, plan: TablePlan) -> DataFrame:
        return record_documents(plan, self.packed(plan), self.options)

    def assignments(self, plan: TablePlan) -> DataFrame:
        return pack_assignments(self.packed(plan)).select(F.lit(plan.table).alias("table_name"), "row_no", "doc_index")

    def mentions(self, plan: TablePlan) -> DataFrame:
        """How often each record document of a relation links to each parent record.

        A row's document is the one of its segment whose range holds the row's number.
        """
        if not self.with_parents:
            raise ValueError("build the corpus with_parents to count mentions")
        documents = self.documents(plan).select("id", "row_from", "row_to", F.floor((F.col("row_from") - 1) / self.options.batch_size).alias("part"))
        links = self.ordered(plan).select("row_no", F.floor((F.col("row_no") - 1) / self.options.batch_size).alias("part"), F.explode("_parents").alias("parent"))
        placed = links.join(documents, (links["part"] == documents["part"]) & F.col("row_no").between(F.col("row_from"), F.col("row_to")))
        return placed.groupBy("parent.target_table", "parent.target_key", F.col("id").alias("document_id")).agg(F.count("*").alias("mentions"))

    def memories(self, plan: TablePlan) -> DataFrame:
        """One memory item per row of a memory relation."""
        o = self.options
        r = self.rendered(plan)
        return r.select(
            F.concat(F.lit(f"{o.namespace}::{plan.qualified_name}::memory::"), "record_key").alias("id"),
            F.concat(F.lit(f"{plan.table}:"), "record_key").alias("collection"),
            F.col("line").alias("text"),
            metadata_map(plan, o, "memory").alias("metadata"),
            F.lit("memory").alias("source_layer"),
            F.col("label").alias("entity"),
            F.array(*[F.lit(t) for t in plan.related_tables]).cast("array<string>").alias("related_tables"),
            "record_key",
        )

    def memories_ranked(self, plan: TablePlan) -> DataFrame:
        """Memory items with ``row_no``: their rank by primary key."""
        o = self.options
        r = self.memory_rank(plan)
        return r.select(
            F.concat(F.lit(f"{o.namespace}::{plan.qualified_name}::memory::"), "record_key").alias("id"),
            F.concat(F.lit(f"{plan.table}:"), "record_key").alias("collection"),
            F.col("line").alias("text"),
            metadata_map(plan, o, "memory").alias("metadata"),
            F.lit("memory").alias("source_layer"),
            F.col("label").alias("entity"),
            F.array(*[F.lit(t) for t in plan.related_tables]).cast("array<string>").alias("related_tables"),
            "record_key",
            "row_no",
        )

    def memory_rank(self, plan: TablePlan) -> DataFrame:
        """Memory rows numbered 1.. by primary key (their send order)."""
        if plan.table not in self._ordered:
            slim = self.rendered(plan).drop("fields", "links", "_parents")
            self._ordered[plan.table] = number_rows(slim, sort_order(plan), name="row_no")
        return self._ordered[plan.table]

    # -- documents ------------------------------------------------------------
    def plan_order(self) -> DataFrame:
        """``(table_name, position)`` of the selected relations (catalog order)."""
        return self.spark.createDataFrame(
            [(p.table, p.position) for p in self.plans], "table_name string, position int"
        )

    def plan_profiles(self) -> DataFrame:
        """What definitions say of each selected relation, from the plans that are already collected."""
        rows = [
            (
                p.schema, p.table, p.qualified_name, p.kind, p.comment, p.view_definition, p.layer, list(p.primary_key), len(p.primary_key) > 1,
                [list(u) for u in p.unique_keys], [(c.name,) for c in p.columns], p.junction, p.self_referencing, list(p.related_tables),
            )
            for p in self.plans
        ]
        return self.spark.createDataFrame(
            rows,
            "schema_name string, table_name string, qualified_name string, kind string, comment string, view_definition string, layer string, "
            "primary_key array<string>, composite_key boolean, unique_keys array<array<string>>, columns array<struct<name:string>>, "
            "junction boolean, self_referencing boolean, related_tables array<string>",
        )

    def definitions(self) -> DataFrame:
        """Definition documents of the selected relations, from the catalog and the row counts."""
        defs = definition_documents(self.catalog.around(self.schema), self.plan_profiles(), self.row_counts(), self.options)
        return defs.join(F.broadcast(self.plan_order()), "table_name")

    def all_documents(self) -> DataFrame:
        frames = [
            self.documents(p).select(F.lit(p.table).alias("table_name"), F.lit(p.position).alias("position"), "*")
            for p in self.packed_plans()
        ]
        if not frames:
            return self._empty_documents()
        return union_all(frames)

    def all_memories(self) -> DataFrame | None:
        if not self.options.migrate_memories:
            return None
        frames = [
            self.memories(p).select(F.lit(p.table).alias("table_name"), F.lit(p.position).alias("position"), "*")
            for p in self.plans_in("memory")
        ]
        return union_all(frames) if frames else None

    def _empty_documents(self) -> DataFrame:
        return self.spark.createDataFrame(
            [],
            "table_name string, position int, id string, filename string, text string, body_bytes bigint, "
            "metadata map<string,string>, source_layer string, doc_index int, row_from bigint, row_to bigint, "
            "row_count bigint, event_start string, event_end string, related_tables array<string>, "
            "relations array<string>",
        )

    def corpus(self) -> DataFrame:
        """Every item: definitions, record documents and memories."""
        d = self.definitions().select(
            "id",
            F.lit("document").alias("item_kind"),
            F.lit("ontology").alias("source_layer"),
            "table_name",
            F.col("filename").alias("name"),
            "text",
            "relations",
            "metadata",
            definition_details().alias("details"),
        )
        docs = self.all_documents().select(
            "id",
            F.lit("document").alias("item_kind"),
            "source_layer",
            "table_name",
            F.col("filename").alias("name"),
            "text",
            "relations",
            "metadata",
            document_details().alias("details"),
        )
        frames = [d, docs]
        mem = self.all_memories()
        if mem is not None:
            frames.append(
                mem.select(
                    "id",
                    F.lit("memory").alias("item_kind"),
                    "source_layer",
                    "table_name",
                    F.col("collection").alias("name"),
                    "text",
                    F.array().cast("array<string>").alias("relations"),
                    "metadata",
                    memory_details().alias("details"),
                )
            )
        return union_all(frames)
