"""The database catalog as DataFrames.

A catalog is three tables read from the source database's system catalog,
covering every schema:

* ``catalog_relations``: one row per relation (``rel_oid``, ``schema_name``,
  ``table_name``, ``relkind``, ``is_partition``, ``comment``,
  ``view_definition``);
* ``catalog_columns``: one row per column (``rel_oid``, ``ordinal_position``,
  ``column_name``, ``data_type``, ``is_nullable``, ``column_default``);
* ``catalog_constraints``: one row per constraint (``con_oid``, ``rel_oid``,
  ``constraint_name``, ``contype``, ``columns``, and for foreign keys the
  target and ``confdeltype``).

The jobs below are plain DataFrame transformations over those tables, so
they scale with the catalog: nothing is collected to the driver.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabletale.functions.text import trim_whitespace
from tabletale.operators.numbering import number_rows

# Relation kinds that are read: ordinary tables, partitioned parents, views.
KEPT_RELKINDS = ("r", "p", "v")

# Foreign-key delete actions by their catalog code; other codes read NO ACTION.
DELETE_ACTIONS = {
    "a": "NO ACTION",
    "r": "RESTRICT",
    "c": "CASCADE",
    "n": "SET NULL",
    "d": "SET DEFAULT",
}

_TARGET_TYPES = {"target_rel_oid": "long", "target_schema": "string", "target_table": "string", "target_columns": "array<string>", "confdeltype": "string"}

CATALOG_TABLES = ("catalog_relations", "catalog_columns", "catalog_constraints")


@dataclass(frozen=True)
class Catalog:
    """The three catalog tables of one database."""

    relations: DataFrame
    columns: DataFrame
    constraints: DataFrame

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str) -> "Catalog":
        """Read ``catalog_*.parquet`` from a folder of exported tables."""
        frames = [spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet") for name in CATALOG_TABLES]
        return cls(*frames)

    @classmethod
    def described(cls, columns: DataFrame) -> "Catalog":
        """A catalog from one table that describes ordinary tables column by column.

        Its rows are those of ``catalog_columns`` with ``key_position`` (the column's place in the primary key, 0 if
        outside), and ``fkey_oid`` with a target where the column is a foreign key by itself. Relations and primary
        keys get negative numbers made from their names, which no database assigns.
        """
        number = lambda *parts: -F.shiftrightunsigned(F.xxhash64(*parts), 1) - 1
        named = columns.withColumn("rel_oid", number("schema_name", "table_name"))
        names = ["rel_oid", "schema_name", "table_name"]
        relations = named.select(*names).distinct().select(
            *names, F.lit("r").alias("relkind"), F.lit(False).alias("is_partition"), F.lit(None).cast("string").alias("comment"), F.lit(None).cast("string").alias("view_definition")
        )
        no_target = [F.lit(None).cast(t).alias(c) for c, t in _TARGET_TYPES.items()]
        in_order = F.sort_array(F.collect_list(F.struct("key_position", "column_name")))
        primary = named.where("key_position > 0").groupBy(*names).agg(F.transform(in_order, lambda c: c["column_name"]).alias("columns")).select(
            number("schema_name", "table_name", F.lit("primary key")).alias("con_oid"), *names, F.concat("table_name", F.lit("_pkey")).alias("constraint_name"),
            F.lit("p").alias("contype"), "columns", *no_target,
        )
        foreign = named.where("fkey_oid is not null").select(
            F.col("fkey_oid").alias("con_oid"), *names, F.concat_ws("_", "table_name", "column_name", F.lit("fkey")).alias("constraint_name"),
            F.lit("f").alias("contype"), F.array("column_name").alias("columns"), F.lit(None).cast("long").alias("target_rel_oid"),
            "target_schema", "target_table", F.array("target_column").alias("target_columns"), "confdeltype",
        )
        kept = ["rel_oid", "schema_name", "table_name", "ordinal_position", "column_name", "data_type", "is_nullable", "column_default"]
        return cls(relations, named.select(*kept), primary.unionByName(foreign))

    def written(self, folder: str) -> "Catalog":
        """The same catalog, computed once and read back from a new ``folder``."""
        for name, frame in zip(CATALOG_TABLES, (self.relations, self.columns, self.constraints), strict=True):
            frame.write.parquet(f"{folder.rstrip('/')}/{name}.parquet")
        return Catalog.from_folder(self.relations.sparkSession, folder)

    def union(self, other: "Catalog") -> "Catalog":
        """The catalog of both; foreign keys find their targets in either by name."""
        relations, columns, constraints = [
            a.unionByName(b.select(*a.columns)) for a, b in ((self.relations, other.relations), (self.columns, other.columns), (self.constraints, other.constraints))
        ]
        targets = relations.select(F.col("schema_name").alias("target_schema"), F.col("table_name").alias("target_table"), F.col("rel_oid").alias("_found"))
        linked = constraints.join(targets, ["target_schema", "target_table"], "left").withColumn("target_rel_oid", F.coalesce("target_rel_oid", "_found"))
        return Catalog(relations, columns, linked.select(*constraints.columns))

    def around(self, schema: str) -> "Catalog":
        """The rows that describe one schema: its relations, and those that its foreign keys join it to."""
        links = self.constraints.filter((F.col("schema_name") == schema) | (F.col("target_schema") == schema))
        ids = (
            self.relations.filter(F.col("schema_name") == schema)
            .select("rel_oid")
            .unionByName(links.select("rel_oid"))
            .unionByName(links.filter("target_rel_oid is not null").select(F.col("target_rel_oid").alias("rel_oid")))
            .distinct()
        )
        return Catalog(*[t.join(ids, "rel_oid", "left_semi") for t in (self.relations, self.columns, self.constraints)])

    def kept_relations(self) -> DataFrame:
        """Tables, partitioned parents and views; no partitions, no others."""
        r = self.relations
        return r.filter(F.col("relkind").isin(*KEPT_RELKINDS) & ~F.coalesce(F.col("is_partition"), F.lit(False)))

    def kept_ids(self) -> DataFrame:
        """``rel_oid`` with schema and table of every kept relation."""
        return self.kept_relations().select("rel_oid", "schema_name", "table_name")


def kept_tables(catalog: Catalog) -> DataFrame:
    """Every kept relation with kind, comment, trimmed view SQL and relkind."""
    return catalog.kept_relations().select(
        "schema_name",
        "table_name",
        "relkind",
        F.when(F.col("relkind") == "v", "view").otherwise("table").alias("kind"),
        F.col("comment"),
        F.when(F.col("relkind") == "v", trim_whitespace(F.col("view_definition"))).alias("view_definition"),
    )


def catalog_tables(catalog: Catalog) -> DataFrame:
    """Every kept relation with kind, comment, trimmed view SQL and position.

    ``position`` ranks a relation within its schema by relkind code, then by
    table name in byte order (the catalog order the documents follow). One
    schema may hold a large share of all relations, so the rank uses the
    distributed numbering instead of one window group per schema.
    """
    numbered = number_rows(kept_tables(catalog), ["relkind", "table_name"], partition_by=["schema_name"], name="position")
    return numbered.select(
        "schema_name", "table_name", "kind", "comment", "view_definition",
        F.col("position").cast("int").alias("position"),
    )


def catalog_columns(catalog: Catalog) -> DataFrame:
    """Columns of kept relations, ranked by ordinal position (gaps closed).

    A relation's columns form one window group; PostgreSQL caps a table at
    1,600 columns, so the group size is bounded.
    """
    cols = catalog.columns.join(catalog.kept_ids().select("rel_oid"), "rel_oid", "left_semi")
    rank = Window.partitionBy("rel_oid").orderBy("ordinal_position")
    return cols.select(
        "schema_name",
        "table_name",
        F.row_number().over(rank).cast("int").alias("ordinal"),
        F.col("column_name").alias("name"),
        "data_type",
        (F.col("is_nullable") == "YES").alias("nullable"),
        "column_default",
    )


def _constraints_of_kept(catalog: Catalog, *contypes: str) -> DataFrame:
    cons = catalog.constraints.filter(F.col("contype").isin(*contypes))
    return cons.join(catalog.kept_ids().select("rel_oid"), "rel_oid", "left_semi")


def catalog_keys(catalog: Catalog) -> DataFrame:
    """Primary and unique keys of kept relations, in creation order.

    Ranks are windows per relation: a relation's constraints are part of its
    own definition, so each window group stays small.
    """
    keys = _constraints_of_kept(catalog, "p", "u")
    rank = Window.partitionBy("rel_oid").orderBy("con_oid")
    return keys.select(
        "schema_name",
        "table_name",
        "constraint_name",
        F.col("contype").alias("key_type"),
        "columns",
        (F.size("columns") > 1).alias("composite"),
        F.row_number().over(rank).cast("int").alias("position"),
    )


def decode_delete_action(code) -> F.Column:
    """Map a ``confdeltype`` code to its action name (NO ACTION otherwise)."""
    mapping = F.create_map(*[F.lit(x) for pair in DELETE_ACTIONS.items() for x in pair])
    return F.coalesce(mapping[code], F.lit("NO ACTION"))


def catalog_foreign_keys(catalog: Catalog) -> DataFrame:
    """Foreign keys of kept relations with both column lists and the action.

    The target keeps its own schema; it need not be a kept relation.
    """
    fks = _constraints_of_kept(catalog, "f")
    rank = Window.partitionBy("rel_oid").orderBy("con_oid")
    return fks.select(
        "schema_name",
        "table_name",
        "constraint_name",
        "columns",
        "target_schema",
        "target_table",
        "target_columns",
        decode_delete_action(F.col("confdeltype")).alias("on_delete"),
        F.row_number().over(rank).cast("int").alias("position"),
        "con_oid",
    )


# Reference SQL (DuckDB) over the catalog tables registered as views.
KEPT_RELATIONS_SQL = """
    SELECT * FROM catalog_relations
    WHERE relkind IN ('r', 'p', 'v') AND NOT coalesce(is_partition, false)
"""

CATALOG_TABLES_SQL = f"""
    SELECT schema_name, table_name,
           CASE WHEN relkind = 'v' THEN 'view' ELSE 'table' END AS kind,
           comment,
           CASE WHEN relkind = 'v' THEN trim(view_definition, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) END
               AS view_definition,
           CAST(row_number() OVER (PARTITION BY schema_name ORDER BY relkind, table_name) AS INTEGER) AS position
    FROM ({KEPT_RELATIONS_SQL}) k
"""

CATALOG_COLUMNS_SQL = f"""
    SELECT c.schema_name, c.table_name,
           CAST(row_number() OVER (PARTITION BY c.rel_oid ORDER BY c.ordinal_position) AS INTEGER) AS ordinal,
           c.column_name AS name, c.data_type, c.is_nullable = 'YES' AS nullable, c.column_default
    FROM catalog_columns c WHERE c.rel_oid IN (SELECT rel_oid FROM ({KEPT_RELATIONS_SQL}) k)
"""

CATALOG_KEYS_SQL = f"""
    SELECT schema_name, table_name, constraint_name, contype AS key_type, columns, len(columns) > 1 AS composite,
           CAST(row_number() OVER (PARTITION BY rel_oid ORDER BY con_oid) AS INTEGER) AS position
    FROM catalog_constraints
    WHERE contype IN ('p', 'u') AND rel_oid IN (SELECT rel_oid FROM ({KEPT_RELATIONS_SQL}) k)
"""

CATALOG_FOREIGN_KEYS_SQL = f"""
    SELECT schema_name, table_name, constraint_name, columns, target_schema, target_table, target_columns,
           CASE confdeltype WHEN 'a' THEN 'NO ACTION' WHEN 'r' THEN 'RESTRICT' WHEN 'c' THEN 'CASCADE'
                            WHEN 'n' THEN 'SET NULL' WHEN 'd' THEN 'SET DEFAULT' ELSE 'NO ACTION' END AS on_delete,
           CAST(row_number() OVER (PARTITION BY rel_oid ORDER BY con_oid) AS INTEGER) AS position
    FROM catalog_constraints
    WHERE contype = 'f' AND rel_oid IN (SELECT rel_oid FROM ({KEPT_RELATIONS_SQL}) k)
"""
