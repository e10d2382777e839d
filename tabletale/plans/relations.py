"""The relationship graph between relations, derived from foreign keys.

Every job is a join or aggregation over the catalog tables:

* many-to-one: a relation's own foreign keys, pointing at their targets;
* one-to-many: the same keys seen from the target;
* junctions: link tables whose composite key is covered by foreign keys;
* many-to-many: ordered pairs of a junction's foreign keys;
* related tables: the ordered, distinct neighbours of a selected relation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabletale.plans.classify import primary_keys, select_tables
from tabletale.sources.catalog import Catalog, catalog_foreign_keys, kept_tables

_KEYS = ["schema_name", "table_name"]


def qualified(schema: F.Column | str, table: F.Column | str) -> F.Column:
    schema = F.col(schema) if isinstance(schema, str) else schema
    table = F.col(table) if isinstance(table, str) else table
    return F.concat(schema, F.lit("."), table)


def many_to_one(catalog: Catalog) -> DataFrame:
    """Outgoing foreign keys as edges, with a self-reference flag."""
    fks = catalog_foreign_keys(catalog)
    return fks.select(
        "schema_name",
        "table_name",
        "constraint_name",
        "columns",
        qualified("target_schema", "target_table").alias("references_table"),
        F.col("target_columns").alias("references_columns"),
        "on_delete",
        ((F.col("target_schema") == F.col("schema_name")) & (F.col("target_table") == F.col("table_name"))).alias(
            "self_reference"
        ),
        "position",
        "con_oid",
    )


def one_to_many(catalog: Catalog) -> DataFrame:
    """Incoming foreign keys, placed at their target relation.

    The position ranks a target's incoming keys by creation order (a window
    per target relation; the keys pointing at one relation are few).
    """
    fks = catalog_foreign_keys(catalog)
    targets = kept_tables(catalog).select(
        F.col("schema_name").alias("target_schema"), F.col("table_name").alias("target_table")
    )
    incoming = fks.join(targets, ["target_schema", "target_table"], "left_semi").select(
        F.col("target_schema").alias("schema_name"),
        F.col("target_table").alias("table_name"),
        "constraint_name",
        qualified("schema_name", "table_name").alias("child_table"),
        F.col("columns").alias("child_columns"),
        F.col("target_columns").alias("local_columns"),
        "con_oid",
    )
    rank = Window.partitionBy(*_KEYS).orderBy("con_oid")
    return incoming.withColumn("position", F.row_number().over(rank).cast("int"))


def junction_tables(catalog: Catalog) -> DataFrame:
    """Flag link tables: composite key, two or more foreign keys covering it."""
    rel = kept_tables(catalog).select(*_KEYS)
    fk_summary = catalog_foreign_keys(catalog).groupBy(*_KEYS).agg(
        F.count(F.lit(1)).alias("_fk_count"),
        F.array_distinct(F.flatten(F.collect_list("columns"))).alias("_fk_columns"),
    )
    joined = rel.join(primary_keys(catalog), _KEYS, "left").join(fk_summary, _KEYS, "left")
    pk = F.coalesce(F.col("primary_key"), F.array().cast("array<string>"))
    fk_cols = F.coalesce(F.col("_fk_columns"), F.array().cast("array<string>"))
    junction = (
        (F.size(pk) >= 2)
        & (F.coalesce(F.col("_fk_count"), F.lit(0)) >= 2)
        & (F.size(F.array_except(pk, fk_cols)) == 0)
    )
    return joined.select(*_KEYS, junction.alias("junction"))


def many_to_many(catalog: Catalog) -> DataFrame:
    """Every ordered pair (a, b) of distinct foreign keys of each junction.

    A junction with k foreign keys gives k(k-1) rows; k is the number of
    foreign keys on one table, so the pairs stay few.
    """
    fks = catalog_foreign_keys(catalog)
    junctions = junction_tables(catalog).filter("junction").select(*_KEYS)
    jfks = fks.join(junctions, _KEYS, "left_semi")
    a = jfks.select(
        *_KEYS,
        F.col("constraint_name").alias("local_constraint"),
        F.col("columns").alias("local_columns"),
        F.col("con_oid").alias("_a_oid"),
    )
    b = jfks.select(
        *_KEYS,
        F.col("constraint_name").alias("target_constraint"),
        qualified("target_schema", "target_table").alias("target_table_q"),
        F.col("target_columns"),
        F.col("con_oid").alias("_b_oid"),
    )
    pairs = a.join(b, _KEYS).filter(F.col("_a_oid") != F.col("_b_oid"))
    rank = Window.partitionBy(*_KEYS).orderBy("_a_oid", "_b_oid")
    return pairs.select(
        *_KEYS,
        qualified("schema_name", "table_name").alias("through"),
        "local_constraint",
        "local_columns",
        "target_constraint",
        F.col("target_table_q").alias("target_table"),
        "target_columns",
        F.row_number().over(rank).cast("int").alias("position"),
    )


def neighbours(catalog: Catalog) -> DataFrame:
    """All neighbour entries of each relation with their list order."""
    m2o = many_to_one(catalog).select(
        *_KEYS, F.col("references_table").alias("name"), F.lit(1).alias("_kind"), "position"
    )
    o2m = one_to_many(catalog).select(*_KEYS, F.col("child_table").alias("name"), F.lit(2).alias("_kind"), "position")
    m2m = many_to_many(catalog).select(
        *_KEYS, F.col("target_table").alias("name"), F.lit(3).alias("_kind"), "position"
    )
    return m2o.unionByName(o2m).unionByName(m2m)


def related_tables(
    catalog: Catalog,
    include: Sequence[str] = (),
    skip: Sequence[str] = (),
    schema: str | None = None,
    schemas: Sequence[str] = (),
) -> DataFrame:
    """Ordered, distinct neighbours of each selected relation, all selected.

    With ``schema``, only its relations have neighbours, which lie in it or in ``schemas``.

    Order: targets of outgoing keys, then children, then many-to-many
    targets, each by position; a name keeps its first place; the relation
    itself and unselected relations are dropped.
    """
    selected = select_tables(catalog, include, skip, schema=schema, check=False)
    near = selected
    if schema is not None and schemas:
        near = select_tables(catalog, include, skip, check=False).filter(F.col("schema_name").isin(schema, *schemas))
    selected_names = near.select(qualified("schema_name", "table_name").alias("name"))
    entries = neighbours(catalog).join(selected, _KEYS, "left_semi")
    entries = entries.filter(F.col("name") != qualified("schema_name", "table_name"))
    entries = entries.join(selected_names, "name", "left_semi")
    first = entries.groupBy(*_KEYS, "name").agg(F.min(F.struct("_kind", "position")).alias("_at"))
    lists = first.groupBy(*_KEYS).agg(F.sort_array(F.collect_list(F.struct("_at", "name"))).alias("_items"))
    lists = lists.select(*_KEYS, F.transform("_items", lambda x: x.getField("name")).alias("related_tables"))
    return selected.join(lists, _KEYS, "left").select(
        *_KEYS, F.coalesce("related_tables", F.array().cast("array<string>")).alias("related_tables")
    )
