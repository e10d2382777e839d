"""Which relations are read, and which layer of the corpus each becomes.

Three layers exist: *knowledge* (reference rows packed into documents),
*episode* (time-ordered rows packed into documents with a time range) and
*memory* (one item per entity row). The choice follows a short rule list;
explicit memory or episode lists switch the name-based heuristics off for
every relation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabletale.sources.catalog import Catalog, catalog_keys, kept_tables

# Column types that can carry event time (lower-cased catalog type names).
TIME_TYPES = (
    "timestamp",
    "timestamptz",
    "timestamp with time zone",
    "timestamp without time zone",
    "date",
)

# Event-time column names, most preferred first (compared lower-cased).
TIME_NAMES = (
    "occurred_at",
    "happened_at",
    "event_time",
    "placed_at",
    "created_at",
    "inserted_at",
    "recorded_at",
    "updated_at",
)

# Table names that describe people (compared lower-cased).
PERSON_TABLE_NAMES = (
    "users",
    "user",
    "customers",
    "customer",
    "accounts",
    "people",
    "persons",
    "members",
    "profiles",
    "contacts",
)

# Column names that mark a person-like table with a single-column key.
PERSON_COLUMN_NAMES = ("email", "email_address", "username", "full_name")


class NothingSelected(ValueError):
    """Raised when include and skip lists leave no relation to work on."""


def select_tables(
    catalog: Catalog,
    include: Sequence[str] = (),
    skip: Sequence[str] = (),
    schema: str | None = None,
    check: bool = True,
) -> DataFrame:
    """Relations kept by the catalog whose names pass the include/skip lists.

    Skip wins; an empty include list means every relation. Names match
    exactly. With ``check`` an empty selection raises ``NothingSelected``
    (a cheap existence probe: ``limit(1)`` on the filtered catalog).
    """
    rel = catalog.kept_relations().select("schema_name", "table_name")
    if schema is not None:
        rel = rel.filter(F.col("schema_name") == schema)
    if skip:
        rel = rel.filter(~F.col("table_name").isin(*skip))
    if include:
        rel = rel.filter(F.col("table_name").isin(*include))
    if check and not rel.limit(1).collect():
        raise NothingSelected(
            f"no relation selected (schema={schema!r}, include={list(include)}, skip={list(skip)})"
        )
    return rel


def time_columns(catalog: Catalog) -> DataFrame:
    """Each kept relation's event-time column: name priority, then position."""
    cols = catalog.columns.join(catalog.kept_ids().select("rel_oid"), "rel_oid", "left_semi")
    candidates = cols.filter(F.lower("data_type").isin(*TIME_TYPES))
    names = F.array(*[F.lit(n) for n in TIME_NAMES])
    priority = F.array_position(names, F.lower("column_name"))
    rank = F.when(priority > 0, priority).otherwise(F.lit(len(TIME_NAMES) + 1))
    return candidates.groupBy("schema_name", "table_name").agg(
        F.min_by("column_name", F.struct(rank.alias("r"), F.col("ordinal_position").alias("o"))).alias(
            "time_column"
        )
    )


def primary_keys(catalog: Catalog) -> DataFrame:
    """``(schema_name, table_name, primary_key)`` for relations with one."""
    keys = catalog_keys(catalog).filter(F.col("key_type") == "p")
    return keys.groupBy("schema_name", "table_name").agg(F.first("columns").alias("primary_key"))


def person_tables(catalog: Catalog) -> DataFrame:
    """Flag relations that describe people, by name or by person-like columns."""
    rel = kept_tables(catalog).select("schema_name", "table_name")
    cols = catalog.columns.join(catalog.kept_ids().select("rel_oid"), "rel_oid", "left_semi")
    has_person_column = cols.groupBy("schema_name", "table_name").agg(
        F.max(F.lower("column_name").isin(*PERSON_COLUMN_NAMES)).alias("_has_person_column")
    )
    pk = primary_keys(catalog)
    joined = rel.join(has_person_column, ["schema_name", "table_name"], "left").join(
        pk, ["schema_name", "table_name"], "left"
    )
    by_name = F.lower("table_name").isin(*PERSON_TABLE_NAMES)
    by_columns = (F.coalesce(F.size("primary_key"), F.lit(0)) == 1) & F.coalesce(
        F.col("_has_person_column"), F.lit(False)
    )
    return joined.select("schema_name", "table_name", (by_name | by_columns).alias("person"))


def classify_tables(
    catalog: Catalog,
    memory_tables: Sequence[str] = (),
    episode_tables: Sequence[str] = (),
) -> DataFrame:
    """Layer, time column and entity noun of every kept relation.

    The first rule that applies wins: no primary key gives knowledge; a name
    in the memory or episode list gives that layer; any non-empty list makes
    the rest knowledge; a view is knowledge; a person table is memory; a table
    with a time column is an episode; anything else is knowledge.
    """
    rel = kept_tables(catalog).select("schema_name", "table_name", "kind")
    keys = ["schema_name", "table_name"]
    joined = (
        rel.join(primary_keys(catalog), keys, "left")
        .join(person_tables(catalog), keys, "left")
        .join(time_columns(catalog), keys, "left")
    )
    has_lists = bool(memory_tables) or bool(episode_tables)
    no_key = F.coalesce(F.size("primary_key"), F.lit(0)) == 0
    in_memory = F.col("table_name").isin(*memory_tables) if memory_tables else F.lit(False)
    in_episode = F.col("table_name").isin(*episode_tables) if episode_tables else F.lit(False)
    layer = (
        F.when(no_key, "knowledge")
        .when(in_memory, "memory")
        .when(in_episode, "episode")
        .when(F.lit(has_lists), "knowledge")
        .when(F.col("kind") == "view", "knowledge")
        .when(F.col("person"), "memory")
        .when(F.col("time_column").isNotNull(), "episode")
        .otherwise("knowledge")
    )
    return joined.select(
        "schema_name",
        "table_name",
        layer.alias("layer"),
        F.when(layer == "episode", F.col("time_column")).alias("time_column"),
        F.regexp_replace("table_name", "s$", "").alias("entity"),
    )


# Reference SQL (DuckDB) for the default classification.
_KEPT = "(SELECT * FROM catalog_relations WHERE relkind IN ('r','p','v') AND NOT coalesce(is_partition, false))"

TIME_COLUMNS_SQL = f"""
    WITH cand AS (
        SELECT c.schema_name, c.table_name, c.column_name, c.ordinal_position,
               coalesce(list_position({list(TIME_NAMES)}, lower(c.column_name)), {len(TIME_NAMES) + 1}) AS prio
        FROM catalog_columns c
        WHERE c.rel_oid IN (SELECT rel_oid FROM {_KEPT} k) AND lower(c.data_type) IN {TIME_TYPES}
    )
    SELECT schema_name, table_name, arg_min(column_name, (prio, ordinal_position)) AS time_column
    FROM cand GROUP BY schema_name, table_name
"""

PERSON_TABLES_SQL = f"""
    WITH pk AS (SELECT rel_oid, any_value(columns) AS pk FROM catalog_constraints WHERE contype = 'p' GROUP BY rel_oid),
    pc AS (SELECT rel_oid, bool_or(lower(column_name) IN {PERSON_COLUMN_NAMES}) AS has FROM catalog_columns GROUP BY rel_oid)
    SELECT k.schema_name, k.table_name,
           lower(k.table_name) IN {PERSON_TABLE_NAMES} OR (coalesce(len(pk.pk), 0) = 1 AND coalesce(pc.has, false)) AS person
    FROM {_KEPT} k LEFT JOIN pk USING (rel_oid) LEFT JOIN pc USING (rel_oid)
"""

CLASSIFY_TABLES_SQL = f"""
    WITH pk AS (SELECT rel_oid, any_value(columns) AS pk FROM catalog_constraints WHERE contype = 'p' GROUP BY rel_oid),
    person AS ({PERSON_TABLES_SQL}),
    tc AS ({TIME_COLUMNS_SQL}),
    base AS (
        SELECT k.schema_name, k.table_name,
            CASE WHEN coalesce(len(pk.pk), 0) = 0 THEN 'knowledge'
                 WHEN k.relkind = 'v' THEN 'knowledge'
                 WHEN person.person THEN 'memory'
                 WHEN tc.time_column IS NOT NULL THEN 'episode'
                 ELSE 'knowledge' END AS layer,
            tc.time_column
        FROM {_KEPT} k LEFT JOIN pk USING (rel_oid)
        LEFT JOIN person USING (schema_name, table_name) LEFT JOIN tc USING (schema_name, table_name)
    )
    SELECT schema_name, table_name, layer, CASE WHEN layer = 'episode' THEN time_column END AS time_column,
           regexp_replace(table_name, 's$', '') AS entity
    FROM base
"""
