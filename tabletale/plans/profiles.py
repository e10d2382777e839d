"""Relation profiles: the planning table behind every corpus job.

``table_shapes`` and ``table_profiles`` are DataFrames over the whole
catalog. ``plan_schema`` collects the profile rows of one selected schema -
one row per relation, each holding its column list and keys - to build the
column expressions of the row jobs. That is metadata bounded by the size of
one schema's definition; source rows never reach the driver.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabletale.options import Options
from tabletale.plans.classify import classify_tables, select_tables
from tabletale.plans.relations import (
    junction_tables,
    many_to_one,
    one_to_many,
    qualified,
    related_tables,
)
from tabletale.sources.catalog import Catalog, catalog_keys, kept_tables

_KEYS = ["schema_name", "table_name"]


def table_shapes(catalog: Catalog) -> DataFrame:
    """Each kept relation with its columns, keys and view SQL nested."""
    rel = kept_tables(catalog)
    cols = catalog.columns.join(catalog.kept_ids().select("rel_oid"), "rel_oid", "left_semi")
    nested_cols = cols.groupBy(*_KEYS).agg(
        F.sort_array(
            F.collect_list(
                F.struct(
                    F.col("ordinal_position").alias("_o"),
                    F.col("column_name").alias("name"),
                    F.col("data_type").alias("data_type"),
                    (F.col("is_nullable") == "YES").alias("nullable"),
                    F.col("column_default").alias("column_default"),
                )
            )
        ).alias("_cols")
    )
    nested_cols = nested_cols.select(
        *_KEYS, F.transform("_cols", lambda c: c.dropFields("_o")).alias("columns")
    )
    keys = catalog_keys(catalog)
    pk = keys.filter(F.col("key_type") == "p").groupBy(*_KEYS).agg(F.first("columns").alias("primary_key"))
    uniques = (
        keys.filter(F.col("key_type") == "u")
        .groupBy(*_KEYS)
        .agg(F.sort_array(F.collect_list(F.struct("position", "columns"))).alias("_u"))
        .select(*_KEYS, F.transform("_u", lambda u: u.getField("columns")).alias("unique_keys"))
    )
    empty = F.array().cast("array<string>")
    joined = rel.join(nested_cols, _KEYS, "left").join(pk, _KEYS, "left").join(uniques, _KEYS, "left")
    return joined.select(
        *_KEYS,
        qualified("schema_name", "table_name").alias("qualified_name"),
        "kind",
        "comment",
        "view_definition",
        F.coalesce(
            "columns",
            F.array().cast("array<struct<name:string,data_type:string,nullable:boolean,column_default:string>>"),
        ).alias("columns"),
        F.coalesce("primary_key", empty).alias("primary_key"),
        (F.coalesce(F.size("primary_key"), F.lit(0)) > 1).alias("composite_key"),
        F.coalesce("unique_keys", F.array().cast("array<array<string>>")).alias("unique_keys"),
        "relkind",
    )


def _ordered_names(df: DataFrame, name_col: str, alias: str) -> DataFrame:
    grouped = df.groupBy(*_KEYS).agg(F.sort_array(F.collect_list(F.struct("position", name_col))).alias("_l"))
    return grouped.select(*_KEYS, F.transform("_l", lambda x: x.getField(name_col)).alias(alias))


def table_profiles(catalog: Catalog, options: Options, schema: str | None = None) -> DataFrame:
    """Shape, relations, layer, time column and entity per selected relation.

    Row counts are not included here: they come from the data, not the
    catalog (see ``tabletale.sources.tables.row_counts``).
    """
    selected = select_tables(catalog, options.include, options.skip, schema=schema, check=False)
    shapes = table_shapes(catalog).join(selected, _KEYS, "left_semi")
    m2o = many_to_one(catalog)
    fk_lists = m2o.groupBy(*_KEYS).agg(
        F.sort_array(
            F.collect_list(
                F.struct(
                    "position",
                    "constraint_name",
                    "columns",
                    "references_table",
                    "references_columns",
                    "self_reference",
                )
            )
        ).alias("_fks"),
        F.max("self_reference").alias("self_referencing"),
    )
    fk_lists = fk_lists.select(
        *_KEYS,
        F.transform("_fks", lambda x: x.dropFields("position")).alias("foreign_keys"),
        F.transform("_fks", lambda x: x.getField("references_table")).alias("parents"),
        "self_referencing",
    )
    children = _ordered_names(one_to_many(catalog), "child_table", "children")
    incoming = one_to_many(catalog).groupBy(*_KEYS).agg(
        F.sort_array(F.collect_list(F.struct("position", "child_table", "child_columns"))).alias("_in")
    ).select(*_KEYS, F.transform("_in", lambda x: x.dropFields("position")).alias("incoming"))
    from tabletale.plans.relations import many_to_many

    links = many_to_many(catalog).groupBy(*_KEYS).agg(
        F.sort_array(F.collect_list(F.struct("position", "target_table", "through"))).alias("_m")
    ).select(*_KEYS, F.transform("_m", lambda x: x.dropFields("position")).alias("many_to_many"))
    layers = classify_tables(catalog, options.memory_tables, options.episode_tables)
    related = related_tables(catalog, options.include, options.skip, schema=schema, schemas=options.schemas)
    empty = F.array().cast("array<string>")
    joined = (
        shapes.join(junction_tables(catalog), _KEYS, "left")
        .join(fk_lists, _KEYS, "left")
        .join(children, _KEYS, "left")
        .join(incoming, _KEYS, "left")
        .join(links, _KEYS, "left")
        .join(related, _KEYS, "left")
        .join(layers, _KEYS, "left")
    )
    return joined.select(
        *_KEYS,
        "qualified_name",
        "kind",
        "comment",
        "view_definition",
        "columns",
        "primary_key",
        "composite_key",
        "unique_keys",
        F.coalesce("junction", F.lit(False)).alias("junction"),
        F.coalesce("self_referencing", F.lit(False)).alias("self_referencing"),
        F.coalesce(
            "foreign_keys",
            F.array().cast(
                "array<struct<constraint_name:string,columns:array<string>,references_table:string,"
                "references_columns:array<string>,self_reference:boolean>>"
            ),
        ).alias("foreign_keys"),
        F.coalesce("parents", empty).alias("parents"),
        F.coalesce("children", empty).alias("children"),
        F.coalesce("related_tables", empty).alias("related_tables"),
        "layer",
        "time_column",
        "entity",
        "relkind",
        F.coalesce(
            "incoming", F.array().cast("array<struct<child_table:string,child_columns:array<string>>>")
        ).alias("incoming"),
        F.coalesce(
            "many_to_many", F.array().cast("array<struct<target_table:string,through:string>>")
        ).alias("many_to_many"),
    )


@dataclass(frozen=True)
class ForeignKey:
    constraint: str
    columns: tuple[str, ...]
    references_table: str
    references_columns: tuple[str, ...]
    self_reference: bool

    @property
    def target_schema(self) -> str:
        return self.references_table.split(".", 1)[0]

    @property
    def target_table(self) -> str:
        return self.references_table.split(".", 1)[1]


@dataclass(frozen=True)
class ColumnInfo:
    name: str
    data_type: str
    nullable: bool
    default: str | None


@dataclass(frozen=True)
class TablePlan:
    """Everything the row jobs need to know about one relation."""

    schema: str
    table: str
    kind: str
    comment: str | None
    view_definition: str | None
    columns: tuple[ColumnInfo, ...]
    primary_key: tuple[str, ...]
    unique_keys: tuple[tuple[str, ...], ...]
    foreign_keys: tuple[ForeignKey, ...]
    junction: bool
    self_referencing: bool
    related_tables: tuple[str, ...]
    layer: str
    time_column: str | None
    entity: str
    position: int
    parents: tuple[str, ...] = field(default=())
    children: tuple[str, ...] = field(default=())
    incoming: tuple[tuple[str, tuple[str, ...]], ...] = field(default=())
    many_to_many: tuple[tuple[str, str], ...] = field(default=())

    @property
    def qualified_name(self) -> str:
        return f"{self.schema}.{self.table}"

    @property
    def column_names(self) -> list[str]:
        return [c.name for c in self.columns]

    @property
    def part(self) -> str:
        """Document part name: ``episodes`` or ``rows``."""
        return "episodes" if self.layer == "episode" else "rows"


def plan_schema(catalog: Catalog, options: Options, schema: str) -> list[TablePlan]:
    """Collect the profiles of one schema's selected relations, catalog order.

    Raises ``NothingSelected`` when the include/skip lists leave nothing.
    """
    select_tables(catalog, options.include, options.skip, schema=schema, check=True)
    rows = table_profiles(catalog, options, schema=schema).collect()
    # Catalog order: relkind code, then table name in UTF-8 byte order.
    rows.sort(key=lambda r: (r.relkind.encode(), r.table_name.encode()))
    plans = []
    for position, r in enumerate(rows, start=1):
        plans.append(
            TablePlan(
                schema=r.schema_name,
                table=r.table_name,
                kind=r.kind,
                comment=r.comment,
                view_definition=r.view_definition,
                columns=tuple(ColumnInfo(c.name, c.data_type, c.nullable, c.column_default) for c in r.columns),
                primary_key=tuple(r.primary_key),
                unique_keys=tuple(tuple(u) for u in r.unique_keys),
                foreign_keys=tuple(
                    ForeignKey(
                        f.constraint_name,
                        tuple(f.columns),
                        f.references_table,
                        tuple(f.references_columns),
                        bool(f.self_reference),
                    )
                    for f in r.foreign_keys
                ),
                junction=bool(r.junction),
                self_referencing=bool(r.self_referencing),
                related_tables=tuple(r.related_tables),
                layer=r.layer,
                time_column=r.time_column,
                entity=r.entity,
                position=position,
                parents=tuple(r.parents),
                children=tuple(r.children),
                incoming=tuple((x.child_table, tuple(x.child_columns)) for x in r.incoming),
                many_to_many=tuple((x.target_table, x.through) for x in r.many_to_many),
            )
        )
    return plans


def schema_layer_census(catalog: Catalog, options: Options | None = None) -> DataFrame:
    """Per schema: relations by layer and shape, to size a migration."""
    options = options or Options()
    rel = kept_tables(catalog).select(*_KEYS, "kind")
    from tabletale.plans.classify import primary_keys

    fks = many_to_one(catalog)
    self_ref = fks.groupBy(*_KEYS).agg(F.max("self_reference").alias("_self"))
    fk_count = fks.groupBy(*_KEYS).agg(F.count(F.lit(1)).alias("_fks"))
    joined = (
        rel.join(primary_keys(catalog), _KEYS, "left")
        .join(classify_tables(catalog, options.memory_tables, options.episode_tables), _KEYS, "left")
        .join(junction_tables(catalog), _KEYS, "left")
        .join(self_ref, _KEYS, "left")
        .join(fk_count, _KEYS, "left")
    )

    def count_if(cond: F.Column) -> F.Column:
        return F.count_if(F.coalesce(cond, F.lit(False))).cast("long")

    return joined.groupBy("schema_name").agg(
        F.count(F.lit(1)).cast("long").alias("relations"),
        count_if(F.col("kind") == "view").alias("views"),
        count_if(F.coalesce(F.size("primary_key"), F.lit(0)) == 0).alias("keyless"),
        count_if(F.col("layer") == "knowledge").alias("knowledge"),
        count_if(F.col("layer") == "episode").alias("episode"),
        count_if(F.col("layer") == "memory").alias("memory"),
        count_if(F.col("junction")).alias("junctions"),
        count_if(F.col("_self")).alias("self_referencing"),
        F.coalesce(F.sum("_fks"), F.lit(0)).cast("long").alias("foreign_keys"),
    )
