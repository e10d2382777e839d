"""Render every row of a relation as one plain-language line.

The line templates, by layer (square brackets mark optional parts)::

    knowledge, with fields   {label} - {fields}.[ Belongs to {links}.]
    knowledge, links only    {label} links {links}.
    knowledge, neither       {label} has no additional fields.
    episode                  [On {readable time}, ]{label} was recorded[ with {fields}].[ Belongs to {links}.]
    memory                   {label} is a {entity} in the {schema} dataset. Known details: {fields or "none recorded"}.[ Belongs to {links}.]

``label`` is ``{table}/{record key}``: the primary-key value texts joined by
``-`` (a part with no text prints ``null``), or the first column's value
text for a keyless relation. ``fields`` lists ``name: value`` pairs in
column order, skipping the key (and an episode's time column) and values
with no text. ``links`` names each parent row ``{target table}/{values}``
from the row's own foreign-key values, without looking the parent up.

All of it is one projection of built-in expressions per relation: no join,
no shuffle, no Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabletale.functions.text import iso_time, readable_time, value_text
from tabletale.plans.profiles import TablePlan

# Output columns of ``render`` besides the sort keys.
RENDERED_COLUMNS = ["table_name", "record_key", "label", "fields", "links", "event_time", "line"]


def _vt(i: int) -> str:
    return f"_v{i}"


def _sk(i: int) -> str:
    return f"_k{i}"


def key_columns(plan: TablePlan) -> list[str]:
    """Columns that make the record key: the primary key, else the first column."""
    return list(plan.primary_key) if plan.primary_key else plan.column_names[:1]


def sort_columns(plan: TablePlan) -> list[str]:
    """Typed columns that order a relation's rows (before the line tie-break)."""
    cols: list[str] = []
    if plan.layer == "episode" and plan.time_column:
        cols.append(plan.time_column)
    cols.extend(key_columns(plan))
    seen: list[str] = []
    for c in cols:
        if c not in seen:
            seen.append(c)
    return seen


def field_skip(plan: TablePlan) -> set[str]:
    skip = set(plan.primary_key)
    if plan.layer == "episode" and plan.time_column:
        skip.add(plan.time_column)
    return skip


def value_texts(plan: TablePlan, df: DataFrame, keep: list[str] = ()) -> DataFrame:
    """Project each column to its value text as ``_v{i}``; keep the sort keys.

    Value texts are materialised once here and referenced by the record
    key, the fields and the links in the next projection.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    exprs = [value_text(F.col(c), types[c]).alias(_vt(i)) for i, c in enumerate(plan.column_names)]
    sorts = sort_columns(plan)
    exprs += [F.col(c).alias(_sk(i)) for i, c in enumerate(sorts)]
    if plan.layer == "episode" and plan.time_column:
        exprs.append(iso_time(F.col(plan.time_column), types[plan.time_column]).alias("event_time"))
    else:
        exprs.append(F.lit(None).cast("string").alias("event_time"))
    exprs += [F.col(c) for c in keep]
    return df.select(*exprs)


def record_key_expr(plan: TablePlan) -> Column:
    index = {c: i for i, c in enumerate(plan.column_names)}
    parts = [F.coalesce(F.col(_vt(index[c])), F.lit("null")) for c in key_columns(plan)]
    return F.concat_ws("-", *parts)


def fields_expr(plan: TablePlan) -> Column:
    skip = field_skip(plan)
    parts = [
        F.concat(F.lit(f"{c}: "), F.col(_vt(i)))
        for i, c in enumerate(plan.column_names)
        if c not in skip
    ]
    return F.concat_ws("; ", *parts) if parts else F.lit("")


def links_expr(plan: TablePlan) -> Column:
    index = {c: i for i, c in enumerate(plan.column_names)}
    links = []
    for fk in plan.foreign_keys:
        if not all(c in index for c in fk.columns):
            continue
        pieces: list[Column] = [F.lit(f"{fk.target_table}/")]
        for j, c in enumerate(fk.columns):
            if j:
                pieces.append(F.lit("-"))
            pieces.append(F.col(_vt(index[c])))
        # concat is null as soon as one part is null, so such a link drops out.
        links.append(F.concat(*pieces))
    return F.concat_ws(" and ", *links) if links else F.lit("")


def parents_expr(plan: TablePlan) -> Column:
    """The parent records that a row links to: ``target_table`` and ``target_key`` for each complete foreign key."""
    index = {c: i for i, c in enumerate(plan.column_names)}
    found = []
    for fk in plan.foreign_keys:
        if fk.references_table and all(c in index for c in fk.columns):
            texts = [F.col(_vt(index[c])) for c in fk.columns]
            # concat is null as soon as one part is null.
            key = F.concat(texts[0], *[part for text in texts[1:] for part in (F.lit("-"), text)])
            found.append(F.struct(F.lit(fk.references_table).alias("target_table"), key.alias("target_key")))
    return F.filter(F.array(*found).cast("array<struct<target_table:string,target_key:string>>"), lambda p: p["target_key"].isNotNull())


def line_expr(plan: TablePlan, label: Column, fields: Column, links: Column, event_time: Column) -> Column:
    belongs = F.when(links != "", F.concat(F.lit(" Belongs to "), links, F.lit("."))).otherwise(F.lit(""))
    if plan.layer == "episode":
        when = F.when(event_time.isNotNull(), F.concat(F.lit("On "), readable_time(event_time), F.lit(", "))).otherwise(
            F.lit("")
        )
        detail = F.when(fields != "", F.concat(F.lit(" with "), fields)).otherwise(F.lit(""))
        return F.concat(when, label, F.lit(" was recorded"), detail, F.lit("."), belongs)
    if plan.layer == "memory":
        detail = F.when(fields != "", fields).otherwise(F.lit("none recorded"))
        intro = f" is a {plan.entity} in the {plan.schema} dataset. Known details: "
        return F.concat(label, F.lit(intro), detail, F.lit("."), belongs)
    return (
        F.when(fields != "", F.concat(label, F.lit(" - "), fields, F.lit("."), belongs))
        .when(links != "", F.concat(label, F.lit(" links "), links, F.lit(".")))
        .otherwise(F.concat(label, F.lit(" has no additional fields.")))
    )


def render(plan: TablePlan, df: DataFrame, keep: list[str] = ()) -> DataFrame:
    """One row per source row: key, label, fields, links, time and line.

    Typed sort keys are kept as ``_k0, _k1, ...`` (see ``sort_columns``) so
    that rows can be ordered by value rather than by rendered text.
    """
    staged = value_texts(plan, df, list(keep))
    composed = staged.select(
        "*",
        record_key_expr(plan).alias("record_key"),
        fields_expr(plan).alias("fields"),
        links_expr(plan).alias("links"),
        parents_expr(plan).alias("_parents"),
    )
    label = F.concat(F.lit(f"{plan.table}/"), F.col("record_key"))
    sorts = [_sk(i) for i in range(len(sort_columns(plan)))]
    return composed.select(
        F.lit(plan.table).alias("table_name"),
        "record_key",
        label.alias("label"),
        "fields",
        "links",
        "event_time",
        line_expr(plan, label, F.col("fields"), F.col("links"), F.col("event_time")).alias("line"),
        "_parents",
        *sorts,
        *keep,
    )


def sort_order(plan: TablePlan) -> list[Column]:
    """Ascending, nulls last, on typed values; keyless relations add the line."""
    order = [F.col(_sk(i)).asc_nulls_last() for i in range(len(sort_columns(plan)))]
    if not plan.primary_key:
        order.append(F.col("line").asc_nulls_last())
    return order
