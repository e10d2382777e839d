"""Everything that a database knows of each record of one relation, such as the whole history of every account."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabletale.operators.corpus import CorpusBuild, union_all
from tabletale.operators.database import DatabaseBuild
from tabletale.operators.numbering import number_rows
from tabletale.operators.pack import _document_starts
from tabletale.operators.render import render
from tabletale.plans.profiles import ForeignKey, TablePlan
from tabletale.session import reliable_checkpoint


class CircularReferences(ValueError):
    """Relations lead to the owner, but also to each other in a circle."""


def _leading_to(database: DatabaseBuild, owner: str) -> list[tuple[CorpusBuild, TablePlan, list[ForeignKey]]]:
    """The relations whose foreign keys lead to ``owner`` in one or more steps, parents first, with these keys."""
    relations = [(build, plan) for build in database.schemas.values() for plan in build.every_plan]
    leading, before = {owner}, 0
    while len(leading) > before:
        before = len(leading)
        leading |= {p.qualified_name for _, p in relations if any(fk.references_table in leading for fk in p.foreign_keys)}
    waiting = [(b, p, [fk for fk in p.foreign_keys if fk.references_table in leading]) for b, p in relations if p.qualified_name in leading]
    waiting = [entry for entry in waiting if entry[2]]
    done, ordered = {owner}, []
    while waiting:
        ready = [entry for entry in waiting if all(fk.references_table in done for fk in entry[2])]
        if not ready or any(p.qualified_name == owner for _, p, _ in ready):
            raise CircularReferences(", ".join(sorted(p.qualified_name for _, p, _ in waiting)))
        ordered += ready
        done |= {p.qualified_name for _, p, _ in ready}
        waiting = [entry for entry in waiting if entry[1].qualified_name not in done]
    return ordered


def _linked(frame: DataFrame, keys: list[ForeignKey]) -> DataFrame:
    """``frame`` with the values of all columns of ``keys`` as the struct ``_links``."""
    return frame.withColumn("_links", F.struct(*[F.col(c) for c in dict.fromkeys(c for fk in keys for c in fk.columns)]))


def owned_lines(database: DatabaseBuild, owner: str) -> DataFrame:
    """The ``line`` of every row that leads to a record of ``owner``, with that record's key and the row's time.

    Foreign keys are followed from child to parent rows. A row comes once for
    each record that it leads to, however many ways lead there. Which values of
    a relation's foreign keys lead to which records is found from their
    distinct values, so rows are joined once.
    """
    build, plan = database.find(owner)
    # Per relation: its rows' columns, and ``_owner`` for each record that they lead to.
    reached = {owner: render(plan, build.frame(plan).withColumn("_row", F.struct("*")), keep=["_row"]).select("_row.*", F.col("record_key").alias("_owner"))}
    lines = []
    for build, plan, keys in _leading_to(database, owner):
        rows = _linked(build.frame(plan), keys)
        links, ways = rows.select("_links").distinct(), []
        for fk in keys:
            names = [f"_k{i}" for i in range(len(fk.columns))]
            parents = reached[fk.references_table].select("_owner", *[F.col(c).alias(n) for c, n in zip(fk.references_columns, names, strict=True)]).distinct()
            ways.append(links.withColumns({n: F.col("_links")[c] for c, n in zip(fk.columns, names, strict=True)}).join(parents, names).select("_links", "_owner"))
        owners = reliable_checkpoint(union_all(ways).distinct())
        reached[plan.qualified_name] = rows.join(owners, "_links").drop("_links")
        if any(p.table == plan.table for p in build.plans):
            at = F.col(plan.time_column).cast("timestamp") if plan.layer == "episode" and plan.time_column else F.lit(None).cast("timestamp")
            rendered = render(plan, rows.withColumn("_at", at), keep=["_links", "_at"])
            lines.append(rendered.select("_links", "_at", "line").join(owners, "_links").select("_owner", "_at", "line"))
    if not lines:
        return database.spark.createDataFrame([], "_owner string, _at timestamp, line string")
    return union_all(lines)


def histories(database: DatabaseBuild, owner: str) -> DataFrame:
    """Documents with all rows that lead to each record of ``owner``, such as ``shop.accounts``.

    ``collection`` is the one that holds the record's memory. Its lines are
    ordered by the time of events, then those without a time, each by text, and
    packed like record documents. Records to which no row leads have none. The
    lines of one record are split over tasks by segment.
    """
    o, table = database.options, owner.split(".", 1)[1]
    numbered = number_rows(owned_lines(database, owner), ["_at", "line"], partition_by=["_owner"])
    item = F.struct("row_no", (F.octet_length("line") + 1).cast("long").alias("cost"), "line")
    segments = numbered.groupBy("_owner", F.floor((F.col("row_no") - 1) / o.batch_size).alias("segment")).agg(F.sort_array(F.collect_list(item)).alias("items"))
    segments = reliable_checkpoint(segments.withColumn("starts", _document_starts(F.col("items"), o.budget_bytes)))
    earlier = Window.partitionBy("_owner").orderBy("segment").rowsBetween(Window.unboundedPreceding, -1)
    counts = segments.select("_owner", "segment", F.size("starts").alias("n"))
    offsets = counts.select("_owner", "segment", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("offset"))
    documents = segments.join(offsets, ["_owner", "segment"]).select("*", F.posexplode("starts").alias("at", "row_from"))
    first, end = F.col("items")[0]["row_no"], F.coalesce(F.get("starts", F.col("at") + 1), F.element_at("items", -1)["row_no"] + 1)
    held = F.slice("items", (F.col("row_from") - first + 1).cast("int"), (end - F.col("row_from")).cast("int"))
    return documents.select(
        F.concat(F.lit(f"{table}:"), "_owner").alias("collection"),
        (F.col("offset") + F.col("at")).cast("long").alias("doc_index"),
        (end - F.col("row_from")).cast("long").alias("row_count"),
        F.concat(F.array_join(F.transform(held, lambda x: x["line"]), "\n"), F.lit("\n")).alias("text"),
    )
