"""Distributed row numbering and prefix sums.

A window with ``orderBy`` but no ``partitionBy`` moves every row into one
task. These helpers number rows in a total order without that bottleneck:

1. write the rows, then range-partition them on the sort keys (Spark samples
   the keys, so a hot key value is split as long as the later sort keys tell
   rows apart) and sort within each partition. The sampling reads all rows
   once more, which would otherwise compute them again;
2. ``monotonically_increasing_id`` gives each row its partition id and its
   index inside the partition;
3. the per-partition counts (one row per partition, a bounded table) are
   turned into offsets by a running sum and broadcast back.

Both passes - the one that counts and the one that numbers - must see the
same partitions, but range bounds are sampled anew by every exchange (and a
pruned counting pass would plan its own). The sorted rows are therefore
written once, by column and with their ids, in the session's checkpoint
folder: the counting pass reads only the ids, and a lost executor re-reads the
files instead of re-sampling.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabletale.session import stage_columns

_LOCAL_BITS = 33
_LOCAL_MASK = (1 << _LOCAL_BITS) - 1


def default_partitions(df: DataFrame) -> int:
    """Partitions for a range sort: the session's shuffle partition count."""
    conf = df.sparkSession.conf
    return max(1, int(conf.get("spark.sql.shuffle.partitions", "200")))


def _as_sort(col: Column | str) -> Column:
    return F.col(col).asc_nulls_last() if isinstance(col, str) else col


def number_rows(
    df: DataFrame,
    order_by: Sequence[Column | str],
    partition_by: Sequence[str] = (),
    name: str = "row_no",
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``name``: the 1-based position of each row in ``order_by`` order.

    With ``partition_by`` the numbering restarts at 1 for every group. A
    group larger than a partition is still split over many tasks: the rank is
    the rows of the group in earlier partitions plus the rank inside the
    partition, so no group is ever gathered into one task.
    """
    n = num_partitions or default_partitions(df)
    group_sort = [F.col(c).asc_nulls_last() for c in partition_by]
    sort_cols = group_sort + [_as_sort(c) for c in order_by]
    rows = stage_columns(df)
    ranged = rows.repartitionByRange(n, *sort_cols).sortWithinPartitions(*sort_cols)
    ranged = stage_columns(ranged.withColumn("_rid", F.monotonically_increasing_id()), instead_of=rows)
    ranged = (
        ranged.withColumn("_part", F.shiftright("_rid", _LOCAL_BITS))
        .withColumn("_local", F.col("_rid").bitwiseAND(F.lit(_LOCAL_MASK)))
        .drop("_rid")
    )
    if not partition_by:
        counts = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
        before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
        offsets = counts.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
        return (
            ranged.join(F.broadcast(offsets), "_part")
            .withColumn(name, F.col("_offset") + F.col("_local") + 1)
            .drop("_part", "_local", "_offset")
        )
    keys = list(partition_by)
    aliases = [f"_g{i}" for i in range(len(keys))]
    # One row per (partition, group): where the group starts in the partition
    # and how many of its rows the partition holds.
    pieces = ranged.groupBy("_part", *keys).agg(
        F.min("_local").alias("_first"), F.count(F.lit(1)).alias("_n")
    )
    before = (
        Window.partitionBy(*keys).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    )
    pieces = pieces.select(
        F.col("_part").alias("_ppart"),
        *[F.col(k).alias(a) for k, a in zip(keys, aliases)],
        "_first",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"),
    )
    cond = [F.col("_part") == F.col("_ppart")] + [F.col(k).eqNullSafe(F.col(a)) for k, a in zip(keys, aliases)]
    joined = ranged.join(pieces, cond)
    return joined.withColumn(name, F.col("_before") + F.col("_local") - F.col("_first") + 1).drop(
        "_part", "_local", "_ppart", "_first", "_before", *aliases
    )


def block_prefix_sum(
    df: DataFrame,
    index_col: str,
    value_col: str,
    name: str,
    block_size: int = 4096,
) -> DataFrame:
    """Exclusive running sum of ``value_col`` in ``index_col`` order.

    ``index_col`` holds contiguous integers (0, 1, 2, ...). The sum runs in
    two levels: per block of ``block_size`` indexes (a table of n/block_size
    rows, small enough for one task), then inside each block in parallel.
    """
    blocked = df.withColumn("_block", F.floor(F.col(index_col) / block_size))
    totals = blocked.groupBy("_block").agg(F.sum(value_col).alias("_block_total"))
    before_block = Window.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    block_offsets = totals.select(
        "_block", F.coalesce(F.sum("_block_total").over(before_block), F.lit(0)).alias("_block_offset")
    )
    inside = Window.partitionBy("_block").orderBy(index_col).rowsBetween(Window.unboundedPreceding, -1)
    local = blocked.withColumn("_inside", F.coalesce(F.sum(value_col).over(inside), F.lit(0)))
    return (
        local.join(block_offsets, "_block")
        .withColumn(name, (F.col("_block_offset") + F.col("_inside")).cast("long"))
        .drop("_block", "_inside", "_block_offset")
    )
