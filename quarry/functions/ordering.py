"""Exact row positions in a global or per-group order, without gathering a group in one task.

A window ``row_number()`` over ``partitionBy(group)`` sends every row of a
group to one task.  That is right for ordinary groups and wrong for a group
that holds a large share of all rows (one ranking submitted with millions
of rows, say).  Here such *hot* groups are numbered through a range
partitioning instead: rows are range-partitioned and sorted on the full
order, stored once, and each row's position is its partition's offset (from
per-partition row counts, one small number per partition) plus its place
in the partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.config import DEFAULT_LIMITS, Limits
from quarry.functions.joins import row_count, maybe_broadcast
from quarry.session import materialize

# Groups with more rows than this are numbered through the range partitioning.
HOT_GROUP_ROWS = 1_000_000
# Rows that one task sorts and numbers, about: sorted ids compress so well that a size in bytes tells little of the memory.
TASK_ROWS = 1_000_000

# monotonically_increasing_id keeps the partition index above bit 33.
_ROW_BITS = 33


def with_global_position(df: DataFrame, order: list, name: str = "position") -> DataFrame:
    """Add a 0-based ``name``: each row's place in the total order ``order`` (names or sort columns).

    ``order`` must be a total order (end it with a unique key) so positions
    are reproducible.  The sorted rows are stored once, so a recomputed task
    sees the same partitions.
    """
    srt = materialize(df.repartitionByRange(*order).sortWithinPartitions(*order)
                      .withColumn("_id", F.monotonically_increasing_id()))
    part = F.shiftright(F.col("_id"), _ROW_BITS)
    counts = sorted((r["_part"], r["n"]) for r in
                    srt.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("n")).collect())
    offsets, acc = [], 0
    for p, n in counts:
        offsets += [F.lit(p), F.lit(acc)]
        acc += n
    if not offsets:
        return srt.drop("_id").withColumn(name, F.lit(None).cast("long")).limit(0)
    offset = F.create_map(*offsets)[part]
    row_in_part = F.col("_id").bitwiseAND(F.lit((1 << _ROW_BITS) - 1))
    return srt.withColumn(name, (offset + row_in_part).cast("long")).drop("_id")


def number_within_groups(df: DataFrame, keys: list[str], order: list[Column], name: str = "rank",
                         reduce=None, hot_rows: int = HOT_GROUP_ROWS,
                         limits: Limits = DEFAULT_LIMITS) -> DataFrame:
    """Add a 0-based ``name``: each row's place within its ``keys`` group in ``order``.

    ``reduce`` (optional) is applied to the rows before numbering, e.g. a
    de-duplication grouped by ``keys`` plus more columns.  Ordinary groups
    are hash-partitioned by ``keys`` once, so ``reduce`` and the numbering
    window share that shuffle; more than ``TASK_ROWS`` rows get one partition
    for so many.  Groups with more than ``hot_rows`` rows are
    found with a map-side-combined count, reduced with their own balanced
    shuffle and numbered through ``with_global_position``.
    """
    reduce = reduce or (lambda d: d)
    by_group = Window.partitionBy(*keys).orderBy(*order)

    sizes = materialize(df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")))
    n_rows = sizes.agg(F.sum("_n")).first()[0] or 0
    n_tasks = [max(-(-n_rows // TASK_ROWS), df.sparkSession.sparkContext.defaultParallelism)] if n_rows > TASK_ROWS else []

    def windowed(part: DataFrame) -> DataFrame:
        return reduce(part.repartition(*n_tasks, *keys)).withColumn(name, (F.row_number().over(by_group) - 1).cast("int"))

    hot = sizes.where(F.col("_n") > hot_rows).select(*keys)
    n_hot = row_count(hot)
    if n_hot == 0:
        return windowed(df)
    hot_b = maybe_broadcast(hot, n_hot, limits)
    ordinary = windowed(df.join(hot_b, keys, "left_anti"))
    big = with_global_position(reduce(df.join(hot_b, keys, "left_semi")), [*keys, *order], "_gpos")
    first = big.groupBy(*keys).agg(F.min("_gpos").alias("_first"))
    numbered = (big.join(maybe_broadcast(first, n_hot, limits), keys)
                .withColumn(name, (F.col("_gpos") - F.col("_first")).cast("int"))
                .drop("_gpos", "_first"))
    return ordinary.unionByName(numbered)
