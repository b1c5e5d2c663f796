"""Position numbering inside groups that may be very large.

``row_number() OVER (PARTITION BY g ORDER BY o)`` sends every row of a group
to one task. A single attacker session or scanner can hold a large share
of the log, so :func:`number_within_groups` numbers rows without that
funnel: a range partitioning on ``(g, o)`` splits a hot group across
partitions, each (partition, group) slice is numbered locally, and slice
offsets come from a small table of slice sizes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _col(c) -> Column:
    return c if isinstance(c, Column) else F.col(c)


def number_within_groups(
    df: DataFrame, group: str, order: list, name: str = "seq", partitions: int | None = None
) -> DataFrame:
    """Add a 1-based position of each row within its group by ``order`` (eager: checkpoints).

    ``order`` holds column names or sort expressions and must make rows
    unique within a group for the numbering to be deterministic.
    """
    sort = [_col(c) for c in order]
    keys = [F.col(group), *sort]
    ranged = (df.repartitionByRange(partitions, *keys) if partitions else df.repartitionByRange(*keys)).withColumn(
        "__slice", F.spark_partition_id()
    )
    # Slice ids come from range boundaries that Spark samples at run time;
    # checkpoint() fixes them once so the local numbers and the slice sizes
    # below are computed from the same slicing.
    local = ranged.withColumn(
        "__local", F.row_number().over(Window.partitionBy(group, "__slice").orderBy(*sort))
    ).checkpoint()
    sizes = local.groupBy(group, "__slice").agg(F.max("__local").alias("__size"))
    offsets = sizes.withColumn(
        "__offset",
        F.coalesce(
            F.sum("__size").over(
                Window.partitionBy(group).orderBy("__slice").rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ),
    ).drop("__size")
    out = local.join(offsets, [group, "__slice"])
    return out.withColumn(name, (F.col("__offset") + F.col("__local")).cast("long")).drop(
        "__slice", "__local", "__offset"
    )


def running_total(df: DataFrame, order: str, value: str, name: str, partitions: int | None = None) -> DataFrame:
    """Add the cumulative sum of ``value`` in ``order`` (rows unique on ``order``).

    Like number_within_groups for the whole frame: range slices are summed
    locally and offset by the totals of the slices before them, so no
    single task sees every row.
    """
    ranged = (
        df.repartitionByRange(partitions, F.col(order)) if partitions else df.repartitionByRange(F.col(order))
    ).withColumn("__slice", F.spark_partition_id())
    local = ranged.withColumn(
        "__local",
        F.sum(value).over(Window.partitionBy("__slice").orderBy(order).rowsBetween(Window.unboundedPreceding, 0)),
    ).checkpoint()
    sizes = local.groupBy("__slice").agg(F.sum(value).alias("__size"))
    # One row per slice: a window over that small table gives the offsets.
    offsets = sizes.withColumn(
        "__offset",
        F.coalesce(F.sum("__size").over(Window.orderBy("__slice").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
    ).drop("__size")
    out = local.join(F.broadcast(offsets), "__slice")
    return out.withColumn(name, F.col("__offset") + F.col("__local")).drop("__slice", "__local", "__offset")
