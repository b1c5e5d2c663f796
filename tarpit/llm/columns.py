"""Column expressions and numbering shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z only; every other character stays as it is.

    Pure ASCII text takes the fast built-in, which changes the same letters there.
    """
    ascii_only = F.octet_length(text) == F.char_length(text)
    return F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, UPPER, UPPER.lower()))


def number_within(df: DataFrame, group: str, order: list[str], name: str, buckets: int = 1024) -> DataFrame:
    """Add a gapless position from 0 within each group, without sending a group to one task.

    Rows are dealt into ``buckets`` by a hash of ``order``; rows are numbered
    inside each (group, bucket), and a table of at most groups x buckets
    counts gives where each bucket starts. The result depends on the rows
    alone. Rows equal in ``order`` get distinct positions in any order.
    """
    dealt = df.withColumn("__bucket", F.pmod(F.xxhash64(*order), F.lit(buckets)).cast("int"))
    before = Window.partitionBy(group).orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        dealt.groupBy(group, "__bucket").count()
        .select(group, "__bucket", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("__start"))
    )
    inside = Window.partitionBy(group, "__bucket").orderBy(*order)
    numbered = dealt.withColumn("__local", F.row_number().over(inside) - 1)
    return (
        numbered.join(starts, [group, "__bucket"])
        .withColumn(name, (F.col("__start") + F.col("__local")).cast("long"))
        .drop("__bucket", "__start", "__local")
    )
