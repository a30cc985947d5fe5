"""Running totals and global row numbers without a single-task window.

A window ordered over a whole group puts that group in one task.  Here the rows
are range-partitioned over the cluster instead: each slice holds a contiguous
key range, totals are computed per slice, and each slice adds the totals of the
slices before it.  Every task handles a bounded share of the rows however large
one group is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _slices(df: DataFrame, slices: int | None) -> int:
    if slices:
        return slices
    return max(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), 1)


def running_total(
    df: DataFrame,
    group_cols: list[str],
    order_cols: list[str | Column],
    weight: str,
    out: str,
    slices: int | None = None,
) -> DataFrame:
    """Add ``out``: the sum of ``weight`` over the rows of the group up to and including this one.

    Rows are ordered by ``order_cols`` within ``group_cols``; the order must
    not tie within a group.  The range slices are checkpointed so that every
    row keeps its slice on recomputation and after a lost executor.
    """
    keys = [*group_cols, *order_cols]
    sliced = df.repartitionByRange(_slices(df, slices), *keys).withColumn("_slice", F.spark_partition_id()).checkpoint()
    within = Window.partitionBy("_slice", *group_cols).orderBy(*order_cols)
    local = sliced.withColumn("_local", F.sum(weight).over(within.rowsBetween(Window.unboundedPreceding, 0)))
    totals = sliced.groupBy("_slice", *group_cols).agg(F.sum(weight).alias("_total"))
    before = Window.partitionBy(*group_cols).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.withColumn("_offset", F.coalesce(F.sum("_total").over(before), F.lit(0))).drop("_total")
    joined = local.join(offsets, ["_slice", *group_cols], "inner")
    return joined.withColumn(out, F.col("_local") + F.col("_offset")).drop("_slice", "_local", "_offset")


def global_row_index(df: DataFrame, order_cols: list[str | Column], out: str = "row_index", slices: int | None = None) -> DataFrame:
    """Add ``out``: the 0-based position of each row in the order of ``order_cols`` (no ties)."""
    ones = df.withColumn("_one", F.lit(1).cast("bigint"))
    indexed = running_total(ones, [], order_cols, "_one", out, slices)
    return indexed.withColumn(out, F.col(out) - 1).drop("_one")
