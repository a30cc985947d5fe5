"""Joins that leave large rows where they are, and joins in which a few keys hold most rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MARKS = 1 << 25  # bits that tell which keys can occur: 4 MB, whatever the number of keys
HOT = 1000  # a key with more than this part of all rows is hot, so there are fewer hot keys than this


def split_by_keys(rows: DataFrame, key: Column, keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``rows`` whose ``key`` is certainly not among ``keys`` (one column), and those whose key may be.

    Each key sets one bit in a table of fixed size, in which every row is looked up
    without being moved.  Only the second part, all matches and a few others, is
    left for an exact join.  With very many keys that part grows; it never lacks a
    match.  Null is a key like any other.
    """
    spark = rows.sparkSession
    bit = F.pmod(F.xxhash64(keys.columns[0]), F.lit(MARKS))
    marked = keys.select(bit.alias("bit")).selectExpr("bit div 64 id", "shiftleft(1L, cast(bit % 64 as int)) bits")
    words = spark.range(MARKS // 64).join(marked.groupBy("id").agg(F.bit_or("bits").alias("bits")), "id", "left")
    table = words.agg(F.sort_array(F.collect_list(F.struct("id", F.coalesce("bits", F.lit(0)).alias("bits")))).alias("w")).select("w.bits").scalar()
    own = F.pmod(F.xxhash64(key), F.lit(MARKS))
    possible = F.getbit(F.get(table, F.floor(own / 64).cast("int")), (own % 64).cast("int")) == 1
    return rows.where(~possible), rows.where(possible)


def join_uneven(rows: DataFrame, table: DataFrame, key: str) -> DataFrame:
    """Left join of ``rows`` with ``table``, which has at most one row for each ``key``.

    Keys with a large part of all rows would each end up in one task.  Their few
    rows of ``table`` are broadcast instead, and only the other keys are shuffled.
    ``rows`` should be stored, as they are read more than once.
    """
    counts = rows.groupBy(key).agg(F.count("*").alias("_n"))
    hot = F.broadcast(counts.where(F.col("_n") * HOT > rows.count()).select(key).checkpoint())
    few = rows.join(F.broadcast(table.join(hot, key, "left_semi")), key, "left").join(hot, key, "left_semi")
    return few.unionByName(rows.join(hot, key, "left_anti").join(table, key, "left"))
