"""Readers that load inputs with their declared schema.

Every reader checks the stored columns against the declaration first, so a
renamed or retyped column fails the job instead of silently reading as nulls.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gavel.sources.schemas import SCHEMAS


class SchemaMismatch(ValueError):
    """A stored table lacks a declared column or stores it with another type."""


def _check_columns(name: str, stored: T.StructType, declared: T.StructType) -> None:
    have = {f.name: f.dataType for f in stored.fields}
    for wanted in declared.fields:
        if wanted.name not in have:
            raise SchemaMismatch(f"{name}: declared column {wanted.name!r} is missing")
        if have[wanted.name] != wanted.dataType:
            raise SchemaMismatch(
                f"{name}: column {wanted.name!r} is stored as {have[wanted.name].simpleString()}, "
                f"declared {wanted.dataType.simpleString()}"
            )


def read_table(spark: SparkSession, path: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Load one input table from ``path`` with the declared schema of ``name``.

    Only the declared columns are returned, in declared order, and no value is
    changed.  The file footer is read to compare types; the scan itself uses the
    declared schema, so column pruning and filter pushdown still apply.
    """
    declared = SCHEMAS[name]
    stored = spark.read.format(fmt).load(path).schema
    _check_columns(name, stored, declared)
    return spark.read.format(fmt).schema(declared).load(path)


def read_catalog_table(spark: SparkSession, table: str, name: str) -> DataFrame:
    """Load a catalog table holding input ``name``, checked against its declaration."""
    df = spark.table(table)
    declared = SCHEMAS[name]
    _check_columns(name, df.schema, declared)
    return df.select(*declared.fieldNames())


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    name: str,
    lower_id: int,
    upper_id: int,
    num_partitions: int,
    properties: dict[str, str] | None = None,
    partition_column: str = "auction_id",
) -> DataFrame:
    """Load a database table in ``num_partitions`` parallel ranges of ``auction_id``.

    Each range becomes one query with its own connection; the bounds only
    decide the stride, so rows outside them still arrive.  Types are checked
    and, where the database widens them, cast back to the declaration.
    """
    declared = SCHEMAS[name]
    df = spark.read.jdbc(
        url,
        table,
        column=partition_column,
        lowerBound=lower_id,
        upperBound=upper_id,
        numPartitions=num_partitions,
        properties=dict(properties or {}),
    )
    lowered = {c.lower(): c for c in df.columns}
    missing = [f.name for f in declared.fields if f.name.lower() not in lowered]
    if missing:
        raise SchemaMismatch(f"{name}: declared columns {missing} are missing from {table}")
    return df.select(*[F.col(lowered[f.name.lower()]).cast(f.dataType).alias(f.name) for f in declared.fields])


@dataclass
class AuctionTables:
    """The inputs of the feature jobs, loaded lazily from one folder of Parquet tables.

    ``base`` holds one ``<name>.parquet`` per table.  Tables can also be given
    directly, for instance from a catalog or a database read.
    """

    spark: SparkSession
    base: str | None = None
    fmt: str = "parquet"
    given: dict[str, DataFrame] = field(default_factory=dict)

    def table(self, name: str) -> DataFrame:
        if name not in self.given:
            if self.base is None:
                raise KeyError(f"table {name!r} was not given and no base folder is set")
            path = f"{self.base.rstrip('/')}/{name}.{self.fmt}"
            self.given[name] = read_table(self.spark, path, name, self.fmt)
        return self.given[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return self.table(name)
        raise AttributeError(name)

    def with_table(self, name: str, df: DataFrame) -> "AuctionTables":
        """A copy of these inputs with one table replaced."""
        given = dict(self.given)
        given[name] = df
        return AuctionTables(self.spark, self.base, self.fmt, given)
