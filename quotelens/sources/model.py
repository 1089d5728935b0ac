"""Scans of the quote model.

A model directory holds one Parquet dataset per table (``<dir>/<table>.parquet``,
a file or a folder, optionally partitioned by ``unit``).  ``unit_scan`` keeps a
list of units with a predicate that reaches the Parquet reader (and prunes
partitions when the data is laid out by unit); ``shared_scan`` reads master
data of the home unit whatever unit is reported.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quotelens.sources.schemas import FIXED_SIZE_TABLES, SCHEMAS, SHARED_TABLES

UNITS = ("PL", "HU", "RO", "SK", "IS")
HOME_UNIT = "PL"

# How ``sources.layout`` stores tables: the folder columns it adds, which readers never see,
# and the column metadata that holds the number of buckets.
CREATED_MONTH, BUCKETED, BUCKETS = "created_month", "bucketed", "buckets"
ITEM_COLUMNS = ("unit", "item_id")


def table_path(model_dir: str, table: str) -> str:
    return os.path.join(model_dir, f"{table}.parquet")


# Stored types that read as a declared one without loss.
READS_AS = {("timestamp", "timestamp_ntz"), ("int", "bigint"), ("smallint", "int"), ("float", "double")}


def check_columns(stored: StructType, declared: StructType, path: str) -> None:
    """Raise a ValueError naming every declared column that ``path`` lacks or stores under another type.

    Spark itself would read a missing column as NULL.
    """
    types = {f.name: f.dataType.simpleString() for f in stored}
    wrong = [f"{f.name} is {types.get(f.name, 'missing')}, not {f.dataType.simpleString()}" for f in declared
             if types.get(f.name) != f.dataType.simpleString() and (types.get(f.name), f.dataType.simpleString()) not in READS_AS]
    if wrong:
        raise ValueError(f"{path}: {'; '.join(wrong)}")


def month_number(moment: Column) -> Column:
    """Year and month as one number, such as 202403."""
    return F.year(moment) * 100 + F.month(moment)


def bucket_table_name(path: str) -> str:
    """Name in the session's catalog of the bucketed attribute rows under ``path``."""
    return f"item_attributes_{hashlib.md5(path.encode()).hexdigest()}"


def _stored_rows(spark: SparkSession, model_dir: str, table: str) -> DataFrame:
    """A table under its declared schema, with the folder columns of its layout if it has any."""
    schema = SCHEMAS[table]
    path = table_path(model_dir, table)
    stored = spark.read.parquet(path).schema
    check_columns(stored, schema, path)
    folders = [f for f in stored if f.name in (CREATED_MONTH, BUCKETED)]
    return spark.read.schema(StructType([*schema, *folders])).parquet(path)


def read_table(spark: SparkSession, model_dir: str, table: str) -> DataFrame:
    """Read one table of the model under its declared schema.

    Fixed-size lookup tables are read into a single partition: every window,
    aggregate and join among them then runs inside one task without a
    shuffle, and the result is broadcast to the large tables.
    """
    df = _stored_rows(spark, model_dir, table).drop(CREATED_MONTH, BUCKETED)
    return df.coalesce(1) if table in FIXED_SIZE_TABLES else df


def _of_units(df: DataFrame, table: str, units: Iterable[str] | None) -> DataFrame:
    if units is None or table in SHARED_TABLES:
        return df
    units = list(units)
    if not units:
        return df.where(F.lit(False))
    return df.where(F.col("unit").isin(units))


def unit_scan(spark: SparkSession, model_dir: str, table: str,
              units: Iterable[str] | None = None) -> DataFrame:
    """Rows of ``table`` for the listed units (exact codes); ``None`` keeps all."""
    return _of_units(read_table(spark, model_dir, table), table, units)


def shared_scan(spark: SparkSession, model_dir: str, table: str,
                home_unit: str = HOME_UNIT) -> DataFrame:
    """Master data of the home unit, without its ``unit`` column."""
    df = read_table(spark, model_dir, table)
    if table in SHARED_TABLES:
        return df
    return df.where(F.col("unit") == F.lit(home_unit)).drop("unit")


# Largest planned size of the tables a lookup side is derived from for
# ``dimension`` to mark that side for broadcast.
BROADCAST_LIMIT_BYTES = 256 * 1024 * 1024


def estimated_bytes(df: DataFrame) -> int | None:
    """The optimizer's size estimate of ``df`` (from file sizes and column
    widths; no job runs), or None when the plan carries none."""
    try:
        return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
    except Exception:
        return None


def input_bytes(df: DataFrame) -> int | None:
    """Size of the tables ``df`` reads (the leaves of its analyzed plan, as
    listed files), or None when a leaf carries no estimate.

    Unlike ``estimated_bytes`` this does not multiply the sides of joins, so
    it stays a bound for lookups that join small tables among themselves and
    reduce the result again.  The analyzed plan already exists once the
    DataFrame does, so the check runs no optimizer pass and no job.
    """
    try:
        leaves = df._jdf.queryExecution().analyzed().collectLeaves()
        return sum(int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size()))
    except Exception:
        return None


def dimension(df: DataFrame, limit: int = BROADCAST_LIMIT_BYTES) -> DataFrame:
    """Mark a lookup side for broadcast when the tables it reads are known to
    total at most ``limit`` bytes.

    Lookup sides are derived from the fixed-size tables by filters,
    aggregates, windows and joins whose output is at most linear in their
    input, so the size of those tables bounds the broadcast.  Beyond the
    limit (or without an estimate) the side is left unmarked: the join is
    then planned as a shuffle join, and adaptive execution still broadcasts
    it if the size measured at run time is small.
    """
    size = input_bytes(df)
    if size is not None and size <= limit:
        return F.broadcast(df)
    return df


class QuoteModel:
    """The tables of one model directory, optionally limited to some units."""

    def __init__(self, spark: SparkSession, model_dir: str,
                 units: Iterable[str] | None = None):
        self.spark = spark
        self.model_dir = model_dir
        self.units = list(units) if units is not None else None
        self._cache: dict[str, DataFrame] = {}
        self._whole: dict[str, DataFrame] = {}

    def table(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = unit_scan(self.spark, self.model_dir, name, self.units)
        return self._cache[name]

    def all_units(self, name: str) -> DataFrame:
        """A table read for every unit; lookups such as rate tables of the
        home unit need rows outside the reported units."""
        if self.units is None:
            return self.table(name)
        if name not in self._whole:
            self._whole[name] = read_table(self.spark, self.model_dir, name)
        return self._whole[name]

    def quotes_of_months(self, start: date | None, end: date | None) -> DataFrame:
        """Quotes, without those of months before ``start`` or after ``end`` if the table is stored by month.

        Only the files of those months are opened. A report's exact window still has to be applied.
        """
        rows = _stored_rows(self.spark, self.model_dir, "quotes")
        if CREATED_MONTH not in rows.columns:
            return self.quotes
        for day, within in ((start, F.col(CREATED_MONTH).__ge__), (end, F.col(CREATED_MONTH).__le__)):
            if day is not None:
                rows = rows.where(within(day.year * 100 + day.month))
        return _of_units(rows.drop(CREATED_MONTH), "quotes", self.units)

    def attribute_parts(self) -> list[DataFrame]:
        """``item_attributes`` in parts that have no item in common.

        Stored in buckets by item, it has two: the buckets, whose rows stay where they are when grouped by item
        or joined to items, and the items too large for a bucket. Otherwise it is one part.
        """
        path = table_path(self.model_dir, "item_attributes")
        stored = self.spark.read.parquet(path).schema
        if BUCKETED not in stored.fieldNames():
            return [self.item_attributes]
        table, schema = bucket_table_name(path), SCHEMAS["item_attributes"]
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema)
        # The files know their buckets, but Spark uses them only for tables in its catalog.
        self.spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({columns}) USING parquet CLUSTERED BY ({', '.join(ITEM_COLUMNS)}) "
                       f"INTO {stored['item_id'].metadata[BUCKETS]} BUCKETS LOCATION '{path}/{BUCKETED}=true'")
        large = _stored_rows(self.spark, self.model_dir, "item_attributes").where(~F.col(BUCKETED)).drop(BUCKETED)
        return [_of_units(rows, "item_attributes", self.units) for rows in (self.spark.table(table), large)]

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return self.table(name)
        raise AttributeError(name)
