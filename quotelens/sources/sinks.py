"""Report export and relational-database reads.

``export_report`` writes a report as files, one folder per business unit,
with the run's metadata (currency, time, user) on every row, and returns the
rows read back from what was written.  ``jdbc_scan`` reads a model table from
a relational database in parallel, range-partitioned on a numeric column.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelens.sources.schemas import SCHEMAS


def with_run_metadata(df: DataFrame, currency: str, generated_at: datetime,
                      generated_by: str) -> DataFrame:
    return df.withColumns({
        "currency": F.lit(currency).cast("string"),
        "generated_at": F.lit(generated_at).cast("timestamp_ntz"),
        "generated_by": F.lit(generated_by).cast("string"),
    })


def export_report(df: DataFrame, path: str, fmt: str = "parquet",
                  partition_by: str = "unit") -> DataFrame:
    """Write ``df`` under a new folder ``path`` partitioned by ``partition_by``
    and return the rows as written (same column order)."""
    columns = df.columns
    writer = df.write.mode("errorifexists").partitionBy(partition_by).format(fmt)
    if fmt == "csv":
        writer = writer.option("header", "true")
    writer.save(path)
    reader = df.sparkSession.read.format(fmt).schema(df.schema.__class__(
        [f for f in df.schema.fields if f.name != partition_by]
        + [f for f in df.schema.fields if f.name == partition_by]))
    if fmt == "csv":
        reader = reader.option("header", "true")
    return reader.load(path).select(*columns)


def export_in_order(df: DataFrame, order: Sequence[Column], path: str, fmt: str = "parquet") -> None:
    """Write ``df`` as files under a new folder ``path`` that give its rows in ``order`` when read by name.

    Each task sorts and writes one range of the order, so no task holds the whole report.
    """
    writer = df.orderBy(*order).write.mode("errorifexists").format(fmt)
    (writer.option("header", "true") if fmt == "csv" else writer).save(path)


def jdbc_scan(spark: SparkSession, url: str, table: str, partition_column: str,
              lower_bound: int, upper_bound: int, num_partitions: int,
              properties: dict[str, str] | None = None, model_table: str | None = None) -> DataFrame:
    """Read ``table`` over JDBC in ``num_partitions`` parallel range reads on
    ``partition_column``; columns are cast to the model's declared schema."""
    df = spark.read.jdbc(url, table, column=partition_column, lowerBound=lower_bound,
                         upperBound=upper_bound, numPartitions=num_partitions,
                         properties=properties or {})
    schema = SCHEMAS.get(model_table or table)
    if schema is None:
        return df
    lowered = {c.lower(): c for c in df.columns}
    return df.select(*[F.col(lowered[f.name.lower()]).cast(f.dataType).alias(f.name)
                       for f in schema.fields if f.name.lower() in lowered])
