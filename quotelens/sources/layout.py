"""Storage of the growing tables in the order in which reports read them.

``store_model`` copies a model into a new folder. There, quotes lie in one folder per
month of creation, so a month's report opens that month's files only. Attribute rows lie
in buckets by item, so grouping them by item or joining them to items moves none of them.

A bucket is read by one task, which an item with very many rows would overload. Items with
more than a quarter of an average bucket's rows are therefore kept apart, outside the buckets,
where Spark splits them over tasks as usual. There are fewer than four such items per bucket.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelens.sources.model import (BUCKETED, BUCKETS, CREATED_MONTH, ITEM_COLUMNS, bucket_table_name,
                                     month_number, read_table, table_path)
from quotelens.sources.schemas import SCHEMAS

# A bucket is one task's share, so the number of buckets follows the number of rows. The size of
# the files says little: rows can take twenty times as much once they are read.
BUCKET_ROWS = 2_000_000


def bucket_count(spark: SparkSession, rows: int) -> int:
    """Buckets of about ``BUCKET_ROWS`` each, and at least one per core."""
    return max(spark.sparkContext.defaultParallelism, rows // BUCKET_ROWS)


def store_quotes(quotes: DataFrame, path: str) -> None:
    """Write quotes to a new folder ``path``, by month of creation; those without a date share a folder."""
    rows = quotes.withColumn(CREATED_MONTH, month_number(F.col("created_at")))
    # Ranges give each month few files, and a large month several tasks.
    rows.repartitionByRange(CREATED_MONTH, "unit", "quote_id").write.partitionBy(CREATED_MONTH).parquet(path)


def store_attributes(attrs: DataFrame, path: str, buckets: int | None = None) -> None:
    """Write attribute rows to a new folder ``path``, in buckets by item (see ``bucket_count``).

    Items with more than a quarter of an average bucket's rows, and rows without an item, go into a part without buckets.
    """
    rows = attrs.count()
    buckets = buckets or bucket_count(attrs.sparkSession, rows)
    limit = rows / buckets / 4
    large = (attrs.groupBy(*ITEM_COLUMNS).count().where(F.col("count") > limit)
             .select(*ITEM_COLUMNS, F.lit(True).alias("_large")))
    # Fewer than four items per bucket can exceed the limit, so this side is small whatever the input.
    marked = attrs.join(F.broadcast(large), list(ITEM_COLUMNS), "left")
    apart = F.coalesce("_large", F.col("item_id").isNull() | F.col("unit").isNull())
    columns = [F.col(c).alias(c, metadata={BUCKETS: buckets}) if c == "item_id" else F.col(c) for c in attrs.columns]
    marked.where(apart).select(*columns).write.parquet(f"{path}/{BUCKETED}=false")
    (marked.where(~apart).select(*columns).repartition(buckets, *ITEM_COLUMNS)
     .write.format("parquet").bucketBy(buckets, *ITEM_COLUMNS).option("path", f"{path}/{BUCKETED}=true")
     .saveAsTable(bucket_table_name(path)))


def store_model(spark: SparkSession, model_dir: str, target: str, buckets: int | None = None) -> None:
    """Copy every table of ``model_dir`` into the new folder ``target``, laid out for reports."""
    for table in SCHEMAS:
        rows, path = read_table(spark, model_dir, table), table_path(target, table)
        if table == "quotes":
            store_quotes(rows, path)
        elif table == "item_attributes":
            store_attributes(rows, path, buckets)
        else:
            rows.write.parquet(path)
