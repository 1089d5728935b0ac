"""Incremental, restartable merges of arriving exports.

Status events and quote exports arrive as files.  A Structured Streaming
query reads them in arrival order; each micro-batch is reduced to one row
per key and appended to the target folder under its own batch and attempt
sub-folder (nothing is ever overwritten or deleted).  The checkpoint records
which files were merged, so a restart resumes after the last committed batch
and a re-run over merged files adds nothing new.

After the stream has caught up, ``write_keyed`` folds the new increments into
the last keyed version of the table and writes the result, one row per key, as
the next version.  Readers take the newest complete version, so no read has to
group old increments again.  The per-key rule is deterministic and idempotent
(reducing a row with itself gives that row), so a replayed batch or a second
delivery of the same rows cannot change the table's content.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def reduce_latest(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per key: the row that sorts last by ``order``, then by all its
    other columns (so ties between differing rows resolve the same way every
    time).  Map-side partial aggregation keeps a hot key cheap."""
    keys = list(keys)
    others = [c for c in df.columns if c not in keys]
    ranked = F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order)],
                      *[F.col(c).alias(f"_c_{c}") for c in others])
    best = df.groupBy(*keys).agg(F.max(ranked).alias("_best"))
    return best.select(*keys, *[F.col(f"_best._c_{c}").alias(c) for c in others])


def write_increment(batch: DataFrame, target: str, batch_id: int) -> str:
    """Append one reduced micro-batch, tagged with its batch number, under a
    fresh folder."""
    path = os.path.join(target, f"batch-{batch_id:012d}-{uuid.uuid4().hex}")
    batch.withColumn("_batch", F.lit(batch_id).cast("long")).write.mode("errorifexists").parquet(path)
    return path


def run_merge(stream: DataFrame, target: str, checkpoint: str,
              reduce: Callable[[DataFrame], DataFrame], output_mode: str = "append") -> None:
    """Run the streaming query until every available file is merged."""
    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        write_increment(reduce(batch), target, batch_id)

    query = (stream.writeStream
             .outputMode(output_mode)
             .foreachBatch(merge_batch)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()


def read_increments(spark: SparkSession, target: str, schema: StructType) -> DataFrame:
    """Every appended increment, with its ``_batch`` number."""
    full = StructType(list(schema.fields)).add("_batch", "long")
    return spark.read.schema(full).parquet(os.path.join(target, "batch-*"))


def newest_version(spark: SparkSession, target: str) -> str | None:
    """Folder of the newest complete keyed version, None before the first."""
    marks = spark._jvm.org.apache.hadoop.fs.Path(os.path.join(target, "keyed-*", "_SUCCESS"))
    found = marks.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(marks)
    return max((mark.getPath().getParent().toString() for mark in found or []), default=None)


def read_keyed(spark: SparkSession, target: str, schema: StructType) -> DataFrame:
    """The merged table as last written: one row per key."""
    version = newest_version(spark, target)
    if version is None:
        raise FileNotFoundError(f"no merged table under {target}")
    return spark.read.schema(schema).parquet(version)


def write_keyed(spark: SparkSession, target: str, schema: StructType,
                reduce: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Fold the increments since the last keyed version into a new one and return it."""
    version = newest_version(spark, target)
    merged_to = int(os.path.basename(version).split("-")[1]) if version else -1
    fresh = read_increments(spark, target, schema).where(F.col("_batch") > merged_to)
    last = fresh.agg(F.max("_batch")).first()[0]
    if last is not None or version is None:  # a first delivery without rows gives an empty table
        rows = fresh.drop("_batch")
        if version:
            rows = rows.unionByName(read_keyed(spark, target, schema))
        path = os.path.join(target, f"keyed-{last or 0:012d}-{uuid.uuid4().hex}")
        reduce(rows).select(*schema.fieldNames()).write.mode("errorifexists").parquet(path)
    return read_keyed(spark, target, schema)


def stream_table(spark: SparkSession, path: str, schema: StructType,
                 files_per_batch: int | None = None) -> DataFrame:
    """A streaming read of a Parquet dataset: a folder whose files arrive over
    time, or a single local file (read as its folder filtered to that name)."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if os.path.isfile(path):
        folder, name = os.path.split(path)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)
