"""Status events and quote exports as continuously merged tables.

* ``merge_status_history``: a clean event table keyed by (unit, event_id);
  identical re-deliveries collapse, a differing re-delivery with a later
  ``loaded_at`` (then ``changed_at``) wins.  Nothing is dropped for lateness.
* ``merge_quote_snapshots``: the current state of each quote keyed by
  (unit, quote_id): the export with the latest ``modified_at`` (NULL oldest).
* ``stream_status_milestones``: first approval and acceptance per version,
  kept up to date; a late event can still lower a milestone.
* ``stream_current_status``: the status of each version's latest event by
  event time, and the number of distinct events seen.

The aggregating streams keep their state in the checkpoint (no watermark: a
late event must still count, so state is kept per version for good).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampNTZType

from quotelens.functions.labels import STATUS_ACCEPTED, STATUS_APPROVED
from quotelens.sources.schemas import SCHEMAS
from quotelens.streaming.merge import read_increments, read_keyed, reduce_latest, run_merge, stream_table, write_keyed

EVENT_KEY = ["unit", "event_id"]
QUOTE_KEY = ["unit", "quote_id"]
VERSION_KEY = ["unit", "family_no", "version"]


def _latest_event(events: DataFrame) -> DataFrame:
    return reduce_latest(events, EVENT_KEY, [F.col("loaded_at"), F.col("changed_at")])


def _latest_snapshot(quotes: DataFrame) -> DataFrame:
    return reduce_latest(quotes, QUOTE_KEY, [F.col("modified_at").isNotNull(), F.col("modified_at")])


def _paths(work_dir: str) -> tuple[str, str]:
    return os.path.join(work_dir, "table"), os.path.join(work_dir, "checkpoint")


def merge_status_history(spark: SparkSession, source: str, work_dir: str,
                         files_per_batch: int | None = None) -> DataFrame:
    """Merge every available status-event file into the table under ``work_dir``."""
    schema = SCHEMAS["status_history"]
    target, checkpoint = _paths(work_dir)
    stream = stream_table(spark, source, schema, files_per_batch)
    run_merge(stream, target, checkpoint, _latest_event)
    return write_keyed(spark, target, schema, _latest_event)


def read_status_history(spark: SparkSession, work_dir: str) -> DataFrame:
    return read_keyed(spark, _paths(work_dir)[0], SCHEMAS["status_history"])


def merge_quote_snapshots(spark: SparkSession, source: str, work_dir: str,
                          files_per_batch: int | None = None) -> DataFrame:
    """Upsert every available quote export into the table under ``work_dir``."""
    schema = SCHEMAS["quotes"]
    target, checkpoint = _paths(work_dir)
    stream = stream_table(spark, source, schema, files_per_batch)
    run_merge(stream, target, checkpoint, _latest_snapshot)
    return write_keyed(spark, target, schema, _latest_snapshot)


def read_quote_snapshots(spark: SparkSession, work_dir: str) -> DataFrame:
    return read_keyed(spark, _paths(work_dir)[0], SCHEMAS["quotes"])


MILESTONE_SCHEMA = StructType([
    StructField("unit", StringType()), StructField("family_no", LongType()),
    StructField("version", StringType()), StructField("approved", TimestampNTZType()),
    StructField("accepted", TimestampNTZType())])
CURRENT_STATUS_SCHEMA = StructType([
    StructField("unit", StringType()), StructField("family_no", LongType()),
    StructField("version", StringType()), StructField("status_id", LongType()),
    StructField("since", TimestampNTZType()), StructField("events", LongType())])


def _first(status: int):
    return F.min(F.when(F.col("status_id") == F.lit(status), F.col("changed_at")))


def stream_status_milestones(spark: SparkSession, source: str, work_dir: str,
                             files_per_batch: int | None = None) -> DataFrame:
    """Keep first approval / acceptance per version up to date."""
    target, checkpoint = _paths(work_dir)
    events = stream_table(spark, source, SCHEMAS["status_history"], files_per_batch)
    milestones = (events.groupBy(*VERSION_KEY)
                  .agg(_first(STATUS_APPROVED).alias("approved"),
                       _first(STATUS_ACCEPTED).alias("accepted")))
    run_merge(milestones, target, checkpoint, lambda b: b, output_mode="update")
    return read_status_milestones(spark, work_dir)


def read_status_milestones(spark: SparkSession, work_dir: str) -> DataFrame:
    target, _ = _paths(work_dir)
    inc = read_increments(spark, target, MILESTONE_SCHEMA)
    return inc.groupBy(*VERSION_KEY).agg(F.min("approved").alias("approved"),
                                         F.min("accepted").alias("accepted"))


def stream_current_status(spark: SparkSession, source: str, work_dir: str,
                          files_per_batch: int | None = None) -> DataFrame:
    """Keep each version's current status (latest event time, then highest
    event id) and its number of distinct events up to date."""
    target, checkpoint = _paths(work_dir)
    events = (stream_table(spark, source, SCHEMAS["status_history"], files_per_batch)
              .dropDuplicates(EVENT_KEY))
    current = (events.groupBy(*VERSION_KEY)
               .agg(F.max_by("status_id", F.struct("changed_at", "event_id")).alias("status_id"),
                    F.max("changed_at").alias("since"),
                    F.count(F.lit(1)).alias("events")))
    run_merge(current, target, checkpoint, lambda b: b, output_mode="update")
    return read_current_status(spark, work_dir)


def read_current_status(spark: SparkSession, work_dir: str) -> DataFrame:
    """The latest emitted state of each version."""
    target, _ = _paths(work_dir)
    inc = read_increments(spark, target, CURRENT_STATUS_SCHEMA)
    latest = inc.groupBy(*VERSION_KEY).agg(
        F.max_by(F.struct("status_id", "since", "events"), F.struct("_batch", "events")).alias("s"))
    return latest.select(*VERSION_KEY, "s.status_id", "s.since", "s.events")
