"""Status-history milestones and status-window gates.

Status events are keyed by (unit, family_no, version), not by quote id.
Events may be delivered twice, arrive late or belong to deleted versions;
``min`` over a conditional column is insensitive to all of that, and Spark
computes it with a map-side partial aggregate before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotelens.functions.labels import STATUS_ACCEPTED, STATUS_APPROVED, STATUS_SENT_FOR_APPROVAL
from quotelens.operators.filters import day_window

VERSION_KEY = ["unit", "family_no", "version"]


def first_time_in(status: int):
    return F.min(F.when(F.col("status_id") == F.lit(status), F.col("changed_at")))


def status_milestones(history: DataFrame) -> DataFrame:
    """First approval (15) and first acceptance (5) per (unit, family_no, version)."""
    return (history.groupBy(*VERSION_KEY)
            .agg(first_time_in(STATUS_APPROVED).alias("approved"),
                 first_time_in(STATUS_ACCEPTED).alias("accepted")))


def family_milestone(quotes: DataFrame, history: DataFrame) -> DataFrame:
    """Add ``approval_filter``: first time any version of the family was sent
    for approval (8); versions without history of their own get it too."""
    firsts = (history.where(F.col("status_id") == F.lit(STATUS_SENT_FOR_APPROVAL))
              .groupBy("unit", "family_no")
              .agg(F.min("changed_at").alias("approval_filter")))
    return quotes.join(firsts, ["unit", "family_no"], "left")


def with_milestones(quotes: DataFrame, history: DataFrame) -> DataFrame:
    """Add ``approved`` and ``accepted`` (first times) to each quote."""
    return quotes.join(status_milestones(history), VERSION_KEY, "left")


def approved_between(quotes_with_approved: DataFrame, start: datetime | None = None,
                     end: datetime | None = None) -> DataFrame:
    """Keep quotes whose first approval lies in the optional day window.

    Must run after the milestone aggregate: filtering events first would move
    the first approval.
    """
    return quotes_with_approved.where(day_window(F.col("approved"), start, end))


def entered_status(quotes: DataFrame, history: DataFrame, statuses: Sequence[int] = (0,),
                   start: datetime | None = None, end: datetime | None = None) -> DataFrame:
    """Keep quotes whose version entered a listed status inside the window.

    Only applies when both dates are set; the current status plays no part.
    """
    if start is None or end is None:
        return quotes
    hits = (history.where(F.col("status_id").isin([int(s) for s in statuses])
                          & day_window(F.col("changed_at"), start, end))
            .select(*VERSION_KEY).distinct())
    return quotes.join(hits, VERSION_KEY, "left_semi")


def status_durations(history: DataFrame) -> DataFrame:
    """Time each quote version spent in each status.

    Each event starts a stay that lasts until the version's next event; the last stay is
    still running and counts as ``running_since``. Repeated and late deliveries change nothing.
    """
    stay = Window.partitionBy(*VERSION_KEY).orderBy("changed_at", "event_id")
    stays = (history.dropDuplicates(["unit", "event_id"])
             .withColumn("_until", F.lead("changed_at").over(stay)))
    micros = F.expr("timestampdiff(MICROSECOND, changed_at, _until)")
    return stays.groupBy(*VERSION_KEY, "status_id").agg(
        (F.coalesce(F.sum(micros), F.lit(0)) / F.lit(1e6)).alias("seconds"),
        F.max(F.when(F.col("_until").isNull(), F.col("changed_at"))).alias("running_since"))
