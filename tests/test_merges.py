"""Merged tables over several deliveries: restarts, repeats and late rows.

All rows are made up for these tests.
"""

from datetime import datetime

from quotelens.sources.schemas import SCHEMAS
from quotelens.streaming import status_events as se
from quotelens.streaming.merge import newest_version


def at(day: int) -> datetime:
    return datetime(2024, 1, day)


def deliver(spark, folder: str, table: str, rows: list[dict]) -> None:
    schema = SCHEMAS[table]
    full = [tuple(row.get(name) for name in schema.fieldNames()) for row in rows]
    spark.createDataFrame(full, schema).coalesce(1).write.mode("append").parquet(folder)


def event(number: int, status: int, changed: int, loaded: int) -> dict:
    return {"event_id": number, "unit": "PL", "family_no": 7, "version": "1", "status_id": status,
            "changed_at": at(changed), "loaded_at": at(loaded)}


def test_status_events_keep_one_row_per_key(spark, tmp_path):
    source, work = str(tmp_path / "in"), str(tmp_path / "work")
    deliver(spark, source, "status_history", [event(1, 5, 2, 2), event(1, 5, 2, 2), event(2, 8, 4, 4)])
    assert se.merge_status_history(spark, source, work).count() == 2
    version = newest_version(spark, f"{work}/table")
    assert se.merge_status_history(spark, source, work).count() == 2
    assert newest_version(spark, f"{work}/table") == version  # nothing new, nothing written

    # A repeat, a correction, an outdated copy and a late event arrive after a restart.
    deliver(spark, source, "status_history", [event(1, 5, 2, 2), event(2, 9, 4, 6), event(3, 5, 1, 7)])
    deliver(spark, source, "status_history", [event(2, 7, 4, 5)])
    merged = se.merge_status_history(spark, source, work, files_per_batch=1)
    assert sorted((r.event_id, r.status_id) for r in merged.collect()) == [(1, 5), (2, 9), (3, 5)]
    assert spark.read.parquet(newest_version(spark, f"{work}/table")).count() == 3
    assert se.read_status_history(spark, work).exceptAll(merged).count() == 0


def test_quote_exports_keep_the_latest_state(spark, tmp_path):
    source, work = str(tmp_path / "in"), str(tmp_path / "work")
    quote = lambda number, day, text: {"quote_id": number, "unit": "PL", "comment": text, "modified_at": day and at(day)}
    deliver(spark, source, "quotes", [quote(1, 3, "third"), quote(2, None, "undated")])
    se.merge_quote_snapshots(spark, source, work)
    deliver(spark, source, "quotes", [quote(1, 2, "second"), quote(2, 1, "dated")])
    merged = se.merge_quote_snapshots(spark, source, work)
    assert sorted((r.quote_id, r.comment) for r in merged.collect()) == [(1, "third"), (2, "dated")]


def test_a_delivery_without_rows_gives_an_empty_table(spark, tmp_path):
    source, work = str(tmp_path / "in"), str(tmp_path / "work")
    deliver(spark, source, "status_history", [])
    assert se.merge_status_history(spark, source, work).count() == 0


def test_late_events_reach_milestones_and_current_status(spark, tmp_path):
    source = str(tmp_path / "in")
    deliver(spark, source, "status_history", [event(1, 5, 2, 2), event(2, 8, 6, 6)])
    se.stream_current_status(spark, source, str(tmp_path / "current"))
    se.stream_status_milestones(spark, source, str(tmp_path / "milestones"))
    deliver(spark, source, "status_history", [event(2, 8, 6, 6), event(3, 5, 1, 7)])
    current = se.stream_current_status(spark, source, str(tmp_path / "current")).collect()
    assert [(r.status_id, r.since, r.events) for r in current] == [(8, at(6), 3)]
    assert se.stream_status_milestones(spark, source, str(tmp_path / "milestones")).count() == 1
