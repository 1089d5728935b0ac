"""Tables stored by month and by item: same results, fewer files and no shuffle of attribute rows."""

import os
import tempfile
from datetime import date, datetime

import pytest
from builders import frame
from compare import diff, rows_of
from conftest import data_dir

from quotelens.plans import jobs
from quotelens.sources.layout import bucket_count, store_attributes, store_model
from quotelens.sources.model import QuoteModel


@pytest.fixture(scope="module")
def folders(spark):
    given = os.path.join(data_dir(), "sf0.001")
    stored = os.path.join(tempfile.mkdtemp(prefix="run-"), "model")
    store_model(spark, given, stored, buckets=16)
    return given, stored


def same(one, other):
    return diff(rows_of(one.collect()), rows_of(other.collect())) == []


def test_all_rows_are_stored(spark, folders):
    given, stored = (QuoteModel(spark, folder) for folder in folders)
    for table in ("quotes", "item_attributes"):
        a, b = given.table(table), stored.table(table)
        assert a.columns == b.columns and a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()
    buckets, large = stored.attribute_parts()
    assert buckets.unionByName(large).exceptAll(given.item_attributes).isEmpty()
    assert buckets.count() + large.count() == given.item_attributes.count() and large.count() > 0


def steps_above(plan: str, scan: str) -> list[str]:
    """The plan lines from the scan up to its root."""
    lines = plan.splitlines()
    at = next(i for i, line in enumerate(lines) if scan in line)
    depth = lambda line: len(line) - len(line.lstrip(" :+-"))
    path = [lines[at]]
    for line in reversed(lines[:at]):
        if depth(line) < depth(path[-1]):
            path.append(line)
    return path


def test_attribute_rows_are_not_shuffled(spark, folders):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for job, done in ((jobs.render_value_job, "SortMergeJoin"), (jobs.collapse_quote_job, "Aggregate")):
            plan = job(spark, folders[1])._jdf.queryExecution().executedPlan().toString()
            path = steps_above(plan, "Bucketed: true")
            reached = next(i for i, line in enumerate(path) if done in line)
            assert not any("Exchange" in line for line in path[:reached + 2]), "\n".join(path)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_buckets_follow_the_number_of_rows(spark):
    assert bucket_count(spark, 600_000_000) == 300
    assert bucket_count(spark, 1_000) == spark.sparkContext.defaultParallelism


def test_missing_items_and_dates(spark):
    folder = tempfile.mkdtemp(prefix="run-")
    rows = [dict(attr_id=i, item_id=item, unit="PL") for i, item in enumerate([None, None, None, 1, 1, 1, 1, 1, 4, 4, 4, 2, 3])]
    rows.append(dict(attr_id=99, item_id=5))
    for name, some in (("some", rows), ("none", [])):
        store_attributes(frame(spark, "item_attributes", some), f"{folder}/{name}/item_attributes.parquet", buckets=2)
        parts = QuoteModel(spark, f"{folder}/{name}").attribute_parts()
        found = [sorted(r.attr_id for r in part.collect()) for part in parts]
        assert found == ([[11, 12], [0, 1, 2, 3, 4, 5, 6, 7, 8, 9, 10, 99]] if some else [[], []])


def test_quotes_without_a_date_are_kept(spark):
    from quotelens.sources.layout import store_quotes
    folder = tempfile.mkdtemp(prefix="run-")
    store_quotes(frame(spark, "quotes", [dict(quote_id=1, unit="PL"), dict(quote_id=2, unit="PL", created_at=datetime(2024, 3, 31, 23))]),
                 f"{folder}/quotes.parquet")
    model = QuoteModel(spark, folder)
    assert model.quotes.count() == 2
    assert [r.quote_id for r in model.quotes_of_months(date(2024, 3, 1), None).collect()] == [2]
    assert model.quotes_of_months(None, date(2024, 2, 29)).count() == 0
