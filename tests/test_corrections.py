"""Row numbering, yearly rates, report labels and time spent in statuses."""

from datetime import datetime
from quotelens.operators.history import status_durations
from quotelens.plans import jobs
from quotelens.sources.model import QuoteModel


def test_attribute_rows_are_joined_without_a_sort(spark, model_dir):
    m = QuoteModel(spark, model_dir)
    plan = jobs._attributes_of(m, m.quote_items.select("unit", "item_id"))._jdf.queryExecution().executedPlan().toString()
    assert "ShuffledHashJoin" in plan and "Sort" not in plan


def test_status_durations(spark):
    at = lambda day: datetime(2024, 1, day)
    rows = [("PL", 1, 7, "1", 5, at(1), at(1)), ("PL", 2, 7, "1", 8, at(3), at(9)), ("PL", 2, 7, "1", 8, at(3), at(9)),
            ("PL", 3, 7, "1", 5, at(4), at(4)), ("PL", 4, 7, "2", 5, at(4), at(4))]
    history = spark.createDataFrame(rows, "unit string, event_id long, family_no long, version string, status_id long, "
                                          "changed_at timestamp_ntz, loaded_at timestamp_ntz")
    got = {(r.version, r.status_id): (r.seconds, r.running_since) for r in status_durations(history).collect()}
    day = 86400.0
    assert got == {("1", 5): (2 * day, at(4)), ("1", 8): (day, None), ("2", 5): (0.0, at(4))}


def test_a_report_shows_its_own_labels(spark, model_dir):
    labels = jobs.report_labels_job(spark, model_dir).where("attr_code = 'result_reve'").select("label").distinct()
    assert [r.label for r in labels.collect()] == ["Recurring revenue"]


def test_renewal_months_are_whole_quotients(spark, model_dir):
    months = jobs.renewal_months_by_revenue_job(spark, model_dir)
    assert months.count() == months.select("unit", "quote_id").distinct().count()
    assert months.where("months < 0 or months is null").count() == 0
