"""Register-wide views on hand-made quotes."""

import glob

from builders import base_header, ts, write_model

from quotelens.plans import jobs, portfolio
from quotelens.sources.model import QuoteModel


def event(event_id, status, at, version="1"):
    return dict(event_id=event_id, unit="PL", family_no=10, version=version, status_id=status, changed_at=at, loaded_at=at)


def test_funnel_ignores_repeated_events_and_takes_the_exact_median(spark):
    quotes = [base_header(quote_id=i, version=str(i), created=ts(2020, 3, i))[0] for i in (1, 2, 3)]
    history = [event(1, 15, ts(2020, 3, 2), "1"), event(1, 15, ts(2020, 3, 2), "1"), event(2, 15, ts(2020, 3, 9), "1"),
               event(3, 15, ts(2020, 3, 4, 12), "2"), event(4, 8, ts(2020, 3, 5), "3")]
    model = QuoteModel(spark, write_model(spark, dict(quotes=quotes, status_history=history)))
    row = portfolio.quote_funnel(model).collect()[0]
    assert (row.quotes, row.sent, row.approved, row.accepted, row.median_days) == (3, 1, 2, 0, 1.75)


def test_rows_without_a_target_are_set_aside(spark, tmp_path):
    quote, codes, people = base_header(opportunity_no="NONE ")
    items = [dict(item_id=1, unit="PL", quote_id=1, product_id=7, position=1),
             dict(item_id=2, unit="PL", quote_id=9, product_id=7, position=1)]
    model = QuoteModel(spark, write_model(spark, dict(quotes=[quote], quote_codes=codes, salespeople=people, quote_items=items)))
    got = {r.reference: (r.checked, r.missing) for r in portfolio.broken_references(model, str(tmp_path / "b")).collect()}
    assert got["quote_items.quote_id"] == (2, 1) and got["quote_items.product_id"] == (2, 2)
    assert got["quotes.opportunity_no"] == (1, 1) and got["quotes.status_id"] == (1, 0)
    assert glob.glob(str(tmp_path / "b" / "rows" / "*.parquet"))
    rows = spark.read.parquet(str(tmp_path / "b" / "rows"))
    assert rows.count() == sum(missing for _, missing in got.values())
    keys = spark.read.parquet(str(tmp_path / "b" / "keys"))
    assert keys.where("missing = (key is null)").isEmpty(), "only keys without a target are written"
    assert '"item_id":2' in rows.where("reference = 'quote_items.quote_id'").collect()[0].row


def test_stricter_and_looser_thresholds(spark, model_dir):
    """At 100 percent the levels are today's; other percentages move quotes as the ladder says."""
    from collections import Counter
    today = jobs.renewal_approvals_job(spark, model_dir).collect()
    model = QuoteModel(spark, model_dir)
    renewed = {(r.unit, r.quote_id) for r in model.quote_items.where("renewal = 'T'").select("unit", "quote_id").collect()}
    found = portfolio.threshold_what_if(model, percents=(0, 100, 1_000_000)).collect()
    counts = {p: Counter({(r.unit, r.level): r.quotes for r in found if r.percent == p}) for p in (0, 100, 1_000_000)}
    assert counts[100] == Counter((r.unit, r.level) for r in today if (r.unit, r.quote_id) in renewed)
    per_unit = lambda c: {u: sum(n for (unit, _), n in c.items() if unit == u) for u, _ in c}
    assert per_unit(counts[0]) == per_unit(counts[100]) == per_unit(counts[1_000_000])
    # No cut reaches thresholds ten thousand times as high, and any cut exceeds thresholds of zero.
    assert {level for _, level in counts[1_000_000]} <= {None, "LoA0"}
    assert {level for _, level in counts[0]} <= {None, "LoA0", "LoA4"}
