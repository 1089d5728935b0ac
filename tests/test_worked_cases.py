"""Worked cases: small hand-built models with hand-computed answers."""

from datetime import date

import pytest
from builders import base_header, dictionary, frame, ts, write_model
from pyspark.sql import functions as F

from quotelens.functions.amounts import amount, is_valid_amount, normalize_discount
from quotelens.operators import attributes as attr
from quotelens.operators import filters as flt
from quotelens.operators import history as hist
from quotelens.operators import lookups as lk
from quotelens.plans import reports as rep
from quotelens.sources.model import QuoteModel


def by_key(rows, key):
    return {tuple(r[k] for k in key): r for r in rows}


# --- rates -------------------------------------------------------------------

def rate_model(spark):
    v1, r1 = dictionary(1, "com_exchange_rates", ["currency", "PL", "HU"], [["EUR", "4", None]],
                        valid_to=ts(2020, 6, 30))
    v2, r2 = dictionary(2, "com_exchange_rates", ["currency", "PL", "HU"], [["EUR", "5", "300"]],
                        valid_from=ts(2020, 6, 30))
    quotes = [dict(quote_id=1, unit="PL", created_at=ts(2020, 3, 1)),
              dict(quote_id=2, unit="PL", created_at=ts(2020, 6, 30)),
              dict(quote_id=3, unit="PL", created_at=ts(2019, 12, 31)),
              dict(quote_id=4, unit="HU", created_at=ts(2020, 3, 1)),
              dict(quote_id=5, unit="RO", created_at=ts(2020, 3, 1))]
    return (frame(spark, "quotes", quotes), frame(spark, "dictionaries", [v1, v2]),
            frame(spark, "dictionary_rows", r1 + r2))


def test_rates_as_of_creation(spark):
    quotes, dictionaries, rows = rate_model(spark)
    got = lk.fx_rate_as_of(quotes, dictionaries, rows, "EUR", "PL").collect()
    rates = {r.quote_id: r.rate for r in got}
    assert rates == {1: 0.25, 2: 0.2, 3: None, 4: 0.0, 5: 0.0}


def test_rate_spans_are_disjoint(spark):
    _, dictionaries, _ = rate_model(spark)
    spans = lk.one_rate_per_instant(dictionaries).orderBy("span_from").collect()
    assert [(s.span_from, s.span_to, s.dict_id) for s in spans] == [
        (ts(2020, 1, 1), ts(2020, 6, 30), 1), (ts(2020, 6, 30), None, 2)]


def test_overlapping_versions_pick_latest_start(spark):
    v1, _ = dictionary(1, "com_exchange_rates", ["currency"], [], valid_to=ts(2021, 1, 1))
    v2, _ = dictionary(2, "com_exchange_rates", ["currency"], [], valid_from=ts(2020, 6, 1),
                       valid_to=ts(2020, 7, 1))
    spans = lk.one_rate_per_instant(frame(spark, "dictionaries", [v1, v2])).orderBy("span_from").collect()
    micro = ts(2020, 7, 1, 0, 0, 0, 1)
    assert [(s.span_from, s.span_to, s.dict_id) for s in spans] == [
        (ts(2020, 1, 1), ts(2020, 6, 1), 1), (ts(2020, 6, 1), micro, 2),
        (micro, ts(2021, 1, 1, 0, 0, 0, 1), 1)]


# --- rollups -------------------------------------------------------------------

def rollup_tables():
    q, codes, people = base_header(final_update="Y")
    results = [dict(quote_id=1, unit="PL", ndata2="0", vdata5="100")]
    products = [dict(product_id=1, unit="PL", product_code="ip_vpn", name="VPN", subordinate="N", lob="Data"),
                dict(product_id=2, unit="PL", product_code="direct_voice", name="Voice", subordinate="N",
                     lob="Voice"),
                dict(product_id=3, unit="PL", product_code="router", name="Router", subordinate="T", lob="Data")]
    items = [dict(item_id=1, unit="PL", quote_id=1, product_id=1, position=1, counted="T", renewal="T"),
             dict(item_id=2, unit="PL", quote_id=1, product_id=2, position=2, counted="T", renewal="N"),
             dict(item_id=3, unit="PL", quote_id=1, product_id=3, position=3, counted="T", renewal="N"),
             dict(item_id=4, unit="PL", quote_id=1, product_id=1, position=4, counted="N", renewal="T")]
    values = [(1, "result_reve", "100"), (1, "result_capex", "40"), (1, "capex_network_ui", "8"),
              (1, "result_cost", None), (2, "result_reve", "60"), (3, "result_reve", "999"),
              (3, "result_capex", "20"), (3, "capex_network_ui", "999"), (4, "result_reve", "999"),
              (4, "result_capex", "999")]
    attrs = [dict(attr_id=i, item_id=item, unit="PL", attr_code=code, kind="Currency", datatype="n", value=v)
             for i, (item, code, v) in enumerate(values, start=1)]
    v, r = dictionary(1, "com_exchange_rates", ["currency", "PL"], [["EUR", "4"]])
    return dict(quotes=[q], quote_results=results, quote_codes=codes, salespeople=people, products=products,
                quote_items=items, item_attributes=attrs, dictionaries=[v], dictionary_rows=r)


@pytest.fixture(scope="module")
def rollup_model(spark):
    return write_model(spark, rollup_tables())


# --- renewal measures -------------------------------------------------------------

def renewal_frames(spark, change_terms="N"):
    quotes = [dict(quote_id=1, unit="PL", family_no=1, version="1", created_at=ts(2024, 1, 1),
                   change_terms=change_terms, country_code="PL")]
    products = [dict(product_id=1, unit="PL", product_code="direct_voice", name="v", subordinate="N",
                     rule_family="voice"),
                dict(product_id=2, unit="PL", product_code="ip_vpn", name="s", subordinate="N",
                     rule_family="standard"),
                dict(product_id=3, unit="PL", product_code="equipment", name="e", subordinate="N",
                     rule_family="standard")]
    items = [dict(item_id=i, unit="PL", quote_id=1, product_id=i, position=i, counted="T", renewal="T")
             for i in (1, 2, 3)]
    values = {1: dict(user_price_result="80", result_minimal_price="50", RNL_prev_rev_ui="100",
                      PT_recurring_reve_ui="100", PT_RNL_mnth_bn="6"),
              2: dict(user_price_result="150", RNL_prev_rev_ui="200", PT_recurring_reve_ui="200",
                      PT_RNL_mnth_bn="12"),
              3: dict(result_reve="90", RNL_prev_rev_ui="100", PT_recurring_reve_ui="100")}
    attrs, n = [], 0
    for item, codes in values.items():
        for code, v in codes.items():
            n += 1
            attrs.append(dict(attr_id=n, item_id=item, unit="PL", attr_code=code, kind="Currency",
                              datatype="n", value=v))
    return (frame(spark, "quotes", quotes), frame(spark, "quote_items", items),
            frame(spark, "item_attributes", attrs), frame(spark, "products", products))


def one(df, col):
    rows = df.collect()
    assert len(rows) == 1
    return rows[0][col]


# --- approval ladder ----------------------------------------------------------------

LADDER_TITLES = ["level", "LoA0_INFTY", "LoA1_INFTY", "LoA2_INFTY", "LoA3_INFTY", "LoA0_6", "LoA1_6",
                 "LoA2_6", "LoA3_6", "LoA0_12", "LoA1_12", "LoA2_12", "LoA3_12", "Limit"]


# --- forecast ------------------------------------------------------------------------


# --- smaller cases -----------------------------------------------------------------------

def test_discount_forms(spark):
    df = spark.createDataFrame([("12.5%",), ("0.2",), ("-",), (None,), ("abc",)], "v string")
    zero = [r.d for r in df.select(normalize_discount("v", "zero").alias("d")).collect()]
    null = [r.d for r in df.select(normalize_discount("v", "null").alias("d")).collect()]
    assert zero == [0.125, 0.2, 0.0, None, None]
    assert null == [0.125, 0.2, None, None, None]


def test_amount_validity(spark):
    # Deliberately malformed amounts, made up for the test.
    values = ["1e3", " 12.00", "1,200.5", "12.5.1", "-", "NaN", "", None, "+5", "1d"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [(r.ok, r.n) for r in df.select(is_valid_amount("v").alias("ok"), amount("v").alias("n")).collect()]
    assert got == [(True, 1000.0), (True, 12.0), (False, None), (False, None), (False, None),
                   (False, None), (False, None), (None, None), (True, 5.0), (False, None)]


def test_created_window_includes_whole_end_day(spark):
    q = frame(spark, "quotes", [dict(quote_id=1, unit="PL", created_at=ts(2024, 1, 31, 23, 59, 59)),
                                dict(quote_id=2, unit="PL", created_at=ts(2024, 2, 1))])
    kept = [r.quote_id for r in flt.created_between(q, date(2024, 1, 1), date(2024, 1, 31)).collect()]
    assert kept == [1]


def test_render_value_branches(spark):
    df = spark.createDataFrame([("Currency", "100", None), ("Currency", "abc", None), ("Currency", None, None),
                                ("Dictionary", "7", None), ("Text", "x", None)],
                               "kind string, value_eff string, label_decoded string")
    got = [r.v for r in df.select(rep.render_value(df, F.lit(0.25)).alias("v")).collect()]
    assert got == ["25.00", "Wrong currency value :abc!", None, None, "x"]


def test_country_and_all_versions_both_match(spark):
    a, _ = dictionary(1, "dict_speed", ["name"], [], country="ALL")
    c, _ = dictionary(2, "dict_speed", ["name"], [], country="PL")
    q = frame(spark, "quotes", [dict(quote_id=1, unit="PL", country_code="PL", created_at=ts(2024, 1, 1))])
    got = sorted(r.dict_id for r in lk.dictionary_as_of(q, frame(spark, "dictionaries", [a, c]), "dict_speed").collect())
    assert got == [1, 2]


def test_crm_match_ignores_case_not_accents(spark):
    # Made-up CRM numbers for the test.
    q = frame(spark, "quotes", [dict(quote_id=1, unit="PL", opportunity_no="Č1")])
    crm = frame(spark, "opportunities", [dict(opportunity_no="č1 "), dict(opportunity_no="C1")])
    got = [r.crm_no for r in rep.with_opportunity(q, crm).collect()]
    assert got == ["č1 "]


def test_family_milestone_reaches_other_versions(spark):
    q = frame(spark, "quotes", [dict(quote_id=1, unit="PL", family_no=5, version="1"),
                                dict(quote_id=2, unit="PL", family_no=5, version="2")])
    h = frame(spark, "status_history", [dict(event_id=1, unit="PL", family_no=5, version="1", status_id=8,
                                             changed_at=ts(2024, 1, 2), loaded_at=ts(2024, 1, 2))])
    got = {r.quote_id: r.approval_filter for r in hist.family_milestone(q, h).collect()}
    assert got == {1: ts(2024, 1, 2), 2: ts(2024, 1, 2)}


def test_status_window_needs_both_dates(spark):
    q = frame(spark, "quotes", [dict(quote_id=1, unit="PL", family_no=5, version="1")])
    h = frame(spark, "status_history", [])
    assert hist.entered_status(q, h, [15], start=date(2024, 1, 1)).count() == 1
    assert hist.entered_status(q, h, [15], start=date(2024, 1, 1), end=date(2024, 2, 1)).count() == 0


def test_item_scope(spark):
    items = frame(spark, "quote_items", [dict(item_id=1, unit="PL", quote_id=1, product_id=1, position=1, counted="T"),
                                         dict(item_id=2, unit="PL", quote_id=1, product_id=9, position=2, counted="T"),
                                         dict(item_id=3, unit="PL", quote_id=1, product_id=1, position=3, counted=None)])
    products = frame(spark, "products", [dict(product_id=1, unit="PL", product_code="x", name="x", subordinate="N")])
    assert sorted(r.item_id for r in flt.item_scope(items, products, True, True).collect()) == [1]
    assert sorted(r.item_id for r in flt.item_scope(items, products, True, False).collect()) == [1, 2]


def test_summary_order_is_family_then_report_lobs_then_version(spark):
    rows = [(2, "Data", "1"), (1, "Voice", "1"), (1, None, "1"), (1, "Data", "2"), (1, "Data", "1"), (1, "Aside", "1")]
    ordered = rep.order_summary_rows(spark.createDataFrame(rows, "calc_number long, lob string, version string"))
    assert [tuple(r) for r in ordered.collect()] == [
        (1, "Data", "1"), (1, "Data", "2"), (1, "Voice", "1"), (1, None, "1"), (1, "Aside", "1"), (2, "Data", "1")]
