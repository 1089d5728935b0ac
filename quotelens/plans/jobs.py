"""Ready-to-run jobs over a model directory.

Each ``*_job(spark, model_dir)`` reads the whole model under ``model_dir``
(``<model_dir>/<table>.parquet``) and returns the DataFrame of one
operator or report with the parameters listed here.  Jobs that write tables
(exports, merges, write-backs) put them in a new folder under the session's
``spark.checkpoint.dir``.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelens.functions import amounts as amt
from quotelens.functions import labels as lbl
from quotelens.operators import attributes as attr
from quotelens.operators import filters as flt
from quotelens.operators import forecast as fc
from quotelens.operators import history as hist
from quotelens.operators import lookups as lk
from quotelens.operators import options as opt
from quotelens.operators import quality
from quotelens.operators import renewals as rn
from quotelens.operators.ordering import sequence_number
from quotelens.plans import portfolio as port
from quotelens.plans import reports as rep
from quotelens.plans.params import REPORT_LOBS, ReportParams
from quotelens.session import new_run_folder
from quotelens.sources import model as src
from quotelens.sources.layout import store_model
from quotelens.sources.sinks import export_report, with_run_metadata
from quotelens.streaming import status_events as se

# Parameters the jobs run with.
WINDOW_START = datetime(2022, 1, 1)
WINDOW_END = datetime(2024, 12, 31)
TARGET_CURRENCY = "EUR"
STATUS_WINDOW_STATUSES = (15,)
REPORT_DAY = date(2024, 3, 15)
CLIENT_TEXT = "sp"
CAPEX_LOW, CAPEX_HIGH = 1000.0, 200000.0
MRC_LOW, MRC_HIGH = 100.0, 20000.0
EQUALS_MONTHS, EQUALS_CUSTOMER_TYPE = 24, 2
LEVEL_STATUS, LEVEL_LOA = 15, 2
LOB_CHOICE = ("Data", "Voice", "0")
SCAN_UNITS = ("PL", "HU")
LOOKUP_DICTIONARY = "dict_speed"
LOOKUP_PARAMETER = ("voice_main_factors", "credibility_factor", "value")
LINK_BASE = "https://quotes.example.com/calculation"
EXPORT_GENERATED_AT = datetime(2026, 7, 1, 6, 0)
EXPORT_GENERATED_BY = "reporting"
ALL_UNITS_REPORT = ReportParams(currency=TARGET_CURRENCY, lobs=REPORT_LOBS + ("0",), whole_register=True)


def _model(spark: SparkSession, model_dir: str) -> src.QuoteModel:
    return src.QuoteModel(spark, model_dir)


# --- scans ------------------------------------------------------------------

def unit_scan_job(spark, model_dir):
    df = src.unit_scan(spark, model_dir, "quotes", SCAN_UNITS)
    return df.select("quote_id", "unit", "family_no", "version", "created_at")


def shared_scan_job(spark, model_dir):
    return src.shared_scan(spark, model_dir, "products")


# --- filters ----------------------------------------------------------------

def created_between_job(spark, model_dir):
    m = _model(spark, model_dir)
    return flt.created_between(m.quotes, WINDOW_START, WINDOW_END).select("unit", "quote_id", "created_at")


def modified_between_job(spark, model_dir):
    m = _model(spark, model_dir)
    return flt.modified_between(m.quotes, WINDOW_START, WINDOW_END).select("unit", "quote_id", "modified_at")


def current_month_quotes_job(spark, model_dir):
    m = _model(spark, model_dir)
    return flt.current_month_quotes(m.quotes, REPORT_DAY).select("unit", "quote_id", "created_at")


def approved_between_job(spark, model_dir):
    m = _model(spark, model_dir)
    q = hist.with_milestones(m.quotes, m.status_history)
    return hist.approved_between(q, WINDOW_START, WINDOW_END).select("unit", "quote_id", "approved")


def quote_equals_job(spark, model_dir):
    m = _model(spark, model_dir)
    q = flt.quote_equals(m.quotes, m.quote_results, months=EQUALS_MONTHS,
                         customer_type=EQUALS_CUSTOMER_TYPE)
    return q.select("unit", "quote_id")


def status_level_filter_job(spark, model_dir):
    m = _model(spark, model_dir)
    q = flt.status_level_filter(m.quotes, m.quote_results, status=LEVEL_STATUS, loa=LEVEL_LOA)
    return q.select("unit", "quote_id", "status_id")


def client_like_job(spark, model_dir):
    m = _model(spark, model_dir)
    return flt.client_like(m.quotes, CLIENT_TEXT).select("unit", "quote_id", "customer_name")


def amount_between_job(spark, model_dir):
    m = _model(spark, model_dir)
    q = flt.amount_between(m.quotes, m.quote_results, CAPEX_LOW, CAPEX_HIGH, MRC_LOW, MRC_HIGH)
    return q.select("unit", "quote_id")


def lob_filter_job(spark, model_dir):
    m = _model(spark, model_dir)
    items = attr.counting_items(m.quote_items, m.all_units("products")).where(F.col("top"))
    mapped = attr.with_product_lob(items.select("unit", "quote_id", "product_code"), m.all_units("products"))
    named = [x for x in LOB_CHOICE if x != "0"]
    hits = mapped.where(F.col("lob").isin(named)).select("unit", "quote_id", "lob").distinct()
    quotes = m.quotes.select("unit", "quote_id")
    hits = hits.join(quotes, ["unit", "quote_id"], "left_semi")
    if "0" in LOB_CHOICE:
        none = (quotes.join(hits, ["unit", "quote_id"], "left_anti")
                .withColumn("lob", F.lit(None).cast("string")))
        hits = hits.unionByName(none)
    return hits


def item_scope_job(spark, model_dir):
    m = _model(spark, model_dir)
    return (flt.item_scope(m.quote_items, m.all_units("products"), counted=True, top_level=True)
            .select("unit", "item_id", "quote_id"))


def product_filter_job(spark, model_dir):
    m = _model(spark, model_dir)
    items = attr.with_own_product(m.quote_items, m.all_units("products"), "inner", ("product_code",))
    return flt.product_filter(items, pricelist=True).select("unit", "item_id", "product_code")


def attribute_filter_job(spark, model_dir):
    m = _model(spark, model_dir)
    return flt.attribute_filter(m.item_attributes).select("unit", "attr_id", "item_id", "attr_code")


# --- projections ------------------------------------------------------------

def decode_results_job(spark, model_dir):
    r = _model(spark, model_dir).quote_results
    num = lambda c: amt.amount(c, empty=0.0)
    return r.select("unit", "quote_id",
                    num("ndata1").alias("one_off_opex"), num("ndata2").alias("tot_capex"),
                    num("ndata10").alias("npv"), num("ndata11").alias("gross_margin"),
                    num("ndata12").alias("non_recur_reve"), num("ndata17").alias("tot_rec_reve"),
                    num("vdata5").alias("tot_mon_recur_reve"),
                    amt.integer("ndata13").alias("contract_period"), amt.integer("vdata2").alias("loa"),
                    F.col("vdata1").alias("payback"), F.col("vdata22").alias("sub_loa_renewal"))


def numeric_columns_job(spark, model_dir):
    r = _model(spark, model_dir).quote_results
    num = lambda c: amt.amount(c, empty=0.0)
    return r.select("unit", "quote_id", num("ndata2").alias("ndata2"), num("vdata5").alias("vdata5"),
                    F.coalesce(num("vdata25"), F.lit(0.0)).alias("vdata25"),
                    F.coalesce(num("vdata26"), F.lit(0.0)).alias("vdata26"),
                    amt.integer("ndata13").alias("ndata13"), amt.integer("vdata2").alias("vdata2"))


def normalize_discount_job(spark, model_dir):
    r = _model(spark, model_dir).quote_results
    return r.select("unit", "quote_id", amt.normalize_discount("vdata11", "zero").alias("discount"))


def flag_bad_amounts_job(spark, model_dir):
    a = _model(spark, model_dir).item_attributes
    return (a.where(F.col("kind") == F.lit("Currency"))
            .select("unit", "attr_id", amt.is_valid_amount("value").alias("valid")))


def convert_currency_job(spark, model_dir):
    m = _model(spark, model_dir)
    q = lk.fx_rate_as_of(m.quotes.select("unit", "quote_id", "created_at"), m.all_units("dictionaries"),
                         m.all_units("dictionary_rows"), TARGET_CURRENCY, rate_unit=src.HOME_UNIT)
    num = lambda c: amt.amount(c, empty=0.0)
    return (q.join(m.quote_results, ["unit", "quote_id"], "inner")
            .select("unit", "quote_id", "rate",
                    (num("ndata2") * F.col("rate")).alias("tot_capex"),
                    (num("vdata5") * F.col("rate")).alias("tot_mon_recur_reve"),
                    (num("ndata10") * F.col("rate")).alias("npv"),
                    num("ndata11").alias("gross_margin"),
                    amt.integer("ndata13").alias("contract_period")))


def incremental_mrc_job(spark, model_dir):
    m = _model(spark, model_dir)
    q = lk.fx_rate_as_of(m.quotes.select("unit", "quote_id", "created_at"), m.all_units("dictionaries"),
                         m.all_units("dictionary_rows"), TARGET_CURRENCY, rate_unit=src.HOME_UNIT)
    old = attr.quote_measures(m.quote_items, m.item_attributes, m.all_units("products"),
                              {"old_mrc": attr.OLD_MRC_CODES}).select("unit", "quote_id", "old_mrc")
    mrc = amt.amount("vdata5", empty=0.0)
    prev = F.coalesce(amt.amount("ndata23", empty=0.0), F.col("old_mrc"), F.lit(0.0))
    return (q.join(m.quote_results, ["unit", "quote_id"], "inner")
            .join(old, ["unit", "quote_id"], "left")
            .select("unit", "quote_id", ((mrc - prev) * F.col("rate")).alias("change")))


def flag_labels_job(spark, model_dir):
    m = _model(spark, model_dir)
    q = m.quotes.select("unit", "quote_id", "costing_update", "change_terms", "final_update")
    return (m.quote_items.select("unit", "item_id", "quote_id", "renewal")
            .join(q, ["unit", "quote_id"], "inner")
            .select("unit", "item_id", "quote_id",
                    lbl.yes_no("costing_update").alias("costing_update_label"),
                    lbl.yes_no("change_terms").alias("change_label"),
                    lbl.yes_else_no("final_update").alias("final_label"),
                    lbl.renewal_mark("renewal").alias("renewal_mark")))


def accepted_date_job(spark, model_dir):
    q = _model(spark, model_dir).quotes
    return q.select("unit", "quote_id", lbl.accepted_date("status_id", "modified_at").alias("accepted"))


def resolve_attribute_job(spark, model_dir):
    a = _model(spark, model_dir).item_attributes
    return attr.resolve_attribute(a).select("unit", "attr_id", "value_eff", "dict_eff")


def attribute_layout_job(spark, model_dir):
    a = _model(spark, model_dir).item_attributes
    return attr.attribute_layout(a, flt.DETAIL_LAYOUT).select("unit", "attr_id", "attr_code", "rank", "label")


def render_value_job(spark, model_dir):
    m = _model(spark, model_dir)
    dictionaries, rows = m.all_units("dictionaries"), m.all_units("dictionary_rows")
    quotes = lk.fx_rate_as_of(m.quotes.select("unit", "quote_id", "created_at", "country_code"),
                              dictionaries, rows, TARGET_CURRENCY, rate_unit=src.HOME_UNIT)
    items = m.quote_items.select("unit", "item_id", "quote_id").join(quotes, ["unit", "quote_id"], "inner")
    facts = attr.over_parts(m.attribute_parts(), lambda part: part.join(items, ["unit", "item_id"], "inner"))
    decoded = rep.decoded_attributes(facts, dictionaries, rows)
    return decoded.select("unit", "attr_id", "dict_id", rep.render_value(decoded, F.col("rate")).alias("value"))


def dictionary_cells_job(spark, model_dir):
    m = _model(spark, model_dir)
    return lk.dictionary_cells(m.dictionaries, m.dictionary_rows)


def lob_from_flags_job(spark, model_dir):
    m = _model(spark, model_dir)
    return lk.lob_from_flags(m.dictionaries, m.dictionary_rows)


def renewal_class_job(spark, model_dir):
    m = _model(spark, model_dir)
    return attr.renewal_class(m.quotes, m.quote_items, m.all_units("products"))


def total_capex_job(spark, model_dir):
    m = _model(spark, model_dir)
    return attr.total_capex(m.quotes, m.quote_results, m.quote_items, m.item_attributes)


def salesperson_name_job(spark, model_dir):
    s = _model(spark, model_dir).salespeople
    return s.select("unit", "user_id", lbl.person_name("first_name", "last_name", True).alias("name"))


def unit_currency_job(spark, model_dir):
    s = _model(spark, model_dir).salespeople
    return s.select("unit", "user_id", lbl.unit_currency("user_unit").alias("currency"))


def format_report_job(spark, model_dir):
    m = _model(spark, model_dir)
    joined = m.quotes.select("unit", "quote_id", "created_at").join(m.quote_results, ["unit", "quote_id"])
    f = lbl.format_measures(F.col("vdata5"), F.col("ndata2"), F.col("ndata11"), F.col("created_at"))
    return joined.select("unit", "quote_id", *[c.alias(k) for k, c in f.items()])


def quote_link_job(spark, model_dir):
    q = _model(spark, model_dir).quotes
    return q.select("unit", "quote_id", lbl.quote_link(F.lit(LINK_BASE), "family_no", "version").alias("link"))


# --- joins ------------------------------------------------------------------

def quote_header_job(spark, model_dir):
    m = _model(spark, model_dir)
    h = rep.quote_header(m.quotes, m.quote_results, m.quote_codes, m.salespeople, surname_first=True)
    return h.select("unit", "quote_id", "status", "cust_type", "salesman_name", "user_country", "user_bu")


def item_facts_job(spark, model_dir):
    m = _model(spark, model_dir)
    return attr.item_facts(m.quotes, m.quote_items, m.item_attributes, m.all_units("products"))


def with_opportunity_job(spark, model_dir):
    m = _model(spark, model_dir)
    out = rep.with_opportunity(m.quotes.select("unit", "quote_id", "opportunity_no"),
                               m.all_units("opportunities"))
    return out.select("unit", "quote_id", "crm_no", "lost_reason", "lost_comments", "lost_stage")


def with_product_lob_job(spark, model_dir):
    m = _model(spark, model_dir)
    items = attr.with_own_product(m.quote_items, m.all_units("products"), "inner", ("product_code",))
    return attr.with_product_lob(items, m.all_units("products")).select("unit", "item_id", "product_code", "lob")


def with_product_family_job(spark, model_dir):
    m = _model(spark, model_dir)
    return attr.with_product_family(m.quote_items, m.all_units("products")).select("unit", "item_id", "family")


def dictionary_as_of_job(spark, model_dir):
    m = _model(spark, model_dir)
    q = m.quotes.select("unit", "quote_id", "created_at", "country_code")
    return lk.dictionary_as_of(q, m.dictionaries, LOOKUP_DICTIONARY).select("unit", "quote_id", "dict_id")


def decode_code_job(spark, model_dir):
    m = _model(spark, model_dir)
    a = attr.resolve_attribute(m.item_attributes).select("unit", "attr_id", "value_eff", "dict_eff")
    versions = m.dictionaries.select("unit", F.col("name").alias("dict_eff"), "dict_id")
    pairs = a.join(src.dimension(versions), ["unit", "dict_eff"], "inner")
    return lk.decode_code(pairs, m.dictionary_rows).select("unit", "attr_id", "dict_id", "label")


def fx_rate_as_of_job(spark, model_dir):
    m = _model(spark, model_dir)
    q = m.quotes.select("unit", "quote_id", "created_at")
    return lk.fx_rate_as_of(q, m.all_units("dictionaries"), m.all_units("dictionary_rows"),
                            TARGET_CURRENCY, rate_unit=src.HOME_UNIT).select("unit", "quote_id", "rate")


def entered_status_job(spark, model_dir):
    m = _model(spark, model_dir)
    q = hist.entered_status(m.quotes, m.status_history, STATUS_WINDOW_STATUSES, WINDOW_START, WINDOW_END)
    return q.select("unit", "quote_id")


def dictionary_lookup_job(spark, model_dir):
    m = _model(spark, model_dir)
    name, row, column = LOOKUP_PARAMETER
    q = m.quotes.select("unit", "quote_id", "created_at", "country_code")
    return lk.dictionary_lookup(q, m.dictionaries, m.dictionary_rows, name, row, column).select(
        "unit", "quote_id", "value")


def one_rate_per_instant_job(spark, model_dir):
    return lk.one_rate_per_instant(_model(spark, model_dir).dictionaries)


# --- aggregations -----------------------------------------------------------

def status_milestones_job(spark, model_dir):
    return hist.status_milestones(_model(spark, model_dir).status_history)


def family_milestone_job(spark, model_dir):
    m = _model(spark, model_dir)
    return hist.family_milestone(m.quotes.select("unit", "quote_id", "family_no"),
                                 m.status_history).select("unit", "quote_id", "approval_filter")


def lob_revenue_job(spark, model_dir):
    m = _model(spark, model_dir)
    return attr.lob_revenue(m.quote_items, m.item_attributes, m.all_units("products"))


def eur_lob_revenue_job(spark, model_dir):
    return rep.eur_lob_revenue(_model(spark, model_dir), WINDOW_START, WINDOW_END, TARGET_CURRENCY)


def item_nrc_total_job(spark, model_dir):
    m = _model(spark, model_dir)
    return attr.item_nrc_total(m.quotes, m.quote_items, m.item_attributes, m.all_units("products"))


def quote_rollups_job(spark, model_dir):
    m = _model(spark, model_dir)
    return attr.quote_rollups(m.quotes, m.quote_items, m.item_attributes, m.all_units("products"))


def item_counts_job(spark, model_dir):
    m = _model(spark, model_dir)
    return attr.item_counts(m.quotes, m.quote_items, m.all_units("products")).select(
        "unit", "quote_id", "all_items", "renewed_items")


def item_lob_rows(m: src.QuoteModel) -> DataFrame:
    """One row per counted top-level item with a result_reve row: its quote,
    LOB and result_reve sum rounded to cents."""
    per_item = attr.item_measures(m.item_attributes, {"reve": attr.REVENUE_CODES}).where(
        F.col("reve").isNotNull())
    items = attr.counting_items(m.quote_items, m.all_units("products")).where(F.col("top"))
    mapped = attr.with_product_lob(items.select("unit", "item_id", "quote_id", "product_code"),
                                   m.all_units("products"))
    return mapped.join(per_item, attr.ITEM_KEY).select(
        "unit", "quote_id", "lob", F.round("reve", 2).alias("lob_val"))


def distinct_summary_job(spark, model_dir):
    return item_lob_rows(_model(spark, model_dir)).distinct()


def lob_pivot_job(spark, model_dir):
    m = _model(spark, model_dir)
    lobs = attr.lob_revenue(m.quote_items, m.item_attributes, m.all_units("products"))
    cells = {name.lower(): F.max(F.when(F.col("lob") == F.lit(name), F.col("lob_val"))) for name in REPORT_LOBS}
    pivot = lobs.groupBy("unit", "quote_id").agg(*[c.alias(k) for k, c in cells.items()])
    return (pivot.join(m.quotes.select("unit", "quote_id", "family_no", "version"), ["unit", "quote_id"])
            .select("unit", "family_no", "version", *cells.keys()))


def collapse_quote_job(spark, model_dir, mode: str = "as_written"):
    m = _model(spark, model_dir)
    measures = attr.quote_measures_by_lob(m.quote_items, m.attribute_parts(), m.all_units("products"),
                                          {"network_capex": attr.NETWORK_CAPEX_CODES})
    n_lobs = F.size("lob_vals").cast("long")
    value = F.col("network_capex") * n_lobs if mode == "as_written" else F.col("network_capex")
    return (measures.where(n_lobs > 0).join(m.quotes.select("unit", "quote_id"), ["unit", "quote_id"], "left_semi")
            .select("unit", "quote_id", n_lobs.alias("n_lobs"), value.alias("matrix_network_capex")))


def attribute_pivot_job(spark, model_dir):
    m = _model(spark, model_dir)
    return attr.attribute_pivot(m.quote_items, m.item_attributes)


# --- ordering -----------------------------------------------------------------

def order_summary_job(spark, model_dir):
    m = _model(spark, model_dir)
    lobs = attr.lob_revenue(m.quote_items, m.item_attributes, m.all_units("products"))
    rows = lobs.join(m.quotes.select("unit", "quote_id", "family_no", "version"), ["unit", "quote_id"])
    order = [F.col("family_no").asc(), rep.lob_rank(F.col("lob")).asc(), F.col("lob").asc_nulls_first(),
             F.col("version").asc(), F.col("unit").asc(), F.col("quote_id").asc()]
    return sequence_number(rows, order).select("seq", "unit", "quote_id", "family_no", "version", "lob")


def _attributes_of(m, items):
    """The attribute rows of ``items``. Only the items are held in memory; the many attribute rows need no sort."""
    return (m.item_attributes.select("unit", "attr_id", "item_id", "attr_code")
            .join(items.hint("shuffle_hash"), ["unit", "item_id"]))


def order_detail_job(spark, model_dir):
    m = _model(spark, model_dir)
    items = (m.quote_items.select("unit", "item_id", "quote_id")
             .join(m.quotes.select("unit", "quote_id", "family_no", "version"), ["unit", "quote_id"]))
    rows = attr.attribute_layout(_attributes_of(m, items), flt.DETAIL_LAYOUT)
    order = [F.col(c).asc() for c in ("family_no", "version", "item_id", "rank", "attr_code", "unit", "attr_id")]
    return sequence_number(rows, order).select("seq", "unit", "attr_id", "family_no", "version", "item_id",
                                               "rank", "attr_code")


def order_pricelist_job(spark, model_dir):
    m = _model(spark, model_dir)
    items = attr.with_own_product(m.quote_items, m.all_units("products"), "inner", ("product_code",))
    items = (flt.product_filter(items, pricelist=True).select("unit", "item_id", "quote_id")
             .join(m.quotes.select("unit", "quote_id", "family_no", "version"), ["unit", "quote_id"]))
    rows = attr.attribute_layout(_attributes_of(m, items), flt.PRICELIST_LAYOUT)
    order = [F.col("family_no").desc()] + [F.col(c).asc() for c in ("version", "item_id", "rank", "unit", "attr_id")]
    return sequence_number(rows, order).select("seq", "unit", "attr_id", "family_no", "version", "item_id", "rank")


# --- option lists -------------------------------------------------------------

def status_options_job(spark, model_dir):
    return opt.status_options(_model(spark, model_dir).quote_codes, "All")


def contract_length_options_job(spark, model_dir):
    return opt.contract_length_options(_model(spark, model_dir).quote_results)


def customer_type_options_job(spark, model_dir):
    m = _model(spark, model_dir)
    return opt.customer_type_options(m.quotes, m.quote_codes)


def lob_options_job(spark, model_dir):
    return opt.lob_options(_model(spark, model_dir).products)


def with_scaffold_job(spark, model_dir):
    m = _model(spark, model_dir)
    return opt.with_scaffold(attr.lob_revenue(m.quote_items, m.item_attributes, m.all_units("products")))


# --- renewal rules --------------------------------------------------------------

def _rule_tables(spark, model_dir):
    m = _model(spark, model_dir)
    return m, (m.quotes, m.quote_items, m.item_attributes, m.all_units("products"))


def bundle_price_job(spark, model_dir):
    m = _model(spark, model_dir)
    return rn.bundle_price(m.quote_items, m.item_attributes, m.all_units("products"))


def item_renewal_revenue_job(spark, model_dir):
    m = _model(spark, model_dir)
    return rn.item_renewal_revenue(m.quote_items, m.item_attributes, m.all_units("products"))


def item_price_change_job(spark, model_dir):
    _, t = _rule_tables(spark, model_dir)
    return rn.item_price_change(*t)


def quote_renewal_revenue_job(spark, model_dir):
    _, t = _rule_tables(spark, model_dir)
    return rn.quote_renewal_revenue(*t)


def carried_voice_price_job(spark, model_dir):
    _, t = _rule_tables(spark, model_dir)
    return rn.carried_voice_price(*t).select("unit", "item_id", "quote_id", "carried")


def quote_price_change_job(spark, model_dir):
    _, t = _rule_tables(spark, model_dir)
    return rn.quote_price_change(*t)


def quote_renewal_months_job(spark, model_dir):
    _, t = _rule_tables(spark, model_dir)
    return rn.quote_renewal_months(*t)


def renewal_approvals_job(spark, model_dir):
    m, t = _rule_tables(spark, model_dir)
    return rn.renewal_approvals(*t, m.dictionaries, m.dictionary_rows)


def renewal_band_job(spark, model_dir):
    return renewal_approvals_job(spark, model_dir).select("unit", "quote_id", "band")


def approval_decision_job(spark, model_dir):
    return renewal_approvals_job(spark, model_dir).select("unit", "quote_id", "level", "code")


def renewal_portfolio_summary_job(spark, model_dir):
    _, t = _rule_tables(spark, model_dir)
    return rn.renewal_portfolio_summary(renewal_approvals_job(spark, model_dir), rn.rule_items(*t))


def renewal_months_by_revenue_job(spark, model_dir):
    _, t = _rule_tables(spark, model_dir)
    return rn.quote_renewal_months(*t, divisor="revenue")


def status_durations_job(spark, model_dir):
    return hist.status_durations(_model(spark, model_dir).status_history).select(
        "unit", "family_no", "version", "status_id", "seconds", "running_since")


def report_labels_job(spark, model_dir, report: str = "detail"):
    labels = {"detail": flt.DETAIL_LABELS, "pricelist": flt.PRICELIST_LABELS}[report]
    attributes = _model(spark, model_dir).item_attributes
    return attributes.select("unit", "attr_id", "attr_code", rep.report_label(labels).alias("label"))


def renewal_decision_writeback_job(spark, model_dir):
    m, t = _rule_tables(spark, model_dir)
    approvals = rn.renewal_approvals(*t, m.dictionaries, m.dictionary_rows)
    path = new_run_folder(spark, "quote_results_with_decisions")
    return rn.write_back_decisions(m.quote_results, approvals, path)


# --- forecast -----------------------------------------------------------------

def erosion_curve_job(spark, model_dir):
    m = _model(spark, model_dir)
    return fc.erosion_curve(m.dictionaries, m.dictionary_rows, limit=24, horizon=60)


def voice_revenue_forecast_job(spark, model_dir):
    m = _model(spark, model_dir)
    return fc.voice_revenue_forecast(m.quotes, m.quote_results, m.quote_items, m.item_attributes,
                                     m.all_units("products"), m.voice_traffic, m.dictionaries,
                                     m.dictionary_rows)


def portfolio_voice_forecast_job(spark, model_dir):
    m = _model(spark, model_dir)
    forecast = voice_revenue_forecast_job(spark, model_dir)
    return fc.portfolio_voice_forecast(forecast, m.quotes, m.quote_items)


# --- reports --------------------------------------------------------------------

def finance_summary_job(spark, model_dir):
    return rep.finance_summary(_model(spark, model_dir), ALL_UNITS_REPORT)


def month_summary_job(spark, model_dir):
    """Finance summary of one month, read from a copy of the model that is stored by month and by item."""
    stored = new_run_folder(spark, "model")
    store_model(spark, model_dir, stored)
    month = ReportParams(currency=TARGET_CURRENCY, lobs=REPORT_LOBS + ("0",), created_from=REPORT_DAY.replace(day=1),
                         created_to=REPORT_DAY)
    return rep.finance_summary(_model(spark, stored), month)


def summary_matrix_job(spark, model_dir):
    return rep.summary_matrix(_model(spark, model_dir), ALL_UNITS_REPORT)


def item_detail_job(spark, model_dir):
    return rep.item_detail(_model(spark, model_dir), ALL_UNITS_REPORT)


def pricelist_detail_job(spark, model_dir):
    return rep.pricelist_detail(_model(spark, model_dir), ALL_UNITS_REPORT)


# --- register-wide views ----------------------------------------------------------

def quote_funnel_job(spark, model_dir):
    return port.quote_funnel(_model(spark, model_dir))


def contracted_revenue_job(spark, model_dir):
    return port.contracted_revenue(_model(spark, model_dir))


def lost_revenue_job(spark, model_dir):
    return port.lost_revenue(_model(spark, model_dir))


def unit_finance_totals_job(spark, model_dir):
    return port.unit_finance_totals(_model(spark, model_dir))


def pricelist_matrix_job(spark, model_dir):
    return port.pricelist_matrix(_model(spark, model_dir))


def quote_revisions_job(spark, model_dir):
    return port.quote_revisions(_model(spark, model_dir))


def threshold_what_if_job(spark, model_dir):
    return port.threshold_what_if(_model(spark, model_dir))


def status_at_month_end_job(spark, model_dir):
    return port.status_at_month_end(_model(spark, model_dir))


def renewal_decision_audit_job(spark, model_dir):
    return port.renewal_decision_audit(_model(spark, model_dir))


def broken_references_job(spark, model_dir):
    return port.broken_references(_model(spark, model_dir), new_run_folder(spark, "broken_references"))


# --- sinks and merges -----------------------------------------------------------

def report_export_job(spark, model_dir):
    m = _model(spark, model_dir)
    status = m.quote_codes.where(F.col("code_set") == F.lit("status")).select(
        "unit", F.col("code_id").alias("status_id"), F.col("label").alias("status"))
    register = (m.quotes.join(src.dimension(status), ["unit", "status_id"], "inner")
                .select("unit", "quote_id", "family_no", "version", "status",
                        F.trim("customer_name").alias("customer_name"), "created_at"))
    register = with_run_metadata(register, TARGET_CURRENCY, EXPORT_GENERATED_AT, EXPORT_GENERATED_BY)
    return export_report(register, new_run_folder(spark, "quote_register"))


def amount_validation_job(spark, model_dir):
    m = _model(spark, model_dir)
    counts, _ = quality.validate_amounts(m.item_attributes, new_run_folder(spark, "amount_quarantine"))
    return counts


def status_history_merge_job(spark, model_dir):
    return se.merge_status_history(spark, src.table_path(model_dir, "status_history"),
                                   new_run_folder(spark, "status_history_merge"))


def quote_snapshot_merge_job(spark, model_dir):
    return se.merge_quote_snapshots(spark, src.table_path(model_dir, "quotes"),
                                    new_run_folder(spark, "quote_snapshot_merge"))


def status_milestones_stream_job(spark, model_dir):
    return se.stream_status_milestones(spark, src.table_path(model_dir, "status_history"),
                                       new_run_folder(spark, "status_milestones_stream"))


def current_status_stream_job(spark, model_dir):
    return se.stream_current_status(spark, src.table_path(model_dir, "status_history"),
                                    new_run_folder(spark, "current_status_stream"))


# --- reference SQL ----------------------------------------------------------------

def reference_sql(name: str) -> str | None:
    """DuckDB SQL stating the result of the job ``name`` over views named
    after the model tables, or None where SQL cannot state it."""
    from importlib.resources import files
    path = files("quotelens.plans").joinpath("sql", f"{name}.sql")
    return path.read_text() if path.is_file() else None


def reference_sql_names() -> list[str]:
    from importlib.resources import files
    folder = files("quotelens.plans").joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))
