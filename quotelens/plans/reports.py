"""End-to-end reports: finance summary, summary matrix, item and price-list detail.

Each report is one DataFrame plan.  Filters on raw quote columns come first
so they reach the Parquet scan; dimension lookups (status and customer-type
labels, products, dictionaries) are broadcast because those tables have a
fixed size; the attribute table is read once per report and reduced per item
before it meets the items (see ``quotelens.operators.attributes``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotelens.functions.amounts import amount, integer, normalize_discount
from quotelens.functions.labels import (
    accepted_date,
    person_name,
    renewal_mark,
    yes_else_no,
    yes_no,
)
from quotelens.operators import filters as flt
from quotelens.operators.attributes import (
    ITEM_KEY,
    QUOTE_KEY,
    ROLLUP_MEASURES,
    attribute_layout,
    lob_revenue,
    over_parts,
    quote_measures_by_lob,
    renewal_class_expr,
    resolve_attribute,
    with_own_product,
)
from quotelens.operators.history import VERSION_KEY, entered_status, family_milestone, status_milestones
from quotelens.operators.keyfilter import thin_out
from quotelens.operators.lookups import (
    decode_code,
    dictionary_as_of,
    fx_rate_as_of,
    lob_from_flags,
)
from quotelens.plans.params import REPORT_LOBS, ReportParams
from quotelens.sources.model import HOME_UNIT, QuoteModel, dimension

WRONG_CURRENCY_PREFIX = "Wrong currency value :"

# Money slots converted with the quote's rate: output name -> slot.
CONVERTED_SLOTS = {
    "one_off_opex": "ndata1",
    "tot_capex": "ndata2",
    "ndata4": "ndata4",
    "npv": "ndata10",
    "non_recur_reve": "ndata12",
    "tot_rec_cost": "ndata16",
    "tot_rec_reve": "ndata17",
    "result_mbp": "ndata18",
    "result_sugst_price": "ndata20",
    "tot_prev_reve": "ndata23",
    "tot_mon_recur_reve": "vdata5",
    "reve_change_test": "vdata23",
}
# Money slots where NULL reads as 0 before conversion.
CONVERTED_SLOTS_NULL_ZERO = {"result_rpp_gm": "vdata26", "result_rpp_pb": "vdata25"}
# Text slots passed through unchanged.
TEXT_SLOTS = {
    "payback": "vdata1",
    "sub_loa_capex": "vdata4",
    "sub_loa_voice_fraction": "vdata9",
    "sub_loa_processing": "vdata10",
    "sub_loa_discount": "vdata12",
    "sub_loa_pricelist": "vdata20",
    "sub_loa_nrc": "vdata21",
    "sub_loa_renewal": "vdata22",
}


def lob_rank(lob: Column) -> Column:
    """Report order of lines of business: Data, Internet, Other, Voice, Colo, the rest."""
    rank = F.lit(6)
    for i, name in reversed(list(enumerate(REPORT_LOBS, start=1))):
        rank = F.when(lob == F.lit(name), F.lit(i)).otherwise(rank)
    return rank


def quote_header(quotes: DataFrame, results: DataFrame, codes: DataFrame, salespeople: DataFrame,
                 surname_first: bool = True) -> DataFrame:
    """Quote with its results row, status and customer-type labels and
    salesperson; a quote missing any of them is dropped (inner joins)."""
    status = codes.where(F.col("code_set") == F.lit("status")).select(
        "unit", F.col("code_id").alias("status_id"), F.col("label").alias("status"))
    ctype = codes.where(F.col("code_set") == F.lit("customer_type")).select(
        "unit", F.col("code_id").alias("customer_type_id"), F.col("label").alias("cust_type"))
    people = salespeople.select(
        "unit", F.col("user_id").alias("created_by"),
        person_name("first_name", "last_name", surname_first).alias("salesman_name"),
        F.col("country").alias("user_country"), F.col("user_unit").alias("user_bu"))
    return (quotes.join(results, QUOTE_KEY, "inner")
            .join(dimension(status), ["unit", "status_id"], "inner")
            .join(dimension(ctype), ["unit", "customer_type_id"], "inner")
            .join(people, ["unit", "created_by"], "inner"))


def _filtered_quotes(model: QuoteModel, p: ReportParams) -> DataFrame:
    if not p.whole_register and p.created_from is None and p.created_to is None:
        raise ValueError("a report needs created_from or created_to; set whole_register to cover all quotes")
    q = model.quotes_of_months(p.created_from, p.created_to)
    if p.units is not None:
        q = q.where(F.col("unit").isin(list(p.units)))
    if p.created_from is not None or p.created_to is not None:
        q = q.where(flt.day_window(F.col("created_at"), p.created_from, p.created_to))
    q = flt.modified_between(q, p.modified_from, p.modified_to)
    q = flt.quote_equals(q, family=p.family, customer_type=p.customer_type)
    q = flt.status_level_filter(q, status=p.status, loa=None)
    q = flt.client_like(q, p.client)
    return q


def _attributes_of(model: QuoteModel, items: DataFrame, p: ReportParams) -> list[DataFrame]:
    """The parts of the attribute table, thinned out to the items of a report that doesn't cover all quotes."""
    limits = (p.units, p.created_from, p.created_to, p.modified_from, p.modified_to, p.family, p.customer_type,
              p.client, p.status or None)
    parts = model.attribute_parts()
    if all(limit is None for limit in limits):
        return parts
    return [thin_out(part, items.select(*ITEM_KEY), ITEM_KEY) for part in parts]


def _results_filters(df: DataFrame, p: ReportParams, amounts: bool = True) -> DataFrame:
    df = flt.quote_equals(df, months=p.months)
    df = flt.status_level_filter(df, status=None, loa=p.loa)
    if amounts:
        df = flt.amount_between(df, capex_low=p.capex_low, capex_high=p.capex_high,
                                mrc_low=p.mrc_low, mrc_high=p.mrc_high)
    return df


def _converted(slot: str, rate: Column, null_zero: bool = False) -> Column:
    value = amount(slot, empty=0.0)
    if null_zero:
        value = F.coalesce(value, F.lit(0.0))
    return value * rate


def finance_summary(model: QuoteModel, p: ReportParams,
                    discount_dash: str = "zero") -> DataFrame:
    """Finance summary: one row per (quote, selected LOB) with 59 measures.

    Quote-level measures repeat on each LOB row.  A quote with no revenue in
    any selected LOB appears once with a NULL LOB only when '0' is selected.
    Money is converted with the home unit's rate as of quote creation.
    """
    quotes = _finance_quotes(model, p, discount_dash)
    rows = quotes.withColumn("_lob", F.explode_outer("lob_vals"))
    rows = rows.withColumn("lob", F.col("_lob.lob")).withColumn("lob_val", F.col("_lob.lob_val"))
    report = (rows.where(flt.lob_filter_expr(F.col("lob"), p.lobs))
              .select(*[c for c in quotes.columns if c != "lob_vals"]))
    if not p.scaffold:
        return report
    places = report.sparkSession.createDataFrame([(0, 0, lob, 0.0) for lob in REPORT_LOBS], "id long, calc_number long, lob string, lob_val double")
    return report.unionByName(places, allowMissingColumns=True)


def _finance_quotes(model: QuoteModel, p: ReportParams, discount_dash: str) -> DataFrame:
    """One row per quote of the finance summary; ``lob_vals`` holds the converted
    revenue per selected LOB, and ``lob`` and ``lob_val`` are left NULL."""
    quotes = _filtered_quotes(model, p)
    header = quote_header(quotes, model.quote_results, model.quote_codes, model.salespeople,
                          surname_first=True)
    header = _results_filters(header, p)
    history = model.status_history
    header = (header.join(status_milestones(history), VERSION_KEY, "left"))
    header = family_milestone(header, history)
    if p.approved_from is not None or p.approved_to is not None:
        header = header.where(flt.day_window(F.col("approved"), p.approved_from, p.approved_to))
    header = entered_status(header, history, p.status_changed, p.status_from, p.status_to)
    header = fx_rate_as_of(header, model.all_units("dictionaries"), model.all_units("dictionary_rows"),
                           p.currency, rate_unit=HOME_UNIT)

    # Rollups only for the quotes that pass the filters on quote columns;
    # the final joins drop the rest.
    items = model.quote_items.join(quotes.select(*QUOTE_KEY), QUOTE_KEY, "left_semi")
    products = model.all_units("products")
    attrs = _attributes_of(model, items, p)
    names = ["old_mrc", "opex", "old_opex", "network_capex", "item_capex"]
    measures = quote_measures_by_lob(items, attrs, products, {k: ROLLUP_MEASURES[k] for k in names})

    rate = F.col("rate")
    joined = header.join(measures, QUOTE_KEY, "left")
    selected = F.filter("lob_vals", lambda x: x["lob"].isin([lob for lob in p.lobs if lob != "0"]))
    old_mrc_prev = F.coalesce(amount("ndata23", empty=0.0), F.col("old_mrc"), F.lit(0.0))
    cols = [
        F.col("quote_id").alias("id"),
        F.col("family_no").alias("calc_number"),
        "version",
        yes_no("costing_update").alias("costing_update"),
        yes_else_no("final_update").alias("final_cu"),
        yes_no("change_terms").alias("change"),
        "status_id", "status",
        F.col("customer_name").alias("cust_name"),
        F.col("client_id").alias("nip"),
        F.col("bid_type").alias("bid_appr_type"),
        "comment", "cust_type", "salesman_name", "user_country", "user_bu",
        F.col("unit").alias("bu"),
        *[_converted(slot, rate).alias(name) for name, slot in CONVERTED_SLOTS.items()],
        *[_converted(slot, rate, True).alias(name) for name, slot in CONVERTED_SLOTS_NULL_ZERO.items()],
        amount("ndata11", empty=0.0).alias("gross_margin"),
        integer("ndata13").alias("contract_period"),
        integer("vdata2").alias("loa"),
        normalize_discount("vdata11", discount_dash).alias("result_mrc_discount"),
        F.coalesce(F.col("ndata7"), F.lit("0.0")).alias("ndata7"),
        *[F.col(slot).alias(name) for name, slot in TEXT_SLOTS.items()],
        F.col("created_at").alias("created"),
        F.col("modified_at").alias("modified"),
        "approved",
        F.col("accepted").alias("approved_oe"),
        "approval_filter",
        F.lit(None).cast("double").alias("lob_val"),
        (F.col("old_mrc") * rate).alias("old_mon_recur_reve"),
        (F.col("opex") * rate).alias("mon_recur_opex"),
        (F.col("old_opex") * rate).alias("old_mon_recur_opex"),
        (F.col("item_capex") * rate).alias("reus_capex"),
        (F.col("network_capex") * rate).alias("network_capex"),
        ((amount("vdata5", empty=0.0) - old_mrc_prev) * rate).alias("tot_prev_reve_change"),
        F.lit(None).cast("string").alias("lob"),
        F.coalesce(F.col("renewed_items"), F.lit(0)).alias("renewed_items_count"),
        F.coalesce(F.col("all_items"), F.lit(0)).alias("all_items_count"),
        F.transform(selected, lambda x: F.struct(x["lob"].alias("lob"), (x["lob_val"] * rate).alias("lob_val")))
        .alias("lob_vals"),
    ]
    return joined.select(*cols)


def order_summary_rows(df: DataFrame, family: str = "calc_number", lob: str = "lob",
                       version: str = "version", tie: tuple[str, ...] = ()) -> DataFrame:
    """Family, LOB rank, LOB name (NULL first), version, then ``tie`` columns."""
    return df.orderBy(F.col(family).asc(), lob_rank(F.col(lob)).asc(),
                      F.col(lob).asc_nulls_first(), F.col(version).asc(), *[F.col(t).asc() for t in tie])


def report_order(report: str) -> list[Column]:
    """The order in which a report lists its rows, for ``export_in_order`` or ``orderBy``.

    Rows that the report itself leaves tied follow by unit and dictionary version, so that two exports agree.
    """
    orders = {
        "finance_summary": [F.col("calc_number").asc(), lob_rank(F.col("lob")).asc(), F.col("lob").asc_nulls_first(),
                            F.col("version").asc(), F.col("bu").asc(), F.col("id").asc()],
        "item_detail": [F.col(c).asc() for c in ("calc_number", "version", "item_id", "attr_rank", "attr_id", "unit", "dict_id")],
        "pricelist_detail": [F.col("calc_number").desc()] + [
            F.col(c).asc() for c in ("version", "item_id", "attr_rank", "attr_id", "unit", "dict_id")],
    }
    return orders[report]


def summary_matrix(model: QuoteModel, p: ReportParams,
                   network_capex: str = "as_written") -> DataFrame:
    """Matrix: one row per quote version, one converted revenue column per
    report LOB, plus the leading and trailing quote measures.

    As the matrix is written, network capex is summed over the quote's LOB
    rows (so multiplied by their number); ``network_capex='once'`` keeps it
    once.  Renewal class reads missing counts as 0, and total capex adds the
    item capex rollup and the one-time capex with missing sides as 0.
    """
    if network_capex not in ("as_written", "once"):
        raise ValueError("network_capex must be 'as_written' or 'once'")
    quotes = _finance_quotes(model, p, discount_dash="null")
    lob_rows = F.coalesce(F.size("lob_vals"), F.lit(0))
    if "0" in p.lobs:
        lob_rows = F.greatest(lob_rows, F.lit(1))
    revenue = F.map_from_entries("lob_vals")
    lob_cols = {name.lower(): F.try_element_at(revenue, F.lit(name)) for name in REPORT_LOBS}
    m = quotes.where(lob_rows > 0).withColumns(lob_cols)
    if network_capex == "as_written":
        m = m.withColumn("network_capex", F.col("network_capex") * lob_rows)
    total_capex = F.coalesce(F.col("reus_capex"), F.lit(0.0)) + F.coalesce(F.col("tot_capex"), F.lit(0.0))
    leading = ["calc_number", "version", "status", "cust_name", "bid_appr_type", "cust_type",
               "salesman_name", "user_country", "user_bu", "loa", "sub_loa_discount",
               "sub_loa_pricelist", "sub_loa_nrc", "sub_loa_voice_fraction", "sub_loa_renewal",
               "sub_loa_capex", "sub_loa_processing", "contract_period", "result_sugst_price",
               "result_rpp_gm", "result_rpp_pb", "result_mbp", "result_mrc_discount",
               "non_recur_reve", "tot_mon_recur_reve", "tot_rec_reve"]
    trailing = [F.col("old_mon_recur_reve"), F.col("tot_prev_reve"), F.col("tot_prev_reve_change"),
                F.col("one_off_opex"), F.col("mon_recur_opex"), F.col("tot_rec_cost"),
                F.col("old_mon_recur_opex"), F.col("ndata4").alias("reusable_capex"),
                F.col("tot_capex").alias("one_time_capex"), F.col("network_capex"),
                total_capex.alias("total_capex"), F.col("payback"), F.col("gross_margin"),
                renewal_class_expr(F.col("all_items_count"), F.col("renewed_items_count"))
                .alias("renewal_class"),
                F.col("change"), F.col("costing_update"), F.col("final_cu"),
                F.col("created"), F.col("modified"), F.col("approved"), F.col("approved_oe"),
                F.col("all_items_count"), F.col("renewed_items_count"), F.col("comment")]
    return m.select(F.col("bu").alias("unit"), F.col("id").alias("quote_id"), *leading,
                    *lob_cols.keys(), *trailing)


# ---------------------------------------------------------------------------
# Attribute reports
# ---------------------------------------------------------------------------

def render_value(df: DataFrame, rate: Column, kind: str = "kind", value: str = "value_eff",
                 label: str = "label_decoded") -> Column:
    """Display value: decoded label for dictionary attributes, converted
    amount text for well-formed currency, an error marker for malformed
    currency, raw text otherwise; NULL stays NULL."""
    v = F.col(value)
    number = amount(v)
    converted = F.bround(number * rate, 2).try_cast("decimal(38,2)").cast("string")
    return (F.when(v.isNull(), F.lit(None).cast("string"))
            .when(F.col(kind) == F.lit("Dictionary"), F.col(label))
            .when(F.col(kind) == F.lit("Currency"),
                  F.when(number.isNotNull(), converted)
                  .otherwise(F.concat(F.lit(WRONG_CURRENCY_PREFIX), v, F.lit("!"))))
            .otherwise(v))


def decoded_attributes(attrs_with_quote: DataFrame, dictionaries: DataFrame, rows: DataFrame,
                       single_version: bool = False) -> DataFrame:
    """Dictionary attributes joined to every valid version of their
    dictionary (country or 'ALL', valid at creation) and decoded; other rows
    pass with NULL ``dict_id``.  Matching versions multiply rows, unless ``single_version`` picks one."""
    resolved = resolve_attribute(attrs_with_quote)
    wanted = F.when(F.col("kind") == F.lit("Dictionary"), F.col("dict_eff"))
    versions = dictionary_as_of(resolved, dictionaries, wanted, single=single_version)
    return decode_code(versions, rows, value="value_eff", out="label_decoded")


def report_label(labels: dict[str, str]) -> Column:
    """The report's own label of an attribute code, else the stored label."""
    label = F.col("label")
    for code, text in labels.items():
        label = F.when(F.col("attr_code") == F.lit(code), F.lit(text)).otherwise(label)
    return label


def _amount_column(p: ReportParams) -> list[Column]:
    """``amount``: the converted amount of well-formed currency attributes, if the report is to have it."""
    value = F.when(F.col("kind") == F.lit("Currency"), amount("value_eff") * F.col("rate"))
    return [value.alias("amount")] if p.numeric_amounts else []


def _with_attribute_rows(detail: DataFrame, layout: dict, labels: dict[str, str]) -> DataFrame:
    """The report and a placeholder row, with family 0, per attribute label of its layout."""
    places = sorted({(0, labels[code], rank) for code, rank in layout.items() if code in labels}, key=lambda x: x[2])
    rows = detail.sparkSession.createDataFrame(places, "calc_number long, attr_label string, attr_rank int")
    return detail.unionByName(rows, allowMissingColumns=True)


def item_detail(model: QuoteModel, p: ReportParams,
                layout: dict = flt.DETAIL_LAYOUT) -> DataFrame:
    """Per quote, counted item and whitelisted attribute: the decoded value as
    of the quote date, label, rank and CRM loss reasons (26 columns)."""
    quotes = _filtered_quotes(model, p)
    header = quote_header(quotes, model.quote_results, model.quote_codes, model.salespeople,
                          surname_first=False)
    header = entered_status(header, model.status_history, p.status_changed, p.status_from, p.status_to)
    crm = model.all_units("opportunities")
    header = with_opportunity(header, crm)
    header = fx_rate_as_of(header, model.all_units("dictionaries"), model.all_units("dictionary_rows"),
                           p.currency, rate_unit=HOME_UNIT)
    products = model.all_units("products")
    items = with_own_product(model.quote_items.where(F.col("counted") == F.lit("T")),
                             products, "inner", ("product_code",))
    items = flt.product_filter(items, p.products)
    wanted = items.join(quotes.select(*QUOTE_KEY), QUOTE_KEY, "left_semi")
    attrs = _attributes_of(model, wanted, p)
    # Items meet their quote first; the attribute rows, the largest input,
    # then take part in one shuffle join on the item key.
    item_rows = items.select("unit", "item_id", "quote_id", "renewal").join(header, QUOTE_KEY, "inner")
    facts = over_parts(attrs, lambda part: flt.attribute_filter(part, list(layout)).join(item_rows, ITEM_KEY, "inner"))
    facts = attribute_layout(facts, layout)
    decoded = decoded_attributes(facts, model.all_units("dictionaries"), model.all_units("dictionary_rows"), p.single_version)
    rate = F.col("rate")
    detail = decoded.select(
        "unit", F.col("family_no").alias("calc_number"), "version",
        F.col("customer_name").alias("cust_name"), F.col("client_id").alias("nip"),
        F.col("ndata13").alias("contract_period"), "status", F.col("created_at").alias("created"),
        F.col("vdata2").alias("loa"),
        F.col("vdata12").alias("sub_loa_discount"), F.col("vdata21").alias("sub_loa_nrc"),
        F.col("vdata4").alias("sub_loa_capex"), F.col("vdata10").alias("sub_loa_processing"),
        _converted("vdata26", rate, True).alias("result_rpp_gm"),
        _converted("vdata25", rate, True).alias("result_rpp_pb"),
        "lost_reason", "lost_comments", "lost_stage", "cust_type", "item_id",
        "salesman_name", accepted_date("status_id", "modified_at").alias("accepted"),
        renewal_mark("renewal").alias("renewal"),
        report_label(flt.DETAIL_LABELS).alias("attr_label"), F.col("rank").alias("attr_rank"), "attr_code",
        render_value(decoded, rate).alias("value"),
        "dict_id", "attr_id", "quote_id", *_amount_column(p))
    return _with_attribute_rows(detail, layout, flt.DETAIL_LABELS) if p.scaffold else detail


def _crm_key(c: Column) -> Column:
    return F.lower(F.rtrim(c))


def with_opportunity(quotes: DataFrame, crm: DataFrame) -> DataFrame:
    """Left join CRM loss reason, comments and stage by opportunity number,
    ignoring case and trailing spaces but not accents."""
    o = crm.select(F.col("opportunity_no").alias("crm_no"), "lost_reason", "lost_comments",
                   "lost_stage", _crm_key(F.col("opportunity_no")).alias("_crm_key"))
    # Quotes without a number get a key of their own, so that they don't meet in one partition.
    none = F.concat_ws(":", F.lit("\u0000"), F.col("unit"), F.col("quote_id").cast("string"))
    return (quotes.withColumn("_quote_key", F.coalesce(_crm_key(F.col("opportunity_no")), none))
            .join(o, F.col("_quote_key") == F.col("_crm_key"), "left")
            .drop("_quote_key", "_crm_key"))


def pricelist_detail(model: QuoteModel, p: ReportParams,
                     layout: dict = flt.PRICELIST_LAYOUT) -> DataFrame:
    """Per quote, price-list item and whitelisted attribute: suggested and
    final prices, decoded values and the LOB from the flag dictionary
    (20 columns).  Rates come from the reported unit's dictionary."""
    quotes = _filtered_quotes(model, p)
    header = quote_header(quotes, model.quote_results, model.quote_codes, model.salespeople,
                          surname_first=False)
    header = _results_filters(header, p)
    history = model.status_history
    if p.approved_from is not None or p.approved_to is not None:
        header = header.join(status_milestones(history), VERSION_KEY, "left")
        header = header.where(flt.day_window(F.col("approved"), p.approved_from, p.approved_to))
    header = entered_status(header, history, p.status_changed, p.status_from, p.status_to)
    dictionaries = model.all_units("dictionaries")
    rows = model.all_units("dictionary_rows")
    header = _rate_from_own_unit(header, dictionaries, rows, p.currency)
    products = model.all_units("products")
    items = with_own_product(model.quote_items, products, "inner", ("product_code", "name"))
    items = flt.product_filter(items, pricelist=True)
    lobs = lob_from_flags(dictionaries, rows, HOME_UNIT).select("product_code", "lob")
    items = items.join(dimension(lobs), "product_code", "inner")
    items = items.where(flt.lob_filter_expr(F.col("lob"), p.lobs))
    wanted = items.join(quotes.select(*QUOTE_KEY), QUOTE_KEY, "left_semi")
    attrs = _attributes_of(model, wanted, p)
    # As in the item detail: items meet their quote before the attribute rows.
    item_rows = (items.select("unit", "item_id", "quote_id", "product_code",
                              F.col("name").alias("product_name"), "lob")
                 .join(header, QUOTE_KEY, "inner"))
    facts = over_parts(attrs, lambda part: flt.attribute_filter(part, list(layout)).join(item_rows, ITEM_KEY, "inner"))
    facts = attribute_layout(facts, layout)
    decoded = decoded_attributes(facts, dictionaries, rows, p.single_version)
    detail = decoded.select(
        "unit", F.col("family_no").alias("calc_number"), "version", "status", "item_id",
        F.col("customer_name").alias("cust_name"), F.col("bid_type").alias("bid_appr_type"),
        "cust_type", "comment", "salesman_name", "user_country",
        F.col("ndata13").alias("contract_period"), F.col("vdata22").alias("sub_loa_renewal"),
        "product_name", report_label(flt.PRICELIST_LABELS).alias("attr_label"), F.col("rank").alias("attr_rank"),
        F.col("created_at").alias("created"), "product_code", "lob",
        render_value(decoded, F.col("rate")).alias("value"),
        "attr_code", "dict_id", "attr_id", "quote_id", *_amount_column(p))
    return _with_attribute_rows(detail, layout, flt.PRICELIST_LABELS) if p.scaffold else detail


def _rate_from_own_unit(df: DataFrame, dictionaries: DataFrame, rows: DataFrame,
                        currency: str) -> DataFrame:
    """Rate from each quote's own unit's rate dictionary."""
    return fx_rate_as_of(df, dictionaries, rows, currency, rate_unit=None)


def eur_lob_revenue(model: QuoteModel, start, end, currency: str = "EUR") -> DataFrame:
    """Monthly recurring revenue per quote and LOB, converted with the home
    unit's rate, for quotes created in the window."""
    quotes = flt.created_between(model.quotes, start, end).select(*QUOTE_KEY, "created_at")
    items = model.quote_items.join(quotes.select(*QUOTE_KEY), QUOTE_KEY, "left_semi")
    attrs = thin_out(model.item_attributes, items.select(*ITEM_KEY), ITEM_KEY)
    lobs = lob_revenue(items, attrs, model.all_units("products"))
    rated = fx_rate_as_of(quotes, model.all_units("dictionaries"), model.all_units("dictionary_rows"),
                          currency, rate_unit=HOME_UNIT)
    return (lobs.join(rated, QUOTE_KEY, "inner")
            .select("unit", "quote_id", "lob", "lob_val", "rate",
                    (F.col("lob_val") * F.col("rate")).alias("eur")))
