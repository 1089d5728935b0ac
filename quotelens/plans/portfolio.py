"""Views over the whole quote register: funnel, revenue under contract, lost
deals, monthly finance totals, the price-list sheet, and audits of stored data.

Each function takes a ``QuoteModel`` and returns one aggregate or sheet. Rows
are reduced per quote, item or key before they are joined, so that one busy
unit or one multi-site item does not end up in a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotelens.functions.amounts import amount, integer, normalize_discount
from quotelens.functions.labels import STATUS_ACCEPTED, STATUS_APPROVED, STATUS_SENT_FOR_APPROVAL
from quotelens.operators import filters as flt
from quotelens.operators.attributes import (
    ITEM_KEY, QUOTE_KEY, ROLLUP_MEASURES, lob_revenue, quote_measures_by_lob, resolve_attribute, with_own_product)
from quotelens.operators.history import VERSION_KEY, first_time_in, status_milestones
from quotelens.operators.keyfilter import thin_out
from quotelens.operators.lookups import fx_rate_as_of, one_lob_per_code
from quotelens.operators.renewals import level_at, quotes_with_thresholds, renewal_approvals
from quotelens.plans.reports import CONVERTED_SLOTS, CONVERTED_SLOTS_NULL_ZERO, quote_header, with_opportunity
from quotelens.sources.model import HOME_UNIT, QuoteModel, dimension

DAY_MICROSECONDS = 86_400_000_000
LAST_YEAR = 9999


def month_of(at: Column) -> Column:
    return F.trunc(at, "month")


def _rated(quotes: DataFrame, model: QuoteModel, currency: str, rate_unit: str | None = HOME_UNIT) -> DataFrame:
    return fx_rate_as_of(quotes, model.all_units("dictionaries"), model.all_units("dictionary_rows"),
                         currency, rate_unit=rate_unit)


def quote_funnel(model: QuoteModel) -> DataFrame:
    """Per unit and month of creation: quotes, how many were ever sent for approval,
    approved and accepted, and the median days from creation to first approval."""
    events = model.status_history.groupBy(*VERSION_KEY).agg(
        first_time_in(STATUS_SENT_FOR_APPROVAL).alias("sent"), first_time_in(STATUS_APPROVED).alias("approved"),
        first_time_in(STATUS_ACCEPTED).alias("accepted"))
    quotes = model.quotes.select(*VERSION_KEY, "created_at").join(events, VERSION_KEY, "left")
    days = F.timestamp_diff("MICROSECOND", F.col("created_at"), F.col("approved")) / DAY_MICROSECONDS
    return quotes.groupBy("unit", month_of(F.col("created_at")).alias("month")).agg(
        F.count("*").alias("quotes"), F.count("sent").alias("sent"), F.count("approved").alias("approved"),
        F.count("accepted").alias("accepted"), F.median(days).alias("median_days"))


def contracted_revenue(model: QuoteModel, currency: str = "EUR") -> DataFrame:
    """Monthly recurring revenue under contract per unit, calendar month and LOB.

    Of each quote family, the version accepted last counts, from the month of its
    acceptance for its contract length. Lengths that are no whole number of
    months from 1 give no revenue; the calendar ends with the year 9999.
    """
    accepted = (model.quotes.where(F.col("status_id") == F.lit(STATUS_ACCEPTED))
                .join(status_milestones(model.status_history).where(F.col("accepted").isNotNull()), VERSION_KEY)
                .groupBy("unit", "family_no")
                .agg(F.max(F.struct("accepted", "quote_id", "created_at")).alias("last"))
                .select("unit", "last.*"))
    months = amount("ndata13")
    lengths = model.quote_results.select(*QUOTE_KEY, months.alias("months")).where((months >= 1) & (months == F.floor(months)))
    left = (F.lit(LAST_YEAR) - F.year("accepted")) * 12 + 12 - F.month("accepted")
    running = (_rated(accepted.join(lengths, QUOTE_KEY), model, currency)
               .withColumn("first", month_of(F.col("accepted")))
               .withColumn("more", F.least(F.col("months") - 1, left).cast("int")))
    items = model.quote_items.join(accepted.select(*QUOTE_KEY), QUOTE_KEY, "left_semi")
    lobs = lob_revenue(items, model.item_attributes, model.all_units("products"))
    month = F.explode(F.transform(F.sequence(F.lit(0), F.col("more")), lambda i: F.add_months("first", i)))
    return (running.join(lobs, QUOTE_KEY).select("unit", "lob", (F.col("lob_val") * F.col("rate")).alias("value"), month.alias("month"))
            .groupBy("unit", "month", "lob").agg(F.count("*").alias("contracts"), F.sum("value").alias("revenue")))


def lost_revenue(model: QuoteModel, currency: str = "EUR") -> DataFrame:
    """Lost deals and their monthly revenue per unit, CRM loss reason and stage.

    A deal is the newest version of a quote family. One that matches several CRM
    records counts once for each reason and stage.
    """
    newest = (model.quotes.groupBy("unit", "family_no")
              .agg(F.max(F.struct("created_at", "quote_id", "opportunity_no")).alias("last")).select("unit", "last.*"))
    lost = (with_opportunity(newest, model.all_units("opportunities")).where(F.col("lost_reason").isNotNull())
            .select(*QUOTE_KEY, "created_at", "lost_reason", "lost_stage").distinct())
    revenue = model.quote_results.select(*QUOTE_KEY, amount("vdata5", empty=0.0).alias("mrc"))
    return (_rated(lost, model, currency).join(revenue, QUOTE_KEY, "left")
            .groupBy("unit", "lost_reason", "lost_stage")
            .agg(F.count("*").alias("deals"), F.sum(F.col("mrc") * F.col("rate")).alias("mrc")))


def unit_finance_totals(model: QuoteModel, currency: str = "EUR") -> DataFrame:
    """Finance measures in one currency, summed per unit, month of creation and LOB.

    A quote counts in each LOB it has revenue in, or once under a NULL LOB.
    Apart from ``lob_val``, measures belong to the whole quote and count in full
    in each of its LOBs, so they don't add up over LOBs.
    """
    header = _rated(quote_header(model.quotes, model.quote_results, model.quote_codes, model.salespeople), model, currency)
    rollups = ["old_mrc", "opex", "old_opex", "network_capex", "item_capex"]
    measures = quote_measures_by_lob(model.quote_items, model.item_attributes, model.all_units("products"),
                                     {name: ROLLUP_MEASURES[name] for name in rollups})
    rate = F.col("rate")
    previous = F.coalesce(amount("ndata23", empty=0.0), F.col("old_mrc"), F.lit(0.0))
    money = {name: amount(slot, empty=0.0) for name, slot in CONVERTED_SLOTS.items()}
    money |= {name: F.coalesce(amount(slot, empty=0.0), F.lit(0.0)) for name, slot in CONVERTED_SLOTS_NULL_ZERO.items()}
    money |= {name: F.col(name) for name in rollups} | {"mrc_change": amount("vdata5", empty=0.0) - previous}
    counts = [F.when(F.col("all_items") > 0, F.col(c)).alias(c) for c in ("all_items", "renewed_items")]
    rows = (header.join(measures, QUOTE_KEY, "left")
            .select("unit", month_of(F.col("created_at")).alias("month"), "rate", F.explode_outer("lob_vals").alias("_lob"),
                    *[(value * rate).alias(name) for name, value in money.items()], *counts))
    return (rows.groupBy("unit", "month", F.col("_lob.lob").alias("lob"))
            .agg(F.count("*").alias("quotes"), F.sum(F.col("_lob.lob_val") * rate).alias("lob_val"),
                 *[F.sum(c).alias(c) for c in (*money, "all_items", "renewed_items")]))


# Columns of the price-list sheet by attribute code; amounts are converted, texts decoded.
SHEET_AMOUNTS = {"suggested_mrc": "result_sgst_price", "final_mrc": "recurring_reve_ui", "suggested_nrc": "nrc_sgst_result",
                 "final_nrc": "nrc_ui", "previous_mrc": "RNL_prev_rev_result"}
SHEET_TEXTS = {"local_price_list": "country_ui", "city": "location_city_b_ui", "bandwidth": "speed_ui",
               "mrc_discount": "result_mrc_discount", "mrc_decision": "result_decision_mkt",
               "nrc_discount": "result_nrc_discount", "nrc_decision": "result_decision_nrc"}
SHEET_COLUMNS = ("local_price_list", "city", "bandwidth", "suggested_mrc", "final_mrc", "mrc_discount", "mrc_decision",
                 "suggested_nrc", "final_nrc", "nrc_discount", "nrc_decision", "previous_mrc")


def pricelist_matrix(model: QuoteModel, currency: str = "EUR") -> DataFrame:
    """One row per price-list item with prices, discounts and decisions side by side.

    Amounts use the rate of the quote's own unit. Dictionary codes are decoded in the
    version valid at the quote's creation: its country before 'ALL', then the latest.
    """
    dictionaries, rows = model.all_units("dictionaries"), model.all_units("dictionary_rows")
    header = quote_header(model.quotes, model.quote_results, model.quote_codes, model.salespeople)
    quotes = _rated(header.select(*QUOTE_KEY, "created_at", "country_code"), model, currency, rate_unit=None)
    items = flt.product_filter(with_own_product(model.quote_items.select(*ITEM_KEY, "quote_id", "product_id"),
                                                model.all_units("products"), "inner", ("product_code",)), pricelist=True)
    items = (items.join(dimension(one_lob_per_code(dictionaries, rows, HOME_UNIT)), "product_code")
             .join(quotes, QUOTE_KEY))
    codes = SHEET_AMOUNTS | SHEET_TEXTS
    attrs = resolve_attribute(model.item_attributes.where(F.col("attr_code").isin(list(codes.values()))))
    wanted = F.when(F.col("kind") == F.lit("Dictionary"), F.col("dict_eff"))
    facts = items.join(attrs.select(*ITEM_KEY, "attr_id", "attr_code", "value_eff", wanted.alias("wanted"), "kind"), ITEM_KEY, "left")
    versions = dimension(dictionaries.select(
        F.col("unit").alias("_du"), F.col("name").alias("_dn"), F.col("country_code").alias("_dc"), "valid_from", "valid_to", "dict_id"))
    valid = ((F.col("unit") == F.col("_du")) & (F.col("wanted") == F.col("_dn"))
             & F.col("_dc").isin(F.lit("ALL"), F.col("country_code")) & (F.col("valid_from") <= F.col("created_at"))
             & (F.col("valid_to").isNull() | (F.col("created_at") <= F.col("valid_to"))))
    labels = dimension(rows.groupBy(F.col("unit").alias("_ru"), F.col("dict_id").alias("_rd"),
                                    F.substring(F.col("code").cast("string"), 1, 100).alias("_rc"))
                       .agg(F.min_by(F.try_element_at("cells", F.lit(1)), "row_id").alias("decoded")))
    same = ((F.col("unit") == F.col("_ru")) & (F.col("dict_id") == F.col("_rd"))
            & (F.substring("value_eff", 1, 100) == F.col("_rc")))
    facts = facts.join(versions, valid, "left").join(labels, same, "left").withColumn(
        "text", F.when(F.col("kind") == F.lit("Dictionary"), F.col("decoded")).otherwise(F.col("value_eff")))
    # The lowest attr_id first; among the versions of its dictionary, the preferred one.
    preference = F.struct(-F.col("attr_id"), F.coalesce(F.col("_dc") != F.lit("ALL"), F.lit(False)), "valid_from", "dict_id")

    def cell(name: str) -> Column:
        value = amount("value_eff") * F.col("rate") if name in SHEET_AMOUNTS else F.col("text")
        return F.max_by(value, F.when(F.col("attr_code") == F.lit(codes[name]), preference)).alias(name)

    return (facts.groupBy("unit", "quote_id", "item_id", "product_code", "lob").agg(*[cell(c) for c in SHEET_COLUMNS]))


def quote_revisions(model: QuoteModel) -> DataFrame:
    """What each quote version changed against the one before it in its family.

    Versions follow each other by number, then by quote. Changes are in local currency and NULL where either
    side has no value. Items are counted by product: each quote's counts are added to its own row and taken
    from the next version's, so that no list of items is ever compared.
    """
    number = F.coalesce(F.when(F.col("version").rlike("^[0-9]+$"), F.col("version").try_cast("decimal(38,0)")), F.lit(0))
    family = Window.partitionBy("unit", "family_no").orderBy(number, "quote_id")
    measures = {"mrc": amount("vdata5", empty=0.0), "nrc": amount("ndata12", empty=0.0), "capex": amount("ndata2", empty=0.0),
                "months": integer("ndata13"), "discount": normalize_discount("vdata11", "zero")}
    results = model.quote_results.select(*QUOTE_KEY, *[value.alias(name) for name, value in measures.items()])
    versions = (model.quotes.select(*QUOTE_KEY, "family_no", "version").join(results, QUOTE_KEY, "left")
                .select(*QUOTE_KEY, *measures, F.lag(F.struct("quote_id", *measures)).over(family).alias("before"),
                        F.lead("quote_id").over(family).alias("next")))
    counted = with_own_product(model.quote_items.where(F.col("counted") == F.lit("T")), model.all_units("products"), "inner", ("product_code",))
    counts = counted.groupBy(*QUOTE_KEY, "product_code").agg(F.count("*").alias("n"))
    sides = F.explode(F.array(F.struct("quote_id", F.col("n").alias("more")), F.struct(F.col("next").alias("quote_id"), (-F.col("n")).alias("more"))))
    items = (counts.join(versions.select(*QUOTE_KEY, "next"), QUOTE_KEY).select("unit", "product_code", sides.alias("side"))
             .groupBy("unit", "side.quote_id", "product_code").agg(F.sum("side.more").alias("more"))
             .groupBy(*QUOTE_KEY).agg(F.sum(F.greatest("more", F.lit(0))).alias("items_added"),
                                      F.sum(F.greatest(-F.col("more"), F.lit(0))).alias("items_removed")))
    return (versions.where("before is not null").join(items, QUOTE_KEY, "left")
            .select(*QUOTE_KEY, F.col("before.quote_id").alias("previous_quote_id"),
                    *[(F.col(name) - F.col(f"before.{name}")).alias(f"{name}_change") for name in measures],
                    *[F.coalesce(name, F.lit(0)).cast("long").alias(name) for name in ("items_added", "items_removed")]))


def threshold_what_if(model: QuoteModel, percents: Sequence[int] = (50, 100, 200), currency: str = "EUR") -> DataFrame:
    """Per unit, percentage and approval level: renewals, and their revenue, that would need the level.

    The price-cut thresholds are multiplied by each percentage; the revenue limit and the band stay. At 100
    the levels are today's. Quotes without a level, such as costing updates, are counted under NULL.
    """
    quotes = quotes_with_thresholds(model.quotes, model.quote_items, model.item_attributes, model.all_units("products"),
                                    model.dictionaries, model.dictionary_rows)
    renewed = model.quote_items.where(F.col("renewal") == F.lit("T")).select(*QUOTE_KEY)
    levels = F.explode(F.array(*[F.struct(F.lit(p).alias("percent"), level_at(p).alias("level")) for p in percents]))
    return (_rated(quotes.join(renewed, QUOTE_KEY, "left_semi"), model, currency)
            .select("unit", (F.col("renewal_revenue") * F.col("rate")).alias("value"), levels.alias("case"))
            .groupBy("unit", "case.percent", "case.level").agg(F.count("*").alias("quotes"), F.sum("value").alias("revenue")))


def status_at_month_end(model: QuoteModel, currency: str = "EUR") -> DataFrame:
    """Per unit, month and status: quotes whose latest event by the end of the month has the status, and their monthly revenue.

    Months run up to that of the latest event. Quotes only count where their status changes: they enter one
    status and leave another, and running totals over the months, exact to ten decimals, give who is there.
    """
    last_month = model.status_history.agg(F.max(month_of(F.col("changed_at")))).first()[0]
    by_month = (model.status_history.groupBy(*VERSION_KEY, month_of(F.col("changed_at")).alias("month"))
                .agg(F.max(F.struct("changed_at", "event_id", "status_id"))["status_id"].alias("status_id")))
    stays = by_month.withColumn("left", F.lead("month").over(Window.partitionBy(*VERSION_KEY).orderBy("month")))
    revenue = model.quote_results.select(*QUOTE_KEY, amount("vdata5", empty=0.0).alias("mrc"))
    quotes = (_rated(model.quotes.select(*VERSION_KEY, "quote_id", "created_at").join(revenue, QUOTE_KEY, "left"), model, currency)
              .select(*VERSION_KEY, (F.col("mrc") * F.col("rate")).try_cast("decimal(38,10)").alias("value")))
    moves = F.explode(F.array(F.struct("month", F.lit(1).alias("sign")), F.struct(F.col("left").alias("month"), F.lit(-1).alias("sign"))))
    changes = (quotes.join(stays, VERSION_KEY).select("unit", "status_id", "value", moves.alias("move")).where("move.month is not null")
               .groupBy("unit", "status_id", "move.month")
               .agg(F.sum("move.sign").alias("quotes"), F.sum(F.when(F.col("value").isNotNull(), F.col("move.sign"))).alias("valued"),
                    F.sum(F.when(F.col("move.sign") > 0, F.col("value")).otherwise(-F.col("value"))).alias("mrc")))
    months = Window.partitionBy("unit", "status_id").orderBy("month")
    total = lambda c: F.sum(c).over(months.rowsBetween(Window.unboundedPreceding, 0)).alias(c)
    until = F.coalesce(F.add_months(F.lead("month").over(months), -1), F.lit(last_month).cast("date"))
    return (changes.select("unit", "status_id", total("quotes"), total("valued"), total("mrc"), "month", until.alias("until"))
            .where(F.col("quotes") > 0)
            .select("unit", F.explode(F.sequence("month", "until", F.expr("interval 1 month"))).alias("month"), "status_id", "quotes",
                    F.when(F.col("valued") > 0, F.col("mrc").cast("double")).alias("mrc")))


def renewal_decision_audit(model: QuoteModel) -> DataFrame:
    """Per unit, stored and computed renewal decision: number of quotes and whether the two agree."""
    text = lambda c: F.nullif(F.trim(c), F.lit(""))
    stored = model.quote_results.select(*QUOTE_KEY, text("vdata22").alias("stored"))
    computed = renewal_approvals(model.quotes, model.quote_items, model.item_attributes, model.all_units("products"),
                                 model.dictionaries, model.dictionary_rows).select(*QUOTE_KEY, text("code").alias("computed"))
    return (model.quotes.select(*QUOTE_KEY).join(stored, QUOTE_KEY, "left").join(computed, QUOTE_KEY, "left")
            .groupBy("unit", "stored", "computed").agg(F.count("*").alias("quotes"))
            .withColumn("agrees", F.col("stored").eqNullSafe(F.col("computed"))))


def _references(model: QuoteModel) -> list[tuple[str, DataFrame, list[Column], DataFrame, list[Column]]]:
    """(reference, rows, their key, target rows, target key) of every reference in the model."""
    own = lambda *names: [F.col(n) for n in names]
    codes = lambda name: model.quote_codes.where(F.col("code_set") == F.lit(name))
    number = [F.lower(F.rtrim("opportunity_no"))]
    return [
        ("quotes.status_id", model.quotes, own("status_id"), codes("status"), own("code_id")),
        ("status_history.status_id", model.status_history, own("status_id"), codes("status"), own("code_id")),
        ("quotes.customer_type_id", model.quotes, own("customer_type_id"), codes("customer_type"), own("code_id")),
        ("quotes.created_by", model.quotes, own("created_by"), model.salespeople, own("user_id")),
        ("quotes.quote_id", model.quotes, own("quote_id"), model.quote_results, own("quote_id")),
        ("quotes.opportunity_no", model.quotes, number, model.all_units("opportunities"), number),
        ("quote_results.quote_id", model.quote_results, own("quote_id"), model.quotes, own("quote_id")),
        ("quote_items.quote_id", model.quote_items, own("quote_id"), model.quotes, own("quote_id")),
        ("status_history.version", model.status_history, own("version", "family_no"), model.quotes, own("version", "family_no")),
        ("quote_items.product_id", model.quote_items, own("product_id"), model.products, own("product_id")),
        ("quote_items.parent_item_id", model.quote_items, own("parent_item_id"), model.quote_items, own("item_id")),
        ("item_attributes.item_id", model.item_attributes, own("item_id"), model.quote_items, own("item_id")),
        ("voice_traffic.item_id", model.voice_traffic, own("item_id"), model.quote_items, own("item_id")),
        ("dictionary_rows.dict_id", model.dictionary_rows, own("dict_id"), model.dictionaries, own("dict_id")),
    ]


def broken_references(model: QuoteModel, folder: str) -> DataFrame:
    """Per unit and reference: rows with a value to check, and those whose target is missing.

    The rows without a target are written to ``folder``/rows as (unit, reference, row
    as JSON). Rows are counted per key before the join, so one key with very many
    rows is no burden, and few rows other than those set aside are shuffled as a whole.
    Opportunities have no unit; all other targets must be in the row's.
    """
    spark, by_key = model.spark, ["unit", "reference", "key"]
    keyed, sources = [], []
    for name, rows, key, target, target_key in _references(model):
        on = ["unit"] if "unit" in target.columns else []
        parts = [f"k{i}" for i in range(len(key))]
        values = rows.where(key[0].isNotNull()).withColumns(dict(zip(parts, key)))
        found = target.select(*on, *[c.alias(p) for c, p in zip(target_key, parts)]).distinct().withColumn("found", F.lit(True))
        counts = values.groupBy("unit", *parts).agg(F.count("*").alias("rows")).join(found, [*on, *parts], "left")
        text = F.to_json(F.struct(*parts)) if len(parts) > 1 else F.col(parts[0]).cast("string")
        missing = F.col("found").isNull()
        keyed.append(counts.select("unit", F.lit(name).alias("reference"), F.when(missing, text).alias("key"), "rows",
                                   missing.alias("missing")))
        sources.append((values.withColumns({"reference": F.lit(name), "key": text}), rows.columns))
    union = lambda frames: frames[0] if len(frames) == 1 else frames[0].union(union(frames[1:]))
    union(keyed).write.parquet(f"{folder}/keys")
    keys = spark.read.parquet(f"{folder}/keys")
    missing = keys.where("missing").select(*by_key)
    likely = [thin_out(rows, missing, by_key).select(*by_key, F.to_json(F.struct(*columns)).alias("row")) for rows, columns in sources]
    union(likely).join(missing, by_key, "left_semi").drop("key").write.parquet(f"{folder}/rows")
    return keys.groupBy("unit", "reference").agg(
        F.sum("rows").alias("checked"), F.sum(F.when(F.col("missing"), F.col("rows")).otherwise(0)).alias("missing"))
