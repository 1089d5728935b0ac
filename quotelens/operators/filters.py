"""Report filters.

An unset optional parameter adds no predicate at all, so Catalyst sees only
the literal predicates that apply and pushes those on raw columns down to the
Parquet scan.  A set bound rejects rows where the column is NULL.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotelens.functions.amounts import amount, integer
from quotelens.sources.model import dimension

PRICELIST_MARK = "pricelist"

# Attribute codes and ranks of the item detail layout.
DETAIL_LAYOUT = {
    "mb_price_result": 5,
    "result_nrc": 10,
    "result_reve": 15,
    "RNL_prev_rev_result": 17,
    "location_city_ui": 20,
    "location_city_b_ui": 23,
    "location_street_b_ui": 25,
    "speed_ui": 30,
    "access_type_ui": 40,
    "access_type_b_ui": 45,
    "access_ui": 45,
    "sla_ui": 50,
}

# Labels that the item detail report shows instead of the stored ones.
DETAIL_LABELS = {
    "mb_price_result": "Marketing Price",
    "result_nrc": "Non recurring revenue",
    "result_reve": "Recurring revenue",
    "RNL_prev_rev_result": "Previous recurring revenue",
    "location_city_ui": "Client location: City (A-end)",
    "location_city_b_ui": "Client location: City (B-end)",
    "location_street_b_ui": "Client location",
    "access_type_ui": "Access Type (A-end)",
    "access_type_b_ui": "Access Type (B-end)",
    "access_ui": "Access Type (B-end)",
    "RNL_price_change_result": "Price change at renewal",
}

# Labels that the price-list report shows instead of the stored ones.
PRICELIST_LABELS = {
    "country_ui": "Local BU Price List",
    "result_sgst_price": "Recurring revenue Suggested Price",
    "recurring_reve_ui": "Recurring revenue Final Price",
    "result_mrc_discount": "MRC discount",
    "nrc_sgst_result": "Non-recurring revenue Suggested Price",
    "nrc_ui": "Non-recurring revenue Final Price",
    "result_nrc_discount": "NRC discount",
    "RNL_prev_rev_result": "Previous recurring revenue",
}

# Attribute codes and ranks of the price-list layout.
PRICELIST_LAYOUT = {
    "country_ui": 5,
    "location_city_b_ui": 10,
    "speed_ui": 15,
    "result_sgst_price": 20,
    "recurring_reve_ui": 25,
    "result_mrc_discount": 30,
    "result_decision_mkt": 33,
    "nrc_sgst_result": 35,
    "nrc_ui": 40,
    "result_nrc_discount": 45,
    "result_decision_nrc": 50,
    "RNL_prev_rev_result": 51,
}

DEFAULT_RANK = 100


def _ts(value: datetime | date) -> datetime:
    if isinstance(value, datetime):
        return value
    return datetime(value.year, value.month, value.day)


def day_window(c: Column, start: datetime | date | None, end: datetime | date | None) -> Column:
    """``start <= c < end + 1 day`` (time of day kept); unset bounds add nothing."""
    cond = F.lit(True)
    if start is not None:
        cond = cond & (c >= F.lit(_ts(start)).cast("timestamp_ntz"))
    if end is not None:
        cond = cond & (c < F.lit(_ts(end) + timedelta(days=1)).cast("timestamp_ntz"))
    return cond


def created_between(quotes: DataFrame, start: datetime | date, end: datetime | date) -> DataFrame:
    """Quotes created from ``start`` through the whole day of ``end``."""
    if start is None or end is None:
        raise ValueError("created_between needs both bounds")
    return quotes.where(day_window(F.col("created_at"), start, end))


def modified_between(quotes: DataFrame, start: datetime | date | None = None,
                     end: datetime | date | None = None) -> DataFrame:
    if start is None and end is None:
        return quotes
    return quotes.where(day_window(F.col("modified_at"), start, end))


def month_window(today: date) -> tuple[datetime, datetime]:
    """Default report window: first day of this month to first day of next."""
    start = datetime(today.year, today.month, 1)
    nxt = datetime(today.year + (today.month == 12), today.month % 12 + 1, 1)
    return start, nxt


def current_month_quotes(quotes: DataFrame, today: date) -> DataFrame:
    """Quotes of the default window; the first day of next month is included."""
    start, end = month_window(today)
    return created_between(quotes, start, end)


def quote_equals(quotes: DataFrame, results: DataFrame | None = None, family: int | None = None,
                 months: int | None = None, customer_type: int | None = None) -> DataFrame:
    """Optional equality on family number, contract months (ndata13 as integer
    text) and customer type."""
    out = quotes
    if family is not None:
        out = out.where(F.col("family_no") == F.lit(int(family)))
    if customer_type is not None:
        out = out.where(F.col("customer_type_id") == F.lit(int(customer_type)))
    if months is not None:
        if "ndata13" in out.columns:
            out = out.where(integer("ndata13") == F.lit(int(months)))
        else:
            keep = results.where(integer("ndata13") == F.lit(int(months))).select("unit", "quote_id")
            out = out.join(keep, ["unit", "quote_id"], "left_semi")
    return out


def status_level_filter(quotes: DataFrame, results: DataFrame | None = None,
                        status: int | None = 0, loa: int | None = 0) -> DataFrame:
    """Current status and approval level (vdata2 as integer text); 0 or None means any."""
    out = quotes
    if status:
        out = out.where(F.col("status_id") == F.lit(int(status)))
    if loa:
        if "vdata2" in out.columns:
            out = out.where(integer("vdata2") == F.lit(int(loa)))
        else:
            keep = results.where(integer("vdata2") == F.lit(int(loa))).select("unit", "quote_id")
            out = out.join(keep, ["unit", "quote_id"], "left_semi")
    return out


def like_pattern(text: str) -> str:
    """A LIKE pattern for 'contains text': '%' and '_' stay wildcards, every
    other character (backslash and brackets included) is literal."""
    escaped = text.replace("\\", "\\\\")
    return f"%{escaped}%"


def client_like(quotes: DataFrame, text: str | None = None) -> DataFrame:
    """Customer name contains ``text`` ignoring case (accents significant)."""
    if text is None:
        return quotes
    return quotes.where(F.lower(F.col("customer_name")).like(like_pattern(text.lower())))


def amount_between(quotes: DataFrame, results: DataFrame | None = None,
                   capex_low: float | None = None, capex_high: float | None = None,
                   mrc_low: float | None = None, mrc_high: float | None = None) -> DataFrame:
    """Inclusive bounds on ndata2 (capex) and vdata5 (MRC) in local currency."""
    bounds = [("ndata2", capex_low, capex_high), ("vdata5", mrc_low, mrc_high)]
    conds = []
    for slot, low, high in bounds:
        value = amount(slot, empty=0.0)
        if low is not None:
            conds.append(value >= F.lit(float(low)))
        if high is not None:
            conds.append(value <= F.lit(float(high)))
    if not conds:
        return quotes
    cond = conds[0]
    for c in conds[1:]:
        cond = cond & c
    if "ndata2" in quotes.columns and "vdata5" in quotes.columns:
        return quotes.where(cond)
    keep = results.where(cond).select("unit", "quote_id")
    return quotes.join(keep, ["unit", "quote_id"], "left_semi")


def item_scope(items: DataFrame, products: DataFrame | None = None, counted: bool = True,
               top_level: bool = False) -> DataFrame:
    """Counted items (counted = 'T'), optionally only those whose own product
    is top-level (subordinate = 'N')."""
    out = items
    if counted:
        out = out.where(F.col("counted") == F.lit("T"))
    if top_level:
        if "subordinate" in out.columns:
            out = out.where(F.col("subordinate") == F.lit("N"))
        else:
            tops = products.where(F.col("subordinate") == F.lit("N")).select("unit", "product_id")
            out = out.join(dimension(tops), ["unit", "product_id"], "left_semi")
    return out


def product_filter(items_with_code: DataFrame, codes: Sequence[str] | None = None,
                   pricelist: bool = False) -> DataFrame:
    """Keep items by exact product code list and/or codes containing 'pricelist'."""
    out = items_with_code
    if codes is not None:
        out = out.where(F.col("product_code").isin(list(codes)))
    if pricelist:
        out = out.where(F.lower(F.col("product_code")).contains(PRICELIST_MARK))
    return out


def attribute_filter(attributes: DataFrame, layout: Sequence[str] | dict = tuple(DETAIL_LAYOUT)) -> DataFrame:
    """Keep attribute rows whose code is in the layout (exact match)."""
    return attributes.where(F.col("attr_code").isin(list(layout)))


def lob_filter_expr(lob: Column, lobs: Sequence[str]) -> Column:
    """LOB in the list; '0' in the list also keeps NULL."""
    named = [x for x in lobs if x != "0"]
    cond = lob.isin(named) if named else F.lit(False)
    if "0" in lobs:
        cond = cond | lob.isNull()
    return cond
