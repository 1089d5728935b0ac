"""Line items, their entity-attribute-value rows and per-quote rollups.

``item_attributes`` is the largest table and is skewed: one multi-site item
can hold a tenth of all rows.  Rollups therefore never join raw attribute
rows to items.  They first reduce the attribute rows to one row per item with
conditional sums (Spark's partial aggregation collapses the hot item inside
each map task before anything is shuffled), then join that one-row-per-item
table to the items and aggregate per quote.  All codes a report needs are
computed in that single pass, and the code list is pushed to the scan.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotelens.functions.amounts import amount
from quotelens.sources.model import HOME_UNIT, dimension

ITEM_KEY = ["unit", "item_id"]
QUOTE_KEY = ["unit", "quote_id"]

# Measures summed per quote, by the attribute codes they add up.
REVENUE_CODES = ("result_reve",)
NRC_CODES = ("nrc_ui", "non_recurring_revenue_ui")
OLD_MRC_CODES = ("PT_recurring_reve_ui",)
OPEX_CODES = ("result_cost",)
OLD_OPEX_CODES = ("PT_monthly_opex_ui",)
ITEM_CAPEX_CODES = ("result_capex",)
NETWORK_CAPEX_CODES = ("capex_network_ui", "capex_network_ui1", "capex_network_ui2", "network_capex_ui")

# Codes read by the renewal and forecast rules.
RULE_CODES = (
    "result_reve",
    "user_price_result",
    "result_minimal_price",
    "result_sgst_price",
    "RNL_prev_rev_ui",
    "PT_recurring_reve_ui",
    "RNL_price_change_input",
    "PT_RNL_mnth_bn",
)


def resolve_attribute(attrs: DataFrame) -> DataFrame:
    """Add ``value_eff`` and ``dict_eff``: two-level ('DUAL') rows take the
    value from ``dual_value`` and the dictionary from ``dual_dict_name``."""
    dual = F.col("mode") == F.lit("DUAL")
    return attrs.withColumns({
        "value_eff": F.when(dual, F.col("dual_value")).otherwise(F.col("value")),
        "dict_eff": F.when(dual, F.col("dual_dict_name")).otherwise(F.col("dict_name")),
    })


def layout_rank(code: Column, layout: Mapping[str, int], default: int = 100) -> Column:
    mapping = F.create_map(*[F.lit(x) for kv in layout.items() for x in kv])
    return F.coalesce(F.try_element_at(mapping, code), F.lit(default)).cast("int")


def attribute_layout(attrs: DataFrame, layout: Mapping[str, int], default: int = 100) -> DataFrame:
    """Add ``rank`` from the layout (exact code match, else ``default``)."""
    return attrs.withColumn("rank", layout_rank(F.col("attr_code"), layout, default))


def with_own_product(items: DataFrame, products: DataFrame, how: str = "left",
                     columns: Sequence[str] = ("product_code", "subordinate", "rule_family")) -> DataFrame:
    """Attach the item's own product (same unit and product_id)."""
    p = products.select("unit", "product_id", *columns)
    return items.join(dimension(p), ["unit", "product_id"], how)


def home_lob_map(products: DataFrame, home_unit: str = HOME_UNIT) -> DataFrame:
    """Distinct (product_code, lob) of the home unit's products with a LOB."""
    return (products.where((F.col("unit") == F.lit(home_unit)) & F.col("lob").isNotNull())
            .select("product_code", "lob").distinct())


def with_product_lob(items_with_code: DataFrame, products: DataFrame,
                     home_unit: str = HOME_UNIT) -> DataFrame:
    """LOB by product code from the home unit's mapping; unmapped items drop
    out, and a code mapped to several LOBs gives one row per LOB."""
    return items_with_code.join(dimension(home_lob_map(products, home_unit)), "product_code", "inner")


def with_product_family(items: DataFrame, products: DataFrame) -> DataFrame:
    """Add ``family``: the own product's rule family (voice, standard, pricelist)."""
    return (with_own_product(items, products, "left", ("rule_family",))
            .withColumnRenamed("rule_family", "family"))


def item_facts(quotes: DataFrame, items: DataFrame, attrs: DataFrame,
               products: DataFrame) -> DataFrame:
    """Attribute rows whose item, quote and product exist in the same unit."""
    live_items = (with_own_product(items.select("unit", "item_id", "quote_id", "product_id"),
                                   products, "inner", ("product_code",))
                  .join(quotes.select(*QUOTE_KEY), QUOTE_KEY, "left_semi"))
    return (attrs.select("unit", "attr_id", "item_id", "attr_code", "value")
            .join(live_items, ITEM_KEY, "inner")
            .select("unit", "attr_id", "item_id", "quote_id", "product_code", "attr_code", "value"))


# ---------------------------------------------------------------------------
# One pass over attribute rows
# ---------------------------------------------------------------------------

def cond_sum(codes: Sequence[str], value: Column | None = None) -> Column:
    """Sum of amounts (NULL as 0) over rows with one of ``codes``; NULL when
    no such row exists."""
    value = F.coalesce(amount(F.col("value")), F.lit(0.0)) if value is None else value
    return F.sum(F.when(F.col("attr_code").isin(list(codes)), value))


def item_measures(attrs: DataFrame, measures: Mapping[str, Sequence[str]]) -> DataFrame:
    """One row per item with one conditional sum per measure.

    Only rows of the listed codes are read (the predicate reaches the scan).
    """
    codes = sorted({c for cs in measures.values() for c in cs})
    return (attrs.where(F.col("attr_code").isin(codes))
            .groupBy(*ITEM_KEY)
            .agg(*[cond_sum(cs).alias(name) for name, cs in measures.items()]))


def over_parts(attrs: DataFrame | Sequence[DataFrame], result: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``result`` of the attribute rows; given in parts that have no item in common, each is worked on alone."""
    parts = [attrs] if isinstance(attrs, DataFrame) else attrs
    return reduce(DataFrame.unionByName, map(result, parts))


def first_values(attrs: DataFrame, codes: Sequence[str]) -> DataFrame:
    """One row per item with the value of each code; the lowest attr_id wins
    when an item repeats a code, NULL when the code is absent."""
    aggs = [F.min(F.when(F.col("attr_code") == F.lit(code), F.struct("attr_id", "value")))
            .getField("value").alias(code) for code in codes]
    return (attrs.where(F.col("attr_code").isin(list(codes)))
            .groupBy(*ITEM_KEY).agg(*aggs))


def first_amounts(attrs: DataFrame, codes: Sequence[str]) -> DataFrame:
    """One row per item with each code's value parsed as an amount; the
    lowest attr_id wins when an item repeats a code (its value is parsed even
    if malformed, giving NULL).  ``min_by`` over a double and a long keeps
    the aggregate hash-based with a map-side partial step."""
    aggs = [F.min_by(amount(F.col("value")), F.when(F.col("attr_code") == F.lit(code), F.col("attr_id")))
            .alias(code) for code in codes]
    return (attrs.where(F.col("attr_code").isin(list(codes)))
            .groupBy(*ITEM_KEY).agg(*aggs))


def attribute_pivot(items: DataFrame, attrs: DataFrame, codes: Sequence[str] = RULE_CODES) -> DataFrame:
    """One row per item, one text column per code (lowest attr_id wins)."""
    return (items.select(*ITEM_KEY)
            .join(first_values(attrs, codes), ITEM_KEY, "left")
            .select(*ITEM_KEY, *codes))


def counting_items(items: DataFrame, products: DataFrame) -> DataFrame:
    """Items with counted = 'T', with flag ``top`` (own product subordinate 'N')."""
    scoped = items.where(F.col("counted") == F.lit("T"))
    with_prod = with_own_product(scoped, products, "left", ("product_code", "subordinate"))
    return with_prod.withColumn("top", F.coalesce(F.col("subordinate") == F.lit("N"), F.lit(False)))


def lob_revenue(items: DataFrame, attrs: DataFrame, products: DataFrame,
                home_unit: str = HOME_UNIT) -> DataFrame:
    """Sum of ``result_reve`` per (unit, quote_id, lob) over counted top-level
    items; LOB from the home unit's product mapping.  Local currency."""
    per_item = item_measures(attrs, {"reve": REVENUE_CODES}).where(F.col("reve").isNotNull())
    scoped = counting_items(items, products).where(F.col("top"))
    mapped = with_product_lob(scoped.select("unit", "item_id", "quote_id", "product_code"),
                              products, home_unit)
    return (mapped.join(per_item, ITEM_KEY, "inner")
            .groupBy("unit", "quote_id", "lob")
            .agg(F.sum("reve").alias("lob_val")))


ROLLUP_MEASURES = {
    "old_mrc": OLD_MRC_CODES,
    "opex": OPEX_CODES,
    "old_opex": OLD_OPEX_CODES,
    "network_capex": NETWORK_CAPEX_CODES,
    "item_capex": ITEM_CAPEX_CODES,
    "nrc": NRC_CODES,
}

# Measures summed over all counted items, subordinate ones included.
ALL_COUNTED_MEASURES = frozenset({"item_capex"})


def quote_measures(items: DataFrame, attrs: DataFrame, products: DataFrame,
                   measures: Mapping[str, Sequence[str]] = ROLLUP_MEASURES) -> DataFrame:
    """Per quote with any counted item: each measure summed over counted
    top-level items (``item_capex`` over all counted items); NULL when no
    matching attribute row exists.  Renewed and all top-level item counts
    come from the same pass."""
    per_item = item_measures(attrs, measures)
    joined = counting_items(items, products).join(per_item, ITEM_KEY, "left")
    return joined.groupBy(*QUOTE_KEY).agg(*_measure_sums(measures))


def _measure_sums(measures: Mapping[str, Sequence[str]]) -> list[Column]:
    """Sums of per-item measures and the item counts, over rows of ``counting_items``."""
    aggs = []
    for name in measures:
        value = F.col(name)
        if name not in ALL_COUNTED_MEASURES:
            value = F.when(F.col("top"), value)
        aggs.append(F.sum(value).alias(name))
    return aggs + [F.count_if(F.col("top")).alias("all_items"),
                   F.count_if(F.col("top") & (F.col("renewal") == F.lit("T"))).alias("renewed_items")]


def quote_measures_by_lob(items: DataFrame, attrs: DataFrame | Sequence[DataFrame], products: DataFrame,
                          measures: Mapping[str, Sequence[str]], home_unit: str = HOME_UNIT) -> DataFrame:
    """``quote_measures`` with ``lob_vals``, the rows of ``lob_revenue`` as an
    array of (lob, lob_val), from one pass over the attribute rows.

    Items are first summed per quote and set of LOBs that their product maps to;
    a quote has few such sets, so collecting them per quote is bounded.
    """
    lobs = (home_lob_map(products, home_unit).groupBy("product_code")
            .agg(F.sort_array(F.collect_set("lob")).alias("lobs")))
    per_item = over_parts(attrs, lambda part: item_measures(part, {**measures, "reve": REVENUE_CODES}))
    parts = (counting_items(items, products).join(dimension(lobs), "product_code", "left")
             .join(per_item, ITEM_KEY, "left")
             .groupBy(*QUOTE_KEY, "lobs")
             .agg(*_measure_sums(measures), F.sum(F.when(F.col("top"), F.col("reve"))).alias("reve")))
    earning = F.when(F.col("lobs").isNotNull() & F.col("reve").isNotNull(), F.struct("lobs", "reve"))
    quotes = parts.groupBy(*QUOTE_KEY).agg(
        *[F.sum(c).alias(c) for c in (*measures, "all_items", "renewed_items")], F.collect_list(earning).alias("_parts"))
    names = F.array_sort(F.array_distinct(F.flatten(F.transform("_parts", lambda x: x["lobs"]))))

    def revenue(lob: Column) -> Column:
        own = F.filter("_parts", lambda x: F.array_contains(x["lobs"], lob))
        return F.aggregate(own, F.lit(0.0), lambda total, x: total + x["reve"])

    return quotes.withColumn("lob_vals", F.transform(
        names, lambda lob: F.struct(lob.alias("lob"), revenue(lob).alias("lob_val")))).drop("_parts")


def quote_rollups(quotes: DataFrame, items: DataFrame, attrs: DataFrame,
                  products: DataFrame) -> DataFrame:
    """Every quote with old_mrc, opex, old_opex, network_capex, item_capex."""
    names = ["old_mrc", "opex", "old_opex", "network_capex", "item_capex"]
    m = quote_measures(items, attrs, products, {k: ROLLUP_MEASURES[k] for k in names})
    return quotes.select(*QUOTE_KEY).join(m.select(*QUOTE_KEY, *names), QUOTE_KEY, "left")


def item_nrc_total(quotes: DataFrame, items: DataFrame, attrs: DataFrame,
                   products: DataFrame) -> DataFrame:
    m = quote_measures(items, attrs, products, {"nrc": NRC_CODES})
    return quotes.select(*QUOTE_KEY).join(m.select(*QUOTE_KEY, "nrc"), QUOTE_KEY, "left")


def item_counts(quotes: DataFrame, items: DataFrame, products: DataFrame) -> DataFrame:
    """Quotes with counted top-level items: all_items and renewed_items."""
    scoped = counting_items(items, products).where(F.col("top"))
    counts = (scoped.groupBy(*QUOTE_KEY)
              .agg(F.count(F.lit(1)).alias("all_items"),
                   F.count_if(F.col("renewal") == F.lit("T")).alias("renewed_items")))
    return counts.join(quotes.select(*QUOTE_KEY), QUOTE_KEY, "left_semi")


def renewal_class_expr(all_items: Column, renewed: Column) -> Column:
    """'Yes' when all are renewed (0 of 0 included), 'No' when none, else 'Mix'."""
    return (F.when(renewed == all_items, F.lit("Yes"))
            .when(renewed == 0, F.lit("No"))
            .otherwise(F.lit("Mix")))


def renewal_class(quotes: DataFrame, items: DataFrame, products: DataFrame) -> DataFrame:
    counts = item_counts(quotes, items, products)
    out = (quotes.select(*QUOTE_KEY).join(counts, QUOTE_KEY, "left")
           .fillna(0, ["all_items", "renewed_items"]))
    return out.withColumn("class", renewal_class_expr(F.col("all_items"), F.col("renewed_items")))


def item_capex(items: DataFrame, attrs: DataFrame) -> DataFrame:
    """Per quote: result_capex over all counted items (no product needed)."""
    per_item = item_measures(attrs, {"item_capex": ITEM_CAPEX_CODES})
    scoped = items.where(F.col("counted") == F.lit("T")).select("unit", "item_id", "quote_id")
    return (scoped.join(per_item, ITEM_KEY, "inner")
            .groupBy(*QUOTE_KEY).agg(F.sum("item_capex").alias("item_capex")))


def total_capex(quotes: DataFrame, results: DataFrame, items: DataFrame, attrs: DataFrame) -> DataFrame:
    """item_capex + one-time capex (ndata2), each missing side read as 0."""
    one_time = results.select(*QUOTE_KEY, amount("ndata2").alias("one_time"))
    return (quotes.select(*QUOTE_KEY)
            .join(item_capex(items, attrs), QUOTE_KEY, "left")
            .join(one_time, QUOTE_KEY, "left")
            .select(*QUOTE_KEY, (F.coalesce(F.col("item_capex"), F.lit(0.0))
                                 + F.coalesce(F.col("one_time"), F.lit(0.0))).alias("total_capex")))
