"""Dated, country-scoped dictionary lookups.

Dictionaries are versioned lookup tables: a version has a name, a country (or
'ALL'), a closed validity interval ``[valid_from, valid_to]`` (open when
``valid_to`` is NULL) and column titles; its rows carry cells aligned with the
titles, the first cell being the row key.

Dictionaries have a fixed size, so every lookup here reduces them to a small
table first and broadcasts it.  Where a quote needs exactly one version, that
table has one row per unit with the validity intervals of all dictionaries a
report reads, and an expression picks the version.  So one broadcast join on the
unit serves all of them, and the fact side is never shuffled or re-aggregated.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotelens.functions.amounts import amount, plain_number
from quotelens.sources.model import dimension

# What decides which version of a dictionary is valid.
VERSION_FIELDS = ("valid_from", "dict_id", "country_code", "valid_to")


def _one_microsecond() -> Column:
    return F.expr("INTERVAL 1 MICROSECOND")


RATE_DICTIONARY = "com_exchange_rates"
LOB_DICTIONARY = "com_lobs"
NO_LOB_LABEL = "Service not corresponding to LOB - error in com_lobs dictionary"


def _valid_at(at: Column, valid_from: Column, valid_to: Column) -> Column:
    return (valid_from <= at) & (valid_to.isNull() | (at <= valid_to))


def dictionary_cells(dictionaries: DataFrame, rows: DataFrame) -> DataFrame:
    """One row per (dictionary row, titled column ordinal >= 2).

    Columns: unit, dict_id, name, country_code, valid_from, valid_to, code,
    row_key, ordinal, title, value.  Lists are 1-based; a missing or NULL cell
    gives a NULL value.  Rows without a version are dropped.
    """
    versions = dictionaries.select("unit", "dict_id", "name", "country_code",
                                   "valid_from", "valid_to", "titles")
    joined = rows.select("unit", "dict_id", "code", "cells").join(
        dimension(versions), ["unit", "dict_id"], "inner")
    n = F.size("titles")
    ordinals = F.when(n >= 2, F.sequence(F.lit(2), n)).otherwise(F.array().cast("array<int>"))
    return (joined
            .select("*", F.explode(ordinals).alias("ordinal"))
            .select("unit", "dict_id", "name", "country_code", "valid_from", "valid_to", "code",
                    F.try_element_at("cells", F.lit(1)).alias("row_key"),
                    "ordinal",
                    F.try_element_at("titles", F.col("ordinal")).alias("title"),
                    F.try_element_at("cells", F.col("ordinal")).alias("value")))


def versions_named(dictionaries: DataFrame, name: str | Column) -> DataFrame:
    cond = F.col("name") == (F.lit(name) if isinstance(name, str) else name)
    return dictionaries.where(cond)


def keyed_row(dictionaries: DataFrame, rows: DataFrame, row_key: str) -> DataFrame:
    """Each version with the cells of its row whose key is ``row_key``.

    The lowest code wins when several rows share the key; a version without
    such a row keeps NULL cells.  Columns: every version column plus ``cells``.
    """
    found = (rows.where(F.try_element_at("cells", F.lit(1)) == F.lit(row_key)).groupBy("unit", "dict_id")
             .agg(F.min(F.struct("code", "cells")).alias("_row")))
    return (dictionaries.join(dimension(found), ["unit", "dict_id"], "left")
            .withColumn("cells", F.col("_row.cells")).drop("_row"))


def cell_under(titles: Column, cells: Column, title: Column) -> Column:
    """The cell under the first column titled ``title`` (NULL if none)."""
    pos = F.array_position(titles, title)
    return F.when(pos > 0, F.try_element_at(cells, pos.cast("int")))


# ---------------------------------------------------------------------------
# Disjoint validity spans
# ---------------------------------------------------------------------------

def winner_spans(versions: DataFrame, keys: Sequence[str],
                 priority: Sequence[Column]) -> DataFrame:
    """Cut overlapping versions into disjoint half-open spans with one winner.

    ``versions`` needs ``keys``, ``dict_id``, ``valid_from`` and ``valid_to``
    (closed, NULL for open).  Within each key, every instant covered by some
    version lies in exactly one output span ``[span_from, span_to)``
    (``span_to`` NULL when open), naming the covering version that sorts
    first by ``priority`` (descending).  Adjacent spans with the same winner
    are merged.  Only for small (dictionary-sized) inputs.
    """
    keys = list(keys)
    v = versions.select(*keys, "dict_id", "valid_from",
                        (F.col("valid_to") + _one_microsecond()).alias("end_excl"),
                        F.struct(*priority).alias("_prio"))
    bounds = (v.select(*keys, F.col("valid_from").alias("b"))
              .union(v.where(F.col("end_excl").isNotNull()).select(*keys, F.col("end_excl").alias("b")))
              .distinct())
    by_key = Window.partitionBy(*keys).orderBy("b")
    pieces = bounds.select(*keys, F.col("b").alias("p_from"),
                           F.lead("b").over(by_key).alias("p_to"))
    cover = (pieces.join(v, keys)
             .where((F.col("valid_from") <= F.col("p_from"))
                    & (F.col("end_excl").isNull()
                       | (F.col("p_to").isNotNull() & (F.col("end_excl") >= F.col("p_to")))))
             .groupBy(*keys, "p_from", "p_to")
             .agg(F.max_by("dict_id", "_prio").alias("dict_id")))
    ordered = Window.partitionBy(*keys).orderBy("p_from")
    continues = ((F.lag("dict_id").over(ordered) == F.col("dict_id"))
                 & (F.lag("p_to").over(ordered) == F.col("p_from")))
    islands = (cover
               .select("*", F.when(continues, 0).otherwise(1).alias("_new"))
               .select("*", F.sum("_new").over(ordered.rowsBetween(Window.unboundedPreceding, 0))
                       .alias("_island")))
    return (islands.groupBy(*keys, "_island", "dict_id")
            .agg(F.min("p_from").alias("span_from"),
                 F.when(F.count_if(F.col("p_to").isNull()) > 0, F.lit(None))
                  .otherwise(F.max("p_to")).alias("span_to"))
            .select(*keys, "span_from", "span_to", "dict_id"))


def one_rate_per_instant(dictionaries: DataFrame, name: str = RATE_DICTIONARY) -> DataFrame:
    """Disjoint spans of the rate versions of each unit, latest start winning.

    Columns: unit, span_from, span_to, dict_id.  Country is not checked.
    """
    versions = versions_named(dictionaries, name)
    return winner_spans(versions, ["unit"], [F.col("valid_from"), F.col("dict_id")])


# ---------------------------------------------------------------------------
# One version per row
# ---------------------------------------------------------------------------

def _preferred(versions: Column, at: Column, country: Column) -> Column:
    """The id of the version valid at ``at``: the country beats 'ALL', then the latest start, then the highest id."""
    own = lambda v: F.coalesce(v["country_code"] == country, F.lit(False))
    valid = F.filter(versions, lambda v: (own(v) | (v["country_code"] == F.lit("ALL"))) & _valid_at(at, v["valid_from"], v["valid_to"]))
    return F.array_max(F.transform(valid, lambda v: F.struct(
        own(v).alias("own"), v["valid_from"].alias("start"), v["dict_id"].alias("id"))))["id"]


def attach_versions(df: DataFrame, dictionaries: DataFrame, names: Mapping[str, str | Column],
                    at: str = "created_at", country: str = "country_code") -> DataFrame:
    """Add one column per entry of ``names``: the version of that dictionary valid for each row of ``df``.

    A name may be a condition on ``dictionaries``, for units that read differently named
    ones.  Same unit, valid at ``at``; the row's country beats 'ALL', then the latest start,
    then the highest id.  All names share one broadcast join on the unit.
    """
    version = F.struct(*VERSION_FIELDS)
    named = {out: F.col("name") == F.lit(name) if isinstance(name, str) else name for out, name in names.items()}
    intervals = dictionaries.groupBy(F.col("unit").alias("_vu")).agg(
        *[F.collect_list(F.when(condition, version)).alias(f"_v_{out}") for out, condition in named.items()])

    return (df.join(dimension(intervals), F.col("unit") == F.col("_vu"), "left")
            .withColumns({out: _preferred(F.col(f"_v_{out}"), F.col(at), F.col(country)) for out in names})
            .drop("_vu", *[f"_v_{out}" for out in names]))


def attach_preferred_version(df: DataFrame, dictionaries: DataFrame, name: str | Column,
                             at: str = "created_at", country: str = "country_code",
                             out: str = "dict_id") -> DataFrame:
    """Add ``out``: the one version of ``name`` valid for each row; see ``attach_versions``."""
    return attach_versions(df, dictionaries, {out: name}, at, country)


# ---------------------------------------------------------------------------
# Lookups used by the reports and rules
# ---------------------------------------------------------------------------

def dictionary_as_of(quotes: DataFrame, dictionaries: DataFrame, name: str | Column,
                     at: str = "created_at", country: str = "country_code", single: bool = False) -> DataFrame:
    """Every version of the quote's unit named ``name``, of its country or
    'ALL', valid at ``at``; all matches kept, no match gives NULL ``dict_id``.

    ``name`` may be a column of ``quotes`` (a per-row dictionary name).  With ``single``, each row gets
    one version at most: its country's before 'ALL', then the latest start, then the highest id.
    """
    if single:
        named = dictionaries.groupBy(F.col("unit").alias("_du"), F.col("name").alias("_dn")).agg(
            F.collect_list(F.struct(*VERSION_FIELDS)).alias("_versions"))
        wanted = F.lit(name) if isinstance(name, str) else name
        return (quotes.join(dimension(named), (F.col("unit") == F.col("_du")) & (F.col("_dn") == wanted), "left")
                .withColumn("dict_id", _preferred(F.col("_versions"), F.col(at), F.col(country))).drop("_du", "_dn", "_versions"))
    versions = dictionaries.select(F.col("unit").alias("_du"), F.col("dict_id"),
                                   F.col("name").alias("_dn"), F.col("country_code").alias("_dc"),
                                   F.col("valid_from").alias("_df"), F.col("valid_to").alias("_dt"))
    wanted = F.lit(name) if isinstance(name, str) else name
    cond = ((F.col("unit") == F.col("_du")) & (F.col("_dn") == wanted)
            & ((F.col("_dc") == F.col(country)) | (F.col("_dc") == F.lit("ALL")))
            & _valid_at(F.col(at), F.col("_df"), F.col("_dt")))
    return quotes.join(dimension(versions), cond, "left").drop("_du", "_dn", "_dc", "_df", "_dt")


def decode_code(df: DataFrame, rows: DataFrame, value: str = "value_eff",
                dict_id: str = "dict_id", out: str = "label") -> DataFrame:
    """Left join to the version's row whose code, as decimal text, equals the
    value; both sides cut to 100 characters, no trimming.  ``out`` is cells[1]."""
    r = rows.select(F.col("unit").alias("_ru"), F.col("dict_id").alias("_rd"),
                    F.substring(F.col("code").cast("string"), 1, 100).alias("_rc"),
                    F.try_element_at("cells", F.lit(1)).alias(out))
    cond = ((F.col("unit") == F.col("_ru")) & (F.col(dict_id) == F.col("_rd"))
            & (F.substring(F.col(value), 1, 100) == F.col("_rc")))
    return df.join(dimension(r), cond, "left").drop("_ru", "_rd", "_rc")


def fx_rate_as_of(quotes: DataFrame, dictionaries: DataFrame, rows: DataFrame,
                  target: str, rate_unit: str | None = "PL", at: str = "created_at",
                  out: str = "rate") -> DataFrame:
    """Add the exchange rate from the quote's local currency to ``target``.

    The ``com_exchange_rates`` version of ``rate_unit`` (``None``: the
    quote's own unit) valid at ``at`` (latest start, then highest id), its
    row keyed ``target`` (lowest code), the column titled with the quote's
    unit: rate = 1 / cell.  No version or row gives NULL; a NULL cell or no
    column gives 0; a zero or malformed cell gives NULL.

    The few rate versions of a unit are one row of a broadcast table.
    """
    versions = keyed_row(versions_named(dictionaries, RATE_DICTIONARY), rows, target)
    table = versions.groupBy(F.col("unit").alias("_ru")).agg(
        F.collect_list(F.struct("valid_from", "dict_id", "valid_to", "titles", "cells")).alias("_rates"))
    key = F.col("unit") if rate_unit is None else F.lit(rate_unit)
    joined = quotes.withColumn("_rate_unit", key).join(dimension(table), F.col("_rate_unit") == F.col("_ru"), "left")
    valid = F.filter("_rates", lambda v: _valid_at(F.col(at), v["valid_from"], v["valid_to"]))
    joined = joined.withColumn("_rate", F.array_max(valid))
    titles, cells = F.col("_rate.titles"), F.col("_rate.cells")
    pos = F.array_position(titles, F.col("unit"))
    cell = F.when(pos > 0, F.try_element_at(cells, pos.cast("int")))
    number = plain_number(cell)
    rate = (F.when(cells.isNull(), F.lit(None).cast("double"))
            .when(pos == 0, F.lit(0.0))
            .when(cell.isNull(), F.lit(0.0))
            .when(number.isNotNull() & (number != 0), F.lit(1.0) / number)
            .otherwise(F.lit(None).cast("double")))
    return joined.withColumn(out, rate).drop("_rate_unit", "_ru", "_rates", "_rate")


def dictionary_lookup(quotes: DataFrame, dictionaries: DataFrame, rows: DataFrame,
                      name: str, row: str, column: str, out: str = "value") -> DataFrame:
    """Add one rule parameter per quote: cell (row, column) of the preferred
    version of ``name`` valid at creation (country over 'ALL', latest start,
    highest id).  Missing version, row, column or cell gives NULL."""
    with_version = attach_preferred_version(quotes, dictionaries, name, out="_lv")
    table = (keyed_row(versions_named(dictionaries, name).select("unit", "dict_id", "titles"),
                       rows, row)
             .select(F.col("unit").alias("_lu"), F.col("dict_id").alias("_lid"),
                     cell_under(F.col("titles"), F.col("cells"), F.lit(column)).alias(out)))
    return (with_version.join(dimension(table), (F.col("unit") == F.col("_lu"))
                              & (F.col("_lv") == F.col("_lid")), "left")
            .drop("_lv", "_lu", "_lid"))


def lob_from_flags(dictionaries: DataFrame, rows: DataFrame, unit: str | None = None) -> DataFrame:
    """Line of business per product code from the open-ended ``com_lobs`` versions.

    The LOB is the title of the first of cells 2..6 that reads as the number 1;
    otherwise an error label.  Columns: unit, dict_id, product_code, lob.
    """
    return _flagged_lobs(dictionaries, rows, unit).select("unit", "dict_id", "product_code", "lob")


def one_lob_per_code(dictionaries: DataFrame, rows: DataFrame, unit: str) -> DataFrame:
    """(product_code, lob) of ``lob_from_flags`` for one unit; of several rows for a
    product code, the latest version wins, then the lowest row code."""
    preference = F.struct("valid_from", "dict_id", -F.col("code"))
    return (_flagged_lobs(dictionaries, rows, unit).groupBy("product_code")
            .agg(F.max_by("lob", preference).alias("lob")))


def _flagged_lobs(dictionaries: DataFrame, rows: DataFrame, unit: str | None) -> DataFrame:
    versions = versions_named(dictionaries, LOB_DICTIONARY).where(F.col("valid_to").isNull())
    if unit is not None:
        versions = versions.where(F.col("unit") == F.lit(unit))
    joined = rows.join(dimension(versions.select("unit", "dict_id", "titles", "valid_from")), ["unit", "dict_id"])
    lob = F.lit(NO_LOB_LABEL)
    for pos in range(6, 1, -1):
        flag = amount(F.try_element_at("cells", F.lit(pos)))
        lob = F.when(flag == 1, F.try_element_at("titles", F.lit(pos))).otherwise(lob)
    return joined.select("unit", "dict_id", "code", "valid_from",
                         F.try_element_at("cells", F.lit(1)).alias("product_code"), lob.alias("lob"))
