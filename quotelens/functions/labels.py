"""Column expressions for report labels, names, currencies, links and formats."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from quotelens.functions.amounts import amount

# Home currency of each business unit code (after trimming and upper-casing).
UNIT_CURRENCIES = {"IS": "EUR", "SK": "EUR", "RO": "EUR", "PL": "PLN", "HU": "HUF", "CZ": "CZK"}

# Status ids with a fixed meaning in the quoting tool.
STATUS_ACCEPTED = 5
STATUS_SENT_FOR_APPROVAL = 8
STATUS_APPROVED = 15


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def yes_no(c: Column | str) -> Column:
    """'Y' -> 'Yes', 'N' -> 'No', anything else NULL (exact comparison)."""
    c = _col(c)
    return F.when(c == F.lit("Y"), F.lit("Yes")).when(c == F.lit("N"), F.lit("No"))


def yes_else_no(c: Column | str) -> Column:
    """'Y' -> 'Yes', everything else including NULL -> 'No'."""
    c = _col(c)
    return F.when(c == F.lit("Y"), F.lit("Yes")).otherwise(F.lit("No"))


def renewal_mark(c: Column | str) -> Column:
    """Item renewal flag 'T' -> '*', anything else one space."""
    c = _col(c)
    return F.when(c == F.lit("T"), F.lit("*")).otherwise(F.lit(" "))


def accepted_date(status_id: Column | str, modified_at: Column | str) -> Column:
    """Last modification when the current status is 'accepted for realisation'."""
    return F.when(_col(status_id) == F.lit(STATUS_ACCEPTED), _col(modified_at))


def person_name(first: Column | str, last: Column | str, surname_first: bool = True) -> Column:
    """'last first' (or 'first last'); NULL when either part is NULL."""
    first, last = _col(first), _col(last)
    if surname_first:
        return F.concat(last, F.lit(" "), first)
    return F.concat(first, F.lit(" "), last)


def unit_currency(c: Column | str) -> Column:
    """Currency of a business-unit text, ignoring case and surrounding spaces."""
    key = F.upper(F.trim(_col(c)))
    mapping = F.create_map(*[F.lit(x) for kv in UNIT_CURRENCIES.items() for x in kv])
    return F.try_element_at(mapping, key)


def quote_link(base: Column | str, family_no: Column | str, version: Column | str) -> Column:
    """'<base>-<family>-<version>'; NULL base gives NULL."""
    return F.concat(_col(base), F.lit("-"), _col(family_no).cast("string"),
                    F.lit("-"), _col(version))


def grouped_number(c: Column, decimals: int) -> Column:
    """Half-even rounding, then comma thousands separators ('1,234.50')."""
    return F.format_number(F.bround(c, decimals), decimals)


def whole_percent(c: Column) -> Column:
    """A percentage number rounded half-even to a whole number, plus '%'."""
    return F.concat(F.bround(c, 0).try_cast("decimal(38,0)").cast("string"), F.lit("%"))


def iso_date(c: Column | str) -> Column:
    return F.date_format(_col(c), "yyyy-MM-dd")


def format_measures(mrc: Column, capex: Column, margin: Column, created: Column) -> dict[str, Column]:
    """Export text for the main quote measures, parsed from their slots."""
    return {
        "mrc_text": grouped_number(amount(mrc), 2),
        "capex_text": grouped_number(amount(capex), 0),
        "margin_text": whole_percent(amount(margin)),
        "created_text": iso_date(created),
    }
