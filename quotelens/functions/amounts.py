"""Strict parsing of numbers stored as text.

Quote slots, attribute values and dictionary cells hold numbers as text with
decimal commas, stray spaces, 'n/a', '-' and other debris.  A plain cast is
too loose (Spark accepts '1d' and 'NaN'), so every parse checks an explicit
pattern after trimming spaces and only then casts with ``try_cast``.  All of
it stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optional sign, digits, optional point followed by digits, optional exponent.
AMOUNT_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$"
# Optional sign, digits and an optional fraction; no exponent.
PLAIN_NUMBER_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?$"
# Optional sign and digits.
INTEGER_PATTERN = r"^[+-]?[0-9]+$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def amount(c: Column | str, empty: float | None = None) -> Column:
    """Parse an amount; ``''`` gives ``empty`` (NULL by default), junk gives NULL."""
    t = F.trim(_col(c))
    parsed = F.when(t.rlike(AMOUNT_PATTERN), t.try_cast("double"))
    if empty is not None:
        parsed = parsed.when(t == F.lit(""), F.lit(float(empty)))
    return parsed


def amount_or_zero(c: Column | str) -> Column:
    """An amount where NULL, absent and malformed values count as 0."""
    return F.coalesce(amount(c), F.lit(0.0))


def plain_number(c: Column | str) -> Column:
    """A number without exponent, as used in rate cells."""
    t = F.trim(_col(c))
    return F.when(t.rlike(PLAIN_NUMBER_PATTERN), t.try_cast("double"))


def integer(c: Column | str) -> Column:
    """Integer text only ('24', ' 24', '+3'); '24.0' and the rest give NULL."""
    t = F.trim(_col(c))
    return F.when(t.rlike(INTEGER_PATTERN), t.try_cast("int"))


def is_valid_amount(c: Column | str) -> Column:
    """True for a well-formed amount, False for anything else, NULL for NULL."""
    c = _col(c)
    return F.when(c.isNotNull(), F.trim(c).rlike(AMOUNT_PATTERN))


def amount_class(c: Column | str) -> Column:
    """'valid', 'empty', 'null' or 'malformed'."""
    c = _col(c)
    t = F.trim(c)
    return (F.when(c.isNull(), F.lit("null"))
            .when(t == F.lit(""), F.lit("empty"))
            .when(t.rlike(AMOUNT_PATTERN), F.lit("valid"))
            .otherwise(F.lit("malformed")))


def normalize_discount(c: Column | str, dash: str = "zero") -> Column:
    """Discount text to a fraction: '12.5%' -> 0.125, '0.2' -> 0.2, '-' -> 0 or NULL."""
    if dash not in ("zero", "null"):
        raise ValueError("dash must be 'zero' or 'null'")
    t = F.trim(_col(c))
    rest = F.substring(t, F.lit(1), F.length(t) - F.lit(1))
    dash_value = F.lit(0.0) if dash == "zero" else F.lit(None).cast("double")
    return (F.when(t.endswith("%") & rest.rlike(PLAIN_NUMBER_PATTERN),
                   rest.try_cast("double") / F.lit(100.0))
            .when(t.rlike(PLAIN_NUMBER_PATTERN), t.try_cast("double"))
            .when(t == F.lit("-"), dash_value))
