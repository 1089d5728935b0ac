"""Declared schemas of the quote model.

Every table is read with its declared ``StructType`` so a file with an
unexpected column type fails at read time instead of deep inside a report.
Ids are only unique within a business unit, so ``unit`` is part of every key.
Timestamps are local wall-clock time without zone.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _struct(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


S, L, I, D, TS = StringType(), LongType(), IntegerType(), DoubleType(), TimestampNTZType()

# Slots of quote_results that the reports read; all hold text.
NDATA_SLOTS = (1, 2, 4, 7, 10, 11, 12, 13, 16, 17, 18, 20, 23)
VDATA_SLOTS = (1, 2, 4, 5, 9, 10, 11, 12, 20, 21, 22, 23, 25, 26)

SCHEMAS: dict[str, StructType] = {
    "quotes": _struct(
        ("quote_id", L), ("unit", S), ("family_no", L), ("version", S), ("status_id", L),
        ("customer_name", S), ("client_id", S), ("customer_type_id", L), ("bid_type", S),
        ("comment", S), ("created_by", L), ("created_at", TS), ("modified_at", TS),
        ("country_code", S), ("opportunity_no", S), ("costing_update", S),
        ("final_update", S), ("change_terms", S),
    ),
    "quote_results": _struct(
        ("quote_id", L), ("unit", S),
        *[(f"ndata{n}", S) for n in NDATA_SLOTS],
        *[(f"vdata{n}", S) for n in VDATA_SLOTS],
    ),
    "status_history": _struct(
        ("event_id", L), ("unit", S), ("family_no", L), ("version", S), ("status_id", L),
        ("changed_at", TS), ("loaded_at", TS),
    ),
    "quote_items": _struct(
        ("item_id", L), ("unit", S), ("quote_id", L), ("product_id", L),
        ("parent_item_id", L), ("position", I), ("counted", S), ("renewal", S),
        ("handle_pt", S),
    ),
    "item_attributes": _struct(
        ("attr_id", L), ("item_id", L), ("unit", S), ("attr_code", S), ("label", S),
        ("kind", S), ("datatype", S), ("value", S), ("dict_name", S), ("mode", S),
        ("dual_value", S), ("dual_dict_name", S),
    ),
    "products": _struct(
        ("product_id", L), ("unit", S), ("product_code", S), ("name", S),
        ("subordinate", S), ("lob", S), ("rule_family", S),
    ),
    "quote_codes": _struct(("code_id", L), ("code_set", S), ("unit", S), ("label", S)),
    "dictionaries": _struct(
        ("dict_id", L), ("unit", S), ("name", S), ("country_code", S),
        ("valid_from", TS), ("valid_to", TS), ("titles", ArrayType(S, True)),
    ),
    "dictionary_rows": _struct(
        ("row_id", L), ("dict_id", L), ("unit", S), ("code", L),
        ("cells", ArrayType(S, True)),
    ),
    "salespeople": _struct(
        ("user_id", L), ("unit", S), ("first_name", S), ("last_name", S),
        ("country", S), ("user_unit", S),
    ),
    "opportunities": _struct(
        ("opportunity_no", S), ("lost_reason", S), ("lost_comments", S), ("lost_stage", S),
    ),
    "voice_traffic": _struct(
        ("item_id", L), ("unit", S), ("month", I), ("traffic_revenue", D),
    ),
}

# Tables whose size does not grow with the number of quotes; lookups on them
# may be broadcast.
FIXED_SIZE_TABLES = frozenset({"products", "quote_codes", "dictionaries", "dictionary_rows"})

# Tables that carry no business unit.
SHARED_TABLES = frozenset({"opportunities"})
