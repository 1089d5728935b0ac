"""Small hand-made model tables for worked cases."""

from __future__ import annotations

import os
import tempfile
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from quotelens.sources.schemas import SCHEMAS


def frame(spark: SparkSession, table: str, rows: list[dict]) -> DataFrame:
    schema = SCHEMAS[table]
    names = schema.fieldNames()
    for r in rows:
        unknown = set(r) - set(names)
        assert not unknown, f"{table}: unknown columns {unknown}"
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], schema)


def write_model(spark: SparkSession, tables: dict[str, list[dict]]) -> str:
    """Write every model table (missing ones empty) into a new folder."""
    folder = tempfile.mkdtemp(prefix="run-model-")
    for name in SCHEMAS:
        frame(spark, name, tables.get(name, [])).coalesce(1).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


def ts(*parts) -> datetime:
    return datetime(*parts)


def dictionary(dict_id, name, titles, rows, unit="PL", country="ALL", valid_from=ts(2020, 1, 1), valid_to=None):
    """A dictionary version and its rows (cells lists; code = position)."""
    version = dict(dict_id=dict_id, unit=unit, name=name, country_code=country, valid_from=valid_from,
                   valid_to=valid_to, titles=titles)
    body = [dict(row_id=dict_id * 1000 + i, dict_id=dict_id, unit=unit, code=i, cells=cells)
            for i, cells in enumerate(rows, start=1)]
    return version, body


def base_header(unit="PL", quote_id=1, family_no=10, version="1", created=ts(2020, 3, 1), **quote):
    """A quote with results, labels and a salesperson, so header joins keep it."""
    q = dict(quote_id=quote_id, unit=unit, family_no=family_no, version=version, status_id=15,
             customer_name="ACME", customer_type_id=1, created_by=1, created_at=created,
             modified_at=created, country_code=unit)
    q.update(quote)
    codes = [dict(code_id=15, code_set="status", unit=unit, label="Approved"),
             dict(code_id=1, code_set="customer_type", unit=unit, label="Corporate")]
    people = [dict(user_id=1, unit=unit, first_name="Ann", last_name="Lee", country=unit, user_unit=unit)]
    return q, codes, people
