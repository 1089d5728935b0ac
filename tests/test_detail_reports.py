"""Both detail reports on one hand-made quote, their options, and exports in report order."""

from datetime import date
from glob import glob

import pyarrow.parquet as pq
import pytest
from builders import base_header, dictionary, ts, write_model
from pyspark.sql import functions as F

from quotelens.plans import reports
from quotelens.sources.model import QuoteModel, read_table

MARCH = dict(created_from=date(2020, 3, 1), created_to=date(2020, 3, 31))


@pytest.fixture(scope="module")
def model(spark):
    quote, codes, people = base_header()
    late, *_ = base_header(quote_id=2, family_no=11, created=ts(2020, 5, 1))
    versions, rows = [], []
    for version, body in (
            dictionary(1, "com_exchange_rates", ["cur", "PL"], [["EUR", "4"]]),
            dictionary(2, "dict_speed", ["speed"], [["10 Mb"]]),
            dictionary(3, "dict_speed", ["speed"], [["10 Mb/s"]], country="PL"),
            dictionary(4, "com_lobs", ["code", "Data", "Internet", "Other", "Voice", "Colo"], [["pricelist_line", "1", "0", "0", "0", "0"]])):
        versions.append(version)
        rows += body
    attribute = lambda i, item, code, value, kind, **more: dict(
        attr_id=i, item_id=item, unit="PL", attr_code=code, label=code, kind=kind, datatype=kind, value=value, **more)
    folder = write_model(spark, {
        "quotes": [quote, late], "quote_codes": codes, "salespeople": people, "dictionaries": versions, "dictionary_rows": rows,
        "quote_results": [dict(quote_id=1, unit="PL", vdata2="1"), dict(quote_id=2, unit="PL", vdata2="1")],
        "products": [dict(product_id=1, unit="PL", product_code="pricelist_line", name="Line", subordinate="N", lob="Data")],
        "quote_items": [dict(item_id=i, unit="PL", quote_id=q, product_id=1, position=1, counted="T", renewal="T") for i, q in ((1, 1), (2, 2))],
        "item_attributes": [
            attribute(5, 1, "result_reve", "100", "Currency"), attribute(4, 1, "result_nrc", "1,5", "Currency"),
            attribute(3, 1, "speed_ui", "1", "Dictionary", dict_name="dict_speed"),
            attribute(2, 1, "result_sgst_price", "8", "Currency"), attribute(1, 1, "comment", "x", "Text"),
            attribute(9, 2, "result_reve", "7", "Currency")],
    })
    return QuoteModel(spark, folder)


def listed(df, report, *columns):
    return [tuple(r) for r in df.orderBy(*reports.report_order(report)).select(*columns).collect()]


def test_wrong_files_are_refused(spark, tmp_path):
    stored = spark.createDataFrame([(1, "PL", "5")], "product_id long, unit string, lob string")
    stored.withColumn("name", F.lit(5)).write.parquet(str(tmp_path / "products.parquet"))
    with pytest.raises(ValueError, match="product_code is missing, not string.*name is int, not string"):
        read_table(spark, str(tmp_path), "products")
