"""Prompt option lists and pivot placeholders.

Option lists read the home unit's data; each adds one literal entry ("All",
"None" or a zero) to what the data offers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from quotelens.functions.amounts import integer
from quotelens.plans.params import REPORT_LOBS
from quotelens.sources.model import HOME_UNIT


def status_options(codes: DataFrame, zero_label: str = "All", home_unit: str = HOME_UNIT) -> DataFrame:
    """Every status of the home unit plus (0, zero_label)."""
    if zero_label not in ("All", "None"):
        raise ValueError("zero_label must be 'All' or 'None'")
    statuses = (codes.where((F.col("unit") == F.lit(home_unit)) & (F.col("code_set") == F.lit("status")))
                .select("code_id", "label"))
    zero = codes.sparkSession.createDataFrame([(0, zero_label)], "code_id bigint, label string")
    return statuses.unionByName(zero)


def contract_length_options(results: DataFrame, home_unit: str = HOME_UNIT) -> DataFrame:
    """Distinct (months, raw contract length text) of the home unit, plus (NULL, 'All')."""
    lengths = (results.where((F.col("unit") == F.lit(home_unit)) & F.col("ndata13").isNotNull())
               .select(integer("ndata13").alias("months"), F.col("ndata13").alias("raw")))
    every = results.sparkSession.createDataFrame([(None, "All")], "months int, raw string")
    return lengths.unionByName(every).distinct()


def customer_type_options(quotes: DataFrame, codes: DataFrame, home_unit: str = HOME_UNIT) -> DataFrame:
    """Customer types used by a home-unit quote, plus (NULL, 'All')."""
    used = (quotes.where(F.col("unit") == F.lit(home_unit))
            .select(F.col("customer_type_id").alias("code_id")).distinct())
    types = (codes.where((F.col("unit") == F.lit(home_unit))
                         & (F.col("code_set") == F.lit("customer_type")))
             .select("code_id", "label")
             .join(used, "code_id", "left_semi"))
    every = codes.sparkSession.createDataFrame([(None, "All")], "code_id bigint, label string")
    return types.unionByName(every).distinct()


def lob_options(products: DataFrame, home_unit: str = HOME_UNIT) -> DataFrame:
    """Distinct LOBs labelled 'LOB - x', plus ('0', 'None')."""
    lobs = (products.where((F.col("unit") == F.lit(home_unit)) & F.col("lob").isNotNull())
            .select(F.col("lob").alias("value")).distinct()
            .select("value", F.concat(F.lit("LOB - "), F.col("value")).alias("label")))
    none = products.sparkSession.createDataFrame([("0", "None")], "value string, label string")
    return lobs.unionByName(none)


def scaffold_rows(spark: SparkSession, lobs=REPORT_LOBS) -> DataFrame:
    """One placeholder row per LOB: unit NULL, quote_id 0, lob_val 0."""
    schema = StructType([StructField("unit", StringType()), StructField("quote_id", LongType()),
                         StructField("lob", StringType()), StructField("lob_val", DoubleType())])
    return spark.createDataFrame([(None, 0, lob, 0.0) for lob in lobs], schema)


def with_scaffold(lob_rows: DataFrame, lobs=REPORT_LOBS) -> DataFrame:
    """Append the placeholder rows once, so every LOB column exists in a pivot."""
    return lob_rows.unionByName(scaffold_rows(lob_rows.sparkSession, lobs), allowMissingColumns=True)
