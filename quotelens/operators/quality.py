"""Validation of amount attributes.

Currency attributes hold amounts as text.  Every row is classed as valid,
empty, null or malformed with the strict amount pattern; malformed and empty
rows are set aside in a quarantine table with all their columns, and the
counts per unit and attribute code are reported.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelens.functions.amounts import amount_class


def classify_amounts(attrs: DataFrame) -> DataFrame:
    """Currency attribute rows with their ``amount_class``."""
    return (attrs.where(F.col("kind") == F.lit("Currency"))
            .withColumn("amount_class", amount_class(F.col("value"))))


def amount_counts(classified: DataFrame) -> DataFrame:
    """Per (unit, attr_code): rows, valid, empty, null and malformed counts."""
    cls = F.col("amount_class")
    return (classified.groupBy("unit", "attr_code")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_if(cls == F.lit("valid")).alias("valid"),
                 F.count_if(cls == F.lit("empty")).alias("empty"),
                 F.count_if(cls == F.lit("null")).alias("null"),
                 F.count_if(cls == F.lit("malformed")).alias("malformed")))


def validate_amounts(attrs: DataFrame, quarantine_path: str) -> tuple[DataFrame, DataFrame]:
    """Write malformed and empty amount rows to ``quarantine_path`` (a new
    folder) and return (counts, valid rows)."""
    classified = classify_amounts(attrs)
    bad = classified.where(F.col("amount_class").isin("malformed", "empty"))
    bad.write.mode("errorifexists").parquet(quarantine_path)
    valid = classified.where(F.col("amount_class") == F.lit("valid")).drop("amount_class")
    return amount_counts(classified), valid
