"""From raw documents to encoded training data, in five stages.

Each stage is a function of (spark, docs, folder), where ``folder`` holds the
other corpus tables, and returns a DataFrame. ``run`` writes every stage's result
as Parquet under the shared checkpoint folder and reads it back for the next
one, so a lost executor costs at most one stage's work.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelens.llm import contamination, hyperminhash, outliers, pieces, secrets
from quotelens.session import new_run_folder


def drop_low_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the documents that pass the fixed limits and the outlier test of their language and source."""
    run = new_run_folder(spark, "outliers")
    rows = docs.select(F.struct("*").alias("document"), "text", "lang", "source")
    outliers.text_statistics(rows).drop("text").write.parquet(f"{run}/statistics")
    measured = spark.read.parquet(f"{run}/statistics")
    return outliers.judge(measured, outliers.robust_groups(measured, run)).where("kept").select("document.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one row, with the smallest id, of each group that shares four fifths of its five-word shingles.

    Ids may repeat or be NULL, so a row's place in its stored file, which ``docs`` must read, is part of its key.
    """
    key = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id",
                   F.xxhash64("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"))
    rows = docs.select("*", key.alias("__row"))
    found = hyperminhash.near_duplicates(rows, "__row", "text", new_run_folder(spark, "near-duplicates"),
                                         percent=80, shingle_words=5)
    return rows.join(found.where("not kept and n_shingles > 0").select("__row"), "__row", "left_anti").select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents in which benchmark passages make up a twentieth of the words or more."""
    rows = docs.select(F.struct("*").alias("document"), "text")
    found = contamination.find_contamination(rows, spark.read.parquet(f"{folder}/benchmark.parquet"))
    return found.withColumn("n_hit", contamination.hit_words()).where(~contamination.contaminated()).select("document.*")


def hide_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace secrets in the texts; every document stays."""
    return secrets.redact_secrets(docs, row=secrets.stored_row())


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace texts by piece ids of the vocabulary in the folder that TOKENIZER_DIR names."""
    return pieces.encode_texts(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


STAGES = [
    ("quality rules", drop_low_quality),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("secrets", hide_secrets),
    ("piece encoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in ``folder``."""
    results = new_run_folder(spark, "corpus-pipeline")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{results}/{number}")
        docs = spark.read.parquet(f"{results}/{number}")
    return docs
