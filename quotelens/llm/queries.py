"""Runnable jobs over a folder of corpus tables (documents, pages, labels, benchmark)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelens.llm import (byte_repeats, contamination, html_text, hyperminhash, license_scan, outliers, pairwise_quality,
                           pieces, secrets, warc, whitening, word_factors)
from quotelens.session import new_run_folder


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def web_archive_revisits(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every page once, repeated payloads as revisits, and read the archives back."""
    pages = table(spark, folder, "pages").select(
        F.concat(F.lit("urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit(""))).alias("record_id"),
        F.col("page_id").alias("sort_key"), "url", F.coalesce("html", F.lit("")).cast("binary").alias("payload"))
    archives = new_run_folder(spark, "archives")
    warc.write_archives(warc.mark_revisits(pages), archives)
    page = lambda c: F.expr(f"try_cast(substring({c}, 10) AS bigint)")
    return warc.resolve_revisits(warc.read_archives(spark, archives)).select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        page("refers_to").alias("refers_to"), "url")


def page_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page, without menus, adverts, forms and the like."""
    pages = table(spark, folder, "pages").select("page_id", "url", "html")
    return html_text.extract_text(pages).withColumn("n_chars", F.length("text").cast("long"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Component of near duplicates of every document; the smallest id of each is kept."""
    return hyperminhash.near_duplicates(table(spark, folder, "documents"), "doc_id", "text",
                                        new_run_folder(spark, "near-duplicates"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the 35-word passages that occur more than once."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    return word_factors.remove_repeated_words(docs, "doc_id", "text", new_run_folder(spark, "passages")).select(
        "doc_id", F.col("n_units").alias("n_words"), "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the 400-byte strings that occur more than once."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    return byte_repeats.remove_repeated_bytes(docs, "doc_id", "text", new_run_folder(spark, "strings")).select(
        "doc_id", F.col("n_units").alias("n_bytes"), "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets per document: counts per strong kind, a digest of their spans, and all spans."""
    found = secrets.find_secrets(table(spark, folder, "documents").select("doc_id", "text"), row=secrets.stored_row())
    strong = [kind for kind, *_ in secrets.STRONG]
    of = lambda *kinds: F.filter("found", lambda x: x["kind"].isin(*kinds))
    listed = lambda spans: F.array_join(F.transform(
        spans, lambda x: F.concat_ws(":", x["kind"], x["start"].cast("string"), x["end"].cast("string"))), ",")
    return found.select("doc_id", *[F.size(of(k)).cast("long").alias(f"n_{k}") for k in strong],
                        F.sha2(listed(of(*strong)), 256).alias("base_sha256"), listed(F.col("found")).alias("spans"))


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents repeat 13-word passages of benchmark items, and how much of them."""
    found = contamination.find_contamination(table(spark, folder, "documents").select("doc_id", "text"),
                                             table(spark, folder, "benchmark"))
    return (found.withColumn("n_hit", contamination.hit_words())
            .select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                    F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                    contamination.contaminated().alias("contaminated")))


def document_pieces(spark: SparkSession, folder: str, model_path: str | None = None) -> DataFrame:
    """Every document as piece ids of the vocabulary in ``model_path``.

    Without a path, the model piece_bpe_32k.model in the folder that the
    environment variable TOKENIZER_DIR names is used.
    """
    model_path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return pieces.encode_texts(table(spark, folder, "documents").select("doc_id", "text"), model_path)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learned from the labelled two thirds of the ids."""
    remainder = F.crc32(F.col("doc_id").cast("string")) % 3
    labels = table(spark, folder, "labels").where(remainder != 1).select("doc_id", "quality")
    # Texts are measured once, for the fit and for the scores.
    features = os.path.join(new_run_folder(spark, "quality"), "features")
    pairwise_quality.with_features(table(spark, folder, "documents").select("doc_id", "text")).drop("text").write.parquet(features)
    docs = spark.read.parquet(features)
    scored = pairwise_quality.score(docs, pairwise_quality.fit(docs.join(labels, "doc_id"), "quality"))
    return scored.select("doc_id", F.coalesce(remainder == 1, F.lit(False)).alias("held_out"), "score", "predicted")


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Statistics of every document and whether it passes the limits and the outlier test."""
    run = new_run_folder(spark, "outliers")
    measured = outliers.text_statistics(table(spark, folder, "documents").select("doc_id", "text", "lang", "source"))
    measured.drop("text").write.parquet(os.path.join(run, "statistics"))
    statistics = spark.read.parquet(os.path.join(run, "statistics"))
    return outliers.judge(statistics, outliers.robust_groups(statistics, run)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "outlier_distance")


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licenses that every document names: places of the plain phrases, and the labels of all detections."""
    found = license_scan.find_licenses(table(spark, folder, "documents").select("doc_id", "text"))
    labels = lambda *spans: F.array_join(F.array_sort(F.array_distinct(F.concat(*[F.col(f"{s}.label") for s in spans]))), ",")
    starts = F.col("phrases.start")
    return found.select("doc_id", "n_words", F.size("phrases").cast("long").alias("n_base"),
                        F.array_min(starts).cast("long").alias("first_word"), F.array_max(starts).cast("long").alias("last_word"),
                        labels("phrases").alias("base_labels"), labels("phrases", "licenses").alias("labels"), "score")


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding on the main components of all distinct ones, one row per component from 1."""
    rows = table(spark, folder, "embeddings").select("vec_id", "embedding")
    found = whitening.whiten(rows, "embedding", new_run_folder(spark, "whitening"))
    return found.select("vec_id", "n", "deviation", "identity_error", F.posexplode(F.arrays_zip("whitened", "explained"))).select(
        "vec_id", (F.col("pos") + 1).alias("component"), "n", "deviation", "col.whitened", "col.explained", "identity_error")
