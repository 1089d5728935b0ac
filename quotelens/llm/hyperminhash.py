"""Near-duplicate documents by HyperMinHash sketches.

A document is the set of its distinct word shingles. Its sketch splits the
shingle hashes into buckets and keeps, per bucket, the leading-zero count and a
few mantissa bits of the smallest one. Documents that share a band of registers
are candidates; for pairs of them, the sketches give a Jaccard estimate, corrected
for registers that agree by chance, and full sets confirm what passes.

Groups of near copies can hold a large share of a corpus, so pairs are not simply
listed. Each candidate is first compared with the most central document that
shares a rare shingle with it. Only documents that stay in different components
are then compared with each other, and only where upper bounds on their common
shingles still allow a link. No link is lost in these two steps.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelens.llm.contamination import LOWER
from quotelens.llm.hashing import SPACES, mix, text_blocks, word_bounds, word_hashes

SHINGLE_WORDS = 3
BUCKET_BITS = 7
MANTISSA_BITS = 10
BAND_REGISTERS = 5
BANDS = (1 << BUCKET_BITS) // BAND_REGISTERS
NOT_SPACE = np.ones(256, bool)
NOT_SPACE[list(SPACES)] = False
STEPS = [np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)]


def shingle_sets(data: np.ndarray, offsets: np.ndarray, length: int = SHINGLE_WORDS) -> list[np.ndarray]:
    """Sorted distinct hashes of the shingles of ``length`` words of each text of a block."""
    steps = mix(np.arange(1, length + 1, dtype=np.uint64)) | np.uint64(1)
    starts, ends, first = word_bounds(data, offsets, NOT_SPACE)
    words = word_hashes(data, starts, ends, LOWER)
    padded = np.append(words, np.zeros(length, np.uint64))
    shingles = mix(sum(padded[i:len(words) + i] * step for i, step in enumerate(steps)))
    sets = []
    for a, b in zip(first[:-1], first[1:]):
        if b - a >= length:
            sets.append(np.unique(shingles[a:b - length + 1]))
        else:  # the whole sequence of a shorter text
            short = sum((words[a + i] * steps[i] for i in range(b - a)), np.uint64(b - a))
            sets.append(mix(np.array([short] if b > a else [], np.uint64)))
    return sets


def registers(shingles: np.ndarray) -> np.ndarray:
    """Leading zeros (as an exponent) and mantissa bits of the least hash per bucket; 0 if empty."""
    out = np.zeros(1 << BUCKET_BITS, np.uint16)
    bucket = (shingles >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)
    first = np.flatnonzero(np.append(True, bucket[1:] != bucket[:-1])) if len(bucket) else bucket
    mantissa, exponent = np.frexp((shingles[first] << np.uint64(BUCKET_BITS)).astype(np.float64) + 1.0)
    bits = ((mantissa * 2 - 1) * (1 << MANTISSA_BITS)).astype(np.int64)
    out[bucket[first]] = np.maximum(((exponent - 1) << MANTISSA_BITS | bits) & 0xFFFF, 1)
    return out


def band_keys(sketch: np.ndarray) -> np.ndarray:
    """One key per band. Empty registers take the next filled one and its distance, so
    that short texts don't meet in bands that hold next to nothing."""
    filled = np.flatnonzero(sketch)
    if not len(filled):
        return np.zeros(0, np.uint64)
    place = np.arange(BANDS * BAND_REGISTERS)
    source = filled[np.searchsorted(filled, place) % len(filled)]
    dense = sketch[source].astype(np.uint64) << np.uint64(8) | ((source - place) % len(sketch)).astype(np.uint64)
    keys = np.arange(1, BANDS + 1, dtype=np.uint64)
    for column in dense.reshape(BANDS, BAND_REGISTERS).T:
        keys = mix(keys * STEPS[0] + column)
    return keys


def set_key(shingles: np.ndarray) -> bytes | None:
    """128-bit name of a set of shingles; None for the empty set."""
    return mix(np.array([shingles.sum(), mix(shingles + STEPS[1]).sum()], np.uint64)).tobytes() if len(shingles) else None


def _sketch(length: int):
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in text_blocks(batch, "text"):
                sets = shingle_sets(data, offsets, length)
                sketches = [registers(s) for s in sets]
                yield pa.RecordBatch.from_arrays(
                    [rows.column("id"), pa.array([len(s) for s in sets], pa.int64()), pa.array(map(set_key, sets), pa.binary()),
                     pa.array([band_keys(r).view(np.int64) for r in sketches], pa.list_(pa.int64()))],
                    ["id", "n_shingles", "set", "bands"])
    return sketch


def _shingles(length: int):
    def shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in text_blocks(batch, "text"):
                sets = shingle_sets(data, offsets, length)
                yield pa.RecordBatch.from_arrays([pa.array(map(set_key, sets), pa.binary()),
                                                  pa.array([registers(s).tobytes() for s in sets], pa.binary()),
                                                  pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64()))],
                                                 ["set", "sketch", "shingles"])
    return shingles


def estimated_jaccard(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Jaccard estimates of pairs of sketches (rows), without the expected chance agreements.

    Two unrelated registers agree if both exponents and all mantissa bits do, which
    has a probability of about 2 ** -MANTISSA_BITS / 3 where both are filled.
    """
    either, same = ((a > 0) | (b > 0)).sum(1), ((a == b) & (a > 0)).sum(1)
    chance = ((a > 0) & (b > 0)).sum(1) * 2.0 ** -MANTISSA_BITS / 3
    return np.clip((same - chance) / np.maximum(either - chance, 1), 0, 1)


def _plausible(percent: int):
    """Drop pairs whose estimate is more than six standard deviations below the threshold."""
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint16).reshape(-1, 1 << BUCKET_BITS)
                    for c in ("sketch_a", "sketch_b"))
            t, filled = percent / 100, np.maximum(((a > 0) | (b > 0)).sum(1), 1)
            passed = estimated_jaccard(a, b) >= t - 6 * np.sqrt(t * (1 - t) / filled)
            yield batch.select(["a", "b"]).filter(pa.array(passed))
    return keep


def connected_components(links: DataFrame, folder: str) -> DataFrame:
    """(node, component) of every linked node; the component is its smallest node.

    Labels spread over links and then jump to their label's label, so long chains
    take few rounds. Every round is written under ``folder``.
    """
    spark = links.sparkSession
    both = links.select("a", "b").union(links.select("b", "a")).toDF("node", "other")
    both.write.parquet(f"{folder}/links")
    both = spark.read.parquet(f"{folder}/links")
    labels = both.groupBy("node").agg(F.least("node", F.min("other")).alias("component"))
    step = 0
    while True:
        labels.write.parquet(f"{folder}/labels-{step}")
        labels = spark.read.parquet(f"{folder}/labels-{step}")
        near = (both.join(labels.toDF("other", "near"), "other").groupBy("node").agg(F.min("near").alias("near")))
        spread = labels.join(near, "node").select("node", F.least("component", "near").alias("component"),
                                                  (F.col("near") < F.col("component")).alias("moved"))
        if step and not spread.where("moved").limit(1).count():
            return labels
        jump = labels.toDF("component", "further")
        labels = spread.join(jump, "component", "left").select("node", F.least("component", "further").alias("component"))
        step += 1


# Segments of the shingle hashes whose counts bound how much two sets can share.
SEGMENTS = 64


def near_duplicates(docs: DataFrame, id_column: str, text_column: str, folder: str, percent: int = 85,
                    shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(id, n_shingles, component_id, kept) per document; linked documents share a component.

    Two documents are linked if their common shingles of ``shingle_words`` words are
    at least ``percent`` percent of all their shingles. The component id is the smallest document id in
    the component, and that document is kept. Texts without words are linked with
    nothing. NULL texts have no words. Documents without an id
    are linked only by equal sets, and name no component that has other ids.
    Intermediate tables are written under ``folder``, which all executors must reach.
    """
    spark = docs.sparkSession

    def stored(rows: DataFrame, name: str) -> DataFrame:
        rows.write.option("compression", "zstd").parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    source = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    id_type = source.schema["id"].dataType.simpleString()
    sketches = stored(source.mapInArrow(
        _sketch(shingle_words), f"id {id_type}, n_shingles long, set binary, bands array<long>"), "sketches")
    # Equal sets are one node from here on; bands of a set are the same in all its copies.
    bands = (sketches.where("set is not null").select("set", F.explode("bands").alias("band"))
             .groupBy("band").agg(F.min("set").alias("one"), F.max("set").alias("other")).where("one < other"))
    candidates = (sketches.where("set is not null").select("set", "id", F.explode("bands").alias("band"))
                  .join(bands.select("band"), "band").groupBy("set").agg(F.min("id").alias("id")))
    sets = stored(source.join(candidates.select("id").distinct(), "id").select("text").mapInArrow(
        _shingles(shingle_words), "set binary, sketch binary, shingles array<long>").where("set is not null").dropDuplicates(["set"]), "sets")

    # A shingle of one candidate alone is in no common part, and a link needs most shingles in common.
    single = sets.select("set", F.size("shingles").alias("size"), F.explode("shingles").alias("shingle"))
    counts = single.groupBy("shingle").agg(F.count("*").alias("sets")).where("sets > 1")
    shared = (single.join(counts, "shingle").groupBy("set", "size")
              .agg(F.sort_array(F.collect_list(F.struct("sets", "shingle"))).alias("common"))
              .where(100 * F.size("common") >= percent * F.col("size")))
    segment = F.transform("common", lambda x: F.pmod(x["shingle"], F.lit(SEGMENTS)))
    members = stored(
        shared.withColumn("segments", segment)
        .withColumn("segments", F.expr(f"transform(sequence(0, {SEGMENTS - 1}), i -> size(filter(segments, s -> s = i)))"))
        # Two linked sets share one of their rarest shingles: as many as may be missing, plus one.
        .withColumn("rare", F.expr(f"transform(slice(common, 1, greatest(0, size(common) - int(ceil({percent} * size / 100)) + 1)), "
                                   "x -> x.shingle)"))
        .withColumn("common", F.transform("common", lambda x: x["shingle"]))
        .join(sets.select("set", "sketch"), "set"), "members")
    rare = members.select("set", "size", "segments", F.size("common").alias("n_common"), F.explode("rare").alias("key"))

    def confirmed(pairs: DataFrame, name: str) -> DataFrame:
        side = lambda x: members.select(F.col("set").alias(x), F.col("sketch").alias(f"sketch_{x}"))
        full = lambda x: members.select(F.col("set").alias(x), F.col("size").alias(f"size_{x}"), F.col("common").alias(f"common_{x}"))
        likely = pairs.join(side("a"), "a").join(side("b"), "b").mapInArrow(_plausible(percent), "a binary, b binary")
        common = F.size(F.array_intersect("common_a", "common_b"))
        return stored(likely.join(full("a"), "a").join(full("b"), "b")
                      .where(100 * common >= percent * (F.col("size_a") + F.col("size_b") - common)).select("a", "b"), name)

    centres = rare.groupBy("key").agg(F.max(F.struct(F.col("n_common") / F.col("size"), "set")).alias("centre"),
                                      F.count("*").alias("sets")).where("sets > 1").select("key", F.col("centre.set").alias("centre"))
    stars = (rare.join(centres, "key").where("set != centre")
             .select(F.least("set", "centre").alias("a"), F.greatest("set", "centre").alias("b")).distinct())
    links = confirmed(stars, "star-links")
    first = connected_components(links, f"{folder}/first")
    placed = (rare.join(first.withColumnRenamed("node", "set"), "set", "left")
              .withColumn("component", F.coalesce("component", "set")))
    # Keys that a single component holds need no further look.
    open_keys = (placed.groupBy("key").agg(F.min("component").alias("one"), F.max("component").alias("other"))
                 .where("one < other").select("key"))
    left = placed.join(open_keys, "key")
    right = left.toDF(*[c if c == "key" else f"{c}_2" for c in left.columns])
    total = F.col("size") + F.col("size_2")
    reaches = lambda common: 100 * common >= percent * (total - common)
    bound = F.aggregate(F.zip_with("segments", "segments_2", lambda x, y: F.least(x, y)), F.lit(0), lambda n, x: n + x)
    across = (left.join(right, "key").where(
        (F.col("set") < F.col("set_2")) & (F.col("component") != F.col("component_2"))
        & reaches(F.least("n_common", "n_common_2")) & reaches(bound))
        .select(F.col("set").alias("a"), F.col("set_2").alias("b")).distinct())
    more = confirmed(across, "cross-links")
    if more.limit(1).count():
        first = connected_components(links.union(more), f"{folder}/second")
    nodes = sketches.join(first.withColumnRenamed("node", "set"), "set", "left").withColumn(
        "component", F.coalesce("component", "set"))
    names = nodes.where("set is not null").groupBy("component").agg(F.min("id").alias("component_id"))
    return (nodes.join(names, "component", "left")
            .withColumn("component_id", F.coalesce("component_id", "id"))
            .select(F.col("id").alias(id_column), "n_shingles", "component_id",
                    F.coalesce(F.col("id") == F.col("component_id"), F.lit(False)).alias("kept")))
