"""Windows of a fixed length that occur more than once in a corpus.

Hashing every window would shuffle many times the corpus. Instead, each window
gets an anchor, the place of the smallest hash near its start, which depends on
the window's content alone. Consecutive windows with the same anchor form a run, which
has two hashes: its core, shared by all its windows, and its hull, all the text
they cover. A repeated hull means that every window of the run is repeated; a
core found once, that none is. Only runs in between, at the edges of repeated
passages, are compared window by window.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelens.llm.hashing import RangeHash, merged, mix, text_blocks

Units = tuple[np.ndarray, np.ndarray]


class Scheme(NamedTuple):
    """Window length; how far from a window's start its anchor may lie (a power of two); units hashed for an anchor.

    ``units`` turns a block's bytes and text offsets into one hash per unit and offsets in units.
    """

    length: int
    reach: int
    gram: int
    units: Callable[[np.ndarray, np.ndarray], Units]


def window_runs(hashes: np.ndarray, offsets: np.ndarray, scheme: Scheme) -> dict[str, np.ndarray]:
    """Runs of a block of texts: first and last window start, text number, core and hull."""
    n, reach = len(hashes), scheme.reach
    text_end = np.repeat(offsets[1:], np.diff(offsets))
    at = np.flatnonzero(np.arange(n) + scheme.length <= text_end)
    if not len(at):
        return {k: np.zeros(0, np.int64) for k in ("first", "last", "text", "core", "hull")}
    stretch = RangeHash(hashes)
    place = np.arange(n - scheme.gram + 1)
    low_bits = np.uint64((1 << max(20, n.bit_length())) - 1)
    least = (stretch(place, place + scheme.gram) & ~low_bits) | place.astype(np.uint64)
    width = 1
    while width < reach:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    anchors = (least[at] & low_bits).astype(np.int64)
    new = np.ones(len(at), bool)
    new[1:] = (anchors[1:] != anchors[:-1]) | (at[1:] != at[:-1] + 1)
    begins = np.flatnonzero(new)
    first, last, anchor = at[begins], at[np.append(begins[1:], len(at)) - 1], anchors[begins]
    shape = mix(((anchor - first) * (2 * reach) + last - first + 1).astype(np.uint64))
    return {"first": first, "last": last, "text": np.searchsorted(offsets, first, "right") - 1,
            "core": stretch(anchor, anchor + scheme.length - reach + 1).view(np.int64),
            "hull": (stretch(first, last + scheme.length) ^ shape).view(np.int64)}


def _find_runs(scheme: Scheme):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in text_blocks(batch, "text"):
                hashes, first = scheme.units(data, offsets)
                runs = window_runs(hashes, first, scheme)
                start = first[runs["text"]]
                yield pa.RecordBatch.from_arrays(
                    [rows.column("key").take(pa.array(runs["text"])), pa.array((runs["first"] - start).astype(np.int32)),
                     pa.array((runs["last"] - start).astype(np.int32)), pa.array(runs["core"]), pa.array(runs["hull"])],
                    ["key", "first", "last", "core", "hull"])
    return find


def _edge_windows(scheme: Scheme):
    """One row per window of the runs listed in ``edges``."""
    def expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in text_blocks(batch, "text"):
                hashes, start = scheme.units(data, offsets)
                stretch = RangeHash(hashes)
                edges = rows.column("edges")
                text = np.repeat(np.arange(rows.num_rows), edges.value_lengths().to_numpy(zero_copy_only=False))
                first, last, copies = (edges.flatten().field(i).to_numpy() for i in range(3))
                sizes = last - first + 1
                run = np.repeat(np.arange(len(sizes)), sizes)
                at = np.arange(len(run)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + first[run]
                place = at + start[text[run]]
                yield pa.RecordBatch.from_arrays(
                    [rows.column("key").take(pa.array(text[run])), pa.array(at.astype(np.int32)),
                     pa.array(stretch(place, place + scheme.length).view(np.int64)), pa.array(copies[run] > 1)],
                    ["key", "at", "window", "repeated"])
    return expand


# Bits of the map of keys that ``among`` sends to every executor: 8 MB at most, whatever the input.
KEY_MAP_BITS = 1 << 26


def among(docs: DataFrame, keyed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(rows that may have a key in ``keyed``, rows that have none), so that a join need not shuffle all texts.

    A bit map of the keys' remainders decides. Other keys with the same remainder may pass; the join sorts them out.
    """
    place = F.pmod("key", F.lit(KEY_MAP_BITS))
    number = lambda name, column: F.call_function(name, column)
    bits = keyed.groupBy(number("bitmap_bucket_number", place).alias("bucket")).agg(
        number("bitmap_construct_agg", number("bitmap_bit_position", place)).alias("bits"))
    at = number("bitmap_bit_position", place)
    octet = F.conv(F.hex(F.substring("bits", (at / 8).cast("int") + 1, 1)), 16, 10).cast("int")
    found = F.coalesce(F.call_function("getbit", octet, (at % 8).cast("int")) == 1, F.lit(False))
    marked = (docs.withColumn("bucket", number("bitmap_bucket_number", place)).join(F.broadcast(bits), "bucket", "left")
              .withColumn("bucket", found).drop("bits"))
    return marked.where("bucket").drop("bucket"), marked.where("not bucket").drop("bucket")


# A core with more than this part of all runs is dealt to several tasks.
CORE_SHARES = 1000


def of_cores(runs: DataFrame, counts: DataFrame) -> DataFrame:
    """Runs whose core is in ``counts`` (core, total), without gathering those of a frequent core in one task."""
    share = (counts.agg(F.sum("total")).first()[0] or 0) / CORE_SHARES + 1
    pieces = F.floor(F.col("total") / share).cast("int") + 1
    # Fewer than CORE_SHARES cores can have more than one piece.
    frequent = counts.where(pieces > 1).select("core", pieces.alias("pieces"))
    piece = F.coalesce(F.pmod(F.xxhash64("key", "first"), F.col("pieces")).cast("int"), F.lit(0))
    dealt = counts.select("core", F.explode(F.sequence(F.lit(0), pieces - 1)).alias("piece"))
    return (runs.join(F.broadcast(frequent), "core", "left").withColumn("piece", piece)
            .join(dealt, ["core", "piece"]).select(*runs.columns))


def repeated_spans(docs: DataFrame, scheme: Scheme, folder: str) -> DataFrame:
    """(key, spans) of the texts that hold repeated windows; spans are (start, end) in units.

    ``docs`` has a long ``key`` and ``text``. Rows with equal keys must have equal
    texts; they count as separate occurrences. Spans may overlap. Intermediate tables
    are written under ``folder``, which all executors must reach.
    """
    spark = docs.sparkSession

    def stored(rows: DataFrame, name: str) -> DataFrame:
        rows.write.option("compression", "zstd").parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    # Most cores occur once. They are dropped first, so that later steps see repeated text only.
    runs = docs.mapInArrow(_find_runs(scheme), "key long, first int, last int, core long, hull long")
    repeated = stored(runs.groupBy("core").agg(F.count("*").alias("total")).where("total > 1"), "cores")
    runs = stored(of_cores(runs, repeated), "runs")
    hulls = runs.groupBy("hull").agg(F.count("*").alias("copies"), F.min("core").alias("core"),
                                     F.min(F.struct("key", "first", "last")).alias("sample"))
    cores = hulls.groupBy("core").agg(F.count("*").alias("hulls"), F.min("copies").alias("least"))
    shared = stored(hulls.join(cores, "core").select(
        "hull", "copies", "sample", ((F.col("hulls") > 1) & (F.col("least") == 1)).alias("edge")), "shared")
    whole = (runs.join(shared.where("copies > 1").select("hull"), "hull")
             .select("key", F.col("first").alias("start"), (F.col("last") + scheme.length).alias("end")))
    edges = (shared.where("edge").groupBy("sample.key").agg(F.collect_list(F.struct(
        F.col("sample.first"), F.col("sample.last"), F.col("copies"))).alias("edges")))
    edges = stored(edges, "edges")
    windows = stored(among(docs.select("key", "text"), edges)[0].dropDuplicates(["key"]).join(edges, "key").mapInArrow(
        _edge_windows(scheme), "key long, at int, window long, repeated boolean"), "windows")
    again = (windows.groupBy("window").agg(F.count("*").alias("found"), F.max("repeated").alias("repeated"))
             .where("found > 1 or repeated").select("window"))
    single = (windows.where("not repeated").join(again, "window")
              .select("key", F.col("at").alias("start"), (F.col("at") + scheme.length).alias("end")))
    return stored(whole.unionByName(single).groupBy("key").agg(F.collect_list(F.struct("start", "end")).alias("spans")), "spans")


def remove_spans(docs: DataFrame, spans: DataFrame, cut: Callable[[bytes, list[tuple[int, int]]], tuple[int, bytes]]) -> DataFrame:
    """Cut spans out of the texts: adds n_units, n_removed, n_spans (maximal runs) and kept (binary).

    ``cut`` gets a text and its merged spans and returns the number of units and what is kept.
    """
    repeated, clean = among(docs.drop("n_units", "n_removed", "n_spans", "kept"), spans)
    rows = repeated.join(spans, "key", "left").unionByName(clean, allowMissingColumns=True)
    others = [c for c in docs.columns if c not in ("key", "text", "n_units", "n_removed", "n_spans", "kept")]
    schema = docs.select(*others).schema
    for name, kind in (("n_units", "long"), ("n_removed", "long"), ("n_spans", "long"), ("kept", "binary")):
        schema = schema.add(name, kind)

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, 500):
                rows = batch.slice(first, 500)
                texts = pc.fill_null(rows.column("text"), "").cast(pa.binary()).to_pylist()
                listed = rows.column("spans")
                bounds = [listed.flatten().field(i).to_numpy().astype(np.int64) for i in (0, 1)]
                ends = np.cumsum(pc.fill_null(pc.list_value_length(listed), 0).to_numpy(zero_copy_only=False))
                out = []
                for text, a, b in zip(texts, np.append(0, ends), ends):
                    starts, stops = merged(bounds[0][a:b], bounds[1][a:b])
                    n, kept = cut(text, list(zip(starts.tolist(), stops.tolist())))
                    out.append((n, int((stops - starts).sum()), len(starts), kept))
                columns = [pa.array(c, t) for c, t in zip(zip(*out), (pa.int64(), pa.int64(), pa.int64(), pa.binary()))]
                yield pa.RecordBatch.from_arrays([rows.column(c) for c in others] + columns,
                                                 [*others, "n_units", "n_removed", "n_spans", "kept"])

    return rows.mapInArrow(remove, schema)


def row_keys(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Docs with a ``key`` per row and the text as ``text``; only equal rows share a key."""
    others = [c for c in docs.columns if c not in (text_column, "key", "text")]
    return docs.select(*others, F.xxhash64(id_column, text_column).alias("key"), docs[text_column].alias("text"))
