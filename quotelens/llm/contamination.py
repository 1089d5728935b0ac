"""Benchmark decontamination with suffix arrays over the training texts.

Each block of documents is a shard with its own suffix array: the positions
whose next words could begin a benchmark window, sorted by the words that
follow. Every benchmark window is looked up by binary search, which gives all
its verbatim occurrences. Benchmark items are handled in blocks of bounded
size, so any number of them can be searched for.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelens.llm.hashing import merged, text_blocks, word_bounds, word_hashes

WINDOW_WORDS = 13
# Items are sent to the executors in blocks of at most this many bytes of text.
BLOCK_TEXT_BYTES = 8 << 20

# Words are runs of letters, digits and non-ASCII characters; A-Z count as a-z.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
IS_WORD = np.zeros(256, bool)
IS_WORD[48:58] = IS_WORD[65:91] = IS_WORD[97:123] = IS_WORD[128:] = True


class Windows:
    """The windows of a block of benchmark items as sequences of word numbers."""

    def __init__(self, items: list[tuple[str | None, bytes]], window: int):
        texts = [text for _, text in items]
        data = np.frombuffer(b"".join(t + b" " for t in texts), np.uint8)
        offsets = np.cumsum([0] + [len(t) + 1 for t in texts])
        starts, ends, first = word_bounds(data, offsets, IS_WORD)
        hashes = word_hashes(data, starts, ends, LOWER)
        self.window = window
        self.vocabulary = np.unique(hashes)
        numbers = np.searchsorted(self.vocabulary, hashes) + 1
        owners: dict[tuple, set] = {}
        for (item, _), a, b in zip(items, first[:-1], first[1:]):
            for at in range(a, max(b - window, a if b > a else a - 1) + 1):
                owners.setdefault(tuple(numbers[at:min(at + window, b)]), set()).add(item)
        self.windows = sorted(owners)
        self.owners = [sorted(i for i in owners[w] if i is not None) for w in self.windows]
        self.lengths = np.array([len(w) for w in self.windows], int)
        self.keys = self.as_keys(np.array([w + (0,) * (window - len(w)) for w in self.windows]).reshape(-1, window))
        # After all sequences that begin with the window: the last number is the largest possible one.
        self.after = self.as_keys(np.array([w + (2**32 - 1,) * (window - len(w)) for w in self.windows]).reshape(-1, window))
        self.starts = [np.unique(self.start_codes([np.array([w[i] for w in self.windows if min(len(w), 3) == n], np.int64)
                                                   for i in range(n)])) for n in (1, 2, 3)]

    @staticmethod
    def as_keys(sequences: np.ndarray) -> np.ndarray:
        """Rows of word numbers as byte strings that sort in the same order."""
        rows = np.ascontiguousarray(sequences, ">u4")
        return rows.view(f"S{4 * rows.shape[1]}").ravel() if len(rows) else np.zeros(0, f"S{4 * rows.shape[1]}")

    def start_codes(self, numbers: list[np.ndarray]) -> np.ndarray:
        code = numbers[0]
        for more in numbers[1:]:
            code = code * (len(self.vocabulary) + 2) + more
        return code

    def find(self, hashes: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(position, length, window) of every occurrence in a shard of texts."""
        place = np.searchsorted(self.vocabulary, hashes)
        place[place == len(self.vocabulary)] = 0
        numbers = np.where(self.vocabulary[place] == hashes, place + 1, 0) if len(self.vocabulary) else np.zeros(len(hashes), int)
        text_end = np.repeat(offsets[1:], np.diff(offsets))
        known = np.flatnonzero(numbers)
        candidates = [np.zeros(0, int)]
        for n, codes in enumerate(self.starts, 1):
            at = known[known + n <= text_end[known]]
            if len(codes) and len(at):
                code = self.start_codes([numbers[at + i] for i in range(n)])
                slot = np.minimum(np.searchsorted(codes, code), len(codes) - 1)
                candidates.append(at[codes[slot] == code])
        at = np.unique(np.concatenate(candidates))
        reach = at[:, None] + np.arange(self.window)
        inside = reach < text_end[at][:, None]
        suffixes = self.as_keys(np.where(inside, numbers[np.where(inside, reach, 0)], 0))
        order = np.argsort(suffixes, kind="stable")
        low = np.searchsorted(suffixes, self.keys, "left", order)
        high = np.searchsorted(suffixes, self.after, "right", order)
        counts = np.maximum(high - low, 0)
        which = np.repeat(np.arange(len(counts)), counts)
        rank = np.arange(int(counts.sum())) - np.repeat(np.cumsum(counts) - counts, counts) + low[which]
        return at[order[rank]], self.lengths[which], which


def _blocks(benchmark: DataFrame, id_column: str, text_column: str) -> Iterator[list[tuple[str | None, bytes]]]:
    block, size = [], 0
    rows = benchmark.select(F.col(id_column).cast("string"), F.coalesce(F.col(text_column), F.lit("")).cast("binary"))
    for item, text in rows.toLocalIterator():
        block.append((item, bytes(text)))
        size += len(text)
        if size >= BLOCK_TEXT_BYTES:
            yield block
            block, size = [], 0
    yield block


def find_contamination(docs: DataFrame, benchmark: DataFrame, id_column: str = "item_id", text_column: str = "text",
                       window: int = WINDOW_WORDS) -> DataFrame:
    """Add where benchmark windows occur: n_words, hits (array of word spans) and items.

    A window is ``window`` consecutive words of an item, or the whole item if it is
    shorter. Hits are merged spans (start, end) in words: the longest verbatim
    stretches. ``items`` are the ids with an occurring window, sorted. NULL texts
    have no words, items without words occur nowhere. Columns of these names are replaced.
    """
    spark = docs.sparkSession
    out = (docs.drop("n_words", "hits", "items")
           .withColumn("n_words", F.lit(0).cast("long"))
           .withColumn("hits", F.array().cast("array<struct<start:bigint,end:bigint>>"))
           .withColumn("items", F.array().cast("array<string>")))
    for block in _blocks(benchmark, id_column, text_column):
        shared = spark.sparkContext.broadcast(Windows(block, window))
        out = out.mapInArrow(_search(shared, text_column), out.schema)
    return out


def _search(shared, text_column: str):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows = shared.value
        for batch in batches:
            for rows, data, offsets in text_blocks(batch, text_column):
                starts, ends, first = word_bounds(data, offsets, IS_WORD)
                at, length, which = windows.find(word_hashes(data, starts, ends, LOWER), first)
                text = np.searchsorted(first, at, "right") - 1
                hits, items = rows.column("hits").to_pylist(), rows.column("items").to_pylist()
                for i in np.unique(text):
                    mine = text == i
                    old = hits[i]
                    a, b = merged(np.append(at[mine] - first[i], [h["start"] for h in old]).astype(int),
                                  np.append(at[mine] - first[i] + length[mine], [h["end"] for h in old]).astype(int))
                    hits[i] = [{"start": int(x), "end": int(y)} for x, y in zip(a, b)]
                    items[i] = sorted(set(items[i]).union(*[windows.owners[w] for w in np.unique(which[mine])]))
                new = {"n_words": pa.array(np.diff(first), pa.int64()),
                       "hits": pa.array(hits, rows.schema.field("hits").type),
                       "items": pa.array(items, rows.schema.field("items").type)}
                yield pa.RecordBatch.from_arrays([new.get(n, c) for n, c in zip(rows.schema.names, rows.columns)], rows.schema.names)
    return search


def contaminated(n_words: str = "n_words", n_hit: str = "n_hit", percent: int = 5) -> F.Column:
    """Whether benchmark passages make up at least ``percent`` of a text's words."""
    return (F.col(n_hit) > 0) & (100 * F.col(n_hit) >= percent * F.col(n_words))


def hit_words() -> F.Column:
    """Number of words inside the spans in ``hits``."""
    return F.aggregate("hits", F.lit(0).cast("long"), lambda n, x: n + x["end"] - x["start"])
