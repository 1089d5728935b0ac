"""Spelling variants: words one letter apart, found through the tries of a corpus's vocabulary.

Every prefix of a word is a node of a trie, and every suffix one of the trie of
the reversed words. With its nodes numbered, a pair (prefix node, suffix node)
stands for a word with a gap. Two words that differ in one letter share the pair
around it, and a word with one letter more shares the pair around that letter with
the place where the other word lacks it. So equal pairs give all neighbours exactly.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from hashlib import blake2b
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Runs of at least six letters; shorter runs aren't judged.
WORD = re.compile(r"[A-Za-zÀ-ÿ]{6,}")
MIN_COUNT = 5
# A variant's usual form occurs at least this many times as often.
FORM_RATIO = 5
# Different words that a task counts before it passes them on.
HELD_WORDS = 500_000
# Gaps in one batch.
HELD_GAPS = 100_000
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def count_words(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """(word, n): words of all texts with A-Z in lower case, and how often they occur; NULL texts have none."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()

        def flush() -> pa.RecordBatch:
            words = pa.array([word.translate(LOWER) for word in counts], pa.string())
            numbers = pa.array(counts.values(), pa.int64())
            counts.clear()
            return pa.record_batch({"word": words, "n": numbers})

        for batch in batches:
            for text in batch.column(0):
                counts.update(map(itemgetter(0), WORD.finditer(text.as_py() or "")))
                if len(counts) > HELD_WORDS:
                    yield flush()
        yield flush()

    return (docs.select(F.col(text_column).cast("string")).mapInArrow(count, "word string, n bigint")
            .groupBy("word").agg(F.sum("n").alias("n")))


def _path(letters: str, trie: bytes) -> list[bytes]:
    """Keys of the nodes on a word's way through a trie, from the root on; equal only for equal beginnings."""
    state = blake2b(digest_size=16, person=trie)
    keys = [state.digest()]
    for letter in letters:
        state.update(letter.encode())
        keys.append(state.digest())
    return keys


def gapped(words: DataFrame) -> DataFrame:
    """The gaps of every word as keys of the nodes before and after them.

    A gap leaves out one letter (``kind`` 1, or 2 at the last of several equal letters in a row,
    where a deletion counts once) or none (``kind`` 0).
    """
    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: dict[str, list] = {"word": [], "n": [], "kind": [], "before": [], "after": []}

        def flush() -> pa.RecordBatch:
            kinds = {"n": pa.int64(), "kind": pa.int32(), "before": pa.binary(), "after": pa.binary()}
            out = pa.record_batch({name: pa.array(values, kinds.get(name, pa.string())) for name, values in rows.items()})
            for values in rows.values():
                values.clear()
            return out

        for batch in batches:
            for word, n in zip(batch.column("word").to_pylist(), batch.column("n").to_pylist()):
                before, after = _path(word, b"forward"), _path(word[::-1], b"reversed")[::-1]
                gaps = 2 * len(word) + 1
                rows["word"] += [word] * gaps
                rows["n"] += [n] * gaps
                rows["kind"] += [1 + (a != b) for a, b in zip(word, word[1:] + "\n")] + [0] * (len(word) + 1)
                rows["before"] += before[:-1] + before
                rows["after"] += after[1:] + after
                if len(rows["word"]) > HELD_GAPS:
                    yield flush()
        yield flush()

    return words.mapInArrow(split, "word string, n bigint, kind int, before binary, after binary")


def neighbours(words: DataFrame, folder: str) -> DataFrame:
    """(word, n_near, best) for every word of (word, n) that has others one letter apart.

    ``best`` is (minus n, word) of the most frequent one, on ties the first by code points. Words that
    share a pair of nodes differ in the same letter, so at most as many meet as there are letters.
    """
    spark = words.sparkSession
    gapped(words).write.parquet(f"{folder}/gaps")
    gaps = spark.read.parquet(f"{folder}/gaps")
    (gaps.select(F.explode(F.array("before", "after")).alias("key")).distinct()
     .select("key", F.monotonically_increasing_id().alias("node")).write.parquet(f"{folder}/nodes"))
    nodes = spark.read.parquet(f"{folder}/nodes")
    prefix = nodes.select(F.col("key").alias("before"), F.col("node").alias("prefix"))
    suffix = nodes.select(F.col("key").alias("after"), F.col("node").alias("suffix"))
    member = F.struct((-F.col("n")).alias("rank"), "word", "kind")
    pairs = (gaps.join(prefix, "before").join(suffix, "after").groupBy("prefix", "suffix")
             .agg(F.sort_array(F.collect_list(member)).alias("all")).where(F.size("all") > 1))

    def others(x):
        """What is near to ``x`` here: words with another letter in the gap, and those without or with one."""
        return F.filter("all", lambda y: (y["word"] != x["word"]) & (
            ((x["kind"] > 0) & (y["kind"] > 0)) | ((x["kind"] == 0) & (y["kind"] == 2))
            | ((x["kind"] == 2) & (y["kind"] == 0))))

    found = pairs.select(F.explode(F.transform("all", lambda x: F.struct(
        x["word"].alias("word"), others(x).alias("near")))).alias("x")).where(F.size("x.near") > 0)
    best = F.get("x.near", F.lit(0))
    return (found.groupBy("x.word").agg(
        F.sum(F.size("x.near")).alias("n_near"), F.min(F.struct(best["rank"].alias("rank"), best["word"].alias("word"))).alias("best")))


def follow_forms(forms: DataFrame, folder: str, ratio: float = FORM_RATIO) -> DataFrame:
    """(word, root): the last form reached from each word of (word, form).

    Every form is ``ratio`` times as frequent as its variant, so no chain is longer than the logarithm of the
    largest count. Each round doubles the steps taken.
    """
    spark = forms.sparkSession
    roots = forms.select("word", F.col("form").alias("root"))
    for step in range(math.ceil(math.log2(63 / math.log2(ratio) + 1))):
        roots.write.parquet(f"{folder}/roots-{step}")
        roots = spark.read.parquet(f"{folder}/roots-{step}")
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if roots.join(ahead, "root", "left_semi").isEmpty():
            break
        roots = roots.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root"))
    return roots


def spelling_variants(docs: DataFrame, text_column: str, folder: str, min_count: int = MIN_COUNT,
                      ratio: float = FORM_RATIO) -> DataFrame:
    """The vocabulary of all texts with each word's usual form.

    Columns: ``word`` (at least six letters and ``min_count`` occurrences), ``n`` (occurrences), ``n_near``
    (words that differ by one inserted, deleted or replaced letter), ``form`` and ``form_n`` (the most frequent
    of these, on ties the first by code points, if it occurs ``ratio`` times as often; else NULL) and ``root`` (the last word reached
    by following forms; the word itself without a form). Other columns of ``docs`` are not used.
    Intermediate tables are stored under ``folder``. Texts without words, or no texts, give no rows.
    """
    spark = docs.sparkSession
    count_words(docs, text_column).where(F.col("n") >= min_count).write.parquet(f"{folder}/words")
    words = spark.read.parquet(f"{folder}/words")
    usual = -F.col("best.rank") >= F.col("n") * ratio
    (words.join(neighbours(words, folder), "word", "left")
     .select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(usual, F.col("best.word")).alias("form"),
             F.when(usual, -F.col("best.rank")).alias("form_n")).write.parquet(f"{folder}/forms"))
    judged = spark.read.parquet(f"{folder}/forms")
    roots = follow_forms(judged.where("form is not null"), folder, ratio)
    return judged.join(roots, "word", "left").withColumn("root", F.coalesce("root", "word"))
