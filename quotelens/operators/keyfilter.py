"""A bit map of selected keys, to thin out a large table before it is shuffled.

A report on one month selects few items, but the attribute table holds those of
all. The selected keys set bits of a map with a fixed size, which every task
gets. It lets all rows of selected keys pass and few others, so the exact join or
aggregation that follows shuffles little more than the selected rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# 64-bit words of the map: one row each, so at most about 40 MB are broadcast. With ten million
# selected keys, one row in seven of the others passes.
WORDS = 1 << 20


def _place(keys: Sequence[str], words: int) -> tuple[Column, Column]:
    """The word of a key and the bit in it."""
    key_hash = F.xxhash64(*keys)
    return F.pmod(key_hash, F.lit(words)), F.call_function("shiftleft", F.lit(1).cast("long"), F.shiftrightunsigned(key_hash, 58).cast("int"))


def thin_out(rows: DataFrame, selected: DataFrame, keys: Sequence[str], words: int = WORDS) -> DataFrame:
    """``rows`` without most of those whose keys are not in ``selected``; no row with a selected key is lost."""
    word, bit = _place(keys, words)
    bits = selected.select(word.alias("_word"), bit.alias("_bit")).groupBy("_word").agg(F.bit_or("_bit").alias("_bits"))
    return rows.join(F.broadcast(bits), (word == F.col("_word")) & (bit.bitwiseAND(F.col("_bits")) != 0), "left_semi")
