"""Removing byte strings that repeat across or within documents.

Suffixes are grouped by the text that follows them, as in a suffix array, but
groups are formed by a shuffle on content hashes instead of a sort: equal
strings of the window length fall into one group wherever they are stored.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from quotelens.llm.hashing import BYTE_VALUES
from quotelens.llm.repeated_windows import Scheme, remove_spans, repeated_spans, row_keys

WINDOW_BYTES = 400


def _bytes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return BYTE_VALUES[data], offsets


def _without(text: bytes, spans: list[tuple[int, int]]) -> tuple[int, bytes]:
    kept, at = [], 0
    for start, end in spans:
        kept.append(text[at:start])
        at = end
    return len(text), b"".join([*kept, text[at:]])


def remove_repeated_bytes(docs: DataFrame, id_column: str, text_column: str, folder: str,
                          window: int = WINDOW_BYTES) -> DataFrame:
    """Remove each byte covered by a ``window``-byte string that also starts elsewhere.

    Adds n_units (bytes), n_removed, n_spans and kept, the remaining bytes; the text
    column is dropped. NULL texts are empty. What is kept need not be valid UTF-8.
    """
    reach = 1 << max(0, (window // 3).bit_length() - 1)
    keyed = row_keys(docs, id_column, text_column)
    spans = repeated_spans(keyed.select("key", "text"), Scheme(window, reach, min(12, window - reach + 1), _bytes), folder)
    return remove_spans(keyed, spans, _without)
