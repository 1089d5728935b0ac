"""Removing word passages that repeat across or within documents.

Phrases are picked from every document by their content, so that equal passages have equal phrases, and looked
up in an index of the whole corpus that is spread over the shuffle partitions. Neighbouring phrases that occur
elsewhere join into one stretch. At its ends, where a phrase is found only in part, the windows are compared
one by one. Every word in a window that occurs elsewhere is removed.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from quotelens.llm.hashing import SPACES, word_bounds, word_hashes
from quotelens.llm.repeated_windows import Scheme, remove_spans, repeated_spans, row_keys

WINDOW_WORDS = 35
NOT_SPACE = np.ones(256, bool)
NOT_SPACE[list(SPACES)] = False


def _words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    starts, ends, first = word_bounds(data, offsets, NOT_SPACE)
    return word_hashes(data, starts, ends), first


def _without(text: bytes, spans: list[tuple[int, int]]) -> tuple[int, bytes]:
    words = text.split()  # bytes split at exactly the six ASCII spaces
    kept, at = [], 0
    for start, end in spans:
        kept += words[at:start]
        at = end
    return len(words), b" ".join(kept + words[at:])


def remove_repeated_words(docs: DataFrame, id_column: str, text_column: str, folder: str,
                          window: int = WINDOW_WORDS) -> DataFrame:
    """Remove each word covered by a ``window``-word sequence that also starts elsewhere.

    Adds n_units (words), n_removed, n_spans and kept, the remaining words joined by
    single spaces in UTF-8; the text column is dropped. NULL texts have no words.
    """
    reach = 1 << ((window // 2).bit_length() - 1)
    keyed = row_keys(docs, id_column, text_column)
    spans = repeated_spans(keyed.select("key", "text"), Scheme(window, reach, min(3, window - reach + 1), _words), folder)
    return remove_spans(keyed, spans, _without)
