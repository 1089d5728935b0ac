"""Encoding texts into vocabulary pieces and decoding them again.

An Aho-Corasick automaton finds every piece that ends at each character in one
pass, and a Viterbi search keeps the best-scoring segmentation up to there.
Spaces are marked by U+2581, and the text starts with one, as in SentencePiece
models. Characters that no piece covers are written as byte pieces. Short words are
searched many at a time with NumPy, long stretches without spaces one by one; both give the same pieces.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, IntegerType

from quotelens.llm.hashing import text_blocks

SPACE = "▁"
# Words whose pieces a worker remembers before it starts anew.
REMEMBERED = 200_000
# Shorter words are segmented together, this many at once; longer ones one by one, and not remembered.
LONG_WORD = 64
WORDS_AT_ONCE = 20_000
BYTE_PENALTY = 20.0


class WordAutomaton:
    """The automaton as arrays, so that many short words advance together, one character per step.

    A state is the longest piece beginning that ends at the current character. ``output`` is the
    longest piece that ends there and ``link`` the next shorter one; both are states, 0 for none.
    """

    def __init__(self, pieces: dict[str, tuple[int, float]]):
        edges: dict[int, int] = {}
        parents, chars, depths, ends = [0], [0], [0], {}
        for piece, (number, score) in pieces.items():
            state = 0
            for char in map(ord, piece):
                key = state << 21 | char
                if key not in edges:
                    edges[key] = len(parents)
                    parents.append(state)
                    chars.append(char)
                    depths.append(depths[state] + 1)
                state = edges[key]
            ends[state] = (number, score)
        self.keys = np.array(sorted(edges), np.int64)
        self.targets = np.array([edges[k] for k in self.keys.tolist()], np.int64)
        self.size = np.array(depths)
        self.number, self.score = np.zeros(len(parents), np.int32), np.zeros(len(parents))
        self.fail, self.output, self.link = (np.zeros(len(parents), np.int64) for _ in range(3))
        if ends:
            at = np.array(list(ends))
            self.number[at], self.score[at] = map(np.array, zip(*ends.values()))
            self.output[at] = at
        parents, chars = np.array(parents), np.array(chars)
        for depth in range(2, max(depths) + 1):
            at = np.flatnonzero(self.size == depth)
            self.fail[at] = self.step(self.fail[parents[at]], chars[at])
            self.link[at] = self.output[self.fail[at]]
            self.output[at] = np.where(self.output[at] > 0, at, self.link[at])

    def step(self, states: np.ndarray, chars: np.ndarray) -> np.ndarray:
        """States after one more character each."""
        after = np.zeros(len(states), np.int64)
        at = np.arange(len(states) if len(self.keys) else 0)
        while len(at):
            keys = states << 21 | chars
            slot = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
            found = self.keys[slot] == keys
            after[at[found]] = self.targets[slot[found]]
            again = ~found & (states > 0)
            at, states, chars = at[again], self.fail[states[again]], chars[again]
        return after

    def segment(self, words: list[str], byte_ids: np.ndarray) -> list[bytes]:
        """Ids of each word's best segmentation, as bytes of 32-bit integers."""
        lengths = np.array([len(w) for w in words])
        order = np.argsort(-lengths, kind="stable")
        chars = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).astype(np.int64)
        first, lengths = (np.cumsum(lengths) - lengths)[order], lengths[order]
        best = np.zeros((lengths[0] + 1, len(words)))
        back = np.zeros(best.shape, np.int64)  # the last piece's state, or minus the code point of an uncovered character, less 1
        states = np.zeros(len(words), np.int64)
        for end in range(1, lengths[0] + 1):
            active = int(np.searchsorted(-lengths, -end, "right"))
            char = chars[first[:active] + end - 1]
            states = self.step(states[:active], char)
            top, last = best[end - 1, :active] - BYTE_PENALTY, -1 - char
            at = np.flatnonzero(self.output[states])
            piece = self.output[states[at]]
            while len(at):
                total = best[end - self.size[piece], at] + self.score[piece]
                better = total > top[at]
                top[at[better]], last[at[better]] = total[better], piece[better]
                piece = self.link[piece]
                at, piece = at[piece > 0], piece[piece > 0]
            best[end, :active], back[end, :active] = top, last
        steps, end, column = [], lengths.copy(), np.arange(len(words))
        while end.any():
            steps.append(back[end, column])
            end -= np.where(steps[-1] > 0, self.size[np.maximum(steps[-1], 0)], steps[-1] < 0)
        found = np.array(steps[::-1]).T
        word, step = np.nonzero(found)
        found = found[word, step]
        uncovered = found < 0
        code = -1 - found
        sizes = np.where(uncovered, 1 + (code > 0x7F) + (code > 0x7FF) + (code > 0xFFFF), 1)
        ids = np.repeat(self.number[np.maximum(found, 0)], sizes)
        ids[np.repeat(uncovered, sizes)] = byte_ids[np.frombuffer("".join(map(chr, code[uncovered].tolist())).encode(), np.uint8)]
        stops = 4 * np.cumsum(np.bincount(word, sizes, len(words)).astype(np.int64))
        data, out = ids.tobytes(), [b""] * len(words)
        for place, start, stop in zip(order.tolist(), [0, *stops.tolist()], stops.tolist()):
            out[place] = data[start:stop]
        return out


class PieceCoder:
    """Best-scoring segmentation into the pieces of a vocabulary.

    ``pieces`` maps each piece to (id, score); ``byte_ids`` gives the id of each of
    the 256 byte pieces. Ties go to the segmentation whose last piece is longest.
    """

    def __init__(self, pieces: dict[str, tuple[int, float]], byte_ids: list[int]):
        self.automaton = ahocorasick.Automaton()
        for piece, (number, score) in pieces.items():
            self.automaton.add_word(piece, (len(piece) - 1, number, score))
        self.automaton.make_automaton()
        self.byte_ids = np.array(byte_ids, np.int32)
        self.texts = {number: piece.encode() for piece, (number, _) in pieces.items()}
        self.texts.update({number: bytes([b]) for b, number in enumerate(byte_ids)})
        # No piece has a space after another character, so text can be cut before each run of spaces.
        cuttable = not any(re.search(f"[^{SPACE}]{SPACE}", piece) for piece in pieces)
        self.words = re.compile(f"{SPACE}+[^{SPACE}]*|[^{SPACE}]+" if cuttable else r"(?s).+")
        self.short = WordAutomaton(pieces)
        self.known: dict[str, bytes] = {}

    def segment(self, text: str) -> list[int]:
        """Ids of the best segmentation of a text whose spaces are marked."""
        best, back = [0.0], [None]
        end, top = 0, 0.0
        for last, piece in self.automaton.iter(text):  # per end: longest piece first, then its suffixes
            while end <= last:
                end += 1
                top -= BYTE_PENALTY
                best.append(top)
                back.append(None)
            total = best[last - piece[0]] + piece[2]
            if total > top:
                best[end] = top = total
                back[end] = piece
        n = len(text)
        back.extend([None] * (n - end))
        ids: list[int] = []
        while n:
            piece = back[n]
            if piece:
                ids.append(piece[1])
                n -= piece[0] + 1
            else:
                n -= 1
                ids.extend(int(self.byte_ids[b]) for b in reversed(text[n].encode()))
        return ids[::-1]

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Piece ids of each text; an empty text has none."""
        split = [self.words.findall(SPACE + text.replace(" ", SPACE)) if text else [] for text in texts]
        if len(self.known) >= REMEMBERED:
            self.known.clear()
        new = set().union(*split).difference(self.known)
        short = [word for word in new if len(word) < LONG_WORD]
        for first in range(0, len(short), WORDS_AT_ONCE):
            words = short[first:first + WORDS_AT_ONCE]
            self.known.update(zip(words, self.short.segment(words, self.byte_ids)))
        long = {word: array("i", self.segment(word)).tobytes() for word in new if len(word) >= LONG_WORD}
        self.known.update(long)
        ids = [np.frombuffer(b"".join(map(self.known.__getitem__, words)), np.int32) for words in split]
        for word in long:
            del self.known[word]
        return ids

    def decode(self, ids: np.ndarray) -> str:
        """Text of a sequence of ids. A text's own U+2581 characters come back as spaces."""
        return b"".join(map(self.texts.__getitem__, ids.tolist())).decode("utf-8", "replace").replace(SPACE, " ")[1:]


@lru_cache(maxsize=2)
def load_coder(path: str) -> PieceCoder:
    """Coder for the vocabulary of a SentencePiece model file with byte pieces.

    Merge-rank vocabularies score pieces by rank, which is no log-probability; there
    the score is the logarithm of the rank's frequency by Zipf's law.
    """
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    numbers = range(model.get_piece_size())
    usual = [i for i in numbers if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
    scores = [model.get_score(i) for i in usual]
    if all(s == int(s) for s in scores):
        scores = [-float(np.log(2.0 - s)) - 1.0 for s in scores]
    bytes_of = {int(model.id_to_piece(i)[3:-1], 16): i for i in numbers if model.is_byte(i)}
    return PieceCoder({model.id_to_piece(i): (i, s) for i, s in zip(usual, scores)}, [bytes_of[b] for b in range(256)])


def encode_texts(docs: DataFrame, model_path: str, text_column: str = "text") -> DataFrame:
    """Replace the text by ``pieces`` (array of ids), ``n_pieces`` and ``restored``.

    ``restored`` says whether decoding gives the text back exactly; only texts that
    hold U+2581 themselves don't. NULL texts count as empty. ``model_path`` is a file on
    the machine that calls this; Spark hands it to the executors.
    """
    docs.sparkSession.sparkContext.addFile(model_path)
    name = os.path.basename(model_path)
    others = [c for c in docs.columns if c not in (text_column, "pieces", "n_pieces", "restored")]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = load_coder(SparkFiles.get(name))
        for batch in batches:
            for rows, _, _ in text_blocks(batch, "__text"):
                texts = pc.fill_null(rows.column("__text"), "").to_pylist()
                encoded = coder.encode(texts)
                sizes = np.array([len(ids) for ids in encoded], np.int64)
                pieces = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(sizes)), pa.int32()),
                                                  pa.array(np.concatenate(encoded), pa.int32()))
                restored = [coder.decode(ids) == text for ids, text in zip(encoded, texts)]
                yield pa.RecordBatch.from_arrays(
                    [rows.column(c) for c in others] + [pieces, pa.array(sizes), pa.array(restored)],
                    [*others, "pieces", "n_pieces", "restored"])

    source = docs.select(*others, docs[text_column].alias("__text"))
    schema = source.drop("__text").schema.add("pieces", ArrayType(IntegerType())).add("n_pieces", "long").add("restored", "boolean")
    return source.mapInArrow(encode, schema)
