"""Spelling variants against a plain search over all one-letter edits. All words are made up."""

import random
import re

from quotelens.llm import spelling

LETTERS = "abé"


def made_up_texts() -> list:
    rng = random.Random(3)
    words = ["".join(rng.choices(LETTERS, k=rng.randint(5, 8))) for _ in range(500)]
    common = ["aababb", "aabbabé", "bbbbbb", "bbbbbbb", "a" * 3000, "a" * 3001]
    texts = [" ".join(rng.choices(words, k=4000)), *[f"{word}, " * 30 for word in common], "Bbbbbb9bbbBBb" * 400]
    return [None, "", "short", *texts, texts[0]]


def expected(texts: list, min_count: int, ratio: int) -> set:
    counts: dict = {}
    for text in texts:
        for word in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            word = word.translate(spelling.LOWER)
            if len(word) >= 6:
                counts[word] = counts.get(word, 0) + 1
    counts = {word: n for word, n in counts.items() if n >= min_count}

    def near(word: str) -> set:
        cut = range(len(word) + 1)
        edits = {word[:i] + word[i + 1:] for i in cut} | {word[:i] + x + word[i:] for i in cut for x in LETTERS}
        edits |= {word[:i] + x + word[i + 1:] for i in cut[:-1] for x in LETTERS}
        return {x for x in edits - {word} if x in counts}

    best = {word: min(near(word), key=lambda x: (-counts[x], x), default=None) for word in counts}
    form = {word: x if x and counts[x] >= ratio * counts[word] else None for word, x in best.items()}

    def root(word: str) -> str:
        return root(form[word]) if form[word] else word

    return {(word, n, len(near(word)), form[word], counts.get(form[word]), root(word)) for word, n in counts.items()}


def test_variants_match_a_plain_search(spark, tmp_path):
    texts = made_up_texts()
    rows = [(text, 1, "clash") for text in texts]
    docs = spark.createDataFrame(rows, "text string, n int, word string").repartition(3)
    for ratio in (2, 5):
        got = spelling.spelling_variants(docs, "text", str(tmp_path / str(ratio)), ratio=ratio)
        assert {tuple(r) for r in got.select("word", "n", "n_near", "form", "form_n", "root").collect()} == expected(texts, 5, ratio)


def test_long_chains_end_at_the_last_form(spark, tmp_path):
    chain = [(f"w{i}", f"w{i + 1}") for i in range(25)]
    got = spelling.follow_forms(spark.createDataFrame(chain, "word string, form string"), str(tmp_path))
    assert {tuple(r) for r in got.collect()} == {(word, "w25") for word, _ in chain}


def test_no_texts_give_no_words(spark, tmp_path):
    assert spelling.spelling_variants(spark.createDataFrame([], "text string"), "text", str(tmp_path)).collect() == []
