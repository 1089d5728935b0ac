"""Corpus operators against plain Python on small rows made up for these tests.

All texts, secrets and pages below are invented; none is real.
"""

import hashlib
import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from quotelens.llm import (byte_repeats, contamination, html_text, hyperminhash, outliers, pairwise_quality, pieces,
                           repeated_windows, secrets, warc, word_factors)

SCHEMA = "doc_id long, text string, lang string, source string, found string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def made_up_texts() -> list:
    rng = random.Random(5)
    vocabulary = ["".join(rng.choices("abcdeé", k=rng.randint(1, 8))) for _ in range(600)]
    prose = lambda n: " ".join(rng.choices(vocabulary, k=n))
    passage, original = prose(60), prose(300)
    edited = original.split()
    edited[40] = "other"
    texts = [None, "", " \n\t", "one", "one two", "A A A A " * 300, original, original, " ".join(edited),
             prose(80) + " " + passage + " " + prose(30), passage + "\n" + prose(90), prose(20_000)]
    return texts + [prose(rng.randint(1, 200)) for _ in range(20)]


@pytest.fixture(scope="module")
def docs(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("docs") / "docs")
    rows = [(i, t, "en" if i % 3 else None, "s", "clash") for i, t in enumerate(made_up_texts())]
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(path)
    return spark.read.parquet(path)


def covered(sequences, length):
    counts = {}
    for s in sequences:
        for i in range(len(s) - length + 1):
            counts[s[i:i + length]] = counts.get(s[i:i + length], 0) + 1
    out = []
    for s in sequences:
        hit = set()
        for i in range(len(s) - length + 1):
            if counts[s[i:i + length]] > 1:
                hit.update(range(i, i + length))
        out.append(hit)
    return out


def test_repeated_words_and_bytes(docs, tmp_path):
    texts = [t or "" for t in made_up_texts()]
    words = [tuple(WORD.findall(t)) for t in texts]
    got = {r.doc_id: r for r in word_factors.remove_repeated_words(docs, "doc_id", "text", str(tmp_path / "w")).collect()}
    for i, hit in enumerate(covered(words, 35)):
        kept = " ".join(w for k, w in enumerate(words[i]) if k not in hit)
        assert (got[i].n_units, got[i].n_removed, bytes(got[i].kept).decode()) == (len(words[i]), len(hit), kept)
    data = [t.encode() for t in texts]
    got = {r.doc_id: r for r in byte_repeats.remove_repeated_bytes(docs, "doc_id", "text", str(tmp_path / "b")).collect()}
    for i, hit in enumerate(covered(data, 400)):
        spans = sum(k - 1 not in hit for k in hit)
        assert (got[i].n_units, got[i].n_removed, got[i].n_spans) == (len(data[i]), len(hit), spans)
        assert bytes(got[i].kept) == bytes(b for k, b in enumerate(data[i]) if k not in hit)


def test_runs_of_a_frequent_core_are_dealt_to_several_tasks(spark):
    runs = spark.range(6000).selectExpr("id AS key", "0 AS first", "IF(id % 3 = 0, -1, id DIV 6) AS core")
    counts = runs.groupBy("core").agg(F.count("*").alias("total")).where("total > 1 AND core <> 7")
    found = repeated_windows.of_cores(runs, counts)
    assert found.exceptAll(runs.where("core <> 7")).isEmpty() and found.count() == runs.where("core <> 7").count()
    assert repeated_windows.of_cores(runs, counts.limit(0)).isEmpty()


def test_near_duplicates(docs, tmp_path):
    got = {r.doc_id: r for r in hyperminhash.near_duplicates(docs, "doc_id", "text", str(tmp_path / "n")).collect()}
    sets = []
    for text in made_up_texts():
        w = WORD.findall((text or "").lower())
        sets.append({tuple(w[k:k + 3]) for k in range(max(1, len(w) - 2))} if w else set())
    for i, s in enumerate(sets):
        linked = [j for j, t in enumerate(sets) if s and t and 100 * len(s & t) >= 85 * len(s | t)]
        assert (got[i].n_shingles, got[i].component_id) == (len(s), min(linked, default=i))


def test_bands_find_pairs_at_four_fifths():
    rng = np.random.default_rng(6)
    keys = lambda hashes: hyperminhash.band_keys(hyperminhash.registers(np.sort(hashes)))
    for part in (1, 3, 10, 100):
        for _ in range(200):
            hashes = rng.integers(0, 2**64, 10 * part, np.uint64)
            assert np.intersect1d(keys(hashes[part:]), keys(hashes[:-part])).size


def test_copies_with_an_added_passage_are_dropped(spark, tmp_path):
    words = [f"w{i}" for i in range(1000)]
    texts = [words[:300], words[:366], words[500:800]]  # the second shares 296 of 362 five-word shingles
    rows = [(i, " ".join(t)) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(str(tmp_path / "d"))
    kept = corpus_pipeline.drop_near_duplicates(spark, spark.read.parquet(str(tmp_path / "d")), str(tmp_path))
    assert sorted(r.doc_id for r in kept.collect()) == [0, 2]


def test_one_row_of_each_group_stays_whatever_its_id(spark, tmp_path):
    a, b, c, d = (" ".join(f"{x}{i}" for i in range(60)) for x in "abcd")
    rows = [(1, a), (1, a), (None, a), (None, b), (None, b), (2, c), (3, c), (3, d), (None, None), (None, "")]
    spark.createDataFrame(rows, "doc_id long, text string").repartition(3).write.parquet(str(tmp_path / "d"))
    kept = corpus_pipeline.drop_near_duplicates(spark, spark.read.parquet(str(tmp_path / "d")), str(tmp_path))
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([(1, a), (None, b), (2, c), (3, d), (None, None), (None, "")], key=str)


def test_chains_join_one_component(spark, tmp_path):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101)], "a long, b long")
    got = dict(hyperminhash.connected_components(links, str(tmp_path / "c")).collect())
    assert got == {i: 0 for i in range(41)} | {100: 100, 101: 100}


def test_benchmark_passages_are_found(docs, spark):
    texts = made_up_texts()
    item = " ".join(texts[9].split()[85:110])
    benchmark = spark.createDataFrame([("q1", re.sub("[a-z]", lambda m: m[0].upper(), item)), ("q2", None), ("q3", "nowhere to be found")], "item_id string, text string")
    got = {r.doc_id: r for r in contamination.find_contamination(docs, benchmark).collect()}
    assert got[9]["items"] == ["q1"] and got[0].n_words == 0
    assert [tuple(h) for h in got[9].hits][0][1] - got[9].hits[0].start >= 13
    assert not got[6]["items"]


def test_secrets_need_their_other_half(spark, tmp_path):
    key = "aB3+" * 10
    rows = [(1, f"id AKIA{'Q' * 16} then {key} end"), (2, f"only {key} end"), (3, None), (4, "é password = 'hunter2hunter2' é"),
            (4, "é password = 'hunter2hunter2' é")]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(str(tmp_path / "s"))
    stored = spark.read.parquet(str(tmp_path / "s"))
    found = [(r.doc_id, [x.kind for x in r.found]) for r in secrets.find_secrets(stored).collect()]
    assert sorted(found) == [(1, ["access", "key40"]), (2, []), (3, []), (4, ["assign"]), (4, ["assign"])]
    clean = {r.doc_id: r.text for r in secrets.redact_secrets(stored).collect()}
    assert clean == {1: "id [secret] then [secret] end", 2: f"only {key} end", 3: None, 4: "é [secret]' é"}


def test_archives_round_trip(spark, tmp_path):
    tricky = b"x" * 120 + b"\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\nhello\r\n"
    payloads = [tricky, tricky, b"", None, b"short", b"short", "é\n".encode() * 100, b"a" * 100 + b"\r\n\r\n"]
    rows = [(f"urn:x:{i}", i, None if i == 2 else f"http://example.org/{i}", p) for i, p in enumerate(payloads)]
    records = spark.createDataFrame(rows, "record_id string, sort_key long, url string, payload binary")
    warc.write_archives(warc.mark_revisits(records), str(tmp_path / "a"))
    got = {r.record_id: r for r in warc.resolve_revisits(warc.read_archives(spark, str(tmp_path / "a"))).collect()}
    for i, p in enumerate(payloads):
        r = got[f"urn:x:{i}"]
        assert (r.payload_bytes, r.payload_digest) == (len(p or b""), hashlib.sha256(p or b"").hexdigest())
        assert (r.record_type, r.refers_to) == (("revisit", "urn:x:0") if i == 1 else ("response", None))


def test_main_text():
    article = "<article><h1>Title</h1><p>Some &amp; more\n text.<p>Next<br>line</article>"
    page = f"<title>t</title><script>'</p>'</script><nav><a>Menu</a></nav><div class='ad'>Buy</div>{article}<footer>(c)</footer>"
    assert html_text.main_text(page) == "Title\nSome & more text.\nNext line"
    body = "Long sentence about the topic of the page. " * 5
    plain = f"<div id=menu><a>Home</a></div><div>{body}</div><div>{body}</div><div class='comments'><p>{body}</p></div>"
    assert html_text.main_text(plain) == "\n".join([body.strip()] * 2)
    assert html_text.main_text(None) == html_text.main_text("") == ""


def test_short_lines_and_wrappers_stay_in_the_main_text():
    links = "<p><a>One link</a></p>" * 4
    assert html_text.main_text(f"{links}<div><h1>Closed</h1><p>Back on Monday.</p></div>") == "Closed\nBack on Monday."
    body = "Long sentence about the topic of the page. " * 5
    page = f"{links}<h1>Title</h1><p>First.</p><p>Second.</p><p>Third.</p><p>{body}</p>{links}<p>v1.2</p>"
    whole = "\n".join(["Title", "First.", "Second.", "Third.", body.strip()])
    assert html_text.main_text(page) == whole
    for name in ("content has-sidebar", "layout no-sidebar"):
        assert html_text.main_text(f'<div class="{name}">{page}<div class="left sidebar">{body}</div></div>') == whole


def test_text_beside_a_teaser_article_is_found():
    links = "<p><a>One link</a></p>" * 4
    body = "Long sentence about the topic of the page. " * 5
    teaser = "<article><h2>Other story</h2></article>"
    for page in (f"{teaser}{links}<div><p>{body}</p><p>End.</p></div>", f"<div><p>{body}</p><p>End.</p></div>{links}{teaser}"):
        assert html_text.main_text(page) == f"{body.strip()}\nEnd."


def test_pieces_give_the_text_back_and_the_best_score(docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    assert docs.count() == pieces.encode_texts(docs, path).where("restored").count()
    scores = {"▁": -1.0, "a": -2.0, "b": -2.0, "ab": -2.5, "▁a": -2.2, "ba": -3.0, "bab": -3.1}
    coder = pieces.PieceCoder({p: (i, s) for i, (p, s) in enumerate(scores.items())}, list(range(100, 356)))

    def best(text):
        return max([scores[p] + best(text[len(p):]) for p in scores if text.startswith(p)], default=-np.inf) if text else 0.0

    values = list(scores.values())
    for text in ("▁abab", "▁aababba", "▁bbabab"):
        assert sum(values[i] for i in coder.segment(text)) == pytest.approx(best(text))
    words = ["▁abab", "▁aababba", "b", "é😀ab", "▁\nbab", "▁bbabab", "\0"]
    together = coder.short.segment(words, coder.byte_ids)
    assert [np.frombuffer(ids, np.int32).tolist() for ids in together] == [coder.segment(w) for w in words]
    texts = ["", "ab é" + "ab" * 100 + " b", "ab"]
    assert [coder.decode(ids) for ids in coder.encode(texts)] == texts


def test_statistics_and_outliers(docs, spark, tmp_path):
    row = {r.doc_id: r for r in outliers.text_statistics(docs).collect()}
    for i, text in enumerate(made_up_texts()):
        w = WORD.findall(text or "")
        windows = [tuple(w[k:k + 3]) for k in range(len(w) - 2)]
        repeated = {k + j for k, x in enumerate(windows) if windows.count(x) > 1 for j in range(3)} if len(w) < 2000 else None
        assert row[i].n_words == len(w)
        assert repeated is None or row[i].n_repeat_words == len(repeated)
    rng = np.random.default_rng(1)
    usual = [(" ".join("".join(rng.choice(list("abcdefgh"), rng.integers(2, 9))) for _ in range(120)), "en", None) for _ in range(150)]
    odd = [(t.replace(" ", "$$ "), "en", None) for t, _, _ in usual[:15]]
    outliers.text_statistics(spark.createDataFrame(usual + odd, "text string, lang string, source string")).write.parquet(str(tmp_path / "o"))
    stored = spark.read.parquet(str(tmp_path / "o"))
    kept = outliers.judge(stored, outliers.robust_groups(stored, str(tmp_path / "g")))
    assert {(r.n_symbols > 0, r.kept) for r in kept.collect()} == {(True, False), (False, True)}


def judged(spark, rows, folder):
    """(symbols in the text, kept) of made-up texts, judged by the outlier test."""
    outliers.text_statistics(spark.createDataFrame(rows, "text string, lang string, source string")).write.parquet(f"{folder}/o")
    stored = spark.read.parquet(f"{folder}/o")
    return [(r.n_symbols > 0, r.kept) for r in outliers.judge(stored, outliers.robust_groups(stored, f"{folder}/g")).collect()]


def made_up_prose(rng):
    return " ".join("".join(rng.choice(list("abcdefgh"), rng.integers(2, 9))) for _ in range(120))


def test_small_sources_and_languages_are_judged(spark, tmp_path):
    rng = np.random.default_rng(3)
    rows = [(made_up_prose(rng), "en", f"site {i % 40}") for i in range(200)] + [(made_up_prose(rng), "is", None) for _ in range(10)]
    rows = [(t.replace(" ", "$$ ") if i % 9 == 0 else t, lang, source) for i, (t, lang, source) in enumerate(rows)]
    got = judged(spark, rows, tmp_path)
    assert len(got) == len(rows) and set(got) == {(True, False), (False, True)}


def test_a_source_with_forty_percent_junk(spark, tmp_path):
    rng = np.random.default_rng(4)
    rows = [(made_up_prose(rng), "en", "site") for _ in range(200)]
    rows = [(t.replace(" ", "$$ ") if i % 5 < 2 else t, lang, source) for i, (t, lang, source) in enumerate(rows)]
    assert set(judged(spark, rows, tmp_path)) == {(True, False), (False, True)}


def test_pairwise_scores_hold_out_of_sample(spark):
    rng = random.Random(2)
    text = lambda good: " ".join(("word" if good else "WORD!!") + str(rng.randint(0, 99)) for _ in range(rng.randint(5, 80)))
    rows = [(i, text(i % 3 > 0), int(i % 3 > 0)) for i in range(300)] + [(300, None, None)]
    frame = pairwise_quality.with_features(spark.createDataFrame(rows, "doc_id long, text string, label int"))
    model = pairwise_quality.fit(frame.where("doc_id < 150"), "label", "doc_id")
    scored = pairwise_quality.score(frame, model)
    assert scored.where("doc_id >= 150 and label != predicted").count() <= 7
    assert scored.where("score between 0 and 1").count() == 301
    assert pairwise_quality.fit(frame.where("label = 1"), "label", "doc_id")["weights"] is None


def test_empty_tables(spark, tmp_path):
    none = spark.createDataFrame([], SCHEMA)
    benchmark = spark.createDataFrame([], "item_id string, text string")
    assert hyperminhash.near_duplicates(none, "doc_id", "text", str(tmp_path / "1")).count() == 0
    assert word_factors.remove_repeated_words(none, "doc_id", "text", str(tmp_path / "2")).count() == 0
    assert contamination.find_contamination(none, benchmark).count() == 0
    assert secrets.find_secrets(none).count() == 0


def test_quality_weights_minimise_the_loss_over_all_pairs(spark):
    """At the weights found, the slope of the loss over every pair is zero, also for rare texts among many."""
    import numpy as np
    rng = np.random.default_rng(5)
    label = (np.arange(25_000) % 50 > 0).astype(int)
    x = rng.normal(size=(len(label), pairwise_quality.N_FEATURES)) + 0.3 * label[:, None]
    rows = spark.createDataFrame([(f.tolist(), int(y)) for f, y in zip(x, label)], "features array<double>, label int")
    model = pairwise_quality.fit(rows, "label")
    w, spread = np.array(model["weights"]), x.std(0) + 1e-6
    good, bad = x[label == 1], x[label == 0]
    wrong = 1 / (1 + np.exp((good @ w)[:, None] - bad @ w))
    slope = (wrong.sum(0) @ bad - wrong.sum(1) @ good) / wrong.size / spread + pairwise_quality.RIDGE * w * spread
    assert np.abs(slope).max() < 1e-4
    assert np.isclose(model["threshold"], np.quantile(x @ w, np.mean(label == 0)))
