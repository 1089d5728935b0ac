"""License notices in texts, found by ordered signature rules.

Texts are reduced to words, and a rule's pattern runs only on texts that hold its
keyword. Where detections overlap, one inside another of the same or a higher level
falls away, and so does one around another of a higher level. A few plain phrases
are reported at every place on top of that. Only Spark SQL functions are used.
"""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotelens.llm.license_rules import MENTION, NAME, WORDING, all_rules

PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
CONFIDENCE = {WORDING: 1.0, NAME: 0.8, MENTION: 0.5}
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
FIELDS = ("n_words", "phrases", "licenses", "score")


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, also where a lambda refers to it for every element."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def running(values: Column, merge: Callable[[Column, Column], Column]) -> Column:
    """Each element merged with all before it, in a number of passes that grows with the logarithm of the length."""
    reach = lambda n: F.transform(F.sequence(F.lit(0), F.ceil(F.log2(n + 1.0)).cast("int")), lambda k: F.pow(F.lit(2), k).cast("int"))
    return let(values, lambda start: F.aggregate(reach(F.size(start)), start, lambda done, step: F.transform(
        done, lambda x, i: F.when(i >= step, merge(x, F.get(done, i - step))).otherwise(x))))


def _spaces(text: Column) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(" ")))


def _spans(words: Column, rules: list[tuple[str, int, str, str]]) -> Column:
    """Matches of the rules in ``words``, which starts and ends with a space.

    Each is (start, back, low, rule, label): the first word's number from 0, then minus the end and minus the
    level, so that sorting puts what encloses or outranks others first.
    """
    table = json.dumps([{"low": -level, "rule": i, "label": label, "keyword": f" {key}", "pattern": f"(?<= )(?:{pattern})(?= )"}
                        for i, (label, level, key, pattern) in enumerate(rules)])
    rows = F.from_json(F.lit(table), "array<struct<low:int,rule:int,label:string,keyword:string,pattern:string>>")

    def places(rule: Column) -> Column:
        steps = let(F.split(words, rule["pattern"], -1), lambda gaps: F.transform(
            F.regexp_extract_all(words, rule["pattern"], F.lit(0)), lambda hit, i: F.struct(
                (_spaces(hit) + 1).alias("n"), (_spaces(hit) + _spaces(F.get(gaps, i))).alias("end"))))
        ends = running(steps, lambda x, y: F.struct(x["n"].alias("n"), (x["end"] + y["end"]).alias("end")))
        return F.transform(ends, lambda x: F.struct(
            (x["end"] - x["n"]).alias("start"), (-x["end"]).alias("back"), rule["low"].alias("low"), rule["rule"].alias("rule"),
            rule["label"].alias("label")))

    return F.sort_array(F.flatten(F.transform(F.filter(rows, lambda rule: F.contains(words, rule["keyword"])), places)))


def _resolved(spans: Column) -> Column:
    """Sorted spans without those inside one of the same or a higher level, or around one of a higher level."""
    levels = (MENTION, NAME, WORDING)
    far = F.array(*[running(F.transform(spans, lambda x: F.when(x["low"] <= -level, -x["back"]).otherwise(-1)), F.greatest)
                    for level in levels])
    near = F.array(*[F.reverse(running(F.reverse(F.transform(
        spans, lambda x: F.when(x["low"] < -level, -x["back"]).otherwise(2**31 - 1))), F.least)) for level in levels])
    at = lambda table, x, i: F.get(F.get(table, -x["low"] - 1), i)
    return let(F.struct(far.alias("far"), near.alias("near")), lambda ends: F.filter(
        spans, lambda x, i: ~F.coalesce(at(ends["far"], x, i - 1) >= -x["back"], F.lit(False))
        & ~F.coalesce(at(ends["near"], x, i + 1) <= -x["back"], F.lit(False))))


def _starts(keywords: set[str]) -> str:
    """A pattern that finds any keyword at the start of a word, sorted by first letter to fail early."""
    by_letter: dict[str, list[str]] = {}
    for key in sorted(keywords):
        by_letter.setdefault(key[0], []).append(key[1:])
    return " (?:" + "|".join(f"{letter}(?:{'|'.join(rest)})" for letter, rest in by_letter.items()) + ")"


def find_licenses(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """Add what licenses every text names.

    New columns, which replace those of the same name: ``n_words``; ``phrases``, all places of the plain
    phrases, and ``licenses``, the detections that overlaps leave, both as (start, end, label) in words from 0
    with the end exclusive, sorted; and ``score``, the confidence of the surest detection or phrase (0 without any). Words
    are runs of letters, digits and characters beyond ASCII. NULL and empty texts have none.
    """
    rules = all_rules()
    phrases = [(label, MENTION, phrase, phrase) for phrase, label in PHRASES.items()]
    text = F.translate(F.coalesce(F.col(text_column), F.lit("")), UPPER, LOWER)
    words = F.trim(F.regexp_replace(text, r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+", " "))
    searched = F.when(F.col("__words").rlike(_starts({key for _, _, key, _ in rules + phrases})), F.col("__words")).otherwise(" ")
    listed = lambda spans: F.transform(spans, lambda x: F.struct(
        x["start"].alias("start"), (-x["back"]).alias("end"), x["label"].alias("label")))
    sure = F.array_max(F.transform("__spans", lambda x: F.element_at(
        F.create_map(*[F.lit(v) for level in CONFIDENCE.items() for v in level]), -x["low"])))
    return (docs.drop(*FIELDS).withColumn("__words", F.concat(F.lit(" "), words, F.lit(" ")))
            .withColumn("n_words", F.when(F.length("__words") > 2, _spaces(F.col("__words")) - 1).otherwise(0).cast("long"))
            .withColumn("__words", searched)
            .withColumn("phrases", _spans(F.col("__words"), phrases))
            .withColumn("__spans", _spans(F.col("__words"), rules))
            .withColumn("__spans", _resolved(F.col("__spans")))
            .withColumn("score", F.greatest(F.coalesce(sure, F.lit(0.0)), F.when(F.size("phrases") > 0, CONFIDENCE[MENTION]).otherwise(0.0)))
            .withColumn("licenses", listed(F.col("__spans"))).withColumn("phrases", listed(F.col("phrases")))
            .drop("__words", "__spans"))
