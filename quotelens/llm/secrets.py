"""Secrets in texts, with weak candidates confirmed by what stands near them.

Strong kinds (assignments, access identifiers, long hex strings) are reported
on their own. Weak kinds are strings that only a credential's other parts make
suspicious: a 40-character key next to an access identifier, or an endpoint
next to an identifier or an assigned secret. Only Spark SQL functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Kind, pattern, group that holds the value, least length of the value. The order is the reporting order.
STRONG = (
    ("assign", r"(?i)(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", 2, 8),
    ("access", r"AKIA[A-Z0-9]+", 0, 16),
    ("hex", r"[0-9a-f]+", 0, 32),
)
WEAK = (
    ("key40", r"(?<![A-Za-z0-9+/=])[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/=])", 0, 40),
    ("endpoint", r"https?://[A-Za-z0-9.-]+(?::[0-9]+)?", 0, 10),
)
# Which strong kinds complete each weak kind.
COMPLEMENTS = {"key40": ("access",), "endpoint": ("assign", "access")}
SCOPE_CHARS = 200


def _matches(text: Column, kind: str, pattern: str, group: int, least: int) -> Column:
    """Array of (kind, rank, place, gap, length, ok) of a pattern's matches; gap is the text before each."""
    rank = [k for k, *_ in STRONG + WEAK].index(kind)
    fast = pattern.replace("[0-9a-f]+", "[0-9a-f]{32,}") if group == 0 else pattern
    found = F.regexp_extract_all(text, F.lit(fast), F.lit(0))
    values = F.regexp_extract_all(text, F.lit(fast), F.lit(group))
    rows = F.transform(
        F.arrays_zip(F.split(text, fast, -1).alias("gap"), found.alias("hit"), values.alias("value")),
        lambda x: F.struct(F.lit(kind).alias("kind"), F.lit(rank).alias("rank"),
                           F.length(x["gap"]).alias("gap"), F.coalesce(F.length(x["hit"]), F.lit(0)).alias("length"),
                           (F.coalesce(F.length(x["value"]), F.lit(0)) >= least).alias("ok")))
    return F.when(text.rlike(fast), rows)


def stored_row() -> Column:
    """A row's place in the stored file that a DataFrame reads; the same in every scan and retry."""
    return F.struct(F.xxhash64("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("at"))


def _located(rows: DataFrame, text_column: str, scope: int) -> DataFrame:
    """(__row, __found) for every row; see ``find_secrets``."""
    text = F.coalesce(F.col(text_column), F.lit(""))
    empty = F.array().cast("array<struct<kind:string,rank:int,gap:int,length:int,ok:boolean>>")
    hits = (rows.select("__row", F.concat(*[F.coalesce(_matches(text, *rule), empty) for rule in STRONG + WEAK]).alias("hits"))
            .select("__row", F.posexplode_outer("hits").alias("place", "hit")).select("__row", "place", "hit.*"))
    in_kind = Window.partitionBy("__row", "rank").orderBy("place")
    spans = (hits.withColumn("end", F.sum(F.col("gap") + F.col("length")).over(in_kind))
             .withColumn("start", F.col("end") - F.col("length"))
             .withColumn("ok", F.coalesce("ok", F.lit(False)) & (F.col("length") > 0)))
    by_start = Window.partitionBy("__row").orderBy("start", "rank")
    near = F.lit(False)
    for weak, parts in COMPLEMENTS.items():
        part = F.col("ok") & F.col("kind").isin(*parts)
        before = F.max(F.when(part, F.col("end"))).over(by_start.rowsBetween(Window.unboundedPreceding, -1))
        after = F.first(F.when(part, F.col("start")), ignorenulls=True).over(
            by_start.rowsBetween(1, Window.unboundedFollowing))
        near = near | ((F.col("kind") == weak) & F.coalesce(
            F.least(F.col("start") - before, after - F.col("end")) <= scope, F.lit(False)))
    strong = F.col("kind").isin(*[k for k, *_ in STRONG])
    return (spans.withColumn("reported", F.col("ok") & (strong | near)).groupBy("__row")
            .agg(F.sort_array(F.collect_list(
                F.when(F.col("reported"), F.struct("start", "rank", "kind", "end")))).alias("__found")))


def find_secrets(docs: DataFrame, text_column: str = "text", scope: int = SCOPE_CHARS, row: Column | None = None,
                 out: str = "found") -> DataFrame:
    """Add ``out`` to every row: its secrets as (start, rank, kind, end) in code points.

    Spans are sorted by start, then kind. NULL and empty texts have none, and repeated rows each get their own
    result. ``row`` tells rows apart: ``stored_row()`` for a DataFrame that reads files, any unique column
    otherwise. Without it, rows are numbered in scan order, which must then be the same in two scans. A column named ``out`` is replaced.

    The parts of a document meet in an interval join: for each weak span, the
    nearest complement on either side, within ``scope`` characters, decides.
    """
    rows = docs.withColumn("__row", F.monotonically_increasing_id() if row is None else row)
    return (rows.join(_located(rows, text_column, scope), "__row", "left").withColumn(out, F.col("__found"))
            .drop("__row", "__found"))


def redact_secrets(docs: DataFrame, text_column: str = "text", scope: int = SCOPE_CHARS, row: Column | None = None) -> DataFrame:
    """Replace every reported secret by ``[secret]``; rows, columns and all other text stay. See ``find_secrets``."""
    text = F.col(text_column)
    start = F.struct(F.lit(0).cast("long").alias("at"), F.lit("").alias("out"))
    step = lambda done, x: F.struct(
        F.greatest(done["at"], x["end"]).alias("at"),
        F.when(x["start"] < done["at"], done["out"]).otherwise(F.concat(
            done["out"], text.substr((done["at"] + 1).cast("int"), (x["start"] - done["at"]).cast("int")),
            F.lit("[secret]"))).alias("out"))
    rest = lambda done: F.concat(done["out"], text.substr((done["at"] + 1).cast("int"), F.length(text)))
    clean = F.when(F.size("__secrets") > 0, F.aggregate("__secrets", start, step, rest)).otherwise(text)
    found = find_secrets(docs, text_column, scope, row, out="__secrets")
    return found.withColumn(text_column, clean).select(*docs.columns)
