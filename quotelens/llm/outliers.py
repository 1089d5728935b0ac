"""Quality rules: fixed limits plus robust multivariate outliers per language and source.

Each text gives a vector of transformed statistics. The centre and spread of a
group's usual texts come from minimum-covariance-determinant estimates, which a
minority of junk cannot take over, and texts far away in Mahalanobis distance are
rejected. Sources with few texts are judged by the estimate of their language, and
small languages by that of all texts. Everything runs as Spark SQL expressions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SYMBOLS = "#*$%&|<>"
SPACES = "\x20\t\n\x0b\f\r"
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
# Share of a group's texts whose covariance determinant is minimised, and the concentration steps.
SUPPORT = 0.5
STEPS = 3
# Texts up to this multiple of the median squared distance count in the final estimate: the 97.5 percent
# point of a chi-square distribution with one degree of freedom per feature, over its median.
REWEIGHTED = 11.143 / 3.357
# Groups with fewer texts have no estimate of their own; a wider one judges them.
MIN_GROUP = 100
# Squared robust distance over its median above which a text is rejected.
MAX_DISTANCE = 60.0
# Groups up to this number have estimates small enough to send to every executor (under 100 bytes each).
BROADCAST_GROUPS = 100_000
FEATURES = ("symbols", "word_length", "repeats", "capitals")
# Least standard deviation of each feature: one that hardly varies in a group must not reject texts that
# differ a little. Repeats vary by themselves in short texts and have a fixed limit already.
LEAST_SPREAD = {"symbols": 0.05, "word_length": 0.05, "repeats": 0.3, "capitals": 0.05}
GROUP = ("lang", "source")
# Every text counts in the pools of its language and source (width 0), its language (1) and all texts (2).
POOL = ("width", *GROUP)

# Words inside 3-word windows that occur at least twice in the text. A window's hash shares its
# 64 bits with the window's place: sorted, equal windows are neighbours and their places can be read back.
_REPEATED = (
    ("__bits", "int(greatest(10, ceil(log2(size(__words) + 1))))"),
    ("__windows", "sort_array(if(size(__words) < 4, array(), transform(sequence(0, size(__words) - 3), i -> "
                  "shiftleft(xxhash64(__words[i], __words[i + 1], __words[i + 2]), __bits) | i)))"),
    ("__places", "sort_array(transform(filter(__windows, (x, i) -> "
                 "coalesce(shiftright(x, __bits) = shiftright(get(__windows, i + 1), __bits), false) or "
                 "coalesce(shiftright(x, __bits) = shiftright(get(__windows, i - 1), __bits), false)), "
                 "x -> x & (shiftleft(1L, __bits) - 1)))"),
    ("n_repeat_words", "aggregate(transform(__places, (x, i) -> coalesce(least(3L, get(__places, i + 1) - x), 3L)), "
                       "0L, (total, x) -> total + x)"),
)


def text_statistics(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """Add n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed and the features.

    NULL texts count as empty. Columns of these names are replaced.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    trimmed = F.btrim(text, F.lit(SPACES))
    lines = F.filter(F.split(text, "\n", -1), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    out = (docs.withColumn("__words", F.when(trimmed == "", F.array().cast("array<string>"))
                           .otherwise(F.split(trimmed, r"[\x20\x09-\x0D]+")))
           .withColumn("n_words", F.size("__words").cast("long"))
           .withColumn("word_chars", F.length(F.translate(text, SPACES, "")).cast("long"))
           .withColumn("n_symbols", (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long"))
           .withColumn("capitals", F.length(text) - F.length(F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "")))
           .withColumn("__lines", lines)
           .withColumn("n_dup_lines", (F.size("__lines") - F.size(F.array_distinct("__lines"))).cast("long")))
    for name, expression in _REPEATED:
        out = out.withColumn(name, F.expr(expression))
    words, chars = F.greatest("n_words", F.lit(1)), F.greatest("word_chars", F.lit(1))
    return (out.withColumn("base_failed", (F.col("n_words") < MIN_WORDS)
                           | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")))
            .withColumn("symbols", F.sqrt(F.col("n_symbols") / words))
            .withColumn("word_length", F.log(chars / words))
            .withColumn("repeats", F.sqrt(F.col("n_repeat_words") / words))
            .withColumn("capitals", F.sqrt(F.col("capitals") / chars))
            .drop("__words", "__lines", "__bits", "__windows", "__places"))


def _joined(rows: DataFrame, groups: DataFrame) -> DataFrame:
    """Rows with the columns of their pool; rows of other pools get NULLs."""
    same = [rows[c].eqNullSafe(groups[c]) for c in POOL]
    return rows.join(groups, same, "left").drop(*[groups[c] for c in POOL])


def _distance() -> F.Column:
    """Squared Mahalanobis distance by forward substitution with the Cholesky factor."""
    solved = []
    for i, name in enumerate(FEATURES):
        rest = F.col(name) - F.col(f"m{i}")
        for j in range(i):
            rest = rest - F.col(f"l{i}{j}") * solved[j]
        solved.append(rest / F.col(f"l{i}{i}"))
    return sum((y * y for y in solved[1:]), solved[0] * solved[0])


def _moments(rows: DataFrame) -> DataFrame:
    """Mean and Cholesky factor of the covariance per pool."""
    p = range(len(FEATURES))
    x = [F.col(c) for c in FEATURES]
    out = rows.groupBy(*POOL).agg(
        *[F.avg(x[i]).alias(f"m{i}") for i in p],
        *[F.covar_pop(x[i], x[j]).alias(f"c{i}{j}") for i in p for j in range(i + 1)])
    for i in p:
        for j in range(i + 1):
            value = F.col(f"c{i}{j}") + (LEAST_SPREAD[FEATURES[i]] ** 2 if i == j else 0.0)
            for k in range(j):
                value = value - F.col(f"l{i}{k}") * F.col(f"l{j}{k}")
            out = out.withColumn(f"l{i}{j}", F.sqrt(F.greatest(value, F.lit(1e-9))) if i == j else value / F.col(f"l{j}{j}"))
    return out.drop(*[f"c{i}{j}" for i in p for j in range(i + 1)])


def robust_groups(statistics: DataFrame, folder: str) -> DataFrame:
    """Centre, Cholesky factor and median distance of the usual texts of each pool that judges texts.

    A minimum-covariance-determinant search: it starts from the texts nearest to
    the middle of each feature's shortest half, then repeats the concentration step,
    which keeps the share ``SUPPORT`` of texts nearest to the current estimate and
    estimates again. The last estimate covers all texts that are near by the one before.
    ``statistics`` should read a stored table, as it is scanned once per step.
    Each step's estimates, one row per pool, are written under ``folder``.
    """
    spark = statistics.sparkSession
    pools = F.array(*[F.struct(F.lit(width).alias("width"),
                               *[(F.col(c) if i < len(GROUP) - width else F.lit(None).cast(statistics.schema[c].dataType)).alias(c)
                                 for i, c in enumerate(GROUP)]) for width in range(len(GROUP) + 1)])
    rows = (statistics.where(F.col("n_words") >= MIN_WORDS).select(F.explode(pools).alias("pool"), *FEATURES)
            .select("pool.*", *FEATURES))
    middle = rows.groupBy(*POOL).agg(
        F.count("*").alias("texts"),
        *[F.percentile_approx(c, F.array(*[F.lit(k / 20) for k in range(21)]), 1000).alias(f"q{i}") for i, c in enumerate(FEATURES)])
    groups = middle.where((F.col("texts") >= MIN_GROUP) | (F.col("width") == len(GROUP)))
    for i, name in enumerate(FEATURES):
        half = F.expr(f"array_min(transform(sequence(0, 10), k -> struct(q{i}[k + 10] - q{i}[k] AS length, (q{i}[k + 10] + q{i}[k]) / 2 AS middle)))")
        groups = (groups.withColumn(f"q{i}", half).withColumn(f"m{i}", F.col(f"q{i}.middle"))
                  .withColumn(f"l{i}{i}", F.greatest(F.col(f"q{i}.length") / 1.35, F.lit(LEAST_SPREAD[name]))))
        for j in range(i):
            groups = groups.withColumn(f"l{i}{j}", F.lit(0.0))
    groups = groups.drop("texts", *[f"q{i}" for i in range(len(FEATURES))])
    for step in range(STEPS + 2):
        groups = stored_groups(spark, groups, f"{folder}/estimates-{step}")
        measured = _joined(rows, groups).where(F.col("m0").isNotNull()).withColumn("distance", _distance())
        cuts = measured.groupBy(*POOL).agg(F.percentile_approx(
            "distance", SUPPORT if step < STEPS else 0.5, 1000).alias("cut"))
        cuts = stored_groups(spark, cuts, f"{folder}/cuts-{step}")
        if step <= STEPS:
            near = F.col("cut") * (REWEIGHTED if step == STEPS else 1.0)
            groups = _moments(_joined(measured, cuts).where(F.col("distance") <= near))
    return stored_groups(spark, _joined(groups, cuts), f"{folder}/groups")


def stored_groups(spark: SparkSession, groups: DataFrame, path: str) -> DataFrame:
    """Write per-group estimates and read them back; few enough ones are marked for broadcast."""
    groups.write.parquet(path)
    stored = spark.read.parquet(path)
    return F.broadcast(stored) if stored.count() <= BROADCAST_GROUPS else stored


def judge(statistics: DataFrame, groups: DataFrame) -> DataFrame:
    """Add ``outlier_distance`` and ``kept`` to rows with statistics.

    The narrowest pool with an estimate judges a row, and the distance is in units
    of that pool's median.
    """
    estimate = [c for c in groups.columns if c not in POOL]
    rows = statistics
    for width in range(len(GROUP) + 1):
        keys = GROUP[:len(GROUP) - width]
        pool = groups.where(F.col("width") == width).select(
            *[F.col(c).alias(f"__{c}") for c in keys], F.struct(*estimate).alias(f"__pool{width}"))
        same = [F.col(c).eqNullSafe(F.col(f"__{c}")) for c in keys] or F.lit(True)
        rows = rows.join(pool, same, "left").drop(*[f"__{c}" for c in keys])
    found = [f"__pool{width}" for width in range(len(GROUP) + 1)]
    far = _distance() / F.greatest("cut", F.lit(0.5))
    return (rows.withColumn("__pool", F.coalesce(*found)).select(*statistics.columns, "__pool.*")
            .withColumn("outlier_distance", far)
            .withColumn("kept", ~F.col("base_failed") & (F.coalesce("outlier_distance", F.lit(0.0)) <= MAX_DISTANCE))
            .drop(*estimate))
