"""Whitening of embeddings over their distinct vectors.

Entries are rounded down to whole steps, so equal vectors can be grouped. Each
distinct vector enters the mean and the covariance once, or as often as it
occurs, and is projected once on the main components. The rows get their
vector's result by a join, so a very common vector costs no more than a rare one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

COMPONENTS = 4
STEPS_PER_UNIT = 256
# Components with a smaller share of the variance are rounding noise.
LEAST_SHARE = 1e-12
RESULTS = {"n": "bigint", "deviation": "bigint", "whitened": "array<double>", "explained": "array<double>",
           "identity_error": "double"}


def _matrix(column: pa.Array) -> np.ndarray:
    """Rows of equally long lists as a matrix."""
    flat = column.flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(column), -1)


def column_sums(vectors: DataFrame, kind: str) -> list:
    """Weighted sum per dimension of the column x, exact for ``kind`` bigint, and last the total weight."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                w = batch.column("weight").to_numpy()
                total = np.append(w @ _matrix(batch.column("x")), w.sum())
                yield pa.record_batch({"dim": np.arange(len(total), dtype=np.int32), "total": total})

    rows = vectors.select("x", "weight").mapInArrow(add, f"dim int, total {kind}").groupBy("dim").agg(F.sum("total"))
    return [total for _, total in sorted(rows.collect())]


def covariance(vectors: DataFrame, mean: np.ndarray, weight: float) -> np.ndarray:
    """Covariance of the column x around ``mean``: one centred matrix product per batch, summed by row and column."""
    d = len(mean)

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((d, d))
        for batch in batches:
            if len(batch):
                centred = _matrix(batch.column("x")) - mean
                total += (centred * batch.column("weight").to_numpy()[:, None]).T @ centred
        yield pa.record_batch({"cell": np.arange(d * d), "total": total.ravel()})

    cells = (vectors.select("x", "weight").mapInArrow(multiply, "cell long, total double")
             .groupBy("cell").agg(F.sum("total").alias("total")).toArrow())
    out = np.zeros(d * d)
    out[cells.column("cell").to_numpy()] = cells.column("total").to_numpy()
    return out.reshape(d, d) / weight


def _squared_deviation(x: np.ndarray, n: int, sums: list[int]) -> list[int | None]:
    """Exact sum over dimensions of (n*x - S)**2; None beyond a long."""
    reach = max(n * max(-int(x.min()), int(x.max())) + max(map(abs, sums)), 1)
    if reach * reach * len(sums) < 2**63:
        return ((n * x - np.array(sums)) ** 2).sum(1).tolist()
    exact = ((n * x.astype(object) - np.array(sums, object)) ** 2).sum(1)
    return [int(v) if v < 2**63 else None for v in exact]


def whiten(rows: DataFrame, vector_column: str, folder: str, components: int = COMPONENTS,
           steps: int = STEPS_PER_UNIT, count_copies: bool = False) -> DataFrame:
    """Add the whitened vector and its figures to every row with a usable vector.

    Entries become x = floor(steps * entry). With ``count_copies``, a vector
    weighs as often as it occurs, else once. New columns, which replace those of the same name:
    ``n`` (total weight), ``deviation`` (sum over dimensions of (n*x - S)**2 with the sums S, exact; NULL
    beyond a long), ``whitened`` (projections on the first components, each of unit variance; NULL for
    components without variance), ``explained`` (their shares of the variance) and ``identity_error``
    (how far the covariance of ``whitened`` is from the identity).

    Rows whose vector is NULL, empty or holds NULL or non-finite entries are dropped. Vectors must have one
    length. Distinct vectors are stored under ``folder``. The driver holds one value per pair of dimensions.
    """
    vector = F.col(vector_column)
    usable = (F.size(vector) > 0) & F.forall(
        vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < F.lit(float("inf"))))
    x = F.transform(vector, lambda c: F.floor(c.cast("double") * steps))
    kept = [c for c in rows.columns if c not in RESULTS]
    found = rows.where(F.coalesce(usable, F.lit(False))).select(F.struct(*kept).alias("row"), x.alias("x"))
    spark = rows.sparkSession

    weight = F.count(F.lit(1)) if count_copies else F.first(F.lit(1).cast("long"))
    found.groupBy("x").agg(weight.alias("weight")).write.parquet(f"{folder}/distinct")
    distinct = spark.read.parquet(f"{folder}/distinct")
    shortest, longest = distinct.agg(F.min(F.size("x")), F.max(F.size("x"))).first()
    if shortest is None:
        return found.select("row.*", *[F.lit(None).cast(kind).alias(name) for name, kind in RESULTS.items()])
    if shortest != longest:
        raise ValueError(f"vectors have {shortest} to {longest} entries")

    *sums, n = column_sums(distinct, "bigint")
    mean = np.array([s / n for s in sums])
    spread = covariance(distinct, mean, n)
    values, axes = np.linalg.eigh(spread)
    values, axes = values[::-1][:components], axes[:, ::-1][:, :components]
    trace = float(np.trace(spread))
    varying = values > LEAST_SHARE * trace
    projection = axes[:, varying] / np.sqrt(values[varying])

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                x = _matrix(batch.column("x"))
                yield pa.record_batch({
                    "vector": batch.column("x"), "weight": batch.column("weight"),
                    "deviation": pa.array(_squared_deviation(x, n, sums), pa.int64()),
                    "x": pa.array(list((x - mean) @ projection), pa.list_(pa.float64()))})

    (distinct.mapInArrow(project, "vector array<bigint>, weight bigint, deviation bigint, x array<double>")
     .write.parquet(f"{folder}/whitened"))
    whitened = spark.read.parquet(f"{folder}/whitened")
    error = 0.0
    if varying.any():
        *centre, _ = column_sums(whitened, "double")
        error = float(np.abs(covariance(whitened, np.array(centre) / n, n) - np.eye(len(centre))).max())

    flat = F.array_repeat(F.lit(None).cast("double"), int((~varying).sum()))
    shares = values / trace if trace > 0 else np.zeros(len(values))
    results = {"n": F.lit(n), "deviation": F.col("deviation"), "whitened": F.concat("whitened.x", flat),
               "explained": F.array(*[F.lit(float(share)) for share in shares]), "identity_error": F.lit(error)}
    return (found.join(whitened.alias("whitened"), found["x"] == F.col("vector"))
            .select("row.*", *[value.cast(RESULTS[name]).alias(name) for name, value in results.items()]))
