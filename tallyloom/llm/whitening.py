"""Whitened vectors: components without correlation, each of unit variance.

Rows with equal vectors are grouped first, so that a vector copied a million
times is multiplied once.  In the fit, each distinct vector weighs one or as
much as it has copies.  Every task multiplies its centred vectors into one
matrix of weighted products; only sums of these reach the driver, which finds
the components.  Each distinct vector is whitened once and joined back to its
rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.llm.text_blocks import limit_batches, returning_memory
from tallyloom.session import new_work_dir

LARGEST_EXACT = 2.0 ** 62       # sums below this fit a long with room for rounding


def _matrix(batch: pa.RecordBatch, size: int) -> np.ndarray:
    return batch.column("x").flatten().to_numpy().reshape(len(batch), size)


def _summed(partials: DataFrame, size: int, kind: type) -> np.ndarray:
    """Sums, place by place, of the arrays that the tasks give."""
    totals = np.zeros(size, kind)
    sums = partials.select(F.posexplode("part").alias("at", "value")).groupBy("at").agg(F.sum("value").alias("value"))
    for row in sums.collect():              # ``size`` rows at most
        totals[row["at"]] = row["value"]
    return totals


def _fit(distinct: DataFrame, size: int) -> tuple[int, np.ndarray, np.ndarray]:
    """Total weight, sum per dimension, and covariance of ``distinct(x, weight)``."""
    @returning_memory
    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = np.zeros(size + 1, np.int64)
        for batch in batches:
            weight = batch.column("weight").to_numpy()
            part += np.append(weight @ _matrix(batch, size), weight.sum())
        yield pa.RecordBatch.from_arrays([pa.array([part])], names=["part"])

    *sums, total = _summed(distinct.mapInArrow(add_up, "part array<long>"), size + 1, np.int64)
    mean = np.array(sums, np.float64) / max(total, 1)

    @returning_memory
    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = np.zeros((size, size))
        for batch in batches:
            centred = _matrix(batch, size) - mean
            part += (centred * batch.column("weight").to_numpy()[:, None]).T @ centred
        yield pa.RecordBatch.from_arrays([pa.array([part.ravel()])], names=["part"])

    products = _summed(distinct.mapInArrow(multiply, "part array<double>"), size * size, np.float64)
    return int(total), np.array(sums, np.int64), products.reshape(size, size) / max(total, 1)


def _identity_error(whitened: DataFrame, places: list[int], total: int) -> float | None:
    """Largest entry of the covariance of the named components minus the identity."""
    if not places:
        return None
    column = lambda i: F.get("whitened", F.lit(i))
    means = whitened.agg(*[F.sum(column(i) * F.col("weight")) / total for i in places]).first()
    pairs = [(i, j) for i in range(len(places)) for j in range(i + 1)]
    found = whitened.agg(*[
        F.sum((column(places[i]) - means[i]) * (column(places[j]) - means[j]) * F.col("weight")) / total
        for i, j in pairs]).first()
    return max(abs(value - (i == j)) for value, (i, j) in zip(found, pairs))


def whitened_vectors(rows: DataFrame, components: int = 4, weigh_copies: bool = False,
                     vector: str = "vector") -> DataFrame:
    """One row for each row of ``rows`` and component, numbered from 1 by
    falling variance.

    ``vector`` holds arrays of whole numbers without nulls, so equality and
    sums are exact; coarser or finer grids are a matter of scaling.  Shorter
    vectors count as filled up with zeros, and rows with a null vector are left
    out.  All other columns stay, and these come with them (or replace columns
    of that name): ``component``; ``n``, the weight of all vectors in the fit;
    ``deviation``, the squared length of ``n * vector - sum``, null beyond the
    range of a long; ``whitened``; ``explained``, the component's share of the
    total variance; ``identity_error``, how far the covariance of the whitened
    components is from the identity.  A component in which all vectors agree
    has no scale: ``whitened`` is null there.
    """
    spark = rows.sparkSession
    limit_batches(spark)
    names = [name for name in rows.columns
             if name not in (vector, "component", "n", "deviation", "whitened", "explained", "identity_error")]
    size = rows.agg(F.max(F.size(vector))).first()[0] or 0
    filled = F.when(F.size(vector) == size, F.col(vector)).otherwise(
        F.concat(F.col(vector), F.array_repeat(F.lit(0).cast("long"), F.lit(size) - F.size(vector))))
    kept = [F.col(f"`{name}`") for name in names]
    keyed = rows.where(F.col(vector).isNotNull()).select(*kept, filled.alias("__x"))
    keys = [F.xxhash64("__x").alias("__key0"), F.xxhash64(F.lit(1), "__x").alias("__key1")]     # 128 bits in all

    folder = new_work_dir(spark, "whitening")
    weight = F.count("*") if weigh_copies else F.lit(1).cast("long")
    keyed.groupBy("__x").agg(weight.alias("weight")).select(
        *keys, F.col("__x").alias("x"), "weight").write.parquet(f"{folder}/distinct")
    distinct = spark.read.parquet(f"{folder}/distinct")
    total, sums, covariance = _fit(distinct, size)
    variances, axes = np.linalg.eigh(covariance)
    chosen = np.argsort(-variances, kind="stable")[:components]
    variances, axes, whole = variances[chosen], axes[:, chosen], float(np.trace(covariance))
    scaled = variances > max(whole, 0.0) * size * np.finfo(np.float64).eps
    scale = np.where(scaled, 1 / np.sqrt(np.where(scaled, variances, 1)), np.nan)

    @returning_memory
    def whiten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch, size)
            exact = ((x * float(total) - sums) ** 2).sum(axis=1) < LARGEST_EXACT
            deviation = ((x * total - sums) ** 2).sum(axis=1)
            values = ((x - sums / total) @ axes) * scale
            lists = pa.ListArray.from_arrays(np.arange(len(x) + 1, dtype=np.int32) * len(chosen),
                                             pa.array(values.ravel(), from_pandas=True))
            yield pa.RecordBatch.from_arrays(
                [batch.column("__key0"), batch.column("__key1"), batch.column("weight"), pa.array(deviation, mask=~exact), lists],
                names=["__key0", "__key1", "weight", "deviation", "whitened"])

    distinct.mapInArrow(whiten, "__key0 long, __key1 long, weight long, deviation long, whitened array<double>") \
        .write.parquet(f"{folder}/whitened")
    whitened = spark.read.parquet(f"{folder}/whitened")
    error = _identity_error(whitened, [int(i) for i in np.flatnonzero(scaled)], total)
    shares = F.array(*[F.lit(float(v / whole) if whole > 0 else None).cast("double") for v in variances])
    # Rows of a very common vector are split over tasks by adaptive execution.
    return (keyed.select(*kept, *keys).join(whitened.drop("weight"), ["__key0", "__key1"])
            .select(*kept, "deviation", F.posexplode("whitened").alias("__at", "whitened"))
            .select(*kept, (F.col("__at") + 1).alias("component"),
                    F.lit(total).cast("long").alias("n"), "deviation", "whitened",
                    F.get(shares, F.col("__at")).alias("explained"), F.lit(error).cast("double").alias("identity_error")))
