"""Whiten embeddings: turn them so that their main directions are uncorrelated and of variance 1.

Components are put on an integer grid first, so counts and sums are exact in any
order of rows.  The centred rows are reduced block by block to one small
triangular factor R (QR), first within tasks, then over a few tasks.  R has all
that is needed: Householder reflections make it bidiagonal, differential
quotient-difference steps with shifts (dqds) find its singular values to high
relative accuracy, and twisted factorisations give the directions that belong to
them.  The covariance matrix is never formed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Tasks that reduce the triangular factors of all others.
REDUCERS = 16
EPS = np.finfo(float).eps
#: Eigenvalues of one block that are closer than this part of their size get orthogonal vectors explicitly.
CLOSE = 1e-3


# ---------------------------------------------------------------- singular values and vectors
def bidiagonal(r: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal and superdiagonal of B, and Z, for ``r`` = U B Z' with orthogonal U and Z."""
    a, n = r.copy(), len(r)
    z = np.eye(n)

    def reflector(x: np.ndarray) -> np.ndarray | None:
        v, size = x.copy(), np.linalg.norm(x)
        if size == 0 or not x[1:].any():
            return None
        v[0] += np.copysign(size, v[0])
        return v / np.linalg.norm(v)

    for k in range(n - 1):
        if (v := reflector(a[k:, k])) is not None:
            a[k:, k:] -= 2 * np.outer(v, v @ a[k:, k:])
        if (v := reflector(a[k, k + 1:])) is not None:
            a[k:, k + 1:] -= 2 * np.outer(a[k:, k + 1:] @ v, v)
            z[:, k + 1:] -= 2 * np.outer(z[:, k + 1:] @ v, v)
    return np.diag(a).copy(), np.diag(a, 1).copy(), z


def _shifted(q: list[float], e: list[float], shift: float) -> tuple[list[float], list[float]] | None:
    """One dqds step; None if the shift was above the smallest eigenvalue."""
    d, new_q, new_e = q[0] - shift, [], []
    for k, off in enumerate(e):
        if d < 0:
            return None
        new_q.append(d + off)
        ratio = q[k + 1] / new_q[-1]
        new_e.append(off * ratio)
        d = d * ratio - shift
    return None if d < 0 else ([*new_q, d], new_e)


def squared_singular_values(diagonal: np.ndarray, above: np.ndarray) -> np.ndarray:
    """Squares of the singular values of an upper bidiagonal matrix without zeros on its diagonal, by dqds."""
    found, blocks = [], [((diagonal ** 2).tolist(), (above ** 2).tolist(), 0.0)]
    while blocks:
        q, e, total = blocks.pop()
        while q:
            cut = next((k for k in reversed(range(len(e)))
                        if e[k] <= EPS ** 2 * (total + min(q[k], q[k + 1])) or e[k] < 1e-300), None)
            if cut is not None and cut < len(e) - 1:
                blocks.append((q[:cut + 1], e[:cut], total))
                q, e = q[cut + 1:], e[cut + 1:]
                continue
            if cut is not None or not e:
                found.append(total + q.pop())
                e = e[:-1]
                continue
            # The smallest eigenvalue of the last two rows is a close guess, at times too high.
            a, b = q[-2] + (e[-2] if len(e) > 1 else 0.0), q[-1] + e[-1]
            middle, half = (a + b) / 2, (a - b) / 2
            guess = max(0.0, (a * b - q[-2] * e[-1]) / (middle + np.hypot(half, np.sqrt(q[-2] * e[-1]))))
            for shift in (guess * (1 - 4 * EPS), guess * 0.9, guess * 0.5, guess * 0.1, 0.0):
                if (step := _shifted(q, e, shift)) is not None:
                    break
            (q, e), total = step, total + shift
    return np.sort(np.array(found))[::-1]


def _twisted(diagonal: np.ndarray, above: np.ndarray, value: float, others: list[np.ndarray]) -> np.ndarray:
    """Unit vector v with B'B v = ``value`` v, orthogonal to ``others``, by a twisted factorisation."""
    n, tiny = len(diagonal), np.finfo(float).tiny ** 0.5
    d, low = diagonal ** 2, above / diagonal[:-1]
    down, up = np.zeros(max(n - 1, 0)), np.zeros(max(n - 1, 0))
    s, p = np.full(n, -value), np.full(n, d[-1] - value)
    for k in range(n - 1):
        pivot = s[k] + d[k] or tiny
        down[k] = d[k] * low[k] / pivot
        s[k + 1] = down[k] * low[k] * s[k] - value
    for k in reversed(range(n - 1)):
        pivot = d[k] * low[k] ** 2 + p[k + 1] or tiny
        up[k] = low[k] * d[k] / pivot
        p[k] = p[k + 1] * d[k] / pivot - value
    best = None
    for twist in np.argsort(np.abs(s + p + value)):
        v = np.zeros(n)
        v[twist] = 1
        for k in reversed(range(twist)):
            v[k] = -down[k] * v[k + 1]
        for k in range(twist, n - 1):
            v[k + 1] = -up[k] * v[k]
        v /= np.linalg.norm(v)
        for other in [*others, *others]:
            v -= (other @ v) * other
        left = np.linalg.norm(v)
        if best is None or left > best[0]:
            best = left, v / (left or 1)
        if left > 0.1:
            break
    return best[1]


def main_directions(r: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray, float]:
    """Largest squared singular values of ``r``, their right singular vectors, and the sum of all."""
    diagonal, above, z = bidiagonal(r)
    weight = max(np.abs(diagonal).max(initial=0), np.abs(above).max(initial=0))
    # Zeros on the diagonal become as small as rounding errors, so that products keep what stands above them.
    diagonal = np.where(np.abs(diagonal) < EPS * weight, EPS * weight, diagonal)
    # Where an entry above the diagonal vanishes, the matrix falls into independent blocks.
    cuts = [0, *(np.flatnonzero(np.abs(above) <= EPS * weight) + 1).tolist(), len(diagonal)]
    values = []
    for a, b in zip(cuts[:-1], cuts[1:]):
        values += [(value, a, b) for value in squared_singular_values(diagonal[a:b], above[a:b - 1])]
    values.sort(reverse=True)
    total = sum(v for v, _, _ in values)
    made, columns = [], []
    for value, a, b in values[:count]:
        if value <= (len(r) * EPS * weight) ** 2:
            break
        near = [v for other, start, v in made if start == a and other - value <= CLOSE * other]
        made.append((value, a, _twisted(diagonal[a:b], above[a:b - 1], value, near)))
        columns.append(z[:, a:b] @ made[-1][2])
    return np.array([m[0] for m in made]), np.array(columns).reshape(-1, len(r)).T, total


# ---------------------------------------------------------------- distributed reduction
def matrix(column: pa.Array, dtype: str = "float64") -> np.ndarray:
    """A list column without nulls, all of one length, as a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).astype(dtype).reshape(len(column), -1)


def triangular_factor(rows: DataFrame, column: str, change: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """R with R'R = X'X, where X holds ``change`` of the lists in ``column``, one row each.

    Every task reduces its rows block by block.  A few tasks reduce what these
    leave, so that the driver gets some small factors, however many rows there are.
    """
    schema = T.StructType([T.StructField("row", T.ArrayType(T.DoubleType()))])

    def reduce(of: Callable[[pa.RecordBatch], np.ndarray]) -> Callable:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            r = None
            for batch in batches:
                if batch.num_rows:
                    block = of(batch)
                    r = np.linalg.qr(block if r is None else np.concatenate([r, block]), mode="r")
            if r is not None:
                yield pa.RecordBatch.from_arrays([pa.array(list(r), pa.list_(pa.float64()))], names=["row"])
        return run

    parts = rows.select(column).mapInArrow(reduce(lambda batch: change(matrix(batch.column(0), "int64"))), schema)
    few = parts.repartition(REDUCERS).mapInArrow(reduce(lambda batch: matrix(batch.column(0))), schema).collect()
    stacked = np.array([r["row"] for r in few], dtype=float)
    r = np.linalg.qr(stacked, mode="r")
    return np.concatenate([r, np.zeros((r.shape[1] - len(r), r.shape[1]))])


@dataclass
class Whitening:
    """How to whiten vectors: ``(n * x - sums) / n @ directions`` for a vector x on the grid."""

    n: int
    sums: np.ndarray
    directions: np.ndarray
    explained: np.ndarray

    def apply(self, x: np.ndarray) -> np.ndarray:
        return (self.n * x - self.sums) / self.n @ self.directions


def on_grid(embeddings: DataFrame, steps: int, origin: int, vector: str = "embedding") -> DataFrame:
    """Add ``x``: each component as an integer, ``floor(steps * component) + origin``.

    Rows whose vector is null, empty or holds a null or non-finite component are left out.
    """
    def finite(c: Column) -> Column:
        return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != float("inf"))

    usable = embeddings.filter((F.size(vector) > 0) & F.forall(vector, finite))
    return usable.withColumn("x", F.transform(vector, lambda c: F.floor(c.cast("double") * steps) + origin))


def fit_whitening(placed: DataFrame, components: int = 8) -> Whitening | None:
    """Directions of the largest variance of the vectors ``x`` of ``placed``; None without vectors.

    Vectors need to be of one length.  Directions without variance can't be whitened and are left out.
    """
    size = placed.agg(F.max(F.size("x"))).first()[0]
    if size is None:
        return None
    n, *sums = placed.agg(F.count("*"), *[F.sum(F.get("x", F.lit(k))) for k in range(size)]).first()
    sums = np.array(sums, dtype=np.int64)
    r = triangular_factor(placed, "x", lambda x: (n * x - sums) / n)
    values, directions, total = main_directions(r, components)
    return Whitening(n, sums, directions / np.sqrt(values / n), values / (total or 1))


def identity_error(placed: DataFrame, model: Whitening) -> float:
    """Largest entry of the whitened vectors' covariance minus the identity, measured on all of them."""
    if not model.directions.shape[1]:
        return 0.0
    # The column of ones takes up the mean, so the rest of the factor is that of centred rows.
    r = triangular_factor(placed, "x", lambda x: np.insert(model.apply(x), 0, 1, axis=1))[1:, 1:]
    return float(np.abs(r.T @ r / model.n - np.eye(len(r))).max())


def whiten(embeddings: DataFrame, components: int = 8, steps: int = 1024, origin: int = 0,
           key: str = "vec_id") -> DataFrame:
    """Whitened coordinates of every usable vector: one row for each vector and component.

    Returns ``key``, component (from 1, by falling variance), n (vectors that were
    fitted), deviation (squared distance of the vector from the mean, times n
    squared, on the grid and exact; null if it doesn't fit a long), whitened,
    explained (the component's share of all variance) and identity_error (see there).

    Vectors that are null, empty, or hold a null or non-finite component are left
    out, as are those of another length than most (the longer of two equally common
    ones counts).  Repeated rows count and return each time, and an empty table
    gives an empty result.  Other columns are ignored.  Components without variance are left out.
    """
    schema = T.StructType([
        embeddings.schema[key], T.StructField("component", T.IntegerType()), T.StructField("n", T.LongType()),
        T.StructField("deviation", T.LongType()), T.StructField("whitened", T.DoubleType()),
        T.StructField("explained", T.DoubleType()), T.StructField("identity_error", T.DoubleType())])
    placed = on_grid(embeddings.select(key, "embedding"), steps, origin).select(key, "x")
    usual = placed.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    if usual is None:
        return embeddings.sparkSession.createDataFrame([], schema)
    placed = placed.filter(F.size("x") == usual["size"])
    model = fit_whitening(placed, components)
    error, count = identity_error(placed, model), model.directions.shape[1]

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = matrix(batch.column("x"), "int64")
            away = model.n * x - model.sums
            fits = (away.astype(float) ** 2).sum(axis=1) < 2.0 ** 63 * (1 - 1e-9)
            deviation = (np.where(fits[:, None], away, 0) ** 2).sum(axis=1)
            rows = len(x) * count
            yield pa.RecordBatch.from_arrays([
                batch.column(key).take(pa.array(np.repeat(np.arange(len(x)), count))),
                pa.array(np.tile(np.arange(1, count + 1), len(x)), pa.int32()), pa.array(np.full(rows, model.n)),
                pa.array(np.repeat(deviation, count), mask=~np.repeat(fits, count)),
                pa.array(model.apply(x).ravel()), pa.array(np.tile(model.explained, len(x))),
                pa.array(np.full(rows, error))], names=schema.names)

    return placed.mapInArrow(write, schema)
