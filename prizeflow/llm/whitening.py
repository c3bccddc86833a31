"""Whitening of embeddings: rows turned and scaled so that their components are uncorrelated.

The covariance matrix is never formed, as squaring the data would halve the digits that small
components have. Blocks of centred rows are reduced to triangles by QR, triangles to one triangle,
and only that one, whose size is the vectors' length squared, leaves the tasks. Householder steps
make it bidiagonal, quotient-difference steps find its singular values to full relative
accuracy, and a factorisation twisted where it is nearly singular gives each direction.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

STEPS, OFFSET = 1024, 100_000  # an entry c counts as the integer floor(STEPS * c) + OFFSET
LARGEST = float(1 << 40)  # beyond it an entry counts as not finite
TRIANGLES = 16  # that the last step gets, whatever the number of partitions
TINY = 1e-36  # stands for zero in a sum of squares of 1


def bidiagonal(r: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal and upper diagonal of U' r V, and V; U and V are products of reflections."""
    a, size = r.astype(np.float64).copy(), r.shape[1]
    v = np.eye(size)

    def mirror(x: np.ndarray) -> np.ndarray:
        w = x.copy()
        w[0] += np.copysign(np.linalg.norm(x), x[0])
        length = np.linalg.norm(w)
        return w / length if length else w

    for k in range(size):
        w = mirror(a[k:, k])
        a[k:, k:] -= 2 * np.outer(w, w @ a[k:, k:])
        if k < size - 1:
            w = mirror(a[k, k + 1 :])
            a[k:, k + 1 :] -= 2 * np.outer(a[k:, k + 1 :] @ w, w)
            v[:, k + 1 :] -= 2 * np.outer(v[:, k + 1 :] @ w, w)
    return np.diag(a).copy(), np.diag(a, 1).copy(), v


def _shifted(q: list[float], e: list[float], shift: float) -> tuple[list[float], list[float], float] | None:
    """One quotient-difference step; None if the shift exceeds the least value."""
    d, low, new_q, new_e = q[0] - shift, q[0] - shift, [], []
    for k, x in enumerate(e):
        if d < 0:
            return None
        total = d + x
        ratio = q[k + 1] / total if total else 1.0
        new_q.append(total)
        new_e.append(x * ratio)
        d = d * ratio - shift
        low = min(low, d)
    return (new_q + [d], new_e, low) if d >= 0 else None


def squared_singular_values(diagonal: np.ndarray, upper: np.ndarray) -> np.ndarray:
    """Squares of a bidiagonal matrix's singular values, falling."""
    q, e = diagonal**2, upper**2
    scale = max(q.max(initial=0), e.max(initial=0))
    if not scale:
        return np.zeros(len(q))
    q, e = list(np.maximum(q / scale, TINY)), list(e / scale)
    found, moved, low = [], 0.0, 0.0
    while q:
        if len(q) == 1 or e[-1] <= 1e-17 * (moved + q[-1]):
            found.append(moved + q.pop())
            e, low = e[:-1], 0.0
            continue
        cut = next((k for k in range(len(e) - 1, -1, -1) if e[k] <= 1e-34), None)
        if cut is not None:  # falls apart: the parts have their values each
            parts = [(q[: cut + 1], e[:cut]), (q[cut + 1 :], e[cut + 1 :])]
            for part_q, part_e in parts:
                found += list(moved + squared_singular_values(np.sqrt(part_q), np.sqrt(part_e)))
            break
        shift, step = low, None
        for _ in range(4):
            step = _shifted(q, e, shift)
            if step:
                break
            shift *= 0.75 if shift == low else 0.25
        if not step:
            shift, step = 0.0, _shifted(q, e, 0.0)
        q, e, low = step
        moved += shift
    return np.sort(found)[::-1] * scale


def directions(diagonal: np.ndarray, upper: np.ndarray, squares: np.ndarray) -> np.ndarray:
    """Right singular vectors of a bidiagonal matrix, one column for each squared singular value."""
    size, scale = len(diagonal), max(np.abs(diagonal).max(), np.abs(upper).max(initial=0))
    a = np.where(np.abs(diagonal) < scale * np.sqrt(TINY), scale * np.sqrt(TINY), diagonal) / scale
    q, ratio = a**2, upper / scale / a[:-1]
    known = np.zeros((size, 0))
    whole = lambda x: x if x else TINY
    for square in squares / scale**2:
        down, up, s, p = np.zeros(size - 1), np.zeros(size - 1), np.empty(size), np.empty(size)
        s[0], p[-1] = -square, q[-1] - square
        for k in range(size - 1):
            down[k] = q[k] * ratio[k] / whole(q[k] + s[k])
            s[k + 1] = down[k] * ratio[k] * s[k] - square
        for k in range(size - 2, -1, -1):
            part = q[k] / whole(q[k] * ratio[k] ** 2 + p[k + 1])
            up[k] = ratio[k] * part
            p[k] = p[k + 1] * part - square
        best, most = np.zeros(size), 0.0
        for twist in np.argsort(np.abs(s + p + square), kind="stable"):
            z = np.zeros(size)
            z[twist] = 1
            for k in range(twist - 1, -1, -1):
                z[k] = -down[k] * z[k + 1]
            for k in range(twist, size - 1):
                z[k + 1] = -up[k] * z[k]
            z /= np.linalg.norm(z)
            for _ in range(2):  # equal values: a direction that is still free
                z -= known @ (known.T @ z)
            length = np.linalg.norm(z)
            if length > most:
                best, most = z / length, length
            if most > 0.1:
                break
        known = np.column_stack([known, best])
    return known


@dataclass
class Whitening:
    """Maps vectors to uncorrelated components of variance 1, the most telling first."""

    count: int
    sums: np.ndarray  # of the vectors' integers, exact
    axes: np.ndarray  # a unit column for each component
    variances: np.ndarray
    explained: np.ndarray

    def centred(self, x: np.ndarray) -> np.ndarray:
        """The integers less their mean, times the number of vectors: still whole numbers."""
        most = np.abs(x).max(initial=1) * self.count
        return (x.astype(object) if most > 1 << 61 else x) * self.count - self.sums

    def apply(self, x: np.ndarray) -> np.ndarray:
        return (self.centred(x).astype(np.float64) / self.count) @ self.axes / np.sqrt(self.variances)


def _integers(vectors: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Which vectors can take part, and their entries as integers."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    fits = np.array([x is not None and x == size for x in vectors.value_lengths().to_pylist()], bool)
    some = vectors.filter(pa.array(fits))
    values = some.flatten().cast(pa.float64()).fill_null(np.nan).to_numpy(zero_copy_only=False).reshape(-1, size)
    good = (np.abs(values) < LARGEST).all(1)
    fits[np.flatnonzero(fits)[~good]] = False
    return fits, np.floor(STEPS * values[good]).astype(np.int64) + OFFSET


def _reduced(blocks: Iterator[np.ndarray], size: int) -> Iterator[pa.RecordBatch]:
    """One triangle for all blocks of rows."""
    r = np.zeros((0, size))
    for block in blocks:
        r = np.linalg.qr(np.vstack([r, block]), mode="r")
    if len(r):
        yield pa.RecordBatch.from_arrays([pa.array([r.tobytes()], pa.binary())], ["r"])


def _added(rows: DataFrame) -> np.ndarray:
    """The sum of the arrays in column ``sums``, added up in the tasks."""
    parts = rows.select(F.posexplode("sums").alias("pos", "x")).groupBy("pos").agg(F.sum("x").alias("x")).collect()
    return np.array([x for _, x in sorted(parts)], dtype=object)


def learn_whitening(vectors: DataFrame, column: str, components: int) -> Whitening | None:
    """Fits on all vectors in ``column``; None if none can take part.

    Null vectors, those with a null or non-finite entry and those of another length than
    most have take no part. Directions without variance are left out, so there may be fewer components.
    """
    vectors = vectors.select(F.col(column).cast("array<double>").alias("v")).where("size(v) > 0")
    common = vectors.groupBy(F.size("v").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    if not common:
        return None
    size = common["size"]

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, n = np.zeros(size, object), 0
        for batch in batches:
            x = _integers(batch.column("v"), size)[1]
            total, n = total + x.sum(0), n + len(x)
        yield pa.RecordBatch.from_arrays([pa.array([[int(x) for x in total] + [n]], pa.list_(pa.int64()))], ["sums"])

    sums = _added(vectors.mapInArrow(add, "sums array<long>"))
    n, sums = int(sums[-1]), np.array([int(x) for x in sums[:-1]], np.int64)
    if not n:
        return None
    plain = Whitening(n, sums, np.zeros((size, 0)), np.zeros(0), np.zeros(0))

    def first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _reduced((plain.centred(_integers(b.column("v"), size)[1]).astype(np.float64) / n for b in batches), size)

    def again(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _reduced((np.frombuffer(x.as_py()).reshape(-1, size) for b in batches for x in b.column("r")), size)

    triangles = vectors.mapInArrow(first, "r binary").repartition(TRIANGLES).mapInArrow(again, "r binary").collect()
    r = np.linalg.qr(np.vstack([np.frombuffer(x["r"]).reshape(-1, size) for x in triangles] + [np.zeros((size, size))]), mode="r")
    diagonal, upper, turned = bidiagonal(r)
    squares = squared_singular_values(diagonal, upper)
    kept = squares[:components][squares[:components] > max(squares[0], 1e-300) * 1e-24]
    axes = turned @ directions(diagonal, upper, kept) if len(kept) else np.zeros((size, 0))
    return Whitening(n, sums, axes, kept / n, kept / max(squares.sum(), 1e-300))


def whitened(vectors: DataFrame, column: str, model: Whitening) -> DataFrame:
    """Adds ``whitened`` (array<double>) and ``deviation`` to each row whose vector can take part; others go.

    ``deviation`` is the exact sum of squares of the vector's integers less their mean, each
    times the number of vectors; null where 64 bits can't hold it. Columns of these names are replaced.
    """
    rows = vectors.drop("whitened", "deviation")
    names, size = rows.columns, len(model.sums)

    def turn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fits, x = _integers(batch.column(column), size)
            apart = model.centred(x)
            if np.abs(apart).max(initial=0) >= 2**31 / np.sqrt(size):
                apart = apart.astype(object)
            far = [int(d) if d < 1 << 63 else None for d in (apart * apart).sum(1)]
            added = [pa.array(list(model.apply(x)), pa.list_(pa.float64())), pa.array(far, pa.int64())]
            yield pa.RecordBatch.from_arrays([*batch.filter(pa.array(fits)).columns, *added], [*names, "whitened", "deviation"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields)
    return rows.mapInArrow(turn, f"{fields}, whitened array<double>, deviation long")


def identity_error(rows: DataFrame) -> float:
    """How far the covariance of ``whitened`` is from the identity, in its worst entry."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            y = np.array(batch.column("whitened").to_pylist()).reshape(batch.num_rows, -1)
            y = np.column_stack([np.ones(len(y)), y])
            total = total + y.T @ y
        if not np.isscalar(total):
            yield pa.RecordBatch.from_arrays([pa.array([total.ravel()], pa.list_(pa.float64()))], ["sums"])

    products = _added(rows.select("whitened").mapInArrow(add, "sums array<double>")).astype(float)
    side = int(np.sqrt(len(products)))
    if side < 2:
        return 0.0
    products = products.reshape(side, side) / products[0]
    return float(np.abs(products[1:, 1:] - np.outer(products[0, 1:], products[0, 1:]) - np.eye(side - 1)).max())
