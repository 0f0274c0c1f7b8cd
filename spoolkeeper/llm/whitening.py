"""Whitening of embeddings by refined eigenvectors of their covariance.

Vectors are first put on a fixed grid, so that sums are exact and equal
vectors are equal bit by bit. Every distinct vector counts once in the mean and
the covariance, whose parts are matrix products of blocks, added up by rows of
the matrix. Its eigenvectors come from a cheap float32 decomposition. Ogita's
and Aishima's iteration then corrects them with matrix products alone, first in
double and then in extended precision. Where eigenvalues lie too close together
for that, a small problem is solved for each cluster of them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spoolkeeper.llm.textkit import prepare, scratch_table, with_struct

SCALE = 256
BLOCK_ROWS = 4096


@dataclass
class Whitener:
    """What a fit keeps: count, sums and size of the distinct vectors, components as columns, their variances, all variance."""

    n: int
    sums: list[int]
    components: np.ndarray
    variances: np.ndarray
    total_variance: float

    @property
    def projection(self) -> np.ndarray:
        return self.components / np.sqrt(self.variances)

    @property
    def mean(self) -> np.ndarray:
        return np.array([s / self.n for s in self.sums])

    def project(self, x: np.ndarray) -> np.ndarray:
        return (x - self.mean) @ self.projection


def on_grid(vector: str) -> Column:
    """The vector as whole numbers, floor(256 * entry); null when it is null or has a null or non-finite entry."""
    entries = F.transform(F.col(vector), lambda c: c.cast("double"))
    bad = F.exists(entries, lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf")))
    return F.when(~bad, F.transform(entries, lambda c: F.floor(c * SCALE).cast("long")))


def matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Rows of ``width`` entries from a column of lists: missing entries are zero, those past the width are left out."""
    lengths = pa.compute.list_value_length(vectors).to_numpy(zero_copy_only=False).astype(np.int64)
    row = np.repeat(np.arange(len(lengths)), lengths)
    at = np.arange(len(row)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    out = np.zeros((len(lengths), width), np.int64)
    inside = at < width
    out[row[inside], at[inside]] = vectors.flatten().to_numpy(zero_copy_only=False)[inside]
    return out


def add_up(vectors: DataFrame, width: int, part: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Sum over all vectors of a matrix that ``part`` makes of each block of them.

    A task sends its sum row by row, and every row of the matrix is added up
    by itself, so no task or message holds more than one matrix."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for lo in range(0, batch.num_rows, BLOCK_ROWS):
                some = part(matrix(batch.column(0)[lo : lo + BLOCK_ROWS], width))
                total = some if total is None else total + some
        if total is not None:
            yield pa.RecordBatch.from_pydict({"i": pa.array(range(len(total)), pa.int32()), "part": pa.array([r.tobytes() for r in total], pa.binary())})

    def merge(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [np.frombuffer(v.as_buffer(), np.float64) for batch in batches for v in batch.column("part")]
        total = np.sum(np.array(parts, np.longdouble), axis=0)
        high = total.astype(np.float64)
        low = (total - high).astype(np.float64)
        yield pa.RecordBatch.from_pydict({"i": pa.array([key[0].as_py()], pa.int32()), "high": [high.tobytes()], "low": [low.tobytes()]})

    rows = vectors.mapInArrow(partial, "i int, part binary").groupBy("i").applyInArrow(merge, "i int, high binary, low binary").collect()
    return np.array([np.frombuffer(high, np.float64).astype(np.longdouble) + np.frombuffer(low, np.float64) for _, high, low in sorted(rows)])


def refine(a: np.ndarray, x: np.ndarray, rounds: int = 12) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues and eigenvectors of the symmetric ``a`` from rough ones ``x``, in the precision of ``a``.

    One round corrects all vectors at once. Vectors whose eigenvalues can't be
    told apart yet are only made orthogonal by it; after the round, each such
    cluster is turned onto its own eigenvectors."""
    eps, last = np.finfo(a.dtype).eps, np.inf
    x = x.astype(a.dtype)
    for _ in range(rounds):
        r = np.eye(len(a), dtype=a.dtype) - x.T @ x
        s = x.T @ (a @ x)
        values = np.diag(s) / (1 - np.diag(r))
        off = s - np.diag(values)
        reach = 2 * (np.linalg.norm(off.astype(np.float64)) + np.abs(values).max() * np.linalg.norm(r.astype(np.float64)))
        gap = values[None, :] - values[:, None]
        apart = np.abs(gap) > reach
        e = np.where(apart, (s + values[None, :] * r) / np.where(apart, gap, 1), r / 2)
        x = x + x @ e
        order = np.argsort(-values, kind="stable")
        x, values = x[:, order], values[order]
        # Neighbours nearer than the reach form a cluster.
        for group in np.split(np.arange(len(a)), np.flatnonzero(-np.diff(values) > reach) + 1):
            if len(group) > 1:
                own = x[:, group]
                middle = values[group].mean()
                inner = own.T @ (a @ own - middle * own)
                x[:, group] = own @ np.linalg.eigh(((inner + inner.T) / 2).astype(np.float64))[1][:, ::-1].astype(a.dtype)
        change = float(np.abs(e).max())
        if change <= 4 * eps or change >= last / 2 and change < 1e-12:
            break
        last = change
    for _ in range(2):
        # Within clusters, the corrections can be large enough to leave the vectors slightly askew.
        x = x @ (1.5 * np.eye(len(a), dtype=a.dtype) - x.T @ x / 2)
    values = np.einsum("ij,ij->j", x, a @ x)
    order = np.argsort(-values, kind="stable")
    return values[order], x[:, order]


def eigenpairs(v: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, falling, and unit eigenvectors of a symmetric matrix, in extended precision."""
    scale = np.abs(v).max() if v.size else 0
    if not scale:
        return np.zeros(len(v), np.longdouble), np.eye(len(v), dtype=np.longdouble)
    v = v / scale
    rough = np.linalg.eigh(v.astype(np.float32))[1]
    values, x = refine(v.astype(np.float64), rough)
    values, x = refine(v.astype(np.longdouble), x)
    return values * scale, x


def fit_whitener(rows: DataFrame, vector: str = "embedding", components: int = 4) -> tuple[Whitener | None, DataFrame]:
    """The whitener of a table's distinct grid vectors, and these vectors.

    Components without variance are left out, so fewer than asked for may come
    back. Without any usable vector the whitener is None."""
    prepare(rows.sparkSession)
    distinct = scratch_table(rows.select(on_grid(vector).alias("x")).filter("x is not null").distinct(), "vectors")
    n, width = distinct.agg(F.count(F.lit(1)), F.max(F.size("x"))).first()
    if not n:
        return None, distinct
    if not width:
        return Whitener(n, [], np.zeros((0, 0)), np.zeros(0), 0.0), distinct

    # Halves of 26 bits keep the sums exact.
    high, low = add_up(distinct, width, lambda x: np.stack([x >> 26, x & ((1 << 26) - 1)]).sum(axis=1).astype(np.float64))
    sums = [(int(h) << 26) + int(l) for h, l in zip(high, low)]
    centre = np.array([float(round(s / n)) for s in sums])

    def products(x: np.ndarray) -> np.ndarray:
        x = x - centre
        return x.T @ x

    # Centring on whole numbers keeps the products exact; how far the true mean lies from these is taken away here.
    off = np.array([s - n * int(c) for s, c in zip(sums, centre)], np.longdouble) / n
    covariance = add_up(distinct, width, products) / n - np.outer(off, off)
    values, x = eigenpairs(covariance)
    some = [k for k in range(min(components, width)) if values[k] > width * np.finfo(np.float64).eps * values[0]]
    return Whitener(n, sums, x[:, some].astype(np.float64), values[some].astype(np.float64), float(np.trace(covariance))), distinct


def identity_error(model: Whitener | None, distinct: DataFrame) -> float:
    """How far the covariance of the whitened distinct vectors is from the identity: the largest absolute entry."""
    if model is None or not len(model.variances):
        return 0.0
    k = len(model.variances)

    def moments(x: np.ndarray) -> np.ndarray:
        z = np.concatenate([model.project(x), np.ones((len(x), 1))], axis=1)
        return z.T @ z

    m = add_up(distinct, len(model.sums), moments) / model.n
    return float(np.abs(m[:k, :k] - np.outer(m[:k, k], m[:k, k]) - np.eye(k)).max())


def deviations(model: Whitener, x: np.ndarray) -> list[int | None]:
    """Exact sum over dimensions of (n * x - sum) squared; None where it exceeds 64 bits."""
    rough = ((model.n * x.astype(np.float64) - np.array(model.sums, np.float64)) ** 2).sum(axis=1)
    if not len(rough) or rough.max() < 2.0**62:
        return ((model.n * x - np.array(model.sums, np.int64)) ** 2).sum(axis=1).tolist()
    exact = [sum((model.n * v - s) ** 2 for v, s in zip(row, model.sums)) for row in x.tolist()]
    return [d if d < 1 << 63 else None for d in exact]


def whiten(rows: DataFrame, model: Whitener | None, vector: str = "embedding") -> DataFrame:
    """Add ``deviation`` and ``whitened``, an array with one value per component, to every row.

    Both are null where the vector is null or has a null or non-finite entry,
    and where there is no model. ``deviation`` is the squared distance from the
    mean on the grid, times n squared; it is null beyond 64 bits. Shorter
    vectors count as filled up with zeros, entries past the fitted width are
    ignored. Equal rows get equal values, columns with the two names are
    replaced, and an empty table gives an empty result."""

    def run(vectors: pa.Array) -> pa.Array:
        deviation, whitened = np.full(len(vectors), None), np.full(len(vectors), None)
        usable = np.flatnonzero(vectors.is_valid().to_numpy(zero_copy_only=False))
        if model is not None and len(usable):
            x = matrix(vectors.drop_null(), len(model.sums))
            deviation[usable] = deviations(model, x)
            for at, z in zip(usable, model.project(x)):
                whitened[at] = z
        return pa.StructArray.from_arrays([pa.array(deviation, pa.int64()), pa.array(whitened, pa.list_(pa.float64()))], ["deviation", "whitened"])

    run.__annotations__ = {"vectors": pa.Array, "return": pa.Array}
    return with_struct(rows, F.arrow_udf(run, "deviation long, whitened array<double>")(on_grid(vector)), ["deviation", "whitened"])
