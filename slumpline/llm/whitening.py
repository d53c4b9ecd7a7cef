"""Whitening of embeddings: the leading principal components of a table of vectors, scaled to variance 1.

The components are eigenvectors of the covariance V, found by Chebyshev-filtered subspace iteration.  V is never built: each step
needs V times a narrow block of columns, which is one pass over the stored vectors.  A polynomial in V damps the part of the
spectrum that isn't wanted; its recurrence takes one pass for each degree.  QR and a small eigenproblem (Rayleigh-Ritz) then
turn the block into better components, until the residuals certify them.  Only the block and sums as large as the block
travel between the driver and the tasks, so the work of a task doesn't depend on the number of vectors elsewhere.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, LongType, StructField, StructType

from slumpline.llm.common import map_batches
from slumpline.session import cut_lineage

STEPS_PER_UNIT = 64
OFFSET = 1_000_000
LARGEST = 1e9  # entries beyond it count as damaged
GUARDS = 8  # columns beyond those asked for; they speed up the last ones
MOST_GROWTH = 1e8  # of one column over another between two orthogonalisations
RESIDUAL = 1e-13  # of the largest eigenvalue


@dataclass
class Whitening:
    """What the vectors of a table have in common: their number, sums, components (columns) with variances, and the whole variance."""

    n: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float
    identity_error: float


def usable_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """(vec_id, x): the vectors on an integer grid, ``x = floor(64 * entry) + 1000000``.

    Null vectors and those with null, non-finite or very large entries are left out.  So are
    vectors of another length than most have.
    """
    x = F.transform(vector_col, lambda c: F.floor(c.cast("double") * STEPS_PER_UNIT) + OFFSET).alias("x")
    sound = F.forall(vector_col, lambda c: F.coalesce(F.abs(c) <= LARGEST, F.lit(False)) & ~F.isnan(c)) & (F.size(vector_col) > 0)
    rows = cut_lineage(vectors.where(sound).select(F.col(id_col).alias("vec_id"), x))
    lengths = rows.groupBy(F.size("x").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    return rows if lengths is None else rows.where(F.size("x") == lengths.length)


def _grid(batch: pa.RecordBatch) -> np.ndarray:
    """The vectors of a batch, one in a row."""
    return batch.column(batch.num_columns - 1).flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)


def summed(rows: DataFrame, work: Callable[[np.ndarray], np.ndarray], exact: bool = False) -> np.ndarray:
    """The sum over all batches of an array that ``work`` makes of a batch's vectors; its size must not depend on the batch."""
    schema = StructType([StructField("cell", IntegerType()), StructField("value", LongType() if exact else DoubleType())])

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(work(_grid(b)).ravel() for b in batches if b.num_rows)
        if np.ndim(total):
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total)), pa.int32()), pa.array(total)], schema.fieldNames())

    cells = map_batches(rows.select("x"), partial, schema).groupBy("cell").agg(F.sum("value").alias("value")).collect()
    return np.array([v for _, v in sorted(map(tuple, cells))])


def _lowest(product: Callable[[np.ndarray], np.ndarray], start: np.ndarray, steps: int = 12) -> float:
    """A lower bound of the spectrum, by a few Lanczos steps."""
    basis, alphas, betas = [start / np.linalg.norm(start)], [], []
    for _ in range(min(steps, len(start))):
        new = product(basis[-1][:, None])[:, 0]
        alphas.append(float(basis[-1] @ new))
        for _ in range(2):
            new -= np.array(basis).T @ (np.array(basis) @ new)
        betas.append(float(np.linalg.norm(new)))
        if betas[-1] <= 1e-10 * max(alphas):
            break
        basis.append(new / betas[-1])
    off = betas[: len(alphas) - 1]
    return max(0.0, float(np.linalg.eigvalsh(np.diag(alphas) + np.diag(off, 1) + np.diag(off, -1))[0]) - betas[-1])


def leading_components(product: Callable[[np.ndarray], np.ndarray], size: int, count: int, most_rounds: int = 200) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``count`` leading unit eigenvectors q (columns) of a symmetric matrix V without negative eigenvalues, these values, and V q.

    ``product`` gives V times a block of columns.  A round ends with the certificate: every residual ``V q - e q`` is below
    ``RESIDUAL`` of the largest eigenvalue.
    """
    draw = np.random.default_rng(0)
    width = min(size, count + GUARDS)
    block = np.linalg.qr(draw.standard_normal((size, width)))[0]
    low = _lowest(product, draw.standard_normal(size)) if width < size else 0.0
    worst_before = np.inf
    for _ in range(most_rounds):
        done = product(block)
        small = block.T @ done
        values, turn = np.linalg.eigh((small + small.T) / 2)
        values, turn = np.maximum(values[::-1], 0), turn[:, ::-1]
        block, done = block @ turn, done @ turn
        worst = np.linalg.norm(done - block * values, axis=0)[:count].max(initial=0)
        # Rounding in sums over many rows may end progress a little earlier.
        if worst <= RESIDUAL * values[0] or width == size or worst_before / 2 < worst <= 100 * RESIDUAL * values[0]:
            return block[:, :count], values[:count], done[:, :count]
        worst_before = worst
        # The unwanted spectrum, from low to the last column's value, is mapped to [-1, 1], where Chebyshev polynomials stay small.
        high = max(values[-1], low + 1e-6 * values[0])
        middle, half = (high + low) / 2, (high - low) / 2
        degree = max(1, int(np.arccosh(MOST_GROWTH) / np.arccosh(max(1 + 1e-9, (values[0] - middle) / half))))
        last, block = block, (done - middle * block) / half
        for _ in range(min(degree, 12) - 1):
            last, block = block, 2 / half * (product(block) - middle * block) - last
        block = np.linalg.qr(block / np.linalg.norm(block, axis=0))[0]
    raise ArithmeticError(f"no {count} components after {most_rounds} rounds")


def fitted(rows: DataFrame, components: int = 32) -> Whitening | None:
    """The whitening of the vectors that ``usable_vectors`` gives; None without vectors.

    Components without variance are left out, so there may be fewer than asked for.
    """
    counts = summed(rows, lambda x: np.append(x.sum(axis=0), len(x)), exact=True)
    if not len(counts):
        return None
    n, sums = int(counts[-1]), counts[:-1].astype(np.int64)

    def product(block: np.ndarray) -> np.ndarray:
        def work(x: np.ndarray) -> np.ndarray:
            centred = (n * x - sums) / n
            return centred.T @ (centred @ block)

        return summed(rows, work).reshape(block.shape) / n

    total = float(summed(rows, lambda x: np.array([np.square((n * x - sums) / n).sum()]))[0]) / n
    if not total:
        return Whitening(n, sums, np.zeros((len(sums), 0)), np.zeros(0), 0.0, 0.0)
    found, variances, _ = leading_components(product, len(sums), min(components, len(sums)))
    kept = variances > 1e-12 * variances[0]
    found, variances = found[:, kept], variances[kept]
    scaled = found / np.sqrt(variances)
    error = np.abs(scaled.T @ product(scaled) - np.eye(len(variances))).max()
    return Whitening(n, sums, found, variances, total, float(error))


def whitened(rows: DataFrame, fit: Whitening | None) -> DataFrame:
    """(vec_id, whitened, square_deviation) per vector of ``rows``: its place along each component, in units of that component's standard deviation.

    ``square_deviation`` is the exact sum of ``(n * x - sum)**2`` over the dimensions; null if it exceeds a long.  Repeated rows come out as often as they came in.
    """
    schema = StructType([rows.schema["vec_id"], StructField("whitened", ArrayType(DoubleType())), StructField("square_deviation", LongType())])

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows or fit is None:
                continue
            apart = fit.n * _grid(batch) - fit.sums
            fits = np.square(apart.astype(float)).sum(axis=1) < 9.2e18
            placed = (apart / fit.n) @ (fit.components / np.sqrt(fit.variances))
            out = [batch.column(0), pa.array(list(placed), pa.list_(pa.float64())), pc.if_else(pa.array(fits), pa.array(np.square(apart).sum(axis=1)), None)]
            yield pa.RecordBatch.from_arrays(out, schema.fieldNames())

    return map_batches(rows.select("vec_id", "x"), work, schema)
