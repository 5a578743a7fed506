"""Whitening of embedding vectors by Golub-Kahan-Lanczos bidiagonalisation.

The centred vectors are the rows of a matrix X that stays distributed.  Each
step sends a block of right vectors v to the rows, which answer with Xv and at
once with its product with the transposed X; only results as long as one
embedding come back.  Left vectors, as long as the table, are never stored: each
is X times a short vector that the job keeps, and so are all overlaps between them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventcurate.llm.arrays import summed
from eventcurate.llm.shared import written

BLOCK = 16  # right vectors of one step
SCALE, SHIFT = 1024, 100_000  # entries are rounded down to 1/SCALE and moved by SHIFT
TOLERANCE = 1e-13  # of a component, as a share of the largest singular value


@dataclass
class Components:
    """Leading components of centred rows, as columns, with their singular values."""

    directions: np.ndarray
    singular: np.ndarray


def bidiagonalise(product: Callable[[np.ndarray], np.ndarray], dims: int, wanted: int, block: int = BLOCK) -> Components:
    """The ``wanted`` leading right singular vectors of X, given ``product(v)`` = transposed X times X v.

    Steps go on until all wanted vectors are exact to rounding.  Directions
    without variance are left out, so there may be fewer.
    """
    right, left, back = (np.zeros((dims, 0)) for _ in range(3))  # v; u as X times a column of left; transposed X times u
    new = np.linalg.qr(np.random.default_rng(0).standard_normal((dims, min(block, dims))))[0]
    largest, found = 0.0, Components(np.zeros((dims, 0)), np.zeros(0))
    while new.shape[1]:
        combination, turned = new, product(new)
        for _ in range(2):  # twice is enough to make new left vectors orthogonal to all earlier ones
            overlap = left.T @ turned
            combination, turned = combination - left @ overlap, turned - back @ overlap
        squares, axes = np.linalg.eigh(combination.T @ turned)
        largest = max(largest, float(squares.max(initial=0.0)))
        usable = squares > 1e-12 * largest
        scale = axes[:, usable] / np.sqrt(squares[usable])
        left, back = np.hstack([left, combination @ scale]), np.hstack([back, turned @ scale])
        right = np.hstack([right, new])
        # In these two bases X is a small band matrix.
        first, singular, second = np.linalg.svd(back.T @ right, full_matrices=False)
        few = min(wanted, int((singular**2 > 1e-12 * largest).sum()))
        found = Components(right @ second[:few].T, singular[:few])
        gaps = np.linalg.norm(back @ first[:, :few] - found.directions * found.singular, axis=0)
        if few == wanted and gaps.max(initial=0.0) <= TOLERANCE * singular[0]:
            break
        new = turned @ scale
        size = np.linalg.norm(new, axis=0).max(initial=0.0)
        for _ in range(2):
            new = new - right @ (right.T @ new)
        axes, sizes, _ = np.linalg.svd(new, full_matrices=False)
        new = axes[:, (sizes > 1e-11 * size)][:, : dims - right.shape[1]]
    return found


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1)


def whiten(vectors: DataFrame, vector_col: str = "embedding", components: int = 8) -> tuple[DataFrame, dict]:
    """Each vector projected on the leading components of all vectors, with variance 1 along each.

    Returns rows of ``row`` (the input row without ``vector_col``), ``deviation``
    (n squared times the squared distance from the mean, a whole number; null if
    it does not fit a long) and ``whitened`` (an array), and a dictionary: ``n``,
    ``explained`` (each component's share of all variance) and ``identity_error``,
    the largest deviation of the result's covariance from the identity.

    Entries are first rounded down to multiples of 1/1024.  Vectors that are null
    or empty or hold null, NaN or infinite entries are left out, as are those of
    another length than most have.  Repeated vectors count as often as they occur.
    Components without variance are left out; without vectors there are none.
    """
    usable = F.forall(F.col(vector_col), lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    kept = [F.col(f"`{c}`") for c in vectors.columns if c != vector_col]
    steps = F.transform(F.col(vector_col), lambda c: F.floor(c.cast("double") * SCALE).cast("long") + SHIFT)
    rows = written(vectors.where(usable).select(F.struct(F.lit(0).alias("_"), *kept).alias("row"), steps.alias("x")), "vectors")
    lengths = rows.groupBy(F.size("x").alias("dims")).count().where("dims > 0").orderBy(F.desc("count"), F.desc("dims")).first()
    n, dims = (lengths["count"], lengths["dims"]) if lengths else (0, 0)
    rows = rows.where(F.size("x") == dims) if n else rows.limit(0)
    sums = summed(rows.select("x"), lambda batch: _matrix(batch.column("x")).sum(axis=0), "long")
    mean = (sums - n * SHIFT) / max(n, 1)

    def centred(batch: pa.RecordBatch) -> np.ndarray:
        return (_matrix(batch.column("x")) - SHIFT) - mean

    def product(right: np.ndarray) -> np.ndarray:
        def multiply(batch: pa.RecordBatch) -> np.ndarray:
            x = centred(batch)
            return (x.T @ (x @ right)).ravel()

        return summed(rows.select("x"), multiply, "double").reshape(dims, -1)

    found = bidiagonalise(product, dims, components) if n else Components(np.zeros((0, 0)), np.zeros(0))
    count = len(found.singular)
    to_white = found.directions * (np.sqrt(n) / found.singular)

    def moments(batch: pa.RecordBatch) -> np.ndarray:
        x = centred(batch)
        white = x @ to_white
        return np.concatenate([[np.square(x).sum()], white.sum(axis=0), (white.T @ white).ravel()])

    total, error = 0.0, 0.0
    if count:
        checked = summed(rows.select("x"), moments, "double")
        total, means = checked[0], checked[1 : count + 1] / n
        covariance = checked[count + 1 :].reshape(count, count) / n - np.outer(means, means)
        error = float(np.abs(covariance - np.eye(count)).max())

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            away = n * _matrix(batch.column("x")) - sums
            fits = np.square(away.astype(float)).sum(axis=1) < 9.2e18
            white = centred(batch) @ to_white
            yield pa.RecordBatch.from_pydict({
                "row": batch.column("row"),
                "deviation": pa.array(np.square(away).sum(axis=1), mask=~fits),
                "whitened": pa.ListArray.from_arrays(pa.array(np.arange(0, white.size + 1, count, np.int32) if count
                                                              else np.zeros(len(white) + 1, np.int32)), pa.array(white.ravel())),
            })

    schema = rows.select("row", F.lit(0).cast("long").alias("deviation"), F.array(F.lit(0.0)).alias("whitened")).schema
    explained = (np.square(found.singular) / total).tolist() if count else []
    return rows.mapInArrow(project, schema), {"n": n, "explained": explained, "identity_error": error}
