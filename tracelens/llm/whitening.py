"""Whitening of embedding vectors along their strongest directions.

The leading eigenvectors of the vectors' covariance are found by the
Jacobi-Davidson method. It needs the covariance only as a product with a few
vectors at a time, which is one pass over the table, so neither the vectors
nor their covariance matrix ever come to one machine. What does is a handful
of vectors, whose size is the dimension of the embeddings.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracelens.llm.tables import written

#: Entries are counted in steps of 1 / SCALE from -OFFSET / SCALE on.
SCALE, OFFSET = 64, 1_000_000
#: Entries beyond this many steps from zero count as if they were at it.
MOST = 1 << 40
COMPONENTS = 32
#: Passes over the table for each correction of the search space.
INNER_STEPS = 4
#: Residual at which an eigenvector is done, in shares of the largest
#: eigenvalue. Rounding in sums over all rows leaves about a tenth of it.
PRECISION = 1e-13
#: Numbers of a batch that are multiplied together.
NUMBERS_AT_ONCE = 1 << 22

Product = Callable[[np.ndarray], np.ndarray]


def centred(vectors: np.ndarray, rows: int, sums: np.ndarray) -> Iterator[np.ndarray]:
    """``rows`` times the distance of whole-number vectors from their mean, exactly, in pieces."""
    step = max(1, NUMBERS_AT_ONCE // max(1, len(sums)))
    for start in range(0, len(vectors), step):
        yield vectors[start:start + step] * rows - sums


def entries(column: pa.Array, size: int) -> np.ndarray:
    return column.flatten().to_numpy().reshape(-1, size)


def covariance_product(vectors: DataFrame, rows: int, sums: np.ndarray) -> Product:
    """Multiplies the covariance of column ``x`` with the columns of a matrix, in one pass over ``vectors``.

    Each task sums up its own part; the parts are added on Spark, entry by entry."""
    size = len(sums)

    def product(right: np.ndarray) -> np.ndarray:
        def part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros_like(right)
            for batch in batches:
                for exact in centred(entries(batch.column("x"), size), rows, sums):
                    own = exact / rows
                    total += own.T @ (own @ right)
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], names=["entry", "value"])

        found = vectors.select("x").mapInArrow(part, "entry long, value double").groupBy("entry").agg(F.sum("value").alias("value")).toArrow()
        out = np.zeros(right.size)
        out[found.column("entry").to_numpy()] = found.column("value").to_numpy()
        return out.reshape(right.shape) / rows

    return product


def without(space: np.ndarray, columns: np.ndarray) -> np.ndarray:
    """``columns`` less their part in an orthonormal ``space``; twice, so that rounding leaves nothing."""
    for _ in range(2):
        columns = columns - space @ (space.T @ columns)
    return columns


def orthonormal(space: np.ndarray, columns: np.ndarray) -> np.ndarray:
    """An orthonormal basis of what ``columns`` add to ``space``."""
    columns = without(space, columns / np.maximum(np.linalg.norm(columns, axis=0), np.finfo(float).tiny))
    left, strength, _ = np.linalg.svd(columns, full_matrices=False)
    added = without(space, left[:, strength > 1e-10])
    return np.linalg.qr(added)[0]


def corrections(product: Product, space: np.ndarray, values: np.ndarray, residuals: np.ndarray, steps: int) -> np.ndarray:
    """For each residual r of an eigenvalue e, a t outside ``space`` that nearly
    solves (A - e) t = -r there, by MINRES. All columns advance together, so a
    step is one product whatever their number."""
    def safe(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return np.divide(a, b, out=np.zeros(np.broadcast_shapes(a.shape, b.shape)), where=np.abs(b) > 1e-300)

    right = -without(space, residuals)
    norm = np.linalg.norm(right, axis=0)
    before, now, last_norm = np.zeros_like(right), safe(right, norm), np.zeros_like(norm)
    directions = [np.zeros_like(right), np.zeros_like(right)]
    cosines, sines = [np.ones_like(norm)] * 2, [np.zeros_like(norm)] * 2
    found, left = np.zeros_like(right), norm
    for _ in range(steps):
        image = without(space, product(now) - now * values)
        diagonal = (now * image).sum(axis=0)
        image = image - now * diagonal - before * last_norm
        norm = np.linalg.norm(image, axis=0)
        turned = cosines[1] * diagonal - cosines[0] * sines[1] * last_norm
        length = np.hypot(turned, norm)
        second = sines[1] * diagonal + cosines[0] * cosines[1] * last_norm
        direction = safe(now - directions[1] * second - directions[0] * (sines[0] * last_norm), length)
        cosines, sines = [cosines[1], safe(turned, length)], [sines[1], safe(norm, length)]
        found = found + direction * (cosines[1] * left)
        left = -sines[1] * left
        before, now, last_norm = now, safe(image, norm), norm
        directions = [directions[1], direction]
    return found


def leading_eigenvectors(product: Product, size: int, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues of a symmetric matrix, falling, and their unit eigenvectors as columns.

    Each round solves the problem within the search space, locks the leading
    vectors whose residuals have vanished, and widens the space by corrections
    of the others. A space of three times ``count`` starts anew from its best part.
    """
    values, locked, renewed = np.zeros(0), np.zeros((size, 0)), False
    space = orthonormal(locked, np.random.default_rng(0).standard_normal((size, count)))
    images = product(space)
    largest = 0.0
    while True:
        inner = space.T @ images
        own, turn = np.linalg.eigh((inner + inner.T) / 2)
        own, turn = own[::-1], turn[:, ::-1]
        space, images = space @ turn, images @ turn
        largest = max(largest, own[0])
        wanted = count - len(values)
        residuals = images[:, :wanted] - space[:, :wanted] * own[:wanted]
        residuals = without(locked, residuals)
        open_ones = np.flatnonzero(np.linalg.norm(residuals, axis=0) > PRECISION * largest)
        done = int(open_ones[0]) if len(open_ones) and not renewed else wanted
        values, locked = np.append(values, own[:done]), np.hstack([locked, space[:, :done]])
        if done == wanted:
            order = np.argsort(-values, kind="stable")
            return values[order], locked[:, order]
        own, space, images, open_ones = own[done:], space[:, done:], images[:, done:], open_ones - done
        if space.shape[1] + len(open_ones) > 3 * count:
            space, images = space[:, :count], images[:, :count]
        aside = np.hstack([locked, space[:, :wanted - done]])
        steps = corrections(product, aside, own[open_ones], residuals[:, open_ones + done], INNER_STEPS)
        added = orthonormal(np.hstack([locked, space]), steps)
        if not added.shape[1]:  # the space is whole, so exact images are all that can be had
            images, renewed = product(space), True
            continue
        space, images = np.hstack([space, added]), np.hstack([images, product(added)])


def whiten(vectors: DataFrame, vector: str = "embedding", count: int = COMPONENTS) -> DataFrame:
    """The other columns of ``vectors`` with, for each vector, an array
    ``whitened`` of its strongest components scaled to variance 1, and

    - ``explained``: each component's share of the total variance,
    - ``n``: the number of vectors, ``deviation``: n² times the vector's squared
      distance from the mean, in steps of the entries (decimal, exact),
    - ``identity_error``: how far the covariance of all ``whitened`` is from the
      identity, in its worst entry.

    Rows are dropped if their vector is null, holds a null, NaN or infinity, or
    hasn't the commonest length (of several, the greatest). Directions without
    any variance are no components, so equal vectors have none. Repeated rows
    count each time. Without vectors the result is empty.
    """
    added = ("n", "deviation", "whitened", "explained", "identity_error")
    kept = [c for c in vectors.columns if c.lower() not in (vector.lower(), *added)]
    record = F.struct(*[F.col(f"`{c}`") for c in kept], F.lit(0).alias("_")).alias("record")
    value = F.col(f"`{vector}`")
    usable = ~F.exists(value, lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf")))
    steps = F.transform(value, lambda c: F.greatest(F.least(F.floor(SCALE * c.cast("double")), F.lit(MOST)), F.lit(-MOST)) + OFFSET)
    rows = written(vectors.filter(value.isNotNull() & usable).select(record, steps.alias("x")), "whitening-vectors")
    commonest = rows.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    size, n = commonest or (0, 0)
    rows = rows.filter(F.size("x") == size)
    sums = np.zeros(size, np.int64)
    for place, total in rows.select(F.posexplode("x")).groupBy("pos").agg(F.sum("col")).collect():
        sums[place] = total

    values, axes, explained, error = np.zeros(0), np.zeros((size, 0)), [], 0.0
    if size:
        product = covariance_product(rows, n, sums)
        values, axes = leading_eigenvectors(product, size, min(count, size))
        present = values > PRECISION * 10 * max(values[0], np.finfo(float).tiny)
        values, axes = values[present], axes[:, present]
    if len(values):
        axes = axes / np.sqrt(values)
        error = float(np.abs(axes.T @ product(axes) - np.eye(len(values))).max())
        explained = (values / total_variance(rows, n, sums)).tolist()

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first = 0
            for exact in centred(entries(batch.column("x"), size), n, sums) if size else ():
                own = (exact / n) @ axes
                ends = pa.array(np.arange(len(own) + 1) * own.shape[1], pa.int32())
                deviation = pa.array([math.sumprod(row, row) for row in exact.tolist()], pa.decimal128(38, 0))
                yield pa.RecordBatch.from_arrays([batch.column("record").slice(first, len(own)), deviation, pa.ListArray.from_arrays(ends, own.ravel())],
                                                 names=["record", "deviation", "whitened"])
                first += len(own)

    shape = rows.select("record", F.lit(None).cast("decimal(38,0)").alias("deviation"), F.lit(None).cast("array<double>").alias("whitened")).schema
    return rows.mapInArrow(project, shape).select(
        *[F.col("record").getField(c).alias(c) for c in kept], F.lit(n).cast("long").alias("n"), "deviation", "whitened",
        F.array(*[F.lit(x) for x in explained]).cast("array<double>").alias("explained"), F.lit(error).alias("identity_error"))


def total_variance(vectors: DataFrame, rows: int, sums: np.ndarray) -> float:
    """Sum of the variances of all dimensions."""
    def part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(float(np.square(exact / rows).sum()) for batch in batches for exact in centred(entries(batch.column("x"), len(sums)), rows, sums))
        yield pa.RecordBatch.from_arrays([pa.array([total], pa.float64())], names=["value"])

    return vectors.select("x").mapInArrow(part, "value double").agg(F.sum("value")).first()[0] / rows
