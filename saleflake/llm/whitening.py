"""Whiten embeddings: project them on their leading principal components, each scaled to variance 1.

The components are found by subspace iteration. A block of directions is multiplied by a
Chebyshev polynomial of the covariance matrix, which is small on the unwanted part of the
spectrum and grows fast above it. QR and a Rayleigh-Ritz step then give eigenvectors and a
residual for each, and the iteration goes on until all residuals are as small as rounding
allows. The covariance matrix itself is never formed: each step of the polynomial is one pass
over the vectors, in which every task centres its own and sums up its part of the product.

Vectors hold whole numbers (fixed-point embeddings), so their sums are exact and centring loses
nothing, however large the common offset.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saleflake.llm.tables import stored

# Directions that are iterated besides the wanted ones. They keep the last wanted ones apart from the rest.
GUARD = 16
DEGREE = 8
MOST_CYCLES = 60
# Residuals relative to the largest eigenvalue: at ROUNDING the iteration ends, above CERTIFIED its result is refused.
ROUNDING = 1e-14
CERTIFIED = 1e-9


@dataclass(frozen=True)
class Whitening:
    """``count`` vectors with these exact ``sums``; eigenvalues fall, and directions are columns."""

    count: int
    sums: np.ndarray
    total_variance: float
    variances: np.ndarray
    directions: np.ndarray

    def deviations(self, vectors: np.ndarray) -> np.ndarray:
        """count * vector - sums, exactly."""
        return vectors * np.int64(self.count) - self.sums

    def apply(self, vectors: np.ndarray) -> np.ndarray:
        return self.deviations(vectors) / self.count @ (self.directions / np.sqrt(self.variances))


def complete_vectors(vectors: DataFrame) -> DataFrame:
    """(vec_id, vector) without null vectors, null entries, and lengths other than the most common one."""
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("vector").cast("array<long>").alias("vector")) \
        .where("size(vector) > 0 and forall(vector, x -> x is not null)")
    rows = stored(rows, "vectors")
    usual = rows.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    return rows.where(F.size("vector") == (usual["length"] if usual else 0))


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    values = batch.column("vector").flatten().to_numpy()
    return values.reshape(len(batch), -1)


def _summed(vectors: DataFrame, part: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """The sum over all vectors of what ``part`` gives for some of them, flat. Tasks add up before the shuffle."""
    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if len(batch):
                own = part(_matrix(batch)).ravel()
                total = own if total is None else total + own
        if total is not None:
            yield pa.record_batch({"cell": pa.array(np.arange(len(total))), "value": pa.array(total)})

    cells = vectors.select("vector").mapInArrow(partial, f"cell long, value {kind}").groupBy("cell").agg(F.sum("value").alias("value"))
    return np.array([row["value"] for row in cells.orderBy("cell").collect()])


def _ritz(basis: np.ndarray, image: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Falling Ritz values, their vectors and residual lengths; ``image`` is the matrix times ``basis``."""
    inner = basis.T @ image
    values, turned = np.linalg.eigh((inner + inner.T) / 2)
    values, turned = values[::-1], turned[:, ::-1]
    return values, basis @ turned, np.linalg.norm(image @ turned - (basis @ turned) * values, axis=0)


def leading_eigenvectors(multiply: Callable[[np.ndarray], np.ndarray], size: int, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues of a positive semidefinite matrix, falling, and their unit vectors as columns.

    ``multiply`` gives the matrix times a block of columns.
    """
    wanted, width = min(wanted, size), min(wanted + GUARD, size)
    block = np.linalg.qr(np.random.default_rng(0).standard_normal((size, width)))[0]
    # The block and its image show where the spectrum lies. If they span the whole space, also where it ends below.
    image = multiply(block)
    both, edge = np.linalg.qr(np.hstack([block, image]))
    both = both[:, :size] if 2 * width >= size else both
    values, vectors, _ = _ritz(both, multiply(both))
    low = max(0.0, values[-1]) if both.shape[1] == size else 0.0
    block, cut, last = vectors[:, :width], values[min(width, len(values) - 1)], np.inf
    for _ in range(MOST_CYCLES):
        middle, radius = (cut + low) / 2, max((cut - low) / 2, 1e-3 * values[0])
        if values[0] <= 0:
            return values[:wanted] * 0, vectors[:, :wanted]
        # Chebyshev recurrence, scaled so that the largest eigenvalue keeps its size.
        scale = first_scale = radius / (values[0] - middle)
        before, block = block, (multiply(block) - middle * block) * (scale / radius)
        for _ in range(DEGREE - 1):
            next_scale = 1 / (2 / first_scale - scale)
            before, block = block, 2 * next_scale / radius * (multiply(block) - middle * block) - scale * next_scale * before
            scale = next_scale
        block = np.linalg.qr(block)[0]
        values, block, residuals = _ritz(block, multiply(block))
        worst = residuals[:wanted].max() / values[0]
        if worst <= ROUNDING or (worst <= CERTIFIED and worst > last / 2):
            return values[:wanted], block[:, :wanted]
        last, cut = worst, values[-1] if width < size else low
    raise ArithmeticError(f"components are not certain yet: residual {worst:.1e} after {MOST_CYCLES} cycles")


def fit_whitening(vectors: DataFrame, components: int) -> Whitening:
    """Fit on all ``vectors`` (complete ones). Components without variance are left out."""
    count = vectors.count()
    if not count:
        return Whitening(0, np.zeros(0, np.int64), 0.0, np.zeros(0), np.zeros((0, 0)))
    sums = _summed(vectors, lambda x: x.sum(axis=0), "long").astype(np.int64)

    def centred(x: np.ndarray) -> np.ndarray:
        return (x * np.int64(count) - sums) / count

    def multiply(block: np.ndarray) -> np.ndarray:
        return _summed(vectors, lambda x: (y := centred(x)).T @ (y @ block), "double").reshape(block.shape) / count

    total = float(_summed(vectors, lambda x: np.square(centred(x)).sum(keepdims=True), "double")[0]) / count
    variances, directions = leading_eigenvectors(multiply, len(sums), components)
    full = variances > 1e-12 * total
    return Whitening(count, sums, total, variances[full], directions[:, full])


def identity_error(vectors: DataFrame, model: Whitening) -> float:
    """How far the covariance of the whitened vectors is from the identity, in its worst entry."""
    size = len(model.variances)
    if not size:
        return 0.0
    mean = _summed(vectors, lambda x: model.apply(x).sum(axis=0), "double") / model.count
    products = _summed(vectors, lambda x: (y := model.apply(x) - mean).T @ y, "double").reshape(size, size)
    return float(np.abs(products / model.count - np.eye(size)).max())


def whitened(vectors: DataFrame, components: int) -> DataFrame:
    """One row per vector and component: vec_id, component, n, deviation, whitened, explained, identity_error.

    ``vectors`` has vec_id and vector (whole numbers). Null vectors, vectors with null entries,
    empty ones and those that are longer or shorter than most are left out; repeated rows count
    each time, and other columns are ignored. Components are numbered from 1 by falling variance;
    those without any variance have no rows, so equal vectors give none.

    n is the number of vectors, deviation the exact squared distance of n times the vector from
    their sum, whitened the coordinate, explained the component's share of the total variance.
    """
    complete = complete_vectors(vectors)
    model = fit_whitening(complete, components)
    error, size = identity_error(complete, model), len(model.variances)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch) or not size:
                continue
            x = _matrix(batch)
            # Python's whole numbers have no limit; these squares can pass 64 bits.
            far = [Decimal(int(one)) for one in np.square(model.deviations(x).astype(object)).sum(axis=1)]
            each = pa.array(np.repeat(np.arange(len(batch)), size))
            yield pa.record_batch({
                "vec_id": batch.column("vec_id").take(each), "component": pa.array(np.tile(np.arange(1, size + 1, dtype=np.int32), len(batch))),
                "n": pa.array(np.full(len(each), model.count)), "deviation": pa.array(far, pa.decimal128(38, 0)).take(each),
                "whitened": pa.array(model.apply(x).ravel()),
                "explained": pa.array(np.tile(model.variances / model.total_variance, len(batch)) if size else np.zeros(0)),
                "identity_error": pa.array(np.full(len(each), error))})

    return complete.mapInArrow(rows, "vec_id long, component int, n long, deviation decimal(38,0), whitened double, "
                                     "explained double, identity_error double")
