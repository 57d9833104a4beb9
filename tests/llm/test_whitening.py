"""Whitening against numpy's eigenvectors of the whole covariance matrix."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pytest

from saleflake.llm.whitening import leading_eigenvectors, whitened

SCHEMA = "vec_id long, vector array<long>, label string, component string"


def frame(spark, rows):
    return spark.createDataFrame([(vec_id, vector, None, "other") for vec_id, vector in rows], SCHEMA).repartition(3)


def expected(vectors: np.ndarray, components: int):
    """Eigenvalues, vectors and centred rows by the textbook way."""
    centred = vectors - vectors.mean(axis=0)
    values, directions = np.linalg.eigh(centred.T @ centred / len(vectors))
    return values[::-1][:components], directions[:, ::-1][:, :components], centred


@pytest.mark.parametrize("offset", [0, 1_000_000])
def test_equals_direct_solution(spark, offset):
    chance = np.random.default_rng(3)
    vectors = (chance.standard_normal((400, 12)) * np.linspace(30, 5, 12)).astype(np.int64) + offset
    odd = [(900, None), (901, [1] * 11 + [None]), (902, []), (903, [5, 6])]
    found = whitened(frame(spark, [(i, x.tolist()) for i, x in enumerate(vectors)] + odd), 5).collect()
    assert len(found) == 5 * len(vectors)
    values, directions, centred = expected(vectors.astype(float), 5)
    coordinates = centred @ directions / np.sqrt(values)
    by_component = defaultdict(dict)
    for row in found:
        by_component[row["component"]][row["vec_id"]] = row["whitened"]
        exact = sum((len(vectors) * int(x) - int(s)) ** 2 for x, s in zip(vectors[row["vec_id"]], vectors.sum(axis=0), strict=True))
        assert (row["n"], int(row["deviation"])) == (len(vectors), exact)
        assert row["explained"] == pytest.approx(values[row["component"] - 1] / (centred ** 2).sum() * len(vectors), rel=1e-10)
        assert row["identity_error"] < 1e-9
    for component, own in by_component.items():
        mine, right = np.array([own[i] for i in range(len(vectors))]), coordinates[:, component - 1]
        assert np.abs(mine - right * np.sign(mine @ right)).max() < 1e-8


@pytest.mark.parametrize("size", [3, 40, 300])
def test_eigenvectors_of_hard_spectra(size):
    """Also where the block is far smaller than the space and wanted values lie close together."""
    chance = np.random.default_rng(1)
    basis = np.linalg.qr(chance.standard_normal((size, size)))[0]
    values = np.sort(np.concatenate([[400, 90, 89.9][:min(3, size)], 60 * chance.random(max(0, size - 3)) ** 3]))[::-1]
    matrix = basis * values @ basis.T
    found, vectors = leading_eigenvectors(lambda block: matrix @ block, size, 10)
    assert np.allclose(found, values[:10], rtol=1e-10, atol=1e-10)
    assert np.abs(matrix @ vectors - vectors * found).max() < 1e-8


def test_nothing_to_whiten(spark):
    """No vectors, equal vectors and a single direction: components without variance have no rows."""
    assert whitened(frame(spark, []), 4).count() == 0
    assert whitened(frame(spark, [(1, [7, 8])] * 3), 4).count() == 0
    line = whitened(frame(spark, [(1, [0, 0]), (2, [2, 2]), (2, [2, 2])]), 4).collect()
    assert [row["component"] for row in line] == [1, 1, 1]
