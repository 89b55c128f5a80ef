"""Vector operations against plain numpy versions, on small and odd rows."""

import numpy as np
import pytest

from transitlake.llm import queries, vector_links, whitening
from transitlake.llm.lattice import Cells, nearest
from transitlake.llm.spectra import Spectrum

SCHEMA = "vec_id long, embedding array<float>, label string, n_links string"


def near_copies(random, size=64):
    """Groups of near copies, chains of links, exact copies, scaled copies and lone vectors."""
    out = []
    for n, noise in ((2, 0.3), (2, 0.32), (40, 0.15), (300, 0.16), (60, 0.23)):
        centre = random.normal(size=size)
        centre /= np.linalg.norm(centre)
        spread = random.normal(size=(n, size))
        out += list(centre + noise * spread / np.linalg.norm(spread, axis=1)[:, None])
    a, b = random.normal(size=(2, size))
    out += [np.cos(t) * a / np.linalg.norm(a) + np.sin(t) * b / np.linalg.norm(b) for t in np.arange(0, 1.5, 0.25)]
    out += [out[0], out[0], out[5] * 3, *random.normal(size=(400, size))]
    return [np.float32(v).tolist() for v in out]


def plain_links(vectors, cosine):
    """(n_links, component) of each vector by comparing all pairs; None is linked with nothing."""
    usable = [i for i, v in enumerate(vectors) if v is not None]
    x = np.array([vectors[i] for i in usable], float)
    x /= np.linalg.norm(x, axis=1)[:, None]
    near = x @ x.T >= cosine
    component = np.arange(len(x))
    while (new := np.where(near, component, len(x)).min(1)).tolist() != component.tolist():
        component = new
    out = [(0, i) for i in range(len(vectors))]
    for i, row, c in zip(usable, near, component):
        out[i] = (int(row.sum()) - 1, usable[c])
    return out


def test_lattice_points_are_nearest():
    x = np.random.default_rng(1).normal(size=(2_000, 8)) * 2
    points = nearest(x)
    assert ((2 * points).astype(int) % 2 == (2 * points[:, :1]).astype(int) % 2).all() and (points.sum(1) % 2 == 0).all()
    # The farthest that any place lies from E8 is 1.
    assert ((x - points) ** 2).sum(1).max() <= 1 + 1e-9


def test_pairs_at_the_threshold_meet_in_a_cell():
    random = np.random.default_rng(2)
    for size in (8, 64, 100):
        u, w = random.normal(size=(2, 3_000, size))
        u /= np.linalg.norm(u, axis=1)[:, None]
        w -= (w * u).sum(1)[:, None] * u
        v = 0.95 * u + np.sqrt(1 - 0.95**2) * w / np.linalg.norm(w, axis=1)[:, None]
        cells = Cells(size, np.sqrt(0.1))
        met = [bool(set(a) & set(b)) for a, b in zip(cells.keys(u).tolist(), cells.keys(v).tolist())]
        assert np.mean(met) >= 0.995


@pytest.mark.parametrize("family_rows", [8_192, 50])
def test_links_equal_all_pairs(spark, monkeypatch, family_rows):
    monkeypatch.setattr(vector_links, "FAMILY_ROWS", family_rows)
    monkeypatch.setattr(vector_links, "CELL_ROWS", 64)
    vectors = near_copies(np.random.default_rng(3))
    odd = [None, [], [0.0] * 64, [None] + [1.0] * 63, [float("nan")] * 64, [float("inf")] + [0.0] * 63, [1.0, 2.0]]
    rows = [(i, v, "x", None) for i, v in enumerate(vectors + odd)] + [(None, vectors[0], None, None)]
    found = vector_links.vector_links(spark.createDataFrame(rows, SCHEMA).repartition(7)).collect()
    assert len(found) == len(rows)
    lone = next(r for r in found if r.vec_id is None)
    assert (lone.n_links, lone.component_id, lone.kept) == (0, None, True)
    found = {r.vec_id: r for r in found if r.vec_id is not None}
    want = plain_links(vectors + [None] * len(odd), 0.95)
    assert [(found[i].n_links, found[i].component_id) for i in range(len(want))] == want
    assert all(r.kept == (r.vec_id == r.component_id) for r in found.values())


def test_no_usable_vectors(spark):
    assert vector_links.vector_links(spark.createDataFrame([], SCHEMA)).collect() == []
    found = vector_links.vector_links(spark.createDataFrame([(1, None, None, None)], SCHEMA)).collect()
    assert [tuple(r) for r in found] == [(1, 0, 1, True)]


def test_spectra_equal_direct_decompositions():
    random = np.random.default_rng(4)
    blocks = [random.normal(size=(n, 12)) * random.uniform(0, 50, 12) + 1e5 for n in (1, 300, 2, 12)]
    blocks += [np.tile(blocks[0], (5, 1)), np.eye(12), np.zeros((3, 12)), blocks[1][:, :1] * np.ones(12)]
    whole, other = Spectrum.empty(12), Spectrum.empty(12)
    for i, block in enumerate(blocks):
        (whole, other)[i % 2].add(block)
    whole.merge(other)
    x = np.concatenate(blocks)
    centred = x - x.mean(0)
    want = centred.T @ centred
    assert whole.n == len(x) and np.allclose(whole.mean, x.mean(0))
    assert np.allclose((whole.vectors * whole.values) @ whole.vectors.T, want, atol=1e-10 * np.abs(want).max())
    assert np.allclose(whole.vectors.T @ whole.vectors, np.eye(12), atol=1e-12)


def test_whitened_vectors_have_unit_covariance(spark, odd):
    found = queries.whitened_vectors(spark, odd).toPandas()
    rows = {r.vec_id: r.embedding for r in spark.read.parquet(f"{odd}/embeddings.parquet").collect() if r.embedding and all(c is not None and np.isfinite(c) for c in r.embedding)}
    x = np.floor(1024 * np.array(list(rows.values()), float)).astype(int) + 100_000
    n, sums = len(x), x.sum(0)
    values, vectors = np.linalg.eigh(np.cov(x.T, bias=True))
    assert len(found) == 8 * n and set(found.n) == {n} and found.identity_error.max() < 1e-9
    deviation = dict(zip(rows, ((n * x - sums) ** 2).sum(1).tolist()))
    assert (found.deviation == found.vec_id.map(deviation)).all()
    for k in range(1, 9):
        got = found[found.component == k].set_index("vec_id").loc[list(rows)]
        want = (x - sums / n) @ vectors[:, -k] / np.sqrt(values[-k])
        assert np.allclose(got.explained, values[-k] / values.sum(), rtol=1e-9)
        assert np.allclose(np.abs(got.whitened), np.abs(want), atol=1e-6) and abs(got.whitened @ want) / n > 1 - 1e-9


def test_whitening_without_spread(spark):
    rows = spark.createDataFrame([(1, [1.0, 2.0], "x"), (2, [1.0, 2.0], "x")], "vec_id long, vector array<double>, whitened string")
    model = whitening.fit_whitening(rows, "vector", 8)
    assert model.n == 2 and len(model.components) == 0
    assert [r.whitened for r in whitening.with_whitened(rows, "vector", model).collect()] == [[], []]
    assert whitening.fit_whitening(rows.limit(0), "vector", 8) is None
