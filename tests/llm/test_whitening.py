"""Rank-one updates and whitening against a full eigendecomposition."""

import numpy as np
import pytest

from retailstar.llm import whitening


def test_rank_one_changes_equal_a_full_decomposition():
    rng = np.random.default_rng(0)
    for _ in range(500):
        size = rng.integers(1, 12)
        basis = np.linalg.qr(rng.normal(size=(size, size)))[0]
        values = np.sort(rng.choice([0, 0, 1, 1, 2, 2 + 1e-13, 5, 1e6, rng.random()], size))
        change = basis[:, 0] * 3 if rng.random() < 0.3 else rng.normal(size=size) * rng.choice([0, 1, 1e-9, 1e3])
        matrix = (basis * values) @ basis.T + np.outer(change, change)
        new, turned = whitening.rank_one(values, basis, change)
        scale = max(1, np.abs(matrix).max())
        assert np.abs((turned * new) @ turned.T - matrix).max() < 1e-13 * scale
        assert np.abs(turned.T @ turned - np.eye(size)).max() < 1e-13


def test_combined_spectra_equal_one_of_all():
    rows = np.random.default_rng(1).integers(999_000, 1_001_000, (60, 5))
    whole, first, second = (whitening.Spectrum.empty(5) for _ in range(3))
    for i, row in enumerate(rows):
        whole.add(row)
        (first if i % 3 else second).add(row)
    first.combine(second)
    assert first.n == 60 and (first.sums == rows.sum(axis=0)).all()
    assert first.values == pytest.approx(whole.values, rel=1e-9)
    assert whole.values == pytest.approx(np.linalg.eigvalsh(60 * np.cov(rows.T, ddof=0)), rel=1e-9)


@pytest.mark.parametrize("task_vectors", [9, 4096])
def test_whitened_vectors(spark, monkeypatch, task_vectors):
    monkeypatch.setattr(whitening, "TASK_VECTORS", task_vectors)
    rng = np.random.default_rng(2)
    rows = [v.tolist() for v in rng.normal(size=(200, 6)) * [5, 4, 3, 2, 1, 0]]
    data = [*enumerate(rows), *((200 + i, rows[0]) for i in range(50)), (3, rows[3])]
    odd = [(900, None), (901, [None] * 6), (902, [float("nan")] * 6), (903, [float("inf")] * 6), (904, [1.0]), (905, [])]
    df = spark.createDataFrame(data + odd, "vec_id bigint, embedding array<double>")
    got = whitening.whitened(whitening.fixed_point(df), 4).collect()

    x = np.floor(64 * np.array([v for _, v in data])).astype(int) + 1_000_000
    fit = np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    values, vectors = np.linalg.eigh(np.cov(fit.T, ddof=0))
    assert len(got) == 4 * len(data) and {r.n for r in got} == {n}
    assert max(r.identity_error for r in got) < 1e-9
    whole = {i: v for (i, _), v in zip(data, x, strict=True)}
    own = {(r.vec_id, r.component): r for r in got}
    for c in range(1, 5):
        direction, e = vectors[:, -c], values[-c]
        sign = np.sign(own[0, c].whitened * ((whole[0] - sums / n) @ direction))
        for i, v in whole.items():
            r = own[i, c]
            assert r.deviation == int(((n * v - sums) ** 2).sum())
            assert r.whitened == pytest.approx(sign * ((v - sums / n) @ direction) / np.sqrt(e), abs=1e-9)
            assert r.explained == pytest.approx(e / values.sum(), rel=1e-9)


def test_nothing_to_whiten(spark):
    one = spark.createDataFrame([(1, [1, 2]), (2, [1, 2])], "vec_id bigint, x array<bigint>")
    assert whitening.whitened(one).count() == whitening.whitened(one.limit(0)).count() == 0
    two = spark.createDataFrame([(1, [1, 2]), (2, [3, 2])], "vec_id bigint, x array<bigint>")
    assert sorted(abs(r.whitened) for r in whitening.whitened(two).collect()) == pytest.approx([1, 1])
