"""Whitened vectors against plain linear algebra."""

import numpy as np
import pytest

from wordtide.llm import whitening


def table(spark, path, vectors):
    rows = [(i, None if v is None else [None if c is None else float(c) for c in v], "x") for i, v in enumerate(vectors)]
    spark.createDataFrame(rows, "vec_id bigint, embedding array<float>, component string").write.parquet(str(path / "embeddings.parquet"))
    return whitening.embedding_components(spark, str(path)).collect()


def test_components_equal_plain_linear_algebra(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(whitening, "BLOCK_ROWS", 16)
    rng = np.random.default_rng(3)
    vectors = (rng.normal(size=(333, 6)) @ rng.normal(size=(6, 6))).astype(np.float32)
    odd = [None, [1, 2, None, 4, 5, 6], [float("nan")] * 6, [1, 2, 3, 4, 5, float("inf")]]
    got = table(spark, tmp_path, [*vectors.tolist(), *odd, vectors[0].tolist()])
    kept = np.vstack([vectors, vectors[:1]])
    x = np.floor(64 * kept.astype(float)).astype(np.int64) + 1_000_000
    n, sums = len(x), x.sum(axis=0)
    centred = x - sums / n
    values, directions = np.linalg.eigh(centred.T @ centred / n)
    want = centred @ directions[:, ::-1] / np.sqrt(values[::-1])
    assert len(got) == n * 6 and {r.n for r in got} == {n}
    place = {i: i for i in range(len(vectors))} | {len(vectors) + len(odd): len(vectors)}
    signs = {}
    for r in sorted(got, key=lambda r: r.vec_id):
        i, c = place[r.vec_id], r.component - 1
        if c not in signs:
            signs[c] = np.sign(r.whitened * want[i, c])
        assert r.whitened == pytest.approx(signs[c] * want[i, c], abs=1e-8)
        assert r.deviation == int(((n * x[i] - sums) ** 2).sum())
        assert r.explained == pytest.approx(values[::-1][c] / values.sum())
        assert r.identity_error < 1e-8


def test_constant_directions_are_left_out(spark, tmp_path):
    got = table(spark, tmp_path, [[i, 1, 2 * i] for i in range(9)])
    assert {r.component for r in got} == {1} and len(got) == 9


@pytest.mark.parametrize("vectors", [[], [None], [[1, 2]], [[1, 2]] * 3])
def test_nothing_to_whiten(spark, tmp_path, vectors):
    assert table(spark, tmp_path, vectors) == []
