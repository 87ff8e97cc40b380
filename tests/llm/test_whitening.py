"""Whitening against numpy's eigenvectors and whole-number arithmetic, on made-up vectors."""

from __future__ import annotations

import math

import numpy as np
import pytest

from eventkeel.llm import whitening
from eventkeel.llm.bidiagonal import right_vectors
from eventkeel.llm.queries import whitened_vectors
from eventkeel.llm.whitening import fit_whitening, whiten


@pytest.mark.parametrize("kind", ["random", "few directions", "equal values", "falling", "nothing", "one"])
def test_singular_vectors(kind):
    draw = np.random.default_rng(1)
    matrix = {
        "random": draw.standard_normal((40, 40)),
        "few directions": draw.standard_normal((30, 2)) @ draw.standard_normal((2, 30)),
        "equal values": np.linalg.qr(draw.standard_normal((20, 20)))[0] * ([5] * 3 + [1] * 17) @ np.linalg.qr(draw.standard_normal((20, 20)))[0],
        "falling": np.diag(10.0 ** -np.arange(12)) @ draw.standard_normal((12, 12)),
        "nothing": np.zeros((4, 4)),
        "one": np.array([[-3.0]]),
    }[kind]
    squares, vectors = right_vectors(np.linalg.qr(matrix, mode="r"), 4)
    scale = max(np.linalg.norm(matrix, 2), 1)
    assert np.allclose(np.sqrt(squares), np.linalg.svd(matrix, compute_uv=False), atol=1e-13 * scale)
    assert np.allclose(matrix.T @ (matrix @ vectors.T), vectors.T * squares[: len(vectors)], atol=1e-12 * scale ** 2)
    assert np.allclose(vectors @ vectors.T, np.eye(len(vectors)), atol=1e-12)


def compare(rows: list[tuple], got: list, count: int = 4) -> None:
    """Check result rows (id, component, n, deviation, whitened, explained, error) against numpy."""
    usable = [(i, [math.floor(256 * float(c)) for c in v]) for i, v in rows if v and all(c is not None and math.isfinite(c) for c in v)]
    fit = np.array(sorted({tuple(x) for _, x in usable}), dtype=object)
    n, sums = len(fit), fit.sum(axis=0)
    centred = (fit * n - sums).astype(float) / n
    values, vectors = np.linalg.eigh(centred.T @ centred / n)
    order = np.argsort(-values)[:count]
    assert len(got) == count * len(usable)
    by_key = {(r[0], r[1], r[3]): r for r in got}
    for at, k in enumerate(order):
        white = [(i, float((np.array([n * c - s for c, s in zip(x, sums)], float) / n) @ vectors[:, k] / math.sqrt(values[k])),
                  sum((n * c - s) ** 2 for c, s in zip(x, sums))) for i, x in usable]
        found = [by_key[i, at + 1, deviation] for i, _, deviation in white]
        sign = np.sign(sum(w * r[4] for (_, w, _), r in zip(white, found)))
        assert np.allclose([r[4] * sign for r in found], [w for _, w, _ in white], atol=1e-8)
        assert all(r[2] == n and abs(r[5] / (values[k] / values.sum()) - 1) < 1e-9 and r[6] < 1e-9 for r in found)


def test_whitened_rows_match_numpy(spark, monkeypatch):
    monkeypatch.setattr(whitening, "FACTORS_AT_ONCE", 2)
    draw = np.random.default_rng(5)
    rows = [(i, [float(c) for c in draw.standard_normal(6) * [9, 5, 3, 2, 1, 0]]) for i in range(300)]
    rows += [(1000 + i, rows[0][1]) for i in range(150)] + [(1, rows[1][1])]
    odd = [(2000, None), (2001, [None] * 6), (2002, [float("nan")] * 6), (2003, [float("inf")] + [0.0] * 5), (2004, [])]
    vectors = spark.createDataFrame([(i, v, "clash", 1) for i, v in rows + odd], "vec_id bigint, embedding array<float>, x string, id int").repartition(9)
    model = fit_whitening(vectors)
    stored = [(r.vec_id, r.embedding) for r in vectors.collect()]
    got = [(r.id, at + 1, model.n, r.deviation, w, model.variances[at] / model.total_variance, model.identity_error)
           for r in whiten(vectors, model).collect() for at, w in enumerate(r.whitened)]
    compare(stored, got)


def test_few_or_no_vectors(spark):
    frame = lambda rows: spark.createDataFrame(rows, "vec_id bigint, embedding array<float>")
    assert fit_whitening(frame([])) is None and whiten(frame([]), None).count() == 0
    same = frame([(1, [1.0, 2.0])] * 3)
    assert [r.whitened for r in whiten(same, fit_whitening(same)).collect()] == [[]] * 3
    line = frame([(i, [float(i), 2.0 * i]) for i in range(5)])
    assert len(fit_whitening(line).directions) == 1
    wide = frame([(1, [1e17, 0.0]), (2, [0.0, 0.0])])
    assert {r.deviation for r in whiten(wide, fit_whitening(wide)).collect()} == {None}


def test_stored_embeddings(spark, tiny):
    rows = [tuple(r) for r in spark.read.parquet(f"{tiny}/embeddings.parquet").select("vec_id", "embedding").collect()]
    compare(rows, [tuple(r) for r in whitened_vectors(spark, tiny).collect()])
