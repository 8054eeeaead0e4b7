import numpy as np
import pytest

from reelmine.llm.eigen import leading_eigenpairs
from reelmine.llm.whitening import deviations, fit_whitening, usable, whiten, whitened_embeddings
from tests.helpers import write_tables


def matrices():
    r = np.random.default_rng(1)
    for n in (1, 2, 3, 40):
        x = r.standard_normal((2 * n, n))
        yield x.T @ x
    q = np.linalg.qr(r.standard_normal((30, 30)))[0]
    yield q @ np.diag([9.0] * 4 + [9 - 1e-9] * 4 + [1.0] * 22) @ q.T
    yield from (np.eye(9), np.ones((9, 9)), np.zeros((9, 9)), np.kron(np.eye(4), [[2.0, 1], [1, 2]]))


def test_eigenpairs_also_of_equal_and_close_eigenvalues():
    for m in matrices():
        k, size = min(8, len(m)), np.abs(m).max() or 1
        values, rows = leading_eigenpairs(m, k)
        assert values == pytest.approx(np.linalg.eigvalsh(m)[::-1][:k], abs=1e-12 * size)
        assert rows @ rows.T == pytest.approx(np.eye(k), abs=1e-12)
        assert m @ rows.T == pytest.approx(rows.T * values, abs=1e-12 * size)


def test_whitened_vectors_equal_a_direct_solution(spark):
    # Far from zero, so that sums of uncentred products would lose the variance.
    x = np.random.default_rng(2).standard_normal((500, 6)) @ np.diag([5, 4, 3, 2, 1, 0.5]) + 1e8
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(900, None), (901, [1.0]), (902, [])]
    df = spark.createDataFrame(rows, "vec_id bigint, v array<double>").selectExpr("*", "1 AS x", "2 AS length", "3 AS whitened").repartition(7)
    model = fit_whitening(df, "v", 3)
    got = whiten(df, "v", model).collect()
    assert len(got) == 503 and all(r.whitened is None for r in got if r.vec_id >= 900)
    w = np.array([r.whitened for r in sorted(got, key=lambda r: r.vec_id)[:500]])
    values, vectors = np.linalg.eigh(np.cov(x.T, bias=True))
    want = (x - x.mean(0)) @ vectors[:, :-4:-1] / np.sqrt(values[:-4:-1])
    assert np.abs(w) == pytest.approx(np.abs(want), abs=1e-5)
    assert np.cov(w.T, bias=True) == pytest.approx(np.eye(3), abs=1e-6)
    assert model.explained == pytest.approx(values[:-4:-1] / values.sum())


def test_no_rows_and_no_variance(spark):
    df = spark.createDataFrame([(1, [3.0, 4.0])] * 5, "vec_id bigint, v array<double>")
    assert [r.w for r in whiten(df, "v", fit_whitening(df, "v"), "w").collect()] == [[]] * 5
    none = df.limit(0)
    assert fit_whitening(none, "v").n == 0 == whiten(none, "v", fit_whitening(none, "v")).count()


def test_unusable_vectors(spark):
    rows = [[1.0, 2.0], None, [], [None, 1.0], [float("nan"), 1.0], [float("inf"), 1.0], [1e300, 0.0]]
    df = spark.createDataFrame([(r,) for r in rows], "v array<double>")
    assert [r.v for r in usable(df, "v").collect()] == [[1.0, 2.0], [1e300, 0.0]]


def test_distances_are_exact_or_null(spark):
    df = spark.createDataFrame([(i, [10**5 + i * 3, 10**5 - i]) for i in range(50)] + [(99, [2**40, 0])], "i long, x array<bigint>")
    rows = [r.x for r in df.collect()]
    got = {r.i: r.d for r in deviations(df, "x", fit_whitening(df, "x"), "d").collect()}
    want = [sum((51 * r[j] - sum(q[j] for q in rows)) ** 2 for j in (0, 1)) for r in rows]
    assert [got[i] for i in [*range(50), 99]] == [w if w < 2**63 else None for w in want]
    small = df.where("i < 50")
    rows = rows[:50]
    got = {r.i: r.d for r in deviations(small, "x", fit_whitening(small, "x"), "d").collect()}
    assert [got[i] for i in range(50)] == [sum((50 * r[j] - sum(q[j] for q in rows)) ** 2 for j in (0, 1)) for r in rows]


def test_job_over_a_table(spark, tmp_out):
    x = np.random.default_rng(3).standard_normal((300, 12)).astype("float32")
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(900, None), (901, [float("nan")] * 12), (902, [3e38] * 5)]
    df = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>")
    got = whitened_embeddings(spark, write_tables(spark, tmp_out, embeddings=df)).toPandas()
    assert len(got) == 300 * 8 and set(got.component) == set(range(1, 9)) and set(got.n) == {300}
    assert 0 <= got.identity_error.max() < 1e-9 and got.explained.is_monotonic_increasing is False
    steps = np.floor(x.astype(float) * 1024).astype(int)
    want = ((300 * steps - steps.sum(0)) ** 2).sum(1)
    assert (got[got.component == 1].sort_values("vec_id").deviation.to_numpy() == want).all()
