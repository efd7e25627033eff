"""Model fits against brute-force NumPy versions of the same rules, on collected small data."""

import numpy as np
import pytest

from fathom.operators import gradient, linear
from fathom.operators.pca import fit_pca
from fathom.plans import inputs, models


def _xy(df):
    rows = df.select("features", "label").collect()
    x = np.array([r["features"] for r in rows], dtype=float)
    y = np.array([r["label"] for r in rows], dtype=float)
    return x, y


def _gd_numpy(x, y, loss, penalty, reg, step, iters=100):
    w = np.zeros(x.shape[1])
    s = 2 * y - 1
    for t in range(1, iters + 1):
        m = x @ w
        if loss == "hinge":
            g = -((s * m < 1) * s) @ x / len(y)
        elif loss == "logistic":
            g = (1 / (1 + np.exp(-m)) - y) @ x / len(y)
        else:
            g = (m - y) @ x / len(y)
        eta = step / np.sqrt(t)
        if penalty == "l2":
            w = w * (1 - eta * reg) - eta * g
        elif penalty == "l1":
            v = w - eta * g
            w = np.sign(v) * np.maximum(0, np.abs(v) - eta * reg)
        else:
            w = w - eta * g
    return w


@pytest.fixture(scope="module")
def conversion(spark, data_dir):
    prep = inputs.conversion_prepared(spark, str(data_dir / "sf0.01"))
    return prep, _xy(prep.train)


@pytest.fixture(scope="module")
def song(spark, data_dir):
    prep = inputs.song_prepared(spark, str(data_dir / "sf0.01"))
    return prep, _xy(prep.train)


@pytest.fixture(scope="module")
def wine(spark, data_dir):
    prep = inputs.wine_prepared(spark, str(data_dir / "sf0.01"), target="quality")
    return prep, _xy(prep.train)


@pytest.mark.parametrize("preset", [models.SVM_L2, models.SVM_L1, models.LOGREG_L1, models.LOGREG_L2])
def test_gradient_descent_classifiers_follow_the_rule(conversion, preset):
    prep, (x, y) = conversion
    fitted = models.gd_fit(prep, preset, iterations=12)
    want = _gd_numpy(x, y, *preset, iters=12)
    np.testing.assert_allclose(fitted.weights, want, rtol=1e-7, atol=1e-10)


@pytest.mark.parametrize("preset", [models.LINREG, models.LINREG_L1, models.LINREG_L2, models.LASSO_GD, models.RIDGE_GD])
def test_gradient_descent_regressors_follow_the_rule(song, preset):
    prep, (x, y) = song
    fitted = models.gd_fit(prep, preset)
    want = _gd_numpy(x, y, *preset)
    np.testing.assert_allclose(fitted.weights, want, rtol=1e-7, atol=1e-9)


def test_least_squares_and_ridge_match_closed_form(wine):
    prep, (x, y) = wine
    xt = np.hstack([x, np.ones((len(y), 1))])
    exact = np.linalg.lstsq(xt, y, rcond=None)[0]
    ols = linear.least_squares(prep.train, prep.d)
    np.testing.assert_allclose(np.append(ols.weights, ols.intercept), exact, rtol=1e-8, atol=1e-9)
    penalty = np.eye(prep.d + 1) * 0.5
    penalty[-1, -1] = 0.0
    exact_ridge = np.linalg.solve(xt.T @ xt + penalty, xt.T @ y)
    ridge = linear.least_squares(prep.train, prep.d, l2=0.5)
    np.testing.assert_allclose(np.append(ridge.weights, ridge.intercept), exact_ridge, rtol=1e-8, atol=1e-9)


@pytest.mark.parametrize("alpha", [0.1, 1e-4])
def test_lasso_meets_optimality_conditions(wine, alpha):
    prep, (x, y) = wine
    fit = linear.lasso(prep.train, prep.d, alpha=alpha)
    r = y - fit.intercept - x @ fit.weights
    grad = -(x.T @ r) / len(y)
    assert abs(r.mean()) < 1e-9
    for g, w in zip(grad, fit.weights):
        if w != 0:
            assert abs(g + alpha * np.sign(w)) < 1e-8
        else:
            assert abs(g) <= alpha + 1e-8


def test_l1_logistic_meets_optimality_conditions(conversion):
    prep, (x, y) = conversion
    fit = linear.logistic(prep.train, prep.d, reg=0.01, l1=True, intercept=False)
    p = 1 / (1 + np.exp(-(x @ fit.weights)))
    grad = x.T @ (p - y) / len(y)
    for g, w in zip(grad, fit.weights):
        if abs(w) > 1e-8:
            assert abs(g + 0.01 * np.sign(w)) < 1e-5
        else:
            assert abs(g) <= 0.01 + 1e-5


def test_smoothed_hinge_reaches_the_hinge_minimum(spark, data_dir):
    prep = inputs.wine_prepared(spark, str(data_dir / "sf0.01"))
    x, y = _xy(prep.train)
    lam = 1e-4
    fit = linear.hinge_l2(prep.train, prep.d, lam=lam)
    theta = np.append(fit.weights, fit.intercept)
    xt = np.hstack([x, np.ones((len(y), 1))])
    s = 2 * y - 1

    def objective(th):
        return np.maximum(0, 1 - s * (xt @ th)).mean() + lam / 2 * th[:-1] @ th[:-1]

    best = objective(theta)
    rng = np.random.default_rng(0)
    for _ in range(200):
        assert objective(theta + rng.normal(scale=1e-3, size=theta.shape)) >= best - 1e-9


def test_pca_matches_numpy_eigenvectors(conversion):
    prep, (x, _) = conversion
    pcs = fit_pca(prep.train, prep.d, 10)
    vals, vecs = np.linalg.eigh(np.cov(x, rowvar=False))
    order = np.argsort(vals)[::-1][:10]
    np.testing.assert_allclose(pcs.eigenvalues, vals[order], rtol=1e-8)
    for comp, ref in zip(pcs.components, vecs[:, order].T):
        assert comp[np.argmax(np.abs(comp))] > 0
        np.testing.assert_allclose(np.abs(comp @ ref), 1.0, rtol=1e-8)


def test_intercept_is_not_penalised(spark):
    # Made-up rows: y = 10 + x, so the exact fit is weight 1, intercept 10.
    df = spark.createDataFrame([([float(i)], 10.0 + i) for i in range(20)], "features array<double>, label double")
    fit = gradient.GradientDescent(loss="squared", penalty="l2", reg=0.0, step=0.01, iterations=10, intercept=True)
    model = fit.fit(df, 1)
    assert model.has_intercept and model.intercept > 0


def test_saved_model_scores_like_the_exact_fit(spark, data_dir, wine):
    root = str(data_dir / "sf0.01")
    prep, _ = wine
    exact = linear.least_squares(prep.train, prep.d)
    want = {r["line_id"]: r["p"] for r in prep.test.select("line_id", exact.margin().alias("p")).collect()}
    got = {r["line_id"]: r["prediction"] for r in models.model_save_load(spark, root).collect()}
    assert got.keys() == want.keys()
    for k, v in want.items():
        assert got[k] == pytest.approx(v, rel=1e-9, abs=1e-9)


def test_models_fitted_together_equal_separate_fits(conversion):
    prep, (x, y) = conversion
    ests = [gradient.GradientDescent(*p[:2], reg=p[2], step=p[3], iterations=8) for p in (models.SVM_L1, models.LOGREG_L2)]
    together = gradient.fit_together(ests, prep.train, prep.d)
    for est, fit in zip(ests, together):
        want = _gd_numpy(x, y, est.loss, est.penalty, est.reg, est.step, iters=8)
        np.testing.assert_allclose(fit.weights, want, rtol=1e-7, atol=1e-10)


def test_hinge_tasks_fitted_together_equal_separate_fits(spark, data_dir):
    prep = inputs.wine_prepared(spark, str(data_dir / "sf0.01"), target="quality")
    rows = prep.train.select(prep.train["features"].alias("x"), prep.train["label"].alias("y"))
    deltas = (2.0, 0.2, 0.02)
    together = linear.hinge_l2_many(rows, prep.d, 1e-4, [linear.HingeTask(positive=6.0), linear.HingeTask(positive=5.0)],
                                    deltas=deltas)
    from pyspark.sql import functions as F

    alone = linear.hinge_l2(prep.train.withColumn("label", (F.col("label") == 5.0).cast("double")), prep.d, 1e-4,
                            deltas=deltas)
    np.testing.assert_allclose(together[1].weights, alone.weights, rtol=1e-9, atol=1e-12)


def test_l1_hinge_is_not_improved_by_small_moves(spark, data_dir):
    prep = inputs.wine_prepared(spark, str(data_dir / "sf0.01"))
    x, y = _xy(prep.train)
    alpha = 1e-4
    fit = linear.hinge_l1(prep.train, prep.d, alpha=alpha)
    theta = np.append(fit.weights, fit.intercept)
    xt = np.hstack([x, np.ones((len(y), 1))])
    s = 2 * y - 1

    def objective(th):
        return np.maximum(0, 1 - s * (xt @ th)).mean() + alpha * np.abs(th[:-1]).sum()

    best = objective(theta)
    rng = np.random.default_rng(1)
    for _ in range(200):
        assert objective(theta + rng.normal(scale=1e-3, size=theta.shape)) >= best - 1e-7


def test_hinge_passes_read_blocks_and_scale_each_task_apart(spark):
    rng = np.random.default_rng(3)
    x, y, g = rng.normal(5, 3, (500, 2)), rng.integers(0, 2, 500).astype(float), rng.integers(0, 2, 500)
    rows = spark.createDataFrame([(a.tolist(), float(b), int(c)) for a, b, c in zip(x, y, g)], "x array<double>, y double, g int").coalesce(1)
    tasks = [linear.HingeTask(group=i, shift=x[g != i].mean(axis=0), factor=1 / x[g != i].std(axis=0)) for i in (0, 1)]
    assert linear._as_blocks(rows, linear._Scales(tasks, 2)).count() == 1
    deltas = (2.0, 0.2)  # a minimum is only known to the root of a double's precision
    for i, fit in enumerate(linear.hinge_l2_many(rows, 2, 1e-2, tasks, deltas=deltas)):
        own = [((a - tasks[i].shift) * tasks[i].factor).tolist() for a in x[g != i]]
        alone = linear.hinge_l2(spark.createDataFrame(list(zip(own, y[g != i].tolist())), "features array<double>, label double"), 2, 1e-2, deltas=deltas)
        np.testing.assert_allclose([*fit.weights, fit.intercept], [*alone.weights, alone.intercept], rtol=1e-6, atol=1e-7)
