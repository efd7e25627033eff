"""Values of end-to-end jobs and scoring against NumPy versions, and on planted wine tables."""

import numpy as np
import pytest
from test_solvers import _gd_numpy

from fathom.operators import split
from fathom.plans import inputs, jobs, models, preparation
from fathom.sources.datasets import WINE_FEATURES


@pytest.fixture(scope="module")
def root(data_dir):
    return str(data_dir / "sf0.01")


class Sides:
    """Scaled rows of one learning table as matrices."""

    def __init__(self, prep):
        rows = sorted(prep.rows.select("line_id", "label", "features", "split").collect())
        self.ids = np.array([r["line_id"] for r in rows])
        self.x = np.array([r["features"] for r in rows], dtype=float)
        self.y = np.array([r["label"] for r in rows], dtype=float)
        self.train = np.array([r["split"] == "train" for r in rows])

    def held_out(self, values):
        return dict(zip(self.ids[~self.train].tolist(), np.asarray(values)[~self.train].tolist()))


@pytest.fixture(scope="module")
def conversion(spark, root):
    return Sides(inputs.conversion_prepared(spark, root))


@pytest.fixture(scope="module")
def song(spark, root):
    return Sides(inputs.song_prepared(spark, root))


def _components(x, k):
    values, vectors = np.linalg.eigh(np.cov(x, rowvar=False))
    return vectors[:, np.argsort(values)[::-1][:k]]


def _auc(score, y):
    gaps = score[y == 1][:, None] - score[y == 0][None, :]
    return ((gaps > 0) + 0.5 * (gaps == 0)).mean()


def _by_id(df, column):
    return {r["line_id"]: r[column] for r in df.collect()}


def test_margins_and_classes_of_held_out_rows(spark, root, conversion):
    c = conversion
    margin = c.x @ _gd_numpy(c.x[c.train], c.y[c.train], *models.SVM_L1)
    assert _by_id(models.predict_margin(spark, root), "margin") == pytest.approx(c.held_out(margin), abs=1e-8)
    margin = c.x @ _gd_numpy(c.x[c.train], c.y[c.train], *models.SVM_L2)
    assert _by_id(models.predict_class(spark, root), "prediction") == c.held_out((margin > 0).astype(float))


def test_projection_of_all_rows(spark, root, conversion):
    c = conversion
    basis = _components(c.x[c.train], preparation.PCA_K)
    basis = basis * np.sign(basis[np.abs(basis).argmax(axis=0), np.arange(basis.shape[1])])
    got = _by_id(preparation.pca_project(spark, root), "features")
    np.testing.assert_allclose(np.array([got[i] for i in c.ids.tolist()]), c.x @ basis, atol=1e-7)


def test_ten_quasi_newton_steps_come_near_the_optimum(spark, root, conversion):
    x, y = conversion.x[conversion.train], conversion.y[conversion.train]

    def loss(w):
        return (np.logaddexp(0, x @ w) - y * (x @ w)).mean() + 0.005 * w @ w

    best = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-x @ best))
        hessian = (x.T * (p * (1 - p))) @ x / len(y) + 0.01 * np.eye(len(best))
        best = best - np.linalg.solve(hessian, x.T @ (p - y) / len(y) + 0.01 * best)
    got = {r["feature_idx"]: r["weight"] for r in models.logreg_lbfgs_l2(spark, root).collect()}
    w = np.array([got[j] for j in range(x.shape[1])])
    assert loss(best) - 1e-12 <= loss(w) <= loss(best) + 0.02 * (loss(np.zeros_like(w)) - loss(best))


def test_clustering_report(spark, root):
    report = jobs.kmeans_clustering_job(spark, root).collect()
    centres = np.zeros((5, inputs.SPARSE_D))
    for r in report:
        if r["kind"] == "centre":
            centres[r["cluster"], r["feature_idx"]] = r["value"]
    rows = inputs.split_rows(inputs.sparse(spark, root).withColumn("features", jobs.dense_features(inputs.SPARSE_D)))
    rows = rows.select("features", "split").collect()
    x, train = np.array([r["features"] for r in rows]), np.array([r["split"] == "train" for r in rows])
    deviation = x[train].std(axis=0, ddof=1)
    x = x * np.where(deviation > 0, 1 / np.where(deviation > 0, deviation, 1), 0)
    x = x / np.maximum(np.linalg.norm(x, axis=1), 1e-300)[:, None]
    squares = ((x[:, None, :] - centres[None]) ** 2).sum(axis=2)
    single = {r["kind"]: r["value"] for r in report if r["feature_idx"] is None}
    assert (single["n_train"], single["n_test"]) == (train.sum(), (~train).sum())
    assert single["heldout_cost"] == pytest.approx(squares[~train].min(axis=1).sum())
    owner = squares[train].argmin(axis=1)
    means = np.array([x[train][owner == j].mean(axis=0) for j in range(5)])
    assert ((means - centres) ** 2).sum(axis=1).max() < 0.01  # each centre is the mean of its rows


@pytest.fixture(scope="module")
def planted(spark, tmp_path_factory):
    """Made-up wines: quality 3, 5 or 8 shows in a feature of its own; others are noise."""
    rng = np.random.default_rng(8)
    lines = [(0, "a.csv", 1, ";".join([*WINE_FEATURES, "quality"]))]
    for i in range(1, 301):
        quality = (3, 5, 8)[i % 3]
        cells = np.round(rng.normal(size=11) * 0.1, 3)
        cells[i % 3] += 5
        lines.append((i, "a.csv", i + 1, ";".join(f"{v:.3f}" for v in np.abs(cells)) + f";{quality}"))
    folder = str(tmp_path_factory.mktemp("planted"))
    spark.createDataFrame(lines, "line_id long, file_name string, line_no int, line string").write.parquet(f"{folder}/wine_lines.parquet")
    return folder


def test_each_planted_class_is_told_from_the_rest(spark, planted):
    rows = models.multiclass_ovr(spark, planted).collect()
    assert len(rows) > 30 and {r["label"] for r in rows} == {3.0, 5.0, 8.0}
    assert all(r["prediction"] == r["label"] and r["margin"] > 0 for r in rows)


def test_sparse_hinge_weights_point_to_the_planted_feature(spark, planted):
    weights = {r["feature_idx"]: r["weight"] for r in models.sgd_hinge_l1(spark, planted).collect()}
    s = Sides(inputs.wine_prepared(spark, planted))
    margin = s.x @ [weights[j] for j in range(11)] + weights[-1]
    assert ((margin > 0) == s.y).all()
    assert weights[2] > 10 * max(abs(weights[j]) for j in range(3, 11))
