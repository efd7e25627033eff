"""Scalers, column statistics and converged logistic fits against NumPy on collected rows."""

import numpy as np
import pytest

from fathom.operators import linear
from fathom.plans import inputs, preparation


def _arrays(df, col="features"):
    return np.array([r[col] for r in df.select(col).collect()], dtype=float)


def test_column_stats_match_dense_numpy(spark, data_dir):
    root = str(data_dir / "sf0.01")
    rows = inputs.sparse(spark, root).collect()
    dense = np.zeros((len(rows), 120))
    for i, r in enumerate(rows):
        for j, v in zip(r["indices"], r["values"]):
            dense[i, j] = v
    got = {r["feature_idx"]: r for r in preparation.column_stats(spark, root).collect()}
    assert sorted(got) == list(range(120))
    for j in range(120):
        assert got[j]["mean"] == pytest.approx(dense[:, j].mean(), abs=1e-12)
        assert got[j]["variance"] == pytest.approx(dense[:, j].var(ddof=1), rel=1e-9, abs=1e-12)
        assert got[j]["num_nonzeros"] == int((dense[:, j] != 0).sum())


def test_scalers_use_training_statistics_only(spark, data_dir):
    root = str(data_dir / "sf0.01")
    prep = inputs.wine_prepared(spark, root)
    raw = inputs.split_rows(inputs.wine(spark, root).select("line_id", "features"))
    train_raw = _arrays(raw.where("split = 'train'"))
    mean, std = train_raw.mean(axis=0), train_raw.std(axis=0)
    std[std == 0] = 1.0
    np.testing.assert_allclose(prep.scaler.shift, mean, rtol=1e-12)
    np.testing.assert_allclose(1 / prep.scaler.factor, std, rtol=1e-10)

    conv = inputs.conversion_prepared(spark, root)
    from fathom.sources.datasets import conversion_rows
    from fathom.session import read_table

    conv_raw = inputs.split_rows(conversion_rows(read_table(spark, root, "conversion_lines")))
    s = _arrays(conv_raw.where("split = 'train'")).std(axis=0, ddof=1)
    want = np.where(s > 0, 1 / np.where(s > 0, s, 1), 0.0)
    np.testing.assert_allclose(conv.scaler.factor, want, rtol=1e-10)


@pytest.mark.parametrize("reg_kind,l1", [("inverse", True), ("inverse", False), ("alpha", True), ("alpha", False)])
def test_logistic_with_intercept_meets_optimality(spark, data_dir, reg_kind, l1):
    prep = inputs.wine_prepared(spark, str(data_dir / "sf0.01"))
    rows = prep.train.select("features", "label").collect()
    x = np.array([r[0] for r in rows])
    y = np.array([r[1] for r in rows])
    reg = 1.0 / len(y) if reg_kind == "inverse" else 1e-4
    fit = linear.logistic(prep.train, prep.d, reg=reg, l1=l1, intercept=True)
    p = 1 / (1 + np.exp(-(x @ fit.weights + fit.intercept)))
    grad = x.T @ (p - y) / len(y)
    assert abs((p - y).mean()) < 1e-6
    for g, w in zip(grad, fit.weights):
        if not l1:
            assert abs(g + reg * w) < 1e-6
        elif abs(w) > 1e-8:
            assert abs(g + reg * np.sign(w)) < 1e-6
        else:
            assert abs(g) <= reg + 1e-6
