"""Metric goldens: hand-checked small cases and confusion matrices expanded into rows."""

import pytest

from fathom.operators import metrics


def _scored(spark, rows, task):
    data = [("r", i, task, label, score, pred) for i, (label, score, pred) in enumerate(rows)]
    return spark.createDataFrame(data, "run_id string, row_id long, task string, label double, score double, prediction double")


def test_auc_counts_ties_as_half(spark):
    rows = [(1.0, 0.9, 1.0), (1.0, 0.8, 1.0), (0.0, 0.8, 1.0), (0.0, 0.3, 0.0), (1.0, 0.1, 0.0)]
    auc = metrics.roc_auc(_scored(spark, rows, "binary")).first()["auc"]
    assert auc == pytest.approx(0.583333, abs=1e-6)
    binned = metrics.roc_auc_binned(_scored(spark, rows, "binary")).first()["auc_approx"]
    assert binned == pytest.approx(auc, abs=0.005)


def test_auc_is_null_without_both_classes(spark):
    rows = [(1.0, 0.9, 1.0), (1.0, 0.2, 0.0)]
    assert metrics.roc_auc(_scored(spark, rows, "binary")).first()["auc"] is None


# Published confusion counts (tn, fp, fn, tp) with the accuracy and the two-decimal report.
GOLDENS = [
    (1465, 77, 305, 113, 0.805102040816, (0.59, 0.27, 0.37), (0.78, 0.81, 0.78)),
    (1455, 94, 298, 113, 0.8, (0.55, 0.27, 0.37), (0.77, 0.80, 0.77)),
    (1504, 28, 367, 61, 0.798469387755, (0.69, 0.14, 0.24), (0.78, 0.80, 0.74)),
    (1412, 147, 245, 156, 0.8, (0.51, 0.39, 0.44), (0.78, 0.80, 0.79)),
    (1491, 43, 324, 102, 0.812755102041, (0.70, 0.24, 0.36), (0.80, 0.81, 0.77)),
    (1468, 64, 319, 109, 0.804591836735, (0.63, 0.25, 0.36), (0.78, 0.80, 0.77)),
]
