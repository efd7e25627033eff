"""k-means on planted clusters, and the held-out cost against a brute-force sum."""

import numpy as np

from fathom.operators import cluster, scale


def test_kmeans_recovers_planted_centres_and_cost(spark):
    rng = np.random.default_rng(3)
    planted = np.array([[0.0, 0.0, 5.0], [5.0, 0.0, 0.0], [0.0, 5.0, 0.0]])
    # Made-up points: tight blobs around three planted centres, plus one zero vector.
    pts = np.vstack([c + rng.normal(scale=0.05, size=(40, 3)) for c in planted] + [np.zeros((1, 3))])
    df = spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(pts)], "line_id long, features array<double>")
    centres = cluster.fit_kmeans(df.where("line_id < 120"), k=3)
    for c in planted:
        assert np.min(np.linalg.norm(centres - c, axis=1)) < 0.1
    cost = cluster.kmeans_cost(df, centres).first()
    brute = sum(np.min(((centres - p) ** 2).sum(axis=1)) for p in pts)
    assert cost["n"] == len(pts)
    assert abs(cost["cost"] - brute) < 1e-9 * max(1.0, brute)


def test_l2_normalisation_keeps_zero_vectors(spark):
    df = spark.createDataFrame([(1, [3.0, 4.0]), (2, [0.0, 0.0]), (3, [])], "line_id long, values array<double>")
    got = {r["line_id"]: list(r["values"]) for r in scale.normalize_l2(df).collect()}
    assert got == {1: [0.6, 0.8], 2: [0.0, 0.0], 3: []}
