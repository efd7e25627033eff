"""Fits that share or save passes: grid search, wide principal components, k-means summaries."""

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
from pyspark.sql import functions as F

from fathom.functions.keys import seeded_unit
from fathom.operators import cluster
from fathom.operators.kmeans_summary import fit_kmeans_once, summarise
from fathom.operators.pca import fit_pca
from fathom.operators.wide_pca import fit_wide_pca, project_wide
from fathom.plans import inputs, jobs
from fathom.sources.libsvm import dense_features


def test_grid_search_scores_like_the_cross_validator(spark, data_dir):
    root = str(data_dir / "sf0.01")
    got = {(r["num_features"], r["reg_param"]): r for r in jobs.text_cv_grid_search(spark, root).collect()}
    docs = jobs._documents(spark, root).withColumn("fold", F.when(seeded_unit(F.col("id"), 11) < 0.5, 0).otherwise(1))
    pipeline, tf, lr = jobs._text_pipeline(max_iter=300)
    grid = ParamGridBuilder().addGrid(tf.numFeatures, [25, 50]).addGrid(lr.regParam, [0.1, 0.01]).build()
    judge = BinaryClassificationEvaluator(labelCol="label")
    model = CrossValidator(estimator=pipeline, estimatorParamMaps=grid, evaluator=judge, numFolds=2, foldCol="fold").fit(docs)
    assert len(got) == len(grid)
    for point, auc in zip(grid, model.avgMetrics):
        assert abs(got[point[tf.numFeatures], point[lr.regParam]]["mean_auc"] - auc) < 1e-3
    (best,) = [r for r in got.values() if r["best"]]
    assert best["mean_auc"] == max(r["mean_auc"] for r in got.values())
    refit = pipeline.copy({tf.numFeatures: best["num_features"], lr.regParam: best["reg_param"]}).fit(docs).transform(docs)
    wrong = refit.agg(F.avg((F.col("prediction") != F.col("label")).cast("double"))).first()[0]
    assert abs(best["train_error"] - wrong) < 0.01


def test_models_of_a_shared_fit_equal_separate_ones(spark):
    # Made-up rows: two informative features, one constant, one far from zero.
    rng = np.random.default_rng(5)
    x = np.column_stack([rng.normal(size=300), rng.normal(size=300) * 3, np.full(300, 2.0), 1e4 + rng.normal(size=300)])
    y = (x[:, 0] - x[:, 1] / 3 + rng.normal(size=300) > 0).astype(float)
    rows = spark.createDataFrame([(x[i].tolist(), float(y[i]), i % 3) for i in range(300)], "x array<double>, y double, fold int")
    tasks = [jobs.LogisticTask("x", 0.01, 2), jobs.LogisticTask("x", 0.2, None)]
    for task, model in zip(tasks, jobs.fit_logistic_together(rows, tasks, {"x": 4})):
        mine = rows if task.without is None else rows.where(F.col("fold") != task.without)
        vectors = mine.select(array_to_vector("x").alias("v"), "y")
        exact = LogisticRegression(featuresCol="v", labelCol="y", regParam=task.reg, maxIter=500, tol=1e-14).fit(vectors)
        np.testing.assert_allclose(model.weights, exact.coefficients.toArray(), atol=1e-5)
        assert model.weights[2] == 0.0 and model.info["converged"]


def test_wide_components_match_the_exact_fit(spark, data_dir):
    rows = inputs.sparse(spark, str(data_dir / "sf0.01"))
    exact = fit_pca(rows.withColumn("features", dense_features(inputs.SPARSE_D)), inputs.SPARSE_D, 4)
    found = fit_wide_pca(rows, inputs.SPARSE_D, 4, spare=60, tol=1e-12, max_passes=200)
    np.testing.assert_allclose(found.eigenvalues, exact.eigenvalues, rtol=1e-6)
    np.testing.assert_allclose(found.components, exact.components, atol=1e-3)


def test_components_of_a_hundred_thousand_features(spark):
    # Made-up rows of two groups with words of their own, plus noise, an empty and a null row.
    rng = np.random.default_rng(1)
    d, data = 100_000, [(200, [], []), (201, None, None)]
    for i in range(200):
        own = [99_990, 99_991] if i % 2 else [10, 11]
        data.append((i, own + rng.integers(0, d, 5).tolist(), [3.0, 3.0] + [0.1] * 5))
    rows = spark.createDataFrame(data, "id long, indices array<int>, values array<double>")
    dense = np.zeros((202, d))
    for i, indices, values in data:
        np.add.at(dense[i], indices or [], values or [])
    centred = dense - dense.mean(axis=0)
    want = np.linalg.eigvalsh(centred @ centred.T / 201)[::-1][:2]
    found = fit_wide_pca(rows, d, 2)
    np.testing.assert_allclose(found.eigenvalues, want, rtol=1e-4)
    got = {r["id"]: r["coordinates"] for r in project_wide(rows, "id", found).collect()}
    assert len(got) == 202 and got[200] == got[201] == [0.0, 0.0]
    for i in range(200):
        np.testing.assert_allclose(got[i], dense[i] @ found.components.T, atol=1e-9)
    assert len({got[i][0] > 0 for i in range(0, 200, 2)}) == 1


def test_documents_of_one_language_lie_close_together(spark, data_dir):
    root = str(data_dir / "sf0.001")
    found = jobs.document_components(spark, root).collect()
    langs = {r["doc_id"]: r["lang"] for r in spark.read.parquet(f"{root}/documents.parquet").collect()}
    assert len(found) == len(langs)
    rows = [r for r in found if any(r["coordinates"])]
    points = np.array([r["coordinates"] for r in rows])
    points /= np.linalg.norm(points, axis=1)[:, None]
    alike = points @ points.T
    np.fill_diagonal(alike, -2)
    same = [langs[rows[i]["doc_id"]] == langs[rows[j]["doc_id"]] for i, j in enumerate(alike.argmax(axis=1))]
    assert np.mean(same) > 0.9


def test_k_means_of_a_summary_costs_little_more(spark):
    # Made-up points: five overlapping groups of very different size.
    rng = np.random.default_rng(2)
    middles = rng.normal(scale=3, size=(5, 6))
    points = np.vstack([m + rng.normal(size=(n, 6)) for m, n in zip(middles, (9000, 6000, 3000, 1500, 500))])
    rows = spark.createDataFrame([(p.tolist(),) for p in points], "features array<double>").repartition(6)
    full = cluster.kmeans_cost(rows, cluster.fit_kmeans(rows)).first()["cost"]
    once = cluster.kmeans_cost(rows, fit_kmeans_once(rows, size=1000)).first()["cost"]
    assert once <= 1.02 * full


def test_summaries_keep_weight_and_cost():
    rng = np.random.default_rng(4)
    points = rng.normal(size=(20_000, 3))
    kept, weights = summarise(points, np.ones(20_000), 2000, 5, rng)
    assert len(kept) <= 2000 and abs(weights.sum() - 20_000) < 1e-6
    for centre in (np.zeros(3), np.array([1.0, -2.0, 0.5])):
        exact = ((points - centre) ** 2).sum()
        assert abs(weights @ ((kept - centre) ** 2).sum(axis=1) - exact) < 0.1 * exact


def test_k_means_of_few_and_no_rows(spark):
    same = spark.createDataFrame([([1.0, 2.0],)] * 3, "features array<double>")
    assert fit_kmeans_once(same).tolist() == [[1.0, 2.0]] * 5
    assert fit_kmeans_once(same.limit(0)).shape == (0, 0)
