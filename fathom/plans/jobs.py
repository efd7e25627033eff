"""End-to-end jobs: load -> split -> scale -> (project) -> fit -> score -> report.

Every job returns its report as a DataFrame and writes it as a table below the checkpoint
root. Held-out metrics are computed by one aggregate over the scored test rows.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.feature import HashingTF, Tokenizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fathom.operators import cluster, gradient, linear, metrics, scale, split
from fathom.operators.kmeans_summary import fit_kmeans_once
from fathom.operators.logistic_grid import LogisticTask, fit_logistic_together
from fathom.operators.pca import fit_pca
from fathom.operators.prepare import assemble_features, binarize_label
from fathom.operators.scale import fit_unit_std
from fathom.operators.wide_pca import fit_wide_pca, project_wide
from fathom.plans import inputs, models
from fathom.session import read_table, scratch_dir
from fathom.sources.datasets import conversion_typed, song_typed, wine_rows, wine_typed
from fathom.functions.keys import seeded_unit
from fathom.sources.libsvm import dense_features

RIDGE_ALPHA = 0.5
PCA_CLASSIFICATION_KS = (25, 50)
PCA_REGRESSION_KS = (10, 25, 50)


def _write(spark: SparkSession, report: DataFrame, name: str) -> DataFrame:
    out = scratch_dir(spark, name)
    report.write.parquet(out)
    return spark.read.parquet(out)


def _metric_rows(spark: SparkSession, values: dict[str, float | None]) -> DataFrame:
    rows = [(k, None if v is None else float(v)) for k, v in values.items()]
    return spark.createDataFrame(rows, "metric string, value double")




def _scored_binary(test: DataFrame, margin: Column) -> DataFrame:
    return test.select(
        F.lit("job").alias("run_id"),
        F.col("line_id").alias("row_id"),
        F.lit("binary").alias("task"),
        F.col("label"),
        margin.alias("score"),
        F.when(margin > 0, 1.0).otherwise(0.0).alias("prediction"),
    )


def _auc(scored: DataFrame) -> float | None:
    row = metrics.roc_auc(scored).first()
    return None if row is None else row["auc"]


def wine_classification_job(spark: SparkSession, root: str) -> DataFrame:
    """Good-wine classifier: L1 logistic regression (C = 1) on z-scored features.

    Report rows: the confusion counts (``tn``, ``fp``, ``fn``, ``tp``), accuracy, per-class
    precision/recall/F1 and the held-out AUC, as ``(metric, value)``.
    """
    prep = inputs.wine_prepared(spark, root)
    n_train = prep.train.count()
    model = linear.logistic(prep.train, prep.d, reg=1.0 / max(n_train, 1), l1=True, intercept=True)
    scored = _scored_binary(prep.test, model.margin()).cache()
    conf = {(r["label"], r["prediction"]): r["n"] for r in metrics.confusion_matrix(scored).collect()}
    tn, fp = conf.get((0.0, 0.0), 0), conf.get((0.0, 1.0), 0)
    fn, tp = conf.get((1.0, 0.0), 0), conf.get((1.0, 1.0), 0)
    values: dict[str, float | None] = {"n_train": n_train, "n_test": tn + fp + fn + tp,
                                       "tn": tn, "fp": fp, "fn": fn, "tp": tp}
    values["accuracy"] = (tn + tp) / max(tn + fp + fn + tp, 1)
    for r in metrics.classification_report(metrics.confusion_matrix(scored)).collect():
        tag = "weighted" if r["class"] is None else f"class_{int(r['class'])}"
        for m in ("precision", "recall", "f1"):
            values[f"{m}_{tag}"] = r[m]
    values["auc"] = _auc(scored)
    scored.unpersist()
    return _write(spark, _metric_rows(spark, values), "wine_classification")


def _error_and_r2(test: DataFrame, pred: Column) -> dict[str, float | None]:
    resid = F.col("label") - pred
    row = test.agg(F.count(F.lit(1)).alias("n"), F.avg(resid * resid).alias("mse"), metrics.variance_of_label().alias("var_label")).first()
    return {
        "n_test": row["n"],
        "rmse": None if row["mse"] is None else row["mse"] ** 0.5,
        "r2": None if not row["var_label"] else 1 - row["mse"] / row["var_label"],
    }


def wine_regression_job(spark: SparkSession, root: str) -> DataFrame:
    """Ridge (alpha 0.5 on the sum of squares) of quality; held-out RMSE and R2."""
    typed = wine_typed(read_table(spark, root, "wine_lines"))
    prep = inputs.wine_prepared(spark, root, target="quality")
    model = linear.least_squares(prep.train, prep.d, l2=RIDGE_ALPHA)
    values = {"n_train": model.info["n"], **_error_and_r2(prep.test, model.margin())}
    _write(spark, typed.where(F.col("reason").isNotNull()).select("line_id", "reason"), "wine_quarantine")
    return _write(spark, _metric_rows(spark, values), "wine_regression")


def conversion_svm_job(spark: SparkSession, root: str) -> DataFrame:
    """Hinge-L1 SVM by 100 gradient steps on unit-deviation features; held-out AUC and accuracy."""
    typed = conversion_typed(read_table(spark, root, "conversion_lines"))
    prep = inputs.conversion_prepared(spark, root)
    model = models.gd_fit(prep, models.SVM_L1)
    scored = _scored_binary(prep.test, model.margin()).cache()
    acc = scored.agg(F.count(F.lit(1)).alias("n"), F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("a")).first()
    values = {"n_test": acc["n"], "auc": _auc(scored), "accuracy": acc["a"]}
    scored.unpersist()
    _write(spark, typed.where(F.col("reason").isNotNull()).select("line_id", "reason"), "conversion_quarantine")
    return _write(spark, _metric_rows(spark, values), "conversion_svm")


def _regression_metrics(test: DataFrame, pred: Column) -> dict[str, float | None]:
    resid = F.col("label") - pred
    row = test.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(resid * resid).alias("mse"),
        F.avg(pred).alias("mean_prediction"),
        F.var_pop(pred).alias("var_prediction"),
        F.var_pop(resid).alias("var_residual"),
        metrics.variance_of_label().alias("var_label"),
    ).first()
    ev = None if not row["var_label"] else 1 - row["var_residual"] / row["var_label"]
    return {
        "n_test": row["n"],
        "mse": row["mse"],
        "rmse": None if row["mse"] is None else row["mse"] ** 0.5,
        "mean_prediction": row["mean_prediction"],
        "var_prediction": row["var_prediction"],
        "ev_ratio": ev,
    }


def song_year_lasso_job(spark: SparkSession, root: str) -> DataFrame:
    """Lasso of the year by 100 gradient steps (step 1e-4, L1 0.01); held-out error statistics."""
    typed = song_typed(read_table(spark, root, "song_lines"))
    prep = inputs.song_prepared(spark, root)
    model = models.gd_fit(prep, models.LASSO_GD)
    values = _regression_metrics(prep.test, model.margin())
    _write(spark, typed.where(F.col("reason").isNotNull()).select("line_id", "reason"), "song_quarantine")
    return _write(spark, _metric_rows(spark, values), "song_year_lasso")


def song_pca_regression_job(spark: SparkSession, root: str) -> DataFrame:
    """Per k in (10, 25, 50): project scaled song rows on k components, fit L1 least squares
    by gradient descent (step 1e-5, L1 0.01), report held-out metrics: ``(k, metric, value)``.

    The covariance is computed once; smaller k reuse the leading components of the largest.
    """
    prep = inputs.song_prepared(spark, root)
    pcs = fit_pca(prep.train, prep.d, max(PCA_REGRESSION_KS))
    rows = []
    for k in PCA_REGRESSION_KS:
        projected = pcs.top(k).project(prep.rows)
        est = gradient.GradientDescent(loss="squared", penalty="l1", reg=0.01, step=1e-5, iterations=100)
        model = est.fit(projected.where(F.col("split") == "train"), k)
        values = _regression_metrics(projected.where(F.col("split") == "test"), model.margin())
        rows += [(k, m, None if v is None else float(v)) for m, v in values.items()]
    return _write(spark, spark.createDataFrame(rows, "k int, metric string, value double"), "song_pca_regression")


def conversion_pca_classification_job(spark: SparkSession, root: str) -> DataFrame:
    """Per k in (25, 50): project scaled conversion rows, then fit hinge-L1 and hinge-L2 SVMs by
    gradient descent (reported by held-out AUC) and L1 logistic regression (held-out accuracy,
    precision and recall of class 1). Rows ``(k, model, metric, value)``."""
    prep = inputs.conversion_prepared(spark, root)
    pcs = fit_pca(prep.train, prep.d, max(PCA_CLASSIFICATION_KS))
    out = []
    for k in PCA_CLASSIFICATION_KS:
        projected = pcs.top(k).project(prep.rows).cache()
        train = projected.where(F.col("split") == "train")
        test = projected.where(F.col("split") == "test")
        presets = (("svm_l1", models.SVM_L1), ("svm_l2", models.SVM_L2))
        ests = [gradient.GradientDescent(loss=lo, penalty=pe, reg=re, step=st) for _, (lo, pe, re, st) in presets]
        for (name, _), m in zip(presets, gradient.fit_together(ests, train, k)):
            out.append((k, name, "auc", _auc(_scored_binary(test, m.margin()))))
        lr = linear.logistic(train, k, reg=0.01, l1=True, intercept=False)
        scored = _scored_binary(test, lr.margin())
        conf = metrics.confusion_matrix(scored)
        acc = metrics.accuracy(conf).first()
        out.append((k, "logreg_l1", "accuracy", None if acc is None else acc["accuracy"]))
        for r in metrics.precision_recall_by_label(conf).where(F.col("class") == 1.0).collect():
            out += [(k, "logreg_l1", "precision_1", r["precision"]), (k, "logreg_l1", "recall_1", r["recall"])]
        projected.unpersist()
    rows = [(k, mname, metric, None if v is None else float(v)) for k, mname, metric, v in out]
    report = spark.createDataFrame(rows, "k int, model string, metric string, value double")
    return _write(spark, report, "conversion_pca_classification")


def kfold_cross_val_scores(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """5 shuffled folds (seed 33) of the good-wine rows; per fold, z-score and an L2 hinge
    classifier (alpha 1e-4) are refitted on the other folds and scored on it: ``(fold, n, accuracy)``.

    The k fold models are fitted together: each pass over the rows folds every model's
    gradient and Hessian, each with its own training rows and its own fitted scaling.
    """
    # Lines compress so well that few tasks read even a large table; they are stored in more parts before they are parsed.
    lines = read_table(spark, root, "wine_lines").repartition("line_id").persist()
    rows = binarize_label(wine_rows(lines), inputs.GOOD_WINE_THRESHOLD).select("line_id", "label", "features").persist()
    folded = split.kfold_assign(rows, "line_id", k=k).cache()
    rows.unpersist()
    lines.unpersist()
    scalers = [scale.fit_zscore(folded.where(F.col("fold") != f), inputs.WINE_D) for f in range(k)]
    tasks = [linear.HingeTask(positive=1.0, group=f, shift=sc.shift, factor=sc.factor) for f, sc in enumerate(scalers)]
    pass_rows = folded.select(F.col("features").alias("x"), F.col("label").alias("y"), F.col("fold").alias("g"))
    fitted = linear.hinge_l2_many(pass_rows, inputs.WINE_D, models.SGD_ALPHA, tasks)
    out = []
    for fold, (scaler, model) in enumerate(zip(scalers, fitted)):
        test = scaler.transform(folded.where(F.col("fold") == fold))
        hit = (F.when(model.margin() > 0, 1.0).otherwise(0.0) == F.col("label")).cast("double")
        r = test.agg(F.count(F.lit(1)).alias("n"), F.avg(hit).alias("accuracy")).first()
        out.append((fold, int(r["n"]), r["accuracy"]))
    folded.unpersist()
    return _write(spark, spark.createDataFrame(out, "fold int, n bigint, accuracy double"), "kfold_scores")


# ---------------------------------------------------------------- clustering


def _normalised_sparse(spark: SparkSession, root: str) -> DataFrame:
    rows = inputs.sparse(spark, root).withColumn("features", dense_features(inputs.SPARSE_D))
    return scale.normalize_l2(rows, "features")


def kmeans_fit(spark: SparkSession, root: str) -> DataFrame:
    """5-means (30 iterations, seed 42) of the L2-normalised sparse vectors: ``(cluster, feature_idx, value)``."""
    centres = cluster.fit_kmeans(_normalised_sparse(spark, root))
    return cluster.centres_table(spark, centres)


def kmeans_cost(spark: SparkSession, root: str) -> DataFrame:
    """Fit on train rows (seed-11 split), report held-out ``(n, cost)``."""
    rows = inputs.split_rows(_normalised_sparse(spark, root))
    centres = cluster.fit_kmeans(rows.where(F.col("split") == "train"))
    return cluster.kmeans_cost(rows.where(F.col("split") == "test"), centres)


def kmeans_one_read(spark: SparkSession, root: str) -> DataFrame:
    """Like ``kmeans_cost``, with centres from a weighted summary that takes one read of the train rows."""
    rows = inputs.split_rows(_normalised_sparse(spark, root))
    centres = fit_kmeans_once(rows.where(F.col("split") == "train"))
    return cluster.kmeans_cost(rows.where(F.col("split") == "test"), centres)


def kmeans_clustering_job(spark: SparkSession, root: str) -> DataFrame:
    """Profile, scale (train deviation), split, normalise, 5-means on train, held-out cost.

    Rows ``(kind, cluster, feature_idx, value)``: kind is ``profile_mean``, ``profile_variance``,
    ``profile_nonzeros`` (per feature), ``centre`` (per cluster and feature), or one of
    ``n_train``, ``n_test``, ``heldout_cost``.
    """
    from fathom.plans.preparation import column_stats

    profile = column_stats(spark, root)
    rows = inputs.split_rows(inputs.sparse(spark, root).withColumn("features", dense_features(inputs.SPARSE_D)))
    scaler = fit_unit_std(rows.where(F.col("split") == "train"), inputs.SPARSE_D)
    rows = scale.normalize_l2(scaler.transform(rows), "features").cache()
    train = rows.where(F.col("split") == "train")
    test = rows.where(F.col("split") == "test")
    centres = cluster.fit_kmeans(train)
    cost = cluster.kmeans_cost(test, centres).first()
    n_train = train.count()
    rows.unpersist()
    schema = "kind string, cluster int, feature_idx int, value double"
    prof = profile.select(
        F.stack(F.lit(3), F.lit("profile_mean"), F.col("mean"), F.lit("profile_variance"), F.col("variance"),
                F.lit("profile_nonzeros"), F.col("num_nonzeros").cast("double")).alias("kind", "value"),
        F.lit(None).cast("int").alias("cluster"), "feature_idx",
    ).select("kind", "cluster", "feature_idx", "value")
    centre_rows = cluster.centres_table(spark, centres).select(
        F.lit("centre").alias("kind"), "cluster", "feature_idx", "value"
    )
    scalars = spark.createDataFrame(
        [("n_train", None, None, float(n_train)), ("n_test", None, None, float(cost["n"])),
         ("heldout_cost", None, None, None if cost["cost"] is None else float(cost["cost"]))], schema
    )
    return _write(spark, prof.unionByName(centre_rows).unionByName(scalars), "kmeans_clustering")


# ---------------------------------------------------------------- typed tables

PRICE_FEATURES = ["l_quantity", "l_discount", "l_tax", "p_size", "p_retailprice"]


def line_price_regression_job(spark: SparkSession, root: str) -> DataFrame:
    """Least squares of an order line's price on columns of the line and its part.

    Reports the weights in each column's own units, and the held-out RMSE and R2.
    """
    part = read_table(spark, root, "part").withColumnRenamed("p_partkey", "l_partkey")
    lines = read_table(spark, root, "lineitem").join(part, "l_partkey")
    rows = assemble_features(lines, "l_extendedprice", PRICE_FEATURES, ["l_orderkey"])
    rows = split.random_split(rows, "l_orderkey").cache()
    train, test = rows.where("split = 'train'"), rows.where("split = 'test'")
    d = len(PRICE_FEATURES)
    scaler = scale.fit_zscore(train, d)
    model = linear.least_squares(scaler.transform(train), d)
    weights = model.weights * scaler.factor
    intercept = model.intercept - float(weights @ scaler.shift)
    predicted = F.lit(intercept)
    for j, w in enumerate(weights):
        predicted = predicted + F.get("features", j) * F.lit(float(w))
    values = {"n_train": model.info["n"], "intercept": intercept, **dict(zip(PRICE_FEATURES, weights)), **_error_and_r2(test, predicted)}
    rows.unpersist()
    return _write(spark, _metric_rows(spark, values), "line_price_regression")


# ---------------------------------------------------------------- text classification


def document_quality_job(spark: SparkSession, root: str) -> DataFrame:
    """How well a logistic model on hashed words ranks held-out documents by their quality label.

    The fitted pipeline is saved with its text preparation below the scratch folder.
    """
    labels = read_table(spark, root, "labels").where("quality IN (0, 1)").select("doc_id", F.col("quality").cast("double").alias("label"))
    docs = read_table(spark, root, "documents").where("text IS NOT NULL").select("doc_id", "text")
    pipeline, _, _ = _text_pipeline(num_features=50, reg=0.01, max_iter=500)
    hashed = PipelineModel(stages=pipeline.getStages()[:2]).transform(docs).select("doc_id", "tf")
    # Only the hashed counts are joined and cached, not the texts.
    rows = split.random_split(hashed.join(labels, "doc_id"), "doc_id").cache()
    fitted = pipeline.getStages()[2].fit(rows.where("split = 'train'"))
    PipelineModel(stages=[*pipeline.getStages()[:2], fitted]).write().save(scratch_dir(spark, "document_quality_model"))
    margin = vector_to_array("rawPrediction")[1]
    scored = _scored_binary(fitted.transform(rows.where("split = 'test'")).withColumnRenamed("doc_id", "line_id").drop("prediction"), margin).cache()
    counts = scored.agg(F.count("*").alias("n"), F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("accuracy")).first()
    values = {"n_train": rows.where("split = 'train'").count(), "n_test": counts["n"], "auc": _auc(scored), "accuracy": counts["accuracy"]}
    scored.unpersist()
    rows.unpersist()
    return _write(spark, _metric_rows(spark, values), "document_quality")


def _documents(spark: SparkSession, root: str) -> DataFrame:
    """Conversion rows as documents: id, text (raw feature cells joined by spaces), label."""
    typed = conversion_typed(read_table(spark, root, "conversion_lines"))
    return typed.where(F.col("reason").isNull()).select(
        F.col("line_id").alias("id"), F.col("raw_text").alias("text"), "label"
    )


def _text_pipeline(num_features: int = 25, reg: float = 0.01, max_iter: int = 10):
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression

    tok = Tokenizer(inputCol="text", outputCol="words")
    tf = HashingTF(inputCol="words", outputCol="tf", numFeatures=num_features)
    lr = LogisticRegression(featuresCol="tf", labelCol="label", maxIter=max_iter, regParam=reg)
    return Pipeline(stages=[tok, tf, lr]), tf, lr


def text_logreg_fit(spark: SparkSession, root: str) -> DataFrame:
    """Tokenise -> hash into 25 buckets -> L2 logistic regression (10 iterations, reg 0.01).

    Returns the fitted coefficients ``(feature_idx, weight)`` with the intercept at -1.
    """
    pipeline, _, _ = _text_pipeline()
    model = pipeline.fit(_documents(spark, root)).stages[-1]
    rows = [(j, float(w)) for j, w in enumerate(model.coefficients.toArray())] + [(-1, float(model.intercept))]
    return spark.createDataFrame(rows, "feature_idx int, weight double")


GRID_BUCKETS = (25, 50)
GRID_REGS = (0.1, 0.01)


def text_cv_grid_search(spark: SparkSession, root: str) -> DataFrame:
    """2-fold cross-validated AUC over buckets {25, 50} x reg {0.1, 0.01}; refit the best on all rows.

    Models of all grid points and folds, and the refits, are fitted together: each pass over the
    hashed documents serves all of them. Folds come from the seeded key hash (u(11) < 0.5), so
    they do not depend on partitioning. Rows ``(num_features, reg_param, mean_auc, best, train_error)``;
    ``train_error`` (share of training rows misclassified by the refitted model) is set on the best row.
    """
    docs = _documents(spark, root).withColumn("fold", F.when(seeded_unit(F.col("id"), 11) < 0.5, 0).otherwise(1))
    rows = Tokenizer(inputCol="text", outputCol="words").transform(docs)
    for n in GRID_BUCKETS:
        rows = HashingTF(inputCol="words", outputCol=f"tf{n}", numFeatures=n).transform(rows)
        rows = rows.withColumn(f"tf{n}", vector_to_array(f"tf{n}"))
    widths = {f"tf{n}": n for n in GRID_BUCKETS}
    points = [(n, reg) for n in GRID_BUCKETS for reg in GRID_REGS]
    tasks = [LogisticTask(f"tf{n}", reg, without) for n, reg in points for without in (0, 1, None)]
    rows = rows.select("id", F.col("label").alias("y"), "fold", *widths).persist()
    try:
        fitted = dict(zip(tasks, fit_logistic_together(rows, tasks, widths)))
        held_out = [
            F.struct(F.concat(F.lit(f"{i}-"), F.col("fold")).alias("run_id"),
                     F.when(F.col("fold") == 0, fitted[LogisticTask(f"tf{n}", reg, 0)].margin(f"tf{n}"))
                     .otherwise(fitted[LogisticTask(f"tf{n}", reg, 1)].margin(f"tf{n}")).alias("score"))
            for i, (n, reg) in enumerate(points)
        ]
        scored = rows.select(F.col("id").alias("row_id"), F.lit("binary").alias("task"), F.col("y").alias("label"), F.inline(F.array(*held_out)))
        aucs = {r["run_id"]: r["auc"] for r in metrics.roc_auc(scored.withColumn("prediction", F.lit(0.0))).collect()}
        means = [None if None in (pair := [aucs.get(f"{i}-{fold}") for fold in (0, 1)]) else sum(pair) / 2 for i in range(len(points))]
        best = max(range(len(points)), key=lambda i: -1.0 if means[i] is None else means[i])
        n, reg = points[best]
        wrong = fitted[LogisticTask(f"tf{n}", reg, None)].predict_class(f"tf{n}") != F.col("y")
        error = rows.agg(F.avg(wrong.cast("double"))).first()[0]
    finally:
        rows.unpersist()
    report = [(n, reg, means[i], i == best, error if i == best else None) for i, (n, reg) in enumerate(points)]
    return spark.createDataFrame(report, "num_features int, reg_param double, mean_auc double, best boolean, train_error double")


WORD_BUCKETS = 2**17


def document_components(spark: SparkSession, root: str, k: int = 8) -> DataFrame:
    """Each document's coordinates along the ``k`` main axes of word use: ``(doc_id, coordinates)``.

    Words are lower-cased, hashed into 2^17 features and counted as shares of their document.
    Documents with similar words lie close together. A null or empty text has coordinates of 0.
    """
    words = F.filter(F.split(F.lower(F.coalesce("text", F.lit(""))), r"\s+"), lambda w: w != "")
    rows = read_table(spark, root, "documents").select(
        "doc_id", F.transform(words, lambda w: F.pmod(F.hash(w), F.lit(WORD_BUCKETS))).alias("indices"))
    share = 1.0 / F.greatest(F.size("indices"), F.lit(1))
    rows = rows.withColumn("values", F.transform("indices", lambda _: share)).persist()
    try:
        pcs = fit_wide_pca(rows, WORD_BUCKETS, k, tol=1e-4)
    finally:
        rows.unpersist()
    return project_wide(rows, "doc_id", pcs)
