"""Model-fitting jobs: gradient-descent presets, exact linear fits, scoring and persistence.

Every fit returns its coefficients as ``(feature_idx, weight)``; an unpenalised intercept,
when fitted, is feature_idx -1.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fathom.operators import gradient, linear
from fathom.operators.linear_model import LinearModel
from fathom.plans import inputs
from fathom.session import scratch_dir

# ---------------------------------------------------------------- gradient-descent presets
# (loss, penalty, reg, step) of each full-batch preset; all run 100 iterations from w = 0.
SVM_L2 = ("hinge", "l2", 0.1, 1.0)
SVM_L1 = ("hinge", "l1", 0.1, 1.0)
LOGREG_L1 = ("logistic", "l1", 0.1, 1.0)
LOGREG_L2 = ("logistic", "l2", 0.01, 1.0)
LINREG = ("squared", "none", 0.0, 1e-5)
LINREG_L1 = ("squared", "l1", 0.01, 1e-5)
LINREG_L2 = ("squared", "l2", 0.1, 1e-4)
LASSO_GD = ("squared", "l1", 0.01, 1e-4)
RIDGE_GD = ("squared", "l2", 0.01, 1e-4)
ITERATIONS = 100

SGD_ALPHA = 1e-4


def gd_fit(prep: inputs.Prepared, preset, iterations: int = ITERATIONS, intercept: bool = False) -> LinearModel:
    loss, penalty, reg, step = preset
    est = gradient.GradientDescent(loss=loss, penalty=penalty, reg=reg, step=step, iterations=iterations,
                                   intercept=intercept)
    return est.fit(prep.train, prep.d)


def _conversion_gd(spark: SparkSession, root: str, preset) -> DataFrame:
    return gd_fit(inputs.conversion_prepared(spark, root), preset).coefficients(spark)


def _song_gd(spark: SparkSession, root: str, preset) -> DataFrame:
    return gd_fit(inputs.song_prepared(spark, root), preset).coefficients(spark)


def svm_gd_l2(spark, root):
    return _conversion_gd(spark, root, SVM_L2)


def svm_gd_l1(spark, root):
    return _conversion_gd(spark, root, SVM_L1)


def logreg_gd_l1(spark, root):
    return _conversion_gd(spark, root, LOGREG_L1)


def logreg_gd_l2(spark, root):
    return _conversion_gd(spark, root, LOGREG_L2)


def linreg_gd(spark, root):
    return _song_gd(spark, root, LINREG)


def linreg_gd_l1(spark, root):
    return _song_gd(spark, root, LINREG_L1)


def linreg_gd_l2(spark, root):
    return _song_gd(spark, root, LINREG_L2)


def lasso_gd(spark, root):
    return _song_gd(spark, root, LASSO_GD)


def ridge_gd(spark, root):
    return _song_gd(spark, root, RIDGE_GD)


# ---------------------------------------------------------------- converged classifiers


def logreg_lbfgs_l1(spark, root):
    """Mean log-loss + 0.01 |w|_1, no intercept, on unit-deviation conversion features."""
    prep = inputs.conversion_prepared(spark, root)
    return linear.logistic(prep.train, prep.d, reg=0.01, l1=True, intercept=False).coefficients(spark)


def logreg_lbfgs_l2(spark, root):
    """Mean log-loss + 0.01 / 2 |w|^2, stopped after 10 quasi-Newton iterations."""
    prep = inputs.conversion_prepared(spark, root)
    return linear.logistic(prep.train, prep.d, reg=0.01, l1=False, intercept=False, max_iter=10).coefficients(spark)


def _inverse_strength(prep: inputs.Prepared, c: float) -> float:
    """Sum loss + (1/C) penalty equals mean loss + 1 / (C n) penalty."""
    n = prep.train.count()
    return 1.0 / (c * n) if n else 0.0


def logreg_c_l1(spark, root, c: float = 1.0):
    prep = inputs.wine_prepared(spark, root)
    reg = _inverse_strength(prep, c)
    return linear.logistic(prep.train, prep.d, reg=reg, l1=True, intercept=True).coefficients(spark)


def logreg_c_l2(spark, root, c: float = 1.0):
    prep = inputs.wine_prepared(spark, root)
    reg = _inverse_strength(prep, c)
    return linear.logistic(prep.train, prep.d, reg=reg, l1=False, intercept=True).coefficients(spark)


def sgd_log_l1(spark, root):
    prep = inputs.wine_prepared(spark, root)
    return linear.logistic(prep.train, prep.d, reg=SGD_ALPHA, l1=True, intercept=True).coefficients(spark)


def sgd_log_l2(spark, root):
    prep = inputs.wine_prepared(spark, root)
    return linear.logistic(prep.train, prep.d, reg=SGD_ALPHA, l1=False, intercept=True).coefficients(spark)


def sgd_hinge_l2(spark, root):
    prep = inputs.wine_prepared(spark, root)
    return linear.hinge_l2(prep.train, prep.d, lam=SGD_ALPHA).coefficients(spark)


def sgd_hinge_l1(spark, root):
    """Hinge loss + alpha |w|_1 (alpha 1e-4) with an unpenalised intercept, solved to the optimum."""
    prep = inputs.wine_prepared(spark, root)
    return linear.hinge_l1(prep.train, prep.d, alpha=SGD_ALPHA).coefficients(spark)


def multiclass_ovr(spark, root):
    """One L2 hinge classifier per quality class against the rest; predict the largest margin.

    All class models are fitted together: every pass over the training rows serves each
    class. Returns the held-out rows with their label (the raw quality), the predicted class
    and its margin.
    """
    prep = inputs.wine_prepared(spark, root, target="quality")
    classes = sorted(r["label"] for r in prep.train.select("label").distinct().collect())
    rows = prep.train.select(F.col("features").alias("x"), F.col("label").alias("y"))
    tasks = [linear.HingeTask(positive=c) for c in classes]
    fitted = linear.hinge_l2_many(rows, prep.d, SGD_ALPHA, tasks)
    margins = [F.struct(m.margin().alias("m"), F.lit(c).alias("c")) for c, m in zip(classes, fitted)]
    if not margins:
        return prep.test.select("line_id", "label", F.lit(None).cast("double").alias("prediction"),
                                F.lit(None).cast("double").alias("margin"))
    scored = prep.test.withColumn("_best", F.array_max(F.array(*margins)))
    return scored.select("line_id", "label", F.col("_best.c").alias("prediction"), F.col("_best.m").alias("margin"))


# ---------------------------------------------------------------- exact regressions


def ols(spark, root):
    prep = inputs.wine_prepared(spark, root, target="quality")
    return linear.least_squares(prep.train, prep.d).coefficients(spark)


def ridge_model(prep: inputs.Prepared, alpha: float = 0.5) -> LinearModel:
    return linear.least_squares(prep.train, prep.d, l2=alpha)


def ridge(spark, root):
    prep = inputs.wine_prepared(spark, root, target="quality")
    return ridge_model(prep).coefficients(spark)


def lasso(spark, root):
    prep = inputs.wine_prepared(spark, root, target="quality")
    return linear.lasso(prep.train, prep.d, alpha=0.1).coefficients(spark)


def sgd_regressor_l1(spark, root):
    prep = inputs.wine_prepared(spark, root, target="quality")
    return linear.lasso(prep.train, prep.d, alpha=SGD_ALPHA).coefficients(spark)


def sgd_regressor_l2(spark, root):
    prep = inputs.wine_prepared(spark, root, target="quality")
    return linear.least_squares(prep.train, prep.d, l2=SGD_ALPHA, mean_loss=True).coefficients(spark)


# ---------------------------------------------------------------- scoring


def predict_margin(spark, root):
    prep = inputs.conversion_prepared(spark, root)
    model = gd_fit(prep, SVM_L1)
    return prep.test.select("line_id", "label", model.margin().alias("margin"))


def predict_class(spark, root):
    prep = inputs.conversion_prepared(spark, root)
    model = gd_fit(prep, SVM_L2)
    return prep.test.select("line_id", "label", model.predict_class().alias("prediction"))


def predict_value(spark, root):
    prep = inputs.wine_prepared(spark, root, target="quality")
    model = ridge_model(prep)
    return prep.test.select("line_id", "label", model.margin().alias("prediction"))


def model_save_load(spark, root):
    """Fit least squares on z-scored wine rows, save scaler + model, reload, score test rows.

    The saved artefact is a ``PipelineModel``: the fitted scaling as a SQL stage, a stage that
    turns the scaled array into a vector, and the ``LinearRegressionModel`` (normal-equation
    solver: one pass over the training rows). A new session loads it and scores raw rows.
    """
    prep = inputs.wine_prepared(spark, root, target="quality")
    raw = inputs.split_rows(inputs.wine(spark, root).select("line_id", F.col("quality").alias("label"), "features"))
    pipeline = Pipeline(stages=[
        prep.scaler.as_sql_transformer("features", "scaled_"),
        VectorAssembler(inputCols=[f"scaled_{j}" for j in range(prep.d)], outputCol="scaled_vec"),
        LinearRegression(featuresCol="scaled_vec", labelCol="label", solver="normal", regParam=0.0,
                         standardization=False, fitIntercept=True),
    ])
    fitted = pipeline.fit(raw.where(F.col("split") == "train"))
    path = scratch_dir(spark, "linear_pipeline") + "/model"
    fitted.write().save(path)

    fresh = spark.newSession()
    reloaded = PipelineModel.read().session(fresh).load(path)
    rows = inputs.split_rows(inputs.wine(fresh, root).select("line_id", "features"))
    test = rows.where(F.col("split") == "test")
    return reloaded.transform(test).select("line_id", F.col("prediction").cast("double"))
