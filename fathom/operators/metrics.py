"""Evaluation metrics of scored rows, per model run, as DataFrames.

Input rows are ``(run_id, row_id, task, label, score, prediction)``. Repeated deliveries of a
row are removed by ``(run_id, row_id)`` first. Class metrics are derived from the confusion
counts, which an aggregate with map-side combining shrinks to one row per (run, label,
prediction) before anything else happens, so a run holding most of the rows is no hotter
than any other. Regression metrics are one grouped aggregate of stable moments.

The exact ROC AUC ranks scores across the whole run without a single-task window: distinct
(run, score) counts are range-partitioned, each partition sums its share of the rank
statistic with NumPy, and the few per-partition totals are combined afterwards.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fathom.session import checkpoint_root

CLASSIFICATION_TASKS = ("binary", "multiclass")
REGRESSION_TASK = "regression"
AUC_BINS = 1000


def unique_rows(scored: DataFrame) -> DataFrame:
    return scored.dropDuplicates(["run_id", "row_id"])


def classified(scored: DataFrame) -> DataFrame:
    """Deduplicated classification rows with both a label and a prediction."""
    rows = scored.where(F.col("task").isin(*CLASSIFICATION_TASKS))
    rows = unique_rows(rows)
    return rows.where(F.col("label").isNotNull() & F.col("prediction").isNotNull())


def regressed(scored: DataFrame) -> DataFrame:
    rows = unique_rows(scored.where(F.col("task") == REGRESSION_TASK))
    return rows.where(F.col("label").isNotNull() & F.col("prediction").isNotNull())


def confusion_matrix(rows: DataFrame) -> DataFrame:
    """``(run_id, label, prediction, n)`` for each pair that occurs."""
    return rows.groupBy("run_id", "label", "prediction").agg(F.count(F.lit(1)).alias("n"))


def _run_totals(confusion: DataFrame) -> DataFrame:
    return confusion.groupBy("run_id").agg(
        F.sum("n").alias("n"),
        F.sum(F.when(F.col("label") == F.col("prediction"), F.col("n")).otherwise(0)).alias("correct"),
    )


def accuracy(confusion: DataFrame) -> DataFrame:
    t = _run_totals(confusion)
    return t.select("run_id", F.col("n").cast("bigint").alias("n"), (F.col("correct") / F.col("n")).alias("accuracy"))


def error_rate(confusion: DataFrame) -> DataFrame:
    t = _run_totals(confusion)
    return t.select(
        "run_id", F.col("n").cast("bigint").alias("n"), ((F.col("n") - F.col("correct")) / F.col("n")).alias("error_rate")
    )


def micro_precision_recall(confusion: DataFrame) -> DataFrame:
    """Micro-averaged precision and recall; with one class per row both equal accuracy."""
    t = _run_totals(confusion)
    share = F.col("correct") / F.col("n")
    return t.select("run_id", share.alias("precision"), share.alias("recall"))


def _safe_ratio(num: Column, den: Column) -> Column:
    return F.when(den > 0, num / den).otherwise(F.lit(0.0))


def per_class_counts(confusion: DataFrame) -> DataFrame:
    """``(run_id, class, tp, predicted, labelled)`` for every class seen as label or prediction."""
    as_label = confusion.groupBy("run_id", F.col("label").alias("class")).agg(
        F.sum("n").alias("labelled"),
        F.sum(F.when(F.col("label") == F.col("prediction"), F.col("n")).otherwise(0)).alias("tp"),
    )
    as_pred = confusion.groupBy("run_id", F.col("prediction").alias("class")).agg(F.sum("n").alias("predicted"))
    joined = as_label.join(as_pred, ["run_id", "class"], "full_outer")
    return joined.select(
        "run_id",
        "class",
        F.coalesce("tp", F.lit(0)).cast("bigint").alias("tp"),
        F.coalesce("predicted", F.lit(0)).cast("bigint").alias("predicted"),
        F.coalesce("labelled", F.lit(0)).cast("bigint").alias("labelled"),
    )


def precision_recall_by_label(confusion: DataFrame) -> DataFrame:
    c = per_class_counts(confusion)
    return c.select(
        "run_id",
        "class",
        _safe_ratio(F.col("tp"), F.col("predicted")).alias("precision"),
        _safe_ratio(F.col("tp"), F.col("labelled")).alias("recall"),
    )


def _per_class_f1(confusion: DataFrame) -> DataFrame:
    c = per_class_counts(confusion)
    precision = _safe_ratio(F.col("tp"), F.col("predicted"))
    recall = _safe_ratio(F.col("tp"), F.col("labelled"))
    with_pr = c.select("run_id", "class", precision.alias("precision"), recall.alias("recall"), F.col("labelled").alias("support"))
    f1 = _safe_ratio(2 * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall"))
    return with_pr.withColumn("f1", f1)


def classification_report(confusion: DataFrame) -> DataFrame:
    """Per class precision, recall, F1 and support, plus a support-weighted row with class null."""
    per_class = _per_class_f1(confusion).select("run_id", "class", "precision", "recall", "f1", "support")
    weighted = per_class.groupBy("run_id").agg(
        (F.sum(F.col("precision") * F.col("support")) / F.sum("support")).alias("precision"),
        (F.sum(F.col("recall") * F.col("support")) / F.sum("support")).alias("recall"),
        (F.sum(F.col("f1") * F.col("support")) / F.sum("support")).alias("f1"),
        F.sum("support").cast("bigint").alias("support"),
    )
    total = weighted.select("run_id", F.lit(None).cast("double").alias("class"), "precision", "recall", "f1", "support")
    return per_class.unionByName(total)


# ---------------------------------------------------------------- ROC AUC


def score_counts(scored: DataFrame) -> DataFrame:
    """Deduplicated binary rows compacted to ``(run_id, score, pos, neg)``."""
    rows = unique_rows(scored.where(F.col("task") == "binary"))
    rows = rows.where(F.col("label").isNotNull() & F.col("score").isNotNull())
    return rows.groupBy("run_id", "score").agg(
        F.sum(F.when(F.col("label") == 1.0, 1).otherwise(0)).cast("bigint").alias("pos"),
        F.sum(F.when(F.col("label") == 0.0, 1).otherwise(0)).cast("bigint").alias("neg"),
    )


def _partition_rank_sums(batches):
    """Per run inside one range partition: sum of pos * (negatives scored lower + half ties)."""
    part = TaskContext.get().partitionId()
    acc: dict[str, list[float]] = {}
    for pdf in batches:
        if len(pdf) == 0:
            continue
        for run, grp in pdf.groupby("run_id", sort=False):
            state = acc.setdefault(run, [0.0, 0, 0])
            neg = grp["neg"].to_numpy(dtype=np.int64)
            pos = grp["pos"].to_numpy(dtype=np.int64)
            below = np.cumsum(neg) - neg + state[2]
            state[0] += float(np.sum(pos.astype(float) * (below + 0.5 * neg)))
            state[1] += int(pos.sum())
            state[2] += int(neg.sum())
    if acc:
        yield pd.DataFrame(
            {
                "run_id": list(acc),
                "part": [part] * len(acc),
                "a": [v[0] for v in acc.values()],
                "pos": [v[1] for v in acc.values()],
                "neg": [v[2] for v in acc.values()],
            }
        )


def roc_auc(scored: DataFrame, partitions: int | None = None) -> DataFrame:
    """Exact AUC per binary run (ties count one half): ``(run_id, positives, negatives, auc)``."""
    counts = score_counts(scored)
    n_parts = partitions or int(scored.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = counts.repartitionByRange(n_parts, "run_id", "score").sortWithinPartitions("run_id", "score")
    parts = ranged.mapInPandas(
        _partition_rank_sums, "run_id string, part int, a double, pos long, neg long"
    )
    # One row per (run, partition): combine with the negatives of earlier partitions of the run.
    earlier = Window.partitionBy("run_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    shifted = parts.withColumn("neg_before", F.coalesce(F.sum("neg").over(earlier), F.lit(0)))
    totals = shifted.groupBy("run_id").agg(
        F.sum(F.col("a") + F.col("pos").cast("double") * F.col("neg_before")).alias("a"),
        F.sum("pos").cast("bigint").alias("positives"),
        F.sum("neg").cast("bigint").alias("negatives"),
    )
    auc = F.when((F.col("positives") > 0) & (F.col("negatives") > 0), F.col("a") / F.col("positives") / F.col("negatives"))
    return totals.select("run_id", "positives", "negatives", auc.alias("auc"))


def _with_count_at_most(df: DataFrame, score: str, thresholds: str, size: int, out: str) -> DataFrame:
    """Add ``out``: entries of a sorted array column that are <= score, by binary search.

    Each halving step is its own projection over the previous step's column, so the
    expression stays linear in the number of steps.
    """
    step = 1
    while step * 2 <= size:
        step *= 2
    df = df.withColumn(out, F.lit(0))
    lo = F.col(out)
    while step >= 1:
        probe = lo + step
        ok = (probe <= F.size(thresholds)) & (F.try_element_at(F.col(thresholds), probe) <= F.col(score))
        df = df.withColumn(out, F.when(ok, probe).otherwise(lo))
        step //= 2
    return df


def roc_auc_binned(scored: DataFrame, bins: int = AUC_BINS) -> DataFrame:
    """AUC through at most ``bins`` score thresholds per run (per-run score quantiles)."""
    counts = score_counts(scored)
    probs = [i / bins for i in range(1, bins)]
    rows = unique_rows(scored.where(F.col("task") == "binary")).where(
        F.col("label").isNotNull() & F.col("score").isNotNull()
    )
    # At most bins - 1 thresholds per run: bounded by the number of runs, not by the rows.
    thresholds = rows.groupBy("run_id").agg(
        F.array_sort(F.array_distinct(F.percentile_approx("score", probs, 10 * bins))).alias("thr")
    )
    bucketed = _with_count_at_most(counts.join(F.broadcast(thresholds), "run_id"), "score", "thr", bins, "bucket")
    per_bucket = bucketed.groupBy("run_id", "bucket").agg(F.sum("pos").alias("pos"), F.sum("neg").alias("neg"))
    earlier = Window.partitionBy("run_id").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    area = per_bucket.withColumn("neg_before", F.coalesce(F.sum("neg").over(earlier), F.lit(0)))
    totals = area.groupBy("run_id").agg(
        F.sum(F.col("pos").cast("double") * (F.col("neg_before") + 0.5 * F.col("neg"))).alias("a"),
        F.sum("pos").alias("p"),
        F.sum("neg").alias("q"),
    )
    return totals.where((F.col("p") > 0) & (F.col("q") > 0)).select(
        "run_id", (F.col("a") / F.col("p") / F.col("q")).alias("auc_approx")
    )


def decision_thresholds(scored: DataFrame) -> DataFrame:
    """Per binary run, the score from which predicting 1 gives the best F1 (on a tie the highest such score).

    Scores are range-partitioned, so a run of any size is spread over tasks; the counts of the
    partitions above are added to those inside each partition.
    """
    spark = scored.sparkSession
    checkpoint_root(spark)
    n_parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = score_counts(scored).repartitionByRange(n_parts, "run_id", "score")
    # Stored once, so that both uses see the same partition numbers.
    ranged = ranged.withColumn("part", F.spark_partition_id()).checkpoint()
    totals = ranged.groupBy("run_id", "part").agg(F.sum("pos").alias("p"), F.sum(F.col("pos") + F.col("neg")).alias("n"))
    higher = Window.partitionBy("run_id").orderBy(F.desc("part")).rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.select(
        "run_id", "part",
        F.coalesce(F.sum("p").over(higher), F.lit(0)).alias("p_above"),
        F.coalesce(F.sum("n").over(higher), F.lit(0)).alias("n_above"),
        F.sum("p").over(Window.partitionBy("run_id")).alias("positives"),
    )
    down = Window.partitionBy("run_id", "part").orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, 0)
    at = ranged.join(totals.where("positives > 0"), ["run_id", "part"]).select(
        "run_id", "score", "positives",
        (F.col("p_above") + F.sum("pos").over(down)).alias("tp"),
        (F.col("n_above") + F.sum(F.col("pos") + F.col("neg")).over(down)).alias("predicted"),
    )
    f1 = 2.0 * F.col("tp") / (F.col("predicted") + F.col("positives"))
    row = F.struct(f1.alias("f1"), F.col("score").alias("threshold"), (F.col("tp") / F.col("predicted")).alias("precision"),
                   (F.col("tp") / F.col("positives")).alias("recall"))
    best = at.groupBy("run_id").agg(F.max(row).alias("b"))
    return best.select("run_id", "b.threshold", "b.precision", "b.recall", "b.f1")


# ---------------------------------------------------------------- regression


def variance_of_label(label: str = "label") -> Column:
    """Population variance, exactly 0 for equal labels (merged partial variances can be off by a little)."""
    return F.when(F.min(label) == F.max(label), 0.0).otherwise(F.var_pop(label))


def regression_summary(rows: DataFrame) -> DataFrame:
    """Per run: n, mse, mean and population variance of predictions, label and residual."""
    resid = F.col("label") - F.col("prediction")
    return rows.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(resid * resid).alias("mse"),
        F.avg("prediction").alias("mean_prediction"),
        F.var_pop("prediction").alias("var_prediction"),
        F.avg("label").alias("mean_label"),
        variance_of_label().alias("var_label"),
        F.var_pop(resid).alias("var_residual"),
    )


def mse(summary: DataFrame) -> DataFrame:
    return summary.select("run_id", F.col("n").cast("bigint").alias("n"), "mse")


def rmse(summary: DataFrame) -> DataFrame:
    return summary.select("run_id", F.sqrt("mse").alias("rmse"))


def prediction_variance(summary: DataFrame) -> DataFrame:
    return summary.select("run_id", "mean_prediction", "var_prediction")


def _ev_ratio() -> Column:
    return F.when(F.col("var_label") > 0, 1 - F.col("var_residual") / F.col("var_label"))


def _r2() -> Column:
    return F.when(F.col("var_label") > 0, 1 - F.col("mse") / F.col("var_label"))


def explained_variance(summary: DataFrame) -> DataFrame:
    """``ev_ratio`` = 1 - var(residual) / var(label); ``ev_regression`` = mean (p - mean label)^2."""
    ev_reg = F.col("var_prediction") + (F.col("mean_prediction") - F.col("mean_label")) ** 2
    return summary.select("run_id", _ev_ratio().alias("ev_ratio"), ev_reg.alias("ev_regression"))


def r2_score(summary: DataFrame) -> DataFrame:
    return summary.select("run_id", _r2().alias("r2"))


def metrics_report(scored: DataFrame) -> DataFrame:
    """Long table ``(run_id, metric, value)`` of every run's metrics."""
    conf = confusion_matrix(classified(scored))
    tasks = scored.select("run_id", "task").distinct()
    # A run may have scores but no predictions: its AUC stands without the other metrics.
    totals = tasks.join(_run_totals(conf), "run_id", "left")
    base = totals.select(
        "run_id",
        "task",
        (F.col("correct") / F.col("n")).alias("accuracy"),
        ((F.col("n") - F.col("correct")) / F.col("n")).alias("error_rate"),
    )
    f1 = _per_class_f1(conf)
    class1 = f1.where(F.col("class") == 1.0).select(
        "run_id", F.col("precision").alias("precision_1"), F.col("recall").alias("recall_1"), F.col("f1").alias("f1_1")
    )
    weighted = f1.groupBy("run_id").agg((F.sum(F.col("f1") * F.col("support")) / F.sum("support")).alias("weighted_f1"))
    auc = roc_auc(scored).select("run_id", "auc")
    cls = base.join(class1, "run_id", "left").join(weighted, "run_id", "left").join(auc, "run_id", "left")
    binary = cls.where(F.col("task") == "binary").select(
        "run_id",
        F.stack(F.lit(6), *[x for m in ("accuracy", "error_rate", "auc") for x in (F.lit(m), F.col(m))],
                *[x for m in ("precision_1", "recall_1", "f1_1")
                  for x in (F.lit(m), F.when(F.col("accuracy").isNotNull(), F.coalesce(m, F.lit(0.0))))]).alias("metric", "value"),
    )
    multi = cls.where(F.col("task") == "multiclass").select(
        "run_id",
        F.stack(F.lit(3), *[x for m in ("accuracy", "error_rate", "weighted_f1") for x in (F.lit(m), F.col(m))]).alias(
            "metric", "value"
        ),
    )
    summary = regression_summary(regressed(scored))
    reg = summary.select(
        "run_id",
        F.stack(F.lit(4), F.lit("mse"), F.col("mse"), F.lit("rmse"), F.sqrt("mse"), F.lit("r2"), _r2(),
                F.lit("explained_variance"), _ev_ratio()).alias("metric", "value"),
    )
    report = binary.unionByName(multi).unionByName(reg)
    return report.where(F.col("value").isNotNull())
