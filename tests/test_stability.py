"""Results that must not depend on how rows are partitioned, and errors that must not pass as empty data."""

import numpy as np
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from fathom.operators import linear, metrics, scale
from fathom.operators.column_stats import sparse_column_stats
from fathom.streaming import counters, runner
from fathom.streaming.keyed_table import KeyedTable


@pytest.mark.parametrize("partitions", [1, 3, 7, 15, 23, 33])
def test_constant_columns_and_labels(spark, partitions):
    rows = spark.range(400).repartition(partitions)
    features = rows.select(F.array(F.lit(3.7), F.col("id").cast("double")).alias("features"))
    unit = scale.fit_unit_std(features, 2)
    assert unit.factor[0] == 0.0 and unit.factor[1] > 0
    centred = scale.fit_zscore(features, 2)
    assert (centred.shift[0], centred.factor[0]) == (3.7, 1.0)

    scored = rows.select(F.lit("run").alias("run_id"), F.lit(3.7).alias("label"), F.rand(1).alias("prediction"))
    summary = metrics.regression_summary(scored)
    assert metrics.r2_score(summary).first()["r2"] is None
    assert metrics.explained_variance(summary).first()["ev_ratio"] is None


def test_auc_stands_without_predictions(spark):
    rows = [("a", i, "binary", float(i % 2), float(i % 2), None) for i in range(10)]
    scored = spark.createDataFrame(rows, "run_id string, row_id long, task string, label double, score double, prediction double")
    report = {r["metric"]: r["value"] for r in metrics.metrics_report(scored).collect()}
    assert report == {"auc": 1.0}


def test_page_view_numbers_end_with_the_field(spark):
    lines = spark.createDataFrame([(None, "u\t200\t12345\t7"), (None, "u\t200\t12345\t7\r"), (None, "u\t200\t12345\t7\n")], "recv_ts timestamp, line string")
    assert [r["ok"] for r in counters.parse_pageviews(lines).collect()] == [True, False, False]


def test_only_a_missing_output_is_empty(spark, tmp_path):
    schema = "word string, n long"
    assert runner.current_rows(spark, str(tmp_path / "new"), schema).count() == 0
    state = str(tmp_path / "old")
    table = KeyedTable(spark, runner.output_dir(state), ["word"], F.lit(0))
    table.merge(spark.createDataFrame([("a", 1)], schema), 0)
    for part in (tmp_path / "old" / "output" / "rows").rglob("*.parquet"):
        part.write_text("not a parquet file")  # deliberately damaged for the test
    with pytest.raises((PySparkException, Py4JJavaError)):
        runner.current_rows(spark, state, schema).collect()


def test_a_fit_that_stops_early_says_so(spark):
    rows = spark.range(50).select((F.rand(3) * 9).alias("a"), F.rand(4).alias("b")).select(F.array("a", F.col("a") + 5 * F.col("b")).alias("features"), F.col("b").alias("label"))
    with pytest.warns(linear.NotConverged):
        assert linear.lasso(rows, 2, 1e-4, max_sweeps=2).info["converged"] is False
    assert linear.lasso(rows, 2, 1e-4).info["converged"] is True


def test_variance_of_sparse_columns_far_from_zero(spark):
    rng = np.random.default_rng(3)
    dense = np.zeros((500, 4))
    dense[:, 0] = 1e9 + rng.normal(size=500)  # never absent
    dense[::3, 1] = 1e6 + rng.normal(size=167)
    dense[7, 2] = 5
    rows = [([i for i in range(4) if r[i]], [float(x) for x in r if x]) for r in dense]
    for parts in (1, 6):
        df = spark.createDataFrame(rows, "indices array<int>, values array<double>").repartition(parts)
        got = sparse_column_stats(df, "indices", "values", 4).orderBy("feature_idx").toPandas()
        assert np.allclose(got["mean"], dense.mean(axis=0), rtol=1e-12)
        assert np.allclose(got["variance"], dense.var(axis=0, ddof=1), rtol=1e-6)
        assert got["num_nonzeros"].tolist() == [500, 167, 1, 0]
    none = sparse_column_stats(df.limit(0), "indices", "values", 2).collect()
    assert [tuple(r) for r in none] == [(0, None, None, 0), (1, None, None, 0)]
