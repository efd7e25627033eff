"""Preparation and feature jobs over the raw tables (one function per job, ``(spark, root)``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fathom.operators import metrics, prepare, scale, split, text_features
from fathom.operators.column_stats import sparse_column_stats
from fathom.operators.pca import fit_pca
from fathom.plans import inputs
from fathom.session import read_table
from fathom.sources.datasets import WINE_HEADER_MARKER, conversion_typed, song_rows
from fathom.plans.sql_parts import VALID_CONVERSION, VALID_SONG, VALID_WINE, scored_sql, seeded_unit_sql

NEEDLES = ("a", "b")
PCA_K = 10


def drop_header_lines(spark: SparkSession, root: str) -> DataFrame:
    return prepare.drop_header_lines(read_table(spark, root, "wine_lines"), WINE_HEADER_MARKER)


def count_lines_containing(spark: SparkSession, root: str) -> DataFrame:
    return prepare.count_lines_containing(read_table(spark, root, "text_lines"), NEEDLES)


def binarize_label(spark: SparkSession, root: str) -> DataFrame:
    rows = prepare.binarize_label(inputs.wine(spark, root), inputs.GOOD_WINE_THRESHOLD)
    return rows.select("line_id", "quality", "label")


def row_to_document(spark: SparkSession, root: str) -> DataFrame:
    """Each valid conversion row as ``(id, text, label)``; text = raw feature cells joined by spaces."""
    typed = conversion_typed(read_table(spark, root, "conversion_lines"))
    return typed.where(F.col("reason").isNull()).select(
        F.col("line_id").alias("id"), F.col("raw_text").alias("text"), "label"
    )


def zip_with_index(spark: SparkSession, root: str) -> DataFrame:
    lines = read_table(spark, root, "text_lines").select("file_name", "line_no", "arrival_ts")
    indexed = split.global_index(lines, ["arrival_ts", "file_name", "line_no"], out="idx")
    return indexed.select("file_name", "line_no", "idx")


def filter_predictions(spark: SparkSession, root: str) -> DataFrame:
    rows = metrics.classified(read_table(spark, root, "scored_rows"))
    return prepare.filter_predictions(rows).select("run_id", "row_id", "label", "prediction")


def random_split(spark: SparkSession, root: str) -> DataFrame:
    return split.random_split(inputs.wine(spark, root), "line_id").select("line_id", "u", "split")


def exact_split(spark: SparkSession, root: str) -> DataFrame:
    return split.exact_split(inputs.wine(spark, root).select("line_id"), "line_id").select("line_id", "pos", "split")


def kfold_assign(spark: SparkSession, root: str) -> DataFrame:
    return split.kfold_assign(inputs.wine(spark, root).select("line_id"), "line_id").select("line_id", "fold")


def scale_unit_std(spark: SparkSession, root: str) -> DataFrame:
    return inputs.conversion_prepared(spark, root).rows.select("line_id", "split", "features")


def scale_zscore(spark: SparkSession, root: str) -> DataFrame:
    return inputs.wine_prepared(spark, root).rows.select("line_id", "split", "features")


def normalize_l2(spark: SparkSession, root: str) -> DataFrame:
    return scale.normalize_l2(inputs.sparse(spark, root)).select("line_id", "indices", "values")


def pca_fit(spark: SparkSession, root: str) -> DataFrame:
    prep = inputs.conversion_prepared(spark, root)
    return fit_pca(prep.train, prep.d, PCA_K).loadings(spark)


def pca_project(spark: SparkSession, root: str) -> DataFrame:
    prep = inputs.conversion_prepared(spark, root)
    pcs = fit_pca(prep.train, prep.d, PCA_K)
    return pcs.project(prep.rows).select("line_id", "label", "features")


def _tokens(spark: SparkSession, root: str) -> DataFrame:
    lines = read_table(spark, root, "text_lines").select("file_name", "line_no", "value")
    return text_features.tokenize(lines).drop("value")


def tokenize(spark: SparkSession, root: str) -> DataFrame:
    return _tokens(spark, root).select("file_name", "line_no", "tokens")


def hashing_tf(spark: SparkSession, root: str) -> DataFrame:
    return text_features.hashing_tf(_tokens(spark, root), 25).select("file_name", "line_no", "bucket", "tf")


def bigram_features(spark: SparkSession, root: str) -> DataFrame:
    return text_features.bigram_counts(_tokens(spark, root)).select("file_name", "line_no", "bigram", "n")


def global_aggregates(spark: SparkSession, root: str) -> DataFrame:
    """Count, sum and mean of the year label over valid song rows (one partial + final aggregate)."""
    songs = song_rows(read_table(spark, root, "song_lines"))
    return songs.agg(
        F.count(F.lit(1)).alias("n"), F.sum("label").alias("sum_label"), F.avg("label").alias("mean_label")
    )


def column_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per feature of the sparse rows: mean, sample variance and non-zero count."""
    rows = inputs.sparse(spark, root)
    return sparse_column_stats(rows, "indices", "values", inputs.SPARSE_D)


# ---------------------------------------------------------------- SQL restatements (DuckDB)

LINES_WITHOUT_HEADER_SQL = "SELECT line_id, file_name, line_no, line FROM wine_lines WHERE NOT contains(line, 'quality')"

LINES_CONTAINING_SQL = """
SELECT 'a' AS needle, count(*) FILTER (WHERE contains(value, 'a')) AS n_lines FROM text_lines
UNION ALL
SELECT 'b', count(*) FILTER (WHERE contains(value, 'b')) FROM text_lines
"""

GOOD_WINE_LABEL_SQL = f"""
SELECT line_id, v[12] AS quality, CAST(CASE WHEN v[12] >= 7 THEN 1.0 ELSE 0.0 END AS DOUBLE) AS label FROM ({VALID_WINE})
"""

CONVERSION_DOCUMENTS_SQL = f"""
SELECT line_id AS id, array_to_string(cells[2:61], ' ') AS text, v[1] AS label FROM ({VALID_CONVERSION})
"""

WINE_SEEDED_SPLIT_SQL = f"""
SELECT line_id, {seeded_unit_sql('line_id')} AS u,
       CASE WHEN {seeded_unit_sql('line_id')} < 0.6 THEN 'train' ELSE 'test' END AS split
FROM ({VALID_WINE})
"""

WINE_EXACT_SPLIT_SQL = f"""
WITH o AS (
  SELECT line_id, row_number() OVER (ORDER BY {seeded_unit_sql('line_id')}, line_id) - 1 AS pos FROM ({VALID_WINE})
)
SELECT line_id, pos, CASE WHEN pos < ceil(0.4 * (SELECT count(*) FROM o)) THEN 'test' ELSE 'train' END AS split FROM o
"""

WINE_FOLDS_SQL = f"""
SELECT line_id, CAST((row_number() OVER (ORDER BY {seeded_unit_sql('line_id', 33)}, line_id) - 1) % 5 AS INTEGER) AS fold
FROM ({VALID_WINE})
"""

LINE_ARRIVAL_INDEX_SQL = """
SELECT file_name, line_no, row_number() OVER (ORDER BY arrival_ts, file_name, line_no) - 1 AS idx FROM text_lines
"""

MISCLASSIFIED_ROWS_SQL = f"""
SELECT run_id, row_id, label, prediction FROM ({scored_sql(('binary', 'multiclass'))}) WHERE prediction <> label
"""

SONG_YEAR_TOTALS_SQL = f"""
SELECT count(*) AS n, sum(v[1]) AS sum_label, avg(v[1]) AS mean_label FROM ({VALID_SONG})
"""
