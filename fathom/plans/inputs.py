"""Prepared inputs shared by the jobs: parsed, split and scaled learning tables.

Every function takes the data folder ``root`` holding one parquet table per name and
returns lazy DataFrames; nothing is read until a job runs an action.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fathom.operators.prepare import binarize_label
from fathom.operators.scale import FittedScaler, fit_unit_std, fit_zscore
from fathom.operators.split import SPLIT_SEED, TRAIN_WEIGHT, random_split
from fathom.session import read_table
from fathom.sources.datasets import conversion_rows, song_rows, wine_rows
from fathom.sources.libsvm import sparse_rows

WINE_D = 11
SONG_D = 90
CONVERSION_D = 60
SPARSE_D = 120
GOOD_WINE_THRESHOLD = 7.0


@dataclass
class Prepared:
    """Scaled rows of one learning table, split into train and test, plus the fitted scaler."""

    rows: DataFrame  # line_id, label, features (scaled), split
    scaler: FittedScaler
    d: int

    @property
    def train(self) -> DataFrame:
        return self.rows.where(F.col("split") == "train")

    @property
    def test(self) -> DataFrame:
        return self.rows.where(F.col("split") == "test")


def split_rows(rows: DataFrame, seed: int = SPLIT_SEED, weight: float = TRAIN_WEIGHT) -> DataFrame:
    return random_split(rows, "line_id", seed, weight).drop("u")


def wine(spark: SparkSession, root: str) -> DataFrame:
    """Valid wine rows: line_id, quality, features[11]."""
    return wine_rows(read_table(spark, root, "wine_lines"))


def wine_prepared(spark: SparkSession, root: str, target: str = "good") -> Prepared:
    """Wine rows z-scored with train statistics; label = good-wine flag or the raw quality."""
    rows = wine(spark, root)
    if target == "good":
        rows = binarize_label(rows, GOOD_WINE_THRESHOLD)
    else:
        rows = rows.withColumn("label", F.col("quality"))
    rows = split_rows(rows.select("line_id", "label", "features"))
    scaler = fit_zscore(rows.where(F.col("split") == "train"), WINE_D)
    return Prepared(scaler.transform(rows), scaler, WINE_D)


def conversion_prepared(spark: SparkSession, root: str) -> Prepared:
    rows = split_rows(conversion_rows(read_table(spark, root, "conversion_lines")))
    scaler = fit_unit_std(rows.where(F.col("split") == "train"), CONVERSION_D)
    return Prepared(scaler.transform(rows), scaler, CONVERSION_D)


def song_prepared(spark: SparkSession, root: str) -> Prepared:
    rows = split_rows(song_rows(read_table(spark, root, "song_lines")))
    scaler = fit_unit_std(rows.where(F.col("split") == "train"), SONG_D)
    return Prepared(scaler.transform(rows), scaler, SONG_D)


def sparse(spark: SparkSession, root: str) -> DataFrame:
    return sparse_rows(read_table(spark, root, "sparse_lines"), SPARSE_D)
