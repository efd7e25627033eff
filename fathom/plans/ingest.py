"""Ingest jobs: parse raw line tables, land valid rows and the quarantine, return the rows.

Each job writes both sides in one pass over the input to a new folder below the shared
checkpoint root, then returns the landed valid table.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fathom.operators.prepare import drop_header_lines
from fathom.plans.inputs import SPARSE_D
from fathom.plans.sql_parts import VALID_CONVERSION, VALID_SONG, VALID_WINE
from fathom.session import read_table, scratch_dir
from fathom.sources.datasets import SONG, WINE, WINE_FEATURES, WINE_HEADER_MARKER, conversion_typed, song_typed, wine_typed
from fathom.sources.delimited import land
from fathom.sources.files import read_delimited, read_libsvm
from fathom.sources.libsvm import parse_libsvm


def _land_and_read(spark: SparkSession, typed: DataFrame, name: str, columns: list[str]) -> DataFrame:
    out = scratch_dir(spark, name)
    land(typed, out)
    return spark.read.parquet(f"{out}/accepted=true").select(*columns)


def wine_lines_ingest(spark: SparkSession, root: str) -> DataFrame:
    lines = drop_header_lines(read_table(spark, root, "wine_lines"), WINE_HEADER_MARKER)
    typed = wine_typed(lines)
    cols = ["line_id", "file_name", "line_no", *WINE_FEATURES, "quality"]
    return _land_and_read(spark, typed, "wine_lines", cols)


def song_lines_ingest(spark: SparkSession, root: str) -> DataFrame:
    typed = song_typed(read_table(spark, root, "song_lines"))
    return _land_and_read(spark, typed, "song_lines", ["line_id", "label", "features"])


def conversion_lines_ingest(spark: SparkSession, root: str) -> DataFrame:
    typed = conversion_typed(read_table(spark, root, "conversion_lines")).drop("raw_text")
    return _land_and_read(spark, typed, "conversion_lines", ["line_id", "label", "features"])


def sparse_lines_ingest(spark: SparkSession, root: str) -> DataFrame:
    typed = parse_libsvm(read_table(spark, root, "sparse_lines"), SPARSE_D).drop("line")
    return _land_and_read(spark, typed, "sparse_lines", ["line_id", "label", "size", "indices", "values"])


def labeled_files_load(spark: SparkSession, folder: str) -> DataFrame:
    """Examples of the text files in ``folder``/wine, song and sparse as (dataset, label, features).

    The wine label is the last of a line's 12 cells, and its features are the first ten.
    Invalid lines are stored below the scratch folder with their dataset and reason.
    """
    read = {
        "wine": read_delimited(spark, f"{folder}/wine", WINE, 11, list(range(10))),
        "song": read_delimited(spark, f"{folder}/song", SONG, 0, list(range(1, 91))),
        "sparse": read_libsvm(spark, f"{folder}/sparse", SPARSE_D),
    }
    rows = reduce(DataFrame.unionByName, [df.withColumn("dataset", F.lit(name)) for name, df in read.items()])
    out = scratch_dir(spark, "labeled_files")
    land(rows.withColumn("line", F.when(F.col("reason").isNotNull(), F.col("line"))), out)
    return spark.read.parquet(f"{out}/accepted=true").select("dataset", "label", "features")


# ---------------------------------------------------------------- SQL restatements (DuckDB)

WINE_ROWS_SQL = "SELECT line_id, file_name, line_no, " + ", ".join(
    f"v[{i + 1}] AS {name}" for i, name in enumerate([*WINE_FEATURES, "quality"])
) + f" FROM ({VALID_WINE})"

SONG_ROWS_SQL = f"SELECT line_id, v[1] AS label, v[2:91] AS features FROM ({VALID_SONG})"

CONVERSION_ROWS_SQL = f"SELECT line_id, v[1] AS label, v[2:61] AS features FROM ({VALID_CONVERSION})"
