"""Row-level preparation operators: header removal, substring counts, labels, documents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def drop_header_lines(lines: DataFrame, marker: str, line_col: str = "line") -> DataFrame:
    """Drop every line containing ``marker`` (case-sensitive), wherever it occurs in a file."""
    return lines.where(~F.col(line_col).contains(marker))


def count_lines_containing(lines: DataFrame, needles: tuple[str, ...], text_col: str = "value") -> DataFrame:
    """``(needle, n_lines)``: lines holding each needle, counted in one aggregate over the lines."""
    counts = lines.agg(
        *[F.count_if(F.col(text_col).contains(n)).alias(f"c{i}") for i, n in enumerate(needles)]
    )
    pairs = [x for i, n in enumerate(needles) for x in (F.lit(n), F.col(f"c{i}"))]
    return counts.select(F.stack(F.lit(len(needles)), *pairs).alias("needle", "n_lines"))


def binarize_label(df: DataFrame, threshold: float = 7.0, inclusive: bool = True,
                   score: str = "quality", out: str = "label") -> DataFrame:
    """1.0 when the score reaches the threshold (``>=``, or ``>`` when not inclusive), else 0.0."""
    hit = F.col(score) >= threshold if inclusive else F.col(score) > threshold
    return df.withColumn(out, F.when(hit, 1.0).otherwise(0.0))


def filter_predictions(scored: DataFrame, correct: bool = False) -> DataFrame:
    """Rows whose prediction equals (``correct``) or differs from the label."""
    same = F.col("prediction") == F.col("label")
    return scored.where(same if correct else ~same)


def assemble_features(df: DataFrame, label: str, features: list[str], keep: list[str] = ()) -> DataFrame:
    """``label`` and an array of ``features`` from typed columns; rows with a null or non-finite number are dropped."""
    numbers = [F.col(c).cast("double") for c in (label, *features)]
    values = F.array(*numbers)
    finite = F.forall(values, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) != float("inf")))
    return df.where(finite).select(*keep, numbers[0].alias("label"), F.array(*numbers[1:]).alias("features"))
