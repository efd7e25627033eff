"""Running counters as restartable Structured Streaming queries.

A counter's state lives in ``<state_dir>/checkpoint``. Aggregating counters run in update mode: every batch brings the
full running count of each key that changed, and replaces the key's row in a table that holds each key once
(``<state_dir>/output``). Reading the result costs the same after one batch as after a million.

Stateless outputs use the file sink, whose metadata log makes each batch land exactly once, or a folder for each batch,
which a replay writes anew.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fathom.streaming.keyed_table import KeyedTable, read_keyed_table

BATCH_COL = "batch_id"


def checkpoint_dir(state_dir: str) -> str:
    return f"{state_dir}/checkpoint"


def output_dir(state_dir: str) -> str:
    return f"{state_dir}/output"


def read_parquet_stream(spark: SparkSession, source_dir: str, schema: StructType,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """New parquet files landing in ``source_dir``, each read once."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source_dir)


def time_bucket(ts: str, seconds: int = 3600) -> Column:
    """Buckets of a table whose keys begin with a time, so that a batch rewrites only the hours it has rows of."""
    return F.floor(F.unix_seconds(ts) / seconds)


def run_updates(result: DataFrame, state_dir: str, keys: list[str], bucket: Column, available_now: bool = True,
                combine: Callable[[DataFrame], DataFrame] | None = None, late: Callable[[int], Column] | None = None) -> None:
    """Run a query in update mode; each batch replaces the rows of its ``keys`` in the output table.

    With ``combine``, the query needs no state of its own: each batch is combined with what the table holds.
    """
    table = KeyedTable(result.sparkSession, output_dir(state_dir), keys, bucket, combine, late)
    writer = result.writeStream.outputMode("update").foreachBatch(table.merge).option("checkpointLocation", checkpoint_dir(state_dir))
    query = writer.trigger(availableNow=True).start() if available_now else writer.start()
    query.awaitTermination()


def run_batches(result: DataFrame, state_dir: str, write: Callable[[DataFrame, str], None]) -> None:
    """Run a stateless query; ``write(batch, folder)`` stores one micro-batch in its own folder."""
    out = output_dir(state_dir)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        write(batch, f"{out}/{BATCH_COL}={batch_id}")

    query = (
        result.writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint_dir(state_dir))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def run_file_sink(result: DataFrame, state_dir: str, partition_by: list[str] | None = None) -> None:
    """Append a stateless or deduplicating query to a parquet table (exactly once)."""
    writer = (
        result.writeStream.format("parquet")
        .option("path", output_dir(state_dir))
        .option("checkpointLocation", checkpoint_dir(state_dir))
        .outputMode("append")
    )
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.trigger(availableNow=True).start().awaitTermination()


def current_rows(spark: SparkSession, state_dir: str, schema: str) -> DataFrame:
    """The rows that ``run_updates`` keeps, one for each key."""
    return read_keyed_table(spark, output_dir(state_dir), schema)
