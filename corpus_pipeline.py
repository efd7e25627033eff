"""A text corpus from raw documents to packed training sequences, in five stages.

    python corpus_pipeline.py DATA_FOLDER OUTPUT

``DATA_FOLDER`` holds the tables documents, labels and benchmark, one parquet table each. Every stage
takes the documents that the one before kept, and its result is written before the next one
reads it, so a failure repeats one stage at most. The first four stages return the columns of
``documents``; the last one returns the place of each piece of a document in a training sequence.

Every stage judges a document by its text: documents may lack an id or repeat one.
"""

from __future__ import annotations

import sys
from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fathom.llm import benchmark_overlap, boilerplate_lines, near_duplicates, sequence_packing, toxicity
from fathom.llm.queries import tokenizer_file
from fathom.session import read_table, scratch_dir


def without_toxic_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose toxicity score, learnt from the labels, is 0.5 or more."""
    labels = read_table(spark, sf_dir, "labels").where("toxic IS NOT NULL")
    sample = toxicity.labelled_sample(docs.select("doc_id", "text"), labels, "doc_id", ["toxic"])
    return docs.where(toxicity.scorer(toxicity.fit(sample, "text", "toxic"))("text") < 0.5)


def without_boilerplate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop lines that over a tenth of a source's documents share; ``n_chars`` follows the text."""
    others = [c for c in docs.columns if c != "text"]
    split = boilerplate_lines.split_by_frequency(docs, F.col("source"), F.split("text", "\n", -1), others)
    text = F.array_join("kept", "\n")
    n_chars = F.when(F.size("kept") < F.size("lines"), F.length(text).cast("long")).otherwise(F.col("page.n_chars"))
    return split.select("page.*", text.alias("text"), n_chars.alias("_n_chars")).withColumn("n_chars", F.col("_n_chars")).select(docs.columns)


def one_of_each_class(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest id of each class of near duplicates."""
    return near_duplicates.one_of_each_class(docs, "doc_id", "text")


def without_benchmark_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents of which a twentieth or more is benchmark text."""
    found = benchmark_overlap.find(docs, "text", read_table(spark, sf_dir, "benchmark"), "item_id", "text", "_found")
    return found.where(~benchmark_overlap.is_contaminated(F.col("_found.n_hit"), F.col("_found.n_words"))).drop("_found")


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of the documents with their places in sequences of 2048 tokens."""
    return sequence_packing.pack(sequence_packing.token_pieces(docs, "doc_id", "text", tokenizer_file("byte_bpe_50k.json")))


def _in_small_batches(stage: Callable) -> Callable:
    """``stage`` in a session that sends texts to Python workers 1,000 at a time, since both sides hold whole batches."""

    @wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1000")
        return stage(spark, docs, sf_dir)

    return run_stage


STAGES = [
    ("toxicity", _in_small_batches(without_toxic_documents)),
    ("boilerplate lines", _in_small_batches(without_boilerplate_lines)),
    ("near duplicates", _in_small_batches(one_of_each_class)),
    ("benchmark texts", _in_small_batches(without_benchmark_texts)),
    ("packing", _in_small_batches(packed)),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``; each result is stored in the shared scratch folder."""
    root = scratch_dir(spark, "corpus-pipeline")
    docs = read_table(spark, sf_dir, "documents")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{root}/{i}")
        docs = spark.read.parquet(f"{root}/{i}")
    return docs


if __name__ == "__main__":
    from fathom.session import build_session

    run(build_session(app_name="corpus-pipeline"), sys.argv[1]).write.parquet(sys.argv[2])
