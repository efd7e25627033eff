"""The corpus operators applied to the tables of a data folder, one function for each report.

Every function takes ``(spark, root)``; ``root`` holds one parquet table per name. Documents have
``doc_id`` and ``text``; ``labels`` marks some of them as toxic or as good.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fathom.llm import (
    benchmark_overlap,
    boilerplate_lines,
    fill_in_middle,
    license_texts,
    near_duplicates,
    personal_data,
    quality_neighbours,
    rule_outliers,
    sequence_packing,
    target_sampling,
    vector_search,
    word_pieces,
)
from fathom.session import read_table


def _fold(key: str, folds: int) -> Column:
    """A fixed split of the documents by the checksum of their id's digits."""
    return F.crc32(F.coalesce(F.col(key).cast("string"), F.lit("")).cast("binary")) % folds


def benchmark_hits(spark: SparkSession, root: str) -> DataFrame:
    """Which documents hold passages of the benchmark, and whether these make up a twentieth of their words."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    found = benchmark_overlap.find(docs, "text", read_table(spark, root, "benchmark"), "item_id", "text", "found").select("doc_id", "found.*")
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        benchmark_overlap.is_contaminated(F.col("n_hit"), F.col("n_words")).alias("contaminated"),
        "passages",
    )


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names, which the workers read as well."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Pieces of all documents with their place in training sequences of 2048 tokens."""
    docs = read_table(spark, root, "documents")
    return sequence_packing.pack(sequence_packing.token_pieces(docs, "doc_id", "text", tokenizer_file("byte_bpe_50k.json")))


def near_duplicate_classes(spark: SparkSession, root: str) -> DataFrame:
    """The near-duplicate class of each document, with its number of links to different texts and of exact copies."""
    return near_duplicates.classes(read_table(spark, root, "documents"), "doc_id", "text")


def personal_data_spans(spark: SparkSession, root: str) -> DataFrame:
    """Where each document holds personal data: counts and digest of the sure spans, and all spans."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    found = personal_data.find(docs, "doc_id", "text", personal_data.fit(docs, "text"))
    return found.select(
        "doc_id",
        *(personal_data.count_of(k, F.col("base")).alias(f"n_{k}") for k in personal_data.KINDS),
        F.sha2(personal_data.as_text(F.col("base")).cast("binary"), 256).alias("base_sha256"),
        personal_data.as_text(F.array_sort(F.concat("base", "added"))).alias("spans"),
        F.size("added").cast("long").alias("n_added"),
    )


def lines_without_boilerplate(spark: SparkSession, root: str) -> DataFrame:
    """The visible text of each web page without the lines that over a tenth of its host's pages share."""
    pages = read_table(spark, root, "pages").select("page_id", "url", "html")
    host, lines = boilerplate_lines.host(F.col("url")), boilerplate_lines.visible_lines(F.col("html"))
    split = boilerplate_lines.split_by_frequency(pages, host, lines, ["page_id"])
    return split.select(
        "page.page_id",
        F.col("site").alias("host"),
        F.size(F.coalesce("lines", F.array())).cast("long").alias("n_lines"),
        (F.size(F.coalesce("lines", F.array())) - F.size(F.coalesce("kept", F.array()))).cast("long").alias("n_dropped"),
        F.array_join("kept", "\n").alias("text"),
    )


def word_piece_counts(spark: SparkSession, root: str) -> DataFrame:
    """Greedy word pieces of each document for a lower-case vocabulary of 49,000 pieces."""
    counts = word_pieces.piece_counts(tokenizer_file("word_bpe_49k.json"))
    return read_table(spark, root, "documents").select("doc_id", counts("text").alias("c")).select("doc_id", "c.*")


def license_notices(spark: SparkSession, root: str) -> DataFrame:
    """Licence notices of each document with their places."""
    docs = read_table(spark, root, "documents")
    found = docs.select("doc_id", license_texts.scanner()("text").alias("notices"))
    return found.select("doc_id", F.size("notices").cast("long").alias("n_notices"), F.array_distinct("notices.license").alias("licenses"), "notices")


def fill_in_middle_examples(spark: SparkSession, root: str) -> DataFrame:
    """Every document as a fill-in-the-middle example: its form, lengths and digests of the example and of the text rebuilt from it."""
    made = fill_in_middle.rearrange(read_table(spark, root, "documents"), "doc_id", "text")
    digest = lambda x: F.sha2(x.cast("binary"), 256)
    restored = fill_in_middle.restore(F.col("output"), F.col("form"))
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars", digest(F.col("output")).alias("output_sha256"), digest(restored).alias("restored_sha256"))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 20 vectors with the highest inner product for every 20th embedding, with components rounded down to 64ths."""
    vectors = read_table(spark, root, "embeddings").select("vec_id", vector_search.on_grid(F.col("embedding"), 64).alias("v"))
    found = vector_search.nearest(vectors, "vec_id", "v", F.col("vec_id") % 20 == 0)
    return found.select("query_id", "rank", F.col("match_id").alias("vec_id"), "score")


def documents_like_the_benchmark(spark: SparkSession, root: str) -> DataFrame:
    """Importance weights of all documents towards the benchmark, and the rank of each one in a sample of a quarter of them."""
    docs, target = read_table(spark, root, "documents"), read_table(spark, root, "benchmark")
    return target_sampling.resample(docs, "doc_id", "text", target, "text").select("doc_id", "n_features", "weight", "score", "rank", "n_words")
