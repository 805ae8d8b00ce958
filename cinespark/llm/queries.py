"""The text jobs over a folder of tables, each returning one row per document."""

from __future__ import annotations

import zlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinespark.llm import (
    backoff_lm,
    decontamination,
    jaccard_join,
    main_text,
    phrase_dedup,
    pii,
    quality_cascade,
    source_mixing,
    suffix_dedup,
    token_files,
    vector_codes,
    wordpiece_counts,
)
from cinespark.llm.texts import map_rows
from cinespark.llm.vectors import whole_vectors
from cinespark.session import checkpoint_root, fresh_dir


def table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables.rstrip('/')}/{name}.parquet")


def benchmark_passages(spark: SparkSession, tables: str) -> DataFrame:
    """How many words of each document lie in passages of the benchmark, and of which items."""
    found = decontamination.find_passages(table(spark, tables, "documents"), table(spark, tables, "benchmark"))
    items = F.array_sort(F.array_distinct("items"))
    n_hit = decontamination.covered("hits")
    return found.select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.size(items).cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", items), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"),
    )


def mixed_sources(spark: SparkSession, tables: str) -> DataFrame:
    """What the mix takes of each document."""
    mixed = source_mixing.mix(table(spark, tables, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def repeated_strings(spark: SparkSession, tables: str) -> DataFrame:
    """What is left of each document without strings of 100 bytes that occur earlier."""
    left = suffix_dedup.remove_repeated_strings(table(spark, tables, "documents"))
    return left.select("doc_id", F.col("n_units").alias("n_bytes"), "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def encoded_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Writes all documents as token files and checks them in by reading the files back."""
    return encode_and_read(spark, table(spark, tables, "documents"))


def encode_and_read(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Position, length and checksum of each document's tokens in newly written token files."""
    path = fresh_dir(spark, "token_files")
    token_files.write_token_files(docs, path, token_files.default_tokenizer())

    def work(batch):
        sums = [zlib.crc32(ids.as_buffer()) for ids in batch["ids"]]
        return {k: batch[k] for k in ("doc_id", "start", "n_tokens")} | {"ids_crc32": sums}

    return map_rows(token_files.read_token_files(spark, path), work, "doc_id long, start long, n_tokens long, ids_crc32 long")


def token_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Words and longest-match tokens of each document."""
    return wordpiece_counts.count_tokens(table(spark, tables, "documents"), wordpiece_counts.default_matcher())


def repeated_phrases(spark: SparkSession, tables: str) -> DataFrame:
    """What is left of each document without 13-word passages that an earlier document has."""
    left = phrase_dedup.remove_repeated_phrases(table(spark, tables, "documents"))
    return left.select("doc_id", F.col("n_units").alias("n_words"), "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def quality_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Text statistics of each document and whether the quality rules keep it."""
    return quality_cascade.assess(table(spark, tables, "documents"))


def similar_documents(spark: SparkSession, tables: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    checkpoint_root(spark)
    return jaccard_join.similar_documents(table(spark, tables, "documents"))


def personal_data(spark: SparkSession, tables: str) -> DataFrame:
    """Where each document holds personal data: the exact formats, counted, and all selected spans."""
    checkpoint_root(spark)
    found = pii.find_personal_data(table(spark, tables, "documents"))

    def count(rank: int) -> Column:
        return F.size(F.filter("exact", lambda span: span["rank"] == rank)).cast("long")

    counts = [count(rank).alias(f"n_{kind}") for rank, kind in enumerate(pii.KINDS)]
    return found.select("doc_id", *counts, F.sha2(pii.listed("exact"), 256).alias("base_sha256"), pii.listed("found").alias("spans"))


def language_model_scores(spark: SparkSession, tables: str) -> DataFrame:
    """How likely each document's text is under a back-off model of the collection."""
    return backoff_lm.score_texts(table(spark, tables, "documents"))


def compressed_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """The product code of each vector and how far it is from the vector."""
    vectors = whole_vectors(table(spark, tables, "embeddings"), F.col("vec_id").alias("id"), "label")
    coded = vector_codes.compress_vectors(vectors)
    return coded.select(F.col("id").alias("vec_id"), "code", "error", "label_error", "codebooks_sha256")


def page_texts(spark: SparkSession, tables: str) -> DataFrame:
    """The main text of every web page."""
    return main_text.extract_main_text(table(spark, tables, "pages"))
