"""Turns the ``documents`` table into token files for training, one stage after the other.

    from corpus_pipeline import run
    run(spark, "/data/tables").show()

Every stage reads what the one before it has written, so a failed run loses
one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cinespark.llm import decontamination, jaccard_join, quality_cascade, queries, source_mixing
from cinespark.session import checkpoint_root, fresh_dir


def apply_quality_rules(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents that a quality rule rejects."""
    return quality_cascade.keep_good(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    checkpoint_root(spark)
    return jaccard_join.keep_one_of_each(docs)


def remove_benchmark_texts(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    return decontamination.drop_contaminated(docs, queries.table(spark, tables, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Repeat documents so that the sources reach their target shares."""
    return source_mixing.repeat_rows(docs)


def write_tokens(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Write the token files and return each document's place in them."""
    return queries.encode_and_read(spark, docs)


STAGES = [
    ("quality rules", apply_quality_rules),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", remove_benchmark_texts),
    ("source mixing", mix_sources),
    ("token files", write_tokens),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to ``documents``; each stage's result is written as Parquet and read again."""
    docs = queries.table(spark, tables, "documents")
    root = fresh_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{root}/stage-{number}"
        stage(spark, docs, tables).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
