"""Cast and crew as tables: one typed row per credit instead of a text per film.

The raw table keeps each film's cast and crew as lists of records written as
Python literals.  They are decoded once, in Arrow batches, into a stored table
of lists, from which the cast, the crew and the lists that cannot be read are
written as tables of their own.
"""

from __future__ import annotations

import ast
from typing import Any

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinespark.session import fresh_dir
from cinespark.sources.tables import load

PERSON = "person_id long, name string, gender int, role string, department string, profile_path string"
#: The record fields behind each column of PERSON, for both kinds of list.
FIELDS = {
    "cast": ("id", "name", "gender", "character", None, "profile_path"),
    "crew": ("id", "name", "gender", "job", "department", "profile_path"),
}
#: Columns that hold numbers and the bits that these may take.
NUMBERS = {0: 63, 2: 31}


def _value(record: dict, place: int, field: str | None) -> Any:
    value = record.get(field)
    if place not in NUMBERS:
        return None if value is None else str(value)
    return value if type(value) is int and value.bit_length() <= NUMBERS[place] else None


def decoded_records(text: str | None, kind: str) -> list[tuple] | None:
    """The records of one list in the order of PERSON; NULL gives none, and text that is no list of records None."""
    if text is None:
        return []
    try:
        records = ast.literal_eval(text)
    except (ValueError, TypeError, SyntaxError, MemoryError, RecursionError):
        return None
    if not isinstance(records, list) or not all(isinstance(record, dict) for record in records):
        return None
    return [tuple(_value(record, *field) for field in enumerate(FIELDS[kind])) for record in records]


def write_film_people(credits: DataFrame, out_dir: str) -> dict[str, DataFrame]:
    """Write the tables ``cast``, ``crew`` and ``quarantine`` below ``out_dir`` and return them.

    Rows that share an id are copies and count once.  A credit is a row of
    ``id``, its ``position`` in the list and the person; a field that is
    missing, ``None`` or of another type is NULL.  A value that is no list of
    records goes to ``quarantine`` with its ``id``, ``kind`` and ``text``, and
    the film's other list still counts.
    """
    spark = credits.sparkSession

    @F.pandas_udf(f"array<struct<{PERSON.replace(' ', ': ').replace(',:', ',')}>>")
    def records(kinds: pd.Series, texts: pd.Series) -> pd.Series:
        return pd.Series([decoded_records(text, kind) for kind, text in zip(kinds, texts)], dtype=object)

    films = credits.groupBy("id").agg(F.min(F.struct("cast", "crew")).alias("film"))
    kinds = F.array(*(F.struct(F.lit(kind).alias("kind"), F.col(f"film.{kind}").alias("text")) for kind in FIELDS))
    lists = films.select("id", F.inline(kinds)).withColumn("people", records("kind", "text"))
    unreadable = F.when(F.col("people").isNull(), F.col("text"))
    lists.select("id", "kind", unreadable.alias("text"), "people").write.partitionBy("kind").parquet(f"{out_dir}/lists")
    lists = spark.read.parquet(f"{out_dir}/lists")

    tables = {kind: lists.where(F.col("kind") == kind).select("id", F.posexplode("people").alias("position", "person")) for kind in FIELDS}
    tables = {kind: people.select("id", "position", "person.*") for kind, people in tables.items()}
    tables["quarantine"] = lists.where("people IS NULL").select("id", F.col("kind").cast("string"), "text")
    for name, rows in tables.items():
        rows.write.parquet(f"{out_dir}/{name}")
    return {name: spark.read.parquet(f"{out_dir}/{name}") for name in tables}


def film_people(spark: SparkSession, tables: str) -> DataFrame:
    """Every credit of every film, cast and crew."""
    written = write_film_people(load(spark, tables, "credits"), fresh_dir(spark, "film_people"))
    cast, crew = (written[kind].withColumn("kind", F.lit(kind)) for kind in FIELDS)
    return cast.unionByName(crew).select("id", "kind", "position", "person_id", "name", "gender", "role", "department", "profile_path")


def unreadable_credits(spark: SparkSession, tables: str) -> DataFrame:
    """The cast and crew lists that are held back because they are no lists of records."""
    return write_film_people(load(spark, tables, "credits"), fresh_dir(spark, "film_people"))["quarantine"]
