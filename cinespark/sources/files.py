"""CSV files and JSON document collections.

CSV is written and read with quoting that survives commas, double quotes
(doubled), line breaks inside values and leading or trailing spaces: a NULL
is an unquoted empty field and an empty string a quoted one.  Multi-line CSV
cannot be split inside a file, so large exports should be written as many
files (one per partition), which Spark reads in parallel.

A document collection is a folder of JSON Lines files, one document per line,
as a document store exports it.  Reading always uses a declared schema, so an
absent field becomes NULL and store-specific extra fields are ignored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

CSV_WRITE_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "escapeQuotes": "true",
    "nullValue": "",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "lineSep": "\n",
    "encoding": "UTF-8",
}

CSV_READ_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    # The parser hands an unquoted empty field over as the null marker and a
    # quoted one as the empty value; a marker that text never holds keeps
    # NULL and '' apart.
    "nullValue": "\u0000",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "PERMISSIVE",
    "encoding": "UTF-8",
}


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write ``df`` as headed, quoted CSV files into folder ``path``."""
    df.write.mode(mode).options(**CSV_WRITE_OPTIONS).csv(path)


def read_csv(
    spark: SparkSession, path: str, schema: T.StructType | None = None, sep: str = ","
) -> DataFrame:
    """Read headed CSV; with no ``schema`` the column types are inferred."""
    reader = spark.read.options(**CSV_READ_OPTIONS).option("sep", sep)
    if schema is None:
        reader = reader.option("inferSchema", "true")
    else:
        reader = reader.schema(schema)
    return reader.csv(path)


def write_documents(df: DataFrame, path: str, keep_nulls: bool = True, mode: str = "append") -> None:
    """Append one JSON document per row to the collection folder ``path``.

    With ``keep_nulls`` NULL fields are written as ``null`` instead of being
    left out of the document.
    """
    df.write.mode(mode).option("ignoreNullFields", "false" if keep_nulls else "true").json(path)


def read_documents(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Scan a whole document collection into a table with a declared schema."""
    return spark.read.schema(schema).option("mode", "PERMISSIVE").json(path)
