"""Texts as UTF-8 bytes in Arrow batches, and the shared definition of a word."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

ID, TEXT = "doc_id", "text"


def bodies(docs: DataFrame, *extra: str | Column, doc_id: str = ID, text: str = TEXT) -> DataFrame:
    """``doc_id`` and ``body``, the text's UTF-8 bytes; a NULL text is empty.

    Only these columns (and ``extra``) are read, so other columns of ``docs``
    can have any name.
    """
    body = F.coalesce(F.col(text).cast("string"), F.lit("")).cast("binary")
    return docs.select(F.col(doc_id).cast("long").alias("doc_id"), body.alias("body"), *extra)


def free_name(docs: DataFrame) -> str:
    """A column name that ``docs`` does not have."""
    return "own" + "_" * max(map(len, docs.columns))


def arrow_schema(ddl: str) -> pa.Schema:
    """The Arrow schema of a DDL column list, as Spark expects it back."""
    from pyspark.sql.pandas.types import to_arrow_schema

    return to_arrow_schema(StructType.fromDDL(ddl))


def map_rows(frame: DataFrame, work: Callable[[dict[str, list]], dict[str, object]], ddl: str) -> DataFrame:
    """Apply ``work`` to each Arrow batch: a dict of input columns to a dict of output columns."""
    schema = arrow_schema(ddl)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                out = work({name: batch.column(name) for name in batch.schema.names})
                yield pa.RecordBatch.from_arrays([_column(out[f.name], f.type) for f in schema], schema=schema)

    return frame.mapInArrow(run, ddl)


def byte_slices(batch: pa.RecordBatch, name: str, most: int = 4_000_000) -> Iterator[pa.RecordBatch]:
    """``batch`` in runs of rows whose ``name`` column holds at most ``most`` bytes, or one longer row."""
    sizes = pc.fill_null(pc.binary_length(batch.column(name)), 0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < len(ends):
        done = ends[start - 1] if start else 0
        stop = max(int(np.searchsorted(ends, done + most, "right")), start + 1)
        yield batch.slice(start, stop - start)
        start = stop


def map_slices(frame: DataFrame, name: str, work: Callable[[dict[str, list]], dict[str, object]], ddl: str) -> DataFrame:
    """Like ``map_rows``, a few megabytes of the long column ``name`` at a time."""
    schema = arrow_schema(ddl)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in byte_slices(batch, name):
                out = work({column: part.column(column) for column in part.schema.names})
                yield pa.RecordBatch.from_arrays([_column(out[f.name], f.type) for f in schema], schema=schema)

    return frame.mapInArrow(run, ddl)


def _column(values, kind: pa.DataType) -> pa.Array:
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    return values if isinstance(values, pa.Array) and values.type == kind else pa.array(values, type=kind)


def words(body: bytes) -> list[bytes]:
    """The runs of bytes other than ASCII white space (0x20, 0x09 to 0x0D)."""
    return body.split()
