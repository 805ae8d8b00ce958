"""Tables that hold the newest row per key and take batches in any order.

Rows are dealt to buckets by their key.  Merging a batch reads and rewrites
only the buckets that it touches, into a new folder, and then publishes a list
of the folders that now make up the table.  The list is one small file that
appears in one step, so readers see the table before or after a merge, never
between, and a merge that fails leaves nothing but an unused folder.

For each key the greatest row wins, by the ``order`` columns first.  That makes
merging safe to repeat: no order or cut of batches changes the table, and a
batch that is merged again changes nothing.

Folders of earlier versions are kept; a table has one writer at a time.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

VERSIONS = "version long, bucket int, folder string"


class MergedTable:
    """The table in folder ``root``, which is created by the first merge.

    ``schema`` has the columns, among them ``keys`` and ``order``.  ``buckets``
    cannot change later; a bucket should fit into a few tasks.
    """

    def __init__(
        self, spark: SparkSession, root: str, schema: StructType, keys: Sequence[str], order: Sequence[str], buckets: int = 64
    ) -> None:
        self.spark, self.root, self.schema = spark, root.rstrip("/"), schema
        self.keys, self.buckets = list(keys), buckets
        self.rest = [*order, *(c for c in schema.names if c not in {*keys, *order})]

    def versions(self) -> DataFrame:
        """All published lists of folders."""
        try:
            return self.spark.read.schema(VERSIONS).json(f"{self.root}/versions/*")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], VERSIONS)

    def _current(self) -> tuple[int, dict[int, str]]:
        """The latest version and its folder for each bucket, at most ``buckets`` entries."""
        versions = self.versions()
        latest = versions.agg(F.max("version")).first()[0]
        rows = versions.where(F.col("version") == F.lit(latest)).collect()
        return latest or 0, {row.bucket: row.folder for row in rows}

    def _read(self, folders: dict[int, str]) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*(f"{folder}/bucket={bucket}" for bucket, folder in folders.items()))

    def read(self, version: int | None = None) -> DataFrame:
        """The table as of now, or as of an earlier ``version``."""
        if version is None:
            return self._read(self._current()[1])
        rows = self.versions().where(F.col("version") == version).collect()
        return self._read({row.bucket: row.folder for row in rows})

    def merge(self, batch: DataFrame) -> int:
        """Bring in the rows of ``batch`` and return the number of the table's version.

        Rows with a NULL in a key are rows of that key like any other.  An
        empty batch publishes nothing.
        """
        folder = f"{self.root}/data/{uuid.uuid4().hex}"
        bucket = F.pmod(F.xxhash64(*self.keys), F.lit(self.buckets)).cast("int")
        # Stored first: the batch is then computed once, and its buckets are known without reading it.
        self._newest(batch.select(*self.schema.names)).withColumn("bucket", bucket).write.partitionBy("bucket").parquet(f"{folder}/batch")
        arrived = self.spark.read.schema(StructType([*self.schema.fields, StructField("bucket", IntegerType())])).parquet(f"{folder}/batch")
        touched = {row.bucket for row in arrived.select("bucket").distinct().collect()}
        version, folders = self._current()
        if not touched:
            return version
        known = self._read({b: f for b, f in folders.items() if b in touched})
        merged = self._newest(known.unionByName(arrived.drop("bucket"))).withColumn("bucket", bucket)
        merged.write.partitionBy("bucket").parquet(f"{folder}/table")
        folders |= {b: f"{folder}/table" for b in touched}
        rows = [(version + 1, b, f) for b, f in sorted(folders.items())]
        self.spark.createDataFrame(rows, VERSIONS).coalesce(1).write.json(f"{self.root}/versions/{version + 1}")
        return version + 1

    def _newest(self, rows: DataFrame) -> DataFrame:
        """The greatest row of each key; partial aggregation keeps repeated keys out of the shuffle."""
        best = rows.groupBy(*self.keys).agg(F.max(F.struct(*self.rest)).alias("best"))
        return best.select(*self.keys, "best.*").select(*self.schema.names)
