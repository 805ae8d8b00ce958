"""Each user's newest valid rating of each movie, merged from batches as they arrive.

Ratings come in files, some late and some sent again.  Every micro-batch is
merged into a written table that keeps one row per user and movie, so reports
on current opinions need no pass over the rating history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from cinespark.functions.columns import valid_rating
from cinespark.plans.ratings import VALID_RATING_PREDICATE
from cinespark.session import checkpoint_root, fresh_dir
from cinespark.sources.merged import MergedTable
from cinespark.sources.tables import RATINGS, stream_path


def ratings_table(spark: SparkSession, root: str, buckets: int = 64) -> MergedTable:
    """The written table of current ratings: the latest rating wins, of simultaneous ones the highest."""
    return MergedTable(spark, root, RATINGS, ["userId", "movieId"], ["rated_at", "rating"], buckets)


def merge_ratings(table: MergedTable, batch: DataFrame) -> None:
    """Bring a batch into ``table``; ratings off the half-star scale never count, even when they are newer."""
    table.merge(batch.where(valid_rating("rating")))


def run_current_ratings(
    spark: SparkSession, source: str, table: MergedTable, checkpoint_dir: str, max_files_per_trigger: int = 1000
) -> StreamingQuery:
    """Merge all files of folder ``source`` that the checkpoint does not know yet, in batches, and return the ended query."""
    checkpoint_root(spark)
    stream = spark.readStream.schema(RATINGS).option("maxFilesPerTrigger", max_files_per_trigger).parquet(source)
    query = (
        stream.writeStream.foreachBatch(lambda batch, _: merge_ratings(table, batch))
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return query


def current_ratings(spark: SparkSession, tables: str) -> DataFrame:
    """The table of current ratings after merging every file of ``ratings``."""
    run = fresh_dir(spark, "current_ratings")
    table = ratings_table(spark, f"{run}/table")
    run_current_ratings(spark, stream_path(tables, "ratings"), table, f"{run}/checkpoint")
    return table.read()


CURRENT_RATINGS_SQL = f"""
SELECT userId, movieId, rating, rated_at FROM ratings WHERE {VALID_RATING_PREDICATE}
QUALIFY row_number() OVER (PARTITION BY userId, movieId ORDER BY rated_at DESC NULLS LAST, rating DESC) = 1
"""
