"""The show feed as a stream: the longest shows of each arrival day.

A logical batch is the calendar date of ``arrived_at``.  Late rows (snapshots
that arrive out of order) can reach a day after other micro-batches already
delivered rows of that day.  So each micro-batch stores its own longest shows
per day, and reading the result ranks the stored rows of all batches.  The
longest shows of a day are among the longest of its batches, so the result
always equals the one computed over everything seen so far.

The query checkpoints its source offsets.  Every micro-batch has a folder of
its own under its number, which a retry after a failure writes anew.  So the
output folder belongs to one checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cinespark.functions.columns import leading_int
from cinespark.operators.relational import top_k_per_key
from cinespark.session import checkpoint_root, fresh_dir
from cinespark.sources.tables import SHOW_FEED, stream_path

FEED_COLUMNS = [f.name for f in SHOW_FEED.fields]


def _ranked(rows: DataFrame, k: int) -> DataFrame:
    order = [
        F.col("duration_min").desc_nulls_last(),
        F.col("show_id").asc(),
        F.col("arrived_at").asc(),
        *[F.col(c).asc_nulls_first() for c in ("movie", "duration", "house", "show_date", "show_time", "seats")],
    ]
    return top_k_per_key(rows, ["batch_date"], order, k).withColumn("rank", F.col("rank").cast("int"))


def _prepare(rows: DataFrame) -> DataFrame:
    return rows.select(*FEED_COLUMNS).withColumn("batch_date", F.to_date("arrived_at")).withColumn(
        "duration_min", leading_int("duration")
    )


def top_durations_batch(feed: DataFrame, k: int = 10, title: str | None = None) -> DataFrame:
    """The same result computed on a static table at once (for checks and backfills)."""
    rows = feed if title is None else feed.filter(F.col("movie") == title)
    return _ranked(_prepare(rows).distinct(), k)


def _store_in(out_dir: str, k: int):
    """Stores each micro-batch's own top ``k`` per day in the batch's folder."""

    def store(batch: DataFrame, batch_id: int) -> None:
        rows = _ranked(_prepare(batch).distinct(), k).drop("rank")
        rows.write.mode("overwrite").partitionBy("batch_date").parquet(f"{out_dir}/batch_id={batch_id}")

    return store


def run_top_durations_stream(
    spark: SparkSession,
    source: str,
    out_dir: str,
    checkpoint_dir: str,
    k: int = 10,
    title: str | None = None,
    max_files_per_trigger: int | None = None,
    interval: str | None = None,
) -> StreamingQuery:
    """Stream the feed folder ``source`` into ``out_dir``; a restart continues from the checkpoint.

    With an ``interval`` such as ``"5 seconds"`` the returned query keeps
    running in batches at that pace until it is stopped.  Without one, this
    waits until every file present at the start has been processed.
    """
    checkpoint_root(spark)
    reader = spark.readStream.schema(SHOW_FEED)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(source)
    if title is not None:
        stream = stream.filter(F.col("movie") == title)
    query = (
        stream.writeStream.foreachBatch(_store_in(out_dir, k))
        .option("checkpointLocation", checkpoint_dir)
        .trigger(**({"processingTime": interval} if interval else {"availableNow": True}))
        .start()
    )
    if not interval:
        query.awaitTermination()
    return query


def read_result(spark: SparkSession, out_dir: str, columns: list[str], k: int = 10) -> DataFrame:
    """The top ``k`` per day over all stored batches, with the given columns."""
    stored = _prepare(spark.createDataFrame([], SHOW_FEED)).schema
    return _ranked(spark.read.schema(stored).parquet(out_dir).distinct(), k).select(*columns)


TOP_DURATION_COLUMNS = ["batch_date", "rank", "show_id", "movie", "duration_min", "arrived_at"]
SHOW_ROW_COLUMNS = [
    "batch_date",
    "rank",
    "show_id",
    "movie",
    "duration",
    "duration_min",
    "house",
    "show_date",
    "show_time",
    "seats",
    "arrived_at",
]


def stream_batch_top_durations(spark: SparkSession, tables: str) -> DataFrame:
    """The ten longest shows of each arrival day, computed as a stream."""
    run = fresh_dir(spark, "top_durations")
    run_top_durations_stream(spark, stream_path(tables, "show_feed"), f"{run}/out", f"{run}/checkpoint")
    return read_result(spark, f"{run}/out", TOP_DURATION_COLUMNS)


def recommended_showtimes_stream(spark: SparkSession, tables: str, title: str | None = None) -> DataFrame:
    """Per arrival day, the ten longest shows of the recommended film, as a stream.

    Without ``title`` the film is the first-ranked now-showing recommendation
    of the user with the smallest id.
    """
    if title is None:
        from cinespark.plans.cinema import top_pick_title

        title = top_pick_title(spark, tables) or ""
    run = fresh_dir(spark, "recommended_showtimes")
    run_top_durations_stream(
        spark, stream_path(tables, "show_feed"), f"{run}/out", f"{run}/checkpoint", title=title
    )
    return read_result(spark, f"{run}/out", SHOW_ROW_COLUMNS)
