"""A board of every show's current state, kept up to date from the show feed.

The stream keeps one row of state per show: its latest snapshot and the hashes
of its distinct snapshots, so that late and repeated ones are recognised
however far apart they arrive.  After each batch the changed shows are merged
into the written board.  A row that has seen more snapshots is the newer one,
so a batch that is run again after a failure leaves the board as it is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from cinespark.functions.columns import is_seat_label, seat_list
from cinespark.session import checkpoint_root, fresh_dir
from cinespark.sources.merged import MergedTable
from cinespark.sources.tables import SHOW_FEED, stream_path

SHOW = ["movie", "duration", "house", "show_date", "show_time"]
BOARD = StructType(
    [
        *(SHOW_FEED[name] for name in ("show_id", *SHOW)),
        StructField("free_seats", IntegerType()),
        StructField("snapshots", LongType()),
        SHOW_FEED["arrived_at"],
    ]
)


def _nulls_last(name: str) -> list[Column]:
    return [F.col(name).isNull().alias(f"no_{name}"), F.col(name)]


def current_shows(feed: DataFrame) -> DataFrame:
    """One row per ``show_id`` of ``feed``, a table or a stream, as on the board.

    The latest snapshot has the greatest ``arrived_at``; of different rows tied
    there, the one with fewer seat labels, then the smaller texts, NULL last.
    ``free_seats`` counts its distinct labels that exist in the hall and
    ``snapshots`` the show's distinct rows.
    """
    age = F.expr("TIMESTAMP_NTZ'2100-01-01' - arrived_at")  # the smallest is the latest, in any time zone
    texts = [column for name in ("seats", *SHOW) for column in _nulls_last(name)]
    place = F.struct(age.isNull().alias("no_age"), age.alias("age"), F.size(F.coalesce(seat_list("seats"), F.array())).alias("labels"), *texts, "arrived_at")
    shows = feed.groupBy("show_id").agg(
        F.min(place).alias("latest"),
        F.collect_set(F.xxhash64(*SHOW_FEED.names)).alias("seen"),
    )
    free = F.size(F.filter(F.array_distinct(F.coalesce(seat_list("latest.seats"), F.array())), is_seat_label)).cast("int")
    return shows.select(
        "show_id",
        *(f"latest.{name}" for name in SHOW),
        free.alias("free_seats"),
        F.size("seen").cast("long").alias("snapshots"),
        "latest.arrived_at",
    )


def board_table(spark: SparkSession, board_dir: str) -> MergedTable:
    """The written board in ``board_dir``."""
    return MergedTable(spark, board_dir, BOARD, ["show_id"], ["snapshots"], buckets=16)


def run_show_board(
    spark: SparkSession,
    source: str,
    board_dir: str,
    checkpoint_dir: str,
    interval: str = "5 seconds",
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start keeping the board in ``board_dir`` from the feed folder ``source``, in batches every ``interval``.

    The query runs until it is stopped; started again with the same folders, it
    continues where it was.
    """
    checkpoint_root(spark)
    reader = spark.readStream.schema(SHOW_FEED)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    board = board_table(spark, board_dir)
    return (
        current_shows(reader.parquet(source))
        .writeStream.outputMode("update")
        .foreachBatch(lambda changed, _: board.merge(changed) and None)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(processingTime=interval)
        .start()
    )


def show_board_stream(spark: SparkSession, tables: str) -> DataFrame:
    """The board once the stream has taken in the whole feed."""
    run = fresh_dir(spark, "show_board")
    query = run_show_board(spark, stream_path(tables, "show_feed"), f"{run}/board", f"{run}/checkpoint")
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    return board_table(spark, f"{run}/board").read()


SHOW_BOARD_SQL = """
WITH feed AS (
    SELECT DISTINCT *, coalesce(list_filter(string_split(seats, ' '), lambda x: x <> ''), []) AS labels FROM show_feed
), ranked AS (
    SELECT *, count(*) OVER (PARTITION BY show_id) AS snapshots, row_number() OVER (
        PARTITION BY show_id ORDER BY arrived_at DESC NULLS LAST, len(labels), seats NULLS LAST, movie NULLS LAST,
        duration NULLS LAST, house NULLS LAST, show_date NULLS LAST, show_time NULLS LAST) AS place
    FROM feed
)
SELECT show_id, movie, duration, house, show_date, show_time,
       CAST(len(list_filter(list_distinct(labels), lambda x: regexp_full_match(x, '[A-T]([1-9]|1[0-9]|20)'))) AS INTEGER) AS free_seats,
       snapshots, arrived_at
FROM ranked WHERE place = 1
"""
