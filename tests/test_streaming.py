"""The show-feed stream equals the batch computation, across restarts and retries."""

import os
import tempfile

from pyspark.sql import functions as F

from cinespark.sources.tables import load
from cinespark.streaming import showtimes as st
from tests.helpers import assert_same_rows, tables_dir


def split_feed(spark, parts=6):
    """Write the feed as several files in arrival order, late rows included.

    Rows are spread over files by a hash, so one arrival day reaches the
    stream across several micro-batches.
    """
    feed = load(spark, tables_dir("sf0.01"), "show_feed")
    root = tempfile.mkdtemp(prefix="cinespark-feed-")
    src = os.path.join(root, "feed")
    part = F.pmod(F.xxhash64("show_id", "arrived_at"), F.lit(parts))
    for i in range(parts):
        feed.filter(part == i).coalesce(1).write.parquet(os.path.join(src, f"batch={i}"))
    return feed, root, src + "/*"


def test_stream_equals_batch_and_restart_adds_nothing(spark):
    feed, root, src = split_feed(spark)
    out, ckpt = os.path.join(root, "out"), os.path.join(root, "ckpt")
    st.run_top_durations_stream(spark, src, out, ckpt, max_files_per_trigger=1)
    expected = st.top_durations_batch(feed).select(*st.TOP_DURATION_COLUMNS).toPandas()
    assert_same_rows(st.read_result(spark, out, st.TOP_DURATION_COLUMNS), expected)
    # A restart from the checkpoint finds no new files and changes nothing.
    st.run_top_durations_stream(spark, src, out, ckpt, max_files_per_trigger=1)
    assert_same_rows(st.read_result(spark, out, st.TOP_DURATION_COLUMNS), expected)


def test_retried_batch_replaces_rather_than_repeats(spark):
    feed = load(spark, tables_dir("sf0.01"), "show_feed")
    out = os.path.join(tempfile.mkdtemp(prefix="cinespark-retry-"), "out")
    store = st._store_in(out, 10)
    store(feed, 0)
    stored = spark.read.parquet(out).count()
    store(feed, 0)
    assert spark.read.parquet(out).count() == stored
    expected = st.top_durations_batch(feed).select(*st.TOP_DURATION_COLUMNS).toPandas()
    assert_same_rows(st.read_result(spark, out, st.TOP_DURATION_COLUMNS), expected)


def test_title_filter_ranks_per_day(spark):
    feed, root, src = split_feed(spark, parts=3)
    title = feed.groupBy("movie").count().orderBy(F.desc("count"), "movie").first()["movie"]
    out, ckpt = os.path.join(root, "out_t"), os.path.join(root, "ckpt_t")
    st.run_top_durations_stream(spark, src, out, ckpt, title=title, max_files_per_trigger=2)
    got = st.read_result(spark, out, st.SHOW_ROW_COLUMNS)
    expected = st.top_durations_batch(feed, title=title).select(*st.SHOW_ROW_COLUMNS).toPandas()
    assert_same_rows(got, expected)
    assert got.filter(F.col("movie") != title).count() == 0
    assert got.groupBy("batch_date").count().agg(F.max("count")).first()[0] <= 10


def test_registered_stream_job_on_odd_tables(spark):
    tables = tables_dir("odd")
    got = st.stream_batch_top_durations(spark, tables)
    expected = st.top_durations_batch(load(spark, tables, "show_feed")).select(*st.TOP_DURATION_COLUMNS)
    assert_same_rows(got, expected.toPandas())


def test_running_stream_stops_on_request(spark):
    feed, root, src = split_feed(spark, parts=2)
    out = os.path.join(root, "out_running")
    query = st.run_top_durations_stream(spark, src, out, os.path.join(root, "ckpt_running"), interval="1 second")
    query.processAllAvailable()
    assert query.isActive
    query.stop()
    expected = st.top_durations_batch(feed).select(*st.TOP_DURATION_COLUMNS).toPandas()
    assert_same_rows(st.read_result(spark, out, st.TOP_DURATION_COLUMNS), expected)
