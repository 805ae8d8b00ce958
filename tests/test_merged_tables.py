"""Tables that batches are merged into: current ratings and the show board."""

import datetime
import os
import random
import tempfile

import pytest
from pyspark.sql import functions as F

from cinespark.sources.merged import MergedTable
from cinespark.sources.tables import RATINGS, SHOW_FEED, load
from cinespark.streaming import current_ratings as cr
from cinespark.streaming import show_board as sb
from tests.helpers import assert_same_rows, duck, tables_dir


def new_dir(name):
    return os.path.join(tempfile.mkdtemp(prefix="cinespark-merged-"), name)


def deal(frame, parts, seed):
    """``frame`` cut into ``parts`` at random; the rows differ with ``seed``."""
    part = F.pmod(F.xxhash64(F.lit(seed), *frame.columns), F.lit(parts))
    return [frame.where(part == number) for number in range(parts)]


@pytest.mark.parametrize("seed", [1, 2])
def test_batches_in_any_order_and_twice_give_one_table(spark, seed):
    tables = tables_dir("odd")
    batches = deal(load(spark, tables, "ratings"), 3, seed)
    random.Random(seed).shuffle(batches)
    table = cr.ratings_table(spark, new_dir("ratings"), buckets=4)
    for batch in [*batches, batches[0]]:
        cr.merge_ratings(table, batch)
    assert_same_rows(table.read(), duck(tables, cr.CURRENT_RATINGS_SQL))


def test_merge_rewrites_only_touched_buckets_and_keeps_versions(spark):
    day = datetime.datetime(2019, 5, 1)
    rows = [(user, 1, 3.0, day) for user in range(200)]
    table = MergedTable(spark, new_dir("table"), RATINGS, ["userId", "movieId"], ["rated_at", "rating"], 8)
    assert table.read().count() == 0
    assert table.merge(spark.createDataFrame(rows, RATINGS)) == 1
    before = table._current()[1]
    assert table.merge(spark.createDataFrame([(7, 1, 5.0, day + datetime.timedelta(1))], RATINGS)) == 2
    after = table._current()[1]
    assert sum(before[bucket] != after[bucket] for bucket in before) == 1
    assert table.merge(spark.createDataFrame([], RATINGS)) == 2
    assert table.read().where("rating = 5").count() == 1 and table.read().count() == 200
    assert table.read(version=1).where("rating = 5").count() == 0


def test_failed_merge_leaves_the_table(spark):
    table = MergedTable(spark, new_dir("table"), RATINGS, ["userId", "movieId"], ["rated_at", "rating"], 2)
    good = spark.createDataFrame([(1, 1, 3.0, datetime.datetime(2019, 5, 1))], RATINGS)
    table.merge(good)
    bad = good.withColumn("rating", F.raise_error("made to fail").cast("double"))
    with pytest.raises(Exception, match="made to fail"):
        table.merge(bad)
    assert [row.rating for row in table.read().collect()] == [3.0]


def test_ratings_job_resumes_with_new_files_only(spark):
    tables = tables_dir("odd")
    first, second = deal(load(spark, tables, "ratings"), 2, 3)
    source, table = new_dir("source"), cr.ratings_table(spark, new_dir("table"), buckets=3)
    checkpoint = new_dir("checkpoint")
    for number, batch in enumerate((first, second)):
        batch.coalesce(1).write.parquet(f"{source}/batch={number}")
        cr.run_current_ratings(spark, f"{source}/*", table, checkpoint)
        assert table._current()[0] == number + 1
    cr.run_current_ratings(spark, f"{source}/*", table, checkpoint)
    assert table._current()[0] == 2
    assert_same_rows(table.read(), duck(tables, cr.CURRENT_RATINGS_SQL))


def test_registered_jobs_equal_sql(spark):
    for tables in (tables_dir("odd"), tables_dir("sf0.001")):
        assert_same_rows(cr.current_ratings(spark, tables), duck(tables, cr.CURRENT_RATINGS_SQL))
        assert_same_rows(sb.show_board_stream(spark, tables), duck(tables, sb.SHOW_BOARD_SQL))


def test_board_is_current_after_each_batch_and_survives_a_stop(spark):
    """Late, repeated and tied snapshots across batches, with a stop in between."""
    noon = datetime.datetime(2019, 12, 1, 12)

    def snapshot(show, minutes, seats, movie="Boats"):
        return (show, movie, "99 min", "Hall 1", "2019-12-02", "18:00", seats, None if minutes is None else noon + datetime.timedelta(minutes=minutes))

    batches = [
        [snapshot(1, 5, "A1 A2 A2 AA3"), snapshot(2, 1, None), snapshot(3, None, "B1")],
        [snapshot(1, 5, "A1 A2 A2 AA3"), snapshot(1, 2, "A1 A2 A3"), snapshot(2, 1, "C1 C2")],  # sent again, late, tied
        [snapshot(1, 9, ""), snapshot(2, 1, "C1 C2", None), snapshot(3, 0, "B1 T20 T21")],
    ]
    source, board, checkpoint = new_dir("feed"), new_dir("board"), new_dir("checkpoint")
    seen = []
    for number, rows in enumerate(batches):
        seen += rows
        spark.createDataFrame(rows, SHOW_FEED).coalesce(1).write.parquet(f"{source}/batch={number}")
        query = sb.run_show_board(spark, f"{source}/*", board, checkpoint, interval="1 second")
        query.processAllAvailable()
        query.stop()
        expected = sb.current_shows(spark.createDataFrame(seen, SHOW_FEED))
        assert_same_rows(sb.board_table(spark, board).read(), expected.toPandas())
    shows = {row.show_id: (row.free_seats, row.snapshots) for row in sb.board_table(spark, board).read().collect()}
    assert shows == {1: (0, 3), 2: (0, 3), 3: (2, 2)}
