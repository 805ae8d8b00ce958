"""Ratings stored by movie are counted and joined without being shuffled again."""

from cinespark.plans.history import monthly_ratings, store_by_movie

ROWS = [(1, 7, 4.0, "2020-01-05"), (1, 7, 4.0, "2020-01-05"), (2, 7, 2.0, "2020-03-01"), (3, 7, 3.0, None), (3, 8, 5.0, "2020-01-31")]


def test_reports_by_movie_need_no_exchange(spark, tmp_path):
    ratings = spark.createDataFrame(ROWS, "userId bigint, movieId bigint, rating double, rated_at string")
    ratings = ratings.selectExpr("userId", "movieId", "rating", "CAST(rated_at AS timestamp_ntz) AS rated_at")
    stored = store_by_movie(ratings, str(tmp_path / "stored"), 4)
    months = monthly_ratings(stored)
    found = {(r.movieId, r.month and r.month.month): tuple(r)[2:] for r in months.collect()}
    assert found == {
        (7, 1): (1, 4.0, 1, 4.0),
        (7, 3): (1, 2.0, 2, 3.0),
        (7, None): (1, 3.0, 3, 3.0),
        (8, 1): (1, 5.0, 1, 5.0),
    }
    plan = months._jdf.queryExecution().executedPlan().toString()
    assert "Bucketed: true" in plan and "Exchange" not in plan


def test_a_large_movie_is_written_by_several_tasks(spark, tmp_path):
    rows = [(user, 7 if user % 10 else 8, 3.0, None) for user in range(200)]
    ratings = spark.createDataFrame(rows + rows[:50], "userId bigint, movieId bigint, rating double, rated_at timestamp_ntz")
    stored = store_by_movie(ratings, str(tmp_path / "stored"), 4, most=50)
    assert sorted(map(tuple, stored.select("userId", "movieId").collect())) == sorted(row[:2] for row in rows)
    sizes = stored.where("movieId = 7").groupBy("_metadata.file_name").count().collect()
    assert len(sizes) > 1 and max(size["count"] for size in sizes) < 180
    plan = monthly_ratings(stored)._jdf.queryExecution().executedPlan().toString()
    assert "Bucketed: true" in plan and "Exchange" not in plan
