"""Hot keys give the same answers as pandas; small generic operators behave."""

import random

import pandas as pd
from pyspark.sql import functions as F

from cinespark.operators.relational import (
    distinct_rows,
    head,
    min_support_filter,
    project_rename,
    sql_over_views,
    union_all,
)
from cinespark.plans.ratings import favourites_of


def skewed_ratings(n=6000, seed=4):
    """A third of the rows belong to movie 1 and a fifth to user 1."""
    rng = random.Random(seed)
    rows = []
    for _ in range(n):
        movie = 1 if rng.random() < 1 / 3 else rng.randint(2, 400)
        user = 1 if rng.random() < 0.2 else rng.randint(2, 900)
        rows.append((user, movie, rng.randint(1, 10) / 2))
    return rows


def test_support_filter_with_hot_keys(spark):
    rows = skewed_ratings()
    df = spark.createDataFrame(rows, "userId bigint, movieId bigint, rating double").repartition(9)
    got = sorted(map(tuple, min_support_filter(df, "userId", "movieId", 5, 5).collect()))
    pdf = pd.DataFrame(rows, columns=["userId", "movieId", "rating"])
    users = pdf.groupby("userId").size()
    movies = pdf.groupby("movieId").size()
    keep = pdf[pdf.userId.map(users).ge(5) & pdf.movieId.map(movies).ge(5)]
    assert got == sorted(map(tuple, keep.itertuples(index=False)))


def test_favourites_with_a_hot_user(spark):
    rows = skewed_ratings(seed=9)
    df = spark.createDataFrame(rows, "userId bigint, movieId bigint, rating double").repartition(7)
    got = sorted(map(tuple, favourites_of(df).collect()))
    pdf = pd.DataFrame(rows, columns=["userId", "movieId", "rating"])
    best = pdf.groupby("userId").rating.transform("max")
    want = pdf[pdf.rating == best].drop_duplicates()
    assert got == sorted(map(tuple, want.itertuples(index=False)))


def test_generic_operators(spark):
    df = spark.createDataFrame([(1, "a"), (1, "a"), (2, None)], "k int, v string")
    renamed = project_rename(df, {"k": "id", "v": "value"}, prefix="x_")
    assert renamed.columns == ["x_id", "x_value"]
    assert distinct_rows(df).count() == 2
    assert distinct_rows(df, ["k"]).count() == 2
    assert union_all(df, df, df).count() == 9
    assert [r.k for r in head(df, 1, [F.desc("k")]).collect()] == [2]
    out = sql_over_views(spark, {"t": df}, "SELECT k, count(*) AS n FROM t GROUP BY k ORDER BY k")
    assert [tuple(r) for r in out.collect()] == [(1, 2), (2, 1)]
