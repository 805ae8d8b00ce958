"""Ratings stored by movie, and reports per movie that read them without a shuffle."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinespark.operators.relational import large_keys
from cinespark.plans.catalog import titles_by_tmdb_id
from cinespark.plans.ratings import RATINGS_INGEST_SQL, valid_ratings
from cinespark.session import fresh_dir
from cinespark.sources.tables import load


def dealt_by_movie(ratings: DataFrame, buckets: int, most: int) -> DataFrame:
    """The distinct rows of ``ratings``, each movie's in one task, or in several if it has more than ``most`` rows."""
    parts = large_keys(ratings, "movieId", most)
    total = parts.agg(F.sum("parts")).first()[0]
    if total is None:
        return ratings.repartition(buckets, "movieId").distinct()
    others = ratings.join(F.broadcast(parts), "movieId", "left_anti").repartition(buckets, "movieId").distinct()
    # Equal rows get the same part.
    part = F.pmod(F.xxhash64(*ratings.columns), F.col("parts")).alias("part")
    large = ratings.join(F.broadcast(parts), "movieId").select(*ratings.columns, part)
    return others.unionByName(large.repartition(total, "movieId", "part").distinct().drop("part"))


def store_by_movie(ratings: DataFrame, path: str, buckets: int = 200, most: int = 200_000) -> DataFrame:
    """Write the distinct rows of ``ratings`` to the new folder ``path``, bucketed by movie, and return the table.

    All rows of a movie stand in one bucket, so grouping or joining the table
    by ``movieId`` needs no exchange of ratings.  Movies with more than ``most``
    rows are written by several tasks, each adding a file to the bucket.  The
    table is also known to the session's catalog, under a new name.
    """
    name = f"ratings_by_movie_{uuid.uuid4().hex[:12]}"
    rows = dealt_by_movie(ratings, buckets, most)
    rows.write.bucketBy(buckets, "movieId").sortBy("movieId", "rated_at").option("path", path).saveAsTable(name)
    return ratings.sparkSession.table(name)


def monthly_ratings(stored: DataFrame) -> DataFrame:
    """Per movie and month: number and mean of its ratings, in that month and up to its end.

    Ratings without a time have a NULL month, which comes last.
    """
    month = F.trunc("rated_at", "month").alias("month")
    months = stored.groupBy("movieId", month).agg(F.count("*").alias("ratings"), F.sum("rating").alias("total"))
    so_far = Window.partitionBy("movieId").orderBy(F.asc_nulls_last("month"))
    return months.select(
        "movieId",
        "month",
        "ratings",
        (F.col("total") / F.col("ratings")).alias("mean_rating"),
        F.sum("ratings").over(so_far).alias("ratings_to_date"),
        (F.sum("total").over(so_far) / F.sum("ratings").over(so_far)).alias("mean_to_date"),
    )


def movie_rating_history(spark: SparkSession, tables: str, buckets: int = 200) -> DataFrame:
    """How each movie's ratings developed month by month, read from ratings stored by movie."""
    stored = store_by_movie(valid_ratings(spark, tables), fresh_dir(spark, "ratings_by_movie"), buckets)
    links = load(spark, tables, "links").select("movieId", "tmdbId")
    titles = links.join(titles_by_tmdb_id(spark, tables), "tmdbId").groupBy("movieId").agg(F.min("title").alias("title"))
    report = monthly_ratings(stored).join(titles, "movieId", "left")
    return report.select("movieId", "month", "title", "ratings", "mean_rating", "ratings_to_date", "mean_to_date")


MOVIE_RATING_HISTORY_SQL = f"""
WITH titles AS (SELECT l.movieId, min(m.title) AS title FROM links l JOIN movies_metadata m
                ON regexp_full_match(m.id, '[0-9]+') AND TRY_CAST(m.id AS BIGINT) = l.tmdbId GROUP BY 1),
     months AS (SELECT movieId, CAST(date_trunc('month', rated_at) AS DATE) AS month,
                       count(*) AS ratings, sum(rating) AS total FROM ({RATINGS_INGEST_SQL}) GROUP BY 1, 2)
SELECT months.movieId, month, title, ratings, total / ratings AS mean_rating,
       CAST(sum(ratings) OVER w AS BIGINT) AS ratings_to_date, sum(total) OVER w / sum(ratings) OVER w AS mean_to_date
FROM months LEFT JOIN titles ON titles.movieId = months.movieId
WINDOW w AS (PARTITION BY months.movieId ORDER BY month NULLS LAST)
"""
