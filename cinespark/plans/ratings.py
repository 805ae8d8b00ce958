"""Rating jobs: ingest, quality reports, support filters, favourites, bridges.

Ratings are the big table (one movie can hold a tenth of all rows, user
activity is heavy-tailed), so every job here aggregates before it joins where
the result allows it: per-movie counts are taken before reaching the catalog,
genre means are summed per movie before fanning out to genres, and support
counts are partial aggregates.  The remaining joins on ``movieId`` or
``userId`` are left to adaptive execution, which broadcasts small sides at
runtime and splits skewed partitions.

A movie reaches the catalog only through the links bridge: ``movieId`` ->
``links.tmdbId`` -> catalog rows whose id is all digits and equal to it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinespark.functions.columns import VALID_RATINGS, digits_id, record_list_names, valid_rating
from cinespark.operators.collaborative import hash_split
from cinespark.operators.relational import duplicate_keys, histogram, join_in_parts, large_keys, min_support_filter, split_valid
from cinespark.plans.catalog import catalog
from cinespark.session import fresh_dir
from cinespark.sources.tables import load

_VALID_SQL_LIST = ", ".join(str(v) for v in VALID_RATINGS)
VALID_RATING_PREDICATE = f"rating IN ({_VALID_SQL_LIST})"


def ratings(spark: SparkSession, tables: str) -> DataFrame:
    """The raw ratings table with its declared schema."""
    return load(spark, tables, "ratings")


def valid_ratings(spark: SparkSession, tables: str) -> DataFrame:
    """Every ratings row whose rating is on the half-star scale, repeats included."""
    return ratings(spark, tables).filter(valid_rating("rating"))


def catalog_ids(spark: SparkSession, tables: str) -> DataFrame:
    """Distinct catalog rows with an all-digit id, as bigint ``tmdbId``."""
    meta = catalog(spark, tables).distinct()
    return meta.withColumn("tmdbId", digits_id("id")).filter(F.col("tmdbId").isNotNull()).drop("id")


# --- ingest ------------------------------------------------------------------------


def ingest_ratings(raw: DataFrame, out_dir: str) -> tuple[str, str]:
    """Validate ratings, collapse exact repeats and write the clean and the quarantine table.

    Quarantined rows carry a ``reason``, 'missing_rating' or
    'rating_out_of_range'.  Returns the paths of both tables.
    """
    reason = F.when(F.col("rating").isNull() | F.isnan("rating"), F.lit("missing_rating")).when(
        ~valid_rating("rating"), F.lit("rating_out_of_range")
    )
    valid, bad = split_valid(raw, reason)
    paths = f"{out_dir}/clean", f"{out_dir}/quarantine"
    valid.distinct().write.parquet(paths[0])
    bad.distinct().write.parquet(paths[1])
    return paths


def ratings_ingest(spark: SparkSession, tables: str) -> DataFrame:
    """The clean ratings table: valid ratings, exact repeats collapsed."""
    clean, _ = ingest_ratings(ratings(spark, tables), fresh_dir(spark, "ratings_ingest"))
    return spark.read.parquet(clean)


RATINGS_INGEST_SQL = f"SELECT DISTINCT * FROM ratings WHERE {VALID_RATING_PREDICATE}"


def ratings_quarantine(spark: SparkSession, tables: str) -> DataFrame:
    """Distinct invalid rating rows with the reason they were held back, as the ingest writes them."""
    _, quarantine = ingest_ratings(ratings(spark, tables), fresh_dir(spark, "ratings_ingest"))
    return spark.read.parquet(quarantine)


RATINGS_QUARANTINE_SQL = """
SELECT DISTINCT userId, movieId, rating, rated_at,
       CASE WHEN rating IS NULL OR isnan(rating) THEN 'missing_rating' ELSE 'rating_out_of_range' END AS reason
FROM ratings
WHERE rating IS NULL OR isnan(rating) OR rating NOT IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0)
"""


def clean_ratings(spark: SparkSession, tables: str) -> DataFrame:
    """Valid, distinct ratings (the rows of the clean ratings table), not written."""
    return valid_ratings(spark, tables).distinct()


# --- quality and support ------------------------------------------------------------


def duplicate_ratings(spark: SparkSession, tables: str) -> DataFrame:
    """(user, movie) pairs with more than one row, with their row count."""
    return duplicate_keys(ratings(spark, tables), ["userId", "movieId"], "rating_count")


DUPLICATE_RATINGS_SQL = """
SELECT userId, movieId, count(*) AS rating_count FROM ratings
GROUP BY userId, movieId HAVING count(*) > 1
"""


def ratings_min_support(
    spark: SparkSession, tables: str, min_user: int = 3, min_item: int = 3
) -> DataFrame:
    """Ratings whose user and movie each have enough rows in the unfiltered table."""
    return min_support_filter(ratings(spark, tables), "userId", "movieId", min_user, min_item)


def ratings_per_user(spark: SparkSession, tables: str) -> DataFrame:
    """Rows per user after the minimum-support filter."""
    return ratings_min_support(spark, tables).groupBy("userId").agg(F.count(F.lit(1)).alias("ratings"))


def ratings_per_movie(spark: SparkSession, tables: str) -> DataFrame:
    """Rows per movie after the minimum-support filter."""
    return ratings_min_support(spark, tables).groupBy("movieId").agg(F.count(F.lit(1)).alias("ratings"))


def mean_rating_per_movie(spark: SparkSession, tables: str) -> DataFrame:
    """Mean of the non-NULL ratings per movie after the support filter."""
    value = F.when(~F.isnan("rating"), F.col("rating"))
    return ratings_min_support(spark, tables).groupBy("movieId").agg(
        F.avg("rating").alias("mean_rating"), F.count(value).alias("rated")
    )


def rating_histogram(spark: SparkSession, tables: str, bins: int = 10) -> DataFrame:
    """Equal-width bin counts of the valid, distinct rating values."""
    return histogram(clean_ratings(spark, tables), "rating", bins)


RATING_HISTOGRAM_SQL = f"""
WITH r AS (SELECT DISTINCT * FROM ratings WHERE {VALID_RATING_PREDICATE}),
     s AS (SELECT min(rating) AS lo, max(rating) AS hi FROM r),
     b AS (SELECT CAST(range AS INTEGER) AS bin FROM range(1, 11)),
     c AS (SELECT CASE WHEN s.hi = s.lo THEN 1
                       ELSE least(CAST(floor((r.rating - s.lo) / ((s.hi - s.lo) / 10)) AS INTEGER) + 1, 10) END AS bin,
                  count(*) AS n
           FROM r, s GROUP BY 1)
SELECT b.bin, s.lo + (b.bin - 1) * ((s.hi - s.lo) / 10) AS bin_lo, s.lo + b.bin * ((s.hi - s.lo) / 10) AS bin_hi,
       coalesce(c.n, 0) AS count
FROM b CROSS JOIN s LEFT JOIN c ON c.bin = b.bin
"""


def histogram_sql(source_sql: str, column: str, bins: int = 10) -> str:
    """DuckDB SQL for equal-width bins of ``column`` over ``source_sql`` (as :func:`histogram`)."""
    w = f"((s.hi - s.lo) / {bins})"
    return f"""
WITH r AS (SELECT {column} AS x FROM ({source_sql}) WHERE {column} IS NOT NULL AND NOT isnan({column})),
     s AS (SELECT min(x) AS lo, max(x) AS hi FROM r),
     b AS (SELECT CAST(range AS INTEGER) AS bin FROM range(1, {bins + 1})),
     c AS (SELECT CASE WHEN s.hi = s.lo THEN 1
                       ELSE least(CAST(floor((r.x - s.lo) / {w}) AS INTEGER) + 1, {bins}) END AS bin, count(*) AS n
           FROM r, s GROUP BY 1)
SELECT b.bin, s.lo + (b.bin - 1) * {w} AS bin_lo, s.lo + b.bin * {w} AS bin_hi, coalesce(c.n, 0) AS count
FROM b CROSS JOIN s LEFT JOIN c ON c.bin = b.bin
"""


def ratings_per_user_histogram(spark: SparkSession, tables: str, bins: int = 10) -> DataFrame:
    """Equal-width bins of the per-user rating counts after the support filter."""
    return histogram(ratings_per_user(spark, tables), "ratings", bins)


def ratings_per_movie_histogram(spark: SparkSession, tables: str, bins: int = 10) -> DataFrame:
    """Equal-width bins of the per-movie rating counts after the support filter."""
    return histogram(ratings_per_movie(spark, tables), "ratings", bins)


def mean_rating_histogram(spark: SparkSession, tables: str, bins: int = 10) -> DataFrame:
    """Equal-width bins of the per-movie mean ratings after the support filter."""
    return histogram(mean_rating_per_movie(spark, tables), "mean_rating", bins)


def movie_mean_rating_all(spark: SparkSession, tables: str) -> DataFrame:
    """Mean valid rating and number of valid ratings per movie, with no support filter."""
    return valid_ratings(spark, tables).groupBy("movieId").agg(
        F.avg("rating").alias("mean_rating"), F.count(F.lit(1)).alias("rated")
    )


MOVIE_MEAN_RATING_ALL_SQL = f"""
SELECT movieId, avg(rating) AS mean_rating, count(*) AS rated FROM ratings
WHERE {VALID_RATING_PREDICATE} GROUP BY movieId
"""


def titles_per_year_histogram(spark: SparkSession, tables: str, bins: int = 10) -> DataFrame:
    """Equal-width bins of the release years of catalog rows (from the second source)."""
    from cinespark.plans.catalog import titles_per_year_rows

    return histogram(titles_per_year_rows(spark, tables), "year", bins)


TITLES_PER_YEAR_HISTOGRAM_SQL = histogram_sql(
    """SELECT CAST(i.year AS INTEGER) AS year FROM (SELECT DISTINCT * FROM movies_metadata) m
       LEFT JOIN imdb_movies i ON m.imdb_id = i.imdb_title_id WHERE regexp_full_match(i.year, '[0-9]{4}')""",
    "CAST(year AS DOUBLE)",
)


# --- bridges to the catalog ------------------------------------------------------------


def rating_link_orphans(spark: SparkSession, tables: str) -> DataFrame:
    """Movies of the ratings that cannot reach the catalog, by cause, with their rating count."""
    per_movie = ratings(spark, tables).groupBy("movieId").agg(F.count(F.lit(1)).alias("ratings"))
    links = load(spark, tables, "links").select("movieId", "tmdbId", F.lit(True).alias("_linked"))
    ids = catalog(spark, tables).select(digits_id("id").alias("tmdbId")).filter(
        F.col("tmdbId").isNotNull()
    ).distinct().withColumn("_known", F.lit(True))
    joined = per_movie.join(links, "movieId", "left").join(ids, "tmdbId", "left")
    cause = (
        F.when(F.col("_linked").isNull(), F.lit("no_link"))
        .when(F.col("tmdbId").isNull(), F.lit("no_tmdb"))
        .when(F.col("_known").isNull(), F.lit("no_catalog"))
    )
    return joined.select("movieId", cause.alias("cause"), "ratings").filter(F.col("cause").isNotNull())


RATING_LINK_ORPHANS_SQL = """
WITH m AS (SELECT movieId, count(*) AS ratings FROM ratings GROUP BY movieId),
     ids AS (SELECT DISTINCT TRY_CAST(id AS BIGINT) AS tmdbId FROM movies_metadata
             WHERE regexp_full_match(id, '[0-9]+') AND TRY_CAST(id AS BIGINT) IS NOT NULL),
     j AS (SELECT m.movieId, m.ratings, l.movieId AS linked, l.tmdbId, ids.tmdbId AS known
           FROM m LEFT JOIN links l ON l.movieId = m.movieId LEFT JOIN ids ON ids.tmdbId = l.tmdbId)
SELECT movieId,
       CASE WHEN linked IS NULL THEN 'no_link' WHEN tmdbId IS NULL THEN 'no_tmdb' ELSE 'no_catalog' END AS cause,
       ratings
FROM j WHERE linked IS NULL OR tmdbId IS NULL OR known IS NULL
"""


def ratings_enriched(spark: SparkSession, tables: str) -> DataFrame:
    """Each rating with its catalog film through the links bridge; unmatched ratings stay.

    Links meet the catalog first, so the ratings are joined once.  They look
    their film up and are not sorted, so a task's memory doesn't grow with the
    ratings of one movie.
    """
    links = load(spark, tables, "links").select("movieId", "tmdbId")
    films = catalog_ids(spark, tables).select("tmdbId", "title", "original_language", "genres")
    return (
        ratings(spark, tables)
        .join(links.join(films, "tmdbId", "left").hint("shuffle_hash"), "movieId", "left")
        .select("userId", "movieId", "rating", "rated_at", "tmdbId", "title", "original_language", "genres")
    )


RATINGS_ENRICHED_SQL = """
WITH films AS (SELECT DISTINCT TRY_CAST(id AS BIGINT) AS tmdbId, title, original_language, genres,
                      imdb_id, original_title, overview, release_date, runtime, vote_average, vote_count, popularity
               FROM movies_metadata WHERE regexp_full_match(id, '[0-9]+') AND TRY_CAST(id AS BIGINT) IS NOT NULL)
SELECT r.userId, r.movieId, r.rating, r.rated_at, l.tmdbId, f.title, f.original_language, f.genres
FROM ratings r LEFT JOIN links l ON l.movieId = r.movieId LEFT JOIN films f ON f.tmdbId = l.tmdbId
"""


def genre_mean_rating(spark: SparkSession, tables: str) -> DataFrame:
    """Valid ratings and their mean per genre name, reached through the links bridge.

    Ratings are summed per movie first, so the fan-out to genres joins one
    row per movie rather than one per rating.
    """
    per_movie = clean_ratings(spark, tables).groupBy("movieId").agg(
        F.count(F.lit(1)).alias("n"), F.sum("rating").alias("s")
    )
    links = load(spark, tables, "links").select("movieId", "tmdbId")
    genres = (
        catalog_ids(spark, tables)
        .select("tmdbId", F.explode(record_list_names("genres")).alias("genre"))
        .filter(F.col("genre").isNotNull())
        .distinct()
    )
    movie_genres = links.join(genres, "tmdbId").select("movieId", "genre").distinct()
    return (
        per_movie.join(movie_genres, "movieId")
        .groupBy("genre")
        .agg(F.sum("n").alias("ratings"), (F.sum("s") / F.sum("n")).alias("mean_rating"))
    )


GENRE_MEAN_RATING_SQL = f"""
WITH r AS (SELECT DISTINCT * FROM ratings WHERE {VALID_RATING_PREDICATE}),
     films AS (SELECT DISTINCT * FROM movies_metadata WHERE regexp_full_match(id, '[0-9]+')),
     g AS (SELECT DISTINCT TRY_CAST(f.id AS BIGINT) AS tmdbId,
                  unnest(json_extract_string(replace(f.genres, '''', '"'), '$[*].name')) AS genre
           FROM films f WHERE json_valid(replace(f.genres, '''', '"'))),
     mg AS (SELECT DISTINCT l.movieId, g.genre FROM links l JOIN g ON g.tmdbId = l.tmdbId
            WHERE g.genre IS NOT NULL)
SELECT mg.genre, count(*) AS ratings, avg(r.rating) AS mean_rating
FROM r JOIN mg ON mg.movieId = r.movieId GROUP BY mg.genre
"""


# --- favourites --------------------------------------------------------------------------


def user_max_rating(spark: SparkSession, tables: str) -> DataFrame:
    """Each user's highest valid rating."""
    return valid_ratings(spark, tables).groupBy("userId").agg(F.max("rating").alias("max_rating"))


USER_MAX_RATING_SQL = f"SELECT userId, max(rating) AS max_rating FROM ratings WHERE {VALID_RATING_PREDICATE} GROUP BY userId"


def favourites_of(valid: DataFrame) -> DataFrame:
    """Every (user, movie) rated at the user's highest valid rating, ties kept.

    The per-user maximum is a partial aggregate joined back on ``userId``
    (not a window), so a very active user is split by adaptive skew handling
    instead of landing in one task.  Ratings are looked up among the maxima, not
    sorted.
    """
    best = valid.groupBy("userId").agg(F.max("rating").alias("rating")).hint("shuffle_hash")
    return valid.join(best, ["userId", "rating"], "left_semi").select("userId", "movieId", "rating").distinct()


def user_favourites(spark: SparkSession, tables: str) -> DataFrame:
    """Every movie a user rated at that user's highest valid rating, ties kept."""
    return favourites_of(valid_ratings(spark, tables))


USER_FAVOURITES_SQL = f"""
WITH v AS (SELECT * FROM ratings WHERE {VALID_RATING_PREDICATE}),
     m AS (SELECT userId, max(rating) AS max_rating FROM v GROUP BY userId)
SELECT DISTINCT v.userId, v.movieId, v.rating FROM v JOIN m ON m.userId = v.userId AND m.max_rating = v.rating
"""


def favourite_titles(spark: SparkSession, tables: str) -> DataFrame:
    """Distinct ``(userId, title)`` of each user's favourites, non-NULL titles only, dealt by user."""
    links = load(spark, tables, "links").select("movieId", "tmdbId")
    titles = catalog(spark, tables).select(digits_id("id").alias("tmdbId"), "title").filter(
        F.col("tmdbId").isNotNull() & F.col("title").isNotNull()
    ).distinct()
    favs = user_favourites(spark, tables).select("userId", "movieId")
    return favs.join(links.join(titles, "tmdbId"), "movieId").select("userId", "title").repartition("userId").distinct()


def user_profile_text(spark: SparkSession, tables: str) -> DataFrame:
    """Per user, the distinct favourite titles sorted by code point and joined by spaces."""
    return favourite_titles(spark, tables).groupBy("userId").agg(
        F.array_join(F.array_sort(F.collect_list("title")), " ").alias("profile"),
        F.count(F.lit(1)).alias("favourites"),
    )


USER_PROFILE_TEXT_SQL = f"""
WITH f AS ({USER_FAVOURITES_SQL}),
     t AS (SELECT DISTINCT f.userId, m.title FROM f JOIN links l ON l.movieId = f.movieId
           JOIN movies_metadata m ON regexp_full_match(m.id, '[0-9]+') AND TRY_CAST(m.id AS BIGINT) = l.tmdbId
           WHERE m.title IS NOT NULL)
SELECT userId, string_agg(title, ' ' ORDER BY title COLLATE "binary") AS profile, count(*) AS favourites
FROM t GROUP BY userId
"""


def favourite_details(spark: SparkSession, tables: str, most: int = 200_000) -> DataFrame:
    """Original title, cast and crew of each user's favourites, through the id bridge.

    Movies with more than ``most`` ratings meet their long texts in several tasks.
    """
    links = load(spark, tables, "links").select("movieId", "tmdbId")
    films = catalog_ids(spark, tables).select("tmdbId", "original_title")
    credits = load(spark, tables, "credits").distinct().select(
        F.col("id").alias("tmdbId"), "cast", "crew"
    )
    details = links.join(films, "tmdbId").join(credits, "tmdbId")
    parts = large_keys(valid_ratings(spark, tables), "movieId", most)
    return join_in_parts(user_favourites(spark, tables), details, "movieId", parts).select(
        "userId", "movieId", "tmdbId", "original_title", "cast", "crew"
    )


FAVOURITE_DETAILS_SQL = f"""
WITH f AS ({USER_FAVOURITES_SQL}),
     films AS (SELECT DISTINCT * FROM movies_metadata),
     cr AS (SELECT DISTINCT * FROM credits)
SELECT f.userId, f.movieId, l.tmdbId, m.original_title, cr."cast", cr.crew
FROM f JOIN links l ON l.movieId = f.movieId
JOIN films m ON regexp_full_match(m.id, '[0-9]+') AND TRY_CAST(m.id AS BIGINT) = l.tmdbId
JOIN cr ON cr.id = l.tmdbId
"""


# --- split --------------------------------------------------------------------------------


def rating_split(spark: SparkSession, tables: str, seed: int = 42, train_share: int = 80) -> DataFrame:
    """Valid ratings tagged 'train' or 'test' by a seeded MD5 of user and movie."""
    return hash_split(valid_ratings(spark, tables), ["userId", "movieId"], seed, train_share)


RATING_SPLIT_SQL = f"""
SELECT userId, movieId, rating, rated_at,
       CASE WHEN CAST(('0x' || substr(md5('42:' || userId || ':' || movieId), 1, 8)) AS UBIGINT) % 100 < 80
            THEN 'train' ELSE 'test' END AS side
FROM ratings WHERE {VALID_RATING_PREDICATE}
"""
