"""Catalog jobs: ingest, joins, decoding, distributions and exports.

Each public job takes ``(spark, tables)`` where ``tables`` is the folder of
the raw Parquet tables, and returns a DataFrame.  Jobs that must write a table
write it under the session's checkpoint folder and return the table read back.
The ``*_SQL`` constants state the same results in DuckDB SQL over views named
after the tables; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinespark.functions.columns import (
    digits_id,
    feature_soup,
    four_digit_year,
    is_blank,
    record_list_names,
    strip_and_split,
)
from cinespark.operators.relational import lookup, split_valid
from cinespark.operators.reports import filtered_top_k, top_categories
from cinespark.session import fresh_dir
from cinespark.sources.files import read_csv, read_documents, write_csv, write_documents
from cinespark.sources.tables import IMDB_MOVIES, MOVIES_METADATA, load


def catalog(spark: SparkSession, tables: str) -> DataFrame:
    """The raw catalog table (``movies_metadata``) with its declared schema."""
    return load(spark, tables, "movies_metadata")


# --- joins -----------------------------------------------------------------


def join_item_metadata(spark: SparkSession, tables: str) -> DataFrame:
    """Catalog films inner-joined with their credits and keywords on the catalog id.

    Every input row takes part, so repeated rows and ids multiply.
    """
    meta = catalog(spark, tables).select(
        digits_id("id").alias("id"), "title", "original_language", "genres"
    ).filter(F.col("id").isNotNull())
    credits = load(spark, tables, "credits").select("id", "cast", "crew")
    keywords = load(spark, tables, "movie_keywords").select("id", "keywords")
    return meta.join(credits, "id").join(keywords, "id").select(
        "id", "title", "original_language", "genres", "cast", "crew", "keywords"
    )


JOIN_ITEM_METADATA_SQL = """
SELECT m.id, m.title, m.original_language, m.genres, c."cast", c.crew, k.keywords
FROM (SELECT TRY_CAST(id AS BIGINT) AS id, title, original_language, genres
      FROM movies_metadata WHERE regexp_full_match(id, '[0-9]+')) m
JOIN credits c ON c.id = m.id
JOIN movie_keywords k ON k.id = m.id
"""

VOTE_SUMMARY_COLUMNS = [
    "weighted_average_vote",
    "total_votes",
    "females_allages_avg_vote",
    "males_allages_avg_vote",
    "females_18age_avg_vote",
    "females_30age_avg_vote",
    "females_45age_avg_vote",
    "us_voters_rating",
    "non_us_voters_rating",
]


def vote_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Second-source titles inner-joined with their vote summaries (the columns reports use)."""
    movies = load(spark, tables, "imdb_movies").select(
        "imdb_title_id", "title", "year", "genre", "country", "avg_vote", "votes"
    )
    votes = load(spark, tables, "imdb_ratings").select("imdb_title_id", *VOTE_SUMMARY_COLUMNS)
    return movies.join(votes, "imdb_title_id")


def join_vote_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Second-source titles inner-joined with their vote summaries on the title id."""
    return vote_summary(spark, tables)


JOIN_VOTE_SUMMARY_SQL = """
SELECT m.imdb_title_id, m.title, m.year, m.genre, m.country, m.avg_vote, m.votes,
       r.weighted_average_vote, r.total_votes, r.females_allages_avg_vote, r.males_allages_avg_vote,
       r.females_18age_avg_vote, r.females_30age_avg_vote, r.females_45age_avg_vote,
       r.us_voters_rating, r.non_us_voters_rating
FROM imdb_movies m JOIN imdb_ratings r ON r.imdb_title_id = m.imdb_title_id
"""


# --- ingest and round trips --------------------------------------------------


def ingest_catalog(raw: DataFrame, out_dir: str) -> tuple[str, str]:
    """Validate ids, collapse exact repeats and write the clean and the quarantine table.

    Rows count as repeats by their original text id, so ``7`` and ``007`` both
    stay.  The clean table has the id as bigint; the quarantine table has the
    original columns and a ``reason``.  Returns the paths of both.
    """
    number = digits_id("id")
    valid, bad = split_valid(raw, F.when(number.isNull(), F.lit("bad_id")))
    paths = f"{out_dir}/clean", f"{out_dir}/quarantine"
    valid.distinct().withColumn("id", number).write.parquet(paths[0])
    bad.distinct().write.parquet(paths[1])
    return paths


def catalog_ingest(spark: SparkSession, tables: str) -> DataFrame:
    """The clean catalog: valid numeric ids as bigint, exact repeats collapsed."""
    clean, _ = ingest_catalog(catalog(spark, tables), fresh_dir(spark, "catalog_ingest"))
    return spark.read.parquet(clean)


CATALOG_INGEST_SQL = """
SELECT TRY_CAST(id AS BIGINT) AS id, imdb_id, title, original_title, overview,
       original_language, genres, release_date, runtime, vote_average, vote_count, popularity
FROM (SELECT DISTINCT * FROM movies_metadata)
WHERE regexp_full_match(id, '[0-9]+') AND TRY_CAST(id AS BIGINT) IS NOT NULL
"""


def catalog_quarantine(spark: SparkSession, tables: str) -> DataFrame:
    """Distinct catalog rows held back by the ingest because their id is not a number."""
    _, quarantine = ingest_catalog(catalog(spark, tables), fresh_dir(spark, "catalog_ingest"))
    return spark.read.parquet(quarantine)


CATALOG_QUARANTINE_SQL = """
SELECT DISTINCT *, 'bad_id' AS reason FROM movies_metadata
WHERE NOT regexp_full_match(id, '[0-9]+') OR TRY_CAST(id AS BIGINT) IS NULL OR id IS NULL
"""


def metadata_csv_roundtrip(spark: SparkSession, tables: str) -> DataFrame:
    """The catalog written as headed CSV and read back with its declared schema."""
    path = fresh_dir(spark, "metadata_csv") + "/csv"
    write_csv(catalog(spark, tables), path)
    return read_csv(spark, path, MOVIES_METADATA)


METADATA_CSV_ROUNDTRIP_SQL = "SELECT * FROM movies_metadata"


def catalog_documents_export(spark: SparkSession, tables: str) -> DataFrame:
    """Second-source titles appended as JSON documents and read back."""
    path = fresh_dir(spark, "title_documents") + "/collection"
    write_documents(load(spark, tables, "imdb_movies"), path, keep_nulls=True)
    return read_documents(spark, path, IMDB_MOVIES)


CATALOG_DOCUMENTS_EXPORT_SQL = "SELECT * FROM imdb_movies"


# --- cleaning ----------------------------------------------------------------


def _string_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if f.dataType.typeName() == "string"]


def blank_to_null(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Empty or white-space-only text becomes NULL in the given (default: all text) columns."""
    targets = set(cols or _string_columns(df))
    return df.select(
        [F.when(~is_blank(c), F.col(c)).alias(c) if c in targets else F.col(c) for c in df.columns]
    )


def fill_missing(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """NULL text becomes '' in the given (default: all text) columns; numbers untouched."""
    return df.fillna("", subset=cols or _string_columns(df))


def blank_text_to_null(spark: SparkSession, tables: str) -> DataFrame:
    """The catalog with empty or white-space-only text turned into NULL in every text column."""
    return blank_to_null(catalog(spark, tables))


def fill_missing_text(spark: SparkSession, tables: str) -> DataFrame:
    """The catalog with NULL text replaced by '' in every text column; numbers keep their NULLs."""
    return fill_missing(catalog(spark, tables))


FILL_MISSING_TEXT_SQL = """
SELECT coalesce(id, '') AS id, coalesce(imdb_id, '') AS imdb_id, coalesce(title, '') AS title,
       coalesce(original_title, '') AS original_title, coalesce(overview, '') AS overview,
       coalesce(original_language, '') AS original_language, coalesce(genres, '') AS genres,
       coalesce(release_date, '') AS release_date, runtime, vote_average, vote_count, popularity
FROM movies_metadata
"""


# --- lookups and top lists ------------------------------------------------------


def lookup_titles(movies: DataFrame, titles: DataFrame, ids: DataFrame) -> DataFrame:
    """Rows matching any title of ``titles`` (kind 'by_title') or id of ``ids`` ('by_id')."""
    cols = ["imdb_title_id", "title", "year", "genre", "country", "avg_vote"]
    by_title = lookup(movies, "title", titles).select(F.lit("by_title").alias("kind"), *cols)
    by_id = lookup(movies, "imdb_title_id", ids).select(F.lit("by_id").alias("kind"), *cols)
    return by_title.unionByName(by_id)


def title_lookup(spark: SparkSession, tables: str) -> DataFrame:
    """Look up the most repeated title by name and the smallest title id by id."""
    movies = load(spark, tables, "imdb_movies")
    title = (
        movies.filter(F.col("title").isNotNull())
        .groupBy("title")
        .count()
        .orderBy(F.desc("count"), F.asc("title"))
        .limit(1)
        .select("title")
    )
    ident = movies.agg(F.min("imdb_title_id").alias("imdb_title_id"))
    return lookup_titles(movies, title, ident)


TITLE_LOOKUP_SQL = """
WITH v AS (SELECT title FROM imdb_movies WHERE title IS NOT NULL
           GROUP BY title ORDER BY count(*) DESC, title LIMIT 1),
     k AS (SELECT min(imdb_title_id) AS imdb_title_id FROM imdb_movies)
SELECT 'by_title' AS kind, imdb_title_id, title, year, genre, country, avg_vote
FROM imdb_movies WHERE title IN (SELECT title FROM v)
UNION ALL
SELECT 'by_id' AS kind, imdb_title_id, title, year, genre, country, avg_vote
FROM imdb_movies WHERE imdb_title_id IN (SELECT imdb_title_id FROM k)
"""


def top_usa_titles_by_vote(spark: SparkSession, tables: str, k: int = 5) -> DataFrame:
    """The ``k`` titles whose country is exactly 'USA' with the highest mean vote."""
    movies = load(spark, tables, "imdb_movies")
    top = filtered_top_k(movies, F.col("country") == "USA", "avg_vote", "imdb_title_id", k)
    return top.select("rank", "imdb_title_id", "title", "year", "avg_vote", "votes")


TOP_USA_TITLES_BY_VOTE_SQL = """
SELECT CAST(row_number() OVER (ORDER BY avg_vote DESC, imdb_title_id) AS INTEGER) AS rank,
       imdb_title_id, title, year, avg_vote, votes
FROM imdb_movies WHERE country = 'USA'
ORDER BY avg_vote DESC, imdb_title_id LIMIT 5
"""


def top_original_languages(spark: SparkSession, tables: str, k: int = 20) -> DataFrame:
    """The ``k`` most frequent original languages; a missing language is its own group."""
    return top_categories(catalog(spark, tables).distinct(), "original_language", k, "films")


TOP_ORIGINAL_LANGUAGES_SQL = """
WITH c AS (SELECT original_language, count(*) AS films
           FROM (SELECT DISTINCT * FROM movies_metadata) GROUP BY original_language)
SELECT CAST(row_number() OVER (ORDER BY films DESC, original_language ASC NULLS LAST) AS INTEGER) AS rank,
       original_language, films
FROM c ORDER BY rank LIMIT 20
"""


# --- genres -----------------------------------------------------------------------


def split_genre_lists(spark: SparkSession, tables: str) -> DataFrame:
    """Each title's genre text as an array, one wrapping slash removed at each end."""
    return load(spark, tables, "imdb_movies").select(
        "imdb_title_id", strip_and_split("genre").alias("genre_list")
    )


SPLIT_GENRE_LISTS_SQL = """
SELECT imdb_title_id,
       string_split(regexp_replace(regexp_replace(genre, '^/', ''), '/$', ''), ', ') AS genre_list
FROM imdb_movies
"""


def genre_names(spark: SparkSession, tables: str) -> DataFrame:
    """Each catalog row's genre records decoded to the list of names."""
    return catalog(spark, tables).select("id", record_list_names("genres").alias("genre_names"))


def genre_frequency(spark: SparkSession, tables: str) -> DataFrame:
    """Catalog films per genre name, most frequent first."""
    names = catalog(spark, tables).distinct().select(
        F.explode(F.array_distinct(record_list_names("genres"))).alias("genre")
    )
    counts = names.filter(F.col("genre").isNotNull()).groupBy("genre").agg(
        F.count(F.lit(1)).alias("films")
    )
    # One row per genre name: a small table, ranked in one window.
    w = F.row_number().over(Window.orderBy(F.desc("films"), F.asc("genre")))
    return counts.select("genre", "films", w.cast("int").alias("rank"))


GENRE_FREQUENCY_SQL = """
WITH rows AS (SELECT DISTINCT * FROM movies_metadata),
     decoded AS (
       SELECT list_distinct(
                json_extract_string(replace(genres, '''', '"'), '$[*].name')) AS names
       FROM rows WHERE genres IS NOT NULL AND json_valid(replace(genres, '''', '"'))),
     g AS (SELECT unnest(names) AS genre FROM decoded)
SELECT genre, count(*) AS films,
       CAST(row_number() OVER (ORDER BY count(*) DESC, genre) AS INTEGER) AS rank
FROM g WHERE genre IS NOT NULL GROUP BY genre
"""


# --- years, corpus, soups ---------------------------------------------------------


def titles_per_year_rows(spark: SparkSession, tables: str) -> DataFrame:
    """``(year)`` of every distinct catalog row whose second-source year is four digits."""
    meta = catalog(spark, tables).distinct().select("imdb_id")
    years = load(spark, tables, "imdb_movies").select(
        F.col("imdb_title_id").alias("imdb_id"), four_digit_year("year").alias("year")
    )
    return meta.join(years, "imdb_id", "left").filter(F.col("year").isNotNull()).select("year")


def titles_per_year(spark: SparkSession, tables: str) -> DataFrame:
    """Catalog rows per release year taken from the second source."""
    return titles_per_year_rows(spark, tables).groupBy("year").agg(F.count(F.lit(1)).alias("titles"))


TITLES_PER_YEAR_SQL = """
SELECT CAST(i.year AS INTEGER) AS year, count(*) AS titles
FROM (SELECT DISTINCT * FROM movies_metadata) m
LEFT JOIN imdb_movies i ON m.imdb_id = i.imdb_title_id
WHERE regexp_full_match(i.year, '[0-9]{4}')
GROUP BY 1
"""


def catalog_with_second_source(spark: SparkSession, tables: str) -> DataFrame:
    """Catalog rows left-joined to the second source's director and genre."""
    second = load(spark, tables, "imdb_movies").select(
        F.col("imdb_title_id").alias("imdb_id"), "director", "genre"
    )
    return catalog(spark, tables).join(second, "imdb_id", "left")


def recommender_corpus(spark: SparkSession, tables: str) -> DataFrame:
    """Distinct (title, overview, director, genre) rows, the content recommenders' corpus."""
    return catalog_with_second_source(spark, tables).select(
        "title", "overview", "director", "genre"
    ).distinct()


RECOMMENDER_CORPUS_SQL = """
SELECT DISTINCT m.title, m.overview, i.director, i.genre
FROM movies_metadata m LEFT JOIN imdb_movies i ON m.imdb_id = i.imdb_title_id
"""


def soups(spark: SparkSession, tables: str) -> DataFrame:
    """Distinct ``(id, soup)`` per all-digit catalog id."""
    rows = catalog_with_second_source(spark, tables).select(
        digits_id("id").alias("id"), "title", "overview", "director", "genre"
    ).filter(F.col("id").isNotNull())
    return rows.select("id", feature_soup("title", "overview", "director", "genre").alias("soup")).distinct()


def metadata_soup(spark: SparkSession, tables: str) -> DataFrame:
    """Per catalog film, the soup of squashed title, overview, director and genre."""
    return soups(spark, tables)


METADATA_SOUP_SQL = """
SELECT DISTINCT TRY_CAST(m.id AS BIGINT) AS id,
  lower(replace(coalesce(m.title, ''), ' ', '')) || ' ' ||
  lower(replace(coalesce(m.overview, ''), ' ', '')) || ' ' ||
  lower(replace(coalesce(i.director, ''), ' ', '')) || ' ' ||
  lower(replace(coalesce(i.genre, ''), ' ', '')) AS soup
FROM movies_metadata m LEFT JOIN imdb_movies i ON m.imdb_id = i.imdb_title_id
WHERE regexp_full_match(m.id, '[0-9]+') AND TRY_CAST(m.id AS BIGINT) IS NOT NULL
"""


# --- the wide catalog ----------------------------------------------------------------


def build_movie_catalog(spark: SparkSession, tables: str, out_dir: str) -> str:
    """Write the wide movie catalog once for all reports; returns its path.

    Catalog films inner-joined with credits and keywords, left-joined (on
    ``imdb_id``) to the second source's title record, vote summary and lead
    actor and actress details.  Repeated input rows count once; tied leads
    multiply rows.
    """
    from cinespark.plans.people import attach_lead_details, lead_cast_profiles

    items = catalog(spark, tables).withColumn("id", digits_id("id")).filter(F.col("id").isNotNull()).distinct()
    for name in ("credits", "movie_keywords"):
        items = items.join(load(spark, tables, name).distinct(), "id")
    second = load(spark, tables, "imdb_movies").select(
        "imdb_title_id",
        *[
            F.col(c).alias(f"imdb_{c}")
            for c in ("title", "year", "genre", "director", "writer", "country", "avg_vote", "votes", "metascore")
        ],
        "reviews_from_users",
        "reviews_from_critics",
    )
    votes = load(spark, tables, "imdb_ratings")
    enriched = attach_lead_details(second.join(votes, "imdb_title_id"), lead_cast_profiles(spark, tables))
    wide = items.join(enriched, items["imdb_id"] == enriched["imdb_title_id"], "left").drop("imdb_title_id")
    path = f"{out_dir}/movie_catalog"
    wide.write.parquet(path)
    return path


def movie_catalog_build(spark: SparkSession, tables: str) -> DataFrame:
    """The wide movie catalog table, written once and read back."""
    return spark.read.parquet(build_movie_catalog(spark, tables, fresh_dir(spark, "movie_catalog")))


def titles_by_tmdb_id(spark: SparkSession, tables: str) -> DataFrame:
    """``(tmdbId, title)``: the smallest title of each all-digit catalog id that has one."""
    rows = catalog(spark, tables).select(digits_id("id").alias("tmdbId"), "title")
    return rows.filter(F.col("tmdbId").isNotNull() & F.col("title").isNotNull()).groupBy("tmdbId").agg(F.min("title").alias("title"))
