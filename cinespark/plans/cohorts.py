"""Audience-cohort reports over title vote summaries and lead actors.

The vote summary of a title holds mean votes per audience cohort (women, men,
age bands, US and non-US voters).  These jobs pair cohort votes with the lead
actor's height, compare women's and men's votes per genre string, and list
the titles with the widest gaps.  Cohort columns are unpivoted in one scan
with ``stack`` rather than one query per cohort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinespark.functions.columns import four_digit_year
from cinespark.operators.reports import (
    cohort_gap_by_group,
    cohort_gap_vs_attribute,
    cohort_pairs,
    cohort_vs_attribute,
    top_gap_items,
)
from cinespark.plans.catalog import JOIN_VOTE_SUMMARY_SQL, build_movie_catalog, vote_summary
from cinespark.plans.people import LEAD_CAST_PROFILES_SQL, lead_cast_profiles
from cinespark.session import fresh_dir

COHORTS = ["females_allages", "males_allages", "females_18age", "females_30age", "females_45age"]

PAIRS = {
    "gender": ("females_allages_avg_vote", "males_allages_avg_vote"),
    "region": ("us_voters_rating", "non_us_voters_rating"),
}


def _with_actor_leads(spark: SparkSession, tables: str) -> DataFrame:
    leads = lead_cast_profiles(spark, tables).filter(F.col("role") == "actor").select(
        "imdb_title_id", "lead_id", "height"
    )
    return vote_summary(spark, tables).join(leads, "imdb_title_id")


def cohort_vs_lead_height(spark: SparkSession, tables: str, above: float = 140.0) -> DataFrame:
    """(cohort vote, lead actor height) pairs for leads taller than ``above`` cm."""
    cohorts = {c: f"{c}_avg_vote" for c in COHORTS}
    return cohort_vs_attribute(_with_actor_leads(spark, tables), ["imdb_title_id", "lead_id"], cohorts, "height", above)


COHORT_VS_LEAD_HEIGHT_SQL = f"""
WITH j AS (SELECT v.*, l.lead_id, l.height FROM ({JOIN_VOTE_SUMMARY_SQL}) v
           JOIN ({LEAD_CAST_PROFILES_SQL}) l ON l.imdb_title_id = v.imdb_title_id AND l.role = 'actor'
           WHERE l.height > 140),
     u AS (
  SELECT imdb_title_id, lead_id, 'females_allages' AS cohort, females_allages_avg_vote AS vote, height FROM j
  UNION ALL SELECT imdb_title_id, lead_id, 'males_allages', males_allages_avg_vote, height FROM j
  UNION ALL SELECT imdb_title_id, lead_id, 'females_18age', females_18age_avg_vote, height FROM j
  UNION ALL SELECT imdb_title_id, lead_id, 'females_30age', females_30age_avg_vote, height FROM j
  UNION ALL SELECT imdb_title_id, lead_id, 'females_45age', females_45age_avg_vote, height FROM j)
SELECT * FROM u WHERE vote IS NOT NULL
"""


def cohort_gap_vs_lead_height(spark: SparkSession, tables: str, above: float = 140.0) -> DataFrame:
    """Female-minus-male mean vote beside the lead actor's height."""
    f, m = PAIRS["gender"]
    rows = _with_actor_leads(spark, tables)
    return cohort_gap_vs_attribute(rows, ["imdb_title_id", "lead_id"], f, m, "height", above)


COHORT_GAP_VS_LEAD_HEIGHT_SQL = f"""
SELECT v.imdb_title_id, l.lead_id, v.females_allages_avg_vote - v.males_allages_avg_vote AS diff, l.height
FROM ({JOIN_VOTE_SUMMARY_SQL}) v
JOIN ({LEAD_CAST_PROFILES_SQL}) l ON l.imdb_title_id = v.imdb_title_id AND l.role = 'actor'
WHERE v.females_allages_avg_vote IS NOT NULL AND v.males_allages_avg_vote IS NOT NULL AND l.height > 140
"""


def cohort_vote_pairs(spark: SparkSession, tables: str) -> DataFrame:
    """Titles where both votes of a cohort pair exist, one row per title and pair."""
    return cohort_pairs(vote_summary(spark, tables), ["imdb_title_id"], PAIRS)


COHORT_VOTE_PAIRS_SQL = f"""
WITH v AS ({JOIN_VOTE_SUMMARY_SQL})
SELECT imdb_title_id, 'gender' AS pair, females_allages_avg_vote AS a, males_allages_avg_vote AS b FROM v
WHERE females_allages_avg_vote IS NOT NULL AND males_allages_avg_vote IS NOT NULL
UNION ALL
SELECT imdb_title_id, 'region', us_voters_rating, non_us_voters_rating FROM v
WHERE us_voters_rating IS NOT NULL AND non_us_voters_rating IS NOT NULL
"""


def _recent(spark: SparkSession, tables: str, after: int) -> DataFrame:
    return vote_summary(spark, tables).filter(four_digit_year("year") > after)


def cohort_gap_by_genre(spark: SparkSession, tables: str, after: int = 2000) -> DataFrame:
    """Mean female vote, male vote and gap per whole genre string, smallest gap first."""
    f, m = PAIRS["gender"]
    return cohort_gap_by_group(_recent(spark, tables, after), "genre", f, m)


COHORT_GAP_BY_GENRE_SQL = f"""
WITH v AS ({JOIN_VOTE_SUMMARY_SQL}),
     r AS (SELECT * FROM v WHERE regexp_full_match(year, '[0-9]{{4}}') AND CAST(year AS INTEGER) > 2000
           AND females_allages_avg_vote IS NOT NULL AND males_allages_avg_vote IS NOT NULL),
     g AS (SELECT genre, avg(females_allages_avg_vote) AS female_mean, avg(males_allages_avg_vote) AS male_mean,
                  avg(females_allages_avg_vote - males_allages_avg_vote) AS gap_mean, count(*) AS titles
           FROM r GROUP BY genre)
SELECT *, CAST(row_number() OVER (ORDER BY round(gap_mean, 6), genre NULLS FIRST) AS INTEGER) AS rank FROM g
"""


def top_gender_gap_titles(spark: SparkSession, tables: str, k: int = 10, after: int = 2000) -> DataFrame:
    """The ``k`` titles with the lowest and the ``k`` with the highest female-minus-male vote."""
    f, m = PAIRS["gender"]
    rows = _recent(spark, tables, after)
    out = [
        top_gap_items(rows, "imdb_title_id", f, m, ["title", "genre"], k, ascending).select(
            F.lit(direction).alias("direction"), "rank", "imdb_title_id", "title", "genre", "female", "male", "gap"
        )
        for direction, ascending in (("lowest", True), ("highest", False))
    ]
    return out[0].unionByName(out[1])


TOP_GENDER_GAP_TITLES_SQL = f"""
WITH v AS ({JOIN_VOTE_SUMMARY_SQL}),
     r AS (SELECT imdb_title_id, title, genre, females_allages_avg_vote AS female, males_allages_avg_vote AS male,
                  females_allages_avg_vote - males_allages_avg_vote AS gap
           FROM v WHERE regexp_full_match(year, '[0-9]{{4}}') AND CAST(year AS INTEGER) > 2000
           AND females_allages_avg_vote IS NOT NULL AND males_allages_avg_vote IS NOT NULL),
     lo AS (SELECT 'lowest' AS direction,
                   CAST(row_number() OVER (ORDER BY round(gap, 6), imdb_title_id) AS INTEGER) AS rank, * FROM r),
     hi AS (SELECT 'highest' AS direction,
                   CAST(row_number() OVER (ORDER BY round(gap, 6) DESC, imdb_title_id) AS INTEGER) AS rank, * FROM r)
SELECT * FROM lo WHERE rank <= 10 UNION ALL SELECT * FROM hi WHERE rank <= 10
"""


REPORT_DIMENSIONS = {
    "year": "imdb_year",
    "genre": "imdb_genre",
    "language": "original_language",
    "lead_country": "imdb_main_actor_country_of_birth",
}


def audience_report(wide: DataFrame, after_year: int = 2000) -> DataFrame:
    """Women's and men's mean votes by each dimension of the wide movie catalog.

    A (film, title) pair released after ``after_year`` with both votes counts
    once for every distinct value it has in a dimension.
    """
    women, men = F.col("females_allages_avg_vote"), F.col("males_allages_avg_vote")
    voted = wide.where((four_digit_year("imdb_year") > after_year) & women.isNotNull() & men.isNotNull())
    values = [F.struct(F.lit(name).alias("dimension"), F.col(c).alias("value")) for name, c in REPORT_DIMENSIONS.items()]
    rows = voted.select("id", "imdb_id", women.alias("women"), men.alias("men"), F.inline(F.array(*values))).distinct()
    return rows.groupBy("dimension", "value").agg(
        F.count("*").alias("films"),
        F.avg("women").alias("female_mean"),
        F.avg("men").alias("male_mean"),
        F.avg(F.col("women") - F.col("men")).alias("gap_mean"),
    )


def catalog_audience_report(spark: SparkSession, tables: str) -> DataFrame:
    """Writes the wide movie catalog once and reports from it how women and men vote."""
    return audience_report(spark.read.parquet(build_movie_catalog(spark, tables, fresh_dir(spark, "movie_catalog"))))


CATALOG_AUDIENCE_REPORT_SQL = f"""
WITH films AS (SELECT DISTINCT TRY_CAST(id AS BIGINT) AS id, imdb_id, original_language FROM movies_metadata
               WHERE regexp_full_match(id, '[0-9]+') AND TRY_CAST(id AS BIGINT) IN (SELECT id FROM credits)
                 AND TRY_CAST(id AS BIGINT) IN (SELECT id FROM movie_keywords)),
     pairs AS (SELECT f.id, v.imdb_title_id, f.original_language, v.year, v.genre,
                      v.females_allages_avg_vote AS w, v.males_allages_avg_vote AS m, l.country_of_birth
               FROM films f JOIN ({JOIN_VOTE_SUMMARY_SQL}) v ON v.imdb_title_id = f.imdb_id
               LEFT JOIN ({LEAD_CAST_PROFILES_SQL}) l ON l.imdb_title_id = v.imdb_title_id AND l.role = 'actor'
               WHERE regexp_full_match(v.year, '[0-9]{{4}}') AND TRY_CAST(v.year AS INTEGER) > 2000
                 AND v.females_allages_avg_vote IS NOT NULL AND v.males_allages_avg_vote IS NOT NULL),
     counted AS (SELECT DISTINCT id, imdb_title_id, 'year' AS dimension, year AS value, w, m FROM pairs
                 UNION ALL SELECT DISTINCT id, imdb_title_id, 'genre', genre, w, m FROM pairs
                 UNION ALL SELECT DISTINCT id, imdb_title_id, 'language', original_language, w, m FROM pairs
                 UNION ALL SELECT DISTINCT id, imdb_title_id, 'lead_country', country_of_birth, w, m FROM pairs)
SELECT dimension, value, count(*) AS films, avg(w) AS female_mean, avg(m) AS male_mean, avg(w - m) AS gap_mean
FROM counted GROUP BY dimension, value
"""
