"""People and credits: role splits, person cleaning, lead performers.

The lead of a title in a role is everyone credited at the title's lowest
billing position for that role: billing ties give several leads, and a lead
unknown to the cleaned people table keeps its id with NULL details (there is
no fallback to the next billed person).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinespark.functions.columns import last_segment, squash_text, year_prefix
from cinespark.operators.relational import global_positions
from cinespark.plans.catalog import vote_summary
from cinespark.session import fresh_dir
from cinespark.sources.tables import load

# The credit categories of the title principals table.
ROLES = [
    "actor",
    "actress",
    "archive_footage",
    "archive_sound",
    "cinematographer",
    "composer",
    "director",
    "editor",
    "producer",
    "production_designer",
    "self",
    "writer",
]

LEAD_ROLES = ["actor", "actress"]

PERSON_DETAILS = [
    "name",
    "height",
    "year_birth",
    "country_of_birth",
    "spouses",
    "divorces",
    "spouses_with_children",
    "children",
]


def split_credits_by_role(principals: DataFrame, out_dir: str, roles: list[str] = ROLES) -> DataFrame:
    """Write the credits of ``roles`` partitioned by category in one scan; read them back."""
    kept = principals.filter(F.col("category").isin(roles))
    kept.write.partitionBy("category").parquet(out_dir)
    spark = principals.sparkSession
    back = spark.read.option("basePath", out_dir).schema(principals.schema).parquet(out_dir)
    return back.select(*principals.columns)


def credits_by_role(spark: SparkSession, tables: str) -> DataFrame:
    """Title credits written as one folder per role; the rows read back."""
    principals = load(spark, tables, "title_principals")
    return split_credits_by_role(principals, fresh_dir(spark, "credits_by_role"))


CREDITS_BY_ROLE_SQL = """
SELECT * FROM title_principals
WHERE category IN ('actor', 'actress', 'archive_footage', 'archive_sound', 'cinematographer',
                   'composer', 'director', 'editor', 'producer', 'production_designer', 'self', 'writer')
"""


def filter_id_prefix(df: DataFrame, column: str = "imdb_name_id", prefix: str = "nm") -> DataFrame:
    """Rows whose ``column`` starts with ``prefix`` (case-sensitive; pushed to the scan)."""
    return df.filter(F.col(column).startswith(prefix))


def person_rows(names: DataFrame) -> DataFrame:
    """People whose id carries the 'nm' prefix (case-sensitive)."""
    return filter_id_prefix(names, "imdb_name_id", "nm")


def person_id_filter(spark: SparkSession, tables: str) -> DataFrame:
    """People whose id starts with 'nm' (case-sensitive), columns unchanged."""
    return person_rows(load(spark, tables, "imdb_names"))


PERSON_ID_FILTER_SQL = "SELECT * FROM imdb_names WHERE starts_with(imdb_name_id, 'nm')"


def clean_people_rows(names: DataFrame, born_after: int = 1900) -> DataFrame:
    """Person-prefixed people born after ``born_after``, with year and country of birth."""
    derived = person_rows(names).select(
        "imdb_name_id",
        "name",
        "height",
        year_prefix("date_of_birth").alias("year_birth"),
        last_segment("place_of_birth").alias("country_of_birth"),
        "spouses",
        "divorces",
        "spouses_with_children",
        "children",
    )
    return derived.filter(F.col("year_birth") > born_after)


def clean_people(spark: SparkSession, tables: str) -> DataFrame:
    """Person-prefixed people born after 1900 with year and country of birth derived."""
    return clean_people_rows(load(spark, tables, "imdb_names"))


CLEAN_PEOPLE_SQL = """
SELECT imdb_name_id, name, height,
       CASE WHEN regexp_full_match(substr(date_of_birth, 1, 4), '[0-9]{4}')
            THEN CAST(substr(date_of_birth, 1, 4) AS INTEGER) END AS year_birth,
       CASE WHEN place_of_birth IS NULL THEN NULL
            WHEN strpos(place_of_birth, ', ') > 0
            THEN reverse(split_part(reverse(place_of_birth), reverse(', '), 1))
            ELSE '' END AS country_of_birth,
       spouses, divorces, spouses_with_children, children
FROM imdb_names
WHERE starts_with(imdb_name_id, 'nm')
  AND regexp_full_match(substr(date_of_birth, 1, 4), '[0-9]{4}')
  AND CAST(substr(date_of_birth, 1, 4) AS INTEGER) > 1900
"""


def first_billing_rows(principals: DataFrame, roles: list[str] = LEAD_ROLES) -> DataFrame:
    """The lowest billing position per (title, role)."""
    return (
        principals.filter(F.col("category").isin(roles))
        .groupBy("imdb_title_id", "category")
        .agg(F.min("ordering").alias("min_ordering"))
    )


def first_billing(spark: SparkSession, tables: str) -> DataFrame:
    """The lowest billing position per title for actors and for actresses."""
    return first_billing_rows(load(spark, tables, "title_principals"))


FIRST_BILLING_SQL = """
SELECT imdb_title_id, category, min(ordering) AS min_ordering
FROM title_principals WHERE category IN ('actor', 'actress')
GROUP BY imdb_title_id, category
"""


def lead_profiles(principals: DataFrame, people: DataFrame, roles: list[str] = LEAD_ROLES) -> DataFrame:
    """Top-billed people per (title, role) with their cleaned details.

    The lowest billing per (title, role) is a partial aggregate joined back
    on (title, role, ordering) -- not a window, so a title with an enormous
    credit list is split by adaptive skew handling instead of filling one
    task.  Repeated credits count once; person details are a left join.
    """
    credited = principals.filter(F.col("category").isin(roles)).select(
        "imdb_title_id", F.col("category").alias("role"), "ordering", F.col("imdb_name_id").alias("lead_id")
    )
    first = credited.groupBy("imdb_title_id", "role").agg(F.min("ordering").alias("ordering"))
    leads = (
        credited.join(first, ["imdb_title_id", "role", "ordering"], "left_semi")
        .select("imdb_title_id", "role", "lead_id")
        .distinct()
    )
    details = people.select(F.col("imdb_name_id").alias("lead_id"), *PERSON_DETAILS)
    return leads.join(details, "lead_id", "left").select(
        "imdb_title_id", "role", "lead_id", *PERSON_DETAILS
    )


def lead_cast_profiles(spark: SparkSession, tables: str) -> DataFrame:
    """Top-billed actors and actresses per title with their cleaned details, ties kept."""
    principals = load(spark, tables, "title_principals")
    people = clean_people_rows(load(spark, tables, "imdb_names"))
    return lead_profiles(principals, people)


LEAD_CAST_PROFILES_SQL = f"""
WITH people AS ({CLEAN_PEOPLE_SQL}),
     credited AS (SELECT imdb_title_id, category AS role, ordering, imdb_name_id AS lead_id
                  FROM title_principals WHERE category IN ('actor', 'actress')),
     leads AS (SELECT DISTINCT c.imdb_title_id, c.role, c.lead_id
               FROM credited c
               JOIN (SELECT imdb_title_id, role, min(ordering) AS m FROM credited GROUP BY ALL) f
                 ON f.imdb_title_id = c.imdb_title_id AND f.role = c.role AND f.m = c.ordering)
SELECT l.imdb_title_id, l.role, l.lead_id, p.name, p.height, p.year_birth, p.country_of_birth,
       p.spouses, p.divorces, p.spouses_with_children, p.children
FROM leads l LEFT JOIN people p ON p.imdb_name_id = l.lead_id
"""


def leads_ranked_by_height(leads: DataFrame) -> DataFrame:
    """Leads of each role numbered by height (tallest first, unknown last)."""
    order = [F.desc_nulls_last("height"), F.asc("imdb_title_id"), F.asc("lead_id")]
    ranked = global_positions(leads, ["role"], order, "position")
    return ranked.select("role", "position", "imdb_title_id", "lead_id", "name", "height")


def leads_by_height(spark: SparkSession, tables: str) -> DataFrame:
    """Lead actors and, separately, lead actresses numbered by height, unknown heights last."""
    return leads_ranked_by_height(lead_cast_profiles(spark, tables))


LEADS_BY_HEIGHT_SQL = f"""
SELECT role,
       CAST(row_number() OVER (PARTITION BY role ORDER BY height DESC NULLS LAST,
                               imdb_title_id, lead_id) AS INTEGER) AS position,
       imdb_title_id, lead_id, name, height
FROM ({LEAD_CAST_PROFILES_SQL})
"""


def attach_lead_details(summary: DataFrame, leads: DataFrame) -> DataFrame:
    """Left-join the lead actor and lead actress details onto title vote rows.

    Adds ``imdb_main_actor_*`` (without the id) and ``imdb_main_actress_*``
    (with ``imdb_main_actress_id``); tied leads multiply rows.
    """
    actor = leads.filter(F.col("role") == "actor").select(
        "imdb_title_id", *[F.col(c).alias(f"imdb_main_actor_{c}") for c in PERSON_DETAILS]
    )
    actress = leads.filter(F.col("role") == "actress").select(
        "imdb_title_id",
        F.col("lead_id").alias("imdb_main_actress_id"),
        *[F.col(c).alias(f"imdb_main_actress_{c}") for c in PERSON_DETAILS],
    )
    return summary.join(actor, "imdb_title_id", "left").join(actress, "imdb_title_id", "left")


def attach_leads(spark: SparkSession, tables: str) -> DataFrame:
    """Title vote summaries with their lead actor and actress details."""
    return attach_lead_details(vote_summary(spark, tables), lead_cast_profiles(spark, tables))


def squash_names(spark: SparkSession, tables: str) -> DataFrame:
    """Each person's name as one lower-case token without ASCII spaces."""
    return load(spark, tables, "imdb_names").select("imdb_name_id", squash_text("name").alias("name_key"))


SQUASH_NAMES_SQL = "SELECT imdb_name_id, lower(replace(name, ' ', '')) AS name_key FROM imdb_names"
