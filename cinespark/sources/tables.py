"""Declared schemas of the raw tables and a reader that applies them.

Every job reads its inputs through :func:`load`, so types never depend on
inference and the Parquet scan only materialises the columns a plan uses
(Catalyst prunes the declared schema down to the referenced fields and pushes
filters into the scan).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S = T.StringType()
I = T.IntegerType()
L = T.LongType()
D = T.DoubleType()
TS = T.TimestampNTZType()


def _schema(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


RATINGS = _schema(("userId", L), ("movieId", L), ("rating", D), ("rated_at", TS))

LINKS = _schema(("movieId", L), ("imdbId", S), ("tmdbId", L))

MOVIES_METADATA = _schema(
    ("id", S),
    ("imdb_id", S),
    ("title", S),
    ("original_title", S),
    ("overview", S),
    ("original_language", S),
    ("genres", S),
    ("release_date", S),
    ("runtime", D),
    ("vote_average", D),
    ("vote_count", L),
    ("popularity", D),
)

CREDITS = _schema(("id", L), ("cast", S), ("crew", S))

MOVIE_KEYWORDS = _schema(("id", L), ("keywords", S))

IMDB_MOVIES = _schema(
    ("imdb_title_id", S),
    ("title", S),
    ("original_title", S),
    ("year", S),
    ("date_published", S),
    ("genre", S),
    ("duration", I),
    ("country", S),
    ("language", S),
    ("director", S),
    ("writer", S),
    ("production_company", S),
    ("description", S),
    ("avg_vote", D),
    ("votes", L),
    ("metascore", D),
    ("reviews_from_users", D),
    ("reviews_from_critics", D),
)


def _vote_summary_columns() -> list[tuple[str, T.DataType]]:
    """The vote summary columns, in the order the source writes them."""
    cols: list[tuple[str, T.DataType]] = [
        ("imdb_title_id", S),
        ("weighted_average_vote", D),
        ("total_votes", L),
        ("mean_vote", D),
        ("median_vote", D),
    ]
    cols += [(f"votes_{n}", L) for n in range(10, 0, -1)]
    ages = ["0age", "18age", "30age", "45age"]
    for age in ages:
        cols += [(f"allgenders_{age}_avg_vote", D), (f"allgenders_{age}_votes", L)]
    for gender in ("males", "females"):
        for age in ["allages"] + ages:
            cols += [(f"{gender}_{age}_avg_vote", D), (f"{gender}_{age}_votes", L)]
    for group in ("top1000", "us", "non_us"):
        cols += [(f"{group}_voters_rating", D), (f"{group}_voters_votes", L)]
    return cols


IMDB_RATINGS = _schema(*_vote_summary_columns())

IMDB_NAMES = _schema(
    ("imdb_name_id", S),
    ("name", S),
    ("height", D),
    ("date_of_birth", S),
    ("place_of_birth", S),
    ("spouses", I),
    ("divorces", I),
    ("spouses_with_children", I),
    ("children", I),
)

TITLE_PRINCIPALS = _schema(
    ("imdb_title_id", S),
    ("ordering", I),
    ("imdb_name_id", S),
    ("category", S),
    ("job", S),
    ("characters", S),
)

CINEMA_PAGES = _schema(("page_id", L), ("url", S), ("fetched_at", TS), ("html", S))

SHOW_FEED = _schema(
    ("show_id", L),
    ("movie", S),
    ("duration", S),
    ("house", S),
    ("show_date", S),
    ("show_time", S),
    ("seats", S),
    ("arrived_at", TS),
)

SCHEMAS: dict[str, T.StructType] = {
    "ratings": RATINGS,
    "links": LINKS,
    "movies_metadata": MOVIES_METADATA,
    "credits": CREDITS,
    "movie_keywords": MOVIE_KEYWORDS,
    "imdb_movies": IMDB_MOVIES,
    "imdb_ratings": IMDB_RATINGS,
    "imdb_names": IMDB_NAMES,
    "title_principals": TITLE_PRINCIPALS,
    "cinema_pages": CINEMA_PAGES,
    "show_feed": SHOW_FEED,
}


def table_path(base: str, name: str) -> str:
    """Path of table ``name`` in folder ``base``."""
    return f"{base.rstrip('/')}/{name}.parquet"


def stream_path(base: str, name: str) -> str:
    """Path of table ``name`` for a stream: a pattern, since streams take folders or patterns, not single files."""
    path = table_path(base, name)
    return path[:-1] + "[" + path[-1] + "]"


def load(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read table ``name`` from folder ``base`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base, name))
