"""Whole jobs run on tiny hand-made tables written to a temporary folder."""

import os
import tempfile
from datetime import datetime

import pytest

from cinespark.plans import catalog, people, ratings
from cinespark.sources.tables import SCHEMAS
from cinespark.streaming.showtimes import top_durations_batch


def write_tables(spark, **tables):
    """Write each table as ``<name>.parquet``; columns not given are NULL."""
    root = tempfile.mkdtemp(prefix="cinespark-fixture-")
    for name, rows in tables.items():
        schema = SCHEMAS[name]
        full = [tuple(row.get(f.name) for f in schema.fields) for row in rows]
        spark.createDataFrame(full, schema).coalesce(1).write.parquet(os.path.join(root, f"{name}.parquet"))
    return root


def test_lead_ties_and_unknown_people(spark):
    credits = [
        {"imdb_title_id": "tt1", "ordering": 1, "imdb_name_id": "nm9", "category": "actress"},
        {"imdb_title_id": "tt1", "ordering": 2, "imdb_name_id": "nm1", "category": "actor"},
        {"imdb_title_id": "tt1", "ordering": 2, "imdb_name_id": "nm2", "category": "actor"},
        {"imdb_title_id": "tt1", "ordering": 2, "imdb_name_id": "nm2", "category": "actor"},
        {"imdb_title_id": "tt1", "ordering": 3, "imdb_name_id": "nm3", "category": "actor"},
    ]
    names = [
        {"imdb_name_id": "nm1", "name": "Ann", "height": 170.0, "date_of_birth": "1950-01-01"},
        {"imdb_name_id": "nm3", "name": "Cy", "height": 190.0, "date_of_birth": "1960"},
        {"imdb_name_id": "nm9", "name": "Di", "height": None, "date_of_birth": "1899-05-05"},
    ]
    tables = write_tables(spark, title_principals=credits, imdb_names=names)
    rows = people.lead_cast_profiles(spark, tables).collect()
    actors = sorted((r.lead_id, r.name) for r in rows if r.role == "actor")
    assert actors == [("nm1", "Ann"), ("nm2", None)]
    actress = [r for r in rows if r.role == "actress"]
    assert [(r.lead_id, r.name) for r in actress] == [("nm9", None)]
    ranked = people.leads_by_height(spark, tables).orderBy("role", "position").collect()
    assert [(r.role, r.position, r.lead_id) for r in ranked] == [
        ("actor", 1, "nm1"),
        ("actor", 2, "nm2"),
        ("actress", 1, "nm9"),
    ]


def test_birth_dates(spark):
    names = [
        {"imdb_name_id": "nm1", "name": "A", "date_of_birth": "1900-12-31", "place_of_birth": "a, b, c"},
        {"imdb_name_id": "nm2", "name": "B", "date_of_birth": "1901-01-01", "place_of_birth": "c"},
        {"imdb_name_id": "nm3", "name": "C", "date_of_birth": "January 5"},
        {"imdb_name_id": "nm4", "name": "D", "date_of_birth": None},
        {"imdb_name_id": "NM5", "name": "E", "date_of_birth": "1950"},
    ]
    tables = write_tables(spark, imdb_names=names)
    rows = people.clean_people(spark, tables).collect()
    assert [(r.imdb_name_id, r.year_birth, r.country_of_birth) for r in rows] == [("nm2", 1901, "")]


def test_favourites_go_through_the_bridge(spark):
    when = datetime(2019, 1, 1)
    tables = write_tables(
        spark,
        ratings=[
            {"userId": 1, "movieId": 1, "rating": 5.0, "rated_at": when},
            {"userId": 1, "movieId": 2, "rating": 5.0, "rated_at": when},
            {"userId": 1, "movieId": 3, "rating": 4.0, "rated_at": when},
            {"userId": 1, "movieId": 3, "rating": 10.0, "rated_at": when},
        ],
        links=[
            {"movieId": 1, "imdbId": "01", "tmdbId": 20},
            {"movieId": 2, "imdbId": "02", "tmdbId": 21},
            {"movieId": 3, "imdbId": "03", "tmdbId": 1},
        ],
        movies_metadata=[
            {"id": "20", "title": "Twenty", "original_title": "Twenty"},
            {"id": "21", "title": "Twenty-one", "original_title": "Twenty-one"},
            {"id": "1", "title": "One", "original_title": "One"},
        ],
        credits=[{"id": 20, "cast": "[]", "crew": "[]"}, {"id": 21, "cast": "[]"}, {"id": 1, "cast": "[]"}],
    )
    details = ratings.favourite_details(spark, tables).collect()
    assert sorted(r.tmdbId for r in details) == [20, 21]
    profile = ratings.user_profile_text(spark, tables).collect()
    assert [(r.userId, r.profile, r.favourites) for r in profile] == [(1, "Twenty Twenty-one", 2)]
    assert [r.max_rating for r in ratings.user_max_rating(spark, tables).collect()] == [5.0]


def test_orphan_causes(spark):
    when = datetime(2019, 1, 1)
    tables = write_tables(
        spark,
        ratings=[{"userId": u, "movieId": m, "rating": 3.0, "rated_at": when} for u, m in
                 [(1, 1), (2, 1), (1, 2), (1, 3), (1, 4)]],
        links=[
            {"movieId": 1, "imdbId": "1", "tmdbId": 10},
            {"movieId": 2, "imdbId": "2", "tmdbId": None},
            {"movieId": 3, "imdbId": "3", "tmdbId": 30},
        ],
        movies_metadata=[{"id": "10"}, {"id": "30x"}],
    )
    got = sorted((r.movieId, r.cause, r.ratings) for r in ratings.rating_link_orphans(spark, tables).collect())
    assert got == [(2, "no_tmdb", 1), (3, "no_catalog", 1), (4, "no_link", 1)]


def test_durations_rank_on_minutes_not_text(spark):
    rows = [
        (1, "A", "99 min", "H", "d", "t", "", datetime(2019, 12, 1, 10)),
        (2, "B", "150 min", "H", "d", "t", "", datetime(2019, 12, 1, 11)),
        (3, "C", None, "H", "d", "t", "", datetime(2019, 12, 1, 12)),
    ]
    feed = spark.createDataFrame(rows, SCHEMAS["show_feed"])
    top = top_durations_batch(feed, k=1).collect()
    assert [(r.duration, r.rank) for r in top] == [("150 min", 1)]
    all_rows = top_durations_batch(feed, k=3).orderBy("rank").collect()
    assert [r.show_id for r in all_rows] == [2, 1, 3]


@pytest.mark.parametrize("bad", ["0", "5.5", "10", "-1", "3.25"])
def test_ingest_quarantines_off_scale_ratings(spark, bad):
    when = datetime(2019, 1, 1)
    tables = write_tables(
        spark,
        ratings=[
            {"userId": 1, "movieId": 1, "rating": float(bad), "rated_at": when},
            {"userId": 1, "movieId": 2, "rating": None, "rated_at": when},
            {"userId": 1, "movieId": 3, "rating": 4.5, "rated_at": when},
            {"userId": 1, "movieId": 3, "rating": 4.5, "rated_at": when},
        ],
    )
    assert [r.movieId for r in ratings.ratings_ingest(spark, tables).collect()] == [3]
    reasons = sorted((r.movieId, r.reason) for r in ratings.ratings_quarantine(spark, tables).collect())
    assert reasons == [(1, "rating_out_of_range"), (2, "missing_rating")]


def test_catalog_ingest_tells_ids_apart_by_their_text(spark):
    rows = [{"id": i, "title": "A"} for i in ("7", "007", "7", "x", "x", None)]
    tables = write_tables(spark, movies_metadata=rows)
    clean, quarantine = catalog.ingest_catalog(catalog.catalog(spark, tables), tempfile.mkdtemp(prefix="cinespark-fixture-"))
    assert [r.id for r in spark.read.parquet(clean).collect()] == [7, 7]
    held = {(r.id, r.title, r.reason) for r in spark.read.parquet(quarantine).collect()}
    assert held == {("x", "A", "bad_id"), (None, "A", "bad_id")}
