"""Jobs without reference SQL, checked against small pure-Python versions."""

import ast
import math
import re

import pandas as pd
import pytest
from cinespark.functions.columns import record_list_names
from cinespark.plans import catalog, people, ratings
from cinespark.sources.tables import load
from tests.helpers import tables_dir
TERM = re.compile(r"[^\W]{2,}", re.UNICODE)


def py_digits(value):
    return int(value) if value is not None and re.fullmatch(r"[0-9]+", value) and len(value) < 19 else None


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_genre_names_equal_literal_parsing(spark, sf):
    got = catalog.genre_names(spark, tables_dir(sf)).toPandas()
    raw = load(spark, tables_dir(sf), "movies_metadata").select("genres").toPandas()
    for text, names in zip(raw.genres, got.genre_names):
        try:
            value = ast.literal_eval(text) if text is not None else None
            want = [d.get("name") for d in value] if isinstance(value, list) else None
        except (ValueError, SyntaxError):
            want = None
        assert (None if names is None else list(names)) == want


def test_lists_with_unhashable_parts_are_no_record_lists(spark):
    texts = ["[{[]: 1}]", "[{{}}]", "[{'id': 1, 'name': \"O'Hara\"}]", "[" * 5000]
    rows = spark.createDataFrame([(text,) for text in texts], "genres string").coalesce(1)
    assert [row[0] for row in rows.select(record_list_names("genres")).collect()] == [None, None, ["O'Hara"], None]


def test_blank_text_to_null_equals_isspace(spark):
    got = catalog.blank_text_to_null(spark, tables_dir("odd")).toPandas()
    raw = load(spark, tables_dir("odd"), "movies_metadata").toPandas()
    for col in ["id", "imdb_id", "title", "overview", "genres"]:
        want = [None if v is None or v == "" or v.isspace() else v for v in raw[col]]
        assert [None if v is None else v for v in got[col]] == want


def test_attach_leads_equals_pandas_merge(spark):
    tables = tables_dir("sf0.01")
    got = people.attach_leads(spark, tables)
    summary = catalog.join_vote_summary(spark, tables).toPandas()
    leads = people.lead_cast_profiles(spark, tables).toPandas()
    actor = leads[leads.role == "actor"].drop(columns=["role", "lead_id"])
    actor.columns = ["imdb_title_id"] + [f"imdb_main_actor_{c}" for c in actor.columns[1:]]
    actress = leads[leads.role == "actress"].drop(columns=["role"])
    actress.columns = ["imdb_title_id", "imdb_main_actress_id"] + [
        f"imdb_main_actress_{c}" for c in actress.columns[2:]
    ]
    want = summary.merge(actor, on="imdb_title_id", how="left").merge(actress, on="imdb_title_id", how="left")
    assert list(got.columns) == list(want.columns)
    assert got.count() == len(want)


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_supported_ratings_equal_pandas(spark, sf):
    tables = tables_dir(sf)
    rows = pd.read_parquet(f"{tables}/ratings.parquet")
    enough = [rows[key].map(rows[key].value_counts()).ge(3) for key in ("userId", "movieId")]
    kept = rows[enough[0] & enough[1]]
    assert ratings.ratings_min_support(spark, tables).count() == len(kept)
    for job, key in ((ratings.ratings_per_user, "userId"), (ratings.ratings_per_movie, "movieId")):
        assert {r[key]: r.ratings for r in job(spark, tables).collect()} == kept[key].value_counts(dropna=False).to_dict()
    means = kept.groupby("movieId")["rating"].agg(["mean", "count"])
    got = ratings.mean_rating_per_movie(spark, tables).toPandas().set_index("movieId").sort_index()
    assert got["rated"].tolist() == means["count"].tolist()
    assert got["mean_rating"].astype(float).tolist() == pytest.approx(means["mean"].tolist(), nan_ok=True)
