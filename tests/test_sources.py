"""CSV and document round trips, declared-schema reads, and page parsing."""

import os
import tempfile

from pyspark.sql import types as T

from cinespark.sources.files import read_csv, read_documents, write_csv, write_documents
from cinespark.sources.tables import IMDB_MOVIES, SCHEMAS, load
from tests.helpers import assert_same_rows, tables_dir


def scratch(name):
    return os.path.join(tempfile.mkdtemp(prefix="cinespark-test-"), name)


def test_read_csv_with_quotes_and_line_breaks(spark):
    path = scratch("in.csv")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write('k,t,n\n1,"x ""q"", y\nz",5\n2,ok,6\n')
    schema = T.StructType(
        [T.StructField("k", T.IntegerType()), T.StructField("t", T.StringType()), T.StructField("n", T.IntegerType())]
    )
    rows = read_csv(spark, path, schema).orderBy("k").collect()
    assert [tuple(r) for r in rows] == [(1, 'x "q", y\nz', 5), (2, "ok", 6)]
    inferred = read_csv(spark, path)
    assert inferred.count() == 2
    assert dict(inferred.dtypes)["k"] == "int"


def test_csv_round_trip_keeps_null_empty_and_spaces(spark):
    schema = "a string, b string, c string, x double, n bigint"
    # Made-up values that exercise quoting: quotes, commas, line breaks, tabs.
    data = [
        ("", None, ' a"b\n c ', 1.5, 3),
        ("x", "y", "", None, None),
        ("\t", "é, ü", "\r\nline", -0.0, 0),
    ]
    df = spark.createDataFrame(data, schema)
    path = scratch("rt")
    write_csv(df, path)
    back = read_csv(spark, path, df.schema)
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(data, key=repr)


def test_catalog_csv_round_trip_equals_input(spark):
    meta = load(spark, tables_dir("odd"), "movies_metadata")
    path = scratch("meta")
    write_csv(meta, path)
    back = read_csv(spark, path, SCHEMAS["movies_metadata"])
    assert_same_rows(back, meta.toPandas(), digits=12)


def test_documents_keep_nulls_and_append(spark):
    movies = load(spark, tables_dir("odd"), "imdb_movies")
    path = scratch("collection")
    write_documents(movies, path, keep_nulls=True)
    first = read_documents(spark, path, IMDB_MOVIES)
    assert_same_rows(first, movies.toPandas(), digits=12)
    with open([os.path.join(path, f) for f in os.listdir(path) if f.endswith(".json")][0], encoding="utf-8") as fh:
        assert '"metascore":null' in fh.read()
    write_documents(movies, path, keep_nulls=True)
    assert read_documents(spark, path, IMDB_MOVIES).count() == 2 * movies.count()


def test_documents_absent_fields_read_as_null(spark):
    path = scratch("people")
    os.makedirs(path)
    with open(os.path.join(path, "part-0.json"), "w", encoding="utf-8") as fh:
        fh.write('{"_oid": "1", "imdb_name_id": "nm1"}\n{"name": "B", "imdb_name_id": "nm2", "height": 180.0}\n')
    rows = {r.imdb_name_id: r for r in read_documents(spark, path, SCHEMAS["imdb_names"]).collect()}
    assert rows["nm1"].name is None and rows["nm1"].children is None
    assert rows["nm2"].height == 180.0
    assert "_oid" not in rows["nm1"].asDict()


# A made-up ticketing page for the test, not a fetched one.
PAGE = """<div class="col-lg-12 movieName">Red &amp; Fox</div>
<div class="text-c ellipsis">Ann Lee</div>
<div class="text-c ellipsis">Bo Wu</div>
<div class="show_info desktop_view">
  <div class="movie_title">Red Fox</div>
  <div class="movie_duration"><span class="duration">99 min</span></div>
  <div class="house">House 1</div>
  <div class="house">ignored</div>
  <div class="movie_showtime"><span class="showDate">2020-12-01</span><span class="showTime">19:30</span></div>
</div>
<div class="seatplan">
  <div class="block normal available " data-seatdisplay="F1"></div>
  <div class="available block normal" data-seatdisplay="F2"></div>
  <div class="block normal sold" data-seatdisplay="F3"></div>
  <div class="block normal available" data-seatdisplay="AA9"></div>
</div>
<div class="block normal available" data-seatdisplay="X1"></div>"""
