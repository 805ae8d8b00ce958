"""Catalog analytics and recommendations as Spark DataFrame jobs.

The package cleans and joins movie catalog, credit and rating tables, reports
on distributions and audience cohorts, recommends films by text similarity and
by ALS collaborative filtering, extracts listings and free seats from fetched
ticketing pages, ranks showtimes with Structured Streaming and finds adjacent
free seats with graph joins.

Layout:

* ``sources``   -- declared table schemas and readers/writers (Parquet, CSV,
  JSON document collections, HTML pages).
* ``functions`` -- native ``Column`` expressions (id parsing, text squashing,
  genre decoding, tokenising).
* ``operators`` -- reusable DataFrame-to-DataFrame operators (cleaning,
  ranking, TF-IDF and cosine similarity, ALS, seat graphs).
* ``plans``     -- the named jobs, each a function of ``(spark, tables_dir)``.
* ``streaming`` -- Structured Streaming jobs over the show feed.
"""

__version__ = "0.1.0"
