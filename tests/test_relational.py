"""Ranking, support filters, duplicate reports, histograms and word counts."""

import random

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cinespark.operators.relational import (
    duplicate_keys,
    global_positions,
    histogram,
    join_in_parts,
    large_keys,
    latest_per_key,
    lookup,
    min_support_filter,
    ranked_head,
    top_k_per_key,
    word_count,
)

PAIRS = [(1, 10), (1, 11), (1, 12), (2, 10), (3, 10), (4, 13), (4, 13)]


def test_min_support_is_one_pass_not_a_k_core(spark):
    df = spark.createDataFrame(PAIRS, "userId bigint, movieId bigint")
    kept = min_support_filter(df, "userId", "movieId", 3, 3)
    assert [tuple(r) for r in kept.collect()] == [(1, 10)]
    assert kept.columns == ["userId", "movieId"]


def test_duplicate_keys(spark):
    df = spark.createDataFrame(PAIRS, "userId bigint, movieId bigint")
    assert [tuple(r) for r in duplicate_keys(df, ["userId", "movieId"]).collect()] == [(4, 13, 2)]


def test_histogram_closed_last_bin_skips_null(spark):
    df = spark.createDataFrame([(0.0,), (1.0,), (2.0,), (3.0,), (4.0,), (None,)], "x double")
    rows = histogram(df, "x", 2).orderBy("bin").collect()
    assert [(r.bin, r.bin_lo, r.bin_hi, r["count"]) for r in rows] == [(1, 0.0, 2.0, 2), (2, 2.0, 4.0, 3)]


def test_histogram_constant_column_and_empty_bins(spark):
    df = spark.createDataFrame([(2.5,), (2.5,)], "x double")
    counts = [r["count"] for r in histogram(df, "x", 3).orderBy("bin").collect()]
    assert counts == [2, 0, 0]
    fixed = histogram(df, "x", 2, lo=0.0, hi=2.0).orderBy("bin").collect()
    assert [r["count"] for r in fixed] == [0, 0]


@settings(max_examples=15, deadline=None)
@given(st.lists(st.one_of(st.none(), st.floats(-5, 5)), min_size=1, max_size=30), st.integers(1, 6))
def test_histogram_counts_sum_to_non_null_rows(spark, values, bins):
    df = spark.createDataFrame([(v,) for v in values], "x double")
    total = sum(r["count"] for r in histogram(df, "x", bins).collect())
    assert total == sum(v is not None for v in values)


def test_word_count_keeps_empty_tokens_and_case(spark):
    df = spark.createDataFrame([("a  A",), ("",), (None,), ("a\tb",)], "t string")
    got = {r.word: r["count"] for r in word_count(df, "t").collect()}
    assert got == {"a": 1, "A": 1, "": 2, "a\tb": 1}


def test_top_k_per_key_and_latest(spark):
    df = spark.createDataFrame(
        [(1, 5.0, 1), (1, 5.0, 2), (1, 4.0, 3), (2, 1.0, 9)], "k int, s double, id int"
    )
    top = top_k_per_key(df, ["k"], [F.desc("s"), F.asc("id")], 2)
    assert sorted((r.k, r.rank, r.id) for r in top.collect()) == [(1, 1, 1), (1, 2, 2), (2, 1, 9)]
    latest = latest_per_key(df, ["k"], [F.asc("s"), F.desc("id")])
    assert sorted((r.k, r.id) for r in latest.collect()) == [(1, 3), (2, 9)]


def test_ranked_head_and_lookup(spark):
    df = spark.createDataFrame([(i, float(i % 3)) for i in range(10)], "id int, v double")
    head = ranked_head(df, 3, [F.desc("v"), F.asc("id")]).collect()
    assert [(r.rank, r.id) for r in head] == [(1, 2), (2, 5), (3, 8)]
    keys = spark.createDataFrame([(3,), (4,), (42,)], "id int")
    assert sorted(r.id for r in lookup(df, "id", keys).collect()) == [3, 4]
    assert [r.id for r in lookup(df, "id", [7]).collect()] == [7]


def brute_positions(rows):
    out = {}
    for role in {r[0] for r in rows}:
        members = [r for r in rows if r[0] == role]
        members.sort(key=lambda r: (r[1] is None, -(r[1] or 0), r[2]))
        for pos, r in enumerate(members, 1):
            out[(role, r[2])] = pos
    return out


def test_global_positions_match_a_sorted_numbering(spark):
    rng = random.Random(7)
    rows = [
        (rng.choice(["actor", "actress"]), rng.choice([None, 150.0, 170.0, 180.5]), f"id{i:04d}")
        for i in range(500)
    ]
    df = spark.createDataFrame(rows, "role string, height double, lead string")
    ranked = global_positions(df, ["role"], [F.desc_nulls_last("height"), F.asc("lead")], "position", 7)
    got = {(r.role, r.lead): r.position for r in ranked.collect()}
    assert got == brute_positions(rows)


def test_rows_of_a_large_key_are_joined_in_parts(spark):
    rows = [(n, 1 if n % 5 else 2) for n in range(100)] + [(7, 3), (8, None)]
    left = spark.createDataFrame(rows + rows[:3], "n bigint, k bigint")
    right = spark.createDataFrame([(1, "a"), (1, "b"), (2, "c"), (None, "d")], "k bigint, word string")
    parts = large_keys(left, "k", 30)
    assert [tuple(row) for row in parts.collect()] == [(1, 3)]
    joined = join_in_parts(left, right, "k", parts)
    assert joined.columns == ["k", "n", "word"]
    assert sorted(map(tuple, joined.collect())) == sorted(map(tuple, left.join(right, "k").collect()))
