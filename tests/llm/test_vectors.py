"""Cover trees, hard negatives and vector codes against plain versions, on vectors that each test builds."""

import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from cinespark.llm import hard_negatives, vector_codes
from cinespark.llm.cover_tree import build
from cinespark.llm.vectors import whole_vectors

VECTORS = "id long, label long, vector array<long>, slot string"


@pytest.mark.parametrize("size", [1, 2, 40, 700])
def test_tree_nodes_cover_their_points(size):
    pick = np.random.default_rng(size)
    points = pick.integers(-30, 30, (size, 3)).astype(float)
    lift = pick.random(size) * 5
    tree = build(points, 4, lift)
    whole = np.column_stack([points, lift])[tree.order]
    assert sorted(tree.order) == list(range(size))
    for start, end, radius, first, count in zip(*tree[1:]):
        away = np.linalg.norm(whole[start:end] - whole[start], axis=1)
        assert away.max() == pytest.approx(radius, abs=1e-6)
        if count:
            children = range(first, first + count)
            assert tree.start[first] == start and tree.end[first + count - 1] == end
            assert all(tree.end[a] == tree.start[a + 1] for a in children[:-1])
            assert all(tree.radius[child] <= radius for child in children)
        else:
            assert end - start <= 4 or radius == 0


def made_rows(seed, size):
    """Clustered whole vectors with copies, ties and labels that cut across the clusters."""
    pick = np.random.default_rng(seed)
    centers = pick.integers(-40, 40, (6, 8))
    points = centers[pick.integers(0, 6, size)] + pick.integers(-9, 9, (size, 8))
    points[size // 2 : size // 2 + size // 5] = points[0]
    labels = pick.integers(0, 3, size)
    return [(int(i), int(label), point.tolist(), "s") for i, (label, point) in enumerate(zip(labels, points))]


def plain_negatives(rows, every, positives, negatives, percent):
    result = []
    for anchor, label, vector, _ in rows:
        if anchor % every:
            continue
        scored = sorted((-int(np.dot(vector, other[2])), other[0], other[1]) for other in rows if other[0] != anchor)
        for score, positive, _ in [one for one in scored if one[2] == label][:positives]:
            fits = [one for one in scored if one[2] != label and percent[0] * -score <= 100 * -one[0] <= percent[1] * -score]
            result += [(anchor, positive, rank, one[1], -score, -one[0]) for rank, one in enumerate(fits[:negatives], 1)]
    return sorted(result)


def test_hard_negatives_keep_copies_of_anchors_off_the_driver(spark):
    rows = spark.createDataFrame(made_rows(4, 60), VECTORS).select("id", "label", "vector")
    found = hard_negatives.mine_hard_negatives(rows, F.col("id") % 5 == 0)
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()


def test_hard_negatives_equal_all_scores_sorted(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "TREE_SIZE", 90)
    monkeypatch.setattr(hard_negatives, "ANCHOR_BLOCK", 7)
    rows = made_rows(3, 400)
    odd = [(None, 1, [1] * 8, "s"), (900, None, [1] * 8, "s"), (901, 1, None, "s"), (902, 1, [1] * 7, "s"), (903, 1, [0] * 8, "s")]
    vectors = spark.createDataFrame(rows + odd, VECTORS).repartition(3)
    for percent in ((30, 90), (-50, 120)):
        found = hard_negatives.mine_hard_negatives(vectors, F.col("id") % 20 == 0, 3, 4, percent)
        assert sorted(map(tuple, found.collect())) == plain_negatives(rows + odd[-1:], 20, 3, 4, percent)
    assert hard_negatives.mine_hard_negatives(vectors.limit(0), F.col("id") % 20 == 0).count() == 0


def plain_codes(rows, parts, entries, rounds):
    rows = sorted(row for row in rows)
    points = np.array([row[2] for row in rows])
    codes, errors, books = [], np.zeros(len(rows), int), []
    for part in np.split(points, parts, axis=1):
        book = part[:entries].copy()
        for turn in range(rounds + 1):
            squares = ((part[:, None] - book[None]) ** 2).sum(axis=2)
            chosen = squares.argmin(axis=1)
            if turn < rounds:
                for entry in set(chosen):
                    book[entry] = part[chosen == entry].sum(axis=0) // (chosen == entry).sum()
        codes.append(chosen)
        errors += squares.min(axis=1)
        books += book.ravel().tolist()
    digest = hashlib.sha256(",".join(map(str, books)).encode()).hexdigest()
    code = ["".join(f"{part[i]:02x}" for part in codes) for i in range(len(rows))]
    total = {label: sum(int(e) for e, row in zip(errors, rows) if row[1] == label) for label in {row[1] for row in rows}}
    return [(row[0], row[1], code[i], int(errors[i]), total[row[1]], digest) for i, row in enumerate(rows)]


@pytest.mark.parametrize(("size", "entries"), [(500, 16), (5, 16), (60, 1)])
def test_codes_equal_plain_rounds(spark, monkeypatch, size, entries):
    monkeypatch.setattr(vector_codes, "BLOCK_SIZE", 130)
    monkeypatch.setattr(vector_codes, "LEAF_SIZE", 5)
    rows = [(i, None if i % 9 == 4 else label, vector, slot) for i, label, vector, slot in made_rows(8, size)]
    odd = [(900, 1, None, "s"), (901, 1, [1] * 9, "s")]
    vectors = spark.createDataFrame(rows + odd, VECTORS).repartition(3)
    coded = vector_codes.compress_vectors(vectors, 4, entries, 2)
    assert sorted(map(tuple, coded.collect())) == plain_codes(rows, 4, entries, 2)


def test_codes_of_no_vectors(spark):
    assert vector_codes.compress_vectors(spark.createDataFrame([], VECTORS)).collect() == []


def test_whole_vectors_drop_unusable_rows(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(1, [0.5, -0.001]), (2, None), (3, [1.0, None]), (4, [nan, 1.0]), (5, [-inf, 1.0]), (6, []), (1, [0.5, -0.001])]
    embeddings = spark.createDataFrame(rows, "id long, embedding array<float>")
    assert [tuple(row) for row in whole_vectors(embeddings, "id").collect()] == [(1, [128, -1])] * 2
