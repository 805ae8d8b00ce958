"""Hard negatives for contrastive training: close vectors of another label.

Candidates are cut into blocks, each under a cover tree.  One more coordinate
lifts a block's vectors to one length, onto a sphere, where a node's covering
radius is an angle and bounds the inner products of all that the node holds.
Every block of anchors descends every tree, the most promising nodes first, and
skips nodes that lie outside the window of scores or below the best found.
Blocks of anchors and trees are spread over the cluster in slots.
"""

from __future__ import annotations

import heapq
import pickle
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinespark.llm.cover_tree import CoverTree, build
from cinespark.llm.vectors import matrix
from cinespark.session import fresh_dir

#: Vectors of a tree, vectors of its leaves and anchors that descend together.
TREE_SIZE, LEAF_SIZE, ANCHOR_BLOCK = 2048, 32, 512


class Candidates(NamedTuple):
    ids: np.ndarray
    labels: np.ndarray
    points: np.ndarray
    length: float  # of the lifted vectors
    tree: CoverTree


class Anchors(NamedTuple):
    """Vectors to search for, each with the scores that it accepts; ``place`` tells an anchor's searches apart."""

    ids: np.ndarray
    places: np.ndarray
    labels: np.ndarray
    points: np.ndarray
    low: np.ndarray
    high: np.ndarray

    def take(self, rows: slice) -> Anchors:
        return Anchors(*(column[rows] for column in self))


def plant(ids: np.ndarray, labels: np.ndarray, points: np.ndarray) -> Candidates:
    squares = (points**2).sum(axis=1)
    tree = build(points, LEAF_SIZE, np.sqrt(squares.max() - squares))
    points = points[tree.order].astype(np.int64)
    return Candidates(ids[tree.order], labels[tree.order], points, float(np.sqrt(squares.max())), tree)


class Descent:
    """One search of a block of anchors through one tree."""

    def __init__(self, anchors: Anchors, candidates: Candidates, same_label: bool, most: int) -> None:
        self.anchors, self.candidates, self.same_label = anchors, candidates, same_label
        self.points = candidates.points.astype(float)
        self.reach = np.sqrt((anchors.points**2).sum(axis=1)) * candidates.length
        self.best = np.full((len(anchors.ids), most), -np.inf)
        self.least = anchors.low.copy()  # what a score must reach to enter an anchor's list
        self.found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []

    def run(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Anchors, points and scores, among them the ``most`` best of each anchor with all ties."""
        tree = self.candidates.tree
        everyone = np.arange(len(self.anchors.ids))
        self._offer(everyone, slice(0, 1))
        nodes = [(0.0, 0, everyone, np.full(len(everyone), np.inf))]
        while nodes:
            _, node, who, most = heapq.heappop(nodes)
            who = who[most >= self.least[who]]
            if not len(who):
                continue
            if not tree.count[node]:
                self._offer(who, slice(tree.start[node] + 1, tree.end[node]))
                continue
            children = np.arange(tree.first[node], tree.first[node] + tree.count[node])
            scores = self._offer(who, tree.start[children], known=1)
            inner = tree.end[children] - tree.start[children] > 1
            lowest, highest = self._bounds(who, scores[:, inner], tree.radius[children[inner]])
            useful = (highest >= self.least[who, None]) & (lowest <= self.anchors.high[who, None])
            for child, chosen, bound in zip(children[inner], useful.T, highest.T):
                if chosen.any():
                    heapq.heappush(nodes, (-bound[chosen].max(), int(child), who[chosen], bound[chosen]))
        return tuple(np.concatenate(columns) for columns in zip(*self.found))

    def _bounds(self, who: np.ndarray, scores: np.ndarray, radius: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The least and greatest inner products that nodes can hold, by the angles around their centres."""
        reach = self.reach[who, None]
        angle = np.arccos(np.clip(scores / np.maximum(reach, 1e-300), -1, 1))
        spread = 2 * np.arcsin(np.minimum(radius / max(2 * self.candidates.length, 1e-300), 1))
        slack = 1e-6 * reach + 1e-6  # rounding
        return reach * np.cos(np.minimum(angle + spread, np.pi)) - slack, reach * np.cos(np.maximum(angle - spread, 0)) + slack

    def _offer(self, who: np.ndarray, places: slice | np.ndarray, known: int = 0) -> np.ndarray:
        """Score points against anchors and note those that enter a list; the first ``known`` were offered before."""
        scores = self.anchors.points[who] @ self.points[places].T
        new = scores[:, known:]
        ids, labels = self.candidates.ids[places][known:], self.candidates.labels[places][known:]
        fits = (new >= self.least[who, None]) & (new <= self.anchors.high[who, None])
        fits &= (labels == self.anchors.labels[who, None]) == self.same_label
        fits &= ids != self.anchors.ids[who, None]
        some = np.flatnonzero(fits.any(axis=1))
        if len(some):
            most = self.best.shape[1]
            rows = who[some]
            merged = np.concatenate([self.best[rows], np.where(fits[some], new[some], -np.inf)], axis=1)
            self.best[rows] = np.partition(merged, -most, axis=1)[:, -most:]
            self.least[rows] = np.maximum(self.least[rows], self.best[rows].min(axis=1))
            row, column = np.nonzero(fits[some] & (new[some] >= self.least[rows, None]))
            numbers = np.arange(len(self.points))[places][known:]
            self.found.append((rows[row], numbers[column], new[some][row, column]))
        else:
            self.found.append((some, some, np.zeros(0)))
        return scores


def search(anchors: Anchors, candidates: Candidates, same_label: bool, most: int) -> pa.RecordBatch:
    """Each anchor's ``most`` highest scores within its window, ties by smaller id."""
    who, point, score = Descent(anchors, candidates, same_label, most).run()
    ids = candidates.ids[point]
    order = np.lexsort((ids, -score, who))
    who, ids, score = who[order], ids[order], score[order]
    chosen = np.arange(len(who)) - np.searchsorted(who, who) < most
    who = who[chosen]
    columns = anchors.ids[who], anchors.places[who], ids[chosen], score[chosen].astype(np.int64)
    return pa.RecordBatch.from_arrays([pa.array(column) for column in columns], ["anchor_id", "place", "other_id", "score"])


def write_trees(vectors: DataFrame) -> DataFrame:
    """``vectors`` in blocks under cover trees, as a written table of one row per block."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting = pa.schema([]).empty_table()
        for batch in batches:
            rows = pa.Table.from_batches([batch])
            waiting = pa.concat_tables([waiting, rows]) if waiting.num_rows else rows
            while waiting.num_rows >= TREE_SIZE:
                yield packed(waiting.slice(0, TREE_SIZE))
                waiting = waiting.slice(TREE_SIZE)
        if waiting.num_rows:
            yield packed(waiting)

    def packed(rows: pa.Table) -> pa.RecordBatch:
        points = matrix(rows["vector"].combine_chunks())
        return pa.RecordBatch.from_pydict({"tree": [pickle.dumps(plant(rows["id"].to_numpy(), rows["label"].to_numpy(), points))]})

    path = fresh_dir(vectors.sparkSession, "cover_trees")
    vectors.mapInArrow(run, "tree binary").write.parquet(path)
    return vectors.sparkSession.read.parquet(path)


def best_matches(trees: DataFrame, anchors: DataFrame, same_label: bool, most: int) -> DataFrame:
    """The ``most`` best vectors for each search in ``anchors``, over all ``trees``.

    ``anchors`` has ``id``, ``place``, ``label``, ``vector`` and the window ``low`` to ``high``.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = (batch[name].to_numpy(zero_copy_only=False) for name in ("id", "place", "label"))
            window = (batch[name].to_numpy(zero_copy_only=False).astype(float) for name in ("low", "high"))
            rows = Anchors(*columns, matrix(batch["vector"]), *window)
            starts = range(0, batch.num_rows, ANCHOR_BLOCK)
            blocks = [pickle.dumps(rows.take(slice(start, start + ANCHOR_BLOCK))) for start in starts]
            yield pa.RecordBatch.from_pydict({"anchors": pa.array(blocks, pa.binary())})

    def descend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for tree, block in zip(batch["tree"], batch["anchors"]):
                yield search(pickle.loads(block.as_py()), pickle.loads(tree.as_py()), same_label, most)

    # Every slot gets a copy of all anchors, which size estimates leave out: merge joins keep the copies off the driver.
    slots = max(1, min(int(trees.sparkSession.conf.get("spark.sql.shuffle.partitions")), trees.count()))
    blocks = anchors.mapInArrow(pack, "anchors binary").withColumn("slot", F.explode(F.sequence(F.lit(0), F.lit(slots - 1))))
    dealt = trees.withColumn("slot", F.pmod(F.xxhash64("tree"), F.lit(slots)).cast("int"))
    found = dealt.hint("merge").join(blocks, "slot").select("tree", "anchors").mapInArrow(descend, "anchor_id long, place int, other_id long, score long")
    best = Window.partitionBy("anchor_id", "place").orderBy(F.desc("score"), "other_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= most)


def mine_hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 10,
    percent: tuple[int, int] = (30, 90),
) -> DataFrame:
    """For each anchor and each of its best positives, the best negatives that are not too good.

    ``vectors`` has a long ``id``, a ``label`` and a ``vector`` of whole numbers;
    ``is_anchor`` selects anchors.  Scores are inner products with the anchor,
    exact up to 2**53, ties go to the smaller id.  Positives are the ``positives``
    best other vectors of the anchor's label; negatives have another label and
    score within ``percent`` of the positive's score.  Returns ``anchor_id,
    positive_id, rank, negative_id, positive_score, negative_score``.

    Rows without an id, a label or a vector, or whose vector is not as long as
    that of the smallest id, take no part.  An anchor without positives, or a
    positive without negatives, has no rows.  Of anchors that share an id the
    smallest row counts; repeated candidates count each.
    """
    columns = F.col("id").cast("long").alias("id"), F.col("label").cast("long").alias("label"), "vector"
    vectors = vectors.select(*columns).dropna()
    length = vectors.agg(F.min_by(F.size("vector"), "id")).first()[0]
    vectors = vectors.where(F.size("vector") == F.lit(length))
    trees = write_trees(vectors)

    row = F.min(F.struct("label", "vector")).alias("row")
    anchors = vectors.where(is_anchor).groupBy("id").agg(row).select("id", "row.*")
    window = F.lit(float("-inf")).alias("low"), F.lit(float("inf")).alias("high")
    found = best_matches(trees, anchors.select("*", F.lit(0).alias("place"), *window), True, positives)
    path = fresh_dir(vectors.sparkSession, "positives")
    found.select(F.col("anchor_id").alias("id"), F.col("rank").alias("place"), "other_id", "score").write.parquet(path)
    best = vectors.sparkSession.read.parquet(path).hint("merge")  # small as files, large in memory

    low, high = (F.col("score") * share / 100 for share in percent)
    searches = anchors.join(best, "id").select("id", "place", "label", "vector", F.ceil(low).alias("low"), F.floor(high).alias("high"))
    negative = best_matches(trees, searches, False, negatives).withColumnRenamed("anchor_id", "id")
    return negative.withColumnsRenamed({"other_id": "negative_id", "score": "negative_score"}).join(best, ["id", "place"]).select(
        F.col("id").alias("anchor_id"),
        F.col("other_id").alias("positive_id"),
        "rank",
        "negative_id",
        F.col("score").alias("positive_score"),
        "negative_score",
    )
