"""Product codes for vectors: each part of a vector becomes the number of its nearest codebook entry.

Codebooks are fitted with Lloyd's rounds.  Vectors are cut into blocks, and each
part of a block lies under a cover tree, written once and read by every round.
Where a node's ball is so far from all but one entry that the triangle
inequality settles the whole node, its count and the difference of two running
sums enter that entry's mean; only the other nodes descend, at last to single
points.
"""

from __future__ import annotations

import hashlib
import pickle
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinespark.llm.cover_tree import CoverTree, build, runs
from cinespark.llm.vectors import matrix
from cinespark.session import fresh_dir

#: Vectors in a block and points in a leaf.
BLOCK_SIZE, LEAF_SIZE = 8192, 64
#: Into how many rows each label's total is copied, so that no label's vectors meet in one task.
SALTS = 32


class Part(NamedTuple):
    """One part of a block's vectors, in the order of its tree."""

    points: np.ndarray
    tree: CoverTree


def nearest(points: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each point's nearest entry, ties to the first, and the squared distances to all entries."""
    squares = np.zeros((len(points), len(entries)))
    for axis in range(points.shape[1]):
        squares += (points[:, axis, None] - entries[None, :, axis]) ** 2
    return squares.argmin(axis=1), squares


def assign(part: Part, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of the part's points (starts and ends, in order) and the entry nearest to each run."""
    points, tree = part.points.astype(float), part.tree
    settled = []
    nodes = np.zeros(1, int)
    while len(nodes):
        best, squares = nearest(points[tree.start[nodes]], entries)
        away = np.sqrt(np.partition(squares, min(1, len(entries) - 1), axis=1)[:, :2])
        gap = away[:, 1] - away[:, 0] if len(entries) > 1 else np.full(len(nodes), np.inf)
        whole = (tree.radius[nodes] == 0) | (gap * (1 - 1e-9) > 2 * tree.radius[nodes] + 1e-6)
        settled.append((tree.start[nodes[whole]], tree.end[nodes[whole]], best[whole]))
        open_nodes = nodes[~whole]
        leaves = open_nodes[tree.count[open_nodes] == 0]
        single = runs(tree.start[leaves], tree.end[leaves] - tree.start[leaves])
        settled.append((single, single + 1, nearest(points[single], entries)[0]))
        nodes = runs(tree.first[open_nodes], tree.count[open_nodes])
    start, end, entry = (np.concatenate(columns) for columns in zip(*settled))
    order = np.argsort(start)
    return start[order], end[order], entry[order]


def entry_sums(part: Part, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How many points each entry gets, and their sums."""
    start, end, entry = assign(part, entries)
    running = np.concatenate([np.zeros((1, part.points.shape[1]), np.int64), np.cumsum(part.points, axis=0, dtype=np.int64)])
    counts, sums = np.zeros(len(entries), np.int64), np.zeros(entries.shape, np.int64)
    np.add.at(counts, entry, end - start)
    np.add.at(sums, entry, running[end] - running[start])
    return counts, sums


def write_blocks(vectors: DataFrame, parts: int) -> DataFrame:
    """``id``, ``label`` and ``vector`` in blocks, each part under its tree, as a written table of one row per block."""

    def pack(rows: pa.RecordBatch) -> pa.RecordBatch:
        whole = matrix(rows["vector"])
        planted = []
        for points in np.split(whole, parts, axis=1):
            tree = build(points, LEAF_SIZE)
            planted.append(Part(points[tree.order].astype(np.int64), tree))
        ids, labels = (pa.ListArray.from_arrays([0, rows.num_rows], rows[name]) for name in ("id", "label"))
        return pa.RecordBatch.from_arrays([ids, labels, pa.array([pickle.dumps(planted)])], ["ids", "labels", "parts"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK_SIZE):
                yield pack(batch.slice(start, BLOCK_SIZE))

    path = fresh_dir(vectors.sparkSession, "vector_blocks")
    vectors.mapInArrow(run, "ids array<long>, labels array<long>, parts binary").write.parquet(path)
    return vectors.sparkSession.read.parquet(path)


def next_codebooks(blocks: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """One of Lloyd's rounds: entries move to the rounded-down means of their points; unused ones stay."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, sums = np.zeros(codebooks.shape[:2], np.int64), np.zeros(codebooks.shape, np.int64)
        for batch in batches:
            for planted in batch["parts"]:
                for number, part in enumerate(pickle.loads(planted.as_py())):
                    more = entry_sums(part, codebooks[number])
                    counts[number] += more[0]
                    sums[number] += more[1]
        totals = np.concatenate([counts[:, :, None], sums], axis=2).ravel()
        yield pa.RecordBatch.from_pydict({"place": np.arange(len(totals)), "total": totals})

    totals = blocks.select("parts").mapInArrow(run, "place long, total long").groupBy("place").agg(F.sum("total").alias("total"))
    # One number per component of the codebooks, whatever the number of vectors.
    rows = totals.toPandas().sort_values("place")
    counts, sums = np.split(rows["total"].to_numpy().reshape(*codebooks.shape[:2], -1), [1], axis=2)
    return np.where(counts > 0, sums // np.maximum(counts, 1), codebooks)


def encode(blocks: DataFrame, codebooks: np.ndarray) -> DataFrame:
    """``id``, ``label``, ``code`` (two hex digits per part) and ``error``, the squared distance to the coded vector."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, labels, planted in zip(batch["ids"], batch["labels"], batch["parts"]):
                codes, errors = np.zeros((len(ids), len(codebooks)), np.uint8), np.zeros(len(ids))
                for number, part in enumerate(pickle.loads(planted.as_py())):
                    start, end, entry = assign(part, codebooks[number])
                    entry = np.repeat(entry, end - start)
                    codes[part.tree.order, number] = entry
                    errors[part.tree.order] += ((part.points - codebooks[number][entry]) ** 2).sum(axis=1)
                text = codes.tobytes().hex()
                width = 2 * len(codebooks)
                code = [text[place : place + width] for place in range(0, len(text), width)]
                names = ["id", "label", "code", "error"]
                yield pa.RecordBatch.from_arrays([ids.values, labels.values, pa.array(code), pa.array(errors.astype(np.int64))], names)

    return blocks.mapInArrow(run, "id long, label long, code string, error long")


def compress_vectors(vectors: DataFrame, parts: int = 16, entries: int = 64, rounds: int = 2) -> DataFrame:
    """One row per vector: ``id``, ``label``, ``code``, ``error``, ``label_error`` and ``codebooks_sha256``.

    ``vectors`` has a long ``id``, a ``label`` and a ``vector`` of whole numbers,
    which is cut into ``parts`` equal parts.  The codebooks start as the parts of
    the ``entries`` smallest ids (at most 256) and move for ``rounds`` rounds.
    ``label_error`` is the sum of ``error`` over a label, NULL being one too.

    Rows without a vector, or with one that is not as long as that of the
    smallest id, are dropped; a length that ``parts`` does not divide is an
    error.  Repeated rows count each, and NULL ids come last.  Distances are
    exact up to 2**53.
    """
    spark = vectors.sparkSession
    vectors = vectors.select(F.col("id").cast("long").alias("id"), F.col("label").cast("long").alias("label"), "vector")
    vectors = vectors.where(F.col("vector").isNotNull())
    first = vectors.orderBy(F.col("id").asc_nulls_last(), "vector").limit(1).select(F.size("vector")).first()
    vectors = vectors.where(F.size("vector") == F.lit(first and first[0]))
    start = vectors.orderBy(F.col("id").asc_nulls_last(), "vector").limit(entries).select("vector").collect()
    codebooks = np.array([row.vector for row in start] or np.zeros((1, parts)), np.int64)
    codebooks = np.stack(np.split(codebooks, parts, axis=1))

    blocks = write_blocks(vectors, parts)
    for _ in range(rounds):
        codebooks = next_codebooks(blocks, codebooks)
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()

    path = fresh_dir(spark, "vector_codes")
    encode(blocks, codebooks).write.parquet(path)
    coded = spark.read.parquet(path)
    # A label may hold any share of the vectors: totals are few rows, copied to meet evenly dealt vectors.
    totals = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    totals = totals.withColumn("copy", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    copy = F.pmod(F.xxhash64("id", "code"), F.lit(SALTS)).cast("int")
    with_totals = coded.withColumn("salt", copy).join(totals, F.col("label").eqNullSafe(F.col("of")) & (F.col("salt") == F.col("copy")))
    return with_totals.select("id", "label", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
