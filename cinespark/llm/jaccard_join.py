"""Similarity join of documents on the Jaccard index of their word shingles.

Documents with equal shingle sets are one set from the start.  Candidates come
from prefixes: with shingles ordered from rare to frequent, two similar sets
share at least m of the first ``n - ceil(t * n) + m``.  A set whose prefix
holds frequent shingles gets a longer one and in return must share more of it,
as far as that lowers its estimated cost.

Groups of near copies would give a quadratic number of pairs.  So each set is
first compared with a central one, where its shared shingles come earliest:
that set has few shingles of its own, so it joins most of a group.  Then only
sets that are still in different components are paired, all that share enough,
so no link between components is lost.  A shared shingle's place in both sets
bounds what they can have in common, and so do short parity sketches of the
whole sets.  Together they rule out nearly all pairs that miss the threshold,
and never one that reaches it.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinespark.llm.repeats import LOWER, gram_hashes, mix_bits, word_hashes
from cinespark.llm.texts import arrow_schema, bodies, free_name, map_rows
from cinespark.session import fresh_dir

SKETCH = [f"parity_{k}" for k in range(8)]


def shingles(body: bytes, size: int) -> np.ndarray:
    """Sorted hashes of the distinct ``size``-word shingles; of all words as one if there are fewer."""
    words = word_hashes(body.translate(LOWER))
    if len(words) < size:
        return mix_bits(gram_hashes(words, len(words)) + np.uint64(len(words))) if len(words) else words
    return np.unique(mix_bits(gram_hashes(words, size)))


def set_id(hashes: np.ndarray) -> int:
    """A signed 64-bit fingerprint of a set of shingles."""
    return int(np.int64(np.uint64(xxhash.xxh3_64_intdigest(hashes.tobytes()))))


def parity_sketch(hashes: np.ndarray) -> np.ndarray:
    """512 bits as eight 64-bit numbers: for each bit, whether an odd number of shingles falls on it."""
    odd = np.bincount((hashes >> np.uint64(55)).astype(np.int64), minlength=512) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def frequent_shingles(texts: DataFrame, size: int, share: float = 0.001, most: int = 200_000) -> tuple[np.ndarray, np.ndarray]:
    """Shingles in at least about ``share`` of the documents and their numbers of documents.

    Each batch reports those that reach half the share in it, and at least
    three documents.  At most the ``most`` most frequent ones come back.  They
    only order the prefixes; results do not depend on them.
    """
    schema = arrow_schema(ddl := "shingle long, docs long")

    def run(batches):
        for batch in filter(len, batches):
            found = {set_id(x): x for x in (shingles(body.as_py(), size) for body in batch.column("body"))}
            hashes, docs = np.unique(np.concatenate(list(found.values())), return_counts=True)
            often = docs >= max(3, share / 2 * len(found))
            yield pa.RecordBatch.from_arrays([pa.array(hashes[often].view(np.int64)), pa.array(docs[often])], schema=schema)

    total = texts.mapInArrow(run, ddl).groupBy("shingle").agg(F.sum("docs").alias("docs"))
    top = total.orderBy(F.desc("docs"), "shingle").limit(most).toPandas().sort_values("shingle")
    return top["shingle"].to_numpy(np.int64), top["docs"].to_numpy(np.int64)


def prefix(hashes: np.ndarray, docs: np.ndarray, percent: int, check_cost: int = 20, shortest: int = 3, longest: int = 8) -> tuple[np.ndarray, int]:
    """The prefix of a set and how much of it a similar set must share.

    ``docs`` has the known numbers of documents of frequent shingles and 0 for
    others.  A prefix costs the rows it meets, and a share of them is checked
    that falls with the number of shared shingles.
    """
    order = np.lexsort((hashes, docs))
    base = len(hashes) - -(-percent * len(hashes) // 100)
    met = np.cumsum(docs[order])
    most = min(longest, len(hashes) - base)
    options = range(min(shortest, most), most + 1)
    need = min(options, key=lambda m: (met[base + m - 1] * (1 + check_cost / m), m))
    return hashes[order[: base + need]], need


def candidates(texts: DataFrame, size: int, percent: int) -> DataFrame:
    """The prefixes' shingles that several sets have, with ``set_id``, ``n``, ``need`` and the shingle's ``place``.

    ``first_set`` is the set in which the shingle comes earliest.
    """
    spark = texts.sparkSession
    frequent = spark.sparkContext.broadcast(frequent_shingles(texts, size))
    schema = arrow_schema(ddl := "shingle long, set_id long, n int, need int, place int")

    def run(batches):
        known, known_docs = frequent.value
        for batch in filter(len, batches):
            found = {set_id(x): x for x in (shingles(body.as_py(), size) for body in batch.column("body")) if len(x)}
            parts = []
            for key, hashes in found.items():
                at = np.minimum(np.searchsorted(known, hashes.view(np.int64)), max(len(known) - 1, 0))
                docs = np.where(known[at] == hashes.view(np.int64), known_docs[at], 0) if len(known) else np.zeros(len(hashes), np.int64)
                chosen, need = prefix(hashes, docs, percent)
                parts.append((chosen, key, len(hashes), need))
            if parts:
                lengths = [len(part[0]) for part in parts]
                columns = [np.concatenate([part[0] for part in parts]).view(np.int64)]
                columns += [np.repeat([part[k] for part in parts], lengths) for k in (1, 2, 3)]
                columns.append(np.concatenate(list(map(np.arange, lengths))))
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)

    same = Window.partitionBy("shingle")
    # An order instead of the least struct: a struct would be shuffled with every row.
    rows = texts.mapInArrow(run, ddl).withColumn("first_set", F.first("set_id").over(same.orderBy("place", "set_id")))
    several = F.min("set_id").over(same) != F.max("set_id").over(same)
    return rows.withColumn("several", several).where("several").drop("several")


def reachable(percent: int, n: Column, other_n: Column, need: Column, place: Column, alone: Column) -> Column:
    """Whether a shingle at ``place`` can be among the first ``need`` that two similar sets share.

    Sets of ``n`` and ``other_n`` shingles must share ``percent * (n + other_n)
    / (100 + percent)``.  That many less ``need`` have to follow the shingle,
    and the ``alone`` shingles before it, which no candidate has, are lost.
    """
    return percent * (n + other_n) <= (100 + percent) * F.least(n + need - place - 1, n - alone)


def sketches_near(percent: int, n: Column, other_n: Column) -> Column:
    """Whether the sketches of two sets allow them to be similar.

    A shingle that only one of the sets has changes one bit, so sets with d
    such shingles differ in d bits at most.  Similar sets have at most
    ``(100 - percent) * (n + other_n) / (100 + percent)`` of them.
    """
    differing = sum((F.bit_count(F.col(k).bitwiseXOR(F.col(f"{k}_b"))) for k in SKETCH), F.lit(0))
    return (100 + percent) * differing <= (100 - percent) * (n + other_n)


def linked(texts: DataFrame, pairs: DataFrame, size: int, percent: int, lane_size: int = 1000) -> DataFrame:
    """The ``pairs`` (``a``, ``b``: document ids) whose shingle sets are similar.

    The texts of all ``b`` are sent to their ``a``, up to ``lane_size`` to a place.
    """
    lane = F.floor(F.row_number().over(Window.partitionBy("a").orderBy("b")) / lane_size)
    pairs = pairs.withColumn("lane", lane)
    sent = pairs.select(F.col("b").alias("doc_id"), "a", "lane", F.lit(1).alias("other"))
    sent = sent.unionAll(pairs.select(F.col("a").alias("doc_id"), "a", "lane", F.lit(0)).distinct())
    rows = texts.join(sent, "doc_id").repartition("a", "lane").sortWithinPartitions("a", "lane", "other")
    schema = arrow_schema(ddl := "a long, b long")

    def run(batches):
        own = None
        for batch in batches:
            found = []
            for doc_id, body, a, other in zip(*(batch.column(k) for k in ("doc_id", "body", "a", "other")), strict=True):
                hashes = shingles(body.as_py(), size)
                if not other.as_py():
                    own = hashes
                    continue
                both = len(np.intersect1d(own, hashes, assume_unique=True))
                if 100 * both >= percent * (len(own) + len(hashes) - both):
                    found.append((a.as_py(), doc_id.as_py()))
            yield pa.RecordBatch.from_arrays([pa.array([f[k] for f in found], pa.int64()) for k in (0, 1)], schema=schema)

    return rows.mapInArrow(run, ddl)


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node reachable over ``links`` (``a``, ``b``), for all nodes with a link.

    Every round takes the smallest label among a node and its neighbours and
    then that label's own label, so long chains shorten fast.
    """
    edges = links.unionAll(links.select("b", "a")).distinct().checkpoint()
    labels = edges.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("component")).checkpoint()
    while True:
        near = edges.join(labels, F.col("b") == F.col("node")).groupBy("a").agg(F.min("component").alias("near"))
        new = labels.join(near, F.col("node") == F.col("a")).select("node", "component", F.least("near", "component").alias("low"))
        jump = labels.select(F.col("node").alias("low"), F.col("component").alias("lower"))
        new = new.join(jump, "low").select("node", F.col("component").alias("old"), F.least("low", "lower").alias("component"))
        new = new.checkpoint()
        labels = new.select("node", "component")
        if new.where("old <> component").isEmpty():
            return labels


def written(frame: DataFrame, name: str) -> DataFrame:
    """``frame`` as a new Parquet table in the shared folder; smaller than a checkpoint."""
    path = fresh_dir(frame.sparkSession, name)
    frame.write.parquet(path)
    return frame.sparkSession.read.parquet(path)


def similar_documents(docs: DataFrame, size: int = 4, percent: int = 85) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every row.

    Two documents link when their common shingles are at least ``percent`` %
    of all their shingles; ``component_id`` is the smallest id reachable by
    links.  Documents without words link with nothing, and neither do rows
    without an id.  Sets are told apart by 64-bit fingerprints.
    """
    texts = bodies(docs)

    def describe(batch):
        found = [shingles(body.as_py(), size) for body in batch["body"]]
        sketches = dict(zip(SKETCH, np.stack(list(map(parity_sketch, found)), axis=1), strict=True))
        return {"doc_id": batch["doc_id"], "n_shingles": list(map(len, found)), "set_id": list(map(set_id, found))} | sketches

    sets = map_rows(texts, describe, "doc_id long, n_shingles long, set_id long, " + ", ".join(f"{k} long" for k in SKETCH))
    sets = written(sets, "shingle_sets")
    texts = texts.where("doc_id IS NOT NULL")
    owners = sets.where("n_shingles > 0 AND doc_id IS NOT NULL").groupBy("set_id").agg(F.min("doc_id").alias("owner"))
    shared = written(candidates(texts, size, percent), "prefixes")

    def by_owner(pairs: DataFrame) -> DataFrame:
        """``pairs`` of sets as pairs of the smallest ids that have them."""
        for side in ("a", "b"):
            own = owners.select(F.col("set_id").alias(side), F.col("owner").alias(f"{side}_owner"))
            pairs = pairs.join(own, side)
        return pairs.select(F.col("a_owner").alias("a"), F.col("b_owner").alias("b"))

    nearest = shared.where("set_id <> first_set").groupBy("set_id", "first_set").agg(F.count("*").alias("count"), F.first("need").alias("need"))
    nearest = nearest.where("count >= need")
    nearest = nearest.groupBy(F.col("set_id").alias("b")).agg(F.max_by("first_set", F.struct("count", "first_set")).alias("a"))
    links = linked(texts, by_owner(nearest), size, percent).checkpoint()
    joined = components(links).withColumnRenamed("node", "owner").join(owners, "owner").select("set_id", "component")
    same = Window.partitionBy("shingle")
    rest = shared.join(joined, "set_id", "left").withColumn("component", F.coalesce("component", "set_id"))
    columns = ["set_id", "n", "need", "place", "alone", "component"]
    several = F.min("component").over(same) != F.max("component").over(same)
    rest = rest.withColumn("several", several).where("several")
    rest = rest.withColumn("alone", F.col("place") + 1 - F.row_number().over(Window.partitionBy("set_id").orderBy("place")))
    smallest = F.greatest(F.min("n").over(same), F.ceil(F.col("n") * percent / 100))
    own = [F.col(k) for k in ("need", "place", "alone")]
    rest = rest.withColumn("smallest", smallest).where(reachable(percent, F.col("n"), F.col("smallest"), *own))
    rest = rest.withColumn("several", several).where("several").select("shingle", *columns)
    sketches = sets.join(rest.select("set_id").distinct(), "set_id", "left_semi").groupBy("set_id").agg(*(F.first(k).alias(k) for k in SKETCH))
    rest = written(rest.join(sketches, "set_id"), "close_sets")
    columns += SKETCH
    other = rest.select("shingle", *(F.col(k).alias(f"{k}_b") for k in columns))
    near_sizes = (F.col("set_id") < F.col("set_id_b")) & (F.col("component") != F.col("component_b"))
    near_sizes &= (100 * F.col("n") >= percent * F.col("n_b")) & (100 * F.col("n_b") >= percent * F.col("n"))
    need = F.least("need", "need_b")
    near_sizes &= reachable(percent, F.col("n"), F.col("n_b"), need, F.col("place"), F.col("alone"))
    near_sizes &= reachable(percent, F.col("n_b"), F.col("n"), need, F.col("place_b"), F.col("alone_b"))
    near_sizes &= sketches_near(percent, F.col("n"), F.col("n_b"))
    pairs = rest.join(other, (rest["shingle"] == other["shingle"]) & near_sizes).groupBy("set_id", "set_id_b")
    pairs = pairs.agg(F.count("*").alias("shared"), F.min(need).alias("need")).where("shared >= need")
    more = linked(texts, by_owner(pairs.select(F.col("set_id").alias("a"), F.col("set_id_b").alias("b"))), size, percent)
    final = components(links.unionAll(more)).select(F.col("node").alias("owner"), "component")
    return (
        sets.join(owners.join(final, "owner", "left"), "set_id", "left")
        .select("doc_id", "n_shingles", F.coalesce("component", F.when(F.col("doc_id").isNotNull(), F.col("owner")), "doc_id").alias("component_id"))
    )


def keep_one_of_each(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``docs``, all columns, that are the first of their group of similar documents.

    Rows without an id stay; so does every row of an id that stays.
    """
    later_id = free_name(docs)
    later = similar_documents(docs, size, percent).where("component_id < doc_id").select(F.col("doc_id").alias(later_id))
    return docs.join(later.distinct(), docs["doc_id"] == F.col(later_id), "left_anti")
