"""Scores texts with a Katz back-off model of word pairs learnt from the same collection.

A pair seen in training gets its Good-Turing discounted share of its first
word's occurrences.  What the discounts leave goes to all other words by their
own frequency, with a weight per first word that makes its probabilities add
up to one.  The floor is an add-one word model with one symbol for unknown words.

No task holds the vocabulary.  Texts are dealt out in chunks, and a chunk asks
for the counts of its distinct words.  Then it sends its distinct pairs, with
the documents that hold them, to the part of the model that their first word
belongs to.  That part builds its probabilities, stores them, and returns one
sum per document.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinespark.llm.repeats import LOWER, MULTIPLIER, mix_bits, word_hashes
from cinespark.llm.texts import arrow_schema, bodies
from cinespark.session import fresh_dir

END = np.uint64(1)
START = np.uint64(2)
ASKED = "chunk long, part int, first binary, second binary, second_count binary, seen binary, times binary, docs binary"
MODEL = "kind string, part int, chunk long, first binary, second binary, log_p binary, backoff binary"


def packed(numbers: np.ndarray) -> bytes:
    """Unsigned numbers in the smallest type that holds them, compressed byte place by byte place."""
    small = numbers.astype(np.min_scalar_type(int(numbers.max(initial=0))))
    places = small.view(np.uint8).reshape(len(small), small.itemsize)
    return bytes([small.itemsize]) + zstandard.compress(places.T.tobytes(), 1)


def unpacked(data: bytes) -> np.ndarray:
    """The numbers of ``packed``."""
    places = np.frombuffer(zstandard.decompress(data[1:]), np.uint8).reshape(data[0], -1)
    return np.ascontiguousarray(places.T).view(f"u{data[0]}").ravel()


def tokens(body: bytes) -> np.ndarray:
    """Hashes of the lower-cased words of a text, then the end symbol."""
    return np.append(word_hashes(body.translate(LOWER)), END)


def trains(doc_id: int | None, folds: int, held_out: int) -> bool:
    """Whether the model learns from a document: all folds of the ids' checksums but one."""
    return zlib.crc32(b"" if doc_id is None else str(doc_id).encode()) % folds != held_out


def discounts(pairs_seen: np.ndarray, most: int = 5) -> np.ndarray:
    """Katz's Good-Turing factor for each count from 0 to ``most``; higher counts keep theirs.

    ``pairs_seen`` holds for each count up to ``most`` + 1 how many pairs of the
    whole collection have it.  A factor that too few pairs would put outside
    (0, 1) becomes r / (r + 1).
    """
    of = pairs_seen.astype(float)
    out = np.ones(most + 1)
    last = (most + 1) * of[most + 1] / max(of[1], 1)
    for r in range(1, most + 1):
        good = (r + 1) * of[r + 1] / (r * max(of[r], 1))
        factor = (good - last) / (1 - last) if last < 1 else 0.0
        out[r] = factor if 0 < factor < 1 else r / (r + 1)
    return out


def count_pairs_seen(docs: DataFrame, folds: int, held_out: int, most: int = 6) -> np.ndarray:
    """For each count up to ``most``, how many word pairs occur that often in the documents to learn from."""
    schema = arrow_schema(ddl := "pair long, seen long")

    def count(batches):
        for batch in batches:
            learnt = [tokens(b.as_py()) for i, b in zip(batch["doc_id"], batch["body"], strict=True) if trains(i.as_py(), folds, held_out)]
            if learnt:
                pairs = np.concatenate([mix_bits(np.append(START, words[:-1])) * MULTIPLIER + words for words in learnt])
                pair, seen = np.unique(pairs, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(pair.view(np.int64)), pa.array(seen)], schema=schema)

    seen = bodies(docs).mapInArrow(count, ddl).groupBy("pair").agg(F.sum("seen").alias("seen"))
    out = np.zeros(most + 1, np.int64)
    for row in seen.where(F.col("seen") <= most).groupBy("seen").agg(F.count("*").alias("n")).collect():
        out[row.seen] = row.n
    return out


class Pairs:
    """The model's part for some first words: ``first``, ``second`` and how often each pair was seen.

    ``pairs_seen`` is what ``discounts`` needs; without it these are all pairs of the collection.
    """

    def __init__(self, first, second, second_count, seen, total: float, pairs_seen: np.ndarray | None = None):
        order = np.lexsort((second, first))
        first, second, second_count, seen = first[order], second[order], second_count[order], seen[order]
        new = np.concatenate([[True], (first[1:] != first[:-1]) | (second[1:] != second[:-1])])
        at = np.flatnonzero(new)
        self.of = np.empty(len(order), np.int64)
        self.of[order] = np.cumsum(new) - 1
        self.first, self.second, count = first[at], second[at], np.add.reduceat(seen, at)
        start = np.flatnonzero(np.concatenate([[True], self.first[1:] != self.first[:-1]]))
        size = np.diff(start, append=len(at))
        before = np.repeat(np.add.reduceat(count, start), size)
        if pairs_seen is None:
            pairs_seen = np.bincount(np.minimum(count, 7), minlength=8)
        factor = np.append(discounts(pairs_seen), 1.0)[np.minimum(count, 6)]
        share = np.where(count > 0, factor * count / np.maximum(before, 1), 0.0)
        # Where every count is too high for a discount, one more occurrence stands for all other words.
        full = np.repeat(np.add.reduceat(share, start) > 1 - 1e-9, size)
        share = np.where(full, share * before / (before + 1), share)
        word = (second_count[at] + 1) / total
        left = 1 - np.add.reduceat(share, start)
        open_words = 1 - np.add.reduceat(np.where(count > 0, word, 0.0), start)
        self.backoff = np.repeat(np.where(np.add.reduceat(count, start) > 0, left / open_words, 1.0), size)
        self.log_p = np.log10(np.where(count > 0, share, self.backoff * word))
        self.known = count > 0


def score_texts(docs: DataFrame, folds: int = 7, held_out: int = 2, chunk_docs: int = 2500, path: str | None = None, part_docs: int = 5000) -> DataFrame:
    """Per row: ``doc_id``, ``held_out``, ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score`` and ``score``.

    Documents whose id's CRC-32 modulo ``folds`` is ``held_out`` are scored but
    not learnt from.  ``score`` is the log10 probability of the text; a NULL
    or empty text is its end symbol alone.  The model's parts are stored under
    ``path``, by default a new shared folder, partitioned by kind; numbers in
    them are ``packed``, probabilities as the bits of 32-bit floats.  Words are
    told apart by 64-bit hashes.  The model has a part for every ``part_docs``
    rows; scores do not depend on it, as all parts share their discounts.
    """
    spark = docs.sparkSession
    path = path or fresh_dir(spark, "backoff_model")
    rows = docs.count()
    parts = max(1, -(-rows // part_docs))
    texts = bodies(docs).withColumn("chunk", F.pmod(F.xxhash64("doc_id", F.length("body")), F.lit(max(1, rows // chunk_docs))))
    counted = arrow_schema(counted_ddl := "chunk long, word long, seen long")

    def count_words(batches):
        for batch in filter(len, batches):
            found = [(tokens(b.as_py()), trains(i.as_py(), folds, held_out)) for i, b in zip(batch["doc_id"], batch["body"], strict=True)]
            chunk = np.repeat(batch["chunk"].to_numpy(), [len(t) for t, _ in found])
            learnt = np.repeat([t for _, t in found], [len(t) for t, _ in found])
            words = np.concatenate([t for t, _ in found])
            for one in np.unique(chunk).tolist():
                word, at = np.unique(words[chunk == one], return_inverse=True)
                columns = np.full(len(word), one), word.view(np.int64), np.bincount(at, learnt[chunk == one]).astype(np.int64)
                yield pa.RecordBatch.from_arrays(list(map(pa.array, columns)), schema=counted)

    learnt = bodies(docs).withColumn("chunk", F.lit(0).cast("long")).mapInArrow(count_words, counted_ddl).where("seen > 0")
    by_word = learnt.groupBy("word").agg(F.sum("seen").alias("seen"))
    size = by_word.agg(F.coalesce(F.sum("seen"), F.lit(0)).alias("n"), F.count("*").alias("v")).first()
    total = float(size.n + size.v + 1)
    pairs_seen = count_pairs_seen(docs, folds, held_out)
    dealt = texts.repartition("chunk")
    counts = dealt.mapInArrow(count_words, counted_ddl).withColumn("seen", F.sum("seen").over(Window.partitionBy("word")))
    asked = arrow_schema(ASKED)

    def ask(texts: pa.Table, counts: pa.Table) -> pa.Table:
        if not texts.num_rows:
            return asked.empty_table()
        found = [tokens(body.as_py()) for body in texts["body"]]
        lengths = np.array(list(map(len, found)))
        learnt = np.array([trains(i.as_py(), folds, held_out) for i in texts["doc_id"]])
        word = np.concatenate(found)
        first = np.concatenate([[START], word[:-1]])
        first[np.cumsum(lengths) - lengths] = START
        doc = np.repeat(np.arange(len(found)), lengths)
        known, count = counts["word"].to_numpy(), counts["seen"].to_numpy()
        order = np.argsort(known)
        count = count[order][np.searchsorted(known, word.view(np.int64), sorter=order)]
        base = np.bincount(doc, np.log10((count + 1) / total))
        n_known = np.bincount(doc, count > 0).astype(np.int64)
        names = ["doc_id", "held_out", "n_tokens", "n_known", "base_score"]
        rows = pa.table([texts["doc_id"], ~learnt, lengths, n_known, base], names)
        out = [(texts["chunk"][0].as_py(), -1, _stream(rows), *[b""] * 5)]
        order = np.lexsort((doc, word, first))
        first, word, doc, count = first[order], word[order], doc[order], count[order]
        at = np.flatnonzero(np.concatenate([[True], (first[1:] != first[:-1]) | (word[1:] != word[:-1])]))
        times, seen = np.diff(at, append=len(word)), np.add.reduceat(learnt[doc].astype(np.uint32), at)
        part = (first[at] >> np.uint64(7)) % np.uint64(parts)
        part_of_token = np.repeat(part, times)
        for one in np.unique(part).tolist():
            mine = part == one
            columns = first[at][mine], word[at][mine] >> np.uint64(32), count[at][mine], seen[mine], times[mine], doc[part_of_token == one]
            out.append((texts["chunk"][0].as_py(), int(one), *map(packed, columns)))
        return pa.Table.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out, strict=True), asked, strict=True)], schema=asked)

    model = arrow_schema(MODEL)

    def answer(rows: pa.Table) -> pa.Table:
        out = []
        rows = rows.to_pylist()
        if rows[0]["part"] < 0:
            out = [("documents", -1, row["chunk"], row["first"], b"", b"", b"") for row in rows]
        else:
            kinds = {"first": np.uint64, "second": np.uint32, "second_count": np.int64, "seen": np.int64}
            pairs = Pairs(*(np.concatenate([unpacked(row[k]) for row in rows]).astype(kind) for k, kind in kinds.items()), total, pairs_seen)
            begin = 0
            for row in rows:
                times, docs = unpacked(row["times"]), unpacked(row["docs"])
                sums = np.bincount(docs, np.repeat(pairs.log_p[pairs.of[begin : begin + len(times)]], times))
                begin += len(times)
                out.append(("sums", row["part"], row["chunk"], sums.tobytes(), b"", b"", b""))
            keep = pairs.known
            numbers = (of[keep].astype(np.float32).view(np.uint32) for of in (pairs.log_p, pairs.backoff))
            out.append(("pairs", rows[0]["part"], None, *map(packed, (pairs.first[keep], pairs.second[keep], *numbers))))
        return pa.Table.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out, strict=True), model, strict=True)], schema=model)

    sent = dealt.groupBy("chunk").cogroup(counts.groupBy("chunk")).applyInArrow(ask, ASKED)
    lane = F.when(F.col("part") < 0, F.col("chunk")).otherwise(F.lit(-1))
    sent.groupBy("part", lane).applyInArrow(answer, MODEL).write.partitionBy("kind").parquet(path)
    scored = arrow_schema(ddl := "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")

    def add_up(rows: pa.Table) -> pa.Table:
        table, sums = None, []
        for kind, first in zip(rows["kind"].to_pylist(), rows["first"].to_pylist(), strict=True):
            if kind == "documents":
                table = pa.ipc.open_stream(first).read_all()
            else:
                sums.append(np.frombuffer(first, np.float64))
        score = np.zeros(table.num_rows)
        for part in sums:
            score[: len(part)] += part
        columns = {name: table[name] for name in table.schema.names} | {"train_tokens": np.full(len(score), size.n), "score": score}
        return pa.Table.from_pydict({f.name: columns[f.name] for f in scored}, schema=scored)

    stored = spark.read.schema(MODEL).parquet(path).where("kind IN ('documents', 'sums')")
    return stored.select("kind", "chunk", "first").groupBy("chunk").applyInArrow(add_up, ddl)


def _stream(table: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema) as writer:
        writer.write_table(table)
    return sink.getvalue().to_pybytes()
