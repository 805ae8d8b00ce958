"""Token ids in a compact binary format.

Ids are packed with the Simple-8b code: the top 4 bits of a 64-bit word select
how many values share its other 60 bits, as many as fit.  Selector 0 is an
escape: the next word is one value of more than 60 bits.  Documents are packed
in blocks that can be read alone, in ascending order of their ids; a block
carries the position of its first token and the length of every document.
"""

from __future__ import annotations

import os
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cinespark.llm.texts import arrow_schema, bodies, byte_slices

# Values in a word by selector; each has 60 // count bits.
COUNTS = (0, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1)
SELECTOR = {count: selector for selector, count in enumerate(COUNTS)}

BIT_LENGTH = np.array([value.bit_length() for value in range(1 << 16)], np.uint8)


def pack(ids: np.ndarray) -> np.ndarray:
    """Simple-8b words of an array of uint64 values."""
    small = ids.astype(np.uint16)
    bits = BIT_LENGTH[small]
    wide = np.flatnonzero(small != ids)
    ids = np.ascontiguousarray(ids, np.uint64)
    bits[wide] = np.searchsorted(np.uint64(1) << np.arange(64, dtype=np.uint64), ids[wide], side="right")
    take, widest = np.zeros(len(ids), np.uint8), bits
    for count in range(1, min(60, len(ids)) + 1):
        if count > 1:
            widest = np.maximum(widest[:-1], bits[count - 1 :])
        fits = widest <= 60 // count
        if not fits.any():
            break
        if count in SELECTOR:
            take[: len(fits)][fits] = count
    starts, at, steps = [], 0, take.tolist()
    while at < len(steps):
        starts.append(at)
        at += steps[at] or 1
    starts = np.array(starts, np.int64)
    counts = take[starts]
    place = np.arange(len(starts)) + np.cumsum(counts == 0) - (counts == 0)
    out = np.zeros(len(starts) + int((counts == 0).sum()), np.uint64)
    for count in np.unique(counts).tolist():
        chosen = counts == count
        first, to = starts[chosen], place[chosen]
        if count == 0:
            out[to + 1] = ids[first]
            continue
        word = np.full(len(first), SELECTOR[count] << 60, np.uint64)
        for k in range(count):
            word |= ids[first + k] << np.uint64(k * (60 // count))
        out[to] = word
    return out


def unpack(packed: np.ndarray) -> np.ndarray:
    """The values of ``pack``'s words."""
    selectors = (packed >> np.uint64(60)).astype(np.int64)
    raw = np.zeros(len(packed), bool)
    for at in np.flatnonzero(selectors == 0).tolist():
        if not raw[at]:
            raw[at + 1] = True
    counts = np.where(raw, 1, np.array(COUNTS)[np.minimum(selectors, len(COUNTS) - 1)] * ~raw)
    begins = np.cumsum(counts) - counts
    out = np.zeros(int(counts.sum()), np.uint64)
    out[begins[raw]] = packed[raw]
    for selector in np.unique(selectors[~raw]).tolist():
        if selector:
            chosen, width = (selectors == selector) & ~raw, 60 // COUNTS[selector]
            for k in range(COUNTS[selector]):
                out[begins[chosen] + k] = (packed[chosen] >> np.uint64(k * width)) & np.uint64((1 << width) - 1)
    return out


# How a byte-level BPE tokenizer cuts a text before it merges bytes.
PIECE = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")


class Numbering(dict):
    """Numbers keys in the order in which they are first looked up; ``new`` are those since it was last emptied."""

    def __init__(self):
        self.new: list[str] = []

    def __missing__(self, key: str) -> int:
        self.new.append(key)
        self[key] = number = len(self)
        return number


class Lists:
    """Many short lists of ids in one array."""

    def __init__(self):
        self.ids, self.begins, self.lengths = np.zeros(0, np.uint32), np.zeros(0, np.int64), np.zeros(0, np.int64)

    def add(self, ids: np.ndarray, lengths: np.ndarray) -> None:
        """Append lists that stand one after the other in ``ids``."""
        self.begins = np.concatenate([self.begins, len(self.ids) + np.cumsum(lengths) - lengths])
        self.ids, self.lengths = np.concatenate([self.ids, ids]), np.concatenate([self.lengths, lengths])

    def take(self, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The lists with the numbers ``at`` in a row, and their lengths."""
        lengths = self.lengths[at]
        ends = np.cumsum(lengths)
        return self.ids[np.repeat(self.begins[at] - ends + lengths, lengths) + np.arange(ends[-1] if len(ends) else 0)], lengths


class WordwiseEncoder:
    """Encodes texts with a byte-level BPE tokenizer, each distinct piece of a word once.

    Such a tokenizer never merges across the space before a word, so texts are
    cut there and their words' ids joined.  Where several white-space
    characters meet, or a special token's text stands, the cut could matter,
    and the whole text is encoded.  After ``remember`` distinct words it starts
    anew, which bounds its memory.
    """

    def __init__(self, tokenizer_json: str, remember: int = 600_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer, self.remember = Tokenizer.from_str(tokenizer_json), remember
        self.special = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.line_end = self._encode(["\n"])[0][0]
        self.forget()

    def forget(self) -> None:
        self.words, self.word_ids, self.whole = Numbering(), Lists(), np.zeros(0, bool)
        self.pieces, self.piece_ids = Numbering(), Lists()

    def _encode(self, texts: list[str]) -> list[list[int]]:
        return [found.ids for found in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, words: list[str]) -> None:
        # A key that ends with a space is a text's first word, which has no space before it.
        cut = [PIECE.findall(word[:-1] if word[-1:] == " " else " " + word) for word in words]
        at = np.fromiter(map(self.pieces.__getitem__, chain.from_iterable(cut)), np.int64)
        new, self.pieces.new = self.pieces.new, []
        # Line ends keep pieces apart, so many can be encoded in one call.
        for k in range(0, len(new), 256):
            some = new[k : k + 256]
            if any(map(str.isspace, some)):
                found = self._encode(some)
                self.piece_ids.add(np.array([i for ids in found for i in ids], np.uint32), np.array(list(map(len, found))))
            else:
                ids = np.array(self._encode(["\n".join(some) + "\n"])[0], np.uint32)
                ends = np.flatnonzero(ids == self.line_end)
                self.piece_ids.add(np.delete(ids, ends), np.diff(ends, prepend=-1) - 1)
        sizes = np.fromiter(map(len, cut), np.int64, len(cut))
        ids, lengths = self.piece_ids.take(at)
        ends = np.concatenate([[0], np.cumsum(lengths)])[np.concatenate([[0], np.cumsum(sizes)])]
        self.word_ids.add(ids, np.diff(ends))
        odd = [not w or w.rstrip(" ")[-1:].isspace() or any(s in w for s in self.special) for w in words]
        self.whole = np.concatenate([self.whole, odd])

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and how many each has."""
        if len(self.words) > self.remember:
            self.forget()
        at, sizes = [], []
        for text in texts:
            words = text.split(" ")
            words[0] += " "
            sizes.append(len(words))
            at.append(np.fromiter(map(self.words.__getitem__, words), np.int64, len(words)))
        if self.words.new:
            self._learn(self.words.new)
            self.words.new = []
        at = np.concatenate(at)
        ids, lengths = self.word_ids.take(at)
        ends, last = np.cumsum(lengths), np.cumsum(sizes)
        counts = np.diff(ends[last - 1], prepend=0)
        odd = np.flatnonzero(np.add.reduceat(self.whole[at], last - sizes))
        if len(odd):
            parts = np.split(ids, np.cumsum(counts)[:-1])
            for k in odd.tolist():
                parts[k] = np.array(self._encode([texts[k]])[0], np.uint32)
            ids, counts = np.concatenate(parts), np.array([len(part) for part in parts])
        return ids, counts


@lru_cache(maxsize=1)
def encoder(tokenizer_json: str) -> WordwiseEncoder:
    """One encoder per Python worker; what it remembers is dropped after each task, as idle workers keep their memory."""
    return WordwiseEncoder(tokenizer_json)


BLOCKS = (
    "shard int, block int, first_token long, n_tokens long, doc_ids array<long>, lengths array<long>, payload binary"
)


def write_token_files(docs: DataFrame, path: str, tokenizer_json: str, end_id: int = 2, batch_bytes: int = 1 << 21) -> None:
    """Encode every text, append ``end_id`` to each and write the blocks to the new folder ``path``.

    Each part file is one shard, holding a range of ids; ``first_token`` counts
    within the shard.  Rows without an id come first; rows that share an id
    follow each other, ordered by text.  NULL and empty texts have the end id
    alone.  ``batch_bytes`` is the text packed at a time; a longer document is
    a block of its own.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)
    schema = arrow_schema(BLOCKS)

    def run(batches):
        shard, block, first = TaskContext.get().partitionId(), 0, 0
        for batch in batches:
            for part in byte_slices(batch, "body", batch_bytes):
                found, counts = encoder(shared.value).encode([body.as_py().decode() for body in part.column("body")])
                ids = np.insert(found, np.cumsum(counts), end_id)
                row = [shard, block, first, len(ids), part.column("doc_id").to_pylist(), counts + 1, pack(ids).tobytes()]
                yield pa.RecordBatch.from_arrays([pa.array([x], f.type) for x, f in zip(row, schema, strict=True)], schema=schema)
                block, first = block + 1, first + len(ids)
        encoder(shared.value).forget()
        pa.default_memory_pool().release_unused()

    rows = bodies(docs).repartitionByRange("doc_id").sortWithinPartitions("doc_id", "body")
    rows.mapInArrow(run, BLOCKS).write.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Per document of ``write_token_files``: ``doc_id``, ``start``, ``n_tokens`` and ``ids``, little-endian uint32.

    ``start`` is the number of tokens in all documents before it.
    """
    blocks = spark.read.schema(BLOCKS).parquet(path)
    schema = arrow_schema(ddl := "doc_id long, shard int, start long, n_tokens long, ids binary")

    def run(batches):
        for batch in batches:
            for row in batch.to_pylist():
                ids, lengths = unpack(np.frombuffer(row["payload"], np.uint64)).astype("<u4"), np.array(row["lengths"], np.int64)
                ends = np.cumsum(lengths)
                parts = [ids[a:b].tobytes() for a, b in zip((ends - lengths).tolist(), ends.tolist(), strict=True)]
                columns = [row["doc_ids"], [row["shard"]] * len(ends), row["first_token"] + ends - lengths, lengths, parts]
                yield pa.RecordBatch.from_arrays([pa.array(x, f.type) for x, f in zip(columns, schema, strict=True)], schema=schema)

    earlier = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = blocks.groupBy("shard").agg(F.sum("n_tokens").alias("n"))
    shards = shards.select("shard", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    # One row per part file, so this side is small at any size of the data.
    found = blocks.mapInArrow(run, ddl).join(F.broadcast(shards), "shard")
    return found.select("doc_id", (F.col("start") + F.col("before")).alias("start"), "n_tokens", "ids")


def default_tokenizer(folder: str | None = None) -> str:
    """The 50k byte-level BPE tokenizer in ``folder`` (default: ``TOKENIZER_DIR``), as JSON."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()
