"""Benchmark decontamination: find benchmark passages in documents.

Passages are searched with the Wu-Manber method: a table of text blocks says
how far the search can jump without missing a passage, blocks that end a
passage's first part lead to a bucket of candidates, and each candidate is
compared with the text itself.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinespark.llm.texts import bodies, free_name, map_rows

# Lower-cases A-Z and turns every ASCII byte that is no letter or digit into a space.
WORD_BYTES = bytes(
    b + 32 if 0x41 <= b <= 0x5A else b if b >= 0x80 or 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A else 0x20
    for b in range(256)
)

# Benchmark text that a task searches for at once.
BLOCK_BYTES = 1 << 19


def spaced_words(body: bytes) -> bytes:
    """The lower-cased words of a text with one space before, between and after them."""
    found = body.translate(WORD_BYTES).split()
    return b" " + b" ".join(found) + b" " if found else b" "


class PassageSearch:
    """Finds every occurrence of many byte strings.

    Strings of similar length share a set of tables, so a short one does not
    shorten the jumps for the long ones.
    """

    def __init__(self, strings: Iterator[bytes] | list[bytes] | dict[bytes, object]):
        groups = defaultdict(list)
        for string in dict.fromkeys(strings):
            groups[len(string).bit_length()].append(string)
        self.tables = [self._tables(group) for group in groups.values()]

    @staticmethod
    def _tables(group: list[bytes]):
        shortest = min(map(len, group))
        width = max(1, shortest // 3)
        shift: dict[bytes, int] = {}
        buckets: dict[bytes, list[bytes]] = defaultdict(list)
        for string in group:
            for end in range(width, shortest + 1):
                block = string[end - width : end]
                shift[block] = min(shift.get(block, shortest), shortest - end)
            buckets[string[shortest - width : shortest]].append(string)
        return shortest, width, shift, buckets

    def occurrences(self, text: bytes) -> Iterator[tuple[int, bytes]]:
        """``(start, string)`` of each occurrence; starts rise within strings of similar length."""
        for shortest, width, shift, buckets in self.tables:
            end, furthest, length = shortest, shortest - width + 1, len(text)
            while end <= length:
                block = text[end - width : end]
                jump = shift.get(block, furthest)
                if jump:
                    end += jump
                    continue
                for string in buckets[block]:
                    if text.startswith(string, end - shortest):
                        yield end - shortest, string
                end += 1


def windows(text: bytes, size: int) -> list[bytes]:
    """Every ``size`` consecutive words of ``text``, spaces around; all of its words if it has fewer."""
    found = text.split()
    return [b" " + b" ".join(found[i : i + size]) + b" " for i in range(max(1, len(found) - size + 1))] if found else []


def find_passages(docs: DataFrame, benchmark: DataFrame, size: int = 10, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``n_words``, ``hits`` and ``items``.

    ``hits`` are ranges of word positions (end exclusive) covered by a window
    of ``size`` words of a benchmark item, ``items`` the ids (as text) of the
    items whose windows occur.  Words are runs of letters and digits, A-Z
    lower-cased.  NULL and empty texts have no words and no windows; an item
    without an id still marks words.

    The benchmark is searched in blocks of about ``block_bytes`` of text, which
    bounds what a task holds; each further block is one more pass over ``docs``.
    """
    return _judge_texts(docs, benchmark, size, block_bytes).drop("text_key")


def text_key(text: str | Column = "text") -> Column:
    """A digest that equal texts share; NULL counts as empty."""
    return F.sha2(F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit("")), 256)


def _judge_texts(docs: DataFrame, benchmark: DataFrame, size: int, block_bytes: int) -> DataFrame:
    """The columns of :func:`find_passages` and ``text_key``.

    What a row holds depends on its text alone, so results of several blocks
    meet by text, whatever ids the rows have.
    """
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text").where("text IS NOT NULL")
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = total // block_bytes + 1
    part = F.pmod(F.xxhash64("text"), F.lit(blocks))
    found = [_search(docs, items.where(part == block).collect(), size) for block in range(blocks)]
    if blocks == 1:
        return found[0]
    more = reduce(DataFrame.unionAll, found[1:]).where(F.size("hits") > 0).groupBy("text_key")
    more = more.agg(F.flatten(F.collect_set("hits")).alias("more"), F.flatten(F.collect_set("items")).alias("also"))
    return (
        found[0]
        .join(more, "text_key", "left")
        .withColumn("hits", F.when(F.col("more").isNull(), F.col("hits")).otherwise(F.concat("hits", "more")))
        .withColumn("items", F.when(F.col("also").isNull(), F.col("items")).otherwise(F.concat("items", "also")))
        .select("doc_id", "text_key", "n_words", "hits", "items")
    )


def _search(docs: DataFrame, items: list, size: int) -> DataFrame:
    owners: dict[bytes, set] = defaultdict(set)
    for item in items:
        for window in windows(spaced_words(item.text.encode()), size):
            owners[window].add(item.item_id)
    shared = docs.sparkSession.sparkContext.broadcast(dict(owners))
    built: list[PassageSearch] = []  # Each task gets its own copy and fills it with its first batch.

    def work(batch):
        owners = shared.value
        if not built:
            built.append(PassageSearch(owners))
        search = built[0]
        n_words, hits, items = [], [], []
        for body in batch["body"]:
            text = spaced_words(body.as_py())
            n_words.append(text.count(b" ") - 1)
            ranges, ids, at, word = [], set(), 0, 0
            for start, window in search.occurrences(text):
                if start < at:
                    at = word = 0
                word += text.count(b" ", at, start)
                at = start
                end = word + window.count(b" ") - 1
                if ranges and ranges[-1]["start"] <= word <= ranges[-1]["end"]:
                    ranges[-1]["end"] = max(ranges[-1]["end"], end)
                else:
                    ranges.append({"start": word, "end": end})
                ids |= owners[window]
            hits.append(ranges)
            items.append(sorted(ids - {None}))
        return {"doc_id": batch["doc_id"], "text_key": batch["text_key"], "n_words": n_words, "hits": hits, "items": items}

    return map_rows(
        bodies(docs, text_key().alias("text_key")),
        work,
        "doc_id long, text_key string, n_words long, hits array<struct<start: long, end: long>>, items array<string>",
    )


def covered(ranges: str | Column) -> Column:
    """Number of positions inside ``ranges``, an array of structs with ``start`` and ``end``; they may overlap."""
    zero = F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("until"))

    def add(seen: Column, r: Column) -> Column:
        until = F.greatest(seen["until"], r["end"])
        return F.struct((seen["n"] + until - F.greatest(seen["until"], F.least(r["start"], until))).alias("n"), until.alias("until"))

    return F.aggregate(F.array_sort(ranges), zero, add, lambda seen: seen["n"])


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, size: int = 10) -> DataFrame:
    """The rows of ``docs``, all columns, that hold no benchmark passage.

    Each row is judged by its own text; rows that share an id, or have none, do
    not affect each other.  Only digests of the texts with passages are joined
    back.
    """
    key = free_name(docs)
    hit = _judge_texts(docs, benchmark, size, BLOCK_BYTES).where(F.size("hits") > 0).select(F.col("text_key").alias(key)).distinct()
    return docs.join(hit, text_key(docs["text"]) == F.col(key), "left_anti")
