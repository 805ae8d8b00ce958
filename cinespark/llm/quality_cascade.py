"""Quality rules as a short-circuit cascade.

Each rule looks at one page of text and says whether to reject it.  Before the
run, every rule's cost and rejection rate are measured on a small sample, and
the rules are ordered by rejections per second; each document then stops at
its first rejection.  The order affects speed only: a document is kept if no
rule rejects it.
"""

from __future__ import annotations

import time
from collections import Counter
from collections.abc import Callable, Iterator
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinespark.llm.texts import bodies, map_rows, words

SPACE = b" \t\n\v\f\r"
SYMBOLS = b"#*$%&|<>"
CONTINUATION = bytes(range(0x80, 0xC0))
UPPER = bytes(range(0x41, 0x5B))
LETTERS = UPPER + bytes(range(0x61, 0x7B))
NOT_CHARACTERS = CONTINUATION + SPACE
MIX = np.uint64(0x9E3779B97F4A7C15)


class Page:
    """A text and its statistics, each computed when a rule first asks for it."""

    def __init__(self, body: bytes):
        self.body = body

    def count(self, characters: bytes) -> int:
        return len(self.body) - len(self.body.translate(None, characters))

    @cached_property
    def words(self) -> list[bytes]:
        return words(self.body)

    @cached_property
    def n_words(self) -> int:
        return len(self.words)

    @cached_property
    def word_chars(self) -> int:
        """Code points in words."""
        return len(self.body.translate(None, NOT_CHARACTERS))

    @cached_property
    def n_symbols(self) -> int:
        return self.count(SYMBOLS)

    @cached_property
    def lines(self) -> list[bytes]:
        """Lines that hold a word."""
        return [line for line in self.body.split(b"\n") if line.strip()]

    @cached_property
    def n_dup_lines(self) -> int:
        """Lines equal to an earlier line."""
        return len(self.lines) - len(set(self.lines))

    @cached_property
    def dup_line_chars(self) -> int:
        """Code points of words in lines equal to an earlier line."""
        seen = Counter(self.lines)
        return sum((n - 1) * len(line.translate(None, NOT_CHARACTERS)) for line, n in seen.items() if n > 1)

    @cached_property
    def n_repeat_words(self) -> int:
        """Words covered by 5-word windows that occur at least twice, first occurrences included."""
        return repeated_words(self.words, 5)


def repeated_words(tokens: list[bytes], width: int) -> int:
    """Number of ``tokens`` inside windows of ``width`` that occur twice or more."""
    n = len(tokens) - width + 1
    if n < 2:
        return 0
    ids = np.fromiter(map(hash, tokens), np.int64, len(tokens)).view(np.uint64)
    window = ids[:n].copy()
    for k in range(1, width):
        window *= MIX
        window += ids[k : k + n]
    order = np.argsort(window)
    same = window[order[1:]] == window[order[:-1]]
    if not same.any():
        return 0
    repeated = np.zeros(n, bool)
    repeated[order[1:][same]] = True
    repeated[order[:-1][same]] = True
    edges = np.zeros(len(tokens) + 1, np.int64)
    edges[:n] += repeated
    edges[width : width + n] -= repeated
    return int((np.cumsum(edges)[:-1] > 0).sum())


class Rule(NamedTuple):
    name: str
    rejects: Callable[[Page], bool]


RULES = (
    Rule("many_symbols", lambda p: 10 * p.n_symbols > p.n_words),
    Rule("repeated_lines", lambda p: 10 * p.dup_line_chars > 3 * p.word_chars),
    Rule("odd_word_length", lambda p: not 2 * p.n_words <= p.word_chars <= 25 * p.n_words),
    Rule("shouting", lambda p: 2 * p.count(UPPER) > p.count(LETTERS) > 0),
)


def base_failed(page: Page) -> bool:
    """Too short, or more than a fifth of the words in repeated 5-word windows."""
    return page.n_words < 10 or 100 * page.n_repeat_words > 20 * page.n_words


def order_rules(rules: tuple[Rule, ...], sample: list[bytes]) -> list[Rule]:
    """``rules`` by rejections per second on ``sample``, highest first."""

    def worth(rule: Rule) -> float:
        start = time.perf_counter()
        rejected = sum(rule.rejects(Page(body)) for body in sample)
        return rejected / max(time.perf_counter() - start, 1e-9)

    return sorted(rules, key=worth, reverse=True)


def measured_order(docs: DataFrame, rules: tuple[Rule, ...], sample_size: int) -> list[Rule]:
    """``rules`` ordered on at most ``sample_size`` texts of ``docs`` of under a million bytes."""
    share = min(1.0, 2.0 * sample_size / max(docs.count(), 1))
    texts = bodies(docs).where(F.length("body") < 1_000_000).sample(share, 7).limit(sample_size)
    return order_rules(rules, [bytes(row.body) for row in texts.collect()])


def assess(docs: DataFrame, rules: tuple[Rule, ...] = RULES, sample_size: int = 300) -> DataFrame:
    """One row per document: its base statistics, ``base_failed`` and ``kept``.

    ``sample_size`` bounds the texts that the ordering of ``rules`` is measured
    on; every rule's verdict covers whole texts of all documents.  A NULL or
    empty text has no words and fails; repeated rows are judged alike.
    """
    pages = bodies(docs)
    ordered = measured_order(docs, rules, sample_size)

    def work(batch):
        rows = {k: [] for k in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")}
        failed, kept = [], []
        for body in batch["body"]:
            page = Page(body.as_py())
            for name, values in rows.items():
                values.append(getattr(page, name))
            failed.append(base_failed(page))
            kept.append(not failed[-1] and not any(rule.rejects(page) for rule in ordered))
        return {"doc_id": batch["doc_id"], **rows, "base_failed": failed, "kept": kept}

    return map_rows(
        pages,
        work,
        "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,"
        " base_failed boolean, kept boolean",
    )


def keep_good(docs: DataFrame, rules: tuple[Rule, ...] = RULES, sample_size: int = 300) -> DataFrame:
    """The rows of ``docs``, all columns, that no rule rejects; only texts are sent to Python."""
    ordered = measured_order(docs, rules, sample_size)

    @F.arrow_udf("boolean")
    def good(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            pages = (Page((text.as_py() or "").encode()) for text in texts)
            yield pa.array([not base_failed(page) and not any(rule.rejects(page) for rule in ordered) for page in pages], pa.bool_())

    return docs.where(good(F.col("text").cast("string")))
