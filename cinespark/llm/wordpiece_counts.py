"""Token counts by greedy longest match, without building the tokens.

The vocabulary is a trie.  Every node has a failure link -- the node reached
after cutting off the longest pieces of the text read so far -- and the number
of pieces that the link cuts off.  A word's count is then found in one pass
over its bytes, whatever the length of the pieces.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterable
from functools import cached_property

from pyspark.sql import DataFrame

from cinespark.llm.texts import bodies, map_rows, words


def read_ranks(path: str) -> list[bytes]:
    """Vocabulary entries of a rank file: a base64 entry and its rank per line."""
    with open(path, "rb") as lines:
        return [base64.b64decode(line.split()[0]) for line in lines if line.strip()]


class LongestMatch:
    """Counts the pieces of words over ``vocabulary``.

    A word is matched with ``start`` before it, so entries that begin with it
    are pieces at a word's start and all others are pieces inside it.  A word
    that the entries cannot cover counts as one piece.
    """

    def __init__(self, vocabulary: Iterable[bytes], start: bytes = b" "):
        self.vocabulary, self.start = list(vocabulary), start

    def __getstate__(self):
        return {"vocabulary": self.vocabulary, "start": self.start}

    @cached_property
    def trie(self) -> tuple[list[dict[int, int]], list[int], list[int]]:
        """Per node: its children by byte, its failure link (-1: none), the pieces that the link cuts off."""
        children: list[dict[int, int]] = [{}]
        ends = [False]
        for entry in self.vocabulary:
            node = 0
            for byte in entry:
                if byte not in children[node]:
                    children[node][byte] = len(children)
                    children.append({})
                    ends.append(False)
                node = children[node][byte]
            ends[node] = ends[node] or node != 0
        link, cut = [-1] * len(children), [0] * len(children)
        level = [0]
        while level:
            deeper = []
            for parent in level:
                for byte, node in children[parent].items():
                    if ends[node]:
                        link[node], cut[node] = 0, 1
                    else:
                        at, pieces = link[parent], cut[parent]
                        while at >= 0 and byte not in children[at]:
                            pieces += cut[at]
                            at = link[at]
                        if at >= 0:
                            link[node], cut[node] = children[at][byte], pieces
                    deeper.append(node)
            level = deeper
        return children, link, cut

    def count(self, word: bytes) -> int:
        children, link, cut = self.trie
        node = pieces = 0
        for byte in self.start + word:
            while byte not in children[node]:
                pieces += cut[node]
                node = link[node]
                if node < 0:
                    return 1
            node = children[node][byte]
        while node:
            pieces += cut[node]
            node = link[node]
            if node < 0:
                return 1
        return pieces


class KnownCounts(dict):
    """The piece counts of words, each matched when it is first looked up."""

    def __init__(self, match: LongestMatch):
        self.match = match

    def __missing__(self, word: bytes) -> int:
        self[word] = pieces = self.match.count(word)
        return pieces


def count_tokens(docs: DataFrame, matcher: LongestMatch) -> DataFrame:
    """``doc_id``, ``n_words`` and ``n_tokens`` of every row; 0 for a NULL or empty text.

    Each distinct word of a batch is matched once.
    """
    shared = docs.sparkSession.sparkContext.broadcast(matcher)

    def work(batch):
        known, n_words, n_tokens = KnownCounts(shared.value), [], []
        for body in batch["body"]:
            tokens = words(body.as_py())
            n_words.append(len(tokens))
            n_tokens.append(sum(map(known.__getitem__, tokens)))
        return {"doc_id": batch["doc_id"], "n_words": n_words, "n_tokens": n_tokens}

    return map_rows(bodies(docs), work, "doc_id long, n_words long, n_tokens long")


def default_matcher(folder: str | None = None) -> LongestMatch:
    """Longest match over the 50k byte-level vocabulary in ``folder`` (default: ``TOKENIZER_DIR``)."""
    return LongestMatch(read_ranks(os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")))
