"""Removes passages that an earlier document already has.

Passages confirmed to recur in several documents are compiled into
Aho-Corasick automata, one for each route of the text, and every document's
segments are streamed through their route's automaton to find each occurrence.
The automata work on numbered words; a node's branches are searched in turn,
so many small automata are much faster than one with many first words.
"""

from __future__ import annotations

import ahocorasick
import numpy as np
from pyspark.sql import DataFrame

from cinespark.llm.repeats import Kind, Places, cut_ranges, merged, repeated_ranges, word_hashes
from cinespark.llm.texts import words


def recurring_phrases(routes: list[Places], width: int):
    """Ranges of words covered by ``width`` words that also start in a document with a smaller id."""
    ids, starts, ends = [], [], []
    for held in routes:
        for doc, start, end in _phrases_of_route(held, width):
            ids.append(doc)
            starts.append(start)
            ends.append(end)
    yield merged(*(np.array(x, np.int64) for x in (ids, starts, ends)))


def _phrases_of_route(held: Places, width: int):
    number: dict[bytes, int] = {}
    texts = [tuple([number.setdefault(word, len(number)) for word in segment.split(b" ")]) for segment in held]
    # Phrases found in several documents, with the smallest id that has them.
    first: dict[tuple[int, ...], int] = {}
    recurs = set()
    for text, (docs, _) in zip(texts, held.values(), strict=True):
        low, several = min(docs), min(docs) != max(docs)
        # A segment that no other resembles recurs as a whole.
        for phrase in [text] if len(texts) == 1 else [text[k : k + width] for k in range(len(text) - width + 1)]:
            known = first.setdefault(phrase, low)
            if several or known != low:
                recurs.add(phrase)
                first[phrase] = min(known, low)
    if not recurs:
        return
    automaton = ahocorasick.Automaton(ahocorasick.STORE_ANY, ahocorasick.KEY_SEQUENCE)
    for phrase in recurs:
        automaton.add_word(phrase, (first[phrase], len(phrase)))
    automaton.make_automaton()
    for text, (docs, places) in zip(texts, held.values(), strict=True):
        for last, (low, length) in automaton.iter(text):
            for doc, place in zip(docs, places, strict=True):
                if doc > low:
                    yield doc, place + last - length + 1, place + last + 1


def remove_repeated_phrases(docs: DataFrame, width: int = 13) -> DataFrame:
    """Remove each word covered by ``width`` consecutive words that also start in a document with a smaller id.

    Phrases are judged on the input.  Per row: ``doc_id``, ``n_units`` (words),
    ``n_removed``, ``n_spans`` (removed runs) and ``kept``, the other words with
    single spaces between them.  Documents of fewer than ``width`` words and
    documents without an id keep all words; a NULL text has none.
    """

    def cutter(body):
        found = words(body)
        return lambda a, b: b" ".join(found[a:b])

    kind = Kind(word_hashes, cutter, width, max(1, width // 3))
    ranges = repeated_ranges(docs, kind, lambda held: recurring_phrases(held, width), across_documents=True)

    def cut(body, starts, ends):
        found = words(body)
        edges = [0, *(x for pair in zip(starts.tolist(), ends.tolist(), strict=True) for x in pair), len(found)]
        kept = [word for a, b in zip(edges[::2], edges[1::2], strict=True) for word in found[a:b]]
        return len(found), len(found) - len(kept), len(starts), b" ".join(kept)

    return cut_ranges(docs, ranges, cut)
