"""Removes strings that already occur earlier in the collection.

The suffixes that start in repeated segments are sorted by a radix sort from
the front that stops at the threshold length.  Each pass splits the groups of
suffixes that are equal so far by their next characters and drops suffixes
that are alone.  The groups left after the last pass are the repeated windows.
"""

from __future__ import annotations

from itertools import chain

import numpy as np
from pyspark.sql import DataFrame

from cinespark.llm.repeats import BYTE_VALUES, Kind, Places, cut_ranges, gram_hashes, merged, repeated_ranges


def equal_suffixes(text: np.ndarray, at: np.ndarray, depth: int, passes: int = 4) -> tuple[np.ndarray, np.ndarray]:
    """The positions of ``at`` whose suffixes agree with another's through ``depth``, and their group numbers.

    A pass sorts by one digit, a hash of the next ``depth / passes`` characters.
    """
    size = -(-depth // passes)
    digits, group = gram_hashes(text, size), np.zeros(len(at), np.int64)
    for place in range(passes):
        digit = digits[at + min(place * size, depth - size)]
        order = np.lexsort((digit, group))
        at, group, digit = at[order], group[order], digit[order]
        new = np.concatenate([[True], (group[1:] != group[:-1]) | (digit[1:] != digit[:-1])]) if len(at) else np.zeros(0, bool)
        group = np.cumsum(new)
        shared = np.bincount(group)[group] > 1
        at, group = at[shared], group[shared]
    return at, group


def earlier_copies(routes: list[Places], width: int):
    """Ranges covered by ``width`` bytes that start earlier: in a smaller id, or further front in the same document."""
    held = {segment: places for route in routes if len(route) > 1 for segment, places in route.items()}
    ids, starts, ends, firsts = [], [], [], []
    for segment, (docs, places) in chain.from_iterable(route.items() for route in routes):
        found = sorted(set(zip(docs, places, strict=True)))
        if segment in held:
            firsts.append(found[0])
        for doc, place in found[1:]:
            ids.append(doc)
            starts.append(place)
            ends.append(place + len(segment))
    if held:
        sizes = np.array(list(map(len, held)))
        begins = np.cumsum(sizes) - sizes
        windows = sizes - width + 1
        owner = np.repeat(np.arange(len(sizes)), windows)
        at = np.arange(len(owner)) + (begins - (np.cumsum(windows) - windows))[owner]
        at, group = equal_suffixes(BYTE_VALUES[np.frombuffer(b"".join(held), np.uint8)], at, width)
        owner = np.searchsorted(begins, at, side="right") - 1
        doc, place = np.array(firsts, np.int64)[owner].T
        place = place + at - begins[owner]
        order = np.lexsort((place, doc, group))
        later = order[1:][group[order[1:]] == group[order[:-1]]]
        ids, starts, ends = (
            np.concatenate([np.array(a, np.int64), b]) for a, b in ((ids, doc[later]), (starts, place[later]), (ends, place[later] + width))
        )
    yield merged(*(np.asarray(x, np.int64) for x in (ids, starts, ends)))


def remove_repeated_strings(docs: DataFrame, width: int = 100) -> DataFrame:
    """Remove each byte covered by a string of ``width`` bytes that also starts earlier.

    Earlier means in a document with a smaller id, or further front in the same
    one.  Strings are judged on the input, never across documents, and
    occurrences may overlap.  Rows that repeat a document are no copies of each
    other and are cut alike.  Per row: ``doc_id``, ``n_units`` (bytes),
    ``n_removed``, ``n_spans`` (removed runs) and ``kept``.  Texts shorter than
    ``width``, empty and NULL texts and documents without an id stay whole.
    """
    kind = Kind(lambda body: BYTE_VALUES[np.frombuffer(body, np.uint8)], lambda body: lambda a, b: body[a:b], width, width // 3)
    ranges = repeated_ranges(docs, kind, lambda held: earlier_copies(held, width), across_documents=False)

    def cut(body, starts, ends):
        edges = [0, *(x for pair in zip(starts.tolist(), ends.tolist(), strict=True) for x in pair), len(body)]
        kept = b"".join(body[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True))
        return len(body), len(body) - len(kept), len(starts), kept

    return cut_ranges(docs, ranges, cut)
