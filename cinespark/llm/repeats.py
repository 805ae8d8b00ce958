"""Finds windows of text that occur more than once, whatever the size of the collection.

Equal windows must meet in one task without sending every window there.  Each
window is therefore routed by the smallest hash among the short grams that it
holds.  Neighbouring windows mostly share that gram, so they travel together
as one segment, and equal windows always have the same route.

1. Every document lists the routes of its windows; routes seen once are done.
2. The segments of the other routes are sent to their route's task, equal ones
   of a batch as one row.
3. There an operator's own method compares them and returns ranges to remove.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinespark.llm.texts import arrow_schema, bodies

MULTIPLIER = np.uint64(0xD6E8FEB86659FD93)
INVERSE = pow(int(MULTIPLIER), -1, 1 << 64)
BYTE_VALUES = np.random.default_rng(20).integers(1, 2**64, 256, np.uint64)
# Lower-cases A-Z.
LOWER = bytes(b + 32 if 0x41 <= b <= 0x5A else b for b in range(256))
SPACES = np.zeros(256, bool)
SPACES[[0x20, *range(0x09, 0x0E)]] = True


@lru_cache(maxsize=4)
def _powers(count: int, base: int) -> np.ndarray:
    out = np.full(count, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def powers(count: int, base: int) -> np.ndarray:
    """``base`` to the powers 0 to ``count`` - 1, modulo 2**64."""
    return _powers(max(1 << 14, 1 << count.bit_length()), base)[:count]


def word_hashes(body: bytes) -> np.ndarray:
    """A 64-bit hash of each word of a text, from running sums over its bytes."""
    text = np.frombuffer(body, np.uint8)
    edges = np.flatnonzero(np.diff(SPACES[text], prepend=True, append=True))
    sums = np.zeros(len(text) + 1, np.uint64)
    np.cumsum(BYTE_VALUES[text] * powers(len(text), int(MULTIPLIER)), out=sums[1:])
    starts, ends = edges[::2], edges[1::2]
    return mix_bits((sums[ends] - sums[starts]) * powers(len(text) + 1, INVERSE)[starts])


def gram_hashes(units: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit hash of every ``size`` consecutive ``units`` (uint64), in log2(size) passes."""
    total, length = None, 0
    power, step, scale = units, 1, MULTIPLIER
    while True:
        if size & step:
            total = power if total is None else total[: len(total) - step] * scale + power[length:]
            length += step
        if length == size:
            return total
        power = power[: len(power) - step] * scale + power[step:]
        step *= 2
        scale = np.uint64(int(scale) ** 2 % 2**64)


def sliding_min(values: np.ndarray, span: int) -> np.ndarray:
    """The smallest of every ``span`` consecutive values."""
    size = 1
    while 2 * size <= span:
        values = np.minimum(values[: len(values) - size], values[size:])
        size *= 2
    rest = span - size
    return np.minimum(values[: len(values) - rest], values[rest:]) if rest else values


class Segments(NamedTuple):
    """Runs of windows with one route: the route, the first window and the number of windows."""

    route: np.ndarray
    start: np.ndarray
    count: np.ndarray


def mix_bits(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(32))) * MULTIPLIER
    return values ^ (values >> np.uint64(29))


def segments(units: np.ndarray, width: int, gram: int, slice_size: int = 1 << 19) -> Segments:
    """The segments of a document of hashed ``units``; a long one is taken in slices.

    Of equal grams the first one counts, so no segment holds a window twice.
    """
    place = np.uint64(20)
    parts = []
    for begin in range(0, max(len(units) - width + 1, 0), slice_size):
        hashes = mix_bits(gram_hashes(units[begin : begin + slice_size + width - 1], gram))
        lowest = sliding_min((hashes >> place << place) + np.arange(len(hashes), dtype=np.uint64), width - gram + 1)
        starts = np.concatenate([[0], np.flatnonzero(lowest[1:] != lowest[:-1]) + 1])
        parts.append(((lowest[starts] >> place).view(np.int64), starts + begin, np.diff(starts, append=len(lowest))))
    if not parts:
        none = np.zeros(0, np.int64)
        return Segments(none, none, none)
    return Segments(*map(np.concatenate, zip(*parts, strict=True)))


class Kind(NamedTuple):
    """How texts are read: ``units`` hashes a text's units, ``cut`` gives the bytes of units ``[start, end)``."""

    units: Callable[[bytes], np.ndarray]
    cutter: Callable[[bytes], Callable[[int, int], bytes]]
    width: int
    gram: int


# The segments of a route, with the ids and positions of the places where each occurs.
Places = dict[bytes, tuple[list[int], list[int]]]


def repeated_ranges(
    docs: DataFrame,
    kind: Kind,
    compare: Callable[[list[Places]], Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]],
    across_documents: bool,
    group_bytes: int = 4 << 20,
) -> DataFrame:
    """``doc_id``, ``start`` and ``end`` (in units) of the ranges that ``compare`` returns.

    ``compare`` gets the segments of one or more whole routes, up to about
    ``group_bytes`` if one route does not have more.  With ``across_documents`` a route counts as repeated only
    if two documents have it.  Documents without an id are not compared.
    """
    texts = identified(docs)
    schema = arrow_schema(ddl := "route long, doc_id long")

    def list_routes(batches):
        for batch in batches:
            found = [segments(kind.units(body.as_py()), kind.width, kind.gram).route for body in batch.column("body")]
            if across_documents:
                found = [np.unique(routes) for routes in found]
            if found:
                ids = np.repeat(batch.column("doc_id").to_numpy(), [len(routes) for routes in found])
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(found)), pa.array(ids)], schema=schema)

    route = Window.partitionBy("route")
    again = F.min("doc_id").over(route) != F.max("doc_id").over(route) if across_documents else F.count("*").over(route) > 1
    routes = texts.mapInArrow(list_routes, ddl).withColumn("again", again).where("again")
    wanted = routes.groupBy("doc_id").agg(F.collect_set("route").alias("routes"))
    places = arrow_schema(places_ddl := "route long, segment binary, doc_ids array<long>, starts array<long>")

    def send_segments(batches):
        for batch in filter(len, batches):
            sent: dict[tuple[int, bytes], tuple[list[int], list[int]]] = {}
            for doc_id, body, routes in zip(*(batch.column(k) for k in ("doc_id", "body", "routes")), strict=True):
                doc_id, body = doc_id.as_py(), body.as_py()
                found, cut = segments(kind.units(body), kind.width, kind.gram), kind.cutter(body)
                chosen = np.isin(found.route, routes.values.to_numpy())
                for route, start, count in zip(*(column[chosen].tolist() for column in found), strict=True):
                    ids, starts = sent.setdefault((route, cut(start, start + count + kind.width - 1)), ([], []))
                    ids.append(doc_id)
                    starts.append(start)
            columns = [[k[0] for k in sent], [k[1] for k in sent], [v[0] for v in sent.values()], [v[1] for v in sent.values()]]
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, places, strict=True)], schema=places)

    ranges = arrow_schema(ranges_ddl := "doc_id long, start long, end long")

    def compare_routes(batches):
        held: list[Places] = []
        size, last = 0, None
        for batch in batches:
            for route, segment, ids, starts in zip(*(batch.column(f.name).to_pylist() for f in places), strict=True):
                if route != last:
                    if size > group_bytes:
                        yield from answer(held)
                        held, size = [], 0
                    held.append({})
                    last = route
                if segment in held[-1]:
                    held[-1][segment][0].extend(ids)
                    held[-1][segment][1].extend(starts)
                else:
                    held[-1][segment] = (ids, starts)
                    size += len(segment)
        yield from answer(held)

    def answer(held):
        for columns in compare(held) if held else ():
            yield pa.RecordBatch.from_arrays([pa.array(column, pa.int64()) for column in columns], schema=ranges)

    sent = texts.join(wanted, "doc_id").mapInArrow(send_segments, places_ddl)
    return sent.repartition("route").sortWithinPartitions("route").mapInArrow(compare_routes, ranges_ddl)


def merged(ids: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ranges with overlapping and touching ones of a document joined."""
    order = np.lexsort((starts, ids))
    ids, starts, ends = ids[order], starts[order], ends[order]
    if not len(ids):
        return ids, starts, ends
    new_id = np.concatenate([[True], ids[1:] != ids[:-1]])
    # Offsets that grow with the document let one running maximum serve all of them.
    offset = (np.cumsum(new_id) - 1) * (int(ends.max()) + 1)
    reach = np.maximum.accumulate(ends + offset)
    first = np.concatenate([[True], new_id[1:] | ((starts + offset)[1:] > reach[:-1])])
    last = np.concatenate([np.flatnonzero(first)[1:] - 1, [len(ids) - 1]])
    return ids[first], starts[first], (reach - offset)[last]


def identified(docs: DataFrame) -> DataFrame:
    """Ids and texts of the documents that have an id.

    Joins on this very frame share one exchange of the texts.
    """
    return bodies(docs).where("doc_id IS NOT NULL")


def cut_ranges(
    docs: DataFrame, ranges: DataFrame, cut: Callable[[bytes, np.ndarray, np.ndarray], tuple[int, int, int, bytes]]
) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``n_units``, ``n_removed``, ``n_spans`` and ``kept``, the text left over.

    ``cut`` gets a text and its merged ranges.  Rows that share an id share
    their ranges, so an id must stand for one text.
    """
    per_doc = ranges.groupBy("doc_id").agg(F.collect_list(F.struct("start", "end")).alias("ranges"))
    schema = arrow_schema(ddl := "doc_id long, n_units long, n_removed long, n_spans long, kept binary")

    def run(batches):
        for batch in filter(len, batches):
            rows = []
            for body, found in zip(batch.column("body"), batch.column("ranges"), strict=True):
                starts = ends = np.zeros(0, np.int64)
                if found.is_valid:
                    starts, ends = (found.values.field(k).to_numpy() for k in (0, 1))
                    _, starts, ends = merged(np.zeros(len(starts), np.int64), starts, ends)
                rows.append(cut(body.as_py(), starts, ends))
            columns = [batch.column("doc_id"), *map(list, zip(*rows, strict=True))]
            yield pa.RecordBatch.from_arrays(
                [c if isinstance(c, pa.Array) else pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema
            )

    others = bodies(docs).where("doc_id IS NULL").withColumn("ranges", F.lit(None).cast(per_doc.schema["ranges"].dataType))
    return identified(docs).join(per_doc, "doc_id", "left").mapInArrow(run, ddl).unionAll(others.mapInArrow(run, ddl))
