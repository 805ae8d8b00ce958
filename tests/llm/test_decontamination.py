"""Rows are judged by their own text, however large the benchmark is."""

import pytest

from cinespark.llm import decontamination

PASSAGES = [f"{w} one two three four five six seven eight {w}" for w in ("red", "green", "blue", "grey", "pink")]
# Repeated ids, rows without an id, and rows given twice; True marks texts with a passage.
DOCS = [
    (1, "a clean text", False),
    (1, f"before {PASSAGES[0]} after", True),
    (None, "two words", False),
    (None, f"{PASSAGES[1]} and {PASSAGES[3]}", True),
    (None, None, False),
    (2, PASSAGES[4].upper(), True),
    (2, PASSAGES[4].upper(), True),
    (3, "", False),
]


@pytest.fixture
def tables(spark):
    docs = spark.createDataFrame([(i, t, "own") for i, t, _ in DOCS], "doc_id bigint, text string, text_key string")
    return docs, spark.createDataFrame(list(enumerate(PASSAGES)), "item_id int, text string")


@pytest.mark.parametrize("block_bytes", [40, 1 << 19])
def test_blocks_do_not_change_results(tables, block_bytes):
    found = decontamination.find_passages(*tables, block_bytes=block_bytes)
    assert found.columns == ["doc_id", "n_words", "hits", "items"]
    rows = found.withColumn("n_hit", decontamination.covered("hits")).collect()
    got = sorted((r.doc_id or 0, r.n_words, r.n_hit, sorted(r["items"])) for r in rows)
    assert got == [
        (0, 0, 0, []), (0, 2, 0, []), (0, 21, 20, ["1", "3"]),
        (1, 3, 0, []), (1, 12, 10, ["0"]),
        (2, 10, 10, ["4"]), (2, 10, 10, ["4"]), (3, 0, 0, []),
    ]


@pytest.mark.parametrize("block_bytes", [40, 1 << 19])
def test_only_rows_with_passages_are_dropped(tables, monkeypatch, block_bytes):
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", block_bytes)
    kept = decontamination.drop_contaminated(*tables)
    assert kept.columns == tables[0].columns
    expected = [(i, t, "own") for i, t, hit in DOCS if not hit]
    assert sorted(map(tuple, kept.collect()), key=repr) == sorted(expected, key=repr)
