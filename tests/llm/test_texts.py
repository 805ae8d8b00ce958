"""Every text operator against a plain version of its rule, on rows made up for the tests."""

import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from cinespark.llm import backoff_lm, decontamination, jaccard_join, phrase_dedup, pii, quality_cascade
from cinespark.llm import source_mixing, suffix_dedup, token_files, wordpiece_counts
from cinespark.llm.repeats import merged
from cinespark.session import checkpoint_root

SCHEMA = "doc_id long, text string, source string, size long, hits string, start string, kept string"


def made_up_texts():
    """Random words with copies, near copies, shared passages, repeats and odd rows."""
    rng = random.Random(3)
    word = lambda: "".join(rng.choice(["the", "on", "ré", "Ly", "ing", "ß"]) for _ in range(rng.randint(1, 4)))
    passage = " ".join(word() for _ in range(40))
    texts = [" ".join(word() for _ in range(rng.choice([0, 1, 3, 12, 60, 150]))) for _ in range(40)]
    texts += [texts[k] for k in range(0, 40, 5)] + [t.replace("the", "THE", 1) + " end" for t in texts[:40:3]]
    texts += [f"{word()} {passage}\n{word()}" for _ in range(8)] + ["a b " * 80, "x" * 700, "", None, " \n ", "ab\tc  d\n\n e"]
    return texts, passage


@pytest.fixture(scope="module")
def docs(spark):
    checkpoint_root(spark)
    texts, _ = made_up_texts()
    rows = [(k, t, f"s{k % 3}" if k % 7 else None, -1, "x", "y", "z") for k, t in enumerate(texts)]
    return spark.createDataFrame([*rows, (None, texts[4], None, None, None, None, None)], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def texts():
    return {k: (t or "").encode() for k, t in enumerate(made_up_texts()[0])}


def by_id(frame, *columns):
    return {row[0]: tuple(row[1:]) for row in frame.select("doc_id", *columns).collect() if row[0] is not None}


def test_repeated_strings(docs, texts):
    first, want = {}, {}
    for k, body in texts.items():
        for at in range(len(body) - 99):
            first.setdefault(body[at : at + 100], (k, at))
    for k, body in texts.items():
        gone = bytearray(len(body))
        for at in range(len(body) - 99):
            if first[body[at : at + 100]] != (k, at):
                gone[at : at + 100] = b"\1" * 100
        want[k] = (len(body), sum(gone), len(re.findall(b"\1+", gone)), bytes(b for b, g in zip(body, gone, strict=True) if not g))
    assert by_id(suffix_dedup.remove_repeated_strings(docs), "n_units", "n_removed", "n_spans", "kept") == want


def test_repeated_rows_keep_their_strings(spark):
    body = " ".join(map(str, range(100)))
    rows = spark.createDataFrame([(1, body), (1, body), (2, "x" + body)], "doc_id long, text string")
    left = suffix_dedup.remove_repeated_strings(rows).collect()
    assert sorted((row.doc_id, bytes(row.kept)) for row in left) == [(1, body.encode()), (1, body.encode()), (2, b"x")]


def test_repeated_phrases(docs, texts):
    first, want = {}, {}
    for k, body in texts.items():
        words = body.split()
        for at in range(len(words) - 12):
            first.setdefault(tuple(words[at : at + 13]), k)
    for k, body in texts.items():
        words = body.split()
        gone = {p for at in range(len(words) - 12) if first[tuple(words[at : at + 13])] < k for p in range(at, at + 13)}
        want[k] = (len(words), len(gone), b" ".join(w for p, w in enumerate(words) if p not in gone))
    assert by_id(phrase_dedup.remove_repeated_phrases(docs), "n_units", "n_removed", "kept") == want


def test_similar_documents(docs, texts):
    sets = {}
    for k, body in texts.items():
        words = body.lower().split()
        sets[k] = {tuple(words[at : at + 4]) for at in range(max(1, len(words) - 3))} if words else set()
    group = {k: k for k in sets}
    for a in sets:
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {k: low if g == high else g for k, g in group.items()}
    got = by_id(jaccard_join.similar_documents(docs), "n_shingles", "component_id")
    assert got == {k: (len(sets[k]), group[k]) for k in sets}


@pytest.mark.parametrize("block_bytes", [1 << 19, 150])
def test_benchmark_passages(spark, docs, texts, block_bytes):
    passage = made_up_texts()[1]
    items = spark.createDataFrame([(1, passage), (2, passage[60:]), (3, "A-b!"), (4, None), (None, "ab c")], "item_id long, text string")
    pattern = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    words_of = lambda text: pattern.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text))
    windows = defaultdict(set)
    for item, text in ((1, passage), (2, passage[60:]), (3, "A-b!"), (None, "ab c")):
        words = words_of(text)
        for at in range(max(1, len(words) - 9)):
            windows[tuple(words[at : at + 10])].add(item)
    want = {}
    for k, body in texts.items():
        words, hit, found = words_of(body.decode()), set(), set()
        for window, owners in windows.items():
            for at in range(len(words) - len(window) + 1):
                if tuple(words[at : at + len(window)]) == window:
                    hit |= set(range(at, at + len(window)))
                    found |= owners - {None}
        want[k] = (len(words), len(hit), {str(item) for item in found})
    got = decontamination.find_passages(docs, items, block_bytes=block_bytes)
    got = by_id(got, "n_words", decontamination.covered("hits"), "items")
    assert {k: (n, hit, set(items)) for k, (n, hit, items) in got.items()} == want


def test_repeated_words():
    rng = random.Random(1)
    for _ in range(50):
        words = [rng.choice([b"a", b"b"]) for _ in range(rng.randint(0, 40))]
        seen = defaultdict(list)
        for at in range(len(words) - 4):
            seen[tuple(words[at : at + 5])].append(at)
        want = {p for places in seen.values() if len(places) > 1 for at in places for p in range(at, at + 5)}
        assert quality_cascade.repeated_words(words, 5) == len(want)


def test_quality_rules(spark, docs, texts):
    clean = "The plan was written by many people over the summer and then read again"
    # Symbols, shouting and repeated lines are made up for the test.
    rows = [(1, clean), (2, clean.replace(" ", "### ")), (3, clean.upper()), (4, "\n".join([clean[:30]] * 9)), (5, None), (6, "short")]
    found = quality_cascade.assess(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {k for k, (kept,) in by_id(found, "kept").items() if kept} == {1}
    kept = quality_cascade.keep_good(docs)
    assert kept.columns == docs.columns
    verdicts = by_id(quality_cascade.assess(docs), "kept")
    assert {row.doc_id for row in kept.collect()} - {None} == {k for k, (good,) in verdicts.items() if good}


def test_source_targets(spark):
    sizes = {"a": 100, "b": 1000, "c": 1000, "d": 10, None: 500, "e": 0}
    names = [*sorted(k for k in sizes if k), None]
    weights = {name: (5, 2, 1)[place % 3] for place, name in enumerate(names)}
    want, free = {}, set(sizes)
    while True:
        level = (1.5 * sum(sizes.values()) - sum(want.values())) / sum(weights[k] for k in free)
        full = {k for k in free if level * weights[k] > 2 * sizes[k]}
        if not full:
            break
        want |= {k: 2.0 * sizes[k] for k in full}
        free -= full
    want |= {k: level * weights[k] for k in free}
    frame = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
    got = {row.source: row.target for row in source_mixing.targets(frame).collect()}
    assert got == pytest.approx(want)


def test_mix_repeats_documents(docs, texts):
    mixed = source_mixing.mix(docs)
    rows = mixed.collect()
    assert all(row["size"] == len(texts[row.doc_id].split()) for row in rows if row.doc_id is not None)
    assert all(0 <= row.copies <= 2 for row in rows)
    repeated = source_mixing.repeat_rows(mixed)
    assert repeated.count() == sum(row.copies for row in rows)


def test_packing_round_trip():
    rng = np.random.default_rng(0)
    for values in (rng.integers(0, 50_000, 999), rng.integers(0, 2, 500), [2**63, 1, 2**64 - 1, 0, 0], [], [0] * 300):
        values = np.array(values, np.uint64)
        assert np.array_equal(token_files.unpack(token_files.pack(values)), values)


def test_token_files(spark, docs, texts, tmp_path):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(token_files.default_tokenizer())
    token_files.write_token_files(docs, f"{tmp_path}/tokens", token_files.default_tokenizer())
    start, want = 0, {}
    for body in [texts[4], *texts.values()]:
        ids = np.array([*tokenizer.encode(body.decode(), add_special_tokens=False).ids, 2], "<u4")
        want[len(want) - 1] = (start, len(ids), ids.tobytes())
        start += len(ids)
    del want[-1]  # the row without an id comes first
    assert by_id(token_files.read_token_files(spark, f"{tmp_path}/tokens"), "start", "n_tokens", "ids") == want


def test_longest_match(docs, texts):
    matcher = wordpiece_counts.LongestMatch([b" a", b" ab", b" abcd", b"b", b"c", b"cde", b"bc", b" ", b"x"])

    def plain(word):
        count, rest = 0, b" " + word
        while rest:
            piece = max((p for p in matcher.vocabulary if rest.startswith(p)), key=len, default=None)
            if piece is None:
                return 1
            count, rest = count + 1, rest[len(piece) :]
        return count

    rng = random.Random(5)
    for _ in range(500):
        word = bytes(rng.choice(b"abcdex") for _ in range(rng.randint(1, 9)))
        assert matcher.count(word) == plain(word)
    assert by_id(wordpiece_counts.count_tokens(docs, matcher), "n_words") == {k: (len(b.split()),) for k, b in texts.items()}


def test_personal_data(spark):
    # Addresses and numbers are made up for the test.
    text = "é a@b.cc.@x.org 1.2.3.4.5 256.1.1.1, 4111 1111 1111 1111, 4111111111111112 +1 (702) 555-0199 +12 a@b"
    docs = spark.createDataFrame([(1, text), (2, None), (3, ""), (4, "7 " * 9000)], "doc_id long, text string")
    checkpoint_root(spark)
    rows = by_id(pii.find_personal_data(docs), pii.listed("exact"), pii.listed("found"))
    spans = {(kind, text[int(a) : int(b)]) for kind, a, b in (span.split(":") for span in rows[1][0].split(","))}
    card = ("card", "4111 1111 1111 1111")
    assert spans == {("email", "a@b.cc"), ("email", ".@x.org"), ("ip", "1.2.3.4"), card, ("phone", "+1 (702) 555-0199")}
    assert set(rows[1][0].split(",")) <= set(rows[1][1].split(","))
    assert rows[2][0] == rows[3][0] == rows[4][0] == ""


def test_language_model(docs, texts):
    tokens = {k: [*body.lower().split(), 1] for k, body in texts.items()}
    learnt = {k for k in texts if zlib.crc32(str(k).encode()) % 7 != 2}
    seen = Counter(t for k in learnt for t in tokens[k])
    extra = tokens[4]  # the row without an id is learnt from, too
    seen.update(extra)
    total = sum(seen.values()) + len(seen) + 1
    got = by_id(backoff_lm.score_texts(docs, chunk_docs=20), "held_out", "n_tokens", "n_known", "base_score", "score")
    for k, (held_out, n_tokens, n_known, base, score) in got.items():
        assert (held_out, n_tokens, n_known) == (k not in learnt, len(tokens[k]), sum(seen[t] > 0 for t in tokens[k]))
        assert base == pytest.approx(sum(np.log10((seen[t] + 1) / total) for t in tokens[k]))
        assert -np.inf < score < 0


def test_backoff_adds_up_to_one():
    words = np.arange(6, dtype=np.uint32)
    counts = np.array([40, 9, 3, 1, 1, 0])
    total = float(counts.sum() + 5 + 1)
    for seen in ([8, 2, 1, 0, 0, 0], [30, 9, 0, 0, 0, 0], [0] * 6):
        pairs = backoff_lm.Pairs(np.full(6, 7, np.uint64), words, counts, np.array(seen), total)
        assert (10.0**pairs.log_p).sum() == pytest.approx(1.0)


def test_merged_ranges():
    ids, starts, ends = merged(np.array([2, 1, 1, 1, 2]), np.array([0, 5, 0, 4, 9]), np.array([3, 9, 4, 6, 11]))
    assert list(zip(ids.tolist(), starts.tolist(), ends.tolist(), strict=True)) == [(1, 0, 9), (2, 0, 3), (2, 9, 11)]


def test_empty_tables(spark, docs, tmp_path):
    checkpoint_root(spark)
    none = docs.limit(0)
    items = spark.createDataFrame([], "item_id long, text string")
    token_files.write_token_files(none, f"{tmp_path}/none", token_files.default_tokenizer())
    frames = [
        suffix_dedup.remove_repeated_strings(none), phrase_dedup.remove_repeated_phrases(none), jaccard_join.similar_documents(none),
        decontamination.find_passages(none, items), quality_cascade.assess(none), source_mixing.mix(none), pii.find_personal_data(none),
        wordpiece_counts.count_tokens(none, wordpiece_counts.LongestMatch([b"a"])), backoff_lm.score_texts(none),
        token_files.read_token_files(spark, f"{tmp_path}/none"),
    ]
    assert [frame.count() for frame in frames] == [0] * len(frames)
    assert decontamination.find_passages(docs, items).where("size(hits) > 0").count() == 0
