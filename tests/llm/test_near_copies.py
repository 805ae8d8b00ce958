"""Groups of near copies against a comparison of all pairs."""

import random

import numpy as np
import pytest
from cinespark.llm import jaccard_join
from cinespark.session import checkpoint_root


@pytest.mark.parametrize(("size", "percent"), [(4, 85), (5, 80)])
def test_large_group_of_near_copies(spark, size, percent):
    """Copies with up to 12 changed words, so that pairs lie on both sides of the threshold."""
    checkpoint_root(spark)
    rng = random.Random(size)
    original = [f"w{k}" for k in range(120)]
    texts = {}
    for doc in range(250):
        words = list(texts[rng.randrange(doc)]) if doc and rng.random() < 0.3 else list(original)
        for _ in range(rng.randint(0, 6)):
            words[rng.randrange(len(words))] = f"x{rng.randrange(10**6)}"
        texts[doc] = words[: rng.choice([120, 120, 110, 95])]
    sets = {k: {tuple(w[at : at + size]) for at in range(len(w) - size + 1)} for k, w in texts.items()}
    group = {k: k for k in sets}
    for a in sets:
        for b in range(a):
            both = len(sets[a] & sets[b])
            if group[a] != group[b] and 100 * both >= percent * (len(sets[a]) + len(sets[b]) - both):
                low, high = sorted((group[a], group[b]))
                group = {k: low if g == high else g for k, g in group.items()}
    docs = spark.createDataFrame([(k, " ".join(w)) for k, w in texts.items()], "doc_id long, text string")
    found = jaccard_join.similar_documents(docs, size, percent).collect()
    assert len(set(group.values())) > 5
    assert {row.doc_id: row.component_id for row in found} == group


def test_sketches_differ_in_no_more_bits_than_the_sets():
    rng = np.random.default_rng(5)
    for size in (0, 1, 3, 90, 2000):
        own = rng.integers(0, 2**64, size, dtype=np.uint64)
        other = np.concatenate([own[size // 10 :], rng.integers(0, 2**64, 7, dtype=np.uint64)])
        bits = jaccard_join.parity_sketch(own) ^ jaccard_join.parity_sketch(other)
        differing = sum(int(part).bit_count() for part in bits.view(np.uint64))
        assert differing <= len(np.setxor1d(own, other))
