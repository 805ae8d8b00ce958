"""The parts of a language model share their discounts."""

import random

import pytest
from cinespark.llm import backoff_lm


def test_scores_do_not_depend_on_the_parts(spark):
    rng = random.Random(4)
    texts = [" ".join(str(int(rng.paretovariate(0.7))) for _ in range(60)) for _ in range(60)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    one, many = ({r.doc_id: r.score for r in backoff_lm.score_texts(docs, part_docs=n).collect()} for n in (60, 5))
    assert many == pytest.approx(one, rel=1e-9)
