"""Domain scores against two models counted with plain dictionaries."""

from __future__ import annotations

import math
import random
from collections import Counter

import pytest

from starmart.llm import domain_score

SCHEMA = "doc_id long, text string, target string"


def plain_losses(texts: list[str], model: list[str], share: float) -> list[float]:
    """Mean bits for each byte of each text; counts are scaled by ``share``."""
    whole, context, pair, single = Counter(), Counter(), Counter(), Counter()
    steps = lambda text: [(b"\x00" * 4 + text.encode())[k : k + 5] for k in range(len(text.encode()))]
    for text in model:
        for gram in steps(text):
            whole[gram] += share
            context[gram[:4]] += share
            pair[gram[3:]] += share
            single[gram[3]] += share
    chance = lambda g: (whole[g] + 4 * (pair[g[3:]] + 1 / 256) / (single[g[3]] + 1)) / (context[g[:4]] + 4)
    return [sum(-math.log2(chance(g)) for g in steps(t)) / len(steps(t)) if t else 0.0 for t in texts]


@pytest.mark.parametrize("round_grams", [1 << 23, 300])
def test_losses_match_plain_counts(spark, round_grams):
    draw = random.Random(2)
    word = lambda letters: "".join(draw.choice(letters) for _ in range(draw.randint(1, 7)))
    texts = [" ".join(word("abcdé" if k % 2 else "fghij\x00") for _ in range(draw.randint(1, 60))) for k in range(60)] + ["", None, "a", "twice", "twice"]
    domain = [t for k, t in enumerate(texts[:60]) if k % 4 == 1] + ["not in the corpus"]
    docs = spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)], SCHEMA).repartition(4)
    found = sorted(domain_score.domain_scores(docs, spark.createDataFrame([(t,) for t in domain], "text string"), round_grams).collect())
    bodies = [t or "" for t in texts]
    share = sum(len(t.encode()) for t in domain) / sum(len(t.encode()) for t in bodies)
    assert [r.n_tokens for r in found] == [len(t.encode()) for t in bodies]
    assert [r.target_loss for r in found] == pytest.approx(plain_losses(bodies, domain, 1.0), rel=1e-5)
    assert [r.corpus_loss for r in found] == pytest.approx(plain_losses(bodies, bodies, share), rel=1e-5)


def test_nothing_to_score(spark):
    nothing = spark.createDataFrame([], SCHEMA)
    assert domain_score.domain_scores(nothing, nothing.select("text")).count() == 0
    blank = domain_score.domain_scores(spark.createDataFrame([(None, None, None)], SCHEMA), nothing.select("text")).collect()
    assert [tuple(r) for r in blank] == [(None, 0, 0.0, 0.0, 0.0)]
