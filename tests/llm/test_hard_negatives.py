"""Hard negatives against a plain search over all pairs."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from starmart.llm import hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, score string"


def plain_search(rows: list[tuple]) -> list[tuple]:
    usable = [(i, [math.floor(256 * x) for x in v], label) for i, v, label, _ in rows if None not in (i, v, label) and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for anchor, vector, label in usable:
        if anchor % 10:
            continue
        scored = sorted((-sum(a * b for a, b in zip(vector, v, strict=False)), i, other) for i, v, other in usable if i != anchor)
        for up, positive, _ in [s for s in scored if s[2] == label][:5]:
            window = [(i, -down) for down, i, other in scored if other != label and 80 * -up <= 100 * -down <= 100 * -up]
            out += [(anchor, positive, rank, i, -up, score) for rank, (i, score) in enumerate(window[:5], 1)]
    return sorted(out)


@pytest.fixture(scope="module")
def rows():
    """Made-up vectors: many ties and repeated vectors, one label for a third of them, NULLs, and components that are not numbers."""
    draw = random.Random(4)
    made = [(k, [draw.choice([-0.5, 0.25, 0.5, 1.0]) for _ in range(6)], 0 if k % 3 == 0 else k % 5, "x") for k in range(400)]
    made += [(400 + k, [0.5] * 6, 1 + k % 2, "x") for k in range(60)]
    odd = [(500, None, 1, "x"), (510, [0.5] * 6, None, "x"), (None, [0.5] * 6, 1, "x"), (520, [float("nan")] * 6, 1, "x"), (530, [1.0, None, 1.0, 1.0, 1.0, 1.0], 1, "x"), (540, [float("inf")] * 6, 2, "x"), (550, [-1.0] * 6, 77, "x"), (560, [], 1, "x"), (570, [1.0, 1.0], 1, "x")]
    return made + odd


@pytest.mark.parametrize("block_anchors", [4096, 7])
def test_hard_negatives_match_a_plain_search(spark, rows, block_anchors):
    found = hard_negatives.mine(spark.createDataFrame(rows, SCHEMA).repartition(5), F.col("vec_id") % 10 == 0, block_anchors=block_anchors)
    want = plain_search(rows)
    assert len(want) > 500
    assert sorted(map(tuple, found.collect())) == want


def test_large_components_stay_exact(spark):
    rows = [(k, [float(1000 + k), 3000.5, float(k % 7)], k % 2, "x") for k in range(40)]
    found = hard_negatives.mine(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, found.collect())) == plain_search(rows)


def test_nothing_to_search(spark):
    assert hard_negatives.mine(spark.createDataFrame([], SCHEMA), F.col("vec_id") % 10 == 0).count() == 0
    alone = spark.createDataFrame([(10, [1.0], 1, "x")], SCHEMA)
    assert hard_negatives.mine(alone, F.col("vec_id") % 10 == 0).count() == 0
