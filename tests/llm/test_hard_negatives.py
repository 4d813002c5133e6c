"""Hard negatives against a plain search over all pairs; all vectors are made up."""

from __future__ import annotations

import math
import random

import numpy as np
from pyspark.sql import functions as F

from tessera.llm.hard_negatives import bit_planes, exact_scores, mine_hard_negatives, subset_sums

SCHEMA = "vec_id bigint, embedding array<float>, label int, id string, numbers int, block int, part int"


def expected(rows: list[tuple], anchors) -> set[tuple]:
    usable = {}
    for i, vector, label, *_ in rows:
        if None not in (i, vector, label) and len(vector) == 10 and all(x is not None and math.isfinite(x) for x in vector):
            usable[i] = (label, [math.floor(float(np.float32(x)) * 256) for x in vector])
    found = set()
    for a in filter(anchors, usable):
        label, mine = usable[a]
        scored = sorted((-sum(x * y for x, y in zip(mine, other)), i, of) for i, (of, other) in usable.items() if i != a)
        for p, positive, _ in [s for s in scored if s[2] == label][:5]:
            close = [(n, i) for n, i, of in scored if of != label and 80 * -p <= 100 * -n <= 100 * -p]
            found |= {(a, positive, rank, i, -p, -n) for rank, (n, i) in enumerate(close[:5], 1)}
    return found


def test_table_sums_are_inner_products():
    rng = np.random.default_rng(3)
    a, b = rng.integers(-900, 900, (5, 19)), rng.integers(-300, 70_000, (40, 19))
    assert (exact_scores(subset_sums(a), bit_planes(b)) == b @ a.T).all()
    assert (exact_scores(subset_sums(a), bit_planes(b * 0)) == 0).all()


def test_same_as_all_pairs(spark):
    rng = random.Random(8)
    centres = [[rng.gauss(0, 0.4) for _ in range(10)] for _ in range(4)]
    rows = [(i, [c + rng.gauss(0, 0.15) for c in rng.choice(centres)], rng.choice([0, 0, 0, 1, 2])) for i in range(400)]
    rows += [(400 + i, rows[7][1], i % 3) for i in range(30)]  # equal vectors, so that ids decide
    rows += [(900, None, 1), (903, [0.5] * 10, None), (906, [0.5] * 9 + [None], 1), (909, [0.5] * 9 + [math.nan], 1)]
    rows += [(912, [0.5] * 9 + [math.inf], 1), (915, [0.5] * 4, 1), (918, [0.0] * 10, 1), (None, [0.5] * 10, 1)]
    table = spark.createDataFrame([(*r, "x", 1, 2, 3) for r in rows + rows[3:9]], SCHEMA)
    found = mine_hard_negatives(table, F.col("vec_id") % 3 == 0, block_rows=100, block_anchors=50)
    found = [tuple(r) for r in found.collect()]
    assert len(found) == len(set(found)) > 500
    assert set(found) == expected(rows, lambda i: i % 3 == 0)


def test_empty_table_and_no_anchor(spark):
    table = spark.createDataFrame([], SCHEMA)
    assert mine_hard_negatives(table, F.col("vec_id") % 3 == 0).collect() == []
    one = spark.createDataFrame([(1, [0.5] * 10, 1, "x", 1, 2, 3)], SCHEMA)
    assert mine_hard_negatives(one, F.col("vec_id") % 3 == 0).collect() == []
    assert mine_hard_negatives(one, F.col("vec_id") % 3 == 1).collect() == []
