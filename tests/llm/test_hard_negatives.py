"""Hard negatives and packed products against plain versions."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from churnscope.llm import hard_negatives

SCHEMA = "vec_id long, label int, embedding array<float>"


@pytest.mark.parametrize("size", [1, 300, 2 ** 20, 2 ** 26])
def test_packed_products_are_exact(size):
    rng = np.random.default_rng(size)
    anchors, rows = rng.integers(-size, size + 1, (7, 12)), rng.integers(-size // 3, size + 1, (23, 12))
    want = anchors.astype(object) @ rows.astype(object).T
    assert (hard_negatives.packed_scores(anchors, rows) == want).all()


def plain_negatives(rows):
    rows = [(i, label, [math.floor(256 * float(np.float32(x))) for x in v]) for i, label, v in rows
            if None not in (i, label, v) and None not in v and all(map(math.isfinite, v))]
    score = lambda a, b: sum(x * y for x, y in zip(a[2], b[2]))
    best = lambda found: sorted(found, key=lambda x: (-x[0], x[1]))
    for a, anchor in enumerate(rows):
        if anchor[0] % 5:
            continue
        same = best((score(anchor, r), r[0]) for k, r in enumerate(rows) if r[1] == anchor[1] and k != a)
        other = best((score(anchor, r), r[0]) for r in rows if r[1] != anchor[1])
        for top, positive in same[:5]:
            near = [x for x in other if 50 * top <= 100 * x[0] <= 95 * top][:3]
            yield from ((anchor[0], positive, k, x[1], top, x[0]) for k, x in enumerate(near, 1))


def test_equals_comparing_all_pairs(spark):
    rng = random.Random(6)
    centre = [[rng.gauss(0, 1) for _ in range(6)] for _ in range(4)]
    rows = [(i, i % 4, [round(c + rng.gauss(0, 1), 1) / 4 for c in centre[i % 3]]) for i in range(240)]
    rows += [(i, 1, rows[3][2]) for i in range(300, 340)]  # many equal scores
    rows += [rows[5], rows[5], (400, None, [1.0] * 6), (401, 2, None), (402, 2, [1.0, None]), (404, 1, []),
             (405, 2, [math.nan] * 6), (410, 2, [math.inf] * 6), (415, 3, [0.5, 0.25]), (None, 1, [1.0] * 6)]
    vectors = spark.createDataFrame(rows, SCHEMA).withColumn("rank", F.lit("x"))
    want = sorted(plain_negatives(rows))
    for block in (37, 8192):
        found = hard_negatives.mine_hard_negatives(vectors, F.col("vec_id") % 5 == 0, block=block)
        assert sorted(map(tuple, found.collect())) == want
    assert len(want) > 400
    assert hard_negatives.mine_hard_negatives(vectors.limit(0), F.col("vec_id") % 5 == 0).count() == 0
