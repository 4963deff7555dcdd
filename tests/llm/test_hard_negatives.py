"""Hard negatives against a plain search of all pairs."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from batchlake.llm import hard_negatives

ROWS = "vec_id long, label int, embedding array<float>, page int, score long"


def all_pairs(rows, every, positives, negatives, low, high):
    used = {}
    for k, label, vector in rows:
        if None in (k, label, vector) or not all(x is not None and math.isfinite(x) for x in vector):
            continue
        whole = [math.floor(256 * float(np.float32(x))) for x in vector]
        used[k] = min(used.get(k, (label, whole)), (label, whole))
    result = set()
    for a, (label, vector) in used.items():
        if a % every:
            continue
        scored = sorted((-sum(x * y for x, y in zip(vector, other)), k) for k, (_, other) in used.items() if k != a)
        for p, positive in [(-s, k) for s, k in scored if used[k][0] == label][:positives]:
            fits = [(-s, k) for s, k in scored if used[k][0] != label and low * p <= -100 * s <= high * p]
            result |= {(a, positive, r + 1, k, p, s) for r, (s, k) in enumerate(fits[:negatives])}
    return result


@pytest.mark.parametrize(("size", "labels", "spread"), [(3, 3, 1.0), (12, 40, 0.2), (5, 2, 300.0)])
def test_equals_all_pairs(spark, size, labels, spread):
    rng = random.Random(size)
    rows = []
    for k in range(700):
        vector = [rng.gauss(0, spread) for _ in range(size)] if k % 4 else [spread * 0.5] * size
        rows.append((k, rng.randrange(labels), vector))
    rows[7] = (7, None, rows[7][2])
    rows[10] = (10, 1, None)
    rows[15] = (15, 1, [float("nan")] * size)
    rows[20] = (20, 1, [float("-inf")] + [0.0] * (size - 1))
    rows[25] = (25, 1, [None] + [0.0] * (size - 1))
    rows[30], rows[31], rows[32] = (30, 1, []), (31, 0, [spread]), (32, 1, [spread] * (size + 2))
    rows += [(None, 1, rows[1][2]), rows[50], (50, 0, rows[51][2])]
    docs = spark.createDataFrame([(*r, 1, 1) for r in rows], ROWS).repartition(5)
    got = hard_negatives.hard_negatives(docs, F.col("vec_id") % 10 == 0, shard_rows=150).collect()
    assert len(got) == len(set(got))
    assert set(map(tuple, got)) == all_pairs(rows, 10, 5, 10, 30, 90) and got


def test_pages_keep_all_rows_and_bound_all_scores():
    rng = np.random.default_rng(1)
    vectors = rng.integers(-50, 50, (1000, 6)).astype(np.float32)
    pages = hard_negatives.tiles(vectors, np.arange(1000), 32)
    assert sorted(np.concatenate(pages)) == list(range(1000)) and max(map(len, pages)) == 32
    spans = [np.ptp(vectors[page], axis=0).mean() for page in pages]
    assert np.mean(spans) < 0.8 * np.ptp(vectors[:32], axis=0).mean()


def test_no_rows(spark):
    none = spark.createDataFrame([], ROWS)
    assert hard_negatives.hard_negatives(none, F.lit(True)).count() == 0
