"""Suffix arrays and the removal of shared strings, against plain Python."""

from __future__ import annotations

import random

import numpy as np
import pytest

from batchlake.llm import shared_strings
from batchlake.llm.suffix_arrays import common_prefixes, suffix_array


@pytest.mark.parametrize("seed", range(40))
def test_suffix_array_and_common_prefixes(seed):
    rng = random.Random(seed)
    letters = rng.choice([1, 2, 3, 9])
    parts = [[rng.randint(1, letters) for _ in range(rng.randint(0, 12))] for _ in range(rng.randint(1, 8))]
    text = np.array([c for part in parts + parts[:1] for c in [*part, 0]], np.uint16)
    ends = np.flatnonzero(text == 0)
    suffix = lambda k: text[k: ends[ends >= k][0]].tolist()
    want = sorted(range(len(text)), key=lambda k: [*suffix(k), k - len(text)])
    order = suffix_array(text)
    assert order.tolist() == want
    common = common_prefixes(text, order)
    for a, b in zip(want, want[1:]):
        x, y = suffix(a), suffix(b)
        n = next((n for n, (i, j) in enumerate(zip(x, y)) if i != j), min(len(x), len(y)))
        assert common[b] == n


def without_shared(rows, width):
    """Sizes and bytes left of each row, window by window."""
    first = {}
    texts = [(k, (t or "").encode()) for k, t in rows]
    for k, text in texts:
        for i in range(len(text) - width + 1):
            if k is not None:
                first[text[i: i + width]] = min(k, first.get(text[i: i + width], k))
    result = []
    for k, text in texts:
        drop = np.zeros(len(text) + 1, bool)
        for i in range(len(text) - width + 1):
            if k is not None and first[text[i: i + width]] < k:
                drop[i: i + width] = True
        runs = int((drop[:-1] & ~np.append(False, drop[:-2])).sum()) if len(text) else 0
        left = bytes(c for c, gone in zip(text, drop) if not gone)
        result.append((k, len(text), int(drop.sum()), runs, left))
    return result


def odd_rows(seed):
    """Made-up texts: shared passages, copies, one letter repeated, repeated and missing ids."""
    rng = random.Random(seed)
    prose = lambda n: "".join(rng.choice(["ab ", "é", "xyz", "q\n", "lorem "]) + str(rng.randrange(50)) for _ in range(n))
    shared = [prose(40) for _ in range(4)]
    texts = [None, "", "short", "a" * 300, "a" * 49, "a" * 120 + "b", "x" * 50, "x" * 50]
    for _ in range(50):
        text = prose(rng.randint(1, 60))
        for _ in range(rng.randint(0, 3)):
            passage, at = rng.choice(shared), rng.randrange(len(text))
            text = text[:at] + passage[rng.randrange(60):] + text[at:]
        texts.append(text)
    texts += [texts[9], texts[9], texts[20]]
    rng.shuffle(texts)
    rows = list(enumerate(texts))
    return [*rows, (5, texts[9]), (7, shared[0]), (None, shared[0]), (None, texts[9]), (-3, shared[1][10:90])]


@pytest.mark.parametrize(("width", "crowd"), [(50, 10_000), (50, 3), (12, 10_000)])
def test_remove_shared_strings(spark, width, crowd):
    rows = odd_rows(width)
    docs = spark.createDataFrame([(k, t, "x", 1, b"y") for k, t in rows],
                                 "doc_id long, text string, pick string, begin long, mark binary").repartition(3)
    got = [(r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept_text))
           for r in shared_strings.remove_shared_strings(docs, width, crowd).collect()]
    order = lambda row: (row[0] is None, row[0] or 0, *row[1:])
    want = without_shared(rows, width)
    assert sorted(got, key=order) == sorted(want, key=order) and any(w[3] > 1 for w in want)


def test_very_long_and_no_texts(spark):
    base = "".join(map(str, range(250_000)))
    docs = spark.createDataFrame([(1, base), (2, "new" + base[600_000:] + "end")], "doc_id long, text string")
    got = {r.doc_id: (r.n_removed, bytes(r.kept_text))
           for r in shared_strings.remove_shared_strings(docs).collect()}
    assert got == {1: (0, base.encode()), 2: (len(base) - 600_000, b"newend")}
    assert shared_strings.remove_shared_strings(docs.limit(0)).count() == 0
