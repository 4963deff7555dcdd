"""Document quality by boosted trees over document statistics.

The trees are trained here from labelled documents and flattened into node arrays,
so a batch of documents is scored by a few array look-ups per tree.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from batchlake.llm.words import WordHasher

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
# Statistic and direction: -1 if more of it may never raise the quality, 0 if free.
FEATURES = {"log_words": 0, "word_length": 0, "symbols_per_word": -1, "repeated_lines": -1,
            "repeated_words": -1, "capitals": 0, "marks_per_word": 0, "distinct_words": 0,
            "letters": 0}
_SYMBOLS = np.frombuffer(b"#*$%&|<>", np.uint8)
_MARKS = np.frombuffer(b".,;:!?", np.uint8)


def statistics(texts: list[bytes | None], hasher: WordHasher) -> tuple[np.ndarray, np.ndarray]:
    """The counts and the features of each text, one row per text.

    ``n_repeat_words`` counts the words inside 5-word windows that occur twice or
    more in the text, the first occurrence included.
    """
    counts = np.zeros((len(texts), len(COUNTS)), np.int64)
    features = np.zeros((len(texts), len(FEATURES)))
    for i, text in enumerate(texts):
        words = (text or b"").split()
        if not words:
            continue
        n = len(words)
        byte = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
        blanks = byte[9:14].sum() + byte[32]
        chars = len(text) - byte[128:192].sum()
        symbols = byte[_SYMBOLS].sum()
        lines = [line for line in text.split(b"\n") if line.strip()]
        repeated_lines = len(lines) - len(set(lines))
        repeated = 0
        windows = hasher.windows(hasher.of(words), 5)
        if len(windows) > 1:
            order = np.argsort(windows)
            same = windows[order[1:]] == windows[order[:-1]]
            if same.any():
                covered = np.zeros(n, bool)
                starts = np.union1d(order[1:][same], order[:-1][same])
                for step in range(5):
                    covered[starts + step] = True
                repeated = int(covered.sum())
        counts[i] = n, chars - blanks, symbols, repeated_lines, repeated
        capitals, small = byte[65:91].sum(), byte[97:123].sum()
        features[i] = (np.log(n), (chars - blanks) / n, symbols / n, repeated_lines / len(lines),
                       repeated / n, capitals / (capitals + small + 1), byte[_MARKS].sum() / n,
                       len(set(words)) / n,
                       (capitals + small + byte[192:].sum()) / max(1, chars - blanks))
    return counts, features


@dataclass
class Trees:
    """Trees of equal depth as node arrays; node k's children are 2k+1 and 2k+2."""

    base: float
    feature: np.ndarray
    threshold: np.ndarray
    value: np.ndarray
    depth: int

    def score(self, features: np.ndarray) -> np.ndarray:
        """Probability of good quality for each row of features."""
        total = np.full(len(features), self.base)
        rows = np.arange(len(features))
        for feature, threshold, value in zip(self.feature, self.threshold, self.value, strict=True):
            node = np.zeros(len(features), np.int64)
            for _ in range(self.depth):
                node = 2 * node + 1 + (features[rows, feature[node]] > threshold[node])
            total += value[node]
        return 1 / (1 + np.exp(-total))


def fit_trees(features: np.ndarray, good: np.ndarray, directions: list[int], trees: int = 60,
              depth: int = 3, rate: float = 0.2, bins: int = 32, smooth: float = 5.0) -> Trees:
    """Boost trees on the logistic loss, holding each feature to its direction.

    A split on a constrained feature is allowed only if its leaf values run in that
    direction, and the middle between them then bounds everything below the split.
    With one class only (or no rows) the result is a constant.
    """
    n, width = features.shape
    inner, nodes = 2**depth - 1, 2 ** (depth + 1) - 1
    share = (good.sum() + 1) / (n + 2)
    model = Trees(float(np.log(share / (1 - share))), np.zeros((trees, inner), np.int64),
                  np.full((trees, inner), np.inf), np.zeros((trees, nodes)), depth)
    if n == 0 or good.min() == good.max():
        return model
    edges = [np.unique(np.quantile(features[:, f], np.linspace(0, 1, bins + 1)[1:-1]))
             for f in range(width)]
    binned = np.stack([np.searchsorted(e, features[:, f]) for f, e in enumerate(edges)])
    total = np.full(n, model.base)
    for t in range(trees):
        chance = 1 / (1 + np.exp(-total))
        slope, curve = good - chance, chance * (1 - chance)
        at = np.zeros(n, np.int64)
        low, high = np.full(nodes, -np.inf), np.full(nodes, np.inf)
        for node in range(nodes):
            inside = np.flatnonzero(at == node)
            g, h = slope[inside], curve[inside]
            model.value[t, node] = rate * np.clip(g.sum() / (h.sum() + smooth), low[node], high[node])
            if node >= inner:
                continue
            best = (1e-6, 0, 0, 0.0, 0.0)
            for f in range(width):
                size = len(edges[f]) + 1
                left_g = np.cumsum(np.bincount(binned[f, inside], g, size))[:-1]
                left_h = np.cumsum(np.bincount(binned[f, inside], h, size))[:-1]
                right_g, right_h = g.sum() - left_g, h.sum() - left_h
                left = np.clip(left_g / (left_h + smooth), low[node], high[node])
                right = np.clip(right_g / (right_h + smooth), low[node], high[node])
                gain = (left * left_g - left**2 * (left_h + smooth) / 2
                        + right * right_g - right**2 * (right_h + smooth) / 2)
                gain -= g.sum() ** 2 / (h.sum() + smooth) / 2
                gain[directions[f] * (right - left) < 0] = -1
                if len(gain) and gain.max() > best[0]:
                    k = int(gain.argmax())
                    best = (gain[k], f, k, left[k], right[k])
            gain, f, k, left, right = best
            children = 2 * node + 1, 2 * node + 2
            low[list(children)], high[list(children)] = low[node], high[node]
            if gain <= 1e-6:
                at[inside] = children[0]
                continue
            model.feature[t, node], model.threshold[t, node] = f, edges[f][k]
            at[inside] = np.where(binned[f, inside] > k, children[1], children[0])
            if directions[f]:
                middle = (left + right) / 2
                upper, lower = children if directions[f] < 0 else children[::-1]
                low[upper] = high[lower] = middle
        total += model.value[t, at]
    return model


def _described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    hasher = WordHasher()
    for batch in batches:
        for start in range(0, batch.num_rows, 500):
            part = batch.slice(start, 500)
            _, features = statistics(part.column(1).to_pylist(), hasher)
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.array(list(features), pa.list_(pa.float64()))],
                ["quality", "features"])


def train_quality(docs: DataFrame, labels: DataFrame, max_rows: int = 20_000) -> Trees:
    """Trees learned from at most ``max_rows`` labelled documents, picked by a hash of the id.

    ``labels`` has doc_id and quality (1 good, 0 bad); rows with a null are left out.
    """
    sample = (labels.select("doc_id", F.col("quality").cast("int").alias("quality")).dropna()
              .orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(max_rows))
    rows = (docs.select("doc_id", F.col("text").cast("binary").alias("text"))
            .join(F.broadcast(sample), "doc_id").select("quality", "text")
            .mapInArrow(_described, "quality int, features array<double>").toPandas())
    features = np.array(rows.features.tolist()).reshape(len(rows), len(FEATURES))
    order = np.lexsort([*features.T, rows.quality])
    return fit_trees(features[order], rows.quality.to_numpy(float)[order], list(FEATURES.values()))


def _fails_base_rules(counts: np.ndarray) -> np.ndarray:
    return (counts[:, 0] < 10) | (100 * counts[:, 4] > 20 * counts[:, 0])


def is_good(text: Column, model: Trees, least: float = 0.5) -> Column:
    """The verdict of ``judge_quality`` as a condition, so that only it comes back from Python."""
    def judge(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        hasher = WordHasher()
        for texts in batches:
            counts, features = statistics(texts.tolist(), hasher)
            yield pd.Series(~_fails_base_rules(counts) & (model.score(features) >= least))

    return F.pandas_udf(judge, "boolean")(text.cast("binary"))


def judge_quality(docs: DataFrame, model: Trees, least: float = 0.5,
                  columns: list[str] | None = None) -> DataFrame:
    """Every row of ``docs`` with its counts, the score and the verdict added.

    Of the columns of ``docs``, only ``columns`` are returned (all by default).

    A document fails the base rules with fewer than 10 words, or with more than a
    fifth of its words inside repeated 5-word windows; it is kept if it passes them
    and scores at least ``least``. Null and blank texts have no words and fail.
    Columns of ``docs`` that carry the name of an added one are replaced.
    """
    added = [*COUNTS, "base_failed", "score", "kept"]
    names = [c for c in (docs.columns if columns is None else columns) if c not in added]
    docs = docs.select(*names, F.col("text").cast("binary").alias("_judged_text"))
    types = "n_words long, word_chars long, n_symbols long, n_dup_lines long, " \
            "n_repeat_words long, base_failed boolean, score double, kept boolean"

    def judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                counts, features = statistics(part.columns[-1].to_pylist(), hasher)
                score = model.score(features)
                failed = _fails_base_rules(counts)
                yield pa.RecordBatch.from_arrays(
                    [*part.columns[:-1], *map(pa.array, counts.T.copy()), pa.array(failed),
                     pa.array(score), pa.array(~failed & (score >= least))], [*names, *added])

    schema = docs.drop("_judged_text").schema
    for field in types.split(", "):
        schema = schema.add(*field.split(" "))
    return docs.mapInArrow(judged, schema)
