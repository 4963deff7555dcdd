"""Language identification by hyperdimensional letter profiles.

Every letter has a fixed random vector of +1 and -1. A letter's place in an n-gram
permutes (rolls) its vector, and multiplying the vectors binds them into the n-gram's
vector. Adding those up bundles a text into one vector, and adding up the texts of a
language gives its prototype. A text belongs to the prototype with the largest cosine.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

UNKNOWN = "und"


class Profiler:
    """Unit vectors of texts; a text without letters has a zero vector."""

    def __init__(self, dimensions: int = 512, width: int = 3):
        self.dimensions, self.width = dimensions, width
        self.letters: dict[int, np.ndarray] = {}
        self.is_letter = np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)

    def _letter(self, code: int) -> np.ndarray:
        if code not in self.letters:
            bits = np.random.default_rng(code).integers(0, 2, self.dimensions, np.int8)
            self.letters[code] = 2 * bits - 1
        return self.letters[code]

    def _grams(self, text: str) -> np.ndarray:
        """Keys of the n-grams of letters; other characters count as one gap between words."""
        codes = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "replace"), np.uint32)
        codes = np.where(self.is_letter[codes], codes, 0).astype(np.int64)
        codes = codes[np.concatenate([[True], (codes[1:] != 0) | (codes[:-1] != 0)])]
        if len(codes) < self.width:
            return np.empty(0, np.int64)
        keys = np.zeros(len(codes) - self.width + 1, np.int64)
        for place in range(self.width):
            keys = keys << 21 | codes[place: place + len(keys)]
        return keys

    def vectors(self, texts: list[str | None]) -> np.ndarray:
        grams = [self._grams(text or "") for text in texts]
        owner = np.repeat(np.arange(len(texts)), [len(g) for g in grams])
        keys, place = np.unique(np.concatenate([*grams, np.empty(0, np.int64)]), return_inverse=True)
        bound = np.ones((len(keys), self.dimensions), np.int8)
        for step in range(self.width):
            codes, which = np.unique(keys >> 21 * step & 0x1FFFFF, return_inverse=True)
            rolled = [np.roll(self._letter(int(c)), step) for c in codes]
            if rolled:
                bound *= np.array(rolled)[which]
        counts = np.bincount(owner * len(keys) + place, minlength=len(texts) * len(keys))
        sums = counts.reshape(len(texts), -1).astype(np.float32) @ bound.astype(np.float32)
        return sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-9)


@dataclass
class Prototypes:
    languages: list[str]
    vectors: np.ndarray


def train_prototypes(docs: DataFrame, usable, max_rows: int = 20_000, dimensions: int = 512) -> Prototypes:
    """One prototype per value of ``lang``, from at most ``max_rows`` documents.

    Learns only from rows of ``docs`` (doc_id, lang, text) where the condition ``usable``
    holds and lang is known, picked by a hash of the id.
    """
    sample = (docs.filter(usable).select("doc_id", "lang").dropna()
              .orderBy(F.xxhash64("doc_id"), "doc_id", "lang").limit(max_rows))

    def bundle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        profiler = Profiler(dimensions)
        for batch in batches:
            for start in range(0, batch.num_rows, 128):
                part = batch.slice(start, 128)
                langs = np.array(part.column(0).to_pylist())
                vectors = profiler.vectors(part.column(1).to_pylist())
                names = sorted(set(langs))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(names), pa.array([vectors[langs == x].sum(axis=0) for x in names],
                                               pa.list_(pa.float32()))], ["lang", "vector"])

    sums = (docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("lang", "text")
            .mapInArrow(bundle, "lang string, vector array<float>").toPandas())
    languages = sorted(set(sums.lang))
    vectors = np.array([np.sum(sums.vector[sums.lang == x].tolist(), axis=0) for x in languages])
    vectors = vectors.reshape(len(languages), dimensions)
    return Prototypes(languages, vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9))


def identify_language(docs: DataFrame, prototypes: Prototypes) -> DataFrame:
    """Predicted language and cosine for each row of ``docs`` (doc_id, text).

    Returns doc_id, lang_pred and score (the cosine, 0 if negative). Null texts and texts
    without letters get "und" and 0, and so does everything if nothing was learned. Ties
    go to the first language by name. Other columns are not read.
    """
    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        profiler = Profiler(prototypes.vectors.shape[1])
        names = np.array([*prototypes.languages, UNKNOWN], object)
        for batch in batches:
            for start in range(0, batch.num_rows, 128):
                part = batch.slice(start, 128)
                vectors = profiler.vectors(part.column(1).to_pylist())
                near = np.hstack([vectors @ prototypes.vectors.T, np.full((len(vectors), 1), -2.0)])
                best = np.where(np.any(vectors, axis=1), near.argmax(axis=1), len(names) - 1)
                score = near[np.arange(len(best)), best]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(names[best], pa.string()),
                     pa.array(np.clip(score, 0, 1).astype(float))], ["doc_id", "lang_pred", "score"])

    schema = docs.select("doc_id").schema.add("lang_pred", "string").add("score", "double")
    return docs.select("doc_id", "text").mapInArrow(predict, schema)
