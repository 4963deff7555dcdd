"""Removing repeated passages with a compacted de Bruijn graph over words.

A window of k words is an edge of the graph. Where every occurrence of an edge is
followed by the same next edge, and that one always comes after it, the two lie on one
nonbranching path. Such a path is one repeated passage, and only its first edge has to
be looked up among the documents.

Few edges repeat, so those that may are found first: each window picks one of its short
word groups by least hash. Equal windows pick equal groups, so a window can repeat only
if its group does.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from batchlake.llm.running import ordered_total
from batchlake.llm.storage import stored
from batchlake.llm.words import WordHasher, slices

GROUP = 6


def _over_neighbours(pick: np.ufunc, values: np.ndarray, span: int) -> np.ndarray:
    """``pick`` (least or greatest) of each ``span`` neighbouring values."""
    done = 1
    while done < span:
        step = min(done, span - done)
        values = pick(values[:-step], values[step:])
        done += step
    return values


def picked_groups(hashes: np.ndarray, width: int, hasher: WordHasher) -> tuple[np.ndarray, np.ndarray]:
    """Hash of the word group that each window picks, and of each place that is picked."""
    group = min(GROUP, width)
    if len(hashes) < width:
        return np.empty(0, np.uint64), np.empty(0, np.uint64)
    groups, span = hasher.windows(hashes, group), width - group + 1
    least = _over_neighbours(np.minimum, groups, span)
    edge = np.zeros(span - 1, np.uint64)
    highest = _over_neighbours(np.maximum, np.concatenate([edge, least, edge]), span)
    return least, groups[groups == highest]


def _groups(docs: DataFrame, width: int) -> DataFrame:
    """Per document: number and digest of its words, and the word groups picked, once a place."""
    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for part in slices(batches, 1000):
            words = [hasher.of((text.as_py() or b"").split()) for text in part.column(1)]
            found = [picked_groups(w, width, hasher)[1].view(np.int64) for w in words]
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.array([len(w) for w in words], pa.int64()),
                 pa.array([xxhash.xxh3_128_digest(w.tobytes()) for w in words], pa.binary()),
                 pa.array(found, pa.list_(pa.int64()))], ["doc_id", "n", "digest", "groups"])

    return docs.mapInArrow(pick, "doc_id long, n long, digest binary, groups array<long>")


def _edges(docs: DataFrame, width: int) -> DataFrame:
    """(edge, doc_id, start, place) of each window whose picked group is in the row's ``groups``."""
    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for batch in batches:
            for doc_id, begin, text, groups in zip(
                    *(c.to_pylist() for c in batch.columns[:2]), *batch.columns[2:], strict=True):
                hashes = hasher.of((text.as_py() or b"").split())
                wanted = groups.values.to_numpy().view(np.uint64)
                starts = np.flatnonzero(np.isin(picked_groups(hashes, width, hasher)[0], wanted))
                if len(starts):
                    edges = hasher.windows(hashes, width)[starts].view(np.int64)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(edges), pa.array(np.full(len(starts), doc_id)),
                         pa.array(starts.astype(np.int32)), pa.array(begin + starts)],
                        ["edge", "doc_id", "start", "place"])

    return (docs.select("doc_id", "begin", "text", "groups")
            .mapInArrow(emit, "edge long, doc_id long, start int, place long"))


def repeated_passages(edges: DataFrame) -> DataFrame:
    """Nonbranching paths of repeated edges: the first edge, its first place, and the length.

    ``place`` numbers the words of the whole corpus. Two edges that follow each other at
    their first places lie on one path if they occur equally often and checksums over
    their places agree, those of the second moved back by one word: then each occurrence
    of one goes on into the other. Paths are also cut at fixed places, to spread the work.
    """
    repeated = edges.groupBy("edge").agg(
        F.count("*").alias("copies"), F.min("place").alias("first"),
        F.bit_xor(F.xxhash64("place")).alias("here"),
        F.bit_xor(F.xxhash64(F.col("place") - 1)).alias("back")).filter("copies > 1")
    repeated = repeated.withColumn("stretch", F.shiftright("first", 16))
    along = Window.partitionBy("stretch").orderBy("first")
    follows = ((F.lag("first").over(along) == F.col("first") - 1)
               & (F.lag("copies").over(along) == F.col("copies"))
               & (F.lag("here").over(along) == F.col("back")))
    paths = repeated.withColumn("head", F.when(F.coalesce(follows, F.lit(False)), 0).otherwise(1))
    return (paths.withColumn("path", F.sum("head").over(along)).groupBy("stretch", "path")
            .agg(F.min("first").alias("first"), F.max(F.when(F.col("head") == 1, F.col("edge"))).alias("edge"),
                 F.count("*").alias("length"))
            .select("edge", "first", "length"))


def remove_repeats(docs: DataFrame, width: int = 20) -> DataFrame:
    """Remove words covered by a window of ``width`` words that also starts earlier.

    ``docs`` has doc_id and text. Earlier is a smaller doc_id, or an earlier start in the
    same document; all windows are judged on the input. Returns doc_id, n_words, n_removed
    and kept_text, the words left, joined by single blanks. Null text has no words. Texts
    shorter than a window and rows without doc_id stay whole. Rows that repeat a doc_id
    are one document whose words count once. Other columns are not read. Documents with
    the same words as an earlier one are removed whole and don't enter the graph.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text"))
    named = docs.filter("doc_id is not null")
    picked = stored(_groups(named, width).filter(F.col("n") >= width), "groups")
    originals = picked.groupBy("digest").agg(F.min("doc_id").alias("original"), F.count("*").alias("alike"))
    copies = stored(picked.select("doc_id", "n", "digest").join(originals.filter("alike > 1"), "digest")
                    .filter("doc_id <> original").select("doc_id", "n").distinct(), "copies")
    single = picked.join(copies.select("doc_id"), "doc_id", "left_anti")

    rows = single.select("doc_id", F.explode("groups").alias("group"))
    common = rows.groupBy("group").agg(F.count("*").alias("held")).filter("held > 1").select("group")
    hits = stored(rows.join(common, "group").groupBy("doc_id")
                  .agg(F.collect_set("group").alias("groups")), "hits")
    begins = ordered_total(picked.select("doc_id", "n").distinct(), "doc_id", "n", "begin").drop("n")
    # What is looked up grows with the corpus, so it is never broadcast.
    edges = stored(_edges(named.join(hits.join(begins, "doc_id").hint("merge"), "doc_id"), width), "edges")

    passages = stored(repeated_passages(edges), "passages")
    spans = (edges.join(passages, "edge").filter("place <> first").select(
        "doc_id", "start", (F.col("start") + F.col("length") + width - 1).cast("int").alias("end")))
    spans = spans.unionByName(copies.select("doc_id", F.lit(0).alias("start"), F.col("n").cast("int").alias("end")))
    spans = stored(spans.groupBy("doc_id").agg(F.collect_list("start").alias("starts"),
                                               F.collect_list("end").alias("ends")), "spans")
    return (docs.join(spans.hint("merge"), "doc_id", "left").select("doc_id", "text", "starts", "ends")
            .mapInArrow(_cut, "doc_id long, n_words long, n_removed long, kept_text binary"))


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for begin in range(0, batch.num_rows, 1000):
            part = batch.slice(begin, 1000)
            counts, texts = [], []
            for text, starts, ends in zip(*part.columns[1:], strict=True):
                words = (text.as_py() or b"").split()
                total = len(words)
                if starts.is_valid:
                    change = np.zeros(total + 1, np.int64)
                    np.add.at(change, starts.values.to_numpy(), 1)
                    np.add.at(change, ends.values.to_numpy(), -1)
                    kept = np.cumsum(change)[:-1] == 0
                    words = [words[k] for k in np.flatnonzero(kept)]
                counts.append((total, total - len(words)))
                texts.append(b" ".join(words))
            total, removed = zip(*counts, strict=True)
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.array(total, pa.int64()), pa.array(removed, pa.int64()),
                 pa.array(texts, pa.binary())], ["doc_id", "n_words", "n_removed", "kept_text"])
