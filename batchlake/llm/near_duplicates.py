"""Exact Jaccard similarity join of documents in the metric space of word shingles.

The Jaccard distance is a metric, and a link is a distance of at most a radius r.

1. Pivots of one shingle each. To such a pivot, a document is nearer than 1 only if
   it holds the shingle, so its nearest pivots are its own shingles, and a fixed
   order breaks the tie. Two linked documents miss at most a share r of each other's
   shingles, hence each enters the regions of its first pivots up to that share (its
   window), and linked documents meet in a region. Rare pivots come first in the
   order, so that a passage shared by many documents opens no region.
2. Regions that share documents are joined to cells. Unrelated documents lie in no
   cell, so only the texts of near duplicates are read again. Chains of documents that
   share a phrase or two can still join a good part of a large corpus to one cell. Cells
   too large for one task are therefore joined anew, only from pairs whose histograms
   don't already tell that they are too far apart.
3. In a cell, documents become pivots in turn. Distances to a pivot give links, and
   by the triangle inequality they also rule out pairs whose distances to the pivot
   differ by more than r. A cell too large for one task is first split round its
   most central document: what is linked to it is one component already, and only
   the rest is compared further, in blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchlake.llm.components import connected
from batchlake.llm.storage import stored
from batchlake.llm.words import WordHasher


def shingles(text: bytes | None, width: int, hasher: WordHasher) -> np.ndarray:
    """Sorted distinct hashes of the text's shingles, A-Z lower-cased."""
    words = (text or b"").lower().split()
    if not words:
        return np.empty(0, np.uint64)
    return np.unique(hasher.windows(hasher.of(words), min(width, len(words))))


def _least_common(n, percent: int):
    """Fewest shingles that a document of n shares with one it is linked to."""
    return -(-percent * n // 100)


def _sure(n):
    """Shingles that must be shared within the first ones that a document shows."""
    return -(-n // 10)


def _shown(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """Per row: size and digest of the shingle set, and its first shingles in hash order.

    Of any two linked documents, the first _sure(n) common shingles are among those.
    """
    def show(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                part = batch.slice(start, 1000)
                sets = [shingles(t.as_py(), width, hasher) for t in part.column(1)]
                first = [s[: len(s) - _least_common(len(s), percent) + _sure(len(s))] for s in sets]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array([len(s) for s in sets], pa.int64()),
                     pa.array([xxhash.xxh3_128_digest(s.tobytes()) for s in sets], pa.binary()),
                     pa.array([s.view(np.int64) for s in first], pa.list_(pa.int64()))],
                    ["doc_id", "n", "digest", "first"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).mapInArrow(
        show, "doc_id long, n long, digest binary, first array<long>")


def _regions(shown: DataFrame, percent: int) -> DataFrame:
    """(pivot, doc_id, shared) for documents whose window holds a pivot that others hold too.

    ``shared`` is the part of the shown shingles that others show as well.
    """
    rows = shown.select("doc_id", "n", F.explode("first").alias("pivot"))
    held = rows.groupBy("pivot").agg(F.count("*").alias("held")).filter("held > 1")
    least = F.ceil(F.ceil(F.col("n") * percent / 100) / 10)
    total = F.col("n") - F.ceil(F.col("n") * percent / 100) + F.ceil(F.col("n") / 10)
    return (rows.join(held, "pivot").groupBy("doc_id", "n")
            .agg(F.sort_array(F.collect_list(F.struct("held", "pivot"))).alias("pivots"))
            .withColumn("spare", F.size("pivots") - least + 1).filter("spare > 0")
            .select("doc_id", (F.size("pivots") / total).alias("shared"),
                    F.explode(F.slice("pivots", 1, F.col("spare").cast("int"))).alias("p"))
            .select("p.pivot", "doc_id", "shared"))


def _histogram(shingle_set: np.ndarray) -> bytes:
    """How many of the set's shingles fall in each of 128 bins, 255 at most.

    Differences of two sets' bins add up to no more than the shingles that only one of them has.
    """
    return np.bincount(shingle_set & np.uint64(127), minlength=128).clip(max=255).astype(np.uint8).tobytes()


def near_in_region(size: np.ndarray, bins: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (child, parent) that join all sets whose sizes and histograms allow a link."""
    order = np.argsort(size, kind="stable")
    size, bins = size[order], bins[order].astype(np.int16)
    low = np.searchsorted(100 * size, percent * size)
    high = np.searchsorted(percent * size, 100 * size, side="right")
    unseen = np.ones(len(size), bool)
    children, parents = [], []
    for seed in range(len(size)):
        waiting = [seed] if unseen[seed] else []
        unseen[seed] = False
        while waiting:
            at = waiting.pop()
            near = low[at] + np.flatnonzero(unseen[low[at]: high[at]])
            apart = np.abs(bins[near] - bins[at]).sum(axis=1, dtype=np.int64)
            near = near[(100 + percent) * apart <= (100 - percent) * (size[near] + size[at])]
            unseen[near] = False
            waiting.extend(near.tolist())
            children.append(near)
            parents.append(np.full(len(near), at))
    return order[np.concatenate(children)], order[np.concatenate(parents)]


def _narrowed(members: DataFrame, regions: DataFrame, width: int, percent: int) -> DataFrame:
    """The members in smaller cells, joined from pairs that meet in a region and may be linked.

    Members that can't be linked to any other are left out.
    """
    def draw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for batch in batches:
            bins = [_histogram(shingles(t.as_py(), width, hasher)) for t in batch.column(2)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:2], pa.array(bins, pa.binary())], ["doc_id", "n", "bins"])

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        region, rows = None, []

        def pairs() -> pa.RecordBatch:
            ids, size, bins = zip(*rows, strict=True)
            names = np.array(ids)
            child, parent = near_in_region(
                np.array(size), np.frombuffer(b"".join(bins), np.uint8).reshape(-1, 128), percent)
            return pa.RecordBatch.from_arrays([pa.array(names[child]), pa.array(names[parent])], ["a", "b"])

        for batch in batches:
            for pivot, *row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if pivot != region:
                    if len(rows) > 1:
                        yield pairs()
                    region, rows = pivot, []
                rows.append(row)
        if len(rows) > 1:
            yield pairs()

    drawn = stored(members.select("doc_id", "n", "text").mapInArrow(
        draw, "doc_id long, n long, bins binary"), "histograms")
    met = (regions.select("pivot", "doc_id").join(drawn.hint("merge"), "doc_id")
           .select("pivot", "doc_id", "n", "bins").repartition("pivot").sortWithinPartitions("pivot")
           .mapInArrow(meet, "a long, b long"))
    return _in_cells(connected(met)).join(members.drop("cell"), "doc_id").select(*members.columns)


def link_sets(sets: list[np.ndarray], core: np.ndarray, crossing: bool, percent: int) -> np.ndarray:
    """Label of each set: equal for sets joined by links.

    Sets marked ``core`` are known to be one component and aren't compared with each
    other. With ``crossing``, only pairs of a core set and another one are compared.
    Each pivot is compared with the sets that could still join its component and that
    the triangle inequality, over the first pivots' distances, doesn't rule out.
    """
    count = len(sets)
    size = np.array([len(s) for s in sets])
    ends = np.cumsum(size)
    _, flat, held = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    starts = ends - size
    central = np.add.reduceat(held[flat], starts) / size
    label = np.arange(count)
    if core.any():
        label[core] = np.flatnonzero(core)[0]
    open_ = np.ones(count, bool)
    distances, radius = [], 1 - percent / 100 + 1e-9
    marked = np.zeros(len(held), bool)
    pivot = int(np.where(core, -1.0, central).argmax()) if core.any() else int(central.argmax())
    while True:
        near = open_ & (label != label[pivot])
        near &= (100 * size >= percent * size[pivot]) & (percent * size <= 100 * size[pivot])
        if crossing:
            near &= core != core[pivot]
        for known in distances:
            near &= np.abs(known - known[pivot]) <= radius
        own = flat[starts[pivot]: ends[pivot]]
        marked[own] = True
        if len(distances) < 8 and count > 50:
            totals = np.concatenate([[0], np.cumsum(marked[flat])])
            common = totals[ends] - totals[starts]
            distances.append(1 - common / (size + size[pivot] - common))
            near, common = np.flatnonzero(near), common[near]
        else:
            near = np.flatnonzero(near)
            common = np.array([np.count_nonzero(marked[flat[starts[k]: ends[k]]]) for k in near],
                              np.int64)
        marked[own] = False
        linked = near[100 * common >= percent * (size[near] + size[pivot] - common)]
        if len(linked):
            label[np.isin(label, label[linked])] = label[pivot]
        open_[pivot] = False
        left = np.flatnonzero(open_ & ~core) if core.any() else np.flatnonzero(open_)
        if not len(left) or (label[open_] == label[left[0]]).all():
            return label
        parts, sizes = np.unique(label[left], return_counts=True)
        inside = left[label[left] == parts[sizes.argmin()]]
        pivot = int(inside[central[inside].argmax()])


def _linked(cells: DataFrame, width: int, percent: int) -> DataFrame:
    """Edges (a, b) that join the linked documents of each cell.

    ``cells`` has cell, doc_id, core, crossing and text; a cell fits in one task.
    """
    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        cell, ids, core, sets, cross = None, [], [], [], False

        def edges() -> pa.RecordBatch:
            label = link_sets(sets, np.array(core), cross, percent)
            names = np.array(ids)
            order = np.lexsort((names, label))
            head = np.concatenate([[True], label[order][1:] != label[order][:-1]])
            root = names[order][head][np.cumsum(head) - 1]
            return pa.RecordBatch.from_arrays(
                [pa.array(names[order][~head]), pa.array(root[~head])], ["a", "b"])

        for batch in batches:
            for key, doc_id, is_core, crossing, text in zip(
                    *(c.to_pylist() for c in batch.columns[:4]), batch.column(4), strict=True):
                if key != cell:
                    if len(ids) > 1:
                        yield edges()
                    cell, ids, core, sets, cross = key, [], [], [], crossing
                ids.append(doc_id)
                core.append(is_core)
                sets.append(shingles(text.as_py(), width, hasher))
        if len(ids) > 1:
            yield edges()

    return (cells.select("cell", "doc_id", "core", "crossing", "text").repartition("cell")
            .sortWithinPartitions("cell").mapInArrow(link, "a long, b long"))


def _from_pivot(members: DataFrame, width: int, percent: int) -> DataFrame:
    """Add ``zone``: 0 linked to the cell's pivot, 1 near enough to touch those, 2 farther."""
    names = ["cell", "doc_id", "n", "shared", "text", "pivot_id"]

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, pivots = WordHasher(), {}
        for batch in batches:
            zones = []
            for text, pivot_id, pivot_text in zip(*batch.columns[4:7], strict=True):
                key = pivot_id.as_py()
                if key not in pivots:
                    pivots = {key: shingles(pivot_text.as_py(), width, hasher)}
                own, pivot = shingles(text.as_py(), width, hasher), pivots[key]
                common = len(np.intersect1d(own, pivot, assume_unique=True))
                union = len(own) + len(pivot) - common
                zones.append(0 if 100 * common >= percent * union
                             else 1 if 100 * common >= (2 * percent - 100) * union else 2)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:6], pa.array(zones, pa.int32())], [*names, "zone"])

    central = members.groupBy("cell").agg(
        F.max(F.struct("shared", (-F.col("doc_id")).alias("id"))).alias("c"))
    pivots = (members.select("cell", "doc_id", F.col("text").alias("pivot_text"))
              .join(central.select("cell", (-F.col("c.id")).alias("doc_id")), ["cell", "doc_id"])
              .withColumnRenamed("doc_id", "pivot_id"))
    schema = members.select("cell", "doc_id", "n", "shared", "text").schema
    return (members.join(pivots, "cell").select(*names, "pivot_text")
            .mapInArrow(measure, schema.add("pivot_id", "long").add("zone", "integer")))


def _split(members: DataFrame, width: int, percent: int, limit: int):
    """One round for cells too large for a task: edges, cells to compare, and what is left."""
    zoned = stored(_from_pivot(members, width, percent), "zones")
    edges = zoned.filter("zone = 0 and doc_id <> pivot_id").select(
        F.col("doc_id").alias("a"), F.col("pivot_id").alias("b"))
    blocks = zoned.groupBy("cell").agg(
        F.ceil(F.sum(F.when(F.col("zone") == 0, F.col("n"))) / limit).cast("int").alias("inner"),
        F.ceil(F.sum(F.when(F.col("zone") == 1, F.col("n"))) / limit).cast("int").alias("outer"))
    dealt = zoned.filter("zone < 2").join(blocks.filter("outer > 0"), "cell")
    own = lambda n: F.pmod(F.xxhash64("doc_id"), F.col(n)).cast("int")
    each = lambda n: F.sequence(F.lit(0), F.col(n) - 1)
    core = F.col("zone") == 0
    dealt = (dealt.withColumn("i", F.explode(F.when(core, F.array(own("inner"))).otherwise(each("inner"))))
             .withColumn("j", F.explode(F.when(core, each("outer")).otherwise(F.array(own("outer"))))))
    cells = dealt.select(F.concat_ws("/", "cell", "pivot_id", "i", "j").alias("cell"), "doc_id",
                         core.alias("core"), F.lit(True).alias("crossing"), "text")
    return edges, cells, zoned.filter("zone > 0").select("cell", "doc_id", "n", "shared", "text")


def _all_pairs_of_blocks(members: DataFrame, limit: int) -> DataFrame:
    """Cells that together hold every pair of each large cell, two blocks at a time."""
    blocks = members.groupBy("cell").agg(F.ceil(F.sum("n") / limit).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int")
    return (members.join(blocks, "cell").withColumn("own", own)
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
            .select(F.concat_ws("/", "cell", F.lit("all"), F.least("own", "other"),
                                F.greatest("own", "other")).alias("cell"),
                    "doc_id", F.lit(False).alias("core"), F.lit(False).alias("crossing"), "text"))


def _in_cells(joined: DataFrame) -> DataFrame:
    """(doc_id, cell) for every document of the components in ``joined`` (node, root)."""
    cell = F.col("root").cast("string").alias("cell")
    return joined.select(F.col("node").alias("doc_id"), cell).unionByName(
        joined.select(F.col("root").alias("doc_id"), cell).distinct())


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80,
                    cell_shingles: int = 1_000_000, rounds: int = 6) -> DataFrame:
    """Components of documents linked by a Jaccard similarity of at least ``percent`` / 100.

    ``docs`` has doc_id and text. A document's set is its distinct ``width``-word
    shingles, A-Z lower-cased; a shorter text counts as one shingle. Returns one row per
    row of ``docs``: doc_id, n_shingles and component_id, the smallest doc_id reachable
    by links. The join is exact; no document or link is left out. Null and blank texts
    have no shingles and no links, a row without doc_id has no links, and rows that
    repeat a doc_id count as one document. Other columns are not read. ``percent`` must
    be over 50. Cells of more than ``cell_shingles`` are joined anew from nearer pairs; those
    still as large are split, for ``rounds`` rounds by pivot and then by blocks.
    """
    shown = stored(_shown(docs, width, percent), "shown")
    regions = stored(_regions(shown.filter("doc_id is not null"), percent), "regions")
    heads = regions.groupBy("pivot").agg(F.min("doc_id").alias("b"))
    meets = regions.join(heads, "pivot").select(F.col("doc_id").alias("a"), "b")
    cells = _in_cells(connected(meets))

    members = cells.join(regions.select("doc_id", "shared").distinct(), "doc_id").join(
        shown.select("doc_id", "n", "digest").distinct(), "doc_id")
    members = stored(members, "members")
    twins = members.groupBy("digest").agg(F.min("doc_id").alias("b"))
    edges = members.join(twins, "digest").filter("doc_id <> b").select(
        F.col("doc_id").alias("a"), "b")
    single = members.join(twins, (members.digest == twins.digest) & (F.col("doc_id") == F.col("b")),
                          "left_semi").drop("digest")
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text"))
    # The members grow with the corpus, so they are never broadcast.
    left = stored(texts.join(single.hint("merge"), "doc_id").select("cell", "doc_id", "n", "shared", "text"), "cells")

    for turn in range(-1, rounds + 1):
        weights = left.groupBy("cell").agg(F.sum("n").alias("weight"), F.count("*").alias("rows"))
        weights = stored(weights.filter("rows > 1"), "weights")
        whole = left.join(weights.filter(F.col("weight") <= cell_shingles), "cell", "left_semi")
        edges = edges.unionByName(_linked(
            whole.withColumns({"core": F.lit(False), "crossing": F.lit(False)}), width, percent))
        large = weights.filter(F.col("weight") > cell_shingles)
        if large.isEmpty():
            break
        left = left.join(large, "cell", "left_semi")
        if turn < 0:
            left = stored(_narrowed(left, regions, width, percent), "narrowed")
            continue
        if turn == rounds:
            edges = edges.unionByName(_linked(
                _all_pairs_of_blocks(left, cell_shingles), width, percent))
            break
        near, crossing, left = _split(left, width, percent, cell_shingles)
        edges = edges.unionByName(near).unionByName(_linked(crossing, width, percent))

    roots = connected(edges)
    return shown.join(roots, shown.doc_id == roots.node, "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("root", "doc_id").alias("component_id"))
