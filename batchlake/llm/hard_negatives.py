"""Mining hard negatives with sort-tile-recursive R-trees.

The vectors are dealt into shards by label and first coordinate, and each shard is tiled
coordinate by coordinate into pages. A page's bounding box gives, coordinate by coordinate,
the interval that inner products with an anchor can lie in. Pages are searched best bound
first, and those outside the wanted scores or strictly below the k-th best are skipped.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from batchlake.llm.storage import stored

# Larger components would give scores that floating-point numbers don't hold exactly.
LARGEST = 1 << 21
_ROW = "vec_id long, label long, vector array<float>"
_FOUND = "anchor_id long, positive_id long, positive_score long, vec_id long, score long"


def _matrix(column: pa.ListArray, width: int) -> np.ndarray:
    """Vectors as rows; shorter ones end in zeros."""
    sizes = np.diff(column.offsets.to_numpy())
    matrix = np.zeros((len(sizes), width), np.float32)
    matrix[np.arange(width) < sizes[:, None]] = column.flatten().to_numpy()
    return matrix


def tiles(vectors: np.ndarray, rows: np.ndarray, size: int, axis: int = 0, axes: int | None = None) -> list[np.ndarray]:
    """``rows`` in pages of at most ``size``: sorted by one coordinate, cut into slabs, and so on."""
    pages = -(-len(rows) // size)
    if pages <= 1 or axis == vectors.shape[1]:
        return [rows[k: k + size] for k in range(0, len(rows), size)]
    axes = axes or min(vectors.shape[1], pages.bit_length())
    slabs = int(np.ceil(pages ** (1 / axes)))
    rows = rows[np.argsort(vectors[rows, axis], kind="stable")]
    step = size * -(-pages // slabs)
    return [page for k in range(0, len(rows), step)
            for page in tiles(vectors, rows[k: k + step], size, axis + 1, max(axes - 1, 1))]


class Shard:
    """The pages of one shard with their bounding boxes, of which the label is one more side."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, pages: np.ndarray):
        self.ids, self.labels, self.vectors = ids, labels, vectors
        self.starts = np.flatnonzero(np.append(True, pages[1:] != pages[:-1]))
        self.sizes = np.diff(self.starts, append=len(ids))
        self.low, self.high = (f.reduceat(vectors, self.starts) for f in (np.minimum, np.maximum))
        self.labels_from, self.labels_to = (f.reduceat(labels, self.starts) for f in (np.minimum, np.maximum))

    def search(self, ids: np.ndarray, labels: np.ndarray, anchors: np.ndarray, low: np.ndarray,
               high: np.ndarray, same_label: bool, k: int) -> tuple[np.ndarray, ...]:
        """The ``k`` best rows of each anchor in each of its score windows, ties by smaller id.

        ``low`` and ``high`` have a row per anchor and a column per window. Returns anchor,
        window, row and score of each hit.
        """
        largest = float(np.abs(anchors).max()) * float(np.abs(self.vectors).max()) * anchors.shape[1]
        exact = np.float32 if largest < 1 << 24 else np.float64
        anchors = anchors.astype(exact)
        up, down = np.maximum(anchors, 0), np.minimum(anchors, 0)
        above = up @ self.high.T + down @ self.low.T
        below = up @ self.low.T + down @ self.high.T
        if same_label:
            possible = (labels[:, None] >= self.labels_from) & (labels[:, None] <= self.labels_to)
        else:
            possible = (labels[:, None] != self.labels_from) | (labels[:, None] != self.labels_to)
        floor = np.where(low <= high, low, np.inf)
        queue = np.argsort(-np.where(possible, above, -np.inf).max(axis=0), kind="stable")
        who, row, score = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, exact)
        hits = np.empty((0, low.shape[1]), bool)
        done, take = 0, 4
        while done < len(queue):
            pages = queue[done: done + take]
            done, take = done + take, 2 * take
            near = (possible[:, pages] & (above[:, pages] >= floor.min(axis=1)[:, None])
                    & (below[:, pages] <= high.max(axis=1)[:, None]))
            asking, pages = np.flatnonzero(near.any(axis=1)), pages[near.any(axis=0)]
            if not len(pages):
                continue
            sizes = self.sizes[pages]
            rows = np.arange(sizes.sum()) + np.repeat(self.starts[pages] - np.cumsum(sizes) + sizes, sizes)
            scores = anchors[asking] @ self.vectors[rows].astype(exact).T
            wanted = (scores >= floor[asking].min(axis=1)[:, None]) & (scores <= high[asking].max(axis=1)[:, None])
            wanted &= (self.labels[rows] == labels[asking, None]) == same_label
            a, r = np.nonzero(wanted)
            who, row, score = (np.concatenate(x) for x in (
                (who, asking[a]), (row, rows[r]), (score, scores[a, r])))
            other = self.ids[row] != ids[who]
            order = np.lexsort((self.ids[row], -score, who))
            order = order[other[order]]
            who, row, score = who[order], row[order], score[order]
            hits = np.zeros((len(who), low.shape[1]), bool)
            for w in range(low.shape[1]):
                inside = np.flatnonzero((score >= floor[who, w]) & (score <= high[who, w]))
                rank = np.arange(len(inside)) - np.searchsorted(who[inside], who[inside])
                hits[inside[rank < k], w] = True
                last = inside[rank == k - 1]
                floor[who[last], w] = score[last]
            kept = hits.any(axis=1)
            who, row, score, hits = who[kept], row[kept], score[kept], hits[kept]
        at, window = np.nonzero(hits)
        return who[at], window, row[at], score[at]


def _usable(rows: DataFrame, scale: float) -> DataFrame:
    """Rows that take part, once per vec_id, with whole-numbered components."""
    fine = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(scale * x.cast("double")) < LARGEST))
    whole = F.transform("embedding", lambda x: F.floor(scale * x.cast("double")).cast("float"))
    return (rows.filter(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & fine)
            .select(F.col("vec_id").cast("long"), 
                    F.struct(F.col("label").cast("long").alias("label"), whole.alias("vector")).alias("row"))
            .groupBy("vec_id").agg(F.min("row").alias("row")).select("vec_id", "row.*"))


def pack_shards(rows: DataFrame, shards: int, page_rows: int = 64) -> DataFrame:
    """``rows`` (vec_id, label, vector) with their ``shard`` and their ``page`` in it."""
    def tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = [pa.Table.from_batches([b]) for b in batches if b.num_rows]
        if not tables:
            return
        table = pa.concat_tables(tables).combine_chunks()
        column = table["vector"].chunk(0)
        vectors = _matrix(column, int(np.diff(column.offsets.to_numpy()).max()))
        labels = table["label"].to_numpy()
        order = np.argsort(labels, kind="stable")
        begins, cuts = np.flatnonzero(np.diff(labels[order])) + 1, [0]
        for begin in begins.tolist():               # labels with few rows share pages
            if begin - cuts[-1] >= page_rows:
                cuts.append(begin)
        pages = [page for part in np.split(order, cuts[1:]) for page in tiles(vectors, part, page_rows)]
        number = np.repeat(np.arange(len(pages), dtype=np.int32), [len(p) for p in pages])
        yield from (table.take(pa.array(np.concatenate(pages))).append_column("page", pa.array(number))
                    .combine_chunks().to_batches(max_chunksize=10_000))

    first = F.get("vector", F.lit(0))
    return (rows.repartitionByRange(shards, "label", first, "vec_id").mapInArrow(tile, f"{_ROW}, page int")
            .withColumn("shard", F.spark_partition_id()))


def _search(index: DataFrame, anchors: DataFrame, shards: int, same_label: bool, k: int,
            low: int = 0, high: int = 0, block: int = 256) -> DataFrame:
    """The best rows of every shard for every anchor; see Shard.search.

    ``anchors`` has vec_id, label, vector and positives, a list of (score, vec_id). Each of
    these opens a window from ``low`` to ``high`` percent of its score. With
    ``same_label`` there is one window, of all scores. In each task, the rows of a shard come first and are kept;
    then the anchors stream by.
    """
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, held, shard = None, [], None
        for batch in batches:
            keys = batch["shard"].to_numpy() * 2 + batch["asks"].to_numpy(zero_copy_only=False)
            cuts = np.flatnonzero(np.diff(keys)) + 1
            for begin, end in zip([0, *cuts], [*cuts, len(keys)], strict=True):
                if begin == end:
                    continue
                if keys[begin] // 2 != number:
                    number, held, shard = keys[begin] // 2, [], None
                part = pa.Table.from_batches([batch.slice(begin, end - begin)])
                if keys[begin] % 2 == 0:
                    held.append(part)
                    continue
                if not held and shard is None:
                    continue
                if shard is None:
                    table, held = pa.concat_tables(held).combine_chunks(), []
                    column = table["vector"].chunk(0)
                    width = int(np.diff(column.offsets.to_numpy()).max())
                    shard = Shard(*(table[c].to_numpy() for c in ("vec_id", "label")), _matrix(column, width),
                                  table["page"].to_numpy())
                for at in range(0, part.num_rows, block):
                    yield found(shard, part.slice(at, block).combine_chunks())

    def found(shard: Shard, asking: pa.Table) -> pa.RecordBatch:
        ids, labels = asking["vec_id"].to_numpy(), asking["label"].to_numpy()
        # Components that only the anchors have add nothing to a score.
        column, width = asking["vector"].chunk(0), shard.vectors.shape[1]
        vectors = _matrix(column, max(width, int(np.diff(column.offsets.to_numpy()).max())))[:, :width]
        if same_label:
            names = scores = np.zeros((len(ids), 1), np.int64)
            least, most = np.full((len(ids), 1), -np.inf), np.full((len(ids), 1), np.inf)
        else:
            positives = asking["positives"].to_pylist()
            count = max(map(len, positives))
            names = np.array([[p["vec_id"] for p in x] + [0] * (count - len(x)) for x in positives])
            scores = np.array([[p["score"] for p in x] + [-1] * (count - len(x)) for x in positives])
            # No score lies in the window of a negative one, whose ends change places.
            least, most = -(-low * scores // 100) * 1.0, high * scores // 100 * 1.0
        who, window, row, score = shard.search(ids, labels, vectors, least, most, same_label, k)
        return pa.RecordBatch.from_arrays(
            [pa.array(ids[who]), pa.array(names[who, window]), pa.array(scores[who, window]),
             pa.array(shard.ids[row]), pa.array(score.astype(np.int64))],
            ["anchor_id", "positive_id", "positive_score", "vec_id", "score"])

    asked = anchors.select(
        F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"), F.lit(True).alias("asks"),
        F.lit(0).alias("page"), "vec_id", "label", "vector", "positives")
    rows = index.select("shard", F.lit(False).alias("asks"), "page", "vec_id", "label", "vector",
                        F.lit(None).cast(anchors.schema["positives"].dataType).alias("positives"))
    return (rows.unionByName(asked).repartition(2 * shards, "shard").sortWithinPartitions("shard", "asks", "page")
            .mapInArrow(search, _FOUND))


def _best(found: DataFrame, k: int, *groups: str) -> DataFrame:
    order = Window.partitionBy(*groups).orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def hard_negatives(rows: DataFrame, anchors: Column, positives: int = 5, negatives: int = 10, low: int = 30,
                   high: int = 90, scale: float = 256, shard_rows: int = 1 << 16) -> DataFrame:
    """Rows of another label that are nearly as close to an anchor as its own label's best.

    ``rows`` has vec_id, label (a whole number) and embedding; ``anchors`` is a condition on
    vec_id and label. Components are multiplied by ``scale`` and rounded down, and a score is
    the inner product. An anchor's positives are the first ``positives`` other rows of its
    label, by score, then vec_id. For each, the first ``negatives`` rows of other labels are
    returned whose score is ``low`` to ``high`` percent of the positive's: anchor_id,
    positive_id, rank, negative_id, positive_score and negative_score. All rows are searched.

    Rows with a null id, label, vector or component take no part, nor do those with a
    component that isn't finite or reaches 2**21 when scaled. Shorter vectors count as
    ending in zeros. A repeated vec_id counts once, with its smallest label and vector.
    Positives with scores below 0 have no negatives. An empty table gives no rows.
    """
    usable = stored(_usable(rows, scale), "vectors")
    spark = usable.sparkSession
    shards = max(-(-usable.count() // shard_rows), spark.sparkContext.defaultParallelism)
    index = stored(pack_shards(usable, shards), "shards")
    asked = usable.filter(anchors)

    none = F.lit(None).cast("array<struct<score:long,vec_id:long>>").alias("positives")
    near = _best(_search(index, asked.select("*", none), shards, True, positives), positives, "anchor_id")
    near = near.groupBy("anchor_id").agg(F.collect_list(F.struct("score", "vec_id")).alias("positives"))
    asked = stored(asked.join(near, asked.vec_id == near.anchor_id).drop("anchor_id"), "anchors")
    found = _search(index, asked, shards, False, negatives, low, high)
    return _best(found, negatives, "anchor_id", "positive_id").select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"))
