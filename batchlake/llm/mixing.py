"""Mixing sources to target weights along a curriculum that changes over the training run."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from batchlake.llm.running import running_total
from batchlake.llm.storage import stored

WORD = r"[^\x20\x09-\x0D]+"
_BEFORE = (Window.unboundedPreceding, -1)


def _by_turn(values: tuple, turn: Column) -> Column:
    """The value whose turn it is, starting over after the last."""
    return F.element_at(F.lit(list(values)), (turn % len(values) + 1).cast("int"))


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5,
                   most: float = 2.0) -> DataFrame:
    """Per source: its place in code-point order (null last), size and target.

    The sources share ``share`` times all sizes by weight; weights go round in that
    order. A target stops at ``most`` times the source's size and the rest is shared
    again by weight. That is the level L at which the sum of min(cap, L * weight)
    uses the whole amount. With the sources sorted by cap per weight, it is the greatest
    of the levels that follow from capping the sources before each one.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    order = Window.orderBy(F.col("source").isNull(), "source")
    sources = sources.withColumn("turn", F.row_number().over(order) - 1)
    weight = _by_turn(tuple(map(float, weights)), F.col("turn"))
    sources = sources.withColumns({"weight": weight, "cap": most * F.col("source_size")})
    everything = Window.partitionBy()
    by_need = Window.orderBy(F.col("cap") / F.col("weight"), "turn")
    capped = F.coalesce(F.sum("cap").over(by_need.rowsBetween(*_BEFORE)), F.lit(0.0))
    lighter = F.coalesce(F.sum("weight").over(by_need.rowsBetween(*_BEFORE)), F.lit(0.0))
    level = ((share * F.sum("source_size").over(everything) - capped)
             / (F.sum("weight").over(everything) - lighter))
    sources = sources.withColumn("level", level)
    return sources.withColumn("level", F.max("level").over(everything)).select(
        "source", "turn", "source_size",
        F.least("cap", F.col("level") * F.col("weight")).alias("target"))


def training_time(done: Column, start: Column, end: Column) -> Column:
    """When in the run (0 to 1) a source has given the fraction ``done`` of its words.

    The source's weight goes in a line from ``start`` to ``end``; its integral is the
    demand up to a time, and this is the inverse of that integral.
    """
    root = F.sqrt(start * start + (end - start) * (end + start) * done)
    return F.when(start == end, done).otherwise((root - start) / (end - start))


def _later_picks(rows: DataFrame) -> DataFrame:
    """What a part pass takes after its first order met a document that doesn't fit.

    ``rows`` has row, turn, doc_id, size, part (the words to take) and first (the words
    taken before the document, null if it isn't taken yet). Returns row and later, which
    is the same for the documents added here. Each round puts all documents that fit the
    gap into a new order and takes them up to the first that no longer fits, until none
    is left. Then the document nearest in size to the gap is added if that narrows it.
    """
    given = F.coalesce(F.sum(F.when(F.col("first").isNotNull(), F.col("size"))), F.lit(0))
    gaps = stored(rows.groupBy("turn").agg((F.first("part") - given).alias("gap")), "gaps")
    open_rows = rows.filter("first IS NULL AND size > 0").select("row", "turn", "doc_id", "size", "part")
    rest, picks = open_rows, []
    while True:
        fitting = stored(rest.join(gaps, "turn").filter("size <= gap")
                         .withColumn("round", F.lit(len(picks))), "fitting")
        if fitting.isEmpty():
            break
        tried = running_total(fitting, "turn", ["doc_id", "size", "round"], "size", "ahead")
        tried = stored(tried.withColumn("taken", F.col("ahead") + F.col("size") <= F.col("gap")), "round")
        picks.append(tried.filter("taken").selectExpr("row", "part - gap + ahead AS later"))
        sums = tried.filter("taken").groupBy("turn").agg(F.sum("size").alias("more"))
        gaps = stored(gaps.join(sums, "turn", "left")
                      .selectExpr("turn", "gap - coalesce(more, 0) AS gap"), "gaps")
        rest = tried.filter("NOT taken").select(open_rows.columns)
    picked = reduce(DataFrame.unionAll, picks, rows.sparkSession.range(0).selectExpr("id AS row", "0D AS later"))
    near = open_rows.join(gaps, "turn").filter("size > gap AND size < 2 * gap").join(picked, "row", "left_anti")
    last = near.groupBy("turn").agg(
        F.min(F.struct(F.abs(F.col("size") - F.col("gap")), "size", "doc_id", "row",
                       (F.col("part") - F.col("gap")).alias("later"))).alias("f"))
    return picked.unionAll(last.select("f.row", "f.later"))


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5,
                most: float = 2.0,
                schedules: tuple[tuple[float, float], ...] = ((1, 1), (1, 3), (3, 1))) -> DataFrame:
    """How often the mix takes each document, and where in the training run.

    ``docs`` has doc_id, source and text. Returns one row per document, sorted by
    position: doc_id, source, digest (of the text), size (words; 0 for null text), source_size, target,
    copies, taken (words, copies counted), and positions, the times from 0 to 1 of
    each copy. Each source is taken in whole passes plus a part of a pass in hashed
    order. Documents too long for what is left of the part are passed over and the rest
    is gone through until none fits; one more document, the nearest in size, closes most
    of the last gap. ``most`` bounds the copies of a document. Sources take turns in ``schedules`` (weight at the start
    and at the end of the run) as they do in ``weights``. Null is a source of its
    own. A repeated doc_id is taken as its rows are; empty input gives no rows.
    """
    words = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    sizes = stored(docs.select("doc_id", "source", words.alias("size"),
                               F.xxhash64("text").alias("digest")), "sizes")
    targets = stored(source_targets(sizes, weights, share, most), "targets")
    rows = stored(
        sizes.join(targets, sizes.source.eqNullSafe(targets.source))
        .select("doc_id", sizes.source, "digest", "turn", "size", "source_size", "target",
                F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size")))
                .otherwise(0).alias("passes")), "mix")
    rows = running_total(rows, "turn", ["doc_id", "size"], "size", "before")
    part = F.col("target") - F.col("passes") * F.col("source_size")
    fits = (F.col("size") > 0) & (F.col("before") + F.col("size") <= part)
    rows = stored(rows.withColumns({
        "row": F.monotonically_increasing_id(), "part": part, "first": F.when(fits, F.col("before"))}),
        "passes")
    start = _by_turn(tuple(float(a) for a, _ in schedules), F.col("turn"))
    end = _by_turn(tuple(float(b) for _, b in schedules), F.col("turn"))
    place = F.coalesce("first", "later")
    copies = (F.col("passes") + place.isNotNull().cast("int")).cast("int")
    done = lambda copy: F.least(F.lit(1.0), (
        copy * F.col("source_size") + F.when(copy < F.col("passes"), F.col("before")).otherwise(place))
        / F.greatest(F.col("target"), F.lit(1.0)))
    return (rows.join(_later_picks(rows), "row", "left").withColumn("copies", copies)
            .select("doc_id", "source", "digest", "size", "source_size", "target", "copies",
                    (F.col("copies") * F.col("size")).alias("taken"),
                    F.when(F.col("copies") > 0, F.transform(
                        F.sequence(F.lit(0), F.col("copies") - 1),
                        lambda copy: training_time(done(copy), start, end))).alias("positions"))
            .orderBy(F.col("positions")[0].asc_nulls_last(), "doc_id"))


def mixed_documents(docs: DataFrame, mix: DataFrame) -> DataFrame:
    """The rows of ``docs`` in training order, each as often as the mix takes it.

    Rows are found by id, null or not, source and text. Rows equal in all three count as
    one document, which is given as often as the mix takes them together.
    """
    places = mix.select(_row_key(F.col("digest")).alias("_key"), F.explode("positions").alias("_position"))
    keyed = docs.withColumn("_key", _row_key(F.xxhash64("text"))).dropDuplicates(["_key"])
    return keyed.join(places, "_key").orderBy("_position", "doc_id").select(*docs.columns)


def _row_key(digest: Column) -> Column:
    return F.to_json(F.struct("doc_id", "source", digest.alias("digest")))
