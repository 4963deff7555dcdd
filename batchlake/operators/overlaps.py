"""Batches that share records, and runs that share time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from batchlake.operators.lineage import RECORD_KEY
from batchlake.sources.workspace import durable

HOUR = 3_600_000_000


def _rare_records(records: DataFrame, sizes: DataFrame, least_share: float) -> DataFrame:
    """The records of each batch that can give away a batch sharing ``least_share`` of them.

    Whoever shares that many also shares one of the rarest, as long as the others are too
    few. So the batch's frequencies are gone through from below until too few are left.
    """
    held = records.groupBy("record").agg(F.count("*").alias("held"))
    known = records.join(held, "record")
    upto = Window.partitionBy("batch_id").orderBy("held")
    levels = known.groupBy("batch_id", "held").agg(F.count("*").alias("n")).withColumn(
        "rarer", F.sum("n").over(upto) - F.col("n"))
    enough = F.col("size") - F.ceil(F.col("size") * least_share) + 1
    levels = levels.join(sizes, "batch_id").where((F.col("rarer") < enough) & (F.col("held") > 1))
    return known.join(levels.select("batch_id", "held"), ["batch_id", "held"]).select("batch_id", "record")


def partly_repeated_batches(raw: DataFrame, least_share: float = 0.5) -> DataFrame:
    """Batches of whose different records at least ``least_share`` were in one earlier batch.

    A record is its key and payload text; batches are ordered by first load time, then id.
    Returns batch_id, the earlier batch that shares most (of several, the first) as
    ``repeats``, the number of shared records and their share. Only batches that share a
    rare record are compared.
    """
    digest = F.unhex(F.sha2(F.to_json(F.struct(*RECORD_KEY, "raw_payload_json")), 256))
    records = durable(raw.groupBy(F.col("_ingestion_batch_id").alias("batch_id"), digest.alias("record"))
                      .agg(F.min("_ingested_at_utc").alias("loaded_at")))
    batches = durable(records.groupBy("batch_id").agg(
        F.count("*").alias("size"), F.struct(F.min("loaded_at"), "batch_id").alias("turn")))
    records = records.drop("loaded_at")
    turns = batches.select("batch_id", "turn")
    hints = _rare_records(records, batches.drop("turn"), least_share)
    earlier = records.withColumnRenamed("batch_id", "repeats")
    pairs = hints.join(earlier, "record").where("repeats <> batch_id").select("batch_id", "repeats").distinct()
    pairs = (pairs.join(turns, "batch_id")
             .join(turns.select(F.col("batch_id").alias("repeats"), F.col("turn").alias("before")), "repeats")
             .where("before < turn").select("batch_id", "repeats", "before"))
    shared = (pairs.join(records, "batch_id").join(earlier, ["repeats", "record"])
              .groupBy("batch_id", "repeats", "before").agg(F.count("*").alias("shared")))
    best = shared.groupBy("batch_id").agg(F.min(F.struct((-F.col("shared")).alias("less"), "before", "repeats")).alias("b"))
    shared_most = -F.col("b.less")
    return (best.join(batches, "batch_id")
            .select("batch_id", "b.repeats", shared_most.alias("shared"), (shared_most / F.col("size")).alias("share"))
            .where(F.col("share") >= least_share))


def _at_the_same_time(runs: DataFrame, groups: list[str], name: str) -> DataFrame:
    """Add ``name``: how many other runs of the same ``groups`` overlap each run.

    Those are the runs begun before its end, less those ended by its start, less itself.
    Both numbers are read off one sweep over all starts and ends, which is summed up by the
    hour first, so that no task goes through a whole group.
    """
    point = lambda column, begun, ended: F.struct(
        F.col(column).alias("at"), F.lit(begun).alias("begun"), F.lit(ended).alias("ended"))
    points = runs.where("_lasts").select(*groups, F.explode(F.array(
        point("started_at_utc", 1, 0), point("completed_at_utc", 0, 1))).alias("p")).select(*groups, "p.*")
    times = points.groupBy(*groups, "at").agg(F.sum("begun").alias("begun"), F.sum("ended").alias("ended"))
    times = times.withColumn("hour", F.floor(F.unix_micros("at") / HOUR))
    earlier = Window.partitionBy(*groups).orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = times.groupBy(*groups, "hour").agg(F.sum("begun").alias("b"), F.sum("ended").alias("e")).select(
        *groups, "hour", *(F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(c) for c in "be"))
    within = Window.partitionBy(*groups, "hour").orderBy("at")
    sweep = times.join(hours, [*groups, "hour"]).select(
        *groups, "at", (F.col("b") + F.sum("begun").over(within) - F.col("begun")).alias("_begun"),
        (F.col("e") + F.sum("ended").over(within)).alias("_ended"))
    begun = sweep.select(*groups, F.col("at").alias("completed_at_utc"), "_begun")
    ended = sweep.select(*groups, F.col("at").alias("started_at_utc"), "_ended")
    others: Column = F.when(F.col("_lasts"), F.col("_begun") - F.col("_ended") - 1).otherwise(0)
    return (runs.join(begun, [*groups, "completed_at_utc"], "left").join(ended, [*groups, "started_at_utc"], "left")
            .withColumn(name, others.cast("bigint")).drop("_begun", "_ended"))


def overlapping_runs(runs: DataFrame) -> DataFrame:
    """Each run with the number of other runs going on meanwhile, and of those of its batch.

    Runs that only touch don't overlap, and one that doesn't end after its start overlaps none.
    """
    rows = runs.select("ingestion_batch_id", "started_at_utc", "completed_at_utc", "status",
                       (F.col("completed_at_utc") > F.col("started_at_utc")).alias("_lasts"))
    rows = _at_the_same_time(rows, [], "other_runs")
    rows = _at_the_same_time(rows, ["ingestion_batch_id"], "same_batch_runs")
    return rows.select("ingestion_batch_id", "started_at_utc", "completed_at_utc", "status",
                       "other_runs", "same_batch_runs")
