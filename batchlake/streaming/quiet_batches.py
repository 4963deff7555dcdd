"""Audit rows from the feed streams: a batch is audited once it has gone quiet.

Arrivals of a batch form one delivery as long as no more than the quiet time lies between
them (a session window over both feeds). The first delivery of a batch becomes its audit row.
What the batch sends after that is set aside and changes nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from batchlake import schemas
from batchlake.functions.text import is_valid_batch_id, strip_text
from batchlake.operators import audit
from batchlake.operators.envelope import union_feeds
from batchlake.sources.store import read_table
from batchlake.sources.workspace import durable

EPOCH = "_epoch"
QUIET = dt.timedelta(hours=1)
# Merges a batch's arrivals within each task first, so that a huge batch isn't sent to one task.
MERGE_FIRST = "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition"


def deliveries(feeds: dict[str, DataFrame], manifest: DataFrame, quiet: dt.timedelta = QUIET,
               lateness: str = "0 seconds") -> DataFrame:
    """A stream of finished deliveries: batch id, first and last arrival, number of rows.

    Counts rows of enabled feeds with a valid batch id. Time runs with the slower feed; rows
    of any kind move it on, so a feed with nothing to send should send rows without a batch id
    now and then. Rows may come out of order by ``lateness`` plus the quiet time.
    """
    enabled = audit.enabled_feeds(manifest)
    arrivals = []
    for entity, feed in feeds.items():
        timed = feed.select("source_system", "batch_id", "received_at").withWatermark("received_at", lateness)
        batch = strip_text(F.col("batch_id"))
        # A plain filter would be moved before the watermark, and rows it drops wouldn't move time.
        sender = F.when(is_valid_batch_id(batch), F.struct("source_system", batch.alias("batch_id")))
        counted = timed.select("received_at", F.inline(F.array_compact(F.array(sender))))
        arrivals.append(counted.join(enabled.where(F.col("entity_type") == entity), "source_system", "left_semi"))
    gap = f"{quiet // dt.timedelta(microseconds=1) + 1} microseconds"  # exactly the quiet time apart is together
    return union_feeds(arrivals).groupBy(F.session_window("received_at", gap), "batch_id").agg(
        F.min("received_at").alias("started_at_utc"), F.max("received_at").alias("completed_at_utc"),
        F.count(F.lit(1)).alias("raw_record_count")).drop("session_window")


def write_audit(finished: DataFrame, manifest_rows: int, stored_ids: DataFrame, environment: str,
                audits: str, set_aside: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Write the audit row of each batch once, and its later deliveries to ``set_aside``.

    Both tables are kept by micro-batch number. One that is repeated after a stop looks only
    at audits written before it and replaces its own, so no row is lost or written twice.
    """
    stored = stored_ids.select(F.col("_ingestion_batch_id").alias("batch_id")).distinct() \
        .withColumn("_stored", F.lit(True))

    def sink(rows: DataFrame, epoch_id: int) -> None:
        rows = durable(rows)
        if rows.isEmpty():
            return
        audited = read_audits(rows.sparkSession, audits, before=epoch_id).select(
            F.col("ingestion_batch_id").alias("batch_id"))
        first = rows.join(audited, "batch_id", "left_anti").groupBy("batch_id").agg(
            F.min("started_at_utc").alias("started_at_utc"))
        key = ["batch_id", "started_at_utc"]
        done = rows.join(first, key, "left_semi").join(stored, "batch_id", "left").select(
            F.col("batch_id").alias("ingestion_batch_id"), F.lit(environment).alias("source_environment"),
            "started_at_utc", "completed_at_utc", F.lit(manifest_rows).cast("int").alias("manifest_row_count"),
            "raw_record_count", F.when(F.col("_stored"), schemas.SKIPPED).otherwise(schemas.SUCCEEDED).alias("status"),
            F.lit(True).alias("is_synthetic"))
        for part, path in ((rows.join(first, key, "left_anti"), set_aside), (done, audits)):
            (part.withColumn(EPOCH, F.lit(epoch_id).cast("bigint")).write.mode("overwrite")
             .option("partitionOverwriteMode", "dynamic").partitionBy(EPOCH).parquet(path))

    spark = finished.sparkSession
    spark.conf.set(MERGE_FIRST, "true")
    writer = (finished.writeStream.outputMode("append").foreachBatch(sink)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_audits(spark, audits: str, before: int | None = None) -> DataFrame:
    """The audit rows written so far, or those of micro-batches ``before`` a number."""
    rows = read_table(spark, audits, StructType([*schemas.RUNS.fields, StructField(EPOCH, LongType())]))
    rows = rows if before is None else rows.where(F.col(EPOCH) < before)
    return rows.drop(EPOCH)
