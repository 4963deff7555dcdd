"""Structured Streaming versions of the loads and counts.

Sources are file streams of the feed, envelope or landed-line tables. Progress
is kept in a checkpoint folder, so a stopped query restarts where it left off:

* envelopes are appended to the store's envelope table, so that batch loads see them. A
  micro-batch that is repeated after a stop replaces what it wrote before;
* quarantined rows go to file sinks (exactly once through the sink's commit log);
* running counts use update mode, and each micro-batch's changed groups are
  written under their epoch number; a replayed epoch overwrites its own folder,
  and the current value of a group is the one from its latest epoch.

Filters against the manifest and against the batch ids stored before the stream
started are stream-static joins.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StringType, StructField, StructType

from batchlake import schemas
from batchlake.functions.text import is_valid_batch_id, strip_text
from batchlake.functions.time import utc_hour
from batchlake.operators import audit
from batchlake.operators.envelope import enforce_schema, union_feeds, wrap_envelope
from batchlake.sources import landing
from batchlake.sources.store import BATCH_COLUMN, Store, read_envelopes, read_table
from batchlake.sources.workspace import durable

EPOCH = "_epoch"


def read_table_stream(spark: SparkSession, path: str, schema, files_per_trigger: int = 1000,
                      ) -> DataFrame:
    """A file stream of Parquet files with a declared schema, oldest files first.

    ``files_per_trigger`` bounds the size of one micro-batch when a backlog of
    files is waiting.
    """
    return (spark.readStream.schema(schemas.nullable(schema))
            .option("maxFilesPerTrigger", files_per_trigger).parquet(path))


def batch_count_updates(envelopes: DataFrame) -> DataFrame:
    """Running envelope rows per batch id (streaming aggregate)."""
    return envelopes.groupBy("_ingestion_batch_id").agg(
        F.count(F.lit(1)).alias("raw_record_count"))


def hourly_arrival_updates(opportunities: DataFrame) -> DataFrame:
    """Running rows per (source, UTC hour, stripped batch id) of an opportunity stream.

    The grain keeps the batch id so that distinct batches per hour can be read off
    the state exactly; late rows update their own hour's groups.
    """
    return opportunities.groupBy(
        "source_system", utc_hour(F.col("received_at")).alias("window_start"),
        strip_text(F.col("batch_id")).alias("batch_id"),
    ).agg(F.count(F.lit(1)).alias("rows"))


def write_updates(updates: DataFrame, path: str, checkpoint: str,
                  available_now: bool = True) -> StreamingQuery:
    """Write changed groups of each micro-batch under ``_epoch=<n>`` (idempotent per epoch)."""
    def sink(df: DataFrame, epoch_id: int) -> None:
        (df.withColumn(EPOCH, F.lit(int(epoch_id)).cast("bigint"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(EPOCH).parquet(path))

    writer = (updates.writeStream.outputMode("update").foreachBatch(sink)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def latest_values(spark: SparkSession, path: str, keys: list[str], schema) -> DataFrame:
    """Current value of every group written by ``write_updates``: its latest epoch's row."""
    try:
        df = spark.read.parquet(path)
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)
    values = [c for c in df.columns if c not in keys and c != EPOCH]
    latest = df.groupBy(*keys).agg(F.max(F.struct(EPOCH, *values)).alias("v"))
    return latest.select(*keys, *[F.col(f"v.{c}").alias(c) for c in values])


def batch_counts(spark: SparkSession, path: str) -> DataFrame:
    """Final rows per batch from the batch-count updates."""
    return latest_values(spark, path, ["_ingestion_batch_id"],
                         "_ingestion_batch_id string, raw_record_count bigint")


def hourly_arrivals(spark: SparkSession, path: str) -> DataFrame:
    """Final rows and distinct batches per (source, hour) from the hourly updates."""
    groups = latest_values(spark, path, ["source_system", "window_start", "batch_id"],
                           "source_system string, window_start timestamp, batch_id string, "
                           "rows bigint")
    return groups.groupBy("source_system", "window_start").agg(
        F.sum("rows").cast("bigint").alias("rows"),
        F.count_distinct("batch_id").alias("distinct_batches"))


def envelope_streams(feeds: dict[str, DataFrame], manifest: DataFrame, stored_ids: DataFrame,
                     environment: str) -> tuple[DataFrame, DataFrame]:
    """(envelopes, quarantined rows) from streams of the feeds.

    A row is loaded when its stripped batch id is valid, its feed is enabled,
    its batch was not stored when the stream started, and it has a record id.
    Rows with an invalid batch id or a null record id are quarantined with a
    reason; rows of disabled feeds or already-stored batches are skipped.
    """
    enabled = audit.enabled_feeds(manifest)
    stored = stored_ids.select(F.col("_ingestion_batch_id").alias("batch_id")).distinct()
    good, bad = [], []
    for entity, feed in feeds.items():
        rows = feed.withColumn("batch_id", strip_text(F.col("batch_id")))
        valid = is_valid_batch_id(F.col("batch_id"))
        reason = F.when(~F.coalesce(valid, F.lit(False)), F.lit("invalid_batch_id")) \
            .when(F.col("source_record_id").isNull(), F.lit("missing_record_id"))
        tagged = rows.withColumn("_reason", reason)
        kept = (tagged.join(enabled.where(F.col("entity_type") == entity).select("source_system"),
                            "source_system", "left_semi")
                .join(stored, "batch_id", "left_anti"))
        good.append(wrap_envelope(kept.where(F.col("_reason").isNull()).drop("_reason"), entity,
                                  keep=["batch_id"]))
        bad.append(kept.where(F.col("_reason").isNotNull()).select(
            F.lit(entity).alias("entity_type"), "batch_id", "source_system", "source_record_id",
            "received_at", F.col("_reason").alias("reason")))
    env = union_feeds(good)
    stamped = env.withColumns({
        "_ingestion_batch_id": F.col("batch_id"),
        "_ingested_at_utc": F.current_timestamp(),
        "_source_environment": F.lit(environment),
        "_is_synthetic": F.lit(True),
    }).select(*schemas.ENVELOPE.fieldNames())
    return stamped, union_feeds(bad)


def landed_envelope_streams(lines: DataFrame, manifest: DataFrame, stored_ids: DataFrame,
                            environment: str) -> tuple[DataFrame, DataFrame]:
    """(envelopes with source file and line, quarantined lines) from a landed-line stream.

    Every line of an enabled feed and a batch not stored at the start is in one of the two.
    """
    stored = stored_ids.select(F.col("_ingestion_batch_id").alias("batch_id")).distinct()
    classified = landing.loadable_lines(landing.lines_in_scope(
        landing.classify_lines(lines), audit.enabled_feeds(manifest), stored))
    bad = landing.bad_lines(classified)
    stamped = landing.good_line_payloads(classified).withColumns({
        "schema_version": F.lit(schemas.SCHEMA_VERSION),
        "_ingestion_batch_id": F.col("batch_id"),
        "_ingested_at_utc": F.current_timestamp(),
        "_source_environment": F.lit(environment),
        "_is_synthetic": F.lit(True),
    }).select(*schemas.ENVELOPE.fieldNames(), "_source_file", "_source_line")
    return stamped, bad


def batches_at_start(spark: SparkSession, store: Store, checkpoint: str) -> DataFrame:
    """Batch ids that the store held when the stream with this checkpoint first started.

    They are saved with the stream's progress, since the stream itself adds batches.
    """
    path = checkpoint.rstrip("/") + "/batches_at_start"
    schema = StructType([StructField(BATCH_COLUMN, StringType())])
    if read_table(spark, path, schema).isEmpty():
        # One row without an id tells an empty store from a list not yet saved; one file is
        # published at once.
        nothing = spark.createDataFrame([(None,)], schema)
        held = read_envelopes(spark, store).select(BATCH_COLUMN).distinct()
        held.unionByName(nothing).coalesce(1).write.mode("append").parquet(path)
    return read_table(spark, path, schema).where(F.col(BATCH_COLUMN).isNotNull())


def publish_micro_batch(rows: DataFrame, store: Store, may_repeat: bool) -> None:
    """Append one micro-batch's envelopes to the store.

    All rows carry the micro-batch's own time, which stays the same when it is repeated. If
    it may be a repetition, rows with that time are taken out of the touched batches first.
    A batch's rows are brought together, since each task that holds some writes a file of its own.
    """
    rows = durable(enforce_schema(rows, schemas.ENVELOPE).hint("rebalance", BATCH_COLUMN))
    writer = rows.write.mode("append")
    if may_repeat:
        times = rows.select(BATCH_COLUMN, "_ingested_at_utc").distinct()
        held = read_envelopes(rows.sparkSession, store).join(
            times.select(BATCH_COLUMN, F.col("_ingested_at_utc").alias("_time")), BATCH_COLUMN)
        if not held.where("_ingested_at_utc = _time").isEmpty():
            others = held.where("_ingested_at_utc <> _time").select(rows.columns)
            writer = durable(others.unionByName(rows)).write.mode("overwrite").option(
                "partitionOverwriteMode", "dynamic")
    writer.partitionBy(BATCH_COLUMN).format(store.fmt).save(store.envelopes)


def write_envelopes(envelopes: DataFrame, store: Store, checkpoint: str,
                    available_now: bool = True) -> StreamingQuery:
    """Append a stream of envelopes to the store's envelope table, each row exactly once."""
    started = []

    def sink(rows: DataFrame, epoch_id: int) -> None:
        publish_micro_batch(rows, store, may_repeat=not started)  # only a run's first can be
        started.append(epoch_id)

    writer = envelopes.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def write_files(stream: DataFrame, path: str, checkpoint: str, partition_by: list[str] = (),
                available_now: bool = True) -> StreamingQuery:
    """Append a stream to Parquet files, exactly once through the sink's commit log."""
    writer = (stream.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint).option("path", path))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()
