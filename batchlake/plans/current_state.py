"""A current-state table of records, kept up to date by merging batches.

The table is a log of record versions. A merge appends one version of each record that
its batches touch and leaves the existing files as they are; reading takes the latest
version of every record. Batches count in arrival order: for every key the row from
the latest batch wins, and within a batch the greatest payload text. Applied batch ids
are logged after each merge, so a restart skips them; a merge repeated after a stop
before the log write appends the same versions again, which changes nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, TimestampType

from batchlake.functions.json import canonical_json
from batchlake.functions.text import is_valid_batch_id
from batchlake.operators import lineage
from batchlake.operators.envelope import (
    DELIVERY_COLUMNS,
    payload_columns,
    timestamp_literal,
    union_feeds,
)
from batchlake.plans.ingest import as_utc, stripped_feeds
from batchlake.sources.store import read_table
from batchlake.sources.workspace import durable

KEY = list(lineage.RECORD_KEY)
# What makes a version the latest, in this order; both times are null in a table's first rows.
VERSION = ["_merged_at", "_batch_start", "_ingestion_batch_id", "raw_payload_json"]

STATE = StructType([
    StructField("entity_type", StringType()),
    StructField("source_system", StringType()),
    StructField("source_record_id", StringType()),
    StructField("raw_payload_json", StringType()),
    StructField("_ingestion_batch_id", StringType()),
    StructField("_batch_start", TimestampType()),
    StructField("_merged_at", TimestampType()),
])

APPLIED = StructType([
    StructField("batch_id", StringType()),
    StructField("applied_at", TimestampType()),
])


def _write_first(rows: DataFrame, path: str) -> None:
    never = F.lit(None).cast("timestamp")
    rows.select(*KEY, "raw_payload_json", "_ingestion_batch_id", never.alias("_batch_start"),
                never.alias("_merged_at")).write.parquet(path)


def bootstrap_state(raw: DataFrame, state_path: str) -> None:
    """Create the current-state table from the envelope table's latest versions."""
    _write_first(lineage.current_records(raw), state_path)


def compact_state(spark: SparkSession, state_path: str, compacted_path: str) -> None:
    """Write a new table that holds only the latest version of every record."""
    _write_first(read_state(spark, state_path), compacted_path)


def pending_batches(feeds: dict[str, DataFrame], stored_ids: DataFrame,
                    applied_ids: DataFrame) -> DataFrame:
    """Valid stripped feed batch ids not in the store (nor applied), with their first arrival."""
    rows = union_feeds([f.select("batch_id", "received_at")
                        for f in stripped_feeds(feeds).values()])
    batches = rows.where(is_valid_batch_id(F.col("batch_id"))).groupBy("batch_id").agg(
        F.min("received_at").alias("first_received_at"))
    return batches.join(stored_ids, "batch_id", "left_anti").join(applied_ids, "batch_id", "left_anti")


def merge_batches(feeds: dict[str, DataFrame], stored_ids: DataFrame, state_path: str,
                  log_path: str, applied_at: dt.datetime) -> DataFrame:
    """Apply pending feed batches to the state table; return them with their first arrival.

    ``applied_at`` must not be earlier than that of the merges before.
    """
    merged_at = timestamp_literal(as_utc(applied_at))
    applied = read_table(stored_ids.sparkSession, log_path, APPLIED)
    pending = durable(pending_batches(feeds, stored_ids, applied.select("batch_id")))
    parts = []
    for entity, feed in stripped_feeds(feeds).items():
        parts.append(feed.where(F.col("source_record_id").isNotNull()).select(
            F.lit(entity).alias("entity_type"), "source_system", "source_record_id",
            canonical_json(payload_columns(feed, DELIVERY_COLUMNS)).alias("raw_payload_json"),
            "batch_id"))
    changes = union_feeds(parts).join(pending, "batch_id").select(
        *KEY, "raw_payload_json", F.col("batch_id").alias("_ingestion_batch_id"),
        F.col("first_received_at").alias("_batch_start"), merged_at.alias("_merged_at"))
    _latest(changes).select(*STATE.fieldNames()).write.mode("append").parquet(state_path)
    pending.select("batch_id", merged_at.alias("applied_at")).write.mode("append").parquet(log_path)
    return pending


def _latest(versions: DataFrame) -> DataFrame:
    return versions.groupBy(*KEY).agg(F.max(F.struct(*VERSION)).alias("v")).select(*KEY, "v.*")


def read_state(spark: SparkSession, state_path: str) -> DataFrame:
    """The latest version of every record; none if the table doesn't exist."""
    return _latest(read_table(spark, state_path, STATE)).select(
        *KEY, "raw_payload_json", "_ingestion_batch_id")
