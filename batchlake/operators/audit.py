"""Counts and reconciliations over the store: what was loaded, per what, and was it right.

Every report is a grouped count, so it plans as a partial aggregate before the
shuffle and a final aggregate after it; only the grouping columns are scanned.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchlake import schemas
from batchlake.functions.time import utc_date


def count_by_entity(raw: DataFrame) -> DataFrame:
    """Envelope rows per entity type over all batches, ascending by entity type."""
    return (raw.groupBy("entity_type").agg(F.count(F.lit(1)).alias("row_count"))
            .orderBy("entity_type"))


def count_by_source(raw: DataFrame) -> DataFrame:
    """Envelope rows per source system over all batches, ascending by source."""
    return (raw.groupBy("source_system").agg(F.count(F.lit(1)).alias("row_count"))
            .orderBy("source_system"))


def count_by_batch(raw: DataFrame) -> DataFrame:
    """Envelope rows per batch id, ascending by id as text; shows double and short loads."""
    return (raw.groupBy("_ingestion_batch_id").agg(F.count(F.lit(1)).alias("raw_record_count"))
            .orderBy("_ingestion_batch_id"))


def manifest_count(manifest: DataFrame) -> DataFrame:
    """One row: the number of manifest rows, 0 for an empty table."""
    return manifest.agg(F.count(F.lit(1)).alias("manifest_rows"))


def run_history(runs: DataFrame) -> DataFrame:
    """The run log's main columns, latest completion first."""
    return runs.select(
        "ingestion_batch_id", "source_environment", "raw_record_count", "status",
        "started_at_utc", "completed_at_utc",
    ).orderBy(F.col("completed_at_utc").desc(), "ingestion_batch_id", "started_at_utc")


def run_durations(runs: DataFrame) -> DataFrame:
    """Run time statistics (seconds, microsecond precision) per environment and status."""
    seconds = (F.unix_micros("completed_at_utc") - F.unix_micros("started_at_utc")) / F.lit(1e6)
    return runs.groupBy("source_environment", "status").agg(
        F.count(F.lit(1)).alias("runs"),
        F.min(seconds).alias("min_seconds"),
        F.avg(seconds).alias("avg_seconds"),
        F.max(seconds).alias("max_seconds"),
    )


def daily_load_volume(raw: DataFrame) -> DataFrame:
    """Envelope rows and distinct batches per UTC load day, source and entity."""
    day = utc_date(F.col("_ingested_at_utc"))
    return (
        raw.select(day.alias("load_date"), "source_system", "entity_type", "_ingestion_batch_id")
        .groupBy("load_date", "source_system", "entity_type")
        .agg(F.count(F.lit(1)).alias("rows"),
             F.count_distinct("_ingestion_batch_id").alias("batches"))
    )


def enabled_feeds(manifest: DataFrame) -> DataFrame:
    """(source_system, entity_type) pairs switched on in the manifest, once each."""
    return (manifest.where(F.col("enabled_flag") == 1)
            .select("source_system", "entity_type").distinct())


def expected_counts(manifest: DataFrame) -> DataFrame:
    """Rows expected per batch for each configured feed: records_per_run when enabled, else 0."""
    return manifest.groupBy("source_system", "entity_type").agg(
        F.max(F.when(F.col("enabled_flag") == 1, F.col("records_per_run")).otherwise(0))
        .cast("bigint").alias("expected")
    )


def reconcile_counts(raw: DataFrame, manifest: DataFrame, batch_id: str) -> DataFrame:
    """Expected against loaded envelope rows per source and entity for one batch."""
    actual = (raw.where(F.col("_ingestion_batch_id") == F.lit(batch_id))
              .groupBy("source_system", "entity_type").agg(F.count(F.lit(1)).alias("actual")))
    joined = expected_counts(manifest).join(actual, ["source_system", "entity_type"], "full_outer")
    return joined.select(
        "source_system", "entity_type",
        F.coalesce("expected", F.lit(0)).cast("bigint").alias("expected"),
        F.coalesce("actual", F.lit(0)).cast("bigint").alias("actual"),
    ).withColumn("ok", F.col("expected") == F.col("actual"))


def reconcile_all_batches(raw: DataFrame, manifest: DataFrame) -> DataFrame:
    """Expected against loaded rows for every stored batch, per source and entity.

    The manifest pairs (a configuration-sized table) are crossed with the batch
    ids, then outer-joined to the per-batch counts on the full key.
    """
    actual = raw.groupBy("_ingestion_batch_id", "source_system", "entity_type").agg(
        F.count(F.lit(1)).alias("actual"))
    batches = actual.select("_ingestion_batch_id").distinct()
    expected = batches.crossJoin(expected_counts(manifest))
    joined = expected.join(actual, ["_ingestion_batch_id", "source_system", "entity_type"],
                           "full_outer")
    return joined.select(
        "_ingestion_batch_id", "source_system", "entity_type",
        F.coalesce("expected", F.lit(0)).cast("bigint").alias("expected"),
        F.coalesce("actual", F.lit(0)).cast("bigint").alias("actual"),
    ).withColumn("ok", F.col("expected") == F.col("actual"))


def summarize_run(
    manifest: DataFrame,
    offered: DataFrame,
    batch_id: str,
    environment: str,
    started_at: dt.datetime,
    completed_at: dt.datetime,
    skipped: bool,
) -> DataFrame:
    """The audit row of one run: manifest size, records offered and the status.

    The two counts are global aggregates (partial counts per partition, summed),
    so only two numbers reach the driver to build the one-row result.
    """
    spark = manifest.sparkSession
    row = (
        batch_id,
        environment,
        started_at,
        completed_at,
        int(manifest.count()),
        int(offered.count()),
        schemas.SKIPPED if skipped else schemas.SUCCEEDED,
        True,
    )
    return spark.createDataFrame([row], schemas.RUNS)


def audit_vs_store(raw: DataFrame, runs: DataFrame) -> DataFrame:
    """Per batch id in either table: envelope rows, run rows, offered count and the first issue."""
    env = raw.groupBy(F.col("_ingestion_batch_id").alias("batch_id")).agg(
        F.count(F.lit(1)).alias("envelope_rows"))
    log = runs.groupBy(F.col("ingestion_batch_id").alias("batch_id")).agg(
        F.count(F.lit(1)).alias("run_rows"), F.max("raw_record_count").alias("offered"))
    j = env.join(log, "batch_id", "full_outer").select(
        "batch_id",
        F.coalesce("envelope_rows", F.lit(0)).alias("envelope_rows"),
        F.coalesce("run_rows", F.lit(0)).alias("run_rows"),
        F.col("offered").cast("bigint").alias("offered"),
    )
    issue = (
        F.when(F.col("run_rows") == 0, "no_run_row")
        .when(F.col("run_rows") > 1, "duplicate_run_rows")
        .when(F.col("envelope_rows") != F.col("offered"), "count_mismatch")
        .otherwise("ok")
    )
    return j.withColumn("issue", issue)


def post_load_validation(raw: DataFrame, manifest: DataFrame, runs: DataFrame) -> DataFrame:
    """The standing validation figures of the store as one table of named checks."""
    def grouped(df: DataFrame, check: str, column: str) -> DataFrame:
        return df.groupBy(F.col(column).alias("group")).agg(
            F.count(F.lit(1)).alias("value")).select(F.lit(check).alias("check"), "group", "value")

    # The three envelope checks come from one scan, aggregated by a single
    # grouping-sets style pass over (check, group).
    envelope_checks = (
        raw.select(F.explode(F.array(
            F.struct(F.lit("rows_by_entity").alias("check"), F.col("entity_type").alias("group")),
            F.struct(F.lit("rows_by_source").alias("check"), F.col("source_system").alias("group")),
            F.struct(F.lit("rows_by_batch").alias("check"),
                     F.col("_ingestion_batch_id").alias("group")),
        )).alias("g"))
        .groupBy("g.check", "g.group").agg(F.count(F.lit(1)).alias("value"))
    )
    manifest_rows = manifest.agg(F.count(F.lit(1)).alias("value")).select(
        F.lit("manifest_rows").alias("check"), F.lit("").alias("group"), "value")
    return envelope_checks.unionByName(manifest_rows).unionByName(
        grouped(runs, "runs", "ingestion_batch_id"))


def batch_presence(feed_batches: DataFrame, raw: DataFrame, runs: DataFrame) -> DataFrame:
    """For each batch id, whether the envelope table and the run log already hold it.

    ``feed_batches`` has one column ``batch_id``. Both lookups are semi-joins
    against the distinct ids of each table.
    """
    stored = raw.select(F.col("_ingestion_batch_id").alias("batch_id")).distinct() \
        .withColumn("in_store", F.lit(True))
    logged = runs.select(F.col("ingestion_batch_id").alias("batch_id")).distinct() \
        .withColumn("in_run_log", F.lit(True))
    return (
        feed_batches.distinct()
        .join(stored, "batch_id", "left")
        .join(logged, "batch_id", "left")
        .select("batch_id",
                F.coalesce("in_store", F.lit(False)).alias("in_store"),
                F.coalesce("in_run_log", F.lit(False)).alias("in_run_log"))
    )


def approx_distinct_records(raw: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct record ids (HyperLogLog++) and exact rows per source and entity."""
    return raw.groupBy("entity_type", "source_system").agg(
        F.approx_count_distinct("source_record_id", rsd).cast("double").alias("approx_records"),
        F.count(F.lit(1)).alias("rows"),
    )


LANDED_PATH = r"^Files/raw/([^/]+)/([^/]+)/batch_id=([^/]+)/"


def landed_vs_store(lines: DataFrame, raw: DataFrame) -> DataFrame:
    """Non-blank landed lines against stored envelope rows per (batch, source, entity)."""
    path = F.col("file_path")
    landed = lines.groupBy(
        F.regexp_extract(path, LANDED_PATH, 3).alias("batch_id"),
        F.regexp_extract(path, LANDED_PATH, 1).alias("source_system"),
        F.regexp_extract(path, LANDED_PATH, 2).alias("entity_type"),
    ).agg(F.count_if(~F.coalesce(F.col("line"), F.lit("")).rlike(r"^\s*$")).alias("landed_lines"))
    stored = raw.groupBy(F.col("_ingestion_batch_id").alias("batch_id"), "source_system",
                         "entity_type").agg(F.count(F.lit(1)).alias("stored_rows"))
    j = landed.join(stored, ["batch_id", "source_system", "entity_type"], "full_outer").select(
        "batch_id", "source_system", "entity_type",
        F.coalesce("landed_lines", F.lit(0)).alias("landed_lines"),
        F.coalesce("stored_rows", F.lit(0)).alias("stored_rows"))
    status = (F.when(F.col("stored_rows") == 0, "not_published")
              .when(F.col("landed_lines") == 0, "not_landed")
              .when(F.col("landed_lines") != F.col("stored_rows"), "count_mismatch")
              .otherwise("ok"))
    return j.withColumn("status", status)
