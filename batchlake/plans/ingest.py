"""Replay-safe loading of feed batches into the store.

A batch is identified by its id alone: a batch id already present in the
envelope table is never loaded again, and a run row is written only for a batch
that has none. The order of writes is the recovery protocol, since no
transaction spans them: refresh the manifest, land raw files, publish the
envelopes (the commit point), then audit. A retry after a stop before the
envelope commit loads the batch; after it, the retry only audits.

``ingest_pending_batches`` loads every pending batch of the feeds in one pass:
the per-batch decisions are computed as one small table (one row per batch),
made durable with ``checkpoint()``, and then drive a single partitioned write of
all accepted envelopes, one landing write per configured feed and one append of
run rows. The work is distributed by batch and record, never looped per batch
on the driver.
"""

from __future__ import annotations

import datetime as dt
import threading
import time
import uuid
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager, nullcontext
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchlake import schemas
from batchlake.functions.text import (
    in_batch,
    is_valid_batch_id,
    raw_path_pattern,
    require_safe_batch_id,
    strip_text,
)
from batchlake.operators import audit
from batchlake.operators.envelope import (
    stamp_lineage,
    timestamp_literal,
    union_feeds,
    wrap_envelope,
)
from batchlake.sources import landing
from batchlake.sources.workspace import durable, fresh_folder
from batchlake.sources.store import (
    BATCH_COLUMN,
    Store,
    append_batch_once,
    append_batches,
    append_run_once,
    append_runs,
    batch_exists,
    read_envelopes,
    read_runs,
    read_table,
    replace_table,
)

DEFAULT_ENVIRONMENT = "synthetic"
REJECTED = "Rejected"
FAILED = "Failed"

Clock = Callable[[], dt.datetime]


def as_utc(instant: dt.datetime) -> dt.datetime:
    """The instant with its zone; one without a zone is taken as UTC."""
    return instant if instant.tzinfo else instant.replace(tzinfo=dt.timezone.utc)


def utc_now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc)


class MissingRecordId(ValueError):
    """Raised when a batch offers a row without a source record id."""


def resolve_batch_id(batch_id: str | None) -> str:
    """Strip the id; a null or blank id becomes a fresh UUID; unsafe ids are rejected."""
    clean = (batch_id or "").strip(" \t\n\x0b\f\r")
    if not clean:
        return str(uuid.uuid4())
    return require_safe_batch_id(clean)


def resolve_environment(environment: str | None) -> str:
    """Null means the default environment; any other value, blank included, is kept."""
    return DEFAULT_ENVIRONMENT if environment is None else environment


def enabled_feed_list(manifest: DataFrame) -> list[tuple[str, str, str]]:
    """The enabled (source, entity, landing path pattern) of a manifest, a configuration-sized list."""
    usual = raw_path_pattern(F.col("source_system"), F.col("entity_type"))
    patterns = manifest.where(F.col("enabled_flag") == 1).groupBy("source_system", "entity_type").agg(
        F.max("raw_path_pattern").alias("pattern"))
    return sorted(tuple(row) for row in patterns.select(
        "source_system", "entity_type", F.coalesce("pattern", usual)).collect())


def staged(rows: DataFrame, purpose: str) -> DataFrame:
    """``rows`` written once, ordered by source, so that each source is read on its own."""
    path = fresh_folder(rows.sparkSession, purpose) + "/rows"
    rows.hint("rebalance", "source_system").sortWithinPartitions("source_system").write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def stripped_feeds(feeds: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Feeds with their batch ids stripped of surrounding white space."""
    return {e: f.withColumn("batch_id", strip_text(F.col("batch_id"))) for e, f in feeds.items()}


def enabled_rows(feeds: dict[str, DataFrame], manifest: DataFrame) -> dict[str, DataFrame]:
    """Feed rows whose (source, entity) is enabled in the manifest."""
    enabled = audit.enabled_feeds(manifest)
    return {
        e: f.join(enabled.where(F.col("entity_type") == e).select("source_system"),
                  "source_system", "left_semi").select(*f.columns)
        for e, f in feeds.items()
    }


def _run_row(spark: SparkSession, batch_id: str, environment: str, started_at: dt.datetime,
             completed_at: dt.datetime, manifest_rows: int, offered: int,
             status: str) -> DataFrame:
    row = (batch_id, environment, started_at, completed_at, int(manifest_rows), int(offered),
           status, True)
    return spark.createDataFrame([row], schemas.RUNS)


def ingest_batch(
    feeds: dict[str, DataFrame],
    manifest: DataFrame,
    store: Store,
    batch_id: str | None = None,
    environment: str | None = None,
    started_at: dt.datetime | None = None,
    completed_at: dt.datetime | None = None,
    clock: Clock = utc_now,
) -> DataFrame:
    """Load one feed batch at most once and return this attempt's run row.

    The batch id is resolved and checked before any write. Offered rows are the
    enabled feeds' rows of the batch (repeats counted); a missing record id fails
    the run before anything is written. The manifest is refreshed on every run,
    replays included. A new batch lands its raw files and publishes its
    envelopes; the run row is appended only if the batch has none yet.
    """
    spark = manifest.sparkSession
    started = as_utc(started_at or clock())
    batch = resolve_batch_id(batch_id)
    env = resolve_environment(environment)

    of_batch = {e: f.where(in_batch(F.col("batch_id"), batch)) for e, f in feeds.items()}
    rows = {
        e: f.persist(StorageLevel.MEMORY_AND_DISK)
        for e, f in enabled_rows(stripped_feeds(of_batch), manifest).items()
    }
    try:
        counts = union_feeds([f.select("source_record_id") for f in rows.values()]).agg(
            F.count(F.lit(1)).alias("offered"),
            F.count_if(F.col("source_record_id").isNull()).alias("missing"),
        ).first()
        if counts["missing"]:
            raise MissingRecordId(
                f"batch {batch} offers {counts['missing']} rows without source_record_id")
        manifest_rows = manifest.count()
        enabled = enabled_feed_list(manifest)
        skipped = batch_exists(read_envelopes(spark, store), BATCH_COLUMN, batch)

        replace_table(manifest, store.manifest, store.fmt)
        if not skipped:
            landing.land_batches(rows, enabled, store.landing_root)
            envelopes = stamp_lineage(
                union_feeds([wrap_envelope(f, e) for e, f in rows.items()]), batch, started, env)
            append_batch_once(envelopes, store, batch)
        finished = as_utc(completed_at or clock())
        status = schemas.SKIPPED if skipped else schemas.SUCCEEDED
        run = _run_row(spark, batch, env, started, finished, manifest_rows, counts["offered"],
                       status)
        append_run_once(run, store, batch)
        return run
    finally:
        for f in rows.values():
            f.unpersist()


@dataclass
class PendingLoad:
    """Outcome of one pass over the feeds: per-batch statuses and the run rows written."""

    outcomes: DataFrame
    run_rows: DataFrame
    started_at: dt.datetime
    completed_at: dt.datetime


def plan_batches(feeds: dict[str, DataFrame], manifest: DataFrame, stored: DataFrame) -> DataFrame:
    """One row per stripped feed batch id with its status and counts, oldest first.

    status: 'Rejected' (blank or unsafe id), 'Failed' (an enabled-feed row lacks a
    record id), 'SkippedAlreadyLoaded' (id already in the envelope table) or
    'Succeeded'. offered_count counts enabled-feed rows, repeats included.
    """
    stripped = stripped_feeds(feeds)
    all_rows = union_feeds([f.select("batch_id", "received_at") for f in stripped.values()])
    on_rows = union_feeds([f.select("batch_id", "source_record_id")
                           for f in enabled_rows(stripped, manifest).values()])
    seen = all_rows.groupBy("batch_id").agg(F.min("received_at").alias("first_received_at"))
    offered = on_rows.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("offered_count"),
        F.count_if(F.col("source_record_id").isNull()).alias("missing_ids"))
    in_store = stored.select(F.col(BATCH_COLUMN).alias("batch_id")).distinct() \
        .withColumn("in_store", F.lit(True))
    plan = seen.join(offered, "batch_id", "left").join(in_store, "batch_id", "left")
    status = (
        F.when(~F.coalesce(is_valid_batch_id(F.col("batch_id")), F.lit(False)), REJECTED)
        .when(F.coalesce(F.col("missing_ids"), F.lit(0)) > 0, FAILED)
        .when(F.col("in_store").isNotNull(), schemas.SKIPPED)
        .otherwise(schemas.SUCCEEDED)
    )
    offered_count = F.coalesce(F.col("offered_count"), F.lit(0)).cast("bigint")
    return plan.select(
        F.col("batch_id").alias("ingestion_batch_id"),
        status.alias("status"),
        offered_count.alias("offered_count"),
        F.when(status == schemas.SUCCEEDED, offered_count).otherwise(F.lit(0)).cast("bigint")
        .alias("loaded_count"),
        "first_received_at",
    )


def ingest_pending_batches(
    feeds: dict[str, DataFrame],
    manifest: DataFrame,
    store: Store,
    environment: str | None = None,
    clock: Clock = utc_now,
    alone: Callable[[str], AbstractContextManager] = lambda table: nullcontext(),
) -> PendingLoad:
    """Load every batch of the feeds that the store does not hold, each at most once.

    ``alone`` guards the manifest and the run log, which loaders that work on other batches
    at the same time write too.
    Rejected and failed batches change nothing and do not stop the others. A
    stop at any point is safe to restart: batches published before the stop are
    then skipped and only audited.
    """
    spark = manifest.sparkSession
    started = clock()
    env = resolve_environment(environment)
    plan = durable(plan_batches(feeds, manifest, read_envelopes(spark, store)))
    manifest_rows = manifest.count()
    enabled = enabled_feed_list(manifest)
    with alone("manifest"):
        replace_table(manifest, store.manifest, store.fmt)

    accepted = plan.where(F.col("status") == schemas.SUCCEEDED).select(
        F.col("ingestion_batch_id").alias("batch_id"))
    rows = {
        e: staged(f.join(accepted, "batch_id", "left_semi"), f"accepted-{e}")
        for e, f in enabled_rows(stripped_feeds(feeds), manifest).items()
    }
    landing.land_batches(rows, enabled, store.landing_root)
    envelopes = stamp_lineage(
        union_feeds([wrap_envelope(f, e, keep=["batch_id"]) for e, f in rows.items()]),
        F.col("batch_id"), started, env,
    ).drop("batch_id")
    append_batches(envelopes, store)

    finished = clock()
    with alone("run-log"):
        logged = read_runs(spark, store).select(
            F.col("ingestion_batch_id")).distinct()
        runs = (
            plan.where(F.col("status").isin(schemas.SUCCEEDED, schemas.SKIPPED))
            .join(logged, "ingestion_batch_id", "left_anti")
            .select(
                "ingestion_batch_id",
                F.lit(env).alias("source_environment"),
                timestamp_literal(started).alias("started_at_utc"),
                timestamp_literal(finished).alias("completed_at_utc"),
                F.lit(int(manifest_rows)).cast("int").alias("manifest_row_count"),
                F.col("offered_count").alias("raw_record_count"),
                "status",
                F.lit(True).alias("is_synthetic"),
            )
        )
        runs = durable(runs)
        append_runs(runs, store)
    outcomes = plan.orderBy("first_received_at", "ingestion_batch_id").select(
        "ingestion_batch_id", "status", "offered_count", "loaded_count")
    return PendingLoad(outcomes, runs, started, finished)


def recover_unaudited_batches(store: Store, manifest_rows: int, started_at: dt.datetime,
                              completed_at: dt.datetime) -> DataFrame:
    """Write the missing run rows of batches whose envelopes were published without one.

    The retry finds such a batch loaded, so its status is 'SkippedAlreadyLoaded'
    and its offered count is the envelope rows stored for it. Batches that have
    run rows are left as they are. Returns the rows appended.
    """
    spark = SparkSession.getActiveSession()
    env = read_envelopes(spark, store)
    logged = read_runs(spark, store).select(
        F.col("ingestion_batch_id").alias(BATCH_COLUMN)).distinct()
    missing = (
        env.groupBy(BATCH_COLUMN).agg(
            F.count(F.lit(1)).alias("raw_record_count"),
            F.min("_source_environment").alias("source_environment"))
        .join(logged, BATCH_COLUMN, "left_anti")
    )
    rows = missing.select(
        F.col(BATCH_COLUMN).alias("ingestion_batch_id"),
        "source_environment",
        timestamp_literal(started_at).alias("started_at_utc"),
        timestamp_literal(completed_at).alias("completed_at_utc"),
        F.lit(int(manifest_rows)).cast("int").alias("manifest_row_count"),
        F.col("raw_record_count").cast("bigint"),
        F.lit(schemas.SKIPPED).alias("status"),
        F.lit(True).alias("is_synthetic"),
    )
    rows = durable(rows)
    append_runs(rows, store)
    return rows


def ingest_landed_files(lines: DataFrame, manifest: DataFrame, store: Store,
                        started_at: dt.datetime, environment: str | None = None,
                        ) -> tuple[DataFrame, DataFrame]:
    """Build envelopes from landed JSON Lines and publish new batches once.

    Returns (envelopes kept, quarantined lines). Lines of feeds not enabled in the
    manifest, and of batch ids the store already holds, are skipped rather than
    quarantined; good lines whose path has an unsafe batch id, or an entity without a
    declared schema, are quarantined. The
    quarantine is written first and leaves out lines it already holds, so that a
    stopped load can be repeated. Envelopes carry their source file and line for lineage.
    """
    spark = manifest.sparkSession
    env = resolve_environment(environment)
    stored = read_envelopes(spark, store).select(
        F.col(BATCH_COLUMN).alias("batch_id")).distinct()
    classified = landing.loadable_lines(landing.lines_in_scope(
        landing.classify_lines(lines), audit.enabled_feeds(manifest), stored))
    bad = durable(landing.bad_lines(classified))
    quarantine = store.root.rstrip("/") + "/bronze_quarantine"
    held = read_table(spark, quarantine, bad.schema, store.fmt).select("file_path", "line_number")
    durable(bad.join(held, ["file_path", "line_number"], "left_anti")).write.format(store.fmt).mode(
        "append").save(quarantine)
    envelopes = stamp_lineage(
        landing.good_line_payloads(classified).withColumn("schema_version", F.lit(schemas.SCHEMA_VERSION)),
        F.col("batch_id"), started_at, env,
    ).select(*schemas.ENVELOPE.fieldNames(), "_source_file", "_source_line")
    envelopes = durable(envelopes)
    append_batches(envelopes.select(*schemas.ENVELOPE.fieldNames()), store)
    return envelopes, bad


def land_raw_json(feeds: dict[str, DataFrame], manifest: DataFrame, landing_root: str,
                  batch_id: str) -> DataFrame:
    """Land one batch's enabled feeds as JSON Lines and read the lines back."""
    batch = require_safe_batch_id(batch_id)
    spark = manifest.sparkSession
    of_batch = {e: f.where(in_batch(F.col("batch_id"), batch)) for e, f in feeds.items()}
    rows = enabled_rows(stripped_feeds(of_batch), manifest)
    enabled = enabled_feed_list(manifest)
    landing.land_batches(rows, enabled, landing_root)
    landed = {(source, e) for e, f in rows.items()
              for (source,) in f.select("source_system").distinct().collect()}
    return landing.read_landed(spark, landing_root, sorted({
        landing.batch_folder(pattern, batch) for source, e, pattern in enabled if (source, e) in landed}))


@dataclass
class Attempt:
    number: int
    status: str
    error: str | None
    started_at: dt.datetime
    finished_at: dt.datetime


@contextmanager
def cancelled_after(seconds: float) -> Iterator[None]:
    """Cancel the Spark jobs that this block still runs, or starts, after ``seconds``."""
    context = SparkSession.getActiveSession().sparkContext
    tag, done = f"limited-{uuid.uuid4().hex}", threading.Event()

    def watch() -> None:
        ended = done.wait(seconds)
        while not ended:
            context.cancelJobsWithTag(tag)
            ended = done.wait(1)

    context.addJobTag(tag)
    watcher = threading.Thread(target=watch, daemon=True)
    watcher.start()
    try:
        yield
    finally:
        done.set()
        watcher.join()
        context.removeJobTag(tag)


def run_with_retries(job: Callable[[], DataFrame], retries: int = 2, delay_seconds: float = 60.0,
                     timeout_seconds: float = 12 * 3600, sleep: Callable[[float], None] = time.sleep,
                     clock: Clock = utc_now) -> tuple[DataFrame | None, list[Attempt]]:
    """Run ``job``; on failure retry up to ``retries`` times, ``delay_seconds`` apart.

    All attempts together take at most ``timeout_seconds``: then the Spark jobs of a running
    attempt are cancelled, which fails it, and no other starts. The job must be
    replay-safe (as the batch loads are), because a retry repeats it from the start.
    Returns the last successful result (or None) and the attempts made.
    """
    first = clock()
    attempts: list[Attempt] = []
    for number in range(1, retries + 2):
        begun = clock()
        left = timeout_seconds - (begun - first).total_seconds()
        if left <= 0:
            break
        try:
            with cancelled_after(left):
                result = job()
            attempts.append(Attempt(number, "Succeeded", None, begun, clock()))
            return result, attempts
        except Exception as err:  # a failed attempt is recorded and retried
            attempts.append(Attempt(number, "Failed", str(err), begun, clock()))
            if number <= retries:
                sleep(delay_seconds)
    return None, attempts
