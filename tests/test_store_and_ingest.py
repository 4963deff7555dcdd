"""Store writes and the replay scenarios of a batch load, on small feeds built here."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from batchlake import schemas
from batchlake.operators.envelope import stamp_lineage, wrap_envelope
from batchlake.plans import ingest
from batchlake.sources import store as st

T0 = dt.datetime(2026, 8, 1, 6, 0, tzinfo=dt.timezone.utc)
T1 = dt.datetime(2026, 8, 1, 6, 5, tzinfo=dt.timezone.utc)


def manifest_rows(disabled=()):
    rows = []
    for source in ("s1", "s2"):
        for entity, n in (("buyers", 2), ("opportunities", 3)):
            flag = 0 if (source, entity) in disabled else 1
            rows.append((source, source.upper(), "portal", entity, flag, "1.0", n,
                         f"Files/raw/{source}/{entity}/batch_id={{batch_id}}", T0))
    return rows


def buyers(batch="A", null_id=False):
    # Made-up buyer rows for the test.
    rows = []
    for source in ("s1", "s2"):
        for i in (1, 2):
            rid = None if (null_id and i == 2 and source == "s1") else f"{source}-buyer-{i:03d}"
            rows.append((batch, rid, f"{source}-buyer-{i:03d}", f"Bürö {i}", "Public agency",
                         "Example Republic", "EX", "Central", None, source, True, T0))
    return rows


def opportunities(batch="A"):
    # Made-up opportunity rows for the test, one repeated exactly.
    rows = []
    for source in ("s1", "s2"):
        for i in (1, 2, 3):
            oid = f"{source}-opp-{i:04d}"
            rows.append((batch, oid, oid, "X-1", "Title\t\"q\"", "desc\nline", f"{source}-buyer-001",
                         "Bürö 1", None, "Open", "Example Republic", "EX", "Central",
                         "2026-08-01", "2026-08-20", "XCU", 1234.5 if i != 2 else None,
                         "https://x", None, source, True, T0))
    rows.append(rows[0])
    return rows


def feeds(spark, batch="A", null_id=False):
    return {
        "buyers": spark.createDataFrame(buyers(batch, null_id), schemas.BUYER_FEED),
        "opportunities": spark.createDataFrame(opportunities(batch), schemas.OPPORTUNITY_FEED),
    }


@pytest.fixture()
def store(workdir):
    return st.Store(os.path.join(workdir, "store"))


def manifest(spark, disabled=()):
    return spark.createDataFrame(manifest_rows(disabled), schemas.MANIFEST)


def test_missing_table_reads_empty(spark, store):
    df = st.read_envelopes(spark, store)
    assert df.count() == 0 and df.columns == schemas.ENVELOPE.fieldNames()


def test_append_batch_once_is_idempotent_and_keeps_text_ids(spark, store):
    env = stamp_lineage(wrap_envelope(feeds(spark)["opportunities"], "opportunities"),
                        "007", T0, "synthetic")
    assert st.append_batch_once(env, store, "007") is True
    assert st.append_batch_once(env, store, "007") is False
    back = st.read_envelopes(spark, store)
    assert back.count() == 7
    assert {r[0] for r in back.select("_ingestion_batch_id").distinct().collect()} == {"007"}


def test_batch_exists_prunes_partitions(spark, store):
    env = stamp_lineage(wrap_envelope(feeds(spark)["buyers"], "buyers"), "b1", T0, "e")
    st.append_batch_once(env, store, "b1")
    plan = st.read_envelopes(spark, store).where(F.col("_ingestion_batch_id") == "b1") \
        ._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(_ingestion_batch_id" in plan


def test_empty_batch_stays_absent(spark, store):
    env = stamp_lineage(wrap_envelope(feeds(spark)["buyers"].limit(0), "buyers"), "e1", T0, "e")
    st.append_batch_once(env, store, "e1")
    assert not st.batch_exists(st.read_envelopes(spark, store), "_ingestion_batch_id", "e1")


def test_replace_table_from_itself_keeps_rows(spark, store):
    st.replace_table(manifest(spark), store.manifest)
    current = st.read_manifest(spark, store)
    st.replace_table(current.withColumn("updated_at_utc", F.lit(T1).cast("timestamp")),
                     store.manifest)
    back = st.read_manifest(spark, store)
    assert back.count() == 4
    assert {r[0] for r in back.select("updated_at_utc").distinct().collect()} == {
        T1.replace(tzinfo=None)}


def test_unsafe_batch_id_rejected_before_any_write(spark, store):
    with pytest.raises(ValueError):
        ingest.ingest_batch(feeds(spark, "a/b"), manifest(spark), store, "a/b", None, T0, T1)
    assert not os.path.exists(store.manifest)


def test_load_then_replay(spark, store):
    f, m = feeds(spark), manifest(spark)
    run = ingest.ingest_batch(f, m, store, " A ", None, T0, T1).first()
    assert run.status == schemas.SUCCEEDED and run.raw_record_count == 11
    assert run.ingestion_batch_id == "A" and run.source_environment == "synthetic"
    again = ingest.ingest_batch(f, m, store, "A", None, T0, T1).first()
    assert again.status == schemas.SKIPPED and again.raw_record_count == 11
    assert st.read_envelopes(spark, store).count() == 11
    runs = st.read_runs(spark, store).collect()
    assert [(r.ingestion_batch_id, r.status) for r in runs] == [("A", schemas.SUCCEEDED)]
    raw_dirs = [d for d, _, files in os.walk(os.path.join(store.root, "Files", "raw"))
                if d.endswith("batch_id=A") and any(x.endswith(".json") for x in files)]
    assert len(raw_dirs) == 4


def test_two_batch_ids_load_the_same_payloads_twice(spark, store):
    m = manifest(spark)
    ingest.ingest_batch(feeds(spark, "A"), m, store, "A", None, T0, T1)
    ingest.ingest_batch(feeds(spark, "B"), m, store, "B", None, T0, T1)
    assert st.read_envelopes(spark, store).count() == 22
    assert st.read_runs(spark, store).count() == 2


def test_blank_id_becomes_uuid(spark, store):
    run = ingest.ingest_batch(feeds(spark, ""), manifest(spark), store, "  ", None, T0, T1).first()
    assert len(run.ingestion_batch_id) == 36


def test_null_record_id_fails_with_nothing_published(spark, store):
    with pytest.raises(ingest.MissingRecordId):
        ingest.ingest_batch(feeds(spark, "A", null_id=True), manifest(spark), store, "A", None,
                            T0, T1)
    assert st.read_envelopes(spark, store).count() == 0
    assert st.read_runs(spark, store).count() == 0


def test_disabled_feed_is_neither_landed_nor_loaded(spark, store):
    m = manifest(spark, disabled={("s2", "opportunities")})
    run = ingest.ingest_batch(feeds(spark), m, store, "A", None, T0, T1).first()
    assert run.raw_record_count == 8
    assert not os.path.exists(os.path.join(store.root, "Files/raw/s2/opportunities"))


def test_stop_before_audit_then_retry_is_audited_as_skipped(spark, store):
    f, m = feeds(spark), manifest(spark)
    env = stamp_lineage(
        wrap_envelope(f["buyers"], "buyers").unionByName(
            wrap_envelope(f["opportunities"], "opportunities")), "A", T0, "synthetic")
    st.append_batch_once(env, store, "A")
    run = ingest.ingest_batch(f, m, store, "A", None, T0, T1).first()
    assert run.status == schemas.SKIPPED
    assert [r.status for r in st.read_runs(spark, store).collect()] == [schemas.SKIPPED]
    assert st.read_envelopes(spark, store).count() == 11


def test_recover_unaudited_batches(spark, store):
    f = feeds(spark)
    env = stamp_lineage(wrap_envelope(f["buyers"], "buyers"), "R", T0, "staging")
    st.append_batch_once(env, store, "R")
    rows = ingest.recover_unaudited_batches(store, 8, T0, T1).collect()
    assert [(r.ingestion_batch_id, r.raw_record_count, r.source_environment, r.status)
            for r in rows] == [("R", 4, "staging", schemas.SKIPPED)]
    assert ingest.recover_unaudited_batches(store, 8, T0, T1).count() == 0


def test_pending_batches_statuses_and_restart(spark, store):
    m = manifest(spark)
    parts = [feeds(spark, b, null_id=(b == "F")) for b in ("A", "B", "F", "bad/id", " ")]
    merged = {e: parts[0][e] for e in parts[0]}
    for p in parts[1:]:
        merged = {e: merged[e].unionByName(p[e]) for e in merged}
    env = stamp_lineage(wrap_envelope(feeds(spark, "B")["buyers"], "buyers"), "B", T0, "e")
    st.append_batch_once(env, store, "B")
    clock = iter([T0, T1, T0, T1])
    result = ingest.ingest_pending_batches(merged, m, store, None, lambda: next(clock))
    got = {r.ingestion_batch_id: (r.status, r.loaded_count) for r in result.outcomes.collect()}
    assert got == {"A": (schemas.SUCCEEDED, 11), "B": (schemas.SKIPPED, 0),
                   "F": (ingest.FAILED, 0), "bad/id": (ingest.REJECTED, 0),
                   "": (ingest.REJECTED, 0)}
    again = ingest.ingest_pending_batches(merged, m, store, None, lambda: next(clock))
    assert {r.ingestion_batch_id: r.status for r in again.outcomes.collect()}["A"] == schemas.SKIPPED
    counts = {r[0]: r[1] for r in st.read_envelopes(spark, store)
              .groupBy("_ingestion_batch_id").count().collect()}
    assert counts == {"A": 11, "B": 4}
    runs = sorted((r.ingestion_batch_id, r.status) for r in st.read_runs(spark, store).collect())
    assert runs == [("A", schemas.SUCCEEDED), ("B", schemas.SKIPPED)]


def test_run_with_retries_retries_twice(spark):
    calls, sleeps = [], []

    def job():
        calls.append(1)
        raise RuntimeError("boom")

    result, attempts = ingest.run_with_retries(job, sleep=sleeps.append)
    assert result is None and len(calls) == 3 and sleeps == [60.0, 60.0]
    assert [a.status for a in attempts] == ["Failed"] * 3


def test_running_attempt_is_ended_at_the_limit(spark):
    def endless():
        return spark.range(10**15).selectExpr("sum(hash(id))").first()

    result, attempts = ingest.run_with_retries(endless, timeout_seconds=2, sleep=lambda _: None)
    assert result is None and [a.status for a in attempts] == ["Failed"]


def test_replay_with_other_data_keeps_first_load(spark, store):
    m = manifest(spark)
    ingest.ingest_batch(feeds(spark, "A"), m, store, "A", None, T0, T1)
    other = feeds(spark, "A")
    other = {e: f.withColumn("source_record_id", F.concat(F.col("source_record_id"), F.lit("-x")))
             for e, f in other.items()}
    run = ingest.ingest_batch(other, m, store, "A", None, T0, T1).first()
    assert run.status == schemas.SKIPPED
    ids = {r[0] for r in st.read_envelopes(spark, store).select("source_record_id").collect()}
    assert not any(i.endswith("-x") for i in ids)


def test_two_blank_ids_run_under_two_uuids(spark, store):
    # A blank run id becomes a fresh UUID; feed rows belong to a run by their batch
    # id, so no sent rows carry the new id and each run audits an empty batch.
    m = manifest(spark)
    a = ingest.ingest_batch(feeds(spark, ""), m, store, "", None, T0, T1).first()
    b = ingest.ingest_batch(feeds(spark, ""), m, store, None, None, T0, T1).first()
    assert a.ingestion_batch_id != b.ingestion_batch_id
    assert a.status == b.status == schemas.SUCCEEDED
    assert a.raw_record_count == b.raw_record_count == 0
    assert st.read_runs(spark, store).count() == 2


def test_empty_feed_reconciles_to_zero(spark, store):
    from batchlake.operators import audit
    m = manifest(spark)
    f = feeds(spark)
    f["buyers"] = f["buyers"].where(F.col("source_system") != "s2")
    ingest.ingest_batch(f, m, store, "A", None, T0, T1)
    got = {(r.source_system, r.entity_type): (r.expected, r.actual, r.ok) for r in
           audit.reconcile_counts(st.read_envelopes(spark, store), m, "A").collect()}
    assert got[("s2", "buyers")] == (2, 0, False)
    assert got[("s1", "buyers")] == (2, 2, True)
    assert got[("s1", "opportunities")] == (3, 4, False)


def test_all_null_payload_column_loads(spark, store):
    f = feeds(spark, "N")
    run = ingest.ingest_batch(f, manifest(spark), store, "N", None, T0, T1).first()
    assert run.status == schemas.SUCCEEDED
    payload = st.read_envelopes(spark, store).where(F.col("entity_type") == "buyers").first()
    assert json.loads(payload.raw_payload_json)["website"] is None
    landed = spark.read.text(os.path.join(store.root, "Files/raw/s1/buyers/batch_id=N")).first()[0]
    assert "website" not in json.loads(landed)


def test_unavailable_format_fails_before_publishing(spark, workdir):
    # A format whose package is not installed fails the write; nothing is published.
    store = st.Store(os.path.join(workdir, "other"), fmt="no_such_format")
    env = stamp_lineage(wrap_envelope(feeds(spark)["buyers"], "buyers"), "A", T0, "e")
    with pytest.raises(Exception):
        st.append_batches(env, store)
    assert not os.path.exists(store.envelopes)
