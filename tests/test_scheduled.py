"""The scheduled synthetic load retries failed attempts and loads a run id at most once."""

from __future__ import annotations

import datetime as dt
import os

from batchlake import schemas
from batchlake.operators import synth
from batchlake.plans import scheduled
from batchlake.sources import store as st

T0 = dt.datetime(2026, 8, 1, 6, 0, tzinfo=dt.timezone.utc)


def sources(spark):
    return spark.createDataFrame([
        ("alpha", "Alpha", "https://a.example.org", "national_portal", 1),
        ("beta", "Beta", "https://b.example.org", "municipal_portal", 2),
    ], schemas.PORTAL_SOURCES)


def test_retry_then_replay(spark, workdir, monkeypatch):
    src = sources(spark)
    manifest = synth.build_manifest(src, synth.DEFAULT_ENTITIES, T0)
    store = st.Store(os.path.join(workdir, "store"))
    real = scheduled.ingest_batch
    calls, sleeps = [], []

    def flaky(*args, **kwargs):
        calls.append(1)
        if len(calls) == 1:
            raise RuntimeError("storage unavailable")
        return real(*args, **kwargs)

    monkeypatch.setattr(scheduled, "ingest_batch", flaky)
    run, attempts, batch = scheduled.scheduled_synthetic_load(
        src, manifest, store, " run-1 ", sleep=sleeps.append, clock=lambda: T0)
    assert batch == "run-1" and sleeps == [60.0]
    assert [a.status for a in attempts] == ["Failed", "Succeeded"]
    assert run.first().status == schemas.SUCCEEDED and run.first().raw_record_count == 132
    first = sorted(r.raw_payload_json for r in st.read_envelopes(spark, store).collect())
    assert len(first) == 132

    monkeypatch.setattr(scheduled, "ingest_batch", real)
    again, attempts, _ = scheduled.scheduled_synthetic_load(
        src, manifest, store, "run-1", sleep=sleeps.append, clock=lambda: T0)
    assert again.first().status == schemas.SKIPPED
    assert sorted(r.raw_payload_json for r in st.read_envelopes(spark, store).collect()) == first
    assert st.read_runs(spark, store).count() == 1


def test_same_seed_same_rows(spark):
    src = sources(spark)
    manifest = synth.build_manifest(src, synth.DEFAULT_ENTITIES, T0)
    a = synth.synthetic_feeds(src, manifest, 7, "b", T0)["opportunities"].collect()
    b = synth.synthetic_feeds(src.repartition(2), manifest, 7, "b", T0)["opportunities"].collect()
    assert sorted(a) == sorted(b) and len(a) == 120
