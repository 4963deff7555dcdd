"""The current-state merge equals applying batches one by one; a restart applies nothing twice."""

from __future__ import annotations

import datetime as dt
import json
import os

from pyspark.sql import functions as F

from batchlake import schemas
from batchlake.plans import current_state

T0 = dt.datetime(2026, 9, 1)


def feed_rows():
    # Made-up buyer rows: batches arrive out of id order, one id repeats within a
    # batch with two payloads, one batch id needs stripping, one is unsafe.
    def row(batch, rid, name, hours):
        return (batch, rid, rid, name, "T", "X", "EX", "R", None, "s", True,
                T0 + dt.timedelta(hours=hours))
    return [
        row("b2", "r1", "first", 1), row("b2", "r2", "zeta", 1), row("b2", "r2", "alpha", 1),
        row(" b1 ", "r1", "second", 5), row("b1", "r3", "new", 5),
        row("b0", "r4", "late", 9), row("bad/id", "r1", "never", 10),
        row("old", "r1", "stored-batch", 0), row("b0", None, "no id", 9),
    ]


def brute_force(start, rows):
    state = dict(start)
    batches = {}
    for r in rows:
        b = r[0].strip()
        if not b or "/" in b or b == "old":
            continue
        batches.setdefault(b, []).append(r)
    order = sorted(batches, key=lambda b: (min(r[-1] for r in batches[b]), b))
    for b in order:
        best = {}
        for r in batches[b]:
            if r[1] is None:
                continue
            payload = {"buyer_id": r[2], "buyer_name": r[3], "buyer_type": "T", "country": "X",
                       "country_code": "EX", "is_synthetic": True, "region": "R",
                       "source_record_id": r[1], "source_system": "s", "website": None}
            text = json.dumps(payload, sort_keys=True, separators=(",", ":"))
            key = ("buyers", "s", r[1])
            if key not in best or text > best[key][0]:
                best[key] = (text, b)
        for k, v in best.items():
            state[k] = v
    return {k: (json.loads(v[0]), v[1]) for k, v in state.items()}


def test_merge_matches_sequential_application(spark, workdir):
    start = [("buyers", "s", "r1", "1.0", '{"buyer_name": "old"}', "old", T0, "e", True),
             ("buyers", "s", "r9", "1.0", '{"buyer_name": "kept"}', "old", T0, "e", True)]
    raw = spark.createDataFrame(start, schemas.nullable(schemas.ENVELOPE))
    feed = spark.createDataFrame(feed_rows(), schemas.BUYER_FEED)
    state_path, log_path = os.path.join(workdir, "state"), os.path.join(workdir, "log")
    current_state.bootstrap_state(raw, state_path)
    stored = raw.select(F.col("_ingestion_batch_id").alias("batch_id")).distinct()
    applied = current_state.merge_batches({"buyers": feed}, stored, state_path, log_path, T0)
    assert [r.batch_id for r in applied.orderBy("first_received_at").collect()] == ["b2", "b1", "b0"]
    got = {(r.entity_type, r.source_system, r.source_record_id):
           (json.loads(r.raw_payload_json), r._ingestion_batch_id)
           for r in current_state.read_state(spark, state_path).collect()}
    want = brute_force({("buyers", "s", "r1"): ('{"buyer_name": "old"}', "old"),
                        ("buyers", "s", "r9"): ('{"buyer_name": "kept"}', "old")}, feed_rows())
    assert got == want
    assert got[("buyers", "s", "r2")][0]["buyer_name"] == "zeta"
    files = set(os.listdir(state_path))
    again = current_state.merge_batches({"buyers": feed}, stored, state_path, log_path, T0)
    assert again.count() == 0
    assert current_state.read_state(spark, state_path).count() == len(want)
    assert files <= set(os.listdir(state_path))
    # A later merge wins, even with a batch that arrived before the ones applied so far.
    late = spark.createDataFrame([("b9", "r3", "r3", "corrected", "T", "X", "EX", "R", None, "s", True, T0)],
                                 schemas.BUYER_FEED)
    current_state.merge_batches({"buyers": late}, stored, state_path, log_path, T0 + dt.timedelta(days=1))
    assert files <= set(os.listdir(state_path))
    compacted = os.path.join(workdir, "compacted")
    current_state.compact_state(spark, state_path, compacted)
    state = current_state.read_state(spark, compacted)
    assert state.count() == len(want) == spark.read.parquet(compacted).count()
    assert state.where("source_record_id = 'r3'").first()._ingestion_batch_id == "b9"
