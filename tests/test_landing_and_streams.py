"""Landed lines: reasons for bad lines, payloads of good ones; streams equal batch results."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from batchlake import schemas
from batchlake.operators import audit
from batchlake.plans import ingest
from batchlake.sources.store import Store, append_batches, read_envelopes
from batchlake.streaming import feeds as sf, quiet_batches

B = "Files/raw/s/buyers/batch_id=b1/part-0.json"
O = "Files/raw/s/opportunities/batch_id=b1/part-0.json"
T0 = dt.datetime(2026, 9, 1)

# Made-up landed lines: truncated, empty, trailing text, wrong types, missing ids.
LINES = [
    (B, 1, '{"source_record_id":"x","buyer_id":"x","extra":1}', "good"),
    (B, 2, "", "empty"),
    (B, 3, " \t ", "empty"),
    (B, 4, '{"source_record_id":"x","buyer_id":', "not_json"),
    (B, 5, '{"a":1} {"b":2}', "not_json"),
    (B, 6, "[1,2]", "not_json"),
    (B, 7, '{"source_record_id":5}', "bad_type"),
    (B, 8, '{"source_record_id":""}', "missing_record_id"),
    (O, 1, '{"source_record_id":"o","estimated_value":"1,234.50"}', "bad_type"),
    (O, 2, '{"source_record_id":"o","estimated_value":12,"is_synthetic":true,"title":"Zürich \\"q\\"\\t"}', "good"),
    (O, 3, "null", "not_json"),
    (O, 4, '{"source_record_id":null}', "missing_record_id"),
    (O, 5, '{"source_record_id":"p","is_synthetic":"true"}', "bad_type"),
]


def lines(spark):
    return spark.createDataFrame([(f, n, line, T0) for f, n, line, _ in LINES], schemas.LANDED_LINES)


def test_land_and_read_back(spark, workdir):
    feed = spark.createDataFrame([
        ("b1", "r1", "s-buyer-001", "Bürö", None, "X", "EX", None, None, "s", True, T0),
        ("b1", "r1", "s-buyer-001", "Bürö", None, "X", "EX", None, None, "s", True, T0),
        ("b2", "r2", "s-buyer-002", "Other", None, "X", "EX", None, None, "s", True, T0),
    ], schemas.BUYER_FEED)
    manifest = spark.createDataFrame(
        [("s", "S", "p", "buyers", 1, "1.0", 2, "Files/raw/s/buyers/batch_id={batch_id}", T0)],
        schemas.MANIFEST)
    back = ingest.land_raw_json({"buyers": feed}, manifest, workdir, "b1").collect()
    assert len(back) == 2
    for r in back:
        assert r.raw_path == "Files/raw/s/buyers/batch_id=b1"
        p = json.loads(r.payload_json)
        assert p["buyer_name"] == "Bürö" and "region" not in p and "batch_id" not in p
    assert os.path.isdir(os.path.join(workdir, "Files/raw/s/buyers/batch_id=b1"))
    assert not os.path.exists(os.path.join(workdir, "Files/raw/s/buyers/batch_id=b2"))


def test_stream_counts_survive_restart(spark, workdir):
    rows = [("buyers", "s", f"r{i}", "1.0", "{}", f"b{i % 3}", T0 + dt.timedelta(hours=i), "e", True)
            for i in range(30)]
    env = spark.createDataFrame(rows, schemas.nullable(schemas.ENVELOPE))
    src, sink, ckpt = (os.path.join(workdir, x) for x in ("src", "sink", "ckpt"))
    for part in (env.where(F.col("_ingested_at_utc") < T0 + dt.timedelta(hours=15)),
                 env.where(F.col("_ingested_at_utc") >= T0 + dt.timedelta(hours=15))):
        part.coalesce(1).write.mode("append").parquet(src)
        stream = sf.read_table_stream(spark, src, schemas.ENVELOPE)
        sf.write_updates(sf.batch_count_updates(stream), sink, ckpt).awaitTermination()
    got = {r[0]: r[1] for r in sf.batch_counts(spark, sink).collect()}
    want = {r[0]: r[1] for r in audit.count_by_batch(env).collect()}
    assert got == want == {"b0": 10, "b1": 10, "b2": 10}


def test_stream_feed_ingest_exactly_once(spark, workdir):
    manifest = spark.createDataFrame(
        [("s", "S", "p", "buyers", 1, "1.0", 2, "Files/raw/s/buyers/batch_id={batch_id}", T0)],
        schemas.MANIFEST)
    store = Store(os.path.join(workdir, "store"))
    old = spark.createDataFrame([("buyers", "s", "r0", "1.0", "{}", "old", T0, "e", True)],
                                schemas.nullable(schemas.ENVELOPE))
    append_batches(old, store)
    # Made-up feed rows: a stored batch, an unsafe id, a null id and a repeated row.
    rows = [(b, rid, "x", "n", None, "X", "EX", None, None, "s", True, T0 + dt.timedelta(hours=i))
            for i, (b, rid) in enumerate([(" new ", "r1"), ("new", "r1"), ("old", "r2"),
                                          ("a/b", "r3"), ("new", None), ("n2", "r4")])]
    feed = spark.createDataFrame(rows, schemas.BUYER_FEED)
    src = os.path.join(workdir, "src")
    for i, part in enumerate((feed.limit(3), feed.subtract(feed.limit(3)))):
        part.coalesce(1).write.mode("append").parquet(src)
        stream = sf.read_table_stream(spark, src, schemas.BUYER_FEED)
        stored = sf.batches_at_start(spark, store, os.path.join(workdir, "c1"))
        assert [r[0] for r in stored.collect()] == ["old"]
        good, bad = sf.envelope_streams({"buyers": stream}, manifest, stored, "e")
        sf.write_envelopes(good, store, os.path.join(workdir, "c1")).awaitTermination()
        sf.write_files(bad, os.path.join(workdir, "bad"), os.path.join(workdir, "c2")).awaitTermination()
    out = read_envelopes(spark, store).collect()
    assert sorted((r._ingestion_batch_id, r.source_record_id) for r in out) == [
        ("n2", "r4"), ("new", "r1"), ("new", "r1"), ("old", "r0")]
    # A batch load of the same feed afterwards skips what was streamed.
    plan = ingest.plan_batches({"buyers": feed}, manifest, read_envelopes(spark, store))
    assert {r.ingestion_batch_id: r.status for r in plan.collect()}["n2"] == schemas.SKIPPED
    # A micro-batch published again after a stop leaves the same rows.
    again = read_envelopes(spark, store).where("_ingestion_batch_id = 'n2'")
    sf.publish_micro_batch(again, store, may_repeat=True)
    assert sorted(read_envelopes(spark, store).collect()) == sorted(out)
    bad = spark.read.parquet(os.path.join(workdir, "bad")).collect()
    assert sorted(r.reason for r in bad) == ["invalid_batch_id", "missing_record_id"]


def test_a_quiet_batch_is_audited_once(spark, workdir):
    """Made-up arrivals, in minutes; the stream stops and starts again between the parts."""
    manifest = spark.createDataFrame([("s", "buyers", 1), ("s", "opportunities", 1), ("off", "buyers", 0)],
                                     "source_system string, entity_type string, enabled_flag int")
    stored = spark.createDataFrame([("held",)], "_ingestion_batch_id string")
    parts = [
        {"buyers": [("s", " a ", 0), ("s", "a", 60), ("off", "a", 90), ("s", "held", 5), ("s", "a/b", 6)],
         "opportunities": [("s", "a", 120), ("s", "a", 120)]},
        {"buyers": [("s", None, 300)], "opportunities": [("s", "a", 250), ("s", "b", 251), ("s", None, 300)]},
        {"buyers": [("s", "b", 311), ("s", None, 900)], "opportunities": [("s", None, 900)]},
    ]
    seen = []
    for number, part in enumerate(parts):
        for entity, rows in part.items():
            feed = [(batch, source, T0 + dt.timedelta(minutes=m)) for source, batch, m in rows]
            spark.createDataFrame(feed, "batch_id string, source_system string, received_at timestamp") \
                .coalesce(1).write.mode("append").parquet(f"{workdir}/{entity}")
        feeds = {e: sf.read_table_stream(spark, f"{workdir}/{e}", schemas.FEEDS[e]) for e in part}
        quiet_batches.write_audit(quiet_batches.deliveries(feeds, manifest), 3, stored, "test", workdir + "/audits",
                                  workdir + "/late", workdir + "/progress").awaitTermination()
        seen.append({(r.ingestion_batch_id, (r.started_at_utc - T0).seconds // 60,
                      (r.completed_at_utc - T0).seconds // 60, r.raw_record_count, r.status)
                     for r in quiet_batches.read_audits(spark, workdir + "/audits").collect()})
    held, a = ("held", 5, 5, 1, "SkippedAlreadyLoaded"), ("a", 0, 120, 4, "Succeeded")
    assert seen == [{held}, {held, a}, {held, a, ("b", 251, 311, 2, "Succeeded")}]
    late = spark.read.parquet(workdir + "/late").collect()
    assert [(r.batch_id, r.raw_record_count) for r in late] == [("a", 1)]


def test_a_micro_batch_adds_one_file_to_each_batch(spark, workdir):
    rows = spark.range(60).repartition(4).select(
        *[F.lit("x").alias(c) for c in ("entity_type", "source_system")], F.col("id").cast("string").alias("source_record_id"),
        F.lit("1.0").alias("schema_version"), F.lit("{}").alias("raw_payload_json"),
        F.concat(F.lit("b"), F.col("id") % 3).alias("_ingestion_batch_id"), F.lit(T0).alias("_ingested_at_utc"),
        F.lit("e").alias("_source_environment"), F.lit(True).alias("_is_synthetic"))
    store = Store(workdir + "/store")
    sf.publish_micro_batch(rows, store, may_repeat=False)
    files = [f for _, _, names in os.walk(store.envelopes) for f in names if f.endswith(".parquet")]
    assert len(files) == 3 and read_envelopes(spark, store).count() == 60
