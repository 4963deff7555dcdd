"""Rows are never lost without an error: replaces, foreign batches, nulls, odd ids and zones."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from batchlake import schemas
from batchlake.functions.json import parse_payload
from batchlake.functions.text import batch_id_verdict, require_safe_batch_id
from batchlake.operators.envelope import enforce_schema, stamp_lineage
from batchlake.operators import synth
from batchlake.operators.synth import numbered
from batchlake.plans.ingest import as_utc
from batchlake.sources.store import Store, append_batch_once, replace_table
from batchlake.streaming import feeds


@pytest.mark.parametrize("folder", ["plain", "with space"])
def test_replace_keeps_rows_read_by_another_spelling(spark, workdir, folder):
    path = os.path.join(workdir, folder)
    spark.range(5).write.parquet(path)
    other = os.path.relpath(path)
    replace_table(spark.read.parquet("file:" + path).where("id > 0"), other)
    assert sorted(r.id for r in spark.read.parquet(path).collect()) == [1, 2, 3, 4]


def envelopes(spark, batches):
    rows = [("buyers", "s", f"r{k}", "1.0", "{}", b) for k, b in enumerate(batches)]
    df = spark.createDataFrame(rows, "entity_type string, source_system string, source_record_id string,"
                                     " schema_version string, raw_payload_json string, b string")
    return stamp_lineage(df, F.col("b"), dt.datetime(2026, 8, 1), "test").select(*schemas.ENVELOPE.fieldNames())


def test_row_of_another_batch_fails_the_write(spark, workdir):
    with pytest.raises(Exception, match="row of another batch"):
        append_batch_once(envelopes(spark, ["a", "b"]), Store(workdir), "a")
    assert append_batch_once(envelopes(spark, ["a", "a"]), Store(workdir), "a")


def test_null_record_id_fails_a_count(spark):
    bad = envelopes(spark, ["a"]).withColumn("source_record_id", F.lit(None).cast("string"))
    with pytest.raises(Exception, match="source_record_id holds a null"):
        enforce_schema(bad, schemas.ENVELOPE).count()


@pytest.mark.parametrize("ending", ["\n", " ", "\u0085"])
def test_batch_id_with_a_line_ending_is_refused(spark, ending):
    with pytest.raises(ValueError):
        require_safe_batch_id("b1" + ending)
    sent = spark.createDataFrame([("b1 ",), ("b1\u0085",)], "b string")
    assert {r[0] for r in sent.select(batch_id_verdict(F.col("b"))).collect()} == {"rejected"}


def test_only_one_whole_object_is_parsed(spark):
    texts = ['{"buyer_id":"x"}', '{"buyer_id":"x"} junk', '{"buyer_id":"x"},{"a":1}', "[1]", "", None]
    rows = spark.createDataFrame([(t,) for t in texts], "t string")
    parsed = rows.select(parse_payload(F.col("t"), schemas.PAYLOADS["buyers"]).alias("p"))
    assert [r[0] for r in parsed.select("p.buyer_id").collect()] == ["x", None, None, None, None, None]


def test_generated_numbers_use_many_tasks(spark):
    sources = spark.createDataFrame([(f"s{k}", 300_000) for k in range(4)], "source_system string, c int")
    rows = numbered(sources, "c")
    assert rows.count() == 1_200_000
    assert rows.select(F.spark_partition_id()).distinct().count() > 1


def test_time_without_a_zone_is_utc():
    assert as_utc(dt.datetime(2026, 8, 1, 5)).isoformat() == "2026-08-01T05:00:00+00:00"


# Made-up sources, feeds and landed lines for the tests below.
SOURCES = "source_system string, source_display_name string, source_base_url string, source_type string, source_index int"


def test_source_without_a_buyer_feed_still_gets_opportunities(spark):
    sources = spark.createDataFrame([("a", "A", "http://a.example", "city", 1), ("b", "B", "http://b.example", "city", 2)],
                                    SOURCES)
    manifest = synth.build_manifest(sources).where("NOT (source_system = 'b' AND entity_type = 'buyers')")
    rows = synth.synthetic_payloads(sources, manifest, 42)[schemas.OPPORTUNITIES]
    assert {r[0]: r[1] for r in rows.groupBy("source_system").count().collect()} == {"a": 60, "b": 60}
    assert rows.where("source_system = 'b'").select("buyer_id").distinct().count() == 6


def test_generated_buyers_are_not_joined(spark):
    sources = spark.createDataFrame([("a", "A", "http://a.example", "city", 1)], SOURCES)
    buyers = {(r.buyer_id, r.buyer_name) for r in synth.generate_buyers(sources, 7, 42).collect()}
    rows = synth.generate_opportunities(sources, 500, 7, 42)
    assert {(r.buyer_id, r.buyer_name) for r in rows.collect()} == buyers
    assert "Join" not in rows._jdf.queryExecution().toString()


def test_streamed_lines_with_an_unsafe_batch_id_are_quarantined(spark, workdir):
    good = '{"source_record_id":"r1"}'
    lines = [(f"Files/raw/s/{entity}/batch_id={batch}/part-0.json", k, good, dt.datetime(2026, 8, 1))
             for k, (entity, batch) in enumerate([("buyers", "b1"), ("buyers", "b 1"), ("awards", "b1")])]
    spark.createDataFrame(lines, schemas.LANDED_LINES).write.parquet(workdir + "/lines")
    manifest = spark.createDataFrame([("s", "buyers", 1), ("s", "awards", 1)],
                                     "source_system string, entity_type string, enabled_flag int")
    none = spark.createDataFrame([], "_ingestion_batch_id string")
    stream = feeds.read_table_stream(spark, workdir + "/lines", schemas.LANDED_LINES)
    for name, part in zip(("good", "bad"), feeds.landed_envelope_streams(stream, manifest, none, "test"), strict=True):
        feeds.write_files(part, f"{workdir}/{name}", f"{workdir}/progress-{name}").awaitTermination()
    bad = {(r.line_number, r.reason) for r in spark.read.parquet(workdir + "/bad").collect()}
    assert bad == {(1, "unsafe_batch_id"), (2, "unknown_entity")}
    assert [r._source_line for r in spark.read.parquet(workdir + "/good").collect()] == [0]
