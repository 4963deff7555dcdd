"""Envelopes: payload text survives a round trip; lineage is literal; schema is enforced."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from batchlake import schemas
from batchlake.operators import envelope
from batchlake.plans import reports
from batchlake.sources.tables import read_feeds

# Made-up feed rows for the test: odd text, nulls, extreme numbers.
ODD_TEXT = ["Zürich \"quoted\"\ttab\nnew line", "back\\slash", "", "emoji \U0001F600", None]


def buyer_rows():
    rows = []
    for i, text in enumerate(ODD_TEXT):
        rows.append((f" b{i} ", f"s-buyer-{i}", f"s-buyer-{i}", text, "Public agency", "X",
                     "EX", None, None, "s", i % 2 == 0, dt.datetime(2026, 5, 1, tzinfo=dt.timezone.utc)))
    return rows


def test_wrap_keeps_every_value(spark):
    feed = spark.createDataFrame(buyer_rows(), schemas.BUYER_FEED)
    env = envelope.wrap_envelope(feed, "buyers").collect()
    assert len(env) == len(ODD_TEXT)
    for row, src in zip(sorted(env, key=lambda r: r.source_record_id), sorted(buyer_rows(), key=lambda r: r[1])):
        payload = json.loads(row.raw_payload_json)
        assert list(payload) == sorted(payload)
        assert payload["buyer_name"] == src[3]
        assert payload["website"] is None and "website" in payload
        assert "batch_id" not in payload and "received_at" not in payload


def test_roundtrip_mismatches_empty_on_odd_values(spark):
    opp = spark.createDataFrame([
        ("b", "r1", "o1", None, "té\t\"x\"\n", None, None, None, None, None, None,
         None, None, None, None, None, 1.23456789e7, None, None, "s", True,
         dt.datetime(2026, 5, 1, tzinfo=dt.timezone.utc)),
        ("b", "r2", "o2", None, None, None, None, None, None, None, None, None, None, None,
         None, None, 1e-4, None, None, "s", None, dt.datetime(2026, 5, 1, tzinfo=dt.timezone.utc)),
        ("b", None, None, None, None, None, None, None, None, None, None, None, None, None,
         None, None, -0.5, None, None, "s", False, dt.datetime(2026, 5, 1, tzinfo=dt.timezone.utc)),
    ], schemas.OPPORTUNITY_FEED)
    assert envelope.roundtrip_mismatches(opp, "opportunities").count() == 0


def test_roundtrip_on_tables(spark, sf001):
    assert reports.envelope_roundtrip_check(spark, sf001).count() == 0


def test_wrap_counts_every_row(spark, sf001):
    feeds = read_feeds(spark, sf001)
    total = sum(f.count() for f in feeds.values())
    assert reports.wrap_envelope(spark, sf001).count() == total


def test_stamp_is_time_zone_independent(spark):
    df = spark.createDataFrame([(1,)], "x int")
    instant = dt.datetime(2026, 1, 1, 12, 0, tzinfo=dt.timezone.utc)
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        a = envelope.stamp_lineage(df, "b", instant, "e").select(
            F.unix_micros("_ingested_at_utc")).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert a == int(instant.timestamp() * 1_000_000)


def test_enforce_schema_fails_on_null(spark):
    rows = [("buyers", "s", None, "1.0", "{}", "b", dt.datetime(2026, 1, 1), "e", True)]
    df = spark.createDataFrame(rows, schemas.nullable(schemas.ENVELOPE))
    with pytest.raises(Exception, match="source_record_id"):
        envelope.enforce_schema(df, schemas.ENVELOPE).collect()


def test_enforce_schema_rejects_wrong_type(spark):
    df = spark.createDataFrame([(1, "x")], "entity_type int, source_system string")
    with pytest.raises(envelope.SchemaViolation):
        envelope.enforce_schema(df, schemas.ENVELOPE)


def test_union_keeps_duplicates(spark):
    a = spark.createDataFrame([(1,), (1,)], "x int")
    assert envelope.union_feeds([a, a]).count() == 4


def test_canonical_json_rows_parse_back_to_the_table(spark, sf001):
    opps = spark.read.parquet(f"{sf001}/opportunity_feed.parquet")
    rows = opps.collect()
    texts = [r.row_json for r in reports.canonical_json_rows(spark, sf001).collect()]
    assert len(texts) == len(rows)

    def as_dict(r):
        d = r.asDict()
        d["received_at"] = r.received_at.strftime("%Y-%m-%d %H:%M:%S.%f")
        return json.dumps(d, sort_keys=True)

    want = sorted(as_dict(r) for r in rows)
    got = sorted(json.dumps(json.loads(t), sort_keys=True) for t in texts)
    assert got == want
    assert all(list(json.loads(t)) == sorted(json.loads(t)) for t in texts)
