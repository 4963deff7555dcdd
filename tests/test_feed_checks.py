"""Feed and store checks on a few rows with stated answers (all rows are made up here)."""

from __future__ import annotations

import datetime as dt

import pytest

from batchlake import schemas
from batchlake.operators import audit, profile

T0 = dt.datetime(2026, 9, 1, tzinfo=dt.timezone.utc)


def rows(spark, schema, *given):
    return spark.createDataFrame(
        [{"received_at": T0, **r} for r in given], schemas.nullable(schema))


def opportunities(spark, *given):
    return rows(spark, schemas.OPPORTUNITY_FEED, *[{"batch_id": "b1", "source_system": "s", **r}
                                                   for r in given])


def buyers(spark, *given):
    return rows(spark, schemas.BUYER_FEED, *[{"batch_id": "b1", "source_system": "s", **r}
                                             for r in given])


def test_orphans_miss_their_buyer_or_name_it_otherwise(spark):
    feed = opportunities(
        spark, {"opportunity_id": "ok", "buyer_id": "1", "buyer_name": "A"},
        {"opportunity_id": "second name", "buyer_id": "1", "buyer_name": "B", "batch_id": " b1 "},
        {"opportunity_id": "case", "buyer_id": "1", "buyer_name": "a"},
        {"opportunity_id": "other batch", "buyer_id": "1", "buyer_name": "A", "batch_id": "b2"},
        {"opportunity_id": "none"})
    known = buyers(spark, {"buyer_id": "1", "buyer_name": "A"}, {"buyer_id": "1", "buyer_name": "A"},
                   {"buyer_id": "1", "buyer_name": "B"})
    got = profile.orphan_opportunities(feed, known).collect()
    assert sorted((r.opportunity_id, r.problem) for r in got) == [
        ("case", "name_mismatch"), ("none", "missing_buyer"), ("other batch", "missing_buyer")]


def test_late_rows_count_from_the_first_row_of_either_feed(spark):
    day = dt.timedelta(days=1)
    feeds = {"buyers": buyers(spark, {"source_record_id": "first"}),
             "opportunities": opportunities(
                 spark, {"source_record_id": "on time", "received_at": T0 + day},
                 {"source_record_id": "late", "batch_id": "b1\t",
                  "received_at": T0 + day + dt.timedelta(seconds=1.5)})}
    got = profile.late_feed_rows(feeds).collect()
    assert [(r.source_record_id, r.batch_id, r.delay_seconds) for r in got] == [("late", "b1", 86401)]


def test_repeats_and_conflicts(spark):
    feeds = {"buyers": buyers(spark, {"source_record_id": "x"}),
             "opportunities": opportunities(
                 spark, {"source_record_id": "same", "title": "t"},
                 {"source_record_id": "same", "title": "t"},
                 {"source_record_id": "differs", "title": "t"}, {"source_record_id": "differs"},
                 {"source_record_id": "x"}, {"title": "no id"}, {"title": "other, no id"})}
    repeated = profile.feed_repeated_rows(feeds).collect()
    assert [(r.entity_type, r.source_record_id, r.copies) for r in repeated] == [
        ("opportunities", "same", 2)]
    conflicts = profile.record_id_conflicts(feeds).collect()
    assert [(r.source_record_id, r.rows, r.payloads) for r in conflicts] == [("differs", 2, 2)]


def test_date_window_includes_its_ends(spark):
    dates = {"min": "2026-09-08", "max": "2026-10-16", "short": "2026-09-07", "long": "2026-10-17",
             "unreal": "2026-09-31", "none": None}
    feed = opportunities(
        spark, {"opportunity_id": "slashes", "published_date": "01/09/2026"},
        *[{"opportunity_id": k, "published_date": "2026-09-01", "closing_date": v}
          for k, v in dates.items()])
    got = {r.opportunity_id: r.problem for r in profile.date_window_violations(feed).collect()}
    assert got == {"slashes": "bad_published", "short": "closing_out_of_window",
                   "long": "closing_out_of_window", "unreal": "bad_closing", "none": "bad_closing"}


def test_feeds_outside_the_manifest(spark):
    manifest = spark.createDataFrame(
        [{"source_system": s, "entity_type": "opportunities", "enabled_flag": on}
         for s, on in (("on", 1), ("off", 0))], schemas.nullable(schemas.MANIFEST))
    feeds = {"opportunities": opportunities(
        spark, {"source_system": "on"}, {"source_system": "off"},
        {"source_system": "off", "batch_id": "b1 "}, {"source_system": "new"}),
        "buyers": buyers(spark, {"source_system": "on"})}
    got = {tuple(r) for r in profile.unmanifested_feeds(feeds, manifest).collect()}
    assert got == {("opportunities", "off", "disabled", 2, 1), ("opportunities", "new", "unknown", 1, 1),
                   ("buyers", "on", "unknown", 1, 1)}


def envelopes(spark, *batches):
    return spark.createDataFrame(
        [("opportunities", "s", str(i), "1.0", "{}", b, T0, "x", True) for i, b in enumerate(batches)],
        schemas.ENVELOPE)


def test_run_log_against_store(spark):
    runs = spark.createDataFrame(
        [(b, "x", T0, T0, 1, n, "Succeeded", True)
         for b, n in (("good", 2), ("twice", 1), ("twice", 1), ("short", 5), ("lost", 3))], schemas.RUNS)
    got = {r.batch_id: (r.envelope_rows, r.run_rows, r.offered, r.issue) for r in audit.audit_vs_store(
        envelopes(spark, "good", "good", "twice", "short", "unlogged"), runs).collect()}
    assert got == {"good": (2, 1, 2, "ok"), "twice": (1, 2, 1, "duplicate_run_rows"),
                   "short": (1, 1, 5, "count_mismatch"), "lost": (0, 1, 3, "count_mismatch"),
                   "unlogged": (1, 0, None, "no_run_row")}


def test_landed_lines_against_store(spark):
    lines = spark.createDataFrame(
        [(f"Files/raw/s/opportunities/batch_id={b}/part-0.json", i, line, T0)
         for i, (b, line) in enumerate([("ok", "{}"), ("ok", " "), ("ok", None), ("files", "{}"),
                                        ("more", "{}"), ("more", "{}")])],
        schemas.nullable(schemas.LANDED_LINES))
    got = {r.batch_id: (r.landed_lines, r.stored_rows, r.status) for r in audit.landed_vs_store(
        lines, envelopes(spark, "ok", "more", "store")).collect()}
    assert got == {"ok": (1, 1, "ok"), "files": (1, 0, "not_published"),
                   "more": (2, 1, "count_mismatch"), "store": (0, 1, "not_landed")}


def test_approximate_figures_stay_within_their_error(spark):
    values = spark.range(1, 20_001).selectExpr(
        "'s' AS source_system", "cast(id AS double) AS estimated_value")
    row = profile.approx_value_quantiles(values).first()
    assert row.n == 20_000
    assert row.p50 == pytest.approx(10_000, abs=20) and row.p90 == pytest.approx(18_000, abs=20)
    raw = spark.range(40_000).selectExpr("'buyers' AS entity_type", "'s' AS source_system",
                                         "cast(id % 20000 AS string) AS source_record_id")
    row = audit.approx_distinct_records(raw).first()
    assert row.rows == 40_000 and row.approx_records == pytest.approx(20_000, rel=0.05)


def test_buyers_are_not_broadcast(spark):
    # Even a small buyer feed, which a size-based choice would send whole to every task.
    feeds = [spark.createDataFrame([], schemas.nullable(schemas.FEEDS[e])) for e in ("opportunities", "buyers")]
    plan = profile.orphan_opportunities(*feeds)._jdf.queryExecution().sparkPlan().toString()
    assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan
