"""Cleaned tables, the reporting star, status changes, categories and search (rows made up here)."""

from __future__ import annotations

import datetime as dt
import json
import math
import os

import pytest

from batchlake import schemas
from batchlake.operators import curated, notices


def at(hour: float) -> dt.datetime:
    return dt.datetime(2026, 9, 1, tzinfo=dt.timezone.utc) + dt.timedelta(hours=hour)


def envelopes(spark, rows):
    """Envelopes from (entity, record id, payload, hour); text payloads are kept as they are."""
    return spark.createDataFrame(
        [(e, "s", i, "1.0", p if isinstance(p, str) else json.dumps(p), f"b{h}", at(h), "x", True)
         for e, i, p, h in rows], schemas.ENVELOPE)


def test_curated_opportunities(spark):
    raw = envelopes(spark, [
        ("buyers", "b1", {"buyer_type": "City", "region": "North"}, 1),
        ("opportunities", "o1", {"title": "old"}, 1),
        ("opportunities", "o1", {
            "title": " Road \t\n works ", "buyer_id": "b1", "category_raw": " 　",
            "status_raw": " UNDER evaluation ", "published_date": "30/09/2026",
            "closing_date": "2026-02-30", "currency_code": " xcu", "estimated_value": 12}, 2),
        ("opportunities", "o2", {"title": 5, "estimated_value": "7", "buyer_id": "b9",
                                 "status_raw": "Opened", "category_raw": None}, 1),
        ("opportunities", "o3", '{"title": "x"} {"title": "y"}', 1),
        ("opportunities", "o4", "[1]", 1),
    ])
    current = curated.current_payloads(raw, "opportunities")
    rows = curated.curated_opportunities(current, curated.current_payloads(raw, "buyers")).collect()
    assert {tuple(r) for r in rows} == {
        ("s", "o1", "Road works", "b1", "City", "North", None, "Under evaluation",
         dt.date(2026, 9, 30), None, "XCU", 12.0, "b2"),
        ("s", "o2", None, "b9", None, None, None, None, None, None, None, None, "b1")}
    assert {r.source_record_id for r in current.where("payload IS NULL").collect()} == {"o3", "o4"}


def test_value_report_tells_null_groups_from_subtotals(spark):
    raw = envelopes(spark, [
        ("opportunities", "o1", {"currency_code": "XCU", "published_date": "2026-09-01",
                                 "category_raw": "A", "estimated_value": 10, "status_raw": "awarded "}, 1),
        ("opportunities", "o2", {"currency_code": "xcu", "published_date": "soon",
                                 "estimated_value": 20.5}, 1),
        ("opportunities", "o3", {"currency_code": "XCU", "published_date": "2026-09-02",
                                 "category_raw": "A"}, 1)])
    rows = {tuple(r) for r in curated.value_report(
        curated.current_payloads(raw, "opportunities")).collect()}
    assert rows == {
        ("month_category", "XCU", "2026-09", "A", 2, 1, 10.0, 10.0, 1),
        ("month_category", "XCU", None, None, 1, 1, 20.5, 20.5, 0),
        ("month", "XCU", "2026-09", None, 2, 1, 10.0, 10.0, 1),
        ("month", "XCU", None, None, 1, 1, 20.5, 20.5, 0),
        ("category", "XCU", None, "A", 2, 1, 10.0, 10.0, 1),
        ("category", "XCU", None, None, 1, 1, 20.5, 20.5, 0),
        ("currency", "XCU", None, None, 3, 2, 30.5, 15.25, 1)}


def test_facts_meet_the_buyer_version_of_their_time(spark):
    buyers = spark.createDataFrame(
        [("s", "b", "Name", None, region, at(h)) for region, h in
         [("North", 1), ("North", 2), ("South", 3), ("East", 3), ("North", 5)]],
        "source_system string, buyer_id string, buyer_name string, buyer_type string, "
        "region string, received_at timestamp")
    versions = curated.buyer_versions(buyers)
    assert [(r.region, r.valid_from, r.valid_to) for r in versions.orderBy("valid_from").select(
        "region", versions.valid_from.cast("string"), versions.valid_to.cast("string")).collect()] == [
        ("North", "2026-09-01 01:00:00", "2026-09-01 03:00:00"),
        ("South", "2026-09-01 03:00:00", "2026-09-01 05:00:00"),
        ("North", "2026-09-01 05:00:00", None)]
    feed = spark.createDataFrame(
        [{"batch_id": str(h), "source_system": "s", "buyer_id": b, "received_at": at(h)}
         for b, h in [("b", 0), ("b", 3), ("b", 3), ("b", 4.9), ("b", 9), (None, 3), ("z", 3)]],
        schemas.nullable(schemas.OPPORTUNITY_FEED))
    facts = curated.opportunity_facts(feed, versions).collect()
    assert sorted((r.batch_id, r.buyer_id or "", r.buyer_region or "") for r in facts) == [
        ("0", "b", "North"), ("3", "", ""), ("3", "b", "South"), ("3", "z", ""),
        ("4.9", "b", "South"), ("9", "b", "North")]


def test_status_changes(spark):
    feed = spark.createDataFrame(
        [("s", o, s, at(h)) for o, s, h in [
            ("o", " OPEN", 0), ("o", "open", 1), ("o", "lost", 2), ("o", "Awarded", 3),
            ("o", "closed", 3), ("o", "Open", 4.5), (None, "Closed", 1), ("p", "Open", 1)]],
        "source_system string, opportunity_id string, status_raw string, received_at timestamp")
    rows = curated.status_changes(curated.status_rows(feed)).orderBy("changed_at").collect()
    assert [(r.old_status, r.new_status, r.seconds_in_old) for r in rows] == [
        ("Open", "Closed", 3 * 3600), ("Closed", "Open", 5400)]


def notice_rows(spark, rows):
    return spark.createDataFrame(
        [{"notice_id": i, "source_system": "s", "opportunity_id": f"o{i}", "title": t,
          "description": d, "category_raw": c} for i, (t, d, c) in enumerate(rows)],
        schemas.nullable(schemas.NOTICES))


def test_missing_categories_are_predicted_and_given_ones_kept(spark):
    given = [(f"water pipes lot {n}", None, " Water ") for n in range(20)]
    given += [(f"school desks lot {n}", "oak", "Office") for n in range(20)]
    table = notice_rows(spark, given + [("WATER pipes", None, None), ("desks", "oak", " "),
                                        (None, None, None), ("water pipes", None, "Office")])
    learned = notices.learn_categories(table)
    got = {r.notice_id: r for r in notices.fill_categories(table, learned).collect()}
    assert len(got) == 44 and learned.accuracy > 0.8
    assert (got[40].category, got[41].category, got[43].category) == ("Water", "Office", "Office")
    assert got[42].category in ("Water", "Office")
    assert [got[i].is_predicted for i in (0, 40, 41, 42, 43)] == [False, True, True, True, False]
    none = notice_rows(spark, [("a", None, None)])
    assert notices.learn_categories(none) is None
    assert notices.fill_categories(none, None).first().category is None


def test_search_scores_equal_the_formula(spark):
    texts = [("Road salt", "salt, SALT!"), ("Straße 5", None), (None, None), ("road works", "long " * 9)]
    table = notice_rows(spark, [(t, d, None) for t, d in texts])
    rows = notices.search(notices.keyword_index(table), table, ["ROAD salt road", "straße", "?"]).collect()
    tokens = [["road", "salt", "salt", "salt"], ["straße", "5"], [], ["road", "works"] + ["long"] * 9]
    average = sum(map(len, tokens)) / 4

    def score(words, notice):
        total = 0.0
        for w in words:
            df, tf = sum(w in t for t in tokens), tokens[notice].count(w)
            total += math.log(1 + (4 - df + .5) / (df + .5)) * 2.2 * tf / (
                tf + 1.2 * (.25 + .75 * len(tokens[notice]) / average))
        return total

    got = {(r.search_text, r.position): (r.notice_id, r.score) for r in rows}
    assert got == {("ROAD salt road", 1): (0, pytest.approx(score(["road", "salt"], 0))),
                   ("ROAD salt road", 2): (3, pytest.approx(score(["road"], 3))),
                   ("straße", 1): (1, pytest.approx(score(["straße"], 1)))}
