"""Keyed draws are repeatable under any partitioning and hold their rates; generators keep their laws."""

from __future__ import annotations

import datetime as dt
import json
import math

from pyspark.sql import functions as F

from batchlake import schemas
from batchlake.functions import seeded
from batchlake.functions.text import duplicate_hint, sequence_id
from batchlake.operators import synth
from batchlake.operators.profile import STATUS_WEIGHTS

N = 20_000


def keys(spark, parts):
    return spark.range(1, N + 1, numPartitions=parts).select(
        F.col("id"), seeded.record_key(F.lit("src"), F.col("id").cast("string")).alias("k"))


def within(share, p, n):
    return abs(share - p) <= 4 * math.sqrt(p * (1 - p) / n)


def test_draws_do_not_depend_on_partitioning(spark):
    def drawn(parts):
        df = keys(spark, parts).select("id", seeded.seeded_choice(F.col("k"), synth.REGIONS, 7, "region").alias("v"))
        return dict(df.collect())
    assert drawn(1) == drawn(7)


def test_uniform_choice_rates(spark):
    df = keys(spark, 4).select(seeded.seeded_choice(F.col("k"), synth.REGIONS, 42, "region").alias("v"))
    counts = dict(df.groupBy("v").count().collect())
    assert set(counts) == set(synth.REGIONS)
    for v in synth.REGIONS:
        assert within(counts[v] / N, 0.25, N)


def test_weighted_choice_rates(spark):
    df = keys(spark, 4).select(
        seeded.seeded_weighted_choice(F.col("k"), STATUS_WEIGHTS, 42, "status").alias("v"))
    counts = dict(df.groupBy("v").count().collect())
    assert set(counts) <= {v for v, _ in STATUS_WEIGHTS}
    for v, w in STATUS_WEIGHTS:
        assert within(counts.get(v, 0) / N, w, N)


def test_null_rate_and_independence(spark):
    df = keys(spark, 4).select(
        seeded.inject_nulls(F.lit(1.0), F.col("k"), 0.18, 42, "value").alias("a"),
        seeded.inject_nulls(F.lit(1.0), F.col("k"), 0.18, 43, "value").alias("b"))
    row = df.agg(F.avg(F.col("a").isNull().cast("double")).alias("ra"),
                 F.avg((F.col("a").isNull() & F.col("b").isNull()).cast("double")).alias("both")).first()
    assert within(row.ra, 0.18, N)
    assert within(row.both, 0.18 * 0.18, N)


def test_date_window_bounds_and_amount_cents(spark):
    pub, clo = seeded.seeded_date_window(F.col("k"), dt.date(2026, 8, 1), 42)
    df = keys(spark, 4).select(pub.alias("p"), clo.alias("c"),
                               seeded.seeded_amount(F.col("k"), 42, 25_000, 2_500_000).alias("a"))
    rows = df.collect()
    for r in rows:
        p = dt.date.fromisoformat(r.p)
        c = dt.date.fromisoformat(r.c)
        assert dt.date(2026, 8, 1) <= p <= dt.date(2026, 11, 29)
        assert 7 <= (c - p).days <= 45
        assert 25_000 <= r.a <= 2_500_000 and abs(round(r.a * 100) - r.a * 100) < 1e-6
    tenths = [0] * 10
    for r in rows:
        tenths[min(9, int((r.a - 25_000) / 247_500))] += 1
    for t in tenths:
        assert within(t / N, 0.1, N)


def test_sequence_id_never_truncates(spark):
    df = spark.createDataFrame([(7,), (12345,), (25,), (0,), (-25,)], "n long")
    got = df.select(sequence_id("line", F.col("n"), 4).alias("i"),
                    duplicate_hint(F.col("n")).alias("h")).collect()
    assert [r.i for r in got] == ["line-0007", "line-12345", "line-0025", "line-0000", "line--025"]
    assert [r.h for r in got] == [None, None, "cross-source-0025", None, None]


def sources(spark):
    return spark.createDataFrame([
        ("alpha", "Alpha", "https://a.example.org", "national_portal", 1),
        ("beta", "Beta", "https://b.example.org", "municipal_portal", 2),
        ("gamma", "Gamma", "https://g.example.org", "agency_portal", 3),
    ], schemas.PORTAL_SOURCES)


def test_generated_buyers(spark):
    rows = synth.generate_buyers(sources(spark), 8, 42).collect()
    assert len(rows) == 24
    one = [r for r in rows if r.buyer_id == "beta-buyer-007"][0]
    assert one.buyer_name == synth.BUYER_NAMES[0] + " 2"
    assert one.website == "https://b.example.org/buyers/beta-buyer-007"
    assert one.buyer_type in synth.BUYER_TYPES and one.region in synth.REGIONS


def test_generated_opportunities_laws(spark):
    src = sources(spark)
    opps = synth.generate_opportunities(src, 60, 6, 42)
    buyers = synth.generate_buyers(src, 6, 42)
    rows = opps.collect()
    assert len(rows) == 180 and len({r.opportunity_id for r in rows}) == 180
    pairs = {(r.buyer_id, r.buyer_name, r.source_system) for r in buyers.collect()}
    assert all((r.buyer_id, r.buyer_name, r.source_system) in pairs for r in rows)
    hints = sorted(r.duplicate_group_hint for r in rows if r.duplicate_group_hint)
    assert hints == ["cross-source-0025"] * 3 + ["cross-source-0050"] * 3
    again = {r.opportunity_id: r for r in synth.generate_opportunities(src.repartition(3), 60, 6, 42).collect()}
    assert all(again[r.opportunity_id] == r for r in rows)


def test_synthetic_batch_follows_manifest(spark):
    m = synth.build_manifest(sources(spark), synth.DEFAULT_ENTITIES, dt.datetime(2026, 5, 1))
    m = m.withColumn("enabled_flag", F.when((F.col("source_system") == "gamma")
                                            & (F.col("entity_type") == "buyers"), 0).otherwise(1))
    batch = synth.generate_synthetic_batch(sources(spark), m, 42, 2).collect()
    counts = {}
    for r in batch:
        counts[(r.source_system, r.entity_type)] = counts.get((r.source_system, r.entity_type), 0) + 1
    assert counts == {("alpha", "buyers"): 12, ("alpha", "opportunities"): 120,
                      ("beta", "buyers"): 12, ("beta", "opportunities"): 120,
                      ("gamma", "opportunities"): 120}
    for r in batch:
        p = json.loads(r.raw_payload_json)
        if r.entity_type == "opportunities":
            assert p["buyer_id"].startswith(r.source_system + "-buyer-")
            assert p["status_raw"] in {v for v, _ in STATUS_WEIGHTS}


def test_manifest_paths(spark):
    m = synth.build_manifest(sources(spark), synth.DEFAULT_ENTITIES, dt.datetime(2026, 5, 1)).collect()
    assert len(m) == 6
    assert {r.raw_path_pattern for r in m if r.source_system == "alpha"} == {
        "Files/raw/alpha/buyers/batch_id={batch_id}", "Files/raw/alpha/opportunities/batch_id={batch_id}"}
