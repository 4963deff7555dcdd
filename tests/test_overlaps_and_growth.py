"""Repeated batches, overlapping runs, observed types and record growth on small made-up rows."""

from __future__ import annotations

import datetime as dt
import random
from pathlib import Path

from pyspark.sql import functions as F

from batchlake.operators import growth, overlaps, profile

RAW = ("entity_type string, source_system string, source_record_id string, raw_payload_json string,"
       " _ingestion_batch_id string, _ingested_at_utc timestamp")


def stored(spark, batches):
    """``batches``: (id, day, record numbers)."""
    return spark.createDataFrame([("buyers", "s", f"r{k}", f'{{"k":{k}}}', batch, dt.datetime(2026, 8, day))
                                  for batch, day, records in batches for k in records], RAW)


def test_partly_repeated_batches(spark):
    batches = [("a", 1, range(10)), ("b", 2, [*range(1, 10), 50]), ("c", 3, range(100, 110)), ("d", 4, [*range(5), *range(200, 206)]),
               ("e", 5, [*range(5), *range(300, 305)]), ("0", 1, range(10)), ("f", 6, [100, 100, 100, 7])]
    got = {r.batch_id: (r.repeats, r.shared, r.share) for r in overlaps.partly_repeated_batches(stored(spark, batches)).collect()}
    assert got == {"a": ("0", 10, 1.0), "b": ("0", 9, 0.9), "e": ("0", 5, 0.5), "f": ("0", 1, 0.5)}


def test_partly_repeated_batches_equal_all_pairs(spark):
    rng = random.Random(4)
    batches = [(f"b{k}", 1 + k % 9, rng.sample(range(40), rng.randint(1, 30))) for k in range(30)]
    want = {}
    for batch, day, records in batches:
        earlier = [(-len(set(records) & set(other)), d, b) for b, d, other in batches if (d, b) < (day, batch)]
        if earlier and -2 * min(earlier)[0] >= len(records):
            want[batch] = (min(earlier)[2], -min(earlier)[0])
    for share in (0.5,):
        got = overlaps.partly_repeated_batches(stored(spark, batches), share).collect()
        assert {r.batch_id: (r.repeats, r.shared) for r in got} == want and want


def test_overlapping_runs(spark):
    rng = random.Random(2)
    runs = [(rng.choice("xyz"), rng.randrange(0, 400), rng.randrange(0, 90)) for _ in range(120)]
    runs += [("x", 10, 0), ("x", 10, -5), ("x", 500, 100), ("x", 600, 5), ("x", 500, 100)]
    begin = dt.datetime(2026, 8, 1, 23)
    minutes = lambda n: begin + dt.timedelta(minutes=n)
    rows = spark.createDataFrame([(b, minutes(s), minutes(s + n), "Succeeded") for b, s, n in runs],
                                 "ingestion_batch_id string, started_at_utc timestamp, completed_at_utc timestamp, status string")
    want = []
    for i, (batch, start, length) in enumerate(runs):
        others = [b for j, (b, s, n) in enumerate(runs)
                  if i != j and min(length, n) > 0 and start < s + n and s < start + length]
        want.append((batch, minutes(start), len(others), others.count(batch)))
    got = [(r.ingestion_batch_id, r.started_at_utc, r.other_runs, r.same_batch_runs)
           for r in overlaps.overlapping_runs(rows).collect()]
    assert sorted(got) == sorted(want) and sum(w[2] for w in want) % 2 == 0


def test_observed_payload_schema(spark):
    texts = ['{"buyer_id":"a","is_synthetic":true,"odd key, x: y":[1],"region":null}', '{"buyer_id":7,"region":null}',
             '{"buyer_id":"b"} junk', '[1]', None, "", '{"country":{"a":1},"is_synthetic":null}', '{"country":{}}']
    rows = spark.createDataFrame([("buyers", "s", t) for t in texts], "entity_type string, source_system string, payload string")
    got = {r.field: tuple(r)[3:] for r in profile.observed_payload_schema(rows).collect()}
    assert got == {"buyer_id": (2, 0, "mixed", "string", False), "is_synthetic": (2, 1, "boolean", "boolean", True),
                   "odd key, x: y": (1, 0, "array", None, False), "region": (2, 2, "null", "string", True),
                   "country": (2, 0, "object", "string", False)}


def test_growth_is_the_same_batch_by_batch(spark, workdir):
    rng = random.Random(3)
    batches = [(f"b{k}", 1 + k // 2, [rng.randrange(3000) for _ in range(900)]) for k in range(8)]
    stored(spark, batches).write.partitionBy("_ingestion_batch_id").parquet(workdir + "/raw")
    raw = spark.read.parquet(workdir + "/raw")
    order = [b for b, _, _ in batches]
    rng.shuffle(order)
    growth.add_batches(raw, workdir + "/once")
    for batch in [*order, order[0]]:
        growth.add_batches(raw, workdir + "/steps", [batch])
    once, steps = (sorted(growth.record_growth(spark, workdir + p).collect()) for p in ("/once", "/steps"))
    assert once == steps and len(once) == 4
    seen = set()
    for k, row in enumerate(once):
        today = [n for _, day, records in batches if day == k + 1 for n in records]
        seen |= set(today)
        assert row.rows == len(today)
        assert abs(row.records - len(set(today))) <= 0.05 * len(set(today))
        assert abs(row.records_so_far - len(seen)) <= 0.05 * len(seen)
    one = raw.where(F.col("_ingestion_batch_id").isin([order[0]]))
    assert "PartitionFilters: [isnotnull(_ingestion_batch_id" in one._jdf.queryExecution().toString()


def test_figures_of_many_batches_share_files_and_the_newest_count(spark, workdir):
    batches = [(f"b{k:02d}", 1 + k % 3, list(range(k, k + 20))) for k in range(40)]
    growth.add_batches(stored(spark, batches), workdir + "/figures")
    assert len(list(Path(workdir, "figures").rglob("*.parquet"))) < len(batches) / 2
    # The first batch is loaded anew, with fewer rows and on another day.
    growth.add_batches(stored(spark, [("b00", 4, [1, 2, 2])]), workdir + "/figures")
    rows = {r.day.day: r.rows for r in growth.record_growth(spark, workdir + "/figures").collect()}
    assert rows == {1: 13 * 20, 2: 13 * 20, 3: 13 * 20, 4: 3}
