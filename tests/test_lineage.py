"""Store history operators against brute-force Python versions on small rows built here."""

from __future__ import annotations

import datetime as dt
import json
from collections import defaultdict

from batchlake import schemas
from batchlake.operators import lineage

T = [dt.datetime(2026, 6, d) for d in range(1, 6)]

# Made-up envelope rows: re-appended batch, reordered keys, repeated rows, odd text.
ROWS = [
    ("buyers", "s", "r1", "1.0", '{"a": 1, "b": "x"}', "b1", T[0], "e", True),
    ("buyers", "s", "r2", "1.0", '{"a": 2}', "b1", T[0], "e", True),
    ("buyers", "s", "r1", "1.0", '{"b":"x","a":1}', "b2", T[1], "e", True),
    ("buyers", "s", "r2", "1.1", '{"a": 3, "z": null}', "b2", T[1], "e", True),
    ("buyers", "s", "r3", "1.0", '{"a": "é\\t"}', "b2", T[1], "e", True),
    ("buyers", "s", "r1", "1.0", '{"a": 1, "b": "x"}', "b3", T[2], "e", True),
    ("buyers", "s", "r2", "1.0", '{"a": 2}', "b3", T[2], "e", True),
    ("buyers", "s", "r2", "1.0", '{"a": 2}', "b3", T[2], "e", True),
    ("buyers", "t", "r1", "1.0", '{"a": 9}', "b3", T[2], "e", True),
    ("buyers", "s", "r1", "1.0", '{"a": 1, "b": "x"}', "b4", T[3], "e", True),
    ("buyers", "s", "r2", "1.0", '{"a": 2}', "b4", T[3], "e", True),
    ("buyers", "t", "r1", "1.0", '{"a": 9}', "b4", T[3], "e", True),
]


def raw(spark):
    return spark.createDataFrame(ROWS, schemas.nullable(schemas.ENVELOPE))


def parsed(text):
    return json.dumps(json.loads(text), sort_keys=True)


def test_current_records(spark):
    got = {(r.entity_type, r.source_system, r.source_record_id): (r.raw_payload_json, r._ingestion_batch_id)
           for r in lineage.current_records(raw(spark)).collect()}
    best = {}
    for r in ROWS:
        k = r[:3]
        cand = (r[6], r[5], r[4])
        if k not in best or cand > best[k][0]:
            best[k] = (cand, (r[4], r[5]))
    assert got == {k: v[1] for k, v in best.items()}


def test_record_history_versions_by_parsed_value(spark):
    got = {r.source_record_id + r.source_system: (r.first_batch_id, r.last_batch_id, r.loads, r.versions)
           for r in lineage.record_history(raw(spark)).collect()}
    exp = defaultdict(list)
    for r in ROWS:
        exp[r[2] + r[1]].append(r)
    for k, rows in exp.items():
        rows.sort(key=lambda r: (r[6], r[5]))
        want = (rows[0][5], rows[-1][5], len({r[5] for r in rows}), len({parsed(r[4]) for r in rows}))
        assert got[k] == want


def test_batch_diff(spark):
    got = {(r.source_system, r.source_record_id): r.change
           for r in lineage.batch_diff(raw(spark), "b1", "b2").collect()}
    assert got == {("s", "r2"): "changed", ("s", "r3"): "added"}
    got = {(r.source_system, r.source_record_id): r.change
           for r in lineage.batch_diff(raw(spark), "b2", "b3").collect()}
    assert got == {("s", "r2"): "changed", ("s", "r3"): "removed", ("t", "r1"): "added"}


def test_double_loaded_batches(spark):
    got = {r.batch_id: (r.copy_of, r.rows) for r in lineage.double_loaded_batches(raw(spark)).collect()}
    # b4 repeats b3's distinct set (b3 also has an exact repeated row); b1 and b2 differ in text.
    assert got == {"b4": ("b3", 3)}


def test_payload_key_drift(spark):
    got = {(r.schema_version, r.key_set): r.rows for r in lineage.payload_key_drift(raw(spark)).collect()
           if r.source_system == "s"}
    assert got[("1.1", "a,z")] == 1 and got[("1.0", "a,b")] == 4


def test_buyer_attribute_changes(spark):
    t0 = dt.datetime(2026, 7, 1)
    # Made-up buyer feed rows over three batches; batch ids carry stray blanks.
    rows = [
        (" x ", "r", "B1", "Name", "T", "X", "EX", "North", None, "s", True, t0),
        ("y", "r", "B1", "Name ", "T", "X", "EX", "North", None, "s", True, t0 + dt.timedelta(days=1)),
        ("y", "r", "B1", "Name ", "T", "X", "EX", "North", "w", "s", True, t0 + dt.timedelta(days=1)),
        ("z", "r", "B1", "NAME", "T", "X", "EX", "South", "w", "s", True, t0 + dt.timedelta(days=2)),
        ("z", "r", None, "n", "T", "X", "EX", "South", "w", "s", True, t0 + dt.timedelta(days=2)),
    ]
    df = spark.createDataFrame(rows, schemas.BUYER_FEED)
    got = sorted((r.batch_id, r.field, r.old_value, r.new_value)
                 for r in lineage.buyer_attribute_changes(df).collect())
    assert got == [("y", "buyer_name", "Name", "Name "),
                   ("z", "buyer_name", "Name ", "NAME"),
                   ("z", "region", "North", "South"),
                   ("z", "website", None, "w")]


def test_numbers_compare_by_value_at_any_depth(spark):
    # Made-up payloads: pairs in one row are equal JSON values, different rows are not.
    groups = [
        ['{"v": 12345678.9, "w": [1.0]}', '{"w":[1],"v":1.23456789E7}'],
        ['{"v": "12345678.9"}'], ['{"v": "1.23456789E7"}'],
        ['{"v": 9007199254740993}'], ['{"v": 9007199254740992}'],
        ['{"v": "a\\"1.0"}'], ['{"v": "a\\"1"}'], ['{"v": 1, "v": 2}', '{"v": 2.0}'],
        ["not json"], ["{}"],
    ]
    rows = [("buyers", "s", "r", "1.0", text, f"b{i}", T[0], "e", True)
            for group in groups for i, text in enumerate(group)]
    got = lineage.record_history(spark.createDataFrame(rows, schemas.nullable(schemas.ENVELOPE))).first()
    assert got.versions == len(groups)
    pair = [("buyers", "s", "r", "1.0", text, f"b{i}", T[0], "e", True) for i, text in enumerate(groups[0])]
    pair = spark.createDataFrame(pair, schemas.nullable(schemas.ENVELOPE))
    assert lineage.batch_diff(pair, "b0", "b1").isEmpty()
