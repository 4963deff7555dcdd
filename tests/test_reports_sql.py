"""Every report with DuckDB SQL beside it returns the same rows as that SQL."""

from __future__ import annotations

import inspect
import os

import pytest

from batchlake.plans import reports
from tests.helpers import bag, duck

def _is_report(name: str) -> bool:
    fn = getattr(reports, name, None)
    return (callable(fn) and getattr(fn, "__module__", None) == reports.__name__
            and list(inspect.signature(fn).parameters)[:2] == ["spark", "tables_dir"])


PAIRS = sorted(
    name[:-4].lower()
    for name in dir(reports)
    if name.endswith("_SQL") and not name.startswith("_") and _is_report(name[:-4].lower())
)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", PAIRS)
def test_report_matches_sql(spark, data_root, folder, name):
    tables = os.path.join(data_root, folder)
    if not os.path.isdir(tables):
        tables = os.path.join(os.path.dirname(data_root.rstrip("/")), folder)
    if not os.path.isdir(tables):
        pytest.skip(f"no {folder} tables")
    got = bag(getattr(reports, name)(spark, tables).collect())
    want = bag(duck(tables).execute(getattr(reports, f"{name.upper()}_SQL")).fetchall())
    assert got == want


def test_pairs_cover_the_counts():
    for name in ("count_by_entity", "count_by_source", "count_by_batch", "run_history",
                 "reconcile_counts", "orphan_opportunities", "landed_line_quarantine"):
        assert name in PAIRS


@pytest.mark.parametrize("name,order", [
    ("count_by_entity", ["entity_type"]),
    ("count_by_source", ["source_system"]),
    ("count_by_batch", ["_ingestion_batch_id"]),
])
def test_counts_are_sorted(spark, sf001, name, order):
    rows = getattr(reports, name)(spark, sf001).collect()
    keys = [tuple(r[c] for c in order) for r in rows]
    assert keys == sorted(keys)


def test_run_history_order(spark, sf001):
    rows = reports.run_history(spark, sf001).collect()
    keys = [(-r["completed_at_utc"].timestamp(), r["ingestion_batch_id"],
             r["started_at_utc"].timestamp()) for r in rows]
    assert keys == sorted(keys)


REPORTS = sorted(name for name in dir(reports) if not name.startswith("_") and _is_report(name))


@pytest.mark.parametrize("name", REPORTS)
def test_plans_stay_in_the_jvm(spark, sf001, name):
    plan = getattr(reports, name)(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas",
                        "FlatMapGroupsInPandas"):
        assert python_node not in plan
