"""Read-only reports over a folder of tables, one function per report.

Each function takes a session and the folder holding ``<table>.parquet`` inputs,
binds the tables and any default parameters (derived from the data where the
report needs a batch), and returns a lazy DataFrame. Where a report's result can
be stated in plain SQL, the SQL sits beside it as ``<NAME>_SQL``, written for
DuckDB over views named like the tables; the tests compare both.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from batchlake import schemas
from batchlake.functions import seeded
from batchlake.functions.json import canonical_json
from batchlake.functions.text import (
    duplicate_hint as hint_column,
    in_batch,
    is_valid_batch_id,
    raw_path_pattern,
    resolve_raw_path,
    sequence_id as sequence_column,
    template_column as template,
)
from batchlake.operators import audit, envelope, lineage, matching, overlaps, profile, synth
from batchlake.sources import landing
from batchlake.sources.tables import read_feeds, read_input

_LOG = logging.getLogger(__name__)
SEED = 42
# Fixed run parameters used where a report needs a run's clock or labels.
REPORT_TIME = dt.datetime(2027, 1, 10, 0, 0, 0, tzinfo=dt.timezone.utc)
REPORT_END_TIME = dt.datetime(2027, 1, 10, 0, 5, 0, tzinfo=dt.timezone.utc)
ENVIRONMENT = "synthetic"
STAMP_BATCH_ID = "manual-stamp-0001"


def _raw(spark, d):
    return read_input(spark, d, "raw_records")


def _runs(spark, d):
    return read_input(spark, d, "ingestion_runs")


def _manifest(spark, d):
    return read_input(spark, d, "feed_manifest")


def _opps(spark, d):
    return read_input(spark, d, "opportunity_feed")


def _buyers(spark, d):
    return read_input(spark, d, "buyer_feed")


def latest_stored_batch(raw: DataFrame) -> str | None:
    """The most recently loaded batch id: greatest last load time, then greatest id."""
    row = (raw.groupBy("_ingestion_batch_id").agg(F.max("_ingested_at_utc").alias("t"))
           .orderBy(F.col("t").desc(), F.col("_ingestion_batch_id").desc()).first())
    return None if row is None else row[0]


LATEST_STORED_BATCH_SQL = """(SELECT _ingestion_batch_id FROM raw_records GROUP BY 1
  ORDER BY max(_ingested_at_utc) DESC, 1 DESC LIMIT 1)"""


def stored_batches_by_start(raw: DataFrame, count: int) -> list[str]:
    """The ``count`` latest batch ids by first load time (then id), oldest of them first."""
    rows = (raw.groupBy("_ingestion_batch_id").agg(F.min("_ingested_at_utc").alias("t"))
            .orderBy(F.col("t").desc(), F.col("_ingestion_batch_id").desc()).limit(count)
            .collect())
    return [r[0] for r in reversed(rows)]


def latest_feed_batch(feeds: dict[str, DataFrame], require_ids: bool = False) -> str | None:
    """The valid stripped feed batch id that started last (by earliest arrival, then id).

    With ``require_ids`` only batches whose rows all carry a record id qualify.
    """
    rows = profile.feed_rows(feeds, "received_at", "source_record_id")
    agg = rows.where(is_valid_batch_id(F.col("batch_id"))).groupBy("batch_id").agg(
        F.min("received_at").alias("t"),
        F.count_if(F.col("source_record_id").isNull()).alias("null_ids"))
    if require_ids:
        agg = agg.where(F.col("null_ids") == 0)
    row = agg.orderBy(F.col("t").desc(), F.col("batch_id").desc()).select("batch_id").first()
    return None if row is None else row[0]


_FEED_ROWS_SQL = """(SELECT 'buyers' AS entity_type, regexp_replace(batch_id, '^\\s+|\\s+$', '', 'g') AS batch_id,
    source_system, source_record_id, received_at FROM buyer_feed
  UNION ALL
  SELECT 'opportunities', regexp_replace(batch_id, '^\\s+|\\s+$', '', 'g'),
    source_system, source_record_id, received_at FROM opportunity_feed)"""

LATEST_FEED_BATCH_SQL = f"""(SELECT batch_id FROM {_FEED_ROWS_SQL} fr
  WHERE regexp_full_match(batch_id, '[A-Za-z0-9._-]+')
  GROUP BY batch_id ORDER BY min(received_at) DESC, batch_id DESC LIMIT 1)"""

LATEST_CLEAN_FEED_BATCH_SQL = f"""(SELECT batch_id FROM {_FEED_ROWS_SQL} fr
  WHERE regexp_full_match(batch_id, '[A-Za-z0-9._-]+')
  GROUP BY batch_id HAVING count(*) FILTER (WHERE source_record_id IS NULL) = 0
  ORDER BY min(received_at) DESC, batch_id DESC LIMIT 1)"""


# --- store counts -----------------------------------------------------------

def count_by_entity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audit.count_by_entity(_raw(spark, tables_dir))


COUNT_BY_ENTITY_SQL = """SELECT entity_type, count(*) AS row_count FROM raw_records
GROUP BY entity_type ORDER BY entity_type"""


def count_by_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audit.count_by_source(_raw(spark, tables_dir))


COUNT_BY_SOURCE_SQL = """SELECT source_system, count(*) AS row_count FROM raw_records
GROUP BY source_system ORDER BY source_system"""


def count_by_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audit.count_by_batch(_raw(spark, tables_dir))


COUNT_BY_BATCH_SQL = """SELECT _ingestion_batch_id, count(*) AS raw_record_count FROM raw_records
GROUP BY 1 ORDER BY 1"""


def manifest_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audit.manifest_count(_manifest(spark, tables_dir))


MANIFEST_COUNT_SQL = "SELECT count(*) AS manifest_rows FROM feed_manifest"


def run_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audit.run_history(_runs(spark, tables_dir))


RUN_HISTORY_SQL = """SELECT ingestion_batch_id, source_environment, raw_record_count, status,
  started_at_utc, completed_at_utc FROM ingestion_runs
ORDER BY completed_at_utc DESC, ingestion_batch_id, started_at_utc"""


def run_durations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audit.run_durations(_runs(spark, tables_dir))


RUN_DURATIONS_SQL = """SELECT source_environment, status, count(*) AS runs,
  min(d) AS min_seconds, avg(d) AS avg_seconds, max(d) AS max_seconds
FROM (SELECT *, (epoch_us(completed_at_utc) - epoch_us(started_at_utc)) / 1e6 AS d
      FROM ingestion_runs) GROUP BY 1, 2"""


def daily_load_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audit.daily_load_volume(_raw(spark, tables_dir))


DAILY_LOAD_VOLUME_SQL = """SELECT CAST(to_timestamp(epoch_us(_ingested_at_utc) // 86400000000 * 86400)
    AT TIME ZONE 'UTC' AS DATE) AS load_date,
  source_system, entity_type, count(*) AS rows, count(DISTINCT _ingestion_batch_id) AS batches
FROM raw_records GROUP BY 1, 2, 3"""


def reconcile_counts(spark: SparkSession, tables_dir: str, batch_id: str | None = None) -> DataFrame:
    raw = _raw(spark, tables_dir)
    batch_id = batch_id if batch_id is not None else latest_stored_batch(raw)
    return audit.reconcile_counts(raw, _manifest(spark, tables_dir), batch_id or "")


_EXPECTED_SQL = """(SELECT source_system, entity_type,
    CAST(max(CASE WHEN enabled_flag = 1 THEN records_per_run ELSE 0 END) AS BIGINT) AS expected
  FROM feed_manifest GROUP BY 1, 2)"""

RECONCILE_COUNTS_SQL = f"""WITH e AS {_EXPECTED_SQL},
a AS (SELECT source_system, entity_type, count(*) AS actual FROM raw_records
      WHERE _ingestion_batch_id = {LATEST_STORED_BATCH_SQL} GROUP BY 1, 2)
SELECT coalesce(e.source_system, a.source_system) AS source_system,
  coalesce(e.entity_type, a.entity_type) AS entity_type,
  coalesce(e.expected, 0) AS expected, coalesce(a.actual, 0) AS actual,
  coalesce(e.expected, 0) = coalesce(a.actual, 0) AS ok
FROM e FULL OUTER JOIN a ON e.source_system = a.source_system AND e.entity_type = a.entity_type"""


def reconcile_all_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audit.reconcile_all_batches(_raw(spark, tables_dir), _manifest(spark, tables_dir))


RECONCILE_ALL_BATCHES_SQL = f"""WITH e AS {_EXPECTED_SQL},
a AS (SELECT _ingestion_batch_id, source_system, entity_type, count(*) AS actual
      FROM raw_records GROUP BY 1, 2, 3),
b AS (SELECT DISTINCT _ingestion_batch_id FROM raw_records),
be AS (SELECT * FROM b CROSS JOIN e)
SELECT coalesce(be._ingestion_batch_id, a._ingestion_batch_id) AS _ingestion_batch_id,
  coalesce(be.source_system, a.source_system) AS source_system,
  coalesce(be.entity_type, a.entity_type) AS entity_type,
  coalesce(be.expected, 0) AS expected, coalesce(a.actual, 0) AS actual,
  coalesce(be.expected, 0) = coalesce(a.actual, 0) AS ok
FROM be FULL OUTER JOIN a ON be._ingestion_batch_id = a._ingestion_batch_id
  AND be.source_system = a.source_system AND be.entity_type = a.entity_type"""


def audit_vs_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audit.audit_vs_store(_raw(spark, tables_dir), _runs(spark, tables_dir))


AUDIT_VS_STORE_SQL = """WITH e AS (SELECT _ingestion_batch_id AS batch_id, count(*) AS envelope_rows
    FROM raw_records GROUP BY 1),
r AS (SELECT ingestion_batch_id AS batch_id, count(*) AS run_rows, max(raw_record_count) AS offered
    FROM ingestion_runs GROUP BY 1),
j AS (SELECT coalesce(e.batch_id, r.batch_id) AS batch_id, coalesce(envelope_rows, 0) AS envelope_rows,
    coalesce(run_rows, 0) AS run_rows, CAST(offered AS BIGINT) AS offered
  FROM e FULL OUTER JOIN r ON e.batch_id = r.batch_id)
SELECT *, CASE WHEN run_rows = 0 THEN 'no_run_row' WHEN run_rows > 1 THEN 'duplicate_run_rows'
  WHEN envelope_rows <> offered THEN 'count_mismatch' ELSE 'ok' END AS issue FROM j"""


def post_load_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audit.post_load_validation(_raw(spark, tables_dir), _manifest(spark, tables_dir),
                                      _runs(spark, tables_dir))


POST_LOAD_VALIDATION_SQL = """SELECT 'rows_by_entity' AS "check", entity_type AS "group", count(*) AS value
  FROM raw_records GROUP BY 2
UNION ALL SELECT 'rows_by_source', source_system, count(*) FROM raw_records GROUP BY 2
UNION ALL SELECT 'rows_by_batch', _ingestion_batch_id, count(*) FROM raw_records GROUP BY 2
UNION ALL SELECT 'manifest_rows', '', count(*) FROM feed_manifest
UNION ALL SELECT 'runs', ingestion_batch_id, count(*) FROM ingestion_runs GROUP BY 2"""


def batch_exists(spark: SparkSession, tables_dir: str) -> DataFrame:
    feeds = read_feeds(spark, tables_dir)
    ids = profile.feed_rows({k: v.select("batch_id") for k, v in feeds.items()}).select("batch_id")
    return audit.batch_presence(ids, _raw(spark, tables_dir), _runs(spark, tables_dir))


BATCH_EXISTS_SQL = f"""SELECT DISTINCT batch_id,
  batch_id IN (SELECT _ingestion_batch_id FROM raw_records) AS in_store,
  batch_id IN (SELECT ingestion_batch_id FROM ingestion_runs) AS in_run_log
FROM {_FEED_ROWS_SQL} fr"""


def approx_distinct_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audit.approx_distinct_records(_raw(spark, tables_dir))


def summarize_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The audit row the latest feed batch would get, offered rows counted over enabled feeds."""
    feeds = read_feeds(spark, tables_dir)
    manifest = _manifest(spark, tables_dir)
    batch_id = latest_feed_batch(feeds) or ""
    offered = offered_rows(feeds, manifest, batch_id)
    skipped = not _raw(spark, tables_dir).where(
        F.col("_ingestion_batch_id") == F.lit(batch_id)).isEmpty()
    return audit.summarize_run(manifest, offered, batch_id, ENVIRONMENT, REPORT_TIME,
                               REPORT_END_TIME, skipped)


def offered_rows(feeds: dict[str, DataFrame], manifest: DataFrame, batch_id: str) -> DataFrame:
    """Rows of both feeds in batch ``batch_id`` (stripped) whose feed is enabled."""
    of_batch = {e: f.where(in_batch(F.col("batch_id"), batch_id)) for e, f in feeds.items()}
    rows = profile.feed_rows(of_batch, "source_system", "source_record_id")
    return rows.join(
        audit.enabled_feeds(manifest), ["source_system", "entity_type"], "left_semi")


SUMMARIZE_RUN_SQL = f"""SELECT {LATEST_FEED_BATCH_SQL} AS ingestion_batch_id,
  'synthetic' AS source_environment,
  TIMESTAMPTZ '2027-01-10 00:00:00+00' AS started_at_utc,
  TIMESTAMPTZ '2027-01-10 00:05:00+00' AS completed_at_utc,
  CAST((SELECT count(*) FROM feed_manifest) AS INTEGER) AS manifest_row_count,
  (SELECT count(*) FROM {_FEED_ROWS_SQL} fr
    WHERE batch_id = {LATEST_FEED_BATCH_SQL}
      AND (source_system, entity_type) IN (SELECT (source_system, entity_type) FROM feed_manifest
                                           WHERE enabled_flag = 1)) AS raw_record_count,
  CASE WHEN {LATEST_FEED_BATCH_SQL} IN (SELECT _ingestion_batch_id FROM raw_records)
    THEN 'SkippedAlreadyLoaded' ELSE 'Succeeded' END AS status,
  true AS is_synthetic"""


# --- feed checks ------------------------------------------------------------

def feed_null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.feed_null_profile(read_feeds(spark, tables_dir))


def _null_profile_sql(entity: str, table: str) -> str:
    parts = [
        f"SELECT '{entity}' AS entity_type, source_system, '{f}' AS field, count(*) AS rows, "
        f"count(*) FILTER (WHERE {f} IS NULL) AS null_rows FROM {table} GROUP BY source_system"
        for f in schemas.PAYLOADS[entity].fieldNames()
    ]
    return "\nUNION ALL ".join(parts)


FEED_NULL_PROFILE_SQL = f"""SELECT *, null_rows / rows AS null_share FROM (
{_null_profile_sql("buyers", "buyer_feed")}
UNION ALL {_null_profile_sql("opportunities", "opportunity_feed")})"""


def status_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.status_mix(_opps(spark, tables_dir))


STATUS_MIX_SQL = """WITH c AS (SELECT source_system, status_raw, count(*) AS rows
    FROM opportunity_feed GROUP BY 1, 2)
SELECT source_system, status_raw, rows,
  rows / sum(rows) OVER (PARTITION BY source_system) AS share,
  CASE status_raw WHEN 'Open' THEN 0.50 WHEN 'Closed' THEN 0.18 WHEN 'Awarded' THEN 0.12
    WHEN 'Cancelled' THEN 0.05 WHEN 'Under evaluation' THEN 0.15 ELSE 0.0 END::DOUBLE AS expected_share
FROM c"""


def duplicate_hint_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.duplicate_hint_groups(_opps(spark, tables_dir))


DUPLICATE_HINT_GROUPS_SQL = """SELECT duplicate_group_hint, count(DISTINCT source_system) AS sources,
  count(DISTINCT (source_system, opportunity_id)) FILTER (WHERE opportunity_id IS NOT NULL) AS records,
  count(*) AS rows, min(received_at) AS first_received_at
FROM opportunity_feed WHERE duplicate_group_hint IS NOT NULL GROUP BY 1"""


def date_window_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.date_window_violations(_opps(spark, tables_dir))


DATE_WINDOW_VIOLATIONS_SQL = """WITH p AS (SELECT *,
    CASE WHEN regexp_full_match(published_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
      THEN try_strptime(published_date, '%Y-%m-%d') END AS pd,
    CASE WHEN regexp_full_match(closing_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
      THEN try_strptime(closing_date, '%Y-%m-%d') END AS cd
  FROM opportunity_feed),
q AS (SELECT batch_id, source_system, opportunity_id, published_date, closing_date,
  CASE WHEN pd IS NULL THEN 'bad_published' WHEN cd IS NULL THEN 'bad_closing'
    WHEN date_diff('day', pd, cd) NOT BETWEEN 7 AND 45 THEN 'closing_out_of_window' END AS problem
  FROM p)
SELECT * FROM q WHERE problem IS NOT NULL"""


def feed_repeated_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.feed_repeated_rows(read_feeds(spark, tables_dir))


FEED_REPEATED_ROWS_SQL = """SELECT 'opportunities' AS entity_type, batch_id, source_system,
  source_record_id, count(*) AS copies
FROM opportunity_feed
GROUP BY batch_id, source_record_id, opportunity_id, external_reference, title, description,
  buyer_id, buyer_name, category_raw, status_raw, country, country_code, region, published_date,
  closing_date, currency_code, estimated_value, official_source_url, duplicate_group_hint,
  source_system, is_synthetic, received_at
HAVING count(*) > 1
UNION ALL
SELECT 'buyers', batch_id, source_system, source_record_id, count(*)
FROM buyer_feed
GROUP BY batch_id, source_record_id, buyer_id, buyer_name, buyer_type, country, country_code,
  region, website, source_system, is_synthetic, received_at
HAVING count(*) > 1"""


def record_id_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.record_id_conflicts(read_feeds(spark, tables_dir))


def _conflicts_sql(entity: str, table: str) -> str:
    fields = ", ".join(schemas.PAYLOADS[entity].fieldNames())
    return (f"SELECT '{entity}' AS entity_type, regexp_replace(batch_id, '^\\s+|\\s+$', '', 'g') AS batch_id, "
            f"source_system, source_record_id, count(*) AS rows, count(DISTINCT ({fields})) AS payloads "
            f"FROM {table} WHERE source_record_id IS NOT NULL GROUP BY 1, 2, 3, 4 "
            f"HAVING count(DISTINCT ({fields})) >= 2")


RECORD_ID_CONFLICTS_SQL = (_conflicts_sql("buyers", "buyer_feed") + "\nUNION ALL "
                           + _conflicts_sql("opportunities", "opportunity_feed"))


def batch_id_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.batch_id_validation(read_feeds(spark, tables_dir))


BATCH_ID_VALIDATION_SQL = """WITH s AS (SELECT batch_id AS sent_id, count(*) AS rows FROM
    (SELECT batch_id FROM buyer_feed UNION ALL SELECT batch_id FROM opportunity_feed) GROUP BY 1),
c AS (SELECT sent_id, regexp_replace(sent_id, '^\\s+|\\s+$', '', 'g') AS clean_id, rows FROM s)
SELECT sent_id, clean_id, rows,
  CASE WHEN clean_id = '' THEN 'blank'
    WHEN NOT regexp_full_match(clean_id, '[A-Za-z0-9._-]+') THEN 'rejected'
    WHEN clean_id <> sent_id THEN 'stripped' ELSE 'ok' END AS verdict
FROM c"""


def unmanifested_feeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.unmanifested_feeds(read_feeds(spark, tables_dir), _manifest(spark, tables_dir))


UNMANIFESTED_FEEDS_SQL = f"""WITH f AS (SELECT entity_type, source_system, count(*) AS rows,
    count(DISTINCT batch_id) AS batches FROM {_FEED_ROWS_SQL} fr GROUP BY 1, 2),
m AS (SELECT source_system, entity_type, bool_or(enabled_flag = 1) AS enabled
    FROM feed_manifest GROUP BY 1, 2)
SELECT f.entity_type, f.source_system,
  CASE WHEN m.enabled IS NULL THEN 'unknown' ELSE 'disabled' END AS reason, rows, batches
FROM f LEFT JOIN m USING (entity_type, source_system)
WHERE m.enabled IS NULL OR NOT m.enabled"""


def late_feed_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.late_feed_rows(read_feeds(spark, tables_dir))


LATE_FEED_ROWS_SQL = f"""WITH r AS {_FEED_ROWS_SQL},
s AS (SELECT batch_id, min(received_at) AS batch_start FROM r GROUP BY 1)
SELECT entity_type, batch_id, source_system, source_record_id, received_at,
  (epoch_us(received_at) - epoch_us(batch_start)) // 1000000 AS delay_seconds
FROM r JOIN s USING (batch_id)
WHERE epoch_us(received_at) - epoch_us(batch_start) > 86400000000"""


def orphan_opportunities(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.orphan_opportunities(_opps(spark, tables_dir), _buyers(spark, tables_dir))


ORPHAN_OPPORTUNITIES_SQL = """WITH o AS (SELECT regexp_replace(batch_id, '^\\s+|\\s+$', '', 'g') AS b, *
    FROM opportunity_feed),
bu AS (SELECT regexp_replace(batch_id, '^\\s+|\\s+$', '', 'g') AS b, source_system, buyer_id, buyer_name
    FROM buyer_feed),
q AS (SELECT o.b AS batch_id, o.source_system, o.opportunity_id, o.buyer_id, o.buyer_name,
  CASE WHEN NOT EXISTS (SELECT 1 FROM bu WHERE bu.b = o.b AND bu.source_system = o.source_system
                        AND bu.buyer_id = o.buyer_id) THEN 'missing_buyer'
       WHEN NOT EXISTS (SELECT 1 FROM bu WHERE bu.b = o.b AND bu.source_system = o.source_system
                        AND bu.buyer_id = o.buyer_id AND bu.buyer_name = o.buyer_name)
       THEN 'name_mismatch' END AS problem
  FROM o)
SELECT * FROM q WHERE problem IS NOT NULL"""


def approx_value_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.approx_value_quantiles(_opps(spark, tables_dir))


# --- store history ------------------------------------------------------------

def current_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lineage.current_records(_raw(spark, tables_dir))


CURRENT_RECORDS_SQL = """SELECT entity_type, source_system, source_record_id,
  arg_max(schema_version, (_ingested_at_utc, _ingestion_batch_id, raw_payload_json)) AS schema_version,
  arg_max(raw_payload_json, (_ingested_at_utc, _ingestion_batch_id, raw_payload_json))
    AS raw_payload_json,
  arg_max(_ingestion_batch_id, (_ingested_at_utc, _ingestion_batch_id, raw_payload_json))
    AS _ingestion_batch_id,
  max(_ingested_at_utc) AS _ingested_at_utc
FROM raw_records GROUP BY 1, 2, 3"""


def record_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lineage.record_history(_raw(spark, tables_dir))


def payload_key_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lineage.payload_key_drift(_raw(spark, tables_dir))


PAYLOAD_KEY_DRIFT_SQL = """SELECT entity_type, source_system, schema_version,
  array_to_string(list_sort(json_keys(raw_payload_json)), ',') AS key_set, count(*) AS rows,
  min(_ingested_at_utc) AS first_loaded_at, max(_ingested_at_utc) AS last_loaded_at
FROM raw_records GROUP BY 1, 2, 3, 4"""


def double_loaded_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lineage.double_loaded_batches(_raw(spark, tables_dir))


DOUBLE_LOADED_BATCHES_SQL = """WITH t AS (SELECT DISTINCT _ingestion_batch_id AS b, entity_type,
    source_system, source_record_id, raw_payload_json FROM raw_records),
bt AS (SELECT _ingestion_batch_id AS b, min(_ingested_at_utc) AS t, count(*) AS rows
    FROM raw_records GROUP BY 1),
n AS (SELECT b, count(*) AS n FROM t GROUP BY 1),
pairs AS (SELECT x.b AS later, y.b AS earlier FROM bt x JOIN bt y
    ON (y.t < x.t OR (y.t = x.t AND y.b < x.b))
  JOIN n nx ON nx.b = x.b JOIN n ny ON ny.b = y.b WHERE nx.n = ny.n),
m AS (SELECT p.later, p.earlier, count(*) AS matched FROM pairs p
  JOIN t tx ON tx.b = p.later
  JOIN t ty ON ty.b = p.earlier AND ty.entity_type = tx.entity_type AND ty.source_system = tx.source_system
    AND ty.source_record_id = tx.source_record_id AND ty.raw_payload_json = tx.raw_payload_json
  GROUP BY 1, 2),
eq AS (SELECT m.later, m.earlier FROM m JOIN n ON n.b = m.later WHERE m.matched = n.n)
SELECT eq.later AS batch_id, arg_min(eq.earlier, (bt.t, eq.earlier)) AS copy_of,
  any_value(bl.rows) AS rows
FROM eq JOIN bt ON bt.b = eq.earlier JOIN bt bl ON bl.b = eq.later GROUP BY 1"""


def batch_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Differences between the two most recently started stored batches."""
    raw = _raw(spark, tables_dir)
    pair = stored_batches_by_start(raw, 2)
    old, new = (pair + ["", ""])[:2] if len(pair) == 2 else ("", pair[0] if pair else "")
    return lineage.batch_diff(raw, old, new)


def buyer_attribute_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lineage.buyer_attribute_changes(_buyers(spark, tables_dir))


def parse_opportunity_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lineage.parse_payloads(_raw(spark, tables_dir), schemas.OPPORTUNITIES)


def parse_buyer_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lineage.parse_payloads(_raw(spark, tables_dir), schemas.BUYERS)


PARSE_BUYER_PAYLOADS_SQL = """SELECT _ingestion_batch_id, schema_version,
""" + ",\n".join(
    f"  CASE WHEN json_type(raw_payload_json) = 'OBJECT' THEN "
    f"raw_payload_json ->> '{f}' END AS {f}" if f != "is_synthetic" else
    f"  CASE WHEN json_type(raw_payload_json) = 'OBJECT' THEN "
    f"CAST(raw_payload_json -> '{f}' AS BOOLEAN) END AS {f}"
    for f in schemas.BUYER_PAYLOAD.fieldNames()
) + "\nFROM raw_records WHERE entity_type = 'buyers'"


def _typed_json_field(field) -> str:
    kind = field.dataType.simpleString()
    if kind == "string":
        value = f"raw_payload_json ->> '{field.name}'"
    elif kind == "double":
        value = f"TRY_CAST(raw_payload_json ->> '{field.name}' AS DOUBLE)"
    else:
        value = f"TRY_CAST(raw_payload_json -> '{field.name}' AS BOOLEAN)"
    return f"  CASE WHEN json_type(raw_payload_json) = 'OBJECT' THEN {value} END AS {field.name}"


PARSE_OPPORTUNITY_PAYLOADS_SQL = ("SELECT _ingestion_batch_id, schema_version,\n"
                                  + ",\n".join(_typed_json_field(f) for f in schemas.OPPORTUNITY_PAYLOAD.fields)
                                  + "\nFROM raw_records WHERE entity_type = 'opportunities'")


# --- envelopes ------------------------------------------------------------------

def wrap_envelope(spark: SparkSession, tables_dir: str) -> DataFrame:
    return envelope.feed_envelopes(read_feeds(spark, tables_dir))


def union_feeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Envelopes of every (source, entity) feed of the latest feed batch, combined by name."""
    feeds = read_feeds(spark, tables_dir)
    batch_id = latest_feed_batch(feeds) or ""
    parts = []
    for entity, feed in feeds.items():
        rows = feed.where(in_batch(F.col("batch_id"), batch_id))
        parts.append(envelope.wrap_envelope(rows, entity))
    return envelope.union_feeds(parts)


def canonical_json_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    opps = _opps(spark, tables_dir)
    return opps.select(canonical_json(opps.columns).alias("row_json"))


def stamp_lineage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return envelope.stamp_lineage(_buyers(spark, tables_dir), STAMP_BATCH_ID, REPORT_TIME,
                                  ENVIRONMENT, True)


STAMP_LINEAGE_SQL = f"""SELECT *, '{STAMP_BATCH_ID}' AS _ingestion_batch_id,
  TIMESTAMPTZ '2027-01-10 00:00:00+00' AS _ingested_at_utc, 'synthetic' AS _source_environment,
  true AS _is_synthetic FROM buyer_feed"""


def enforce_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stamped envelopes of the latest feed batch that carries every record id, held to the schema."""
    feeds = read_feeds(spark, tables_dir)
    batch_id = latest_feed_batch(feeds, require_ids=True) or ""
    return batch_envelopes(feeds, batch_id, REPORT_TIME, ENVIRONMENT)


def batch_envelopes(feeds: dict[str, DataFrame], batch_id: str, started_at: dt.datetime,
                    environment: str, manifest: DataFrame | None = None) -> DataFrame:
    """Stamped, schema-checked envelopes of one stripped batch id (enabled feeds only if a
    manifest is given)."""
    parts = []
    for entity, feed in feeds.items():
        rows = feed.where(in_batch(F.col("batch_id"), batch_id))
        parts.append(envelope.wrap_envelope(rows, entity))
    env = envelope.union_feeds(parts)
    if manifest is not None:
        env = env.join(audit.enabled_feeds(manifest),
                       ["source_system", "entity_type"], "left_semi")
    stamped = envelope.stamp_lineage(env, batch_id, started_at, environment, True)
    return envelope.enforce_schema(stamped, schemas.ENVELOPE)


def envelope_roundtrip_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    feeds = read_feeds(spark, tables_dir)
    parts = [envelope.roundtrip_mismatches(feed, entity) for entity, feed in feeds.items()]
    return envelope.union_feeds(parts)


# --- column functions over whole tables -------------------------------------------

def sequence_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines = read_input(spark, tables_dir, "landed_json")
    return lines.select("file_path", "line_number",
                        sequence_column("line", F.col("line_number"), 4).alias("line_id"))


SEQUENCE_ID_SQL = """SELECT file_path, line_number,
  'line-' || CASE WHEN line_number < 0 THEN '-' || lpad(CAST(-line_number AS VARCHAR), CAST(greatest(3, length(CAST(-line_number AS VARCHAR))) AS INTEGER), '0')
    ELSE lpad(CAST(line_number AS VARCHAR), CAST(greatest(4, length(CAST(line_number AS VARCHAR))) AS INTEGER), '0') END
    AS line_id
FROM landed_json"""


def duplicate_hint(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines = read_input(spark, tables_dir, "landed_json")
    return lines.select("file_path", "line_number", hint_column(F.col("line_number")).alias("hint"))


DUPLICATE_HINT_SQL = """SELECT file_path, line_number,
  CASE WHEN line_number > 0 AND line_number % 25 = 0 THEN 'cross-source-' ||
    lpad(CAST(line_number AS VARCHAR), CAST(greatest(4, length(CAST(line_number AS VARCHAR))) AS INTEGER), '0') END AS hint
FROM landed_json"""


def template_column(spark: SparkSession, tables_dir: str) -> DataFrame:
    opps = _opps(spark, tables_dir)
    sources = read_input(spark, tables_dir, "portal_sources").select(
        "source_system", "source_base_url").dropDuplicates(["source_system"])
    joined = opps.join(sources, "source_system", "left")
    return joined.select("batch_id", "source_system", "opportunity_id",
                         template(F.col("source_base_url"), "/opportunities/",
                                  F.col("opportunity_id")).alias("built_url"))


TEMPLATE_COLUMN_SQL = """SELECT o.batch_id, o.source_system, o.opportunity_id,
  p.source_base_url || '/opportunities/' || o.opportunity_id AS built_url
FROM opportunity_feed o LEFT JOIN portal_sources p ON p.source_system = o.source_system"""


def raw_path(spark: SparkSession, tables_dir: str, batch_id: str | None = None) -> DataFrame:
    """Stored pattern and resolved landing path of every manifest feed for one batch id."""
    if batch_id is None:
        batch_id = latest_feed_batch(read_feeds(spark, tables_dir)) or "batch"
    m = _manifest(spark, tables_dir)
    pattern = raw_path_pattern(F.col("source_system"), F.col("entity_type"))
    return m.select("source_system", "entity_type", pattern.alias("pattern"),
                    resolve_raw_path(pattern, batch_id).alias("resolved"))


RAW_PATH_SQL = f"""SELECT source_system, entity_type,
  'Files/raw/' || source_system || '/' || entity_type || '/batch_id={{batch_id}}' AS pattern,
  'Files/raw/' || source_system || '/' || entity_type || '/batch_id=' || {LATEST_FEED_BATCH_SQL} AS resolved
FROM feed_manifest"""


def build_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    sources = read_input(spark, tables_dir, "portal_sources")
    return synth.build_manifest(sources, synth.DEFAULT_ENTITIES, MANIFEST_TIME)


MANIFEST_TIME = dt.datetime(2026, 5, 1, 6, 30, tzinfo=dt.timezone.utc)

BUILD_MANIFEST_SQL = """SELECT source_system, source_display_name, source_type, e.entity_type,
  1 AS enabled_flag, '1.0' AS schema_version, e.records_per_run,
  'Files/raw/' || source_system || '/' || e.entity_type || '/batch_id={batch_id}' AS raw_path_pattern,
  TIMESTAMPTZ '2026-05-01 06:30:00+00' AS updated_at_utc
FROM portal_sources, (VALUES ('buyers', 6), ('opportunities', 60)) e(entity_type, records_per_run)"""


def _opportunity_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return (_opps(spark, tables_dir).where(F.col("opportunity_id").isNotNull())
            .select("source_system", "opportunity_id").distinct())


def _okey() -> Column:
    return seeded.record_key("source_system", "opportunity_id")


def seeded_choice(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _opportunity_keys(spark, tables_dir).select(
        "source_system", "opportunity_id",
        seeded.seeded_choice(_okey(), synth.REGIONS, SEED, "region").alias("picked"))


def seeded_weighted_choice(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _opportunity_keys(spark, tables_dir).select(
        "source_system", "opportunity_id",
        seeded.seeded_weighted_choice(_okey(), profile.STATUS_WEIGHTS, SEED, "status")
        .alias("status"))


def seeded_date_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    published, closing = seeded.seeded_date_window(_okey(), synth.ANCHOR_DATE, SEED)
    return _opportunity_keys(spark, tables_dir).select(
        "source_system", "opportunity_id", published.alias("published_date"),
        closing.alias("closing_date"))


def seeded_amount(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _opportunity_keys(spark, tables_dir).select(
        "source_system", "opportunity_id",
        seeded.seeded_amount(_okey(), SEED, *synth.VALUE_RANGE).alias("amount"))


def inject_nulls(spark: SparkSession, tables_dir: str) -> DataFrame:
    opps = _opps(spark, tables_dir)
    return opps.select(
        "batch_id", "source_system", "opportunity_id",
        seeded.inject_nulls(F.col("estimated_value"), _okey(), synth.VALUE_NULL_RATE, SEED,
                            "estimated_value").alias("value_out"))


# Draw arithmetic repeated in DuckDB: h = first 8 hex digits of md5(seed|field|key).
_H = "('0x' || substr(md5(concat_ws('|', '42', '{field}', source_system, opportunity_id)), 1, 8))::BIGINT"

SEEDED_CHOICE_SQL = f"""SELECT DISTINCT source_system, opportunity_id,
  ['Central', 'Coastal', 'Northern', 'Southern'][(({_H.format(field='region')} * 4) >> 32) + 1] AS picked
FROM opportunity_feed WHERE opportunity_id IS NOT NULL"""

SEEDED_AMOUNT_SQL = f"""SELECT DISTINCT source_system, opportunity_id,
  (2500000 + (({_H.format(field='amount')} * 247500001) >> 32))::DOUBLE / 100.0 AS amount
FROM opportunity_feed WHERE opportunity_id IS NOT NULL"""

def _weighted_case(weights, field: str) -> str:
    total = float(sum(w for _, w in weights))
    cumulative, parts = 0.0, []
    for value, weight in weights[:-1]:
        cumulative += weight / total
        parts.append(f"WHEN {_H.format(field=field)} < {int(round(cumulative * seeded.TWO_32))} "
                     f"THEN '{value}'")
    return "CASE " + " ".join(parts) + f" ELSE '{weights[-1][0]}' END"


SEEDED_WEIGHTED_CHOICE_SQL = f"""SELECT DISTINCT source_system, opportunity_id,
  {_weighted_case(profile.STATUS_WEIGHTS, 'status')} AS status
FROM opportunity_feed WHERE opportunity_id IS NOT NULL"""

_PUBLISHED = f"(DATE '2026-08-01' + CAST(({_H.format(field='published_offset')} * 121) >> 32 AS INTEGER))"
SEEDED_DATE_WINDOW_SQL = f"""SELECT DISTINCT source_system, opportunity_id,
  strftime({_PUBLISHED}, '%Y-%m-%d') AS published_date,
  strftime({_PUBLISHED} + CAST(7 + (({_H.format(field='closing_offset')} * 39) >> 32) AS INTEGER),
           '%Y-%m-%d') AS closing_date
FROM opportunity_feed WHERE opportunity_id IS NOT NULL"""

INJECT_NULLS_SQL = f"""SELECT batch_id, source_system, opportunity_id,
  CASE WHEN {_H.format(field='estimated_value:null')} >= 773094113 THEN estimated_value END AS value_out
FROM opportunity_feed"""


def generate_buyers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Buyers for every portal, as many per portal as the largest buyer feed sends."""
    n = _max_per_source(_buyers(spark, tables_dir), "buyer_id")
    return synth.generate_buyers(read_input(spark, tables_dir, "portal_sources"), n, SEED)


def generate_opportunities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Opportunities for every portal, sized like the largest opportunity feed."""
    n = _max_per_source(_opps(spark, tables_dir), "opportunity_id")
    m = _max_per_source(_buyers(spark, tables_dir), "buyer_id")
    return synth.generate_opportunities(read_input(spark, tables_dir, "portal_sources"), n,
                                        max(m, 1), SEED)


def _duck_list(values) -> str:
    return "[" + ", ".join("'" + v.replace("'", "''") + "'" for v in values) + "]"


def _duck_pick(field: str, key: str, n: int) -> str:
    h = f"('0x' || substr(md5(concat_ws('|', '42', '{field}', {key})), 1, 8))::BIGINT"
    return f"(({h} * {n}) >> 32)"


_BUYER_KEY = "source_system, 'buyers', CAST(i AS VARCHAR)"
_BUYER_ID = ("source_system || '-buyer-' || lpad(CAST(i AS VARCHAR), "
             "CAST(greatest(3, length(CAST(i AS VARCHAR))) AS INTEGER), '0')")

GENERATE_BUYERS_SQL = f"""WITH n AS (SELECT coalesce(max(c), 0) AS n FROM (SELECT source_system,
    count(DISTINCT buyer_id) AS c FROM buyer_feed WHERE buyer_id IS NOT NULL GROUP BY 1)),
g AS (SELECT p.*, r.range AS i FROM portal_sources p, range(1, (SELECT n FROM n) + 1) r)
SELECT {_BUYER_ID} AS source_record_id, {_BUYER_ID} AS buyer_id,
  {_duck_list(synth.BUYER_NAMES)}[((i - 1) % {len(synth.BUYER_NAMES)}) + 1] || ' ' || source_index
    AS buyer_name,
  {_duck_list(synth.BUYER_TYPES)}[{_duck_pick('buyer_type', _BUYER_KEY, len(synth.BUYER_TYPES))} + 1]
    AS buyer_type,
  'Example Republic' AS country, 'EX' AS country_code,
  {_duck_list(synth.REGIONS)}[{_duck_pick('region', _BUYER_KEY, len(synth.REGIONS))} + 1] AS region,
  source_base_url || '/buyers/' || {_BUYER_ID} AS website, source_system, true AS is_synthetic
FROM g"""


def _duck_hash(field: str, key: str) -> str:
    return f"('0x' || substr(md5(concat_ws('|', '42', '{field}', {key})), 1, 8))::BIGINT"


def _duck_padded(col: str, width: int) -> str:
    return (f"lpad(CAST({col} AS VARCHAR), CAST(greatest({width}, length(CAST({col} AS VARCHAR)))"
            f" AS INTEGER), '0')")


def _duck_weighted(field: str, key: str, weights) -> str:
    total = float(sum(w for _, w in weights))
    cumulative, parts = 0.0, []
    for value, weight in weights[:-1]:
        cumulative += weight / total
        parts.append(f"WHEN {_duck_hash(field, key)} < {int(round(cumulative * seeded.TWO_32))} "
                     f"THEN '{value}'")
    return "CASE " + " ".join(parts) + f" ELSE '{weights[-1][0]}' END"


def _null_threshold(rate: float) -> int:
    return int(rate * seeded.TWO_32 // 1)


_OPP_KEY = "source_system, 'opportunities', CAST(i AS VARCHAR)"
_OPP_ID = f"source_system || '-opp-' || {_duck_padded('i', 4)}"
_PUB = (f"(DATE '2026-08-01' + CAST(({_duck_hash('published_offset', _OPP_KEY)} * 121) >> 32 "
        f"AS INTEGER))")

GENERATE_OPPORTUNITIES_SQL = f"""WITH n AS (SELECT coalesce(max(c), 0) AS n FROM (SELECT source_system,
    count(DISTINCT opportunity_id) AS c FROM opportunity_feed WHERE opportunity_id IS NOT NULL
    GROUP BY 1)),
m AS (SELECT greatest(coalesce(max(c), 0), 1) AS m FROM (SELECT source_system,
    count(DISTINCT buyer_id) AS c FROM buyer_feed WHERE buyer_id IS NOT NULL GROUP BY 1)),
g AS (SELECT p.*, r.range AS i,
    1 + (({_duck_hash('parent', _OPP_KEY)} * (SELECT m FROM m)) >> 32) AS parent_n
  FROM portal_sources p, range(1, (SELECT n FROM n) + 1) r)
SELECT {_OPP_ID} AS source_record_id, {_OPP_ID} AS opportunity_id,
  'CSP-' || source_index || '-' || {_duck_padded('i', 4)} AS external_reference,
  {_duck_list(synth.CATEGORIES)}[{_duck_pick('title_category', _OPP_KEY, len(synth.CATEGORIES))} + 1]
    || ' procurement requirement ' || i AS title,
  '{synth.DESCRIPTION}' AS description,
  source_system || '-buyer-' || {_duck_padded('parent_n', 3)} AS buyer_id,
  {_duck_list(synth.BUYER_NAMES)}[((parent_n - 1) % {len(synth.BUYER_NAMES)}) + 1] || ' ' || source_index
    AS buyer_name,
  CASE WHEN {_duck_hash('category:null', _OPP_KEY)} >= {_null_threshold(synth.CATEGORY_NULL_RATE)}
    THEN {_duck_list(synth.CATEGORIES)}[{_duck_pick('category', _OPP_KEY, len(synth.CATEGORIES))} + 1]
    END AS category_raw,
  {_duck_weighted('status', _OPP_KEY, profile.STATUS_WEIGHTS)} AS status_raw,
  'Example Republic' AS country, 'EX' AS country_code,
  {_duck_list(synth.REGIONS)}[{_duck_pick('region', _OPP_KEY, len(synth.REGIONS))} + 1] AS region,
  strftime({_PUB}, '%Y-%m-%d') AS published_date,
  strftime({_PUB} + CAST(7 + (({_duck_hash('closing_offset', _OPP_KEY)} * 39) >> 32) AS INTEGER),
           '%Y-%m-%d') AS closing_date,
  'XCU' AS currency_code,
  CASE WHEN {_duck_hash('estimated_value:null', _OPP_KEY)} >= {_null_threshold(synth.VALUE_NULL_RATE)}
    THEN (2500000 + (({_duck_hash('estimated_value', _OPP_KEY)} * 247500001) >> 32))::DOUBLE / 100.0
    END AS estimated_value,
  source_base_url || '/opportunities/' || {_OPP_ID} AS official_source_url,
  CASE WHEN i % 25 = 0 THEN 'cross-source-' || {_duck_padded('i', 4)} END AS duplicate_group_hint,
  source_system, true AS is_synthetic
FROM g"""

ASSIGN_PARENT_SQL = f"""SELECT source_system, opportunity_id AS child_id, buyer_id, buyer_name
FROM ({GENERATE_OPPORTUNITIES_SQL})"""


def _json_object(fields: dict[str, str]) -> str:
    return "json_object(" + ", ".join(f"'{k}', {fields[k]}" for k in sorted(fields)) + ")"


_SYN_BUYER = {
    "source_record_id": _BUYER_ID, "buyer_id": _BUYER_ID,
    "buyer_name": (f"{_duck_list(synth.BUYER_NAMES)}[((i - 1) % {len(synth.BUYER_NAMES)}) + 1]"
                   " || ' ' || source_index"),
    "buyer_type": f"{_duck_list(synth.BUYER_TYPES)}[{_duck_pick('buyer_type', _BUYER_KEY, len(synth.BUYER_TYPES))} + 1]",
    "country": "'Example Republic'", "country_code": "'EX'",
    "region": f"{_duck_list(synth.REGIONS)}[{_duck_pick('region', _BUYER_KEY, len(synth.REGIONS))} + 1]",
    "website": f"source_base_url || '/buyers/' || {_BUYER_ID}",
    "source_system": "source_system", "is_synthetic": "true",
}

_SYN_OPP = {
    "source_record_id": _OPP_ID, "opportunity_id": _OPP_ID,
    "external_reference": f"'CSP-' || source_index || '-' || {_duck_padded('i', 4)}",
    "title": (f"{_duck_list(synth.CATEGORIES)}[{_duck_pick('title_category', _OPP_KEY, len(synth.CATEGORIES))} + 1]"
              " || ' procurement requirement ' || i"),
    "description": f"'{synth.DESCRIPTION}'",
    "buyer_id": f"source_system || '-buyer-' || {_duck_padded('parent_n', 3)}",
    "buyer_name": (f"{_duck_list(synth.BUYER_NAMES)}[((parent_n - 1) % {len(synth.BUYER_NAMES)}) + 1]"
                   " || ' ' || source_index"),
    "category_raw": (f"CASE WHEN {_duck_hash('category:null', _OPP_KEY)} >= "
                     f"{_null_threshold(synth.CATEGORY_NULL_RATE)} THEN "
                     f"{_duck_list(synth.CATEGORIES)}[{_duck_pick('category', _OPP_KEY, len(synth.CATEGORIES))} + 1] END"),
    "status_raw": _duck_weighted("status", _OPP_KEY, profile.STATUS_WEIGHTS),
    "country": "'Example Republic'", "country_code": "'EX'",
    "region": f"{_duck_list(synth.REGIONS)}[{_duck_pick('region', _OPP_KEY, len(synth.REGIONS))} + 1]",
    "published_date": f"strftime({_PUB}, '%Y-%m-%d')",
    "closing_date": (f"strftime({_PUB} + CAST(7 + (({_duck_hash('closing_offset', _OPP_KEY)} * 39) >> 32)"
                     " AS INTEGER), '%Y-%m-%d')"),
    "currency_code": "'XCU'",
    "estimated_value": (f"CASE WHEN {_duck_hash('estimated_value:null', _OPP_KEY)} >= "
                        f"{_null_threshold(synth.VALUE_NULL_RATE)} THEN (2500000 + "
                        f"(({_duck_hash('estimated_value', _OPP_KEY)} * 247500001) >> 32))::DOUBLE / 100.0 END"),
    "official_source_url": f"source_base_url || '/opportunities/' || {_OPP_ID}",
    "duplicate_group_hint": f"CASE WHEN i % 25 = 0 THEN 'cross-source-' || {_duck_padded('i', 4)} END",
    "source_system": "source_system", "is_synthetic": "true",
}

GENERATE_SYNTHETIC_BATCH_SQL = f"""WITH f AS (SELECT DISTINCT source_system, entity_type, enabled_flag,
    records_per_run FROM feed_manifest),
k AS (SELECT CAST(greatest(1, (SELECT count(*) FROM opportunity_feed) //
    coalesce((SELECT sum(records_per_run) FROM (SELECT DISTINCT source_system, entity_type,
      records_per_run FROM feed_manifest WHERE enabled_flag = 1)), 1)) AS BIGINT) AS k),
w AS (SELECT source_system,
    max(CASE WHEN entity_type = 'buyers' THEN records_per_run END) AS b,
    bool_or(entity_type = 'buyers' AND enabled_flag = 1) AS be,
    max(CASE WHEN entity_type = 'opportunities' THEN records_per_run END) AS o,
    bool_or(entity_type = 'opportunities' AND enabled_flag = 1) AS oe
  FROM f GROUP BY 1),
c AS (SELECT p.*, coalesce(b, 6) * (SELECT k FROM k) AS parents,
    CASE WHEN be THEN b * (SELECT k FROM k) ELSE 0 END AS buyers,
    CASE WHEN oe THEN o * (SELECT k FROM k) ELSE 0 END AS opps
  FROM portal_sources p JOIN w USING (source_system)),
gb AS (SELECT c.*, unnest(range(1, CAST(c.buyers AS BIGINT) + 1)) AS i FROM c),
go0 AS (SELECT c.*, unnest(range(1, CAST(c.opps AS BIGINT) + 1)) AS i FROM c WHERE parents > 0),
go AS (SELECT *, 1 + (({_duck_hash('parent', _OPP_KEY)} * parents) >> 32) AS parent_n FROM go0)
SELECT 'buyers' AS entity_type, source_system, {_BUYER_ID} AS source_record_id,
  CAST({_json_object(_SYN_BUYER)} AS VARCHAR) AS raw_payload_json FROM gb
UNION ALL
SELECT 'opportunities', source_system, {_OPP_ID},
  CAST({_json_object(_SYN_OPP)} AS VARCHAR) FROM go"""


def assign_parent(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each generated opportunity of every portal with its drawn buyer, sized like the feeds."""
    gen = generate_opportunities(spark, tables_dir)
    return gen.select("source_system", F.col("opportunity_id").alias("child_id"), "buyer_id",
                      "buyer_name")


def generate_synthetic_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One synthetic batch for the manifest, scaled so it is as large as the opportunity feed."""
    manifest = _manifest(spark, tables_dir)
    scale = synth.scale_for(manifest, _opps(spark, tables_dir).count())
    return synth.generate_synthetic_batch(read_input(spark, tables_dir, "portal_sources"),
                                          manifest, SEED, scale)


def _max_per_source(feed: DataFrame, id_col: str) -> int:
    row = (feed.where(F.col(id_col).isNotNull()).groupBy("source_system")
           .agg(F.count_distinct(id_col).alias("n")).agg(F.max("n")).first())
    return int(row[0] or 0) if row else 0


# --- landed files ------------------------------------------------------------------

def landed_line_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    return landing.quarantine(read_input(spark, tables_dir, "landed_json"))


def _type_ok(field: str, accepted: str) -> str:
    return f"coalesce(json_type(line, '$.{field}'), 'NULL') IN ({accepted})"


_DUCK_STRING = "'VARCHAR', 'NULL'"
_DUCK_NUMBER = "'BIGINT', 'UBIGINT', 'DOUBLE', 'NULL'"
_DUCK_BOOL = "'BOOLEAN', 'NULL'"


def _duck_accepted(field) -> str:
    kind = field.dataType.simpleString()
    return {"string": _DUCK_STRING, "double": _DUCK_NUMBER, "boolean": _DUCK_BOOL}[kind]


def _bad_type_sql(entity: str) -> str:
    checks = " AND ".join(_type_ok(f.name, _duck_accepted(f)) for f in schemas.PAYLOADS[entity].fields)
    return f"(entity = '{entity}' AND NOT ({checks}))"


LANDED_LINE_QUARANTINE_SQL = f"""WITH l AS (SELECT *,
    regexp_extract(file_path, '^Files/raw/([^/]+)/([^/]+)/batch_id=([^/]+)/', 2) AS entity,
    regexp_replace(coalesce(line, ''), '^\\s+|\\s+$', '', 'g') = '' AS blank
  FROM landed_json),
c AS (SELECT file_path, line_number,
  CASE WHEN blank THEN 'empty'
    WHEN NOT json_valid(line) OR json_type(line) <> 'OBJECT' THEN 'not_json'
    WHEN {_bad_type_sql('buyers')} OR {_bad_type_sql('opportunities')} THEN 'bad_type'
    WHEN coalesce(json_type(line, '$.source_record_id'), 'NULL') <> 'VARCHAR'
      OR line ->> 'source_record_id' = '' THEN 'missing_record_id'
  END AS reason FROM l)
SELECT * FROM c WHERE reason IS NOT NULL"""


# --- cross-source duplicates --------------------------------------------------------

def cross_source_duplicate_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clusters of portal notices from a matcher trained on the duplicate hints.

    How the matcher does on held-out hints is logged.
    """
    clusters, matcher = matching.notice_clusters(read_input(spark, tables_dir, "portal_notices"))
    _LOG.info("Duplicate matcher on held-out hints: accuracy %s, recall %s",
              matcher.held_out_accuracy, matcher.held_out_recall)
    return clusters


def landed_vs_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per (batch, source, entity): non-blank landed lines against stored envelope rows.

    Shows batches whose files landed but whose envelopes were never published,
    envelopes without landed files, and count differences.
    """
    return audit.landed_vs_store(read_input(spark, tables_dir, "landed_json"),
                                 _raw(spark, tables_dir))


LANDED_VS_STORE_SQL = """WITH l AS (SELECT
    regexp_extract(file_path, '^Files/raw/([^/]+)/([^/]+)/batch_id=([^/]+)/', 3) AS batch_id,
    regexp_extract(file_path, '^Files/raw/([^/]+)/([^/]+)/batch_id=([^/]+)/', 1) AS source_system,
    regexp_extract(file_path, '^Files/raw/([^/]+)/([^/]+)/batch_id=([^/]+)/', 2) AS entity_type,
    count(*) FILTER (WHERE NOT regexp_full_match(coalesce(line, ''), '\\s*')) AS landed_lines
  FROM landed_json GROUP BY 1, 2, 3),
s AS (SELECT _ingestion_batch_id AS batch_id, source_system, entity_type, count(*) AS stored_rows
  FROM raw_records GROUP BY 1, 2, 3)
SELECT coalesce(l.batch_id, s.batch_id) AS batch_id,
  coalesce(l.source_system, s.source_system) AS source_system,
  coalesce(l.entity_type, s.entity_type) AS entity_type,
  coalesce(landed_lines, 0) AS landed_lines, coalesce(stored_rows, 0) AS stored_rows,
  CASE WHEN coalesce(stored_rows, 0) = 0 THEN 'not_published'
       WHEN coalesce(landed_lines, 0) = 0 THEN 'not_landed'
       WHEN landed_lines <> stored_rows THEN 'count_mismatch' ELSE 'ok' END AS status
FROM l FULL OUTER JOIN s ON l.batch_id = s.batch_id AND l.source_system = s.source_system
  AND l.entity_type = s.entity_type"""


def landed_record_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed records that the store lacks or holds with other values, with the fields that differ."""
    lines = landing.classify_lines(read_input(spark, tables_dir, "landed_json"))
    return lineage.landed_record_changes(landing.rows_where(lines, F.col("reason").isNull()),
                                         audit.enabled_feeds(_manifest(spark, tables_dir)), _raw(spark, tables_dir))


def _json_value_sql(text: str, field: str) -> str:
    value = f"json_extract({text}, '$.{field}')"
    return (f"CASE WHEN json_type({value}) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(CAST({value} AS DOUBLE) AS VARCHAR)"
            f" WHEN json_type({value}) = 'VARCHAR' THEN '\"' || ({value} ->> '$')"
            f" WHEN json_type({value}) <> 'NULL' THEN CAST({value} AS VARCHAR) END")


def _changed_fields_sql(entity: str) -> str:
    return "list_filter([" + ", ".join(
        f"CASE WHEN {_json_value_sql('l.line', f)} IS DISTINCT FROM {_json_value_sql('s.payload', f)} THEN '{f}' END"
        for f in sorted(schemas.PAYLOADS[entity].fieldNames())) + "], lambda f: f IS NOT NULL)"


LANDED_RECORD_CHANGES_SQL = f"""WITH q AS ({LANDED_LINE_QUARANTINE_SQL}),
g AS (SELECT regexp_extract(file_path, '^Files/raw/([^/]+)/([^/]+)/', 2) AS entity_type,
    regexp_extract(file_path, '^Files/raw/([^/]+)/([^/]+)/', 1) AS source_system,
    line ->> 'source_record_id' AS source_record_id, * FROM landed_json ANTI JOIN q USING (file_path, line_number)),
l AS (SELECT * FROM g SEMI JOIN (SELECT * FROM feed_manifest WHERE enabled_flag = 1) m USING (source_system, entity_type)
  WHERE entity_type IN ('buyers', 'opportunities')
  QUALIFY row_number() OVER (PARTITION BY entity_type, source_system, source_record_id
    ORDER BY landed_at DESC, file_path DESC, line_number DESC) = 1),
s AS (SELECT entity_type, source_system, source_record_id, true AS held,
    CASE WHEN json_valid(raw_payload_json) THEN raw_payload_json END AS payload FROM raw_records
  QUALIFY row_number() OVER (PARTITION BY entity_type, source_system, source_record_id
    ORDER BY _ingested_at_utc DESC, _ingestion_batch_id DESC, raw_payload_json DESC) = 1),
c AS (SELECT l.entity_type, l.source_system, l.source_record_id, CASE WHEN held THEN 'changed' ELSE 'new' END AS change,
    CASE WHEN held THEN CASE l.entity_type WHEN 'buyers' THEN {_changed_fields_sql('buyers')}
      ELSE {_changed_fields_sql('opportunities')} END END AS changed_fields
  FROM l LEFT JOIN s USING (entity_type, source_system, source_record_id))
SELECT * FROM c WHERE change = 'new' OR len(changed_fields) > 0"""


def quarantine_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantined landed lines per source, entity, batch and reason, with first and last landing."""
    classified = landing.classify_lines(read_input(spark, tables_dir, "landed_json"))
    bad = landing.rows_where(classified, F.col("reason").isNotNull())
    return bad.groupBy(
        F.col("_source").alias("source_system"), F.col("_entity").alias("entity_type"),
        F.col("_batch").alias("batch_id"), "reason",
    ).agg(F.count(F.lit(1)).alias("lines"), F.min("landed_at").alias("first_landed_at"),
          F.max("landed_at").alias("last_landed_at"))


QUARANTINE_SUMMARY_SQL = f"""WITH q AS ({LANDED_LINE_QUARANTINE_SQL})
SELECT regexp_extract(j.file_path, '^Files/raw/([^/]+)/([^/]+)/batch_id=([^/]+)/', 1) AS source_system,
  regexp_extract(j.file_path, '^Files/raw/([^/]+)/([^/]+)/batch_id=([^/]+)/', 2) AS entity_type,
  regexp_extract(j.file_path, '^Files/raw/([^/]+)/([^/]+)/batch_id=([^/]+)/', 3) AS batch_id,
  q.reason, count(*) AS lines, min(j.landed_at) AS first_landed_at, max(j.landed_at) AS last_landed_at
FROM q JOIN landed_json j ON j.file_path = q.file_path AND j.line_number = q.line_number
GROUP BY 1, 2, 3, 4"""


def value_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Opportunity rows whose estimated value is zero, negative or above ten million."""
    return profile.value_outliers(_opps(spark, tables_dir))


VALUE_OUTLIERS_SQL = """SELECT batch_id, source_system, opportunity_id, estimated_value, currency_code,
  CASE WHEN estimated_value <= 0 THEN 'not_positive' ELSE 'above_limit' END AS problem
FROM opportunity_feed WHERE estimated_value <= 0 OR estimated_value > 10000000"""


def status_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw status spellings per source and the configured status each one means."""
    return profile.status_variants(_opps(spark, tables_dir))


STATUS_VARIANTS_SQL = """SELECT source_system, status_raw,
  CASE lower(trim(status_raw)) WHEN 'open' THEN 'Open' WHEN 'closed' THEN 'Closed'
    WHEN 'awarded' THEN 'Awarded' WHEN 'cancelled' THEN 'Cancelled'
    WHEN 'under evaluation' THEN 'Under evaluation' END AS status,
  status_raw = CASE lower(trim(status_raw)) WHEN 'open' THEN 'Open' WHEN 'closed' THEN 'Closed'
    WHEN 'awarded' THEN 'Awarded' WHEN 'cancelled' THEN 'Cancelled'
    WHEN 'under evaluation' THEN 'Under evaluation' END AS exact,
  count(*) AS rows
FROM opportunity_feed GROUP BY 1, 2"""


# --- overlaps and observed types ----------------------------------------------------

def partly_repeated_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batches that repeat at least half of an earlier batch's records."""
    return overlaps.partly_repeated_batches(_raw(spark, tables_dir))


PARTLY_REPEATED_BATCHES_SQL = """WITH p AS (SELECT DISTINCT _ingestion_batch_id AS b, entity_type, source_system,
    source_record_id, raw_payload_json FROM raw_records),
t AS (SELECT _ingestion_batch_id AS b, min(_ingested_at_utc) AS at FROM raw_records GROUP BY 1),
n AS (SELECT b, count(*) AS size FROM p GROUP BY 1),
s AS (SELECT x.b, y.b AS a, count(*) AS shared FROM p x JOIN p y
    USING (entity_type, source_system, source_record_id, raw_payload_json) WHERE x.b <> y.b GROUP BY 1, 2),
r AS (SELECT s.*, n.size, row_number() OVER (PARTITION BY s.b ORDER BY shared DESC, ta.at, s.a) AS k
  FROM s JOIN n ON n.b = s.b JOIN t tb ON tb.b = s.b JOIN t ta ON ta.b = s.a WHERE (ta.at, s.a) < (tb.at, s.b))
SELECT b AS batch_id, a AS repeats, shared, shared / size AS share FROM r WHERE k = 1 AND 2 * shared >= size"""


def overlapping_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many other runs went on during each run, and how many of these loaded its batch."""
    return overlaps.overlapping_runs(_runs(spark, tables_dir))


OVERLAPPING_RUNS_SQL = """WITH r AS (SELECT *, row_number() OVER () AS k FROM ingestion_runs),
o AS (SELECT a.k, count(*) AS n, count(*) FILTER (WHERE a.ingestion_batch_id = b.ingestion_batch_id) AS same
  FROM r a JOIN r b ON a.k <> b.k AND a.started_at_utc < b.completed_at_utc AND b.started_at_utc < a.completed_at_utc
  WHERE a.started_at_utc < a.completed_at_utc AND b.started_at_utc < b.completed_at_utc GROUP BY 1)
SELECT ingestion_batch_id, started_at_utc, completed_at_utc, status, coalesce(n, 0) AS other_runs,
  coalesce(same, 0) AS same_batch_runs FROM r LEFT JOIN o USING (k)"""


def observed_payload_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The type every payload field really has, in the store and in landed files."""
    landed = read_input(spark, tables_dir, "landed_json").select(
        F.regexp_extract("file_path", landing.LANDED_PATH, 2).alias("entity_type"),
        F.regexp_extract("file_path", landing.LANDED_PATH, 1).alias("source_system"), F.col("line").alias("payload"))
    stored = _raw(spark, tables_dir).select("entity_type", "source_system", F.col("raw_payload_json").alias("payload"))
    return profile.observed_payload_schema(stored.unionByName(landed))


_DECLARED_SQL = ", ".join(
    f"('{entity}', '{field.name}', '{profile.DECLARED_KINDS[field.dataType.simpleString()]}')"
    for entity, payload in schemas.PAYLOADS.items() for field in payload.fields)
OBSERVED_PAYLOAD_SCHEMA_SQL = f"""WITH p AS (
  SELECT entity_type, source_system, raw_payload_json AS j FROM raw_records
  UNION ALL SELECT regexp_extract(file_path, '^Files/raw/([^/]+)/([^/]+)/', 2),
    regexp_extract(file_path, '^Files/raw/([^/]+)/([^/]+)/', 1), line FROM landed_json),
o AS (SELECT *, json_keys(j) AS ks FROM p WHERE json_valid(j) AND json_type(j) = 'OBJECT'),
f AS (SELECT entity_type, source_system, unnest(ks) AS field, unnest(list_transform(ks, lambda k:
    CASE json_type(j, '$."' || k || '"') WHEN 'VARCHAR' THEN 'string' WHEN 'NULL' THEN 'null' WHEN 'BOOLEAN' THEN 'boolean'
      WHEN 'ARRAY' THEN 'array' WHEN 'OBJECT' THEN 'object' ELSE 'number' END)) AS kind FROM o),
g AS (SELECT entity_type, source_system, field, count(*) AS payloads, count(*) FILTER (WHERE kind = 'null') AS nulls,
    CASE count(DISTINCT nullif(kind, 'null')) WHEN 0 THEN 'null' WHEN 1 THEN min(nullif(kind, 'null')) ELSE 'mixed' END
      AS observed_type FROM f GROUP BY 1, 2, 3),
d (entity_type, field, declared_type) AS (VALUES {_DECLARED_SQL})
SELECT entity_type, source_system, field, payloads, nulls, observed_type, declared_type,
  coalesce(observed_type IN ('null', declared_type), false) AND declared_type IS NOT NULL AS accepted
FROM g LEFT JOIN d USING (entity_type, field)"""
