"""Declared schemas of the feeds, the store tables and the landing table.

Every table is read with one of these schemas instead of an inferred one, so a
batch id such as ``007`` stays text and column order is fixed.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _struct(fields: list[tuple[str, object]], nullable: bool = True) -> StructType:
    return StructType([StructField(name, dtype, nullable) for name, dtype in fields])


BUYERS = "buyers"
OPPORTUNITIES = "opportunities"
ENTITY_TYPES = (BUYERS, OPPORTUNITIES)

# Payload fields of a buyer record, in the order the portals send them.
BUYER_PAYLOAD = _struct([
    ("source_record_id", StringType()),
    ("buyer_id", StringType()),
    ("buyer_name", StringType()),
    ("buyer_type", StringType()),
    ("country", StringType()),
    ("country_code", StringType()),
    ("region", StringType()),
    ("website", StringType()),
    ("source_system", StringType()),
    ("is_synthetic", BooleanType()),
])

# Payload fields of an opportunity record, in the order the portals send them.
OPPORTUNITY_PAYLOAD = _struct([
    ("source_record_id", StringType()),
    ("opportunity_id", StringType()),
    ("external_reference", StringType()),
    ("title", StringType()),
    ("description", StringType()),
    ("buyer_id", StringType()),
    ("buyer_name", StringType()),
    ("category_raw", StringType()),
    ("status_raw", StringType()),
    ("country", StringType()),
    ("country_code", StringType()),
    ("region", StringType()),
    ("published_date", StringType()),
    ("closing_date", StringType()),
    ("currency_code", StringType()),
    ("estimated_value", DoubleType()),
    ("official_source_url", StringType()),
    ("duplicate_group_hint", StringType()),
    ("source_system", StringType()),
    ("is_synthetic", BooleanType()),
])

PAYLOADS = {BUYERS: BUYER_PAYLOAD, OPPORTUNITIES: OPPORTUNITY_PAYLOAD}


def _feed(payload: StructType) -> StructType:
    return StructType(
        [StructField("batch_id", StringType())]
        + list(payload.fields)
        + [StructField("received_at", TimestampType())]
    )


# Feeds as received: the batch id, the payload fields, then the arrival time.
BUYER_FEED = _feed(BUYER_PAYLOAD)
OPPORTUNITY_FEED = _feed(OPPORTUNITY_PAYLOAD)
FEEDS = {BUYERS: BUYER_FEED, OPPORTUNITIES: OPPORTUNITY_FEED}
FEED_TABLES = {BUYERS: "buyer_feed", OPPORTUNITIES: "opportunity_feed"}

PORTAL_SOURCES = _struct([
    ("source_system", StringType()),
    ("source_display_name", StringType()),
    ("source_base_url", StringType()),
    ("source_type", StringType()),
    ("source_index", IntegerType()),
])

MANIFEST = _struct([
    ("source_system", StringType()),
    ("source_display_name", StringType()),
    ("source_type", StringType()),
    ("entity_type", StringType()),
    ("enabled_flag", IntegerType()),
    ("schema_version", StringType()),
    ("records_per_run", IntegerType()),
    ("raw_path_pattern", StringType()),
    ("updated_at_utc", TimestampType()),
])

ENVELOPE_KEY = _struct([
    ("entity_type", StringType()),
    ("source_system", StringType()),
    ("source_record_id", StringType()),
    ("schema_version", StringType()),
    ("raw_payload_json", StringType()),
])

LINEAGE = _struct([
    ("_ingestion_batch_id", StringType()),
    ("_ingested_at_utc", TimestampType()),
    ("_source_environment", StringType()),
    ("_is_synthetic", BooleanType()),
])

# The stored envelope: five record columns and four lineage columns, all NOT NULL.
ENVELOPE = StructType(
    [StructField(f.name, f.dataType, False) for f in ENVELOPE_KEY.fields + LINEAGE.fields]
)

RUNS = _struct([
    ("ingestion_batch_id", StringType()),
    ("source_environment", StringType()),
    ("started_at_utc", TimestampType()),
    ("completed_at_utc", TimestampType()),
    ("manifest_row_count", IntegerType()),
    ("raw_record_count", LongType()),
    ("status", StringType()),
    ("is_synthetic", BooleanType()),
], nullable=False)

LANDED_LINES = _struct([
    ("file_path", StringType()),
    ("line_number", IntegerType()),
    ("line", StringType()),
    ("landed_at", TimestampType()),
])

# Notices of needs that buyers post on several portals, each in the portal's own words.
NOTICES = _struct([
    ("notice_id", LongType()),
    *[(name, StringType()) for name in (
        "source_system", "opportunity_id", "title", "description", "buyer_name", "category_raw",
        "region", "published_date", "closing_date", "currency_code")],
    ("estimated_value", DoubleType()),
    ("duplicate_group_hint", StringType()),
    ("received_at", TimestampType()),
])

# Declared schemas of the tables a tables folder may hold, by table name.
TABLES = {
    "portal_sources": PORTAL_SOURCES,
    "feed_manifest": MANIFEST,
    "buyer_feed": BUYER_FEED,
    "opportunity_feed": OPPORTUNITY_FEED,
    "raw_records": ENVELOPE,
    "ingestion_runs": RUNS,
    "landed_json": LANDED_LINES,
    "portal_notices": NOTICES,
}

SCHEMA_VERSION = "1.0"
SUCCEEDED = "Succeeded"
SKIPPED = "SkippedAlreadyLoaded"


def nullable(schema: StructType) -> StructType:
    """The same schema with every field nullable, as Parquet reads it back."""
    return StructType([StructField(f.name, f.dataType, True) for f in schema.fields])
