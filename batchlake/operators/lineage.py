"""History of records and batches in the append-only envelope table.

Latest-version and first/last lookups use ``max``/``min`` over structs, which
aggregate partially on each partition before the shuffle, instead of window
sorts over whole record groups. Payloads are compared by parsed JSON value, and
only digests of them are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from batchlake import schemas
from batchlake.functions.json import (accept_repeated_keys, parse_payload, single_json_value,
                                      sorted_top_level_keys)
from batchlake.functions.text import strip_text

RECORD_KEY = ("entity_type", "source_system", "source_record_id")


# A canonical JSON text in pieces: strings, numbers, and what stands between them.
_PIECES = r'"(?:[^"\\]++|\\.)*+"|-?[0-9][0-9.eE+-]*|[^"0-9-]++'


def _number(text: Column) -> Column:
    """One spelling per value: whole numbers exactly, others as the nearest double."""
    value = text.try_cast("double")
    exact = F.when(F.abs(value) >= 2.0**53, text.try_cast("decimal(38,0)").cast("string"))
    return F.coalesce(exact, (value + F.lit(0.0)).cast("string"))


def payload_digest(text: Column) -> Column:
    """SHA-256 of JSON text that is equal for equal parsed values.

    Key order, spacing and the spelling of numbers (``12345678.9`` or ``1.23456789E7``)
    make no difference, at any depth. Text that is not JSON is compared as it is.
    """
    parsed = F.to_json(F.try_parse_json(text))
    pieces = F.transform(F.regexp_extract_all(parsed, F.lit(_PIECES), F.lit(0)), lambda piece: F.when(
        piece.rlike("^[0-9-]"), _number(piece)).otherwise(piece))
    return F.sha2(F.coalesce(F.array_join(pieces, ""), F.concat(F.lit("\u0000invalid:"), text)), 256)


def current_records(raw: DataFrame) -> DataFrame:
    """Latest stored version of every record: greatest (load time, batch id, payload text)."""
    latest = raw.groupBy(*RECORD_KEY).agg(
        F.max(F.struct("_ingested_at_utc", "_ingestion_batch_id", "raw_payload_json",
                       "schema_version")).alias("v")
    )
    return latest.select(
        *RECORD_KEY, "v.schema_version", "v.raw_payload_json", "v._ingestion_batch_id",
        "v._ingested_at_utc",
    )


def record_history(raw: DataFrame) -> DataFrame:
    """Per record: first and last batch and time, number of loads and of payload versions."""
    order = F.struct("_ingested_at_utc", "_ingestion_batch_id")
    rows = accept_repeated_keys(raw).select(
        *RECORD_KEY, "_ingested_at_utc", "_ingestion_batch_id",
        payload_digest(F.col("raw_payload_json")).alias("payload"))
    return rows.groupBy(*RECORD_KEY).agg(
        F.min(order).alias("first"),
        F.max(order).alias("last"),
        F.count_distinct("_ingestion_batch_id").alias("loads"),
        F.count_distinct("payload").alias("versions"),
    ).select(
        *RECORD_KEY,
        F.col("first._ingestion_batch_id").alias("first_batch_id"),
        F.col("first._ingested_at_utc").alias("first_loaded_at"),
        F.col("last._ingestion_batch_id").alias("last_batch_id"),
        F.col("last._ingested_at_utc").alias("last_loaded_at"),
        "loads", "versions",
    )


def batch_diff(raw: DataFrame, old_batch: str, new_batch: str) -> DataFrame:
    """Records added, removed or changed (as sets of parsed payloads) between two batches."""
    rows = (
        accept_repeated_keys(raw).where(F.col("_ingestion_batch_id").isin(old_batch, new_batch))
        .select(*RECORD_KEY,
                (F.col("_ingestion_batch_id") == F.lit(old_batch)).alias("in_old"),
                (F.col("_ingestion_batch_id") == F.lit(new_batch)).alias("in_new"),
                payload_digest(F.col("raw_payload_json")).alias("payload"))
    )
    per_payload = rows.groupBy(*RECORD_KEY, "payload").agg(
        F.max("in_old").alias("in_old"), F.max("in_new").alias("in_new"))
    per_key = per_payload.groupBy(*RECORD_KEY).agg(
        F.max("in_old").alias("has_old"),
        F.max("in_new").alias("has_new"),
        F.max(F.col("in_old") != F.col("in_new")).alias("differs"),
    )
    change = (F.when(~F.col("has_old"), "added").when(~F.col("has_new"), "removed")
              .when(F.col("differs"), "changed"))
    return per_key.select(*RECORD_KEY, change.alias("change")).where(F.col("change").isNotNull())


def double_loaded_batches(raw: DataFrame) -> DataFrame:
    """Batches whose set of (record key, payload text) equals an earlier batch's set.

    Each row becomes a SHA-256 digest before anything is shuffled. A batch's set is told
    by the number of its distinct digests and the sums of four parts of them, 240 bits
    in all, which don't depend on order.
    """
    digest = F.sha2(F.to_json(F.struct(*RECORD_KEY, "raw_payload_json")), 256)
    distinct = raw.select("_ingestion_batch_id", "_ingested_at_utc", digest.alias("digest")).groupBy(
        "_ingestion_batch_id", "digest").agg(
        F.count(F.lit(1)).alias("copies"), F.min("_ingested_at_utc").alias("loaded_at"))
    parts = {f"part{k}": F.sum(F.conv(F.substring("digest", 15 * k + 1, 15), 16, 10)
                               .cast("decimal(20,0)")) for k in range(4)}
    batches = distinct.groupBy("_ingestion_batch_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("copies").alias("rows"),
        F.min("loaded_at").alias("loaded_at"), *[total.alias(name) for name, total in parts.items()])
    same_set = Window.partitionBy("n", *parts).orderBy("loaded_at", "_ingestion_batch_id")
    return (
        batches.withColumn("copy_of", F.first("_ingestion_batch_id").over(same_set))
        .where(F.col("_ingestion_batch_id") != F.col("copy_of"))
        .select(F.col("_ingestion_batch_id").alias("batch_id"), "copy_of", "rows")
    )


def payload_key_drift(raw: DataFrame) -> DataFrame:
    """Top-level payload key sets per source, entity and schema version, with first/last load."""
    return (
        raw.select("entity_type", "source_system", "schema_version",
                   sorted_top_level_keys(F.col("raw_payload_json")).alias("key_set"),
                   "_ingested_at_utc")
        .groupBy("entity_type", "source_system", "schema_version", "key_set")
        .agg(F.count(F.lit(1)).alias("rows"),
             F.min("_ingested_at_utc").alias("first_loaded_at"),
             F.max("_ingested_at_utc").alias("last_loaded_at"))
    )


def parse_payloads(raw: DataFrame, entity: str) -> DataFrame:
    """Envelopes of one entity read back into typed payload rows (schema on read)."""
    payload = schemas.PAYLOADS[entity]
    rows = (accept_repeated_keys(raw).where(F.col("entity_type") == F.lit(entity))
            .select("_ingestion_batch_id", "schema_version", "raw_payload_json"))
    return (
        rows
        .select("_ingestion_batch_id", "schema_version",
                parse_payload(F.col("raw_payload_json"), payload).alias("p"))
        .select("_ingestion_batch_id", "schema_version",
                *[F.col(f"p.{f}").alias(f) for f in payload.fieldNames()])
    )


BUYER_ATTRIBUTES = ("buyer_name", "buyer_type", "region", "website")


def buyer_attribute_changes(buyers: DataFrame) -> DataFrame:
    """Buyer attributes that differ from the same source's previous batch holding that buyer.

    Batches are ordered by their earliest arrival; within a batch, a buyer sent
    several times is represented by its smallest attribute tuple. The window then
    runs over (buyer, batch) rows, one per batch, never over raw rows.
    """
    b = strip_text(F.col("batch_id")).alias("batch_id")
    rows = buyers.select(b, "source_system", "buyer_id", "received_at", *BUYER_ATTRIBUTES)
    # One pass over the feed; batch starts come from the much smaller per-buyer
    # aggregate, which also covers rows without a buyer id.
    grouped = rows.groupBy("source_system", "buyer_id", "batch_id").agg(
        F.min(F.struct(*BUYER_ATTRIBUTES)).alias("a"), F.min("received_at").alias("first_seen"))
    starts = grouped.groupBy("batch_id").agg(F.min("first_seen").alias("batch_start"))
    per_batch = grouped.where(F.col("buyer_id").isNotNull()).drop("first_seen") \
        .join(starts, "batch_id")
    w = Window.partitionBy("source_system", "buyer_id").orderBy("batch_start", "batch_id")
    paired = per_batch.withColumn("prev", F.lag("a").over(w)).where(F.col("prev").isNotNull())
    changes = paired.select(
        "source_system", "buyer_id", "batch_id",
        F.explode(F.array(*[
            F.struct(F.lit(f).alias("field"), F.col(f"prev.{f}").alias("old_value"),
                     F.col(f"a.{f}").alias("new_value"))
            for f in BUYER_ATTRIBUTES
        ])).alias("c"),
    )
    return changes.select("source_system", "buyer_id", "batch_id", "c.field", "c.old_value",
                          "c.new_value").where(~F.col("old_value").eqNullSafe(F.col("new_value")))


def _field_values(value: Column, fields: list[str]) -> Column:
    """One text per field of a parsed JSON object, equal for equal values; null if null or absent."""
    texts = F.array(*[F.to_json(F.try_variant_get(value, f"$.{f}", "variant")) for f in fields])
    return F.transform(texts, lambda text: F.when(text.rlike("^[0-9-]"), _number(text))
                       .when(text != "null", text))


def landed_record_changes(good_lines: DataFrame, enabled: DataFrame, raw: DataFrame) -> DataFrame:
    """Landed records that the store lacks ('new') or holds with other values ('changed').

    ``good_lines`` are the lines that ``landing.classify_lines`` finds no fault with; feeds
    outside ``enabled`` are left out. The latest line of a record, by landing time, file and
    line, is compared with its latest stored version. ``changed_fields`` names the payload
    fields that differ as JSON values, where an absent field equals null.
    """
    good = good_lines.select(
        F.col("_entity").alias("entity_type"), F.col("_source").alias("source_system"),
        F.variant_get("_v", "$.source_record_id", "string").alias("source_record_id"),
        "landed_at", "file_path", "line_number", "_v",
    ).join(enabled, ["entity_type", "source_system"], "left_semi")
    stored = current_records(raw).withColumn("_stored", single_json_value(F.col("raw_payload_json")))
    changes = []
    for entity, payload in schemas.PAYLOADS.items():
        fields = sorted(payload.fieldNames())
        landed = good.where(F.col("entity_type") == entity).groupBy(*RECORD_KEY).agg(
            F.max(F.struct("landed_at", "file_path", "line_number",
                           _field_values(F.col("_v"), fields).alias("fields"))).alias("landed"))
        held = stored.where(F.col("entity_type") == entity).select(
            *RECORD_KEY, F.lit(True).alias("held"),
            _field_values(F.col("_stored"), fields).alias("fields"))
        names = F.array(*[F.lit(f) for f in fields])
        differing = F.array_compact(F.zip_with(
            names, F.zip_with("landed.fields", "fields", lambda new, old: new.eqNullSafe(old)),
            lambda name, same: F.when(~same, name)))
        changes.append(landed.join(held, list(RECORD_KEY), "left").select(
            *RECORD_KEY, F.when(F.col("held").isNull(), "new").otherwise("changed").alias("change"),
            F.when(F.col("held"), differing).alias("changed_fields")))
    return changes[0].unionByName(changes[1]).where(
        (F.col("change") == "new") | (F.size("changed_fields") > 0))
