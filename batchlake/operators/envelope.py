"""The envelope: any feed row becomes five record columns plus four lineage columns.

The payload is kept whole as canonical JSON text (keys sorted, nulls kept), so a
feed of any shape fits one table, and parsing the text gives the row back.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from batchlake import schemas
from batchlake.functions.json import canonical_json, parse_payload

# Columns of a feed that describe its delivery rather than the record itself.
DELIVERY_COLUMNS = ("batch_id", "received_at")


def payload_columns(feed: DataFrame, exclude: Iterable[str] = DELIVERY_COLUMNS) -> list[str]:
    skip = set(exclude)
    return [c for c in feed.columns if c not in skip]


def wrap_envelope(
    feed: DataFrame,
    entity: str,
    source_col: str = "source_system",
    id_col: str = "source_record_id",
    schema_version: str = schemas.SCHEMA_VERSION,
    exclude: Iterable[str] = DELIVERY_COLUMNS,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Map feed rows of any shape to the five-column envelope.

    ``keep`` names extra columns to carry after the envelope columns (such as the
    batch id, for a later filter or stamp).
    """
    payload = payload_columns(feed, exclude)
    return feed.select(
        F.lit(entity).alias("entity_type"),
        F.col(source_col).cast("string").alias("source_system"),
        F.col(id_col).cast("string").alias("source_record_id"),
        F.lit(schema_version).alias("schema_version"),
        canonical_json(payload).alias("raw_payload_json"),
        *[F.col(k) for k in keep],
    )


def timestamp_literal(instant: dt.datetime) -> Column:
    """A timestamp literal for an instant, independent of the session time zone.

    A naive datetime is taken as UTC.
    """
    if instant.tzinfo is None:
        instant = instant.replace(tzinfo=dt.timezone.utc)
    delta = instant - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    micros = (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds
    return F.timestamp_micros(F.lit(micros))


def stamp_lineage(
    df: DataFrame,
    batch_id: str | Column,
    ingested_at: dt.datetime,
    environment: str,
    is_synthetic: bool = True,
) -> DataFrame:
    """Add the four lineage columns, the same literal values on every row of a batch.

    ``batch_id`` is a literal id, or a column when several batches are stamped
    in one pass.
    """
    return df.withColumns({
        "_ingestion_batch_id": F.lit(batch_id) if isinstance(batch_id, str) else batch_id,
        "_ingested_at_utc": timestamp_literal(ingested_at),
        "_source_environment": F.lit(environment),
        "_is_synthetic": F.lit(bool(is_synthetic)),
    })


def union_feeds(envelopes: Sequence[DataFrame]) -> DataFrame:
    """Bag union by column name; duplicates are kept."""
    return reduce(lambda a, b: a.unionByName(b), envelopes)


class SchemaViolation(ValueError):
    """Raised when a table's columns differ from the declared schema."""


def enforce_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Hold ``df`` to ``schema``: same column names in order, same types, no nulls.

    Names and types are checked at once; a null in a NOT NULL column fails the job
    that evaluates the rows, with an error naming the column.
    """
    got = [(f.name, f.dataType) for f in df.schema.fields]
    want = [(f.name, f.dataType) for f in schema.fields]
    if [n for n, _ in got] != [n for n, _ in want]:
        raise SchemaViolation(f"columns {[n for n, _ in got]} differ from {[n for n, _ in want]}")
    for (name, gtype), (_, wtype) in zip(got, want):
        if gtype != wtype:
            raise SchemaViolation(f"column {name} has type {gtype.simpleString()}, "
                                  f"declared {wtype.simpleString()}")
    # The number of rows hangs on this array, so that even a count evaluates the checks,
    # and the step isn't moved before joins that drop the offending rows.
    held = F.lit(True)
    for field in schema.fields:
        if not field.nullable:
            error = F.raise_error(F.lit(f"NOT NULL column {field.name} holds a null")).cast("boolean")
            held = F.when(F.col(f"`{field.name}`").isNull(), error).otherwise(held)
    kept = F.explode(F.array_compact(F.array(F.when(held, F.lit(True)))))
    return df.select("*", kept.alias("_held")).drop("_held")


def feed_envelopes(feeds: dict[str, DataFrame], keep: Sequence[str] = ()) -> DataFrame:
    """Envelopes of several feeds, keyed by entity type, in one frame."""
    return union_feeds([wrap_envelope(df, entity, keep=keep) for entity, df in feeds.items()])


def roundtrip_mismatches(feed: DataFrame, entity: str) -> DataFrame:
    """Payload fields whose value does not survive wrapping and parsing back.

    One row per (feed row, field) that differs; nulls and non-nulls differ, and
    doubles compare exactly. A correct envelope gives no rows.
    """
    payload_schema = schemas.PAYLOADS[entity]
    fields = payload_schema.fieldNames()
    wrapped = feed.select(
        "batch_id", "source_system", "source_record_id",
        F.struct(*[F.col(f) for f in fields]).alias("original"),
        parse_payload(canonical_json(fields), payload_schema).alias("parsed"),
    )
    checks = F.array(*[
        F.when(~F.col(f"original.{f}").eqNullSafe(F.col(f"parsed.{f}")), F.lit(f))
        for f in fields
    ])
    return (
        wrapped.select(
            F.lit(entity).alias("entity_type"),
            "batch_id", "source_system", "source_record_id",
            F.explode(F.array_compact(checks)).alias("field"),
        )
    )
