"""Checks of the incoming feeds before they are loaded: gaps, repeats, bad ids, late rows.

Each check is one scan of the feed tables followed by aggregations with
map-side partial aggregation; lookups against other tables go through
pre-aggregated, de-duplicated keys so the large side is never duplicated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchlake import schemas
from batchlake.functions.json import accept_repeated_keys, canonical_json, json_kind, single_json_value
from batchlake.functions.text import batch_id_verdict, strip_text
from batchlake.functions.time import parse_iso_date
from batchlake.operators.envelope import DELIVERY_COLUMNS, payload_columns
from batchlake.sources.tables import with_entity

# Configured status weights of the synthetic generator, as a share of records.
STATUS_WEIGHTS = (
    ("Open", 0.50),
    ("Closed", 0.18),
    ("Awarded", 0.12),
    ("Cancelled", 0.05),
    ("Under evaluation", 0.15),
)


def feed_null_profile(feeds: dict[str, DataFrame]) -> DataFrame:
    """Null share of every payload field per entity and source (empty text is not null)."""
    parts = []
    for entity, feed in feeds.items():
        fields = schemas.PAYLOADS[entity].fieldNames()
        counts = feed.groupBy(F.col("source_system").alias("_source")).agg(
            F.count(F.lit(1)).alias("rows"),
            *[F.count_if(F.col(f).isNull()).alias(f) for f in fields],
        )
        long = counts.unpivot(["_source", "rows"], fields, "field", "null_rows")
        parts.append(long.select(F.lit(entity).alias("entity_type"),
                                 F.col("_source").alias("source_system"), "field",
                                 "rows", F.col("null_rows").cast("bigint").alias("null_rows")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("null_share", F.col("null_rows") / F.col("rows"))


def status_mix(opportunities: DataFrame, weights=STATUS_WEIGHTS) -> DataFrame:
    """Observed share of each raw status per source beside the configured weight."""
    counts = opportunities.groupBy("source_system", "status_raw").agg(
        F.count(F.lit(1)).alias("rows"))
    totals = counts.groupBy("source_system").agg(F.sum("rows").alias("source_rows"))
    expected = F.lit(0.0)
    for value, weight in reversed(weights):
        expected = F.when(F.col("status_raw") == F.lit(value), F.lit(weight)).otherwise(expected)
    return counts.join(totals, "source_system").select(
        "source_system", "status_raw", "rows",
        (F.col("rows") / F.col("source_rows")).alias("share"),
        F.coalesce(expected, F.lit(0.0)).alias("expected_share"),
    )


def duplicate_hint_groups(opportunities: DataFrame) -> DataFrame:
    """Per cross-source hint: sources, records and rows sharing it, and its first arrival."""
    return (
        opportunities.where(F.col("duplicate_group_hint").isNotNull())
        .groupBy("duplicate_group_hint")
        .agg(
            F.count_distinct("source_system").alias("sources"),
            F.count_distinct("source_system", "opportunity_id").alias("records"),
            F.count(F.lit(1)).alias("rows"),
            F.min("received_at").alias("first_received_at"),
        )
    )


def date_window_violations(opportunities: DataFrame, min_days: int = 7,
                           max_days: int = 45) -> DataFrame:
    """Rows whose dates do not parse as ``yyyy-MM-dd`` or whose closing is out of window."""
    published = parse_iso_date(F.col("published_date"))
    closing = parse_iso_date(F.col("closing_date"))
    gap = F.datediff(closing, published)
    problem = (
        F.when(published.isNull(), "bad_published")
        .when(closing.isNull(), "bad_closing")
        .when((gap < min_days) | (gap > max_days), "closing_out_of_window")
    )
    return (
        opportunities.select("batch_id", "source_system", "opportunity_id", "published_date",
                             "closing_date", problem.alias("problem"))
        .where(F.col("problem").isNotNull())
    )


def feed_repeated_rows(feeds: dict[str, DataFrame]) -> DataFrame:
    """Rows sent more than once, equal in every column (nulls equal), with their count."""
    parts = []
    for entity, feed in feeds.items():
        parts.append(
            feed.groupBy(*feed.columns).agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1)
            .select(F.lit(entity).alias("entity_type"), "batch_id", "source_system",
                    "source_record_id", "copies")
        )
    return parts[0].unionByName(parts[1]) if len(parts) > 1 else parts[0]


def record_id_conflicts(feeds: dict[str, DataFrame]) -> DataFrame:
    """Record ids sent more than once in one batch and source with differing payloads."""
    parts = []
    for entity, feed in feeds.items():
        payload = canonical_json(payload_columns(feed, DELIVERY_COLUMNS))
        parts.append(
            feed.where(F.col("source_record_id").isNotNull())
            .select(F.lit(entity).alias("entity_type"), strip_text(F.col("batch_id")).alias("batch_id"),
                    "source_system", "source_record_id", F.sha2(payload, 256).alias("payload"))
        )
    rows = parts[0].unionByName(parts[1]) if len(parts) > 1 else parts[0]
    return (
        rows.groupBy("entity_type", "batch_id", "source_system", "source_record_id")
        .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("payload").alias("payloads"))
        .where(F.col("payloads") >= 2)
    )


def _batch_ids(feeds: dict[str, DataFrame]) -> DataFrame:
    cols = [f.select("batch_id") for f in feeds.values()]
    out = cols[0]
    for c in cols[1:]:
        out = out.unionByName(c)
    return out


def batch_id_validation(feeds: dict[str, DataFrame]) -> DataFrame:
    """Every batch id as sent: its stripped form, its rows and a verdict."""
    return (
        _batch_ids(feeds).groupBy(F.col("batch_id").alias("sent_id"))
        .agg(F.count(F.lit(1)).alias("rows"))
        .select("sent_id", strip_text(F.col("sent_id")).alias("clean_id"), "rows",
                batch_id_verdict(F.col("sent_id")).alias("verdict"))
    )


def unmanifested_feeds(feeds: dict[str, DataFrame], manifest: DataFrame) -> DataFrame:
    """Feeds that a manifest-driven load drops: not in the manifest or not enabled."""
    parts = [
        with_entity(feed.select("source_system", "batch_id"), entity)
        for entity, feed in feeds.items()
    ]
    rows = parts[0].unionByName(parts[1]) if len(parts) > 1 else parts[0]
    per_feed = rows.groupBy("entity_type", "source_system").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(strip_text(F.col("batch_id"))).alias("batches"),
    )
    flags = manifest.groupBy("source_system", "entity_type").agg(
        F.max(F.col("enabled_flag") == 1).alias("enabled"))
    joined = per_feed.join(flags, ["entity_type", "source_system"], "left")
    reason = F.when(F.col("enabled").isNull(), "unknown").when(~F.col("enabled"), "disabled")
    return joined.select("entity_type", "source_system", reason.alias("reason"), "rows",
                         "batches").where(F.col("reason").isNotNull())


def feed_rows(feeds: dict[str, DataFrame], *cols: str) -> DataFrame:
    """Selected columns of both feeds with their entity type, batch id stripped."""
    parts = []
    for entity, feed in feeds.items():
        parts.append(feed.select(
            F.lit(entity).alias("entity_type"),
            strip_text(F.col("batch_id")).alias("batch_id"),
            *[c for c in cols if c != "batch_id"],
        ))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def batch_starts(rows: DataFrame) -> DataFrame:
    """Each stripped batch id's earliest arrival over the given rows."""
    return rows.groupBy("batch_id").agg(F.min("received_at").alias("batch_start"))


def late_feed_rows(feeds: dict[str, DataFrame], lateness_seconds: int = 24 * 3600) -> DataFrame:
    """Rows received more than ``lateness_seconds`` after their batch's first row."""
    rows = feed_rows(feeds, "source_system", "source_record_id", "received_at")
    starts = batch_starts(rows)
    delay_micros = F.unix_micros("received_at") - F.unix_micros("batch_start")
    return (
        rows.join(starts, "batch_id")
        .where(delay_micros > F.lit(lateness_seconds * 1_000_000))
        .select("entity_type", "batch_id", "source_system", "source_record_id", "received_at",
                F.floor(delay_micros / F.lit(1_000_000)).cast("bigint").alias("delay_seconds"))
    )


def orphan_opportunities(opportunities: DataFrame, buyers: DataFrame) -> DataFrame:
    """Opportunity rows whose buyer is absent from the same batch and source, or named otherwise.

    The buyer side is reduced to distinct keys first, so a buyer sent many times
    never multiplies opportunity rows, and a hot buyer id only skews one join
    partition, which adaptive execution splits. Buyers are resent with every batch, so
    they grow with the feed and are never broadcast.
    """
    b = strip_text(F.col("batch_id")).alias("b")
    known = buyers.select(b, "source_system", "buyer_id").distinct() \
        .withColumn("has_buyer", F.lit(True))
    named = buyers.select(b, "source_system", "buyer_id", "buyer_name").distinct() \
        .withColumn("name_ok", F.lit(True))
    opp = opportunities.select(b, "source_system", "opportunity_id", "buyer_id", "buyer_name")
    j = (opp.join(known.hint("merge"), ["b", "source_system", "buyer_id"], "left")
         .join(named.hint("merge"), ["b", "source_system", "buyer_id", "buyer_name"], "left"))
    problem = F.when(F.col("has_buyer").isNull(), "missing_buyer") \
        .when(F.col("name_ok").isNull(), "name_mismatch")
    return j.select(F.col("b").alias("batch_id"), "source_system", "opportunity_id", "buyer_id",
                    "buyer_name", problem.alias("problem")).where(F.col("problem").isNotNull())


def approx_value_quantiles(opportunities: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of estimated value per source.

    ``percentile_approx`` keeps a bounded sketch per group (rank error about
    1/accuracy), merged across partitions, so no group is ever collected whole.
    """
    values = opportunities.where(F.col("estimated_value").isNotNull())
    q = F.percentile_approx("estimated_value", [0.5, 0.9], accuracy)
    return values.groupBy("source_system").agg(
        F.count(F.lit(1)).alias("n"), q.alias("q")
    ).select("source_system", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))


VALUE_LIMIT = 10_000_000.0


def value_outliers(opportunities: DataFrame, limit: float = VALUE_LIMIT) -> DataFrame:
    """Opportunity rows whose estimated value is not positive or above ``limit``."""
    v = F.col("estimated_value")
    problem = F.when(v <= 0, "not_positive").when(v > limit, "above_limit")
    return opportunities.select(
        "batch_id", "source_system", "opportunity_id", "estimated_value", "currency_code",
        problem.alias("problem")).where(F.col("problem").isNotNull())


def status_variants(opportunities: DataFrame, weights=STATUS_WEIGHTS) -> DataFrame:
    """Raw status spellings per source with the configured status each one means.

    A spelling means a configured status when it equals it after trimming
    surrounding spaces and ignoring case; other spellings map to null.
    """
    canon = F.lit(None).cast("string")
    for value, _ in reversed(weights):
        canon = F.when(F.lower(F.trim(F.col("status_raw"))) == value.lower(), F.lit(value)) \
            .otherwise(canon)
    return opportunities.groupBy("source_system", "status_raw").agg(
        F.count(F.lit(1)).alias("rows")).select(
        "source_system", "status_raw", canon.alias("status"),
        (F.col("status_raw") == canon).alias("exact"), "rows")


JSON_KINDS = ("string", "number", "boolean", "array", "object")
DECLARED_KINDS = {"string": "string", "double": "number", "boolean": "boolean"}


def observed_payload_schema(payloads: DataFrame) -> DataFrame:
    """The JSON type that each payload field really has per source, next to the declared one.

    ``payloads`` has entity_type, source_system and payload (text). Text that isn't exactly
    one JSON object is passed over. Each field's types are gathered as bits of one number,
    so a row is reduced to a few counters before anything is shuffled.
    """
    parsed = accept_repeated_keys(payloads).select(
        "entity_type", "source_system", single_json_value(F.col("payload")).alias("v"))
    whole = parsed.where(json_kind(F.col("v")) == "object")
    fields = whole.select("entity_type", "source_system", F.explode(
        F.variant_get("v", "$", "map<string,variant>")).alias("field", "value"))
    kind = json_kind(F.col("value"))
    bit = F.element_at(F.create_map(*[F.lit(x) for k, name in enumerate(JSON_KINDS) for x in (name, 1 << k)]), kind)
    found = fields.select("entity_type", "source_system", "field", F.coalesce(bit, F.lit(0)).alias("bit")).groupBy(
        "entity_type", "source_system", "field").agg(
        F.count("*").alias("payloads"), F.count_if(F.col("bit") == 0).alias("nulls"), F.bit_or("bit").alias("bits"))
    observed = F.when(F.col("bits") == 0, "null").when(F.bit_count("bits") > 1, "mixed")
    for k, name in enumerate(JSON_KINDS):
        observed = observed.when(F.col("bits") == 1 << k, name)
    declared = F.lit(None).cast("string")
    for entity, payload in schemas.PAYLOADS.items():
        names = F.create_map(*[F.lit(x) for f in payload.fields
                               for x in (f.name, DECLARED_KINDS[f.dataType.simpleString()])])
        declared = F.when(F.col("entity_type") == entity, F.try_element_at(names, F.col("field"))).otherwise(declared)
    found = found.select("entity_type", "source_system", "field", "payloads", "nulls", observed.alias("observed_type"),
                         declared.alias("declared_type"))
    fits = F.col("observed_type").isin("null") | (F.col("observed_type") == F.col("declared_type"))
    return found.withColumn("accepted", F.col("declared_type").isNotNull() & F.coalesce(fits, F.lit(False)))
