"""Repeatable synthetic procurement data at any size.

Rows are numbered per source without a driver loop: each source's ordinal range
is cut into chunks, the chunks are spread over partitions, and each chunk
explodes only its own short sequence. Every drawn value is a keyed hash of
(seed, field, source, entity, ordinal), so the output does not depend on the
partition count and the same inputs always give the same rows.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from batchlake import schemas
from batchlake.functions.json import payload_json
from batchlake.functions.seeded import (
    draw,
    inject_nulls,
    record_key,
    seeded_amount,
    seeded_choice,
    seeded_date_window,
    seeded_weighted_choice,
)
from batchlake.functions.text import duplicate_hint, raw_path_pattern, sequence_id, template_column
from batchlake.operators.envelope import timestamp_literal
from batchlake.operators.profile import STATUS_WEIGHTS

# Base names of the synthetic public bodies; a buyer's name is one of these, a
# space, then its source's 1-based position. Cycled for more than six buyers.
BUYER_NAMES = (
    "Sample Harbour Board",
    "Sample Forestry Commission",
    "Sample Library Trust",
    "Sample Waterworks",
    "Sample Museum Council",
    "Sample Roads Department",
)

# Buyer types, regions and procurement categories drawn uniformly.
BUYER_TYPES = ("Government department", "Municipal entity", "Public agency",
               "Development authority")
REGIONS = ("Central", "Coastal", "Northern", "Southern")
CATEGORIES = (
    "Digital services",
    "Construction and works",
    "Professional services",
    "Facilities and maintenance",
    "Goods and supplies",
    "Healthcare supplies",
    "Transport and logistics",
    "Energy and utilities",
)

ANCHOR_DATE = dt.date(2026, 8, 1)
COUNTRY = "Example Republic"
COUNTRY_CODE = "EX"
CURRENCY_CODE = "XCU"
DESCRIPTION = "Generated procurement notice for testing the ingestion pipeline; not a real offer."
CATEGORY_NULL_RATE = 0.07
VALUE_NULL_RATE = 0.18
VALUE_RANGE = (25_000.00, 2_500_000.00)

# Default entity list of a manifest: entity type and rows expected per run.
DEFAULT_ENTITIES = (("buyers", 6), ("opportunities", 60))

CHUNK = 100_000


def numbered(per_source: DataFrame, count_col: str, chunk: int = CHUNK) -> DataFrame:
    """One row per source row and ordinal ``N`` in ``1..count_col``, as column ``n``.

    Sources are configuration-sized; the ordinals are generated chunk by chunk
    so a source with 10^9 rows is spread over many tasks. The number of partitions
    is given, since adaptive execution would merge the tiny chunk rows into one.
    """
    tasks = int(per_source.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    chunks = per_source.withColumn(
        "_chunk", F.explode(F.sequence(F.lit(0), F.greatest(
            F.lit(0), F.ceil(F.col(count_col) / F.lit(chunk)).cast("int") - 1)))
    ).where(F.col(count_col) > 0)
    spread = chunks.repartition(tasks, "source_system", "_chunk")
    lo = F.col("_chunk") * F.lit(chunk) + 1
    hi = F.least(F.col(count_col).cast("bigint"), (F.col("_chunk") + 1) * F.lit(chunk))
    return spread.withColumn("n", F.explode(F.sequence(lo.cast("bigint"), hi.cast("bigint")))) \
        .drop("_chunk")


def _key(entity: str, ordinal: Column | None = None) -> Column:
    return record_key(F.col("source_system"), F.lit(entity), (ordinal if ordinal is not None
                                                             else F.col("n")).cast("string"))


def buyer_name(ordinal: Column, source_index: Column, names=BUYER_NAMES) -> Column:
    base = F.element_at(F.array(*[F.lit(x) for x in names]),
                        ((ordinal - 1) % len(names) + 1).cast("int"))
    return F.concat(base, F.lit(" "), source_index.cast("string"))


def buyer_rows(numbered_sources: DataFrame, seed: int) -> DataFrame:
    """Buyer payload rows from (source columns, n)."""
    key = _key(schemas.BUYERS)
    bid = buyer_id(F.col("n"))
    return numbered_sources.select(
        bid.alias("source_record_id"),
        bid.alias("buyer_id"),
        buyer_name(F.col("n"), F.col("source_index")).alias("buyer_name"),
        seeded_choice(key, BUYER_TYPES, seed, "buyer_type").alias("buyer_type"),
        F.lit(COUNTRY).alias("country"),
        F.lit(COUNTRY_CODE).alias("country_code"),
        seeded_choice(key, REGIONS, seed, "region").alias("region"),
        template_column(F.col("source_base_url"), "/buyers/", bid).alias("website"),
        F.col("source_system"),
        F.lit(True).alias("is_synthetic"),
    )


def generate_buyers(sources: DataFrame, n: int, seed: int) -> DataFrame:
    """``n`` buyers per source."""
    per_source = sources.withColumn("_count", F.lit(int(n)).cast("bigint"))
    return buyer_rows(numbered(per_source, "_count"), seed)


def buyer_id(n: Column) -> Column:
    """Id of a source's ``n``-th buyer."""
    return sequence_id(F.concat(F.col("source_system"), F.lit("-buyer")), n, 3)


def assign_parent(children: DataFrame, parent_count: str, seed: int, entity: str,
                  carry: dict[str, Callable[[Column], Column]]) -> DataFrame:
    """Give each child a uniformly drawn parent of its source, with replacement.

    ``children`` has the source's columns, ordinal ``n`` and ``parent_count``, the number of
    its source's parents. A parent's columns follow from its own ordinal, so ``carry`` works
    them out from the drawn one and nothing is joined. The draw depends only on (seed,
    source, entity, n). Children of a source without parents are left out.
    """
    count = F.col(parent_count).cast("bigint")
    drawn = children.where(count > 0).withColumn("parent_n", (F.lit(1) + F.shiftright(
        draw(_key(entity), seed, "parent") * count, 32)).cast("bigint"))
    return drawn.withColumns({name: column(F.col("parent_n")) for name, column in carry.items()})


def with_buyers(children: DataFrame, buyer_count: str, seed: int) -> DataFrame:
    """Opportunity ordinals with the id and name of a drawn buyer."""
    return assign_parent(children, buyer_count, seed, schemas.OPPORTUNITIES, {
        "buyer_id": buyer_id, "buyer_name": lambda n: buyer_name(n, F.col("source_index"))})


def opportunity_rows(children: DataFrame, seed: int, anchor: dt.date = ANCHOR_DATE) -> DataFrame:
    """Opportunity payload rows from (source columns, n, buyer_id, buyer_name)."""
    key = _key(schemas.OPPORTUNITIES)
    oid = sequence_id(F.concat(F.col("source_system"), F.lit("-opp")), F.col("n"), 4)
    published, closing = seeded_date_window(key, anchor, seed)
    category = inject_nulls(seeded_choice(key, CATEGORIES, seed, "category"), key,
                            CATEGORY_NULL_RATE, seed, "category")
    value = inject_nulls(seeded_amount(key, seed, *VALUE_RANGE, field="estimated_value"), key,
                         VALUE_NULL_RATE, seed, "estimated_value")
    title = F.concat(seeded_choice(key, CATEGORIES, seed, "title_category"),
                     F.lit(" procurement requirement "), F.col("n").cast("string"))
    return children.select(
        oid.alias("source_record_id"),
        oid.alias("opportunity_id"),
        sequence_id(F.concat(F.lit("CSP-"), F.col("source_index").cast("string")), F.col("n"), 4)
        .alias("external_reference"),
        title.alias("title"),
        F.lit(DESCRIPTION).alias("description"),
        "buyer_id",
        "buyer_name",
        category.alias("category_raw"),
        seeded_weighted_choice(key, STATUS_WEIGHTS, seed, "status").alias("status_raw"),
        F.lit(COUNTRY).alias("country"),
        F.lit(COUNTRY_CODE).alias("country_code"),
        seeded_choice(key, REGIONS, seed, "region").alias("region"),
        published.alias("published_date"),
        closing.alias("closing_date"),
        F.lit(CURRENCY_CODE).alias("currency_code"),
        value.alias("estimated_value"),
        template_column(F.col("source_base_url"), "/opportunities/", oid)
        .alias("official_source_url"),
        duplicate_hint(F.col("n")).alias("duplicate_group_hint"),
        F.col("source_system"),
        F.lit(True).alias("is_synthetic"),
    )


def generate_opportunities(sources: DataFrame, n: int, buyers_per_source: int, seed: int,
                           anchor: dt.date = ANCHOR_DATE) -> DataFrame:
    """``n`` opportunities per source, each with a buyer drawn from that source's buyers."""
    per_source = sources.withColumn("_count", F.lit(int(n)).cast("bigint")) \
        .withColumn("_parents", F.lit(int(buyers_per_source)).cast("bigint"))
    return opportunity_rows(with_buyers(numbered(per_source, "_count"), "_parents", seed), seed, anchor)


def synthetic_payloads(sources: DataFrame, manifest: DataFrame, seed: int,
                       scale: int = 1) -> dict[str, DataFrame]:
    """Payload rows of every enabled manifest feed, ``scale * records_per_run`` per feed.

    A source whose buyer feed is disabled still sizes its buyer pool from that manifest row,
    so its opportunities reference buyers numbered the same way. Without such a row, the pool
    has as many buyers as a new manifest would give it.
    """
    per_feed = manifest.groupBy("source_system", "entity_type").agg(
        F.max("records_per_run").alias("rpr"),
        F.max(F.col("enabled_flag") == 1).alias("enabled"))
    wide = per_feed.groupBy("source_system").agg(
        F.max(F.when(F.col("entity_type") == schemas.BUYERS, F.col("rpr"))).alias("_b"),
        F.max(F.when(F.col("entity_type") == schemas.BUYERS, F.col("enabled"))).alias("_be"),
        F.max(F.when(F.col("entity_type") == schemas.OPPORTUNITIES, F.col("rpr"))).alias("_o"),
        F.max(F.when(F.col("entity_type") == schemas.OPPORTUNITIES, F.col("enabled"))).alias("_oe"),
    )
    k = int(scale)
    cfg = sources.join(wide, "source_system").select(
        *sources.columns,
        (F.coalesce(F.col("_b"), F.lit(dict(DEFAULT_ENTITIES)[schemas.BUYERS])) * k)
        .cast("bigint").alias("_parents"),
        F.when(F.col("_be"), F.col("_b") * k).otherwise(0).cast("bigint").alias("_buyers"),
        F.when(F.col("_oe"), F.col("_o") * k).otherwise(0).cast("bigint").alias("_opps"),
    )
    buyers = buyer_rows(numbered(cfg, "_buyers"), seed)
    opportunities = opportunity_rows(with_buyers(numbered(cfg, "_opps"), "_parents", seed), seed)
    return {schemas.BUYERS: buyers, schemas.OPPORTUNITIES: opportunities}


def generate_synthetic_batch(sources: DataFrame, manifest: DataFrame, seed: int,
                             scale: int = 1) -> DataFrame:
    """Records of every enabled manifest feed as (entity, source, record id, payload JSON)."""
    parts = [
        df.select(F.lit(entity).alias("entity_type"), "source_system", "source_record_id",
                  payload_json(schemas.PAYLOADS[entity]).alias("raw_payload_json"))
        for entity, df in synthetic_payloads(sources, manifest, seed, scale).items()
    ]
    return parts[0].unionByName(parts[1])


def scale_for(manifest: DataFrame, target_rows: int) -> int:
    """The whole scale factor that makes one synthetic batch about ``target_rows`` rows."""
    enabled = manifest.where(F.col("enabled_flag") == 1).dropDuplicates(
        ["source_system", "entity_type"])
    per_batch = enabled.agg(F.sum("records_per_run")).first()[0] or 1
    return max(1, int(target_rows) // int(per_batch))


def synthetic_feeds(sources: DataFrame, manifest: DataFrame, seed: int, batch_id: str,
                    received_at: dt.datetime, scale: int = 1) -> dict[str, DataFrame]:
    """A synthetic batch shaped like the incoming feeds: batch id, payload, arrival time."""
    return {
        entity: df.select(F.lit(batch_id).alias("batch_id"), *schemas.PAYLOADS[entity].fieldNames(),
                          timestamp_literal(received_at).alias("received_at"))
        for entity, df in synthetic_payloads(sources, manifest, seed, scale).items()
    }


def build_manifest(sources: DataFrame, entities=DEFAULT_ENTITIES,
                   updated_at: dt.datetime | None = None) -> DataFrame:
    """Every source times every entity type, enabled, with rows per run and path pattern.

    The entity list is a short literal array exploded per source row, so the
    result is linear in the sources.
    """
    updated_at = updated_at or dt.datetime.now(dt.timezone.utc)
    entity_array = F.array(*[
        F.struct(F.lit(e).alias("entity_type"), F.lit(int(r)).alias("records_per_run"))
        for e, r in entities
    ])
    exploded = sources.select("source_system", "source_display_name", "source_type",
                              F.explode(entity_array).alias("e"))
    return exploded.select(
        "source_system", "source_display_name", "source_type",
        F.col("e.entity_type").alias("entity_type"),
        F.lit(1).alias("enabled_flag"),
        F.lit(schemas.SCHEMA_VERSION).alias("schema_version"),
        F.col("e.records_per_run").cast("int").alias("records_per_run"),
        raw_path_pattern(F.col("source_system"), F.col("e.entity_type")).alias("raw_path_pattern"),
        timestamp_literal(updated_at).alias("updated_at_utc"),
    )
