"""From the raw store and feeds to cleaned, reportable tables.

* curated opportunities: the current state of every opportunity, typed, tidied and
  joined to its buyer;
* a reporting star: buyer versions with their start and end, and opportunity facts tied
  to the version valid when they arrived;
* value figures per month and category with subtotals.

Payload values count only if they have the expected JSON type; others read as null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from batchlake.functions.json import accept_repeated_keys, json_kind, single_json_value
from batchlake.functions.text import tidy, trim_space
from batchlake.functions.time import written_date
from batchlake.operators.lineage import current_records

STATUSES = ("Open", "Closed", "Awarded", "Cancelled", "Under evaluation")
BUYER_KEY = ["source_system", "buyer_id"]
BUYER_ATTRIBUTES = ["buyer_name", "buyer_type", "region"]


def known_status(sent: Column) -> Column:
    """The configured status that ``sent`` spells, whatever its case and outer blanks, or null."""
    spelled = F.lower(trim_space(sent))
    return F.coalesce(*[F.when(spelled == s.lower(), F.lit(s)) for s in STATUSES])


def _field(name: str, kind: str = "string") -> Column:
    """One top-level value of the parsed payload, null unless it is of the JSON type ``kind``."""
    path = f"$.{name}"
    is_kind = json_kind(F.try_variant_get("payload", path, "variant")) == kind
    return F.when(is_kind, F.try_variant_get(
        "payload", path, "double" if kind == "number" else "string"))


def current_payloads(raw: DataFrame, entity: str) -> DataFrame:
    """Current record of each key of one entity type, with ``payload`` parsed.

    ``payload`` is null where the text is not exactly one JSON object.
    """
    rows = current_records(accept_repeated_keys(raw).where(F.col("entity_type") == entity))
    value = single_json_value(F.col("raw_payload_json"))
    return rows.withColumn("payload", value).withColumn(
        "payload", F.when(json_kind(F.col("payload")) == "object", F.col("payload")))


def curated_opportunities(current: DataFrame, buyers: DataFrame) -> DataFrame:
    """Typed and tidied opportunities from ``current_payloads`` of both entity types."""
    buyer = buyers.select("source_system", F.col("source_record_id").alias("buyer_id"),
                          _field("buyer_type").alias("buyer_type"),
                          _field("region").alias("buyer_region"))
    category = trim_space(_field("category_raw"))
    rows = current.where(F.col("payload").isNotNull()).select(
        "source_system", "source_record_id", tidy(_field("title")).alias("title"),
        _field("buyer_id").alias("buyer_id"),
        F.when(category != "", category).alias("category"),
        known_status(_field("status_raw")).alias("status"),
        written_date(_field("published_date")).alias("published_date"),
        written_date(_field("closing_date")).alias("closing_date"),
        F.upper(trim_space(_field("currency_code"))).alias("currency_code"),
        _field("estimated_value", "number").alias("estimated_value"),
        "_ingestion_batch_id")
    return rows.join(buyer, BUYER_KEY, "left").select(
        "source_system", "source_record_id", "title", "buyer_id", "buyer_type", "buyer_region",
        "category", "status", "published_date", "closing_date", "currency_code",
        "estimated_value", "_ingestion_batch_id")


def value_report(current: DataFrame) -> DataFrame:
    """Number, value and awards per currency, month and category, with subtotals.

    Subtotals come from the finest groups, so the payloads are parsed and counted once.
    """
    value = _field("estimated_value", "number")
    rows = current.where(F.col("payload").isNotNull()).select(
        F.upper(trim_space(_field("currency_code"))).alias("currency"),
        F.date_format(written_date(_field("published_date")), "yyyy-MM").alias("month"),
        _field("category_raw").alias("category"), value.alias("value"),
        (F.lower(trim_space(_field("status_raw"))) == "awarded").alias("is_awarded"))
    finest = rows.groupBy("currency", "month", "category").agg(
        F.count(F.lit(1)).alias("n"), F.count("value").alias("with_value"),
        F.sum("value").alias("value"), F.count_if("is_awarded").alias("awards"))
    key = [F.col("currency"), F.col("month"), F.col("category")]
    level = (F.when(F.grouping("month") + F.grouping("category") == 2, "currency")
             .when(F.grouping("month") == 1, "category")
             .when(F.grouping("category") == 1, "month").otherwise("month_category"))
    totals = finest.groupingSets([key, key[:2], [key[0], key[2]], key[:1]], *key).agg(
        level.alias("level"), F.sum("n").alias("opportunities"),
        F.sum("with_value").alias("valued"), F.sum("value").alias("total_value"),
        F.sum("awards").alias("awarded"))
    return totals.select(
        "level", "currency", "month", "category", "opportunities", "valued", "total_value",
        F.when(F.col("valued") > 0, F.col("total_value") / F.col("valued")).alias("average_value"),
        "awarded")


def buyer_versions(buyer_feed: DataFrame) -> DataFrame:
    """One row per buyer version: its attributes, ``valid_from`` and ``valid_to`` (null: still valid).

    A version lasts until the name, type or region sent for the buyer differs. Of rows that
    arrived at the same time the greatest attributes count.
    """
    sent = buyer_feed.where(F.col("buyer_id").isNotNull()).groupBy(*BUYER_KEY, "received_at").agg(
        F.max(F.struct(*BUYER_ATTRIBUTES)).alias("now"))
    in_time = Window.partitionBy(*BUYER_KEY).orderBy("received_at")
    starts = sent.withColumn("before", F.lag("now").over(in_time)).where(
        F.col("before").isNull() | (F.col("before") != F.col("now")))
    return starts.select(
        *BUYER_KEY, "now.*", F.col("received_at").alias("valid_from"),
        F.lead("received_at").over(in_time).alias("valid_to"),
        F.lag("received_at").over(in_time).isNull().alias("is_first"))


def opportunity_facts(opportunity_feed: DataFrame, versions: DataFrame) -> DataFrame:
    """Distinct opportunity rows with the buyer version valid when they arrived.

    A buyer's first version also covers what arrived before it. The join is on the buyer, so
    a row meets only the few versions of its own buyer.
    """
    facts = opportunity_feed.distinct().alias("f")
    v = versions.alias("v")
    valid = ((F.col("v.is_first") | (F.col("v.valid_from") <= F.col("f.received_at")))
             & (F.col("v.valid_to").isNull() | (F.col("f.received_at") < F.col("v.valid_to"))))
    same_buyer = ((F.col("f.source_system") == F.col("v.source_system"))
                  & (F.col("f.buyer_id") == F.col("v.buyer_id")))
    return facts.join(v, same_buyer & valid, "left").select(
        "f.batch_id", "f.source_system", "f.opportunity_id", "f.received_at", "f.buyer_id",
        F.col("v.valid_from").alias("buyer_valid_from"), "v.buyer_type",
        F.col("v.region").alias("buyer_region"), "f.category_raw", "f.status_raw",
        "f.published_date", "f.closing_date", "f.estimated_value")


def status_rows(opportunities: DataFrame) -> DataFrame:
    """Rows of an opportunity feed that carry a known status; works on streams too."""
    return opportunities.select("source_system", "opportunity_id", "received_at",
                                known_status(F.col("status_raw")).alias("status")).where(
        F.col("opportunity_id").isNotNull() & F.col("status").isNotNull())


def status_changes(rows: DataFrame) -> DataFrame:
    """Each change of an opportunity's status, with the whole seconds spent in the old one.

    Of statuses that arrived at the same time the greatest counts.
    """
    key = ["source_system", "opportunity_id"]
    in_time = Window.partitionBy(*key).orderBy("received_at")
    begun = rows.groupBy(*key, "received_at").agg(F.max("status").alias("status")).withColumn(
        "before", F.lag("status").over(in_time)).where(
        F.col("before").isNull() | (F.col("before") != F.col("status")))
    since = F.lag("received_at").over(in_time)
    micros = F.unix_micros("received_at") - F.unix_micros(since)
    return begun.select(
        *key, F.col("received_at").alias("changed_at"), F.col("before").alias("old_status"),
        F.col("status").alias("new_status"), F.floor(micros / 1_000_000).alias("seconds_in_old"),
    ).where(F.col("old_status").isNotNull())


def open_calendar(current: DataFrame) -> DataFrame:
    """Per source and day: opportunities open for offers, newly published and closing.

    Takes ``current_payloads`` of opportunities. One is open from its published to its closing
    date, both included; those without two real dates in this order are left out. The counts
    change only on days with a publication or after a closing, so these are summed up and the
    days between them filled in; no opportunity is repeated for each of its days.
    """
    dates = current.select("source_system", written_date(_field("published_date")).alias("first"),
                           written_date(_field("closing_date")).alias("last"))
    event = lambda day, *counts: F.struct(day.alias("day"), *[
        F.lit(n).alias(name) for name, n in zip(("change", "published", "closing"), counts)])
    events = dates.select("source_system", F.inline(F.when(F.col("first") <= F.col("last"), F.array(
        event(F.col("first"), 1, 1, 0), event(F.col("last"), 0, 0, 1),
        event(F.date_add("last", 1), -1, 0, 0)))))
    days = events.groupBy("source_system", "day").agg(
        *[F.sum(c).alias(c) for c in ("change", "published", "closing")])
    in_order = Window.partitionBy("source_system").orderBy("day")
    spans = days.select("*", F.sum("change").over(in_order).alias("open_count"),
                        F.date_sub(F.lead("day").over(in_order), 1).alias("until"))
    filled = spans.where("open_count > 0").select("*", F.explode(F.sequence("day", "until")).alias("on"))
    on_event = lambda count: F.when(F.col("on") == F.col("day"), F.col(count)).otherwise(0)
    return filled.select("source_system", F.col("on").alias("day"), "open_count",
                         on_event("published").alias("published_count"),
                         on_event("closing").alias("closing_count"))
