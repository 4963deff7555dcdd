"""JSON column expressions: canonical payload text and schema-on-read parsing.

All of these are native Spark expressions (``to_json``, ``from_json``,
``parse_json``), so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Keys sorted, nulls written as null, timestamps as UTC text with microseconds.
CANONICAL_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timeZone": "UTC",
}


def canonical_json(columns: Iterable[str]) -> Column:
    """One JSON object per row over ``columns``, keys in code point order, nulls kept.

    Parsing the text gives back every value: strings keep non-ASCII, quotes and
    control characters (escaped), doubles keep their exact value.
    """
    names = sorted(set(columns))
    return F.to_json(F.struct(*[F.col(f"`{n}`") for n in names]), CANONICAL_OPTIONS)


def payload_json(payload: StructType) -> Column:
    """Canonical JSON of the payload fields of ``payload`` (the envelope's payload text)."""
    return canonical_json(payload.fieldNames())


def single_json_value(text: Column) -> Column:
    """``text`` parsed to a variant, null unless it holds exactly one JSON value.

    Spark's parser stops after the first value, so the text is parsed as a field's value and
    as a list's only item.
    """
    as_field = F.try_parse_json(F.concat(F.lit('{"x":'), text, F.lit("}")))
    as_item = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    return F.when(as_item.isNotNull(), F.try_variant_get(as_field, "$.x", "variant"))


def parse_payload(text: Column, payload: StructType) -> Column:
    """Parse JSON text into a struct of ``payload``'s fields, by name.

    Missing keys give null and unknown keys are ignored. Text that is not exactly one
    JSON object gives null for every field.
    """
    parsed = F.from_json(text, payload, {"mode": "PERMISSIVE"})
    return F.when(single_json_value(text).isNotNull(), parsed)


def accept_repeated_keys(df: DataFrame) -> DataFrame:
    """``df``, with its session set to read JSON objects that repeat a key; the last value counts.

    Without the setting, ``try_parse_json`` gives null for such an object.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return df


def sorted_top_level_keys(text: Column) -> Column:
    """The top-level keys of a JSON object, sorted in code point order and joined by ','."""
    return F.array_join(F.array_sort(F.json_object_keys(text)), ",")


def json_kind(variant: Column) -> Column:
    """The JSON type of a parsed value: object, array, string, number, boolean or null.

    ``variant`` comes from ``try_parse_json``; an absent value reads as null.
    """
    tname = F.schema_of_variant(variant)
    return (
        F.when(variant.isNull() | (tname == "VOID"), F.lit("null"))
        .when(tname.startswith("OBJECT"), F.lit("object"))
        .when(tname.startswith("ARRAY"), F.lit("array"))
        .when(tname == "STRING", F.lit("string"))
        .when(tname == "BOOLEAN", F.lit("boolean"))
        .otherwise(F.lit("number"))
    )
