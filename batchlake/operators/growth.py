"""How many different records the sources have delivered, from figures kept per batch.

For every batch, source and day the row count and a sketch of the record ids are kept. The
sketches of any rows can be merged, so a new batch is counted in without reading older ones.

The batches added together share a few files, since a folder for each would soon cost more time
than the figures. A batch that is added again counts with its newest figures only.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from batchlake.functions.time import utc_date
from batchlake.sources.store import BATCH_COLUMN, read_table

# 2**13 registers: an estimate is off by 1.2% on average.
REGISTERS = 13
FIGURES = (StructType().add("entity_type", "string").add("source_system", "string").add("day", "date")
           .add("rows", "long").add("ids", "binary").add(BATCH_COLUMN, "string"))
# When figures were added, in microseconds: the folder that holds them.
ADDED = "added"


def batch_figures(raw: DataFrame) -> DataFrame:
    """Row count and id sketch of each batch, entity, source and UTC day."""
    return raw.groupBy("entity_type", "source_system", utc_date(F.col("_ingested_at_utc")).alias("day"),
                       BATCH_COLUMN).agg(
        F.count("*").alias("rows"), F.hll_sketch_agg("source_record_id", REGISTERS).alias("ids")).select(
        FIGURES.fieldNames())


def add_batches(raw: DataFrame, path: str, batches: list[str] | None = None) -> None:
    """Keep the figures of new batches of the envelope table under ``path``.

    With ``batches``, only these are read: of a store, just their folders. The figures take the
    place of those that a batch has already, so a stopped run can be repeated.
    """
    new = raw if batches is None else raw.where(F.col(BATCH_COLUMN).isin(batches))
    batch_figures(new).write.parquet(f"{path.rstrip('/')}/{ADDED}={time.time_ns() // 1000}")


def newest_figures(spark: SparkSession, path: str) -> DataFrame:
    """The figures under ``path``, of each batch those that were added last."""
    figures = read_table(spark, path, StructType([*FIGURES.fields, StructField(ADDED, LongType())]))
    last = figures.groupBy(BATCH_COLUMN).agg(F.max(ADDED).alias(ADDED))
    return figures.join(last, [BATCH_COLUMN, ADDED], "left_semi").select(FIGURES.fieldNames())


def record_growth(spark: SparkSession, path: str) -> DataFrame:
    """Per entity, source and day: rows, different records, and different records so far.

    Records are told by id. Both of their numbers are estimates.
    """
    days = newest_figures(spark, path).groupBy("entity_type", "source_system", "day").agg(
        F.sum("rows").alias("rows"), F.hll_union_agg("ids").alias("ids"))
    so_far = Window.partitionBy("entity_type", "source_system").orderBy("day").rowsBetween(
        Window.unboundedPreceding, 0)
    return days.select("entity_type", "source_system", "day", "rows", F.hll_sketch_estimate("ids").alias("records"),
                       F.hll_sketch_estimate(F.hll_union_agg("ids").over(so_far)).alias("records_so_far"))
