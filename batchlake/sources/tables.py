"""Reading input tables from a folder of Parquet tables, always with declared schemas."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchlake import schemas


def table_path(tables_dir: str, name: str) -> str:
    """Path of table ``name`` in a folder holding ``<name>.parquet`` files or directories."""
    return os.path.join(tables_dir, f"{name}.parquet")


def read_input(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Scan one input table with its declared schema (column order and types fixed)."""
    schema = schemas.nullable(schemas.TABLES[name])
    return spark.read.schema(schema).parquet(table_path(tables_dir, name))


def read_feed(spark: SparkSession, tables_dir: str, entity: str) -> DataFrame:
    """The feed of one entity type ('buyers' or 'opportunities')."""
    return read_input(spark, tables_dir, schemas.FEED_TABLES[entity])


def read_feeds(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    """Both feeds by entity type."""
    return {entity: read_feed(spark, tables_dir, entity) for entity in schemas.ENTITY_TYPES}


def empty_frame(spark: SparkSession, schema) -> DataFrame:
    """A typed DataFrame with no rows."""
    return spark.createDataFrame([], schemas.nullable(schema))


def with_entity(feed: DataFrame, entity: str) -> DataFrame:
    """Prefix a feed with its constant entity type column."""
    return feed.select(F.lit(entity).alias("entity_type"), *feed.columns)
