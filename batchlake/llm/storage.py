"""Intermediate tables in the shared work folder, so that lost executors cost no rework."""

from __future__ import annotations

from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from batchlake.sources.workspace import fresh_folder

# The folder of each table stored by this process.
_FOLDERS: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` computed once, written as Parquet to the shared folder and read back.

    The shuffle files that went into it are removed as soon as it is written.
    """
    spark = df.sparkSession
    path = fresh_folder(spark, purpose) + "/table"
    before = spark.conf.get(_CLEANUP)
    spark.conf.set(_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(_CLEANUP, before)
    table = spark.read.schema(df.schema).parquet(path)
    _FOLDERS[table] = path
    return table


def discard(*tables: DataFrame) -> None:
    """Delete tables that ``stored`` returned, once nothing will read them any more."""
    for table in tables:
        context = table.sparkSession.sparkContext
        path = context._jvm.org.apache.hadoop.fs.Path(_FOLDERS.pop(table))
        path.getFileSystem(context._jsc.hadoopConfiguration()).delete(path, True)


def with_stored_position(rows: DataFrame) -> DataFrame:
    """Rows of Parquet files that Spark wrote, with their ``position`` in the order written.

    A sorted table is written in order, but read in any; the files' numbers and the rows'
    places in them give the order back.
    """
    name = F.col("_metadata.file_name")
    placed = rows.select("*", name.alias("_file"), F.col("_metadata.row_index").alias("_row"))
    number = F.regexp_extract("_file", r"^part-(\d+)", 1).cast("long")
    earlier = Window.orderBy(number, "_file").rowsBetween(Window.unboundedPreceding, -1)
    files = placed.groupBy("_file").agg(F.count("*").alias("_rows")).select(
        "_file", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_first"))
    return placed.join(files, "_file").withColumn("position", F.col("_first") + F.col("_row")).drop(
        "_file", "_row", "_first")
