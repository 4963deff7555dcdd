"""The bronze store: the envelope table, the run log and the manifest, by path.

The envelope table is Parquet partitioned by ``_ingestion_batch_id``. A batch is
published with dynamic partition overwrite, which stages the batch's files and
moves its one partition into place when the job commits; a job that fails part
way leaves no partition behind and never touches other batches. The partition
layout also makes the "is this batch loaded?" test a pruned scan of one folder.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from batchlake import schemas
from batchlake.functions.text import require_safe_batch_id
from batchlake.operators.envelope import enforce_schema
from batchlake.sources.workspace import durable

BATCH_COLUMN = "_ingestion_batch_id"


@dataclass(frozen=True)
class Store:
    """Locations and table format of the store's tables under one root folder.

    ``fmt`` is the Spark data source of the three tables: Parquet by default, or
    ``delta`` where the Delta Lake package is on the classpath (its atomic
    appends then make the one-row batch check exact even on object stores).
    """

    root: str
    fmt: str = "parquet"

    @property
    def envelopes(self) -> str:
        return self._path("bronze_raw_records")

    @property
    def runs(self) -> str:
        return self._path("bronze_ingestion_runs")

    @property
    def manifest(self) -> str:
        return self._path("bronze_ingestion_manifest")

    @property
    def landing_root(self) -> str:
        """Folder under which ``Files/raw/<source>/<entity>/batch_id=<id>`` is written."""
        return self.root.rstrip("/")

    def _path(self, name: str) -> str:
        return self.root.rstrip("/") + "/" + name


def read_table(spark: SparkSession, path: str, schema: StructType,
               fmt: str = "parquet") -> DataFrame:
    """Scan a store table with its declared schema; a missing table reads as empty."""
    declared = schemas.nullable(schema)
    try:
        if fmt == "parquet":
            df = spark.read.schema(declared).parquet(path)
        else:
            df = spark.read.format(fmt).load(path)
    except AnalysisException as err:
        text = str(err)
        if not any(m in text for m in ("PATH_NOT_FOUND", "Path does not exist",
                                       "is not a Delta table", "DELTA_MISSING")):
            raise
        return spark.createDataFrame([], declared)
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in declared.fields])


def read_envelopes(spark: SparkSession, store: Store) -> DataFrame:
    return read_table(spark, store.envelopes, schemas.ENVELOPE, store.fmt)


def read_runs(spark: SparkSession, store: Store) -> DataFrame:
    return read_table(spark, store.runs, schemas.RUNS, store.fmt)


def read_manifest(spark: SparkSession, store: Store) -> DataFrame:
    return read_table(spark, store.manifest, schemas.MANIFEST, store.fmt)


def batch_exists(table: DataFrame, column: str, batch_id: str) -> bool:
    """True if ``table`` has a row whose ``column`` equals ``batch_id`` exactly.

    On the envelope table the equality prunes to one partition folder, and
    ``isEmpty`` stops at the first row found.
    """
    return not table.where(F.col(column) == F.lit(batch_id)).isEmpty()


def replace_table(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Replace a table's rows and schema with ``df``.

    The rows are always made durable first, with ``checkpoint()`` in the session's
    checkpoint folder: an overwrite deletes the old files before the new rows are
    computed, and ``df`` may read the table it replaces under any spelling of its path.
    """
    durable(df).write.format(fmt).mode("overwrite").option("overwriteSchema", "true").save(path)


def append_batch_once(envelope: DataFrame, store: Store, batch_id: str) -> bool:
    """Publish one batch of envelopes unless the batch id is already in the table.

    Returns True if rows of the batch were written (a batch without rows writes
    nothing and stays absent). A row with another batch id fails the write. Rows
    are checked against the envelope schema as they are written, and any
    violation fails the job before the partition is published.
    """
    require_safe_batch_id(batch_id)
    spark = envelope.sparkSession
    if batch_exists(read_envelopes(spark, store), BATCH_COLUMN, batch_id):
        return False
    checked = enforce_schema(envelope, schemas.ENVELOPE)
    foreign = F.raise_error(F.concat(F.lit(f"row of another batch than {batch_id}: "), F.col(BATCH_COLUMN)))
    checked = checked.where(F.when(F.col(BATCH_COLUMN) == F.lit(batch_id), F.rand() >= 0)
                            .otherwise(foreign.cast("boolean")))
    (
        checked.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(BATCH_COLUMN)
        .format(store.fmt)
        .save(store.envelopes)
    )
    return batch_exists(read_envelopes(spark, store), BATCH_COLUMN, batch_id)


def append_batches(envelopes: DataFrame, store: Store) -> None:
    """Publish several new batches at once, one partition each (caller checked they are new).

    Rows are rebalanced by batch id before the write, so each batch folder gets few,
    well-sized files; adaptive execution splits a batch that holds a large share
    of the rows over several tasks instead of one.
    """
    checked = enforce_schema(envelopes, schemas.ENVELOPE).hint("rebalance", BATCH_COLUMN)
    (
        checked.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(BATCH_COLUMN)
        .format(store.fmt)
        .save(store.envelopes)
    )


def append_run_once(run: DataFrame, store: Store, batch_id: str) -> bool:
    """Append the run row(s) of ``batch_id`` unless the run log already has that batch."""
    spark = run.sparkSession
    if batch_exists(read_runs(spark, store), "ingestion_batch_id", batch_id):
        return False
    enforce_schema(run, schemas.RUNS).write.format(store.fmt).mode("append").save(store.runs)
    return True


def append_runs(runs: DataFrame, store: Store) -> None:
    """Append run rows of batches that have none yet (the caller checked)."""
    enforce_schema(runs, schemas.RUNS).write.format(store.fmt).mode("append").save(store.runs)


def rows_for_batch(spark: SparkSession, store: Store, batch_id: str) -> int:
    return read_envelopes(spark, store).where(F.col(BATCH_COLUMN) == F.lit(batch_id)).count()
