"""Exact duplicate texts by merging sorted digest runs in rounds."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from batchlake.llm.storage import stored

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_KEY = ["run", "digest", "check"]


def text_digests(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """SHA-256 of each text with A-Z lower-cased, an independent check value, and the run.

    A run is the set of rows digested by one task. A null text counts as empty.
    """
    text = F.coalesce(F.translate(F.col(text_column), UPPER, LOWER), F.lit(""))
    return docs.select(F.col(id_column).alias("doc_id"), text.alias("text")).select(
        "doc_id", F.unhex(F.sha2("text", 256)).alias("digest"),
        F.xxhash64("text", F.octet_length("text")).alias("check"),
        F.spark_partition_id().alias("run"))


def document_key(doc_id: Column, text: Column) -> Column:
    """A key that rows share if both their ids, null or not, and their texts are equal."""
    text = F.coalesce(F.translate(text, UPPER, LOWER), F.lit(""))
    return _key_of(doc_id, F.sha2(text, 256))


def _key_of(doc_id: Column, text_sha256: Column) -> Column:
    return F.concat(F.coalesce(doc_id.cast("string"), F.lit("")), F.lit(" "), text_sha256)


def kept_keys(docs: DataFrame) -> DataFrame:
    """The document_key of every document that stays, as ``key``."""
    kept = exact_duplicates(docs).filter("kept")
    return kept.select(_key_of(kept.doc_id, kept.text_sha256).alias("key"))


def _merge_equal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Collapse neighbouring rows of one key into one: the first id, and the sum of copies."""
    held = None
    for batch in batches:
        if not batch.num_rows:
            continue
        rows = pa.Table.from_batches([batch])
        if held is not None:
            rows = pa.concat_tables([held, rows])
        rows = rows.combine_chunks()
        new = np.zeros(rows.num_rows, bool)
        new[0] = True
        for name in _KEY:
            column = rows[name]
            new[1:] |= pc.not_equal(column[1:], column[:-1]).to_numpy()
        starts = np.flatnonzero(new)
        copies = np.add.reduceat(rows["copies"].to_numpy(), starts)
        merged = rows.take(pa.array(starts)).set_column(
            rows.schema.get_field_index("copies"), rows.schema.field("copies"), pa.array(copies))
        held = merged.slice(merged.num_rows - 1)
        yield from merged.slice(0, merged.num_rows - 1).to_batches()
    if held is not None:
        yield from held.to_batches()


def merge_runs(digests: DataFrame, keep: str = "smallest", fan_in: int = 16) -> DataFrame:
    """One row per different text: digest, check, keep_id and copies.

    Every run is sorted and collapsed by itself. Then, round by round, ``fan_in``
    neighbouring runs exchange rows by digest and are merged, until one run is left
    that lies spread over all tasks. A text thus reaches a round at most once per
    run, however many copies it has. Equal digests only merge if length and check
    value agree too.
    """
    best = (F.asc_nulls_last if keep == "smallest" else F.desc_nulls_last)("doc_id")
    runs = digests.select("run", "digest", "check", "doc_id", F.lit(1).cast("long").alias("copies"))
    schema = runs.schema

    def merged(df: DataFrame) -> DataFrame:
        return df.sortWithinPartitions(*_KEY, best).mapInArrow(_merge_equal, schema)

    left = (digests.agg(F.max("run")).first()[0] or 0) + 1
    runs = merged(runs)
    while True:
        left = -(-left // fan_in)
        runs = merged(runs.withColumn("run", F.floor(F.col("run") / fan_in).cast("int"))
                      .select(schema.names).repartition("run", "digest"))
        if left == 1:
            return runs.select("digest", "check", F.col("doc_id").alias("keep_id"), "copies")


def exact_duplicates(docs: DataFrame, keep: str = "smallest", id_column: str = "doc_id",
                     text_column: str = "text") -> DataFrame:
    """For every row of ``docs``, which document of its group of equal texts stays.

    Returns doc_id, keep_id, group_size, kept and text_sha256. Texts are equal when
    identical after lower-casing A-Z; null counts as empty. The smallest (or
    ``keep="largest"``) id stays; a null id stays only in a group without others.
    Rows that repeat an id count each time and are kept alike. Other columns are not
    read. An empty table gives no rows.
    """
    digests = stored(text_digests(docs, id_column, text_column), "digests")
    groups = merge_runs(digests, keep)
    return digests.join(groups, ["digest", "check"]).select(
        "doc_id", "keep_id", F.col("copies").alias("group_size"),
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))
