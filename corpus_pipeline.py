"""A document corpus made into packed training sequences, stage by stage."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from batchlake.llm import exact_duplicates, mixing, near_duplicates, packing, quality
from batchlake.llm.storage import stored, with_stored_position


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that pass the quality rules, learned from the labels table.

    Null and empty texts fail them; repeated rows and ids are judged by their own text.
    """
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    model = quality.train_quality(docs, labels)
    return docs.filter(quality.is_good(docs.text, model))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of equal texts: the one with the smallest id.

    A document without id stays if no other has its text; different texts under one id all stay.
    """
    keyed = docs.withColumn("key", exact_duplicates.document_key(docs.doc_id, docs.text))
    kept = exact_duplicates.kept_keys(docs)
    return keyed.join(kept, "key", "left_semi").dropDuplicates(["key"]).select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates: the one with the smallest id.

    Documents without id, and different ones that share an id, all stay. Documents without
    words have no duplicates.
    """
    groups = near_duplicates.near_duplicates(docs)
    shared = docs.groupBy("doc_id").count().filter("count > 1")
    copies = groups.filter("doc_id <> component_id").join(shared, "doc_id", "left_anti").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def mix_by_source(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents in training order, repeated or left out as the source weights ask."""
    return mixing.mixed_documents(docs, mixing.mix_sources(docs)).select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pieces of the documents with their places in sequences of 2048 tokens.

    The documents' order in the table is the training order: sequences are numbered along
    it, and position tells the copies of a document apart. A null text is an empty document.
    """
    ordered = with_stored_position(docs)
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packing.pack_documents(ordered, vocabulary, position=ordered.position)


STAGES = [
    ("quality rules", keep_good),
    ("exact duplicates", drop_exact_copies),
    ("near duplicates", drop_near_copies),
    ("source mix", mix_by_source),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents table, each written before the next one reads it."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
