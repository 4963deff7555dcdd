"""The operators over a folder of tables, one function of (spark, tables_dir) each."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchlake.llm import (
    exact_duplicates, hard_negatives, language, mixing, near_duplicates, packing, quality, repeats,
    shared_strings, text_frames, token_files, urls, warc,
)
from batchlake.llm.storage import stored
from batchlake.sources.workspace import fresh_folder

URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def _vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document packed into sequences of at most 2048 tokens."""
    return packing.pack_documents(_table(spark, tables_dir, "documents"),
                                  _vocabulary("word_bpe_49k.json"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word statistics and quality verdict of every document."""
    docs = _table(spark, tables_dir, "documents")
    model = quality.train_quality(docs, _table(spark, tables_dir, "labels"))
    return quality.judge_quality(docs, model, columns=["doc_id"])


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix of one and a half corpora takes."""
    return mixing.mix_sources(_table(spark, tables_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken", "positions")


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Components of documents that share 85% of their 4-word shingles."""
    return near_duplicates.near_duplicates(_table(spark, tables_dir, "documents"), 4, 85)


def exact_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which document stays of each group of equal texts: the one with the largest id."""
    return exact_duplicates.exact_duplicates(_table(spark, tables_dir, "documents"), keep="largest")


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether the crawl may use each page's address."""
    model = urls.train_url_model(urls.labelled_urls(spark))
    return urls.judge_urls(_table(spark, tables_dir, "pages"), URL_RULES, model)


def token_file_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document written to token files, and its place and checksum read back from them."""
    path = fresh_folder(spark, "token-files") + "/files"
    token_files.write_token_files(_table(spark, tables_dir, "documents"),
                                  _vocabulary("byte_bpe_50k.json"), path)
    return token_files.read_token_files(spark, path)


def texts_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the passages of 20 words or more that occur earlier."""
    kept = repeats.remove_repeats(_table(spark, tables_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def archived_captures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page written to WARC archives, and the merged capture index read back from them."""
    path = fresh_folder(spark, "archives") + "/files"
    warc.write_archives(_table(spark, tables_dir, "pages"), path)
    return warc.merge_index(warc.read_runs(spark, path))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document; a third of them is held out of the training."""
    docs = _table(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    prototypes = language.train_prototypes(docs, ~held_out)
    return language.identify_language(docs, prototypes).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score")


def mined_negatives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hard negatives of every hundredth vector; every seventh carries the next label, as noise."""
    rows = _table(spark, tables_dir, "embeddings")
    noisy = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives.hard_negatives(rows.withColumn("label", noisy), F.col("vec_id") % 100 == 0)


def middle_filling_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document rewritten for filling in its middle, with digests of that and of the text restored."""
    frames = stored(text_frames.store_frames(_table(spark, tables_dir, "documents")), "frames")
    return text_frames.fill_in_middle(frames, digests=True)


def texts_without_shared_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the 50-byte strings that earlier documents hold."""
    kept = shared_strings.remove_shared_strings(_table(spark, tables_dir, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept_text", 256).alias("kept_sha256"))
