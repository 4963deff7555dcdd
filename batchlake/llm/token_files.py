"""Token ids in binary files, with Elias-Fano coded document boundaries.

A file is a row of segments. A segment holds the concatenated ids of neighbouring
documents and two Elias-Fano lists, of the documents' ends in the id array and of
their doc_ids, each taking about two bits more per document than the gaps need. A line
feed closes each segment, because Spark's text writer closes rows so. Spark thereby
commits the files itself, on any file system, and a lost task leaves nothing behind.

Segment: 8 bytes magic; 64-bit little-endian numbers: documents, of these without
doc_id, first doc_id, ids, bytes per id (2 or 4); the two lists; the ids; line feed.
List: numbers: values, low bits per value, bytes of low bits, bytes of high bits; the
low bits; the high bits.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from batchlake.llm.storage import stored
from batchlake.llm.tokens import text_encoder
from batchlake.llm.words import slices

MAGIC = b"TOKSEG01"


class EliasFano:
    """A list of non-decreasing numbers from 0 in near-minimal space, with select."""

    def __init__(self, count: int, low_bits: int, low: bytes, high: bytes):
        self.count, self.low_bits, self.low, self.high = count, low_bits, low, high
        ones = np.unpackbits(np.frombuffer(high, np.uint8)).reshape(-1, 8).sum(axis=1, dtype=np.int64)
        self.before = np.concatenate([[0], np.cumsum(ones.reshape(-1, 8).sum(axis=1))])

    @classmethod
    def of(cls, values: np.ndarray) -> EliasFano:
        count = len(values)
        top = int(values[-1]) if count else 0
        low_bits = max(0, (top // max(count, 1)).bit_length() - 1)
        bits = values[:, None] >> np.arange(low_bits) & 1
        marks = np.zeros(-(-(count + (top >> low_bits) + 1) // 64) * 64, bool)
        marks[(values >> low_bits) + np.arange(count)] = True
        return cls(count, low_bits, np.packbits(bits.astype(bool)).tobytes(), np.packbits(marks).tobytes())

    def _low(self, first: int, last: int) -> np.ndarray:
        if not self.low_bits:
            return np.zeros(last - first, np.int64)
        start, end = first * self.low_bits, last * self.low_bits
        bits = np.unpackbits(np.frombuffer(self.low, np.uint8)[start // 8: -(-end // 8)])
        bits = bits[start % 8: start % 8 + end - start].reshape(-1, self.low_bits)
        return bits.astype(np.int64) @ (1 << np.arange(self.low_bits, dtype=np.int64))

    def select(self, k: int) -> int:
        """The k-th value, from one 64-bit block of the high bits."""
        block = int(np.searchsorted(self.before, k, "right")) - 1
        marks = np.unpackbits(np.frombuffer(self.high, np.uint8)[8 * block: 8 * block + 8])
        place = 64 * block + int(np.flatnonzero(marks)[k - self.before[block]])
        return (place - k << self.low_bits) + int(self._low(k, k + 1)[0])

    def all(self) -> np.ndarray:
        places = np.flatnonzero(np.unpackbits(np.frombuffer(self.high, np.uint8)))
        return (places - np.arange(self.count) << self.low_bits) + self._low(0, self.count)

    def to_bytes(self) -> bytes:
        sizes = [self.count, self.low_bits, len(self.low), len(self.high)]
        return np.array(sizes, "<i8").tobytes() + self.low + self.high

    @classmethod
    def read(cls, data: memoryview, at: int) -> tuple[EliasFano, int]:
        count, low_bits, low, high = np.frombuffer(data, "<i8", 4, at).tolist()
        at += 32
        return cls(count, low_bits, bytes(data[at: at + low]),
                   bytes(data[at + low: at + low + high])), at + low + high


def segment(doc_ids: list[int | None], ids: list[bytes], width: int) -> bytes:
    """One segment without its line feed; ids come as 32-bit numbers, ids None first."""
    known = np.array([d for d in doc_ids if d is not None], np.int64)
    first = int(known[0]) if len(known) else 0
    ends = np.cumsum([len(x) // 4 for x in ids])
    numbers = [len(ids), len(ids) - len(known), first, int(ends[-1]), width]
    flat = np.frombuffer(b"".join(ids), "<u4").astype(f"<u{width}")
    return b"".join([MAGIC, np.array(numbers, "<i8").tobytes(), EliasFano.of(ends).to_bytes(),
                     EliasFano.of(known - first).to_bytes(), flat.tobytes()])


def segments(data: bytes) -> Iterator[tuple[np.ndarray, list[int | None], np.ndarray]]:
    """Ends, doc_ids and ids of each segment of a file."""
    at, view = 0, memoryview(data)
    while at < len(view):
        if view[at: at + 8] != MAGIC:
            raise ValueError(f"no segment at byte {at}")
        _, unnamed, first, total, width = np.frombuffer(view, "<i8", 5, at + 8).tolist()
        ends, at = EliasFano.read(view, at + 48)
        known, at = EliasFano.read(view, at)
        ids = np.frombuffer(view, f"<u{width}", total, at)
        at += total * width + 1
        yield ends.all(), [None] * unnamed + (known.all() + first).tolist(), ids


def write_token_files(docs: DataFrame, vocabulary: str, path: str, end_id: int = 0,
                      segment_ids: int = 2_000_000) -> None:
    """Encode ``docs`` (doc_id, text) into files under ``path``, in ascending doc_id order.

    Each document is its text's ids and then ``end_id``; null text counts as empty. Rows
    without doc_id come first, repeated rows stay. Ids take 2 bytes if the vocabulary
    allows. An empty table gives files without segments.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(vocabulary)
        width = 2 if encoder.tokenizer.get_vocab_size() <= 1 << 16 else 4
        end = np.array([end_id], "<u4").tobytes()
        names, ids, total = [], [], 0
        for part in slices(batches, 500):
            for doc_id, own in zip(part.column(0).to_pylist(), encoder.ids(part.column(1)), strict=True):
                names.append(doc_id)
                ids.append(own + end)
                total += len(ids[-1]) // 4
                if total >= segment_ids:
                    yield pa.RecordBatch.from_arrays([pa.array([segment(names, ids, width)])], ["value"])
                    names, ids, total = [], [], 0
        if names:
            yield pa.RecordBatch.from_arrays([pa.array([segment(names, ids, width)])], ["value"])

    (docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id")
     .sortWithinPartitions("doc_id").mapInArrow(encode, "value binary")
     .select(F.col("value").cast("string")).write.option("lineSep", "\n").text(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Each document of the files: doc_id, start, n_tokens and ids_crc32 of its 32-bit ids.

    ``start`` counts the ids of all documents before it, over all files.
    """
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                for number, (ends, doc_ids, ids) in enumerate(segments(content.as_py())):
                    starts = np.concatenate([[0], ends[:-1]])
                    sums = [zlib.crc32(ids[a:b].astype("<u4").tobytes())
                            for a, b in zip(starts, ends, strict=True)]
                    n = len(ends)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([name] * n), pa.array(np.full(n, number, np.int32)),
                         pa.array(doc_ids, pa.int64()), pa.array(starts), pa.array(ends - starts),
                         pa.array(sums, pa.int64())],
                        ["file", "segment", "doc_id", "within", "n_tokens", "ids_crc32"])

    files = spark.read.format("binaryFile").load(path).select("path", "content")
    rows = stored(files.mapInArrow(decode, "file string, segment int, doc_id long, within long, "
                                           "n_tokens long, ids_crc32 long"), "token-counts")
    whole = rows.groupBy("file", "segment").agg(F.min("doc_id").alias("first"), F.sum("n_tokens").alias("ids"))
    earlier = Window.orderBy(F.col("first").asc_nulls_first(), "file", "segment").rowsBetween(
        Window.unboundedPreceding, -1)
    begins = whole.select("file", "segment", F.coalesce(F.sum("ids").over(earlier), F.lit(0)).alias("begin"))
    return rows.join(begins, ["file", "segment"]).select(
        "doc_id", (F.col("begin") + F.col("within")).alias("start"), "n_tokens", "ids_crc32")
