"""Removing strings that earlier documents hold too, found with suffix arrays.

Suffix arrays can only be built of texts that fit one task, so equal strings have to meet
there first. Every run of ``width`` bytes (a window) picks one of its short byte groups by
least hash. Equal windows pick equal groups, so only windows whose group occurs in other
texts can be shared. Neighbouring windows with one pick form a stretch, and all stretches
of a pick go to the same suffix array, in which equal windows lie side by side.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchlake.llm.storage import discard, stored
from batchlake.llm.suffix_arrays import common_prefixes, suffix_array
from batchlake.llm.words import slices

GROUP = 20
_FACTORS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], np.uint64)
_AT_ONCE = 1 << 16


def _least_groups(data: np.ndarray, width: int) -> np.ndarray:
    """Hash of the byte group that each window picks."""
    group = min(GROUP, width)
    words = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    count, least = len(data) - group + 1, np.zeros(1, np.uint64)
    for at, factor in zip(sorted({0, min(8, group - 8), group - 8}), _FACTORS):
        least = least + words[at: at + count] * factor
    least ^= least >> np.uint64(29)
    least *= _FACTORS[0]
    done, span = 1, width - group + 1
    while done < span:
        step = min(done, span - done)
        least = np.minimum(least[:-step], least[step:])
        done += step
    return least


def _picks(texts: pa.Array, width: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Row, pick, start and end of all stretches, with places in the joined bytes of ``texts``."""
    data, offsets = _joined(texts)
    for begin in range(0, max(len(data) - width + 1, 0), _AT_ONCE):
        least = _least_groups(data[begin: begin + _AT_ONCE + width - 1], width)
        new = np.append(True, least[1:] != least[:-1])
        # Windows that run over the end of a text belong to no text.
        edges = np.concatenate([offsets, offsets + 1 - width]) - begin
        new[edges[(edges >= 0) & (edges < len(new))]] = True
        starts = np.flatnonzero(new)
        sizes = np.diff(starts, append=len(least))
        parts = -(-sizes // (2 * width))
        within = 2 * width * (np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts))
        starts, sizes = np.repeat(starts, parts) + within, np.repeat(sizes, parts) - within
        picks = least[starts].view(np.int64)
        starts = starts + begin
        ends = starts + np.minimum(sizes, 2 * width) + width - 1
        row = np.searchsorted(offsets, starts, "right") - 1
        inside = ends <= offsets[row + 1]
        yield row[inside], picks[inside], starts[inside], ends[inside]


def _joined(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all values in a row, and where each value begins and the last one ends."""
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset: texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0]: offsets[-1]]
    return data, (offsets - offsets[0]).astype(np.int64)


def _picked(docs: DataFrame, width: int) -> DataFrame:
    """The picks of each document that has a window."""
    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, 500):
            found = list(_picks(part["text"], width))
            rows, picks = (np.concatenate([f[k] for f in found]) for k in (0, 1))
            ends = np.searchsorted(rows, np.arange(part.num_rows + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [part["doc_id"], part["mark"], pa.ListArray.from_arrays(pa.array(ends), pa.array(picks))],
                ["doc_id", "mark", "picks"])

    return docs.filter(F.octet_length("text") >= width).mapInArrow(
        pick, "doc_id long, mark binary, picks array<long>")


def _slices(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    sizes = ends - starts
    offsets = np.append(0, np.cumsum(sizes))
    places = np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)
    return pa.Array.from_buffers(pa.binary(), len(starts), [
        None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data[places])])


def _stretches(docs: DataFrame, width: int) -> DataFrame:
    """(pick, string, doc_id, mark, start) of the stretches whose pick occurs in other texts."""
    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, 500):
            data, offsets = _joined(part["text"])
            wanted = np.unique(part["picks"].flatten().to_numpy())
            for row, picks, starts, ends in _picks(part["text"], width):
                own = np.flatnonzero(wanted[np.searchsorted(wanted, picks) % len(wanted)] == picks)
                row, starts, ends = row[own], starts[own], ends[own]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(picks[own]), _slices(data, starts, ends), part["doc_id"].take(pa.array(row)),
                     part["mark"].take(pa.array(row)), pa.array(starts - offsets[row])],
                    ["pick", "string", "doc_id", "mark", "start"])

    return docs.select("doc_id", "mark", "text", "picks").mapInArrow(
        emit, "pick long, string binary, doc_id long, mark binary, start long")


def first_holders(strings: pa.Table, width: int) -> pa.RecordBatch:
    """The smallest doc_id that holds each window of ``strings`` (key, string, first, copies).

    One row per run of windows with the same smallest doc_id: key, first, and where the run
    begins and ends in the string. Strings of one document that share nothing are left out.
    """
    data, offsets = _joined(strings["string"].combine_chunks())
    sizes = np.diff(offsets)
    owner = np.repeat(np.arange(len(sizes)), sizes + 1)
    inside = np.ones(len(owner), bool)
    inside[np.cumsum(sizes + 1) - 1] = False
    text = np.zeros(len(owner), np.uint16)
    text[inside] = data.astype(np.uint16) + 1

    order = suffix_array(text)
    groups = np.flatnonzero(common_prefixes(text, order)[order] < width)
    own, copies = strings["first"].to_numpy(), strings["copies"].to_numpy()
    least = np.minimum.reduceat(own[owner[order]], groups)
    first = np.empty(len(text), np.int64)
    first[order] = np.repeat(least, np.diff(groups, append=len(text)))

    place = np.arange(len(text)) - np.repeat(np.cumsum(sizes + 1) - sizes - 1, sizes + 1)
    windows = np.flatnonzero(place + width <= sizes[owner])
    first, owner, place = first[windows], owner[windows], place[windows]
    runs = np.flatnonzero(np.append(True, (first[1:] != first[:-1]) | (owner[1:] != owner[:-1])))
    last = np.append(runs[1:], len(windows)) - 1
    shared = (copies[owner[runs]] > 1) | (first[runs] < own[owner[runs]])
    runs, last = runs[shared], last[shared]
    return pa.RecordBatch.from_arrays(
        [strings["key"].combine_chunks().take(pa.array(owner[runs])), pa.array(first[runs]),
         pa.array(place[runs]), pa.array(place[last] + width)], ["key", "first", "begin", "end"])


def _sorted_strings(strings: DataFrame, width: int, most: int = 500_000) -> DataFrame:
    """first_holders of all strings; those with one pick go into the same suffix array."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = pa.Table.from_batches([batch])
            held = rows if held is None else pa.concat_tables([held, rows])
            if held["string"].nbytes > most:
                picks = held["pick"].to_numpy()
                cut = int(np.searchsorted(picks, picks[-1]))
                if cut:
                    yield first_holders(held.slice(0, cut), width)
                    held = held.slice(cut)
        if held is not None:
            yield first_holders(held, width)

    # Sorting takes far longer than the strings' size suggests, so small partitions aren't joined.
    parts = int(strings.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (strings.repartition(parts, "pick").sortWithinPartitions("pick")
            .mapInArrow(search, "key binary, first long, begin long, end long"))


def _different(stretches: DataFrame) -> DataFrame:
    return stretches.groupBy("pick", "string").agg(
        F.min("doc_id").alias("first"), F.count("*").alias("copies")).withColumn(
        "key", F.unhex(F.md5("string")))


def remove_shared_strings(docs: DataFrame, width: int = 50, crowd: int = 10_000) -> DataFrame:
    """Remove the bytes covered by a ``width``-byte string that also starts in an earlier document.

    ``docs`` has doc_id and text; earlier is a smaller doc_id. All strings are judged on the
    input, and repeats within one document stay. ``width`` is 8 or more. Returns one row per row of ``docs``:
    doc_id, n_bytes, n_removed, n_spans (removed runs) and kept_text, the bytes left, which
    may be cut within a character. Null text is empty. A row without doc_id stays whole and
    is earlier than none. Rows that repeat a doc_id don't shorten each other. Other columns
    are not read. An empty table gives no rows.

    If a pick has over ``crowd`` different stretches, these are cut into single windows, each
    dealt by its own content, so that no suffix array grows with the corpus.
    """
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    docs = docs.select(F.col("doc_id").cast("long"), text.alias("text"))
    docs = docs.withColumn("mark", F.unhex(F.md5("text")))
    named = docs.filter("doc_id IS NOT NULL")

    picked = stored(_picked(named, width), "picks")
    originals = picked.groupBy("mark").agg(F.min("doc_id").alias("original"), F.count("*").alias("alike"))
    copies = stored(picked.select("doc_id", "mark").join(originals.filter("alike > 1"), "mark")
                    .filter("doc_id <> original").select("doc_id", "mark").distinct(), "copies")
    rows = picked.select("doc_id", "mark", F.explode("picks").alias("pick"))
    held = F.xxhash64("mark")
    common = rows.groupBy("pick").agg(F.min(held).alias("a"), F.max(held).alias("b")).filter("a <> b").select("pick")
    hits = stored(rows.join(common.hint("shuffle_hash"), "pick").groupBy("doc_id", "mark").agg(F.collect_set("pick").alias("picks"))
                  .join(copies, ["doc_id", "mark"], "left_anti"), "hits")

    discard(picked)

    # What is looked up grows with the corpus, so it is never broadcast.
    found = stored(_stretches(named.join(hits.hint("shuffle_hash"), ["doc_id", "mark"]), width), "stretches")
    discard(hits)
    different = stored(_different(found), "strings")
    crowded = stored(different.groupBy("pick").count().filter(F.col("count") > crowd).select("pick"), "crowded")
    window = F.explode(F.sequence(F.lit(0), F.octet_length("string") - width)).alias("at")
    single = stored(
        found.join(crowded, "pick").select("string", "doc_id", "mark", "start", window)
        .select(F.expr(f"substring(string, at + 1, {width})").alias("string"), "doc_id", "mark",
                (F.col("start") + F.col("at")).alias("start"))
        .select(F.xxhash64("string").alias("pick"), "string", "doc_id", "mark", "start"), "single-windows")
    stretches = found.join(crowded, "pick", "left_anti").unionByName(single)
    strings = different.join(crowded, "pick", "left_anti").unionByName(_different(single))

    holders = stored(_sorted_strings(strings, width), "holders")
    discard(different)
    spans = (stretches.select(F.unhex(F.md5("string")).alias("key"), "doc_id", "mark", "start")
             .join(holders, "key").filter("first < doc_id")
             .select("doc_id", "mark", (F.col("start") + F.col("begin")).alias("begin"),
                     (F.col("start") + F.col("end")).alias("end")))
    whole = copies.select("doc_id", "mark", F.lit(0).cast("long").alias("begin"), F.lit(None).cast("long").alias("end"))
    spans = stored(spans.unionByName(whole).groupBy("doc_id", "mark").agg(
        F.collect_list(F.struct("begin", "end")).alias("spans")), "spans")
    discard(found, single, holders)
    return (docs.join(spans.hint("shuffle_hash"), ["doc_id", "mark"], "left").select("doc_id", "text", "spans")
            .mapInArrow(_cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_text binary"))


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts, texts = [], []
        for text, spans in zip(batch["text"], batch["spans"], strict=True):
            data = np.frombuffer(text.as_buffer(), np.uint8)
            if not spans.is_valid:
                counts.append((len(data), 0, 0))
                texts.append(text.as_py())
                continue
            begins, ends = (np.asarray(c.fill_null(len(data))) for c in spans.values.flatten())
            change = np.zeros(len(data) + 1, np.int32)
            np.add.at(change, begins, 1)
            np.add.at(change, ends, -1)
            removed = np.cumsum(change)[:-1] > 0
            runs = int(removed[0]) + int((removed[1:] & ~removed[:-1]).sum())
            counts.append((len(data), int(removed.sum()), runs))
            texts.append(data[~removed].tobytes())
        columns = zip(*counts, strict=True) if counts else ((), (), ())
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], *(pa.array(c, pa.int64()) for c in columns), pa.array(texts, pa.binary())],
            ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_text"])
