"""WARC archives of web pages, and an index of captures in global order.

Each archive file is a capture run: its records are sorted by URL key and capture time.
The index merges all runs. Index rows are dealt by ranges of the sort key, and in each
range a loser tree merges the runs' sorted slices.
"""

from __future__ import annotations

import gzip
import hashlib
import io
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchlake.llm.storage import stored

END = "\r\n"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_INDEX = ("url_key string, captured_at string, page_id long, run string, place long, offset long, "
          "record_type string, refers_to long, payload_bytes long, payload_digest string")


def url_key(url):
    """Sort key of a URL: host labels in reverse order, then the rest. Empty for null."""
    rest = F.regexp_replace(F.coalesce(url, F.lit("")), r"^[^/?#]*://", "")
    host = F.lower(F.regexp_extract(rest, r"^[^/?#]*", 0))
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), ","), F.lit(")"),
                    F.regexp_extract(rest, r"^[^/?#]*(.*)$", 1))


def write_archives(pages: DataFrame, path: str, least: int = 100,
                   captured_at: str = "2026-01-01T00:00:00Z") -> None:
    """Write one record per row of ``pages`` (page_id, url, html) to gzip files under ``path``.

    If ``pages`` has a timestamp column captured_at, that is each record's date. Of
    records with equal payloads of at least ``least`` bytes, the one with the smallest
    page_id is a response and the others revisit it without repeating the payload.
    Null html is an empty payload; a null url or page_id leaves its header empty. Rows that
    repeat a page_id each get a record, and different html under one page_id is all kept.
    Other columns are not read, nor is captured_at if it isn't a timestamp.
    """
    clean = F.regexp_replace(F.coalesce("url", F.lit("")), r"[\x00-\x20]", "")
    date = (F.date_format("captured_at", "yyyy-MM-dd'T'HH:mm:ss'Z'")
            if dict(pages.dtypes).get("captured_at", "").startswith("timestamp") else F.lit(captured_at))
    html = F.coalesce("html", F.lit(""))
    rows = pages.select(F.col("page_id").cast("long"), clean.alias("url"),
                        F.coalesce(date, F.lit(captured_at)).alias("date"), html.alias("html"))
    rows = rows.select("*", F.octet_length("html").alias("size"), F.sha2("html", 256).alias("digest"))
    sizes = stored(rows.filter(F.col("size") >= least).select("page_id", "digest"), "payloads")
    first = sizes.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("n"))
    copies = (sizes.join(first.filter("n > 1"), "digest").filter("page_id <> refers_to")
              .select("page_id", "digest", "refers_to").distinct())

    http = F.concat(F.lit(f"HTTP/1.1 200 OK{END}Content-Type: text/html; charset=utf-8{END}"
                          "Content-Length: "), F.col("size"), F.lit(END + END))
    again = F.col("refers_to").isNotNull()
    block = F.concat(http, F.when(again, "").otherwise(F.col("html")))
    length = F.octet_length(http) + F.when(again, 0).otherwise(F.col("size"))
    urn = lambda name: F.concat(F.lit("<urn:page:"), F.coalesce(F.col(name).cast("string"), F.lit("")),
                                F.lit(">"))
    header = F.concat(
        F.lit(f"WARC/1.1{END}WARC-Type: "), F.when(again, "revisit").otherwise("response"),
        F.lit(f"{END}WARC-Record-ID: "), urn("page_id"), F.lit(f"{END}WARC-Date: "), F.col("date"),
        F.lit(f"{END}WARC-Target-URI: "), F.col("url"),
        F.lit(f"{END}WARC-Payload-Digest: sha256:"), F.col("digest"),
        F.when(again, F.concat(F.lit(f"{END}WARC-Profile: {PROFILE}{END}WARC-Refers-To: "),
                               urn("refers_to"))).otherwise(""),
        F.lit(f"{END}Content-Type: application/http;msgtype=response{END}Content-Length: "),
        length, F.lit(END + END))
    (rows.join(copies, ["page_id", "digest"], "left").withColumn("url_key", url_key(F.col("url")))
     .sortWithinPartitions("url_key", "date", "page_id")
     .select(F.concat(header, block).alias("value"))
     .write.option("lineSep", END + END).option("compression", "gzip").text(path))


def records(archive: io.BufferedIOBase) -> Iterator[tuple[int, dict[str, str], bytes]]:
    """Offset (in the unpacked stream), headers and block of each record of an archive."""
    offset = 0
    while line := archive.readline():
        if line != b"WARC/1.1\r\n":
            raise ValueError(f"no record at byte {offset}")
        size, headers = len(line), {}
        while (line := archive.readline()) != b"\r\n":
            size += len(line)
            name, _, value = line.decode().rstrip(END).partition(": ")
            headers[name] = value
        block = archive.read(int(headers["Content-Length"]))
        archive.read(4)
        yield offset, headers, block
        offset += size + 2 + len(block) + 4


def _page(urn: str | None) -> int | None:
    number = (urn or "").removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number else None


def read_runs(spark: SparkSession, path: str) -> DataFrame:
    """One index row per record of the archives; digests and sizes come from the payloads.

    For a revisit, which has no payload, they come from its headers.
    """
    names = [x.split(" ")[0] for x in _INDEX.split(", ")]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                rows = []
                with gzip.open(pa.BufferReader(content.as_buffer())) as archive:
                    for place, (offset, head, block) in enumerate(records(archive)):
                        http, _, payload = block.partition(b"\r\n\r\n")
                        size, digest = len(payload), hashlib.sha256(payload).hexdigest()
                        if head["WARC-Type"] == "revisit":
                            size = int(http.rpartition(b"Content-Length: ")[2])
                            digest = head["WARC-Payload-Digest"].removeprefix("sha256:")
                        rows.append((head["WARC-Target-URI"], head["WARC-Date"],
                                     _page(head["WARC-Record-ID"]), name, place, offset,
                                     head["WARC-Type"], _page(head.get("WARC-Refers-To")), size, digest))
                if rows:
                    types = [pa.string() if t == "string" else pa.int64()
                             for t in (x.split(" ")[1] for x in _INDEX.split(", "))]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names)

    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return files.mapInArrow(read, _INDEX).withColumn("url_key", url_key(F.col("url_key")))


def merge_sorted(runs: list[list[tuple]]) -> Iterator[tuple]:
    """Merge sorted runs with a loser tree.

    An inner node keeps the loser of the match between its subtrees, so replacing the
    winner replays only the matches on its way to the root.
    """
    count = len(runs)
    heads, places = [run[0] if run else None for run in runs], [1] * count
    if not count:
        return

    def beats(a: int, b: int) -> bool:
        return heads[b] is None or (heads[a] is not None and (heads[a], a) < (heads[b], b))

    losers, winners = [0] * count, [0] * count + list(range(count))
    for node in range(count - 1, 0, -1):
        left, right = winners[2 * node], winners[2 * node + 1]
        winners[node], losers[node] = (left, right) if beats(left, right) else (right, left)
    best = winners[1] if count > 1 else 0
    while heads[best] is not None:
        yield heads[best]
        run, place = runs[best], places[best]
        heads[best] = run[place] if place < len(run) else None
        places[best] += 1
        node = (best + count) // 2
        while node:
            if beats(losers[node], best):
                losers[node], best = best, losers[node]
            node //= 2


def merge_index(index: DataFrame) -> DataFrame:
    """All index rows in global order of URL key, capture time and page_id.

    Each task takes a range of that order, so captures of one URL may spread over tasks.
    """
    names = index.columns

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = [pa.Table.from_batches([b]) for b in batches if b.num_rows]
        if not tables:
            return
        rows = pa.concat_tables(tables).combine_chunks()
        runs: dict[str, list[tuple]] = {}
        keys = zip(*(rows[c].to_pylist() for c in ("run", "url_key", "captured_at", "page_id")), strict=True)
        for at, (run, key, time, page) in enumerate(keys):
            runs.setdefault(run, []).append((key, time, page is not None, page or 0, at))
        order = [row[-1] for row in merge_sorted(list(runs.values()))]
        yield from rows.take(pa.array(order, pa.int64())).to_batches(max_chunksize=10_000)

    return (index.repartitionByRange("url_key", "captured_at", "page_id")
            .sortWithinPartitions("run", "place").select(names).mapInArrow(merge, index.schema))
