"""Fill-in-the-middle rewriting of texts kept in seekable compressed frames.

A text is stored as independent zstandard frames, with the number of line ends and of
characters before each frame. A cut after line n is found from those counts, and only the
frame that holds it is unpacked. Output is then read frame by frame.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchlake.llm.words import slices

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
_FRAMES = "doc_id long, size long, marked boolean, lines array<long>, chars array<long>, frames array<binary>"


def store_frames(docs: DataFrame, frame_bytes: int = 1 << 16) -> DataFrame:
    """Each text of ``docs`` (doc_id, text) in frames of ``frame_bytes`` UTF-8 bytes.

    ``size`` counts bytes; ``lines`` and ``chars`` count line ends and characters up to the
    end of each frame; ``marked`` tells whether the text holds a marker. A null or empty text
    has no frames. Repeated rows and null ids stay, other columns are not read.
    """
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = zstandard.ZstdCompressor(level=1)
        for part in slices(batches, 500):
            rows = []
            for text in part["text"]:
                text = text.as_py() or b""
                frames = [text[k: k + frame_bytes] for k in range(0, len(text), frame_bytes)]
                rows.append((len(text), any(m in text for m in (PREFIX, SUFFIX, MIDDLE)),
                             np.cumsum([f.count(b"\n") for f in frames], dtype=np.int64),
                             np.cumsum([_characters(f) for f in frames], dtype=np.int64),
                             [packer.compress(f) for f in frames]))
            types = pa.int64(), pa.bool_(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.list_(pa.binary())
            yield pa.RecordBatch.from_arrays(
                [part["doc_id"], *(pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True))],
                ["doc_id", "size", "marked", "lines", "chars", "frames"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text")).mapInArrow(
        pack, _FRAMES)


def _characters(text: bytes) -> int:
    """Characters that begin in a piece of UTF-8."""
    return len(text) if text.isascii() else int((np.frombuffer(text, np.int8) >= -64).sum())


class FramedText:
    """One stored text, read by line number and byte range."""

    def __init__(self, size: int, lines: list[int], chars: list[int], frames: list[bytes], unpacker):
        self.size, self.lines, self.chars, self.frames = size, lines, chars, frames
        self.unpacker, self.begins, self.last = unpacker, [0], (-1, b"")
        for frame in frames:
            self.begins.append(self.begins[-1] + zstandard.frame_content_size(frame))

    def frame(self, k: int) -> bytes:
        if self.last[0] != k:
            self.last = k, self.unpacker.decompress(self.frames[k])
        return self.last[1]

    def units(self) -> int:
        """Lines, the last of which may lack its line feed."""
        ends = self.lines[-1] if self.lines else 0
        return ends + int(bool(self.frames) and self.frame(len(self.frames) - 1)[-1:] != b"\n")

    def cut(self, unit: int) -> tuple[int, int]:
        """Bytes and characters of the first ``unit`` lines."""
        if not unit:
            return 0, 0
        if unit > self.lines[-1]:
            return self.size, self.chars[-1]
        k = bisect_left(self.lines, unit)
        text, at = self.frame(k), 0
        for _ in range(unit - (self.lines[k - 1] if k else 0)):
            at = text.index(b"\n", at) + 1
        return self.begins[k] + at, (self.chars[k - 1] if k else 0) + _characters(text[:at])

    def read(self, begin: int, end: int) -> Iterator[bytes]:
        """The bytes from ``begin`` to ``end``, one frame at a time."""
        k = max(bisect_left(self.begins, begin + 1) - 1, 0)
        while begin < end:
            yield self.frame(k)[begin - self.begins[k]: end - self.begins[k]]
            k += 1
            begin = self.begins[k]


def restore(output: bytes, form: str) -> bytes:
    """The text that was rewritten to ``output``."""
    if form == "plain":
        return output
    if form == "psm":
        prefix, rest = output[len(PREFIX):].split(SUFFIX, 1)
        suffix, middle = rest.split(MIDDLE, 1)
    else:
        suffix, rest = output[len(SUFFIX):].split(PREFIX, 1)
        prefix, middle = rest.split(MIDDLE, 1)
    return prefix + middle + suffix


def fill_in_middle(frames: DataFrame, seed: int = 7, percent: int = 100, suffix_first: int = 50,
                   digests: bool = False) -> DataFrame:
    """Rewrite stored texts so that a model learns to fill in their middle.

    Two cuts between lines, drawn from ``seed`` and doc_id, part a text into prefix, middle
    and suffix; any may be empty. ``percent`` of the texts are rewritten, of these
    ``suffix_first`` percent as suffix, prefix, middle ("spm") and the others as prefix,
    suffix, middle ("psm"), each part behind its marker. Other texts stay "plain", and so do
    empty ones and those that hold a marker.

    Returns doc_id, n (lines), form, prefix_chars, middle_chars (null if plain) and output;
    with ``digests``, instead of output its SHA-256 and that of the text restored from it.
    Rows without doc_id draw as one more id.
    """
    last = ["output_sha256", "restored_sha256"] if digests else ["output"]

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpacker = zstandard.ZstdDecompressor()
        for part in slices(batches, 500):
            rows = []
            for doc_id, size, marked, *stored in zip(*(c.to_pylist() for c in part.columns), strict=True):
                text = FramedText(size, *stored, unpacker)
                n = text.units()
                draw = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).digest()
                one, two, chosen, order = (int.from_bytes(draw[k: k + 4]) for k in (0, 4, 8, 12))
                form, chars = "plain", (None, None)
                pieces = [(b"", 0, size)]
                if size and not marked and chosen % 100 < percent:
                    (a, before), (b, upto) = map(text.cut, sorted((one % (n + 1), two % (n + 1))))
                    chars = before, upto - before
                    form = "spm" if order % 100 < suffix_first else "psm"
                    pieces = [(PREFIX, 0, a), (SUFFIX, b, size)]
                    pieces = (pieces if form == "psm" else pieces[::-1]) + [(MIDDLE, a, b)]
                output, digest = [], hashlib.sha256()
                for marker, begin, end in pieces:
                    for piece in (marker, *text.read(begin, end)):
                        output.append(piece)
                        digest.update(piece)
                output = b"".join(output)
                rows.append((doc_id, n, form, *chars, *(
                    (digest.hexdigest(), hashlib.sha256(restore(output, form)).hexdigest())
                    if digests else (output.decode(),))))
            types = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.int64()] + [pa.string()] * len(last)
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)],
                ["doc_id", "n", "form", "prefix_chars", "middle_chars", *last])

    return frames.select("doc_id", "size", "marked", "lines", "chars", "frames").mapInArrow(
        rewrite, "doc_id long, n long, form string, prefix_chars long, middle_chars long, "
                 + ", ".join(f"{name} string" for name in last))
