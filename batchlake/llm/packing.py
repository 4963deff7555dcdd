"""Packing documents into training sequences by vector best-fit.

Pieces of equal length are interchangeable, so the packing is planned on the counts
per length: at most one row per length, however large the corpus is. Sequences that
hold the same pieces form one class, and a step of the plan gives pieces of one
length to a whole class at once. The plan is the same as placing the pieces one by
one, longest first.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from batchlake.llm.running import running_total
from batchlake.llm.storage import stored
from batchlake.llm.tokens import text_encoder
from batchlake.llm.words import slices

PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long, position long"


@dataclass(frozen=True)
class Limits:
    """What one sequence may hold: tokens, pieces, and attention cost (sum of squared lengths)."""

    tokens: int = 2048
    pieces: int = 2048
    attention: int = 2048 * 2048


def token_pieces(docs: DataFrame, vocabulary: str, tokens: int, end_id: int = 0) -> DataFrame:
    """Token counts and checksums of each document's pieces of at most ``tokens`` ids.

    ``docs`` has doc_id, text and position, which is passed on. A document is its text's ids
    and then ``end_id``; null text counts as empty.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(vocabulary)
        end = np.array([end_id], "<u4").tobytes()
        for part in slices(batches, 500):
            rows = []
            for row, ids in enumerate(encoder.ids(part.column(1))):
                ids += end
                for piece, start in enumerate(range(0, len(ids), 4 * tokens)):
                    own = ids[start: start + 4 * tokens]
                    rows.append((row, piece, start // 4, len(own) // 4, zlib.crc32(own)))
            row, piece, *numbers = (np.array(column) for column in zip(*rows, strict=True))
            yield pa.RecordBatch.from_arrays(
                [part.column(0).take(pa.array(row)), pa.array(piece.astype(np.int32)), *map(pa.array, numbers),
                 part.column(2).take(pa.array(row))],
                ["doc_id", "piece", "start", "length", "ids_crc32", "position"])

    return docs.select(F.col("doc_id").cast("long"), "text", F.col("position").cast("long")).mapInArrow(
        cut, PIECE_SCHEMA)


def plan_packing(lengths: dict[int, int], limits: Limits = Limits(), rule: str = "norm",
                 weights: tuple[float, float, float] = (1.0, 0.1, 0.1)) -> np.ndarray:
    """Steps that place ``lengths[n]`` pieces of n tokens, longest first.

    A step is (length, first piece, number of pieces, first sequence, pieces per
    sequence, offset in the sequence). Among the sequences with room in every
    dimension, a piece goes where the weighted norm of what is left is least
    (``rule="norm"``) or where the weighted dot product of its own needs with what
    is left is least (``"dot"``). Both fall as a sequence fills, so a sequence that
    was chosen is chosen again until the next piece doesn't fit. Without room
    anywhere, new sequences are opened.
    """
    full = np.array([limits.tokens, limits.pieces, limits.attention], np.int64)
    weight = np.array(weights) / full.astype(float) ** 2
    room = np.zeros((0, 3), np.int64)     # of each class of sequences
    first, count = np.zeros(0, np.int64), np.zeros(0, np.int64)
    opened, steps = 0, []
    for length in sorted(lengths, reverse=True):
        need = np.array([length, 1, length * length], np.int64)
        if (need > full).any():
            raise ValueError(f"a piece of {length} tokens fits no sequence")
        placed, total = 0, lengths[length]
        while placed < total:
            fits = np.flatnonzero((room >= need).all(axis=1))
            if len(fits):
                left = room[fits]
                score = (((left - need) ** 2 if rule == "norm" else left * need) * weight).sum(axis=1)
                k = fits[np.lexsort((first[fits], score))[0]]
            else:
                each = int((full // need).min())
                room = np.vstack([room, full])
                first, count = np.append(first, opened), np.append(count, -(-(total - placed) // each))
                k = len(room) - 1
                opened += int(count[k])
            each = int(min((room[k] // need).min(), total - placed))
            sequences = min(int(count[k]), (total - placed) // each)
            if sequences < count[k]:      # the rest of the class stays as it is
                room = np.vstack([room, room[k]])
                first = np.append(first, first[k] + sequences)
                count = np.append(count, count[k] - sequences)
                count[k] = sequences
            steps.append((length, placed, sequences * each, first[k], each, limits.tokens - room[k][0]))
            room[k] = room[k] - each * need
            placed += sequences * each
        open_ = room[:, 0] > 0
        room, first, count = room[open_], first[open_], count[open_]
    return np.array(steps, np.int64).reshape(-1, 6)


def place_pieces(pieces: DataFrame, steps: np.ndarray) -> DataFrame:
    """Add sequence_id and offset to pieces that carry their ``rank`` within their ``kind``.

    ``steps`` are those of plan_packing, with kinds in place of lengths.
    """
    steps = steps[np.lexsort((steps[:, 1], steps[:, 0]))]
    span = int(steps[:, 1].max(initial=0) + steps[:, 2].max(initial=0)) + 1
    starts = steps[:, 0] * span + steps[:, 1]
    names = [c for c in pieces.columns if c not in ("rank", "kind")]

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank, kind = (batch[c].to_numpy() for c in ("length", "rank", "kind"))
            step = steps[np.searchsorted(starts, kind * span + rank, "right") - 1]
            within = rank - step[:, 1]
            yield pa.RecordBatch.from_arrays(
                [*(batch[c] for c in names), pa.array(step[:, 3] + within // step[:, 4]),
                 pa.array(step[:, 5] + within % step[:, 4] * length)],
                [*names, "sequence_id", "offset"])

    schema = pieces.select(names).schema.add("sequence_id", "long").add("offset", "long")
    return pieces.mapInArrow(placed, schema)


def pack_documents(docs: DataFrame, vocabulary: str, limits: Limits = Limits(), rule: str = "norm",
                   position: Column | None = None, phases: int = 16) -> DataFrame:
    """Pack every document into sequences that keep all three limits.

    ``docs`` has doc_id and text. Only documents longer than a sequence are cut.
    Returns one row per piece: doc_id, piece, start (ids of the document before it),
    length, ids_crc32, position, sequence_id and offset; pieces lie gapless from offset 0.

    ``position`` gives each row's place in the training order, from 0 on without gaps. The
    order is then cut into ``phases`` of equally many documents, each packed by itself, and
    sequences are numbered phase by phase. Without it there is one phase and position is null.

    Null text counts as empty, so every row has at least its end id. Repeated rows
    and null ids are packed like others. Other columns are not read. An empty table
    gives no rows.
    """
    rows = docs.select("doc_id", "text", (F.lit(None) if position is None else position).alias("position"))
    pieces = stored(token_pieces(rows, vocabulary, limits.tokens), "pieces")
    total = (pieces.agg(F.max("position")).first()[0] or 0) + 1
    phase = F.coalesce(F.floor(F.col("position") * phases / total), F.lit(0))
    pieces = pieces.withColumn("kind", phase * (limits.tokens + 1) + F.col("length"))
    counts: dict[int, dict[int, int]] = {}
    for row in pieces.groupBy("kind").count().collect():
        number, length = divmod(row.kind, limits.tokens + 1)
        counts.setdefault(number, {})[length] = row["count"]
    plans, opened = [np.empty((0, 6), np.int64)], 0
    for number in sorted(counts):
        steps = plan_packing(counts[number], limits, rule)
        steps[:, 0] += number * (limits.tokens + 1)
        steps[:, 3] += opened
        opened = int((steps[:, 3] - (-steps[:, 2] // steps[:, 4])).max())
        plans.append(steps)
    ranked = running_total(pieces.withColumn("_one", F.lit(1).cast("long")), "kind",
                           ["doc_id", "piece", "position"], "_one", "rank").drop("_one")
    return place_pieces(ranked, np.concatenate(plans))
