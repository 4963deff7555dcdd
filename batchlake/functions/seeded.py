"""Repeatable random draws keyed by record.

``rand(seed)`` depends on how rows fall into partitions, so every draw here is a
keyed hash instead: ``h`` is the first 32 bits of the MD5 of
``seed|field|key``, an integer in ``[0, 2**32)``, and ``pick(n)`` is
``h * n div 2**32``, a uniform integer in ``[0, n)``. The same seed, field and
key give the same value under any partitioning, and different fields give
independent draws. The arithmetic is plain SQL, so another engine can repeat it
(DuckDB: ``('0x' || substr(md5(k), 1, 8))::BIGINT``).
"""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_32 = 1 << 32


def record_key(*cols: Column | str) -> Column:
    """The text key of a record: its key columns joined by '|'."""
    return F.concat_ws("|", *[F.col(c) if isinstance(c, str) else c for c in cols])


def draw(key: Column, seed: int, field: str) -> Column:
    """The keyed hash ``h`` in ``[0, 2**32)`` as a bigint."""
    text = F.concat_ws("|", F.lit(str(int(seed))), F.lit(field), key)
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")


def pick(key: Column, seed: int, field: str, n: int) -> Column:
    """A uniform integer in ``[0, n)``: ``h * n div 2**32``; ``n`` must be at most ``2**31``."""
    if not 0 < n <= (1 << 31):
        raise ValueError("pick needs 0 < n <= 2**31")
    return F.shiftright(draw(key, seed, field) * F.lit(n), 32)


def seeded_choice(key: Column, values: Sequence[str], seed: int, field: str) -> Column:
    """A uniform pick from ``values``."""
    idx = pick(key, seed, field, len(values))
    return F.element_at(F.array(*[F.lit(v) for v in values]), (idx + 1).cast("int"))


def seeded_weighted_choice(
    key: Column, weights: Sequence[tuple[str, float]], seed: int, field: str
) -> Column:
    """A pick from ``weights`` (value, weight) with the given probabilities."""
    total = float(sum(w for _, w in weights))
    h = draw(key, seed, field)
    expr = None
    cumulative = 0.0
    for value, weight in weights[:-1]:
        cumulative += weight / total
        threshold = int(round(cumulative * TWO_32))
        expr = (F.when(h < threshold, F.lit(value)) if expr is None
                else expr.when(h < threshold, F.lit(value)))
    last = F.lit(weights[-1][0])
    return last if expr is None else expr.otherwise(last)


def inject_nulls(value: Column, key: Column, rate: float, seed: int, field: str) -> Column:
    """``value``, blanked to null for a share ``rate`` of keys."""
    threshold = int(math.floor(rate * TWO_32))
    return F.when(draw(key, seed, f"{field}:null") >= threshold, value)


def seeded_offset(key: Column, seed: int, field: str, lo: int, hi: int) -> Column:
    """A uniform whole number in ``[lo, hi]``, inclusive."""
    return (F.lit(lo) + pick(key, seed, field, hi - lo + 1)).cast("int")


def seeded_date_window(
    key: Column,
    anchor: dt.date,
    seed: int,
    start_days: tuple[int, int] = (0, 120),
    length_days: tuple[int, int] = (7, 45),
) -> tuple[Column, Column]:
    """(published, closing) as ``yyyy-MM-dd`` text.

    Published is the anchor plus a uniform whole number of days in
    ``start_days``; closing is published plus a uniform number in ``length_days``.
    """
    published = F.date_add(F.lit(anchor), seeded_offset(key, seed, "published_offset", *start_days))
    closing = F.date_add(published, seeded_offset(key, seed, "closing_offset", *length_days))
    return F.date_format(published, "yyyy-MM-dd"), F.date_format(closing, "yyyy-MM-dd")


def seeded_amount(key: Column, seed: int, lo: float, hi: float, field: str = "amount") -> Column:
    """A uniform amount of whole cents in ``[lo, hi]``, as a double."""
    lo_cents, hi_cents = int(round(lo * 100)), int(round(hi * 100))
    cents = F.lit(lo_cents) + pick(key, seed, field, hi_cents - lo_cents + 1)
    return cents.cast("double") / F.lit(100.0)
