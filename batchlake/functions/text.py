"""Text column expressions: ids, templates, landing paths and batch id checks."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters a batch id may hold, so that it can name a directory safely.
_SAFE_CHARACTERS = "[A-Za-z0-9._-]+"
# For Spark's matching; a plain $ would let a line break follow.
SAFE_BATCH_ID = rf"\A{_SAFE_CHARACTERS}\z"
_SAFE = re.compile(_SAFE_CHARACTERS)

_SPACE = r"\p{IsWhite_Space}"

# Landing path of one feed; the manifest keeps the placeholder literally.
RAW_PATH_PLACEHOLDER = "{batch_id}"


def sequence_id(prefix: Column | str, ordinal: Column | str, width: int) -> Column:
    """``<prefix>-<ordinal>`` with the ordinal zero-padded to at least ``width`` digits.

    Longer ordinals keep all their digits (``lpad`` would cut them).
    """
    prefix_col = F.lit(prefix) if isinstance(prefix, str) else prefix
    ordinal_col = F.col(ordinal) if isinstance(ordinal, str) else ordinal
    return F.format_string(f"%s-%0{width}d", prefix_col, ordinal_col.cast("bigint"))


def template_column(*parts: Column | str) -> Column:
    """Concatenate literal text and columns; null if any column part is null."""
    return F.concat(*[F.lit(p) if isinstance(p, str) else p for p in parts])


def raw_path_pattern(source: Column, entity: Column) -> Column:
    """The stored landing path pattern, with ``{batch_id}`` kept literally."""
    return F.concat(F.lit("Files/raw/"), source, F.lit("/"), entity,
                    F.lit("/batch_id=" + RAW_PATH_PLACEHOLDER))


def resolve_raw_path(pattern: Column, batch_id: str) -> Column:
    """The landing path of one batch: the pattern with its placeholder replaced."""
    require_safe_batch_id(batch_id)
    return F.replace(pattern, F.lit(RAW_PATH_PLACEHOLDER), F.lit(batch_id))


def strip_text(col: Column) -> Column:
    """Remove leading and trailing white space (spaces, tabs, line breaks)."""
    return F.regexp_replace(col, r"^\s+|\s+$", "")


def trim_space(col: Column) -> Column:
    """Remove leading and trailing white space of any script (no-break spaces, for one)."""
    return F.regexp_replace(col, rf"\A{_SPACE}+|{_SPACE}+\z", "")


def tidy(col: Column) -> Column:
    """``trim_space``, with every inner run of white space made one blank."""
    return trim_space(F.regexp_replace(col, f"{_SPACE}+", " "))


def batch_id_verdict(sent: Column) -> Column:
    """'blank', 'rejected', 'stripped' or 'ok' for a batch id as sent."""
    clean = strip_text(sent)
    return (
        F.when(sent.isNull() | (clean == ""), F.lit("blank"))
        .when(~clean.rlike(SAFE_BATCH_ID), F.lit("rejected"))
        .when(clean != sent, F.lit("stripped"))
        .otherwise(F.lit("ok"))
    )


def is_valid_batch_id(clean: Column) -> Column:
    """True when a stripped batch id is non-blank and uses only safe characters."""
    return clean.isNotNull() & clean.rlike(SAFE_BATCH_ID)


def require_safe_batch_id(batch_id: str) -> str:
    """Return ``batch_id`` if it can name a directory, else raise ``ValueError``."""
    if batch_id is None or not _SAFE.fullmatch(batch_id):
        raise ValueError(f"batch id {batch_id!r} must match {_SAFE_CHARACTERS}")
    return batch_id


def duplicate_hint(ordinal: Column, every: int = 25, width: int = 4) -> Column:
    """``cross-source-NNNN`` on positive multiples of ``every``, else null.

    Equal ordinals give equal tags whatever the source, which is what makes the
    tag a cross-source duplicate hint.
    """
    n = ordinal.cast("bigint")
    return F.when((n > 0) & (n % every == 0), sequence_id("cross-source", n, width))


def in_batch(batch_col: Column, batch_id: str) -> Column:
    """True for rows whose batch id, stripped of surrounding white space, is ``batch_id``.

    The containment test comes first: it is implied by the equality and, unlike
    it, reaches the scan, so a feed stored by batch id prunes to that batch.
    """
    return batch_col.contains(batch_id) & (strip_text(batch_col) == F.lit(batch_id))
