"""Fill-in-the-middle texts against a plain rewriting of whole strings."""

from __future__ import annotations

import hashlib
import re

import pytest

from batchlake.llm import text_frames

# Made-up texts with odd line ends, markers and wide characters.
TEXTS = [None, "", "\n", "\n\n\n", "one line", "é\nü\n日本語\n\nend", "a\r\nb\n", "holds <M> itself\nso\nit stays\n",
         *("".join(f"line {k} {'wörd ' * (k % 7)}\n" for k in range(n)) for n in range(1, 30)),
         "no line feed " * 500, "long\n" * 40_000 + "tail"]


def plain_rewriting(doc_id, text, percent, suffix_first):
    text = text or ""
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[k: k + 8], 16) for k in (0, 8, 16, 24)]
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= percent:
        return len(lines), "plain", None, None, text
    a, b = sorted((h[0] % (len(lines) + 1), h[1] % (len(lines) + 1)))
    prefix, middle, suffix = "".join(lines[:a]), "".join(lines[a:b]), "".join(lines[b:])
    spm = h[3] % 100 < suffix_first
    output = f"<S>{suffix}<P>{prefix}<M>{middle}" if spm else f"<P>{prefix}<S>{suffix}<M>{middle}"
    return len(lines), "spm" if spm else "psm", len(prefix), len(middle), output


@pytest.mark.parametrize(("frame_bytes", "percent", "suffix_first"), [(1 << 16, 100, 50), (5, 70, 20)])
def test_fill_in_middle(spark, frame_bytes, percent, suffix_first):
    texts = [t for t in TEXTS if frame_bytes > 5 or len(t or "") < 10_000]
    rows = [*enumerate(texts), (None, texts[5]), (3, texts[9])]
    docs = spark.createDataFrame([(k, t, 1) for k, t in rows], "doc_id long, text string, size int").repartition(3)
    frames = text_frames.store_frames(docs, frame_bytes)
    want = [(k, *plain_rewriting(k, t, percent, suffix_first)) for k, t in rows]
    got = text_frames.fill_in_middle(frames, 7, percent, suffix_first).collect()
    assert sorted(map(str, got)) == sorted(str(type(got[0])(
        doc_id=w[0], n=w[1], form=w[2], prefix_chars=w[3], middle_chars=w[4], output=w[5])) for w in want)
    assert {w[2] for w in want} == {"plain", "psm", "spm"}
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    digests = text_frames.fill_in_middle(frames, 7, percent, suffix_first, digests=True).collect()
    assert sorted((str(r.doc_id), r.output_sha256, r.restored_sha256) for r in digests) == sorted(
        (str(k), sha(w[5]), sha(t or "")) for (k, t), w in zip(rows, want, strict=True))


def test_only_the_cut_frame_is_unpacked(spark):
    class Counting:
        def __init__(self):
            self.unpacked = 0

        def decompress(self, frame):
            self.unpacked += 1
            return text_frames.zstandard.ZstdDecompressor().decompress(frame)

    docs = spark.createDataFrame([(1, "0123456\n" * 10_000)], "doc_id long, text string")
    row = text_frames.store_frames(docs, 8000).first()
    counting = Counting()
    text = text_frames.FramedText(row["size"], row.lines, row.chars, row.frames, counting)
    assert len(row.frames) == 10 and text.cut(4321) == (8 * 4321, 8 * 4321) and counting.unpacked == 1


def test_no_rows(spark):
    none = text_frames.store_frames(spark.createDataFrame([], "doc_id long, text string"))
    assert text_frames.fill_in_middle(none).count() == 0
