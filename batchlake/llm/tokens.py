"""Token ids of whole texts from a vocabulary file of the ``tokenizers`` library."""

from __future__ import annotations

import os
from array import array

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_STOP = np.isin(np.arange(256), [ord("."), ord(",")])
_ALNUM = np.array([chr(c).isalnum() and c < 128 for c in range(256)])
# White space outside ASCII, as the last three bytes of its UTF-8.
_WIDE_SPACES = np.array([int.from_bytes(chr(c).encode()[-3:]) for c in
                         (0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000)])
_LONG = 64


def text_encoder(vocabulary: str) -> TextEncoder:
    """The encoder of this Python process, which keeps its words from one task to the next.

    It hangs on the class, because a class that is sent to executors with each job stays the
    same there, unlike functions and variables of this module.
    """
    kept = vars(TextEncoder).get("kept")
    if kept is None or kept.vocabulary != vocabulary:
        TextEncoder.kept = kept = TextEncoder(vocabulary)
    return kept


def word_starts(data: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """Where texts, joined in ``data``, can be cut without changing their token ids.

    No token goes on from a word into white space, from an ASCII letter or digit into . or ,
    or from a single line feed into a word.
    """
    start = np.zeros(len(data) + 1, bool)
    if len(data) > 1:
        space = _SPACE[data]
        start[1:-1] = space[1:] & ~space[:-1] | _STOP[data[1:]] & _ALNUM[data[:-1]]
        wide = np.flatnonzero(start[1:-1] & (data[:-1] > 127)) + 1
        before = [np.where(wide >= k, data[wide - k], 0).astype(np.int64) for k in (3, 2, 1)]
        tail = before[1] << 8 | before[2]
        start[wide[np.isin(before[0] << 16 | tail, _WIDE_SPACES) | np.isin(tail, _WIDE_SPACES)]] = False
        feeds = np.flatnonzero(data[1:-1] == 10) + 1
        feeds = feeds[~space[feeds - 1] & (data[feeds - 1] < 128) & ~space[feeds + 1] & (data[feeds + 1] < 128)]
        start[feeds + 1] = True
    start[begins] = True
    return np.flatnonzero(start[:-1])


class TextEncoder(dict):
    """Ids of texts as little-endian 32-bit integers, encoding each word only once.

    Gives the same ids as encoding the whole text at once. Maps a word, with the white space
    before it, to its ids. About ``limit`` words are kept; those not met for longest go first.
    """

    def __init__(self, vocabulary: str, limit: int = 500_000):
        super().__init__()
        self.vocabulary, self.limit = vocabulary, limit
        self.older: dict[bytes, bytes] = {}
        # A task has one core; the library's threads would cost time and memory of its neighbours.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(vocabulary)

    def _encode(self, words: list[bytes]) -> list[bytes]:
        ids = []
        for start in range(0, len(words), 5000):  # what the library returns is large
            found = self.tokenizer.encode_batch_fast(
                [w.decode() for w in words[start: start + 5000]], add_special_tokens=False)
            ids += [array("I", x.ids).tobytes() for x in found]
        return ids

    def ids(self, texts: pa.Array | list[str | None]) -> list[bytes]:
        if not isinstance(texts, pa.Array):
            texts = pa.array(texts, pa.string())
        texts = texts.fill_null("")
        offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset: texts.offset + len(texts) + 1]
        data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0]: offsets[-1]]
        offsets = offsets - offsets[0]
        starts = word_starts(data, offsets)
        words = pa.Array.from_buffers(pa.binary(), len(starts), [
            None, pa.py_buffer(np.append(starts, len(data)).astype(np.int32)), pa.py_buffer(data)])
        words = words.dictionary_encode()

        if len(self) > self.limit // 2:
            self.older = self.copy()
            self.clear()
        different = words.dictionary.to_numpy(zero_copy_only=False).tolist()  # much faster than to_pylist
        found = list(map(self.get, different))
        for k in [k for k, ids in enumerate(found) if ids is None]:
            ids = self.older.pop(different[k], None)
            if ids is not None:
                found[k] = self[different[k]] = ids
        new = [k for k, ids in enumerate(found) if ids is None]
        for k, ids in zip(new, self._encode([different[k] for k in new]), strict=True):
            found[k] = ids
            if len(different[k]) <= _LONG:
                self[different[k]] = ids

        sizes = np.fromiter(map(len, found), np.int64, len(found)) // 4
        begins, which = np.cumsum(sizes) - sizes, words.indices.to_numpy()
        ends = np.append(0, np.cumsum(sizes[which]))
        places = np.arange(ends[-1]) + np.repeat(begins[which] - ends[:-1], sizes[which])
        ids = np.frombuffer(b"".join(found), "<u4")[places]
        cuts = ends[np.searchsorted(starts, offsets)].tolist()
        return [ids[a:b].tobytes() for a, b in zip(cuts, cuts[1:])]
