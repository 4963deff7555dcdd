"""Suffix arrays by induced sorting, and permuted common prefixes, in numpy.

A text is a numpy array of 16-bit unsigned numbers in which 0 ends each string and comes
last. Ends count as different from each other, in the order of their places, so no
comparison runs on into the next string.
"""

from __future__ import annotations

import numpy as np


def _fours(text: np.ndarray) -> np.ndarray:
    """Each character and the three after it as one number, the first in the highest bits."""
    padded = np.append(text, np.zeros(3, np.uint16)).astype(np.uint64)
    twos = padded[:-1] << np.uint64(16) | padded[1:]
    return twos[:-2] << np.uint64(32) | twos[2:]


class _Buckets:
    """Suffixes by first character: those larger than the next suffix first, then the smaller ones."""

    def __init__(self, text: np.ndarray):
        self.text = text
        larger = np.append(text[:-1] > text[1:], False)
        differs = np.append(text[:-1] != text[1:], True)
        runs = np.flatnonzero(differs)             # a run of one character is all of one class
        self.smaller = ~np.repeat(larger[runs], np.diff(runs, prepend=-1)) | (text == 0)
        self.ends = np.cumsum(np.bincount(text))
        self.leftmost = np.flatnonzero(self.smaller & np.append(True, ~self.smaller[:-1]) | (text == 0))

    def _spread(self, suffixes: np.ndarray, order: np.ndarray, free: np.ndarray, smaller: bool) -> None:
        """Put the left neighbours of sorted ``suffixes`` at the free ends of their buckets."""
        left = suffixes[suffixes > 0] - 1
        left = left[(self.smaller[left] == smaller) & (self.text[left] > 0)]
        if not len(left):
            return
        first = self.text[left]
        by = np.argsort(first, kind="stable")
        left, first = left[by], first[by]
        starts = np.flatnonzero(np.append(True, first[1:] != first[:-1]))
        counts = np.diff(starts, append=len(first))
        within = np.arange(len(first)) - np.repeat(starts, counts)
        if smaller:
            order[free[first] - 1 - within] = left
            free[first[starts]] -= counts
        else:
            order[free[first] + within] = left
            free[first[starts]] += counts

    def induce(self, leftmost: np.ndarray) -> np.ndarray:
        """All suffixes in order, from the leftmost smaller ones in order."""
        begins = np.append(0, self.ends[:-1])
        order = np.full(len(self.text), -1, np.int32)
        by = np.argsort(self.text[leftmost], kind="stable")
        known, at = leftmost[by], np.searchsorted(self.text[leftmost][by], np.arange(len(begins) + 1))
        heads = begins.copy()
        for c in range(len(begins)):
            done = begins[c]
            while done < heads[c]:                 # a run of c fills its own bucket step by step
                new, done = order[done:heads[c]], heads[c]
                self._spread(new, order, heads, smaller=False)
            self._spread(known[at[c]: at[c + 1]], order, heads, smaller=False)
        tails = self.ends.copy()
        for c in range(len(begins) - 1, 0, -1):
            done = self.ends[c]
            while done > tails[c]:
                new, done = order[tails[c]:done][::-1], tails[c]
                self._spread(new, order, tails, smaller=True)
            self._spread(order[begins[c]:heads[c]][::-1], order, tails, smaller=True)
        order[:at[1]] = known[:at[1]]
        return order

    def names(self, order: np.ndarray) -> np.ndarray:
        """Rank of the substring from each leftmost smaller suffix to the next; each end has its own."""
        place = np.zeros(len(self.text), np.int32)
        place[self.leftmost] = np.arange(1, len(self.leftmost) + 1)
        ranked = place[order]
        ranked = ranked[ranked > 0] - 1
        lengths = np.diff(self.leftmost, append=len(self.text)) + 1
        a, b, lengths = self.leftmost[ranked[:-1]], self.leftmost[ranked[1:]], lengths[ranked]
        new = (lengths[:-1] != lengths[1:]) | (self.text[b] == 0)
        fours, same, step = _fours(self.text), np.flatnonzero(~new), 0
        while len(same):
            left = lengths[same] - step
            beyond = (16 * np.maximum(4 - left, 0)).astype(np.uint64)
            differ = (fours[a[same] + step] ^ fours[b[same] + step]) >> beyond != 0
            new[same[differ]] = True
            same, step = same[~differ & (left > 4)], step + 4
        names = np.empty(len(ranked), np.int64)
        names[ranked] = np.cumsum(np.append(0, new))
        return names


def _ranked(names: np.ndarray) -> np.ndarray:
    """Places of ``names`` sorted by the sequence that starts there.

    Names of one substring give names of two in a row, these names of four, and so on
    until all differ.
    """
    width = 1
    while names.max() < len(names) - 1:
        pairs = names * (len(names) + 1)
        pairs[:-width] += names[width:] + 1
        order = np.argsort(pairs)
        ranks = pairs[order]
        names = np.empty(len(names), np.int64)
        names[order] = np.cumsum(np.append(0, ranks[1:] != ranks[:-1]))
        width *= 2
    return np.argsort(names)


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Starts of all suffixes of ``text`` in order."""
    buckets = _Buckets(text)
    names = buckets.names(buckets.induce(buckets.leftmost))
    return buckets.induce(buckets.leftmost[_ranked(names)])


def common_prefixes(text: np.ndarray, order: np.ndarray) -> np.ndarray:
    """For each place, how many characters its suffix shares with the one before it in ``order``.

    Where both suffixes follow equal characters, the value is one less than that of the
    place before. Only the others are compared character by character.
    """
    before = np.empty(len(text), np.int64)
    before[order[1:]] = order[:-1]
    before[order[0]] = order[0]
    places = np.arange(len(text))
    left = text[places - 1]
    compared = (left == 0) | (left != text[before - 1]) | (before == 0) | (places == order[0])
    compared[0] = True
    common = np.zeros(len(text), np.int64)
    fours, active, step = _fours(text), np.flatnonzero(compared & (places != order[0])), 0
    while len(active):
        mine = fours[active + step]
        differ = mine ^ fours[before[active] + step]
        alike = np.zeros(len(active), np.int64)
        for high in (48, 32, 16, 0):               # characters in common before an end
            alike += (differ >> np.uint64(high) == 0) & (alike == 3 - high // 16) & (
                mine >> np.uint64(high) & np.uint64(0xFFFF) != 0)
        common[active] += alike
        active, step = active[alike == 4], step + 4
    last = np.maximum.accumulate(np.where(compared, places, 0))
    return common[last] - (places - last)
