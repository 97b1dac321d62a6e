"""Suffix arrays by induced sorting, and permuted common prefixes, on numpy arrays.

Suffixes are classed as smaller or larger than their successor. The leftmost
smaller ones (LMS) are put in order first; every other suffix then follows
from them in two sweeps over the buckets of first symbols. The LMS suffixes get
their order from the string of their names, which is sorted the same way.

Bytes have few buckets, so each is induced as a whole by a few array
operations. Names have many small ones; there suffixes are induced one by one.
"""

from __future__ import annotations

import numpy as np

#: Up to so many symbols a bucket is induced as a whole.
MOST_WHOLE_BUCKETS = 512


def _smaller(text: np.ndarray) -> np.ndarray:
    """Whether each suffix is smaller than the next; runs take the class of their end."""
    n = len(text)
    changes = np.flatnonzero(text[:-1] != text[1:])
    out = np.ones(n, bool)
    out[:-1] = (text[changes] < text[changes + 1])[np.searchsorted(changes, np.arange(n - 1))]
    return out


def _deal(suffixes: np.ndarray, text: np.ndarray, buckets: list[list[np.ndarray]]) -> None:
    """Append suffixes to the buckets of their first symbols, keeping their order."""
    if len(suffixes):
        first = text[suffixes]
        order = np.argsort(first, kind="stable")
        first, suffixes = first[order], suffixes[order]
        cuts = np.flatnonzero(first[1:] != first[:-1]) + 1
        for symbol, part in zip(first[np.r_[0, cuts]].tolist(), np.split(suffixes, cuts), strict=True):
            buckets[symbol].append(part)


def _bucket(parts: list[np.ndarray], text: np.ndarray, symbol: int) -> np.ndarray:
    """The bucket's dealt suffixes and those they induce in the same bucket."""
    wave = np.concatenate(parts) if parts else np.empty(0, np.int64)
    waves = [wave]
    while len(wave):
        wave = wave[wave > 0] - 1
        wave = wave[text[wave] == symbol]
        waves.append(wave)
    return np.concatenate(waves)


def _induce(text: np.ndarray, smaller: np.ndarray, lms: np.ndarray, symbols: int) -> np.ndarray:
    """All suffixes in order, given the LMS suffixes in order."""
    seeds: list[list[np.ndarray]] = [[] for _ in range(symbols)]
    _deal(lms, text, seeds)
    dealt: list[list[np.ndarray]] = [[] for _ in range(symbols)]
    large = []
    for c in range(symbols):
        own = _bucket(dealt[c], text, c)
        large.append(own)
        before = np.concatenate([own, *seeds[c]])
        before = before[before > 0] - 1
        _deal(before[~smaller[before] & (text[before] > c)], text, dealt)
    dealt = [[] for _ in range(symbols)]
    dealt[0].append(np.array([len(text) - 1]))
    out: list[np.ndarray] = []
    for c in reversed(range(symbols)):
        own = _bucket(dealt[c], text, c)
        out += [own, large[c][::-1]]
        before = np.concatenate(out[-2:])
        before = before[before > 0] - 1
        _deal(before[smaller[before] & (text[before] < c)], text, dealt)
    return np.concatenate(out)[::-1]


def _induce_singly(text: np.ndarray, smaller: np.ndarray, lms: np.ndarray, symbols: int) -> np.ndarray:
    """As _induce, for many small buckets."""
    text = text.astype(np.int64)
    ends = np.cumsum(np.bincount(text, minlength=symbols))
    free, out = ends.tolist(), [0] * len(text)
    for c, s in zip(text[lms[::-1]].tolist(), lms[::-1].tolist(), strict=True):
        free[c] -= 1
        out[free[c]] = s
    # Bucket of the suffix one place before, or -1 if this sweep leaves it out. Places not yet filled hold 0, which has none.
    before = np.r_[-1, np.where(smaller, -1, text)[:-1]].tolist()
    free = np.r_[0, ends[:-1]].tolist()
    for s in out:
        c = before[s]
        if c >= 0:
            out[free[c]] = s - 1
            free[c] += 1
    before = np.r_[-1, np.where(smaller, text, -1)[:-1]].tolist()
    free = ends.tolist()
    free[0], out[0] = 0, len(text) - 1
    for s in reversed(out):
        c = before[s]
        if c >= 0:
            free[c] -= 1
            out[free[c]] = s - 1
    return np.array(out)


def _same_substrings(text: np.ndarray, a: np.ndarray, b: np.ndarray, length: np.ndarray) -> np.ndarray:
    """Whether text[a:a+length] equals text[b:b+length], for many pairs."""
    same, left = np.ones(len(a), bool), np.flatnonzero(length > 0)
    step = 0
    while len(left):
        equal = text[a[left] + step] == text[b[left] + step]
        same[left[~equal]] = False
        step += 1
        left = left[equal]
        left = left[length[left] > step]
    return same


def _sorted_suffixes(text: np.ndarray) -> np.ndarray:
    """All suffixes in order. The text ends with its only 0."""
    count = int(text.max()) + 1
    induce = _induce if count <= MOST_WHOLE_BUCKETS else _induce_singly
    smaller = _smaller(text)
    lms = np.flatnonzero(smaller[1:] & ~smaller[:-1]) + 1
    if len(lms) > 1:
        is_lms = np.zeros(len(text), bool)
        is_lms[lms] = True
        order = induce(text, smaller, lms, count)
        order = order[is_lms[order]]
        length = np.zeros(len(text), np.int64)
        length[lms[:-1]] = np.diff(lms) + 1
        a, b = order[:-1], order[1:]
        same = length[a] == length[b]
        same[same] = _same_substrings(text, a[same], b[same], length[a[same]])
        name = np.zeros(len(text), np.int64)
        name[order] = np.r_[0, np.cumsum(~same)]
        lms = lms[_sorted_suffixes(name[lms])] if same.any() else order
    return induce(text, smaller, lms, count)


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in order. Symbols are small whole numbers from 1."""
    return _sorted_suffixes(np.r_[symbols, 0].astype(np.uint16))[1:]


def common_prefixes(symbols: np.ndarray, order: np.ndarray) -> np.ndarray:
    """For each position, the length of the prefix its suffix shares with the suffix before it in order.

    In text order such a length falls by at most one per step. It is counted
    symbol by symbol only where the symbols to the left differ; everywhere else
    it is the left neighbour's length less one.
    """
    n = len(symbols)
    before = np.full(n, -1)
    before[order[1:]] = order[:-1]
    at = np.arange(n)
    counted = (before <= 0) | (at == 0)
    counted[~counted] = symbols[at[~counted] - 1] != symbols[before[~counted] - 1]
    left = at[counted & (before >= 0)]
    length = np.zeros(n, np.int64)
    step = 0
    while len(left):
        left = left[np.maximum(left, before[left]) + step < n]
        left = left[symbols[left + step] == symbols[before[left] + step]]
        step += 1
        length[left] = step
    source = np.maximum.accumulate(np.where(counted, at, 0))
    return length[source] - (at - source)
