"""Suffix arrays by induced sorting, as array operations over one symbol at a time."""

from __future__ import annotations

import numpy as np


def _smaller_than_next(text: np.ndarray) -> np.ndarray:
    """Whether each suffix sorts before the suffix behind it; the last one does."""
    step = np.sign(np.diff(text.astype(np.int32)))
    # A run of equal symbols takes the answer of the first change behind it.
    change = np.where(step != 0, np.arange(len(step)), len(step))
    behind = np.minimum.accumulate(change[::-1])[::-1]
    return np.append(np.append(step, 1)[behind] > 0, True)


def _induce(text: np.ndarray, small: np.ndarray, lowest: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Sort all suffixes from the order of the leftmost smaller ones.

    A suffix that is larger than the next one follows from it when buckets are
    read upwards, a smaller one when they are read downwards.  All suffixes of
    a bucket are taken at once; those that lead to the same symbol again are
    added in waves.
    """
    ends = np.cumsum(sizes)
    order = np.full(len(text), -1, np.int64)
    symbols = text[lowest]
    seeds = lowest[np.argsort(symbols, kind="stable")]
    seed_ends = np.cumsum(np.bincount(symbols, minlength=len(sizes)))
    filled = ends - sizes
    used = np.flatnonzero(sizes)

    def spread(found: np.ndarray, at: np.ndarray, upwards: bool) -> None:
        """Append suffixes to the buckets of their symbols, from the front or from the back."""
        symbol = text[found]
        by = np.argsort(symbol, kind="stable")
        found, symbol = found[by], symbol[by]
        counts = np.bincount(symbol, minlength=len(sizes))
        serial = np.arange(len(found)) - (np.cumsum(counts) - counts)[symbol]
        order[at[symbol] + serial if upwards else at[symbol] - 1 - serial] = found
        at += counts if upwards else -counts

    for c in used:
        begin = done = ends[c] - sizes[c]
        while done < filled[c]:
            wave = order[done : filled[c]]
            done = filled[c]
            before = wave[wave > 0] - 1
            before = before[~small[before] & (text[before] == c)]
            order[done : done + len(before)] = before
            filled[c] += len(before)
        own = seeds[seed_ends[c - 1] if c else 0 : seed_ends[c]]
        before = np.concatenate([order[begin:done], own])
        before = before[before > 0] - 1
        before = before[~small[before] & (text[before] > c)]
        if len(before):
            spread(before, filled, True)

    larger_ends, filled = filled, ends.copy()
    for c in used[::-1]:
        done = ends[c]
        while done > filled[c]:
            wave = order[filled[c] : done][::-1]
            done = filled[c]
            before = wave[wave > 0] - 1
            before = before[small[before] & (text[before] == c)]
            order[done - len(before) : done] = before[::-1]
            filled[c] -= len(before)
        begin = ends[c] - sizes[c]
        # Larger suffixes lie in front of the smaller ones and may start a wave of their own.
        own = order[begin : larger_ends[c]][::-1]
        before = np.concatenate([order[done : ends[c]][::-1], own])
        before = before[before > 0] - 1
        before = before[small[before] & (text[before] < c)]
        if len(before):
            spread(before, filled, False)
    order[0] = len(text) - 1
    return order


def _words(text: np.ndarray, at: np.ndarray, width: int = 8) -> np.ndarray:
    """``width`` symbols from each position on; positions behind the end give the last symbol."""
    return text[np.minimum(at[:, None] + np.arange(width), len(text) - 1)]


def _names(text: np.ndarray, ordered: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Equal names for equal substrings that are neighbours in sorted order."""
    a, b, n = ordered[:-1], ordered[1:], lengths[1:]
    same = lengths[:-1] == n
    rest, done = np.flatnonzero(same), 0
    while len(rest):
        inside = done + np.arange(8) < n[rest, None]
        equal = ((_words(text, a[rest] + done) == _words(text, b[rest] + done)) | ~inside).all(axis=1)
        same[rest[~equal]] = False
        done += 8
        rest = rest[equal & (n[rest] > done)]
    return np.concatenate([[0], np.cumsum(~same)])


def _rank(names: np.ndarray, depth: int) -> np.ndarray:
    """Order of the suffixes of the reduced text: pairs of names get names, until all differ.

    Every name stands for at least one symbol, so ``depth`` names decide any
    difference within as many symbols; deeper ties are left as they are.
    """
    reach = 1
    while names.max() + 1 < len(names) and reach < depth:
        follow = np.append(names[reach:] + 1, np.zeros(min(reach, len(names)), np.int64))[: len(names)]
        names = np.unique(names * (len(names) + 1) + follow, return_inverse=True)[1]
        reach *= 2
    return np.argsort(names, kind="stable")


def suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Starts of all suffixes of ``text`` in the order of their first ``depth`` symbols.

    ``text`` holds small non-negative integers and ends with its only 0.
    """
    sizes = np.bincount(text)
    small = _smaller_than_next(text)
    lowest = np.flatnonzero(small[1:] & ~small[:-1]) + 1
    if len(lowest) > 1:
        first = _induce(text, small, lowest, sizes)
        marked = np.zeros(len(text), bool)
        marked[lowest] = True
        ordered = first[marked[first]]
        length = np.zeros(len(text), np.int64)
        length[lowest] = np.append(np.diff(lowest) + 1, 1)
        name = np.zeros(len(text), np.int64)
        name[ordered] = _names(text, ordered, length[ordered])
        lowest = lowest[_rank(name[lowest], depth)]
    return _induce(text, small, lowest, sizes)


def permuted_common_prefixes(text: np.ndarray, order: np.ndarray, limit: int) -> np.ndarray:
    """For each suffix in the text's order, the symbols it shares with its forerunner in ``order``.

    Counts stop at ``limit``; positions that ``order`` leaves out have 0.
    """
    forerunner = np.full(len(text), -1, np.int64)
    forerunner[order[1:]] = order[:-1]
    shared = np.zeros(len(text), np.int64)
    rest = np.flatnonzero(forerunner >= 0)
    for done in range(0, limit, 8):
        if not len(rest):
            break
        differ = _words(text, rest + done) != _words(text, forerunner[rest] + done)
        some = differ.any(axis=1)
        shared[rest] = done + np.where(some, differ.argmax(axis=1), 8)
        rest = rest[~some]
    return np.minimum(shared, limit)
