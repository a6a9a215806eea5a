"""Suffix arrays by induced sorting, in whole-array steps.

Suffixes are ordered by their first `depth` symbols, which is all that finding
repeats of that length needs; equal ones stand together in any order.
"""

from __future__ import annotations

import numpy as np


def rising_suffixes(text: np.ndarray) -> np.ndarray:
    """Whether each suffix is smaller than the one after it; the last one, a unique smallest symbol, counts as such."""
    step = np.append(np.sign(np.diff(text.astype(np.int32))), 1)
    changes = np.where(step != 0, np.arange(len(text)), len(text))
    return step[np.minimum.accumulate(changes[::-1])[::-1]] > 0


def _spread(positions: np.ndarray, symbols: np.ndarray, buckets: list[list[np.ndarray]]) -> None:
    """Appends positions to the buckets of their symbols, in order."""
    if not len(positions):
        return
    order = symbols.argsort(kind="stable")
    positions, symbols = positions[order], symbols[order]
    starts = [0, *((symbols[1:] != symbols[:-1]).nonzero()[0] + 1).tolist()]
    for symbol, start, end in zip(symbols[starts].tolist(), starts, [*starts[1:], len(symbols)], strict=True):
        buckets[symbol].append(positions[start:end])


def induce(text: np.ndarray, rising: np.ndarray, leftmost: np.ndarray, n_symbols: int) -> np.ndarray:
    """All suffixes in order, from the leftmost rising ones in order.

    One pass up the buckets of first symbols places the falling suffixes, each
    from the suffix behind it; one pass down places the rising ones.
    """
    def place_before(source: np.ndarray, kind: np.ndarray, buckets: list[list[np.ndarray]]) -> None:
        before = source[source > 0] - 1
        before = before[kind[before]]
        _spread(before, text[before], buckets)

    def place_from_own(own: list[np.ndarray], kind: np.ndarray, buckets: list[list[np.ndarray]]) -> None:
        """Takes all that a bucket holds at once, then what that added to it, until nothing is added."""
        done = 0
        while done < len(own):
            waiting, done = own[done:], len(own)
            place_before(np.concatenate(waiting), kind, buckets)

    nothing = np.zeros(0, np.int64)
    given: list[list[np.ndarray]] = [[] for _ in range(n_symbols)]
    _spread(leftmost, text[leftmost], given)
    falling: list[list[np.ndarray]] = [[] for _ in range(n_symbols)]
    is_falling = ~rising
    for symbol in range(n_symbols):
        place_from_own(falling[symbol], is_falling, falling)
        for source in given[symbol]:
            place_before(source, is_falling, falling)
    up: list[list[np.ndarray]] = [[] for _ in range(n_symbols)]  # each bucket from its end
    found: list[np.ndarray] = []
    for symbol in range(n_symbols - 1, -1, -1):
        place_from_own(up[symbol], rising, up)
        low = np.concatenate(falling[symbol])[::-1] if falling[symbol] else nothing
        place_before(low, rising, up)
        found += [*up[symbol], low]
    return np.append(np.concatenate(found), len(text) - 1)[::-1]  # the end itself follows no suffix


def _sorted_by_pairs(names: np.ndarray, reach: int, depth: int) -> np.ndarray:
    """Order of the suffixes of `names`, naming pairs of neighbours until all differ or `reach` symbols cover `depth`."""
    if reach >= depth or len(names) < 2 or names.max() == len(names) - 1:
        return np.argsort(names, kind="stable")
    step = reach // 2
    following = np.append(names[step:] + 1, np.zeros(min(step, len(names)), np.int64))
    return _sorted_by_pairs(np.unique(names * (len(names) + 1) + following, return_inverse=True)[1], 2 * reach, depth)


def suffix_array(text: np.ndarray, n_symbols: int, depth: int) -> np.ndarray:
    """Suffixes of `text`, whose last symbol is 0 and occurs nowhere else, by their first `depth` symbols."""
    rising = rising_suffixes(text)
    leftmost = np.flatnonzero(rising & np.append(False, ~rising[:-1]))
    if len(leftmost) > 1:
        order = induce(text, rising, leftmost, n_symbols)
        is_leftmost = np.zeros(len(text), bool)
        is_leftmost[leftmost] = True
        order = order[is_leftmost[order]]
        # Substrings from one leftmost rising suffix to the next get names in their order, equal ones the same.
        length = np.zeros(len(text), np.int64)
        length[leftmost] = np.append(np.diff(leftmost), 0) + 1
        a, b = order[:-1], order[1:]
        same = length[a] == length[b]
        active, offset = np.flatnonzero(same), 0
        while len(active):
            equal = text[a[active] + offset] == text[b[active] + offset]
            same[active[~equal]] = False
            offset += 1
            active = active[equal & (length[a[active]] > offset)]
        names = np.zeros(len(text), np.int64)
        names[order] = np.append(0, np.cumsum(~same))
        leftmost = leftmost[_sorted_by_pairs(names[leftmost], 2, depth)]
    return induce(text, rising, leftmost, n_symbols)


def shares_prefix(text: np.ndarray, order: np.ndarray, length: int) -> np.ndarray:
    """For each position in text order, whether its suffix has `length` symbols in common with the one before it in `order`.

    `order` may leave out suffixes; those it has must be at least `length` long.
    """
    previous = np.full(len(text), -1, np.int64)
    previous[order[1:]] = order[:-1]
    positions = np.flatnonzero(previous >= 0)
    previous = previous[positions]
    packed = text.astype(np.uint64)
    for width in (1, 2):  # four symbols of 16 bits in one number
        packed = np.append(packed[:-width] << np.uint64(16 * width) | packed[width:], np.zeros(width, np.uint64))
    for offset in [*range(0, length - 4, 4), length - 4]:
        equal = packed[positions + offset] == packed[previous + offset]
        positions, previous = positions[equal], previous[equal]
    shared = np.zeros(len(text), bool)
    shared[positions] = True
    return shared
