"""Suffix arrays by induced sorting, on numpy arrays.

Suffixes are classified as larger (L) or smaller (S) than their successor.  The
leftmost S-type suffixes of each run are sorted first, by recursion on their
substrings; one pass over the buckets of first characters then induces the
order of the L-type suffixes, and one pass back that of the S-type ones.
"""

from __future__ import annotations

import numpy as np


def ascending_within(groups: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A stable order by group, and each ordered element's rank in its group."""
    order = np.argsort(groups, kind="stable")
    own = groups[order]
    first = np.flatnonzero(np.concatenate([[True], own[1:] != own[:-1]]))
    sizes = np.diff(np.append(first, len(own)))
    return order, np.arange(len(own)) - np.repeat(first, sizes)


def induce(array: np.ndarray, text: np.ndarray, wanted: np.ndarray, heads: np.ndarray) -> None:
    """Walk ``array`` from the front and put each wanted predecessor at the head of its bucket.

    A stretch is handled at once as long as nothing lands inside it; the walk
    goes on where the first suffix landed.  ``heads`` is changed.
    """
    low, step = 0, 4096
    while low < len(array):
        high = min(low + step, len(array))
        at = np.flatnonzero(array[low:high] > 0)
        before = array[low:high][at] - 1
        use = wanted[before]
        at, before = at[use], before[use]
        if len(at):
            order, rank = ascending_within(text[before])
            buckets = text[before[order]]
            target = heads[buckets] + rank
            landed = target.min()
            if landed < high:
                use = at[order] + low < landed
                order, buckets, target, high = order[use], buckets[use], target[use], landed
                step = max(256, 2 * (high - low))
            else:
                step *= 2
            array[target] = before[order]
            heads[buckets] = target + 1  # of a bucket's targets the last one counts
        else:
            step *= 2
        low = high


def sort_from(text: np.ndarray, smaller: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The order of all suffixes, induced from the given order ``starts`` of leftmost S-type ones."""
    size = len(text)
    array = np.full(size, -1, dtype=np.int32)
    backward = starts[::-1]
    order, rank = ascending_within(text[backward])
    array[ends[text[backward[order]]] - 1 - rank] = backward[order]
    heads = np.concatenate([[0], ends[:-1]])
    induce(array, text, ~smaller, heads)
    # The S-type suffixes are placed anew, but for the last one, which follows from none.
    array[1:][smaller[array[1:]]] = -1
    induce(array[::-1], text, smaller, size - ends)
    return array


def suffix_array(text: np.ndarray) -> np.ndarray:
    """The starts of all suffixes of ``text`` in ascending order.

    ``text`` holds small non-negative integers and must end with a value that is
    smaller than all others.
    """
    size = len(text)
    text = text.astype(np.min_scalar_type(text.max()))
    if size < 3:
        return np.arange(size)[::-1].copy()
    # S-type: smaller than the next character, or equal to an S-type one.
    change = np.flatnonzero(text[1:] != text[:-1])
    rising = np.append(text[change] < text[change + 1], True)
    smaller = np.repeat(rising, np.diff(np.concatenate([[0], change + 1, [size]])))
    starts = np.flatnonzero(smaller[1:] & ~smaller[:-1]) + 1
    ends = np.cumsum(np.bincount(text))

    names = name_substrings(text, starts)
    order = np.argsort(names, kind="stable") if names.max() + 1 == len(starts) else suffix_array(names)
    return sort_from(text, smaller, starts[order], ends)


def name_substrings(text: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Ranks of the substrings from each start to the next one, equal ones alike.

    As many characters as fit are packed into one integer; only substrings that
    are still tied and not at their end are compared further.  Past its end a
    substring counts as larger: where another one goes on, that is L-type.
    """
    past_end = int(text.max()) + 1
    bits = past_end.bit_length()
    at_once = 62 // bits
    length = np.diff(starts, append=starts[-1]) + 1
    names = np.zeros(len(starts), dtype=np.int64)
    tied = np.arange(len(starts))
    for offset in range(0, int(length.max()), at_once):
        packed = np.zeros(len(tied), dtype=np.int64)
        for at in range(offset, offset + at_once):
            inside = at < length[tied]
            packed = packed << bits | np.where(inside, text[np.where(inside, starts[tied] + at, 0)], past_end)
        order = np.lexsort((packed, names[tied]))
        own, packed = names[tied][order], packed[order]
        new_own = np.concatenate([[True], own[1:] != own[:-1]])
        new = new_own | np.concatenate([[True], packed[1:] != packed[:-1]])
        # A name is the number of substrings below, so refined names stay between their neighbours.
        place = np.arange(len(tied))
        names[tied[order]] = own + np.maximum.accumulate(np.where(new, place, 0)) - np.maximum.accumulate(np.where(new_own, place, 0))
        # Go on with groups of equal substrings of which at least one has characters left.
        tied = tied[order]
        first = np.flatnonzero(new)
        sizes = np.diff(first, append=len(tied))
        goes_on = (sizes > 1) & np.logical_or.reduceat(length[tied] > offset + at_once, first)
        tied = tied[np.repeat(goes_on, sizes)]
        if not len(tied):
            break
    return np.unique(names, return_inverse=True)[1]


def permuted_common_prefixes(text: np.ndarray, array: np.ndarray, limit: int) -> np.ndarray:
    """For each suffix, in text order, the characters it shares with the one before it in ``array``.

    A suffix after which both continue one that shared n characters shares n - 1;
    only the others are compared, up to ``limit`` characters.
    """
    size = len(text)
    previous = np.full(size, -1)
    previous[array[1:]] = array[:-1]
    carried = np.zeros(size, dtype=bool)
    inner = previous[1:] > 0
    carried[1:] = inner & (text[:-1] == text[np.maximum(previous[1:] - 1, 0)]) & (np.arange(size - 1) % limit != limit - 1)
    shared = np.zeros(size, dtype=np.int64)
    alive = np.flatnonzero(~carried & (previous >= 0))
    for offset in range(2 * limit):
        alive = alive[np.maximum(alive, previous[alive]) + offset < size]
        alive = alive[text[alive + offset] == text[previous[alive] + offset]]
        if not len(alive):
            break
        shared[alive] += 1
    source = np.maximum.accumulate(np.where(carried, 0, np.arange(size)))
    return np.maximum(shared[source] - (np.arange(size) - source), 0)
