"""Suffix arrays of byte strings by induced sorting, with numpy doing the work bucket by bucket.

Suffixes are classified as smaller (S) or larger (L) than the one after them. The leftmost S suffixes of each run are sorted first, by the
substrings between them; one pass over the buckets upwards then puts all L suffixes in place and one pass downwards all S suffixes.
All suffixes that one bucket induces are placed together, so the cost is a few array operations per bucket.
"""

from __future__ import annotations

import numpy as np

# Positions that are compared with their neighbours at a time.
BLOCK = 1 << 18


def _induce(text: np.ndarray, lms: np.ndarray, starts: np.ndarray, ends: np.ndarray, present: np.ndarray) -> np.ndarray:
    """Suffix array induced from leftmost S suffixes given in their order (or in any order, to sort their substrings)."""
    order = np.full(len(text), -1, dtype=np.int32)
    first = text[lms]
    by_bucket = lms[np.argsort(first, kind="stable")]
    cuts = np.concatenate([[0], np.cumsum(np.bincount(first, minlength=len(starts)))])

    def place(found: np.ndarray, edge: np.ndarray, step: int) -> None:
        """Put suffixes at the free end of their buckets: upwards from the start or downwards from the end."""
        chars = text[found]
        turn = np.argsort(chars, kind="stable")
        counts = np.bincount(chars, minlength=len(starts))
        rank = np.arange(len(found)) - np.repeat(np.cumsum(counts) - counts, counts)
        order[edge[chars[turn]] + step * rank] = found[turn]
        edge += step * counts

    def before(found: np.ndarray, char: int, up: bool) -> tuple[np.ndarray, np.ndarray]:
        """Preceding suffixes that belong to buckets still to come, and those in this same bucket."""
        found = found[found > 0] - 1
        chars = text[found]
        return found[chars > char if up else chars < char], found[chars == char]

    head = starts.copy()
    for char in present:
        waves, at = [], starts[char]
        while at < head[char]:
            later, same = before(order[at:head[char]], char, True)
            waves.append(later)
            at = head[char]
            order[at:at + len(same)] = same
            head[char] += len(same)
        waves.append(before(by_bucket[cuts[char]:cuts[char + 1]], char, True)[0])
        if len(later := np.concatenate(waves)):
            place(later, head, 1)
    tail = ends - 1
    for char in present[::-1]:
        waves, at = [], ends[char] - 1
        while at > tail[char]:
            later, same = before(order[tail[char] + 1:at + 1][::-1], char, False)
            waves.append(later)
            at = tail[char]
            order[at - len(same) + 1:at + 1] = same[::-1]
            tail[char] -= len(same)
        waves.append(before(order[starts[char]:head[char]][::-1], char, False)[0])
        if len(later := np.concatenate(waves)):
            place(later, tail, -1)
    return order


def _sorted_names(names: np.ndarray, depth: int) -> np.ndarray:
    """Order of the suffixes of a string of names by their first ``depth`` names: names of pairs, of pairs of pairs, and so on."""
    rank, span = names.astype(np.int64), 1
    while True:
        order = np.argsort(rank, kind="stable")
        fresh = np.concatenate([[False], rank[order][1:] != rank[order][:-1]])
        rank = np.empty_like(rank)
        rank[order] = np.cumsum(fresh)
        if span >= depth or rank[order[-1]] == len(rank) - 1:
            return order
        after = np.zeros_like(rank)
        after[:-span] = rank[span:] + 1
        rank = rank * (len(rank) + 1) + after
        span *= 2


def suffix_array(data: np.ndarray, depth: int) -> np.ndarray:
    """Order of all suffixes of a byte array; suffixes alike in their first ``depth`` bytes may stand in any order."""
    text = np.zeros(len(data) + 1, dtype=np.uint16)  # the closing zero is smaller than every byte
    text[:-1] = data
    text[:-1] += 1
    counts = np.bincount(text, minlength=257)
    ends = np.cumsum(counts)
    starts = ends - counts
    present = np.flatnonzero(counts)

    step = np.sign(text[1:].astype(np.int32) - text[:-1])
    ahead = np.where(step != 0, np.arange(len(step)), len(step))
    ahead = np.minimum.accumulate(ahead[::-1])[::-1]
    smaller = np.append(np.append(step, -1)[ahead] > 0, True)
    lms = np.flatnonzero(smaller[1:] & ~smaller[:-1]) + 1
    del step, ahead, smaller
    if len(lms) > 1:
        order = _induce(text, lms, starts, ends, present)
        number = np.full(len(text), -1, dtype=np.int32)
        number[lms] = np.arange(len(lms))
        placed = number[order]
        placed = placed[placed >= 0]
        del order, number
        # Substrings between leftmost S suffixes are compared by length and hash.
        power = np.ones(len(text), dtype=np.uint64)
        np.multiply.accumulate(np.full(len(text) - 1, 0x9E3779B97F4A7C15, dtype=np.uint64), out=power[1:])
        sums = np.zeros(len(text) + 1, dtype=np.uint64)
        np.multiply(((np.arange(257, dtype=np.uint64) + np.uint64(977)) ** 3)[text], power, out=sums[1:])
        np.cumsum(sums, out=sums)
        stop = np.append(lms[1:] + 1, len(text))
        size = stop - lms
        value = (sums[stop] - sums[lms]) * power[len(text) - 1 - lms]
        del sums, power
        one, two = placed[1:], placed[:-1]
        names = np.empty(len(lms), dtype=np.int64)
        names[placed] = np.cumsum(np.concatenate([[0], (size[one] != size[two]) | (value[one] != value[two])]))
        lms = lms[_sorted_names(names, depth // 2 + 1)]
    return _induce(text, lms, starts, ends, present)[1:]


def repeated_windows(data: np.ndarray, length: int) -> np.ndarray:
    """Whether the string of ``length`` bytes at each position of ``data`` also starts at another position.

    Equal strings are neighbours in the suffix array, so each position is compared with those before and after it in the array. Going
    through the text in order, a common prefix shrinks by at most one byte a position: one comparison
    that covers more than ``length`` bytes settles the positions after it as well.
    """
    out = np.zeros(len(data), dtype=bool)
    count = len(data) - length + 1
    if count < 2:
        return out
    order = suffix_array(data, length)
    order = order[order < count]
    beside = np.full((2, count), -1, dtype=np.int32)
    beside[0][order[1:]] = order[:-1]
    beside[1][order[:-1]] = order[1:]
    del order
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    words = np.ndarray((len(data),), dtype="<u8", buffer=padded, strides=(1,))

    def alike(places: np.ndarray, other: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        """The places that agree with their neighbours on ``size`` bytes (a multiple of 8), and these neighbours."""
        fits = (other >= 0) & (np.maximum(places, other) + size <= len(data))
        places, other = places[fits], other[fits]
        for at in range(0, size, 8):
            same = words[places + at] == words[other + at]
            places, other = places[same], other[same]
        return places, other

    stride = 32
    for places in alike(steps := np.arange(0, count, stride), beside[0][steps], length + stride):
        out[(places[:, None] + np.arange(stride)).ravel()] = True
    for neighbours in beside:
        for at in range(0, count, BLOCK):
            unsettled = at + np.flatnonzero(~out[at:min(at + BLOCK, count)])
            for places in alike(unsettled, neighbours[unsettled], length):
                out[places] = True
    return out
