"""Which strings of a given length a text holds more than once, by way of its Burrows-Wheeler transform."""

from __future__ import annotations

import numpy as np

# Stands behind every text.
END = 0


def sorted_suffixes(data: np.ndarray, length: int) -> np.ndarray:
    """Starts of all suffixes of END-terminated texts, sorted by at least their first ``length`` bytes.

    Ranks by eight bytes are doubled to ranks by sixteen and so on; only suffixes
    that are still tied are sorted again.
    """
    size = len(data)
    head = np.zeros(size, np.uint64)
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    for i in range(8):
        head = (head << np.uint64(8)) | padded[i:i + size]
    order = np.argsort(head)
    ordered = head[order]
    starts = np.concatenate([[True], ordered[1:] != ordered[:-1]])
    # A suffix's rank is the place where its group of ties begins.
    place = np.arange(size)
    rank = np.empty(size + 1, np.int64)
    rank[order] = np.maximum.accumulate(np.where(starts, place, 0))
    rank[size] = -1
    known, tied = 8, place
    while known < length and len(tied):
        alone = starts[tied] & np.concatenate([starts, [True]])[tied + 1]
        tied = tied[~alone]
        suffix = order[tied]
        group, after = rank[suffix], rank[np.minimum(suffix + known, size)]
        new = np.argsort(group * (size + 1) + after + 1)
        order[tied] = suffix[new]
        group, after = group[new], after[new]
        first = np.ones(len(tied), bool)
        first[1:] = (group[1:] != group[:-1]) | (after[1:] != after[:-1])
        starts[tied] = first
        rank[order[tied]] = np.maximum.accumulate(np.where(first, tied, 0))
        known *= 2
    return order


def repeated_starts(data: np.ndarray, length: int) -> np.ndarray:
    """Whether the ``length`` bytes from each place on also start at another one.

    ``data`` holds texts of bytes above 0, each with an END behind it.
    Sorted suffixes are one interval at first and split where neighbours differ. Two
    neighbours that begin with the same byte share ``depth + 1`` bytes if what follows it
    shares ``depth``; the transform's last column leads there. So intervals for longer
    and longer common prefixes come out of those before them, and the search ends at
    ``length``. Suffixes that are still in an interval with others are repeated. Of those
    shorter than ``length`` up to their END the answer has no meaning.
    """
    order = sorted_suffixes(data, length)
    last = data[order - 1]
    # The k-th suffix that begins with a byte goes on as the k-th one that follows this byte.
    follows = np.argsort(last, kind="stable")
    split = np.ones(len(data) + 1, bool)
    first = last[follows]
    split[1:-1] = first[1:] != first[:-1]
    together = np.flatnonzero(~split)
    left, right = follows[together - 1], follows[together]
    interval = np.cumsum(split[:-1], dtype=np.int32)
    apart = interval[left] != interval[right]
    # The borders in (left, right] that are not split yet, by their places in ``together``.
    begin, end = left - interval[left] + 1, right - interval[right] + 1
    for _ in range(length - 1):
        if not apart.any():
            break
        split[together[apart]] = True
        count = np.concatenate([[0], np.cumsum(apart)])
        kept = ~apart
        together, begin, end = together[kept], begin[kept], end[kept]
        before, after = count[begin], count[end]
        apart, begin, end = before != after, begin - before, end - after
    repeated = np.zeros(len(data), bool)
    repeated[order] = ~(split[:-1] & split[1:])
    return repeated
