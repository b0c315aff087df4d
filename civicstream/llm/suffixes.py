"""Suffix arrays of bounded texts in numpy."""

from __future__ import annotations

import numpy as np

#: Longest text: three of its positions must fit into 63 bits.
MOST_BYTES = (1 << 21) - 2


def suffix_array(text: np.ndarray, most: int) -> np.ndarray:
    """Positions of ``text`` in the order of the strings that begin there, of which the first ``most`` bytes count.

    Larsson-Sadakane refinement: suffixes sorted by their first h bytes are
    sorted by the next h by way of the names that the suffixes h further on
    have. Each pass sorts only those that are still tied.
    """
    n = len(text)
    padded = np.concatenate([text, np.zeros(4, np.uint8)]).astype(np.uint64)
    keys = (padded[:n] << 24 | padded[1 : n + 1] << 16 | padded[2 : n + 2] << 8 | padded[3 : n + 3]) << 32 | np.arange(n, dtype=np.uint64)
    keys.sort()
    order, keys = (keys & 0xFFFFFFFF).astype(np.int64), keys >> 32
    name = np.zeros(n + most, np.uint64)  # past the end: smaller than any
    at, depth = np.arange(n), min(4, most)
    while True:
        changes = np.append(True, keys[1:] != keys[:-1])
        first = np.flatnonzero(changes)
        name[order[at]] = at[first[np.cumsum(changes) - 1]] + 1
        tied = ~(changes & np.append(changes[1:], True))
        at = at[tied]
        if depth == most or not len(at):
            return order
        step = min(depth, most - depth)
        start = order[at]
        keys = name[start] << 42 | name[start + step] << 21 | start.astype(np.uint64)
        keys.sort()
        order[at], keys = (keys & 0x1FFFFF).astype(np.int64), keys >> 21
        depth += step


def common_prefixes(text: np.ndarray, order: np.ndarray, most: int) -> np.ndarray:
    """How many bytes each suffix shares with the one before it in ``order``, up to ``most``.

    Compares eight bytes at a time; only pairs that are still equal go on.
    """
    n = len(text)
    padded = np.concatenate([text, np.zeros(most + 8, np.uint8)])
    eight = np.lib.stride_tricks.sliding_window_view(padded, 8).copy().view("<u8").ravel()
    shared, limit = np.zeros(n, np.int64), np.zeros(n, np.int64)
    limit[1:] = np.minimum(most, n - np.maximum(order[1:], order[:-1]))
    going, here, other = np.arange(1, n), order[1:], order[:-1]
    for depth in range(0, most, 8):
        differ = eight[here + depth] ^ eight[other + depth]
        ended = differ != 0
        lowest = differ[ended] & (~differ[ended] + np.uint64(1))  # the first bit that differs
        shared[going[ended]] = depth + (np.frexp(lowest.astype(np.float64))[1] - 1) // 8
        going, here, other = going[~ended], here[~ended], other[~ended]
    shared[going] = most
    return np.minimum(shared, limit)
