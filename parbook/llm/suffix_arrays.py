"""Suffix arrays in numpy: Larsson-Sadakane refinement and Kasai's common prefixes."""

from __future__ import annotations

import numpy as np


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Starts of all suffixes in sorted order.

    Suffixes are sorted by as many symbols as fit one number. Groups that still look alike
    are then split by the rank of what follows, at a distance that doubles; a suffix alone in
    its group is not touched again. Symbols are integers from 0 up, and every text in them
    must end in a symbol that occurs once.
    """
    keys, distance = symbols.astype(np.int64), 1
    bits = int(symbols.max(initial=1)).bit_length()
    while 2 * distance * bits < 64:
        ahead = keys[distance:].copy()
        keys <<= bits * distance
        keys[: len(ahead)] |= ahead
        distance *= 2
    order = np.argsort(keys)
    keys = keys[order]
    rank = np.empty(len(order), np.int64)
    rows = np.arange(len(order))
    while len(rows):
        fresh = np.concatenate([[True], keys[1:] != keys[:-1]])
        rank[order[rows]] = np.maximum.accumulate(np.where(fresh, rows, 0))
        rows = rows[~(fresh & np.append(fresh[1:], True))]
        places = order[rows]
        keys = rank[places] * len(order) + rank[np.minimum(places + distance, len(order) - 1)]
        within = np.argsort(keys)
        order[rows], keys = places[within], keys[within]
        distance *= 2
    return order


def common_prefixes(symbols: np.ndarray, order: np.ndarray, begins: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Length of the prefix that each suffix shares with the one before it in sorted order.

    Kasai's rule, that the next suffix of a text shares at most one symbol less, is followed
    in all texts side by side. ``begins`` and ``lengths`` give the texts without their ends.
    """
    rank = np.empty(len(order), np.int64)
    rank[order] = np.arange(len(order))
    shared = np.zeros(len(order), np.int64)
    longest = np.argsort(-lengths, kind="stable")
    begins, lengths = begins[longest], lengths[longest]
    height = np.zeros(len(begins), np.int64)
    for offset in range(int(lengths[0]) if len(lengths) else 0):
        count = int(np.searchsorted(-lengths, -offset))  # texts longer than the offset
        here = begins[:count] + offset
        row = rank[here]
        before = order[row - 1]
        height = np.maximum(height[:count] - 1, 0)
        growing = np.flatnonzero(row > 0)
        while len(growing):
            same = symbols[here[growing] + height[growing]] == symbols[before[growing] + height[growing]]
            growing = growing[same]
            height[growing] += 1
        height[row == 0] = 0
        shared[row] = height
    return shared
