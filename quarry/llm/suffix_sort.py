"""Deep-shallow sorting of byte strings of one length."""

from __future__ import annotations

import numpy as np

SHALLOW_WORDS = 4  # of eight bytes, sorted by multikey quicksort before tries take over


def _trie_order(keys: list[int], bits: int) -> list[int]:
    """Order of distinct numbers of ``bits`` bits by way of a blind trie.

    Inner nodes are [bit, zero side, one side] and know only which bit tells
    their sides apart.  A key first walks down blindly; comparing it with the
    leaf it meets gives the first differing bit, and so the place to branch.
    """
    root: int | list = 0
    for i in range(1, len(keys)):
        key, node = keys[i], root
        while isinstance(node, list):
            node = node[1 + (key >> (bits - 1 - node[0]) & 1)]
        at = bits - (key ^ keys[node]).bit_length()
        side = key >> (bits - 1 - at) & 1
        parent, node = None, root
        while isinstance(node, list) and node[0] < at:
            parent, node = node, node[1 + (key >> (bits - 1 - node[0]) & 1)]
        branch = [at, node, i] if side else [at, i, node]
        if parent is None:
            root = branch
        else:
            parent[1 + (key >> (bits - 1 - parent[0]) & 1)] = branch
    order, open_nodes = [], [root]
    while open_nodes:
        node = open_nodes.pop()
        if isinstance(node, list):
            open_nodes += [node[2], node[1]]
        else:
            order.append(node)
    return order


def _multikey_quicksort(group: np.ndarray, words: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Sort rows of numbers within their groups by their first ``depth`` numbers.

    Every part that isn't in order yet is split in three by one of its own
    numbers: smaller ones, equal ones and larger ones.  Only the equal part
    moves on to the next number.  All parts are split at the same time.
    Returns the order and, for each place in it, whether a new part starts.
    """
    order = np.argsort(group, kind="stable")
    new = np.r_[True, np.diff(group[order]) != 0][:len(group)]
    seen = np.zeros(len(group), dtype=np.int64)  # numbers known to be equal within the part
    while True:
        starts = np.flatnonzero(new)
        sizes = np.diff(np.r_[starts, len(new)])
        unsorted = (sizes > 1) & (seen[starts] < depth)
        if not unsorted.any():
            return order, new
        starts, sizes = starts[unsorted], sizes[unsorted]
        part = np.repeat(np.arange(len(starts)), sizes)
        at = np.arange(len(part)) + np.repeat(starts - np.r_[0, np.cumsum(sizes)[:-1]], sizes)
        value = words[order[at], seen[at]]
        pivot = words[order[starts + sizes // 2], seen[starts]][part]
        third = 3 * part + (value >= pivot) + (value > pivot)
        again = np.argsort(third, kind="stable")
        order[at], third = order[at][again], third[again]
        seen[at] += third % 3 == 1
        new[at] = np.r_[True, third[1:] != third[:-1]]


def deep_shallow_sort(group: np.ndarray, strings: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort rows of bytes within their groups.

    ``strings`` has one row of bytes per string, a multiple of eight long.
    Multikey quicksort orders them by their first ``SHALLOW_WORDS`` words of
    eight bytes; what is still equal then is ordered by blind tries.  Returns
    the order and, for each place in it, the length of the prefix shared with
    the string before (-1 for another group).
    """
    n, width = strings.shape
    words = np.ascontiguousarray(strings).view(">u8").astype(np.uint64)
    order, new = _multikey_quicksort(group, words, min(SHALLOW_WORDS, words.shape[1]))
    starts = np.flatnonzero(new)
    stops = np.r_[starts[1:], n]
    for start, stop in zip(starts[stops - starts > 1], stops[stops - starts > 1]):
        rows = order[start:stop]
        rest = strings[rows, 8 * SHALLOW_WORDS:]
        by_key: dict[bytes, list[int]] = {}
        for row, data in zip(rows.tolist(), map(bytes, rest)):
            by_key.setdefault(data, []).append(row)
        keys = list(by_key)
        if len(keys) > 1:
            found = _trie_order([int.from_bytes(k, "big") for k in keys], 8 * rest.shape[1])
            order[start:stop] = [row for i in found for row in by_key[keys[i]]]
    shared = np.full(n, -1)
    if n > 1:
        differs = strings[order[1:]] != strings[order[:-1]]
        length = np.where(differs.any(axis=1), differs.argmax(axis=1), width)
        shared[1:] = np.where(group[order[1:]] == group[order[:-1]], length, -1)
    return order, shared
