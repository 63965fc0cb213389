"""Suffix arrays of byte strings by induced sorting.

Suffixes are L-type or S-type: larger or smaller than the one after them. The
S-type suffixes that follow an L-type one are the leftmost-smaller ones. Once
these are in order, one pass over the buckets from the smallest byte up puts
all L-type suffixes in place, and one pass down all S-type ones. Each bucket is
handled by a few numpy calls.
"""

from __future__ import annotations

import numpy as np

from evflow.llm.texts import byte_table, run_hashes

U64 = np.uint64


def smaller_than_next(text: np.ndarray) -> np.ndarray:
    """Whether each suffix is S-type. The end of the text is the smallest."""
    step = np.sign(np.diff(text.astype(np.int16), append=-1))
    # An equal next byte passes on the type of the next step that isn't equal.
    place = np.where(step != 0, np.arange(len(text)), len(text))
    return step[np.minimum.accumulate(place[::-1])[::-1]] > 0


def _deal(queues: list[list[np.ndarray]], text: np.ndarray, entries: np.ndarray) -> None:
    """Append entries to the bucket of their byte, keeping their order."""
    if len(entries):
        bytes_ = text[entries]
        order = np.argsort(bytes_, kind="stable")
        values, starts = np.unique(bytes_[order], return_index=True)
        for value, part in zip(values.tolist(), np.split(entries[order], starts[1:])):
            queues[value].append(part)


def _settle(queues, text, byte, wanted):
    """Empty one bucket: its entries in order. Predecessors of the wanted
    type go to their buckets, or behind the others in this one."""
    settled, turn = [], queues[byte]
    while turn:
        entries = np.concatenate(turn)
        settled.append(entries)
        before = entries[entries > 0] - 1
        before = before[wanted[before]]
        here = text[before] == byte
        _deal(queues, text, before[~here])
        turn = [before[here]] if here.any() else []
    return np.concatenate(settled) if settled else np.zeros(0, np.int64)


def induce(text: np.ndarray, s_type: np.ndarray, leftmost: np.ndarray) -> np.ndarray:
    """Order of all suffixes, given the leftmost-smaller ones in order."""
    l_type = ~s_type
    first: list[list[np.ndarray]] = [[] for _ in range(256)]
    _deal(first, text, leftmost)
    up: list[list[np.ndarray]] = [[] for _ in range(256)]
    _deal(up, text, np.array([len(text) - 1]))
    larger = []
    for byte in range(256):
        larger.append(_settle(up, text, byte, l_type))
        for part in first[byte]:
            _deal(up, text, part - 1)
    down: list[list[np.ndarray]] = [[] for _ in range(256)]
    smaller = [None] * 256
    for byte in range(255, -1, -1):
        smaller[byte] = _settle(down, text, byte, s_type)[::-1]
        before = larger[byte][::-1]
        before = before[before > 0] - 1
        _deal(down, text, before[s_type[before]])
    return np.concatenate([x for pair in zip(larger, smaller) for x in pair])


def _ranks(names: np.ndarray, width: int, enough: int) -> np.ndarray:
    """Rank of each suffix of a string of names that stand for ``width``
    substrings each; recursion doubles the width until all names differ."""
    if width >= enough or names.max() == len(names) - 1:
        return names
    after = np.concatenate([names[width:] + 1, np.zeros(min(width, len(names)), names.dtype)])
    _, wider = np.unique(names * (len(names) + 1) + after, return_inverse=True)
    return _ranks(wider, 2 * width, enough)


def suffix_array(text: np.ndarray, depth: int | None = None) -> np.ndarray:
    """Start of every suffix in sorted order.

    With ``depth``, suffixes that agree in that many bytes may come in any
    order, which bounds the recursion.
    """
    if not len(text):
        return np.zeros(0, np.int64)
    s_type = smaller_than_next(text)
    leftmost = np.flatnonzero(s_type[1:] & ~s_type[:-1]) + 1
    if len(leftmost) > 1:
        order = induce(text, s_type, leftmost)
        is_leftmost = np.zeros(len(text), bool)
        is_leftmost[leftmost] = True
        order = order[is_leftmost[order]]
        # A substring reaches up to the first byte of the next one.
        index = np.searchsorted(leftmost, order)
        hashes = run_hashes(text, leftmost, byte_table())[index]
        following = np.append(text[leftmost[1:]].astype(np.int64), -1)[index]
        new = np.concatenate([[False], (hashes[1:] != hashes[:-1]) | (following[1:] != following[:-1])])
        names = np.empty(len(leftmost), np.int64)
        names[index] = np.cumsum(new)
        # Substrings are at least two bytes long.
        names = _ranks(names, 1, len(leftmost) if depth is None else depth // 2 + 2)
        leftmost = leftmost[np.argsort(names, kind="stable")]
    return induce(text, s_type, leftmost)


def common_prefixes(text: np.ndarray, order: np.ndarray, most: int) -> np.ndarray:
    """For each position, the bytes (``most`` at most) that its suffix shares
    with the one before it in sorted order: the permuted common prefixes."""
    n = len(text)
    before = np.full(n, n, np.int64)
    before[order[1:]] = order[:-1]
    padded = np.concatenate([text, np.zeros(most + 16, np.uint8)])
    eight = np.zeros(n + most + 8, U64)
    for k in range(8):
        eight |= padded[k:k + len(eight)].astype(U64) << U64(8 * k)
    shared, at = np.zeros(n, np.int64), np.flatnonzero(before < n)
    for done in range(0, most, 8):
        differ = eight[at + done] ^ eight[before[at] + done]
        for k in range(8):
            shared[at] += (differ & U64((1 << 8 * (k + 1)) - 1)) == 0
        at = at[differ == 0]
    return np.minimum(np.minimum(shared, most), n - np.maximum(np.arange(n), before) if n else shared)
