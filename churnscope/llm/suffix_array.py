"""Suffix arrays by prefix doubling, and common prefixes in text order, in numpy.

Suffixes sorted by their first ``k`` characters have ranks.  The ranks of a suffix and of the one
``k`` further on order it by ``2 k`` characters.  A rank pair and the suffix's place fit
into one 64-bit number for texts of up to two million characters, so that each doubling is one plain sort.
"""

from __future__ import annotations

import numpy as np


def ranked(keys: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Places in the order of their ``keys`` (uint64, below ``2**bits``), and each place's rank from 0.

    Equal keys have equal ranks and keep their order.
    """
    size = len(keys)
    room = size.bit_length()
    if bits + room <= 64:
        packed = (keys << np.uint64(room)) | np.arange(size, dtype=np.uint64)
        packed.sort()
        order = (packed & np.uint64((1 << room) - 1)).astype(np.int64)
        packed >>= np.uint64(room)
    else:
        order = np.argsort(keys, kind="stable")
        packed = keys[order]
    rank = np.empty(size, np.uint64)
    steps = np.zeros(size, np.uint64)
    np.cumsum(packed[1:] != packed[:-1], out=steps[1:])
    rank[order] = steps
    return order, rank


def prefix_order(text: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Suffix starts ordered by the first ``size`` characters, and the rank of each suffix.

    Suffixes have equal ranks if these characters are equal.  ``text`` holds whole numbers from 0; it
    counts as followed by zeros.
    """
    count = len(text)
    letter = max(1, int(text.max()).bit_length())
    done = min(size, count, max(1, (64 - count.bit_length()) // letter))
    keys = np.zeros(count, np.uint64)
    for k in range(done):
        keys <<= np.uint64(letter)
        keys[:count - k] |= text[k:].astype(np.uint64)
    order, rank = ranked(keys, done * letter)
    while done < size:
        most = int(rank[order[-1]])
        if most == count - 1:
            break
        step = min(done, size - done)
        bits = (most + 1).bit_length()
        keys = rank << np.uint64(bits)
        keys[:max(0, count - step)] |= rank[step:] + np.uint64(1)
        order, rank = ranked(keys, 2 * bits)
        done += step
    return order, rank


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Suffix starts in order.  ``text`` holds whole numbers and ends with its only 0."""
    return prefix_order(text, len(text))[0]


def common_prefixes(text: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Length that each suffix shares with the one before it in ``order``, by text position.

    Where a suffix and its neighbour follow equal characters, the length is that of the position
    before less one.  Only the others are compared.
    """
    before = np.full(len(text), -1)
    before[order[1:]] = order[:-1]
    places = np.arange(len(text))
    fresh = (places == 0) | (before <= 0)
    fresh[1:] |= text[places[1:] - 1] != text[before[1:] - 1]
    first = np.flatnonzero(fresh)
    length = np.zeros(len(first), np.int64)
    open_ = np.flatnonzero(before[first] >= 0)
    at = 0
    while len(open_):
        open_ = open_[text[first[open_] + at] == text[before[first[open_]] + at]]
        at += 1
        length[open_] = at
    owner = np.cumsum(fresh) - 1
    return length[owner] - (places - first[owner])
