"""Words, word shingles and their 64-bit hashes.

A word is a run of characters other than space and the controls 9 to 13, with
A-Z lower-cased.  Both rules touch ASCII only, so they work on UTF-8 bytes.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import xxhash

_GOLDEN = np.uint64(0x9E3779B97F4A7C15)


class HashCache(dict):
    """Word hashes by word; starts anew when full, so that memory stays bounded."""

    LIMIT = 400_000

    def __missing__(self, word: bytes) -> int:
        if len(self) >= self.LIMIT:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


_CACHE = HashCache()


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value (a bijection)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def word_list(text: str | None) -> list[bytes]:
    return text.encode("utf-8", "replace").lower().split() if text else []


def word_hashes(text: str | None) -> np.ndarray:
    words = word_list(text)
    return np.fromiter(map(_CACHE.__getitem__, words), dtype=np.uint64, count=len(words))


def shingle_set(text: str | None, width: int = 5) -> np.ndarray:
    """Sorted distinct hashes of all ``width``-word shingles.

    A text of fewer words has its whole word sequence as its one shingle; a
    text without words has none.
    """
    hashes = word_hashes(text)
    if not len(hashes):
        return hashes
    width = min(width, len(hashes))
    count = len(hashes) - width + 1
    total = np.full(count, np.uint64(width))
    for k in range(width):
        total = (total ^ (total >> np.uint64(29))) * _GOLDEN + hashes[k:k + count]
    return np.unique(mix(total))


_BYTES = mix(np.arange(1, 257, dtype=np.uint64))
_BYTES[[32, *range(9, 14)]] = 0
_PLACES = mix(np.arange(1001, 1001 + (1 << 16), dtype=np.uint64))
#: About a million characters, up to the end of a word.
_PART = re.compile(r"[\s\S]{1,1000000}[^\x20\x09-\x0D]*")


def text_parts(text: str) -> Iterator[list[bytes]]:
    """The words of a text, lower-cased in any script, about a million characters at a time."""
    for part in _PART.finditer(text):
        yield part[0].lower().encode("utf-8", "replace").split()


def line_word_hashes(text: str) -> tuple[np.ndarray, np.ndarray]:
    """A hash and the line number (from 0) of each word of a text, lower-cased in any script.

    A word's hash is the sum of its bytes' codes, each times a factor for its place.
    That needs no look-up of words, so large vocabularies cost no more than small ones.
    """
    hashes, lines, line = [np.empty(0, np.uint64)], [np.empty(0, np.int64)], 0
    for part in _PART.finditer(text):
        data = np.frombuffer(part[0].lower().encode("utf-8", "replace"), np.uint8)
        codes = _BYTES[data]
        inside = codes != 0
        starts = np.flatnonzero(inside & ~np.concatenate(([False], inside[:-1])))
        breaks = np.flatnonzero(data == 10)
        if len(starts):
            place = np.arange(starts[0], len(data)) - np.repeat(starts, np.diff(starts, append=len(data)))
            codes = codes[starts[0]:] * _PLACES[place % len(_PLACES)]
            hashes.append(mix(np.add.reduceat(codes, starts - starts[0])))
            lines.append(np.searchsorted(breaks, starts) + line)
        line += len(breaks)
    return np.concatenate(hashes), np.concatenate(lines)
