"""64-bit hashes of the words and word windows of many texts at once, inside Arrow batches.

A word is a maximal run of bytes that are neither a space nor one of tab, line feed, vertical tab,
form feed and carriage return. Everything works on the UTF-8 buffer of an Arrow string column, so no
Python object is made per text or word. Equal words get equal hashes in every task and on every run.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

WHITE_SPACE = (0x20, *range(0x09, 0x0E))
#: Every ASCII character but letters and digits.
PUNCTUATION = tuple(b for b in range(128) if not chr(b).isalnum())
_STEP = np.uint64(0x9E3779B97F4A7C15)  # odd, so it has an inverse modulo 2**64
_INVERSE = np.uint64(pow(int(_STEP), -1, 1 << 64))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _byte_values(lower: bool, separators: tuple[int, ...]) -> np.ndarray:
    values = mix(np.arange(1, 257, dtype=np.uint64) * _STEP)
    if lower:
        values[ord("A"):ord("Z") + 1] = values[ord("a"):ord("z") + 1]
    values[list(separators)] = 0
    return values


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    if n:
        out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


def text_chunks(column: pa.Array, most_bytes: int = 1 << 21) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a string column into runs of whole texts of about ``most_bytes`` (a longer text comes
    alone): (index of the first text, the bytes, the offsets of the texts in them). Null texts are
    empty."""
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", dtype=np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + most_bytes, side="right")) - 1
        last = min(max(last, first + 1), len(column))
        yield first, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


def word_starts(data: np.ndarray, offsets: np.ndarray, separators: tuple[int, ...] = WHITE_SPACE) -> tuple[np.ndarray, np.ndarray]:
    """(byte position at which each word begins, number of words before each text's end offset)."""
    inside = np.ones(256, dtype=bool)
    inside[list(separators)] = False
    inside = inside[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    text_starts = offsets[:-1][offsets[:-1] < len(data)]
    begins[text_starts] = inside[text_starts]
    starts = np.flatnonzero(begins)
    return starts, np.searchsorted(starts, offsets)


def hash_words(data: np.ndarray, offsets: np.ndarray, lower: bool = False,
               separators: tuple[int, ...] = WHITE_SPACE, longest: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """(hash of every word in order, index of the first word of each text and the total). With
    ``longest``, only so many first bytes of a word count."""
    starts, firsts = word_starts(data, offsets, separators)
    return hash_segments(data, starts, lower, separators, longest), firsts


def hash_segments(data: np.ndarray, starts: np.ndarray, lower: bool = False, separators: tuple[int, ...] = WHITE_SPACE,
                  longest: int | None = None) -> np.ndarray:
    """Hash of the bytes from each start to the next; separators at the end do not count."""
    if not len(starts):
        return np.zeros(0, dtype=np.uint64)
    lengths = np.diff(starts, append=len(data))
    place = np.arange(starts[0], len(data)) - np.repeat(starts, lengths)
    values = _byte_values(lower, separators)[data[starts[0]:]]
    if longest is not None:
        values[place >= longest] = 0
    values *= _powers(_STEP, int(lengths.max()))[place]
    return mix(np.add.reduceat(values, starts - starts[0]))


def hash_windows(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of the ``size`` consecutive words that begin at each position where so many are left.
    Windows over the border of two texts are included; callers leave them out."""
    if len(words) < size:
        return np.zeros(0, dtype=np.uint64)
    if size <= 8:
        out = np.zeros(len(words) - size + 1, dtype=np.uint64)
        for k in range(size):
            out = out * _STEP + words[k:k + len(out)]
        return mix(out)
    sums = np.concatenate([np.zeros(1, dtype=np.uint64), np.cumsum(words * _powers(_INVERSE, len(words)), dtype=np.uint64)])
    out = (sums[size:] - sums[:-size]) * _powers(_STEP, len(words))[size - 1:]
    return mix(out)
