"""Words of many texts at once, as 64-bit hashes with byte positions, inside Spark tasks.

A word is a run of bytes that are not delimiters.  Delimiters are ASCII, so the bytes of a
UTF-8 text can be cut without decoding it.  Texts are handled in slices of about 256 KiB,
which bounds a task's memory whatever the Arrow batch size.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 18
_POSITIONS = 1 << 16


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    x = x.astype(np.uint64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def seeds(name: int, n: int) -> np.ndarray:
    """``n`` fixed odd 64-bit numbers for the purpose ``name``, the same on every machine."""
    return mix(np.arange(1, n + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(name)) | np.uint64(1)


_BYTE = seeds(11, 256)
_PLACE = seeds(12, _POSITIONS)


def byte_class(delimiters: bytes) -> np.ndarray:
    """For each byte value, whether it belongs to a word."""
    table = np.ones(256, dtype=bool)
    table[list(delimiters)] = False
    return table


#: Words between ASCII white space.
SPACED = byte_class(bytes([*range(0x09, 0x0E), 0x20]))
#: Words of ASCII digits and letters and of all characters beyond ASCII.
ALNUM = byte_class(bytes([*range(0x00, 0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)]))
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 0x20


@dataclass
class Words:
    """Words of a slice of texts; text ``i`` has the words ``first[i]`` to ``first[i + 1]``.

    ``data`` holds the bytes of all texts, text ``i`` from ``byte_at[i]`` on.
    """

    data: np.ndarray
    byte_at: np.ndarray
    first: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hashes: np.ndarray

    def text_of(self) -> np.ndarray:
        """For each word, the index of its text."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts, and where each text begins and the last one ends; nulls are empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[at[0]:at[-1]], at - at[0]


def slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of about ``limit`` bytes; a longer text is a range of its own.

    Afterwards Arrow hands back what it no longer uses: Python workers outlive their tasks.
    """
    if not len(texts):
        return
    _, at = text_bytes(texts)
    begin = 0
    while begin < len(texts):
        stop = max(begin + 1, int(np.searchsorted(at, at[begin] + limit, side="right")) - 1)
        yield begin, min(stop, len(texts))
        begin = stop
    pa.default_memory_pool().release_unused()


def split_words(texts: pa.Array, table: np.ndarray = SPACED, lower: bool = False) -> Words:
    """Cut texts into words; nulls have none.  ``lower`` folds A-Z only."""
    data, at = text_bytes(texts)
    if lower:
        data = _LOWER[data]
    inside = table[data]
    joined = np.zeros(len(data), dtype=bool)  # this byte continues the word of the byte before it
    joined[1:] = inside[1:] & inside[:-1]
    joined[at[at < len(data)]] = False  # a word ends with its text
    last = inside.copy()
    last[:-1] &= ~joined[1:]
    start, end = np.flatnonzero(inside & ~joined), np.flatnonzero(last) + 1
    if not len(start):
        none = np.zeros(0, np.int64)
        return Words(data, at, np.zeros(len(texts) + 1, np.int64), none, none, np.zeros(0, np.uint64))
    lead = np.concatenate([[0], start])
    place = np.arange(len(data)) - np.repeat(lead, np.diff(np.append(lead, len(data))))
    parts = _BYTE[data] * _PLACE[place & (_POSITIONS - 1)]
    parts[~inside] = 0
    hashes = mix(np.add.reduceat(parts, start) + (end - start).astype(np.uint64))
    return Words(data, at, np.searchsorted(start, at), start, end, hashes)


def sequence_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash of each run of ``n`` consecutive words, by the run's first word.

    Runs of 1, 2, 4... words are hashed from halves and joined as the binary digits of ``n`` say.
    """
    if len(hashes) < n:
        return np.zeros(0, np.uint64)
    done, covered, piece, width = None, 0, hashes, 1
    while n:
        if n & 1:
            done = piece if done is None else mix(
                done[:len(piece) - covered] * np.uint64(0x9E3779B97F4A7C15) + piece[covered:])
            covered += width
        n >>= 1
        if n:
            piece = mix(piece[:-width] * np.uint64(0xD6E8FEB86659FD93) + piece[width:])
            width *= 2
    return done
