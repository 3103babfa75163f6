"""Remove passages of many words that an earlier document already has.

A passage is a window of 50 words.  Two equal windows hold the same runs of 10 words, so they have the
same *mark*: the least hash of those runs.  Marks change about every twenty words.

1. Each task counts in a count-min sketch how many documents have each mark.  The sketches are added
   up.  Collisions only raise a count, so a mark of two documents always counts two or more.
2. A second pass picks the windows whose mark counts two or more and groups exactly those, each with
   the smallest document that has it.  A task first settles what it can see itself: for each window it
   sends its own smallest document only, so a passage of very many documents stays small.

The sketch has a fixed size.  More text than it can tell apart makes it pass more windows to the exact
grouping; it never loses one.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dropline.llm.storage import stored
from dropline.llm.words import SPACED, Words, mix, sequence_hashes, slices, split_words

WINDOW, RUN = 50, 10
#: Two rows of counters, cut into blocks that are added up apart.
ROWS, CELL_BITS, BLOCK_BITS = 2, 27, 20
#: Marks and windows that a task gathers before it sends them on.
GATHER = 2_000_000


def windows(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """First words of all windows that lie in one text, and those texts."""
    text = words.text_of()
    if len(text) < width:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    at = np.flatnonzero(text[:len(text) - width + 1] == text[width - 1:])
    return at, text[at]


def marks(words: Words, at: np.ndarray, width: int, run: int) -> np.ndarray:
    """The least hash of a run in each window."""
    least, covered, most = sequence_hashes(words.hashes, run), 1, width - run + 1
    while covered < most:
        step = min(covered, most - covered)
        least = np.minimum(least[:-step], least[step:])
        covered += step
    return least[at]


def cells(mark: np.ndarray) -> list[np.ndarray]:
    """The counter of each mark in each row of the sketch."""
    return [((mark >> np.uint64(32 * row)) & np.uint64((1 << CELL_BITS) - 1)).astype(np.int64) for row in range(ROWS)]


def _count(batches: Iterator[pa.RecordBatch], width: int, run: int) -> Iterator[pa.RecordBatch]:
    """Counters to raise, by block; a counter is named twice if two or more documents of the task raise it."""
    gathered, size = [], 0
    for batch in batches:
        for a, b in slices(batch.column(1)):
            words = split_words(batch.column(1).slice(a, b - a), SPACED)
            at, text = windows(words, width)
            mark = marks(words, at, width, run)
            new = np.ones(len(mark), dtype=bool)
            new[1:] = (mark[1:] != mark[:-1]) | (text[1:] != text[:-1])
            mark, text = mark[new], text[new]
            order = np.lexsort((text, mark))
            mark, text = mark[order], text[order]
            once = np.ones(len(mark), dtype=bool)
            once[1:] = (mark[1:] != mark[:-1]) | (text[1:] != text[:-1])
            gathered.append(mark[once])
            size += int(once.sum())
        if size > GATHER:
            yield from _raised(np.concatenate(gathered))
            gathered, size = [], 0
    if size:
        yield from _raised(np.concatenate(gathered))


def _raised(mark: np.ndarray) -> Iterator[pa.RecordBatch]:
    for row, cell in enumerate(cells(mark)):
        cell, count = np.unique(cell, return_counts=True)
        cell = np.repeat(cell, np.minimum(count, 2))
        block = cell >> BLOCK_BITS
        cuts = np.flatnonzero(np.diff(block, prepend=-1, append=-1))
        inside = (cell & ((1 << BLOCK_BITS) - 1)).astype(np.uint32)
        yield pa.RecordBatch.from_arrays([pa.array((row << (CELL_BITS - BLOCK_BITS)) + block[cuts[:-1]], pa.int64()),
                                          pa.array([inside[a:b].tobytes() for a, b in zip(cuts[:-1], cuts[1:])], pa.binary())], ["block", "cells"])


def _add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each block, a bit for every counter that reached two."""
    counts: dict[int, np.ndarray] = {}
    for batch in batches:
        for block, raised in zip(batch.column(0).to_pylist(), batch.column(1)):
            count = counts.setdefault(block, np.zeros(1 << BLOCK_BITS, np.uint8))
            cell = np.frombuffer(raised.as_buffer(), np.uint32)
            np.add.at(count, cell, 1)
            count[cell] = np.minimum(count[cell], 2)
    for block, count in counts.items():
        yield pa.RecordBatch.from_arrays([pa.array([block], pa.int64()), pa.array([np.packbits(count >= 2, bitorder="little").tobytes()])], ["block", "bits"])


def repeated_marks(docs: DataFrame, width: int = WINDOW, run: int = RUN) -> np.ndarray:
    """The merged sketch as bits: may a counter's marks occur in two documents?  Its size is fixed (32 MiB)."""
    bits = np.zeros((ROWS << (CELL_BITS - BLOCK_BITS), 1 << (BLOCK_BITS - 3)), np.uint8)
    counted = docs.mapInArrow(partial(_count, width=width, run=run), "block long, cells binary").repartition("block")
    for block, found in counted.mapInArrow(_add_up, "block long, bits binary").toLocalIterator():
        bits[block] = np.frombuffer(found, np.uint8)
    return bits.reshape(ROWS, -1)


def _maybe_repeated(mark: np.ndarray, bits: np.ndarray) -> np.ndarray:
    out = np.ones(len(mark), dtype=bool)
    for row, cell in enumerate(cells(mark)):
        out &= (bits[row, cell >> 3] >> (cell & 7).astype(np.uint8) & 1).astype(bool)
    return out


def _pick(batches: Iterator[pa.RecordBatch], bits, parts: int, width: int, run: int) -> Iterator[pa.RecordBatch]:
    """Windows that may occur in other documents, each with the task's smallest document that has it."""
    gathered, size = [], 0
    for batch in batches:
        ids = batch.column(0).to_numpy(zero_copy_only=False)
        for a, b in slices(batch.column(1)):
            words = split_words(batch.column(1).slice(a, b - a), SPACED)
            at, text = windows(words, width)
            some = _maybe_repeated(marks(words, at, width, run), bits.value)
            if some.any():
                at, text = at[some], text[some]
                gathered.append((sequence_hashes(words.hashes, width)[at], ids[a:b][text]))
                size += len(at)
            if size > GATHER:
                yield _settled(gathered, parts)
                gathered, size = [], 0
    if size:
        yield _settled(gathered, parts)


def _first_by_window(gathered: list[tuple]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Windows and documents, one for each window and document, and whether a smaller document has it."""
    window, doc = (np.concatenate(x) for x in zip(*gathered))
    order = np.lexsort((doc, window))
    window, doc = window[order], doc[order]
    same = np.zeros(len(window), dtype=bool)
    same[1:] = window[1:] == window[:-1]
    again = same.copy()
    again[1:] &= doc[1:] == doc[:-1]
    start = np.flatnonzero(~same)
    later = doc != np.repeat(doc[start], np.diff(np.append(start, len(doc))))
    return window[~again], doc[~again], later[~again]


def _settled(gathered: list[tuple], parts: int) -> pa.RecordBatch:
    """Packed rows by part: open windows, and those already known to be repeated."""
    window, doc, later = _first_by_window(gathered)
    part = (window % np.uint64(parts)).astype(np.int64)
    order = np.argsort(part, kind="stable")
    window, doc, later, part = window[order], doc[order], later[order], part[order]
    cuts = np.flatnonzero(np.diff(part, prepend=-1, append=-1))
    rows = []
    for a, b in zip(cuts[:-1], cuts[1:]):
        known = later[a:b]
        rows.append((int(part[a]), window[a:b][~known].tobytes(), doc[a:b][~known].tobytes(), window[a:b][known].tobytes(), doc[a:b][known].tobytes()))
    kinds = [pa.int64()] + [pa.binary()] * 4
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], ["part", "window", "doc", "later_window", "later_doc"])


def _resolve(batches: Iterator[pa.RecordBatch], parts: int) -> Iterator[pa.RecordBatch]:
    """Windows that a smaller document has, packed by the part of their document."""
    open_windows, window, doc = [], [], []
    numbers = lambda value, kind: np.frombuffer(value.as_buffer(), kind)
    for batch in batches:
        for row in zip(*batch.columns):
            open_windows.append((numbers(row[1], np.uint64), numbers(row[2], np.int64)))
            window.append(numbers(row[3], np.uint64))
            doc.append(numbers(row[4], np.int64))
    if open_windows:
        again, found, later = _first_by_window(open_windows)
        doc, window = np.concatenate([*doc, found[later]]), np.concatenate([*window, again[later]])
        part = (mix(doc) % np.uint64(parts)).astype(np.int64)
        order = np.argsort(part, kind="stable")
        doc, window, part = doc[order], window[order], part[order]
        cuts = np.flatnonzero(np.diff(part, prepend=-1, append=-1))
        pairs = list(zip(cuts[:-1], cuts[1:]))
        yield pa.RecordBatch.from_arrays([pa.array(part[cuts[:-1]], pa.int64()), pa.array([doc[a:b].tobytes() for a, b in pairs], pa.binary()),
                                          pa.array([window[a:b].tobytes() for a, b in pairs], pa.binary())], ["part", "docs", "windows"])


def _by_document(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each document of a part, with all its repeated windows."""
    docs, windows = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
    for batch in batches:
        docs += [np.frombuffer(x.as_buffer(), np.int64) for x in batch.column(1)]
        windows += [np.frombuffer(x.as_buffer(), np.uint64) for x in batch.column(2)]
    doc, window = np.concatenate(docs), np.concatenate(windows)
    order = np.argsort(doc, kind="stable")
    doc, window = doc[order], window[order]
    first = np.ones(len(doc), dtype=bool)
    first[1:] = doc[1:] != doc[:-1]
    cuts = np.append(np.flatnonzero(first), len(doc))
    yield pa.RecordBatch.from_arrays([pa.array(doc[cuts[:-1]], pa.int64()), pa.array([window[a:b].tobytes() for a, b in zip(cuts[:-1], cuts[1:])], pa.binary())], ["doc_id", "windows"])


def _remove(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for a, b in slices(batch.column(1)):
            words = split_words(batch.column(1).slice(a, b - a), SPACED)
            known, kept, removed = batch.column(2).slice(a, b - a), [], []
            for k, (first, end) in enumerate(zip(words.first[:-1], words.first[1:])):
                keep = np.ones(end - first, dtype=bool)
                if known[k].is_valid:
                    window = sequence_hashes(words.hashes[first:end], width)
                    edge = np.zeros(end - first + 1, np.int64)
                    repeated = np.flatnonzero(np.isin(window, np.frombuffer(known[k].as_buffer(), np.uint64)))
                    edge[repeated] += 1
                    edge[repeated + width] -= 1
                    keep = np.cumsum(edge)[:-1] == 0
                own = np.flatnonzero(keep) + first
                kept.append(b" ".join([words.data[s:e].tobytes() for s, e in zip(words.start[own].tolist(), words.end[own].tolist())]))
                removed.append(len(keep) - len(own))
            yield pa.RecordBatch.from_arrays([batch.column(0).slice(a, b - a), pa.array(np.diff(words.first), pa.int64()),
                                              pa.array(removed, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())], ["doc_id", "n_words", "n_removed", "kept"])


def remove_repeats(docs: DataFrame, width: int = WINDOW, run: int = RUN, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """For each document: doc_id, n_words, n_removed and ``kept``, its remaining words joined by spaces.

    A word goes if it lies in a window of ``width`` words that also occurs in a document with a smaller
    id.  Windows are judged on the texts as given.  Words stand between ASCII white space.  Null texts
    have no words; documents without an id keep all words and take none from others.  Rows of one id take
    nothing from each other.
    """
    docs = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"))
    known = docs.where("doc_id is not null")
    spark = docs.sparkSession
    bits = spark.sparkContext.broadcast(repeated_marks(known, width, run))
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)
    picked = known.mapInArrow(partial(_pick, bits=bits, parts=parts, width=width, run=run),
                              "part long, window binary, doc binary, later_window binary, later_doc binary")
    repeated = picked.repartition(parts, "part").mapInArrow(partial(_resolve, parts=parts), "part long, docs binary, windows binary") \
        .repartition(parts, "part").mapInArrow(_by_document, "doc_id long, windows binary")
    repeated = stored(repeated, "repeated-windows")
    return docs.join(repeated, "doc_id", "left").select("doc_id", "text", "windows") \
        .mapInArrow(partial(_remove, width=width), "doc_id long, n_words long, n_removed long, kept string")
