"""Score documents by how much better a target model predicts them than a background model does.

Both models count words and pairs of words, exactly and over all texts: one vocabulary, one smoothing.
The target model counts the texts that set the standard, the background model counts every text; its
counts are scaled to the target's size, so neither gains from having seen more.

A model's loss is the mean of two cross-entropies: of each word by itself, and of each word after the one
before it.  A text's loss is then a sum with one term for each of its n-grams, which depends on that
n-gram's counts alone.  So texts are dealt out by n-gram: the task that has all occurrences of an n-gram
counts them and gives every text its share, and the shares are added up by text.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dropline.llm.storage import sendable
from dropline.llm.words import mix, slices, split_words

#: Smoothing counts every word of a vocabulary of 2^20 once more: observations added, and each word's share of them.
ADDED, ANY_WORD = 2.0 ** 20, 2.0 ** -20
#: Bytes of text whose n-grams travel together; least number of parts, and words for each part beyond that.
GROUP_BYTES, PARTS, PART_WORDS = 1 << 21, 128, 1 << 20
#: Texts whose sums a task holds before it hands them on.
HELD_TEXTS = 1 << 22
#: Stands before the first and after the last word of a text.
EDGE = np.uint64(0)
_PAIR = np.uint64(0x9E3779B97F4A7C15)


def ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The different n-grams of each text: its place, the n-gram's hash (odd for single words, even for pairs), how often.

    A text of n words has n + 1 of either sort, with the edge; a text without words has none.
    """
    words = split_words(texts)
    n = np.diff(words.first)
    text = np.repeat(np.arange(len(texts)), np.where(n > 0, n + 1, 0))
    last = np.ones(len(text), dtype=bool)
    last[:-1] = text[1:] != text[:-1]
    word = np.full(len(text), EDGE)
    word[~last] = words.hashes
    before = np.roll(word, 1)  # the edge that ends the text before this one also begins this one
    one = np.uint64(1)
    keys = np.concatenate([mix(word + one) | one, mix(before * _PAIR + word) & ~one])
    text = np.concatenate([text, text])
    order = np.lexsort((keys, text))
    keys, text = keys[order], text[order]
    new = np.ones(len(keys), dtype=bool)
    new[1:] = (keys[1:] != keys[:-1]) | (text[1:] != text[:-1])
    at = np.flatnonzero(new)
    return text[at], keys[at], np.diff(np.append(at, len(keys)))


def _sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(2, np.int64)
    for batch in batches:
        for a, b in slices(batch.column(1)):
            n = np.diff(split_words(batch.column(1).slice(a, b - a)).first)
            n = np.where(n > 0, n + 1, 0)
            total += [n[batch.column(0).slice(a, b - a).to_numpy(zero_copy_only=False)].sum(), n.sum()]
    yield pa.RecordBatch.from_arrays([pa.array(total[:1]), pa.array(total[1:])], ["target", "every"])


def _deal(batches: Iterator[pa.RecordBatch], parts: int) -> Iterator[pa.RecordBatch]:
    """The n-grams of a group of texts, one row for each part; a part below zero has the texts' ids and numbers of words."""
    group = TaskContext.get().partitionId() << 32
    for batch in batches:
        for a, b in slices(batch.column(2), GROUP_BYTES):
            texts = batch.column(2).slice(a, b - a)
            found = [ngrams(texts.slice(c, d - c)) for c, d in slices(texts)]
            text = np.concatenate([t + c for (t, _, _), (c, _) in zip(found, slices(texts))])
            keys, times = (np.concatenate([x[k] for x in found]) for k in (1, 2))
            n = np.bincount(text, times, b - a).astype(np.int64) // 2  # as many pairs as single words
            target = batch.column(1).slice(a, b - a).to_numpy(zero_copy_only=False)
            part = ((keys >> np.uint64(32)) % np.uint64(parts)).astype(np.min_scalar_type(parts))
            order = np.argsort(part, kind="stable")
            cuts = np.flatnonzero(np.diff(part[order].astype(np.int64), prepend=-1, append=-1))
            cells = [order[c:d] for c, d in zip(cuts[:-1], cuts[1:])]
            code = (text * 2 + target[text]).astype(np.uint32)
            times = np.minimum(times, (1 << 32) - 1).astype(np.uint32)
            pack = lambda values, head: pa.array([head, *(values[c].tobytes() for c in cells)], pa.binary())
            ids = pa.ListArray.from_arrays(pa.array([0, b - a] + [b - a] * len(cells), pa.int32()), batch.column(0).slice(a, b - a))
            yield pa.RecordBatch.from_arrays([pa.array([-1 - group, *(int(part[c[0]]) for c in cells)], pa.int64()), pa.array([group] * (1 + len(cells)), pa.int64()), ids,
                                              pack(code, n.tobytes()), pack(keys, None), pack(times, None)], ["part", "group", "ids", "texts", "keys", "times"])
            group += 1


class _Shares:
    """Adds up both models' losses for the texts of many groups."""

    def __init__(self):
        self.sums: dict[int, np.ndarray] = {}
        self.held = 0

    def add(self, group: int, text: np.ndarray, losses: np.ndarray) -> None:
        have, need = self.sums.get(group), int(text.max()) + 1
        if have is None or have.shape[1] < need:
            more = np.zeros((2, need))
            if have is not None:
                more[:, :have.shape[1]] = have
                self.held -= have.shape[1]
            self.sums[group] = have = more
            self.held += need
        for k in range(2):
            have[k] += np.bincount(text, losses[k], have.shape[1])

    def packed(self, id_type: pa.DataType) -> pa.RecordBatch:
        used = [np.flatnonzero(s.any(axis=0)) for s in self.sums.values()]
        batch = pa.RecordBatch.from_arrays([pa.array(list(self.sums), pa.int64()), pa.array([[]] * len(used), id_type), pa.array([u.astype(np.uint32).tobytes() for u in used], pa.binary()),
                                            pa.array([s[:, u].astype(np.float32).tobytes() for s, u in zip(self.sums.values(), used)], pa.binary())], ["group", "ids", "texts", "losses"])
        self.__init__()
        return batch


def _weigh(batches: Iterator[pa.RecordBatch], scale: float) -> Iterator[pa.RecordBatch]:
    """Count the n-grams of each part, and give every text its share of both models' losses.  Rows come sorted by part."""
    shares, rows, part = _Shares(), [], None

    def count() -> None:
        text, keys, times = (np.concatenate([np.frombuffer(r[k], kind) for r in rows]) for k, kind in ((1, np.uint32), (2, np.uint64), (3, np.uint32)))
        which, target = np.unique(keys, return_inverse=True)[1], text & 1
        single = (keys & np.uint64(1)).astype(bool)
        losses = np.empty((2, len(keys)))
        for k, (own, factor) in enumerate(((times * target, 1.0), (times, scale))):
            seen = np.bincount(which, own)[which] * factor
            losses[k] = -np.log(seen + ADDED * ANY_WORD)
            losses[k, single] += np.log(seen[single] + ADDED)  # as the word before another
        losses *= times / 2
        at = 0
        for r in rows:
            n = r[1].size // 4
            shares.add(r[0], text[at:at + n] >> 1, losses[:, at:at + n])
            at += n

    for batch in batches:
        id_type = batch.column(2).type
        parts = batch.column(0).to_pylist()
        heads = batch.filter(pa.array([p < 0 for p in parts]))
        if heads.num_rows:
            yield pa.RecordBatch.from_arrays([heads.column(1), heads.column(2), heads.column(3), pa.nulls(heads.num_rows, pa.binary())], ["group", "ids", "texts", "losses"])
        for at, (p, group) in enumerate(zip(parts, batch.column(1).to_pylist())):
            if p < 0:
                continue
            packed = [batch.column(k)[at].as_buffer() for k in (3, 4, 5)]  # read in place: rows are large
            if p != part and rows:
                count()
                rows = []
                if shares.held > HELD_TEXTS:
                    yield shares.packed(id_type)
            part = p
            rows.append((group, *packed))
    if rows:
        count()
        yield shares.packed(id_type)


def _add_up(batches: Iterator[pa.RecordBatch], size: float) -> Iterator[pa.RecordBatch]:
    """The shares of each text as its mean losses; ``size`` is the log-total that both models share."""
    shares, heads = _Shares(), {}
    for batch in batches:
        for k, (group, texts, losses) in enumerate(zip(*(batch.column(c).to_pylist() for c in (0, 2, 3)))):
            if losses is None:
                heads[group] = batch.column(1)[k].values, np.frombuffer(texts, np.int64)
            elif texts:
                shares.add(group, np.frombuffer(texts, np.uint32).astype(np.int64), np.frombuffer(losses, np.float32).reshape(2, -1))
    for group, (ids, n) in heads.items():
        total = np.zeros((2, len(n)))
        if group in shares.sums:
            total[:, :shares.sums[group].shape[1]] = shares.sums[group]
        mean = [total[k] / np.maximum(n, 1) + size / 2 for k in range(2)]
        yield pa.RecordBatch.from_arrays([ids, pa.array(np.maximum(n - 1, 0)), *(pa.array(m, pa.float64(), mask=n == 0) for m in (*mean, mean[0] - mean[1]))],
                                         ["doc_id", "n_tokens", "target_loss", "background_loss", "difference"])


def score_documents(docs: DataFrame, target_ids: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """For each document: id, n_tokens (words), both mean losses in nats and their difference; null losses for texts without words.

    The target model learns from the documents whose id is in ``target_ids``, the background model from all.
    """
    kind = dict(docs.dtypes)[doc_id]
    target = sendable(target_ids.select(F.col(doc_id).alias("id")).dropna().distinct()).withColumn("target", F.lit(True))
    docs = docs.select(F.col(doc_id).alias("id"), F.col(text).cast("string").alias("text")).join(target, "id", "left") \
        .select("id", F.coalesce("target", F.lit(False)).alias("target"), "text")
    size = docs.select("target", "text").mapInArrow(_sizes, "target long, every long") \
        .agg(F.coalesce(F.sum("target"), F.lit(0)).alias("target"), F.coalesce(F.sum("every"), F.lit(0)).alias("every")).first()
    dealt = docs.mapInArrow(partial(_deal, parts=max(PARTS, size.every // PART_WORDS)),
                            f"part long, group long, ids array<{kind}>, texts binary, keys binary, times binary")
    shares = dealt.repartition("part").sortWithinPartitions("part") \
        .mapInArrow(partial(_weigh, scale=size.target / max(1, size.every)), f"group long, ids array<{kind}>, texts binary, losses binary")
    return shares.repartition("group").mapInArrow(partial(_add_up, size=float(np.log(size.target + ADDED))),
                                                  f"`{doc_id}` {kind}, n_tokens long, target_loss double, background_loss double, difference double")
