"""Tag toxic spans with a linear-chain conditional random field and score documents by them.

Labels exist for documents, so words are labelled first: a word feature (the word or its first
letters) that toxic documents use and clean ones avoid marks its words as toxic.  The field learns
from those labelled words; its two states are "toxic" and "other".  A chain is a stretch of 64
consecutive words of one document.  Forward-backward marginals give the probability of each word,
the spans, and, through a logistic curve, the document's score.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dropline.llm.storage import stored
from dropline.llm.words import ALNUM, Words, mix, slices, split_words

CHAIN = 64
#: Most labelled documents of each class to learn from, and most chains with and without toxic words.
EXAMPLES, CHAINS = 10_000, 3_000
_FEATURES = 1 << 20
_STEMS = (4, 5, 6)
#: Minus the log of the expected number of features that pass for cues by chance.
CHANCE = 3.0
_SPAN = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))


def features(words: Words) -> np.ndarray:
    """Feature numbers of each word: the whole word and its first 4, 5 and 6 bytes."""
    padded = np.concatenate([words.data, np.zeros(max(_STEMS), np.uint8)])
    length = words.end - words.start
    out = [words.hashes]
    stem = np.zeros(len(length), np.uint64)
    for k in range(max(_STEMS)):
        letter = np.where(k < length, padded[words.start + k], 0).astype(np.uint64)
        stem = stem << np.uint64(8) | letter
        if k + 1 in _STEMS:
            out.append(mix(stem + np.uint64(k)))
    return (np.stack(out, axis=1) & np.uint64(_FEATURES - 1)).astype(np.int32)


def chains(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """For each word the row and the column of its chain, chains being rows of CHAIN words."""
    within = np.arange(len(words.start)) - np.repeat(words.first[:-1], np.diff(words.first))
    counts = -(-np.diff(words.first) // CHAIN)
    base = np.cumsum(counts) - counts
    return np.repeat(base, np.diff(words.first)) + within // CHAIN, within % CHAIN


def marginals(emit: np.ndarray, real: np.ndarray, move: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probability of "toxic" at each word of each chain, and expected moves between the states.

    ``emit`` holds the log-weight of "toxic" against "other"; ``real`` says which places hold words.
    """
    n, width = emit.shape
    weight = np.stack([np.ones_like(emit), np.exp(np.clip(emit, -30, 30))], axis=2)
    step = np.exp(move)
    forward, backward = np.empty((n, width, 2)), np.ones((n, width, 2))
    for t in range(width):
        at = weight[:, t] * (forward[:, t - 1] @ step if t else 1)
        forward[:, t] = at / at.sum(1, keepdims=True)
    for t in range(width - 2, -1, -1):
        at = (weight[:, t + 1] * backward[:, t + 1]) @ step.T
        backward[:, t] = np.where(real[:, t + 1, None], at / at.sum(1, keepdims=True), 1)
    both = forward * backward
    p = both[:, :, 1] / both.sum(2)
    pair = forward[:, :-1, :, None] * step * (weight * backward)[:, 1:, None, :]
    pair = pair / pair.sum((2, 3), keepdims=True)
    return p, pair[real[:, 1:]].sum(0)


class Tagger:
    """Weights of the field and of the curve from word probabilities to a document's score."""

    def __init__(self, weights: np.ndarray, move: np.ndarray, curve: np.ndarray):
        self.weights, self.move, self.curve = weights.astype(np.float32), move, curve

    def word_probabilities(self, words: Words) -> np.ndarray:
        """Marginal probability of "toxic" for each word."""
        if not len(words.start):
            return np.zeros(0)
        row, column = chains(words)
        emit = np.zeros((row[-1] + 1, CHAIN))
        real = np.zeros(emit.shape, dtype=bool)
        emit[row, column] = self.weights[features(words)].sum(1)
        real[row, column] = True
        return marginals(emit, real, self.move)[0][row, column]

    @staticmethod
    def evidence(words: Words, p: np.ndarray) -> np.ndarray:
        """For each text: one, the logit of its likeliest word, and the log of its expected toxic words."""
        most, total = np.zeros(len(words.first) - 1), np.zeros(len(words.first) - 1)
        text = words.text_of()
        np.maximum.at(most, text, p)
        np.add.at(total, text, np.where(p > 0.05, p, 0))
        most = np.clip(most, 1e-4, 1 - 1e-4)
        return np.stack([np.ones(len(most)), np.log(most / (1 - most)), np.log1p(total)], axis=1)

    def scores(self, words: Words, p: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.evidence(words, p) @ self.curve, -30, 30)))


def train_field(codes: np.ndarray, real: np.ndarray, toxic: np.ndarray, rounds: int = 60, rate: float = 0.5,
                decay: float = 1e-3) -> tuple[np.ndarray, np.ndarray]:
    """Weights and moves that maximise the likelihood of labelled chains (adaptive gradient steps)."""
    known, codes = np.unique(codes, return_inverse=True)
    weights, move = np.zeros(len(known)), np.zeros((2, 2))
    sum_w, sum_m = np.full(len(known), 1e-8), np.full((2, 2), 1e-8)
    used = codes[real]
    seen = np.zeros((2, 2))
    pairs = real[:, 1:]
    np.add.at(seen, (toxic[:, :-1][pairs].astype(int), toxic[:, 1:][pairs].astype(int)), 1)
    for _ in range(rounds):
        p, expected = marginals(np.where(real, weights[codes].sum(2), 0), real, move)
        miss = (toxic - p)[real]
        slope = np.bincount(used.ravel(), np.repeat(miss, used.shape[1]), len(known)) - decay * weights
        sum_w += slope**2
        weights += rate * slope / np.sqrt(sum_w)
        slope = (seen - expected) / max(1, len(miss)) - decay * move
        sum_m += slope**2
        move += 0.1 * slope / np.sqrt(sum_m)
    every = np.zeros(_FEATURES)
    every[known] = weights
    return every, move


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents of each class that use each feature."""
    counts = np.zeros((2, _FEATURES), np.int64)
    for batch in batches:
        labels = batch.column(1).to_numpy(zero_copy_only=False)
        for a, b in slices(batch.column(0)):
            words = split_words(batch.column(0).slice(a, b - a), ALNUM, lower=True)
            codes = features(words)
            for k in range(b - a):
                counts[labels[a + k], np.unique(codes[words.first[k]:words.first[k + 1]])] += 1
    used = np.flatnonzero(counts[1])
    yield pa.RecordBatch.from_pydict({"feature": used.astype(np.int64), "toxic": counts[1, used], "clean": counts[0, used]})


def _label_chains(batches: Iterator[pa.RecordBatch], cues) -> Iterator[pa.RecordBatch]:
    """Chains of labelled words: feature numbers and labels as packed bytes."""
    for batch in batches:
        labels = batch.column(1).to_numpy(zero_copy_only=False)
        for a, b in slices(batch.column(0)):
            words = split_words(batch.column(0).slice(a, b - a), ALNUM, lower=True)
            if not len(words.start):
                continue
            codes, (row, column) = features(words), chains(words)
            packed = np.full((row[-1] + 1, CHAIN, codes.shape[1]), -1, np.int32)
            packed[row, column] = codes
            tags = np.zeros((row[-1] + 1, CHAIN), np.uint8)
            tags[row, column] = cues.value[codes].any(1) & (labels[a:b][words.text_of()] == 1)
            yield pa.RecordBatch.from_arrays([pa.array(tags.any(1)), pa.array([x.tobytes() for x in packed]), pa.array([x.tobytes() for x in tags])],
                                             ["toxic", "codes", "tags"])


def _gather_evidence(batches: Iterator[pa.RecordBatch], tagger) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for a, b in slices(batch.column(0)):
            words = split_words(batch.column(0).slice(a, b - a), ALNUM, lower=True)
            found = Tagger.evidence(words, tagger.value.word_probabilities(words))
            yield pa.RecordBatch.from_arrays([batch.column(1).slice(a, b - a), pa.array(found[:, 1]), pa.array(found[:, 2])], ["label", "most", "total"])


def _fit_curve(evidence: np.ndarray, label: np.ndarray) -> np.ndarray:
    """Logistic regression with classes weighted alike, by Newton's method."""
    curve = np.zeros(3)
    if 0 < label.sum() < len(label):
        weight = np.where(label == 1, 0.5 / label.sum(), 0.5 / (len(label) - label.sum()))
        for _ in range(30):
            p = 1 / (1 + np.exp(-np.clip(evidence @ curve, -30, 30)))
            slope = evidence.T @ (weight * (label - p)) - 1e-3 * curve
            bend = (evidence * (weight * p * (1 - p))[:, None]).T @ evidence + 1e-3 * np.eye(3)
            curve += np.linalg.solve(bend, slope)
    return curve


def learn_tagger(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", toxic: str = "toxic",
                 examples: int = EXAMPLES, n_chains: int = CHAINS) -> Tagger:
    """Learn from the documents that ``labels`` marks 1 (toxic) or 0, at most ``examples`` of each.

    Without labels of both classes every document scores 0.5 or less.
    """
    spark = docs.sparkSession
    labels = labels.select(F.col(doc_id).alias("_id"), F.col(toxic).cast("int").alias("_label")).dropna()
    chosen = None
    for label in (0, 1):
        part = labels.where(F.col("_label") == label).orderBy(F.xxhash64("_id"), "_id").limit(examples)
        chosen = part if chosen is None else chosen.unionByName(part)
    # At most twice ``examples`` rows.  Copies count once; half of the texts teach the field, half the curve.
    sample = docs.select(F.col(doc_id).alias("_id"), F.col(text).cast("string").alias("_text")) \
        .join(F.broadcast(chosen), "_id").groupBy(F.xxhash64("_text").alias("_hash")).agg(F.first("_text").alias("_text"), F.max("_label").alias("_label"))
    sample = stored(sample, "toxicity-sample")
    field, curve = (sample.where(F.pmod("_hash", F.lit(2)) == k).select("_text", "_label") for k in (0, 1))
    size = {r["_label"]: r["count"] for r in field.groupBy("_label").count().collect()}
    none = Tagger(np.zeros(_FEATURES), np.zeros((2, 2)), np.array([-1.0, 0, 0]))
    if len(size) < 2:
        return none
    counts = field.mapInArrow(_count_features, "feature long, toxic long, clean long") \
        .groupBy("feature").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    cues = find_cues(counts, size[1] / (size[0] + size[1]))
    labelled = field.mapInArrow(partial(_label_chains, cues=spark.sparkContext.broadcast(cues)), "toxic boolean, codes binary, tags binary")
    rows = [r for side in (True, False) for r in labelled.where(F.col("toxic") == side).orderBy(F.xxhash64("codes")).limit(n_chains).collect()]
    if not rows or not rows[0].toxic:
        return none
    codes = np.frombuffer(b"".join(r.codes for r in rows), np.int32).reshape(len(rows), CHAIN, -1)
    tags = np.frombuffer(b"".join(r.tags for r in rows), np.uint8).reshape(len(rows), CHAIN)
    weights, move = train_field(np.maximum(codes, 0), codes[:, :, 0] >= 0, tags)
    tagger = Tagger(weights, move, np.zeros(3))
    seen = curve.mapInArrow(partial(_gather_evidence, tagger=spark.sparkContext.broadcast(tagger)), "label int, most double, total double").toPandas()
    evidence = np.column_stack([np.ones(len(seen)), seen["most"], seen["total"]])
    tagger.curve = _fit_curve(evidence, seen["label"].to_numpy())
    return tagger


def find_cues(counts: DataFrame, share: float) -> np.ndarray:
    """Features that toxic documents use so much more than their ``share`` that chance can't explain it.

    The gain is the log-likelihood of a feature's documents under its own share of toxic ones, less
    that under the overall share; it must exceed the log of the number of features tried.
    """
    n = F.col("toxic") + F.col("clean")
    gain = F.col("toxic") * F.log(F.col("toxic") / (n * share)) \
        + F.when(F.col("clean") > 0, F.col("clean") * F.log(F.col("clean") / (n * (1 - share)))).otherwise(0)
    found = counts.where((F.col("toxic") >= 0.8 * n) & (gain > float(np.log(_FEATURES) + CHANCE))).select("feature").toPandas()
    cues = np.zeros(_FEATURES, dtype=bool)
    cues[found["feature"].to_numpy(np.int64)] = True
    return cues


def _spans(words: Words, p: np.ndarray, k: int) -> list[dict]:
    """Stretches of likely toxic words of text ``k``, in code points."""
    own = np.flatnonzero(p[words.first[k]:words.first[k + 1]] >= 0.5) + words.first[k]
    if not len(own):
        return []
    begin = int(words.byte_at[k])
    letters = np.concatenate([[0], np.cumsum((words.data[begin:int(words.end[own[-1]])] & 0xC0) != 0x80)])
    groups = np.split(own, np.flatnonzero(np.diff(own) > 1) + 1)
    return [{"start": int(letters[words.start[g[0]] - begin]), "end": int(letters[words.end[g[-1]] - begin])} for g in groups]


def _tag(batches: Iterator[pa.RecordBatch], tagger) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for a, b in slices(batch.column(1)):
            words = split_words(batch.column(1).slice(a, b - a), ALNUM, lower=True)
            p = tagger.value.word_probabilities(words)
            yield pa.RecordBatch.from_arrays([batch.column(0).slice(a, b - a), pa.array(tagger.value.scores(words, p)),
                                              pa.array([_spans(words, p, k) for k in range(b - a)], _SPAN)], ["doc_id", "score", "spans"])


def score_documents(docs: DataFrame, tagger: Tagger, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """For each document: its id, ``score`` from 0 to 1 and ``spans``, the offending code point ranges.

    Null and empty texts score as texts without evidence and have no spans.
    """
    kind = dict(docs.dtypes)[doc_id]
    return docs.select(doc_id, F.col(text).cast("string")).mapInArrow(
        partial(_tag, tagger=docs.sparkSession.sparkContext.broadcast(tagger)),
        f"`{doc_id}` {kind}, score double, spans array<struct<start:long,end:long>>")


def _keep(batches: Iterator[pa.RecordBatch], tagger, limit: float) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        column = batch.column(batch.schema.get_field_index("text"))
        for a, b in slices(column):
            words = split_words(column.slice(a, b - a), ALNUM, lower=True)
            scores = tagger.value.scores(words, tagger.value.word_probabilities(words))
            yield batch.slice(a, b - a).filter(pa.array(scores < limit))


def drop_toxic(docs: DataFrame, tagger: Tagger, limit: float = 0.7) -> DataFrame:
    """The documents whose ``text`` scores below ``limit``, with all their columns."""
    return docs.mapInArrow(partial(_keep, tagger=docs.sparkSession.sparkContext.broadcast(tagger), limit=limit), docs.schema)
