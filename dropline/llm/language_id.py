"""Tell languages apart by hyperdimensional profiles of letter trigrams.

Each letter has a random vector of +1 and -1.  A trigram is the product of its letters' vectors, each
rotated by its place; a text is the sum of its trigrams, and a language is the sum of its texts.  A
text belongs to the language whose profile has the largest cosine with it.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dropline.llm.storage import sendable
from dropline.llm.words import mix, slices

DIMENSIONS = 1024
#: About this many labelled texts of each language make its profile.
EXAMPLES = 5_000
UNKNOWN = "und"
_SLICE, _KEPT = 1 << 20, 60_000
#: Most counts (texts x trigrams) held at once, and trigrams whose vectors are.
_COUNTS, _VECTORS = 1 << 24, 1 << 14
_BLANK = 32


@cache
def letters() -> np.ndarray:
    """For each code point, whether it is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def letter_vectors(codes: np.ndarray) -> np.ndarray:
    """The random vector of each code point, from its number alone."""
    words = mix(codes.astype(np.uint64)[:, None] * np.uint64(DIMENSIONS // 64) + np.arange(DIMENSIONS // 64, dtype=np.uint64) + np.uint64(1))
    return np.unpackbits(words.view(np.uint8), axis=1).astype(np.int8) * 2 - 1


class Trigrams:
    """Vectors of trigrams, kept by the Python worker while they are few."""

    def __init__(self):
        self.place: dict[int, int] = {}
        self.vectors = np.zeros((0, DIMENSIONS), np.int8)

    def of(self, keys: np.ndarray) -> np.ndarray:
        if len(self.place) > _KEPT:
            self.__init__()
        new = np.array([k for k in keys.tolist() if k not in self.place], np.int64)
        if len(new):
            a, b, c = (letter_vectors(new >> shift & 0x1FFFFF) for shift in (42, 21, 0))
            self.place.update(zip(new.tolist(), range(len(self.place), len(self.place) + len(new))))
            self.vectors = np.concatenate([self.vectors, np.roll(a, 2, axis=1) * np.roll(b, 1, axis=1) * c])
        return self.vectors[[self.place[k] for k in keys.tolist()]].astype(np.float32)


_TRIGRAMS = Trigrams()


def text_vectors(texts: list[str | None]) -> np.ndarray:
    """Sum of the trigram vectors of each text, at unit length; zero for a text without letters.

    Letters are lower-cased and whatever stands between them counts as one blank.  There is a trigram
    around each letter, so a single letter suffices.
    """
    lower = [f" {t.lower()} " if t else "" for t in texts]
    codes = np.frombuffer("".join(lower).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64)
    out = np.zeros((len(texts), DIMENSIONS), np.float32)
    if not len(codes):
        return out
    codes[~letters()[codes]] = _BLANK
    text = np.repeat(np.arange(len(texts)), [len(t) for t in lower])
    keep = np.ones(len(codes), dtype=bool)
    keep[1:] = (codes[1:] != _BLANK) | (codes[:-1] != _BLANK)
    codes, text = codes[keep], text[keep]
    middle = np.flatnonzero(codes != _BLANK)
    if not len(middle):
        return out
    following = np.append(codes, _BLANK)[middle + 1]
    keys, place = np.unique(codes[middle - 1] << 42 | codes[middle] << 21 | following, return_inverse=True)
    if len(texts) > 1 and len(texts) * len(keys) > _COUNTS:
        half = len(texts) // 2
        return np.concatenate([text_vectors(texts[:half]), text_vectors(texts[half:])])
    counts = np.bincount(text[middle] * len(keys) + place, minlength=len(texts) * len(keys)).reshape(len(texts), -1)
    for k in range(0, len(keys), _VECTORS):
        out += counts[:, k:k + _VECTORS].astype(np.float32) @ _TRIGRAMS.of(keys[k:k + _VECTORS])
    return out / np.maximum(np.linalg.norm(out, axis=1, keepdims=True), 1e-9)


class Profiles:
    """One unit vector for each language, without what all languages share."""

    def __init__(self, sums: dict[str, np.ndarray]):
        self.names = sorted(sums)
        unit = lambda v: v / np.maximum(np.linalg.norm(v, axis=-1, keepdims=True), 1e-9)
        vectors = unit(np.array([sums[k] for k in self.names]).reshape(len(self.names), DIMENSIONS))
        self.common = vectors.mean(axis=0) if len(self.names) > 1 else np.zeros(DIMENSIONS)
        self.vectors = unit(vectors - self.common).astype(np.float32)

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        """The language of each text and its cosine; equal cosines go to the first name."""
        vectors = text_vectors(texts)
        known = vectors.any(axis=1)
        if not self.names:
            return [UNKNOWN] * len(texts), np.zeros(len(texts))
        apart = vectors - self.common.astype(np.float32)
        cosine = apart @ self.vectors.T / np.maximum(np.linalg.norm(apart, axis=1, keepdims=True), 1e-9)
        best = cosine.argmax(axis=1)
        return [self.names[k] if ok else UNKNOWN for k, ok in zip(best, known)], np.where(known, np.clip(cosine.max(axis=1), 0, 1), 0)


def _bundle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sums: dict[str, np.ndarray] = {}
    for batch in batches:
        names = np.array(batch.column(0).to_pylist(), dtype=object)
        for a, b in slices(batch.column(1), _SLICE):
            vectors = text_vectors(batch.column(1).slice(a, b - a).to_pylist())
            for name in set(names[a:b]):
                sums[name] = sums.get(name, 0) + vectors[names[a:b] == name].sum(axis=0, dtype=np.float64)
    yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.string()), pa.array([v.tobytes() for v in sums.values()], pa.binary())], ["name", "total"])


def learn_profiles(labelled: DataFrame, text: str = "text", lang: str = "lang", doc_id: str = "doc_id", examples: int = EXAMPLES) -> Profiles:
    """Profiles of the languages in ``lang``, from about ``examples`` texts of each, chosen by a hash of their ids."""
    labelled = labelled.select(F.col(lang).alias("name"), F.col(text).cast("string").alias("text"), F.col(doc_id).alias("id")) \
        .where(F.col("name").isNotNull())
    share = labelled.groupBy("name").agg((F.lit(examples) / F.count("*")).alias("share"))
    chosen = labelled.join(sendable(share), "name").where(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < F.col("share") * 1_000_000)
    sums: dict[str, np.ndarray] = {}
    for name, total in chosen.select("name", "text").mapInArrow(_bundle, "name string, total binary").toLocalIterator():
        sums[name] = sums.get(name, 0) + np.frombuffer(total)
    return Profiles(sums)


def _predict(batches: Iterator[pa.RecordBatch], profiles) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for a, b in slices(batch.column(1), _SLICE):
            names, scores = profiles.value.predict(batch.column(1).slice(a, b - a).to_pylist())
            yield pa.RecordBatch.from_arrays([batch.column(0).slice(a, b - a), pa.array(names, pa.string()), pa.array(scores, pa.float64())],
                                             ["doc_id", "lang_pred", "score"])


def identify_languages(docs: DataFrame, profiles: Profiles, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """For each document: its id, ``lang_pred`` and ``score``, the cosine with that language's profile.

    Null texts and texts without letters are ``und`` with score 0; so is every text if no language was learned.
    """
    kind = dict(docs.dtypes)[doc_id]
    return docs.select(doc_id, F.col(text).cast("string")).mapInArrow(
        partial(_predict, profiles=docs.sparkSession.sparkContext.broadcast(profiles)), f"`{doc_id}` {kind}, lang_pred string, score double")
