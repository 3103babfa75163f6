"""Group near-duplicate documents with MinHash bands, odd sketches and an exact check.

1. Documents with the same set of word shingles form one class; its smallest id stands for it.
2. Each class has 256 MinHash samples.  Of the first half four consecutive samples make a band; classes
   that share a band may be similar.
3. An odd sketch folds all samples into 1,024 parity bits.  The XOR of two sketches has few bits set if
   the sets are alike, which drops unlikely pairs before any text moves.
4. The shingle sets of the remaining pairs are compared in full.

Pairs are not formed within a band.  Each class of a band is compared with one hub, links merge into
components, and only classes still apart are compared again: first with other hubs, at last with
each other.  For the last, bands with one hub form a cell, and cells are cut into blocks of bounded
size.  A block's task compares sketches and sets where they are and returns only links that join
something new.  So no link is lost, and the rows made grow with the classes, not with their pairs.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dropline.llm.components import components
from dropline.llm.storage import semi_join, stored
from dropline.llm.words import SPACED, Words, mix, seeds, sequence_hashes, slices, split_words

SAMPLES, BANDED, BAND, BITS = 256, 128, 4, 1024
#: The sketches of classes still apart are compared with each other once they form at most so many pairs for
#: each row of a band, once hubs link no more, or after so many rounds of comparing with hubs.
PAIRS_A_ROW, HUB_ROUNDS = 1_000, 6
#: Texts compared with one copy of a hub's text.
MEMBERS = 64
#: Classes and shingles of one part of a cell; a block holds two parts at most, but any single text whole.
PART_CLASSES, PART_SHINGLES = 2_000, 500_000
_FLIP = (seeds(31, SAMPLES) >> np.uint64(32)).astype(np.uint32)
_TIMES = (seeds(32, SAMPLES) >> np.uint64(20)).astype(np.uint32) | np.uint32(1)


def shingle_sets(words: Words, n: int) -> Iterator[np.ndarray]:
    """For each text its distinct runs of ``n`` words, hashed and sorted; a shorter text is one run."""
    runs = sequence_hashes(words.hashes, n)
    for a, b in zip(words.first[:-1], words.first[1:]):
        if b - a >= n:
            yield np.unique(runs[a:b - n + 1])
        elif b > a:
            yield mix(sequence_hashes(words.hashes[a:b], int(b - a)) + np.uint64(b - a))
        else:
            yield runs[:0]


def samples(shingles: np.ndarray) -> np.ndarray:
    """The least value of each of SAMPLES hash functions."""
    x = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(SAMPLES, 0xFFFFFFFF, np.uint32)
    for at in range(0, len(x), 4096):
        np.minimum(least, ((x[at:at + 4096] ^ _FLIP[:, None]) * _TIMES[:, None]).min(axis=1), out=least)
    return least


def odd_sketch(least: np.ndarray) -> np.ndarray:
    """BITS parity bits of the samples, as 64-bit words."""
    bits = np.bincount((mix(least + (np.arange(SAMPLES, dtype=np.uint64) << np.uint64(32))) & np.uint64(BITS - 1)).astype(np.int64), minlength=BITS) & 1
    return np.packbits(bits.astype(np.uint8)).view(np.int64)


def most_bits(similarity: float) -> int:
    """XOR bits that sets of at least this similarity practically never exceed: 4.5 deviations above the mean."""
    apart = SAMPLES * (1 - similarity)
    left = math.exp(-4 * apart / BITS)
    by_samples = 2 * left * math.sqrt(SAMPLES * similarity * (1 - similarity))
    by_folding = 2 * apart * math.sqrt(2 / BITS)
    return math.ceil(BITS / 2 * (1 - left) + 4.5 * math.hypot(by_samples, by_folding))


def _sketch(batches: Iterator[pa.RecordBatch], n: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for a, b in slices(batch.column(1)):
            sizes, keys, bands, odd = [], [], [], []
            for shingles in shingle_sets(split_words(batch.column(1).slice(a, b - a), SPACED, lower=True), n):
                sizes.append(len(shingles))
                if len(shingles):
                    least = samples(shingles)
                    keys.append(hashlib.blake2b(shingles.tobytes(), digest_size=16).digest())
                    band = least[:BANDED].reshape(-1, BAND).astype(np.uint64)
                    number = np.arange(len(band), dtype=np.uint64)
                    for column in band.T:
                        number = mix(number * np.uint64(0x9E3779B97F4A7C15) + column)
                    bands.append(number.view(np.int64))
                    odd.append(odd_sketch(least))
                else:
                    keys.append(None)
                    bands.append(None)
                    odd.append(None)
            yield pa.RecordBatch.from_arrays([batch.column(0).slice(a, b - a), pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()),
                                              pa.array(bands, pa.list_(pa.int64())), pa.array(odd, pa.list_(pa.int64()))], ["id", "n_shingles", "same", "bands", "odd"])


def _compare(batches: Iterator[pa.RecordBatch], n: int, percent: int) -> Iterator[pa.RecordBatch]:
    """Compare each text with the hub's before it; the hub comes first in its group."""
    hub = None
    for batch in batches:
        out = []
        text = batch.schema.get_field_index("text")
        for a, b in slices(batch.column(text)):
            hubs, ids, member = (batch.column(batch.schema.get_field_index(c)).slice(a, b - a).to_pylist() for c in ("hub", "id", "member"))
            for k, shingles in enumerate(shingle_sets(split_words(batch.column(text).slice(a, b - a), SPACED, lower=True), n)):
                if not member[k]:
                    hub = shingles
                    continue
                both = len(np.intersect1d(hub, shingles, assume_unique=True))
                out.append((hubs[k], ids[k], 100 * both >= percent * (len(hub) + len(shingles) - both)))
        yield pa.RecordBatch.from_arrays([pa.array([r[k] for r in out], kind) for k, kind in enumerate((pa.int64(), pa.int64(), pa.bool_()))], ["a", "b", "similar"])


def compare_pairs(pairs: DataFrame, texts: DataFrame, n: int, percent: int) -> DataFrame:
    """(a, b, similar) for pairs of (hub, id), from the full shingle sets of their texts."""
    share = pairs.groupBy("hub").agg(F.count("*").alias("n"))
    pairs = pairs.join(share, "hub").select("hub", "id", F.pmod(F.xxhash64("id"), F.floor(F.col("n") / MEMBERS) + 1).alias("part"))
    members = pairs.join(texts, "id").select("hub", "part", F.lit(True).alias("member"), "id", "text")
    hubs = pairs.select("hub", "part").distinct().join(texts.withColumnRenamed("id", "hub"), "hub") \
        .select("hub", "part", F.lit(False).alias("member"), F.col("hub").alias("id"), "text")
    return hubs.unionByName(members).repartition("hub", "part").sortWithinPartitions("hub", "part", "member") \
        .mapInArrow(partial(_compare, n=n, percent=percent), "a long, b long, similar boolean")


def _differing_bits(a: str, b: str) -> Column:
    return sum((F.bit_count(F.col(a)[k].bitwiseXOR(F.col(b)[k])) for k in range(BITS // 64)), F.lit(0))


def near_duplicates(docs: DataFrame, n: int = 5, percent: int = 80, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """For each document: doc_id, n_shingles and component_id, the smallest id it is linked to by steps.

    Words stand between ASCII white space and A-Z count as a-z.  Two documents are linked if their
    sets of ``n``-word shingles share at least ``percent`` hundredths of their union; a document of
    fewer words is one shingle; one without words is linked with nothing.  Ids must be distinct whole
    numbers; a null id is reported with its own component.  Rows of one id count as one document's.
    """
    docs = docs.select(F.col(doc_id).cast("long").alias("id"), F.col(text).cast("string").alias("text"))
    sketches = stored(docs.mapInArrow(partial(_sketch, n=n), "id long, n_shingles long, same binary, bands array<long>, odd array<long>"), "sketches")
    known = sketches.where("n_shingles > 0 and id is not null")
    classes = stored(known.groupBy("same").agg(F.min("id").alias("first")), "classes")
    heads = known.select("id", "n_shingles", "bands", "odd").join(classes.select(F.col("first").alias("id")), "id", "left_semi")
    links = link_classes(heads, docs, n, percent)
    groups = classes.join(components(links).withColumnRenamed("id", "first"), "first", "left") \
        .select("same", F.coalesce("component", "first").alias("component_id"))
    return sketches.select("id", "n_shingles", "same").join(groups, "same", "left") \
        .select(F.col("id").alias("doc_id"), "n_shingles", F.coalesce("component_id", "id").alias("component_id"))


def link_classes(heads: DataFrame, docs: DataFrame, n: int, percent: int) -> DataFrame:
    """Enough confirmed links (a, b) between classes to connect all that are similar."""
    rows = heads.select("id", F.explode("bands").alias("band"))
    shared = rows.groupBy("band").agg(F.count("*").alias("size")).where("size > 1")
    rows = rows.join(shared, "band")
    # The original of many copies shares more bands with more of them than any copy does.
    weight = rows.groupBy("id").agg(F.sum(F.log("size")).alias("weight"))
    rows = stored(rows.join(weight, "id").select("band", "id", "weight"), "bands")
    sketches = stored(heads.select("id", "n_shingles", "odd").join(weight.select("id"), "id", "left_semi"), "compared-sketches")
    texts = stored(semi_join(docs, weight.select("id"), "id"), "compared-texts")
    limit, compared, turn = most_bits(percent / 100), None, 0
    now = rows.withColumn("group", F.col("id"))
    while True:
        pairs = _with_hubs(now, sketches, turn, limit, percent)
        if compared is not None:
            for a, b in (("a", "b"), ("b", "a")):
                pairs = pairs.join(compared.select(F.col(a).alias("hub"), F.col(b).alias("id")), ["hub", "id"], "left_anti")
        found = stored(compare_pairs(stored(pairs, "pairs"), texts, n, percent), "compared")
        compared = found if compared is None else compared.unionByName(found)
        links = compared.where("similar").select("a", "b")
        now = rows.join(stored(components(links), "groups"), "id", "left").withColumn("group", F.coalesce("component", "id")).drop("component")
        # Pairs of a band less those within its groups.
        sizes = now.groupBy("band", "group").agg(F.count("*").alias("n")).groupBy("band").agg(F.sum("n").alias("all"), F.sum(F.col("n") * F.col("n")).alias("own"))
        left, size = sizes.agg(F.sum(F.col("all") * F.col("all") - F.col("own")) / 2, F.sum("all")).first()
        if not left:
            return links
        turn += 1
        if left <= PAIRS_A_ROW * size or turn == HUB_ROUNDS or found.where("similar").isEmpty():
            return links.unionByName(stored(link_apart(now, sketches, texts, n, percent), "last-links"))


def _with_hubs(rows: DataFrame, sketches: DataFrame, turn: int, limit: int, percent: int) -> DataFrame:
    """Distinct pairs (hub, id) of classes that share a band but no group and may be similar.

    Their sizes must allow the overlap and their sketches must be alike.  Each class is paired with its
    band's hub: at first the one of most weight, later one at random.
    """
    near = (100 * F.least("n_shingles", "hub_size") >= percent * F.greatest("n_shingles", "hub_size")) & (_differing_bits("odd", "hub_odd") <= limit)
    of_hub = sketches.select(F.col("id").alias("hub"), F.col("n_shingles").alias("hub_size"), F.col("odd").alias("hub_odd"))
    order = F.xxhash64("id", F.lit(turn)).cast("double") if turn else F.col("weight")
    hubs = _hubs(rows, order).select("band", F.col("hub.id").alias("hub"), F.col("hub.group").alias("hub_group"))
    # Copies share many bands and one hub: sketches travel once for each pair, not for each band.
    pairs = rows.join(hubs, "band").where(F.col("group") != F.col("hub_group")).select("hub", "id").distinct()
    return pairs.join(sketches, "id").join(of_hub, "hub").where(near).select("hub", "id")


def _hubs(rows: DataFrame, order: Column) -> DataFrame:
    """The hub of each band that holds more than one group: its class of highest ``order``."""
    return rows.groupBy("band").agg(F.min("group").alias("low"), F.max("group").alias("high"), F.max(F.struct(order.alias("by"), "id", "group")).alias("hub")) \
        .where("low <> high")


def link_apart(rows: DataFrame, sketches: DataFrame, texts: DataFrame, n: int, percent: int) -> DataFrame:
    """Links (a, b) that connect all similar classes which share a band in ``rows`` (band, id, weight, group)."""
    cells = rows.join(_hubs(rows, F.col("weight")).select("band", F.col("hub.id").alias("cell")), "band").select("cell", "id", "group").distinct()
    cells = stored(cells.join(sketches, "id"), "cells")
    parts = cells.groupBy("cell").agg(F.ceil(F.greatest(F.count("*") / PART_CLASSES, F.sum("n_shingles") / PART_SHINGLES)).cast("int").alias("parts"))
    own = F.pmod(F.xxhash64("id"), F.col("parts")).cast("int")
    blocks = cells.join(parts, "cell").withColumn("part", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))) \
        .select("cell", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"), "part", "id", "group", "odd")

    def link(block: pa.Table) -> pa.Table:
        return _link_block(block, n, percent)

    return blocks.join(texts, "id").groupBy("cell", "low", "high").applyInArrow(link, "a long, b long")


def _link_block(block: pa.Table, n: int, percent: int) -> pa.Table:
    """Similar classes of a block, as few links as connect its groups; a block of two parts compares one with the other."""
    text = block["text"].combine_chunks()
    sets = [x for a, b in slices(text) for x in shingle_sets(split_words(text.slice(a, b - a), SPACED, lower=True), n)]
    order = np.argsort([len(x) for x in sets], kind="stable")
    size = np.array([len(sets[k]) for k in order])
    end = np.cumsum(size)
    shingles = np.unique(np.concatenate([sets[k] for k in order]), return_inverse=True)[1]
    ids, group, part = (block[c].to_numpy()[order] for c in ("id", "group", "part"))
    odd = np.array(block["odd"].to_pylist(), np.int64).view(np.uint64)[order]
    two = block["low"][0] != block["high"][0]
    limit, links, own = most_bits(percent / 100), [], np.zeros(len(shingles), dtype=bool)
    for k in range(len(ids)):
        stop = int(np.searchsorted(percent * size, 100 * size[k], side="right"))
        others = k + 1 + np.flatnonzero((group[k + 1:stop] != group[k]) & ((part[k + 1:stop] != part[k]) | (not two)))
        others = others[np.bitwise_count(odd[others] ^ odd[k]).sum(axis=1) <= limit]
        mine = shingles[end[k] - size[k]:end[k]]
        own[mine] = True
        for other in others.tolist():
            if group[other] != group[k]:
                both = int(np.count_nonzero(own[shingles[end[other] - size[other]:end[other]]]))
                if 100 * both >= percent * (size[k] + size[other] - both):
                    links.append((ids[k], ids[other]))
                    group[group == group[other]] = group[k]
        own[mine] = False
    return pa.table([pa.array([x[k] for x in links], pa.int64()) for k in (0, 1)], ["a", "b"])
