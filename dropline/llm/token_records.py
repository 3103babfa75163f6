"""Write documents as checked binary token records in id order, and read them back.

A record frames one document's token ids::

    length      8 bytes   payload length
    check       4 bytes   masked checksum of the length
    payload               flag byte, document id (8 bytes), token ids
    check       4 bytes   masked checksum of the payload

Numbers are little-endian.  The flag byte holds the width of an id (2 or 4 bytes) and, in its
highest bit, whether the document id is null.  The checksum is CRC-32, rotated and shifted by a
constant so that a checksum stored inside a payload does not check itself.  Each record file has
an offset index beside it (one 8-byte position per record), so records can be read in any order.
A ``manifest`` table lists the files of successful tasks only: files left by lost or repeated
tasks are never read.
"""

from __future__ import annotations

import re
import struct
import uuid
import zlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dropline.llm.word_cache import WordCache
from dropline.llm.words import slices

MASK = 0xA282EAD8
_NULL_ID = 0x80
_HEAD = struct.Struct("<QI")
_CHECK = struct.Struct("<I")
_DOC = struct.Struct("<Bq")
#: A space that does not start a word: such texts are encoded whole.
_LOOSE_SPACE = re.compile(r" (?:\s|\Z)")
_CACHE_LENGTH, _ENCODE_AT_ONCE, _SLICE = 64, 1_000, 2 << 20
_ENCODERS: dict[str, Encoder] = {}


def masked_check(data: bytes) -> int:
    crc = zlib.crc32(data)
    return ((crc >> 15 | crc << 17) + MASK) & 0xFFFFFFFF


class Encoder:
    """Token ids of texts; a word that occurs again is looked up instead of encoded again.

    Byte-level BPE never joins letters across the start of a word that follows a space, so the ids of
    a text are those of its first word and of each later word with its space.  New words are encoded
    many at once and told apart by the tokens that begin with a space.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        size = self.tokenizer.get_vocab_size()
        self.kind = np.dtype("<u2" if size <= 1 << 16 else "<u4")
        self.width = self.kind.itemsize
        self.spaced = np.zeros(size, dtype=bool)
        self.spaced[[k for token, k in self.tokenizer.get_vocab().items() if token.startswith("Ġ")]] = True
        self.words = WordCache()

    @classmethod
    def of(cls, path: str) -> Encoder:
        """One encoder per Python worker, kept between tasks."""
        if path not in _ENCODERS:
            _ENCODERS[path] = cls(path)
        return _ENCODERS[path]

    def _ids(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, self.kind) for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, words: list[str]) -> None:
        """Remember the ids of words that follow a space."""
        for at in range(0, len(words), _ENCODE_AT_ONCE):
            part = words[at:at + _ENCODE_AT_ONCE]
            ids = self._ids([" " + " ".join(part)])[0]
            cuts = (np.flatnonzero(self.spaced[ids]) * self.width).tolist()
            if len(cuts) == len(part):
                packed = ids.tobytes()
                self.words.known.update(zip(part, (packed[a:b] for a, b in zip(cuts, [*cuts[1:], len(packed)]))))
            else:
                self.words.known.update(zip(part, (x.tobytes() for x in self._ids([" " + w for w in part]))))

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text as packed numbers of ``width`` bytes."""
        cut = [[] if not t else [t] if _LOOSE_SPACE.search(t) else t.split(" ") for t in texts]
        first = iter(self._ids([words.pop(0) for words in cut if words]))
        new = self.words.missing(set().union(*cut))
        self._learn(list(new))
        known = self.words.known
        out = [next(first).tobytes() + b"".join(map(known.__getitem__, words)) if text else b"" for text, words in zip(texts, cut)]
        for word in new:
            if len(word) > _CACHE_LENGTH:
                del known[word]
        return out


def _address(folder: str) -> str:
    """The folder as Arrow names it; Hadoop calls the same object store s3a or s3n."""
    scheme, sep, rest = folder.partition("://")
    return f"s3://{rest}" if sep and scheme in ("s3a", "s3n") else folder


def _open(folder: str) -> tuple[fs.FileSystem, str]:
    folder = _address(folder)
    return fs.FileSystem.from_uri(folder) if "://" in folder or folder.startswith("file:") else (fs.LocalFileSystem(), folder)


def _write(batches: Iterator[pa.RecordBatch], folder: str, tokenizer: str, end_id: int) -> Iterator[pa.RecordBatch]:
    """One task's file and its index; the row that names it counts only if the task succeeds."""
    encoder, store, part = Encoder.of(tokenizer), None, TaskContext.get().partitionId()
    end = end_id.to_bytes(encoder.width, "little")
    name, records, tokens, at = f"{part:06d}-{uuid.uuid4().hex}.records", 0, 0, 0
    data = index = None
    for batch in batches:
        if store is None and batch.num_rows:
            store, path = _open(folder)
            store.create_dir(path, recursive=True)
            data = store.open_output_stream(f"{path}/{name}", buffer_size=1 << 20)
            index = store.open_output_stream(f"{path}/{name}.index", buffer_size=1 << 16)
        for a, b in slices(batch.column(1), _SLICE):
            ids, texts = (batch.column(k).slice(a, b - a).to_pylist() for k in (0, 1))
            for key, packed in zip(ids, encoder.encode(texts)):
                flag = encoder.width | (_NULL_ID if key is None else 0)
                payload = _DOC.pack(flag, key or 0) + packed + end
                length = len(payload).to_bytes(8, "little")
                data.write(length + _CHECK.pack(masked_check(length)) + payload + _CHECK.pack(masked_check(payload)))
                index.write(at.to_bytes(8, "little"))
                at += len(payload) + _HEAD.size + _CHECK.size
                records, tokens = records + 1, tokens + len(packed) // encoder.width + 1
    if data is not None:
        data.close()
        index.close()
        yield pa.RecordBatch.from_pydict({"part": [part], "file": [name], "records": [records], "tokens": [tokens]})


def write_records(docs: DataFrame, folder: str, tokenizer: str, end_id: int,
                  doc_id: str = "doc_id", text: str = "text") -> None:
    """Encode each text, append ``end_id`` and write the records under ``folder`` in id order.

    Null texts count as empty and give the end id alone; null document ids come first.  An empty
    table gives an empty manifest.  The texts are range-partitioned by id once; each task then
    streams its range into one file, so memory does not depend on the table's size.
    """
    ordered = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text")) \
        .repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(partial(_write, folder=folder, tokenizer=tokenizer, end_id=end_id), "part long, file string, records long, tokens long") \
        .write.parquet(f"{folder}/manifest")


def _read(batches: Iterator[pa.RecordBatch], folder: str, shuffle_seed: int | None) -> Iterator[pa.RecordBatch]:
    store, path = _open(folder)
    for batch in batches:
        for file, begin in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            if shuffle_seed is None:
                with store.open_input_stream(f"{path}/{file}", buffer_size=1 << 20) as source:
                    yield from _rows(_records(source), begin)
            else:
                with store.open_input_file(f"{path}/{file}") as source, store.open_input_stream(f"{path}/{file}.index") as index:
                    offsets = np.frombuffer(index.read(), "<u8")
                    yield from _rows(_shuffled(source, offsets, shuffle_seed), begin)


def read_records(spark: SparkSession, folder: str, shuffle_seed: int | None = None) -> DataFrame:
    """Documents of a folder of records: doc_id, start, n_tokens and ids.

    ``start`` counts the ids of all documents before this one.  ``ids`` holds the token ids as
    little-endian unsigned 32-bit numbers.  With ``shuffle_seed`` the files and the records of each
    file come in a random order, read through the offset index.  A wrong checksum raises an error.
    """
    files = spark.read.parquet(f"{folder}/manifest")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row a file
    files = files.select("file", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("begin"))
    if shuffle_seed is not None:
        files = files.orderBy(F.xxhash64("file", F.lit(shuffle_seed)))
    count = max(1, files.count())
    return files.repartition(count).mapInArrow(partial(_read, folder=folder, shuffle_seed=shuffle_seed), "doc_id long, start long, n_tokens long, ids binary")


def _records(source) -> Iterator[tuple[bytes, int]]:
    """Payloads in file order, each with the number of ids before it."""
    before = 0
    while head := source.read(_HEAD.size):
        payload = _payload(head, source)
        yield payload, before
        before += (len(payload) - _DOC.size) // (payload[0] & ~_NULL_ID)


def _shuffled(source, offsets: np.ndarray, seed: int) -> Iterator[tuple[bytes, int]]:
    """Payloads in random order.  Ids before a record follow from its offset, as frames have one size."""
    frame = _HEAD.size + _DOC.size + _CHECK.size
    for k in np.random.default_rng(seed).permutation(len(offsets)):
        source.seek(int(offsets[k]))
        payload = _payload(source.read(_HEAD.size), source)
        yield payload, (int(offsets[k]) - int(k) * frame) // (payload[0] & ~_NULL_ID)


def _payload(head: bytes, source) -> bytes:
    length, check = _HEAD.unpack(head)
    if check != masked_check(head[:8]):
        raise ValueError("a record's length is damaged")
    payload = source.read(length)
    if _CHECK.unpack(source.read(_CHECK.size))[0] != masked_check(payload):
        raise ValueError("a record's payload is damaged")
    return payload


def _rows(records: Iterator[tuple[bytes, int]], begin: int, batch_bytes: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    rows, size = [], 0
    for payload, before in records:
        flag, key = _DOC.unpack_from(payload)
        ids = np.frombuffer(payload, "<u2" if flag & ~_NULL_ID == 2 else "<u4", offset=_DOC.size)
        rows.append((None if flag & _NULL_ID else key, begin + before, len(ids), ids.astype("<u4").tobytes()))
        size += 4 * len(ids)
        if size > batch_bytes:
            yield _batch(rows)
            rows, size = [], 0
    if rows:
        yield _batch(rows)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = (pa.int64(), pa.int64(), pa.int64(), pa.binary())
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], ["doc_id", "start", "n_tokens", "ids"])
