"""Encode texts into SentencePiece ids, and decode them, one distinct word at a time.

Pieces never reach across the mark that stands for a space, except over runs of marks, so a text is
the concatenation of marked words and each distinct word is solved once.  The words of a slice are
sorted, which lists the leaves of their trie in depth-first order.  The forward pass of the Viterbi
search keeps one state for every letter of the current path; the next word goes on from the longest
prefix it shares with the one before.

For vocabularies built by merging pairs, a path is admissible if each pair of neighbouring pieces is
what merging makes of their joint letters; exactly one such path exists, and it is the library's
encoding.  For vocabularies with piece scores, the path with the highest sum wins.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from dropline.llm.word_cache import WordCache
from dropline.llm.words import slices

MARK = "▁"
_WORD = re.compile(f"{MARK}*[^{MARK}]+|{MARK}+")
_CACHE_LENGTH, _CACHE_PAIRS, _SLICE = 64, 500_000, 1 << 19
_LOADED: dict[str, Vocabulary] = {}


class Vocabulary:
    """Pieces of a model file and the searches over them."""

    def __init__(self, pieces: dict[str, tuple[int, float]], byte_ids: list[int], merges: bool):
        self.pieces, self.byte_ids, self.merges = pieces, byte_ids, merges
        self.longest = max(map(len, pieces), default=1)
        self.words = WordCache(200_000)
        self.pairs: dict[tuple[str, str], bool] = {}

    @classmethod
    def load(cls, path: str) -> Vocabulary:
        """The vocabulary of a model file, kept by the Python worker between tasks."""
        if path not in _LOADED:
            from sentencepiece import SentencePieceProcessor

            model = SentencePieceProcessor(model_file=path)
            size = model.get_piece_size()
            byte_ids = [k for k in range(size) if model.is_byte(k)]
            pieces = {model.id_to_piece(k): (k, model.get_score(k)) for k in range(size)
                      if not (model.is_byte(k) or model.is_control(k) or model.is_unknown(k) or model.is_unused(k))}
            # Merging models score a piece by minus its place in the order of merges.
            merges = all(score == round(score) for _, score in pieces.values())
            _LOADED[path] = cls(pieces, byte_ids, merges)
        return _LOADED[path]

    def merged(self, letters: str) -> list[str]:
        """Join the best-scored neighbouring pair again and again; the leftmost of equal ones first."""
        parts, pieces = list(letters), self.pieces
        while len(parts) > 1:
            best, at = None, -1
            for k in range(len(parts) - 1):
                found = pieces.get(parts[k] + parts[k + 1])
                if found is not None and (best is None or found[1] > best):
                    best, at = found[1], k
            if best is None:
                break
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def _admissible(self, left: str, right: str) -> bool:
        if len(self.pairs) > _CACHE_PAIRS:
            self.pairs.clear()
        found = self.pairs[left, right] = self.merged(left + right) == [left, right]
        return found

    def _merge_step(self, word: str, end: int, path: list) -> tuple[float, int, str]:
        """The one piece ending here that merging leaves beside the piece before it."""
        pairs, pieces = self.pairs, self.pieces
        for start in range(end - 1, max(0, end - self.longest) - 1, -1):
            piece = word[start:end]
            if piece in pieces or end - start == 1:  # a letter without a piece is spelled in bytes
                if not start:
                    return 0.0, 0, piece
                last = path[start][2]
                found = pairs.get((last, piece))
                if found or found is None and self._admissible(last, piece):
                    return 0.0, start, piece
        raise ValueError(f"no piece of the vocabulary ends at letter {end} of {word[:50]!r}")

    def _score_step(self, word: str, end: int, path: list) -> tuple[float, int, str]:
        """The piece ending here with the highest sum of scores so far."""
        best = None
        for start in range(max(0, end - self.longest), end):
            piece = word[start:end]
            found = self.pieces.get(piece, (-1, -1e6) if end - start == 1 else None)
            if found is not None and (best is None or path[start][0] + found[1] > best[0]):
                best = (path[start][0] + found[1], start, piece)
        return best

    def solve(self, words: Iterable[str]) -> Iterator[tuple[str, list[str]]]:
        """Each word with its best pieces, in sorted order."""
        path: list[tuple[float, int, str]] = [(0.0, 0, "")]  # after each letter: score, start of the last piece, the piece
        before, step = "", self._merge_step if self.merges else self._score_step
        for word in sorted(words):
            shared, most = 0, min(len(word), len(before))
            while shared < most and word[shared] == before[shared]:
                shared += 1
            del path[shared + 1:]
            for end in range(shared + 1, len(word) + 1):
                path.append(step(word, end, path))
            parts, at = [], len(word)
            while at:
                _, start, piece = path[at]
                parts.append(piece)
                at = start
            before = word
            yield word, parts[::-1]

    def ids(self, parts: list[str]) -> list[int]:
        """Ids of pieces; a letter without a piece gives the ids of its bytes."""
        ids = []
        for p in parts:
            if p in self.pieces:
                ids.append(self.pieces[p][0])
            else:
                ids += [self.byte_ids[b] for b in p.encode()]
        return ids

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """Token ids of each text; a text begins with a mark unless it is empty."""
        cut = [_WORD.findall(MARK + t.replace(" ", MARK)) if t else [] for t in texts]
        new = self.words.missing(set().union(*cut))
        known = self.words.known
        for word, parts in self.solve(new):
            known[word] = array("i", self.ids(parts)).tobytes()
        out = [np.frombuffer(b"".join(map(known.__getitem__, words)), np.int32) for words in cut]
        for word in new:
            if len(word) > _CACHE_LENGTH:
                del known[word]
        return out

    def decoder(self) -> list[bytes]:
        """Bytes of each id; ids without text give none."""
        table = [b""] * (1 + max(chain((k for k, _ in self.pieces.values()), self.byte_ids), default=0))
        for piece, (k, _) in self.pieces.items():
            table[k] = piece.replace(MARK, " ").encode()
        for byte, k in enumerate(self.byte_ids):
            table[k] = bytes([byte])
        return table


def _with(schema: StructType, field: StructField) -> StructType:
    return StructType([*schema.fields, field])


def _encode(batches: Iterator[pa.RecordBatch], model: str) -> Iterator[pa.RecordBatch]:
    vocabulary = Vocabulary.load(model)
    for batch in batches:
        column = batch.column(batch.schema.get_field_index("text"))
        for a, b in slices(column, _SLICE):
            ids = vocabulary.encode(column.slice(a, b - a).to_pylist())
            offsets = np.concatenate([[0], np.cumsum([len(x) for x in ids])]).astype(np.int32)
            listed = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(ids) if ids else [], pa.int32()))
            part = batch.slice(a, b - a)
            yield pa.RecordBatch.from_arrays([*part.columns, listed], [*batch.schema.names, "piece_ids"])


def encode_pieces(docs: DataFrame, model: str) -> DataFrame:
    """The documents with ``piece_ids``, the ids of ``text`` under the vocabulary file ``model``.

    Null and empty texts have no ids.  A column already named ``piece_ids`` is replaced.
    """
    docs = docs.drop("piece_ids")
    return docs.mapInArrow(partial(_encode, model=model), _with(docs.schema, StructField("piece_ids", ArrayType(IntegerType()))))


def _decode(batches: Iterator[pa.RecordBatch], model: str) -> Iterator[pa.RecordBatch]:
    table = Vocabulary.load(model).decoder()
    for batch in batches:
        column = batch.column(batch.schema.get_field_index("piece_ids"))
        ids, at = column.values.to_numpy(zero_copy_only=False), column.offsets.to_pylist()
        texts = [None if missing else b"".join(map(table.__getitem__, ids[a:b].tolist())).decode("utf-8", "replace")[1:]
                 for missing, a, b in zip(column.is_null().to_pylist(), at[:-1], at[1:])]
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], [*batch.schema.names, "decoded"])


def decode_pieces(encoded: DataFrame, model: str) -> DataFrame:
    """The rows with ``decoded``, the text of ``piece_ids``; null for null, and a column of that name is replaced.

    Decoding restores the encoded text, but for letters equal to the mark, which become spaces.
    """
    encoded = encoded.drop("decoded")
    return encoded.mapInArrow(partial(_decode, model=model), _with(encoded.schema, StructField("decoded", StringType())))


def _verify(batches: Iterator[pa.RecordBatch], model: str) -> Iterator[pa.RecordBatch]:
    for batch in _decode(_encode(batches, model), model):
        plain = pc.replace_substring(pc.fill_null(batch.column("text"), ""), MARK, " ")
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column("piece_ids"), pc.equal(batch.column("decoded"), plain)], ["id", "piece_ids", "restored"])


def encode_and_verify(docs: DataFrame, model: str, doc_id: str = "doc_id") -> DataFrame:
    """Each document's id, its ``piece_ids`` and whether decoding them gives the text back."""
    kind = dict(docs.dtypes)[doc_id]
    return docs.select(doc_id, F.col("text").cast("string")).mapInArrow(partial(_verify, model=model), f"`{doc_id}` {kind}, piece_ids array<int>, restored boolean")
