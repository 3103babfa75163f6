"""Count the tokens of texts with a byte-level BPE tokenizer compiled into finite-state transducers.

Tokens are counted without making any.  Two deterministic transducers do it, both compiled from the
tokenizer's file:

* The cutter reads classes of characters and marks where a word begins.  It has eight states, so what a
  chunk of text does to it is a map from eight states to eight states.  Few such maps can come about, so
  they are numbered and composed by looking up pairs of them.  The maps of all chunks are made side by
  side, and a parallel prefix scan over them tells each chunk the state it begins in.
* The counter reads the bytes of one word.  Each transition carries how many tokens more (or fewer) the
  bytes so far have with this byte than without, so the sum along a word is its number of tokens.  Its
  states are compiled when a text first needs them and thrown away together when there are too many.

Merging bytes in the order of their ranks gives one token sequence for every beginning of a word, and a
sequence is that of its text if no two neighbours in it would have merged across their border.  So all the
counter has to remember are the places where a token that is still incomplete may have begun, each with
the token before it.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dropline.llm.word_cache import WordCache
from dropline.llm.words import mix, seeds, slices

# Classes of characters, and what the cutter reads: the class with what follows it in the text.
LETTER, NUMBER, OTHER, SPACE, UNKNOWN = 0, 1, 2, 3, 255
SHORT_ENDING, LONG_ENDING, JOINING_SPACE, LAST_SPACE, INNER_SPACE = 3, 4, 5, 6, 7
SYMBOLS = 8
#: English endings that are words of their own after an apostrophe, by their number of letters.
ENDINGS = (("s", "t", "m", "d"), ("re", "ve", "ll"))
# The cutter's states.
CLOSED, IN_LETTERS, IN_NUMBERS, IN_OTHERS, AFTER_SPACE, IN_SPACES, ONE_MORE, TWO_MORE = range(8)
CHUNK = 64
#: Characters cut at once; transitions that the counter keeps.
MOST_CHARACTERS, MOST_TRANSITIONS = 1 << 20, 500_000
_OPEN = {LETTER: IN_LETTERS, NUMBER: IN_NUMBERS, OTHER: IN_OTHERS}
#: Added to the change of a count, which may be negative: a token has up to so many bytes.
FEWER = 1 << 15
_PLACE = seeds(41, 1 << 10)
_BETWEEN_WORDS = re.compile(r"(?<=\S) (?=\S)")


def cutter_tables() -> tuple[np.ndarray, np.ndarray]:
    """For each state and symbol, the next state and whether a word begins; symbols from SYMBOLS on begin a text."""
    then, begins = np.zeros((8, 2 * SYMBOLS), np.uint8), np.ones((8, 2 * SYMBOLS), bool)
    for state in range(8):
        for symbol, own in _OPEN.items():
            begins[state, symbol] = state not in (own, AFTER_SPACE)
            then[state, symbol] = own
        for symbol, ending in ((SHORT_ENDING, ONE_MORE), (LONG_ENDING, TWO_MORE)):
            inside = state in (IN_OTHERS, AFTER_SPACE)  # an apostrophe after other signs is one of them
            begins[state, symbol] = not inside
            then[state, symbol] = IN_OTHERS if inside else ending
        then[state, JOINING_SPACE], then[state, LAST_SPACE], then[state, INNER_SPACE] = AFTER_SPACE, CLOSED, IN_SPACES
        begins[state, INNER_SPACE] = state != IN_SPACES
    for state, after in ((ONE_MORE, CLOSED), (TWO_MORE, ONE_MORE)):
        then[state, LETTER], begins[state, LETTER] = after, False
    then[:, SYMBOLS:] = then[CLOSED, :SYMBOLS]
    begins[:, SYMBOLS:] = True
    return then, begins


_THEN, _BEGINS = cutter_tables()


def state_maps() -> tuple[np.ndarray, np.ndarray]:
    """All maps that sequences of symbols can make of the states, and the number of each map followed by each other.

    Map 0 leaves every state as it is; the map of symbol k is map k + 1 or an earlier equal one.
    """
    known = {tuple(range(8)): 0}
    symbols = [tuple(column.tolist()) for column in _THEN.T]
    queue = list(known)
    for one in queue:
        for symbol in symbols:
            after = tuple(symbol[state] for state in one)
            if after not in known:
                known[after] = len(known)
                queue.append(after)
    maps = np.array(list(known), np.uint8)
    followed = [[known[tuple(second[first].tolist())] for second in maps] for first in maps]
    return maps, np.array(followed, np.uint16)


_MAPS, _FOLLOWED = state_maps()
_OF_SYMBOL = np.array([np.flatnonzero((_MAPS == column).all(axis=1))[0] for column in _THEN.T], np.uint16)
_STEP = np.ascontiguousarray(_FOLLOWED[:, _OF_SYMBOL]).reshape(-1)
_NEXT = _THEN.reshape(-1)


def states_before(symbols: np.ndarray) -> np.ndarray:
    """The cutter's state before each symbol, by composing the state maps of chunks."""
    n = len(symbols)
    grid = np.full(-(-max(n, 1) // CHUNK) * CHUNK, SYMBOLS, np.uint8)
    grid[:n] = symbols
    columns = np.ascontiguousarray(grid.reshape(-1, CHUNK).T)
    chunk = np.zeros(columns.shape[1], np.uint16)
    for column in columns:
        chunk = _STEP[chunk * np.uint16(2 * SYMBOLS) + column]
    reach = 1
    while reach < len(chunk):
        chunk = np.concatenate([chunk[:reach], _FOLLOWED[chunk[:-reach], chunk[reach:]]])
        reach *= 2
    state = np.concatenate([[CLOSED], _MAPS[chunk[:-1], CLOSED]]).astype(np.uint8)
    out = np.empty_like(columns)
    for k, column in enumerate(columns):
        out[k] = state
        state = _NEXT[state * np.uint8(2 * SYMBOLS) + column]
    return out.T.reshape(-1)[:n]


class Cutter:
    """Cuts texts into the words that a byte-level tokenizer merges bytes in."""

    def __init__(self, pre_tokenizer):
        self.pre_tokenizer = pre_tokenizer
        self.classes = np.full(0x110000, UNKNOWN, np.uint8)

    def _classify(self, codes: np.ndarray) -> None:
        """Ask the tokenizer itself, whose tables of characters may be older or newer than Python's."""
        text = "".join(f"a{chr(c)}!\n" for c in codes)
        digits = "".join(f"1{chr(c)}!\n" for c in codes)
        first, second = (np.zeros(4 * len(codes) + 1, bool) for _ in range(2))
        for begins, probe in ((first, text), (second, digits)):
            begins[[at for _, (at, _) in self.pre_tokenizer.pre_tokenize_str(probe)]] = True
        own, after = np.arange(len(codes)) * 4 + 1, np.arange(len(codes)) * 4 + 2
        self.classes[codes] = np.select([~first[own], ~second[own], ~first[after] & (codes != 0x20)], [LETTER, NUMBER, OTHER], SPACE)

    def cut(self, codes: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Where words begin in the characters ``codes`` of several texts, none of them empty, that end at ``ends``."""
        kinds = self.classes[codes]
        if kinds.max() == UNKNOWN:
            self._classify(np.unique(codes[kinds == UNKNOWN]))
            kinds = self.classes[codes]
        begins_text = np.zeros(len(codes) + 2, bool)
        begins_text[0], begins_text[ends] = True, True
        symbols = self._symbols(codes, kinds, begins_text)
        return np.flatnonzero(_BEGINS[states_before(symbols), symbols])

    def _symbols(self, codes: np.ndarray, kinds: np.ndarray, begins_text: np.ndarray) -> np.ndarray:
        n = len(codes)
        symbols = kinds.copy()
        space = np.append(kinds == SPACE, True)
        inner = space[1:] | begins_text[1:n + 1]  # more space follows, or nothing
        symbols[space[:-1]] = np.where(inner, INNER_SPACE, np.where(codes == 0x20, JOINING_SPACE, LAST_SPACE))[space[:-1]]
        quotes = np.flatnonzero(codes == ord("'"))
        padded = np.append(codes, [0, 0])
        for endings, symbol in zip(ENDINGS, (SHORT_ENDING, LONG_ENDING)):
            for ending in endings:
                fits = np.ones(len(quotes), bool)
                for k, letter in enumerate(ending, 1):
                    at = np.minimum(quotes + k, n + 1)
                    fits &= (padded[at] == ord(letter)) & ~begins_text[at]
                symbols[quotes[fits]] = symbol
        return symbols + SYMBOLS * begins_text[:n].astype(np.uint8)


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a vocabulary file: itself if it prints, else the next one from U+0100 on."""
    printed = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in printed]
    return {chr(b): b for b in printed} | {chr(0x100 + k): b for k, b in enumerate(hidden)}


class Counter:
    """The number of tokens of a word, by a transducer over its bytes whose states are compiled on demand."""

    def __init__(self, vocabulary: dict[str, int], merges: list[tuple[str, str]]):
        letters = byte_letters()
        self.merges = {(vocabulary[a], vocabulary[b]): rank for rank, (a, b) in enumerate(merges)}
        made = {vocabulary[a + b]: (vocabulary[a], vocabulary[b], rank) for rank, (a, b) in enumerate(merges)}
        if len(made) < len(merges) or any(made.get(part, (0, 0, -1))[2] >= rank for (a, b), rank in self.merges.items() for part in (a, b)):
            raise ValueError("every merge must make a new token of earlier ones")
        never = len(merges)
        # The pieces that end (begin) a token as it is merged, each with the rank of the merge that takes it up.
        self.right: dict[int, list[tuple[int, int]]] = {}
        self.left: dict[int, list[tuple[int, int]]] = {}
        self.children: list[dict[int, int]] = [{}]
        self.token = [-1]
        for text, token in sorted(vocabulary.items(), key=lambda x: made.get(x[1], (0, 0, -1))[2]):
            if token in made:
                a, b, rank = made[token]
                self.right[token] = [(token, never), *((p, min(until, rank)) for p, until in self.right[b])]
                self.left[token] = [(token, never), *((p, min(until, rank)) for p, until in self.left[a])]
                if not self.apart(a, b, rank):
                    continue  # its own bytes merge in another way
            else:
                self.right[token] = self.left[token] = [(token, never)]
            node = 0
            for letter in text:
                node = self.children[node].setdefault(letters[letter], len(self.children))
                if node == len(self.children):
                    self.children.append({})
                    self.token.append(-1)
            self.token[node] = token
        self.forget()

    def apart(self, a: int, b: int, before: int) -> bool:
        """Whether no merge of a rank below ``before`` crosses the border between the tokens ``a`` and ``b``.

        Of equal pairs the one further left merges first.
        """
        for x, x_until in self.right[a]:
            for y, y_until in self.left[b]:
                rank = self.merges.get((x, y))
                if rank is not None and rank < before and rank < x_until and rank <= y_until:
                    return False
        return True

    def forget(self) -> None:
        """Back to the first state: one token may have begun, at the word's first byte."""
        self.states: list[tuple[int, ...]] = [(0, -1, 0)]
        self.numbers = {self.states[0]: 0}
        self.transitions: dict[int, int] = {}

    def _compile(self, state: int, byte: int) -> int:
        """Next state, and how many tokens more the word so far has with this byte, in one number.

        A state lists the places where a token may have begun, by three numbers each: how far its bytes lead
        into the vocabulary, the token before it, and how many tokens the word now has beyond those before
        that place.
        """
        alive, last, more = [], None, 0
        places = iter(self.states[state])
        for node, before, since in zip(places, places, places):
            node = self.children[node].get(byte)
            if node is None:
                continue
            token = self.token[node]
            if last is None and token >= 0 and (before < 0 or self.apart(before, token, len(self.merges))):
                last, more = token, 1 - since
            if self.children[node]:
                alive.append((node, before, since))
        after = (*(x for node, before, since in alive for x in (node, before, since + more)), 0, last, 0)
        number = self.numbers.setdefault(after, len(self.states))
        if number == len(self.states):
            self.states.append(after)
        return self.transitions.setdefault(state << 8 | byte, number << 16 | more + FEWER)

    def count(self, word: str) -> int:
        if len(self.transitions) > MOST_TRANSITIONS:
            self.forget()
        state, total, get = 0, 0, self.transitions.get
        data = word.encode("utf-8", "surrogatepass")
        for byte in data:
            step = get(state << 8 | byte) or self._compile(state, byte)
            state = step >> 16
            total += step & 0xFFFF
        return total - FEWER * len(data)


class TokenCounter:
    """Numbers of tokens as a byte-level BPE file gives them, one for each Python worker and file."""

    made: dict[str, TokenCounter] = {}

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(path)
        rules = json.loads(tokenizer.to_str())
        model, before = rules["model"], rules["pre_tokenizer"] or {}
        plain = before.get("type") == "ByteLevel" and before["use_regex"] and not before["add_prefix_space"] and not rules["normalizer"]
        if model["type"] != "BPE" or not plain or model.get("dropout") or model.get("ignore_merges"):
            raise ValueError("only plain byte-level BPE can be compiled")
        added = [t for t in rules["added_tokens"] if t["content"]]
        if any(t[option] for t in added for option in ("single_word", "lstrip", "rstrip")):
            raise ValueError("added tokens that depend on what is around them cannot be compiled")
        # Longer added tokens first: they win where two begin at one place.
        self.added = re.compile("|".join(re.escape(t["content"]) for t in sorted(added, key=lambda t: -len(t["content"]))) or "(?!)")
        self.cutter = Cutter(tokenizer.pre_tokenizer)
        self.counter = Counter(model["vocab"], [tuple(m) for m in model["merges"]])
        self.known = WordCache()

    @classmethod
    def of(cls, path: str) -> TokenCounter:
        if path not in cls.made:
            cls.made[path] = cls(path)
        return cls.made[path]

    def count(self, texts: list[str | None]) -> np.ndarray:
        """The number of tokens of each text."""
        totals = np.zeros(len(texts), np.int64)
        owners, pieces, size = [], [], 0
        for k, text in enumerate(texts):
            between = self.added.split(text) if text else []
            totals[k] = max(0, len(between) - 1)  # each added token is one
            for piece in filter(None, between):
                for part in _parts(piece):
                    owners.append(k)
                    pieces.append(part)
                    size += len(part)
                    if size >= MOST_CHARACTERS:
                        self._add(totals, owners, pieces)
                        owners, pieces, size = [], [], 0
        self._add(totals, owners, pieces)
        return totals

    def _add(self, totals: np.ndarray, owners: list[int], pieces: list[str]) -> None:
        if not pieces:
            return
        joined, ends = "".join(pieces), np.cumsum([len(p) for p in pieces])
        codes = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)
        begin = self.cutter.cut(codes, ends)
        hashes, at, which = np.unique(_hashes(codes, begin), return_index=True, return_inverse=True)
        hashes, end = hashes.tolist(), np.append(begin[1:], len(codes))
        known = self.known
        new = known.missing(set(hashes))
        for k in [k for k, h in enumerate(hashes) if h in new]:
            known.known[hashes[k]] = self.counter.count(joined[begin[at[k]]:end[at[k]]])
        counts = np.array(list(map(known.known.__getitem__, hashes)), np.int64)
        sums = np.concatenate([[0], np.cumsum(counts[which])])
        np.add.at(totals, owners, np.diff(sums[np.searchsorted(begin, ends)], prepend=0))


def _hashes(codes: np.ndarray, begin: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word's characters and their places."""
    length = np.diff(np.append(begin, len(codes)))
    place = np.arange(len(codes)) - np.repeat(begin, length)
    far = place >= len(_PLACE)
    factors = _PLACE[place & len(_PLACE) - 1]
    if far.any():
        factors[far] = mix(place[far]) | np.uint64(1)
    return mix(np.add.reduceat((codes + np.uint64(1)) * factors, begin) + length.astype(np.uint64))


def _parts(text: str) -> Iterator[str]:
    """Stretches of a long text that are cut alike on their own: a word begins at every single space."""
    begin = 0
    while len(text) - begin > MOST_CHARACTERS:
        space = _BETWEEN_WORDS.search(text, begin + MOST_CHARACTERS)
        if space is None:
            break
        yield text[begin:space.start()]
        begin = space.start()
    yield text[begin:]


def _count(batches: Iterator[pa.RecordBatch], tokenizer: str) -> Iterator[pa.RecordBatch]:
    counter = TokenCounter.of(tokenizer)
    for batch in batches:
        texts = batch.column(2)
        counts = [counter.count(texts.slice(a, b - a).to_pylist()) for a, b in slices(texts, MOST_CHARACTERS)]
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(np.concatenate([np.zeros(0, np.int64), *counts]))], ["id", "n_bytes", "n_tokens"])


def token_counts(docs: DataFrame, tokenizer: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """For each row: its id, n_bytes (UTF-8) and n_tokens, as the tokenizer file at ``tokenizer`` encodes the text.

    No begin or end token is counted.  The strings of added tokens count as one token each.  Null and
    empty texts have no bytes and no tokens; rows with the same or no id are counted one by one.
    """
    kind = dict(docs.dtypes)[doc_id]
    whole = F.coalesce(F.col(text).cast("string"), F.lit(""))
    return docs.select(F.col(doc_id).alias("id"), F.octet_length(whole).cast("long").alias("n_bytes"), whole.alias("text")) \
        .mapInArrow(partial(_count, tokenizer=tokenizer), f"id {kind}, n_bytes long, n_tokens long").withColumnRenamed("id", doc_id)
