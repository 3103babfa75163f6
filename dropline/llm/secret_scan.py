"""Find credentials by fixed patterns and by formats learned from the credentials those label.

The format learner infers a probabilistic automaton: it builds the prefix tree of the examples
(as sequences of character classes) and merges states whose continuations agree within a Hoeffding
bound.  One automaton learns from labelled credentials, one from other long tokens of the same
texts.  Every long token that no pattern covers is scored by the difference of its log-likelihoods.
Examples come from all texts; of many, those are kept that show as many different shapes as possible.
"""

from __future__ import annotations

import math
import re
import zlib
from bisect import bisect_right
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dropline.llm.storage import stored

#: Kinds in the order in which spans with one start are listed; ``format`` spans are the learned ones.
KINDS = ("assign", "access", "hex", "format")
ASSIGN = re.compile(r"""(?ai:(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+))""")
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
RUN = re.compile(r"[A-Za-z0-9+/_.=@-]{16,}")
PART = re.compile(r"[^.]{16,}")
ASSIGNED_LENGTH = 6
MAIL = re.compile(r"[A-Za-z0-9+_.-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+\.?")
#: What stands before the password in an address such as scheme://user:password@host.
USER = re.compile(r"//[^\s/:@]*:")
#: Automata learn from the first so many characters of an example and judge longer tokens by stretches of that length.
STRETCH = 128
#: Different examples kept of each sort, and the least score of a learned span.
EXAMPLES, LEAST_SCORE = 1_000, 6.0
_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind's place, end) of what the fixed patterns find, in code points, sorted."""
    found = []
    if "=" in text or ":" in text:
        found += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if m.end() - m.start(2) >= ASSIGNED_LENGTH]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    return sorted(found)


def other_tokens(text: str, spans: list[tuple[int, int, int]]) -> Iterator[tuple[int, int]]:
    """(start, end) of long tokens that overlap no span.

    Tokens may hold dots, but neither begin nor end with one.  Of a token that a span overlaps, the long
    parts between dots count that none overlaps.  Mail addresses are no tokens; of anything else with an
    ``@``, such as the password and host of a connection address, the part before the last one counts.
    """
    begins, ends = [], []  # spans joined where they overlap
    for a, _, b in spans:
        if ends and a <= ends[-1]:
            ends[-1] = max(ends[-1], b)
        else:
            begins.append(a)
            ends.append(b)

    def free(start: int, end: int) -> bool:
        k = bisect_right(ends, start)
        return k == len(ends) or begins[k] >= end

    passwords = {m.end() for m in USER.finditer(text)} if "@" in text else set()
    for m in RUN.finditer(text):
        token = m[0]
        if "@" in token:
            if m.start() not in passwords and MAIL.fullmatch(token):
                continue
            token = token[:token.rindex("@")]
        start, end = m.start() + len(token) - len(token.lstrip(".")), m.start() + len(token.rstrip("."))
        if end - start < 16:
            continue
        if free(start, end):
            yield start, end
        else:
            yield from (p.span() for p in PART.finditer(text, start, end) if free(*p.span()))


_CLASSES = {c: name for name, chars in {"0": "0123456789", "a": "abcdef", "g": "ghijklmnopqrstuvwxyz",
                                        "A": "ABCDEF", "G": "GHIJKLMNOPQRSTUVWXYZ"}.items() for c in chars}


def symbols(token: str) -> list[str]:
    """Character classes of a token; punctuation stands for itself."""
    return [_CLASSES.get(c, c) for c in token]


class Automaton:
    """A deterministic automaton with transition and ending probabilities."""

    UNSEEN = math.log(1e-3)

    def __init__(self, examples: list[str], alpha: float = 0.05):
        self.ends: list[int] = [0]
        self.edges: list[dict[str, list[int]]] = [{}]  # symbol: next state, times taken
        for token in examples:
            at = 0
            for s in symbols(token):
                if s not in self.edges[at]:
                    self.edges[at][s] = [len(self.ends), 0]
                    self.ends.append(0)
                    self.edges.append({})
                self.edges[at][s][1] += 1
                at = self.edges[at][s][0]
            self.ends[at] += 1
        self._bound = math.sqrt(0.5 * math.log(2 / alpha))
        self._merge_states()

    def _seen(self, state: int) -> int:
        return self.ends[state] + sum(n for _, n in self.edges[state].values())

    def _merge_states(self) -> None:
        """Fold each frontier state into the first settled state it agrees with, else settle it."""
        settled = [0]
        while True:
            edge = next((self.edges[r][s] for r in settled for s in sorted(self.edges[r]) if self.edges[r][s][0] not in settled), None)
            if edge is None:
                return
            same = next((r for r in settled if self._agree(r, edge[0])), None)
            if same is None:
                settled.append(edge[0])
            else:
                state, edge[0] = edge[0], same
                self._fold(same, state)

    def _agree(self, a: int, b: int) -> bool:
        pairs = [(a, b)]
        while pairs:
            a, b = pairs.pop()
            n, m = self._seen(a), self._seen(b)
            slack = self._bound * (1 / math.sqrt(n) + 1 / math.sqrt(m))
            if abs(self.ends[a] / n - self.ends[b] / m) > slack:
                return False
            for s in self.edges[a].keys() | self.edges[b].keys():
                x, y = self.edges[a].get(s), self.edges[b].get(s)
                if abs((x[1] if x else 0) / n - (y[1] if y else 0) / m) > slack:
                    return False
                if x and y:
                    pairs.append((x[0], y[0]))
        return True

    def _fold(self, into: int, state: int) -> None:
        pairs = [(into, state)]
        while pairs:
            a, b = pairs.pop()
            self.ends[a] += self.ends[b]
            for s, (child, n) in self.edges[b].items():
                if s in self.edges[a]:
                    self.edges[a][s][1] += n
                    pairs.append((self.edges[a][s][0], child))
                else:
                    self.edges[a][s] = [child, n]

    def log_likelihood(self, token: str) -> float:
        """Log-probability that the automaton makes this token's classes; unseen steps cost UNSEEN and stay."""
        at, total = 0, 0.0
        for s in symbols(token):
            edge = self.edges[at].get(s)
            if edge is None:
                total += self.UNSEEN
            else:
                total += math.log(edge[1] / self._seen(at))
                at = edge[0]
        return total + (math.log(self.ends[at] / self._seen(at)) if self.ends[at] else self.UNSEEN)


class FormatModel:
    """Scores a token by how much likelier it is as a credential than as another long token."""

    def __init__(self, credentials: list[str], others: list[str]):
        self.credentials = Automaton(credentials) if credentials else None
        self.others = Automaton(others) if others else None

    def score(self, token: str) -> float:
        """Difference of log-likelihoods; of a token longer than STRETCH the mean over all its stretches."""
        if self.credentials is None:
            return -math.inf
        if len(token) > STRETCH:
            starts = [*range(0, len(token) - STRETCH, STRETCH), len(token) - STRETCH]
            return sum(self.score(token[k:k + STRETCH]) for k in starts) / len(starts)
        # Without other tokens to compare with, any class is as likely as another.
        other = self.others.log_likelihood(token) if self.others else -len(token) * math.log(8)
        return self.credentials.log_likelihood(token) - other


def shape(token: str) -> str:
    """What tokens of one format have in common: classes of characters, punctuation and about the length."""
    kinds = {"0": "0", "a": "a", "g": "a", "A": "A", "G": "A"}
    return "".join(sorted({kinds.get(c, c) for c in symbols(token)})) + str(min(len(token), 128) // 8)


def _examples(batches: Iterator[pa.RecordBatch], examples: int) -> Iterator[pa.RecordBatch]:
    """Different tokens of each sort and shape, at most ``examples``: those with the smallest checksums."""
    found: dict[tuple[bool, str], set[tuple[int, str]]] = {}

    def add(credential: bool, token: str) -> None:
        token = token[:STRETCH]
        same = found.setdefault((credential, shape(token)), set())
        same.add((zlib.crc32(token.encode()), token))
        if len(same) >= 2 * examples:
            found[credential, shape(token)] = set(sorted(same)[:examples])

    for batch in batches:
        for value in batch.column(0):
            text = value.as_py() or ""
            spans = pattern_spans(text)
            for start, kind, end in spans:
                token = (ASSIGN.match(text, start)[2] if kind == 0 else text[start:end]).strip(".")
                if len(token) >= 16:
                    add(True, token)
            for start, end in other_tokens(text, spans):
                add(False, text[start:end])
    rows = [(c, kind, order, token) for (c, kind), same in found.items() for order, token in sorted(same)[:examples]]
    yield pa.RecordBatch.from_arrays([pa.array([x[k] for x in rows], t) for k, t in enumerate((pa.bool_(), pa.string(), pa.int64(), pa.string()))],
                                     ["credential", "shape", "order", "token"])


def learn_formats(docs: DataFrame, text: str = "text", examples: int = EXAMPLES) -> FormatModel:
    """Learn from all documents, with at most ``examples`` different tokens of each sort, STRETCH characters of each.

    Every shape gives its first token before any gives its second, and so on, so rare formats are among them.
    """
    tokens = docs.select(F.col(text).cast("string")).mapInArrow(partial(_examples, examples=examples), "credential boolean, shape string, order long, token string").distinct()
    turn = F.row_number().over(Window.partitionBy("credential", "shape").orderBy("order", "token"))
    tokens = stored(tokens.withColumn("turn", turn).where(F.col("turn") <= examples), "examples")
    pick = lambda credential: [r.token for r in tokens.where(F.col("credential") == credential)
                               .orderBy("turn", "order", "token").limit(examples).collect()]
    return FormatModel(pick(True), pick(False))


def _scan(batches: Iterator[pa.RecordBatch], model, least: float) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for value in batch.column(1):
            text = value.as_py() or ""
            spans = pattern_spans(text)
            spans += [(a, 3, b) for a, b in other_tokens(text, spans) if model.value.score(text[a:b]) >= least]
            rows.append([{"kind": KINDS[k], "start": a, "end": b} for a, k, b in sorted(spans)])
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, _SPANS)], ["doc_id", "secrets"])


def find_secrets(docs: DataFrame, model: FormatModel, doc_id: str = "doc_id", text: str = "text", least: float = LEAST_SCORE) -> DataFrame:
    """For each document: its id and ``secrets``, an array of (kind, start, end) in code points.

    Spans cover the whole match, with the name it is assigned to, and are sorted by start, then kind.
    Spans of the fixed patterns may overlap each other; learned spans overlap none.  Null and empty
    texts have no spans.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kind = dict(docs.dtypes)[doc_id]
    return docs.select(doc_id, F.col(text).cast("string")).mapInArrow(
        partial(_scan, model=shared, least=least), f"`{doc_id}` {kind}, secrets array<struct<kind:string,start:long,end:long>>")


def _redact(batches: Iterator[pa.RecordBatch], model, least: float, mark: str) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        place = batch.schema.get_field_index("text")
        texts = []
        for value in batch.column(place):
            text = value.as_py()
            spans = pattern_spans(text or "")
            spans += [(a, 3, b) for a, b in other_tokens(text or "", spans) if model.value.score(text[a:b]) >= least]
            if spans:
                parts, at = [], 0
                for start, _, end in sorted(spans):
                    if start >= at:
                        parts += [text[at:start], mark]
                    at = max(at, end)
                text = "".join(parts) + text[at:]
            texts.append(text)
        yield batch.set_column(place, batch.schema.field(place), pa.array(texts, batch.schema.field(place).type))


def redact_secrets(docs: DataFrame, model: FormatModel, mark: str = "[secret]", least: float = LEAST_SCORE) -> DataFrame:
    """The documents with every found span of ``text`` replaced by ``mark``; other columns stay as they are."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return docs.mapInArrow(partial(_redact, model=shared, least=least, mark=mark), docs.schema)
