"""Finding credentials by known patterns and by formats learned from what those found.

Patterns catch credentials with a telling name or prefix. Their values then teach a
grammar: values of one kind form a prefix tree, states whose outgoing frequencies do not
differ significantly are merged, and the probabilistic automaton that remains gives any
string a likelihood, as does the distribution of their lengths. Strings elsewhere that are as
likely under such a format as known credentials are, no less and no more, and likelier than
among ordinary strings, are reported as ``learned``.
"""

from __future__ import annotations

import math
import re
import string
from collections import Counter, deque
from collections.abc import Callable, Iterable
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costlens.llm.batches import map_texts, slices
from costlens.llm.scratch import stored

KINDS = ("assign", "access", "hex", "learned")
TAUGHT_VALUES = 2_000  # different values of each kind that a format is learned from
REMEMBERED = 200_000  # verdicts that a task keeps
LONGEST = 256  # strings from this length on count as equally long, and their verdicts are not kept
CONFIDENCE = 0.05  # chance of keeping apart two states that are really alike
CALIBRATION = 0.02  # share of known credentials allowed beyond each end of a format's range

_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.ASCII | re.IGNORECASE,
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
_HEX = re.compile(r"[0-9a-f]{32,}")
_NAMES = (b"passw", b"secret", b"token", b"apikey", b"api_key")
_HEX_RUN = b"0" * 32
_AS_ZERO = bytes.maketrans(b"123456789abcdef", b"0" * 15)
_JOINED = re.compile(r"[A-Za-z0-9+/_=-]+")
_CHARACTERS = string.digits + string.ascii_uppercase + string.ascii_lowercase
_THEIR_CLASSES = "0" * 10 + "A" * 26 + "f" * 6 + "z" * 20
_CLASSES = str.maketrans(_CHARACTERS, _THEIR_CLASSES)


class Span(NamedTuple):
    start: int
    end: int
    kind: str
    value: str


def known_spans(text: str) -> list[Span]:
    """Matches of the patterns, from left to right and without overlap within a kind.

    A pattern only runs over texts that hold the bytes it cannot do without.
    """
    raw, found = text.encode(), []
    if (b"=" in raw or b":" in raw) and any(name in raw.lower() for name in _NAMES):
        matches = (m for m in _ASSIGN.finditer(text) if len(m[2]) >= 8)
        found += [Span(m.start(), m.end(), "assign", m[2]) for m in matches]
    if b"AKIA" in raw:
        found += [Span(m.start(), m.end(), "access", m[0]) for m in _ACCESS.finditer(text)]
    if _HEX_RUN in raw.translate(_AS_ZERO):
        found += [Span(m.start(), m.end(), "hex", m[0]) for m in _HEX.finditer(text)]
    return sorted(found, key=lambda s: (s.start, KINDS.index(s.kind)))


def other_strings(text: str, known: list[Span]) -> list[Span]:
    """All joined strings, words included, that touch no known span."""
    found, at, reach = [], 0, 0
    for match in _JOINED.finditer(text):
        while at < len(known) and known[at].start < match.end():
            reach = max(reach, known[at].end)
            at += 1
        if reach <= match.start():
            found.append(Span(match.start(), match.end(), "learned", match[0]))
    return found


def _other_values(text: str, known: list[Span]) -> set[str]:
    return {s.value for s in other_strings(text, known)} if known else set(_JOINED.findall(text))


def _classes(value: str) -> str:
    """Letters and digits by class, other characters as they are."""
    return value.translate(_CLASSES)


class Likelihood(NamedTuple):
    """Log-probabilities of a string's character classes and length."""

    typical: float  # the mean over the characters, and the length: comparable between strings
    whole: float  # all characters and the length: comparable between formats


class Lengths:
    """How long strings are; lengths never seen share the weight of one string, short ones more of it."""

    def __init__(self, seen: Counter):
        self._seen, self._total = seen, seen.total()

    def likelihood(self, value: str, characters: float) -> Likelihood:
        n = min(len(value), LONGEST)
        length = math.log((self._seen[n] + 1 / (n + 1) / (n + 2)) / (self._total + 1))
        return Likelihood(characters / len(value) + length, characters + length)


class Automaton:
    """A probabilistic automaton; each state counts what follows and how often strings end."""

    def __init__(self, values: list[str]):
        self.next: list[dict[str, int]] = [{}]
        self.uses: list[Counter] = [Counter()]
        self._lengths = Lengths(Counter(min(len(v), LONGEST) for v in values))
        for value in values:
            state = 0
            for symbol in _classes(value):
                self.uses[state][symbol] += 1
                if symbol not in self.next[state]:
                    self.next[state][symbol] = len(self.next)
                    self.next.append({})
                    self.uses.append(Counter())
                state = self.next[state][symbol]
            self.uses[state]["end"] += 1
        self._merge_states()
        shared: Counter = sum(self.uses, Counter())
        del shared["end"]
        self._shared = {s: n / shared.total() for s, n in shared.items()}
        self._totals = [uses.total() - uses["end"] for uses in self.uses]

    def _merge_states(self) -> None:
        """Go through the tree from its root; each state joins the first kept one like it."""
        kept, edges = {0: None}, deque((0, s) for s in self.next[0])
        while edges:
            parent, symbol = edges.popleft()
            state = self.next[parent][symbol]
            if state in kept:
                continue
            twin = next((k for k in kept if self._alike(k, state)), None)
            if twin is None:
                kept[state] = None
                edges += [(state, s) for s in self.next[state]]
            else:
                self.next[parent][symbol] = twin
                edges += [(k, s) for k, s in self._fold(twin, state) if k in kept]

    def _alike(self, a: int, b: int) -> bool:
        """Whether two states, and those reached from both, differ by no more than chance."""
        open_ = [(a, b)]
        while open_:
            a, b = open_.pop()
            n, m = self.uses[a].total(), self.uses[b].total()
            if not n or not m:
                continue
            bound = math.sqrt(math.log(2 / CONFIDENCE) / 2) * (n**-0.5 + m**-0.5)
            for symbol in self.uses[a].keys() | self.uses[b].keys():
                if abs(self.uses[a][symbol] / n - self.uses[b][symbol] / m) > bound:
                    return False
            # The second state still roots a tree, so this ends.
            open_ += [(self.next[a][s], to) for s, to in self.next[b].items() if s in self.next[a]]
        return True

    def _fold(self, into: int, tree: int) -> list[tuple[int, str]]:
        """Add the counts of a tree to a state and those after it; returns the edges this adds."""
        open_, added = [(into, tree)], []
        while open_:
            into, tree = open_.pop()
            self.uses[into] += self.uses[tree]
            for symbol, to in self.next[tree].items():
                if symbol in self.next[into]:
                    open_.append((self.next[into][symbol], to))
                else:
                    self.next[into][symbol] = to
                    added.append((into, symbol))
        return added

    def likelihood(self, value: str) -> Likelihood:
        state, total = 0, 0.0
        for symbol in _classes(value):
            seen, uses = (0, 0) if state is None else (self.uses[state][symbol], self._totals[state])
            total += math.log((seen + self._shared.get(symbol, 1e-6)) / (uses + 1))
            state = None if state is None else self.next[state].get(symbol)
        return self._lengths.likelihood(value, total)


class Ordinary:
    """How character classes follow the two before them in ordinary strings, counted over all of them."""

    def __init__(self, follow: Counter, lengths: Counter):
        self._follow, self._lengths = follow, Lengths(lengths)
        self._before: Counter = Counter()
        for symbols, n in follow.items():
            self._before[symbols[:2]] += n

    def likelihood(self, value: str) -> Likelihood:
        total = 0.0
        for symbols in _threes(value):
            total += math.log((self._follow[symbols] + 0.1) / (self._before[symbols[:2]] + 1))  # about ten classes
        return self._lengths.likelihood(value, total)


def _threes(value: str) -> Iterable[str]:
    """Each character class with the two before it; spaces stand before the first."""
    padded = "  " + _classes(value)
    return map("".join, zip(padded, padded[1:], padded[2:]))


class Formats(NamedTuple):
    """Learned formats with the likelihoods that their credentials have, and ordinary strings."""

    secret: list[tuple[Automaton, float, float]]
    ordinary: list[Ordinary]

    def accepts(self, value: str) -> bool:
        found = [(a.likelihood(value), low, high) for a, low, high in self.secret]
        fits = [f.whole for f, low, high in found if low <= f.typical <= high]
        return bool(fits) and max(fits) >= max(o.likelihood(value).whole for o in self.ordinary)

    def by_classes(self) -> Callable[[str], bool]:
        """``accepts`` for many strings; those with the same character classes are judged once."""
        return _by_classes(self.accepts)


def _by_classes(judge: Callable[[str], bool]) -> Callable[[str], bool]:
    judged = lru_cache(REMEMBERED)(judge)
    # The classes of a string have the same classes themselves.
    return lambda value: judged(_classes(value)) if len(value) < LONGEST else judge(value)


def learn_formats(df: DataFrame, text: str) -> Formats:
    """Learn the formats of credentials, and of ordinary strings, from all texts.

    All texts are searched for known credentials, which label their values; of each kind
    ``TAUGHT_VALUES`` different ones are taught. Hashes draw them, so the choice depends neither on
    order nor on partitions. Words and other strings are counted in full, each as often as documents
    hold it, but for those that look like a credential: bare keys would otherwise pass for ordinary
    where a source holds many.
    """

    def make():
        def values(keys, texts):
            rows: Counter = Counter()
            for content in texts:
                known = known_spans(content)
                rows.update({(s.kind, s.value) for s in known})
                rows.update(("word" if v.isalpha() else "other", v) for v in _other_values(content, known))
            return {"kind": [k for k, _ in rows], "value": [v for _, v in rows], "documents": list(rows.values())}

        return values

    schema = "kind string, value string, documents bigint"
    found = map_texts(df.withColumn("_row", F.lit(0)), "_row", text, make, schema)
    found = stored(found.groupBy("kind", "value").agg(F.sum("documents").alias("documents")), "values")
    secret = []
    for kind in KINDS[:-1]:
        drawn = found.where(F.col("kind") == kind).orderBy(F.xxhash64("value"), "value").limit(TAUGHT_VALUES)
        values = [r["value"] for r in drawn.select("value").collect()]  # a distributed top-k
        if values:
            automaton = Automaton(values)
            known = [automaton.likelihood(v).typical for v in values]
            low, high = np.quantile(known, [CALIBRATION, 1 - CALIBRATION])
            secret.append((automaton, float(low) - 1e-9, float(high) + 1e-9))

    def like_secrets(value: str) -> bool:
        # Twice as far from the middle as known credentials: their rarer forms count as well.
        return any(
            low - (high - low) / 2 <= a.likelihood(value).typical <= high + (high - low) / 2 for a, low, high in secret
        )

    def count(batches: Iterable[pa.RecordBatch]) -> Iterable[pa.RecordBatch]:
        like, seen = _by_classes(like_secrets), Counter()
        for batch in batches:
            for kind, value, documents in zip(*(c.to_pylist() for c in batch.columns)):
                if not like(value):
                    seen[kind, f"length {min(len(value), LONGEST)}"] += documents
                    for symbols in _threes(value):
                        seen[kind, symbols] += documents
        rows = [[k for k, _ in seen], [what for _, what in seen], list(seen.values())]
        yield pa.RecordBatch.from_arrays(
            [*map(pa.array, rows, (pa.string(), pa.string(), pa.int64()))], names=["kind", "what", "n"]
        )

    # Far fewer strings differ in their classes than in their characters.
    classes = F.translate("value", _CHARACTERS, _THEIR_CLASSES).alias("value")
    others = found.where(F.col("kind").isin("word", "other")).groupBy("kind", classes).agg(F.sum("documents").alias("documents"))
    counted = others.mapInArrow(count, "kind string, what string, n bigint").groupBy("kind", "what").agg(F.sum("n").alias("n"))
    ordinary = {kind: (Counter(), Counter()) for kind in ("word", "other")}
    for row in counted.collect():  # few classes and lengths, so some thousand rows at most
        follow, lengths = ordinary[row["kind"]]
        if row["what"].startswith("length "):
            lengths[int(row["what"][7:])] = row["n"]
        else:
            follow[row["what"]] = row["n"]
    ordinary = [Ordinary(*counts) for counts in ordinary.values()]
    return Formats(secret, ordinary)


def spans(text: str, accepts: Callable[[str], bool]) -> list[Span]:
    """All credentials of a text by start: known ones, and strings of a learned format."""
    known = known_spans(text)
    values = {v for v in _other_values(text, known) if accepts(v)}
    learned = [s for s in other_strings(text, known) if s.value in values] if values else []
    return sorted(known + learned, key=lambda s: (s.start, KINDS.index(s.kind)))


def scan(df: DataFrame, key: str, text: str, formats: Formats) -> DataFrame:
    """``key`` and its ``spans`` (kind, start, end in code points, end exclusive) for every row.

    A null or empty text has no spans; repeated rows are scanned each; other columns are ignored.
    """

    def make():
        accepts = formats.by_classes()

        def find(keys, texts):
            rows = [spans(t, accepts) for t in texts]
            return {
                "key": keys,
                "spans": [[{"kind": s.kind, "start": s.start, "end": s.end} for s in r] for r in rows],
            }

        return find

    kind = df.schema[key].dataType.simpleString()
    schema = f"key {kind}, spans array<struct<kind:string,start:bigint,end:bigint>>"
    return map_texts(df, key, text, make, schema).withColumnRenamed("key", key)


def span_digests(found: DataFrame, key: str) -> DataFrame:
    """Counts of each known kind, a digest of the known spans and the list of all spans."""
    known = F.filter("spans", lambda s: s["kind"] != "learned")

    def listed(column):
        return F.array_join(
            F.transform(column, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ","
        )

    def count(kind):
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    return found.select(
        key, *map(count, KINDS[:-1]), F.sha2(listed(known).cast("binary"), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )


def redact(df: DataFrame, text: str, formats: Formats, mark: str = "[secret]") -> DataFrame:
    """Replace the value of each credential in ``text``; all columns and null texts stay."""

    def clean(content: str | None, accepts: Callable[[str], bool]) -> str | None:
        if content is None:
            return None
        parts, done = [], 0
        for span in spans(content, accepts):
            start = max(span.end - len(span.value), done)
            if span.end > done:
                parts += [content[done:start], mark] if start > done or not parts else []
                done = span.end
        return "".join([*parts, content[done:]])

    def run(batches):
        accepts = formats.by_classes()
        for batch in slices(batches, text):
            at = batch.schema.get_field_index(text)
            texts = pa.array([clean(t, accepts) for t in batch.column(text).to_pylist()], pa.string())
            yield batch.set_column(at, text, texts)

    return df.mapInArrow(run, df.schema)
