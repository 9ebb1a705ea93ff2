"""Scoring documents by how well each word fits between its neighbours.

A small network sees the words on both sides of a hidden one and predicts that word: first a
group of classes, then its class, then the word within the class, all from the same hidden layer. The sum of these
conditional log-probabilities over all words is the document's pseudo-likelihood.

The vocabulary holds the most frequent words of all documents and grows with them. All other
words are one word to the network, and a model of their letters says how likely each one is
among them. The network is trained in numpy where the documents are: each task trains a copy
on every word of all its documents, and the copies are averaged by what they saw.
"""

from __future__ import annotations

import ctypes
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import cache
from itertools import product, repeat
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costlens.llm.batches import map_texts, slices
from costlens.llm.scratch import stored

LEAST_SIZE, SIZE_FACTOR = 2**14, 4  # words kept: so many, or the factor times the root of all words
LEAST_COUNT = 2  # words seen once stand for those never seen
HELD_WORDS = 300_000  # different words that a task counts before it passes them on
HIDDEN = 32
OFFSETS = (-2, -1, 1, 2)
REACH = 2  # the farthest neighbour
# Places in a training step: few at first, then one for each SHARE words seen before.
STEP, LEAST_WORDS, MOST_WORDS, SHARE = 0.1, 2_048, 32_768, 100
PIECE = 4_096  # weights in a row when copies are averaged
NEAR = 2_048  # places whose neighbours are looked at together, so that they stay in the processor's cache
PLAIN = 60  # scores up to here have exponentials that 32 bits can hold and add up
RARE = 0  # the number of all words outside the vocabulary


class Vocabulary(NamedTuple):
    """Words by falling count, numbered from 1, and how letters follow each other in others."""

    words: list[bytes]
    counts: np.ndarray  # of all numbers, ``RARE`` first
    letters: np.ndarray  # log-probability of each byte after each other; a space ends a word

    def spelling(self, words: list[bytes]) -> float:
        """The log-probability of the letters of words outside the vocabulary."""
        codes = np.frombuffer(b" ".join([b"", *words, b""]), np.uint8)
        return float(self.letters[codes[:-1], codes[1:]].sum()) if words else 0.0


def _cut(counts: np.ndarray, parts: int) -> np.ndarray:
    """Where each of about so many parts starts, and the end: equal shares of the roots of the counts.

    Frequent members thus come to small parts, which are quick to predict, and the first is alone.
    """
    upto = np.cumsum(np.sqrt(counts[1:]))
    cuts = np.searchsorted(upto, np.arange(parts) / parts * upto[-1]) if len(upto) else []
    return np.unique([0, *(np.asarray(cuts, int) + 1), len(counts)])


def keep_to_one_thread() -> None:
    """Let numpy's matrix products run in the calling thread alone, where OpenBLAS makes them.

    Every core has a task of its own already. The matrices are small, so more threads mostly wait
    for each other, and take the time from other tasks.
    """
    maps = Path("/proc/self/maps")
    lines = maps.read_text().splitlines() if maps.exists() else []
    for path in {line.split(maxsplit=5)[5] for line in lines if "openblas" in line}:
        library = ctypes.CDLL(path)
        for prefix, suffix in product(("scipy_", ""), ("64_", "")):
            if setter := getattr(library, f"{prefix}openblas_set_num_threads{suffix}", None):
                setter(1)


def split(text: str) -> list[bytes]:
    """Words end at ASCII white space, and A-Z count as a-z."""
    return text.encode().lower().split()


def _numbers(index: dict[bytes, int], words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(index.get, words, repeat(RARE)), np.int32, len(words))


class Network:
    """The neighbours' vectors, one hidden layer, and scores of classes and of words in them.

    Texts come as one row of word numbers, in which ``edge`` twice stands before, between and
    after them. Each neighbour's share in the hidden layer is then computed once for the word
    and not again for every place it is a neighbour of.
    """

    def __init__(self, vocabulary: Vocabulary, weights: np.ndarray | None = None):
        self.edge = size = len(vocabulary.counts)  # the number of what is beyond the text
        counts = [vocabulary.counts + 0.5]  # of words, then of their classes, groups of these, and all
        self.starts = []
        for parts in (int(size**0.5) + 1, int(size**0.25) + 1):
            self.starts.append(_cut(counts[-1], parts))
            counts.append(np.add.reduceat(counts[-1], self.starts[-1][:-1]))
        self.starts.append(np.array([0, len(counts[-1])]))
        self.place = [np.arange(size)]  # of each word: its number, class, group, and 0
        for starts in self.starts:
            self.place.append(np.repeat(np.arange(len(starts) - 1), np.diff(starts))[self.place[-1]])
        wide = len(OFFSETS) * HIDDEN
        # The last column of what is chosen is how likely it is anywhere.
        shapes = [(size + 1, HIDDEN), (HIDDEN, wide), *((len(c), HIDDEN + 1) for c in counts)]
        cuts = np.cumsum([int(np.prod(s)) for s in shapes])
        fresh = weights is None
        self.weights = np.zeros(cuts[-1], np.float32) if fresh else weights.astype(np.float32)
        parts = [p.reshape(s) for p, s in zip(np.split(self.weights, cuts[:-1]), shapes)]
        self.vectors, self.mix, *self.chosen = parts
        if fresh:  # starts as the plain frequencies of all documents
            random = np.random.default_rng(0)
            self.vectors[:] = random.normal(0, 0.3, self.vectors.shape)
            self.mix[:] = random.normal(0, wide**-0.5, self.mix.shape)
            for part, own in zip(self.chosen, counts):
                part[:, -1] = np.log(own / own.sum())
        self._past = {id(p): np.ones((len(p), 1), np.float32) for p in parts}

    def row(self, documents: list[np.ndarray]) -> np.ndarray:
        """The numbers of all documents in a row."""
        gap = np.full(REACH, self.edge, np.int32)
        return np.concatenate([part for d in documents for part in (gap, d)] + [gap])

    def _hidden(self, row: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The places of the words in a row in order of class, their hidden layer, and all vectors."""
        inner = row[REACH:-REACH]
        places = np.flatnonzero(inner != self.edge)
        classes = self.place[1][inner[places]].astype(np.min_scalar_type(len(self.starts[0])))  # short ones sort fast
        places = places[np.argsort(classes, kind="stable")]
        vectors = self.vectors.take(row, 0)
        total = np.empty((len(inner), HIDDEN), np.float32)
        for start in range(0, len(inner), NEAR):
            part = total[start : start + NEAR]
            shares = vectors[start : start + len(part) + 2 * REACH] @ self.mix
            (first, own), *others = _neighbours(len(part))
            part[:] = shares[first, own]
            for near, own in others:
                part += shares[near, own]
        hidden = np.ones((len(places), HIDDEN + 1), np.float32)
        np.maximum(total.take(places, 0), 0, out=hidden[:, :-1])
        return places, hidden, vectors

    def _choices(self, targets: np.ndarray) -> Iterator[tuple[np.ndarray, slice, slice, np.ndarray]]:
        """How words in order of class are found: by group, then class, then word.

        Each choice has its weights, the words it is made for, what there is to choose from, and
        what is right for each of these words.
        """
        for part, starts, own, above in zip(self.chosen, self.starts, self.place, self.place[1:]):
            found, parents = own[targets], above[targets]
            edges = np.flatnonzero(np.diff(parents, prepend=-1, append=-1))
            for start, end in zip(edges[:-1].tolist(), edges[1:].tolist()):
                first, last = starts[parents[start] :][:2].tolist()
                if last - first > 1:
                    yield part, slice(start, end), slice(first, last), found[start:end] - first

    def log_probabilities(self, row: np.ndarray) -> np.ndarray:
        """The log-probability of each word in a row given its neighbours."""
        out = np.zeros(len(row) - 2 * REACH)
        for start in range(0, len(out), MOST_WORDS):
            part = row[start : start + MOST_WORDS + 2 * REACH]
            places, hidden, _ = self._hidden(part)
            fits = np.zeros(len(places))
            for weights, words, among, right in self._choices(part[REACH:-REACH][places]):
                fits[words] += _log_share(hidden[words] @ weights[among].T, right)
            out[start + places] = fits
        return out[row[REACH:-REACH] != self.edge]

    def train(self, row: np.ndarray) -> int:
        """One step on all words in a row, each row of weights at a rate that falls with its past slopes."""
        places, hidden, vectors = self._hidden(row)
        back = np.zeros_like(hidden)
        for weights, words, among, right in self._choices(row[REACH:-REACH][places]):
            back[words] += self._learn(weights, among, hidden[words], right)
        back *= hidden > 0
        total = np.zeros((len(row) + 2 * REACH, HIDDEN), np.float32)  # of the row's places, and beyond both ends
        total[places + 2 * REACH] = back[:, :-1]
        slopes, mixed = np.empty_like(vectors), np.zeros_like(self.mix)
        shares = np.empty((NEAR, self.mix.shape[1]), np.float32)
        for start in range(0, len(row), NEAR):
            part = vectors[start : start + NEAR]
            for i, offset in enumerate(OFFSETS):
                first = start + REACH - offset
                shares[: len(part), i * HIDDEN : (i + 1) * HIDDEN] = total[first : first + len(part)]
            np.matmul(shares[: len(part)], self.mix.T, out=slopes[start : start + NEAR])
            mixed += part.T @ shares[: len(part)]
        self._move(self.mix, slice(None), mixed)
        order = np.argsort(row, kind="stable")
        numbers, starts = np.unique(row[order], return_index=True)
        self._move(self.vectors, numbers, np.add.reduceat(slopes.take(order, 0), starts, 0))
        return len(places)

    def _learn(self, part: np.ndarray, rows: slice, hidden: np.ndarray, chosen: np.ndarray) -> np.ndarray:
        """Move the weights that choose among ``rows``, and return the slopes of the hidden layer."""
        weights = part[rows]
        error = hidden @ weights.T
        _, sums = _exponentials(error)
        error[np.arange(len(error)), chosen] -= sums
        shrink = (1 / sums)[:, None]  # turns exponentials into predicted shares less the true ones
        back = error @ weights
        back *= shrink
        self._move(part, rows, error.T @ (hidden * shrink))
        return back

    def _move(self, part: np.ndarray, rows: slice | np.ndarray, slope: np.ndarray) -> None:
        past = self._past[id(part)]
        seen = past[rows] + np.vecdot(slope, slope)[:, None] / slope.shape[1]
        past[rows] = seen
        slope *= STEP / np.sqrt(seen)
        part[rows] -= slope


def _neighbours(words: int) -> list[tuple[slice, slice]]:
    """For each offset: where the neighbours of all words in a row are, and their columns."""
    return [
        (slice(REACH + offset, REACH + offset + words), slice(i * HIDDEN, (i + 1) * HIDDEN))
        for i, offset in enumerate(OFFSETS)
    ]


@cache
def _ones(size: int) -> np.ndarray:
    return np.ones(size, np.float32)


def _exponentials(scores: np.ndarray) -> tuple[np.ndarray | float, np.ndarray]:
    """Turn scores into exponentials in place; what was taken off each row before, and the sums after."""
    ones = _ones(scores.shape[1])
    if max(scores.max(), -scores.min()) < PLAIN:
        np.exp(scores, out=scores)
        return 0.0, scores @ ones
    most = scores.max(1, keepdims=True)
    scores -= most
    np.exp(scores, out=scores)
    return most[:, 0], scores @ ones


def _log_share(scores: np.ndarray, chosen: np.ndarray) -> np.ndarray:
    own = scores[np.arange(len(scores)), chosen]
    most, sums = _exponentials(scores)
    return own - most - np.log(sums)


class Model(NamedTuple):
    vocabulary: Vocabulary
    weights: np.ndarray
    trained_words: int  # words that the network learned to predict


def _texts(df: DataFrame, text: str) -> DataFrame:
    return df.select(F.coalesce(F.col(text), F.lit("")).alias("text"))


def learn_vocabulary(df: DataFrame, text: str) -> Vocabulary:
    """Count the words of all texts and keep the most frequent ones.

    All words of the same count are kept or left out together, so no order decides.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows():
            return pa.RecordBatch.from_arrays(
                [pa.array(list(held), pa.binary()), pa.array(list(held.values()), pa.int64())], names=["word", "n"]
            )

        held: Counter[bytes] = Counter()
        for batch in slices(batches, "text"):
            for content in batch["text"].to_pylist():
                held.update(split(content))
            if len(held) > HELD_WORDS:
                yield rows()
                held.clear()
        yield rows()

    counted = _texts(df, text).mapInArrow(count, "word binary, n bigint")
    counted = stored(counted.groupBy("word").agg(F.sum("n").alias("n")), "words")
    sizes = {r["n"]: r["count"] for r in counted.groupBy("n").count().collect()}  # few different counts
    total = sum(n * words for n, words in sizes.items())
    room, least = max(LEAST_SIZE, int(SIZE_FACTOR * total**0.5)), max(sizes, default=0) + 1
    for n in sorted(sizes, reverse=True):
        room -= sizes[n]
        if room < 0 or n < LEAST_COUNT:
            break
        least = n
    kept = sorted(((r["n"], r["word"]) for r in counted.where(F.col("n") >= least).collect()), reverse=True)

    def follow(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = np.zeros(2**16)
        for batch in batches:
            words, n = batch["word"].to_pylist(), batch["n"].to_numpy()
            codes = np.frombuffer(b" ".join([b"", *words, b""]), np.uint8).astype(np.int64)
            times = np.repeat(n, [len(w) + 1 for w in words])
            pairs += np.bincount(codes[:-1] * 256 + codes[1:], times, 2**16) if words else 0
        used = np.flatnonzero(pairs)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(pairs[used])], names=["pair", "n"])

    rare = counted.where(F.col("n") < least).mapInArrow(follow, "pair bigint, n double")
    pairs = np.full(2**16, 0.01)  # letters never seen together keep a small probability
    for row in rare.groupBy("pair").agg(F.sum("n").alias("n")).collect():  # 65,536 rows at most
        pairs[row["pair"]] += row["n"]
    pairs = pairs.reshape(256, 256)
    counts = np.array([total - sum(n for n, _ in kept), *(n for n, _ in kept)], float)
    letters = np.log(pairs / pairs.sum(1, keepdims=True)).astype(np.float32)
    return Vocabulary([bytes(w) for _, w in kept], counts, letters)


def _index(vocabulary: Vocabulary) -> dict[bytes, int]:
    return {word: number for number, word in enumerate(vocabulary.words, 1)}


def fit(df: DataFrame, text: str) -> Model:
    """Count the words of all documents and train the network on all of them."""
    vocabulary = learn_vocabulary(df, text)

    def pieces(sums: dict[int, tuple[int, np.ndarray]]) -> pa.RecordBatch:
        rows = [(k, seen, total.astype(np.float32).tobytes()) for k, (seen, total) in sums.items()]
        columns = [[r[i] for r in rows] for i in range(3)]
        kinds = (pa.int64(), pa.int64(), pa.binary())
        return pa.RecordBatch.from_arrays([*map(pa.array, columns, kinds)], names=["piece", "seen", "mean"])

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keep_to_one_thread()
        network, index, random, seen = Network(vocabulary), _index(vocabulary), np.random.default_rng(0), 0
        rest = network.row([])
        for batch in slices(batches, "text"):
            found = [_numbers(index, split(t)) for t in batch["text"].to_pylist()]
            row = network.row([found[i] for i in random.permutation(len(found))])
            rest = np.concatenate([rest[:-REACH], row])
            while len(rest) >= (size := min(max(LEAST_WORDS, seen // SHARE), MOST_WORDS)) + 2 * REACH:
                seen += network.train(rest[: size + 2 * REACH])
                rest = rest[size:]
        if (rest[REACH:] != network.edge).any():
            seen += network.train(rest)
        if seen:
            cuts = range(PIECE, len(network.weights), PIECE)
            yield pieces({k: (seen, part) for k, part in enumerate(np.split(network.weights, cuts))})

    def average(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, tuple[int, np.ndarray]] = {}
        for batch in batches:
            for piece, seen, mean in zip(*(c.to_pylist() for c in batch.columns)):
                before, total = sums.get(piece, (0, 0.0))
                sums[piece] = before + seen, total + seen * np.frombuffer(mean, np.float32).astype(float)
        yield pieces({k: (seen, total / seen) for k, (seen, total) in sums.items()})

    schema = "piece bigint, seen bigint, mean binary"
    copies = _texts(df, text).mapInArrow(train, schema)
    found = copies.repartition("piece").mapInArrow(average, schema).collect()  # one network in all
    parts = [np.frombuffer(r["mean"], np.float32) for r in sorted(found, key=lambda r: r["piece"])]
    if not parts:
        return Model(vocabulary, Network(vocabulary).weights, 0)
    return Model(vocabulary, np.concatenate(parts), found[0]["seen"])


def score(df: DataFrame, key: str, text: str, model: Model) -> DataFrame:
    """``key, n_words, log_likelihood, mean_log_likelihood`` of every row.

    ``log_likelihood`` sums the log-probability of each word given its neighbours. A null or
    empty text has no words, a sum of 0 and a null mean; repeated rows are scored each; other
    columns are ignored.
    """

    def make():
        keep_to_one_thread()
        network, index = Network(model.vocabulary, model.weights), _index(model.vocabulary)

        def apply(keys, texts):
            words = [split(t) for t in texts]
            sizes, numbers = [len(w) for w in words], [_numbers(index, w) for w in words]
            upto = np.cumsum(np.append(0.0, network.log_probabilities(network.row(numbers))))
            ends = np.cumsum([0, *sizes])
            rare = ([d[i] for i in np.flatnonzero(n == RARE).tolist()] for d, n in zip(words, numbers))
            spelled = [model.vocabulary.spelling(d) for d in rare]
            sums = (upto[ends[1:]] - upto[ends[:-1]] + spelled).tolist()
            return {
                "key": keys, "n_words": sizes, "log_likelihood": sums,
                "mean_log_likelihood": [s / n if n else None for s, n in zip(sums, sizes)],
            }

        return apply

    kind = df.schema[key].dataType.simpleString()
    schema = f"key {kind}, n_words bigint, log_likelihood double, mean_log_likelihood double"
    return map_texts(df, key, text, make, schema).withColumnRenamed("key", key)
