"""Quality rules: text statistics, two fixed rules and an isolation forest over the rest.

Random splits isolate an unusual document after few steps. The forest grows on documents
labelled good; the mean path length at which a document is too unusual is the one that best
separates labelled good from labelled bad documents while it keeps nearly all good ones.
"""

from __future__ import annotations

from collections import Counter
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from costlens.llm.batches import filter_texts, map_texts
from costlens.llm.labelled import labelled_sample

FITTED_ROWS = 10_000  # labelled documents of each class that the forest and threshold are fitted on
TREES, TREE_ROWS, DEEPEST = 100, 256, 12
MARGIN = 0.1  # of a feature's range over all fitted documents
MOST_GOOD_LOST = 0.005
LEAST_WORDS, MOST_REPEATED = 50, 0.5

_SPACE = b" \t\n\x0b\x0c\r"
_CONTINUED = bytes(range(0x80, 0xC0))
_SYMBOLS = b"#*$%&|<>"


def _all_but(kept: bytes) -> bytes:
    return bytes(set(range(256)) - set(kept))


_NOT_SYMBOL = _all_but(_SYMBOLS)
_NOT_CAPITAL = _all_but(bytes(range(65, 91)))
STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def repeated_words(words: list[bytes]) -> int:
    """Words that stand in a window of three words found at least twice."""
    windows = list(zip(words, words[1:], words[2:]))
    if len(set(windows)) == len(windows):
        return 0
    times = Counter(windows)
    twice = np.array([times[w] > 1 for w in windows])
    covered = np.zeros(len(words), bool)
    for shift in range(3):
        covered[shift : shift + len(twice)] |= twice
    return int(covered.sum())


def measures(text: str) -> tuple[list[int], list[float]]:
    """The ``STATISTICS`` of a text, and the features that the forest splits on."""
    raw = text.encode()
    words = raw.split()
    lines = [line for line in raw.split(b"\n") if line.strip(_SPACE)]
    letters = len(raw.translate(None, _SPACE + _CONTINUED))
    symbols = len(raw.translate(None, _NOT_SYMBOL))
    doubled, repeated = len(lines) - len(set(lines)), repeated_words(words)
    size, chars = max(len(words), 1), max(letters, 1)
    features = [
        letters / size,
        symbols / size,
        repeated / size,
        len(raw.translate(None, _NOT_CAPITAL)) / chars,
    ]
    return [len(words), letters, symbols, doubled, repeated], features


def _usual_depth(rows: np.ndarray) -> np.ndarray:
    """Mean depth of a random search tree of so many rows."""
    n = np.maximum(rows, 2)
    return np.where(rows > 1, 2 * (np.log(n - 1) + np.euler_gamma) - 2 * (n - 1) / n, 0)


class Forest(NamedTuple):
    """Trees as arrays, one row each; the children of node i are 2i+1 and 2i+2."""

    feature: np.ndarray  # -1 for leaves
    split: np.ndarray
    depth: np.ndarray

    @classmethod
    def grow(cls, rows: np.ndarray, spread: np.ndarray, seed: int = 0) -> Forest:
        """Each split is uniform over the range of its rows with a margin on both sides.

        The margin, ``spread`` by feature, lets splits fall between usual documents and unusual
        ones that are not among ``rows``.
        """
        random = np.random.default_rng(seed)
        nodes = 2 ** (DEEPEST + 1) - 1
        feature = np.full((TREES, nodes), -1)
        split, depth = np.zeros((2, TREES, nodes))
        for tree in range(TREES):
            open_ = [(0, 0, random.permutation(len(rows))[:TREE_ROWS])]
            while open_:
                node, level, own = open_.pop()
                depth[tree, node] = level + _usual_depth(np.array(len(own)))
                if len(own) < 2 or level == DEEPEST:
                    continue
                column = random.integers(rows.shape[1])
                low, high = rows[own, column].min(), rows[own, column].max()
                feature[tree, node] = column
                split[tree, node] = at = random.uniform(low - spread[column], high + spread[column])
                below = rows[own, column] < at
                open_ += [(2 * node + 1, level + 1, own[below]), (2 * node + 2, level + 1, own[~below])]
        return cls(feature, split, depth)

    def path_lengths(self, rows: np.ndarray) -> np.ndarray:
        """The mean path length of each row; short ones are unusual."""
        trees, node = np.arange(len(self.feature)), np.zeros((len(rows), len(self.feature)), int)
        for _ in range(DEEPEST):
            feature = self.feature[trees, node]
            right = np.take_along_axis(rows, np.maximum(feature, 0), 1) >= self.split[trees, node]
            node = np.where(feature < 0, node, 2 * node + 1 + right)
        return self.depth[trees, node].mean(1)


class Rules(NamedTuple):
    forest: Forest | None
    shortest_path: float


def fit(df: DataFrame, labels: DataFrame, key: str, text: str, good: str) -> Rules:
    """Fit the forest on good documents and its threshold on good and bad ones.

    Uses at most ``FITTED_ROWS`` labelled documents of each class. Without good ones there is
    no forest and only the fixed rules hold.
    """

    def make():
        return lambda keys, texts: {"label": keys, "features": [measures(t)[1] for t in texts]}

    sample = labelled_sample(df, labels, key, text, good, FITTED_ROWS)
    rows = map_texts(sample, "label", "text", make, "label int, features array<double>").toPandas()
    is_good = rows["label"].to_numpy() == 1
    if not is_good.any():
        return Rules(None, 0.0)
    features = np.array(rows["features"].tolist())
    order = np.lexsort(features.T)  # the same forest however the rows arrive
    features, is_good = features[order], is_good[order]
    forest = Forest.grow(features[is_good], np.ptp(features, axis=0) * MARGIN)
    paths = forest.path_lengths(features)
    least = float(np.quantile(paths[is_good], MOST_GOOD_LOST))
    tried = np.unique(paths[paths <= least])
    if is_good.all() or not len(tried):
        return Rules(forest, least)
    caught = np.searchsorted(np.sort(paths[~is_good]), tried) / (~is_good).sum()
    lost = np.searchsorted(np.sort(paths[is_good]), tried) / is_good.sum()
    return Rules(forest, float(tried[np.argmax(caught - 5 * lost)]))


def _verdicts(texts: list[str], rules: Rules) -> dict[str, np.ndarray]:
    both = [measures(t) for t in texts]
    counts = np.array([c for c, _ in both], np.int64).reshape(-1, len(STATISTICS))
    words, repeated = counts[:, 0], counts[:, -1]
    failed = (words < LEAST_WORDS) | (repeated > MOST_REPEATED * words)
    paths = np.full(len(texts), np.inf)
    if rules.forest is not None:
        paths = rules.forest.path_lengths(np.array([f for _, f in both]))
    return dict(zip(STATISTICS, counts.T)) | {
        "base_failed": failed, "path_length": paths, "kept": ~failed & (paths >= rules.shortest_path),
    }


def judge(df: DataFrame, key: str, text: str, rules: Rules) -> DataFrame:
    """``key``, the ``STATISTICS``, ``base_failed``, ``path_length`` and ``kept`` of every row.

    A null or empty text has no words and fails the fixed rules, as every text below
    ``LEAST_WORDS`` words does; repeated rows are judged each; other columns are ignored.
    """

    def make():
        return lambda keys, texts: {"key": keys} | _verdicts(texts, rules)

    kind = df.schema[key].dataType.simpleString()
    counts = ", ".join(f"{name} bigint" for name in STATISTICS)
    schema = f"key {kind}, {counts}, base_failed boolean, path_length double, kept boolean"
    return map_texts(df, key, text, make, schema).withColumnRenamed("key", key)


def keep_good(df: DataFrame, text: str, rules: Rules) -> DataFrame:
    """The rows of ``df``, with all columns, whose texts ``judge`` would keep."""
    return filter_texts(df, text, lambda: lambda texts: _verdicts(texts, rules)["kept"])
