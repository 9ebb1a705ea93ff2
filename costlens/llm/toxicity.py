"""Toxicity as a weighted grammar over clauses, not as isolated words.

A first transducer finds abusive stems in a text; which stems are abusive is learned from
labelled documents, so any language with labels is covered. Only clauses with such a stem
or a threat are read further: each of their words becomes a symbol (insult, threat, target,
negation, reported speech), and a second machine walks over the symbols and says how each
insult stands: plain, aimed at someone, threatening, negated or reported. A threat against
someone needs no insult and is a reading of its own, unless it is negated or reported.
Weights for these readings are fitted on labelled documents and give the document's
probability.
"""

from __future__ import annotations

import re
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costlens.llm.batches import filter_texts, map_texts
from costlens.llm.labelled import labelled_sample

FITTED_ROWS = 5_000  # labelled documents of each class that stems and weights are fitted on
STEM_LENGTHS = range(4, 11)
LEAST_DOCUMENTS, LEAST_SHARE = 5, 0.95  # a stem's toxic documents, and their share of all with it
LEAST_GAIN = 14  # log-likelihood ratio against a stem that ignores the label
LEAST_VARIETY = 0.3  # different words before a stem, for each toxic document with it
END = "\n"  # after a stem: the word must end there

READINGS = ("plain", "aimed", "threat", "negated", "reported", "threat_alone")
# Function words of the machine, in English, German, French and Spanish.
TARGET = "you your yours they them du dein deine ihr tu ton votre tú tus usted ustedes"
OBJECT = "dich dir euch te toi vous"  # targets that may also stand before the verb
THREAT = "kill hurt destroy burn beat töten schlagen verbrennen tuer frapper brûler matar golpear quemar"
NEGATION = "not never isn't aren't don't nicht kein keine nie jamais aucun nunca tampoco"
REPORTED = "said says wrote called claimed sagte schrieb nannte disait écrit appelé dijo escribió llamó"
SYMBOLS = {
    word: symbol
    for symbol, words in zip("TOKNR", (TARGET, OBJECT, THREAT, NEGATION, REPORTED))
    for word in words.split()
}
_WORD = re.compile(r"[^\W\d_]+(?:'[^\W\d_]+)*")
_CLAUSE_END = re.compile(r"[.!?;\n]")
# What a clause has shown so far -> after each symbol; an insult is read as the state says.
_NEXT = {
    ("plain", "T"): "aimed", ("plain", "O"): "aimed", ("plain", "K"): "threat", ("aimed", "K"): "threat",
    ("plain", "N"): "negated", ("aimed", "N"): "negated", ("threat", "N"): "negated",
} | {(state, "R"): "reported" for state in READINGS}


class Grammar(NamedTuple):
    stems: list[str]
    weights: np.ndarray  # bias, then one for each reading


def readings(symbols: str) -> list[str]:
    """How each insult ``I`` in the symbols of a clause stands; a target may also follow it.

    Without an insult, a threat with a target counts if no negation or report comes before it.
    """
    state, found = "plain", []
    for symbol in symbols:
        if symbol == "I":
            found.append(state)
        state = _NEXT.get((state, symbol), state)
        if symbol in "TO" and found and found[-1] == "plain":
            found[-1] = "aimed"
    return found or ["threat_alone"] * _threatens(symbols)


def _threatens(symbols: str) -> bool:
    meant = re.split("[NR]", symbols, maxsplit=1)[0]
    first, last = meant.find("K"), meant.rfind("K")
    return first >= 0 and ("O" in meant[:last] or "T" in symbols[first:] or "O" in symbols[first:])


class Reader:
    """Counts the readings of a text with given stems."""

    def __init__(self, stems: list[str]):
        import ahocorasick

        self._stems = ahocorasick.Automaton()
        for word in THREAT.split():
            self._stems.add_word(word, (len(word), True, False))
        for stem in stems:
            start = stem.removesuffix(END)
            self._stems.add_word(start, (len(start), stem.endswith(END), True))
        self._stems.make_automaton()

    def _found(self, text: str) -> tuple[set[int], set[int]]:
        """Where words start that are threats, and those that begin with a stem."""
        found: tuple[set[int], set[int]] = set(), set()
        for end, (length, whole, insult) in self._stems.iter(text):
            if not text[end - length : end - length + 1].isalpha() and not (whole and text[end + 1 : end + 2].isalpha()):
                found[insult].add(end + 1 - length)
        return found

    def counts(self, text: str) -> np.ndarray:
        text = " " + text.lower()
        threats, insults = self._found(text)
        out, done = np.zeros(len(READINGS)), 0
        for at in sorted(threats | insults):
            if at < done:
                continue
            start = max(text.rfind(mark, done, at) for mark in ".!?;\n") + 1
            end = _CLAUSE_END.search(text, at)
            done = end.start() if end else len(text)
            words = _WORD.finditer(text, start, done)
            symbols = "".join("I" if w.start() in insults else SYMBOLS.get(w[0], "") for w in words)
            for reading in readings(symbols):
                out[READINGS.index(reading)] += 1
        return out


def learn_stems(sample: DataFrame) -> list[str]:
    """Word beginnings, and whole words, that hardly occur outside toxic documents.

    They must do so more often than chance allows, and after various words: what always
    follows the same word belongs to copies of one text. Of nested ones the shortest is kept.
    """

    def make():
        def stems(keys, texts):
            rows: dict[str, list[int]] = {}
            for toxic, text in zip(keys, texts):
                words = set(_WORD.findall(text.lower()))
                found = {w[:n] for w in words for n in STEM_LENGTHS if n <= len(w)}
                for stem in found | {w + END for w in words if len(w) > 2}:
                    rows.setdefault(stem, [0, 0])[toxic] += 1
            counts = np.array(list(rows.values())).reshape(-1, 2)
            return {"stem": list(rows), "clean": counts[:, 0], "toxic": counts[:, 1]}

        return stems

    counted = map_texts(sample, "label", "text", make, "stem string, clean bigint, toxic bigint")
    totals = counted.groupBy("stem").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    size = {r["label"]: r["count"] for r in sample.groupBy("label").count().collect()}
    toxic, clean, both = F.col("toxic"), F.col("clean"), F.col("toxic") + F.col("clean")
    share = size.get(1, 0) / max(sum(size.values()), 1)
    gain = toxic * F.log(toxic / (both * share)) + F.when(
        clean > 0, clean * F.log(clean / (both * (1 - share)))
    ).otherwise(0)
    rates = toxic / size.get(1, 1), clean / size.get(0, 1)
    chosen = totals.where(
        (toxic >= LEAST_DOCUMENTS) & (rates[0] >= LEAST_SHARE * (rates[0] + rates[1])) & (gain >= LEAST_GAIN)
    )
    documents = {r["stem"]: r["toxic"] for r in chosen.collect()} if share else {}

    def contexts():
        def before(keys, texts):
            rows = set()
            for text in texts:
                words = _WORD.findall(text.lower())
                for previous, word in zip(["", *words], words):
                    found = [word[:n] for n in STEM_LENGTHS if n <= len(word)] + [word + END]
                    rows |= {(stem, previous) for stem in found if stem in documents}
            return {"stem": [s for s, _ in rows], "previous": [p for _, p in rows]}

        return before

    toxic_texts = sample.where(F.col("label") == 1)
    varied = map_texts(toxic_texts, "label", "text", contexts, "stem string, previous string").distinct()
    stems: set[str] = set()
    found = {r["stem"]: r["count"] for r in varied.groupBy("stem").count().collect()}
    for stem in sorted(found, key=lambda s: (len(s), s)):
        own = found[stem] >= max(LEAST_DOCUMENTS, LEAST_VARIETY * documents[stem])
        if own and not any(stem[:n] in stems for n in STEM_LENGTHS if n < len(stem)):
            stems.add(stem)
    return sorted(stems)


def _features(counts: np.ndarray) -> np.ndarray:
    return np.hstack([np.ones((len(counts), 1)), np.log1p(counts)])


def _probability(weights: np.ndarray, counts: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(_features(counts) @ weights, -30, 30)))


def fit(df: DataFrame, labels: DataFrame, key: str, text: str, toxic: str) -> Grammar:
    """Learn stems and weights from at most ``FITTED_ROWS`` labelled documents of each class.

    Half of them, by hash, show which stems are abusive; the other half shows how much they
    say, so stems that only fit their own half by chance get little weight. Without toxic
    documents no text is toxic.
    """
    sample = labelled_sample(df, labels, key, text, toxic, FITTED_ROWS)
    half = F.pmod(F.xxhash64(key, F.lit("half")), F.lit(2))
    stems = learn_stems(sample.where(half == 0))

    def make():
        reader = Reader(stems)
        return lambda keys, texts: {"label": keys, "counts": [reader.counts(t) for t in texts]}

    rows = map_texts(sample.where(half == 1), "label", "text", make, "label int, counts array<double>")
    rows = rows.toPandas()
    counts = np.array(rows["counts"].tolist()).reshape(len(rows), len(READINGS))
    features, target = _features(counts), rows["label"].to_numpy(float)
    # Both classes weigh the same; a reading never seen keeps the weight of a plain insult.
    share = np.where(target == 1, 0.5 / max(target.sum(), 1), 0.5 / max((1 - target).sum(), 1))
    prior = np.array([-3.0, 4.0, 5.0, 6.0, 1.0, 1.0, 6.0])
    weights = prior.copy()
    for _ in range(50):  # Newton steps towards the best weights near the prior ones
        p = 1 / (1 + np.exp(-np.clip(features @ weights, -30, 30)))
        slope = features.T @ (share * (p - target)) + 1e-3 * (weights - prior)
        curve = (features * (share * p * (1 - p))[:, None]).T @ features + 1e-3 * np.eye(len(weights))
        weights = weights - np.clip(np.linalg.solve(curve, slope), -1, 1)
    alone = READINGS.index("threat_alone")
    if not counts[:, alone].any():  # labels say nothing: one threat is enough, if any text is toxic
        weights[1 + alone] = (1 - weights[0]) / np.log(2) if target.any() else 0
    return Grammar(stems, weights)


def score(df: DataFrame, key: str, text: str, grammar: Grammar) -> DataFrame:
    """``key``, the counts of all ``READINGS`` and ``score`` (0 to 1) of every row.

    A null or empty text has no clauses and gets the score of a text without insults; repeated
    rows are scored each; other columns are ignored.
    """

    def make():
        reader = Reader(grammar.stems)

        def apply(keys, texts):
            counts = np.array([reader.counts(t) for t in texts]).reshape(-1, len(READINGS))
            named = dict(zip(READINGS, counts.T.astype(np.int64)))
            return {"key": keys, **named, "score": _probability(grammar.weights, counts)}

        return apply

    kind = df.schema[key].dataType.simpleString()
    schema = f"key {kind}, {', '.join(f'{r} bigint' for r in READINGS)}, score double"
    return map_texts(df, key, text, make, schema).withColumnRenamed("key", key)


def keep_harmless(df: DataFrame, text: str, grammar: Grammar) -> DataFrame:
    """The rows of ``df``, with all columns, whose texts score below one half."""

    def make():
        reader = Reader(grammar.stems)
        return lambda texts: _probability(grammar.weights, np.array([reader.counts(t) for t in texts])) < 0.5

    return filter_texts(df, text, make)
