"""How the tokens of two tokenizers line up over the same texts.

Each tokenizer cuts the bytes of a text in its own places. Two tokens are linked where their
bytes overlap; where both tokenizers cut at once, a group ends. Both lists of token ends are
sorted, so linking is a merge. Binary searches along the diagonals of the merge divide it into
pieces of equal work that need nothing from each other, whatever the texts; each piece gives its
links, and an end that two pieces share is settled where they are stitched together.

Texts are read in blocks. A block keeps its distinct linked id pairs once, so counting pairs over
the whole corpus and telling each document how common its links are moves one row for each pair
and block, not one for each link.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costlens.llm.batches import slices
from costlens.llm.byte_bpe import byte_of_letter, encoder
from costlens.llm.scratch import stored

PIECE_ENDS = 1 << 15  # token ends that one piece of a merge takes
SPACE = "▁"


class Links(NamedTuple):
    """Linked token positions in text order, and the last token of either side in each group."""

    a: np.ndarray
    b: np.ndarray
    group_a: np.ndarray
    group_b: np.ndarray


def diagonals(a: np.ndarray, b: np.ndarray, step: int) -> np.ndarray:
    """How many ends of ``a`` are among the first 0, step, 2 * step, ... ends of both, merged.

    Of equal ends that of ``a`` comes first.
    """
    at = np.append(np.arange(0, len(a) + len(b), step), len(a) + len(b))
    low, high = np.maximum(0, at - len(b)), np.minimum(at, len(a))
    while (open_ := low < high).any():
        middle = (low + high)[open_] // 2
        first = a[middle] <= b[at[open_] - 1 - middle]
        low[open_] = np.where(first, middle + 1, low[open_])
        high[open_] = np.where(first, high[open_], middle)
    return low


def _piece(a: np.ndarray, b: np.ndarray, i: slice, j: slice) -> tuple[np.ndarray, ...]:
    """The links that end within one piece, and which ends of ``b`` in it are also ends of ``a``."""
    own_a, own_b = a[i], b[j]
    next_b = np.searchsorted(own_b, own_a)
    next_a = np.searchsorted(own_a, own_b)
    common = np.zeros(len(own_b), bool)
    inside = next_a < len(own_a)
    common[inside] = own_a[next_a[inside]] == own_b[inside]
    if len(own_b) and i.start:  # an end that both share may lie in the piece before
        common[0] |= a[i.start - 1] == own_b[0]
    ends = np.concatenate([own_a, own_b[~common]])
    order = np.argsort(ends, kind="stable")
    from_a = np.concatenate([np.arange(i.start, i.stop), i.start + next_a[~common]])[order]
    from_b = np.concatenate([j.start + next_b, np.flatnonzero(~common) + j.start])[order]
    return from_a, from_b, np.flatnonzero(common) + j.start


def merge(a: np.ndarray, b: np.ndarray, step: int = PIECE_ENDS) -> Links:
    """Link the tokens whose bytes overlap; ``a`` and ``b`` are increasing ends of the same bytes."""
    taken_a = diagonals(a, b, step)
    taken_b = np.append(np.arange(0, len(a) + len(b), step), len(a) + len(b)) - taken_a
    pieces = [
        _piece(a, b, slice(*i), slice(*j))
        for i, j in zip(zip(taken_a, taken_a[1:]), zip(taken_b, taken_b[1:]))
    ]
    if not pieces:
        return Links(*(np.zeros(0, np.int64) for _ in range(4)))
    from_a, from_b, group_b = (np.concatenate(part) for part in zip(*pieces))
    return Links(from_a, from_b, np.searchsorted(a, b[group_b]), group_b)


class Aligner:
    """Two tokenizers with the bytes that each of their tokens stands for.

    A is a ``tokenizers`` file of byte-level BPE and reads a space before each text, B is a
    ``sentencepiece`` model that adds that space itself. Strings of special tokens inside a text
    are ordinary text.
    """

    def __init__(self, bytes_file: str, piece_file: str):
        import sentencepiece
        from tokenizers import Tokenizer

        self._a = encoder(bytes_file).encode
        letters = byte_of_letter()
        vocabulary = Tokenizer.from_file(bytes_file).get_vocab()
        self.bytes_a = [b""] * (max(vocabulary.values()) + 1)
        for token, i in vocabulary.items():
            self.bytes_a[i] = bytes(letters[c] for c in token if c in letters)
        self._b = sentencepiece.SentencePieceProcessor(model_file=piece_file)
        self.bytes_b = [
            bytes([int(piece[1:-1], 16)]) if self._b.is_byte(i) else piece.replace(SPACE, " ").encode()
            for i, piece in enumerate(map(self._b.id_to_piece, range(self._b.get_piece_size())))
        ]
        self.length_a, self.length_b = (np.array([len(t) for t in s]) for s in (self.bytes_a, self.bytes_b))
        # How an id is written, with what follows it: within a side, at its end.
        written = [f"{i}{after}" for i in range(len(self.bytes_a)) for after in ",|"]
        written += [f"{i}{after}" for i in range(len(self.bytes_b)) for after in ",;"]
        self._written = np.array(written, object)

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """The ids of both; none for an empty text or one that the tokens don't give back exactly."""
        none = np.zeros(0, np.int64)
        if not text:
            return none, none
        a, b, raw = self._a(" " + text), np.array(self._b.encode(text), np.int64), (" " + text).encode()
        for ids, surface in ((a, self.bytes_a), (b, self.bytes_b)):
            if b"".join(map(surface.__getitem__, ids.tolist())) != raw:
                return none, none
        return a.astype(np.int64), b

    def link(self, a: np.ndarray, b: np.ndarray, step: int = PIECE_ENDS) -> Links:
        return merge(np.cumsum(self.length_a[a]), np.cumsum(self.length_b[b]), step)

    def written(self, a: np.ndarray, b: np.ndarray, links: Links) -> np.ndarray:
        """The ids of all groups as text parts: ``a1,a2|b1;a3|b2,b3;``, one part for each token."""
        parts = np.empty(len(a) + len(b), np.int64)
        size_a = np.diff(links.group_a, prepend=-1)
        size_b = np.diff(links.group_b, prepend=-1)
        codes_a, codes_b = 2 * a, 2 * (b + len(self.bytes_a))
        codes_a[links.group_a] += 1
        codes_b[links.group_b] += 1
        before_a = np.repeat(links.group_b + 1 - size_b, size_a)
        parts[np.arange(len(a)) + before_a] = codes_a
        parts[np.arange(len(b)) + np.repeat(links.group_a + 1, size_b)] = codes_b
        return self._written[parts]

    def groups(self, text: str) -> list[tuple[list[int], list[int]]]:
        """The ids of either side in each group of a text."""
        a, b = self.encode(text)
        links = self.link(a, b)
        cut_a, cut_b = links.group_a[:-1] + 1, links.group_b[:-1] + 1
        if not len(a):
            return []
        return [(x.tolist(), y.tolist()) for x, y in zip(np.split(a, cut_a), np.split(b, cut_b))]


_aligners: dict[tuple[str, str], Aligner] = {}


def aligner(bytes_file: str, piece_file: str) -> Aligner:
    """The aligner of two vocabulary files, kept for the life of a Python worker."""
    files = bytes_file, piece_file
    if files not in _aligners:
        _aligners[files] = Aligner(*files)
    return _aligners[files]


def _planes(values: np.ndarray) -> bytes:
    """Unsigned 32-bit integers with their equal-ranking bytes side by side, which compress well."""
    return values.astype("<u4").view("u1").reshape(-1, 4).T.tobytes()


def _from_planes(raw: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(raw, "u1").reshape(4, -1).T).view("<u4")[:, 0]


def _block(aligner: Aligner, texts: list[str]) -> dict:
    """Counts, group digests and links of some documents, and their distinct linked id pairs."""
    encoded = [aligner.encode(t) for t in texts]
    a, b = (np.concatenate(side) for side in zip(*encoded))
    links = aligner.link(a, b)
    n_a, n_b = (np.array([len(ids) for ids in side]) for side in zip(*encoded))
    end_a, end_b = np.cumsum(n_a), np.cumsum(n_b)
    groups = np.diff(np.searchsorted(links.group_a, end_a), prepend=0)
    n_links = n_a + n_b - groups
    parts, digests = aligner.written(a, b, links), []
    for start, end in zip(end_a + end_b - n_a - n_b, end_a + end_b):
        text = "".join(parts[start:end])[:-1]
        digests.append(hashlib.sha256(text.encode()).hexdigest() if text else "")
    pairs, at, uses = np.unique(
        a[links.a] * len(aligner.bytes_b) + b[links.b], return_inverse=True, return_counts=True
    )
    # Each document's distinct pairs, by their place in the block's list, with how often it has them.
    own, times = np.unique(np.repeat(np.arange(len(texts)), n_links) * len(pairs) + at, return_counts=True)
    document, place = np.divmod(own, max(len(pairs), 1))
    cuts = np.searchsorted(document, np.arange(1, len(texts)))
    return {
        "n_a": n_a, "n_b": n_b, "n_groups": groups, "n_links": n_links, "groups_sha256": digests,
        "places": [_planes(np.diff(p, prepend=0)) for p in np.split(place, cuts)],
        "times": [_planes(t) for t in np.split(times, cuts)],
        "pairs": pairs, "uses": uses,
    }


MEASURES = ("n_a", "n_b", "n_groups", "n_links")


def align(df: DataFrame, key: str, text: str, bytes_file: str, piece_file: str) -> DataFrame:
    """Align both tokenizations of every text, written in blocks of documents.

    :func:`pair_counts` and :func:`document_links` read these blocks.
    """
    kind = df.schema[key].dataType.simpleString()
    schema = (
        f"block bigint, keys array<{kind}>, {', '.join(f'{m} array<bigint>' for m in MEASURES)}, "
        "groups_sha256 array<string>, places array<binary>, times array<binary>, "
        "pairs array<bigint>, uses array<bigint>"
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizers = aligner(bytes_file, piece_file)
        first = TaskContext.get().partitionId() << 32
        for number, batch in enumerate(slices(batches, "text")):
            block = _block(tokenizers, batch.column("text").to_pylist())
            columns = {"block": first + number, "keys": batch.column("key").to_pylist(), **block}
            yield pa.RecordBatch.from_arrays([pa.array([v]) if k != "keys" else pa.array([v], pa.list_(
                batch.schema.field("key").type)) for k, v in columns.items()], names=list(columns))

    source = df.select(F.col(key).alias("key"), F.coalesce(text, F.lit("")).alias("text"))
    return stored(source.mapInArrow(run, schema), "alignment")


def pair_counts(blocks: DataFrame, pieces: int) -> DataFrame:
    """``pair, count, best``: how many links of the corpus hold each id pair, A's id first.

    ``pair`` is A's id times ``pieces`` (the size of B's vocabulary) plus B's id; ``best`` says that
    no other pair of the same B id has a higher count.
    """
    used = blocks.select(F.explode(F.arrays_zip("pairs", "uses")).alias("p")).select("p.*")
    counts = stored(used.groupBy(F.col("pairs").alias("pair")).agg(F.sum("uses").alias("count")), "pair-counts")
    piece = F.col("pair") % pieces
    highest = counts.groupBy(piece.alias("piece")).agg(F.max("count").alias("highest"))
    joined = counts.join(F.broadcast(highest), piece == F.col("piece"))  # one row for each piece at most
    return stored(joined.select("pair", "count", (F.col("count") == F.col("highest")).alias("best")), "pair-counts")


def document_links(blocks: DataFrame, counts: DataFrame, key: str) -> DataFrame:
    """Each document with its measures, how many of its links are best, and the sum of their counts."""
    wanted = blocks.select(F.col("block").alias("home"), F.posexplode("pairs").alias("place", "pair"))
    known = wanted.join(counts, "pair").select("home", "place", "count", "best")
    kind = blocks.schema["keys"].dataType.elementType.simpleString()
    names = [key, *MEASURES, "n_best", "count_sum", "groups_sha256"]

    def add_up(block: pa.Table, pairs: pa.Table) -> pa.Table:
        place = pairs["place"].to_numpy()
        count, best = np.zeros((2, len(place)), np.int64)
        count[place], best[place] = pairs["count"].to_numpy(), pairs["best"].to_numpy()
        own = {name: block[name].combine_chunks().flatten() for name in block.column_names if name != "block"}
        sums = []
        for places, times in zip(own["places"].to_pylist(), own["times"].to_pylist()):
            at, uses = np.cumsum(_from_planes(places), dtype=np.int64), _from_planes(times).astype(np.int64)
            sums.append((uses @ best[at], uses @ count[at]))
        n_best, count_sum = np.array(sums, np.int64).reshape(-1, 2).T
        columns = [own["keys"], *(own[m] for m in MEASURES), n_best, count_sum, own["groups_sha256"]]
        return pa.table([pa.array(c) for c in columns], names=names)

    documents = blocks.drop("pairs", "uses").groupBy("block")
    schema = f"`{key}` {kind}, {', '.join(f'{n} bigint' for n in names[1:-1])}, groups_sha256 string"
    return documents.cogroup(known.groupBy("home")).applyInArrow(add_up, schema)


def aligned_documents(df: DataFrame, key: str, text: str, bytes_file: str, piece_file: str) -> DataFrame:
    """``key, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256`` for every row.

    A null or empty text, and one that either tokenizer does not give back byte by byte (as one that
    holds U+2581, which B writes for spaces), has no tokens: its counts are 0 and its digest is empty.
    Repeated rows count once each, also in the corpus-wide counts; an empty table gives no rows;
    other columns of ``df`` are ignored.
    """
    import sentencepiece

    blocks = align(df, key, text, bytes_file, piece_file)
    pieces = sentencepiece.SentencePieceProcessor(model_file=piece_file).get_piece_size()
    return document_links(blocks, pair_counts(blocks, pieces), key)
