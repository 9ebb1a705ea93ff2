"""SentencePiece BPE encoding and decoding by a prefix table.

The encoding of a prefix of a text ends with one certain token. A table holds that
last token for every prefix of a word: an automaton lists the vocabulary entries that
end at each position, and the one that may follow the last token before it is taken.
Reading the table backwards from the end gives the ids, without any merge queue.

Two tokens may stand side by side if merging their joined text never crosses the
border between them. Each token remembers the order in which its edges grew, so this
takes a few steps for each pair, and known pairs are kept.
"""

from __future__ import annotations

import hashlib
import re
import struct

import numpy as np
from pyspark.sql import DataFrame

from costlens.llm.batches import map_texts

SPACE = "▁"
KEPT_WORDS, LONGEST_KEPT = 800_000, 64  # words remembered, and their longest in characters
KEPT_PAIRS = 2_000_000
# Merges never reach from a word into the spaces after it, nor across a line break.
_WORD = re.compile(f"{SPACE}+[^{SPACE}\n]*|[^{SPACE}\n]+|\n")
_PROBES = ("", "a  b ", "\n x", "ﬁ é \U0001f642", "   the end")


class PieceCodec:
    """Encodes and decodes with a SentencePiece BPE model file.

    For models that keep the text as it is (identity normalization), put one space before
    it and fall back to bytes for unknown characters; any other model raises ``ValueError``.
    """

    def __init__(self, path: str):
        import ahocorasick
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        self.bos, self.eos, self.unk = model.bos_id(), model.eos_id(), model.unk_id()
        self._bytes = {}
        self._score: dict[str, float] = {}
        self._id: dict[str, int] = {}
        self._surface = [b""] * model.get_piece_size()
        for i in range(model.get_piece_size()):
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                self._bytes[int(piece[1:-1], 16)] = i
                self._surface[i] = bytes([int(piece[1:-1], 16)])
            elif model.is_unknown(i):
                self._surface[i] = " ⁇ ".encode()
            elif not model.is_control(i):
                self._id[piece], self._score[piece] = i, model.get_score(i)
                self._surface[i] = piece.replace(SPACE, " ").encode()
        self._byte_ids = set(self._bytes.values())
        self._pieces = [""] * model.get_piece_size()
        self._left: dict[str, tuple[str, ...]] = {}
        self._right: dict[str, tuple[str, ...]] = {}
        self._automaton = ahocorasick.Automaton()
        for piece in sorted(self._id, key=len):
            if len(piece) == 1:
                self._left[piece] = self._right[piece] = (piece,)
            else:
                parts = self._merge(piece, whole=False)
                if len(parts) != 2 or parts[0] not in self._left or parts[1] not in self._left:
                    continue  # no merge ever makes this piece
                self._left[piece] = (*self._left[parts[0]], piece)
                self._right[piece] = (*self._right[parts[1]], piece)
            self._pieces[self._id[piece]] = piece
            self._automaton.add_word(piece, (len(piece), self._id[piece]))
        self._automaton.make_automaton()
        self._length = [len(piece) for piece in self._pieces]
        self._letters = {piece for piece in self._id if len(piece) == 1}
        self._pairs: dict[int, bool] = {}
        self._words: dict[str, bytes] = {}
        borders = any("\n" in p or SPACE in p.lstrip(SPACE) for p in self._id)
        for probe in _PROBES:
            if borders or self.encode(probe).tolist() != model.encode(probe, add_bos=True, add_eos=True):
                raise ValueError(f"{path}: not a BPE model of plain words without normalization")

    def _merge(self, text: str, whole: bool = True) -> list[str]:
        """Merge by score, leftmost first; without ``whole`` the last merge is left out."""
        parts = list(text)
        while len(parts) > 1:
            joined = [a + b for a, b in zip(parts, parts[1:])]
            scores = [self._score.get(j, -np.inf) if whole or j != text else -np.inf for j in joined]
            best = int(np.argmax(scores)) if len(scores) > 8 else scores.index(max(scores))
            if scores[best] == -np.inf:
                break
            parts[best : best + 2] = [joined[best]]
        return parts

    def _may_follow(self, left: int, right: int) -> bool:
        """Whether merging the joined text of two tokens leaves both as they are."""
        a, b = self._right[self._pieces[left]], self._left[self._pieces[right]]
        i = j = 0
        while True:
            across = self._score.get(a[i] + b[j])
            next_a = self._score[a[i + 1]] if i + 1 < len(a) else -np.inf
            next_b = self._score[b[j + 1]] if j + 1 < len(b) else -np.inf
            if across is not None and across > next_a and across >= next_b:
                return False
            if next_a == next_b == -np.inf:
                return True
            if next_a >= next_b:  # of equal merges the left one comes first
                i += 1
            else:
                j += 1

    def _known(self, text: str) -> list[int]:
        """The ids of a text whose characters are all in the vocabulary."""
        last = [-1] * len(text)  # the last token of the prefix that ends at each character
        pairs, done = self._pairs, -1
        for end, (length, token) in self._automaton.iter(text):
            if end == done:
                continue
            if length <= end:
                key = last[end - length] << 32 | token
                fits = pairs.get(key)
                if fits is None:
                    if len(pairs) >= KEPT_PAIRS:
                        pairs.clear()
                    fits = pairs[key] = self._may_follow(key >> 32, token)
                if not fits:
                    continue
            last[end] = token
            done = end
        ids, end = [], len(text) - 1
        while end >= 0:
            token = last[end]
            ids.append(token)
            end -= self._length[token]
        return ids[::-1]

    def _word(self, word: str) -> list[int]:
        if self._letters.issuperset(word):
            return self._known(word)
        ids: list[int] = []
        start = 0
        for at, letter in enumerate(word):
            if letter not in self._id:
                ids += self._known(word[start:at]) + self._piece_or_bytes(letter)
                start = at + 1
        return ids + self._known(word[start:])

    def _piece_or_bytes(self, piece: str) -> list[int]:
        return [self._id[piece]] if piece in self._id else [self._bytes[b] for b in piece.encode()]

    def encode(self, text: str) -> np.ndarray:
        """The ids of a whole text with begin and end ids, as unsigned 32-bit integers."""
        edges = np.array([self.bos, self.eos], "<u4")
        if not text:
            return edges
        marked = SPACE + text.replace(" ", SPACE)
        parts = (
            _WORD.findall(marked)
            if SPACE * 2 in marked
            else marked.replace(SPACE, " " + SPACE).replace("\n", " \n ").split(" ")
        )
        words = self._words
        ids = b"".join([words.get(w) or self._learn(w) for w in parts if w])
        return np.concatenate([edges[:1], np.frombuffer(ids, "<u4"), edges[1:]])

    def _learn(self, word: str) -> bytes:
        ids = _packed(self._word(word))
        if len(word) <= LONGEST_KEPT:
            if len(self._words) >= KEPT_WORDS:
                self._words.clear()
            self._words[word] = ids
        return ids

    def decode(self, ids: np.ndarray) -> str:
        """The text of ids; control ids are silent and each invalid byte becomes U+FFFD."""
        tokens = ids.tolist()
        parts = [self._surface[i] for i in tokens]
        first = next((k for k, part in enumerate(parts) if part), None)
        if first is not None and self._pieces[tokens[first]].startswith(SPACE):
            parts[first] = parts[first][1:]
        try:
            return b"".join(parts).decode()
        except UnicodeDecodeError:
            return self._decode_damaged(tokens, parts)

    def _decode_damaged(self, tokens: list[int], parts: list[bytes]) -> str:
        out, run = [], b""
        for token, part in zip([*tokens, -1], [*parts, b""]):
            if token in self._byte_ids:
                run += part
                continue
            while run:
                size = next((n for n in (1, 2, 3, 4) if _is_character(run[:n])), 0)
                out.append(run[:size].decode() if size else "�")
                run = run[size or 1 :]
            out.append(part.decode())
        return "".join(out)


def _packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def _is_character(raw: bytes) -> bool:
    try:
        return len(raw.decode()) == 1
    except UnicodeDecodeError:
        return False


_codecs: dict[str, PieceCodec] = {}


def codec(path: str) -> PieceCodec:
    """The codec of a model file, kept for the life of a Python worker."""
    if path not in _codecs:
        _codecs[path] = PieceCodec(path)
    return _codecs[path]


def encode_texts(df: DataFrame, key: str, text: str, model: str) -> DataFrame:
    """``key``, ``ids`` (array of long, begin and end ids included) of every row; null is empty."""

    def make():
        encode = codec(model).encode
        return lambda keys, texts: {"key": keys, "ids": [encode(t).astype("i8") for t in texts]}

    kind = df.schema[key].dataType.simpleString()
    return map_texts(df, key, text, make, f"key {kind}, ids array<bigint>").withColumnRenamed("key", key)


def round_trip_digests(df: DataFrame, key: str, text: str, model: str) -> DataFrame:
    """One row per row of ``df``: token count, digest of the ids and of the text decoded from them.

    A null text counts as empty and gives begin and end ids only. Repeated keys and texts give
    a row each, an empty table gives none, and other columns of ``df`` are ignored.
    """

    def make():
        pieces = codec(model)

        def digest(keys, texts):
            ids = [pieces.encode(t) for t in texts]
            return {
                "key": keys,
                "n_tokens": [len(i) for i in ids],
                "ids_sha256": [hashlib.sha256(i.tobytes()).hexdigest() for i in ids],
                "decoded_sha256": [
                    hashlib.sha256(pieces.decode(i).encode()).hexdigest() for i in ids
                ],
            }

        return digest

    kind = df.schema[key].dataType.simpleString()
    schema = f"key {kind}, n_tokens bigint, ids_sha256 string, decoded_sha256 string"
    return map_texts(df, key, text, make, schema).withColumnRenamed("key", key)
