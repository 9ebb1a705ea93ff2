"""Fast byte-level BPE: whole texts to token ids, equal to the tokenizers library."""

from __future__ import annotations

import numpy as np

# The usual split pattern of byte-level BPE, with possessive matches that never backtrack.
SPLIT = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""


def byte_of_letter() -> dict[str, int]:
    """Byte-level vocabularies write printable Latin-1 bytes as themselves, others from U+0100 on."""
    shown = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    hidden = [b for b in range(256) if b not in set(shown)]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class ByteEncoder:
    """Encodes texts with the vocabulary of a ``tokenizers`` byte-level BPE file.

    Merging runs in ``tiktoken``, which needs a quarter of the time for the same ids.
    Strings of special tokens inside a text are ordinary text.
    """

    def __init__(self, path: str):
        import tiktoken
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(path)
        special = {t.content for t in tokenizer.get_added_tokens_decoder().values()}
        letters = byte_of_letter()
        ranks = {
            bytes(letters[c] for c in token): rank
            for token, rank in tokenizer.get_vocab().items()
            if token not in special
        }
        self._encode = tiktoken.Encoding(
            "byte-level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={}
        ).encode_ordinary

    def encode(self, text: str, end_id: int | None = None) -> np.ndarray:
        """The ids of a whole text as unsigned 32-bit integers, with ``end_id`` after them."""
        ids = self._encode(text)
        if end_id is not None:
            ids.append(end_id)
        return np.array(ids, "<u4")


_encoders: dict[str, ByteEncoder] = {}


def encoder(path: str) -> ByteEncoder:
    """The encoder of a vocabulary file, kept for the life of a Python worker."""
    if path not in _encoders:
        _encoders[path] = ByteEncoder(path)
    return _encoders[path]
