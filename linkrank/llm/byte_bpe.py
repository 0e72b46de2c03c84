"""Fast, exact token ids of a byte-level BPE vocabulary of the ``tokenizers`` library.

The vocabulary splits a text into pieces (words, numbers, punctuation, white
space) and merges each piece on its own.  Text repeats its words, so every
distinct piece is merged by the library once per worker and then looked up.
Texts outside the plain range that the split pattern below covers, or holding
a special token's string, go through the library whole.
"""

from __future__ import annotations

import functools
import json
import os
import re
from array import array
from collections.abc import Iterator

import numpy as np

LETTERS = "A-Za-zÀ-ÖØ-öø-ɏ"
PLAIN = re.compile(rf"[\t\n\r\x20-\x7e{LETTERS}]*")
#: The byte-level split pattern, for texts that PLAIN matches.
PIECES = re.compile(rf"'(?:s|t|re|ve|m|ll|d)| ?[{LETTERS}]+| ?[0-9]+| ?[^\s{LETTERS}0-9]+|\s+(?!\S)|\s+")
#: Recent pieces a worker remembers; as many older ones stay until they are due (about 200 MB in all).
REMEMBERED = 500_000


def vocabulary_path(folder: str | None, name: str) -> str:
    """A vocabulary file in a folder, by default the one in ``TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def read_vocabulary(path: str) -> str:
    """The vocabulary's JSON text, to be shipped with the tasks."""
    with open(path, encoding="utf-8") as f:
        return f.read()


def _byte_letters() -> dict[int, int]:
    """Byte-level vocabularies write each byte as one printable character."""
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = [b for b in range(256) if b not in shown]
    return {b: 256 + k for k, b in enumerate(hidden)}


class Pieces(dict):
    """Ids by piece, as packed 32-bit integers; a piece not met before is merged by the library's model."""

    def __init__(self, model):
        super().__init__()
        self.model, self.letters = model, _byte_letters()
        self.space = chr(self.letters[ord(" ")])
        self.older: dict[str, bytes] = {}

    def trim(self) -> None:
        """Once full, forget the pieces not used since the last time it was full."""
        if len(self) > REMEMBERED:
            self.older = dict(self)
            self.clear()

    def __missing__(self, piece: str) -> bytes:
        ids = self.older.pop(piece, None)
        if ids is None:
            ids = self._merged(piece)
        self[piece] = ids
        return ids

    def _merged(self, piece: str) -> bytes:
        if piece.isascii() and piece.isprintable():  # the space is the only character shown as another
            shown = piece.replace(" ", self.space)
        else:
            shown = piece.encode().decode("latin-1").translate(self.letters)
        return array("i", [t.id for t in self.model.tokenize(shown)]).tobytes()


class Encoder:
    """Encodes whole texts; holds the pieces it has met."""

    def __init__(self, vocabulary: str):
        from tokenizers import Tokenizer

        spec = json.loads(vocabulary)
        before = spec.get("pre_tokenizer") or {}
        self.library = Tokenizer.from_str(vocabulary)
        self.library.no_truncation()
        self.library.no_padding()
        self.special = [t["content"] for t in spec.get("added_tokens", [])]
        self.by_piece = (before.get("type") == "ByteLevel" and before.get("use_regex", True)
                         and not before.get("add_prefix_space") and not spec.get("normalizer")
                         and spec["model"]["type"] == "BPE")
        self.known = Pieces(self.library.model)

    def _pieces(self, text: str) -> Iterator[bytes] | None:
        """Packed ids piece by piece, or None where the library must see the whole text."""
        if not self.by_piece or not PLAIN.fullmatch(text) or any(s in text for s in self.special):
            return None
        self.known.trim()
        return map(self.known.__getitem__, PIECES.findall(text))

    def count(self, text: str) -> int:
        """Number of tokens of a text."""
        pieces = self._pieces(text)
        return len(self._whole(text)) if pieces is None else sum(map(len, pieces)) // 4

    def ids(self, text: str) -> np.ndarray:
        """Token ids of a text."""
        pieces = self._pieces(text)
        return np.array(self._whole(text), np.int32) if pieces is None else np.frombuffer(b"".join(pieces), np.int32)

    def _whole(self, text: str) -> list[int]:
        return self.library.encode(text, add_special_tokens=False).ids


@functools.lru_cache(maxsize=2)
def encoder(vocabulary: str) -> Encoder:
    """The worker's encoder of a vocabulary; tasks of one worker share it."""
    return Encoder(vocabulary)
