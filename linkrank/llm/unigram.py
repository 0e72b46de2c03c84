"""Encode with a vocabulary of scored pieces, and decode again.

White space is written as a marker that starts a word; the best segmentation
has the greatest sum of piece scores (Viterbi).  Pieces lie in a double-array
trie over bytes.  Characters that no piece covers become byte pieces.

No piece crosses from a word into the next marker, so words are segmented on
their own: all distinct words of a batch advance together, one byte at a time,
each step being one vectorised trie transition.
"""

from __future__ import annotations

import functools
import re
import zlib

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame

from linkrank.llm.frames import by_batch, texts

MARK = "▁"
WORDS = re.compile(f"{MARK}*[^{MARK}]+|{MARK}+")
REMEMBERED = 300_000


def read_pieces(path: str) -> list[tuple[str, float, str]]:
    """``(piece, score, kind)`` by id from a sentencepiece model file; kinds: normal, byte, control, unknown."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    kind = lambda i: ("unknown" if model.is_unknown(i) else "byte" if model.is_byte(i)
                      else "control" if model.is_control(i) or model.is_unused(i) else "normal")
    return [(model.id_to_piece(i), model.get_score(i), kind(i)) for i in range(model.get_piece_size())]


class DoubleArray:
    """A trie as two arrays: the child of ``s`` by byte ``c`` is ``base[s] + c`` where ``check`` names ``s``."""

    def __init__(self, keys: dict[bytes, int]):
        children: list[dict[int, int]] = [{}]
        ids = [-1]
        for key, value in keys.items():
            node = 0
            for c in key:
                if c not in children[node]:
                    children[node][c] = len(children)
                    children.append({})
                    ids.append(-1)
                node = children[node][c]
            ids[node] = value
        size = 8 * len(children) + 1024
        self.base, self.check = np.zeros(size, np.int32), np.full(size, -1, np.int32)
        self.value = np.full(size, -1, np.int32)
        used, place, free, wide = bytearray(size), {0: 0}, 1, 1
        used[0] = 1
        for node, below in enumerate(children):  # parents come before their children
            at = place[node]
            self.value[at] = ids[node]
            if not below:
                continue
            if len(below) == 1:  # fills any gap
                low = next(iter(below))
                free = used.index(0, free)
                base = used.index(0, max(free, low + 1)) - low
            else:  # wide nodes only move on, which keeps the search short
                base = wide
                while any(used[base + c] for c in below):
                    base += 1
                wide = base
            self.base[at] = base
            for c, child in below.items():
                used[base + c] = 1
                self.check[base + c] = at
                place[child] = base + c

    def step(self, states: np.ndarray, codes: np.ndarray) -> np.ndarray:
        """Children of many states at once; -1 where there is none."""
        to = self.base[states] + codes
        return np.where((self.check[to] == states) & (self.base[states] > 0), to, -1)


class Unigram:
    """Encoder and decoder of a piece list as ``read_pieces`` gives it."""

    def __init__(self, pieces: list[tuple[str, float, str]]):
        self.pieces = pieces
        normal = {p.encode(): i for i, (p, _, kind) in enumerate(pieces) if kind == "normal"}
        if any(MARK in p.lstrip(MARK) for p, _, kind in pieces if kind == "normal"):
            raise ValueError("a piece crosses into the next word")
        self.trie = DoubleArray(normal)
        self.score = np.array([s for _, s, _ in pieces], np.float64)
        self.bytes = np.full(256, next((i for i, x in enumerate(pieces) if x[2] == "unknown"), 0), np.int32)
        for i, (p, _, kind) in enumerate(pieces):
            if kind == "byte":
                self.bytes[int(p[3:5], 16)] = i
        self.fallback = min(s for _, s, kind in pieces if kind == "normal") - 10.0  # dearer than any piece
        self.shown = [bytes([int(p[3:5], 16)]) if kind == "byte" else p.encode() if kind == "normal" else b""
                      for p, _, kind in pieces]
        self.known: dict[str, tuple[int, ...]] = {}

    def encode(self, lines: list[str]) -> list[np.ndarray]:
        """Piece ids of every text."""
        words = [WORDS.findall(MARK + t.replace(" ", MARK)) if t else [] for t in lines]
        if len(self.known) > REMEMBERED:
            self.known.clear()
        known = self.known
        new = list({w for line in words for w in line if w not in known})
        new.sort(key=len)
        for k in range(0, len(new), 20_000):
            part = new[k:k + 20_000]
            known.update(zip(part, self.segment(part)))
        return [np.array([i for w in line for i in known[w]], np.int32) for line in words]

    def segment(self, words: list[str]) -> list[tuple[int, ...]]:
        """The best segmentation of every word; of equal sums the one with the longer last piece."""
        raw = [w.encode("utf-8", "replace") for w in words]
        size = np.fromiter(map(len, raw), np.int64, len(raw))
        start = np.concatenate([[0], np.cumsum(size + 1)[:-1]])  # one more cell than bytes for each word
        text = np.zeros(int((size + 1).sum()), np.int64)
        flat = np.frombuffer(b"\0".join(raw) + b"\0", np.uint8)
        text[:] = flat
        best, piece, back = np.full(len(text), -np.inf), np.full(len(text), -1, np.int32), np.zeros(len(text), np.int64)
        best[start] = 0.0
        order = np.argsort(size, kind="stable")
        for at in range(int(size.max(initial=0))):
            live = order[np.searchsorted(size[order], at, side="right"):]
            cell = start[live] + at
            ok = (text[cell] & 0xC0) != 0x80  # pieces begin at characters
            cell, end = cell[ok], start[live[ok]] + size[live[ok]]
            wide = 1 + (text[cell] >= 0xC0) + (text[cell] >= 0xE0) + (text[cell] >= 0xF0)
            self._offer(best, piece, back, cell, cell + wide, best[cell] + self.fallback * wide, np.full(len(cell), -2))
            state, here, begun, end = np.zeros(len(cell), np.int64), cell, cell, end
            while len(here):
                state = self.trie.step(state, text[here])
                go = state >= 0
                state, here, begun, end = state[go], here[go] + 1, begun[go], end[go]
                ids = self.trie.value[state]
                hit = ids >= 0
                self._offer(best, piece, back, begun[hit], here[hit], best[begun[hit]] + self.score[ids[hit]], ids[hit])
                on = here < end
                state, here, begun, end = state[on], here[on], begun[on], end[on]
        return self._traced(raw, start, size, piece, back)

    @staticmethod
    def _offer(best, piece, back, begun, to, score, ids) -> None:
        better = score > best[to]
        to = to[better]
        best[to], piece[to], back[to] = score[better], ids[better], begun[better]

    def _traced(self, raw, start, size, piece, back) -> list[tuple[int, ...]]:
        piece, back, out = piece.tolist(), back.tolist(), []
        for word, first, n in zip(raw, start.tolist(), size.tolist()):
            at, found = first + n, []
            while at > first:
                if piece[at] == -2:
                    found.extend(int(self.bytes[b]) for b in reversed(word[back[at] - first:at - first]))
                else:
                    found.append(piece[at])
                at = back[at]
            out.append(tuple(reversed(found)))
        return out

    def decode(self, ids) -> str:
        """The text of piece ids: markers become spaces, byte pieces their bytes; control pieces are skipped."""
        text = b"".join([self.shown[i] for i in ids]).decode("utf-8", "replace").replace(MARK, " ")
        return text[1:] if text[:1] == " " else text


@functools.lru_cache(maxsize=2)
def unigram(pieces: tuple[tuple[str, float, str], ...]) -> Unigram:
    """The worker's encoder of a piece list; tasks of one worker share it."""
    return Unigram(list(pieces))


def piece_digests(docs: DataFrame, pieces: Broadcast) -> DataFrame:
    """Encode every whole text and decode it again.

    Returns one row per input row: ``doc_id``, ``n_pieces``, ``n_byte_pieces``,
    ``pieces_crc32`` (of the ids as little-endian 32-bit integers) and
    ``round_trip`` (the ids decode to the text; false only where the text
    itself holds the white-space marker).  Null counts as empty: no pieces.
    """
    def make():
        model = unigram(pieces.value)
        is_byte = np.array([kind == "byte" for _, _, kind in model.pieces])

        def step(batch):
            given = batch["text"].to_pylist()
            ids = model.encode(given)
            return {"doc_id": batch["doc_id"], "n_pieces": [len(i) for i in ids],
                    "n_byte_pieces": [int(is_byte[i].sum()) for i in ids],
                    "pieces_crc32": [zlib.crc32(i.astype("<u4")) for i in ids],
                    "round_trip": [model.decode(i.tolist()) == t for i, t in zip(ids, given)]}
        return step

    kind = docs.schema["doc_id"].dataType.simpleString()
    return by_batch(texts(docs), make, f"doc_id {kind}, n_pieces bigint, n_byte_pieces bigint, pieces_crc32 bigint, "
                                       "round_trip boolean")
