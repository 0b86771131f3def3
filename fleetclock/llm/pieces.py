"""Token ids of whole texts, put together from their white-space-separated pieces.

A tokenizer whose split pattern never joins characters across white space
gives a text the ids of its pieces in a row.  Most pieces of a corpus repeat,
so a worker encodes each new piece once and keeps the result.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from itertools import chain

import numpy as np
from tokenizers import Tokenizer

#: Pieces that a Python worker remembers, about 100 MB.  At the limit it
#: forgets those met only once, which costs time later but changes no result.
REMEMBERED = 500_000

_workers: dict = {}


def tokenizer_json(path: str | None = None, name: str = "word_bpe_49k.json") -> str:
    """Definition of a tokenizer: the file at ``path``, or ``name`` in the folder that TOKENIZER_DIR names.

    The text is sent to the workers with their tasks, so they need no copy of the file.
    """
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def once_per_worker(key, make: Callable):
    """``make()``, called once in each Python worker and kept for its later tasks."""
    if key not in _workers:
        _workers[key] = make()
    return _workers[key]


class _Places(dict):
    """Gives every new piece the next place and notes it."""

    def __init__(self, known=()):
        super().__init__(known)
        self.new: list[bytes] = []

    def __missing__(self, piece: bytes) -> int:
        self[piece] = place = len(self)
        self.new.append(piece)
        return place


class PieceEncoder:
    """Encodes texts with ``encode_new``, which maps new pieces (UTF-8) to all their ids and the number of ids of each."""

    def __init__(self, encode_new: Callable[[list[bytes]], tuple[np.ndarray, np.ndarray]], remembered: int | None = None):
        self.encode_new = encode_new
        self.remembered = remembered or REMEMBERED
        self.places = _Places()
        self.ids = np.empty(0, np.uint32)
        self.starts, self.sizes = np.empty(0, np.int64), np.empty(0, np.int32)
        self.again = np.empty(0, bool)  # met in more than one call

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Little-endian 32-bit ids of every text."""
        split = [text.encode("utf-8").split() if text else [] for text in texts]
        if len(self.places) > self.remembered:
            self._forget()
        known = len(self.places)
        at = np.fromiter(map(self.places.__getitem__, chain.from_iterable(split)), np.int64, sum(map(len, split)))
        self.again[at[at < known]] = True
        if new := self.places.new:
            ids, sizes = self.encode_new(new)
            self._add(ids, sizes)
            self.places.new = []
        sizes = self.sizes[at]
        data = memoryview(gather(self.ids, self.starts[at], sizes).astype("<u4", copy=False)).cast("B")
        ends = np.r_[0, np.cumsum(sizes)][np.cumsum([len(s) for s in split], dtype=np.int64)] * 4
        return [bytes(data[a:b]) for a, b in zip([0, *ends[:-1].tolist()], ends.tolist())]

    def _add(self, ids: np.ndarray, sizes: np.ndarray) -> None:
        self.starts = np.r_[self.starts, len(self.ids) + np.cumsum(sizes) - sizes]
        self.ids, self.sizes = np.r_[self.ids, ids.astype(np.uint32)], np.r_[self.sizes, sizes.astype(np.int32)]
        self.again = np.r_[self.again, np.zeros(len(sizes), bool)]

    def _forget(self) -> None:
        keep, starts, sizes, ids = self.again, self.starts, self.sizes, self.ids
        kept = [piece for piece, stays in zip(self.places, keep.tolist()) if stays]
        self.__init__(self.encode_new, self.remembered)
        self.places = _Places(zip(kept, range(len(kept))))
        self._add(gather(ids, starts[keep], sizes[keep]), sizes[keep])


def gather(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The slices of ``values`` that begin at ``starts``, one after another."""
    ends = np.cumsum(lengths, dtype=np.int64)
    kind = np.int32 if len(values) + (int(ends[-1]) if len(ends) else 0) < 1 << 31 else np.int64
    places = np.repeat((starts - ends + lengths).astype(kind), lengths)
    places += np.arange(len(places), dtype=kind)
    return values[places]


def library_encoder(library: Tokenizer) -> Callable[[list[bytes]], tuple[np.ndarray, np.ndarray]]:
    """New pieces encoded by the tokenizers library.

    One long text is far cheaper for it than many short ones, so the pieces
    are joined by a special token, which is matched before anything else.
    """
    mark, token = next(((i, t.content) for i, t in library.get_added_tokens_decoder().items() if not t.normalized), (None, ""))

    def encode_new(pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        joined = token.encode("utf-8").join(pieces).decode("utf-8")
        if mark is None or joined.count(token) != len(pieces) - 1:  # a piece holds the special token itself
            found = [e.ids for e in library.encode_batch_fast([p.decode("utf-8") for p in pieces], add_special_tokens=False)]
            return np.fromiter(chain.from_iterable(found), np.uint32), np.array([len(i) for i in found], np.int64)
        ids = np.array(library.encode_batch_fast([joined], add_special_tokens=False)[0].ids, np.uint32)
        marks = np.flatnonzero(ids == mark)
        return ids[ids != mark], np.diff(np.r_[-1, marks, len(ids)]) - 1

    return encode_new
