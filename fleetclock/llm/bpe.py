"""Byte-pair encoding and decoding by speculation and verification.

Merging symbol pairs in rank order is exact but slow.  Taking the longest
known token from the left is fast and usually gives the same tokens.  A
sequence of tokens is what merging gives exactly when every adjacent pair is:
when merging the two tokens' characters gives these two tokens back.  So the
encoder proposes tokens by longest match, tests all adjacent pairs of all new
words at once against the pairs judged so far, judges the new pairs, and
merges symbol by symbol only the words with a failing pair.

It reads tokenizer definitions with a word-end suffix and byte-level symbols
whose split pattern never joins characters across white space.
"""

from __future__ import annotations

import heapq
import json
import re
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fleetclock.llm.pieces import PieceEncoder, once_per_worker

#: Letters that are single code points in normal form and have one-letter lower cases.
LETTER = "A-Za-zÀ-ÖØ-öø-įı-ɏ"
#: Pieces made only of such letters and printable ASCII are split here, others by the tokenizers library.
PLAIN = re.compile(f"[!-~{LETTER}]*")
WORDS = re.compile(f"'s|'t|'re|'ve|'m|'ll|'d|[{LETTER}]+|[0-9]|[^{LETTER}0-9]+")


def byte_symbols() -> dict[int, str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in shown]
    return {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(rest)}


class SpeculativeBpe:
    def __init__(self, definition: str):
        spec = json.loads(definition)
        model = spec["model"]
        self.library = Tokenizer.from_str(definition)
        self.vocab: dict[str, int] = model["vocab"]
        self.end = model.get("end_of_word_suffix") or ""
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special_parts = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        self.size = max([*self.vocab.values(), *self.special.values()]) + 1
        self.longest = max(map(len, self.vocab))
        self.tokens = [""] * self.size
        for token, i in [*self.vocab.items(), *self.special.items()]:
            self.tokens[i] = token
        self.merges = {}
        for rank, pair in enumerate(model["merges"]):
            a, b = pair if isinstance(pair, list) else pair.split(" ")
            self.merges[self.vocab[a] * self.size + self.vocab[b]] = (rank, self.vocab[a + b])
        self.symbols = {ord(chr(b)): c for b, c in byte_symbols().items()}
        self.good, self.bad = np.empty(0, np.int64), np.empty(0, np.int64)

    # -- words ---------------------------------------------------------------
    def words(self, piece: str) -> list[str]:
        """The words of a piece, in byte-level symbols."""
        if PLAIN.fullmatch(piece):
            return [w.encode("utf-8").decode("latin-1").translate(self.symbols) for w in WORDS.findall(piece.lower())]
        normal = self.library.normalizer.normalize_str(piece)
        return [w for w, _ in self.library.pre_tokenizer.pre_tokenize_str(normal)]

    # -- speculate -----------------------------------------------------------
    def longest_match(self, word: str) -> list[int]:
        find, end, n, at, out = self.vocab.get, self.end, len(word), 0, []
        while at < n:
            token = find(word[at:] + end) if n - at <= self.longest else None
            if token is not None:
                out.append(token)
                break
            for stop in range(min(n - 1, at + self.longest), at, -1):
                token = find(word[at:stop])
                if token is not None:
                    out.append(token)
                    at = stop
                    break
        return out

    # -- verify --------------------------------------------------------------
    def failing(self, proposals: list[list[int]]) -> np.ndarray:
        """Which proposals hold an adjacent pair that merging would not leave as it is."""
        lengths = np.fromiter(map(len, proposals), np.int64, len(proposals))
        flat = np.fromiter((t for p in proposals for t in p), np.int64, int(lengths.sum()))
        owner = np.repeat(np.arange(len(proposals)), lengths)
        inside = owner[1:] == owner[:-1]
        pairs = (flat[:-1] * self.size + flat[1:])[inside]
        new = np.setdiff1d(np.setdiff1d(pairs, self.good), self.bad)
        stays = np.fromiter((self.compatible(*divmod(p, self.size)) for p in new.tolist()), bool, len(new))
        self.good = np.union1d(self.good, new[stays])
        self.bad = np.union1d(self.bad, new[~stays])
        out = np.zeros(len(proposals), bool)
        out[owner[1:][inside][np.isin(pairs, self.bad)]] = True
        return out

    def compatible(self, left: int, right: int) -> bool:
        text = self.tokens[left] + self.tokens[right]
        return self.merge(text.removesuffix(self.end), text.endswith(self.end)) == [left, right]

    # -- merge exactly -------------------------------------------------------
    def merge(self, word: str, ends: bool = True) -> list[int]:
        """Tokens of one word by merging the lowest-ranked pair, leftmost first, until none is left."""
        ids = [self.vocab[c] for c in word]
        if ends and ids:
            ids[-1] = self.vocab[word[-1] + self.end]
        n, size, merges = len(ids), self.size, self.merges
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        queue = [(m[0], i, m[1], ids[i], ids[i + 1]) for i in range(n - 1) if (m := merges.get(ids[i] * size + ids[i + 1]))]
        heapq.heapify(queue)
        while queue:
            _, i, token, left, right = heapq.heappop(queue)
            j = after[i]
            if ids[i] != left or j >= n or ids[j] != right:
                continue
            ids[i], ids[j] = token, -1
            after[i] = k = after[j]
            if k < n:
                before[k] = i
                if m := merges.get(token * size + ids[k]):
                    heapq.heappush(queue, (m[0], i, m[1], token, ids[k]))
            if (h := before[i]) >= 0 and (m := merges.get(ids[h] * size + token)):
                heapq.heappush(queue, (m[0], h, m[1], ids[h], token))
        return [t for t in ids if t >= 0]

    # -- texts ---------------------------------------------------------------
    def encode_pieces(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all pieces (texts without white space) in a row, and the number of ids of each."""
        words: list[str] = []
        parts: list[list[tuple[int, int]]] = []  # per piece: ranges of words, or (-1, id) for a special token
        for piece in pieces:
            text, part = piece.decode("utf-8"), []
            for chunk in self.special_parts.split(text) if self.special and "<" in text else (text,):
                if chunk in self.special:
                    part.append((-1, self.special[chunk]))
                elif chunk:
                    found = self.words(chunk)
                    part.append((len(words), len(words) + len(found)))
                    words += found
            parts.append(part)
        tokens = [self.longest_match(w) for w in words]
        for i in np.flatnonzero(self.failing(tokens)) if tokens else ():
            tokens[i] = self.merge(words[i])
        ids = [[t for a, b in part for t in ((b,) if a < 0 else chain.from_iterable(tokens[a:b]))] for part in parts]
        return np.fromiter(chain.from_iterable(ids), np.uint32), np.array([len(i) for i in ids], np.int64)

    def decode(self, ids: bytes) -> str:
        """The text of the ids, as the library gives it for definitions without a decoder: tokens joined by spaces."""
        return " ".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


def _worker(definition: str) -> tuple[SpeculativeBpe, PieceEncoder]:
    def make():
        bpe = SpeculativeBpe(definition)
        return bpe, PieceEncoder(bpe.encode_pieces)

    return once_per_worker(("bpe", hash(definition)), make)


def encoded(text: Column, definition: str) -> Column:
    """Token ids of a text as little-endian unsigned 32-bit integers; NULL and empty texts have none.

    The function is declared non-deterministic, though it is not, because
    Spark then runs it once even if the ids are used in several places.
    """
    @F.pandas_udf("binary")
    def encode(texts: pd.Series) -> pd.Series:
        return pd.Series(_worker(definition)[1].encode(texts.tolist()), dtype=object)

    return encode.asNondeterministic()(text)


def decoded(ids: Column, definition: str) -> Column:
    """The text that a column made by ``encoded`` stands for."""
    @F.pandas_udf("string")
    def decode(rows: pd.Series) -> pd.Series:
        bpe = _worker(definition)[0]
        return pd.Series([bpe.decode(ids) for ids in rows], dtype=object)

    return decode(ids)
