"""A minimal acyclic transducer that maps words to their places in a sorted list.

States with the same endings are one state, so the list takes little memory.  Each arc
carries the number of words that come before its own in its state, and the
sum of these numbers along a word is the word's place.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np


class Transducer:
    """``keys`` (state * 256 + byte, ascending), ``targets`` and ``skips`` of all arcs, and which states end a word."""

    def __init__(self, keys: np.ndarray, targets: np.ndarray, skips: np.ndarray, ends: np.ndarray, root: int):
        self.keys, self.targets, self.skips, self.ends, self.root = keys, targets, skips, ends, root

    @classmethod
    def of(cls, words: Iterable[bytes]) -> Transducer:
        """Built in one pass over ``words``, which are distinct and ascending."""
        known: dict[tuple, int] = {}
        sizes: list[int] = []  # words that each finished state accepts
        path: list[list] = [[0]]  # states along the last word: whether it ends there, then byte, target, byte, target ...

        def finish(depth: int) -> int:
            """Finish the states below ``depth``: each becomes an equal one that is known, or a new one."""
            while True:
                state = tuple(path.pop())
                if (number := known.get(state)) is None:
                    number = known[state] = len(sizes)
                    sizes.append(state[0] + sum(sizes[t] for t in state[2::2]))
                if len(path) <= depth:
                    return number
                path[-1].append(number)

        last = b""
        for word in words:
            shared = next((i for i, (a, b) in enumerate(zip(last, word)) if a != b), min(len(last), len(word)))
            if shared < len(last):
                path[shared].append(finish(shared + 1))
            for byte in word[shared:]:
                path[-1].append(byte)
                path.append([0])
            path[-1][0] = 1
            last = word
        root = finish(0)

        count = sum(len(state) // 2 for state in known)
        keys, targets = np.empty(count, np.int64), np.empty(count, np.int32)
        at = 0
        for number, state in enumerate(known):
            for i in range(1, len(state), 2):
                keys[at], targets[at], at = number * 256 + state[i], state[i + 1], at + 1
        ends, sizes = np.fromiter((state[0] for state in known), bool, len(known)), np.array(sizes, np.int64)
        before = np.r_[0, np.cumsum(sizes[targets])]
        states = keys >> 8
        first = np.searchsorted(states, states)
        return cls(keys, targets, before[:-1] - before[first] + ends[states], ends, root)

    def places(self, words: list[bytes]) -> np.ndarray:
        """Place of each word in the list, or -1; all words walk side by side, a byte a step."""
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        text, starts = np.frombuffer(b"".join(words), np.uint8), np.cumsum(lengths) - lengths
        states, found = np.full(len(words), self.root), np.zeros(len(words), np.int64)
        walking, step = np.flatnonzero(lengths > 0), 0
        while len(walking) and len(self.keys):
            wanted = states[walking] * 256 + text[starts[walking] + step]
            arcs = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
            fits = self.keys[arcs] == wanted
            found[walking[~fits]] = -1
            walking, arcs = walking[fits], arcs[fits]
            states[walking] = self.targets[arcs]
            found[walking] += self.skips[arcs]
            step += 1
            walking = walking[lengths[walking] > step]
        return np.where((found >= 0) & self.ends[states], found, -1)
