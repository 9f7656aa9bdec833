"""Minimal acyclic transducers: sorted words in, their positions in the order out."""

from __future__ import annotations

import io
from collections.abc import Iterable
from os.path import commonprefix
from typing import NamedTuple

import numpy as np

# Marks the end of a word; words never hold it.
END = 0


class Transducer(NamedTuple):
    """The words as one automaton whose arcs carry numbers that add up to a word's ordinal.

    A state's arcs lie in the slots ``base[state] + byte``, woven into those of other
    states; ``owner`` tells whose arc a slot holds. State 0 is the start.
    """

    base: np.ndarray
    owner: np.ndarray
    target: np.ndarray
    output: np.ndarray

    def to_bytes(self) -> bytes:
        stream = io.BytesIO()
        np.savez(stream, **self._asdict())
        return stream.getvalue()

    @classmethod
    def from_bytes(cls, data: bytes) -> Transducer:
        return cls(**np.load(io.BytesIO(data)))

    def ordinals(self, data: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Ordinals of the words that begin at ``starts`` and run up to an END; unknown ones -1.

        All words take a step at a time; those that leave the automaton drop out.
        """
        found = np.full(len(starts), -1, np.int64)
        word, at = np.arange(len(starts)), starts
        state, total = np.zeros(len(starts), np.int32), np.zeros(len(starts), np.int32)
        while len(word):
            byte = data[at]
            slot = self.base[state] + byte
            known = self.owner[slot] == state
            ended = known & (byte == END)
            found[word[ended]] = total[ended]
            on = np.flatnonzero(known & (byte != END))
            slot = slot[on]
            word, at, state = word[on], at[on] + 1, self.target[slot]
            total = total[on] + self.output[slot]
        return found


def build(words: Iterable[bytes]) -> Transducer:
    """The minimal transducer of distinct words in ascending byte order.

    States off the path of the last word are final and looked up among earlier ones, so
    equal endings are shared while words come in.
    """
    known, arcs_of, sizes = {}, [], []
    path, last = [[]], b""

    def settle(depth: int) -> None:
        while len(path) > depth + 1:
            arcs = tuple(path.pop())
            state = known.setdefault(arcs, len(arcs_of))
            if state == len(arcs_of):
                arcs_of.append(arcs)
                sizes.append(sum(1 if byte == END else sizes[to] for byte, to in arcs))
            path[-1].append((last[len(path) - 1], state))

    for word in words:
        settle(len(commonprefix([last, word])))
        path.extend([] for _ in range(len(word) - len(path) + 1))
        path[-1].append((END, -1))
        last = word
    settle(0)
    return _weave([tuple(path[0]), *arcs_of], sizes)


def _weave(states: list[tuple], sizes: list[int]) -> Transducer:
    """Lay the arcs of all states into shared slots; targets count from 1, after the start."""
    base, owner, target, output = [], [], [], []
    free = 256
    for state, arcs in enumerate(states):
        first = arcs[0][0] if arcs else END
        place = free - first
        while any(place + byte < len(owner) and owner[place + byte] >= 0 for byte, _ in arcs):
            place += 1
        base.append(place)
        missing = place + 256 - len(owner)
        owner += [-1] * missing
        target += [0] * missing
        output += [0] * missing
        below = 0
        for byte, to in arcs:
            owner[place + byte], target[place + byte], output[place + byte] = state, to + 1, below
            below += 1 if byte == END else sizes[to]
        while free < len(owner) and owner[free] >= 0:
            free += 1
    return Transducer(*[np.array(values, np.int32) for values in (base, owner, target, output)])
