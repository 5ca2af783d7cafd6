"""Pieces of text that a tokenizer encodes independently, each encoded once.

A text is cut where the tokenizer never joins what stands on both sides.  Most pieces are
words, and a corpus repeats them, so a worker process remembers their token ids by hash
and only passes new pieces to the tokenizer.
"""

from __future__ import annotations

import sys
from collections.abc import Callable

import numpy as np

from tessera.llm.words import Scanner

#: Pieces a worker remembers, at about 25 bytes each.
REMEMBERED = 2_000_000


def word_starts(data: np.ndarray, offset: np.ndarray) -> np.ndarray:
    """Marks bytes where a piece may begin: the first of each text, and a space between
    two characters that are no white space.

    Characters that begin with bytes C2, E1, E2 or E3 may be Unicode spaces; next to them
    nothing is cut.
    """
    start = np.zeros(len(data) + 1, bool)
    if len(data) > 3:
        solid = data > 32
        rare = (data == 0xC2) | ((data >= 0xE1) & (data <= 0xE3))
        start[3:-2] = (data[3:-1] == 32) & solid[2:-2] & solid[4:] & ~rare[4:] & ~rare[1:-3] & ~rare[:-4]
    start[offset] = True
    return start[:-1]


class Pieces:
    """Token ids of pieces by hash; kept by the worker process from task to task."""

    def __init__(self):
        self.key = np.zeros(0, np.uint64)
        self.at = np.zeros(0, np.int64)
        self.count = np.zeros(0, np.int32)
        self.ids = np.zeros(0, np.uint32)

    def add(self, key: np.ndarray, lists: list[list[int]]) -> None:
        if len(self.key) + len(key) > max(REMEMBERED, len(key)):
            self.__init__()
        count = np.fromiter(map(len, lists), np.int32, len(lists))
        ids = np.fromiter((i for x in lists for i in x), np.uint32, int(count.sum()))
        at = len(self.ids) + np.cumsum(count) - count
        where = np.searchsorted(self.key, key)
        self.key, self.at, self.count = (np.insert(a, where, b) for a, b in ((self.key, key), (self.at, at), (self.count, count)))
        self.ids = np.r_[self.ids, ids]


def remembered(name: str) -> Pieces:
    """The process's memory of one tokenizer.  Task code is unpickled anew for each task,
    so the memory hangs on an interpreter module, which stays."""
    return sys.__dict__.setdefault("_tessera_pieces", {}).setdefault(name, Pieces())


def encode_block(scanner: Scanner, data: np.ndarray, offset: np.ndarray, start: np.ndarray, name: str,
                 encode: Callable[[list[bytes]], list[list[int]]]) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of all texts of a block, and the number of ids before each text."""
    start = np.flatnonzero(start)
    if not len(start):
        return np.zeros(0, np.uint32), np.zeros(len(offset), np.int64)
    end = np.r_[start[1:], len(data)]
    hashes = scanner.byte_hash(data, start, end)
    key, sample, which = np.unique(hashes, return_index=True, return_inverse=True)
    pieces = remembered(name)

    def look_up():
        place = np.searchsorted(pieces.key, key)
        place[place == len(pieces.key)] = 0
        return place, (pieces.key[place] == key) if len(pieces.key) else np.zeros(len(key), bool)

    place, known = look_up()
    if not known.all():
        if len(pieces.key) + int((~known).sum()) > REMEMBERED:
            pieces.__init__()
            known = np.zeros(len(key), bool)
        body, new = data.tobytes(), sample[~known]
        pieces.add(key[~known], encode([body[a:b] for a, b in zip(start[new].tolist(), end[new].tolist())]))
        place, _ = look_up()
    count = pieces.count[place][which].astype(np.int64)
    before = np.r_[0, np.cumsum(count)]
    source = np.repeat(pieces.at[place][which] - before[:-1], count) + np.arange(before[-1])
    return pieces.ids[source], before[np.searchsorted(start, offset)]
