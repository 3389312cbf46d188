"""Counts of all phrases in a sequence of word ids, by the Burrows-Wheeler transform of its suffixes.

Suffixes in sorted order put all places of a phrase next to each other, in one interval. The phrase with a
further word on its right has an interval inside this one. The phrase with a further word on its left has
its interval where the transform says: the rows of this one that the word precedes, in the same order,
behind all rows that begin with smaller words. So one pass over the transform extends all phrases by a word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np


def order_of(values: np.ndarray) -> np.ndarray:
    """The places of ``values`` in sorted order, equal ones as they come.

    Values that leave room for it are sorted together with their places, several times as fast.
    """
    bits = len(values).bit_length()
    if int(values.max(initial=0)).bit_length() + bits > 63:
        return np.argsort(values, kind="stable")
    return np.sort(values << bits | np.arange(len(values))) & ((1 << bits) - 1)


class PhraseIndex:
    """An index of ``sequence``, word ids from 1 up, in which 0 separates what no phrase may span.

    Suffixes are sorted by their first ``depth`` words, which is enough for phrases of so many.
    """

    def __init__(self, sequence: np.ndarray, depth: int):
        self.sequence = np.append(sequence, 0).astype(np.int64)
        self.depth = depth
        ranks, known = self.sequence, 1
        while True:
            following = np.append(ranks[known:], np.zeros(min(known, len(ranks)), np.int64))
            ranks = ranks * (ranks.max() + 1) + following
            known *= 2
            self.suffixes = order_of(ranks)
            if known >= depth:
                break
            ordered = ranks[self.suffixes]
            ranks[self.suffixes] = np.cumsum(np.append(False, ordered[1:] != ordered[:-1]))
        self.before = self.sequence[self.suffixes - 1]
        #: The row from which each row comes by one word to the left.
        self.origins = order_of(self.before)

    def phrases(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """(words, counts) of all phrases of one word, then of two, and so on up to the depth."""
        first = self.sequence[self.suffixes]
        label = np.where(first > 0, first, -1)
        for length in range(1, self.depth + 1):
            if length > 1:
                shorter = label[self.origins]
                label = np.where((first > 0) & (shorter >= 0), shorter, -1)
            new = np.append(True, (first[1:] != first[:-1]) | (label[1:] != label[:-1]))
            begins = np.flatnonzero(new)
            counts = np.diff(np.append(begins, len(label)))
            real = label[begins] >= 0
            label = np.where(label >= 0, np.cumsum(new), -1)
            places = self.suffixes[begins[real]]
            yield self.sequence[places[:, None] + np.arange(length)], counts[real]
