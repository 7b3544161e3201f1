"""Byte-pair merging of many short sequences at once."""

from __future__ import annotations

import numpy as np

NO_PAIR = np.iinfo(np.int32).max  # the rank of neighbours that join to nothing


class PairTable:
    """What two neighbouring tokens join to.

    `pairs` has the joined token for each `left << 32 | right`. `ranks` has a number for each token; the pair whose joined
    token has the lowest is joined first.
    """

    def __init__(self, pairs: dict[int, int], ranks: np.ndarray) -> None:
        self.keys = np.array(sorted(pairs), np.int64)
        self.tokens = np.array([pairs[k] for k in self.keys.tolist()], np.int32)
        self.ranks = ranks[self.tokens].astype(np.int32)

    def look_up(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The token that each pair joins to, and its rank. Negative tokens join to nothing."""
        key = left.astype(np.int64) << 32 | right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        found = self.keys[at] == key
        return np.where(found, self.tokens[at], -1), np.where(found, self.ranks[at], NO_PAIR)

    def merge(self, tokens: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Join the best pair of each sequence, the left one of equals, until none is left.

        The sequences lie one after another, and none is empty. Returns their tokens, and at which place of the input each
        begins. There are as many rounds as the longest sequence has merges, so this is for short ones.
        """
        if not len(tokens):
            return tokens, np.zeros(0, np.int64)
        tokens, places, starts, done = tokens.copy(), np.arange(len(tokens)), np.cumsum(lengths) - lengths, []
        joined, rank = self.look_up(tokens, np.append(tokens[1:], -1))
        rank[starts + lengths - 1] = NO_PAIR
        while True:
            best = np.minimum.reduceat(rank, starts)
            live = best < NO_PAIR
            if not live.all():
                stay = np.repeat(live, lengths)
                done.append((tokens[~stay], places[~stay]))
                tokens, places, joined, rank = (x[stay] for x in (tokens, places, joined, rank))
                lengths, best = lengths[live], best[live]
                starts = np.cumsum(lengths) - lengths
            if not len(lengths):
                break
            equal = np.flatnonzero(rank == np.repeat(best, lengths))
            at = equal[np.searchsorted(equal, starts)]
            tokens[at] = joined[at]
            stay = np.ones(len(tokens), bool)
            stay[at + 1] = False
            tokens, places, joined, rank = (x[stay] for x in (tokens, places, joined, rank))
            gone = np.arange(len(at))  # each sequence before has lost one
            at, starts, lengths = at - gone, starts - gone, lengths - 1
            last = starts + lengths - 1
            rank[last] = NO_PAIR
            changed = np.concatenate((at[at < last], at[at > starts] - 1))
            joined[changed], rank[changed] = self.look_up(tokens[changed], tokens[changed + 1])
        tokens, places = (np.concatenate(x) for x in zip(*done))
        order = np.argsort(places)
        return tokens[order], places[order]
