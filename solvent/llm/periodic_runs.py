"""Find stretches of a text that repeat with a fixed period, and cut their repetitions.

A maximal pair is a string of words that occurs at two places with different words before them and different words behind
them. If the places are p words apart and the string has at least 2p words, the two copies together are exactly one
maximal stretch of period p, so nothing has to be extended.

Maximal pairs come from the tree of common prefixes: suffixes are sorted, and neighbours that share a prefix form
intervals, which are joined from the longest prefix upwards. Suffixes from different children of an interval differ behind
the prefix, and each position is held with the class of its left word. Only pairs of different classes count. The first two
copies in a stretch of period p have no third between them, so it is enough to compare neighbours in the text.
"""

from __future__ import annotations

from bisect import bisect

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from solvent.llm import text_arrays as ta
from solvent.llm.text_signals import _repeats

_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def repeated_part(hashes: np.ndarray, counts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The words that can lie in a common prefix of `length` or more words, as (their places, one string of numbers).

    Only windows that occur twice in their text can; all others are left out. Where the string jumps, and at
    its end, stands a number that occurs nowhere else. Words of different texts differ. Jumps have the place -1.
    """
    owner = np.repeat(np.arange(len(counts)), counts)
    own = ta.mix(hashes + owner.astype(np.uint64) * np.uint64(ta._BASE))
    at = np.flatnonzero(ta.starts_of_windows(counts, length))
    _, shared = _repeats(owner[at], ta.windows(hashes, length)[at] if len(at) else np.zeros(0, np.uint64))
    inside = np.zeros(len(hashes) + length + 2, np.int32)
    np.add.at(inside, at[shared], 1)
    np.add.at(inside, at[shared] + length + 1, -1)  # with the word behind it
    places = np.flatnonzero(np.cumsum(inside[: len(hashes)]) > 0)
    words = np.unique(own[places], return_inverse=True)[1]
    ends = np.append(np.flatnonzero(np.diff(places) > 1) + 1, len(places))
    return np.insert(places, ends, -1), np.insert(words, ends, len(words) + np.arange(len(ends)))


def common_prefixes(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes of a string in order, and how long a prefix each shares with the next; no suffix may be another's prefix.

    Ranks of all runs of 1, 2, 4, 8 ... numbers come from those of half the length, until no two are equal.
    """
    ranks, size = [np.unique(text, return_inverse=True)[1]], 1
    while len(text) and ranks[-1].max() + 1 < len(text):
        key = ranks[-1].astype(np.int64) * (len(text) + 1)
        key[: len(text) - size] += ranks[-1][size:] + 1
        ranks.append(np.unique(key, return_inverse=True)[1])
        size *= 2
    order = np.argsort(ranks[-1])
    left, right = order[:-1].copy(), order[1:].copy()
    for level in reversed(range(len(ranks))):
        inside = np.maximum(left, right) < len(text)
        same = np.zeros(len(left), bool)
        same[inside] = ranks[level][left[inside]] == ranks[level][right[inside]]
        left[same] += 1 << level
        right[same] += 1 << level
    return order, np.append(left - order[:-1], 0)[: len(order)]


def maximal_pairs(order: list[int], shared: list[int], left: list[int], least: int, times: int) -> list[tuple[int, int, int]]:
    """(start, length, period) of the stretches that maximal pairs of neighbouring places cover.

    `order` holds the places of sorted suffixes, `shared` the prefix that each has in common with the next, and `left`
    the class of the word before each place.
    """
    shortest, found = least - least // times, []

    def join(one: list[int], other: list[int], prefix: int) -> list[int]:
        """Both lists of places as one; the places of the shorter are compared with their neighbours in the longer."""
        if len(one) < len(other):
            one, other = other, one
        reach = prefix // (times - 1)
        for x in other:
            i = bisect(one, x)
            for y in one[i - 1 if i else 0 : i + 1]:
                apart = abs(x - y)
                if apart <= reach and left[x] != left[y] and prefix + apart >= least:
                    found.append((min(x, y), prefix + apart, apart))
        if len(other) * 16 < len(one):
            for x in other:
                one.insert(bisect(one, x), x)
            return one
        return sorted(one + other)

    intervals: list[list] = []  # open ones, each with its prefix and its places so far, the longest prefix last
    for place, following in zip(order, shared):
        own = [place]
        while intervals and intervals[-1][0] > following:
            prefix, held = intervals.pop()
            own = join(held, own, prefix)
        if intervals and intervals[-1][0] == following:
            intervals[-1][1] = join(intervals[-1][1], own, following)
        elif following >= shortest:
            intervals.append([following, own])
    return found


def find_runs(hashes: np.ndarray, counts: np.ndarray, least: int = 24, times: int = 3) -> np.ndarray:
    """Rows (first word, length, smallest period) of all runs in a chunk of texts, in order of their place.

    A run has at least `least` words and `times` periods, 3 or more.
    """
    places, text = repeated_part(hashes, counts, least - least // times)
    order, shared = common_prefixes(text)
    rows = np.concatenate(([0], np.cumsum(counts)))
    before = np.concatenate((np.zeros(1, np.uint64), hashes[:-1]))[: len(hashes)]
    before[rows[:-1][counts > 0]] = 0
    useful = (shared >= least - least // times) | np.concatenate(([False], shared[:-1] >= least - least // times))[: len(shared)]
    classes = dict(zip(places.tolist(), before[places].tolist())) if len(places) else {}
    runs = maximal_pairs(places[order[useful]].tolist(), shared[useful].tolist(), classes, least, times)
    runs = np.array(sorted(runs), np.int64).reshape(-1, 3)
    # Copies further apart than the smallest period cover the same stretch.
    new = np.ones(len(runs), bool)
    new[1:] = (runs[1:, :2] != runs[:-1, :2]).any(1)
    return runs[new]


def collapse_runs(text: Column, least: int = 24, times: int = 3) -> Column:
    """Runs of a text's words, and the text with only the first period of each, as a struct (runs, text).

    A run is a stretch of consecutive words in which words one period apart are equal, with at least `least` words and
    `times` periods, and which no neighbouring word continues. runs: an array of (start, length, period), start being the number
    of a word from 0, by start and then period; period is the smallest there is. Of overlapping runs each drops its
    own repetitions. A dropped word goes with the white space behind it.

    Nulls and edge cases: a null text has no runs and stays null; texts without runs stay as they are. Working
    memory is about 100 bytes for each word of the longest text.
    """

    @arrow_udf("struct<runs: array<struct<start: bigint, length: bigint, period: bigint>>, text: string>")
    def collapse(texts: pa.Array) -> pa.Array:
        lists, kept = [], []
        for first, end, data, offsets in ta.chunks(texts):
            hashes, counts = ta.words(data, offsets)
            runs = find_runs(hashes, counts, least, times)
            rows = np.concatenate(([0], np.cumsum(counts)))
            owner = np.searchsorted(rows, runs[:, 0], "right") - 1
            ends = np.searchsorted(owner, np.arange(len(counts) + 1))
            columns = [runs[:, 0] - rows[owner], runs[:, 1], runs[:, 2]]
            lists.append(pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns], fields=list(_RUN))))
            edge = np.zeros(len(hashes) + 1, np.int64)
            np.add.at(edge, runs[:, 0] + runs[:, 2], 1)
            np.add.at(edge, runs[:, 0] + runs[:, 1], -1)
            kept.append(ta.without_words(data, offsets, np.cumsum(edge[:-1]) > 0))
        if not lists:
            return pa.array([], pa.struct([("runs", pa.list_(_RUN)), ("text", pa.string())]))
        new = pa.concat_arrays(kept).cast(pa.string())
        return pa.StructArray.from_arrays([pa.concat_arrays(lists), pa.compute.if_else(texts.is_valid(), new, pa.scalar(None, pa.string()))], ["runs", "text"])

    return collapse(text.cast("string"))
