"""Encode texts with a byte-level BPE vocabulary, and decode ids to bytes.

A text falls into pre-tokens (words, numbers, signs, white space), and the bytes of each are merged on their own. Long
texts are cut into chunks that overlap and are spread over all tasks. Every chunk is split into pre-tokens from its own
start, which may lie inside a word, so its first boundaries can be wrong. Where a pre-token starts at the same
place in a chunk and in the one before it, both agree from there on, and there the chunks are stitched together.
"""

from __future__ import annotations

import base64
import heapq
import os
import re
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from solvent.llm.frames import free_name
from solvent.llm.pair_merging import PairTable

# The split pattern that belongs to the vocabulary.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# The same for texts of ASCII characters only, where splitting by it is twice as fast.
ASCII_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?[A-Za-z]+| ?[0-9]+| ?[^\sA-Za-z0-9]+|\s+(?!\S)|\s+"""
SEEN_AHEAD = 3  # characters behind a pre-token's start that decide whether one starts there
KEPT_PIECES = 500_000
SHORT = 64  # bytes of pre-tokens that are merged together; longer ones are merged one by one
CHARACTERS_AT_ONCE = 1 << 19  # of the texts whose new pre-tokens are merged together

_CHUNK = "struct<ids: array<int>, heads: array<int>, head_ids: array<int>, tails: array<int>, tail_ids: array<int>>"


class Vocabulary(dict):
    """Ids of each pre-token, worked out when it is first asked for; forgotten when there are too many."""

    def __init__(self, ranks: bytes) -> None:
        super().__init__()
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        self.split_any, self.split_ascii = regex.compile(PATTERN).findall, re.compile(ASCII_PATTERN, re.ASCII).findall
        self.single = np.array([self.ranks[bytes([b])] for b in range(256)], np.int32)
        halves = ((rank, self.ranks.get(token[:i]), self.ranks.get(token[i:])) for token, rank in self.ranks.items() for i in range(1, len(token)))
        pairs = {a << 32 | b: rank for rank, a, b in halves if a is not None and b is not None}
        self.tokens = [b""] * (1 + max(self.ranks.values()))
        self.pairs = PairTable(pairs, np.arange(len(self.tokens)))
        self.numbers = np.arange(len(self.tokens)).astype(object)  # one Python number for each id, which all pre-tokens share
        for token, rank in self.ranks.items():
            self.tokens[rank] = token

    def split(self, text: str) -> list[str]:
        return self.split_ascii(text) if text.isascii() else self.split_any(text)

    def __missing__(self, piece: str) -> tuple[int, ...]:
        raw = piece.encode()
        self[piece] = found = (self.ranks[raw],) if raw in self.ranks else self.merge(raw)
        return found

    def learn(self, pieces: set[str]) -> None:
        """Work out all short pre-tokens that are new, together."""
        if len(self) > KEPT_PIECES:
            self.clear()
        new = {piece: raw for piece in pieces if piece not in self and len(raw := piece.encode()) <= SHORT and raw not in self.ranks}
        lengths = np.array([len(raw) for raw in new.values()], np.int64)
        tokens, places = self.pairs.merge(self.single[np.frombuffer(b"".join(new.values()), np.uint8)], lengths)
        ids, ends = self.numbers[tokens].tolist(), np.searchsorted(places, np.cumsum(lengths)).tolist()
        self.update((piece, tuple(ids[start:end])) for piece, start, end in zip(new, [0, *ends], ends))

    def merge(self, raw: bytes) -> tuple[int, ...]:
        """Join neighbouring parts, those with the lowest rank first and the left ones of equals, until no pair is a token."""
        n, ranks = len(raw), self.ranks
        end, before = list(range(1, n + 1)), list(range(-1, n))  # of the part that starts at each byte; end 0: it is no start
        queue = [(ranks[raw[i : i + 2]], i, i + 2) for i in range(n - 1) if raw[i : i + 2] in ranks]
        heapq.heapify(queue)
        while queue:
            _, i, until = heapq.heappop(queue)
            middle = end[i]
            if not middle or middle >= n or end[middle] != until:
                continue
            end[i], end[middle] = until, 0
            if until < n:
                before[until] = i
            for a in (before[i], i):
                if a >= 0 and end[a] < n:
                    b = end[end[a]]
                    if raw[a:b] in ranks:
                        heapq.heappush(queue, (ranks[raw[a:b]], a, b))
        ids, i = [], 0
        while i < n:
            ids.append(ranks[raw[i : end[i]]])
            i = end[i]
        return tuple(ids)

    def encode(self, texts: Iterable[str]) -> Iterator[chain]:
        """The ids of each text."""
        for group in _groups(texts):
            split = list(map(self.split, group))
            self.learn(set().union(*split))
            for pieces in split:
                yield chain.from_iterable(map(self.__getitem__, pieces))


@lru_cache(1)
def load(ranks: bytes) -> Vocabulary:
    """One vocabulary for each Python worker."""
    return Vocabulary(ranks)


def read_ranks(path: str | None = None) -> bytes:
    """The rank file's bytes; without a path, byte_bpe_multi_50k.tiktoken in the folder TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"), "rb") as f:
        return f.read()


def _groups(texts: Iterable[str]) -> Iterator[list[str]]:
    """The texts in lists of about CHARACTERS_AT_ONCE; a longer text ends its list."""
    group, size = [], 0
    for text in texts:
        group.append(text)
        size += len(text)
        if size >= CHARACTERS_AT_ONCE:
            yield group
            group, size = [], 0
    yield group


def _lists(rows) -> pa.Array:
    """Rows of ids, each taken up before the next is made."""
    ids, ends = array("i"), array("i", [0])
    for row in rows:
        ids.extend(row)
        ends.append(len(ids))
    return pa.ListArray.from_arrays(pa.array(np.frombuffer(ends, np.int32)), pa.array(np.frombuffer(ids, np.int32) if ids else [], pa.int32()))


def overlapping_chunks(text: str, size: int, overlap: int) -> list[tuple[str, int, int]]:
    """Chunks of a text: their characters, how many they share with the one before, and where in them the next starts.

    A chunk starts every `size` characters and reaches `overlap` characters into the next, or further, to the first white
    space behind another character: a pre-token starts there wherever the splitting began. If that lies beyond the whole
    next chunk, the next starts just before it. Without such a place the chunk takes the rest.
    """
    chunks, start, shared = [], 0, 0
    space = regex.compile(r"(?<=\S)\s")
    while True:
        following = start + size
        place = space.search(text, following + 1) if following < len(text) else None
        if place is None or place.start() + SEEN_AHEAD > len(text):
            return [*chunks, (text[start:], shared, len(text) - start)]
        if place.start() >= following + size:
            following = place.start() - 1
        end = min(len(text), max(following + overlap, place.start() + SEEN_AHEAD))
        chunks.append((text[start:end], shared, following - start))
        start, shared = following, end - following


def _encode_long(rows: DataFrame, ranks: bytes, size: int, overlap: int) -> DataFrame:
    """(others, ids) of the rows (others, text) whose texts need several chunks."""

    names = ("chunk", "shared", "next")

    @arrow_udf("array<struct<chunk: string, shared: int, next: int>>")
    def cut(texts: pa.Array) -> pa.Array:
        kind = pa.struct(list(zip(names, (pa.string(), pa.int32(), pa.int32()))))
        return pa.array([[dict(zip(names, c)) for c in overlapping_chunks(t.as_py(), size, overlap)] for t in texts], pa.list_(kind))

    @arrow_udf(_CHUNK)
    def encode(chunks: pa.Array, shared: pa.Array, following: pa.Array) -> pa.Array:
        known, parts = load(ranks), [[], [], [], [], []]
        for chunk, before, after in zip(chunks, shared.to_pylist(), following.to_pylist()):
            pieces = known.split(chunk.as_py())
            known.learn(set(pieces))
            ids = list(map(known.__getitem__, pieces))
            starts = np.fromiter(accumulate(map(len, pieces), initial=0), np.int32)
            at = np.fromiter(accumulate(map(len, ids), initial=0), np.int32)
            head = starts < before
            tail = (starts >= after) & (starts <= starts[-1] - SEEN_AHEAD)
            for out, x in zip(parts, (np.fromiter(chain.from_iterable(ids), np.int32), starts[head], at[head], starts[tail] - after, at[tail])):
                out.append(x)
        return pa.StructArray.from_arrays([pa.array(p, pa.list_(pa.int32())) for p in parts], ["ids", "heads", "head_ids", "tails", "tail_ids"])

    numbered = rows.withColumn("row", F.monotonically_increasing_id())  # before the chunks part
    chunks = numbered.select("row", "others", F.posexplode(cut("text")).alias("number", "part"))
    coded = chunks.repartition("row", "number").select("row", "number", "others", encode("part.chunk", "part.shared", "part.next").alias("c"))
    order = Window.partitionBy("row").orderBy("number")
    # A chunk gives the ids from where it agrees with the one before to where it agrees with the next.
    met = lambda tails, heads: F.array_min(F.array_intersect(tails, heads))
    first = met(F.lag("c.tails").over(order), F.col("c.heads"))
    last = met(F.col("c.tails"), F.lead("c.heads").over(order))
    found = coded.select("row", "number", "others", "c", first.alias("first"), last.alias("last"))
    place = lambda starts, ids, at: F.element_at(ids, F.array_position(starts, at).cast("int"))
    begin = F.when(F.col("first").isNull(), 0).otherwise(place(F.col("c.heads"), F.col("c.head_ids"), F.col("first")))
    end = F.when(F.col("last").isNull(), F.size("c.ids")).otherwise(place(F.col("c.tails"), F.col("c.tail_ids"), F.col("last")))
    stitched = found.select("row", "number", "others", F.slice("c.ids", begin + 1, end - begin).alias("ids"))
    whole = stitched.groupBy("row").agg(F.first("others").alias("others"), F.sort_array(F.collect_list(F.struct("number", "ids"))).alias("parts"))
    return whole.select("others", F.flatten("parts.ids").alias("ids"))


def encode_texts(docs: DataFrame, ranks: bytes, text: str = "text", into: str = "token_ids", size: int = 1 << 14, overlap: int = 64) -> DataFrame:
    """The documents with an array of token ids, named by `into`, in place of the column `text`.

    Texts of up to `size` characters are encoded where they lie; longer ones in overlapping chunks of that size.

    Nulls and edge cases: a null text counts as empty and has no ids; repeated rows stay; a column named like `into` is
    replaced; an empty table stays empty.
    """
    others = [c for c in docs.columns if c not in (text, into)]
    spare = free_name(docs, "spare")  # a struct needs a field
    rows = docs.select(F.struct(F.lit(0).alias(spare), *others).alias("others"), F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"))

    @arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        return _lists(load(ranks).encode(t.as_py() for t in texts))

    short = rows.where(F.length("text") <= size).select("others", encode("text").alias("ids"))
    coded = short.union(_encode_long(rows.where(F.length("text") > size), ranks, size, overlap))
    return coded.select(*(F.col("others")[c].alias(c) for c in others), F.col("ids").alias(into))


def decode_ids(ids: Column, ranks: bytes) -> Column:
    """The bytes that ids stand for, one after another; they need not be valid text. Null and empty rows give none.

    This is built from Spark's own functions: a Python function over the ids would have Spark encode every text twice, once
    for the ids and once more inside that function's call. Tokens are looked up as Latin-1 text, a character for each byte.
    """
    between = "\u0100"  # no Latin-1 character
    tokens = F.split(F.lit(between.join(t.decode("latin-1") for t in load(ranks).tokens)), between)
    text = F.array_join(F.transform(ids, lambda i: F.get(tokens, i)), "")
    return F.encode(F.coalesce(text, F.lit("")), "ISO-8859-1")
