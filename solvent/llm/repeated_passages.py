"""Remove passages that occurred earlier in the corpus, by fixed-block anchors.

Two equal windows of 20 words always contain a 10-word block that starts at a multiple of 10
on the one side. So it is enough to index the non-overlapping 10-word blocks of every
document and to probe that index with every rolling 10-word window. A hit anchors a repeat;
it is extended by looking up the 20-word windows around it, and neighbouring repeated
windows merge into maximal repeats.

Work is dealt out twice over. Documents are grouped into chunks of a few megabytes, and the
block and window hashes of a chunk go as packed arrays to lookup parts of bounded size. A
part answers each chunk with one bit per hash it was sent. Equal windows of one chunk are
reduced to the first before they are sent, so a passage that a third of all documents share
costs one hash per chunk, never a pair per two documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from solvent.llm import text_arrays as ta
from solvent.llm.frames import free_name, text_bytes

CHUNK_BYTES = 8 << 20
PART_BYTES = 24 << 20  # of text for each lookup part: about 4 million windows

_MESSAGE = "part int, chunk int, kind int, first binary, second binary, third binary"
_BLOCKS, _WINDOWS, _STATE = range(3)


def _packed(rows: list[tuple]) -> pa.Table:
    """Rows of _MESSAGE as an Arrow table."""
    columns = list(zip(*rows)) if rows else [[]] * 6
    kinds = [pa.int32()] * 3 + [pa.binary()] * 3
    return pa.table([pa.array(c, t) for c, t in zip(columns, kinds)], names=["part", "chunk", "kind", "first", "second", "third"])


def _unpack(bits: bytes, n: int) -> np.ndarray:
    return np.unpackbits(np.frombuffer(bits, np.uint8), count=n).astype(bool)


class _Chunk:
    """The words of one chunk's documents, in the order (key, text), and its anchor windows."""

    def __init__(self, table: pa.Table, key: str, text: str, window: int, parts: int) -> None:
        self.window, self.parts, self.block = window, parts, (window + 1) // 2
        self.table = table.sort_by([(key, "ascending"), (text, "ascending")])
        self.keys = self.table[key].combine_chunks().cast(pa.int64()).fill_null(np.iinfo(np.int64).max).to_numpy(zero_copy_only=False)
        self.texts = self.table[text].combine_chunks()
        found = [ta.words(data, offsets) for _, _, data, offsets in ta.chunks(self.texts)]
        self.hashes = np.concatenate([h for h, _ in found] or [np.zeros(0, np.uint64)])
        self.counts = np.concatenate([c for _, c in found] or [np.zeros(0, np.int64)])

    def by_part(self, hashes: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """(part, indexes into hashes in ascending order) of every part that has any."""
        part = ((hashes >> np.uint64(32)) * np.uint64(self.parts) >> np.uint64(32)).astype(np.uint16 if self.parts < 65536 else np.uint32)
        order = np.argsort(part, kind="stable")
        cuts = np.flatnonzero(np.diff(part[order])) + 1
        for chosen in np.split(order, cuts) if len(order) else []:
            yield int(part[chosen[0]]), chosen

    def anchors(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Word index and hash of every rolling block window, and whether it is an indexed block."""
        at = np.flatnonzero(ta.starts_of_windows(self.counts, self.block))
        within = np.arange(len(self.hashes)) - np.repeat(np.cumsum(self.counts) - self.counts, self.counts)
        return at, ta.windows(self.hashes, self.block)[at], within[at] % self.block == 0

    def near_hits(self, replies: pa.Table) -> np.ndarray:
        """Whether the full window that starts at each word contains an anchor hit."""
        at, hashes, indexed = self.anchors()
        answers = {r["part"]: r for r in replies.to_pylist()}
        hit = np.zeros(len(self.hashes) + self.window, np.int32)
        for part, chosen in self.by_part(hashes):
            answer = answers[part]
            for which, bits in ((indexed[chosen], answer["first"]), (~indexed[chosen], answer["second"])):
                hit[at[chosen[which]]] = _unpack(bits, int(which.sum()))
        total = np.concatenate(([0], np.cumsum(hit)))
        n = len(self.hashes)
        spread = total[np.arange(n) + self.window - self.block + 1] - total[:n]
        return (spread > 0) & ta.starts_of_windows(self.counts, self.window)

    def candidates(self, near: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Starts of the windows to look up, their hashes, and which are the first of their kind here."""
        at = np.flatnonzero(near)
        hashes = ta.windows(self.hashes, self.window, seed=1)[at] if len(at) else np.zeros(0, np.uint64)
        first = np.zeros(len(at), bool)
        first[np.unique(hashes, return_index=True)[1]] = True
        return at, hashes, first


def _match_blocks(table: pa.Table) -> pa.Table:
    """Answer which windows equal an indexed block that occurs at another place too."""
    rows = table.to_pylist()
    indexed, rolling = ([np.frombuffer(r[c], np.uint32) for r in rows] for c in ("first", "second"))
    known, where, times = np.unique(np.concatenate(indexed), return_inverse=True, return_counts=True)
    found = []
    for values in rolling:
        i = np.minimum(np.searchsorted(known, values), max(len(known) - 1, 0))
        found.append(known[i] == values if len(known) else np.zeros(len(values), bool))
        if len(known):
            times = times + np.bincount(i[found[-1]], minlength=len(known))
    again = np.split(times[where] > 1, np.cumsum([len(x) for x in indexed])[:-1])
    return _packed([(r["part"], r["chunk"], _BLOCKS, np.packbits(a).tobytes(), np.packbits(b).tobytes(), None) for r, a, b in zip(rows, again, found)])


def _match_windows(table: pa.Table) -> pa.Table:
    """Answer which windows occur in a document with a smaller key; pass a chunk's notes to itself on."""
    rows = table.to_pylist()
    sent = [r for r in rows if r["kind"] == _WINDOWS]
    out = [tuple(r.values()) for r in rows if r["kind"] == _STATE]
    if sent:
        hashes = [np.frombuffer(r["first"], np.uint64) for r in sent]
        owners = np.concatenate([np.repeat(np.frombuffer(r["second"], np.int64), np.frombuffer(r["third"], np.int32)) for r in sent])
        every = np.concatenate(hashes)
        order = np.lexsort((owners, every))
        later = np.zeros(len(every), bool)
        later[order[1:]] = every[order[1:]] == every[order[:-1]]
        for r, bits in zip(sent, np.split(later, np.cumsum([len(h) for h in hashes])[:-1])):
            out.append((r["part"], r["chunk"], _WINDOWS, np.packbits(bits).tobytes(), None, None))
    return _packed(out)


def remove_repeated_passages(docs: DataFrame, key: str = "doc_id", text: str = "text", window: int = 20) -> DataFrame:
    """Cut every word out of `text` that lies in a window of words which started earlier.

    A word is a run of characters other than space and U+0009 to U+000D. A window is `window`
    consecutive words of one document; earlier means a smaller key, or the same document and an
    earlier start. All windows are judged on the input. Removed words go together with the white
    space behind them; everything else stays as it was. Adds n_words and n_removed (long), in
    place of columns of these names.

    Nulls and edge cases: a null or wordless text has no words and comes back unchanged; a null key
    counts as the largest; rows that share a key are ordered by their text, so an exact repetition of
    a row loses all its words if it has a full window; an empty table gives an empty table.
    """
    docs = docs.drop("n_words", "n_removed")
    size = text_bytes(docs, text)
    n_chunks, parts = max(1, round(size / CHUNK_BYTES)), max(1, round(size / PART_BYTES))
    chunk = free_name(docs, "chunk")
    dealt = docs.withColumn(chunk, F.pmod(F.xxhash64(F.col(key)), F.lit(n_chunks)).cast("int"))

    def read(table: pa.Table) -> _Chunk:
        return _Chunk(table, key, text, window, parts)

    def ask_blocks(number: tuple, table: pa.Table) -> pa.Table:
        it = read(table)
        _, hashes, indexed = it.anchors()
        short = hashes.astype(np.uint32)
        return _packed([
            (part, number[0].as_py(), _BLOCKS, short[chosen[indexed[chosen]]].tobytes(), short[chosen[~indexed[chosen]]].tobytes(), None)
            for part, chosen in it.by_part(hashes)
        ])

    def ask_windows(number: tuple, table: pa.Table, replies: pa.Table) -> pa.Table:
        it, number = read(table), number[0].as_py()
        near = it.near_hits(replies)
        at, hashes, first = it.candidates(near)
        owner = np.repeat(np.arange(len(it.keys)), it.counts)[at[first]]
        out = [(number % parts, number, _STATE, np.packbits(near).tobytes(), None, None)]
        for part, chosen in it.by_part(hashes[first]):
            rows, times = np.unique(owner[chosen], return_counts=True)
            out.append((part, number, _WINDOWS, hashes[first][chosen].tobytes(), it.keys[rows].tobytes(), times.astype(np.int32).tobytes()))
        return _packed(out)

    def cut(table: pa.Table, replies: pa.Table) -> pa.Table:
        it = read(table)
        answers = {(r["kind"], r["part"]): r["first"] for r in replies.to_pylist()}
        near = _unpack(next(bits for (kind, _), bits in answers.items() if kind == _STATE), len(it.hashes))
        at, hashes, first = it.candidates(near)
        repeated, sent = ~first, np.flatnonzero(first)
        for part, chosen in it.by_part(hashes[first]):
            repeated[sent[chosen]] = _unpack(answers[_WINDOWS, part], len(chosen))
        starts = np.zeros(len(it.hashes) + 1, np.int64)
        np.cumsum(np.bincount(at[repeated], minlength=len(it.hashes)), out=starts[1:])
        covered = starts[1:] > starts[np.maximum(np.arange(len(it.hashes)) + 1 - window, 0)]
        texts, n_removed, done = [], [], 0
        for first_row, end_row, data, offsets in ta.chunks(it.texts):
            begin, _, counts = ta.spans(~ta.IS_SPACE[data], offsets)
            gone = covered[done : done + len(begin)]
            done += len(begin)
            row_end = np.repeat(offsets[1:], counts)
            until = np.minimum(np.append(begin[1:], len(data))[: len(begin)], row_end)
            edge = np.zeros(len(data) + 1, np.int32)
            np.add.at(edge, begin[gone], 1)
            np.add.at(edge, until[gone], -1)
            keep = np.cumsum(edge[:-1]) == 0
            ends = np.concatenate(([0], np.cumsum(keep)))[offsets]
            texts.append(pa.LargeStringArray.from_buffers(end_row - first_row, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(data[keep])).cast(it.texts.type))
            n_removed.append(np.diff(np.concatenate(([0], np.cumsum(gone)))[np.concatenate(([0], np.cumsum(counts)))]))
        new = pa.chunked_array(texts, it.texts.type).combine_chunks()
        new = pa.compute.if_else(it.texts.is_valid(), new, pa.scalar(None, new.type))
        out = it.table.set_column(it.table.column_names.index(text), text, new).drop_columns([chunk])
        return out.append_column("n_words", pa.array(it.counts, pa.int64())).append_column("n_removed", pa.array(np.concatenate(n_removed), pa.int64()))

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema.fields)
    chunks = dealt.groupBy(chunk)
    hits = chunks.applyInArrow(ask_blocks, _MESSAGE).groupBy("part").applyInArrow(_match_blocks, _MESSAGE)
    asked = chunks.cogroup(hits.groupBy("chunk")).applyInArrow(ask_windows, _MESSAGE)
    found = asked.groupBy("part").applyInArrow(_match_windows, _MESSAGE)
    return chunks.cogroup(found.groupBy("chunk")).applyInArrow(cut, f"{fields}, n_words bigint, n_removed bigint")
