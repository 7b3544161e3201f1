"""Encode and decode texts with a SentencePiece BPE model, keeping track of where each piece came from.

A text is normalised by always replacing the longest prefix that the model's compiled character map knows,
and each normalised character remembers its source byte. The text is cut into runs wherever no piece can reach
across: in front of spaces, and between bytes that are neighbours in no piece, as those around a line break.
Each distinct run is merged only once, and all short runs of a batch are merged together.
"""

from __future__ import annotations

import codecs
import heapq
import os
import struct
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from solvent.llm import text_arrays as ta
from solvent.llm.near_duplicates import _ragged
from solvent.llm.pair_merging import NO_PAIR, PairTable

SPACE = "▁"
_NORMAL, _UNKNOWN, _CONTROL, _BYTE = 1, 2, 3, 6
_SHORT = 64  # characters of the runs that are merged together; longer runs are merged one by one
_KEPT_RUNS, _AT_ONCE = 400_000, 10_000  # distinct runs that are remembered, and that are merged together
_IDS_AT_ONCE, _BYTES_AT_ONCE = 200_000, 1 << 18

codecs.register_error("each_byte", lambda e: ("�" * (e.end - e.start), e.end))


def _fields(data: bytes) -> Iterator[tuple[int, int | bytes]]:
    """(number, value) of each field of a serialised protocol buffer message."""
    at = 0

    def varint() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = data[at]
            at += 1
            value |= (byte & 127) << shift
            shift += 7
            if byte < 128:
                return value

    while at < len(data):
        tag = varint()
        if tag & 7 == 0:
            yield tag >> 3, varint()
            continue
        size = {1: 8, 5: 4}.get(tag & 7) or varint()
        at += size
        yield tag >> 3, data[at - size : at]


def character_map(blob: bytes) -> dict[bytes, bytes]:
    """All (source, replacement) pairs of a compiled character map: a double-array trie and its strings."""
    if not blob:
        return {}
    size = struct.unpack_from("<I", blob)[0]
    units, strings = np.frombuffer(blob, "<u4", size // 4, 4).tolist(), blob[4 + size :]
    step = lambda unit: (unit >> 10) << ((unit >> 6) & 8)  # to the children, relative to the node
    found, open_nodes = {}, [(b"", step(units[0]))]
    while open_nodes:
        prefix, base = open_nodes.pop()
        for label in range(1, 256):
            node = base ^ label
            if node < len(units) and units[node] & 0x800000FF == label:
                below = node ^ step(units[node])
                if units[node] >> 8 & 1:
                    start = units[below] & 0x7FFFFFFF
                    found[prefix + bytes([label])] = strings[start : strings.index(b"\0", start)]
                open_nodes.append((prefix + bytes([label]), below))
    return found


class PieceModel:
    def __init__(self, data: bytes) -> None:
        self.pieces, scores, kinds, settings = [], [], [], {}
        for number, value in _fields(data):
            if number == 1:
                piece = dict(_fields(value))
                self.pieces.append(piece[1].decode())
                scores.append(struct.unpack("<f", piece[2])[0] if 2 in piece else 0.0)
                kinds.append(piece.get(3, _NORMAL))
            elif number == 3:
                settings = dict(_fields(value))
        if settings.get(4, 1) or any(SPACE in p.lstrip(SPACE) for p in self.pieces) or set(kinds) - {_NORMAL, _UNKNOWN, _CONTROL, _BYTE}:
            raise ValueError("only models that keep extra spaces, with spaces at the front of pieces and no user symbols, are supported")
        self.prefix = bool(settings.get(3, 1))
        self.map = character_map(settings.get(2, b""))
        self.longest = max(map(len, self.map), default=0)
        self.unknown = kinds.index(_UNKNOWN)
        ids = {p: i for i, (p, k) in enumerate(zip(self.pieces, kinds)) if k == _NORMAL}
        self.bytes = {int(p[3:5], 16): i for i, (p, k) in enumerate(zip(self.pieces, kinds)) if k == _BYTE}
        self.of_byte = np.array([self.bytes.get(b, self.unknown) for b in range(256)], np.int32)
        # Characters that occur in pieces without being one get numbers behind the pieces.
        for c in sorted({c for p in ids for c in p} - set(ids)):
            ids[c] = len(self.pieces) + len(ids)
        self.of_character = np.full(0x110000, -1, np.int32)
        for p, i in ids.items():
            if len(p) == 1:
                self.of_character[ord(p)] = i
        self.of_character[0x20] = self.of_character[ord(SPACE)]
        pairs = {ids[p[:cut]] << 32 | ids[p[cut:]]: i for p, i in ids.items() for cut in range(1, len(p)) if p[:cut] in ids and p[cut:] in ids}
        order = np.unique(-np.array(scores, np.float32), return_inverse=True)[1]  # equal scores share a rank
        self.pairs = PairTable(pairs, order)
        self.neighbours = np.zeros((256, 256), bool)  # bytes that can follow one another within a piece
        self.neighbours[:, 0x80:0xC0] = True  # inside a character
        for p in ids:
            for raw in (p.encode(), p.replace(SPACE, " ").encode()):
                self.neighbours[[*raw[:-1]], [*raw[1:]]] = True
        text = [p.replace(SPACE, " ").encode() if k == _NORMAL else b"" if k == _CONTROL else b" \xe2\x81\x87 " if k == _UNKNOWN else bytes([int(p[3:5], 16)]) for p, k in zip(self.pieces, kinds)]
        self.text = np.frombuffer(b"".join(text), np.uint8)
        self.text_length = np.array([len(t) for t in text])
        self.text_start = np.cumsum(self.text_length) - self.text_length
        self.pair_notes: dict[tuple[int, int], tuple[int, int]] = {}
        self._forget()

    def _forget(self) -> None:
        """Runs seen so far: sorted hashes, and where in the lists of ids and sizes each has its own."""
        self.known, self.known_start, self.known_count = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.known_ids, self.known_sizes = np.zeros(0, np.int32), np.zeros(0, np.int32)

    def _learn(self, keys: np.ndarray, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> None:
        """Encode the runs whose (sorted) hashes are new."""
        if len(self.known) > _KEPT_RUNS:
            self._forget()
        at = np.searchsorted(self.known, keys)
        new = np.flatnonzero(np.append(self.known, np.uint64(0))[at] != keys) if len(self.known) else np.arange(len(keys))
        found = [self._encode_runs(data, starts[i], ends[i]) for i in np.split(new, range(_AT_ONCE, len(new), _AT_ONCE)) if len(i)]
        if found:
            ids, sizes, count = (np.concatenate(x) for x in zip(*found))
            self.known_start = np.insert(self.known_start, at[new], len(self.known_ids) + np.cumsum(count) - count)
            self.known_count = np.insert(self.known_count, at[new], count)
            self.known = np.insert(self.known, at[new], keys[new])
            self.known_ids, self.known_sizes = np.append(self.known_ids, ids), np.append(self.known_sizes, sizes)

    def normalise(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Normalised bytes, their row offsets, and for each byte (and the end) its source byte in `data`."""
        if not self.map:
            return data, offsets, np.arange(len(data) + 1)
        out, source, ends, raw = bytearray(), [], [0], data.tobytes()
        for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
            at = start
            while at < end:
                size = next((n for n in range(min(self.longest, end - at), 0, -1) if raw[at : at + n] in self.map), 0)
                new = self.map[raw[at : at + size]] if size else raw[at : at + (size := 1 + sum(raw[at] >= x for x in (0xC0, 0xE0, 0xF0)))]
                out += new
                source += [at] * len(new)
                at += size
            ends.append(len(out))
        return np.frombuffer(bytes(out), np.uint8), np.array(ends), np.array([*source, len(data)])

    def _merge_long(self, symbols: list[int]) -> tuple[list[int], list[int]]:
        """Join pairs of one long run, with a queue of them, until none is left. Also characters in each symbol."""
        n = len(symbols)
        after, before, sizes, queue = [*range(1, n), -1], [*range(-1, n - 1)], [1] * n, []
        joined, rank = (x.tolist() for x in self.pairs.look_up(np.array(symbols[:-1]), np.array(symbols[1:])))
        queue = [(r, i, a, b, j) for i, (r, j, a, b) in enumerate(zip(rank, joined, symbols, symbols[1:])) if r < NO_PAIR]
        heapq.heapify(queue)
        known = self.pair_notes
        if len(known) > 100_000:
            known.clear()
        while queue:
            _, i, a, b, j = heapq.heappop(queue)
            k = after[i]
            if k < 0 or symbols[i] != a or symbols[k] != b or not sizes[i]:
                continue
            symbols[i], sizes[i], sizes[k], after[i] = j, sizes[i] + sizes[k], 0, after[k]
            symbols[k] = -2
            if after[i] >= 0:
                before[after[i]] = i
            for left in (before[i], i):
                if left >= 0 and after[left] >= 0:
                    pair = symbols[left], symbols[after[left]]
                    if pair not in known:
                        new, value = self.pairs.look_up(np.array([pair[0]]), np.array([pair[1]]))
                        known[pair] = int(new[0]), int(value[0])
                    if known[pair][0] >= 0:
                        heapq.heappush(queue, (known[pair][1], left, *pair, known[pair][0]))
        kept = [i for i in range(n) if sizes[i]]
        return [symbols[i] for i in kept], [sizes[i] for i in kept]

    def _encode_runs(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, ...]:
        """Ids of runs of bytes, one run after another, how many bytes each id stands for, and ids per run."""
        n = ends - starts
        raw = data[_ragged(starts, n)]
        characters = np.flatnonzero((raw & 0xC0) != 0x80)
        until = np.append(characters, len(raw))  # bytes before each character
        symbols = self.of_character[np.frombuffer(raw.tobytes().decode().encode("utf-32-le"), np.uint32)]
        first = np.searchsorted(characters, np.append(0, np.cumsum(n)))
        lengths = np.diff(first)
        short = np.flatnonzero(np.repeat(lengths <= _SHORT, lengths))
        ids, places = self.pairs.merge(symbols[short], lengths[lengths <= _SHORT])
        found = [(ids, short[places])]
        for i in np.flatnonzero(lengths > _SHORT).tolist():
            ids, sizes = map(np.array, self._merge_long(symbols[first[i] : first[i + 1]].tolist()))
            found.append((ids, first[i] + np.cumsum(sizes) - sizes))
        ids, places = (np.concatenate(x) for x in zip(*found))
        order = np.argsort(places)
        begin = until[places[order]]
        ids, spans = self._spell(raw, ids[order], begin, np.diff(begin, append=len(raw)))
        return ids, spans, np.diff(np.searchsorted(np.cumsum(spans) - spans, np.append(0, np.cumsum(n))))

    def _spell(self, raw: np.ndarray, ids: np.ndarray, begin: np.ndarray, spans: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Write characters without a piece as bytes, or as the unknown piece if the model has none for bytes."""
        strange = (ids < 0) | (ids >= len(self.pieces))
        if not self.bytes:
            return np.where(strange, self.unknown, ids).astype(np.int32), spans.astype(np.int32)
        each = np.where(strange, spans, 1)
        as_bytes = np.repeat(strange, each)
        ids, sizes = np.repeat(ids, each), np.repeat(np.where(strange, 1, spans), each)
        ids[as_bytes] = self.of_byte[raw[_ragged(begin[strange], spans[strange])]]
        return ids.astype(np.int32), sizes.astype(np.int32)

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Ids of all rows of a chunk, where each row's ids start (and end), and each id's first and end source byte."""
        data, rows, source = self.normalise(data, offsets)
        if self.prefix:  # a space in front of every text that isn't empty
            filled = np.diff(rows) > 0
            data = np.insert(data, rows[:-1][filled], 0x20)
            source = np.insert(source, rows[:-1][filled], source[rows[:-1][filled]])
            rows = rows + np.concatenate(([0], np.cumsum(filled)))
        space = data == 0x20
        mark = np.flatnonzero((data[:-2] == 0xE2) & (data[1:-1] == 0x96) & (data[2:] == 0x81))
        for i in range(3):
            space[mark + i] = True
        first = np.zeros(len(data) + 1, bool)
        first[rows] = True
        cut = first[:-1] | space
        cut[1:] |= ~self.neighbours[data[:-1], data[1:]]
        cut[1:] &= first[1:-1] | ~(space[:-1] & space[1:])  # neighbouring spaces stay together
        starts = np.flatnonzero(cut)
        ends = np.append(starts[1:], len(data))[: len(starts)]
        keys, where, which = np.unique(ta.hash_spans(data, starts, ends), return_index=True, return_inverse=True)
        self._learn(keys, data, starts[where], ends[where])
        at = np.searchsorted(self.known, keys)
        n = self.known_count[at][which]
        take = _ragged(self.known_start[at][which], n)
        ids, sizes = self.known_ids[take], self.known_sizes[take]
        until = np.cumsum(sizes, dtype=np.int64)
        row_ends = np.concatenate(([0], np.cumsum(n)))[np.searchsorted(starts, rows)]
        return ids, row_ends, source[until - sizes], source[until]

    def decode(self, ids: np.ndarray, row_ends: np.ndarray) -> pa.Array:
        """Texts of rows of ids."""
        length = self.text_length[ids]
        data = self.text[_ragged(self.text_start[ids], length)]
        ends = np.concatenate(([0], np.cumsum(length)))[row_ends]
        if self.prefix:  # its space goes again
            filled = np.flatnonzero(row_ends[1:] > row_ends[:-1])
            filled = filled[ends[filled] < len(data)]
            gone = filled[(data[ends[filled]] == 0x20) & np.array([self.pieces[i].startswith(SPACE) for i in ids[row_ends[filled]]], bool)]
            data = np.delete(data, ends[gone])
            ends = ends - np.concatenate(([0], np.cumsum(np.bincount(gone, minlength=len(ends) - 1))))
        texts = pa.LargeStringArray.from_buffers(len(ends) - 1, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(data))
        try:
            texts.validate(full=True)
        except pa.ArrowInvalid:
            texts = pa.array([b.decode("utf-8", "each_byte") for b in texts.cast(pa.large_binary()).to_pylist()], pa.large_string())
        return texts.cast(pa.string())


@lru_cache(1)
def load(data: bytes) -> PieceModel:
    """One model for each Python worker."""
    return PieceModel(data)


def read_model(path: str | None = None) -> bytes:
    """The model file's bytes; without a path, piece_bpe_32k.model in the folder TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        return f.read()


def _lists(values: np.ndarray, ends: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(values.astype(np.int32)))


def piece_ids(text: Column, model: bytes) -> Column:
    """Ids of the pieces of a text, without begin or end marks; null counts as an empty text, which has none."""

    @arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        parts = [_lists(*load(model).encode(data, offsets)[:2]) for _, _, data, offsets in ta.chunks(texts, _BYTES_AT_ONCE)]
        return pa.concat_arrays(parts) if parts else pa.array([], pa.list_(pa.int32()))

    return encode(text.cast("string"))


def piece_spans(text: Column, model: bytes) -> Column:
    """Ids with the bytes of the source text that each stands for: arrays ids, starts and ends (exclusive)."""

    @arrow_udf("struct<ids: array<int>, starts: array<int>, ends: array<int>>")
    def encode(texts: pa.Array) -> pa.Array:
        parts = []
        for _, _, data, offsets in ta.chunks(texts, _BYTES_AT_ONCE):
            ids, ends, first, last = load(model).encode(data, offsets)
            begin = np.repeat(offsets[:-1], np.diff(ends))
            parts.append(pa.StructArray.from_arrays([_lists(ids, ends), _lists(first - begin, ends), _lists(last - begin, ends)], ["ids", "starts", "ends"]))
        return pa.concat_arrays(parts) if parts else pa.array([], pa.struct([(c, pa.list_(pa.int32())) for c in ("ids", "starts", "ends")]))

    return encode(text.cast("string"))


def piece_text(ids: Column, model: bytes) -> Column:
    """The text of a row of ids; null and empty rows give an empty text."""

    @arrow_udf("string")
    def decode(rows: pa.Array) -> pa.Array:
        rows = rows.fill_null(pa.scalar([], rows.type))
        ends = np.concatenate(([0], np.cumsum(pa.compute.list_value_length(rows).to_numpy(zero_copy_only=False)))).astype(np.int64)
        ids, parts, row = rows.flatten().to_numpy(zero_copy_only=False), [], 0
        while row < len(rows):  # a bounded number of ids at once, or one row
            end = max(row + 1, int(np.searchsorted(ends, ends[row] + _IDS_AT_ONCE, "right")) - 1)
            parts.append(load(model).decode(ids[ends[row] : ends[end]], ends[row : end + 1] - ends[row]))
            row = end
        return pa.concat_arrays(parts) if parts else pa.array([], pa.string())

    return decode(ids)
