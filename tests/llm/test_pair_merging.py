"""Merging many sequences at once gives what merging each alone does, and pieces are merged once for each distinct run."""

from __future__ import annotations

import random

import numpy as np

from solvent.llm import piece_tokens
from solvent.llm.pair_merging import PairTable


def _merged(tokens: list[int], pairs: dict[int, int], ranks: list[int]) -> list[int]:
    while found := [(ranks[pairs[a << 32 | b]], i, pairs[a << 32 | b]) for i, (a, b) in enumerate(zip(tokens, tokens[1:])) if a >= 0 and b >= 0 and a << 32 | b in pairs]:
        _, i, joined = min(found)
        tokens = [*tokens[:i], joined, *tokens[i + 2 :]]
    return tokens


def test_sequences_are_merged_as_if_alone():
    draw = random.Random(2)
    pairs = {draw.randrange(30) << 32 | draw.randrange(30): i for i in range(4, 30) for _ in range(9)}
    ranks = [draw.randrange(12) for _ in range(30)]  # some are equal
    rows = [[draw.randrange(-1, 4) for _ in range(draw.randint(1, 20))] for _ in range(500)]
    table, lengths = PairTable(pairs, np.array(ranks)), np.array([len(r) for r in rows])
    tokens, places = table.merge(np.array([t for r in rows for t in r], np.int32), lengths)
    ends = np.searchsorted(places, np.cumsum(lengths))
    assert [x.tolist() for x in np.split(tokens, ends[:-1])] == [_merged(r, pairs, ranks) for r in rows]
    assert [len(x) for x in table.merge(np.zeros(0, np.int32), np.zeros(0, int))] == [0, 0]


def _encode(model: piece_tokens.PieceModel, *texts: str) -> list[list[int]]:
    raw = [t.encode() for t in texts]
    ids, ends, _, _ = model.encode(np.frombuffer(b"".join(raw), np.uint8), np.cumsum([0, *map(len, raw)]))
    return [x.tolist() for x in np.split(ids, ends[1:-1])]


def test_signs_and_line_breaks_do_not_make_new_runs():
    model = piece_tokens.PieceModel(piece_tokens.read_model())
    _encode(model, "one two\none\ntwo", "")
    seen = len(model.known)
    _encode(model, "one\ntwo two\none one\n\n two", "two\none")
    assert len(model.known) == seen


def test_characters_without_a_piece():
    model = piece_tokens.PieceModel(piece_tokens.read_model())
    long = "a𐎀" * 50
    assert _encode(model, "\n𐎀", long)[0][-5:] == [model.bytes[b] for b in "\n𐎀".encode()]
    with_bytes = _encode(model, long)[0]
    model.bytes = {}
    model._forget()
    assert _encode(model, "\n𐎀")[0][-2:] == [model.unknown] * 2
    assert len(with_bytes) == len(_encode(model, long)[0]) + 3 * 50
