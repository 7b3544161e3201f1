"""Repeated passages and near duplicates agree with brute force."""

from __future__ import annotations

import pytest

from solvent.llm import near_duplicates as near
from solvent.llm import repeated_passages as passages
from tests.llm.rows import WORD, document_rows, some_texts


def cut_by_hand(texts, window=20):
    seen, out = set(), {}
    for i, text in enumerate(texts):
        words = WORD.findall(text or "")
        gone = [False] * len(words)
        for start in range(len(words) - window + 1):
            run = tuple(words[start : start + window])
            if run in seen:
                gone[start : start + window] = [True] * window
            seen.add(run)
        out[i] = len(words), sum(gone), [w for w, g in zip(words, gone) if not g]
    return out


@pytest.mark.parametrize("chunk_bytes", [8 << 20, 20_000])
def test_passages_as_by_hand(spark, monkeypatch, chunk_bytes):
    monkeypatch.setattr(passages, "CHUNK_BYTES", chunk_bytes)
    monkeypatch.setattr(passages, "PART_BYTES", 2 * chunk_bytes)
    docs = document_rows(spark)
    found = passages.remove_repeated_passages(docs)
    assert found.columns == [*docs.columns, "n_words", "n_removed"]
    assert {r.doc_id: (r.n_words, r.n_removed, WORD.findall(r.text or "")) for r in found.collect()} == cut_by_hand(some_texts())


def test_untouched_text_keeps_its_white_space(spark):
    docs = document_rows(spark, ["  a \n\n b\t", None, ""])
    assert [r.text for r in passages.remove_repeated_passages(docs).orderBy("doc_id").collect()] == ["  a \n\n b\t", None, ""]


def groups_by_hand(texts, percent):
    sets = []
    for text in texts:
        words = WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))
        sets.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    group = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b) and group[i] != group[j]:
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    return {i: (len(s), group[i], group[i] == i) for i, s in enumerate(sets)}


@pytest.mark.parametrize("cell", [1_000_000, 400])
def test_near_duplicates_as_by_hand(spark, monkeypatch, cell):
    monkeypatch.setattr(near, "CELL_SHINGLES", cell)
    found = near.near_duplicates(document_rows(spark)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found} == groups_by_hand(some_texts(), 80)


def test_empty_tables(spark):
    docs = document_rows(spark, [])
    assert passages.remove_repeated_passages(docs).count() == 0
    assert near.near_duplicates(docs).count() == 0
