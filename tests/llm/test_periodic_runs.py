"""Runs of repeated words agree with a search by hand."""

from __future__ import annotations

import random

import numpy as np
import pytest

from solvent.llm import periodic_runs
from tests.llm.rows import WORD, document_rows, some_texts


def runs_by_hand(words, least=24, times=3):
    found = {}
    for period in range(1, len(words) // times + 1):
        start = None
        for i in range(len(words) - period + 1):
            same = i + period < len(words) and words[i] == words[i + period]
            if same and start is None:
                start = i
            if not same and start is not None:
                if i + period - start >= max(least, times * period):
                    found.setdefault((start, i + period - start), period)
                start = None
    return sorted((s, n, p) for (s, n), p in found.items())


def collapsed_by_hand(words, runs):
    gone = {i for start, length, period in runs for i in range(start + period, start + length)}
    return [w for i, w in enumerate(words) if i not in gone]


def periodic_texts(seed=2):
    """Random words of few letters with repeated parts, some of them with a changed word, and runs inside runs."""
    draw, texts = random.Random(seed), []
    for _ in range(150):
        words = []
        for _ in range(draw.randint(1, 5)):
            part = [draw.choice("abc") for _ in range(draw.randint(1, 12))]
            part = part * draw.randint(1, 12) + part[: draw.randint(0, len(part))]
            if draw.random() < 0.2:
                part = part * 3
            if draw.random() < 0.3:
                part[draw.randrange(len(part))] = "x"
            words += part
        texts.append(draw.choice([" ", "\n", "  "]).join(words))
    return texts


@pytest.mark.parametrize("least, times", [(24, 3), (9, 3), (10, 4)])
def test_runs_as_by_hand(spark, least, times):
    texts = periodic_texts() + [t for t in some_texts() if not t or len(t) < 9000] + ["a " * 3000, "a b c d e f g " * 300]
    docs = document_rows(spark, texts)
    for r in docs.select("doc_id", periodic_runs.collapse_runs(docs["text"], least, times).alias("c")).collect():
        words = WORD.findall(texts[r.doc_id] or "")
        runs = runs_by_hand(words, least, times) if len(words) < 2500 else [(0, len(words), 1)]
        assert [tuple(x) for x in r.c.runs] == runs, texts[r.doc_id][:300]
        assert WORD.findall(r.c.text or "") == collapsed_by_hand(words, runs)
        assert (r.c.text is None) == (texts[r.doc_id] is None)


def test_common_prefixes_of_sorted_suffixes():
    text = np.array([1, 2, 1, 2, 1, 3, 1, 2, 4])
    order, shared = periodic_runs.common_prefixes(text)
    suffixes = [text[i:].tolist() for i in order]
    assert suffixes == sorted(suffixes)
    for a, b, n in zip(suffixes, suffixes[1:], shared):
        assert a[:n] == b[:n] and a[n] != b[n]


def test_empty_table(spark):
    docs = document_rows(spark, [])
    assert docs.select(periodic_runs.collapse_runs(docs["text"])).count() == 0
