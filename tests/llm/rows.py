"""Small made-up documents, odd ones included, for the tests of the corpus operators."""

from __future__ import annotations

import random
import re

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size string, kept string"


def some_texts(seed: int = 1) -> list[str | None]:
    """Invented prose with copies, near copies and shared passages; nulls, empty and very long texts."""
    draw = random.Random(seed)
    vocabulary = ["".join(draw.choice("abcdeéx") for _ in range(draw.randint(1, 7))) for _ in range(400)]
    prose = lambda n: " ".join(draw.choice(vocabulary) + draw.choice(["", "", ",", ".\n"]) for _ in range(n))
    passage, texts = prose(60), [prose(draw.randint(1, 300)) for _ in range(40)]
    texts += [f"{prose(30)}\n{passage} {prose(20)}" for _ in range(10)]
    texts += texts[:10] + texts[:3]
    for text in texts[10:20]:
        words = text.split(" ")
        words[len(words) // 2] = "changed"
        texts.append(" ".join(words))
    texts += [prose(20_000), "again " * 500, "one two three four", "One two THREE four", "\t \n", "", None, None, "ß\x00▁ 😀"]
    return texts


def document_rows(spark, texts: list[str | None] | None = None):
    """A table of documents with null sources and columns whose names operators use themselves."""
    texts = some_texts() if texts is None else texts
    rows = [(i, t, "en", None if i % 7 == 0 else f"s{i % 3}", len(t or ""), "x", "y") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)
