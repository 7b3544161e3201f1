"""Byte-level tokens equal the library's, whole and stitched from chunks."""

from __future__ import annotations

import base64
import os
import random

import pytest
import tiktoken
from pyspark.sql import functions as F

from solvent.llm import byte_tokens
from tests.llm.rows import document_rows, some_texts

PARTS = ["a", "the", " ", "  ", "\n", "\t", "'s", "'re", "'", "é", "😀", "ﬁ", "<s>", "ing", "中文", "\x00", "\x1c", "\x85", "​", "᠎", " ", "123", "½", "!?", " " * 20, "q" * 90]


@pytest.fixture(scope="module")
def library():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"), "rb") as f:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, f)}
    return tiktoken.Encoding("own", pat_str=byte_tokens.PATTERN, mergeable_ranks=ranks, special_tokens={})


@pytest.mark.parametrize("size, overlap", [(1 << 14, 64), (7, 1), (50, 9)])
def test_ids_equal_the_library(spark, library, size, overlap):
    draw = random.Random(3)
    texts = ["".join(draw.choice(PARTS) for _ in range(draw.randint(0, 60))) for _ in range(300)] + [t for t in some_texts() if not t or len(t) < 5000]
    if size > 100:
        texts += [t for t in some_texts() if t and len(t) >= 5000]
    texts += ["".join(chr(draw.choice([*range(128), 32, 32, 10, 39, 115])) for _ in range(draw.randint(0, 80))) for _ in range(300)]
    ranks = byte_tokens.read_ranks()
    docs = document_rows(spark, texts).withColumn("row", F.lit("own")).withColumn("ids", F.lit(1))
    coded = byte_tokens.encode_texts(docs, ranks, size=size, overlap=overlap)
    assert coded.columns == [*(c for c in docs.columns if c != "text"), "token_ids"]
    found = coded.withColumn("back", byte_tokens.decode_ids(F.col("token_ids"), ranks)).collect()
    assert sorted(r.doc_id for r in found) == list(range(len(texts)))
    for r in found:
        text = texts[r.doc_id] or ""
        assert r.token_ids == library.encode_ordinary(text), text[:200]
        assert bytes(r.back) == text.encode() and r.row == "own"


def test_without_rows(spark):
    ranks = byte_tokens.read_ranks()
    assert byte_tokens.encode_texts(document_rows(spark, []), ranks).count() == 0
    only_text = document_rows(spark, ["ab", None]).select("text")
    assert sorted(len(r.token_ids) for r in byte_tokens.encode_texts(only_text, ranks).collect()) == [0, 1]


def test_texts_are_encoded_once_for_ids_and_bytes(spark):
    ranks = byte_tokens.read_ranks()
    coded = byte_tokens.encode_texts(document_rows(spark, ["ab cd", None, ""]), ranks, into="ids").select("ids", byte_tokens.decode_ids(F.col("ids"), ranks).alias("back"))
    plan = coded._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("encode(coalesce(text") == 1  # the call for short texts
    assert sorted(bytes(r.back) for r in coded.collect()) == [b"", b"", b"ab cd"]


def test_any_ids_are_decoded(spark):
    ranks = byte_tokens.read_ranks()
    known = byte_tokens.load(ranks)
    broken = [known.ranks[bytes([b])] for b in (0xE2, 0x96, 0x41, 0x00, 0xFF)]  # made up: no valid text
    rows = spark.createDataFrame([(broken,), ([],), (None,), (list(range(len(known.tokens))),)], "ids array<int>")
    found = [bytes(r.b) for r in rows.select(byte_tokens.decode_ids(F.col("ids"), ranks).alias("b")).collect()]
    assert found == [b"\xe2\x96A\x00\xff", b"", b"", b"".join(known.tokens)]


def test_new_words_are_merged_together():
    known = byte_tokens.load(byte_tokens.read_ranks())
    known.clear()
    words = {" unheardof", "zqxjk", "the", "é" * 10, "q" * 90}
    known.learn(words)
    assert set(known) == {" unheardof", "zqxjk", "é" * 10}  # tokens and long words are looked up on their own
    assert {w: known[w] for w in set(known)} == {w: known.merge(w.encode()) for w in set(known)}
