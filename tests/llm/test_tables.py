"""Mixing, sharding, vector search, tokens and the whole pipeline on small made-up rows."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import functions as F

import corpus_pipeline
from solvent.llm import piece_tokens, top_products
from solvent.llm.queries import source_mixture
from solvent.llm.shards import assign_shards
from solvent.llm.source_mix import mix_sources, mixed_documents, permuted, target_words
from tests.llm.rows import WORD, document_rows, some_texts


def test_targets_stop_at_twice_the_size():
    assert target_words([100, 100, 100], [3, 1, 2]) == [200.0, 250 / 3, 500 / 3]
    assert target_words([0, 10], [3, 1]) == [0.0, 15.0]
    assert target_words([], []) == []


def test_permutation_reaches_every_block_once():
    for n in (1, 2, 5, 64, 1000):
        assert sorted(permuted(np.arange(n), np.full(n, n), np.full(n, 9))) == list(range(n))


def test_mixture_follows_the_targets(spark):
    docs = document_rows(spark)
    sizes, spans = mix_sources(docs, block=16, shard_slots=50)
    rows = {r.key: r for r in sizes.collect()}
    taken = {r.key: r.n for r in spans.groupBy("key").agg(F.sum("words").alias("n")).collect()}
    assert {i: r.size for i, r in rows.items()} == {i: len(WORD.findall(t or "")) for i, t in enumerate(some_texts())}
    assert all(n <= 2 * rows[i].size for i, n in taken.items())
    for number in {r.number for r in rows.values()}:
        own = [r for r in rows.values() if r.number == number]
        assert abs(sum(taken.get(r.key, 0) for r in own) - own[0].target) <= 32
    assert sorted(spans.collect()) == sorted(mix_sources(docs, block=16, shard_slots=50)[1].collect())


def test_mixed_documents_hold_words_of_their_source(spark):
    docs = document_rows(spark)
    texts = some_texts()
    mixed = mixed_documents(docs).collect()
    assert mixed and set(mixed[0].asDict()) == set(docs.columns)
    assert all(set(WORD.findall(r.text)) <= set(WORD.findall(texts[r.doc_id])) for r in mixed)
    assert mixed_documents(docs.where("false")).count() == 0


def test_mixture_takes_rows_with_null_and_repeated_ids(spark, tmp_path):
    texts = ["a b c " * 50, "d e", "f g h i", "f g h i", "one " * 300, "two"]
    ids = [None, None, 7, 7, 8, 8]
    docs = spark.createDataFrame([(i, t, "s") for i, t in zip(ids, texts)], "doc_id long, text string, source string")
    mixed = Counter((r.doc_id, r.text) for r in mixed_documents(docs).collect())
    assert not Counter(zip(ids, texts)) - mixed  # the first pass over a source takes all its words
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    rows = source_mixture(spark, str(tmp_path)).collect()
    assert Counter((r.doc_id, r.size) for r in rows) == Counter((i, len(t.split())) for i, t in zip(ids, texts))
    assert all(r.size <= r.taken <= 2 * r.size for r in rows)


def test_shards_are_even_and_keep_copies_together(spark):
    texts = some_texts() + ["the same"] * 40
    found = assign_shards(document_rows(spark, texts), shards=8).collect()
    by_shard = {s: sorted(r.slot for r in found if r.shard == s) for s in range(8)}
    assert sorted(r.doc_id for r in found) == list(range(len(texts)))
    assert max(map(len, by_shard.values())) - min(map(len, by_shard.values())) <= 1
    assert all(slots == list(range(len(slots))) for slots in by_shard.values())
    shards_of = {}
    for r in found:
        shards_of.setdefault(texts[r.doc_id] or "", set()).add(r.shard)
    assert max(len(s) for t, s in shards_of.items() if t != "the same") == 1
    assert len(shards_of["the same"]) < 8
    assert assign_shards(document_rows(spark, [])).count() == 0


def test_large_groups_take_few_shards_and_others_stay_whole(spark):
    texts = ["the same"] * 400 + [f"five {i // 5}" for i in range(500)] + [f"forty {i // 40}" for i in range(280)]
    found = assign_shards(document_rows(spark, texts), shards=16).collect()
    counts, shards_of = Counter(r.shard for r in found), {}
    assert len(found) == len(texts) and max(counts.values()) - min(counts.values()) <= 1
    for r in found:
        shards_of.setdefault(texts[r.doc_id], set()).add(r.shard)
    assert len(shards_of["the same"]) == 6  # of 73 or 74 rows each
    assert sum(len(s) > 1 for s in shards_of.values()) < 16


def test_largest_products_as_by_hand(spark, monkeypatch):
    monkeypatch.setattr(top_products, "SHARD_VECTORS", 90)
    monkeypatch.setattr(top_products, "QUERY_BLOCK", 10)
    draw = random.Random(2)
    rows = [(i, [draw.gauss(0, 1) for _ in range(6)]) for i in range(300)] + [(i, [1.0] * 6) for i in range(300, 450)]
    odd = [(450, None), (460, [1.0, None]), (470, [float("nan")] * 6), (480, [float("inf")] * 6)]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    found = {}
    for r in top_products.top_products(vectors, F.col("vec_id") % 10 == 0).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    whole = {i: np.floor(256 * np.array(v, np.float32).astype(float)).astype(int) for i, v in rows}
    expected = {q: sorted(((i, int(v @ whole[q])) for i, v in whole.items() if i != q), key=lambda x: (-x[1], x[0]))[:5] for q in range(0, 450, 10)}
    assert found == expected


def test_pieces_equal_the_library(spark):
    path = piece_tokens.os.path.join(piece_tokens.os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    draw = random.Random(3)
    parts = ["a", "the", " ", "  ", "\n", "▁", "é", "😀", "ﬁ", "<s>", "<0x0A>", "ing", "中", "\x00", " " * 20, "q" * 40]
    texts = ["".join(draw.choice(parts) for _ in range(draw.randint(0, 50))) for _ in range(300)] + some_texts()
    model = piece_tokens.read_model(path)
    coded = document_rows(spark, texts).select("doc_id", piece_tokens.piece_spans(F.col("text"), model).alias("p"))
    for r in coded.withColumn("back", piece_tokens.piece_text(F.col("p.ids"), model)).collect():
        text = texts[r.doc_id] or ""
        assert r.p.ids == library.encode(text)
        assert r.back == library.decode(r.p.ids)
        assert b"".join(text.encode()[a:b] for a, b in zip(r.p.starts, r.p.ends)) == text.encode()


def test_longest_prefix_of_the_character_map_wins():
    model = piece_tokens.PieceModel(piece_tokens.read_model())
    model.map, model.longest = {b"a": b"x", b"ab": b"yz", "é".encode(): b"e"}, 2
    data = np.frombuffer("aabcé".encode(), np.uint8)
    text, rows, source = model.normalise(data, np.array([0, 2, len(data)]))
    assert text.tobytes() == b"xxbce"
    assert rows.tolist() == [0, 2, 5] and source.tolist() == [0, 1, 2, 3, 4, 6]


def test_decoding_broken_bytes():
    model = piece_tokens.PieceModel(piece_tokens.read_model())
    ids = np.array([model.bytes[0xE2], model.bytes[0x96], model.bytes[0x41]])
    assert model.decode(ids, np.array([0, 3])).to_pylist() == ["��A"]


def test_pipeline(spark, tmp_path):
    texts = some_texts() + some_texts(8)[:40]
    document_rows(spark, texts).drop("size", "kept").write.parquet(f"{tmp_path}/documents.parquet")
    result = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert result and all(r.exact and r.n_tokens == len(r.token_ids) for r in result)
    assert pa.array([r.doc_id for r in result]).null_count == 0


def test_pipeline_tells_rows_apart_that_share_an_id(spark):
    texts = some_texts(9)[:3]
    rows = [(3, texts[0]), (7, texts[0]), (7, texts[1]), (None, texts[1]), (None, texts[2]), (8, None), (8, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.keep_one_copy(spark, docs, "").collect()
    assert sorted(r.text or "" for r in kept) == sorted(["", "", *texts])


def test_pipeline_on_odd_tables(spark, tmp_path):
    docs = document_rows(spark, some_texts()[:30]).withColumn("quality", F.lit("own")).withColumn("label", F.lit(1))
    assert {r.quality for r in corpus_pipeline.keep_good(spark, docs, "").collect()} == {"own"}
    docs.where("false").write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
