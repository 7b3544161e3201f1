"""Mix the sources of a corpus to target weights, in blocks of a fixed number of words.

The words of each source are packed, document after document, into blocks. Each output shard draws how
many of its slots every source gets from a multinomial distribution. The slots of a source are numbered
through all shards, and a pseudorandom permutation of its block numbers says which block fills a slot; a
new pass over the source takes another permutation. Blocks and slots then meet in one join by number.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import StringType

from solvent.llm import text_arrays as ta
from solvent.llm.frames import free_name, numbered_rows, running_start

WEIGHTS = (3, 1, 2)
MAX_SOURCES = 10_000
WORD = r"[^ \t-\r]+"


def target_words(sizes: list[int], weights: list[float], share: float = 1.5, most: float = 2.0) -> list[float]:
    """Words to take of each source: by weight, but at most `most` times its size; the rest goes to the others."""
    targets, left, open_sources = [0.0] * len(sizes), share * sum(sizes), [i for i, n in enumerate(sizes) if n]
    while open_sources:
        total = sum(weights[i] for i in open_sources)
        full = [i for i in open_sources if left * weights[i] / total > most * sizes[i]]
        for i in full or open_sources:
            targets[i] = most * sizes[i] if full else left * weights[i] / total
        if not full:
            break
        left -= sum(targets[i] for i in full)
        open_sources = [i for i in open_sources if i not in set(full)]
    return targets


def permuted(index: np.ndarray, n: np.ndarray, seed: np.ndarray) -> np.ndarray:
    """Place of each index in a pseudorandom order of range(n): a Feistel network, walked until it lands below n."""
    half = np.uint64(1) * np.ceil(np.log2(np.maximum(n, 2)) / 2 + 1e-9).astype(np.uint64)
    mask = (np.uint64(1) << half) - np.uint64(1)
    out, open_places = index.astype(np.uint64), np.arange(len(index))
    while len(open_places):
        i = open_places
        left, right = out[i] >> half[i], out[i] & mask[i]
        for turn in range(4):
            left, right = right, left ^ (ta.mix(right + seed[i].astype(np.uint64) * np.uint64(ta._BASE) + np.uint64(turn + 1)) & mask[i])
        out[i] = left << half[i] | right
        open_places = i[out[i] >= n[i].astype(np.uint64)]
    return out.astype(np.int64)


def mix_sources(docs: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source", block: int = 128, shard_slots: int = 1024, seed: int = 11, row: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Plan a mixture; returns (sizes, spans).

    sizes: one row (row, key, source, size, start, number, source_size, target) per document; spans: one row (shard,
    slot, pass, row, key, first, words) for each part of a document that a slot takes, `first` being a word's number
    in the text. `row` names a column that is unique in each row; without it, rows are numbered here. Sources in code point order, null last, weigh 3, 1, 2 and so on; all together 150 percent of
    all words are taken, and of no source more than twice its size. Equal input gives equal output,
    up to the numbers of rows.

    Nulls and edge cases: a null text has no words and is never taken; a null source is a source of its own; rows
    with a null key or one that others share are documents like all others, told apart by `row`; an empty table
    gives no spans.
    """
    spark = docs.sparkSession
    sizes = docs.select(
        (F.monotonically_increasing_id() if row is None else F.col(row)).alias("row"),
        F.col(key).alias("key"),
        F.col(source).alias("source"),
        F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        F.xxhash64(key, source, text).alias("digest"),
    ).checkpoint()
    totals = [(r["source"], r["n"]) for r in sizes.groupBy("source").agg(F.sum("size").alias("n")).limit(MAX_SOURCES + 1).collect()]
    if len(totals) > MAX_SOURCES:
        raise ValueError(f"over {MAX_SOURCES} sources")
    totals.sort(key=lambda x: (x[0] is None, x[0] or ""))
    words = [n for _, n in totals]
    targets = target_words(words, [WEIGHTS[i % len(WEIGHTS)] for i in range(len(words))])
    blocks = np.array([-(-n // block) for n in words], np.int64)
    slots = np.array([min(2 * b, round(t * b / n)) if n else 0 for t, b, n in zip(targets, blocks, words)], np.int64)
    known = spark.createDataFrame([(s, i, n, float(t)) for i, ((s, n), t) in enumerate(zip(totals, targets))], "name string, number int, source_size long, target double")
    sizes = sizes.join(F.broadcast(known), F.col("source").cast("string").eqNullSafe(F.col("name"))).drop("name")
    # Equal rows are counted, so that the order of documents does not depend on how the rows were numbered.
    sizes = running_start(sizes, ["digest"], ["row"], F.lit(1), "copy")
    sizes = running_start(sizes, ["number"], ["digest", "copy"], F.col("size"), "start").drop("digest", "copy")

    total = int(slots.sum())
    chance = slots / max(total, 1)

    def draw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in batch.column(0).to_pylist():
                counts = np.random.default_rng([seed, shard]).multinomial(min(shard_slots, total - shard * shard_slots), chance)
                some = np.flatnonzero(counts)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(some), shard), pa.int64()), pa.array(some, pa.int32()), pa.array(counts[some], pa.int64())], names=["shard", "number", "count"])

    drawn = running_start(spark.range(-(-total // shard_slots)).mapInArrow(draw, "shard long, number int, count long"), ["number"], ["shard"], F.col("count"), "before").checkpoint()
    got = np.zeros(len(words), np.int64)
    for r in drawn.groupBy("number").agg(F.sum("count").alias("n")).collect():
        got[r["number"]] = r["n"]
    # Chance gives some sources a few slots too many and others too few: the last slots of the former pass on.
    spare, lack = np.maximum(got - slots, 0), np.maximum(slots - got, 0)
    spare_from, lack_to = np.cumsum(spare) - spare, np.cumsum(lack)

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shard, number, count, before = (batch.column(batch.schema.get_field_index(c)).to_numpy() for c in ("shard", "number", "count", "before"))
            row = np.repeat(np.arange(len(count)), count)
            place = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count) + before[row]
            slot, own = place.copy(), number[row].astype(np.int64)
            over = np.flatnonzero(place >= slots[own])
            passed = spare_from[own[over]] + place[over] - slots[own[over]]
            own[over] = np.searchsorted(lack_to, passed, "right")
            place[over] = got[own[over]] + passed - (lack_to - lack)[own[over]]
            turn = place // blocks[own]
            taken = permuted(place % blocks[own], blocks[own], own * 1000 + turn + seed)
            columns = [shard[row], slot, turn.astype(np.int32), own.astype(np.int32), taken]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["shard", "slot", "pass", "number", "block"])

    filled = drawn.mapInArrow(fill, "shard long, slot long, pass int, number int, block long")
    first, last = F.floor(F.col("start") / block), F.floor((F.col("start") + F.col("size") - 1) / block)
    packed = (
        sizes.where("size > 0")
        .select("row", "key", "number", "start", "size", F.explode(F.sequence(first, last)).alias("block"))
        .withColumn("first", F.greatest(F.col("block") * block - F.col("start"), F.lit(0)))
        .withColumn("words", F.least((F.col("block") + 1) * block - F.col("start"), F.col("size")) - F.col("first"))
    )
    return sizes, filled.join(packed, ["number", "block"]).select("shard", "slot", "pass", "row", "key", "first", "words")


@arrow_udf(StringType())
def _parts(texts: pa.Array, spans: pa.Array) -> pa.Array:
    out = []
    for text, chosen in zip(texts, spans):
        raw = text.as_buffer()
        data = np.frombuffer(raw, np.uint8)
        starts, _, _ = ta.spans(~ta.IS_SPACE[data], np.array([0, len(data)]))
        bounds = np.append(starts, len(data))
        bounds[0] = 0
        parts = [(s["first"], s["first"] + s["words"]) for s in chosen.as_py()]
        out.append(b"".join(data[bounds[a] : bounds[b]].tobytes() for a, b in parts).decode())
    return pa.array(out, pa.string())


def mixed_documents(docs: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """The documents of the mixture: one row for each pass that takes words of a document, with those words only.

    Other columns stay as they are. A document that both passes take has two rows. The documents are first written,
    with a number for each row, to a new folder under spark.checkpoint.dir. See mix_sources for the rest.
    """
    rows, row = numbered_rows(docs, "mixture")
    _, spans = mix_sources(rows, key, text, source, row=row)
    own, chosen = free_name(rows, "taken_row"), free_name(rows, "taken_spans")
    taken = spans.groupBy(F.col("row").alias(own), "pass").agg(F.sort_array(F.collect_list(F.struct("first", "words"))).alias(chosen)).drop("pass")
    return rows.join(taken, F.col(row) == F.col(own)).withColumn(text, _parts(F.col(text), F.col(chosen))).select(*docs.columns)
