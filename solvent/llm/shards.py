"""Assign linked documents to shards of even size, by balanced label propagation.

Documents are linked if their texts are equal. Every document starts in some shard; in each round the groups
choose the shard where most of their documents are, among those with room for the whole group, and settle there
as far as the room goes, large groups first. Documents of one group are alike, so a row stands for all that a
group has in one shard. Documents without links fill what room is left, so that the numbers of rows differ by
one at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from solvent.llm.frames import running_start

GROUP = ["hash", "size"]


def _split(groups: list[Row], free: list[int]) -> list[tuple[int, int, int, int]]:
    """Deal groups that fit no shard whole over as few shards as hold them; returns (hash, size, shard, rows) and lowers `free`."""
    runs = []
    for group in sorted(groups, key=lambda g: (-g["total"], g["hash"], g["size"])):
        left = group["total"]
        while left:
            enough = [s for s, n in enumerate(free) if n >= left]
            to = min(enough, key=free.__getitem__) if enough else free.index(max(free))
            rows = min(left, free[to])
            runs.append((group["hash"], group["size"], to, rows))
            free[to] -= rows
            left -= rows
    return runs


def _propagate(parts: DataFrame, room: list[int]) -> DataFrame:
    """Unite the parts (hash, size, shard, rows) of each group in one shard, until every group has its place.

    Only groups that have settled take up room. Every round settles at least one, and those larger than the room left
    in any shard are split first.
    """
    free, settled = list(room), parts.where("false")
    waiting = parts.groupBy(*GROUP).agg(F.sum("rows").alias("total"), F.collect_list(F.struct("rows", "shard")).alias("parts")).checkpoint()
    left = waiting.agg(F.sum("total")).first()[0] or 0
    while left:
        most = max(free)
        large = waiting.where(F.col("total") > most).select(*GROUP, "total").collect()  # fewer than there are shards
        if large:
            runs = [F.struct(*(F.lit(x).cast(t).alias(c) for x, (c, t) in zip(run, parts.dtypes))) for run in _split(large, free)]
            settled = settled.union(parts.sparkSession.range(1).select(F.inline(F.array(*runs))))
            waiting = waiting.where(F.col("total") <= most)
            left -= sum(g["total"] for g in large)
            continue
        space = F.array(*(F.lit(n).cast("long") for n in free))
        fits = lambda shard: F.get(space, shard) >= F.col("total")
        own = F.array_max(F.transform(F.filter("parts", lambda p: fits(p["shard"])), lambda p: F.struct(p["rows"], F.xxhash64("hash", p["shard"]), p["shard"].alias("shard"))))
        others = F.filter(F.sequence(F.lit(0), F.lit(len(free) - 1)), fits)
        to = F.coalesce(own["shard"], F.get(others, F.pmod("hash", F.size(others)).cast("int")))
        wishes = waiting.select(*GROUP, "total", "parts", to.alias("to"), F.floor(F.log2("total")).cast("int").alias("level"))
        wishes = running_start(wishes, ["to", "level"], GROUP, F.col("total"), "ahead").checkpoint()
        # What larger groups wish for is kept free for them, so each level of size has its own limit.
        levels, rest = most.bit_length(), list(free)
        limits = [0] * (levels * len(free))
        for r in wishes.groupBy("to", "level").agg(F.sum("total").alias("n")).orderBy(F.desc("level")).collect():
            limits[levels * r["to"] + r["level"]] = rest[r["to"]]
            rest[r["to"]] = max(rest[r["to"]] - r["n"], 0)
        limit = F.get(F.array(*(F.lit(n).cast("long") for n in limits)), levels * F.col("to") + F.col("level"))
        wishes = wishes.withColumn("settles", F.col("ahead") + F.col("total") <= limit)
        here = wishes.where("settles").select(*GROUP, F.col("to").alias("shard"), F.col("total").alias("rows"))
        for r in here.groupBy("shard").agg(F.sum("rows").alias("n")).collect():
            free[r["shard"]] -= r["n"]
            left -= r["n"]
        settled, waiting = settled.union(here), wishes.where("NOT settles").select(*GROUP, "total", "parts")
    return settled.checkpoint()


def assign_shards(docs: DataFrame, key: str = "doc_id", text: str = "text", shards: int = 16) -> DataFrame:
    """One row (key, size, text_crc32, shard, slot) per document; slot counts from 0 in each shard.

    size is the number of UTF-8 bytes plus 1. Numbers of rows per shard differ by one at most; equal texts share
    a shard unless no shard has room for all of them; then they take as few shards as hold them.

    Nulls and edge cases: a null text counts as an empty one; repeated rows are documents like others, linked by
    their text; a null key is allowed; fewer documents than shards leave shards empty.
    """
    content = F.coalesce(F.col(text), F.lit(""))
    rows = docs.select(
        F.col(key).alias("key"), (F.octet_length(content) + 1).cast("long").alias("size"), F.crc32(content.cast("binary")).alias("text_crc32"), F.xxhash64(content).alias("hash")
    ).checkpoint()
    n = rows.count()
    room = [n // shards + (s < n % shards) for s in range(shards)]
    groups = rows.groupBy(*GROUP).agg(F.count("*").alias("copies")).where("copies > 1")
    linked = running_start(running_start(rows.join(groups, GROUP), [*GROUP], ["key"], F.lit(1), "rank").withColumn("all", F.lit(0)), ["all"], ["key", "hash", "rank"], F.lit(1), "place").drop("all", "copies").checkpoint()
    start = linked.groupBy(*GROUP, (F.col("place") % shards).cast("int").alias("shard")).agg(F.count("*").alias("rows"))
    parts = _propagate(start.checkpoint(), room)

    # A group's documents take its shards in order of their rank.
    runs = parts.groupBy(*GROUP).agg(F.sort_array(F.collect_list(F.struct("shard", "rows"))).alias("runs"))  # `shards` at most
    spread = F.expr("aggregate(runs, named_struct('left', rank, 'shard', -1), (a, x) -> IF(a.shard >= 0, a, IF(a.left < x.rows, named_struct('left', a.left, 'shard', x.shard), named_struct('left', a.left - x.rows, 'shard', -1)))).shard")
    placed = running_start(linked.join(runs, GROUP).withColumn("shard", spread).drop("runs", "place"), ["shard"], ["key", "hash", "rank"], F.lit(1), "slot")

    load = {r["shard"]: r["n"] for r in parts.groupBy("shard").agg(F.sum("rows").alias("n")).collect()}
    fill, total = [], 0
    for s in range(shards):
        fill.append((s, total, load.get(s, 0)))
        total += room[s] - load.get(s, 0)
    single = running_start(rows.join(groups, GROUP, "left_anti").withColumn("all", F.lit(0)), ["all"], ["key", "hash"], F.lit(1), "place")
    shard, first = F.lit(None).cast("int"), F.lit(None).cast("long")
    for s, begin, taken in fill:
        shard = F.when(F.col("place") >= begin, F.lit(s)).otherwise(shard) if s == 0 or room[s] > taken else shard
        first = F.when(F.col("place") >= begin, F.lit(begin - taken)).otherwise(first) if s == 0 or room[s] > taken else first
    single = single.withColumn("shard", shard).withColumn("slot", F.col("place") - first)
    columns = [F.col("key").alias(key), "size", "text_crc32", F.col("shard").cast("int"), F.col("slot").cast("long")]
    return placed.select(*columns).union(single.select(*columns))
