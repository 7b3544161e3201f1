"""Near-duplicate documents by bottom-k sketches of their word shingles.

One hash function orders all shingles; a document's sketch is its k smallest values. Inverted
lists of the retained values give the overlaps, an estimate over the smallest k values of two
sketches' union filters pairs, and the full shingle sets confirm every link.

Only values that at least two documents retain are listed, and of each document only its rarest
ones. Similar documents have at least `common` retained values in common, so two of them must
share one of the k - common + 1 rarest; a passage that very many documents quote is thereby
listed only for documents that consist of little else. Documents that meet in a list, directly or
through others, form a family. Families are compared inside bounded cells; a family that
is too large for one cell is cut into blocks, and every two blocks meet in one cell.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from solvent.llm import text_arrays as ta
from solvent.llm.components import connected_components

CELL_SHINGLES = 1_000_000


def shingle_sets(texts: pa.Array, length: int) -> Iterator[tuple[np.ndarray, int, int]]:
    """Per text: its sorted distinct shingle hashes, and two hashes of the whole word sequence.

    Words are lower-cased (A to Z only). A text of fewer than `length` words has its whole sequence
    as its one shingle; a text without words has none.
    """
    for _, _, data, offsets in ta.chunks(texts):
        hashes, counts = ta.words(data, offsets, fold_case=True)
        runs = ta.windows(hashes, length)
        ends = np.cumsum(counts)
        place = ta.powers(ta._BASE, int(counts.max(initial=0)) + 1)
        for end, n in zip(ends.tolist(), counts.tolist()):
            own = hashes[end - n : end]
            whole = int((own * place[1 : n + 1]).sum()), int((ta.mix(own) * place[1 : n + 1]).sum())
            if n >= length:
                yield np.unique(runs[end - n : end - length + 1]), *whole
            else:
                yield ta.windows(own, n, seed=n) if n else own, *whole


def _ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Indexes of the runs that begin at `starts` and have `lengths`, one after another."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + lengths, lengths)


def link_family(sets: list[np.ndarray], k: int, percent: int, estimate: float) -> np.ndarray:
    """Group number of each set; sets belong together if links of `percent` similarity join them.

    Starts from one set at a time and compares each reached set with all that are not reached yet,
    so a large group of copies takes few comparisons and no pair is left out.
    """
    lengths = np.array([len(s) for s in sets])
    starts = np.cumsum(lengths) - lengths
    vocabulary, values = np.unique(np.concatenate(sets), return_inverse=True)
    sketch = np.full((len(sets), k), len(vocabulary))
    for i, (start, n) in enumerate(zip(starts, np.minimum(lengths, k))):
        sketch[i, :n] = values[start : start + n]
    kept, full = np.zeros(len(vocabulary) + 1, bool), np.zeros(len(vocabulary) + 1, bool)
    group, left, number = np.full(len(sets), -1), np.arange(len(sets)), 0
    while len(left):
        reached, left = [left[0]], left[1:]
        group[reached] = number
        while reached and len(left):
            i = reached.pop()
            own = sketch[i, : min(lengths[i], k)]
            kept[own] = True
            common = kept[sketch[left]]
            kept[own] = False
            near = np.flatnonzero(common.sum(1) >= estimate * np.minimum(k, np.maximum(lengths[i], lengths[left])))
            # Of the k smallest values in both sketches together, the share that both have.
            common, others = common[near], sketch[left[near]]
            rank = np.arange(1, k + 1) + np.searchsorted(own, others, "right") - np.cumsum(common, 1)
            together = np.minimum(k, len(own) + np.minimum(lengths[left[near]], k) - common.sum(1))
            near = near[(common & (rank <= k)).sum(1) >= estimate * together]
            if not len(near):
                continue
            mine = values[starts[i] : starts[i] + lengths[i]]
            full[mine] = True
            n = lengths[left[near]]
            both = np.add.reduceat(full[values[_ragged(starts[left[near]], n)]].astype(np.int64), np.cumsum(n) - n)
            full[mine] = False
            near = near[100 * both >= percent * (n + lengths[i] - both)]
            group[left[near]] = number
            reached.extend(left[near].tolist())
            left = np.delete(left, near)
        number += 1
    return group


def near_duplicates(
    docs: DataFrame, key: str = "doc_id", text: str = "text", percent: int = 80, length: int = 5, k: int = 64, estimate: float = 0.6
) -> DataFrame:
    """Group documents whose sets of word shingles have a Jaccard similarity of `percent` or more.

    Returns one row (key, n_shingles, component_id, kept) per input row: the size of its shingle set,
    the smallest key that links reach from it, and whether that is its own. `estimate` is the similarity
    that sketches must show before full sets are compared: with k = 64 a pair at 85 percent falls below
    0.6 about once in two million cases, one at 80 percent about once in ten thousand.

    Nulls and edge cases: a null or wordless text has an empty set and links with nothing; shorter texts
    than a shingle are one shingle; rows with the same key are one node, and an exactly repeated row
    keeps its flag on every copy; a null key never represents others. An empty table gives none.
    """

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(len(s), a - (1 << 63), b - (1 << 63), s[:k].view(np.int64) ^ np.int64(-(1 << 63))) for s, a, b in shingle_sets(batch.column(1), length)]
            n, a, b, kept = zip(*rows) if rows else ([], [], [], [])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(n, pa.int64()), pa.array(a, pa.int64()), pa.array(b, pa.int64()), pa.array(kept, pa.list_(pa.int64()))],
                names=["id", "n", "a", "b", "sketch"],
            )

    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by("family")
        sets = [s for s, _, _ in shingle_sets(table["text"], length)]
        ids, families = table["id"].to_numpy(), table["family"].to_numpy()
        root = ids.copy()
        cuts = np.flatnonzero(np.diff(families)) + 1
        for start, end in zip([0, *cuts], [*cuts, len(ids)]):
            group = link_family(sets[start:end], k, percent, estimate)
            least = np.full(group.max() + 1, np.iinfo(np.int64).max)
            np.minimum.at(least, group, ids[start:end])
            root[start:end] = least[group]
        linked = np.flatnonzero(root != ids)
        return pa.table({"id": ids[linked], "root": root[linked]})

    sketched = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text")).mapInArrow(
        sketch, "id long, n long, a long, b long, sketch array<long>"
    ).checkpoint()
    # Texts with the same words are one node, the smallest key's.
    first = sketched.where("n > 0").groupBy("a", "b").agg(F.min("id").alias("first"))
    nodes = sketched.join(first.select(F.col("first").alias("id")), "id", "left_semi").where("n > 0")
    values = nodes.select("id", F.size("sketch").alias("size"), F.explode("sketch").alias("value"))
    shared = values.groupBy("value").agg(F.count("*").alias("times")).where("times > 1")
    common = F.least(F.lit(int(k * estimate)), F.ceil(F.col("size") * percent / 100))
    listed = (
        values.join(shared, "value")
        .groupBy("id", "size")
        .agg(F.sort_array(F.collect_list(F.struct("times", "value"))).alias("rarest"))
        # Values that no other document retains are the rarest, and need no list.
        .withColumn("room", (F.col("size") - common + 1 - (F.col("size") - F.size("rarest"))).cast("int"))
        .where("room > 0")
        .select("id", F.explode(F.slice("rarest", F.lit(1), F.col("room"))).alias("entry"))
        .select("id", F.col("entry.value").alias("value"))
        .checkpoint()
    )
    heads = listed.groupBy("value").agg(F.min("id").alias("head"))
    families = connected_components(listed.join(heads, "value").select("id", "head"))
    heads = families.select(F.col("component").alias("node"), "component").distinct()
    members = families.union(heads).join(nodes.select(F.col("id").alias("node"), "n"), "node").checkpoint()
    sizes = members.groupBy("component").agg(F.ceil(F.sum("n") / CELL_SHINGLES).cast("int").alias("blocks"), F.sum("n").alias("shingles"))
    shingles, most = sizes.agg(F.sum("shingles"), F.max("blocks")).first()
    cells = max(1, round((shingles or 0) / CELL_SHINGLES))
    block = F.when(F.col("blocks") > 1, F.pmod(F.xxhash64("node"), "blocks")).otherwise(0)
    dealt = (
        members.join(sizes, "component")
        .withColumn("block", block)
        .select("node", "component", "blocks", "block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
        .select(
            "node",
            F.col("component").alias("family"),
            F.when(F.col("blocks") > 1, F.col("component")).otherwise(F.pmod(F.xxhash64("component"), F.lit(cells))).alias("cell"),
            F.when(F.col("blocks") > 1, F.least("block", "other")).otherwise(-1).alias("low"),
            F.greatest("block", "other").alias("high"),
        )
    )
    texts = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    links = (
        texts.join(dealt, F.col("id") == F.col("node"))
        .select("id", "text", "family", "cell", "low", "high")
        .groupBy("cell", "low", "high")
        .applyInArrow(compare, "id long, root long")
    )
    if (most or 0) > 1:
        links = connected_components(links).toDF("id", "root")
    root = links.select(F.col("id").alias("first"), "root")
    return (
        sketched.select("id", "n", "a", "b")
        .join(first.join(root, "first", "left"), ["a", "b"], "left")
        .withColumn("component_id", F.coalesce("root", "first", "id"))
        .select(F.col("id").alias(key), F.col("n").alias("n_shingles"), "component_id", F.col("component_id").eqNullSafe(F.col("id")).alias("kept"))
    )
