"""Bounded samples of labelled texts, to fit classifiers on."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_CLASSES = 1000


def fold(key: str, folds: int) -> F.Column:
    """A stable fold of each row, by the CRC-32 of its key as text; a null key is in fold 0."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % folds, F.lit(0))


def balanced_texts(docs: DataFrame, labelled: DataFrame, per_class: int, key: str = "doc_id", text: str = "text") -> tuple[pa.Table, dict]:
    """Texts of about `per_class` rows of every label, as (text, label), and the number of rows of each label.

    `labelled` has the columns `key` and label. Rows are chosen by a hash of the key, at a rate that follows
    from the label's count, so the sample is the same in every run and does not grow with the input.
    Null labels are left out.
    """
    labelled = labelled.where("label IS NOT NULL")
    counts = {r["label"]: r["count"] for r in labelled.groupBy("label").count().limit(MAX_CLASSES + 1).collect()}
    if len(counts) > MAX_CLASSES:
        raise ValueError(f"over {MAX_CLASSES} different labels")
    place = F.pmod(F.xxhash64(F.lit("sample"), F.col(key)), F.lit(1_000_000)) / 1_000_000
    chosen = F.lit(False)
    for label, n in counts.items():
        chosen = chosen | ((F.col("label") == label) & (place < per_class / n))
    sample = labelled.where(chosen).select(F.col(key).alias("labelled_key"), "label")
    texts = docs.select(F.col(key).alias("own_key"), F.col(text).alias("text"))
    rows = texts.join(F.broadcast(sample), F.col("own_key") == F.col("labelled_key")).select("text", "label")
    return rows.sort(F.xxhash64("text"), "text").toArrow(), counts
