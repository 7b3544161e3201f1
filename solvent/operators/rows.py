"""Row-level helpers shared by the operators."""

from __future__ import annotations

from pyspark.sql import DataFrame


def drop_copies(df: DataFrame) -> DataFrame:
    """Keep one row of each group of identical rows.

    Fact tables are delivered with repeated rows: rows equal in their key (RCV_SEQ,
    or the treaty line) are copies in every column. After projecting to the columns
    a report needs, a distinct over all of them therefore leaves exactly one row per
    key. It plans as a hash aggregation with a map-side partial step, so repeats
    collapse before the shuffle and nothing is sorted (a keep-first on the key alone
    would aggregate string columns and fall back to a sort-based aggregation).
    """
    return df.distinct()
