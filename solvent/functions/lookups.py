"""Lookup tables: one value per key, ambiguity treated as absence.

Lookups are small dimension tables. They are joined with plain equi-joins and
never forced into a broadcast: Spark broadcasts a side only when its measured size
is under `spark.sql.autoBroadcastJoinThreshold`, and adaptive execution re-checks
that with runtime sizes, falling back to a shuffle join (with skew splitting)
beyond it. Reducing each lookup to one row per key first keeps that side bounded
by the number of distinct keys, and keeps fact rows from multiplying.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def single_valued(lookup: DataFrame, keys: list[str], values: list[str], prefix: str = "") -> DataFrame:
    """One row per key of `lookup`; each value is kept only where every row agrees.

    A key listed with different values (NULL counting as a value) gets NULL for that
    value, so the rules treat it as absent. Rows with a NULL key are dropped, since
    a NULL key never matches. Output columns are `prefix + name`.
    """
    aggs = []
    for v in values:
        agreed = (F.min(v).eqNullSafe(F.max(v))) & (F.count(v) == F.count(F.lit(1)))
        aggs.append(F.when(agreed, F.min(v)).alias(prefix + v))
    keyed: Column = F.col(keys[0]).isNotNull()
    for k in keys[1:]:
        keyed = keyed & F.col(k).isNotNull()
    return lookup.where(keyed).groupBy(*keys).agg(*aggs).select(
        *[F.col(k).alias(prefix + k) for k in keys], *[prefix + v for v in values]
    )


def left_lookup(facts: DataFrame, lookup: DataFrame, on: list[tuple[str, str]]) -> DataFrame:
    """Left join `lookup` to `facts` on exact equality of each (fact column, lookup column).

    NULL never matches. The lookup's key columns are dropped after the join.
    """
    cond: Column | None = None
    for left, right in on:
        term = facts[left] == lookup[right]
        cond = term if cond is None else cond & term
    joined = facts.join(lookup, cond, "left")
    return joined.drop(*[lookup[right] for _, right in on])
