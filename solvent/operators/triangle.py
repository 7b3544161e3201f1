"""Completing claims triangles from their own paid history, and how far the resulting reserves can be off.

Only the cells known at the closing are used: the year at position a (0 for the latest) has a + 1 development years.
Each development year's link ratio comes from the years that have developed that far, and the missing cells follow by
multiplication. All sums run over the at most seven years of a segment, on one partitioning by segment.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from solvent.operators.development import MAX_HORIZON, SEGMENT, accident_years, valid_years
from solvent.sources.schemas import BASE_COLUMNS

RATIOS = [f"LINK_{d}" for d in range(1, MAX_HORIZON)]


def _ratio(top: Column, bottom: Column) -> Column:
    """NULL where the denominator is zero."""
    return F.when(bottom != 0, top / bottom)


def completed_triangles(development: DataFrame) -> DataFrame:
    """One row per valid segment and accident year, its future cells projected by link ratios.

    Adds to the segment, AY, N and A: BASE_1 to BASE_7 (NULL beyond N), LINK_1 to LINK_6, RESERVE_AMT (the projected rise
    from the last known cell) and KNOWN_POSITIVE (no known cell is NULL, zero or negative). A missing cell or ratio leaves
    everything that depends on it NULL.
    """
    rows, segment = valid_years(accident_years(development)), Window.partitionBy(*SEGMENT)
    cell = [None, *(F.col(c) for c in BASE_COLUMNS)]
    ratios = {}
    for d, name in enumerate(RATIOS, 1):
        both = (F.col("A") >= d) & cell[d].isNotNull() & cell[d + 1].isNotNull()
        ratios[name] = _ratio(F.sum(F.when(both, cell[d + 1])).over(segment), F.sum(F.when(both, cell[d])).over(segment))
    known = [(F.col("A") + 1 < d) | F.coalesce(cell[d] > 0, F.lit(False)) for d in range(1, MAX_HORIZON + 1)]
    rows = rows.withColumns({**ratios, "KNOWN_POSITIVE": F.least(*known)})
    for d in range(1, MAX_HORIZON):
        projected = F.when(F.col("A") >= d, cell[d + 1]).otherwise(cell[d] * F.col(f"LINK_{d}"))
        rows = rows.withColumn(BASE_COLUMNS[d], F.when(F.col("N") > d, projected))
    cells = F.array(*BASE_COLUMNS)
    return rows.withColumn("RESERVE_AMT", F.get(cells, F.col("N") - 1) - F.get(cells, F.col("A")))


def development_completion(development: DataFrame) -> DataFrame:
    """The completed square of every valid segment with each accident year's reserve."""
    return completed_triangles(development).select(*SEGMENT, "AY", *BASE_COLUMNS, "RESERVE_AMT")


def reserve_errors(development: DataFrame) -> DataFrame:
    """Reserve and its standard error of every valid segment, from how unevenly its accident years developed.

    A development year's variance is that of its years' own ratios around the common one; the last, which has one year only,
    takes the least that the two before it suggest. RESERVE_SE is NULL where a known cell is NULL or not positive.
    """
    rows = completed_triangles(development).withColumn("ULTIMATE", F.get(F.array(*BASE_COLUMNS), F.col("N") - 1))
    a, n, sums = F.col("A"), F.col("N"), []
    for d, link in enumerate(RATIOS, 1):
        now, later = F.col(f"BASE_{d}"), F.col(f"BASE_{d + 1}")
        older, apart = a >= d, F.pow(_ratio(later, now) - F.col(link), 2)
        sums += [
            F.sum(F.when(older, now * apart)).alias(f"SPREAD_{d}"), F.sum(F.when(older, now)).alias(f"BASIS_{d}"),
            F.sum(F.when(~older, _ratio(F.pow("ULTIMATE", 2), now))).alias(f"OWN_{d}"), F.sum(F.when(~older, F.col("ULTIMATE"))).alias(f"TOTAL_{d}"),
            F.first(link).alias(link),
        ]
    whole = F.count("RESERVE_AMT") == F.count("*")
    totals = rows.groupBy(*SEGMENT).agg(
        F.first("N").alias("N"), F.min("KNOWN_POSITIVE").alias("KNOWN_POSITIVE"), F.when(whole, F.sum("RESERVE_AMT")).alias("RESERVE_AMT"), *sums
    )
    variance = [F.try_divide(f"SPREAD_{d}", n - d - 1) for d in range(1, MAX_HORIZON)]
    before, last = (F.get(F.array(*variance), n - k) for k in (4, 3))  # of development years n - 3 and n - 2
    least = F.when(before == 0, 0.0).otherwise(F.least(F.try_divide(last * last, before), before, last))
    parts = []
    for d, link in enumerate(RATIOS, 1):
        own = F.when(n - 1 == d, least).otherwise(variance[d - 1])
        part = F.try_divide(own, F.pow(link, 2)) * (F.col(f"OWN_{d}") + F.try_divide(F.pow(f"TOTAL_{d}", 2), f"BASIS_{d}"))
        parts.append(F.when(n > d, part).otherwise(0.0))
    error = F.when(F.col("KNOWN_POSITIVE"), F.sqrt(sum(parts[1:], parts[0])))
    return totals.select(*SEGMENT, "RESERVE_AMT", error.alias("RESERVE_SE"))
