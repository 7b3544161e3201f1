"""Premium rows far from their line's median."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def exact_medians(rows: DataFrame, group: str, amount: str) -> DataFrame:
    """(group, MEDIAN_AMT), exactly, without gathering or sorting a group's rows.

    A first pass estimates two quantiles close to the middle from sketches that tasks merge. A second pass counts the rows below
    them and groups those between, about one in a thousand, by value; the middle rank lies among these.
    The quantiles, one row for each group, are sent to every task, so that the rows are not sorted by group to meet them.
    """
    near = rows.groupBy(group).agg(F.count(amount).alias("N"), F.percentile_approx(amount, [0.4995, 0.5005], 100_000).alias("NEAR"))
    low, high = F.col("NEAR")[0], F.col("NEAR")[1]
    placed = rows.join(F.broadcast(near), group).where(F.col(amount) <= high)
    # All amounts below the first quantile count as one value, which is never the middle one.
    values = placed.groupBy(group, F.when(F.col(amount) >= low, F.col(amount)).alias("VALUE")).agg(F.count("*").alias("TIMES"), F.first("N").alias("N"))
    until = F.sum("TIMES").over(Window.partitionBy(group).orderBy(F.asc_nulls_first("VALUE")))
    ranked = values.withColumn("LAST", until).withColumn("FIRST", F.col("LAST") - F.col("TIMES") + 1)
    lower, upper = F.floor((F.col("N") + 1) / 2), F.floor(F.col("N") / 2) + 1
    holds = lambda rank: F.max(F.when((F.col("FIRST") <= rank) & (rank <= F.col("LAST")), F.col("VALUE")))
    return ranked.groupBy(group).agg(((holds(lower) + holds(upper)) / 2).alias("MEDIAN_AMT"))


def premium_outliers(rows: DataFrame, factor: float = 100.0) -> DataFrame:
    """Rows whose earned premium is more than `factor` times their line's median, or less than the median by that factor.

    `rows` hold each premium row once, with LINE_KIND and BOZ_CD. A line whose median is not positive gives none.
    """
    keyed = rows.withColumn("LINE", F.struct("LINE_KIND", "BOZ_CD"))
    medians = exact_medians(keyed, "LINE", "ELP_PRM_AMT").where("MEDIAN_AMT > 0")
    amount, median = F.col("ELP_PRM_AMT"), F.col("MEDIAN_AMT")
    far = keyed.join(F.broadcast(medians), "LINE").where((amount > median * factor) | (amount < median / factor))
    return far.select("LINE_KIND", "RCV_SEQ", "CLS_YM", "POLICY_NO", "BOZ_CD", "ELP_PRM_AMT", "MEDIAN_AMT", (amount / median).alias("RATIO"))
