"""Reinsurer groups: alias chains followed to their end, and the business ceded to each group."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from solvent.functions import codes as K
from solvent.operators.rows import drop_copies

RAW = "T02_RN_RINSC_CD"


def alias_ends(reinsurer_alias: DataFrame) -> DataFrame:
    """(T02_RN_RINSC_CD, GROUP_CD, IN_CYCLE) for every aliased code, after any number of hops.

    A chain ends at a code without an alias, or with itself as its alias. One that runs into a cycle of two or more codes belongs to
    the cycle's smallest code. Each round doubles the hops that a code looks ahead, so the number of rounds is the
    logarithm of the number of aliases. A code listed with two aliases follows the smaller.
    """
    steps = reinsurer_alias.where(F.col(RAW).isNotNull() & F.col("RINSC_CD").isNotNull()).groupBy(RAW).agg(F.min("RINSC_CD").alias("NEXT"))
    steps = steps.where(F.col(RAW) != F.col("NEXT")).select(F.col(RAW).alias("CODE"), "NEXT", F.col("NEXT").alias("LEAST")).checkpoint()
    hops, codes = 1, steps.count()

    def ahead(table: DataFrame) -> DataFrame:
        return table.select(F.col("CODE").alias("NEXT"), F.col("NEXT").alias("FURTHER"), F.col("LEAST").alias("THEIRS"))

    while hops <= codes:
        # LEAST is the smallest code met on the way; at the end of a chain there is nothing more to meet.
        steps = steps.join(ahead(steps), "NEXT", "left").select(
            "CODE", F.coalesce("FURTHER", "NEXT").alias("NEXT"), F.least("LEAST", "THEIRS").alias("LEAST")
        ).checkpoint()
        hops *= 2
    # After so many hops only cycles go on, and all of a cycle lies ahead of each of its codes.
    ends = steps.join(ahead(steps), "NEXT", "left")
    return ends.select(F.col("CODE").alias(RAW), F.coalesce("THEIRS", "NEXT").alias("GROUP_CD"), F.col("THEIRS").isNotNull().alias("IN_CYCLE"))


def alias_cycles(reinsurer_alias: DataFrame) -> DataFrame:
    """The aliased codes of each cycle or of a chain into one: GROUP_CD and CODES, to be mended in the alias table."""
    return alias_ends(reinsurer_alias).where("IN_CYCLE").groupBy("GROUP_CD").agg(F.sort_array(F.collect_set(RAW)).alias("CODES"))


def group_concentration(premium: DataFrame, claim_reserve: DataFrame, reinsurer_alias: DataFrame) -> DataFrame:
    """Ceded unearned premium and reserves of each closing month and reinsurer group, with its share of the month.

    Repeated rows count once. Ceded reserves without a code form the group '#'. Both tables are summed by raw code before
    they meet the alias table.
    """
    ceded = drop_copies(premium.where(F.col(RAW).isNotNull()).select("RCV_SEQ", "CLS_YM", RAW, "UPRM_AMT"))
    reserves = drop_copies(claim_reserve.where(F.col("RRNR_DVCD") == K.CEDED).select("RSV_SEQ", "CLS_YM", RAW, "RSV_AMT"))
    parts = ceded.groupBy("CLS_YM", RAW).agg(F.sum("UPRM_AMT").alias("UPRM"), F.lit(0.0).alias("RSV"))
    parts = parts.union(reserves.groupBy("CLS_YM", RAW).agg(F.lit(0.0), F.sum("RSV_AMT")))
    grouped = parts.groupBy("CLS_YM", RAW).agg(F.sum("UPRM").alias("UPRM"), F.sum("RSV").alias("RSV")).join(alias_ends(reinsurer_alias), RAW, "left")
    sums = grouped.groupBy("CLS_YM", F.coalesce("GROUP_CD", RAW, F.lit(K.UNMAPPED)).alias("GROUP_CD")).agg(
        F.max(F.coalesce("IN_CYCLE", F.lit(False))).alias("IN_CYCLE"), F.count(RAW).alias("CODE_COUNT"),
        F.coalesce(F.sum("UPRM"), F.lit(0.0)).alias("CEDED_UPRM_AMT"), F.coalesce(F.sum("RSV"), F.lit(0.0)).alias("CEDED_RSV_AMT"),
    )
    own = F.col("CEDED_UPRM_AMT") + F.col("CEDED_RSV_AMT")
    month = F.sum(own).over(Window.partitionBy("CLS_YM"))
    return sums.withColumn("SHARE", F.when(month != 0, own / month))
