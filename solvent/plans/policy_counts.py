"""Distinct policies by closing month and any subset of reporting codes.

Counts of parts cannot be added up, since a policy may fall into several. Sketches of the sets of policies can: each month's
are stored once, and every total is estimated from their union. A new month adds its own and reads no earlier premium row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from solvent.plans.writing import publish_by_month

CODES = ["RRNR_DVCD", "CNTR_CATG_CD", "BOZ_CD"]
SKETCH_SIZE = 14  # binary logarithm; the standard error is 0.8 percent


def policy_sketches(classified: DataFrame) -> DataFrame:
    """The set of policies of each closing month and combination of codes, as a sketch of at most 16 KB."""
    return classified.groupBy("CLS_YM", *CODES).agg(F.hll_sketch_agg("POLICY_NO", SKETCH_SIZE).alias("POLICIES"))


def count_policies(sketches: DataFrame) -> DataFrame:
    """POLICY_COUNT of every subset of the month and the codes; columns outside the subset are NULL."""
    return sketches.cube("CLS_YM", *CODES).agg(F.hll_sketch_estimate(F.hll_union_agg("POLICIES")).cast("double").alias("POLICY_COUNT"))


def policy_count_job(classified: DataFrame, output_dir: str, months: list[str]) -> DataFrame:
    """Store the sketches of `months`, in place of what they had, and count over all stored months."""
    rows = policy_sketches(classified.where(F.col("CLS_YM").isin(*months)))
    return count_policies(publish_by_month(rows, f"{output_dir.rstrip('/')}/policy_sketches", months))
