"""Tail risk of all treaties together, over joint loss-ratio scenarios.

In a scenario a line's loss ratio is exp(mu + sigma (sqrt(c) M + sqrt(1 - c) E)): M is common to all lines, E the line's
own, both standard normal, and c says how much lines move together. Scenario i takes the i-th of equally likely normal
scores for M. Each line runs through the same scores for E in an order of its own, a fixed function of its key, so
every line meets its whole distribution and a rerun gives the same figures.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from solvent.functions import codes as K
from solvent.functions.commission import banded_rates, linear_rates
from solvent.operators.treaty import LINE_KEY, TERM_COLUMNS

SCENARIOS = 5_003  # a prime, so that each line's steps through the scores reach all of them
TOTALS = ["RN_ELP_PRM_TTY", "OGL_LOSS_TTY", "RN_LOSS_TTY"]

RatesFn = Callable[..., np.ndarray]  # commission rates at an array of loss ratios, given the treaty's terms


def _scores(count: int) -> np.ndarray:
    """Normal scores in the middle of `count` equally likely steps."""
    unit = NormalDist()
    return np.array([unit.inv_cdf((i + 0.5) / count) for i in range(count)])


def _treaties(lines: DataFrame, terms: list[str], count: int) -> DataFrame:
    """One row for each treaty: its totals and terms, and the lines whose loss ratio varies as an array LINES."""
    varies = F.coalesce((F.col("CV") > 0) & (F.col("LOSS_RATIO") > 0), F.lit(False))
    variance = F.log(1 + F.col("CV") * F.col("CV"))
    known = lambda value, other: F.when(F.col(other).isNotNull(), F.coalesce(value, F.lit(0.0))).otherwise(0.0)
    line = F.struct(
        (F.log("LOSS_RATIO") - variance / 2).alias("mu"), F.sqrt(variance).alias("sigma"),
        known("OGL_ELP_PRM_1YR", "OGL_LOSS_1YR").alias("gp"), known("OGL_LOSS_1YR", "OGL_ELP_PRM_1YR").alias("gl"),
        known("RN_ELP_PRM_1YR", "RN_LOSS_1YR").alias("cp"), known("RN_LOSS_1YR", "RN_ELP_PRM_1YR").alias("cl"),
        (F.pmod(F.xxhash64(F.lit("step"), *LINE_KEY), F.lit(count - 1)) + 1).alias("step"),
        F.pmod(F.xxhash64(F.lit("start"), *LINE_KEY), F.lit(count)).alias("start"),
    )
    # A line stands for `count` scenarios, far more work than its size suggests, so the number of tasks is fixed.
    tasks = int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return lines.repartition(tasks, "RRNR_TTY_CD").groupBy("RRNR_TTY_CD", *TOTALS, *terms).agg(F.collect_list(F.when(varies, line)).alias("LINES"))


def _scenario_totals(lines: DataFrame, terms: list[str], rates: RatesFn, common: float, count: int) -> DataFrame:
    """Gross loss (OGL) and net outgo (RET) of all treaties of one kind, one row for each scenario.

    A task runs its treaties through all scenarios one after another and sends on only their sums.
    """
    scores = _scores(count)
    together, alone = common**0.5 * scores, (1 - common) ** 0.5 * scores

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places, ogl, ret, found = np.arange(count), np.zeros(count), np.zeros(count), False
        for treaty in (row for batch in batches for row in batch.to_pylist()):
            premium, *losses = (treaty[c] for c in TOTALS)
            gross, ceded = (np.full(count, loss) for loss in losses)
            found = True
            for a in treaty["LINES"]:
                steps = places * a["step"] + a["start"]
                own = alone[steps - steps // count * count]  # the remainder, several times faster than by %
                x = np.exp(a["mu"] + a["sigma"] * (together + own))
                gross += a["gp"] * x - a["gl"]
                ceded += a["cp"] * x - a["cl"]
            ogl += gross
            ret += gross - ceded
            if premium:
                ret -= premium * np.nan_to_num(rates(ceded / premium, *(treaty[c] for c in terms)))
        if found:
            yield pa.RecordBatch.from_pydict({"SCENARIO": places, "OGL": ogl, "RET": ret})

    by_task = _treaties(lines, terms, count).mapInArrow(sums, "SCENARIO long, OGL double, RET double")
    return by_task.groupBy("SCENARIO").agg(F.sum("OGL").alias("OGL"), F.sum("RET").alias("RET"))


def portfolio_risk(general: DataFrame, motor: DataFrame, common: float = 0.25, count: int = SCENARIOS) -> DataFrame:
    """Mean, 99.5 % quantile and expected excess over the mean, of the gross loss (OGL) and the net outgo (RET) of all treaties.

    `general` lines carry their commission terms. `common` is the share of the variance that all lines have in common, `count`
    a prime number of scenarios. One row for each kind of business that has treaties, and one for all together. A line
    without a positive CV and LOSS_RATIO keeps its expected losses; a treaty without ceded premium or commission rate
    pays no commission. The lines of a treaty agree on its totals and terms.
    """
    kinds = [(K.GENERAL, general, TERM_COLUMNS, linear_rates), (K.MOTOR, motor, ["UY"], banded_rates)]
    first, second = (_scenario_totals(lines, terms, rates, common, count).withColumn("LINE_KIND", F.lit(kind)) for kind, lines, terms, rates in kinds)
    scopes = F.explode(F.array("LINE_KIND", F.lit(K.ALL_KINDS))).alias("LINE_KIND")
    totals = first.union(second).select(scopes, "SCENARIO", "OGL", "RET").groupBy("LINE_KIND", "SCENARIO").agg(F.sum("OGL").alias("OGL"), F.sum("RET").alias("RET"))
    measures, whole = ("OGL", "RET"), Window.partitionBy("LINE_KIND")  # `count` rows each
    centred = totals.select("*", *(F.avg(m).over(whole).alias(f"{m}_CENTRE") for m in measures))
    return centred.groupBy("LINE_KIND").agg(*(
        part for m in measures for part in (
            F.avg(m).alias(f"{m}_MEAN"), F.percentile(m, F.lit(0.995)).alias(f"{m}_Q995"),
            F.avg(F.greatest(F.col(m) - F.col(f"{m}_CENTRE"), F.lit(0.0))).alias(f"{m}_RISK"),
        )
    ))
