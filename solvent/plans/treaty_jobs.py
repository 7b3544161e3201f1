"""Treaty risk jobs: validate positions, compute shock and retained risk, publish."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from solvent.functions import codes as K
from solvent.operators import quality, treaty
from solvent.plans.writing import publish, write_replacing
from solvent.sources.tables import InputTables

GENERAL_RESULT = [
    "RRNR_TTY_CD", "BOZ_CD", "TTY_CD_GRP", "TTY_YR", "COMM_BASE", "COMM_SHOCKED", "OGL_EXP_LOSS_DIFF",
    "RET_EXP_LOSS_DIFF", "OGL_RISK", "RET_RISK", "FLAG",
]
MOTOR_RESULT = [
    "RRNR_TTY_CD", "BOZ_CD", "UY", "COMM_BASE", "COMM_SHOCKED", "OGL_EXP_LOSS_DIFF", "RET_EXP_LOSS_DIFF",
    "OGL_RISK", "RET_RISK", "FLAG",
]
SHOCK_OUTPUT = ["COMM_BASE", "COMM_SHOCKED", "OGL_EXP_LOSS_DIFF", "RET_EXP_LOSS_DIFF"]


def treaty_risk_results(lines: DataFrame, rate_of: treaty.RateFn, rate_available: F.Column,
                        carry: list[str]) -> DataFrame:
    """Shock results and retained risk per line, joined on the line key.

    Both sides keep the line-key partitioning of `lines`, so the join adds no shuffle.
    """
    shocked = treaty.shock(lines, rate_of).select(*treaty.LINE_KEY, *carry, *SHOCK_OUTPUT)
    risk = treaty.retained_risk(lines, rate_of, rate_available, []).select(
        *treaty.LINE_KEY, "OGL_RISK", "RET_RISK", "FLAG"
    )
    return shocked.join(risk, treaty.LINE_KEY, "inner")


def treaty_risk_job(spark: SparkSession, data_dir: str, output_dir: str) -> DataFrame:
    """General treaty job.

    Reads treaty positions and commission terms with their declared schemas,
    reports commission terms listed more than once for a group and year,
    quarantines lines whose treaty name maps to no group, and writes shock and
    retained-risk results per remaining line, replacing the previous run.
    """
    t = InputTables(spark, data_dir)
    out = output_dir.rstrip("/")
    write_replacing(
        quality.duplicate_keys({"commission_terms": t["commission_terms"]}), f"{out}/terms_duplicates"
    )
    lines = treaty.with_linear_terms(treaty.treaty_lines(t["treaty_position"], K.GENERAL), t["commission_terms"])
    write_replacing(lines.where(F.col("TTY_CD_GRP") == K.UNMAPPED), f"{out}/quarantine")
    mapped = lines.where(F.col("TTY_CD_GRP") != K.UNMAPPED)
    result = treaty_risk_results(
        mapped, treaty.linear_rate_of, treaty.linear_rate_available(), ["TTY_CD_GRP", "TTY_YR"]
    )
    return publish(result.select(*GENERAL_RESULT), f"{out}/treaty_risk")


def treaty_risk_motor_job(spark: SparkSession, data_dir: str, output_dir: str) -> DataFrame:
    """Motor treaty job.

    Reads treaty positions with their declared schema, quarantines motor lines
    whose underwriting year has no commission bands, and writes shock and
    retained-risk results per remaining line, replacing the previous run.
    """
    t = InputTables(spark, data_dir)
    out = output_dir.rstrip("/")
    lines = treaty.treaty_lines(t["treaty_position"], K.MOTOR)
    banded = treaty.banded_rate_available()
    write_replacing(lines.where(~banded), f"{out}/quarantine")
    result = treaty_risk_results(lines.where(banded), treaty.banded_rate_of, banded, ["UY"])
    return publish(result.select(*MOTOR_RESULT), f"{out}/treaty_risk_motor")
