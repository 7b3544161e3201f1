"""Jobs: what they publish, the laws between their outputs, reruns and restarts."""

from __future__ import annotations

import datetime as dt
import shutil

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from solvent import queries
from solvent.operators import classify
from solvent.plans import exposure_jobs, upsert, valuation_job
from solvent.plans.closing_run import valuation_run
from solvent.session import run_folder
from solvent.sources.schemas import SCHEMAS
from solvent.sources.tables import InputTables, MissingColumnsError, table_path
from solvent.streaming import exposure_stream

QUARANTINE = StructType([StructField("RCV_SEQ", LongType()), StructField("CLS_YM", StringType()), StructField("FAILED_CODES", StringType())])


def _rows(df, key):
    return sorted(tuple(r) for r in df.orderBy(*key).collect())


@pytest.fixture(scope="module")
def odd(data_root):
    return f"{data_root}/odd"


def _copy_inputs(spark, source, folder, changes):
    """The input tables as folders of part files, some of them changed."""
    for table in SCHEMAS:
        df = spark.read.parquet(table_path(source, table))
        changes.get(table, lambda x: x)(df).repartition(3).write.parquet(table_path(folder, table))
    return folder


def test_factors_of_a_closing_that_became_invalid_are_gone(spark, odd):
    out, folder = run_folder(spark, "test_factors"), run_folder(spark, "test_factor_inputs")
    before = valuation_job.valuation_factor_job(spark, odd, out)
    closing = before.agg(F.max("CLS_YM")).first()[0]
    own = before.where(F.col("CLS_YM") != closing).count()
    first_year = F.min("AY").over(Window.partitionBy("LINE_KIND", "SEG_CD"))
    _copy_inputs(spark, odd, folder, {"claim_development": lambda df: df.where(F.col("CLS_YM") == closing).withColumn("x", first_year).where("AY != x").drop("x")})
    after = valuation_job.valuation_factor_job(spark, folder, out)
    assert after.where(F.col("CLS_YM") == closing).count() == 0
    assert after.count() == own


def test_motor_job_keeps_every_distinct_row(spark, odd):
    out = run_folder(spark, "test_motor_job")
    result = exposure_jobs.classify_motor_exposure_job(spark, odd, out)
    distinct_keys = InputTables(spark, odd)["motor_premium"].select("RCV_SEQ").distinct().count()
    assert result.count() == distinct_keys
    assert result.where(F.col("BOZ_CD").isNull()).count() == 0


def test_upsert_survives_a_stop_and_a_repeated_batch(spark, odd):
    target = f"{run_folder(spark, 'test_upsert')}/classified_exposure"
    t = InputTables(spark, odd)
    premium = t["unearned_premium"]
    cut = premium.agg(F.min("LOAD_TS")).first()[0] + dt.timedelta(days=200)
    batch = premium.where(F.col("LOAD_TS") <= F.lit(cut))
    classified = classify.classify_exposure(
        batch, t["country_group"], t["product_info"], t["reinsurer_alias"], t["reinsurer_grade"]
    )
    # An early batch was half written, then written whole twice before its progress was recorded.
    upsert.add_load(classified.where("RCV_SEQ % 2 = 0"), target, 1)
    upsert.add_load(classified, target, 1)
    upsert.add_load(classified, target, 1)
    result = upsert.upsert_classified_exposure(spark, odd, target, batch_span=dt.timedelta(days=400))
    expected = _rows(queries.classified_exposure(spark, odd), ["RCV_SEQ"])
    assert _rows(result, ["RCV_SEQ"]) == expected
    # Running again with nothing new changes nothing, nor does compacting.
    assert _rows(upsert.upsert_classified_exposure(spark, odd, target), ["RCV_SEQ"]) == expected
    assert _rows(upsert.compact_classified(spark, target, f"{target}_compacted"), ["RCV_SEQ"]) == expected


def test_upsert_takes_late_files_whatever_their_stamps(spark, odd, tmp_path):
    for table in ("country_group", "product_info", "reinsurer_alias", "reinsurer_grade"):
        shutil.copy(f"{odd}/{table}.parquet", tmp_path)
    premium, arriving = InputTables(spark, odd)["unearned_premium"], f"{tmp_path}/unearned_premium.parquet"
    middle = premium.agg(F.percentile_approx("LOAD_TS", 0.5)).first()[0]
    # Half the rows with the newest stamp, then the other half of the same load, then older rows.
    stamped = premium.where(F.col("LOAD_TS") > F.lit(middle)).withColumn("LOAD_TS", F.lit(dt.datetime(2025, 3, 1)))
    target = f"{run_folder(spark, 'test_late_files')}/classified_exposure"
    for files in (stamped.where("RCV_SEQ % 2 = 0"), stamped.where("RCV_SEQ % 2 = 1"), premium.where(F.col("LOAD_TS") <= F.lit(middle))):
        files.write.mode("append").parquet(arriving)
        result = upsert.upsert_classified_exposure(spark, str(tmp_path), target, batch_span=dt.timedelta(days=500))
        assert _rows(result, ["RCV_SEQ"]) == _rows(queries.classified_exposure(spark, str(tmp_path)), ["RCV_SEQ"])
    assert _rows(result, ["RCV_SEQ"]) == _rows(queries.classified_exposure(spark, odd), ["RCV_SEQ"])


def test_a_late_old_row_does_not_replace_a_newer_one(spark):
    target = f"{run_folder(spark, 'test_late_row')}/classified_exposure"
    row = dict.fromkeys(classify.CLASSIFIED_COLUMNS, "x") | {"RCV_SEQ": 1, "ELP_PRM_AMT": 1.0, "UPRM_AMT": 2.0}
    for load, month, day in ((1, "202412", 9), (2, "202411", 3)):
        made_up = spark.createDataFrame([tuple((row | {"CLS_YM": month}).values())], upsert.CLASSIFIED_SCHEMA)
        upsert.add_load(made_up.withColumn("LOAD_TS", F.lit(dt.datetime(2025, 1, day))), target, load)
    assert [r.CLS_YM for r in upsert.read_classified(spark, target).collect()] == ["202412"]


def test_a_corrected_closing_month_leaves_one_row(spark):
    target = f"{run_folder(spark, 'test_correction')}/classified_exposure"
    row = dict.fromkeys(classify.CLASSIFIED_COLUMNS, "x") | {"RCV_SEQ": 1, "ELP_PRM_AMT": 1.0, "UPRM_AMT": 2.0}
    for load, month in ((1, "202412"), (2, "202411")):
        made_up = spark.createDataFrame([tuple((row | {"CLS_YM": month}).values())], upsert.CLASSIFIED_SCHEMA)
        upsert.add_load(made_up, target, load)
    assert [r.CLS_YM for r in upsert.read_classified(spark, target).collect()] == ["202411"]


def test_stream_takes_up_files_that_arrive_between_runs(spark, odd):
    run = run_folder(spark, "test_stream")
    source, target, checkpoint = f"{run}/premium.parquet", f"{run}/classified_exposure", f"{run}/_checkpoint"
    premium = spark.read.parquet(table_path(odd, "unearned_premium")).withColumnRenamed("RRNR_CTC_BZ_DVCD", "RRNR_DMFR_DVCD")
    for part in (0, 1):
        premium.where(F.col("RCV_SEQ") % 2 == part).repartition(3).write.mode("append").parquet(source)
        result = exposure_stream.run_until_caught_up(spark, source, odd, target, checkpoint, files_per_batch=2)
    expected = _rows(queries.classified_exposure(spark, odd), ["RCV_SEQ"])
    assert _rows(result, ["RCV_SEQ"]) == expected
    assert _rows(exposure_stream.run_until_caught_up(spark, source, odd, target, checkpoint), ["RCV_SEQ"]) == expected
    lacking = f"{run}/lacking.parquet"
    premium.drop("RRNR_DMFR_DVCD").limit(5).write.parquet(lacking)
    with pytest.raises(MissingColumnsError):
        exposure_stream.run_until_caught_up(spark, lacking, odd, f"{target}_2", f"{checkpoint}_2")


@pytest.mark.parametrize("name", ["classified_exposure", "retained_risk_motor"])
def test_partitioning_has_no_effect(spark, odd, name):
    results = []
    for partitions in ("1", "13"):
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
        try:
            rows = getattr(queries, name)(spark, odd).collect()
            # Sums may add in another order: compare doubles to 9 decimals.
            results.append(sorted(
                tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in rows
            ))
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert results[0] == results[1]
