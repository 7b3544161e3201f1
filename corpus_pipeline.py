"""Turn a table of raw documents into token ids of a cleaned, mixed training corpus.

Every stage reads what the one before it wrote, so a stage can be rerun alone and nothing is computed twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from solvent.llm.frames import free_name, numbered_rows
from solvent.llm.near_duplicates import near_duplicates
from solvent.llm.piece_tokens import piece_ids, piece_text, read_model
from solvent.llm.quality_rules import judge_quality
from solvent.llm.repeated_passages import remove_repeated_passages
from solvent.llm.source_mix import mixed_documents
from solvent.session import run_folder


def _recounted(docs: DataFrame) -> DataFrame:
    """n_chars again that of the text, after a stage has cut it."""
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the weighed quality rules keep. Null, empty and short texts go; an empty table stays empty."""
    verdict = free_name(docs, "quality")
    return judge_quality(docs, into=verdict).where(F.col(verdict)["kept"]).select(*docs.columns)


def keep_one_copy(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates.

    Documents are told apart by row: those with a null id, or one that others share, are judged like all others, by
    their text alone. Of rows that are equal in everything one stays; null and wordless texts have no copies and all stay.
    """
    rows, row = numbered_rows(docs, "copies")
    copies = near_duplicates(rows, key=row).where("NOT kept").select(row)
    return rows.join(copies, row, "left_anti").select(*docs.columns)


def cut_repeats(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the passages that an earlier one has; all rows stay, null texts as they are."""
    return _recounted(remove_repeated_passages(docs).select(*docs.columns))


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents, or parts of them, that the mixture of sources takes; up to two rows each, and none without words."""
    return _recounted(mixed_documents(docs))


def tokenise(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of each text, and whether they decode to it again; a null text counts as empty."""
    model = read_model()
    coded = docs.withColumn("token_ids", piece_ids(F.col("text"), model))
    same = piece_text(F.col("token_ids"), model) == F.coalesce("text", F.lit(""))
    return coded.select("doc_id", "lang", "source", F.size("token_ids").alias("n_tokens"), "token_ids", same.alias("exact"))


STAGES = [
    ("quality rules", keep_good),
    ("near duplicates", keep_one_copy),
    ("repeated passages", cut_repeats),
    ("source mixture", mix),
    ("tokens", tokenise),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the table `documents` in `folder`; tables go to a new folder under spark.checkpoint.dir."""
    docs, out = spark.read.parquet(f"{folder}/documents.parquet"), run_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES, 1):
        stage(spark, docs, folder).write.parquet(f"{out}/{number}")
        docs = spark.read.parquet(f"{out}/{number}")
    return docs
