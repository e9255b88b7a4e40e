"""From raw documents to packed training sequences, in five stages.

``run(spark, data_dir)`` reads ``<data_dir>/documents.parquet`` and applies
``STAGES`` in order.  Each stage's result is written to the shared work folder
and read back, so a lost executor costs no earlier stage.  All stages but the
last return the columns of the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulon.llm import encoders, line_dedup, near_duplicates, packing, quality, secrets
from tabulon.sources.tables import read_table
from tabulon.sources.workdir import new_work_dir


def _measured(docs: DataFrame, like: DataFrame) -> DataFrame:
    """``docs`` with the columns of ``like`` and n_chars counted anew."""
    return docs.withColumn("n_chars", F.length("text").cast(like.schema["n_chars"].dataType)).select(like.columns)


def quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops the documents that the quality rules reject."""
    return quality.keep_good(docs)


def repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Removes lines that an earlier document or line holds already; equal texts stay equal for the next stage."""
    return _measured(line_dedup.without_repeated_lines(docs), docs)


def near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps one document of each group of near copies and one row of each document.

    Documents without a doc_id go by a number made from their text, above all given ones.
    """
    made = F.shiftrightunsigned(F.xxhash64("text"), 2).bitwiseOR(F.lit(1 << 62))
    keyed = docs.withColumn("_key", F.coalesce(F.col("doc_id").cast("long"), made))
    kept = near_duplicates.near_duplicates(keyed, id_col="_key").filter("kept").select(F.col("doc_id").alias("_key"))
    return keyed.join(kept, "_key", "left_semi").dropDuplicates(["_key", "text"]).select(docs.columns)


def secret_values(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replaces secrets in the texts."""
    return _measured(secrets.redact(docs), docs)


def packed_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Packs the tokenised documents into sequences."""
    return packing.pack(docs, encoders.tokenizer_path())


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", repeated_lines),
    ("near_dedup", near_copies),
    ("secret_scans", secret_values),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole pipeline over the documents of ``data_dir``."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        folder = new_work_dir(spark, name)
        stage(spark, docs, data_dir).write.parquet(folder)
        docs = spark.read.parquet(folder)
    return docs
