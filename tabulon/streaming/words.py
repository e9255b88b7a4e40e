"""Streaming word counts over text-line files.

A stateful ``groupBy(word).count()`` keeps the running counts in the
checkpointed state store; each micro-batch emits only the words whose count
changed (``update`` mode), which are merged into a keyed table of counts with
the batch id as version.  For large vocabularies use the RocksDB state store
(``spark.sql.streaming.stateStore.providerClass``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tabulon.operators.keyed_table import SEGMENT_COLUMN, read_keyed_table
from tabulon.plans.words import word_count

LINES_SCHEMA = "line_id BIGINT, value STRING"


def start_word_count_stream(
    spark: SparkSession,
    source_dir: str,
    table_dir: str,
    checkpoint_dir: str,
    *,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start counting the tokens of the line files in ``source_dir``."""
    reader = spark.readStream.schema(LINES_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    counts = word_count(reader.parquet(source_dir))

    def merge(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("version", F.lit(batch_id).cast("bigint")).write.mode("overwrite").parquet(
            f"{table_dir}/{SEGMENT_COLUMN}={batch_id}"
        )

    writer = counts.writeStream.outputMode("update").foreachBatch(merge).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_word_counts(spark: SparkSession, table_dir: str) -> DataFrame:
    """Current counts: per word, the count of the newest batch that changed it."""
    return read_keyed_table(spark, table_dir, "word", "version").select("word", "count")
