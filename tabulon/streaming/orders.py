"""Streaming ingest of the order feed into the keyed order table.

Every micro-batch is merged into the order table keyed by ``order_id``
(newer ``feed_ts`` wins), however late a record arrives.  Totals over the
current orders are kept by ``tabulon.streaming.changes``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tabulon.operators.keyed_table import merge_into_keyed_table, read_keyed_table
from tabulon.plans.orders import FEED_SCHEMA


def read_order_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """Current orders of a keyed order table (latest ``feed_ts`` per order)."""
    return read_keyed_table(spark, table_dir, "order_id", "feed_ts")


def start_order_ingest(
    spark: SparkSession,
    source_dir: str,
    table_dir: str,
    checkpoint_dir: str,
    *,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start streaming the feed files of ``source_dir`` into the order table.

    Each micro-batch is merged as one segment (its latest row per order),
    so a batch costs only its own size.  With ``available_now`` the query
    processes what is there and stops; otherwise it keeps polling.
    """
    reader = spark.readStream.schema(FEED_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    feed = reader.parquet(source_dir)

    def merge(batch: DataFrame, batch_id: int) -> None:
        merge_into_keyed_table(batch, table_dir, "order_id", "feed_ts", batch_id)

    writer = feed.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()
