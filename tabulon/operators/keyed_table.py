"""A keyed table kept as an append-only log of merged batches.

Without a transactional table format, a keyed upsert is kept as segments:
every merged batch writes its own latest row per key to
``<table_dir>/segment=<label>``, and reading the table keeps, per key, the row
with the greatest version across all segments.  This gives the semantics of
``MERGE ... WHEN MATCHED AND source.version > target.version THEN UPDATE``:

* a new key is inserted, a known key is replaced only by a greater version;
* replaying a batch under the same label rewrites the same segment, and
  identical rows under another label collapse on read, so replays are no-ops;
* the result does not depend on how the input was split or in which order
  batches arrived, because "greatest version" is order-free.

Writes cost only the batch; the read is one aggregation by key over all
segments.  When the log grows long, ``compact_in_place`` adds a segment that
holds the current rows and then notes which segments it replaces; readers skip
those from then on.  Until the note is written readers see old and new
segments together, which gives the same rows, so neither a reader at work nor a
crash midway notices the change.  Replaced segments are never deleted here:
``replaced_segments`` names them for whoever manages the storage.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tabulon.operators.latest import latest_per_key

SEGMENT_COLUMN = "segment"
#: Folder of the notes; readers of the table's files skip names that begin with an underscore.
NOTES = "_replaced"
NOTE_SCHEMA = "segment STRING, by STRING"


def merge_into_keyed_table(
    batch: DataFrame, table_dir: str, key: str | Sequence[str], version: str, label: str | int
) -> None:
    """Merge one batch into the keyed table under ``label``.

    A label whose segment has been replaced by a compaction gets a new segment,
    so that a replay is never written where readers don't look.
    """
    names = replaced_segments(batch.sparkSession, table_dir)
    segment = str(label)
    while segment in names:
        segment = f"{label}-after-{names[segment]}"
    latest_per_key(batch, key, version).write.mode("overwrite").parquet(f"{table_dir}/{SEGMENT_COLUMN}={segment}")


def replaced_segments(spark: SparkSession, table_dir: str) -> dict[str, str]:
    """The segments that readers skip, each with the name of the segment that replaced it."""
    try:
        notes = spark.read.schema(NOTE_SCHEMA).parquet(f"{table_dir}/{NOTES}")
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return {}
    return {r["segment"]: r["by"] for r in notes.collect()}


def read_keyed_table(
    spark: SparkSession, table_dir: str, key: str | Sequence[str], version: str, schema: StructType | None = None
) -> DataFrame:
    """The current table: per key, the row with the greatest version."""
    return latest_per_key(_live_segments(spark, table_dir, schema).drop(SEGMENT_COLUMN), key, version)


def _live_segments(spark: SparkSession, table_dir: str, schema: StructType | None = None) -> DataFrame:
    """The rows of all segments that none has replaced; files of the others are pruned."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(StructType([*schema.fields]).add(SEGMENT_COLUMN, "string"))
    rows = reader.parquet(table_dir)
    gone = list(replaced_segments(spark, table_dir))
    return rows.where(~F.col(SEGMENT_COLUMN).cast("string").isin(gone)) if gone else rows


def compact_in_place(
    spark: SparkSession, table_dir: str, key: str | Sequence[str], version: str, *, max_segments: int = 50
) -> bool:
    """Rewrite the table as one segment if it has more than ``max_segments``; whether it did.

    Batches may be merged meanwhile: only the segments seen at the start are replaced.
    """
    rows = _live_segments(spark, table_dir)
    seen = sorted(str(r[0]) for r in rows.select(SEGMENT_COLUMN).distinct().collect())
    if len(seen) <= max_segments:
        return False
    name = f"compact-{uuid.uuid4().hex[:12]}"
    current = latest_per_key(rows.where(F.col(SEGMENT_COLUMN).cast("string").isin(seen)).drop(SEGMENT_COLUMN), key, version)
    current.write.mode("errorifexists").parquet(f"{table_dir}/{SEGMENT_COLUMN}={name}")
    notes = spark.createDataFrame([(segment, name) for segment in seen], NOTE_SCHEMA)
    notes.coalesce(1).write.mode("append").parquet(f"{table_dir}/{NOTES}")
    return True


def compact_keyed_table(
    spark: SparkSession, table_dir: str, out_dir: str, key: str | Sequence[str], version: str
) -> None:
    """Write the current rows of a keyed table as a new single-segment table."""
    read_keyed_table(spark, table_dir, key, version).write.mode("errorifexists").parquet(
        f"{out_dir}/{SEGMENT_COLUMN}=0"
    )
