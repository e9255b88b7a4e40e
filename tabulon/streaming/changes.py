"""Incremental order totals from a streaming feed, with retractions.

A later version of an order can move it to another day, department or
customer, so totals over "the latest version of every order" cannot simply
accumulate.  Each micro-batch is therefore turned into signed changes:

1. Of the batch's records only the latest per order is kept, and compared with
   the version that was current before the batch.  A newer one takes the old
   version off its groups and adds itself; a copy or an older one does nothing.
2. The changes are added to the totals of the batch before, one row per day and
   per department.  A department's distinct customers change where its orders
   of a customer rise from none or fall to none.

Everything batch ``N`` writes goes to folders named after ``N`` and is derived
from those of earlier batches alone, so neither the clock nor a repeated batch
matters.  Every ``snapshot_every`` batches the current orders and the orders per
department and customer are written whole: a batch looks back to the last such
snapshot, and folders before it are no longer read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tabulon.functions.numbers import money, round_half_up
from tabulon.functions.timestamps import parse_wallclock
from tabulon.operators.latest import latest_per_key
from tabulon.plans.orders import FEED_SCHEMA

BATCH = "batch"
SNAPSHOT_EVERY = 20
REVENUE_TYPE = "DECIMAL(38,8)"
ORDER_SCHEMA = "order_id BIGINT, feed_ts TIMESTAMP_NTZ, department STRING, customer_id STRING, amount DOUBLE, order_date DATE"
_ORDER_COLUMNS = ("feed_ts", "department", "customer_id", "amount", "order_date")
CHANGE_SCHEMA = ORDER_SCHEMA + ", old STRUCT<" + ORDER_SCHEMA.split(", ", 1)[1] + ">"
PAIR_SCHEMA = "department STRING, customer_id STRING, orders BIGINT"
TOTALS_SCHEMA = (
    f"kind STRING, order_date DATE, department STRING, orders BIGINT, revenue {REVENUE_TYPE}, amounts BIGINT, customers BIGINT"
)
_MEASURES = ("orders", "revenue", "amounts", "customers")


def _read_batches(spark: SparkSession, folder: str, schema: str, first: int, end: int) -> DataFrame:
    """What the batches from ``first`` up to, not including, ``end`` wrote; every batch writes, so all folders exist."""
    paths = [f"{folder}/{BATCH}={i}" for i in range(first, end)]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def _last_snapshot(batch_id: int, snapshot_every: int) -> int:
    """The last batch before ``batch_id`` that wrote a snapshot; 0 if none has."""
    return max(batch_id - 1, 0) // snapshot_every * snapshot_every


def earlier_orders(spark: SparkSession, out_dir: str, batch_id: int, snapshot_every: int) -> DataFrame:
    """Versions that were current at some time before ``batch_id``, those current just before it included."""
    snapshot = _last_snapshot(batch_id, snapshot_every)
    changed = _read_batches(spark, f"{out_dir}/changes", CHANGE_SCHEMA, snapshot + 1 if snapshot else 0, batch_id).drop("old")
    return changed.unionByName(_read_batches(spark, f"{out_dir}/orders", ORDER_SCHEMA, snapshot, snapshot + 1)) if snapshot else changed


def changed_orders(records: DataFrame, earlier: DataFrame | None) -> DataFrame:
    """The orders whose current version ``records`` replace: the new version, and in ``old`` the one before."""
    latest = latest_per_key(records.withColumn("order_date", F.to_date(parse_wallclock("order_ts"))).select("order_id", *_ORDER_COLUMNS), "order_id", "feed_ts")
    if earlier is None:
        return latest.withColumn("old", F.lit(None).cast(CHANGE_SCHEMA.rsplit(", old ", 1)[1]))
    touched = earlier.join(latest.select("order_id"), "order_id", "left_semi")
    before = latest_per_key(touched, "order_id", "feed_ts").select("order_id", F.struct(*_ORDER_COLUMNS).alias("old"))
    return latest.join(before, "order_id", "left").where(F.col("old").isNull() | (F.col("feed_ts") > F.col("old.feed_ts")))


def signed_changes(changes: DataFrame) -> DataFrame:
    """Changed orders as rows to add (sign 1) and to take off (sign -1)."""
    groups = ("department", "customer_id", "amount", "order_date")
    added = F.struct(F.lit(1).alias("sign"), *groups)
    removed = F.struct(F.lit(-1).alias("sign"), *[F.col(f"old.{c}").alias(c) for c in groups])
    return changes.select(F.inline(F.when(F.col("old").isNull(), F.array(added)).otherwise(F.array(added, removed))))


def _pairs(signed: DataFrame) -> DataFrame:
    known = signed.where(F.col("customer_id").isNotNull())
    return known.groupBy("department", "customer_id").agg(F.sum("sign").alias("orders"))


def earlier_pairs(spark: SparkSession, out_dir: str, batch_id: int, snapshot_every: int) -> DataFrame:
    """Orders per department and customer before ``batch_id``, in rows to be summed."""
    snapshot = _last_snapshot(batch_id, snapshot_every)
    changes = _read_batches(spark, f"{out_dir}/changes", CHANGE_SCHEMA, snapshot + 1 if snapshot else 0, batch_id)
    pairs = _pairs(signed_changes(changes))
    return pairs.unionByName(_read_batches(spark, f"{out_dir}/pairs", PAIR_SCHEMA, snapshot, snapshot + 1)) if snapshot else pairs


def customer_changes(new: DataFrame, earlier: DataFrame | None) -> DataFrame:
    """Per department how many customers it won or lost, from changed and earlier orders per department and customer."""
    rows = new.select("department", "customer_id", F.col("orders").alias("change"), F.lit(0).alias("before"))
    if earlier is not None:
        rows = rows.union(earlier.select("department", "customer_id", F.lit(0), "orders"))
    sums = rows.groupBy("department", "customer_id").agg(F.sum("change").alias("change"), F.sum("before").alias("before"))
    won = (F.col("before") + F.col("change") > 0).cast("int") - (F.col("before") > 0).cast("int")
    return sums.where("change != 0").groupBy("department").agg(F.sum(won).alias("customers"))


def _deltas(signed: DataFrame, kind: str, key: str) -> DataFrame:
    amount = money("amount")
    sums = signed.groupBy(key).agg(
        F.sum("sign").alias("orders"),
        F.sum(F.when(F.col("sign") < 0, -amount).otherwise(amount)).cast(REVENUE_TYPE).alias("revenue"),
        F.sum(F.when(amount.isNotNull(), F.col("sign")).otherwise(0)).alias("amounts"),
    )
    return _as_totals(sums, kind)


def _as_totals(df: DataFrame, kind: str) -> DataFrame:
    """``df`` with the columns of the totals, measures it lacks being 0."""
    fields = [f.split(" ", 1) for f in TOTALS_SCHEMA.split(", ")]
    missing = {"kind": F.lit(kind)} | {m: F.lit(0) for m in _MEASURES}
    return df.select(*[(F.col(c) if c in df.columns else missing.get(c, F.lit(None))).cast(t).alias(c) for c, t in fields])


def apply_changes(
    spark: SparkSession, records: DataFrame, batch_id: int, out_dir: str, snapshot_every: int = SNAPSHOT_EVERY
) -> None:
    """Fold one micro-batch of feed records into the tables under ``out_dir``."""
    write = lambda df, name: df.write.mode("overwrite").parquet(f"{out_dir}/{name}/{BATCH}={batch_id}")
    past = (spark, out_dir, batch_id, snapshot_every)
    write(changed_orders(records, earlier_orders(*past) if batch_id else None), "changes")

    signed = signed_changes(_read_batches(spark, f"{out_dir}/changes", CHANGE_SCHEMA, batch_id, batch_id + 1))
    customers = customer_changes(_pairs(signed), earlier_pairs(*past) if batch_id else None)
    totals = _deltas(signed.where(F.col("order_date").isNotNull()), "daily", "order_date")
    totals = totals.union(_deltas(signed, "department", "department")).union(_as_totals(customers, "department"))
    if batch_id:
        totals = totals.union(_read_batches(spark, f"{out_dir}/totals", TOTALS_SCHEMA, batch_id - 1, batch_id))
    sums = totals.groupBy("kind", "order_date", "department").agg(*[F.sum(m).alias(m) for m in _MEASURES])
    write(_as_totals(sums, "").where("orders > 0").coalesce(1), "totals")

    if batch_id and batch_id % snapshot_every == 0:
        changes = _read_batches(spark, f"{out_dir}/changes", CHANGE_SCHEMA, batch_id, batch_id + 1)
        write(latest_per_key(earlier_orders(*past).unionByName(changes.drop("old")), "order_id", "feed_ts"), "orders")
        pairs = earlier_pairs(*past).unionByName(_pairs(signed)).groupBy("department", "customer_id").agg(F.sum("orders").alias("orders"))
        write(pairs.where("orders > 0"), "pairs")


def start_order_totals(
    spark: SparkSession,
    source_dir: str,
    out_dir: str,
    checkpoint_dir: str,
    *,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    snapshot_every: int = SNAPSHOT_EVERY,
) -> StreamingQuery:
    """Start maintaining daily and department totals from the feed files in ``source_dir``.

    ``snapshot_every`` belongs to the tables in ``out_dir`` and must stay the same when the stream is restarted.
    """
    reader = spark.readStream.schema(FEED_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)

    def fold(batch: DataFrame, batch_id: int) -> None:
        apply_changes(batch.sparkSession, batch, batch_id, out_dir, snapshot_every)

    writer = reader.parquet(source_dir).writeStream.foreachBatch(fold).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def _latest_totals(spark: SparkSession, out_dir: str, kind: str) -> DataFrame:
    totals = spark.read.schema(f"{TOTALS_SCHEMA}, {BATCH} BIGINT").parquet(f"{out_dir}/totals")
    newest = totals.agg(F.max(BATCH)).first()[0]
    return totals.where((F.col(BATCH) == newest) & (F.col("kind") == kind))


def read_daily_revenue(spark: SparkSession, out_dir: str) -> DataFrame:
    """Current daily revenue and orders (days that still hold orders)."""
    return _latest_totals(spark, out_dir, "daily").select(
        "order_date", F.when(F.col("amounts") > 0, round_half_up("revenue", 2)).alias("daily_revenue"), "orders"
    )


def read_department_kpis(spark: SparkSession, out_dir: str) -> DataFrame:
    """Current orders, revenue and distinct customers of each department."""
    return _latest_totals(spark, out_dir, "department").select(
        "department",
        F.col("orders").alias("total_orders"),
        F.when(F.col("amounts") > 0, round_half_up("revenue", 2)).alias("total_revenue"),
        F.col("customers").alias("unique_customers"),
    )


def read_customer_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """Current distinct customers of each department, one stored row each."""
    return read_department_kpis(spark, out_dir).select("department", "unique_customers")
