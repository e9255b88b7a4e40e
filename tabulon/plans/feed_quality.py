"""Quality reports on the raw order feed.

The feed re-sends orders: some records repeat unchanged, others are later
versions with different content.  Department names arrive with stray case
and padding.  These reports show both, so cleansing rules can be reviewed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabulon.functions.timestamps import parse_wallclock
from tabulon.plans.orders import current_orders, read_feed

CONTENT_COLUMNS = (
    "customer_id",
    "rep_name",
    "department",
    "product",
    "amount",
    "order_ts",
    "ship_ts",
    "delivered_ts",
)


def order_revisions(feed: DataFrame) -> DataFrame:
    """Orders whose records disagree on content, with the fields that changed.

    One row per order having more than one distinct content (identical
    re-sends do not count): ``records`` (all its rows), ``versions``
    (distinct contents), first and last ``feed_ts``, and ``changed_fields``,
    the content columns taking more than one value (NULL counts as a value),
    in column order.  Repeated records collapse first, by (order, content),
    in a partial aggregation; the per-order step then sees one row per
    version.
    """
    versions = feed.groupBy("order_id", *CONTENT_COLUMNS).agg(
        F.count(F.lit(1)).alias("records"),
        F.min("feed_ts").alias("first_feed_ts"),
        F.max("feed_ts").alias("last_feed_ts"),
    )
    per_column = []
    for c in CONTENT_COLUMNS:
        per_column += [F.min(c).alias(f"{c}__min"), F.max(c).alias(f"{c}__max"), F.count(c).alias(f"{c}__n")]
    per_order = versions.groupBy("order_id").agg(
        F.sum("records").alias("records"),
        F.count(F.lit(1)).alias("versions"),
        F.min("first_feed_ts").alias("first_feed_ts"),
        F.max("last_feed_ts").alias("last_feed_ts"),
        *per_column,
    )

    none = F.array().cast("array<string>")

    def changed(c: str):
        mixed_nulls = (F.col(f"{c}__n") > 0) & (F.col(f"{c}__n") < F.col("versions"))
        return F.when(mixed_nulls | (F.col(f"{c}__min") != F.col(f"{c}__max")), F.array(F.lit(c))).otherwise(none)

    fields = F.concat(*[changed(c) for c in CONTENT_COLUMNS])
    return per_order.where(F.col("versions") > 1).select(
        "order_id", "records", "versions", "first_feed_ts", "last_feed_ts", fields.alias("changed_fields")
    )


def department_spelling_variants(feed: DataFrame) -> DataFrame:
    """Department spellings that differ from their canonical form.

    Spellings equal ignoring case and surrounding spaces form a group; its
    canonical form is the trimmed text of the group's most frequent spelling
    (ties: the smallest text).  One row per spelling other than the
    canonical form: the spelling, its canonical form and its record count.
    The ranking window sees one row per distinct spelling.
    """
    counts = (
        feed.where(F.col("department").isNotNull())
        .groupBy("department")
        .agg(F.count(F.lit(1)).alias("records"))
        .withColumn("folded", F.lower(F.trim("department")))
    )
    w = Window.partitionBy("folded").orderBy(F.col("records").desc(), F.col("department").asc())
    ranked = counts.withColumn("canonical", F.first(F.trim("department")).over(w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)))
    return ranked.where(F.col("department") != F.col("canonical")).select(
        F.col("department").alias("spelling"), "canonical", "records"
    )


def reps_in_several_departments(feed: DataFrame) -> DataFrame:
    """Sales reps whose name appears under more than one department.

    Over current orders, one row per non-NULL ``rep_name`` found with more
    than one distinct non-NULL department spelling: ``departments`` (sorted
    distinct spellings) and ``orders`` (current orders of the rep).  The
    department list is built per rep from (rep, department) pairs, so it is
    bounded by the number of departments.
    """
    cur = current_orders(feed, ["rep_name", "department"]).where(F.col("rep_name").isNotNull())
    pairs = cur.groupBy("rep_name", "department").agg(F.count(F.lit(1)).alias("n"))
    per_rep = pairs.groupBy("rep_name").agg(
        F.sort_array(F.collect_list("department")).alias("departments"),
        F.sum("n").alias("orders"),
    )
    return per_rep.where(F.size("departments") > 1)


def feed_arrival_lag(feed: DataFrame, *, late_after_days: int = 7) -> DataFrame:
    """How late feed records arrive after their order time, per department.

    Over every feed record whose ``order_ts`` parses (all versions, repeats
    included), with lag = ``feed_ts`` minus order time in hours: ``records``,
    ``avg_lag_hours`` (rounded to 2 places), ``max_lag_hours``,
    ``p95_lag_hours`` (approximate percentile, 1 % relative accuracy),
    ``late_records`` (lag above ``late_after_days`` days) and ``late_share``
    (rounded to 4 places).  A stream's watermark has to exceed the lags it
    should still count.
    """
    lag_micros = F.timestamp_diff("MICROSECOND", parse_wallclock("order_ts"), F.col("feed_ts").cast("timestamp_ntz"))
    lagged = feed.select("department", (lag_micros / F.lit(3_600_000_000)).alias("lag_hours")).where(
        F.col("lag_hours").isNotNull()
    )
    late = F.col("lag_hours") > late_after_days * 24
    return lagged.groupBy("department").agg(
        F.count(F.lit(1)).alias("records"),
        F.round(F.avg("lag_hours"), 2).alias("avg_lag_hours"),
        F.max("lag_hours").alias("max_lag_hours"),
        F.percentile_approx("lag_hours", 0.95, 10_000).alias("p95_lag_hours"),
        F.count_if(late).alias("late_records"),
        F.round(F.count_if(late) / F.count(F.lit(1)), 4).alias("late_share"),
    )


def reps_in_several_departments_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return reps_in_several_departments(read_feed(spark, data_dir))


def feed_arrival_lag_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed_arrival_lag(read_feed(spark, data_dir))


def order_revisions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return order_revisions(read_feed(spark, data_dir))


def department_spelling_variants_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return department_spelling_variants(read_feed(spark, data_dir))
