"""Typing raw comma-separated transaction lines.

Each ``txn_records.value`` is split on every comma (there is no quoting) and
bound by position to ``transaction_id, customer_id, product_id, product_name,
category, price, quantity``.  A line is valid when it has exactly seven fields
and every number field, once stripped of surrounding white space, has the
exact shape of its type and fits it.  Invalid lines are kept apart with the
reason, never dropped silently: every line lands in exactly one output.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulon.functions.numbers import WHOLE_NUMBER, decimal_text, int_text, long_text, round_half_up, strip_spaces
from tabulon.sources.tables import read_table

TXN_TABLE = "txn_records"
FIELD_COUNT = 7
TYPED_COLUMNS = (
    "line_no",
    "transaction_id",
    "customer_id",
    "product_id",
    "product_name",
    "category",
    "price",
    "quantity",
)

# Category and quantity threshold of the filters when none is given.
DEFAULT_CATEGORY = "Electronics"
DEFAULT_MIN_QUANTITY = 1
DEFAULT_POINTS = 500


def read_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, TXN_TABLE)


def _field(parts: Column, i: int) -> Column:
    return F.get(parts, i)


def parse_records(records: DataFrame) -> DataFrame:
    """All lines with their typed fields, field count and validity.

    Adds the typed columns, ``field_count`` and ``reason`` (NULL for a valid
    line, ``field_count`` or ``bad_number`` otherwise).
    """
    parts = F.split(F.col("value"), ",", -1)
    typed = {
        "field_count": F.size(parts),
        "transaction_id": long_text(_field(parts, 0)),
        "customer_id": int_text(_field(parts, 1), signs=WHOLE_NUMBER),
        "product_id": int_text(_field(parts, 2), signs=WHOLE_NUMBER),
        "product_name": _field(parts, 3),
        "category": _field(parts, 4),
        "price": decimal_text(_field(parts, 5)),
        "price_exact": F.when(
            decimal_text(_field(parts, 5)).isNotNull(), strip_spaces(_field(parts, 5)).try_cast("decimal(38,6)")
        ),
        "quantity": int_text(_field(parts, 6), signs=WHOLE_NUMBER),
    }
    # A generator of one row: filters on its fields stay above it, so each line is parsed once.
    parsed = records.select("*", F.inline(F.array(F.struct(*[c.alias(name) for name, c in typed.items()]))))
    numbers_ok = (
        F.col("transaction_id").isNotNull()
        & F.col("customer_id").isNotNull()
        & F.col("product_id").isNotNull()
        & F.col("price").isNotNull()
        & F.col("quantity").isNotNull()
    )
    reason = F.when(F.col("field_count") != FIELD_COUNT, F.lit("field_count")).when(~numbers_ok, F.lit("bad_number"))
    return parsed.withColumn("reason", reason)


class InvalidRecordsError(ValueError):
    """Raised by strict typing when some lines cannot be typed."""


def typed_transactions(records: DataFrame, *, strict: bool = False) -> DataFrame:
    """Valid lines as typed transactions (repeated lines kept).

    With ``strict``, any line that cannot be typed raises
    ``InvalidRecordsError`` (one extra pass over the lines) instead of being
    left out.
    """
    parsed = parse_records(records)
    if strict:
        bad = parsed.where(F.col("reason").isNotNull()).select("line_no", "reason").limit(5).collect()
        if bad:
            shown = ", ".join(f"line {r['line_no']} ({r['reason']})" for r in bad)
            raise InvalidRecordsError(f"transaction lines that cannot be typed, for example: {shown}")
    return parsed.where(F.col("reason").isNull()).select(*TYPED_COLUMNS)


def transaction_rejects(records: DataFrame) -> DataFrame:
    """Invalid lines, unchanged, with the reason."""
    return parse_records(records).where(F.col("reason").isNotNull()).select("line_no", "value", "reason")


def filter_category(records: DataFrame, category: str = DEFAULT_CATEGORY) -> DataFrame:
    """Typed transactions of one category, compared exactly."""
    return typed_transactions(records).where(F.col("category") == F.lit(category))


def filter_quantity(records: DataFrame, n: int = DEFAULT_MIN_QUANTITY) -> DataFrame:
    """Typed transactions whose quantity is strictly above ``n``."""
    return typed_transactions(records).where(F.col("quantity") > n)


def product_names(records: DataFrame) -> DataFrame:
    """One product name per typed transaction, repeats kept."""
    return typed_transactions(records).select("line_no", "product_name")


def add_points_column(records: DataFrame, points: int = DEFAULT_POINTS) -> DataFrame:
    """Typed transactions with a constant ``points_obtained`` column."""
    return typed_transactions(records).withColumn("points_obtained", F.lit(points).cast("int"))


def category_revenue(records: DataFrame) -> DataFrame:
    """Transactions, units, exact revenue and distinct customers per category."""
    valid = parse_records(records).where(F.col("reason").isNull())
    return valid.groupBy("category").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.sum(F.col("quantity").cast("bigint")).alias("units"),
        F.when(F.count("price_exact") == F.count("price"), round_half_up(F.sum(F.col("price_exact") * F.col("quantity")), 2))
        .otherwise(round_half_up(F.sum(F.col("price") * F.col("quantity")), 2))  # a price beyond 32 digits
        .alias("revenue"),
        F.count_distinct("customer_id").alias("customers"),
    )


def transactions_rejects_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return transaction_rejects(read_records(spark, data_dir))


def filter_category_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_category(read_records(spark, data_dir))


def filter_quantity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_quantity(read_records(spark, data_dir))


def product_names_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return product_names(read_records(spark, data_dir))


def add_points_column_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return add_points_column(read_records(spark, data_dir))


def category_revenue_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return category_revenue(read_records(spark, data_dir))
