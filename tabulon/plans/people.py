"""Person records: schema binding, nesting, missing values and salary statistics.

In ``people`` a missing value has three spellings: SQL NULL, the empty
string (text columns) and -1 (salary).  Text keeps its trailing spaces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from tabulon.functions.numbers import round_half_up
from tabulon.sources.tables import read_table

PEOPLE_TABLE = "people"
TEXT_COLUMNS = ("firstname", "middlename", "lastname", "dob", "gender")
UNKNOWN_SALARY = -1

# The declared flat person schema records are bound to by position.
PERSON_SCHEMA = StructType(
    [
        StructField("firstname", StringType(), True),
        StructField("middlename", StringType(), True),
        StructField("lastname", StringType(), True),
        StructField("id", StringType(), True),
        StructField("gender", StringType(), True),
        StructField("salary", IntegerType(), True),
    ]
)


def read_people(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, PEOPLE_TABLE)


def bind_by_position(df: DataFrame, schema: StructType, *, keep: tuple[str, ...] = ()) -> DataFrame:
    """Bind the columns after ``keep`` to ``schema`` by position.

    Names come from the schema; values are converted with ``try_cast``, so
    a value outside the declared type becomes NULL instead of failing.
    """
    rest = [c for c in df.columns if c not in keep]
    if len(rest) != len(schema.fields):
        raise ValueError(f"expected {len(schema.fields)} columns to bind, found {len(rest)}")
    bound = [F.col(src).try_cast(f.dataType).alias(f.name) for src, f in zip(rest, schema.fields)]
    return df.select(*[F.col(k) for k in keep], *bound)


def people_apply_schema(people: DataFrame) -> DataFrame:
    """Person records bound to the declared flat schema (dob becomes id)."""
    return bind_by_position(people, PERSON_SCHEMA, keep=("person_id",))


def people_nested(people: DataFrame) -> DataFrame:
    """The three name fields grouped into one ``name`` struct."""
    return people.select(
        "person_id",
        F.struct("firstname", "middlename", "lastname").alias("name"),
        F.col("dob").alias("id"),
        "gender",
        "salary",
    )


def people_missing_values(people: DataFrame) -> DataFrame:
    """Per column: rows, NULLs, empty strings and -1 salaries.

    All counts come from one aggregation; ``stack`` then turns the single
    wide row into one row per column.
    """
    measures = [F.count(F.lit(1)).alias("rows")]
    for c in (*TEXT_COLUMNS, "salary"):
        measures.append(F.count_if(F.col(c).isNull()).alias(f"{c}__null"))
    for c in TEXT_COLUMNS:
        measures.append(F.count_if(F.col(c) == "").alias(f"{c}__empty"))
    measures.append(F.count_if(F.col("salary") == UNKNOWN_SALARY).alias("salary__minus_one"))
    wide = people.agg(*measures)
    columns = ("firstname", "middlename", "lastname", "dob", "gender", "salary")
    entries = []
    for c in columns:
        empty = f"`{c}__empty`" if c in TEXT_COLUMNS else "CAST(0 AS BIGINT)"
        minus_one = "`salary__minus_one`" if c == "salary" else "CAST(0 AS BIGINT)"
        entries.append(f"'{c}', `{c}__null`, {empty}, {minus_one}")
    stacked = f"stack({len(columns)}, {', '.join(entries)}) AS (column_name, null_count, empty_count, minus_one_count)"
    return wide.selectExpr("rows", stacked).select(
        "column_name", "rows", "null_count", "empty_count", "minus_one_count"
    )


def people_salary_stats(people: DataFrame) -> DataFrame:
    """Salary statistics per gender value, with -1 treated as unknown."""
    known = F.when(F.col("salary") != UNKNOWN_SALARY, F.col("salary"))
    return (
        people.withColumn("known_salary", known)
        .groupBy("gender")
        .agg(
            F.count(F.lit(1)).alias("persons"),
            F.count("known_salary").alias("known"),
            round_half_up(F.avg(F.col("known_salary").cast("decimal(28,10)")), 2).alias("avg_salary"),
            round_half_up(F.stddev_samp("known_salary"), 2).alias("stddev_salary"),
            round_half_up(F.var_samp("known_salary"), 2).alias("variance_salary"),
            round_half_up(F.skewness("known_salary"), 4).alias("skewness_salary"),
            F.min("known_salary").alias("min_salary"),
            F.max("known_salary").alias("max_salary"),
        )
    )


def people_apply_schema_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return people_apply_schema(read_people(spark, data_dir))


def people_nested_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return people_nested(read_people(spark, data_dir))


def people_missing_values_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return people_missing_values(read_people(spark, data_dir))


def people_salary_stats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return people_salary_stats(read_people(spark, data_dir))
