"""Zip-code records: the declared schema and a field-level quality report.

A zip-code line holds 20 comma-separated fields; a field containing a comma
is double-quoted.  ``zipcode_bad_fields`` checks every line of the raw table
against the declared types without going through a file: the line is parsed
with ``from_csv`` (same quoting rules as the CSV reader) and each non-empty
field is matched against the exact shape of its type.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, IntegerType, StringType, StructField, StructType

from tabulon.functions.numbers import DECIMAL_NUMBER, WHOLE_NUMBER
from tabulon.sources.files import read_csv_with_schema
from tabulon.sources.tables import read_table

ZIPCODE_TABLE = "zipcode_lines"

# Declared zip-code schema, in field order (the spelling Decommisioned is the file's).
ZIPCODE_SCHEMA = StructType(
    [
        StructField("RecordNumber", IntegerType(), True),
        StructField("Zipcode", IntegerType(), True),
        StructField("ZipCodeType", StringType(), True),
        StructField("City", StringType(), True),
        StructField("State", StringType(), True),
        StructField("LocationType", StringType(), True),
        StructField("Lat", DoubleType(), True),
        StructField("Long", DoubleType(), True),
        StructField("Xaxis", IntegerType(), True),
        StructField("Yaxis", DoubleType(), True),
        StructField("Zaxis", DoubleType(), True),
        StructField("WorldRegion", StringType(), True),
        StructField("Country", StringType(), True),
        StructField("LocationText", StringType(), True),
        StructField("Location", StringType(), True),
        StructField("Decommisioned", BooleanType(), True),
        StructField("TaxReturnsFiled", StringType(), True),
        StructField("EstimatedPopulation", IntegerType(), True),
        StructField("TotalWages", IntegerType(), True),
        StructField("Notes", StringType(), True),
    ]
)
FIELD_NAMES = tuple(f.name for f in ZIPCODE_SCHEMA.fields)
_TEXT_SCHEMA = ", ".join(f"`{name}` STRING" for name in FIELD_NAMES)


def read_zipcodes(spark: SparkSession, path: str, *, header: bool = True) -> DataFrame:
    """Read zip-code CSV files bound by position to the declared schema."""
    return read_csv_with_schema(spark, path, ZIPCODE_SCHEMA, header=header)


def _fits(text: Column, data_type) -> Column:
    """True when a non-NULL field text converts to the declared type."""
    if isinstance(data_type, IntegerType):
        return text.rlike(WHOLE_NUMBER) & text.try_cast("int").isNotNull()
    if isinstance(data_type, DoubleType):
        return text.rlike(DECIMAL_NUMBER)
    if isinstance(data_type, BooleanType):
        return F.lower(text).isin("true", "false")
    return F.lit(True)


def field_count(line: Column | str) -> Column:
    """Number of fields of a CSV line, commas inside double quotes not counted."""
    c = F.col(line) if isinstance(line, str) else line
    return F.size(F.split(F.regexp_replace(c, '"[^"]*"', "q"), ",", -1))


def zipcode_bad_fields(lines: DataFrame) -> DataFrame:
    """Lines with fields that do not fit the declared schema, or not 20 fields.

    ``bad_fields`` names the failing fields in schema order (empty when only
    the field count is wrong); an empty field fits as NULL.  The list is a
    ``concat`` of one-element arrays, which stays in generated code (a
    lambda-based filter would be evaluated row by row).
    """
    parsed = lines.select(
        "line_no",
        field_count("value").alias("field_count"),
        # A generator of one row: the filter below stays above it, so each line is parsed once.
        F.inline(F.array(F.from_csv("value", _TEXT_SCHEMA, {"mode": "PERMISSIVE", "escape": '"'}))),
    )
    none = F.array().cast("array<string>")
    failing = [
        F.when(
            F.col(f"`{f.name}`").isNotNull() & ~_fits(F.col(f"`{f.name}`"), f.dataType), F.array(F.lit(f.name))
        ).otherwise(none)
        for f in ZIPCODE_SCHEMA.fields
        if not isinstance(f.dataType, StringType)
    ]
    reported = parsed.select(
        "line_no",
        F.col("field_count").cast("int").alias("field_count"),
        F.concat(*failing).alias("bad_fields"),
    )
    return reported.where((F.size("bad_fields") > 0) | (F.col("field_count") != len(FIELD_NAMES)))


def zipcode_records(lines: DataFrame) -> DataFrame:
    """Typed zip-code rows parsed straight from raw CSV lines.

    Each ``value`` is parsed with the declared schema by position, exactly as
    the CSV reader would read the same lines from a file: a field that does
    not convert is NULL while the rest of the row keeps its values, and a
    short line has NULL in its missing fields.  ``line_no`` is kept.
    """
    ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in ZIPCODE_SCHEMA.fields)
    parsed = F.from_csv("value", ddl, {"mode": "PERMISSIVE", "escape": '"'})
    return lines.select("line_no", parsed.alias("r")).select("line_no", "r.*")


def zipcode_records_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return zipcode_records(read_table(spark, data_dir, ZIPCODE_TABLE))


def zipcode_bad_fields_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return zipcode_bad_fields(read_table(spark, data_dir, ZIPCODE_TABLE))
