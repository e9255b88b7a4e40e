"""Regional case-count analysis over reported clusters.

Input is ``case_clusters``: one row per reported cluster with the confirmed
count held as text (padded, empty, ``n/a`` or NULL in places) and
coordinates as text where ``-`` marks an unknown value.  Cleaning renames
``infection_case`` to ``infection_source`` and types ``confirmed`` as an int;
every report works on the cleaned rows.  ``-`` and ``from other city`` are
ordinary city values, and names are compared exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulon.functions.numbers import DECIMAL_NUMBER, decimal_text, int_text, strip_spaces
from tabulon.operators.ranking import global_dense_rank, top_k_with_ties
from tabulon.sources.files import read_csv_inferred
from tabulon.sources.tables import read_table

CASES_TABLE = "case_clusters"

# Province and threshold of the hotspot reports when none is given.
DEFAULT_PROVINCE = "Valdren"
DEFAULT_THRESHOLD = 10

GEO_FREE_COLUMNS = ("province", "city", "group", "infection_source", "confirmed")


def read_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, CASES_TABLE)


def read_case_csv(spark: SparkSession, path: str, **options: str) -> DataFrame:
    """Read a case file kept as CSV with a header line, types inferred.

    Header names are trimmed, so a padded name such as ``" case_id"`` can be
    selected and dropped as ``case_id``.  ``-`` stays a text value: the
    coordinate columns holding it are inferred as text, and
    ``case_coordinates_typed`` turns them into numbers.  Every case report
    accepts the result in place of the Parquet table.  Extra reader options
    pass through, for example ``nullValue="-"`` to read ``-`` as missing.
    """
    raw = read_csv_inferred(spark, path, **options)
    return raw.toDF(*[c.strip() for c in raw.columns])


def clean_cases(cases: DataFrame) -> DataFrame:
    """Rename ``infection_case`` to ``infection_source`` and type ``confirmed``.

    ``confirmed`` becomes the int of its trimmed text when that is an optional
    minus sign and digits within int range, else NULL.  Nothing else changes.
    """
    return cases.withColumnsRenamed({"infection_case": "infection_source"}).withColumn(
        "confirmed", int_text("confirmed")
    )


def case_small_view(cases: DataFrame) -> DataFrame:
    """Province, city, infection source and confirmed count of every row."""
    return clean_cases(cases).select("province", "city", "infection_source", "confirmed")


def _totals(cleaned: DataFrame, keys: list[str], with_max: bool = False) -> DataFrame:
    measures = [F.sum("confirmed").alias("TotalConfirmed")]
    if with_max:
        measures.append(F.max("confirmed").alias("MaxFromOneConfirmedCase"))
    return cleaned.groupBy(*keys).agg(*measures)


def case_totals(cases: DataFrame) -> DataFrame:
    """Total and largest confirmed count per (province, city), total ascending."""
    cleaned = clean_cases(cases).select("province", "city", "confirmed")
    return _totals(cleaned, ["province", "city"], with_max=True).orderBy(
        F.col("TotalConfirmed").asc_nulls_first(), "province", "city"
    )


def top_case_locations(cases: DataFrame, k: int = 2) -> DataFrame:
    """(province, city) pairs holding the k highest totals, ties included."""
    totals = _totals(clean_cases(cases).select("province", "city", "confirmed"), ["province", "city"])
    return top_k_with_ties(totals, "TotalConfirmed", k, rank_col="case_rank")


def top_case_provinces(cases: DataFrame, k: int = 2) -> DataFrame:
    """Provinces holding the k highest totals over all their cities, ties included."""
    totals = _totals(clean_cases(cases).select("province", "confirmed"), ["province"])
    return top_k_with_ties(totals, "TotalConfirmed", k, rank_col="case_rank")


def case_rank_all(cases: DataFrame) -> DataFrame:
    """Dense rank of every (province, city) pair by total, over the whole table.

    Ranked with ``global_dense_rank``: distinct totals are ranked in parallel
    ranges, so no single task has to hold every pair.
    """
    totals = _totals(clean_cases(cases).select("province", "city", "confirmed"), ["province", "city"])
    return global_dense_rank(totals, "TotalConfirmed", "case_rank")


def province_hotspots(cases: DataFrame, province: str = DEFAULT_PROVINCE, threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    """Cities of one province whose total confirmed count exceeds the threshold.

    The province filter sits on a grouping key, so Spark applies it before
    the aggregation and pushes it into the scan.
    """
    cleaned = clean_cases(cases).select("province", "city", "confirmed")
    totals = _totals(cleaned, ["province", "city"])
    return totals.where((F.col("province") == F.lit(province)) & (F.col("TotalConfirmed") > threshold))


def cases_without_geo(cases: DataFrame) -> DataFrame:
    """Every row without the id and the two coordinate columns."""
    return clean_cases(cases).drop("case_id", "latitude", "longitude").select(*GEO_FREE_COLUMNS)


def province_case_rows(cases: DataFrame, province: str = DEFAULT_PROVINCE, threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    """Rows of one province whose own confirmed count exceeds the threshold."""
    rows = cases_without_geo(cases)
    return rows.where((F.col("province") == F.lit(province)) & (F.col("confirmed") > threshold))


def case_coordinates_typed(cases: DataFrame) -> DataFrame:
    """Coordinates as doubles; ``-``, empty or other text gives NULL."""
    return cases.select(
        "case_id",
        "province",
        "city",
        decimal_text("latitude", trim=False).alias("latitude"),
        decimal_text("longitude", trim=False).alias("longitude"),
    ).withColumn("has_coordinates", F.col("latitude").isNotNull() & F.col("longitude").isNotNull())


def case_source_summary(cases: DataFrame) -> DataFrame:
    """Per infection source: clusters, group outbreaks, provinces and confirmed counts.

    One row per ``infection_source`` as written (NULL is one group):
    ``clusters`` (rows), ``group_clusters`` (rows flagged as group outbreaks),
    ``provinces`` (distinct non-NULL provinces), ``total_confirmed`` (sum of
    typed counts, NULL if none) and ``max_confirmed``.
    """
    cleaned = clean_cases(cases)
    return cleaned.groupBy("infection_source").agg(
        F.count(F.lit(1)).alias("clusters"),
        F.count_if(F.col("group")).alias("group_clusters"),
        F.count_distinct("province").alias("provinces"),
        F.sum("confirmed").alias("total_confirmed"),
        F.max("confirmed").alias("max_confirmed"),
    )


# Enough for any degree with twenty decimal places.
_DEGREES = "decimal(24,20)"


def _exact_degrees(text: str) -> Column:
    """Degrees as an exact decimal, or NULL if the text isn't a plain decimal number.

    Digits beyond the nineteenth decimal place are replaced by a single 1 if
    any of them isn't zero, which keeps the value on its side of every cell
    border.
    """
    trimmed = strip_spaces(text)
    short = F.regexp_replace(F.regexp_replace(trimmed, r"([.][0-9]{19})0*[1-9][0-9]*$", "$11"), r"^([+-]?)0+(?=[0-9])", "$1")
    return F.when(trimmed.rlike(DECIMAL_NUMBER), short.try_cast(_DEGREES))


def case_map(cases: DataFrame, cell: str = "0.1") -> DataFrame:
    """Clusters, provinces and confirmed counts per square of a map grid.

    ``cell`` is the side of a square in degrees, as decimal text.  A square is
    named by its lower corner: the greatest multiples of ``cell`` not above
    latitude and longitude, computed in decimals, so that no case slips over a
    border by rounding.  Rows without usable coordinates are left out.
    """
    side = F.lit(cell).cast("decimal(9,6)")
    located = clean_cases(cases).select(
        "province", "confirmed", _exact_degrees("latitude").alias("lat"), _exact_degrees("longitude").alias("lon")
    )
    inside = located.where(F.col("lat").between(-90, 90) & F.col("lon").between(-180, 180))
    corner = lambda degrees: (F.col(degrees) - F.pmod(F.col(degrees), side)).cast("decimal(9,6)")
    return inside.groupBy(corner("lat").alias("cell_lat"), corner("lon").alias("cell_lon")).agg(
        F.count(F.lit(1)).alias("clusters"),
        F.count_distinct("province").alias("provinces"),
        F.sum("confirmed").alias("total_confirmed"),
    )


def case_source_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return case_source_summary(read_cases(spark, data_dir))


def clean_cases_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_cases(read_cases(spark, data_dir))


def case_small_view_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return case_small_view(read_cases(spark, data_dir))


def case_totals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return case_totals(read_cases(spark, data_dir))


def top_case_locations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_case_locations(read_cases(spark, data_dir))


def top_case_provinces_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_case_provinces(read_cases(spark, data_dir))


def case_rank_all_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return case_rank_all(read_cases(spark, data_dir))


def province_hotspots_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return province_hotspots(read_cases(spark, data_dir))


def province_case_rows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return province_case_rows(read_cases(spark, data_dir))


def cases_without_geo_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return cases_without_geo(read_cases(spark, data_dir))


def case_coordinates_typed_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return case_coordinates_typed(read_cases(spark, data_dir))


def case_map_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return case_map(read_cases(spark, data_dir))
