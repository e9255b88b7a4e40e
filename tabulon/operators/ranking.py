"""Rankings and top-k selections that keep ties.

``dense_rank`` filtered by ``<= k`` is planned by Spark as a
``WindowGroupLimit``: every map task keeps only its own top-k values per
partition key before the shuffle, so a global or heavily skewed ranking does
not pull all rows into one task (Spark applies this for k up to
``spark.sql.optimizer.windowGroupLimitThreshold``, 1000 by default).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabulon.sources.workdir import new_work_dir, written


def _cols(names: Sequence[str] | str | None) -> list[str]:
    if names is None:
        return []
    return [names] if isinstance(names, str) else list(names)


def dense_rank_desc(value: str, partition_by: Sequence[str] | str | None = None) -> Column:
    """Dense rank by ``value`` descending: 1 + number of distinct higher values.

    NULL values rank after every non-NULL value and tie with each other.
    """
    w = Window.partitionBy(*_cols(partition_by)).orderBy(F.col(value).desc_nulls_last())
    return F.dense_rank().over(w)


def top_k_with_ties(
    df: DataFrame,
    value: str,
    k: int,
    *,
    partition_by: Sequence[str] | str | None = None,
    rank_col: str = "rank",
) -> DataFrame:
    """Rows whose value is among the k highest distinct values, ties included.

    Adds ``rank_col`` (int, dense rank descending, NULLs last).  More than k
    rows come back when values tie.  Within Spark's group-limit threshold the
    filtered window runs as a per-task top-k; above it, a global ranking
    takes the k highest distinct values with an ordered limit instead, so
    no task ever holds the whole table.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    threshold = int(df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold", "1000"))
    if partition_by is None and k > threshold:
        return _top_k_distinct_values(df, value, k, rank_col)
    ranked = df.withColumn(rank_col, dense_rank_desc(value, partition_by).cast("int"))
    return ranked.where(F.col(rank_col) <= k)


def _top_k_distinct_values(df: DataFrame, value: str, k: int, rank_col: str) -> DataFrame:
    """Global top-k with ties for large k: rank the k highest distinct values only."""
    top = (
        df.select(F.col(value).alias("_top_value"))
        .where(F.col("_top_value").isNotNull())
        .distinct()
        .orderBy(F.col("_top_value").desc())
        .limit(k)
    )
    ranked = top.withColumn(rank_col, F.dense_rank().over(Window.orderBy(F.col("_top_value").desc())).cast("int"))
    hits = df.join(ranked, df[value] == ranked["_top_value"]).drop("_top_value")
    found = ranked.count()
    if found < k:
        nulls = df.where(F.col(value).isNull()).withColumn(rank_col, F.lit(found + 1).cast("int"))
        hits = hits.unionByName(nulls)
    return hits


def neighbour_rankings(
    df: DataFrame,
    partition_by: str,
    entity: str,
    value: str,
    *,
    prev_col: str,
    next_col: str,
    gap_col: str = "rev_gap_to_leader",
) -> DataFrame:
    """Rank entities by ``value`` within each partition, with their neighbours.

    Adds ``row_number`` (ties broken by the entity, so it is repeatable),
    ``rank`` and ``dense_rank`` (ties share a rank), the values of the row
    before and after by ``row_number``, and the gap to the partition's
    highest value.  NULL values sort last.  Both window specs share the
    partitioning, so there is one shuffle; the tie-broken order is a
    refinement of the plain one, so Spark sorts once.  A partition is ranked in
    one task; ``ranged_neighbour_rankings`` splits it.
    """
    order = F.col(value).desc_nulls_last()
    plain = Window.partitionBy(partition_by).orderBy(order)
    tie_broken = Window.partitionBy(partition_by).orderBy(order, F.col(entity).asc_nulls_last())
    whole = Window.partitionBy(partition_by)
    return df.withColumns(
        {
            "row_number": F.row_number().over(tie_broken),
            "rank": F.rank().over(plain),
            "dense_rank": F.dense_rank().over(plain),
            prev_col: F.lag(value, 1).over(tie_broken),
            next_col: F.lead(value, 1).over(tie_broken),
            gap_col: F.col(value) - F.max(value).over(whole),
        }
    )


def ranged_neighbour_rankings(
    df: DataFrame,
    partition_by: str,
    entity: str,
    value: str,
    *,
    prev_col: str,
    next_col: str,
    gap_col: str = "rev_gap_to_leader",
) -> DataFrame:
    """``neighbour_rankings`` for partitions too large for one task.

    Rows are dealt in ranges of partition, value and entity and ranked within
    their range.  What a range needs to know of those before and after it (rows,
    distinct values, the values at its borders, and where a tie that reaches
    into it began) comes from a table with one row per range and partition.
    """
    by_value, by_entity = F.col(value).desc_nulls_last(), F.col(entity).asc_nulls_last()
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Ranges are sampled anew whenever they are computed, so they are written once and read from there.
    dealt = df.repartitionByRange(parts, F.col(partition_by), by_value, by_entity)
    dealt = written(dealt.withColumn("_range", F.spark_partition_id()), "ranked-ranges")
    own = Window.partitionBy(partition_by, "_range")
    local = dealt.withColumns(
        {
            "_row": F.row_number().over(own.orderBy(by_value, by_entity)),
            "_rank": F.rank().over(own.orderBy(by_value)),
            "_dense": F.dense_rank().over(own.orderBy(by_value)),
            "_prev": F.lag(value, 1).over(own.orderBy(by_value, by_entity)),
            "_next": F.lead(value, 1).over(own.orderBy(by_value, by_entity)),
        }
    )

    ranges = local.groupBy(partition_by, "_range").agg(
        F.max("_row").alias("_rows"),
        F.max("_dense").alias("_values"),
        F.max("_rank").alias("_last_rank"),
        F.min_by(value, "_row").alias("_first"),
        F.max_by(value, "_row").alias("_last"),
        F.max(value).alias("_top"),
    )
    in_order = Window.partitionBy(partition_by).orderBy("_range")
    earlier = in_order.rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranges.withColumns(
        {
            "_before": F.coalesce(F.sum("_rows").over(earlier), F.lit(0)),
            "_last_before": F.lag("_last", 1).over(in_order),
            "_first_after": F.lead("_first", 1).over(in_order),
            "_top": F.max("_top").over(Window.partitionBy(partition_by)),
            "_tied": (F.row_number().over(in_order) > 1) & F.lag("_last", 1).over(in_order).eqNullSafe(F.col("_first")),
        }
    )
    # A tie that fills its range and came from the one before began further back.
    began = F.when(~F.col("_tied") | (F.col("_values") > 1), F.col("_before") + F.col("_last_rank"))
    ranges = ranges.withColumns(
        {
            "_tie_began": F.last(began, ignorenulls=True).over(earlier),
            "_values_before": F.coalesce(F.sum(F.col("_values") - F.col("_tied").cast("int")).over(earlier), F.lit(0)),
        }
    )

    facts = ranges.select(F.col(partition_by).alias("_part"), F.col("_range").alias("_of"), *[c for c in ranges.columns if c not in (partition_by, "_range")])
    joined = local.join(facts, local[partition_by].eqNullSafe(facts["_part"]) & (F.col("_range") == F.col("_of")))
    continues = F.col("_tied") & (F.col("_dense") == 1)
    return joined.select(
        *df.columns,
        (F.col("_before") + F.col("_row")).alias("row_number"),
        F.when(continues, F.col("_tie_began")).otherwise(F.col("_before") + F.col("_rank")).alias("rank"),
        (F.col("_values_before") + F.col("_dense") - F.col("_tied").cast("int")).alias("dense_rank"),
        F.when(F.col("_row") == 1, F.col("_last_before")).otherwise(F.col("_prev")).alias(prev_col),
        F.when(F.col("_row") == F.col("_rows"), F.col("_first_after")).otherwise(F.col("_next")).alias(next_col),
        (F.col(value) - F.col("_top")).alias(gap_col),
    )


def global_dense_rank(
    df: DataFrame, value: str, rank_col: str = "rank", *, partitions: int | None = None
) -> DataFrame:
    """Dense rank by ``value`` descending over the whole table, without one big task.

    The distinct values are range-partitioned in descending order and ranked
    locally within each partition; each partition's offset is the number of
    distinct values in the partitions before it.  The offsets table has one
    row per partition, so broadcasting it is bounded by ``partitions``.  The
    ranks are then joined back to the rows by value (adaptive execution
    splits a value shared by very many rows).  NULL values rank after all
    others, as ``dense_rank`` with NULLs last would.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    values = df.select(F.col(value).alias("_value")).where(F.col("_value").isNotNull()).distinct()
    # Ranges are sampled anew whenever they are computed, so they are written once and read from there.
    folder = new_work_dir(spark, "ranked-ranges")
    values.repartitionByRange(n, F.col("_value").desc()).withColumn("_part", F.spark_partition_id()).write.parquet(folder)
    ranged = spark.read.parquet(folder)
    local = ranged.withColumn(
        "_local", F.row_number().over(Window.partitionBy("_part").orderBy(F.col("_value").desc()))
    )
    counts = local.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    ranks = local.join(F.broadcast(offsets), "_part").select(
        F.col("_value"), (F.col("_offset") + F.col("_local")).cast("int").alias(rank_col)
    )
    distinct_values = counts.agg(F.sum("_n")).first()[0] or 0
    joined = df.join(ranks, df[value] == ranks["_value"], "left").drop("_value")
    return joined.withColumn(
        rank_col, F.when(F.col(value).isNull(), F.lit(distinct_values + 1)).otherwise(F.col(rank_col)).cast("int")
    )
