"""Exact top-k search by inner product with a table of pivot distances.

Every vector carries its distances to a few pivots.  By the triangle
inequality they bound its distance to a query from below, and so, with both
norms, their inner product from above.  A query evaluates candidates in the
order of these bounds and stops at the first that can't reach its k-th score.

Vectors and queries are cut into blocks, and each pair of blocks is one task's
work; only the k best of each pair travel on.

Components are scaled and rounded down to whole numbers, so scores are exact.
Defined results: vectors that are null, or hold a null or non-finite component,
take no part; shorter vectors count as padded with zeros; of rows sharing an id
the greatest vector counts; ties go to the smaller id; an empty table gives an
empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabulon.sources.tables import read_table
from tabulon.sources.workdir import new_work_dir

SCALE = 1024
PIVOTS = 16
BLOCK_ROWS = 8192
#: Candidates evaluated before the stopping rule is first looked at.
FIRST_STEP = 256
LONGEST = 2**63 - 1


def whole_vectors(vectors: DataFrame, id_col: str, vector_col: str, scale: int) -> DataFrame:
    """Rows (vec_id, v) of valid vectors, ``v`` as whole numbers of equal length."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
    v = F.col(vector_col).cast("array<double>")
    valid = vectors.select(F.col(id_col).alias("vec_id"), v.alias("v")).filter(F.col("v").isNotNull() & F.forall("v", finite))
    whole = valid.groupBy("vec_id").agg(F.max("v").alias("v")).select("vec_id", F.transform("v", lambda x: F.floor(x * scale)).alias("v"))
    width = valid.agg(F.coalesce(F.max(F.size("v")), F.lit(0))).first()[0]
    return whole.withColumn("v", F.concat("v", F.array_repeat(F.lit(0).cast("long"), width - F.size("v"))))


def matrix(column: pa.Array | pa.ChunkedArray, kind: type) -> np.ndarray:
    """A list column as a matrix with one row per list."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).astype(kind, copy=False).reshape(len(column), -1)


def with_pivot_distances(whole: DataFrame, pivots: np.ndarray) -> DataFrame:
    """Adds ``far``: each vector's distances to the pivots."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            v = matrix(batch["v"], float)
            far = np.empty((len(v), len(pivots)))
            for i, pivot in enumerate(pivots):
                far[:, i] = np.sqrt(((v - pivot) ** 2).sum(axis=1))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(list(far), pa.list_(pa.float64()))], ["vec_id", "v", "far"])

    return whole.mapInArrow(measure, "vec_id long, v array<long>, far array<double>")


def exact_scores(v: np.ndarray, q: np.ndarray) -> np.ndarray:
    """Inner products in whole numbers; those beyond 64 bits become the nearest 64-bit number."""
    if np.abs(v).max(initial=0).astype(float) * np.abs(q).max(initial=0).astype(float) * len(q) < LONGEST / 2:
        return v @ q
    return np.clip(v.astype(object) @ q.astype(object), -LONGEST, LONGEST).astype(np.int64)


def best_of_block(ids: np.ndarray, v: np.ndarray, far: np.ndarray, query: tuple, norms: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and scores of the ``k`` best candidates for one query, ties to the smaller id."""
    own, q, q_far = query
    nearest = np.abs(far - q_far).max(axis=1)
    norm = float((q.astype(float) ** 2).sum())
    bound = (norms + norm - nearest**2) / 2
    bound += 1 + 1e-9 * (norms + norm)  # more than rounding can take away
    bound[ids == own] = -np.inf
    order = np.argsort(-bound)
    top = np.empty((2, 0), np.int64)
    at, step = 0, FIRST_STEP
    while at < len(order) and bound[order[at]] > -np.inf and (top.shape[1] < k or bound[order[at]] >= top[1, -1]):
        some = order[at : at + step]
        some = some[bound[some] > -np.inf]
        top = np.concatenate([top, [ids[some], exact_scores(v[some], q)]], axis=1)
        top = top[:, np.lexsort((top[0], -top[1]))[:k]]
        at, step = at + step, step * 2
    return top[0], top[1]


def top_k(vectors: DataFrame, is_query: Column, k: int = 10, *, id_col: str = "vec_id", vector_col: str = "embedding", scale: int = SCALE) -> DataFrame:
    """The ``k`` best vectors for each row where ``is_query`` (on ``vec_id``) holds: query_id, rank, vec_id, score."""
    spark = vectors.sparkSession
    whole = whole_vectors(vectors, id_col, vector_col, scale)
    folder = new_work_dir(spark, "whole-vectors")
    whole.write.parquet(folder)
    whole = spark.read.parquet(folder)

    chosen = whole.orderBy(F.xxhash64("vec_id"), "vec_id").limit(PIVOTS).collect()
    pivots = np.array([r.v for r in chosen], float)
    table = with_pivot_distances(whole, pivots)
    rows, queries = whole.agg(F.count("*"), F.count_if(is_query)).first()
    blocks, query_blocks = rows // BLOCK_ROWS + 1, queries // BLOCK_ROWS + 1

    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    block = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    left = table.withColumn("block", block(blocks)).withColumn("query_block", every(query_blocks))
    right = table.filter(is_query).withColumn("query_block", block(query_blocks)).withColumn("block", every(blocks))

    def search(candidates: pa.Table, asked: pa.Table) -> pa.Table:
        out = []
        if len(candidates) and len(asked):
            ids, v, far = np.asarray(candidates["vec_id"]), matrix(candidates["v"], np.int64), matrix(candidates["far"], float)
            norms = (v.astype(float) ** 2).sum(axis=1)
            for query in zip(np.asarray(asked["vec_id"]), matrix(asked["v"], np.int64), matrix(asked["far"], float)):
                found, scores = best_of_block(ids, v, far, query, norms, k)
                out.append((np.full(len(found), query[0]), found, scores))
        columns = [np.concatenate(c) for c in zip(*out)] if out else [np.empty(0, np.int64)] * 3
        return pa.table(dict(zip(("query_id", "vec_id", "score"), columns)))

    found = (
        left.groupBy("block", "query_block")
        .cogroup(right.groupBy("block", "query_block"))
        .applyInArrow(search, "query_id long, vec_id long, score long")
    )
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 10 vectors with the highest inner product for every hundredth vector."""
    return top_k(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 100 == 0)
