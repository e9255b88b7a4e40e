"""Packing tokenised documents into training sequences by length patterns.

Only how many pieces have which length matters for a good packing, and that
histogram has at most ``capacity`` entries however large the corpus is.  The
packing is planned on it: patterns of a few lengths that fill a sequence get
repeat counts by non-negative least squares, the counts are rounded down, and
what they leave over is packed best fit first.  The plan, a few thousand rows,
is then joined to the pieces by their length and rank.

A document is its token ids followed by ``end_id``.  One longer than
``capacity`` becomes pieces of ``capacity`` tokens, the first one shorter if
it doesn't divide.  Defined results: a null or empty text is a piece of one
token; repeated rows are packed as often as they occur; an empty table gives
no sequence.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabulon.llm.encoders import load_encoder, tokenizer_path
from tabulon.llm.token_counts import chunks
from tabulon.sources.tables import read_table
from tabulon.sources.workdir import new_work_dir

CAPACITY = 1024
END_ID = 2
#: Pieces of one length are ranked in groups of about this many.
GROUP_ROWS = 2000


def cut_pieces(docs: DataFrame, path: str, capacity: int = CAPACITY, end_id: int = END_ID) -> DataFrame:
    """Rows (doc_id, text) cut into pieces: doc_id, piece, start, length, ids_crc32."""
    fields = ["piece", "start", "length", "ids_crc32"]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = load_encoder(path)
        for batch in batches:
            rows, own = [], []
            at = 0
            for part in chunks(batch["text"]):
                for ids in encoder(part):
                    data = np.array([*ids, end_id], "<u4")
                    first = len(data) % capacity or capacity
                    cuts = [0, *range(first, len(data) + 1, capacity)]
                    rows += [(k, a, b - a, crc32(data[a:b])) for k, (a, b) in enumerate(zip(cuts, cuts[1:]))]
                    own += [at] * (len(cuts) - 1)
                    at += 1
            columns = np.array(rows, np.int64).reshape(-1, len(fields)).T
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].take(pa.array(own, pa.int64())), *map(pa.array, columns)], ["doc_id", *fields]
            )

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(cut, f"doc_id {id_type}, " + ", ".join(f"{f} long" for f in fields))


def nonnegative_least_squares(a: np.ndarray, target: np.ndarray, steps: int = 60) -> np.ndarray:
    """``x >= 0`` minimising ``|a @ x - target|``, by block pivoting on the normal equations."""
    gram, right = a.T @ a + 1e-6 * np.eye(a.shape[1]), a.T @ target
    free = np.zeros(a.shape[1], bool)
    fewest, patience = a.shape[1] + 1, 3
    x = np.zeros(a.shape[1])
    for _ in range(steps):
        x = np.zeros(a.shape[1])
        if free.any():
            x[free] = np.linalg.solve(gram[np.ix_(free, free)], right[free])
        wrong = np.flatnonzero(np.where(free, x < -1e-9, gram @ x - right < -1e-6))
        if not len(wrong):
            break
        if len(wrong) < fewest:
            fewest, patience = len(wrong), 3
        elif patience:
            patience -= 1
        else:
            wrong = wrong[-1:]
        free[wrong] ^= True
    return np.maximum(x, 0)


def length_patterns(lengths: set[int], capacity: int, most: int) -> list[tuple[int, ...]]:
    """Patterns of up to ``most`` (2 or 3) ``lengths`` that add up to ``capacity``: each length with near-equal others."""
    found = {(capacity,)} | {tuple(sorted((a, capacity - a))) for a in range(1, capacity)}
    if most > 2:
        found |= {tuple(sorted((a, (capacity - a) // 2, (capacity - a + 1) // 2))) for a in range(1, capacity - 1)}
    return sorted(p for p in found if lengths.issuperset(p))


def plan_packing(histogram: dict[int, int], capacity: int = CAPACITY) -> list[tuple[tuple[int, ...], int]]:
    """Sequences as (lengths of their pieces, how many such sequences), using every piece exactly once.

    Patterns of two suit corpora of long pieces, patterns of three those of
    short ones; the plan with fewer sequences wins.
    """
    plans = [_plan(histogram, capacity, most) for most in (2, 3)]
    return min(plans, key=lambda plan: sum(n for _, n in plan))


def _plan(histogram: dict[int, int], capacity: int, most: int) -> list[tuple[tuple[int, ...], int]]:
    left = Counter(histogram)
    plan: list[tuple[tuple[int, ...], int]] = []
    if patterns := length_patterns(set(histogram), capacity, most):
        uses = np.zeros((capacity + 1, len(patterns)))
        for j, p in enumerate(patterns):
            for length in p:
                uses[length, j] += 1
        wanted = nonnegative_least_squares(uses, np.array([left[i] for i in range(capacity + 1)], float))
        for j in np.argsort(-wanted):
            need = Counter(patterns[j])
            n = min(int(wanted[j] + 1e-6), *(left[length] // k for length, k in need.items()))
            if n > 0:
                plan.append((patterns[j], n))
                left.subtract({length: k * n for length, k in need.items()})

    # Best fit on whole classes of equal sequences: longest pieces first, each into the tightest room.
    open_: dict[int, Counter] = defaultdict(Counter)
    open_[capacity][()] = sum(left.values())
    for length in sorted(+left, reverse=True):
        n = left[length]
        for room in sorted(r for r in open_ if r >= length):
            fit = room // length
            for held in list(open_[room]):
                for k, m in ((fit, n // fit), (n % fit, 1)):
                    m = min(m, open_[room][held])
                    if k and m and k * m <= n:
                        open_[room][held] -= m
                        open_[room - k * length][(*held, *[length] * k)] += m
                        n -= k * m
            if not n:
                break
    return plan + [(held, m) for by_held in open_.values() for held, m in by_held.items() if held and m]


def plan_slots(plan: list[tuple[tuple[int, ...], int]]) -> list[tuple[int, int, int, int, int]]:
    """The plan by length: (length, first rank, last rank, sequence of the first rank, offset)."""
    used: Counter = Counter()
    slots, sequence = [], 0
    for pattern, n in plan:
        offset = 0
        for length in pattern:
            slots.append((length, used[length], used[length] + n - 1, sequence, offset))
            used[length] += n
            offset += length
        sequence += n
    return slots


def pack(docs: DataFrame, path: str, *, capacity: int = CAPACITY, end_id: int = END_ID, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every piece with its place: doc_id, piece, start, length, ids_crc32, sequence_id, offset."""
    spark = docs.sparkSession
    folder = new_work_dir(spark, "token-pieces")
    cut_pieces(docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")), path, capacity, end_id).write.parquet(folder)
    pieces = spark.read.parquet(folder)

    histogram = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    slots = spark.createDataFrame(
        plan_slots(plan_packing(histogram, capacity)), "length long, first long, last long, first_sequence long, offset long"
    )

    # Ranks within a length: groups of bounded size are ranked apart and start where the groups before them end.
    groups = sum(histogram.values()) // GROUP_ROWS + 1
    pieces = pieces.withColumn("group", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups)))
    before = Window.partitionBy("length").orderBy("group").rowsBetween(Window.unboundedPreceding, -1)
    starts = pieces.groupBy("length", "group").count().select(
        "length", "group", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start_rank")
    )
    within = Window.partitionBy("length", "group").orderBy("doc_id", "piece", "start", "ids_crc32")
    ranked = pieces.withColumn("place", F.row_number().over(within) - 1).join(starts, ["length", "group"])
    rank = F.col("start_rank") + F.col("place")
    return (
        ranked.withColumn("rank", rank)
        .join(F.broadcast(slots), "length")
        .filter(F.col("rank").between(F.col("first"), F.col("last")))
        .select(
            "doc_id",
            F.col("piece").cast("int").alias("piece"),
            "start",
            "length",
            "ids_crc32",
            (F.col("first_sequence") + F.col("rank") - F.col("first")).alias("sequence_id"),
            "offset",
        )
    )


def packing_job(spark: SparkSession, data_dir: str, *, path: str | None = None) -> DataFrame:
    """All documents packed into sequences of at most 1024 tokens."""
    return pack(read_table(spark, data_dir, "documents"), path or tokenizer_path())
