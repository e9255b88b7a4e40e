"""Drawing the documents that look most like a target text collection.

Every text becomes counts of hashed n-grams.  How much likelier an n-gram's
bucket is among the target texts than among all documents is its gain, and a
document's weight is the sum of its n-grams' gains.  Weights with Gumbel noise,
the highest taken, are a draw without replacement in proportion to the
likelihood ratio.

N-grams are interned batch by batch in an open-addressed table: a 64-bit hash
finds the slot and the bytes are compared, so that each distinct n-gram is
assigned its bucket once and its occurrences only carry slot numbers.

Defined results: a null or empty text has no n-grams and weight 0; texts are
read whole; repeated rows are documents of their own with equal scores; a
document without a doc_id draws its noise as one with an empty number would;
an empty table gives an empty result.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulon.operators.numbering import numbered_rows
from tabulon.sources.tables import read_table
from tabulon.sources.workdir import written

BUCKETS = 10_000
LONGEST = 1
MIN_WORDS = 20
PERCENT = 10
SEED = 2024
#: N-grams interned at once, but for a longer text.
AT_ONCE = 200_000

#: Lowers A-Z and turns every other ASCII character but digits and letters into a space.
LETTERS = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256)).lower()


def ngrams(text: str | None, longest: int) -> tuple[int, list[bytes]]:
    """Number of words of ``text``, and all runs of up to ``longest`` of them."""
    words = (text or "").encode().translate(LETTERS).split()
    found = list(words)
    for n in range(2, longest + 1):
        found += map(b" ".join, zip(*(words[i:] for i in range(n))))
    return len(words), found


class NgramTable:
    """The distinct n-grams among ``found``, in an open-addressed table with twice as many slots or more.

    ``slots`` holds the slot of each occurrence; ``bucket`` and ``count`` have an entry per slot.
    """

    def __init__(self, found: list[bytes], buckets: int):
        names = np.array(found, object)
        keys = np.fromiter(map(xxhash.xxh64_intdigest, found), np.uint64, len(found))
        last = np.uint64((1 << max(2 * len(found), 1).bit_length()) - 1)
        owner = np.full(int(last) + 1, -1)
        self.slots = (keys & last).astype(np.int64)
        left = np.arange(len(found))
        while len(left):
            at = self.slots[left]
            free = owner[at] < 0
            owner[at[free]] = left[free]
            holder = owner[at]
            same = keys[holder] == keys[left]
            same[same] = names[holder[same]] == names[left[same]]
            left = left[~same]
            self.slots[left] = (self.slots[left] + 1) & int(last)
        used = np.flatnonzero(owner >= 0)
        self.bucket = np.zeros(len(owner), np.int64)
        self.bucket[used] = [zlib.crc32(name) % buckets for name in names[owner[used]]]
        self.count = np.bincount(self.slots, minlength=len(owner))


def _interned(batch: pa.RecordBatch, longest: int, buckets: int) -> Iterator[tuple[int, list[int], list[int], NgramTable]]:
    """The batch in pieces: first row, words and n-grams of each text, and their table."""
    start, words, sizes, found = 0, [], [], []
    for i, text in enumerate(batch["text"]):
        n, own = ngrams(text.as_py(), longest)
        words.append(n)
        sizes.append(len(own))
        found += own
        if len(found) >= AT_ONCE or i == len(batch) - 1:
            yield start, words, sizes, NgramTable(found, buckets)
            start, words, sizes, found = i + 1, [], [], []


def bucket_counts(texts: DataFrame, longest: int = LONGEST, buckets: int = BUCKETS) -> DataFrame:
    """How often n-grams of each bucket occur in ``texts`` (text): bucket, n."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for *_, table in _interned(batch, longest, buckets):
                np.add.at(total, table.bucket, table.count)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["bucket", "n"])

    return texts.mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))


def bucket_gains(source: DataFrame, target: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """A thousand times the logarithm of each bucket's likelihood ratio, from ``bucket_counts`` of both sides.

    One row per bucket comes to the driver, however large the tables are.
    """
    counts = np.zeros((2, buckets), np.int64)
    for side, df in enumerate((source, target)):
        for row in df.collect():
            counts[side, row["bucket"]] = row["n"]
    (s, t), (all_s, all_t) = counts.tolist(), counts.sum(axis=1).tolist()
    ratio = [(b + 1) * (all_s + buckets) / ((a + 1) * (all_t + buckets)) for a, b in zip(s, t)]
    return np.array([math.floor(1000 * math.log(r)) for r in ratio])


def document_weights(docs: DataFrame, gains: np.ndarray, longest: int = LONGEST) -> DataFrame:
    """Rows (doc_id, text) as doc_id, n_words, n_features and weight."""

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, words, sizes, table in _interned(batch, longest, len(gains)):
                so_far = np.concatenate([[0], np.cumsum(gains[table.bucket][table.slots])])
                ends = np.cumsum(sizes)
                weights = so_far[ends] - so_far[ends - sizes]
                ids = batch["doc_id"].slice(start, len(sizes))
                columns = [ids, *(pa.array(c, pa.int64()) for c in (words, sizes, weights))]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "n_features", "weight"])

    return docs.mapInArrow(weigh, "doc_id long, n_words long, n_features long, weight long")


def resample(
    docs: DataFrame,
    target: DataFrame,
    *,
    percent: int = PERCENT,
    min_words: int = MIN_WORDS,
    longest: int = LONGEST,
    buckets: int = BUCKETS,
    seed: int = SEED,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Draws ``percent`` of the documents with ``min_words`` words or more, by likeness to ``target`` (a text column alike).

    Returns every document's doc_id, n_features, weight, score and rank among
    those drawn (from 1, null if not drawn).  Ranks come from ranges, so no task
    sorts all documents.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    counts = bucket_counts(texts.select("text"), longest, buckets)
    gains = bucket_gains(counts, bucket_counts(target.select(F.col(text_col).alias("text")), longest, buckets), buckets)
    drawn_from = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    h = F.conv(F.substring(F.sha2(drawn_from, 256), 1, 8), 16, 10).cast("double")
    noise = F.floor(-1000 * F.ln(-F.ln((h + 0.5) / 4294967296)))
    weighed = document_weights(texts, gains, longest).withColumn("score", F.col("weight") + noise)
    scored = written(weighed.withColumn("eligible", F.col("n_words") >= min_words), "scores")

    draws = scored.filter("eligible").count() * percent // 100
    order = (F.col("eligible").desc(), F.col("score").desc(), F.col("doc_id").asc_nulls_last())
    rank = F.when(F.col("eligible") & (F.col("position") < draws), F.col("position") + 1)
    return numbered_rows(scored, *order).select("doc_id", "n_features", "weight", "score", rank.alias("rank"))


def importance_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """A tenth of the documents, drawn by likeness to the benchmark texts."""
    return resample(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
