"""Near-duplicate documents by one-permutation MinHash.

1. Each text becomes its set of word shingles, hashed to 64 bits, and one
   permutation gives all minima: the hash range is cut into bins, each bin
   keeps its smallest hash, and an empty bin borrows from the first filled
   one in an order of its own.  Runs of bins make the bands.
2. Texts with equal sets are one class and go on as one row.
3. Classes meeting in a band's bucket are compared on the full sets: all pairs
   of a short bucket; in a long one each member with the one that meets most
   others, as the original of edited copies does.
4. Confirmed links are closed transitively.  Where members of a long bucket are
   still apart, every pair across its groups is compared too, in blocks.

So every pair that shares a bucket is either compared or connected already.
At the default bands a pair at the threshold shares a bucket with probability
0.999997, a closer one with a higher one still.

Defined results: a text without words has an empty set and is linked with
nothing; one with fewer words than a shingle is a single shingle; repeated
rows are copies; texts are read whole; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabulon.sources.tables import read_table
from tabulon.sources.workdir import new_work_dir

BANDS, ROWS = 32, 5
BINS = BANDS * ROWS
SHINGLE_WORDS = 5
PERCENT = 80
#: All pairs of a bucket of up to so many members are compared at once.
SHORT = 8
#: Members that are still apart in longer ones are compared in blocks of about so many.
BLOCK = 100
ODD = 0x9E3779B97F4A7C15


def mix(x: np.ndarray) -> np.ndarray:
    """Scrambles 64-bit numbers so that every input bit reaches every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


#: For each bin the order in which it looks for a filled one.
BORROW = np.argsort(np.argsort(mix(np.arange(BINS * BINS, dtype=np.uint64)).reshape(BINS, BINS), axis=1), axis=1)


class Shingler:
    """Turns texts into sorted arrays of distinct shingle hashes, remembering word hashes."""

    def __init__(self, words: int):
        self.words, self.known = words, {}

    def __call__(self, text: str | None) -> np.ndarray:
        found = (text or "").encode().lower().split()  # bytes: only A-Z is lowered, only ASCII white space splits
        if len(self.known) > 1_000_000:
            self.known.clear()
        known = self.known
        for w in set(found).difference(known):
            known[w] = xxhash.xxh64_intdigest(w)
        h = np.fromiter(map(known.__getitem__, found), np.uint64, len(found))
        n = min(self.words, len(h))
        if not n:
            return h
        out = np.zeros(len(h) - n + 1, np.uint64)
        for i in range(n):
            out = mix(out * np.uint64(ODD) + h[i : len(h) - n + 1 + i])
        return np.unique(out)


def band_keys(shingles: np.ndarray) -> np.ndarray:
    """A key per band from the densified minima of a non-empty set."""
    bins = ((shingles >> np.uint64(32)) * np.uint64(BINS) >> np.uint64(32)).astype(np.int64)
    first = np.flatnonzero(np.diff(bins, prepend=-1))
    filled = bins[first]
    minima = np.empty(BINS, np.uint64)
    minima[filled] = shingles[first]
    if len(filled) < BINS:
        empty = np.setdiff1d(np.arange(BINS), filled, assume_unique=True)
        minima[empty] = minima[filled[BORROW[np.ix_(empty, filled)].argmin(axis=1)]]
    keys = np.arange(BANDS, dtype=np.uint64)
    for column in minima.reshape(BANDS, ROWS).T:
        keys = mix(keys * np.uint64(ODD) + column)
    return keys.view(np.int64)


def sketches(docs: DataFrame, words: int) -> DataFrame:
    """Rows (doc_id, text) as doc_id, n_shingles, class (digest of the set, null if empty) and bands."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingle = Shingler(words)
        for batch in batches:
            sizes, classes, bands = [], [], []
            for text in batch["text"]:
                s = shingle(text.as_py())
                sizes.append(len(s))
                classes.append(xxhash.xxh3_128_digest(s) if len(s) else None)
                bands.append(band_keys(s) if len(s) else None)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(classes, pa.binary()), pa.array(bands, pa.list_(pa.int64()))],
                ["doc_id", "n_shingles", "class", "bands"],
            )

    return docs.mapInArrow(sketch, "doc_id long, n_shingles long, class binary, bands array<long>")


def shingle_sets(docs: DataFrame, words: int) -> DataFrame:
    """Rows (doc_id, text) as doc_id and the full set of shingle hashes."""

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingle = Shingler(words)
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.slice(at, 500)
                found = [shingle(t.as_py()).view(np.int64) for t in part["text"]]
                yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(found, pa.list_(pa.int64()))], ["doc_id", "set"])

    return docs.mapInArrow(sets, "doc_id long, set array<long>")


def _kept(df: DataFrame, label: str) -> DataFrame:
    """``df`` written to the shared work folder and read again, which also ends its lineage."""
    folder = new_work_dir(df.sparkSession, label)
    df.write.parquet(folder)
    return df.sparkSession.read.parquet(folder)


def merged_stars(links: DataFrame) -> DataFrame:
    """Links (a, b) that connect the same documents as ``links`` (a, b, member), with far fewer distinct rows.

    A member stays linked with the smallest of its centres only; that centre takes
    over the links to the others, where those of many members coincide.  A member
    has less than ``SHORT`` centres per band.
    """
    centre = F.when(F.col("member") == F.col("a"), F.col("b")).otherwise(F.col("a"))
    rows = links.select("member", centre.alias("centre"))
    rows = rows.withColumn("first", F.min("centre").over(Window.partitionBy("member")))
    end = F.when(F.col("centre") == F.col("first"), F.col("member")).otherwise(F.col("centre"))
    return rows.select(F.least("first", end).alias("a"), F.greatest("first", end).alias("b"))


def with_centres(long: DataFrame) -> DataFrame:
    """``long`` buckets (bucket, n, doc_id) with each one's centre, the member that meets most others."""
    met = long.groupBy("doc_id").agg(F.sum("n").alias("met"))
    centres = long.join(met, "doc_id").groupBy("bucket").agg(F.max(F.struct("met", "doc_id"))["doc_id"].alias("centre"))
    return long.join(centres, "bucket")


def first_pairs(short: DataFrame, long: DataFrame) -> DataFrame:
    """Distinct pairs (a, b, member): all of the ``short`` buckets, one star for each ``long`` one (with its centre)."""
    others = short.select("bucket", F.col("doc_id").alias("b"))
    whole = short.select("bucket", F.col("doc_id").alias("a")).join(others, "bucket").filter("a < b").select("a", "b", F.col("b").alias("member"))
    spokes = long.filter("doc_id != centre")
    stars = spokes.select(F.least("doc_id", "centre").alias("a"), F.greatest("doc_id", "centre").alias("b"), F.col("doc_id").alias("member"))
    return whole.union(stars).groupBy("a", "b").agg(F.min("member").alias("member"))


def confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those of ``pairs`` (a, b, member) whose ``sets`` are alike enough."""
    own = sets.select(F.col("doc_id").alias("a"), F.col("set").alias("own"))
    other = sets.select(F.col("doc_id").alias("b"), F.col("set").alias("other"))
    common = F.size(F.array_intersect("own", "other"))
    alike = 100 * common >= percent * (F.size("own") + F.size("other") - common)
    return pairs.join(own, "a").join(other, "b").filter(alike).select("a", "b", "member")


def block_linker(percent: int):
    """Compares all rows of one side with all of the other and links each to the smallest document it reaches."""

    def link(table: pa.Table) -> pa.Table:
        ids, left = table["doc_id"].to_numpy(), table["left"].to_numpy()
        sets = table["set"].combine_chunks()
        sizes = sets.value_lengths().to_numpy().astype(np.int64)
        _, code, times = np.unique(sets.flatten().to_numpy(), return_inverse=True, return_counts=True)
        shared = times[code] > 1
        owner, code = np.repeat(np.arange(len(ids)), sizes)[shared], (np.cumsum(times > 1) - 1)[code[shared]]
        order = np.argsort(code, kind="stable")
        owner, code = owner[order], code[order]
        rows, columns = np.flatnonzero(left), np.flatnonzero(~left)
        common = np.zeros((len(rows), len(columns)))
        width = 4096
        for start in range(0, int(code[-1]) + 1 if len(code) else 0, width):
            part = slice(*np.searchsorted(code, (start, start + width)))
            holds = np.zeros((len(ids), width), np.float32)
            holds[owner[part], code[part] - start] = 1
            common += holds[rows] @ holds[columns].T
        alike = 100 * common >= percent * (sizes[rows][:, None] + sizes[columns] - common)
        root, was, none = ids.copy(), None, np.iinfo(np.int64).max
        while was is None or (root != was).any():
            was = root.copy()
            root[rows] = np.minimum(root[rows], np.where(alike, root[columns], none).min(axis=1, initial=none))
            root[columns] = np.minimum(root[columns], np.where(alike, root[rows][:, None], none).min(axis=0, initial=none))
        linked = root != ids
        return pa.table({"a": root[linked], "b": ids[linked]})

    return link


def links_across(buckets: DataFrame, roots: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) from all pairs of a bucket that ``roots`` (doc_id, root) doesn't connect yet.

    Copies of one text meet in many bands.  Buckets with the same centre are
    therefore taken as one, so that a pair is compared once and not in each of
    them.  The members outside a bucket's largest group are compared with all
    members.
    """
    buckets = buckets.select(F.col("centre").alias("bucket"), "doc_id").distinct()
    placed = buckets.join(roots, "doc_id", "left").select("bucket", "doc_id", F.coalesce("root", "doc_id").alias("root"))
    groups = placed.groupBy("bucket", "root").agg(F.count("*").alias("n"))
    largest = groups.groupBy("bucket").agg(F.max(F.struct("n", "root")).alias("top"), F.sum("n").alias("n")).filter("n > top.n")
    blocks = lambda n: F.ceil(n / BLOCK).cast("int")
    apart = largest.select("bucket", F.col("top.root").alias("top"), blocks(F.col("n") - F.col("top.n")).alias("down"), blocks(F.col("n")).alias("across"))
    members = placed.join(apart, "bucket")
    own = lambda n: F.pmod(F.xxhash64("doc_id"), F.col(n)).cast("int")
    each = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    left = members.filter("root != top").select("bucket", "doc_id", F.lit(True).alias("left"), own("down").alias("i"), each("across").alias("j"))
    right = members.select("bucket", "doc_id", F.lit(False).alias("left"), each("down").alias("i"), own("across").alias("j"))
    dealt = left.union(right).join(sets, "doc_id")
    return dealt.groupBy("bucket", "i", "j").applyInArrow(block_linker(percent), "a long, b long")


def connected(buckets: DataFrame, sets: DataFrame, percent: int = PERCENT) -> DataFrame:
    """Per linked document the smallest one it reaches (doc_id, root), by the pairs of ``buckets`` (bucket, n, doc_id)."""
    long = _kept(with_centres(buckets.filter(F.col("n") > SHORT)), "long-buckets")
    links = _kept(merged_stars(confirmed(first_pairs(buckets.filter(F.col("n") <= SHORT), long), sets, percent)), "confirmed-links")
    roots = components(links)
    more = _kept(links_across(long, roots, sets, percent), "links-across")
    return roots if more.isEmpty() else components(links.union(more))


def components(links: DataFrame) -> DataFrame:
    """Per linked document the smallest one it reaches: (doc_id, root).

    Each pass takes the smallest root among the neighbours and then the root
    of that root, so paths halve; it ends when nothing changes.
    """
    both = _kept(links.union(links.select("b", "a")).distinct(), "links")
    roots = _kept(both.groupBy(F.col("a").alias("doc_id")).agg(F.min(F.least("a", "b")).alias("root")), "roots")
    while True:
        near = both.join(roots, F.col("b") == F.col("doc_id")).groupBy("a").agg(F.min("root").alias("near"))
        best = near.join(roots, F.col("a") == F.col("doc_id")).select("doc_id", F.col("root").alias("was"), F.least("root", "near").alias("next"))
        jump = roots.select(F.col("doc_id").alias("next"), F.col("root").alias("beyond"))
        moved = _kept(best.join(jump, "next", "left").select("doc_id", "was", F.least("next", "beyond").alias("root")), "roots")
        if moved.filter("root != was").isEmpty():
            return moved.select("doc_id", "root")
        roots = moved.select("doc_id", "root")


def near_duplicates(
    docs: DataFrame, *, words: int = SHINGLE_WORDS, percent: int = PERCENT, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Per document: n_shingles, component_id (smallest linked doc_id) and kept (whether that is its own)."""
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    sketched = _kept(sketches(docs, words), "sketches")
    classes = sketched.filter("class is not null").groupBy("class").agg(F.min("doc_id").alias("first"))
    classes = _kept(classes.filter("first is not null"), "classes")

    members = sketched.join(classes, "class").filter("doc_id = first").dropDuplicates(["doc_id"])
    rows = members.select("doc_id", F.explode("bands").alias("bucket"))
    shared = rows.groupBy("bucket").agg(F.count("*").alias("n")).filter("n > 1")
    buckets = _kept(rows.join(shared, "bucket"), "buckets")
    wanted = buckets.select("doc_id").distinct()
    sets = _kept(shingle_sets(docs.join(wanted, "doc_id", "left_semi").dropDuplicates(["doc_id"]), words), "shingle-sets")

    roots = connected(buckets, sets, percent).withColumnRenamed("doc_id", "first")
    roots = classes.join(roots, "first", "left").select("class", F.coalesce("root", "first").alias("root"))
    found = sketched.select("doc_id", "n_shingles", "class").join(roots, "class", "left")
    component = F.coalesce("root", "doc_id")
    return found.select("doc_id", "n_shingles", component.alias("component_id"), component.eqNullSafe(F.col("doc_id")).alias("kept"))


def near_duplicates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents whose sets of two-word shingles are at least 80 % alike, grouped with all they reach."""
    return near_duplicates(read_table(spark, data_dir, "documents"), words=2)
