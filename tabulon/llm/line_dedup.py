"""Lines that repeat across documents, exactly or within a few edits.

Two lines within ``edits`` edits of each other, cut into ``edits + 1``
segments, share at least one segment near its place.  Each distinct line is
therefore listed under its own segments and under those substrings that a
line of its length or a little less could match.  Two lines that are alone on a
list are compared by banded edit distance.

Longer lists hold lines that begin or end alike, and comparing them whole would
cost the square of their length.  Their lines are listed anew under all of a
line but a quarter, then all but a quarter of that quarter, and so on while a
list has more than two lines.  At the end a list's lines differ in one place
only; there they are all linked, which takes a count and no pairs.  All of it is
built-in functions and joins.

An occurrence repeats if the same line, or one linked with it, occurs earlier
(by doc_id, then line number).  That holds for every line that isn't empty.

Defined results: a null or empty text has no lines; repeated rows are
documents of their own, ordered like equal ones; documents without a doc_id come
first; texts are read whole; an empty table gives an empty result.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulon.sources.tables import read_table
from tabulon.sources.workdir import written

EDITS = 1
#: Parts into which the open part of a line is cut when its list is long.
CUTS = 4
#: A place is a doc_id times this plus a line number.
LINES = 1 << 32
FIRST_ID = -(1 << 63)


def segment_keys(line: Column, edits: int) -> list[Column]:
    """Keys of the segments of ``line`` and of the substrings matching segments of lines up to ``edits`` shorter."""
    keys, parts = [], edits + 1
    for shorter in range(edits + 1):
        size = F.length(line) - shorter
        width, longer = F.floor(size / parts).cast("int"), (size % parts).cast("int")  # the last ones are longer by one
        for i in range(parts):
            start = width * i + F.greatest(F.lit(0), longer - parts + i)
            length = width + F.when(F.lit(i) >= parts - longer, 1).otherwise(0)
            for shift in range(max(-i, shorter - (edits - i)), min(i, shorter + (edits - i)) + 1):
                keys.append(F.xxhash64(size, F.lit(i), F.substring(line, start + shift + 1, length)))
    return keys


def occurrences(docs: DataFrame) -> DataFrame:
    """Every line that isn't empty: its id (two hashes, 128 bits in all), place and text."""
    number = F.coalesce("doc_id", F.lit(FIRST_ID)).cast("decimal(20,0)")
    lines = docs.select(number.alias("number"), F.posexplode(F.split("text", "\n", -1)).alias("line_no", "line")).filter("line != ''")
    place = (F.col("number") * LINES + F.col("line_no")).cast("decimal(32,0)")
    return lines.select(F.xxhash64("line").alias("line_id"), F.xxhash64(F.lit(1), "line").alias("check"), place.alias("place"), "line")


def distinct_lines(found: DataFrame, edits: int) -> DataFrame:
    """The distinct lines of ``occurrences`` with their first place, number and segment keys (key0, key1, ...)."""
    keys = segment_keys(F.col("line"), edits)
    named = found.select("line_id", "check", "place", *[k.alias(f"key{i}") for i, k in enumerate(keys)])
    first_keys = [F.first(f"key{i}").alias(f"key{i}") for i in range(len(keys))]
    return named.groupBy("line_id", "check").agg(F.min("place").alias("place"), F.count(F.lit(1)).alias("n"), *first_keys)


def line_texts(wanted: DataFrame, docs: DataFrame) -> DataFrame:
    """``wanted`` (line_id, place and others) with the texts of its lines, looked up at their places, as ``line``."""
    number = F.floor(F.col("place") / LINES).cast("decimal(20,0)")
    at = wanted.select("*", number.alias("number"), (F.col("place") - number * LINES).cast("int").alias("line_no"))
    by_doc = at.groupBy("number").agg(F.collect_list(F.struct(*wanted.columns, "line_no")).alias("wanted"))
    numbered = docs.select(F.coalesce("doc_id", F.lit(FIRST_ID)).cast("decimal(20,0)").alias("number"), "text")
    split = numbered.join(by_doc, "number").select(F.split("text", "\n", -1).alias("lines"), F.explode("wanted").alias("w"))
    texts = split.select(*[f"w.{c}" for c in wanted.columns], F.get("lines", F.col("w.line_no")).alias("line"))
    return texts.filter(F.xxhash64("line") == F.col("line_id")).dropDuplicates(["line_id"])


def lists_of(rows: DataFrame) -> DataFrame:
    """Lists of two lines or more among ``rows`` (line_id, key): key, n, a, b, the latter being its lines if n = 2."""
    return rows.groupBy("key").agg(F.count(F.lit(1)).alias("n"), F.min("line_id").alias("a"), F.max("line_id").alias("b")).filter("n > 1 and a != b")


def narrowed(texts: DataFrame, pairs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Candidate pairs (a, b), those among ``texts`` of long lists added, and links counted without pairs (line_id, near, n_links).

    A line is seen as one of ``size`` characters, its own number or one more;
    in the latter case the open part, from ``start`` to ``end``, lacks one.
    What the rounds find is only gathered in them, and joined once at the end.
    """
    length = F.length("line")
    rows = texts.select("line_id", F.explode(F.array(length, length + 1)).alias("size"), F.lit(0).alias("start"))
    rows = rows.withColumn("end", F.col("size"))
    pairs, ends = [pairs], []
    while not rows.isEmpty():
        step = F.ceil((F.col("end") - F.col("start")) / CUTS).cast("int")
        cut = rows.select("line_id", "size", "end", step.alias("step"), F.explode(F.sequence(F.col("start"), F.col("end") - 1, step)).alias("start"))
        cut = cut.withColumn("end", F.least(F.col("start") + F.col("step"), "end")).drop("step").join(texts.select("line_id", "line"), "line_id")
        rest = (F.substring("line", F.lit(1), F.col("start")), F.substring("line", F.col("end") - F.col("size") + length + 1, length))
        listed = written(cut.select("line_id", "size", "start", "end", F.xxhash64("size", "start", "end", *rest).alias("key")), "listed")
        lists = written(lists_of(listed), "lists")
        pairs.append(lists.filter("n = 2").select("a", "b"))
        long = written(listed.join(lists.filter("n > 2").select("key", "n"), "key"), "long-lists")
        ends.append(long.filter("end - start = 1"))
        rows = long.filter("end - start > 1").select("line_id", "size", "start", "end")
    # Spark would repeat the joins below for every part of a union.
    pairs, ends = written(reduce(DataFrame.union, pairs).distinct(), "pairs"), reduce(DataFrame.union, ends)
    counted, double = links_in_one_place(ends, texts)
    alike = ends.select("key", "line_id")
    # A pair may also have been alone on another list.
    met = pairs.join(alike.toDF("key", "a"), "a").join(alike.toDF("key", "b"), ["key", "b"]).select("a", "b")
    return pairs.join(met, ["a", "b"], "left_anti").union(double), counted


def links_in_one_place(lists: DataFrame, texts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Links within ``lists`` of lines that differ in one place only: counts (line_id, near, n_links), and pairs (a, b).

    A list holds at most one line without a character there.  A line that has
    the same character next to that place meets it on other lists as well, so
    these two are returned as a pair.
    """
    here = lambda shift: F.substring("line", F.col("start") + 1 + shift, F.lit(1))
    lacks = F.length("line") < F.col("size")
    beside = (here(0) == here(1)) | ((F.col("start") > 0) & (here(0) == here(-1)))
    members = lists.join(texts, "line_id").select("key", "n", "line_id", "place", lacks.alias("lacks"), (~lacks & beside).alias("double"))
    whole = members.groupBy("key").agg(
        F.min("place").alias("near"), F.max(F.when(F.col("lacks"), F.col("line_id"))).alias("short"), F.sum(F.col("double").cast("int")).alias("doubles")
    )
    other = F.when(F.col("double"), F.col("short"))
    paired = F.when(F.col("lacks"), F.col("doubles")).when(other.isNotNull(), 1).otherwise(0)
    links = members.join(whole, "key").select("line_id", "near", (F.col("n") - 1 - paired).alias("n_links"), other.alias("other"))
    links = written(links, "links-in-one-place")
    return links.drop("other"), links.filter("other is not null").select(F.least("line_id", "other"), F.greatest("line_id", "other"))


def line_links(lines: DataFrame, docs: DataFrame, edits: int) -> DataFrame:
    """Lines with others within ``edits`` edits: line_id, near (the earliest place of one) and n_links.

    The closer look at long lists finds single edits only; for more edits their lines are compared whole.
    """
    keys = F.array_distinct(F.array(*[F.col(c) for c in lines.columns if c.startswith("key")]))
    rows = lines.select("line_id", F.explode(keys).alias("key"))
    lists = written(lists_of(rows), "lists")
    pairs = lists.filter("n = 2").select("a", "b").distinct()
    long = written(rows.join(lists.filter("n > 2").select("key"), "key"), "long-lists")
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("line_id"), F.lit(False).alias("listed")).union(long.select("line_id", F.lit(True)))
    wanted = wanted.groupBy("line_id").agg(F.max("listed").alias("listed"))  # whether the line is on a long list
    texts = written(line_texts(lines.select("line_id", "place").join(wanted, "line_id"), docs), "line-texts")
    counted = None
    if edits > 1:
        pairs = pairs.union(long.toDF("key", "a").join(long.toDF("key", "b"), "key").filter("a < b").select("a", "b"))
    elif not long.isEmpty():
        pairs, counted = narrowed(texts.filter("listed"), pairs)
    one, other = (texts.select("line_id", "place", "line").toDF(side, f"{side}_place", f"{side}_line") for side in "ab")
    close = pairs.distinct().join(one, "a").join(other, "b").filter(F.levenshtein("a_line", "b_line", edits) >= 0)
    sides = F.array(F.struct(F.col("a").alias("line_id"), F.col("b_place").alias("near")), F.struct(F.col("b").alias("line_id"), F.col("a_place").alias("near")))
    links = close.select(F.inline(sides)).withColumn("n_links", F.lit(1).cast("long"))
    links = links if counted is None else links.union(counted)
    return links.groupBy("line_id").agg(F.min("near").alias("near"), F.sum("n_links").alias("n_links"))


def repeated_lines(docs: DataFrame, edits: int = EDITS) -> DataFrame:
    """Rows (doc_id, text): per document with repeats or links the sorted numbers of its repeated lines, and links of its lines."""
    found = occurrences(docs)
    lines = written(distinct_lines(found, edits), "lines")
    near = written(line_links(lines, docs, edits), "line-links")
    known = lines.select("line_id", "check", "place", "n").join(near, "line_id", "left").filter("n > 1 or n_links > 0")
    known = known.select("line_id", "check", F.least("place", "near").alias("kept_at"), F.coalesce("n_links", F.lit(0)).alias("n_links"))
    number = F.floor(F.col("place") / LINES)
    line_no = (F.col("place") - number * LINES).cast("int")
    repeats = found.drop("line").join(known, ["line_id", "check"]).groupBy(number.cast("long").alias("number")).agg(
        F.sort_array(F.collect_set(F.when(F.col("place") > F.col("kept_at"), line_no))).alias("repeated"), F.sum("n_links").alias("n_links")
    )
    return repeats.select(F.when(F.col("number") != FIRST_ID, F.col("number")).alias("doc_id"), "repeated", "n_links")


def line_report(docs: DataFrame, edits: int = EDITS, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: n_lines, n_repeated, the numbers of its repeated lines and how many links its lines have."""
    docs = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(text_col, F.lit("")).alias("text"))
    sizes = docs.select("doc_id", F.when(F.col("text") == "", 0).otherwise(F.size(F.split("text", "\n", -1))).cast("long").alias("n_lines"))
    repeated = F.coalesce("repeated", F.array().cast("array<int>"))
    return sizes.join(repeated_lines(docs, edits), "doc_id", "left").select(
        "doc_id",
        "n_lines",
        F.size(repeated).cast("long").alias("n_repeated"),
        repeated.alias("repeated"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
    )


def without_repeated_lines(docs: DataFrame, edits: int = EDITS) -> DataFrame:
    """``docs`` (doc_id, text and others) without their repeated lines.

    Documents with equal texts lose only what the first of them loses, so they
    stay equal and document-level deduplication can drop all but one.
    """
    found = repeated_lines(docs.select("doc_id", "text"), edits).select(F.col("doc_id").alias("_first"), F.col("repeated").alias("_repeated"))
    digest = F.sha2("text", 256)
    ids = docs.select(F.col("doc_id").alias("_id"), digest.alias("_digest")).distinct()
    firsts = ids.groupBy("_digest").agg(F.min("_id").alias("_first"))
    own = ids.join(firsts, "_digest").join(found, "_first").drop("_first")
    lines, repeated = F.split("text", "\n", -1), F.col("_repeated")
    rest = F.array_join(F.filter(lines, lambda x, i: ~F.array_contains(repeated, i)), "\n")
    joined = docs.join(own, F.col("doc_id").eqNullSafe(F.col("_id")) & (digest == F.col("_digest")), "left")
    return joined.withColumn("text", F.when(F.size(repeated) > 0, rest).otherwise(F.col("text"))).drop("_id", "_digest", "_repeated")


def line_dedup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated lines of every document."""
    return line_report(read_table(spark, data_dir, "documents"))
