"""Mixing sources to target weights by entropy balancing.

Each source gets a target number of words.  Among all ways to meet it, the
documents' rates (how often each is taken) are those closest to one by relative
entropy.  They have the form ``min(most, exp(tilt * size / largest))`` with one
tilt per source, which Newton steps on the convex dual find.  Rates depend on
source and size alone, so all steps run over a table of distinct sizes, and a
source may hold any share of the documents.

Rates are then rounded into whole copies, running sums first, so that each
source's words come as near its target as single documents allow.

All of it is built-in functions and joins.

Defined results: a null or empty text has size 0 and adds no words; documents
without a source form one of their own; repeated rows are documents of their own;
texts are counted whole; an empty table gives an empty result.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabulon.operators.numbering import numbered_rows
from tabulon.sources.tables import read_table
from tabulon.sources.workdir import written

WEIGHTS = (5, 2, 1)
SHARE_PERCENT = 150
#: No source and no document is taken more often than this.
MOST = 2
WORD = r"[^\x20\x09-\x0D]+"
#: A source's tilt is found once its words are this share of the target away, or less than a word.
TOLERANCE = 1e-9


def source_targets(sizes: DataFrame, weights: Sequence[float], percent: float, most: int) -> DataFrame:
    """Per source of ``sizes`` (source, size, n): source_size, largest size and target.

    Sources ordered by name take ``weights`` in turn.  The level, words per unit
    of weight, rises as sources reach ``most`` times their own size, until it
    holds for all others.
    """
    sums = sizes.groupBy("source").agg(F.sum(F.col("size") * F.col("n")).alias("source_size"), F.max("size").alias("largest"))
    turn = F.element_at(F.array(*map(F.lit, weights)), (F.col("position") % len(weights) + 1).cast("int"))
    sources = written(numbered_rows(sums, F.col("source")).withColumn("weight", turn).drop("position", "group_size"), "sources")
    total = (sources.agg(F.sum("source_size")).first()[0] or 0) * percent / 100
    level, was = 0.0, None
    while level != was:
        full = F.col("source_size") * most <= F.col("weight") * level
        taken, open_weight = sources.agg(
            F.sum(F.when(full, F.col("source_size") * most)), F.sum(F.when(~full, F.col("weight")))
        ).first()
        level, was = (total - (taken or 0)) / open_weight if open_weight else level, level
    target = F.least(F.col("source_size") * F.lit(float(most)), F.col("weight") * F.lit(float(level)))
    return sources.select("source", "source_size", "largest", target.alias("target"))


def tilted_rates(sizes: DataFrame, targets: DataFrame, most: int) -> DataFrame:
    """``sizes`` (source, size, n) with its source's ``targets`` and the rate of each size, so that the words meet the target.

    Newton's steps go by the logarithm of a source's words, which is nearly
    linear in the tilt.  The tilt that takes the shortest texts ``most`` times
    and the one that takes all as rarely as the shortest should be enclose the
    answer; a step out of that interval, which narrows, halves it instead.
    """
    highest = F.col("largest") * F.lit(math.log(most) + 1e-6)
    lowest = F.least(F.lit(0.0), F.col("largest") * F.ln(F.col("target") / F.col("source_size")))
    start = F.when(F.col("target") >= F.col("source_size") * most, highest).otherwise(0.0)
    tilts = targets.filter("target > 0").select("*", start.alias("tilt"), lowest.alias("low"), highest.alias("high"))

    x = F.col("size") / F.col("largest")
    rate = F.least(F.lit(float(most)), F.exp(F.col("tilt") * x))
    words = F.col("n") * F.col("size") * rate
    slope = F.sum(F.when(rate < most, words * x).otherwise(0.0)).alias("slope")
    gap = F.col("words") - F.col("target")
    near = F.abs(gap) <= F.greatest(F.lit(0.5), F.col("target") * TOLERANCE)
    newton = F.col("tilt") - F.ln(F.col("words") / F.col("target")) * F.col("words") / F.col("slope")
    step = F.when((F.col("slope") > 0) & newton.between(F.col("low"), F.col("high")), newton).otherwise((F.col("low") + F.col("high")) / 2)
    bounds = {"low": F.when(gap < 0, F.col("tilt")).otherwise(F.col("low")), "high": F.when(gap > 0, F.col("tilt")).otherwise(F.col("high"))}
    met = False
    while not met:
        sums = sizes.join(tilts.select("source", "largest", "tilt"), "source").groupBy("source").agg(F.sum(words).alias("words"), slope)
        moved = tilts.join(sums, "source").withColumns(bounds).withColumn("near", near).withColumn("tilt", F.when(near, F.col("tilt")).otherwise(step))
        tilts = written(moved.select(*tilts.columns, "near"), "tilts")
        met = tilts.filter("not near").isEmpty()
        tilts = tilts.drop("near")
    rates = sizes.join(tilts.select("source", "largest", "tilt"), "source", "left").select(*sizes.columns, F.coalesce(rate, F.lit(0.0)).alias("rate"))
    return rates.join(targets.select("source", "source_size", "target"), "source")


def rounded_copies(rates: DataFrame, most: int) -> DataFrame:
    """``rates`` with ``copies``, the whole number of times that documents of each size are taken in all.

    Running sums of the rates are rounded, from the largest size down.  What a
    source's words are then short of the target, or beyond it, is mended by the
    largest size that fits, again and again until none does.
    """
    so_far = Window.partitionBy("source").orderBy(F.desc("size"))
    total = F.floor(F.sum(F.col("n") * F.col("rate")).over(so_far) + 0.5)
    summed = rates.withColumn("total", total)
    plan = written(summed.withColumn("copies", F.col("total") - F.lag("total", 1, 0).over(so_far)).drop("total", "rate"), "copies")
    while True:
        short = plan.groupBy("source").agg((F.first("target") - F.sum(F.col("copies") * F.col("size"))).alias("short"))
        spare = F.when(F.col("short") > 0, most * F.col("n") - F.col("copies")).otherwise(F.col("copies"))
        fits = (F.col("size") > 0) & (F.col("size") <= F.abs("short")) & (spare > 0)
        best = plan.join(short, "source").filter(fits).groupBy("source").agg(F.max(F.struct("size", spare.alias("spare"), "short")).alias("best"))
        number = F.least(F.col("best.spare"), F.floor(F.abs("best.short") / F.col("best.size"))) * F.signum("best.short")
        changes = written(best.select("source", F.col("best.size").alias("size"), number.cast("long").alias("change")), "changes")
        if changes.isEmpty():
            return plan
        copies = F.col("copies") + F.coalesce("change", F.lit(0))
        plan = written(plan.join(changes, ["source", "size"], "left").withColumn("copies", copies).drop("change"), "copies")


def mix(
    docs: DataFrame,
    *,
    weights: Sequence[float] = WEIGHTS,
    percent: float = SHARE_PERCENT,
    most: int = MOST,
    id_col: str = "doc_id",
    source_col: str = "source",
    text_col: str = "text",
) -> DataFrame:
    """How often to take each document: doc_id, size, source_size, target, copies and taken (words).

    ``percent`` is the mix's size in per cent of all words.  Documents of a
    source and size that don't all get the same number of copies are told apart
    by a hash of their doc_id, so reruns agree.
    """
    named = F.coalesce(F.concat(F.lit("0"), F.col(source_col).cast("string")), F.lit("1"))  # no source comes last
    size = F.coalesce(F.regexp_count(F.col(text_col), F.lit(WORD)), F.lit(0)).cast("long")
    sized = written(docs.select(F.col(id_col).alias("doc_id"), named.alias("source"), size.alias("size")), "sizes")
    sizes = written(sized.groupBy("source", "size").agg(F.count(F.lit(1)).alias("n")), "distinct-sizes")
    plan = rounded_copies(tilted_rates(sizes, source_targets(sizes, weights, percent, most), most), most)

    numbered = numbered_rows(sized, F.xxhash64("doc_id"), F.col("doc_id"), partition_by=["source", "size"])
    one_more = (F.col("position") < F.col("copies") % F.col("n")).cast("long")
    copies = F.floor(F.col("copies") / F.col("n")) + one_more
    return numbered.join(plan, ["source", "size"]).select(
        "doc_id", "size", "source_size", "target", copies.alias("copies"), (copies * F.col("size")).alias("taken")
    )


def mixing_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents mixed to one and a half times their words."""
    return mix(read_table(spark, data_dir, "documents"))
