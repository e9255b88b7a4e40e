"""Quality rules: a table of thresholds compiled into one projection.

Each rule bounds a ratio of two measures of a text.  ``quality`` turns the
measures and all rules into a single column expression of built-in functions,
so a scan is all a filter costs: no shuffle, no user function.

Defined results: a null or empty text has no words and fails ``MIN_WORDS``;
texts of any length are measured whole; repeated rows are judged alike.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulon.sources.tables import read_table

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
WORD_GAP = r"[\x20\x09-\x0D]+"
SYMBOLS = "[#*$%&|<>]"

#: Frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "the of and to in is that for it as was with be by on not are this or an at from "
    "der die und das den von zu mit sich des auf ist im dem nicht ein eine "
    "le la les et des en un une du que est pour qui dans par sur "
    "el los las de y del se con su una por al lo como"
).split()


MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_stop_words", "n_lines")


class Rule(NamedTuple):
    """``low <= numerator / denominator <= high``; None leaves a side open."""

    name: str
    numerator: str
    denominator: str
    low: float | None
    high: float | None


RULES = (
    Rule("word_length", "word_chars", "n_words", 2.0, 12.0),
    Rule("symbols", "n_symbols", "n_words", None, 0.3),
    Rule("stop_words", "n_stop_words", "n_words", 0.03, None),
    Rule("repeated_lines", "n_dup_lines", "n_lines", None, 0.5),
)


def bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` evaluated once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def _alike(items: Column, key: Callable[[Column], Column]) -> Column:
    """Those of the sorted ``items`` whose key equals that of a neighbour."""
    return bind(
        items,
        lambda s: F.filter(
            s, lambda x, k: key(x).eqNullSafe(key(F.get(s, k - 1))) | key(x).eqNullSafe(key(F.get(s, k + 1)))
        ),
    )


def repeated_words(words: Column) -> Column:
    """Number of words in three-word windows that occur twice or more in ``words``.

    First every window becomes one number, 33 bits of its hash and 31 of its
    place; sorted, equal hashes meet.  Only the windows found so are compared
    as text.  Both steps take O(n log n) time in the number of words.
    """
    place = (1 << 31) - 1

    def count(w: Column) -> Column:
        window = lambda i: (F.get(w, i), F.get(w, i + 1), F.get(w, i + 2))
        hashed = F.transform(
            F.sequence(F.lit(0), F.size(w) - 3), lambda i: F.xxhash64(*window(i)).bitwiseAND(~place).bitwiseOR(i)
        )
        suspects = _alike(F.sort_array(hashed), lambda x: F.shiftright(x, 31))
        texts = F.transform(
            F.transform(suspects, lambda x: x.bitwiseAND(place).cast("int")),
            lambda i: F.struct(F.concat_ws(" ", *window(i)).alias("text"), i.alias("at")),
        )
        starts = F.transform(_alike(F.sort_array(texts), lambda x: x.text), lambda x: x["at"])
        return F.aggregate(
            F.sort_array(starts),
            F.struct(F.lit(0).alias("n"), F.lit(-3).alias("last")),
            lambda a, at: F.struct((a.n + F.least(F.lit(3), at - a.last)).alias("n"), at.alias("last")),
            lambda a: a.n,
        )

    return bind(words, lambda w: F.when(F.size(w) > 3, count(w)).otherwise(0))


def quality(text: Column, rules: Sequence[Rule] = RULES) -> Column:
    """Measures and verdict of ``text`` as one struct.

    Fields: n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    n_stop_words, n_lines (long), base_failed, broken (names of the rules it
    breaks) and kept.
    """

    def measured(t: Column) -> Column:
        lines = F.filter(F.split(t, "\n", -1), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
        words = F.filter(F.split(t, WORD_GAP, -1), lambda x: x != "")
        stops = [*STOP_WORDS, *(x.capitalize() for x in STOP_WORDS)]
        return bind(
            F.struct(words.alias("w"), lines.alias("l")),
            lambda x: F.struct(
                F.size(x.w).cast("long").alias("n_words"),
                F.length(F.array_join(x.w, "")).cast("long").alias("word_chars"),
                F.regexp_count(t, F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
                (F.size(x.l) - F.size(F.array_distinct(x.l))).cast("long").alias("n_dup_lines"),
                repeated_words(x.w).cast("long").alias("n_repeat_words"),
                F.size(F.filter(x.w, lambda w: w.isin(stops))).cast("long").alias("n_stop_words"),
                F.size(x.l).cast("long").alias("n_lines"),
            ),
        )

    def judged(m: Column) -> Column:
        base_failed = (m.n_words < MIN_WORDS) | (100 * m.n_repeat_words > MAX_REPEATED_PERCENT * m.n_words)
        broken = []
        for rule in rules:
            above, below = m[rule.numerator], m[rule.denominator]
            outside = F.lit(False)
            if rule.low is not None:
                outside = outside | (above < rule.low * below)
            if rule.high is not None:
                outside = outside | (above > rule.high * below)
            broken.append(F.when(outside, F.lit(rule.name)))
        broken = F.array_compact(F.array(F.lit(None).cast("string"), *broken))
        return F.struct(
            *[m[c].alias(c) for c in MEASURES],
            base_failed.alias("base_failed"),
            broken.alias("broken"),
            (~base_failed & (F.size(broken) == 0)).alias("kept"),
        )

    return bind(bind(F.coalesce(text, F.lit("")), measured), judged)


def quality_report(
    docs: DataFrame, rules: Sequence[Rule] = RULES, *, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per document: its id, every measure, the rules it breaks and the verdict."""
    judged = docs.select(F.col(id_col).alias("doc_id"), quality(F.col(text_col), rules).alias("q"))
    return judged.select("doc_id", "q.*")


def keep_good(docs: DataFrame, rules: Sequence[Rule] = RULES, *, text_col: str = "text") -> DataFrame:
    """The documents that pass, with all their columns."""
    return docs.filter(quality(F.col(text_col), rules).kept)


def quality_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality measures and verdict of every document."""
    return quality_report(read_table(spark, data_dir, "documents"))
