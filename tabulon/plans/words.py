"""Word frequencies over lines of text.

A line is split on every single space (U+0020) and nothing else: tabs,
punctuation, case and non-ASCII letters stay inside tokens, and adjacent,
leading or trailing spaces and empty lines give empty-string tokens.  Repeated
lines count every time.  Counting is a ``groupBy(word)`` whose partial
aggregation collapses frequent words on the map side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulon.functions.sketches import distinct_estimate
from tabulon.functions.text import split_tokens
from tabulon.operators.ranking import top_k_with_ties
from tabulon.sources.files import read_text_lines
from tabulon.sources.tables import read_table

LINES_TABLE = "text_lines"

# Substring of the containment filter when none is given.
DEFAULT_NEEDLE = "ven"


def read_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, LINES_TABLE)


def tokenize_lines(lines: DataFrame, line_col: str = "value", id_col: str = "line_id") -> DataFrame:
    """One row per token occurrence: line id, 0-based position and the token."""
    return lines.select(
        F.col(id_col),
        F.posexplode(split_tokens(line_col)).alias("position", "word"),
    ).withColumn("position", F.col("position").cast("int"))


def tokens(lines: DataFrame, line_col: str = "value") -> DataFrame:
    """One ``word`` row per token occurrence."""
    return lines.select(F.explode(split_tokens(line_col)).alias("word"))


def word_count(lines: DataFrame, line_col: str = "value") -> DataFrame:
    """Occurrences of every distinct token."""
    return tokens(lines, line_col).groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def word_count_file(spark: SparkSession, path: str) -> DataFrame:
    """Occurrences of every distinct token of the text file(s) at ``path``."""
    return word_count(read_text_lines(spark, path))


def words_by_frequency(lines: DataFrame) -> DataFrame:
    """Word counts ordered by count, then word (code-point order), ascending."""
    return word_count(lines).select("count", "word").orderBy("count", "word")


def total_words(lines: DataFrame) -> DataFrame:
    """One row: tokens, distinct tokens and lines, from a single pass.

    Every line has exactly one token at position 0, so lines are counted
    from the exploded tokens.
    """
    toks = lines.select(F.posexplode(split_tokens("value")).alias("position", "word"))
    return toks.agg(
        F.count(F.lit(1)).alias("total_words"),
        F.count_distinct("word").alias("distinct_words"),
        F.count_if(F.col("position") == 0).alias("lines"),
    )


def filter_words_containing(lines: DataFrame, needle: str = DEFAULT_NEEDLE) -> DataFrame:
    """Word counts of tokens holding ``needle`` (case-sensitive substring).

    The filter is on the grouping key, so it runs before the aggregation.
    """
    if not needle:
        raise ValueError("needle must be a non-empty string")
    return word_count(lines).where(F.col("word").contains(needle)).select("word", "count")


def top_words_with_ties(lines: DataFrame, k: int = 20) -> DataFrame:
    """Words holding the k highest distinct counts, ties included."""
    return top_k_with_ties(word_count(lines), "count", k, rank_col="word_rank")


def approx_distinct_words(lines: DataFrame, rsd: float = 0.05) -> DataFrame:
    """Estimated distinct tokens, with the exact token total."""
    return tokens(lines).agg(
        distinct_estimate("word", rsd).alias("approx_distinct_words"),
        F.count(F.lit(1)).alias("exact_tokens"),
    )


def count_lines(lines: DataFrame) -> DataFrame:
    """One row: lines, empty lines and distinct line texts.

    Distinct lines are counted on their SHA-256 digests, so the shuffle moves
    32 bytes per distinct line instead of the whole text; two different lines
    share a digest with probability below 2**-128 even for 2**64 lines.
    """
    return lines.agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("value") == "").alias("empty_lines"),
        F.count_distinct(F.sha2(F.col("value"), 256)).alias("distinct_lines"),
    )


def tokenize_lines_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return tokenize_lines(read_lines(spark, data_dir))


def word_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return word_count(read_lines(spark, data_dir))


def words_by_frequency_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return words_by_frequency(read_lines(spark, data_dir))


def total_words_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return total_words(read_lines(spark, data_dir))


def filter_words_containing_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_words_containing(read_lines(spark, data_dir))


def top_words_with_ties_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_words_with_ties(read_lines(spark, data_dir))


def approx_distinct_words_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_distinct_words(read_lines(spark, data_dir))


def count_lines_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return count_lines(read_lines(spark, data_dir))
