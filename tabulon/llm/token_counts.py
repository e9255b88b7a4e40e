"""Token counts kept in a cache keyed by content and tokenizer digests.

The cache is a folder of Parquet files: content digest, tokenizer digest and
token count.  Counting joins the digests of all texts to it, encodes one copy
of each text that isn't there yet, appends those counts and joins again, so a
text is encoded once however many documents, runs or users hold it.

Content is normalised only as far as it can't change a count: a null text
becomes the empty one.  Equal texts share a digest; an empty table gives an
empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulon.llm.encoders import file_digest, load_encoder, tokenizer_path
from tabulon.sources.tables import read_table
from tabulon.sources.workdir import new_work_dir

CACHE_SCHEMA = "content string, tokenizer string, n_tokens long"
#: Texts encoded at a time hold about this many characters, unless one is longer.
CHUNK_CHARS = 4_000_000


def chunks(texts: pa.Array, most: int = CHUNK_CHARS) -> Iterator[list[str]]:
    """The texts in lists of about ``most`` characters, nulls as empty texts."""
    now: list[str] = []
    held = 0
    for scalar in texts:
        now.append(text := scalar.as_py() or "")
        held += len(text)
        if held >= most:
            yield now
            now, held = [], 0
    if now:
        yield now


def count_texts(texts: DataFrame, path: str) -> DataFrame:
    """Rows (content, text) with the text replaced by its token count."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = load_encoder(path)
        for batch in batches:
            counts = [len(ids) for part in chunks(batch["text"]) for ids in encoder(part)]
            yield pa.RecordBatch.from_arrays([batch["content"], pa.array(counts, pa.int64())], ["content", "n_tokens"])

    return texts.select("content", "text").mapInArrow(encode, "content string, n_tokens long")


def count_tokens(docs: DataFrame, cache: str, path: str, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: doc_id, n_bytes (UTF-8) and n_tokens, taken from the cache folder after filling it."""
    spark, version = docs.sparkSession, file_digest(path)
    spark.createDataFrame([], CACHE_SCHEMA).write.mode("append").parquet(cache)
    known = lambda: spark.read.schema(CACHE_SCHEMA).parquet(cache).filter(F.col("tokenizer") == version)

    text = F.coalesce(text_col, F.lit(""))
    keyed = docs.select(F.col(id_col).alias("doc_id"), F.sha2(text, 256).alias("content"), text.alias("text"))
    misses = keyed.join(known(), "content", "left_anti").dropDuplicates(["content"])
    counted = count_texts(misses, path)
    counted.select("content", F.lit(version).alias("tokenizer"), "n_tokens").write.mode("append").parquet(cache)

    # Two runs that fill the cache at once may both append a text: one count per content is enough.
    counts = known().groupBy("content").agg(F.max("n_tokens").alias("n_tokens"))
    sizes = keyed.select("doc_id", "content", F.octet_length("text").cast("long").alias("n_bytes"))
    return sizes.join(counts, "content").select("doc_id", "n_bytes", "n_tokens")


def token_counts_job(spark: SparkSession, data_dir: str, *, limit: int = 1024, path: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds ``limit`` tokens; starts a cache of its own."""
    docs = read_table(spark, data_dir, "documents")
    counts = count_tokens(docs, new_work_dir(spark, "token-counts"), path or tokenizer_path())
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)
