"""Byte-level BPE encoding through a lexicon of frequent words, and decoding.

The most frequent words of the corpus, counted by Spark over all documents,
are compiled with their ids into a minimal acyclic transducer: words share
prefixes and suffixes, and the numbers on a word's arcs add up to its place in
a table of id sequences.  The file is shipped to every executor once and
memory-mapped by its Python workers.  Words that it lacks are merged by the
tokenizer's own table, so the ids are always the tokenizer's.

Token ids are kept as little-endian unsigned 32-bit integers in one binary
value per text.  Defined results: a null or empty text has no ids; special
strings inside a text become their special id; texts are encoded whole; an
empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabulon.llm.encoders import WORD_PATTERN, load_encoder, read_byte_bpe, tokenizer_path
from tabulon.llm.token_counts import chunks
from tabulon.sources.tables import read_table
from tabulon.sources.workdir import written

#: Words compiled into the lexicon at most; any further one is merged.
LEXICON_WORDS = 50_000
CHUNK_CHARS = 1_000_000
#: Blocks with letters added to Unicode lately, on whose class libraries differ.
YOUNG_LETTERS = regex.compile("[԰-῿⁰-₟Ꟁ-꯿\U00010780-\U0010ffff]")


def compile_lexicon(entries: dict[bytes, list[int]]) -> np.ndarray:
    """The transducer of ``entries`` (word to ids) as one array of 64-bit numbers."""
    words = sorted(entries)
    known: dict[tuple, int] = {}  # a state's finality and arcs; equal states are one
    open_: list[tuple[list, list]] = [([False], [])]

    def close(depth: int) -> None:
        while len(open_) > depth:
            final, arcs = open_.pop()
            state = known.setdefault((final[0], tuple(arcs)), len(known))
            if open_:
                open_[-1][1][-1] = (open_[-1][1][-1][0], state)

    last = b""
    for word in words:
        shared = len(os.path.commonprefix([last, word]))
        close(shared + 1)
        for byte in word[shared:]:
            open_[-1][1].append((byte, -1))
            open_.append(([False], []))
        open_[-1][0][0] = True
        last = word
    close(0)

    accepted, arcs, final = [], [], []
    for state, (ends, out) in enumerate(known):  # targets come before their sources
        before = int(ends)
        for byte, target in out:
            arcs.append((state << 8 | byte, target, before))
            before += accepted[target]
        accepted.append(before)
        final.append(ends)
    starts = np.cumsum([0, *(len(entries[w]) for w in words)])
    ids = np.array([i for w in words for i in entries[w]], np.int64)
    head = [len(arcs), len(final), len(words), len(ids), max(map(len, words), default=0)]
    table = np.array(arcs, np.int64).reshape(-1, 3).T
    return np.concatenate([head, *table, final, starts, ids]).astype(np.int64)


class Lexicon:
    """Looks words up in a compiled lexicon, many at a time."""

    def __init__(self, data: np.ndarray):
        arcs, states, words, ids, self.longest = map(int, data[:5])
        cuts = np.cumsum([5, arcs, arcs, arcs, states, words + 1, ids])
        self.keys, self.targets, self.adds, self.final, self.starts, self.ids = (
            data[a:b] for a, b in zip(cuts, cuts[1:])
        )
        self.root = states - 1

    def find(self, words: list[bytes]) -> np.ndarray:
        """The place of each word in the lexicon, -1 for those it lacks."""
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        starts = np.cumsum(sizes) - sizes
        text = np.frombuffer(b"".join(words), np.uint8)
        place, state = np.zeros(len(words), np.int64), np.full(len(words), self.root)
        live = np.flatnonzero((sizes <= self.longest) & bool(len(self.keys)))
        place[np.setdiff1d(np.arange(len(words)), live)] = -1
        for depth in range(self.longest + 1):
            done = live[sizes[live] == depth]
            place[done[self.final[state[done]] == 0]] = -1
            live = live[sizes[live] > depth]
            if not len(live):
                break
            key = state[live] << 8 | text[starts[live] + depth]
            arc = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            found = self.keys[arc] == key
            place[live[~found]] = -1
            live, arc = live[found], arc[found]
            place[live] += self.adds[arc]
            state[live] = self.targets[arc]
        return place


@lru_cache(maxsize=2)
def open_lexicon(name: str) -> Lexicon:
    """The shipped lexicon file ``name``, memory-mapped."""
    return Lexicon(np.load(SparkFiles.get(name), mmap_mode="r"))


def frequent_words(docs: DataFrame, most: int) -> list[str]:
    """Up to ``most`` frequent words of letters that follow a space, each with that space.

    How often a word must occur follows from the number of words per count, so
    no more than the chosen words reach the driver.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch["text"]):
                found = Counter(chain.from_iterable(text.split(" ") for text in part))
                yield pa.RecordBatch.from_arrays([pa.array(found, pa.string()), pa.array(found.values(), pa.int64())], ["word", "n"])

    words = docs.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    words = written(words.filter(F.col("word").rlike(r"^\p{L}+$")), "word-counts")
    as_often = F.sum("words").over(Window.orderBy(F.desc("n")))
    levels = words.groupBy("n").agg(F.count(F.lit(1)).alias("words")).withColumn("as_often", as_often)
    least = levels.filter(F.col("as_often") <= most).agg(F.min("n")).first()[0]
    return [] if least is None else [" " + r.word for r in words.filter(F.col("n") >= least).collect()]


def ship_lexicon(spark: SparkSession, words: list[str], path: str) -> str:
    """Compiles ``words``, sends the file to all executors and returns its name."""
    ids = load_encoder(path)(words)
    data = compile_lexicon({w.encode(): i for w, i in zip(words, ids)})
    name = f"lexicon-{hashlib.sha256(data.tobytes()).hexdigest()[:20]}.npy"
    if any(known.endswith(name) for known in spark.sparkContext.listFiles):
        return name
    file = os.path.join(tempfile.mkdtemp(prefix="lexicon-"), name)
    np.save(file, data)
    spark.sparkContext.addFile(file)
    return name


def split_words(text: str, special: list[str]) -> list[str]:
    """The words that the tokenizer merges within, special strings being words of their own."""
    if any(s in text for s in special):
        parts = regex.split("(" + "|".join(map(regex.escape, special)) + ")", text)
        return [w for i, part in enumerate(parts) for w in ([part] if i % 2 else split_words(part, []))]
    if not text.isascii() and YOUNG_LETTERS.search(text):
        from tokenizers.pre_tokenizers import ByteLevel

        return [text[a:b] for _, (a, b) in ByteLevel(add_prefix_space=False).pre_tokenize_str(text)]
    return regex.findall(WORD_PATTERN, text)


def encode(docs: DataFrame, path: str, *, lexicon_words: int = LEXICON_WORDS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: doc_id and its ids."""
    docs = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    name = ship_lexicon(docs.sparkSession, frequent_words(docs, lexicon_words), path)

    def ids_of(texts: list[str], special: list[str]) -> Iterator[bytes]:
        lexicon, merge = open_lexicon(name), load_encoder(path)
        split = [split_words(t, special) for t in texts]
        own = list({w for words in split for w in words})
        code = {w: i for i, w in enumerate(own)}
        place = lexicon.find([w.encode() for w in own])
        missing = np.flatnonzero(place < 0)
        merged = merge([own[i] for i in missing])

        # One table of ids: first the lexicon's, then those of the merged words.
        table = np.concatenate([lexicon.ids, np.fromiter((i for ids in merged for i in ids), np.int64)]).astype("<u4")
        sizes = np.diff(lexicon.starts)[place] if len(lexicon.starts) > 1 else np.zeros(len(own), np.int64)
        starts = lexicon.starts[place]
        sizes[missing] = [len(ids) for ids in merged]
        starts[missing] = len(lexicon.ids) + np.cumsum(sizes[missing]) - sizes[missing]
        for words in split:
            at = np.fromiter(map(code.__getitem__, words), np.int64, len(words))
            n = sizes[at]
            yield table[np.repeat(starts[at] - np.cumsum(n) + n, n) + np.arange(n.sum())].tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        special = sorted((read_byte_bpe(path) or ({}, {}))[1], key=len, reverse=True)
        for batch in batches:
            at = 0
            for part in chunks(batch["text"], CHUNK_CHARS):
                ids = pa.array(list(ids_of(part, special)), pa.binary())
                yield pa.RecordBatch.from_arrays([batch["doc_id"].slice(at, len(part)), ids], ["doc_id", "ids"])
                at += len(part)

    return docs.mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, ids binary")


def decode(encoded: DataFrame, path: str) -> DataFrame:
    """Adds ``text``, the decoded ``ids``, to rows (doc_id, ids); broken UTF-8 becomes U+FFFD."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, special = read_byte_bpe(path)
        table = {i: t for t, i in tokens.items()} | {i: s.encode() for s, i in special.items()}
        for batch in batches:
            texts = [
                b"".join(map(table.__getitem__, np.frombuffer(ids.as_py(), "<u4").tolist())).decode("utf-8", "replace")
                for ids in batch["ids"]
            ]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], ["doc_id", "ids", "text"])

    return encoded.mapInArrow(run, f"doc_id {encoded.schema['doc_id'].dataType.simpleString()}, ids binary, text string")


def encoding_job(spark: SparkSession, data_dir: str, *, path: str | None = None) -> DataFrame:
    """Every document encoded and decoded again, as token count and digests of ids and text."""
    path = path or tokenizer_path()
    done = decode(encode(read_table(spark, data_dir, "documents"), path), path)
    return done.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )
