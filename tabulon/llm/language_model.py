"""Scoring texts with a word-pair language model kept in sharded Elias-Fano tries.

The model gives p(word | previous word) by Witten-Bell smoothing over unigram
counts.  It is as large as the corpus makes it, so no machine holds it whole:

1. Documents are dealt into chunks.  Each chunk asks once for every distinct
   word and word pair it holds, and sends its training counts along, so a
   frequent word or pair costs one entry a chunk.
2. A shard owns a range of word hashes.  It adds up the counts, builds its part
   of the trie (words, pointers to their successors, successors, quantised
   probabilities) in a memory-mapped file, and answers the chunks.  Successors of
   the most frequent words are split over further shards.
3. Each chunk adds up its documents' scores.

A text is its words, A-Z lowered, and one end token, which also precedes the
first word.  Words are known by 64-bit hashes and successors by 32 bits more.
Defined results: a null or empty text is the end token alone; repeated rows
count and score each time; texts are read whole; an empty table gives an empty
result.
"""

from __future__ import annotations

import mmap
import tempfile
from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulon.sources.tables import read_table
from tabulon.sources.workdir import new_work_dir

CHUNK_BYTES = 8_000_000
END = np.uint64(xxhash.xxh64_intdigest(b"\n"))  # no word holds a line break
ADDED = 0.1  # to every unigram count
#: Logarithms are kept as 16-bit steps, down to 10^-32; the last code means zero.
STEP, ZERO = 1 / 2048, 65535
#: Bits are looked up for this many values at a time.
AT_ONCE = 100_000
#: The most frequent words, whose successors are split over shards of their own.
FREQUENT = 100
#: A word is a candidate for them where it makes up this share of a batch of texts.
LEAST_SHARE = 1 / 1000
#: Successors of split words are stored as counts divided by this, until their totals are known.
WHOLE = 2.0**40


class Monotone:
    """A rising sequence in Elias-Fano form: low bits as they are, high bits as a unary bit vector.

    In the bit vector each value is a one and each step of the high bits a zero.
    Every 64 bits the zeros and ones before are counted, by which either are found
    by number.
    """

    def __init__(self, values: np.ndarray, file: Levels):
        self.n = len(values)
        top = int(values[-1]) if self.n else 0
        self.shift = np.uint64(max(0, (top // max(self.n, 1)).bit_length() - 1))
        high = (values >> self.shift).astype(np.int64)
        low = values & ((np.uint64(1) << self.shift) - np.uint64(1))
        kind = next(k for k in (np.uint8, np.uint16, np.uint32, np.uint64) if int(self.shift) <= np.dtype(k).itemsize * 8)
        self.runs = int(high[-1]) + 1 if self.n else 1  # of values with equal high bits
        bits = np.zeros(-(-(self.runs + self.n) // 64) * 64, bool)
        bits[high + np.arange(self.n)] = True
        ones = np.concatenate([[0], np.cumsum(bits.reshape(-1, 64).sum(axis=1))[:-1]])
        self.low, self.high = file.add(low.astype(kind)), file.add(np.packbits(bits).reshape(-1, 8))
        kind = np.uint32 if len(bits) < 2**32 else np.uint64
        self.before = [file.add(n.astype(kind)) for n in (64 * np.arange(len(ones)) - ones, ones)]

    def place(self, number: np.ndarray, bit: int) -> np.ndarray:
        """Where in the bit vector the zeros, or ones, with these numbers (from 0) are."""
        before, found = self.before[bit], np.empty(len(number), np.int64)
        for start in range(0, len(number), AT_ONCE):
            wanted = number[start : start + AT_ONCE].astype(before.dtype)
            block = np.searchsorted(before, wanted, "right") - 1
            seen = np.cumsum(np.unpackbits(self.high[block], axis=1) == bit, axis=1, dtype=np.uint8)
            found[start : start + AT_ONCE] = 64 * block + (seen > (wanted - before[block])[:, None]).argmax(axis=1)
        return found

    def run_end(self, high: np.ndarray) -> np.ndarray:
        """How many values have no more than these high bits."""
        return self.place(high, 0) - high

    def successor(self, wanted: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """Positions of the least values >= ``wanted`` between ``first`` and ``last`` (exclusive), by bisection in their runs."""
        run = np.minimum(wanted >> self.shift, np.uint64(self.runs)).astype(np.int64)
        high, beyond = np.minimum(run, self.runs - 1), run == self.runs
        low = wanted & ((np.uint64(1) << self.shift) - np.uint64(1))
        a = np.maximum(first, np.where(high > 0, self.run_end(np.maximum(high - 1, 0)), 0))
        b = np.maximum(a, np.minimum(last, self.run_end(high)))
        a = np.where(beyond, b, a)
        while (open_ := a < b).any():
            middle = (a + b) // 2
            less = open_ & (self.low[np.minimum(middle, self.n - 1)] < low)
            a, b = np.where(less, middle + 1, a), np.where(open_ & ~less, middle, b)
        return a

    def values(self, at: np.ndarray) -> np.ndarray:
        """The values at the positions ``at``."""
        high = (self.place(at, 1) - at).astype(np.uint64)
        return high << self.shift | self.low[at].astype(np.uint64)


class Levels:
    """Arrays of the trie in one temporary file, memory-mapped and gone with its last user."""

    def __init__(self) -> None:
        self.file = tempfile.TemporaryFile()

    def add(self, data: np.ndarray) -> np.ndarray:
        if not data.nbytes:
            return data
        start = -(-self.file.seek(0, 2) // mmap.ALLOCATIONGRANULARITY) * mmap.ALLOCATIONGRANULARITY
        self.file.seek(start)
        self.file.write(data.tobytes())
        self.file.flush()
        return np.frombuffer(mmap.mmap(self.file.fileno(), data.nbytes, access=mmap.ACCESS_READ, offset=start), data.dtype).reshape(data.shape)


def quantised(p: np.ndarray) -> np.ndarray:
    return np.minimum(np.round(-np.log10(p) / STEP), ZERO - 1).astype(np.uint16)


def restored(codes: np.ndarray) -> np.ndarray:
    return np.where(codes == ZERO, 0.0, 10.0 ** (-STEP * codes.astype(float)))


class Trie:
    """Words and their successors seen in training, from sorted distinct keys with counts."""

    def __init__(self, words: np.ndarray, counts: np.ndarray, pairs: np.ndarray, pair_counts: np.ndarray, split: bool):
        """``pairs``: rank of the first word in ``words`` << 32 | 32-bit hash of the second; ``split``: others hold more of them."""
        file = Levels()
        first = (pairs >> np.uint64(32)).astype(np.int64)
        pointers = np.searchsorted(first, np.arange(len(words) + 1))
        self.fan = fan = np.diff(pointers)
        self.n, self.counts = len(words), counts
        self.words, self.pairs = Monotone(words, file), Monotone(pairs, file)
        self.pointers = Monotone(pointers.astype(np.uint64), file)
        self.back = file.add(quantised(np.maximum(fan, 1) / (counts + np.maximum(fan, 1))))
        self.seen = file.add(quantised(pair_counts / (WHOLE if split else (counts + fan)[first])))

    def find_words(self, words: np.ndarray) -> np.ndarray:
        """Ranks of the words, -1 for unknown ones."""
        if not self.n:
            return np.full(len(words), -1)
        at = self.words.successor(words, np.zeros(len(words), np.int64), np.full(len(words), self.n))
        found = self.words.values(np.minimum(at, self.n - 1)) == words
        return np.where(found & (at < self.n), at, -1)

    def find_pairs(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """Codes of p(second | first) before smoothing, for ranks ``first``; only a word's own successors are searched."""
        codes = np.full(len(first), ZERO, np.uint16)
        known = np.flatnonzero(first >= 0)
        if len(known) and self.pairs.n:
            rank = first[known]
            start, stop = (self.pointers.values(rank + k).astype(np.int64) for k in (0, 1))
            wanted = rank.astype(np.uint64) << np.uint64(32) | second[known]
            at = self.pairs.successor(wanted, start, stop)
            hit = (at < stop) & (self.pairs.values(np.minimum(at, self.pairs.n - 1)) == wanted)
            codes[known[hit]] = self.seen[at[hit]]
        return codes


class Chunk:
    """The distinct words and word pairs of some documents, in an order that anyone can repeat.

    ``parts`` holds what each shard is asked: its number, words and pairs.  The
    first ``shards`` own a range of words and the pairs that begin with them; the
    others hold the pairs that begin with ``frequent`` words, by the second word.
    """

    def __init__(self, table: pa.Table, shards: int, frequent: np.ndarray):
        order = sorted(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()), key=lambda r: (r[0] is None, r[0], r[1] or ""))
        self.ids = [i for i, _ in order]
        self.held_out = np.array([crc32(str(i).encode()) % 10 == 0 for i in self.ids], bool)
        texts = [(t or "").encode().lower().split() for _, t in order]
        self.sizes = np.array([len(t) + 1 for t in texts], np.int64)
        code: dict[bytes, int] = {b"\n": 0}
        flat = np.fromiter((code.setdefault(w, len(code)) for t in texts for w in (*t, b"\n")), np.int64, int(self.sizes.sum()))
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, code), np.uint64, len(code))
        self.words, rank = np.unique(hashes, return_inverse=True)
        tokens = rank[flat]
        before = np.concatenate([rank[:1], tokens[:-1]])  # an end token precedes every text
        pairs, self.pair_of_token = np.unique(before * len(self.words) + tokens, return_inverse=True)
        self.first, self.second = np.divmod(pairs, len(self.words))

        spread = lambda n: ((self.words >> np.uint64(32)) * np.uint64(n) >> np.uint64(32)).astype(np.int64)
        home, split = spread(shards), np.isin(self.words, frequent)
        shard = np.where(split[self.first], shards + spread(shards // 2)[self.second], home[self.first])
        order = np.argsort(shard, kind="stable")
        moved = np.empty_like(order)
        moved[order] = np.arange(len(order))
        self.first, self.second, self.pair_of_token = self.first[order], self.second[order], moved[self.pair_of_token]
        numbers = np.arange(shards + shards // 2 + 1)
        by_word, by_pair = np.searchsorted(home, numbers), np.searchsorted(shard[order], numbers)
        self.parts: list[tuple[int, np.ndarray, slice]] = []
        for s in numbers[:-1].tolist():
            p = slice(*by_pair[s : s + 2])
            w = np.arange(*by_word[s : s + 2]) if s < shards else np.unique(self.first[p])
            if len(w):
                self.parts.append((s, w, p))

        trained = np.repeat(~self.held_out, self.sizes)
        self.counts = np.bincount(tokens[trained], minlength=len(self.words))
        self.pair_counts = np.bincount(self.pair_of_token[trained], minlength=len(pairs))


QUESTION = "shard int, chunk int, words binary, counts binary, first binary, second binary, pair_counts binary"
ANSWER = "shard int, chunk int, counts binary, back binary, seen binary, tokens long, distinct_words long, fans map<long, long>"


def frequent_words(docs: DataFrame) -> np.ndarray:
    """Hashes of the words that occur most often in the texts, and of the end token.

    They only decide where successors are counted, not what is counted.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words: Counter[bytes] = Counter()
            for text in batch["text"]:
                words.update((text.as_py() or "").encode().lower().split())
            least = words.total() * LEAST_SHARE
            often = [(xxhash.xxh64_intdigest(w), n) for w, n in words.most_common(int(1 / LEAST_SHARE)) if n >= least]
            hashes = np.array([h for h, _ in often], np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(hashes), pa.array([n for _, n in often], pa.int64())], ["word", "n"])

    sums = docs.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))
    most = sums.orderBy(F.desc("n"), "word").limit(FREQUENT).collect()
    return np.append(np.array([r["word"] for r in most], np.int64).view(np.uint64), END)


def asker(shards: int, frequent: np.ndarray):
    """The questions of a chunk, one row for each shard."""

    def ask(table: pa.Table) -> pa.Table:
        chunk, number = Chunk(table, shards, frequent), table["chunk"][0].as_py()
        pairs_of = lambda w, p: np.searchsorted(chunk.first[p], w, "right") - np.searchsorted(chunk.first[p], w)
        seen_before = lambda w, p: np.bincount(np.searchsorted(w, chunk.first[p]), chunk.pair_counts[p], len(w))
        rows = [
            {
                "shard": s,
                "chunk": number,
                "words": chunk.words[w].tobytes(),
                "counts": (chunk.counts[w] if s < shards else seen_before(w, p)).astype(np.uint32).tobytes(),
                "first": pairs_of(w, p).astype(np.uint32).tobytes(),
                "second": (chunk.words[chunk.second[p]] & np.uint64(0xFFFFFFFF)).astype(np.uint32).tobytes(),
                "pair_counts": chunk.pair_counts[p].astype(np.uint32).tobytes(),
            }
            for s, w, p in chunk.parts
        ]
        kinds = [pa.int32()] * 2 + [pa.binary()] * 5
        return pa.Table.from_pylist(rows, pa.schema(list(zip(("shard", "chunk", "words", "counts", "first", "second", "pair_counts"), kinds))))

    return ask


def summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys that were seen, with their total counts."""
    own, at = np.unique(keys, return_inverse=True)
    total = np.bincount(at, counts, len(own)).astype(np.int64)
    return own[total > 0], total[total > 0]


def answerer(shards: int):
    """A shard's part of the model, built from all chunks' counts and applied to their questions."""

    def answer(table: pa.Table) -> pa.Table:
        split = table["shard"][0].as_py() >= shards
        read = lambda name, kind: [np.frombuffer(x.as_py(), kind) for x in table[name]]
        words, firsts, seconds = read("words", np.uint64), read("first", np.uint32), read("second", np.uint32)
        known, counts = summed(np.concatenate(words), np.concatenate(read("counts", np.uint32)))
        ranks = [np.repeat(np.searchsorted(known, w), f) for w, f in zip(words, firsts)]
        counted = np.concatenate(read("pair_counts", np.uint32))
        keys = np.concatenate(ranks).astype(np.uint64) << np.uint64(32) | np.concatenate(seconds)
        trie = Trie(known, counts, *summed(keys[counted > 0], counted[counted > 0]), split)
        fans = list(zip(known.view(np.int64).tolist(), trie.fan.tolist())) if split else []
        rows = []
        for i, (w, f, second) in enumerate(zip(words, firsts, seconds)):
            at = trie.find_words(w)
            have = at >= 0
            total, back = np.zeros(len(w), np.int64), np.zeros(len(w), np.uint16)  # code 0: p = 1
            total[have], back[have] = counts[at[have]], trie.back[at[have]]
            rows.append(
                {
                    "shard": table["shard"][i].as_py(),
                    "chunk": table["chunk"][i].as_py(),
                    "counts": total.tobytes(),
                    "back": back.tobytes(),
                    "seen": trie.find_pairs(np.repeat(at, f), second.astype(np.uint64)).tobytes(),
                    "tokens": 0 if split else int(counts.sum()),
                    "distinct_words": 0 if split else len(known),
                    "fans": [] if i else fans,
                }
            )
        kinds = [pa.int32()] * 2 + [pa.binary()] * 3 + [pa.int64()] * 2 + [pa.map_(pa.int64(), pa.int64())]
        return pa.Table.from_pylist(rows, pa.schema(list(zip(("shard", "chunk", "counts", "back", "seen", "tokens", "distinct_words", "fans"), kinds))))

    return answer


def scorer(shards: int, frequent: np.ndarray, fans: dict[int, int], tokens: int, distinct_words: int):
    """Adds up the scores of a chunk's documents from the shards' answers and the numbers of successors of split words."""

    def score(docs: pa.Table, answers: pa.Table) -> pa.Table:
        chunk = Chunk(docs, shards, frequent)
        counts, back = np.zeros(len(chunk.words), np.int64), np.zeros(len(chunk.words), np.uint16)
        seen = np.zeros(len(chunk.first), np.uint16)
        rows = {r["shard"]: r for r in answers.to_pylist()}
        for s, w, p in chunk.parts:
            seen[p] = np.frombuffer(rows[s]["seen"], np.uint16)
            if s < shards:
                counts[w] = np.frombuffer(rows[s]["counts"], np.int64)
                back[w] = np.frombuffer(rows[s]["back"], np.uint16)
        alone = (counts + ADDED) / (tokens + ADDED * (distinct_words + 1))
        left, scale = restored(back), np.ones(len(back))
        for i in np.flatnonzero(np.isin(chunk.words, frequent)):
            if fan := fans.get(int(chunk.words[i].view(np.int64)), 0):
                left[i], scale[i] = fan / (counts[i] + fan), WHOLE / (counts[i] + fan)
        together = restored(seen) * scale[chunk.first] + left[chunk.first] * alone[chunk.second]
        starts = np.cumsum(chunk.sizes) - chunk.sizes
        total = lambda by_pair: np.add.reduceat(by_pair[chunk.pair_of_token], starts)
        return pa.table(
            {
                "doc_id": pa.array(chunk.ids, pa.int64()),
                "held_out": chunk.held_out,
                "n_tokens": chunk.sizes,
                "n_known": total((counts > 0).astype(np.int64)[chunk.second]),
                "train_tokens": np.full(len(chunk.ids), tokens, np.int64),
                "base_score": total(np.log10(alone)[chunk.second]),
                "score": total(np.log10(together)),
            }
        )

    return score


def score_texts(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document the log10 probabilities of its text; those with crc32(doc_id) % 10 = 0 are held out of training."""
    spark = docs.sparkSession
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    size = docs.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    chunks = size // CHUNK_BYTES + 1
    shards = chunks // 8 + 8
    dealt = docs.withColumn("chunk", F.pmod(F.xxhash64("doc_id"), F.lit(chunks)).cast("int"))

    frequent = frequent_words(docs)
    folder = new_work_dir(spark, "model-answers")
    questions = dealt.groupBy("chunk").applyInArrow(asker(shards, frequent), QUESTION)
    questions.groupBy("shard").applyInArrow(answerer(shards), ANSWER).write.parquet(folder)
    answers = spark.read.parquet(folder)
    parts = answers.groupBy("shard").agg(F.max("tokens").alias("t"), F.max("distinct_words").alias("v"))
    tokens, distinct_words = parts.agg(F.coalesce(F.sum("t"), F.lit(0)), F.coalesce(F.sum("v"), F.lit(0))).first()

    fans = dict(answers.select(F.explode("fans").alias("word", "fan")).groupBy("word").agg(F.sum("fan")).collect())

    result = "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    both = dealt.groupBy("chunk").cogroup(answers.drop("fans").groupBy("chunk"))
    return both.applyInArrow(scorer(shards, frequent, fans, tokens, distinct_words), result)


def language_model_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language-model scores of every document."""
    return score_texts(read_table(spark, data_dir, "documents"))
