"""Drawing, mixing and certifying documents, against brute force on small made-up tables."""

from __future__ import annotations

import hashlib
import math
import os
import re
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tabulon.llm import importance, merkle, mixing

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, rank string, position string"


def table(spark, texts_of):
    """Made-up documents by source, with columns that clash with names the operators use."""
    rows = [(s, t) for s, texts in texts_of.items() for t in texts]
    return spark.createDataFrame([(i, t, None if i % 3 else "en", s, len(t or ""), "x", "y") for i, (s, t) in enumerate(rows)], SCHEMA)


TEXTS = {
    "b": [f"Harbour {'Boat ' * (i % 9)}quay {i}" for i in range(300)],
    "a": ["one", None, "", " \t", "Ünïcode £5 中文 x" * 3],
    None: ["no source", "no source"],
    "é": ["tide " * 2000],
}


@pytest.fixture(scope="module")
def docs(spark):
    return table(spark, TEXTS).cache()


def test_table_interns_ngrams_that_share_slots():
    found = [str(i % 700).encode() for i in range(2100)] * 2 + [b""]
    held = importance.NgramTable(found, 10**9)
    names = {}
    for slot, name in zip(held.slots.tolist(), found, strict=True):
        assert names.setdefault(slot, name) == name
        assert held.bucket[slot] == zlib.crc32(name) % 10**9
    assert len(names) == 701 and {names[s]: int(held.count[s]) for s in names} == Counter(found)


@pytest.mark.parametrize("longest", [1, 2])
def test_draw_equals_brute_force(spark, docs, longest):
    target = spark.createDataFrame([("Boat QUAY boat",), (None,), ("the quay 7",)], "text string")
    features = {}
    for r in [*docs.collect(), *target.collect()]:
        low = re.sub("[A-Z]", lambda m: m[0].lower(), r.text or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", low)
        grams = [" ".join(words[i:i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]
        features.setdefault("doc_id" in r, []).append((len(words), [zlib.crc32(g.encode()) % 10000 for g in grams]))
    s, t = (Counter(b for _, own in features[side] for b in own) for side in (True, False))
    all_s, all_t = s.total(), t.total()
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (all_s + 10000) / ((s[b] + 1) * (all_t + 10000))))
    want, eligible = {}, []
    for i, (n_words, own) in enumerate(features[True]):
        h = int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        weight = sum(map(gain, own))
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        want[i] = [len(own), weight, score, None]
        if n_words >= 5:
            eligible.append((-score, i))
    for rank, (_, i) in enumerate(sorted(eligible)[: 30 * len(eligible) // 100], 1):
        want[i][3] = rank
    found = importance.resample(docs, target, longest=longest, min_words=5, percent=30).collect()
    assert {r.doc_id: [r.n_features, r.weight, r.score, r["rank"]] for r in found} == want


def test_mix_meets_its_targets(spark, docs):
    sizes = [len(re.findall(r"[^\x20\x09-\x0D]+", r.text or "")) for r in docs.orderBy("doc_id").collect()]
    found = {r.doc_id: r for r in mixing.mix(docs).collect()}
    assert [found[i]["size"] for i in range(len(sizes))] == sizes
    sources = {}
    for r in docs.collect():
        sources.setdefault(r.source, []).append(found[r.doc_id])
    own = {s: sum(r["size"] for r in rows) for s, rows in sources.items()}
    # By hand: a (weight 5), é (1) and documents without a source (5) reach twice their size, b takes the rest.
    order, weights = ["a", "b", "é", None], [5, 2, 1, 5]
    total, targets, open_sources = 1.5 * sum(own.values()), {}, dict(zip(order, weights))
    while open_sources:
        level = (total - sum(targets.values())) / sum(open_sources.values())
        full = [s for s, w in open_sources.items() if w * level >= 2 * own[s]]
        targets |= {s: 2 * own[s] for s in full} or {s: w * level for s, w in open_sources.items()}
        open_sources = {s: w for s, w in open_sources.items() if s not in targets}
    for source, rows in sources.items():
        assert all(r.source_size == own[source] and r.target == pytest.approx(targets[source]) for r in rows)
        assert all(r.taken == r.copies * r["size"] and 0 <= r.copies <= 2 for r in rows)
        assert abs(sum(r.taken for r in rows) - targets[source]) <= min(r["size"] for r in rows if r["size"]) or len(rows) == 1
    assert {r.doc_id: r.copies for r in mixing.mix(docs.repartition(3)).collect()} == {i: r.copies for i, r in found.items()}


def test_rates_rise_or_fall_with_size(spark):
    """Rates are exponential in the size, up to the limit."""
    sizes = spark.createDataFrame([("s", n, 3) for n in (1, 10, 50, 100)], "source string, size long, n long")
    for target in (20.0, 300.0, 700.0, 960.0):
        targets = spark.createDataFrame([("s", 483, 100, target)], "source string, source_size long, largest long, target double")
        rates = {r["size"]: r.rate for r in mixing.tilted_rates(sizes, targets, 2).collect()}
        assert sum(3 * n * rate for n, rate in rates.items()) == pytest.approx(target, abs=0.5)
        tilts = [math.log(rate) / n for n, rate in rates.items() if rate < 2]
        assert max(tilts) == pytest.approx(min(tilts))


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def joined(nodes):
    """The levels of a tree over ``nodes`` by brute force, lowest first."""
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([sha("".join(levels[-1][i:i + 16])) for i in range(0, len(levels[-1]), 16)])
    return levels


def test_manifest_equals_brute_force(docs):
    rows = sorted(docs.collect(), key=lambda r: (r.source is not None, (r.source or "").encode(), r.doc_id))
    part = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    leaf = lambda r, text: sha("".join(map(part, (r.doc_id, r.source, r.lang, r.n_chars, text))))
    by_source = {}
    for r in rows:
        by_source.setdefault(r.source, []).append(leaf(r, r.text))
    trees = {s: joined(leaves) for s, leaves in by_source.items()}
    top = joined([levels[-1][0] for levels in trees.values()])
    found = {r.doc_id: r for r in merkle.manifest(docs, merkle.lower_case_fifth(docs)).collect()}
    assert len(found) == len(rows)
    at = Counter()
    for r in rows:
        got, siblings = found[r.doc_id], ""
        hit = zlib.crc32(str(r.doc_id).encode()) % 5 == 0 and r.text is not None
        now = leaf(r, re.sub("[A-Z]", lambda m: m[0].lower(), r.text) if hit else r.text)
        assert got.leaf == leaf(r, r.text)
        for levels, place in ((trees[r.source], at[r.source]), (top, list(trees).index(r.source))):
            for level in levels[:-1]:
                first = place // 16 * 16
                run = level[first:first + 16]
                siblings += "".join(run[: place - first] + run[place - first + 1 :])
                run[place - first] = now
                now, place = sha("".join(run)), place // 16
        at[r.source] += 1
        assert (got.subroot, got.root, got.proof_sha256, got.folded_root) == (trees[r.source][-1][0], top[-1][0], sha(siblings), now)
        assert got.verified == (now == top[-1][0])
    assert {r.verified for r in found.values()} == {True, False}


def test_a_single_leaf_is_the_root(spark):
    only = merkle.manifest(table(spark, {"s": ["text"]})).first()
    assert only.leaf == only.subroot == only.root == only.folded_root and only.verified and only.proof_sha256 == sha("")


def test_empty_tables(spark, docs):
    empty = docs.limit(0)
    assert importance.resample(empty, empty).count() == mixing.mix(empty).count() == merkle.manifest(empty).count() == 0


def test_whole_table(spark, data_root):
    data_dir = os.path.join(data_root, "odd")
    n = spark.read.parquet(f"{data_dir}/documents.parquet").count()
    for job in (importance.importance_job, mixing.mixing_job, merkle.manifest_job):
        assert job(spark, data_dir).filter(F.col("doc_id").isNotNull()).count() == n
