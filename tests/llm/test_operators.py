"""The text operators against brute force, on small made-up tables with odd rows."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import struct
import time
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabulon.llm import bpe, language_model, line_dedup, main_text, near_duplicates, nearest, packing, quality, secrets, token_counts
from tabulon.llm.encoders import tokenizer_path
from tabulon.sources.workdir import new_work_dir

PROSE = "the boat and the harbour lay still in the morning and a gull was on the wall by the sea for an hour"
# Made-up texts; the credentials in them are invented for the test.
TEXTS = {
    1: None,
    2: "",
    3: " \n\t ",
    4: "word",
    5: "a b c a b c a b c",
    6: "token = token = abcdefghi AKIA" + "Q7" * 9 + " é😀 " + "0af3" * 8,
    7: "secret=abcdefg " * 3000,
    8: (PROSE + "\n") * 3 + "x <|endoftext|> y  \n\n  z's ՘ 中文",
    9: " ".join(f"{PROSE} {i}" for i in range(40)),
    10: " ".join(f"{PROSE} {i}" for i in range(40)),
    11: " ".join(f"{PROSE} {i}" for i in range(39)) + " then the tide came in",
    12: "z" * 50_000,
}


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "clash", "clash") for i, t in TEXTS.items()]
    return spark.createDataFrame(rows, "doc_id long, text string, spans string, kept string").cache()


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def rows_by(df, key="doc_id"):
    return {r[key]: r for r in df.collect()}


def test_quality_measures(docs):
    found = rows_by(quality.quality_report(docs))
    for i, text in TEXTS.items():
        words = words_of(text)
        windows = list(zip(words, words[1:], words[2:]))
        often = Counter(windows)
        covered = {k + j for k, w in enumerate(windows) if often[w] > 1 for j in range(3)}
        lines = [x for x in (text or "").split("\n") if words_of(x)]
        want = (len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(covered))
        assert tuple(found[i][c] for c in ("n_words", "word_chars", "n_dup_lines", "n_repeat_words")) == want, i


def test_base_secrets(docs):
    assigned = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
    found = rows_by(secrets.secret_report(docs))
    for i, text in TEXTS.items():
        text = text or ""
        spans = [(m.start(), 0, m.end()) for m in assigned.finditer(text) if len(m[2]) >= 6]
        spans += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
        spans += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
        plain = ",".join(f"{('assign', 'access', 'hex')[k]}:{a}:{b}" for a, k, b in sorted(spans))
        assert found[i].base_sha256 == hashlib.sha256(plain.encode()).hexdigest(), i
    redacted = rows_by(secrets.redact(docs.select("doc_id", "text")))
    assert "abcdefg" not in redacted[7].text and redacted[9].text == TEXTS[9]


def test_encoding_counts_and_packing_agree_with_the_library(spark, docs):
    from tokenizers import Tokenizer

    path = tokenizer_path()
    library = Tokenizer.from_file(path)
    ids = {i: library.encode(t or "", add_special_tokens=False).ids for i, t in TEXTS.items()}
    decoded = rows_by(bpe.decode(bpe.encode(docs, path), path))
    cache = f"{spark.sparkContext.getCheckpointDir() or spark.conf.get('spark.checkpoint.dir')}/counts-test"
    for _ in range(2):  # the second time every count comes from the cache
        counts = rows_by(token_counts.count_tokens(docs, cache, path))
    assert spark.read.parquet(cache).count() == len({t or "" for t in TEXTS.values()})
    pieces = packing.pack(docs, path).toPandas().sort_values(["sequence_id", "offset"])
    for i, text in TEXTS.items():
        assert decoded[i].ids == struct.pack(f"<{len(ids[i])}I", *ids[i]) and decoded[i].text == (text or "")
        assert counts[i].n_tokens == len(ids[i])
        assert pieces[pieces.doc_id == i].length.sum() == len(ids[i]) + 1
    ends = pieces.groupby("sequence_id").length.cumsum()
    assert ends.max() <= packing.CAPACITY and (ends - pieces.length == pieces.offset).all()


def test_long_white_space_is_encoded_like_any_text(spark):
    from tokenizers import Tokenizer

    texts = ["a" + " " * 2_000_000 + "b", "\n" * 1_500_000, "plain"]
    own = Tokenizer.from_file(tokenizer_path())
    want = [own.encode(t, add_special_tokens=False).ids for t in texts]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    ids = {r.doc_id: np.frombuffer(r.ids, "<u4").tolist() for r in bpe.encode(docs, tokenizer_path()).collect()}
    assert [ids[i] for i in range(3)] == want
    counts = rows_by(token_counts.count_tokens(docs, new_work_dir(spark, "counts"), tokenizer_path()))
    assert [counts[i].n_tokens for i in range(3)] == list(map(len, want))
    packed = Counter()
    for r in packing.pack(docs, tokenizer_path()).collect():
        packed[r.doc_id] += r.length
    assert [packed[i] - 1 for i in range(3)] == list(map(len, want))


def test_only_the_most_frequent_words_are_collected(spark):
    docs = spark.createDataFrame([("a b a c a b d e 5 5 5 5",)], "text string")
    assert sorted(bpe.frequent_words(docs, 3)) == [" a", " b"]  # c, d and e are as frequent as each other
    assert bpe.frequent_words(docs, 0) == [] and len(bpe.frequent_words(docs, 9)) == 5


def test_redaction_takes_secrets_only(spark):
    # Made-up credentials and look-alikes too short to be any.
    real, short = f"password: hunter22 AKIA{'Q7' * 9} gho_{'K7' * 20}", "AKIA1 xoxb-1 gho_x token=abc"
    rows = [(1, f"{real} {short}", "kept", 1), (2, None, None, 2), (3, short, "x", 3), (4, "", "y", 4)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, spans string, kinds long")
    found = secrets.redact(docs)
    assert found.columns == docs.columns
    assert {tuple(r) for r in found.collect()} == {(1, f"password: [secret] [secret] [secret] {short}", "kept", 1), *rows[1:]}


def test_lines_within_an_edit(spark):
    long = "the quick gull flew over the harbour wall at dawn today"
    rows = [(1, f"{long}\nshort"), (2, f"short\n{long[:20]}{long[21:]}"), (3, f"{long}!\n{long}?\nnew line of some length"), (4, None)]
    found = rows_by(line_dedup.line_report(spark.createDataFrame(rows, "doc_id long, text string")))
    assert [found[i].repeated for i in (1, 2, 3, 4)] == [[], [0, 1], [0, 1], []]


@pytest.mark.parametrize("edits", [1, 2])
def test_lines_that_begin_alike_are_all_compared(spark, edits):
    endings = [f"{i:03d}"[: 2 + i % 2] + "x" * (i % 3) for i in range(0, 400, 3)]
    lines = sorted({f"{PROSE} {e}" for e in endings})

    def near(a, b):
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            last, row[0] = row[0], i
            for j, y in enumerate(b, 1):
                last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
        return row[-1] <= edits

    tails = [x[len(PROSE) :] for x in lines]
    links = [sum(near(a, b) for b in tails) - 1 for a in tails]
    found = rows_by(line_dedup.line_report(spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string"), edits))
    assert [found[i].n_links for i in range(len(lines))] == links
    assert [found[i].n_repeated for i in range(len(lines))] == [int(any(near(a, b) for b in tails[:i])) for i, a in enumerate(tails)]


@pytest.mark.parametrize("letters", ["ab", "abcdefgh"])
def test_short_lines_equal_brute_force(spark, letters):
    """Lines of a few letters differ in one place in every way, doubled letters included."""
    dice = random.Random(3)
    lines = ["".join(dice.choice(letters) for _ in range(dice.randint(0, 5))) for _ in range(160)]
    near = lambda a, b: a == b or any(
        a[:i] + a[i + 1 :] in (b, b[:i] + b[i + 1 :]) or a == b[:i] + b[i + 1 :] for i in range(max(len(a), len(b)))
    )
    different = set(lines) - {""}
    links = [x and sum(near(x, y) for y in different) - 1 for x in lines]
    found = rows_by(line_dedup.line_report(spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string")))
    assert [found[i].n_links for i in range(len(lines))] == [n or 0 for n in links]
    assert [found[i].n_repeated for i in range(len(lines))] == [int(x != "" and any(y and near(x, y) for y in lines[:i])) for i, x in enumerate(lines)]


def test_longer_lines_need_no_more_joins(spark, capsys):
    """Longer lines take more rounds, but what these find is joined once."""
    joins = []
    for size in (5, 300):
        texts = spark.createDataFrame([(i, i, "x" * size + end) for i, end in enumerate("abcd")], "line_id long, place long, line string")
        pairs, _ = line_dedup.narrowed(texts, spark.createDataFrame([], "a long, b long"))
        pairs.explain()
        joins.append(capsys.readouterr().out.count("Join"))
    assert joins[0] == joins[1] > 0


def test_repeated_lines_go_whatever_their_share(spark):
    one, two = f"{PROSE} one", f"{PROSE} and two more"
    rows = [(1, f"{one}\n{two}"), (2, f"{one}\n{two}\nnew"), (3, f"{one}\n{two}\nnew"), (4, f"{one}\n{two}"), (5, None)]
    found = rows_by(line_dedup.without_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")))
    assert {i: r.text for i, r in found.items()} == {1: rows[0][1], 2: "new", 3: "new", 4: rows[0][1], 5: None}


def test_main_text_without_surroundings():
    tree = main_text.grow_labelled()
    page = (
        "<title>t</title><nav><a href=/>Home</a></nav><div class='cookie-notice'><p>We use cookies to serve you better</p></div>"
        f"<article><h1>A &amp; B</h1><p>{PROSE}<p>Short.</p><div id=comments><p>{PROSE}</p></div></article><footer>Imprint</footer>"
    )
    assert main_text.main_text(page, tree) == f"A & B\n{PROSE}\nShort."
    assert main_text.main_text(None, tree) == main_text.main_text("<p", tree) == ""


@pytest.mark.parametrize(
    "page",
    [
        '<div class="post comments-open">{}</div>',
        '<div class="search-results"><article>{}</article></div>',
        "<article><svg/>{}</article>",
        "<article><h1 class='title'>{}</h1></article><div class='widget-area'>Most read</div><div id=cookie-notice>We use cookies</div>",
        "<div class='comments'><article class='comment-body'>First!</article></div><main>{}</main>",
        "<aside><article>Another story that you may like to read</article></aside><article>{}</article>",
    ],
)
def test_article_among_names_that_look_like_surroundings(page):
    article = f"<p>{PROSE}</p><p>{PROSE} &amp; then   home</p>"
    assert main_text.main_text(page.format(article), main_text.grow_labelled()) == f"{PROSE}\n{PROSE} & then home"


@pytest.mark.parametrize("piece", ["<div ", "<div>", "<a href='x", '<p class="', "<!x ", "<aaaa", "<div></i>", "</div", "<svg"])
def test_broken_pages_take_no_longer(piece):
    start = time.process_time()
    main_text.main_text(f"<article>{PROSE}</article>" + piece * 100_000 + "</b></div>", main_text.grow_labelled())
    assert time.process_time() - start < 3


@pytest.mark.parametrize("chunk_bytes, frequent", [(8_000_000, 100), (3000, 2)])
def test_language_model_scores(docs, monkeypatch, chunk_bytes, frequent):
    """In one chunk and in many, with many and with few words whose successors are split."""
    monkeypatch.setattr(language_model, "CHUNK_BYTES", chunk_bytes)
    monkeypatch.setattr(language_model, "FREQUENT", frequent)
    found = rows_by(language_model.score_texts(docs))
    tokens = {i: [*(t or "").encode().lower().split(), b"\n"] for i, t in TEXTS.items()}
    trained = [i for i in tokens if not found[i].held_out]
    one = Counter(w for i in trained for w in tokens[i])
    two = Counter(p for i in trained for p in zip([b"\n", *tokens[i]], tokens[i]))
    fan, total = Counter(a for a, _ in two), sum(one.values())
    alone = lambda w: (one[w] + 0.1) / (total + 0.1 * (len(one) + 1))
    for i, text in tokens.items():
        pairs = list(zip([b"\n", *text], text))
        want = sum(math.log10((two[a, b] + fan[a] * alone(b)) / (one[a] + fan[a]) if one[a] else alone(b)) for a, b in pairs)
        assert math.isclose(found[i].base_score, sum(math.log10(alone(w)) for w in text), rel_tol=1e-9)
        assert abs(found[i].score - want) <= 0.0005 * len(text)  # probabilities are quantised


def test_rising_sequences_are_compact():
    """Values come back, and successors are found, from about two bits a value beside the low ones."""
    rng = np.random.default_rng(1)
    for values in (np.unique(rng.integers(0, 2**63, 50_000)), np.sort(rng.integers(0, 90, 5000)), np.array([0]), np.array([2**64 - 1], np.uint64)):
        values = values.astype(np.uint64)
        rising = language_model.Monotone(values, language_model.Levels())
        n = len(values)
        assert (rising.values(np.arange(n)) == values).all()
        wanted = np.concatenate([values, values[:-1] + np.uint64(1)])
        at = rising.successor(wanted, np.zeros(len(wanted), np.int64), np.full(len(wanted), n))
        assert (at == np.searchsorted(values, wanted)).all()
        assert rising.high.nbytes + sum(b.nbytes for b in rising.before) <= n + 64


def test_near_duplicate_groups(docs):
    found = rows_by(near_duplicates.near_duplicates(docs))
    assert {i: r.component_id for i, r in found.items()} == {i: 9 if i in (9, 10, 11) else i for i in TEXTS}
    assert found[2].n_shingles == 0 and found[4].n_shingles == 1


def test_large_group_of_near_duplicates_equals_brute_force(spark):
    """A family of texts that each change one word, and a chain whose ends are alike only through the middle."""
    base = [f"w{i}" for i in range(90)]
    texts = {i: [*base[:i], f"x{i}", *base[i + 1 :]] for i in range(60)}
    texts |= {100 + i: [f"c{j}" for j in range(6 * i, 6 * i + 80)] for i in range(8)}
    sets = {i: set(zip(t, t[1:])) for i, t in texts.items()}
    root = {i: i for i in texts}
    for _ in texts:
        for i, a in sets.items():
            root[i] = min(root[j] for j, b in sets.items() if 100 * len(a & b) >= 80 * len(a | b))
    df = spark.createDataFrame([(i, " ".join(t)) for i, t in texts.items()], "doc_id long, text string")
    found = rows_by(near_duplicates.near_duplicates(df, words=2))
    assert {i: r.component_id for i, r in found.items()} == root


def edited(rng, words, changes, name):
    """``words`` with some of them replaced by new ones."""
    words = list(words)
    for at in rng.choice(len(words), changes, replace=False):
        words[at] = f"{name}_{at}"
    return " ".join(words)


def test_copies_alike_only_to_their_original_are_one_group(spark):
    rng = np.random.default_rng(5)
    base = [f"w{i}" for i in range(300)]
    rows = [(700, " ".join(base)), *((i, edited(rng, base, 13, i)) for i in range(1200) if i != 700)]
    found = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), words=2)
    assert {r.component_id for r in found.collect()} == {0}


def test_groups_in_long_buckets_equal_brute_force(spark):
    """Several originals that are somewhat alike, each with copies around the threshold."""
    rng = np.random.default_rng(6)
    base = [f"w{i}" for i in range(200)]
    originals = [edited(rng, base, 9, f"o{k}").split() for k in range(12)]
    texts = [edited(rng, originals[i % 12], 5 + i % 9, i) for i in range(480)]
    sets = [set(zip(t.split(), t.split()[1:])) for t in texts]
    holds = np.zeros((len(texts), len(code := {p: k for k, p in enumerate(set().union(*sets))})), np.float32)
    for i, s in enumerate(sets):
        holds[i, [code[p] for p in s]] = 1
    common, sizes = holds @ holds.T, holds.sum(axis=1)
    alike = 100 * common >= 80 * (sizes[:, None] + sizes - common)
    root = np.arange(len(texts))
    for _ in texts:
        root = np.where(alike, root, len(texts)).min(axis=1)
    assert 12 < len(set(root)) < 400
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = rows_by(near_duplicates.near_duplicates(df, words=2))
    assert [found[i].component_id for i in range(len(texts))] == root.tolist()


def test_merged_stars_connect_the_same_documents(spark):
    links = [(c, m, m) for m in range(10, 40) for c in range(m % 3, 8)]
    merged = near_duplicates.merged_stars(spark.createDataFrame(links, "a long, b long, member long")).distinct()
    assert merged.count() == 30 + 7 + 6 + 5
    assert {r.root for r in near_duplicates.components(merged).collect()} == {0}


def test_top_k_is_exact(spark):
    rng = np.random.default_rng(3)
    vectors = [(i, [float(x) for x in rng.normal(size=8)]) for i in range(300)]
    vectors += [(300, vectors[0][1]), (301, None), (302, [None] * 8), (303, [float("nan")] * 8)]
    df = spark.createDataFrame(vectors, "vec_id long, embedding array<double>")
    got = {(r.query_id, r["rank"], r.vec_id, r.score) for r in nearest.top_k(df, F.col("vec_id") % 100 == 0).collect()}
    whole = np.floor(np.array([v for _, v in vectors[:301]]) * 1024).astype(int)
    for q in (0, 100, 200, 300):
        scores = whole @ whole[q]
        best = sorted((-s, i) for i, s in enumerate(scores) if i != q)[:10]
        assert {(q, r + 1, i, -s) for r, (s, i) in enumerate(best)} <= got
    assert len(got) == 40


def test_empty_tables(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    path = tokenizer_path()
    for result in (
        quality.quality_report(empty),
        secrets.secret_report(empty),
        bpe.encode(empty, path),
        packing.pack(empty, path),
        line_dedup.line_report(empty),
        language_model.score_texts(empty),
        near_duplicates.near_duplicates(empty),
        nearest.top_k(spark.createDataFrame([], "vec_id long, embedding array<float>"), F.col("vec_id") % 100 == 0),
    ):
        assert result.count() == 0


def test_copies_without_or_with_the_same_number_are_reduced_to_one(spark):
    import corpus_pipeline

    rows = [(None, PROSE), (None, PROSE), (None, TEXTS[5]), (3, TEXTS[9]), (3, TEXTS[9]), (None, TEXTS[9])]
    kept = corpus_pipeline.near_copies(spark, spark.createDataFrame(rows, "doc_id long, text string"), "")
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([(None, PROSE), (None, TEXTS[5]), (3, TEXTS[9])], key=str)


def test_pipeline_stages_keep_the_columns(spark, data_root):
    import corpus_pipeline

    docs = spark.read.parquet(os.path.join(data_root, "sf0.001", "documents.parquet"))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        result = stage(spark, docs, data_root)
        assert result.dtypes == docs.dtypes and 0 < result.count() <= docs.count(), name
