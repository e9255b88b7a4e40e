"""Secret scans through an inverted index of trigrams.

Every rule is a regular expression.  From it follows a Boolean query over
trigrams that any match must contain, such as (pas and ass and ssw ...) or
(tok and oke and ken).  The index holds one row per document and query
trigram; intersecting its postings by document yields the candidates of each
rule, and only those are matched against the expression.  A rule without
mandatory trigrams, such as a run of hex digits, reads every text.

Defined results: offsets count code points, ends are exclusive; a null or empty
text has no spans; equal rows get equal results; texts are read whole; an empty
table gives an empty result.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulon.llm.quality import bind
from tabulon.sources.tables import read_table
from tabulon.sources.workdir import new_work_dir


class Rule(NamedTuple):
    """``pattern`` finds a secret if its group ``value`` has ``least`` characters.

    Redaction replaces ``redacted_pattern`` (by default ``pattern``) with ``redacted``.
    """

    kind: str
    pattern: str
    value: int
    least: int
    redacted: str = "[secret]"
    redacted_pattern: str | None = None


ASSIGNED = r"""((?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?)"""

BASE_RULES = (
    Rule("assign", ASSIGNED + "([A-Za-z0-9+/_.=-]+)", 2, 6, "$1[secret]", ASSIGNED + "[A-Za-z0-9+/_.=-]{6,}"),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 20, redacted_pattern=r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}", 0, 24),
)
RULES = (
    *BASE_RULES,
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----[A-Za-z0-9+/=\s]*", 0, 27),
    Rule("code_host", r"gh[pousr]_[A-Za-z0-9]{36,}", 0, 40),
    Rule("chat_bot", r"xox[abprs]-[A-Za-z0-9-]{10,}", 0, 15),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{4,}\.[A-Za-z0-9_-]{10,}", 0, 30),
)


def mandatory_strings(pattern: str) -> list[list[str]]:
    """Alternatives, each a list of lower-case strings that a match of ``pattern`` contains in order.

    Character classes, repeats and everything else that isn't a plain letter
    end the current string, which only ever makes the query weaker.
    """
    from re import _constants as op
    from re import _parser

    def walk(nodes, heads: list[list[str]]) -> list[list[str]]:
        for kind, value in nodes:
            if kind is op.LITERAL:
                heads = [[*h[:-1], h[-1] + chr(value).lower()] for h in heads]
            elif kind is op.SUBPATTERN:
                heads = walk(value[-1], heads)
            elif kind is op.BRANCH:
                heads = [x for branch in value[1] for x in walk(branch, heads)]
            elif kind is op.MAX_REPEAT and value[:2] == (0, 1):
                heads = [*heads, *walk(value[2], heads)]
            else:
                heads = [[*h, ""] for h in heads]
        return heads

    return walk(_parser.parse(pattern), [[""]])


def trigram_query(pattern: str) -> list[set[str]] | None:
    """Alternatives, each a set of trigrams that a match needs together; None if some match needs none."""
    found = [{s[i : i + 3] for s in strings for i in range(len(s) - 2)} for strings in mandatory_strings(pattern)]
    return [a for i, a in enumerate(found) if a not in found[:i]] if all(found) else None


def trigram_index(docs: DataFrame, trigrams: Sequence[str]) -> DataFrame:
    """The postings (trigram, doc_id) of ``trigrams``, matched without regard to case."""
    present = F.filter(F.array(*map(F.lit, trigrams)), lambda g: F.contains(F.col("low"), g))
    return docs.select("doc_id", F.lower("text").alias("low")).select(F.explode(present).alias("trigram"), "doc_id")


def candidates(index: DataFrame, queries: dict[str, list[set[str]]]) -> DataFrame:
    """Per document, the kinds whose trigram query its postings satisfy; documents without any are left out."""
    holds = lambda a: F.size(F.array_intersect("has", F.array(*map(F.lit, sorted(a))))) == len(a)
    met = [F.when(F.exists(F.array(*map(holds, query)), lambda x: x), F.lit(kind)) for kind, query in queries.items()]
    own = index.groupBy("doc_id").agg(F.collect_set("trigram").alias("has"))
    return own.select("doc_id", F.array_compact(F.array(*met)).alias("kinds")).filter(F.size("kinds") > 0)


BLOCK = 1000


def _totals(numbers: Column) -> Column:
    """0 and the running totals of a short array."""
    return F.aggregate(numbers, F.array(F.lit(0)), lambda a, x: F.concat(a, F.array(F.element_at(a, -1) + x)))


def sums_before(numbers: Column) -> Column:
    """For each number the sum of those before it, in blocks so that long arrays aren't copied at each step."""

    def of_blocks(blocks: Column) -> Column:
        totals = F.transform(blocks, _totals)
        return bind(
            totals,
            lambda t: F.flatten(
                F.zip_with(
                    t,
                    F.slice(_totals(F.transform(t, lambda b: F.element_at(b, -1))), 1, F.size(t)),
                    lambda b, start: F.transform(F.slice(b, 1, F.size(b) - 1), lambda x: x + start),
                )
            ),
        )

    last = F.floor((F.size(numbers) - 1) / BLOCK).cast("int")
    return of_blocks(F.transform(F.sequence(F.lit(0), last), lambda b: F.slice(numbers, b * BLOCK + 1, BLOCK)))


def rule_spans(text: Column, rule: Rule, order: int) -> Column:
    """Leftmost non-overlapping matches of ``rule`` as structs (start, order, end)."""
    pattern = F.lit(rule.pattern)

    def located(found: Column) -> Column:
        gaps = F.transform(F.split(text, rule.pattern, -1), F.length)
        sizes = F.transform(found, lambda x: F.length(x))
        values = F.transform(F.regexp_extract_all(text, pattern, F.lit(rule.value)), F.length)
        steps = F.struct(F.slice(gaps, 1, F.size(found)).alias("gaps"), sizes.alias("sizes"), values.alias("values"))

        def spans(s: Column) -> Column:
            before = sums_before(F.zip_with(s.gaps, s.sizes, lambda g, n: g + n))
            return F.filter(
                F.transform(
                    F.arrays_zip(before.alias("before"), s.gaps.alias("gap"), s.sizes.alias("size"), s["values"].alias("value")),
                    lambda x: F.when(
                        x.value >= rule.least,
                        F.struct(
                            (x.before + x.gap).alias("start"), F.lit(order).alias("kind"), (x.before + x.gap + x.size).alias("end")
                        ),
                    ),
                ),
                lambda x: x.isNotNull(),
            )

        return bind(steps, spans)

    none = F.array().cast("array<struct<start:int,kind:int,end:int>>")
    return bind(F.regexp_extract_all(text, pattern, F.lit(0)), lambda f: F.when(F.size(f) > 0, located(f)).otherwise(none))


def find_secrets(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """``docs`` (doc_id, text and others) with ``spans``: sorted structs (start, kind, end), kind numbering ``rules``."""
    queries = {r.kind: q for r in rules if (q := trigram_query(r.pattern))}
    docs = docs.withColumn("text", F.coalesce("text", F.lit("")))
    path = new_work_dir(docs.sparkSession, "secret-candidates")
    index = trigram_index(docs.select("doc_id", "text"), sorted({g for q in queries.values() for a in q for g in a}))
    candidates(index, queries).write.parquet(path)
    found = docs.sparkSession.read.parquet(path).toDF("_candidate", "_kinds")
    joined = docs.join(found, F.col("doc_id").eqNullSafe(F.col("_candidate")), "left")
    spans = [
        F.when(F.array_contains("_kinds", r.kind), rule_spans(F.col("text"), r, i)) if r.kind in queries else rule_spans(F.col("text"), r, i)
        for i, r in enumerate(rules)
    ]
    every = F.sort_array(F.flatten(F.array_compact(F.array(*spans))))
    return joined.withColumn("spans", every).drop("_candidate", "_kinds")


def secret_report(docs: DataFrame, rules: Sequence[Rule] = RULES, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: secrets of each base kind, a digest of the base spans and all spans as text.

    A span reads ``kind:start:end``; spans are ordered by start, then by the
    order of ``rules``, and joined by commas.
    """
    kinds = F.array(*[F.lit(r.kind) for r in rules])
    text = lambda spans: F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", F.get(kinds, s.kind), s.start, s.end)), ","
    )
    base = [r.kind for r in rules if r in BASE_RULES]
    number = {r.kind: i for i, r in enumerate(rules)}
    found = find_secrets(docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")), rules)
    of_kind = lambda *k: F.filter("spans", lambda s: s.kind.isin([number[x] for x in k]))
    return found.select(
        "doc_id",
        *[F.size(of_kind(k)).cast("long").alias(f"n_{k}") for k in base],
        F.sha2(text(of_kind(*base)), 256).alias("base_sha256"),
        text(F.col("spans")).alias("spans"),
    )


def redact(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """``docs`` (doc_id, text and others) with the value of every secret replaced by ``[secret]``.

    Texts without a secret, null ones included, stay as they are, and so do all other columns.
    """
    clean = F.col("text")
    for r in rules:
        clean = F.regexp_replace(clean, r.redacted_pattern or r.pattern, r.redacted)
    others = {c: f"_column{i}" for i, c in enumerate(docs.columns) if c not in ("doc_id", "text")}
    found = find_secrets(docs.withColumn("_missing", F.col("text").isNull()).withColumnsRenamed(others), rules)
    text = F.when(F.size("spans") > 0, clean).when(~F.col("_missing"), F.col("text"))
    return found.withColumn("text", text).select(*[F.col(others.get(c, c)).alias(c) for c in docs.columns])


def secrets_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets found in every document."""
    return secret_report(read_table(spark, data_dir, "documents"))
