"""A manifest of a dataset as a tree of SHA-256 digests.

Each document is a leaf.  A source's leaves, ordered by doc_id, are joined in
runs of ``FAN_OUT`` until one digest is left, the source's; the sources' digests
are joined likewise into the root.  A document's proof is all digests its path
up to the root is joined with, so anyone holding root and proof can tell whether
the document has changed.

Folding a leaf up to the root resumes hashing where the leaf comes in: a run
keeps a copy of its hash state before each child, so only the leaf and its right
neighbours are hashed again.  Further up, all leaves of a run share the states.

Every digest is computed over hexadecimal text.  Runs are groups of
``FAN_OUT`` rows, however large a source is, and each level is a table
``FAN_OUT`` times smaller than the one before.

Defined results: a null value is hashed as ``-``; documents without a source
come first, as a source of their own; repeated rows are leaves of their own,
side by side; texts are hashed whole; an empty table gives an empty manifest.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulon.operators.numbering import numbered_rows
from tabulon.sources.tables import read_table
from tabulon.sources.workdir import written

FAN_OUT = 16
COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")
#: Rows of this many runs are folded at once.
RUNS_AT_ONCE = 500


def leaf_digest(*values: Column) -> Column:
    """Digest of the values' lengths in bytes and texts, without anything a value could imitate."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def runs_of(nodes: DataFrame) -> DataFrame:
    """``nodes`` (tree, nodes, position, digest and others) in runs: tree, nodes, run, children in order.

    ``nodes`` is the number of a tree's nodes on this level.
    """
    rest = [c for c in nodes.columns if c not in ("tree", "nodes", "position")]
    run = F.floor(F.col("position") / FAN_OUT).alias("run")
    return nodes.groupBy("tree", "nodes", run).agg(F.sort_array(F.collect_list(F.struct("position", *rest))).alias("children"))


def parents(runs: DataFrame) -> DataFrame:
    """The nodes that runs are joined into; a tree's only node stays as it is."""
    digests = F.col("children.digest")
    joined = F.when(F.col("nodes") == 1, digests[0]).otherwise(F.sha2(F.array_join(digests, ""), 256))
    return runs.select("tree", F.ceil(F.col("nodes") / FAN_OUT).alias("nodes"), F.col("run").alias("position"), joined.alias("digest"))


def grown(nodes: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """All levels of runs above ``nodes``, lowest first, and the top node of every tree."""
    levels = []
    while (nodes.agg(F.max("nodes")).first()[0] or 1) > 1:
        levels.append(written(runs_of(nodes), "runs"))
        nodes = parents(levels[-1])
    return levels, nodes.select("tree", "digest")


def descended(levels: list[DataFrame], tops: DataFrame) -> DataFrame:
    """Every node of the lowest level with its path: per level above it the digests to its left and right.

    ``tops`` holds the paths (tree, position, path and others) of the trees' top nodes.
    """
    for runs in reversed(levels):
        above = tops.withColumnRenamed("position", "run")
        slots = runs.join(above, ["tree", "run"]).select(
            "tree", "nodes", *[c for c in tops.columns if c not in ("tree", "position")],
            F.col("children.digest").alias("digests"), F.posexplode("children").alias("slot", "child"),
        )
        beside = F.struct(
            F.array_join(F.slice("digests", F.lit(1), F.col("slot")), "").alias("left"),
            F.array_join(F.slice("digests", F.col("slot") + 2, F.lit(FAN_OUT)), "").alias("right"),
        )
        path = F.when(F.col("nodes") == 1, F.col("path")).otherwise(F.concat(F.array(beside), F.col("path")))
        tops = slots.withColumn("position", F.col("child.position")).withColumn("path", path).select(tops.columns)
    return tops


def _folded(run: dict) -> Iterator[tuple]:
    """Per leaf of ``run``: doc_id, leaf, digest of its proof, and the root its replacement leads to."""
    digests = [child["digest"] for child in run["children"]]
    state, states = hashlib.sha256(), []
    for digest in digests:
        states.append(state.copy())
        state.update(digest.encode())
    above = [(hashlib.sha256(step["left"].encode()), step["right"].encode()) for step in run["path"]]
    beside = "".join(step["left"] + step["right"] for step in run["path"])
    for slot, child in enumerate(run["children"]):
        right = "".join(digests[slot + 1 :])
        steps = above if run["nodes"] == 1 else [(states[slot], right.encode()), *above]
        now = child["replacement"] or child["digest"]
        for before, after in steps:
            resumed = before.copy()
            resumed.update(now.encode() + after)
            now = resumed.hexdigest()
        proof = hashlib.sha256(("".join(digests[:slot]) + right + beside).encode()).hexdigest()
        yield child["doc_id"], child["digest"], proof, now


def folded_leaves(runs: DataFrame) -> DataFrame:
    """The leaves of ``runs`` with their proofs, each folded up to the root with its replacement, if it has one."""

    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), RUNS_AT_ONCE):
                rows = [(*leaf, run["subroot"], run["root"]) for run in batch.slice(at, RUNS_AT_ONCE).to_pylist() for leaf in _folded(run)]
                names = ["doc_id", "leaf", "proof_sha256", "folded_root", "subroot", "root"]
                types = [pa.int64(), *[pa.string()] * 5]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    columns = "doc_id long, leaf string, proof_sha256 string, folded_root string, subroot string, root string"
    return runs.mapInArrow(fold, columns).select(
        "doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", (F.col("folded_root") == F.col("root")).alias("verified")
    )


def manifest(docs: DataFrame, changed: dict[str, Column] | None = None) -> DataFrame:
    """The manifest of ``docs`` (with ``COLUMNS``), against which ``changed`` documents are verified.

    ``changed`` maps columns to the values they are found with later; by default
    nothing has changed.  Returns per document: leaf, subroot (its source's
    digest), root, proof_sha256 (digest of its proof), folded_root (what the
    found document and the proof lead to) and verified (whether that is the root).
    """
    found = leaf_digest(*[(changed or {}).get(c, F.col(c)) for c in COLUMNS])
    replaced = F.when(F.lit(bool(changed)), found)
    tree = F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit(""))  # no source comes first
    leaves = written(
        docs.select(F.col("doc_id").cast("long").alias("doc_id"), tree.alias("tree"), leaf_digest(*map(F.col, COLUMNS)).alias("digest"), replaced.alias("replacement")),
        "leaves",
    )
    numbered = numbered_rows(leaves, F.col("doc_id"), F.col("digest"), partition_by=["tree"]).withColumnRenamed("group_size", "nodes")
    lowest = written(runs_of(numbered), "leaf-runs")
    levels, subroots = grown(parents(lowest))

    named = written(numbered_rows(subroots, F.col("tree")).withColumnsRenamed({"tree": "source", "group_size": "nodes"}), "subroots")
    top_levels, root = grown(named.select(F.lit("").alias("tree"), "nodes", "position", "digest"))
    no_path = F.array().cast("array<struct<left: string, right: string>>")
    top = root.select("tree", F.lit(0).cast("long").alias("position"), no_path.alias("path"), F.col("digest").alias("root"))
    sources = descended(top_levels, top).drop("tree").join(named, "position")
    tops = sources.select(F.col("source").alias("tree"), F.lit(0).cast("long").alias("position"), "path", "root", F.col("digest").alias("subroot"))
    paths = descended(levels, tops).withColumnRenamed("position", "run")
    return folded_leaves(lowest.join(paths, ["tree", "run"]).select("nodes", "children", "path", "subroot", "root"))


def lower_case_fifth(docs: DataFrame) -> dict[str, Column]:
    """A change to verify against: the texts of about every fifth document in lower case (A-Z only)."""
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    hit = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    return {"text": F.when(hit, F.translate("text", letters, letters.lower())).otherwise(F.col("text"))}


def manifest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The manifest of all documents, checked against a copy in which about every fifth text was changed."""
    docs = read_table(spark, data_dir, "documents")
    return manifest(docs, lower_case_fifth(docs))
