"""tabulon: batch and streaming analytics written as Spark DataFrame jobs.

The library reads, writes and converts CSV, Parquet, ORC, JSON and text data,
reshapes flat and nested records, and runs sales, case-count, transaction and
word-frequency reports.  Every job is a composition of built-in Spark
operators, so Catalyst plans it and Tungsten runs it in the JVM.

Layout:

* ``tabulon.functions`` - column expressions (timestamp parsing, calendar
  parts, strict number parsing, money rounding, tokenizing).
* ``tabulon.operators`` - reusable DataFrame operators (latest version per
  key, top-k with ties, running trends, keyed tables).
* ``tabulon.sources`` - readers, writers and format conversion.
* ``tabulon.plans`` - the analytics jobs, each a ``DataFrame -> DataFrame``
  transform plus a ``*_job(spark, data_dir)`` entry point.
* ``tabulon.streaming`` - Structured Streaming versions of the order and word
  jobs, restartable from their checkpoints.

``python -m tabulon package.module:job data_dir out`` runs any job from the
command line and writes its result.
"""

__version__ = "0.1.0"
