"""Run one job from the command line and write its result.

    python -m tabulon tabulon.plans.orders:department_kpis_job /data/warehouse /data/reports/kpis
    python -m tabulon tabulon.plans.cases:case_totals_job /data/warehouse /data/reports/totals --format csv

The job is any ``function(spark, data_dir) -> DataFrame``; its result is
written to the output path in the chosen format and save mode (nested
columns as JSON text in CSV).  Spark
settings come from ``spark-submit`` / ``spark-defaults.conf`` as usual.
"""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import SparkSession

from tabulon.sources.files import FORMATS, SAVE_MODES, flatten_for_csv, write_format


def _load(target: str):
    module_name, _, attr = target.partition(":")
    if not attr:
        raise SystemExit("job must be given as package.module:function")
    return getattr(importlib.import_module(module_name), attr)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m tabulon", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="package.module:function taking (spark, data_dir)")
    parser.add_argument("data_dir", help="folder holding <table>.parquet inputs")
    parser.add_argument("out", help="output path of the result")
    parser.add_argument("--format", default="parquet", choices=[f for f in FORMATS if f != "text"])
    parser.add_argument("--mode", default="errorifexists", choices=SAVE_MODES)
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"tabulon {args.job}").getOrCreate()
    result = _load(args.job)(spark, args.data_dir)
    if args.format == "csv":
        result = flatten_for_csv(result)
    options = {"header": "true"} if args.format == "csv" else {}
    write_format(result, args.out, args.format, args.mode, **options)


if __name__ == "__main__":
    main()
