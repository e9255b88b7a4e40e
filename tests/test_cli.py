"""The command-line runner and the work-folder helper."""

from __future__ import annotations

import os

import pytest

from tabulon.__main__ import main
from tabulon.sources import files
from tabulon.sources.workdir import new_work_dir, shared_root


def test_runner_writes_a_job_result(spark, data_root, tmp_path):
    out = str(tmp_path / "totals")
    main(["tabulon.plans.cases:case_totals_job", os.path.join(data_root, "sf0.001"), out, "--format", "csv"])
    back = files.read_csv_header(spark, out)
    assert back.columns == ["province", "city", "TotalConfirmed", "MaxFromOneConfirmedCase"]
    assert back.count() > 0


def test_runner_needs_a_function_path(data_root, tmp_path):
    with pytest.raises(SystemExit):
        main(["tabulon.plans.cases", os.path.join(data_root, "sf0.001"), str(tmp_path / "x")])


def test_work_dirs_are_fresh_and_under_the_shared_root(spark):
    a, b = new_work_dir(spark, "job"), new_work_dir(spark, "job")
    assert a != b and a.startswith(shared_root(spark)) and b.startswith(shared_root(spark))


def test_runner_writes_nested_results_as_csv(spark, data_root, tmp_path):
    out = str(tmp_path / "kpis")
    main(["tabulon.plans.orders:department_kpis_job", os.path.join(data_root, "sf0.001"), out, "--format", "csv"])
    first = files.read_csv_header(spark, out).first()
    assert first["product_catalogue"].startswith("[")
