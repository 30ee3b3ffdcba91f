"""The command line runs the layer jobs over snapshots of one date."""

from __future__ import annotations

import os

from support import scale_dir
from indicia.cli import main
from indicia.plans import jobs
from indicia.session import load
from indicia.sources import bronze_root, write_snapshot


def test_silver_gold_quality_commands(spark, scratch_dir):
    folder = scale_dir("0.001")
    root = os.path.join(scratch_dir, "lake")
    tables = {"uf": "uf_results", "meta_uf": "uf_targets", "municipio": "municipal_results",
              "meta_municipio": "municipal_targets"}
    for bronze, table in tables.items():
        write_snapshot(load(spark, folder, table), bronze_root(root), bronze, "2024-07-01")
    for command in ("silver", "gold", "quality"):
        assert main([command, "--root", root, "--date", "2024-07-01"]) == 0
    states, municipalities = jobs.read_silver(spark, root, "2024-07-01")
    assert states.count() > 0 and municipalities.count() > 0
    report = jobs.read_quality_suite(spark, root, "2024-07-01")
    assert report.select("check_name").distinct().count() == 8
