"""Daily summaries of a growing table, and tables that go with the application."""

from __future__ import annotations

import math
import os
import statistics
import subprocess
import sys

import pytest


def test_work_tables_go_with_the_application(out_dir):
    code = (
        "from pyspark.sql import SparkSession\n"
        "from prepkit.operators.ordered import work_table\n"
        f"spark = SparkSession.builder.master('local[1]').config('spark.ui.enabled', 'false').config('spark.checkpoint.dir', {out_dir!r}).getOrCreate()\n"
        "print(work_table(spark.range(3)).inputFiles()[0], work_table(spark.range(3)).count())\n"
        "spark.stop()\n"
    )
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    out = subprocess.run([sys.executable, "-c", code], capture_output=True, text=True, timeout=300, env=os.environ | {"PYTHONPATH": root})
    path, count = out.stdout.split()[-2:]
    assert count == "3" and out_dir in path and not os.path.exists(os.path.dirname(path.removeprefix("file://")))
