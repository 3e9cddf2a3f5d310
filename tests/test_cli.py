"""The command line runs a job and stores its answer in a new folder."""

from __future__ import annotations

import os
import tempfile

from emporium.__main__ import main


def test_job_answer_is_written_as_parquet(spark, small_dir):
    out = os.path.join(tempfile.mkdtemp(prefix="emporium-cli-"), "answer")
    assert main(["job", "customer_loyalty", small_dir, "--out", out]) == 0
    rows = spark.read.parquet(out).collect()
    assert {r.customer_type for r in rows} <= {"Repeat Customer", "One-time Buyer"} and rows


def test_unknown_job_is_refused(spark, small_dir):
    assert main(["job", "no_such_job", small_dir]) == 2
