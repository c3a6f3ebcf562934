"""The command-line runner finds every job and writes a job's result."""

from __future__ import annotations

import os
import tempfile

from reelhouse.__main__ import main


def test_runs_a_job(spark, data_root):
    out = os.path.join(tempfile.mkdtemp(prefix="cli-"), "kpi")
    main(["kpi_completion_rate", os.path.join(data_root, "sf0.001"), out])
    row = spark.read.parquet(out).first()
    assert row.sessions > 0 and 0 <= row.completion_rate <= 1
