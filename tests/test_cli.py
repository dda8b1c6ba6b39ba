"""The command-line runner."""

from __future__ import annotations

import os
import tempfile

from vigil.__main__ import main


def test_runs_a_job_with_parameters(spark, sf_small):
    out = os.path.join(tempfile.mkdtemp(prefix="cli-"), "alerts")
    main(["location_alerts", sf_small, out, "--param", "threshold=1",
          "--param", "window_seconds=120"])
    assert spark.read.parquet(out).where("visit_count <= 1").count() == 0
    assert spark.read.parquet(out).count() > 0
