"""The command line runs a job and writes its result."""

from __future__ import annotations

import tempfile

from peerlytics.__main__ import main
from tests.conftest import data_dir
from tests.helpers import rows


def test_cli_writes_the_result(spark):
    out = tempfile.mkdtemp(prefix="peerlytics-cli-") + "/points"
    assert main(["points_change", data_dir("sf0.001"), out], spark=spark) == 0
    from peerlytics.plans import reports

    assert rows(spark.read.parquet(out)) == rows(reports.run_points_change(spark, data_dir("sf0.001")))
