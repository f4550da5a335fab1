"""The shared work folder for stateful jobs."""

from __future__ import annotations

import subprocess
import sys

from flightlens.session import work_root


def test_checkpoint_folder_is_set(spark):
    work_root(spark)
    assert spark.sparkContext.getCheckpointDir() is not None


NEW_SESSION = """
import sys
from flightlens.plans import network
from flightlens.session import build_session

spark = build_session("local[2]", shuffle_partitions=2, extra={
    "spark.ui.enabled": "false", "spark.sql.warehouse.dir": sys.argv[2]})
assert network.route_connected_components(spark, sys.argv[1]).count() > 0
"""


def test_iterative_queries_run_in_a_new_session(small, scratch):
    subprocess.run([sys.executable, "-c", NEW_SESSION, small, f"{scratch}/warehouse"], check=True, timeout=300)
