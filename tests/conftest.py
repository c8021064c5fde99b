"""Shared fixture: one local Spark session.

The folder holding the sf0.001, sf0.01 and sf0.1 table sets (and ``odd``, a small
copy with NULLs, repeated rows and repeated keys) comes from ``TEST_DATA_DIR``.
"""

from __future__ import annotations

import os
import sys
import tempfile

import pytest

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
if ROOT not in sys.path:
    sys.path.insert(0, ROOT)


@pytest.fixture(scope="session")
def spark():
    from acctpulse.session import build_session

    os.environ.setdefault("PYSPARK_PYTHON", sys.executable)
    # Python workers must import the package from the repository checkout.
    os.environ["PYTHONPATH"] = ROOT + os.pathsep + os.environ.get("PYTHONPATH", "")
    warehouse = tempfile.mkdtemp(prefix="acctpulse-test-warehouse-")
    session = build_session(
        "local[4]",
        app_name="acctpulse-tests",
        shuffle_partitions=4,
        conf={
            "spark.sql.warehouse.dir": warehouse,
            "spark.driver.memory": "4g",
            "spark.checkpoint.dir": tempfile.mkdtemp(prefix="acctpulse-test-checkpoints-"),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()
