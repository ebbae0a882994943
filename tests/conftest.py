import os
from itertools import count
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from offermill import build_session
from offermill.sources.folders import AtomicFolder
from tests.support.awkward import write_edge_case_tables
from tests.support.tables import InputTables


def pytest_addoption(parser):
    parser.addoption(
        "--sample",
        default="sf0.01",
        help="sub-folder of TEST_DATA_DIR to compare results on",
    )
    parser.addoption(
        "--awkward-seed", type=int, default=0, help="seed of the generated odd tables"
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "4",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "FATAL",
        "spark.driver.memory": "4g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Results must not depend on the session time zone, so the tests use an unusual one.
        "spark.sql.session.timeZone": "Pacific/Chatham",
    }
    with build_session("local[4]", spark_conf) as session:
        yield session


@pytest.fixture(scope="session")
def sample(request):
    """Return the directory of the sample tables."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("set TEST_DATA_DIR to the folder that holds the sample tables")
    return str(Path(os.environ["TEST_DATA_DIR"], request.config.getoption("--sample")))


@pytest.fixture(scope="session")
def awkward(tmp_path_factory, request):
    """Generate tables with edge-case rows and hot keys, and return their directory."""
    return write_edge_case_tables(
        tmp_path_factory.mktemp("awkward"), request.config.getoption("--awkward-seed")
    )


@pytest.fixture(params=["sample", "awkward"])
def folder(request):
    """Run the test on both the sample and the edge-case tables."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def tables(tmp_path):
    """Return empty input tables for the test to populate."""
    return InputTables(tmp_path / "data")


@pytest.fixture
def out(tmp_path):
    return str(tmp_path / "out")


@pytest.fixture(params=["small", "as_if_huge"])
def any_size(request):
    """Run the test on both the default code paths and those for large, skewed tables."""
    if request.param == "as_if_huge":
        request.getfixturevalue("as_if_huge")


@pytest.fixture
def as_if_huge(spark):
    """Lower the size thresholds so that small inputs exercise the hot-key and non-broadcast code paths."""
    thresholds = {
        "hotKeyRows": "3",
        "broadcastKeys": "0",
        "broadcastBytes": "0",
        "edgesPerTask": "20",
    }
    for name, value in thresholds.items():
        spark.conf.set(f"spark.offermill.{name}", value)
    yield
    for name in thresholds:
        spark.conf.unset(f"spark.offermill.{name}")


class Crash(Exception):
    pass


@pytest.fixture
def despite_crashes(monkeypatch):
    """Return a runner that reruns a job until it succeeds, injecting a crash after the nth write of the nth run."""
    original_publish = AtomicFolder.publish

    def run_with_crashes(job, *args, writes=None):
        for crash_after in writes or count(1):
            write_counter = count(1)

            def publish_and_crash(folder, child, write):
                path = original_publish(folder, child, write)
                if next(write_counter) == crash_after:
                    raise Crash
                return path

            with monkeypatch.context() as patch:
                patch.setattr(AtomicFolder, "publish", publish_and_crash)
                try:
                    return job(*args)
                except (Crash, StreamingQueryException) as error:
                    assert "Crash" in repr(error) + str(error)

    return run_with_crashes
