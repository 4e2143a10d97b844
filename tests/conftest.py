import os
from pathlib import Path

import pytest

from tests import awkward
from tests.replay import Replay
from tests.support import write_tables
from wardlight.session import build_session


@pytest.fixture(scope="session")
def spark():
    # Use a time zone with a half-hour offset and DST to expose logic that depends on the session time zone.
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("wardlight-tests", "local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the sf0.001, sf0.01 and sf0.1 datasets."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the sample tables")
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), **awkward.generate_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["awkward", "sf0.1"])
def data_dir(request, awkward_dir) -> str:
    return (
        awkward_dir
        if request.param == "awkward"
        else str(request.getfixturevalue("data_root") / request.param)
    )


@pytest.fixture(scope="session")
def selected(request):
    """Return a function listing a test's parameter sets selected in this run, so fixtures can precompute results."""
    return lambda test: [
        tuple(item.callspec.params.values())
        for item in request.session.items
        if item.obj is test
    ]


@pytest.fixture
def replay(spark, tmp_path, monkeypatch):
    Replay.install(monkeypatch)
    return Replay(spark, tmp_path)


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark session config for the duration of one test."""
    previous_values = []

    def override_conf(overrides: dict[str, str]) -> None:
        for key, value in overrides.items():
            previous_values.append((key, spark.conf.get(key, None)))
            spark.conf.set(key, value)

    yield override_conf
    for key, value in reversed(previous_values):
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)
