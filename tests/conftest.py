import uuid
from collections import Counter

import pytest
from pyspark import TaskContext

from playloom.session import build_session
from playloom.sources.location import Location
from tests.helpers import at, settings, write_tables
from tests.odd_tables import generate_edge_case_tables


@pytest.fixture(scope="session")
def spark():
    # A time zone with a half-hour offset and DST exposes results that depend on the session time zone.
    overrides = {
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.ui.retainedExecutions": "10",
        # Thousands of tiny jobs run faster without the JVM's optimising JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=400m",
        "spark.driver.memory": "3g",
    }
    session = build_session("local[4, 2]", overrides)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def root(spark, tmp_path):
    return Location(spark, str(tmp_path / "output folder"))


@pytest.fixture
def many_partitions(spark):
    """Disable AQE partition coalescing so that small inputs span several partitions, as large inputs would."""
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield


@pytest.fixture
def as_if_huge(spark, many_partitions, monkeypatch):
    """Lower every size threshold so that small inputs exercise the large-data code paths."""
    monkeypatch.setattr("playloom.operators.ordering.TOP_K_LIMIT", 0)
    thresholds = {
        "spark.playloom.broadcastBytes": -1,
        "spark.playloom.hotKeyRows": 100,
        "spark.sql.autoBroadcastJoinThreshold": -1,
    }
    with settings(spark, thresholds):
        yield


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("odd"), **generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["table", "folder"])
def deliver(request, spark, tmp_path):
    """Provide a function that writes files as an object table or as plain files and returns the data directory."""

    def write_files(files):
        folder = tmp_path / f"delivery {len(list(tmp_path.iterdir()))}"
        if request.param == "table":
            return write_tables(
                folder,
                bucket_objects=[(key, at(0), data) for key, data in files.items()],
            )
        for key, data in files.items():
            (folder / key).parent.mkdir(parents=True, exist_ok=True)
            (folder / key).write_bytes(data)
        return str(folder)

    return write_files


@pytest.fixture
def watch_tasks(tmp_path_factory, monkeypatch):
    """Provide a helper that spies on a function called from tasks and returns a getter for the per-task call counts."""

    def install_spy(module, name):
        calls_dir = tmp_path_factory.mktemp("calls")
        original = getattr(module, name)

        def spy(*args):
            (calls_dir / f"{TaskContext.get().taskAttemptId()} {uuid.uuid4()}").touch()
            return original(*args)

        monkeypatch.setattr(module, name, spy)
        return lambda: sorted(
            Counter(path.name.split()[0] for path in calls_dir.iterdir()).values()
        )

    return install_spy
