import os

import pytest
from aidlens.schemas import INPUT_TABLES
from aidlens.session import build_session, temporary_settings
from aidlens.sources.store import StoredFolder
from tests.odd_tables import odd_tables
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "aidlens tests",
        # Retry a failed task once, to mimic task retries on a cluster.
        "local[*, 2]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "4g",
            # Thousands of tiny jobs run faster without the optimizing (C2) JIT compiler.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            # Use a zone with daylight saving time to expose results that depend on the session time zone.
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


def _sample_dir(name: str) -> str:
    if not (data_dir := os.environ.get("TEST_DATA_DIR")):
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return os.path.join(data_dir, name)


@pytest.fixture(scope="session")
def small_dir() -> str:
    return _sample_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return _sample_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("odd"), odd_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("empty"), dict.fromkeys(INPUT_TABLES, [])
    )


@pytest.fixture
def no_broadcasts(spark):
    """Disable automatic broadcast joins so that joins are planned as they would be for large tables."""
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.fixture
def stop_after(monkeypatch):
    """Return a function that injects a one-time failure right after the next publish to a path with a given suffix."""

    def inject_failure(path_suffix: str) -> None:
        original_publish = StoredFolder._publish

        def publish_and_stop(folder, version):
            original_publish(folder, version)
            if folder.path.endswith(path_suffix):
                monkeypatch.setattr(StoredFolder, "_publish", original_publish)
                raise InterruptedError("stopped on purpose")

        monkeypatch.setattr(StoredFolder, "_publish", publish_and_stop)

    return inject_failure
