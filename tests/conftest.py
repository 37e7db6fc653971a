from __future__ import annotations

import os
from contextlib import contextmanager
from pathlib import Path

import pytest

from daybook import Store, build_session
from tests import samples


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.master": "local[*]",
        "spark.driver.memory": "6g",
        # Use only the C1 JIT compiler, which is faster when running a lot of code on few rows.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.shuffle.partitions": "4",
        "spark.default.parallelism": "2",
        "spark.ui.showConsoleProgress": "false",
        # Use a time zone with DST; results must not depend on the session time zone.
        "spark.sql.session.timeZone": "Asia/Jerusalem",
    }
    session = build_session("daybook-tests", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def configure(spark):
    """Override Spark session options for the duration of one test."""
    original_options = {}

    def set_options(options: dict[str, str]) -> None:
        for key, value in options.items():
            original_options.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield set_options
    for key, value in original_options.items():
        spark.conf.set(key, value)


@pytest.fixture(scope="session")
def small_tables() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_tables() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_tables(small_tables, tmp_path_factory) -> str:
    """Write the small tables plus extra teams with schema-valid edge-case rows."""
    return samples.write_tables(
        tmp_path_factory.mktemp("awkward"),
        samples.generate_edge_case_rows(),
        on_top_of=small_tables,
    )


@pytest.fixture(scope="session")
def worked_example(tmp_path_factory) -> str:
    return samples.write_tables(
        tmp_path_factory.mktemp("example"), samples.WORKED_EXAMPLE
    )


@pytest.fixture
def out(tmp_path) -> str:
    return str(tmp_path / "out")


@pytest.fixture
def blocked(monkeypatch):
    """Make a file write fail within ``blocked(path)`` by creating a directory at that path."""
    original_file_folder = Store.file_folder

    @contextmanager
    def block_write(path: str):
        def file_folder_with_conflict(store, *args, **kwargs):
            output_dir = original_file_folder(store, *args, **kwargs)
            Path(store.root.removeprefix("file:"), output_dir, path).mkdir(parents=True)
            return output_dir

        with monkeypatch.context() as patch:
            patch.setattr(Store, "file_folder", file_folder_with_conflict)
            yield

    return block_write


@pytest.fixture
def stopped(monkeypatch):
    """Interrupt a job running within ``stopped()`` just before it publishes."""

    def raise_interrupted(_):
        raise InterruptedError

    @contextmanager
    def interrupt_before_publish():
        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(Store, "publish", raise_interrupted)
            yield

    return interrupt_before_publish
