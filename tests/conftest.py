"""Shared fixtures for the Spark session and test datasets."""

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from revpulse.session import get_session
from revpulse.sources import files
from tests import datasets


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.sql.ui.retainedExecutions": "10",
        "spark.ui.showConsoleProgress": "false",
    }
    session = get_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[str, str], None]]:
    """Override Spark session settings for the duration of one test."""
    original_conf = {}

    def set_conf(name: str, value: str) -> None:
        original_conf.setdefault(name, spark.conf.get(name))
        spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        spark.conf.set(name, value)


@pytest.fixture
def without_broadcasts(configure: Callable[[str, str], None]) -> None:
    """Disable automatic broadcast joins to mimic query plans on a full-size dataset."""
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")


@pytest.fixture
def stop_before_publishing(monkeypatch: pytest.MonkeyPatch) -> Callable[..., None]:
    """Simulate a crash: allow ``skip`` more publishes, then fail the next one after its files are written."""
    write_text = files.write_text

    def inject_failure(skip: int = 0) -> None:
        should_fail = iter([False] * skip + [True])

        def write_text_or_fail(spark: SparkSession, path: str, text: str) -> None:
            if "/_published/" in path and next(should_fail, False):
                raise RuntimeError("simulated crash")
            write_text(spark, path, text)

        monkeypatch.setattr(files, "write_text", write_text_or_fail)

    return inject_failure


@pytest.fixture(scope="session")
def data_dir() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small(data_dir: Path) -> str:
    return str(data_dir / "sf0.001")


@pytest.fixture(scope="session")
def medium(data_dir: Path) -> str:
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def large(data_dir: Path) -> str:
    return str(data_dir / "sf0.1")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory: pytest.TempPathFactory) -> str:
    return datasets.write_tables(
        tmp_path_factory.mktemp("awkward"), **datasets.generate_edge_case_rows(seed=1)
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory: pytest.TempPathFactory) -> str:
    return datasets.write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def five_accounts(tmp_path_factory: pytest.TempPathFactory) -> str:
    return datasets.write_tables(
        tmp_path_factory.mktemp("five-accounts"), **datasets.five_accounts()
    )


@pytest.fixture
def make_tables(tmp_path_factory: pytest.TempPathFactory) -> Callable[..., str]:
    """Write the given rows as input tables, leave the other tables empty and return the folder."""
    return lambda **rows: datasets.write_tables(
        tmp_path_factory.mktemp("tables"), **rows
    )


@pytest.fixture
def output(tmp_path: Path) -> str:
    return str(tmp_path / "output")
