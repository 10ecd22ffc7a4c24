import os
from pathlib import Path

import pytest

from tests.brute_force import JavaImageCodec
from tests.tables import Dataset, empty_dataset, quirky_dataset
from twinsight.operators import joins
from twinsight.session import build_session

DATASET_BUILDERS = {"quirky": quirky_dataset, "empty": empty_dataset}


def pytest_addoption(parser):
    parser.addoption(
        "--datasets",
        default="sf0.01,quirky,empty",
        help="data folders to run the job tests on: names under TEST_DATA_DIR, quirky or empty",
    )


def pytest_generate_tests(metafunc):
    if "data" in metafunc.fixturenames:
        dataset_names = metafunc.config.getoption("datasets").split(",")
        metafunc.parametrize("data", dataset_names, indirect=True, scope="session")


@pytest.fixture(scope="session")
def spark():
    # Use an unusual UTC offset to expose any job that depends on the session time zone.
    settings = {
        "spark.sql.shuffle.partitions": 8,
        "spark.driver.memory": "4g",
        "spark.sql.session.timeZone": "Asia/Kathmandu",
    }
    # Allow two attempts per task so that tests can fail the first one and exercise retries.
    session = build_session("local[*,2]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small(data_root) -> Dataset:
    return Dataset(data_root / "sf0.001")


@pytest.fixture(scope="session")
def data(request, data_root, small, tmp_path_factory) -> Dataset:
    if request.param in DATASET_BUILDERS:
        return DATASET_BUILDERS[request.param](
            tmp_path_factory.mktemp(request.param), small
        )
    return Dataset(data_root / request.param)


@pytest.fixture(scope="session")
def java(spark) -> JavaImageCodec:
    return JavaImageCodec(spark)


@pytest.fixture
def nothing_is_small(monkeypatch):
    """Lower the broadcast and salting thresholds to force the large-table and skew join paths."""
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 5)
