from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from tests.support import awkward
from tests.support.session import LARGE_SCALE_CONF, local_session, sample_data_dir
from tidemark.queries.scenario import DESTINATION, SOURCE
from tidemark.sinks.destination import Destination
from tidemark.sinks.store import Store


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    return local_session()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("awkward")
    awkward.write_data_set(data_dir)
    return str(data_dir)


@pytest.fixture
def as_if_huge(spark) -> Iterator[None]:
    for key, value in LARGE_SCALE_CONF.items():
        spark.conf.set(key, value)
    yield
    for key in LARGE_SCALE_CONF:
        spark.conf.unset(key)


@pytest.fixture
def store(spark, tmp_path) -> Store:
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture
def destination(spark, tmp_path) -> Destination:
    return Destination.create(spark, str(tmp_path / "destination"), SOURCE, DESTINATION)
