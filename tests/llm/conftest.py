import pytest

from chatterscope.session import overriding
from tests.support import require_dataset_dir


@pytest.fixture(autouse=True, scope="package")
def few_partitions(spark):
    with overriding(spark, {"spark.sql.shuffle.partitions": "3"}):
        yield


@pytest.fixture
def distributed(spark):
    """Disable automatic broadcast joins and partition coalescing so queries are planned as for large tables."""
    conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with overriding(spark, conf):
        yield


@pytest.fixture(scope="session")
def small_dir():
    return require_dataset_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return require_dataset_dir("sf0.01")
