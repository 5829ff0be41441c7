import pytest

from chatterscope.session import build_session
from tests.odd_tables import SYNTHETIC, write_edge_case_tables
from tests.support import SqlTables, require_dataset_dir


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        help="run the whole-query tests on this folder of TEST_DATA_DIR instead",
    )


def pytest_generate_tests(metafunc):
    """Parametrize tests that use ``data_dir`` over the datasets listed in their module's ``DATASETS``."""
    if "data_dir" in metafunc.fixturenames:
        dataset = metafunc.config.getoption("--tables")
        metafunc.parametrize(
            "data_dir",
            [dataset] if dataset else metafunc.module.DATASETS,
            indirect=True,
        )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "FATAL",
        "spark.driver.memory": "6g",
        # Results must not depend on the session time zone, so test with an unusual UTC offset.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
    }
    session = build_session("chatterscope-tests", "local[*]", conf)
    if session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("odd")
    write_edge_case_tables(output_dir)
    return str(output_dir)


@pytest.fixture(scope="module")
def data_dir(request):
    if request.param == SYNTHETIC:
        return request.getfixturevalue("odd_dir")
    return require_dataset_dir(request.param)


@pytest.fixture(scope="module")
def tables(data_dir):
    return SqlTables(data_dir)


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path)
