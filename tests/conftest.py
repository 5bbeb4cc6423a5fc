import pytest

from placegraph import schemas
from tests.support.hostile import generate_fuzzed_tables
from tests.support.session import create_local_session
from tests.support.tables import DuckDBDatabase, sample_dir, write_tables


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        action="append",
        help="Check queries on a folder of TEST_DATA_DIR, on hostile-<seed>, or on a mix (a+b).",
    )


def pytest_generate_tests(metafunc):
    if "data_dir" in metafunc.fixturenames:
        dataset_specs = metafunc.config.getoption("tables", None) or [
            "sf0.01+hostile-1"
        ]
        metafunc.parametrize("data_dir", dataset_specs, indirect=True, scope="session")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    return create_local_session(tmp_path_factory.mktemp("checkpoints"))


@pytest.fixture(scope="session")
def data_dir(request, tmp_path_factory) -> str:
    """Return a directory of all input tables, populated with sample rows, fuzzed rows or both."""
    tables = {name: [] for name in schemas.INPUTS}
    for source in request.param.split("+"):
        kind, _, seed = source.partition("-")
        is_fuzzed = kind == "hostile"
        read_rows = (
            generate_fuzzed_tables(int(seed)).get
            if is_fuzzed
            else DuckDBDatabase(sample_dir(source)).rows
        )
        for name, records in tables.items():
            records += read_rows(name)
    return write_tables(tmp_path_factory.mktemp("tables"), **tables)


@pytest.fixture(scope="session")
def small_dir() -> str:
    return sample_dir("sf0.001")


@pytest.fixture(scope="session")
def database(data_dir) -> DuckDBDatabase:
    return DuckDBDatabase(data_dir)
