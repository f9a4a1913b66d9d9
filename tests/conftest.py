import pytest

from tests.odd_rows import MODEL_TABLES, make_edge_case_tables
from tests.support import append_rows, data_dir, local_session


@pytest.fixture(scope="session")
def spark():
    return local_session()


@pytest.fixture(scope="session")
def odd_data(spark, tmp_path_factory):
    return append_rows(tmp_path_factory.mktemp("odd"), **make_edge_case_tables())


@pytest.fixture(scope="session")
def empty(spark, tmp_path_factory):
    tables = {
        name: rows if name in MODEL_TABLES else []
        for name, rows in make_edge_case_tables().items()
    }
    return append_rows(tmp_path_factory.mktemp("empty"), **tables)


@pytest.fixture(scope="session", params=["odd rows", "sf0.01"])
def data(request):
    """Return a directory of all input tables, parametrised over hand-written edge cases and generated data."""
    return (
        request.getfixturevalue("odd_data")
        if request.param == "odd rows"
        else data_dir(request.param)
    )


@pytest.fixture
def settings(spark):
    """Yield a function that overrides a Spark session config for the duration of one test."""
    original_values = {}

    def set_conf(name: str, value: str) -> None:
        original_values.setdefault(name, spark.conf.get(name, None))
        spark.conf.set(name, value)

    yield set_conf
    for name, value in original_values.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)
