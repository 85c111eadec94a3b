import os

import pytest

from orderlake.session import build_session, shared_work_dir


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", app_name="orderlake-tests", shuffle_partitions=4)
    session.sparkContext.setLogLevel("ERROR")
    shared_work_dir(session)
    yield session


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture
def scratch(tmp_path):
    return str(tmp_path)
