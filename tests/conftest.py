import os

import pytest

from meterwise.session import local_session


def data_dir(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark():
    session = local_session(cores="*", shuffle_partitions=8, app="meterwise-tests")
    session.sparkContext.setLogLevel("ERROR")
    yield session
