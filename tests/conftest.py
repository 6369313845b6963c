import os
import tempfile

import pytest

from paddock.session import local_session


def data_dir(scale: str) -> str:
    """The test tables at one scale, below the folder named by TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    s = local_session(8, app="paddock-tests", shuffle_partitions=8,
                      checkpoint_dir=tempfile.mkdtemp(prefix="paddock-tests-"))
    s.sparkContext.setLogLevel("ERROR")
    yield s


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="paddock-case-")
