import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))

from clickwise.session import local_session


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="clickwise-tests-")
    session = local_session(cores=4, shuffle_partitions=8, checkpoint_dir="file://" + scratch)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    """The smallest data folder under TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
