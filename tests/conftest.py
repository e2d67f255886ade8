import os
import tempfile

import pytest

from transit_analytics.session import local_session


@pytest.fixture(scope="session")
def spark():
    s = local_session(8)
    if not s.sparkContext.getCheckpointDir():
        s.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="transit-test-ckpt-"))
    yield s


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]
