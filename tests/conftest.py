import os
import tempfile

import pytest

from lendscope.session import local_session


@pytest.fixture(scope="session")
def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    # Tests run on a local session, so they name their own shared folder.
    session = local_session(cores=4, shuffle_partitions=4, app_name="lendscope-tests",
                            checkpoint_dir=tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield session
    session.stop()
