import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))


@pytest.fixture(scope="session")
def spark():
    from dropline.session import build_session

    # The checkpoint folder comes from the session's settings; when none is set, the library
    # picks a fresh local folder (local mode only).
    return build_session("local[*]", app="dropline-tests", shuffle_partitions=8)


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]
