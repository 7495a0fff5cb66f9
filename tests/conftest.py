import os
import tempfile

import pytest

from linkpulse.session import build_session, ensure_checkpoint_dir


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[*]", app_name="linkpulse-tests", shuffle_partitions=8,
                            extra_conf={"spark.ui.enabled": "false",
                                        "spark.driver.memory": "8g"})
    session.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(session, tempfile.mkdtemp(prefix="linkpulse-tests-"))
    yield session


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="linkpulse-test-")
