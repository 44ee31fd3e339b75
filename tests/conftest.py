import os
import tempfile

import pytest

from ridelake.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", app_name="ridelake-tests", shuffle_partitions=4,
                            extra={"spark.ui.showConsoleProgress": "false",
                                   "spark.sql.codegen.wholeStage": "true"})
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="ridelake-test-ckpt-"))
    yield session


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_dir(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="ridelake-test-")
