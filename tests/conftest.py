import os

import pytest

from lodgeflow.session import build_session


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    warehouse = tmp_path_factory.mktemp("warehouse")
    checkpoints = tmp_path_factory.mktemp("checkpoints")
    session = build_session("local[4]", shuffle_partitions=4, extra={
        "spark.lodgeflow.warehouse.dir": str(warehouse),
        "spark.checkpoint.dir": str(checkpoints),
        "spark.ui.showConsoleProgress": "false",
    })
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()
