import os
import tempfile

import pytest

from tallyhouse.session import build_session


@pytest.fixture(scope="session")
def spark():
    root = tempfile.mkdtemp(prefix="tallyhouse-tests-")
    session = build_session("local[4]", shuffle_partitions=8,
                            extra={"spark.checkpoint.dir": root,
                                   "spark.driver.memory": "6g",
                                   "spark.sql.warehouse.dir": os.path.join(root, "catalog")})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()
