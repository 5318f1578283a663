import os
import sys
import time

import pytest

os.environ["TZ"] = "UTC"
time.tzset()
sys.path.insert(0, os.path.dirname(__file__))


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    from finpanel.session import build_session
    s = build_session("local[*]", shuffle_partitions=8, app="finpanel-tests")
    s.sparkContext.setLogLevel("ERROR")
    s.conf.set("spark.sql.session.timeZone", "UTC")
    if not (s.conf.get("spark.checkpoint.dir", None) or s.sparkContext.getCheckpointDir()):
        s.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("work")))
    yield s


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture
def tables_dir(spark, tmp_path):
    """Write small tables built by a test as a tables folder."""
    from finpanel.sources.tables import SCHEMAS

    def make(**tables):
        root = tmp_path / "tables"
        for name, schema in SCHEMAS.items():
            rows = tables.get(name, [])
            spark.createDataFrame(rows, schema).coalesce(1).write.parquet(
                str(root / f"{name}.parquet"))
        return str(root)
    return make
