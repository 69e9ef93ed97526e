import os
import tempfile

import pytest

from lexiscope.session import build_session


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def data_dir(name: str) -> str:
    return os.path.join(data_root(), name)


@pytest.fixture(scope="session")
def spark():
    out = tempfile.mkdtemp(prefix="lexiscope-test-out-")
    session = build_session("local[4]", spark_sql_shuffle_partitions="8", spark_lexiscope_output_dir=out,
                            spark_driver_memory="4g")
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="lexiscope-test-ckpt-"))
    yield session
    session.stop()


@pytest.fixture()
def out_dir():
    return tempfile.mkdtemp(prefix="lexiscope-test-")


def rows(df, cols=None):
    """Rows of a DataFrame as a sorted list of tuples (NULL sorts first), for order-free comparison."""
    cols = cols or df.columns
    data = [tuple(r[c] for c in cols) for r in df.select(*cols).collect()]
    return sorted(data, key=lambda t: tuple((x is not None, x) for x in t))


def sort_key(t):
    return tuple((x is not None, x) for x in t)
