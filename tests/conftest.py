import math
import os
import sys
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).resolve().parents[1]))


@pytest.fixture(scope="session")
def spark():
    from trendlake.session import local_session

    session = local_session(cores=4, shuffle_partitions=4, app="trendlake-tests")
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def sf0001(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


def _norm_value(v):
    if v is None:
        return (0, "")
    if isinstance(v, float):
        if math.isnan(v):
            return (0, "")
        v = float("%.10g" % v)
        if v.is_integer():
            v = int(v)
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        v = list(v)
    return (1, str(v))


def normalized(rows) -> list:
    """Rows as sorted tuples of comparable values: NULL/NaN alike, doubles to 10 digits, ints as ints."""
    return sorted(tuple(_norm_value(x) for x in r) for r in rows)


def spark_rows(df) -> list:
    return normalized([tuple(r) for r in df.collect()])


def duck_rows(con, sql: str) -> list:
    return normalized(con.execute(sql).fetchall())
