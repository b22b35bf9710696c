import os
import tempfile
from collections import Counter

import duckdb
import pytest

from clickshare.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", app_name="clickshare-tests", shuffle_partitions=8)
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        folder = tempfile.mkdtemp(prefix="clickshare-tests-")
        session.conf.set("spark.checkpoint.dir", folder)
        session.sparkContext.setCheckpointDir(folder)
    yield session


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_tables(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def tables(data_root):
    return os.path.join(data_root, "sf0.01")


def lines_df(spark, lines):
    """A one-column ``value`` DataFrame of log lines, as a text reader returns them."""
    return spark.createDataFrame([(line,) for line in lines], "value string")


def bag(rows):
    """Rows as a multiset of tuples (lists become tuples), ignoring order."""
    def norm(x):
        if isinstance(x, list):
            return tuple(norm(v) for v in x)
        if isinstance(x, dict):
            return tuple(sorted(x.items()))
        return x
    return Counter(tuple(norm(v) for v in r) for r in rows)


def duck(folder, names):
    """A DuckDB connection with the named Parquet tables registered as views."""
    con = duckdb.connect()
    for name in names:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{folder}/{name}.parquet'")
    return con
