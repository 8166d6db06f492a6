import os
import sys
import tempfile
from pathlib import Path

import duckdb
import pytest

ROOT = Path(__file__).resolve().parents[1]
sys.path.insert(0, str(ROOT))
os.environ["PYTHONPATH"] = os.pathsep.join([str(ROOT), os.environ.get("PYTHONPATH", "")])  # for Spark's Python workers
sys.path.insert(0, str(Path(__file__).resolve().parent))

DATA = os.environ["TEST_DATA_DIR"]
TABLES = [
    "genres", "authors", "books", "readers", "borrowings",
    "checkout_requests", "return_requests", "book_requests", "reader_requests",
]


def scale_dir(name: str) -> str:
    return f"{DATA.rstrip('/')}/{name}"


def odd_dir() -> str:
    """The small copy of the tables with nulls, repeated rows and repeated keys."""
    return scale_dir("odd")


@pytest.fixture(scope="session")
def spark():
    from shelfwork.session import build_session

    session = build_session(shuffle_partitions=8, extra={"spark.ui.showConsoleProgress": "false"})
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield session
    session.stop()


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def duck(folder: str):
    con = duckdb.connect()
    con.sql("SET TimeZone='UTC'")
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return con


def canon(rows):
    """Rows as a sorted list of tuples of comparable values."""
    import datetime as dt

    def norm(v):
        if v is None:
            return None
        if isinstance(v, dt.datetime) and v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        if isinstance(v, float):
            return round(v, 6)
        return str(v)

    out = [tuple(norm(x) for x in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, x or "") for x in r))
