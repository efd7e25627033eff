import os
import sys
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).resolve().parents[1]))


@pytest.fixture(scope="session")
def spark():
    from fathom.session import build_session

    session = build_session("local[4]", shuffle_partitions=4, app_name="fathom-tests")
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def duck(data_dir):
    duckdb = pytest.importorskip("duckdb")

    def connect(scale: str):
        con = duckdb.connect()
        con.execute("SET TimeZone='UTC'")
        for f in sorted((data_dir / scale).glob("*.parquet")):
            con.execute(f"CREATE VIEW {f.stem} AS SELECT * FROM '{f}'")
        return con

    return connect
