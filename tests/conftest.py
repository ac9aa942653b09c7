import os
import tempfile

import duckdb
import pytest

from salesmart.session import local_session

DATA_DIR = os.environ["TEST_DATA_DIR"]

FEED_TABLES = (
    "ventas_feed", "stock_feed", "maestro_feed", "feed_lines", "raw_events",
    "lista_precios", "provincias",
)


def data_root(sf: str = "sf0.01") -> str:
    return os.path.join(DATA_DIR, sf)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="salesmart-test-")
    session = local_session(cores=8, shuffle_partitions=8, scratch=scratch)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def scratch_dir():
    return tempfile.mkdtemp(prefix="salesmart-out-")


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in FEED_TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{path}'")
    return con


@pytest.fixture(scope="session")
def duck_sf001():
    return duck(data_root("sf0.01"))
