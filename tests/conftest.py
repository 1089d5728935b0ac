import os
import tempfile

import pytest

from quotelens.session import build_session

TABLES = ["quotes", "quote_results", "status_history", "quote_items", "item_attributes", "products",
          "quote_codes", "dictionaries", "dictionary_rows", "salespeople", "opportunities", "voice_traffic"]


def data_dir() -> str:
    root = os.environ["TEST_DATA_DIR"]
    return root


@pytest.fixture(scope="session")
def spark():
    checkpoints = tempfile.mkdtemp(prefix="run-")
    session = build_session("local[*]", shuffle_partitions=8,
                            extra={"spark.checkpoint.dir": checkpoints, "spark.driver.memory": "6g"})
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def model_dir() -> str:
    return os.path.join(data_dir(), "sf0.01")


def duck(folder: str):
    import duckdb
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con
