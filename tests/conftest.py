import os
import sys
import tempfile

import duckdb
import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))

from tillstream.session import build_session

TABLES = ("topic_records", "ingest_requests", "consumer_commits", "saved_brand_summary",
          "saved_category_payment_summary", "saved_category_hour_summary")


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    work = tempfile.mkdtemp(prefix="tillstream-test-")
    session = build_session("local[4]", shuffle_partitions=8, **{
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": work,
    })
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def sf01(data_root):
    return os.path.join(data_root, "sf0.01")


def duck(tables_dir):
    con = duckdb.connect()
    con.sql("SET TimeZone='UTC'")
    for name in TABLES:
        con.sql(f"CREATE VIEW {name} AS SELECT * FROM '{tables_dir}/{name}.parquet'")
    return con


def norm(rows):
    return sorted(tuple(str(x) for x in r) for r in rows)


def tmp_folder():
    return tempfile.mkdtemp(prefix="tillstream-case-")
