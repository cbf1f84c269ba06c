import os

import duckdb
import pytest
from pyspark.sql import SparkSession

TABLES = ["state_vectors", "landing_files", "zones", "poll_boxes", "aircraft_registry"]


def data_dir(name: str) -> str:
    """A folder of test tables under TEST_DATA_DIR (sf0.001, sf0.01, odd ...)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    s = (
        SparkSession.builder.master("local[4]")
        .appName("airstate-tests")
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )
    s.sparkContext.setLogLevel("ERROR")
    if not s.sparkContext.getCheckpointDir():
        s.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("checkpoint")))
    yield s
    s.stop()


def duck(folder: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return con


def _cell(v):
    import datetime as dt
    import math

    import pandas as pd

    if v is None or v is pd.NA or v is pd.NaT or (isinstance(v, float) and math.isnan(v)):
        return None
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.isoformat()
    if isinstance(v, dt.datetime):
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat() + "T00:00:00"
    if isinstance(v, float):
        return round(v, 6)
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, list):
        return str(v)
    return v


def rows_of(pdf, cols):
    return sorted(
        (tuple(_cell(v) for v in r) for r in pdf[cols].astype(object).itertuples(index=False)),
        key=lambda t: tuple((x is None, str(x)) for x in t),
    )


def assert_same(spark_df, duck_df):
    cols = sorted(duck_df.columns)
    assert sorted(spark_df.columns) == cols
    a = rows_of(spark_df.toPandas(), cols)
    b = rows_of(duck_df, cols)
    assert len(a) == len(b)
    assert a == b
