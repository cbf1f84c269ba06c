"""An index of the landing zone: which files hold rows of which hour.

A snapshot belongs to the hour of its own payload time, but lies in the folder
of the hour in which it landed, which may be days later.  The index has one
row per file and payload hour, in folders ``payload_hour=/landed_hour=``
(``YYYYMMDDHH``), so looking up an hour reads that hour's entries alone and
indexing a landing folder again replaces its entries.
"""

from __future__ import annotations

import datetime as dt
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airstate.functions.time import partition_columns
from airstate.operators.decode import decode_payloads
from airstate.sources.landing_zone import _empty_landing, landing_frame

INDEX_SCHEMA = "path string, n_rows long, payload_hour int, landed_hour int"


def _hour_number(time: Column) -> Column:
    """2026040517 for 17:00 to 18:00 UTC on 5 April 2026."""
    utc = partition_columns(time)
    return utc["year"] * 1_000_000 + utc["month"] * 10_000 + utc["day"] * 100 + utc["hour"]


def _number(hour: dt.datetime) -> int:
    return int(hour.astimezone(dt.timezone.utc).strftime("%Y%m%d%H"))


def index_files(files: DataFrame, index_root: str) -> None:
    """Add landing files (``path``, ``landed_at``, ``payload``) to the index.

    Whole landing folders are expected: a folder's entries replace those that
    it had.  Bodies without rows or without a time have no entry.
    """
    rows = decode_payloads(files, keep=["landed_at", "path"]).where(F.col("fetch_time").isNotNull())
    hours = {"payload_hour": _hour_number(F.col("fetch_time")), "landed_hour": _hour_number(F.col("landed_at"))}
    entries = rows.select("path", *[c.alias(n) for n, c in hours.items()]).groupBy("path", *hours).agg(F.count(F.lit(1)).alias("n_rows"))
    (
        entries.hint("rebalance", *hours)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*hours)
        .parquet(index_root)
    )


def indexed_files(spark: SparkSession, index_root: str, hours: list[dt.datetime]) -> DataFrame:
    """Index entries of the given payload hours; only their folders are listed."""
    root = index_root.rstrip("/")
    pattern = f"{root}/payload_hour={{{','.join(str(_number(h)) for h in hours)}}}"
    try:
        return spark.read.schema(INDEX_SCHEMA).option("basePath", root).parquet(pattern)
    except Exception as e:  # no such hour, or no index yet
        if "PATH_NOT_FOUND" in str(e) or "does not exist" in str(e):
            return spark.createDataFrame([], INDEX_SCHEMA)
        raise


def rows_filed_late(spark: SparkSession, index_root: str, hour: dt.datetime, margin_hours: int) -> int:
    """Rows of ``hour`` in folders more than ``margin_hours`` away from it.

    The index holds the counts, so no landing file is read.
    """
    near = [_number(hour + dt.timedelta(hours=k)) for k in range(-margin_hours, margin_hours + 1)]
    return indexed_files(spark, index_root, [hour]).where(~F.col("landed_hour").isin(near)).agg(F.sum("n_rows")).first()[0] or 0


def scan_indexed(spark: SparkSession, index_root: str, hours: list[dt.datetime]) -> DataFrame:
    """The landing files that hold rows of the given hours, wherever they lie,
    in the columns of ``scan_landing``.  Only these files are read; their names
    pass through the driver, as those of any scan do."""
    paths = [unquote(r["path"]) for r in indexed_files(spark, index_root, hours).select("path").distinct().collect()]
    return landing_frame(spark.read.text(paths, wholetext=True)) if paths else _empty_landing(spark)
