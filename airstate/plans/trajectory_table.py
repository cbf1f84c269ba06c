"""Trajectories stored as a table that can follow reloads of the state table.

A reload of one hour can renumber every later row of an address.  The table
therefore stores only what a row's own hour decides: its number and previous
point among the rows of its address whose position is of that hour, and whether
it is the last of them.  The last rows tell how many rows each address has in
each hour, which gives the numbers along whole histories when the table is read;
an update writes the hours it touches and no others.

    position_hour=H     trajectory rows, numbered within the hour

Hours count from 1970.  An hour that loses its last row keeps one row without an
address group, as a dynamic overwrite leaves hours alone for which it gets no rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airstate.operators.filters import filter_has_position_time
from airstate.operators.sequence import across_buckets, with_buckets, within_buckets
from airstate.operators.trajectory import FLIGHT_TRAJECTORIES_SQL, PREVIOUS_POINT, TRAJECTORY_COLUMNS, full_order
from airstate.plans.loads import BACKFILLED
from airstate.plans.rewrite import MAX_ROWS_PER_FILE
from airstate.plans.sizing import in_pieces
from airstate.schema import PARTITION_COLUMNS as YMDH
from airstate.sources.state_table import scan_state_table

_HOUR = "position_hour"


def _hour_key(y: Column, m: Column, d: Column, h: Column) -> Column:
    """A state-table hour as a number such as 2026040517; 0 for rows without one."""
    return F.coalesce(((y * 100 + m) * 100 + d) * 100 + h, F.lit(0))


def _row_hour() -> Column:
    return _hour_key(*[F.col(c) for c in YMDH])


def _numbered(rows: DataFrame) -> DataFrame:
    """``rows`` numbered within their position hours.

    Dealt out by hour, so that the shuffle that brings the rows of an address
    together also leaves few files to each hour."""
    x = with_buckets(rows.select(*TRAJECTORY_COLUMNS), "icao24", full_order())
    x = in_pieces(x, ["_b"], ["_k"], MAX_ROWS_PER_FILE)
    group = ("_b", "_piece", "_k")
    following = F.lead(F.lit(1)).over(Window.partitionBy(*group).orderBy(*full_order()))
    return within_buckets(x, full_order(), PREVIOUS_POINT, by=group).withColumn("_last", following.isNull()).drop("_piece")


def _write(numbered: DataFrame, root: str) -> None:
    (
        numbered.withColumnRenamed("_b", _HOUR)
        .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(_HOUR).parquet(root)
    )


def store_trajectories(states: DataFrame, root: str) -> None:
    """Store the trajectories of ``states`` as a new table."""
    _write(_numbered(filter_has_position_time(states)), root)


def scan_trajectories(spark: SparkSession, root: str) -> DataFrame:
    """The stored trajectories, with the columns and numbers of ``trajectory.trajectories``."""
    points = spark.read.parquet(root).withColumnRenamed(_HOUR, "_b").where(F.col("_k").isNotNull())
    ends = points.where("_last").select("_k", "_b", F.col("_rn").alias("_cnt"), F.struct(*PREVIOUS_POINT).alias("_last"))
    out = across_buckets(points.drop("_last"), ends, PREVIOUS_POINT, "sequence_num")
    return out.select(*TRAJECTORY_COLUMNS, "sequence_num", *[f"prev_{c}" for c in PREVIOUS_POINT])


def refresh_trajectories(spark: SparkSession, table_root: str, root: str, start: dt.datetime, end: dt.datetime) -> list[int]:
    """Bring the table at ``root`` up to date after the hours from ``start`` to ``end``
    of the state table at ``table_root`` were reloaded.

    Reads those hours of the state table and, of the trajectories, the hours that
    their old and new rows have positions in (of the others, only the state-table hour of each row).  A run that stopped half-way is
    mended by running it again.  Returns the rewritten hours (counted from 1970).
    """
    # In UTC and as plain numbers, so that only these folders are read.
    hours = int((end - start) / dt.timedelta(hours=1)) + 1
    reloaded = [int(f"{start.astimezone(dt.timezone.utc) + dt.timedelta(hours=i):%Y%m%d%H}") for i in range(hours)]
    fresh = filter_has_position_time(scan_state_table(spark, table_root).where(_row_hour().isin(reloaded))).select(*TRAJECTORY_COLUMNS)

    old = spark.read.parquet(root).where(F.col("_k").isNotNull() & _row_hour().isin(reloaded))
    new = with_buckets(fresh, "icao24", full_order()).select(F.col("_b").alias(_HOUR))
    # One number for each touched hour.
    touched = sorted(r[0] for r in old.select(_HOUR).union(new).distinct().collect())
    if not touched:
        return []
    stored = spark.read.parquet(root).where(F.col(_HOUR).isin(touched) & F.col("_k").isNotNull())
    kept = stored.where(~_row_hour().isin(reloaded)).select(*TRAJECTORY_COLUMNS)
    # Written before the old files go, as they are read here.
    rows = kept.unionByName(fresh).checkpoint()
    numbered = _numbered(rows)
    emptied = spark.createDataFrame([(h,) for h in touched], "_b long").join(numbered.select("_b").distinct(), "_b", "left_anti")
    _write(numbered.unionByName(emptied, allowMissingColumns=True), root)
    return touched


# The trajectories of the whole table after a backfill of 2026-04-05 01:00 to 11:00.
REFRESH_TRAJECTORIES_SQL = (
    BACKFILLED.replace("2026-04-05 00:00:00+00", "2026-04-05 01:00:00+00").replace("2026-04-07 00:00:00+00", "2026-04-05 12:00:00+00")
    + FLIGHT_TRAJECTORIES_SQL.replace("FROM state_vectors", "FROM t")
)
