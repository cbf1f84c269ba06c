"""Data-quality checks over the state table: profiles and repeated rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airstate.functions.time import partition_columns
from airstate.schema import PARTITION_COLUMNS as YMDH
from airstate.schema import STATE_COLUMNS


def row_copies(states: DataFrame) -> DataFrame:
    """Distinct rows over all columns (nulls equal) with ``n_copies``.

    Grouping on every column is a partial aggregate: repeated rows collapse
    inside each task before the shuffle.
    """
    return states.groupBy(*STATE_COLUMNS).agg(F.count(F.lit(1)).alias("n_copies"))


def duplicate_vectors(states: DataFrame) -> DataFrame:
    """Rows that occur at least twice, with their number of copies.

    Nearly all rows occur once, so grouping whole rows would hold most of the
    table in memory.  Only rows that share their hash with another are grouped.
    """
    hashed = states.withColumn("_row", F.xxhash64(*STATE_COLUMNS))
    shared = hashed.groupBy("_row").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= 2).select("_row")
    return row_copies(hashed.join(shared, "_row", "left_semi")).where(F.col("n_copies") >= 2)


DUPLICATE_VECTORS_SQL = (
    "SELECT *, count(*) AS n_copies FROM state_vectors GROUP BY ALL HAVING count(*) >= 2"
)


def data_quality_hourly(states: DataFrame) -> DataFrame:
    """Per hour: rows, nulls in key columns and repeated rows.

    Built on ``row_copies`` so the whole profile takes one aggregation over
    distinct rows and a second, tiny one per hour.
    """
    c = row_copies(states)
    n = F.col("n_copies")

    def nulls(cond):
        return F.sum(F.when(cond, n).otherwise(0)).cast("long")

    return c.groupBy(*YMDH).agg(
        F.sum(n).alias("n_rows"),
        nulls(F.col("icao24").isNull()).alias("null_icao24"),
        nulls(F.col("time_position").isNull()).alias("null_time_position"),
        nulls(F.col("longitude").isNull() | F.col("latitude").isNull()).alias("null_position"),
        nulls(F.col("baro_altitude").isNull()).alias("null_baro_altitude"),
        nulls(F.col("on_ground").isNull()).alias("null_on_ground"),
        nulls(F.col("velocity").isNull()).alias("null_velocity"),
        (F.sum(n) - F.count(F.lit(1))).alias("n_repeated"),
    )


DATA_QUALITY_HOURLY_SQL = """
SELECT year, month, day, hour, count(*) AS n_rows,
       count(*) FILTER (WHERE icao24 IS NULL) AS null_icao24,
       count(*) FILTER (WHERE time_position IS NULL) AS null_time_position,
       count(*) FILTER (WHERE longitude IS NULL OR latitude IS NULL) AS null_position,
       count(*) FILTER (WHERE baro_altitude IS NULL) AS null_baro_altitude,
       count(*) FILTER (WHERE on_ground IS NULL) AS null_on_ground,
       count(*) FILTER (WHERE velocity IS NULL) AS null_velocity,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM state_vectors s2
                   WHERE s2.year IS NOT DISTINCT FROM s.year AND s2.month IS NOT DISTINCT FROM s.month
                     AND s2.day IS NOT DISTINCT FROM s.day AND s2.hour IS NOT DISTINCT FROM s.hour)) AS n_repeated
FROM state_vectors s GROUP BY year, month, day, hour
"""


def dedupe(states: DataFrame) -> DataFrame:
    """Distinct rows of the state table (all columns, nulls equal)."""
    return states.dropDuplicates(STATE_COLUMNS)

DEDUPE_STATE_TABLE_SQL = "SELECT DISTINCT * FROM state_vectors"

COMPACT_STATE_HOURS_SQL = "SELECT * FROM state_vectors"


def with_problems(states: DataFrame) -> DataFrame:
    """Add ``problems``: the names of the value rules a row breaks, in order.

    A null breaks none but ``partition``, which wants the partition keys to be
    the UTC calendar parts of ``fetch_time``; NaN is never within a range.
    """
    lat, lon, contact, fix = (F.col(c) for c in ("latitude", "longitude", "last_contact", "time_position"))
    keys = partition_columns(F.col("fetch_time"))
    other_hour = F.lit(False)
    for name, value in keys.items():
        other_hour = other_hour | ~F.col(name).eqNullSafe(value)
    # One term at a time, since null OR false is null.
    broken = {
        "icao24": [~F.col("icao24").rlike(r"\A[0-9a-f]{6}\z")],
        "partition": [other_hour],
        "position": [~lat.between(-90, 90), ~lon.between(-180, 180), (lat == 0) & (lon == 0)],
        "source": [~F.col("position_source").between(0, 3)],
        "squawk": [~F.col("squawk").rlike(r"\A[0-7]{4}\z")],
        "time": [fix > contact, fix > F.col("fetch_time"), contact > F.col("fetch_time")],
        "track": [~F.col("true_track").between(0, 360)],
        "velocity": [F.col("velocity") < 0, F.isnan("velocity")],
    }
    names = [F.when(F.greatest(*[F.coalesce(t, F.lit(False)) for t in [*terms, F.lit(False)]]), F.lit(name)) for name, terms in broken.items()]
    return states.withColumn("problems", F.array_compact(F.array(*names)))


INVALID_STATE_ROWS_SQL = """
SELECT * FROM (
  SELECT *, list_filter([
    CASE WHEN NOT regexp_full_match(icao24, '[0-9a-f]{6}') THEN 'icao24' END,
    CASE WHEN year IS DISTINCT FROM year(fetch_time) OR month IS DISTINCT FROM month(fetch_time)
           OR day IS DISTINCT FROM day(fetch_time) OR hour IS DISTINCT FROM hour(fetch_time) THEN 'partition' END,
    CASE WHEN latitude NOT BETWEEN -90 AND 90 OR longitude NOT BETWEEN -180 AND 180
           OR (latitude = 0 AND longitude = 0) THEN 'position' END,
    CASE WHEN position_source NOT BETWEEN 0 AND 3 THEN 'source' END,
    CASE WHEN NOT regexp_full_match(squawk, '[0-7]{4}') THEN 'squawk' END,
    CASE WHEN time_position > last_contact OR time_position > fetch_time OR last_contact > fetch_time THEN 'time' END,
    CASE WHEN true_track NOT BETWEEN 0 AND 360 THEN 'track' END,
    CASE WHEN velocity < 0 OR isnan(velocity) THEN 'velocity' END], lambda x: x IS NOT NULL) AS problems
  FROM state_vectors)
WHERE len(problems) > 0
"""


def audit_hours(landed: DataFrame, table: DataFrame) -> DataFrame:
    """Per hour with ``landed`` rows, whether ``table`` holds exactly those.

    Rows are equal when all columns are, nulls included, and repeats count.
    Both sides are counted per distinct row in one aggregation, so no row is
    joined with its repeats.
    """
    one, none = F.lit(1).cast("long"), F.lit(0).cast("long")
    sides = landed.select(*STATE_COLUMNS, one.alias("_landed"), none.alias("_table")).unionByName(
        table.select(*STATE_COLUMNS, none.alias("_landed"), one.alias("_table"))
    )
    rows = sides.groupBy(*STATE_COLUMNS).agg(F.sum("_landed").alias("_landed"), F.sum("_table").alias("_table"))
    surplus = F.col("_landed") - F.col("_table")
    return (
        rows.groupBy(*YMDH)
        .agg(
            F.sum("_landed").alias("n_landed"),
            F.sum("_table").alias("n_table"),
            F.sum(F.greatest(surplus, none)).alias("n_missing"),
            F.sum(F.greatest(-surplus, none)).alias("n_extra"),
        )
        .where("n_landed > 0")
        .withColumn("is_complete", (F.col("n_missing") == 0) & (F.col("n_extra") == 0))
    )
