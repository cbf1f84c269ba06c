"""Schemas, slot layout and fixed parameters of the state data."""

from __future__ import annotations

from pyspark.sql import types as T

# Snapshot body as sent by the poller: epoch seconds plus a list of
# positional state vectors whose slots mix JSON strings, numbers and booleans.
SNAPSHOT_SCHEMA = T.StructType(
    [
        T.StructField("time", T.LongType()),
        T.StructField("states", T.ArrayType(T.ArrayType(T.StringType()))),
    ]
)

# State-vector slots in wire order: (slot index, column name, kind).
# kind "epoch" is whole epoch seconds turned into a timestamp; "int" takes
# decimal text truncated toward zero; slot 12 (sensors) is not kept.
VECTOR_SLOTS = [
    (0, "icao24", "string"),
    (1, "callsign", "string"),
    (2, "origin_country", "string"),
    (3, "time_position", "epoch"),
    (4, "last_contact", "epoch"),
    (5, "longitude", "double"),
    (6, "latitude", "double"),
    (7, "baro_altitude", "double"),
    (8, "on_ground", "boolean"),
    (9, "velocity", "double"),
    (10, "true_track", "double"),
    (11, "vertical_rate", "double"),
    (13, "geo_altitude", "double"),
    (14, "squawk", "string"),
    (15, "spi", "boolean"),
    (16, "position_source", "int"),
]

PARTITION_COLUMNS = ["year", "month", "day", "hour"]

STATE_SCHEMA = T.StructType(
    [
        T.StructField("fetch_time", T.TimestampType()),
        T.StructField("icao24", T.StringType()),
        T.StructField("callsign", T.StringType()),
        T.StructField("origin_country", T.StringType()),
        T.StructField("time_position", T.TimestampType()),
        T.StructField("last_contact", T.TimestampType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("baro_altitude", T.DoubleType()),
        T.StructField("on_ground", T.BooleanType()),
        T.StructField("velocity", T.DoubleType()),
        T.StructField("true_track", T.DoubleType()),
        T.StructField("vertical_rate", T.DoubleType()),
        T.StructField("geo_altitude", T.DoubleType()),
        T.StructField("squawk", T.StringType()),
        T.StructField("spi", T.BooleanType()),
        T.StructField("position_source", T.IntegerType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("day", T.IntegerType()),
        T.StructField("hour", T.IntegerType()),
    ]
)

STATE_COLUMNS = [f.name for f in STATE_SCHEMA.fields]

LANDING_SCHEMA = T.StructType(
    [
        T.StructField("capture_id", T.LongType()),
        T.StructField("box_id", T.StringType()),
        T.StructField("landed_at", T.TimestampType()),
        T.StructField("payload", T.StringType()),
    ]
)

# Default poll box of the poller: the area around the main airport.
DEFAULT_BOX = {"lat_min": 43.4, "lon_min": 1.2, "lat_max": 43.8, "lon_max": 1.7}

# Transponder codes that declare an emergency: hijack, radio failure, general.
EMERGENCY_SQUAWKS = ["7500", "7600", "7700"]

# Placeholder address sent by unconfigured transponders.
PLACEHOLDER_ICAO24 = "000000"

# Mean Earth radius used for all great-circle distances, metres.
EARTH_RADIUS_M = 6371000.0

# Seconds between two polls of a box.
POLL_INTERVAL_S = 600
