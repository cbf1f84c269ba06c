"""Operators over stored poller bodies (the landing table)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airstate.functions.payload import (
    STATUS_EMPTY,
    STATUS_INVALID,
    STATUS_NO_STATES,
    STATUS_OK,
    body_integer_time,
    classify,
    has_key,
    parse_body,
)
from airstate.functions.time import epoch_to_timestamp, hour_start
from airstate.operators.decode import decode_payloads
from airstate.plans.sizing import broadcast_if_small

# Largest poll-box table broadcast to every task.
MAX_BROADCAST_BOXES = 1_000_000


class EnvelopeError(ValueError):
    """A batch in which no body carries the ``time`` or ``states`` key."""


def classify_payloads(payloads: DataFrame) -> DataFrame:
    """Status (ok, empty, no_states, invalid_json) and vector count per file."""
    status, n = classify(parse_body(F.col("payload")))
    return payloads.select("capture_id", "box_id", "landed_at", status.alias("status"), n.alias("n_states"))


def with_status(payloads: DataFrame) -> DataFrame:
    status, n = classify(parse_body(F.col("payload")))
    return payloads.withColumns({"status": status, "n_states": n})


def split_quarantine(payloads: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(loadable, quarantine): ok/empty bodies vs invalid_json/no_states.

    Every file falls in exactly one set; bodies are kept unchanged.
    """
    s = with_status(payloads)
    good = F.col("status").isin(STATUS_OK, STATUS_EMPTY)
    loadable = s.where(good).select("capture_id", "box_id", "landed_at", "status", "payload")
    quarantine = s.where(~good).select("capture_id", "box_id", "landed_at", "status", "payload")
    return loadable, quarantine


def envelope_summary(payloads: DataFrame) -> DataFrame:
    """One row: files with a non-empty body, and whether any body is an
    object with a ``time`` key and any with a ``states`` key."""
    body = parse_body(F.col("payload"))
    return payloads.select(
        F.count(F.when(F.length("payload") > 0, 1)).alias("n_files"),
        F.coalesce(F.bool_or(has_key(body, "time")), F.lit(False)).alias("has_time"),
        F.coalesce(F.bool_or(has_key(body, "states")), F.lit(False)).alias("has_states"),
    )


def check_envelope(payloads: DataFrame, strict: bool = True) -> DataFrame:
    """Envelope summary; in strict mode raise ``EnvelopeError`` when either
    key is missing from every body.  One good file is enough to pass."""
    summary = envelope_summary(payloads)
    if strict:
        row = summary.first()
        if not (row["has_time"] and row["has_states"]):
            raise EnvelopeError(
                f"no file in the batch has the {'time' if not row['has_time'] else 'states'} key "
                f"({row['n_files']} non-empty files)"
            )
    return summary


def duplicate_payloads(payloads: DataFrame) -> DataFrame:
    """Re-uploads: files whose body repeats an earlier file of the same box.

    Candidates are found from (box, body hash, body length) alone, so the
    first shuffle moves a few numbers per file, not the bodies.  Only files
    in a candidate group are compared on the bodies themselves, so a hash
    collision can never merge different bodies.
    """
    p = payloads.where(F.length("payload") > 0).withColumns(
        {"_h": F.xxhash64("payload"), "_len": F.length("payload")}
    )
    cand = p.groupBy("box_id", "_h", "_len").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= 2)
    rows = p.join(cand.select("box_id", "_h", "_len"), ["box_id", "_h", "_len"], "left_semi")
    w = Window.partitionBy("box_id", "_h", "payload")
    order = F.struct("landed_at", "capture_id")
    first = F.min_by(F.col("capture_id"), order).over(w)
    return (
        rows.withColumns({"first_capture_id": first, "n_copies": F.count(F.lit(1)).over(w)})
        .where((F.col("n_copies") >= 2) & (F.col("capture_id") != F.col("first_capture_id")))
        .select("capture_id", "box_id", "landed_at", "first_capture_id", "n_copies")
    )


DUPLICATE_PAYLOADS_SQL = """
SELECT capture_id, box_id, landed_at, first_capture_id, n_copies FROM (
  SELECT capture_id, box_id, landed_at,
         first_value(capture_id) OVER (PARTITION BY box_id, payload ORDER BY landed_at, capture_id) AS first_capture_id,
         count(*) OVER (PARTITION BY box_id, payload) AS n_copies
  FROM landing_files WHERE length(payload) > 0)
WHERE n_copies >= 2 AND capture_id <> first_capture_id
"""


CLASSIFY_PAYLOADS_SQL = """
SELECT capture_id, box_id, landed_at,
       CASE WHEN NOT coalesce(json_valid(payload), false) OR trim(payload) = '' THEN 'invalid_json'
            WHEN json_type(payload) <> 'OBJECT' OR json_extract(payload, '$.states') IS NULL THEN 'no_states'
            WHEN json_type(payload, '$.states') = 'ARRAY' AND json_array_length(payload, '$.states') > 0 THEN 'ok'
            ELSE 'empty' END AS status,
       CASE WHEN coalesce(json_valid(payload), false) AND trim(payload) <> '' AND json_type(payload) = 'OBJECT'
                 AND json_extract(payload, '$.states') IS NOT NULL
            THEN CAST(CASE WHEN json_type(payload, '$.states') = 'ARRAY' THEN json_array_length(payload, '$.states')
                           ELSE 0 END AS INTEGER) END AS n_states
FROM landing_files
"""


def _good_with_time(payloads: DataFrame) -> DataFrame:
    body = parse_body(F.col("payload"))
    status, n = classify(body)
    return payloads.select(
        "capture_id", "box_id", "landed_at", status.alias("status"), n.alias("n_states"),
        epoch_to_timestamp(body_integer_time(body)).alias("payload_time"),
    )


def snapshot_sizes(payloads: DataFrame) -> DataFrame:
    """Per box and payload hour: good snapshots and the vectors they held."""
    g = _good_with_time(payloads).where(
        F.col("status").isin(STATUS_OK, STATUS_EMPTY) & F.col("payload_time").isNotNull()
    )
    return g.groupBy("box_id", hour_start(F.col("payload_time")).alias("hour_start")).agg(
        F.count(F.lit(1)).alias("n_files"),
        F.sum("n_states").cast("long").alias("n_vectors"),
        F.min("n_states").alias("min_vectors"),
        F.max("n_states").alias("max_vectors"),
    )


def poll_gaps(
    payloads: DataFrame, boxes: DataFrame, start: dt.datetime, end: dt.datetime, slot_s: int = 600
) -> DataFrame:
    """Poll slots [start, end) of each box with no usable snapshot.

    The slot grid is generated by Spark per box (``sequence`` + ``explode``),
    and covered slots are removed with an anti join on (box, slot).
    """
    g = _good_with_time(payloads).where(
        F.col("status").isin(STATUS_OK, STATUS_EMPTY) & F.col("payload_time").isNotNull()
    )
    s0 = int(start.replace(tzinfo=dt.timezone.utc).timestamp()) if start.tzinfo is None else int(start.timestamp())
    s1 = int(end.replace(tzinfo=dt.timezone.utc).timestamp()) if end.tzinfo is None else int(end.timestamp())
    secs = F.unix_seconds(F.col("payload_time"))
    covered = (
        g.where((secs >= s0) & (secs < s1))
        .select("box_id", (secs - F.pmod(secs - F.lit(s0), F.lit(slot_s))).alias("_slot"))
        .distinct()
    )
    n_slots = (s1 - s0 + slot_s - 1) // slot_s
    grid = boxes.select(
        "box_id", F.explode(F.sequence(F.lit(0), F.lit(n_slots - 1))).alias("_i")
    ).select("box_id", (F.lit(s0) + F.col("_i") * slot_s).cast("long").alias("_slot"))
    return grid.join(covered, ["box_id", "_slot"], "left_anti").select(
        "box_id", F.timestamp_seconds("_slot").alias("slot_start")
    )


def late_payload_report(payloads: DataFrame, margin_hours: int = 1) -> DataFrame:
    """Files whose payload hour differs from their landing folder hour."""
    body = parse_body(F.col("payload"))
    t = body_integer_time(body)
    p = payloads.select(
        "capture_id", "box_id", "landed_at", epoch_to_timestamp(t).alias("payload_time")
    ).where(F.col("payload_time").isNotNull())
    p = p.withColumns(
        {"folder_hour": hour_start(F.col("landed_at")), "payload_hour": hour_start(F.col("payload_time"))}
    )
    off = ((F.unix_seconds(F.col("folder_hour")) - F.unix_seconds(F.col("payload_hour"))) / 3600).cast("int")
    return (
        p.withColumn("hours_off", off)
        .where(F.col("hours_off") != 0)
        .withColumn("beyond_margin", F.abs(F.col("hours_off")) > margin_hours)
        .select("capture_id", "box_id", "landed_at", "payload_time", "folder_hour", "payload_hour", "hours_off", "beyond_margin")
    )


def decode_with_box(payloads: DataFrame, boxes: DataFrame) -> DataFrame:
    """Decoded rows tagged with capture_id and box_id, joined to their box."""
    rows = decode_payloads(payloads, keep=["capture_id", "box_id"])
    b = broadcast_if_small(boxes.select("box_id", "lat_min", "lon_min", "lat_max", "lon_max"), MAX_BROADCAST_BOXES)
    return rows.join(b, "box_id")


def _in_box():
    return F.col("latitude").between(F.col("lat_min"), F.col("lat_max")) & F.col("longitude").between(
        F.col("lon_min"), F.col("lon_max")
    )


def poll_box_filter(payloads: DataFrame, boxes: DataFrame) -> DataFrame:
    """Decoded vectors inside the box their own poll requested."""
    from airstate.schema import STATE_COLUMNS

    return decode_with_box(payloads, boxes).where(_in_box()).select(*STATE_COLUMNS, "capture_id", "box_id")


def out_of_box_vectors(payloads: DataFrame, boxes: DataFrame) -> DataFrame:
    """Decoded, positioned vectors outside the box their poll requested."""
    x = decode_with_box(payloads, boxes).where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    return x.where(~_in_box()).select("capture_id", "box_id", "icao24", "fetch_time", "longitude", "latitude")


__all__ = [
    "STATUS_INVALID", "STATUS_NO_STATES", "EnvelopeError", "classify_payloads", "split_quarantine",
    "check_envelope", "envelope_summary", "duplicate_payloads", "snapshot_sizes", "poll_gaps",
    "late_payload_report", "poll_box_filter", "out_of_box_vectors",
]


def _box_sql(inside: bool) -> str:
    from airstate.operators.decode import decode_sql

    cond = ("latitude BETWEEN lat_min AND lat_max AND longitude BETWEEN lon_min AND lon_max")
    return f"WITH r AS ({decode_sql(['capture_id', 'box_id'])}) SELECT r.* FROM r JOIN poll_boxes USING (box_id) " + (
        f"WHERE {cond}" if inside else f"WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND NOT ({cond})"
    )


POLL_BOX_FILTER_SQL = _box_sql(True)
OUT_OF_BOX_VECTORS_SQL = (
    "SELECT capture_id, box_id, icao24, fetch_time, longitude, latitude FROM (" + _box_sql(False) + ")"
)

_GOOD_TIME_SQL = """
WITH c AS (
  SELECT capture_id, box_id, landed_at,
         CASE WHEN NOT coalesce(json_valid(payload), false) OR trim(payload) = '' THEN 'invalid_json'
              WHEN json_type(payload) <> 'OBJECT' OR json_extract(payload, '$.states') IS NULL THEN 'no_states'
              WHEN json_type(payload, '$.states') = 'ARRAY' AND json_array_length(payload, '$.states') > 0 THEN 'ok'
              ELSE 'empty' END AS status,
         CASE WHEN json_type(payload, '$.states') = 'ARRAY' THEN json_array_length(payload, '$.states') ELSE 0 END AS n,
         CASE WHEN coalesce(json_valid(payload), false) AND trim(payload) <> '' AND json_type(payload) = 'OBJECT'
              THEN TRY_CAST(json_extract(payload, '$.time') AS BIGINT) END AS t
  FROM landing_files),
g AS (SELECT *, to_timestamp(t) AS payload_time FROM c WHERE t BETWEEN -62135596800 AND 253402300799)
"""

SNAPSHOT_SIZES_SQL = _GOOD_TIME_SQL + """
SELECT box_id, date_trunc('hour', payload_time) AS hour_start, count(*) AS n_files, sum(n) AS n_vectors,
       CAST(min(n) AS INTEGER) AS min_vectors, CAST(max(n) AS INTEGER) AS max_vectors
FROM g WHERE status IN ('ok', 'empty') GROUP BY ALL
"""

LATE_PAYLOAD_REPORT_SQL = _GOOD_TIME_SQL + """
, h AS (SELECT capture_id, box_id, landed_at, payload_time, date_trunc('hour', landed_at) AS folder_hour,
               date_trunc('hour', payload_time) AS payload_hour FROM g)
SELECT *, CAST((epoch(folder_hour) - epoch(payload_hour)) / 3600 AS INTEGER) AS hours_off,
       abs((epoch(folder_hour) - epoch(payload_hour)) / 3600) > 1 AS beyond_margin
FROM h WHERE folder_hour <> payload_hour
"""

LAND_PAYLOADS_SQL = """
SELECT box_id || '/' || strftime(landed_at, '%Y/%m/%d/%H') || '/states_' || strftime(landed_at, '%Y%m%d_%H%M%S')
       || '.json' AS path, capture_id, payload
FROM landing_files
"""

ENVELOPE_CHECK_SQL = """
SELECT count(*) FILTER (WHERE length(payload) > 0) AS n_files,
       coalesce(bool_or(CASE WHEN ok THEN json_exists(payload, '$.time') ELSE false END), false) AS has_time,
       coalesce(bool_or(CASE WHEN ok THEN json_exists(payload, '$.states') ELSE false END), false) AS has_states
FROM (SELECT payload, CASE WHEN coalesce(json_valid(payload), false) AND trim(payload) <> ''
                           THEN json_type(payload) = 'OBJECT' ELSE false END AS ok FROM landing_files)
"""

QUARANTINE_BAD_PAYLOADS_SQL = """
SELECT capture_id, box_id, landed_at,
       CASE WHEN NOT coalesce(json_valid(payload), false) OR trim(payload) = '' THEN 'invalid_json'
            ELSE 'no_states' END AS status, payload
FROM landing_files
WHERE NOT coalesce(json_valid(payload), false) OR trim(payload) = '' OR json_type(payload) <> 'OBJECT'
   OR json_extract(payload, '$.states') IS NULL
"""

POLL_GAPS_SQL = _GOOD_TIME_SQL + """
, slots AS (SELECT box_id, unnest(range(TIMESTAMPTZ '2026-04-05 00:00:00+00', TIMESTAMPTZ '2026-04-07 00:00:00+00',
                                        INTERVAL 10 MINUTE)) AS slot_start FROM poll_boxes)
SELECT box_id, slot_start FROM slots s
WHERE NOT EXISTS (SELECT 1 FROM g WHERE g.box_id = s.box_id AND g.status IN ('ok', 'empty')
                  AND g.payload_time >= s.slot_start AND g.payload_time < s.slot_start + INTERVAL 10 MINUTE)
"""
