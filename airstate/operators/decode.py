"""Snapshot bodies to typed state rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airstate.functions.payload import body_states, body_time, whole_bodies
from airstate.functions.time import epoch_to_timestamp, partition_columns
from airstate.schema import STATE_COLUMNS, VECTOR_SLOTS


def _slot(vec: Column, index: int, kind: str) -> Column:
    text = F.try_variant_get(vec, f"$[{index}]", "string")
    if kind == "string":
        return text
    if kind == "double":
        return text.try_cast("double")
    if kind == "int":
        return text.try_cast("decimal(38,9)").try_cast("int")
    if kind == "epoch":
        return epoch_to_timestamp(text.try_cast("decimal(38,9)").try_cast("long"))
    if kind == "boolean":
        return F.when(text == "true", F.lit(True)).when(text == "false", F.lit(False))
    raise ValueError(kind)


def explode_states(df: DataFrame, payload_col: str = "payload") -> DataFrame:
    """One row per element of ``states``, carrying the body's ``time``.

    Bodies that are not JSON objects and null or empty ``states`` give no
    rows.  Other columns of ``df`` are kept.

    Each parsed body is a row of its own before its vectors are.  Spark would
    otherwise put the parsing in place of every mention of the time in a later
    filter, and so parse each body many times.
    """
    kept = [c for c in df.columns if c != payload_col]
    bodies = df.select(*kept, F.explode(whole_bodies(F.col(payload_col))).alias("_body"))
    return bodies.select(
        *kept, body_time(F.col("_body")).alias("_time"), F.explode(body_states(F.col("_body"))).alias("_vec")
    )


def decode_vectors(exploded: DataFrame) -> DataFrame:
    """Typed state columns from exploded vectors, plus hour partition keys.

    Slots are read by position: a missing slot is null, extra slots are
    ignored, strings keep their exact text, numbers that do not parse are
    null, and epochs outside years 1 to 9999 are null.
    """
    vec = F.col("_vec")
    fetch_time = epoch_to_timestamp(F.col("_time"))
    keep = [c for c in exploded.columns if c not in ("_time", "_vec")]
    cols = {name: _slot(vec, idx, kind).alias(name) for idx, name, kind in VECTOR_SLOTS}
    out = exploded.select(*keep, fetch_time.alias("fetch_time"), *cols.values())
    out = out.withColumns(partition_columns(F.col("fetch_time")))
    return out.select(*STATE_COLUMNS, *keep)


def decode_payloads(payloads: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Stored bodies -> state rows; ``keep`` lists payload columns to carry."""
    keep = keep or []
    return decode_vectors(explode_states(payloads.select(*keep, "payload")))


def _epoch_sql(x: str) -> str:
    v = f"trunc(TRY_CAST(TRY_CAST({x} AS DECIMAL(38,9)) AS DOUBLE))"
    return f"CASE WHEN {v} BETWEEN -62135596800 AND 253402300799 THEN to_timestamp(CAST({v} AS BIGINT)) END"


def _slot_sql(i: int, kind: str) -> str:
    x = f"json_extract_string(vec, '$[{i}]')"
    if kind == "string":
        return x
    if kind == "double":
        return f"TRY_CAST({x} AS DOUBLE)"
    if kind == "int":
        return f"TRY_CAST(trunc(TRY_CAST(TRY_CAST({x} AS DECIMAL(38,9)) AS DOUBLE)) AS INTEGER)"
    if kind == "boolean":
        return f"CASE {x} WHEN 'true' THEN true WHEN 'false' THEN false END"
    return _epoch_sql(x)


def decode_sql(keep: list[str] | None = None) -> str:
    """Decoding as DuckDB SQL over ``landing_files``, an independent
    statement of what ``decode_payloads`` returns (``keep`` lists landing
    columns carried to every row)."""
    k = "".join(f"{c}, " for c in (keep or []))
    return (
        f"WITH b AS (SELECT {k}payload FROM landing_files WHERE coalesce(json_valid(payload), false)"
        " AND trim(payload) <> '' AND json_type(payload) = 'OBJECT'),"
        f" v AS (SELECT {k}TRY_CAST(json_extract(payload, '$.time') AS BIGINT) AS t,"
        " unnest(CAST(json_extract(payload, '$.states') AS JSON[])) AS vec FROM b"
        " WHERE json_type(payload, '$.states') = 'ARRAY'),"
        " d AS (SELECT CASE WHEN t BETWEEN -62135596800 AND 253402300799 THEN to_timestamp(t) END AS fetch_time, "
        + ", ".join(f"{_slot_sql(i, kind)} AS {name}" for i, name, kind in VECTOR_SLOTS)
        + f"{''.join(', ' + c for c in (keep or []))} FROM v)"
        " SELECT * EXCLUDE (" + ", ".join(["fetch_time"] + [n for _, n, _ in VECTOR_SLOTS] + (keep or [])) + "),"
        " fetch_time, " + ", ".join(n for _, n, _ in VECTOR_SLOTS) + ","
        " CAST(year(fetch_time) AS INTEGER) AS year, CAST(month(fetch_time) AS INTEGER) AS month,"
        " CAST(day(fetch_time) AS INTEGER) AS day, CAST(hour(fetch_time) AS INTEGER) AS hour"
        + "".join(", " + c for c in (keep or []))
        + " FROM d"
    )


DECODE_SNAPSHOTS_SQL = decode_sql()
