"""Aircraft registry: merging versions and as-of enrichment."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airstate.functions.time import utc_date
from airstate.plans.sizing import broadcast_if_small
from airstate.schema import PARTITION_COLUMNS as YMDH

REGISTRY_COLUMNS = [
    "icao24", "registration", "manufacturer", "model", "type_code", "operator",
    "operator_code", "built_year", "valid_from",
]

# Largest registry (version rows) broadcast to every task in as-of joins.
MAX_BROADCAST_REGISTRY_ROWS = 5_000_000


def normalise_address(c):
    """Transponder address for matching: surrounding spaces removed, lower case."""
    return F.lower(F.trim(c))


def registry_versions(registry: DataFrame) -> DataFrame:
    """Distinct registry rows keyed by the normalised address."""
    return registry.select(*REGISTRY_COLUMNS).distinct().withColumn("addr", normalise_address(F.col("icao24")))


def registry_current(registry: DataFrame) -> DataFrame:
    """One row per normalised address from its newest registration."""
    v = registry_versions(registry)
    rest = [c for c in REGISTRY_COLUMNS if c != "icao24"]
    # Newest valid_from wins (an unknown date ranks lowest); the remaining
    # columns break ties so the choice is reproducible.
    rank = F.struct(
        F.coalesce(F.col("valid_from"), F.lit("0001-01-01").cast("date")).alias("_v"),
        *[F.col(c) for c in rest if c != "valid_from"],
    )
    return (
        v.groupBy("addr")
        .agg(
            F.max_by(F.struct(*rest), rank).alias("_r"),
            F.count(F.lit(1)).alias("n_versions"),
        )
        .select(
            F.col("addr").alias("icao24"),
            *[F.col("_r")[c].alias(c) for c in rest if c != "built_year"],
            F.when(F.col("_r.built_year") != 0, F.col("_r.built_year")).alias("built_year"),
            "n_versions",
        )
        .select(*REGISTRY_COLUMNS, "n_versions")
    )


def registry_intervals(registry: DataFrame) -> DataFrame:
    """Per normalised address, one row per valid_from with the date the next
    registration takes over (null for the current one)."""
    v = registry_versions(registry).where(F.col("addr").isNotNull() & F.col("valid_from").isNotNull())
    one = v.groupBy("addr", "valid_from").agg(
        F.first(F.struct("registration", "type_code", "operator", "operator_code")).alias("_r")
    )
    w = Window.partitionBy("addr").orderBy("valid_from")
    return one.select(
        "addr",
        "valid_from",
        F.lead("valid_from").over(w).alias("valid_to"),
        "_r.registration",
        "_r.type_code",
        "_r.operator",
        "_r.operator_code",
    )


def enrich_with_registry(states: DataFrame, registry: DataFrame) -> DataFrame:
    """Each state row with the registration in force on its UTC date.

    The registry becomes non-overlapping validity intervals, so each row
    matches at most one interval; the interval table is broadcast when its
    size is within bounds, otherwise the join shuffles on the address.
    """
    iv = broadcast_if_small(registry_intervals(registry), MAX_BROADCAST_REGISTRY_ROWS)
    s = states.withColumns(
        {"_addr": normalise_address(F.col("icao24")), "_day": utc_date(F.col("fetch_time"))}
    )
    cond = (
        (F.col("_addr") == F.col("addr"))
        & (F.col("valid_from") <= F.col("_day"))
        & (F.col("valid_to").isNull() | (F.col("_day") < F.col("valid_to")))
    )
    return s.join(iv, cond, "left").select(
        *states.columns, "registration", "type_code", "operator", "operator_code"
    )


def unknown_aircraft(states: DataFrame, registry: DataFrame) -> DataFrame:
    """Observed addresses with no registry row, with rows and first/last seen."""
    known = registry.select(normalise_address(F.col("icao24")).alias("_addr")).distinct()
    known = broadcast_if_small(known, MAX_BROADCAST_REGISTRY_ROWS)
    seen = states.where(F.col("icao24").isNotNull()).groupBy("icao24").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.min("fetch_time").alias("first_seen"),
        F.max("fetch_time").alias("last_seen"),
    )
    return seen.join(known, normalise_address(F.col("icao24")) == F.col("_addr"), "left_anti")


UNKNOWN_AIRCRAFT_SQL = """
SELECT icao24, count(*) AS n_rows, min(fetch_time) AS first_seen, max(fetch_time) AS last_seen
FROM state_vectors
WHERE icao24 IS NOT NULL AND lower(trim(icao24, ' ')) NOT IN
      (SELECT lower(trim(icao24, ' ')) FROM aircraft_registry WHERE icao24 IS NOT NULL)
GROUP BY icao24
"""


def operator_traffic_hourly(states: DataFrame, registry: DataFrame) -> DataFrame:
    """Distinct aircraft per hour and operator code in force on the day."""
    e = enrich_with_registry(states.select("icao24", "fetch_time", *YMDH), registry)
    return (
        e.where(F.col("operator_code").isNotNull())
        .groupBy(*YMDH, "operator_code")
        .agg(F.count_distinct(normalise_address(F.col("icao24"))).alias("n_aircraft"))
    )


def type_traffic_daily(states: DataFrame, registry: DataFrame) -> DataFrame:
    """Distinct aircraft and rows per UTC day and type code (null = unknown)."""
    e = enrich_with_registry(
        states.where(F.col("fetch_time").isNotNull()).select("icao24", "fetch_time"), registry
    )
    return e.groupBy(utc_date(F.col("fetch_time")).alias("day"), "type_code").agg(
        F.count_distinct(normalise_address(F.col("icao24"))).alias("n_aircraft"),
        F.count(F.lit(1)).alias("n_rows"),
    )


REGISTRY_CURRENT_SQL = """
WITH v AS (SELECT DISTINCT * FROM aircraft_registry),
r AS (SELECT lower(trim(icao24, ' ')) AS addr, * FROM v)
SELECT addr AS icao24, registration, manufacturer, model, type_code, operator, operator_code,
       CASE WHEN built_year <> 0 THEN built_year END AS built_year, valid_from,
       count(*) OVER (PARTITION BY addr) AS n_versions
FROM r QUALIFY row_number() OVER (PARTITION BY addr ORDER BY coalesce(valid_from, DATE '0001-01-01') DESC,
    registration DESC NULLS LAST, manufacturer DESC NULLS LAST, model DESC NULLS LAST, type_code DESC NULLS LAST,
    operator DESC NULLS LAST, operator_code DESC NULLS LAST, built_year DESC NULLS LAST) = 1
"""

_ENRICHED_SQL = """
WITH r AS (SELECT DISTINCT lower(trim(icao24, ' ')) AS addr, valid_from, registration, type_code, operator, operator_code
           FROM aircraft_registry WHERE valid_from IS NOT NULL),
s AS (SELECT *, lower(trim(icao24, ' ')) AS addr, CAST(fetch_time AS DATE) AS d FROM state_vectors),
e AS (SELECT s.* EXCLUDE (addr, d), s.addr, r.registration, r.type_code, r.operator, r.operator_code
      FROM s ASOF LEFT JOIN r ON s.addr = r.addr AND s.d >= r.valid_from)
"""

ENRICH_WITH_REGISTRY_SQL = _ENRICHED_SQL + "SELECT * EXCLUDE (addr) FROM e"

OPERATOR_TRAFFIC_HOURLY_SQL = _ENRICHED_SQL + """
SELECT year, month, day, hour, operator_code, count(DISTINCT addr) AS n_aircraft FROM e
WHERE operator_code IS NOT NULL GROUP BY ALL
"""

TYPE_TRAFFIC_DAILY_SQL = _ENRICHED_SQL + """
SELECT CAST(fetch_time AS DATE) AS day, type_code, count(DISTINCT addr) AS n_aircraft, count(*) AS n_rows FROM e
WHERE fetch_time IS NOT NULL GROUP BY ALL
"""


def registry_changes(registry: DataFrame) -> DataFrame:
    """Dates on which an airframe's registration or operator changed.

    Each attribute has its own history per address, one value per date.  An
    unknown registration is left out; no operator means a private owner and
    is a value.  Of several values on a date the smallest counts.
    """
    rows = registry.where("valid_from IS NOT NULL").select(
        F.lower(F.trim("icao24")).alias("icao24"), F.col("valid_from").alias("changed_on"), "registration", "operator"
    )
    dated = rows.groupBy("icao24", "changed_on").agg(
        F.min("registration").alias("registration"), F.min("operator").alias("operator")
    )
    values = dated.unpivot(["icao24", "changed_on"], ["registration", "operator"], "attribute", "new_value").where(
        "attribute = 'operator' OR new_value IS NOT NULL"
    )
    history = Window.partitionBy("icao24", "attribute").orderBy("changed_on")
    return (
        values.withColumns({"old_value": F.lag("new_value").over(history), "_n": F.row_number().over(history)})
        .where((F.col("_n") > 1) & ~F.col("old_value").eqNullSafe(F.col("new_value")))
        .select("icao24", "attribute", "changed_on", "old_value", "new_value")
    )


REGISTRY_CHANGES_SQL = """
WITH r AS (SELECT lower(trim(icao24, ' ')) AS icao24, valid_from, registration, operator FROM aircraft_registry
           WHERE valid_from IS NOT NULL),
v AS (SELECT icao24, 'registration' AS attribute, valid_from AS changed_on, min(registration) AS new_value
      FROM r WHERE registration IS NOT NULL GROUP BY ALL
      UNION ALL SELECT icao24, 'operator', valid_from, min(operator) FROM r GROUP BY ALL),
h AS (SELECT *, lag(new_value) OVER w AS old_value, row_number() OVER w AS n FROM v
      WINDOW w AS (PARTITION BY icao24, attribute ORDER BY changed_on))
SELECT icao24, attribute, changed_on, old_value, new_value FROM h WHERE n > 1 AND old_value IS DISTINCT FROM new_value
"""
