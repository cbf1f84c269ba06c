"""Parsing of stored poller bodies.

A body is parsed once into a VARIANT with ``try_parse_json``; every field is
then read with a fixed target type, so no schema is ever inferred and one bad
field never voids the rest of the body.  Bodies that are not JSON parse to
null.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from airstate.schema import SNAPSHOT_SCHEMA

# Target types of the snapshot fields.  Vectors are read one by one (as
# VARIANT) so that a malformed vector cannot void the others of its body.
_TIME_TYPE = SNAPSHOT_SCHEMA["time"].dataType.simpleString()

STATUS_OK = "ok"
STATUS_EMPTY = "empty"
STATUS_NO_STATES = "no_states"
STATUS_INVALID = "invalid_json"


def whole_bodies(payload: Column) -> Column:
    """Array with the VARIANT of a body; empty or null when the body is not valid JSON as a whole.

    The parser stops after the first value and would ignore text behind it.
    The body is therefore read twice in front of another member, which is only
    reached if nothing else follows the body: as the one element of an array and
    as a plain member.  Text that closes one of these frames breaks the other.
    Of repeated keys the last counts, which is a setting of the session.
    """
    SparkSession.active().conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    framed = F.array(F.try_parse_json(F.concat(F.lit('{"body":['), payload, F.lit('],"complete":true}'))))
    plain = F.try_parse_json(F.concat(F.lit('{"body":'), payload, F.lit(',"complete":true}')))
    framed = F.when(F.try_variant_get(plain, "$.complete", "boolean"), framed)
    whole = F.filter(
        framed,
        lambda v: F.try_variant_get(v, "$.complete", "boolean") & F.variant_get(v, "$.body[1]", "variant").isNull(),
    )
    return F.transform(whole, lambda v: F.variant_get(v, "$.body[0]", "variant"))


def parse_body(payload: Column) -> Column:
    """VARIANT of a body, or null when it is not valid JSON as a whole."""
    return F.get(whole_bodies(payload), F.lit(0))


def body_time(body: Column) -> Column:
    """The top-level ``time`` field as whole epoch seconds (null if absent)."""
    return F.try_variant_get(body, "$.time", _TIME_TYPE)


def body_integer_time(body: Column) -> Column:
    """``time`` only where it is a JSON integer, not text or a fraction."""
    kind = F.schema_of_variant(F.variant_get(body, "$.time", "variant"))
    return F.when(kind == "BIGINT", body_time(body))


def body_states_field(body: Column) -> Column:
    """The raw ``states`` member: SQL null when the key is absent or the body
    is not an object, a VARIANT null when present but null."""
    return F.variant_get(body, "$.states", "variant")


def body_states(body: Column) -> Column:
    """``states`` as an array of VARIANT vectors (null unless an array)."""
    return F.try_variant_get(body, "$.states", "array<variant>")


def has_key(body: Column, key: str) -> Column:
    """True when the body is a JSON object with top-level ``key``."""
    return F.variant_get(body, f"$.{key}", "variant").isNotNull()


def classify(body: Column) -> tuple[Column, Column]:
    """(status, n_states) of a parsed body.

    invalid_json: not JSON; no_states: JSON but not an object carrying
    ``states``; empty: ``states`` null, an empty array or not an array;
    ok: a non-empty array.  n_states counts vectors for ok and empty bodies.
    """
    field = body_states_field(body)
    arr = body_states(body)
    n = F.coalesce(F.size(arr), F.lit(0))
    status = (
        F.when(body.isNull(), F.lit(STATUS_INVALID))
        .when(field.isNull(), F.lit(STATUS_NO_STATES))
        .when(n > 0, F.lit(STATUS_OK))
        .otherwise(F.lit(STATUS_EMPTY))
    )
    n_states = F.when(field.isNotNull() & body.isNotNull(), n.cast("int"))
    return status, n_states
