"""Compaction, single-hour loads and the audit of a loaded table."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F
from airstate.operators import quality
from airstate.operators.decode import decode_payloads
from airstate.operators.quality import audit_hours
from airstate.schema import  STATE_SCHEMA
from tests.builders import scenario


def _files_per_hour(root):
    return {str(d): len(list(d.glob("*.parquet"))) for d in Path(root).glob("year=*/month=*/day=*/hour=*")}


def test_audit_counts_repeats(spark):
    rows = decode_payloads(scenario(spark))
    hour = rows.where("hour = 5")
    got = {r["hour"]: r for r in audit_hours(rows.unionByName(hour), rows.where("hour <> 6").unionByName(rows.where("hour = 7"))).collect()}
    n = {r["hour"]: r["count"] for r in rows.groupBy("hour").count().collect()}
    assert (got[5]["n_missing"], got[5]["n_extra"]) == (n[5], 0)
    assert (got[6]["n_missing"], got[6]["n_table"]) == (n[6], 0)
    assert (got[7]["n_missing"], got[7]["n_extra"], got[7]["is_complete"]) == (0, n[7], False)


def test_only_rows_with_a_copy_are_grouped_whole(spark, monkeypatch):
    """Made-up rows: 50 different ones, of which one comes three times and one twice."""
    row = [F.lit(None).cast(f.dataType).alias(f.name) for f in STATE_SCHEMA if f.name != "icao24"]
    once = spark.range(50).select(F.col("id").cast("string").alias("icao24"), *row)
    states, grouped, copies = once.unionByName(once.where("icao24 in ('7', '8')")).unionByName(once.where("icao24 = '7'")), [], quality.row_copies

    def watched(rows):
        grouped.append(rows.count())
        return copies(rows)

    monkeypatch.setattr(quality, "row_copies", watched)
    assert {(r.icao24, r.n_copies) for r in quality.duplicate_vectors(states).collect()} == {("7", 3), ("8", 2)}
    assert grouped == [5]
