"""Table rewrites: deduplication, compaction and latest-position upserts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airstate.operators.aircraft import newest_per_address
from airstate.operators.quality import with_problems
from airstate.plans.sizing import in_pieces
from airstate.schema import PARTITION_COLUMNS as YMDH
from airstate.schema import STATE_COLUMNS
from airstate.sources.state_table import scan_state_table, write_partitioned

# Target upper size of one file, in rows (about 128 MB of Parquet at the
# state table's ~40 bytes per row).
MAX_ROWS_PER_FILE = 3_000_000


# Larger than any file of MAX_ROWS_PER_FILE rows: such a file is one row group,
# which Spark reads in one task.
_WHOLE_FILE_BYTES = 512 * 1024 * 1024


def _in_pieces(states: DataFrame, max_rows: int) -> DataFrame:
    """The rows dealt out by hour, an hour of more than ``max_rows`` rows in
    several pieces.  Equal rows stay together."""
    return in_pieces(states.select(*STATE_COLUMNS), YMDH, STATE_COLUMNS, max_rows)


def dedupe_table(states: DataFrame, root: str, max_rows_per_file: int = MAX_ROWS_PER_FILE) -> None:
    """Write the distinct rows of ``states`` as a partitioned table.

    Identical rows share the same piece of their hour, so one shuffle serves
    both the deduplication and the partitioned write.
    """
    (
        _in_pieces(states, max_rows_per_file)
        .dropDuplicates([*STATE_COLUMNS, "_piece"])
        .drop("_piece")
        .write.mode("errorifexists")
        .partitionBy(*YMDH)
        .parquet(root)
    )


def compact_hours(spark: SparkSession, root: str, staging: str, max_rows_per_file: int = MAX_ROWS_PER_FILE) -> int:
    """Rewrite the table at ``root`` with one file per hour partition, more
    only for an hour of more than ``max_rows_per_file`` rows.

    The compacted table is first written to ``staging`` and compared with the
    old one; only then does it replace the old files, hour by hour.  It stays
    in ``staging``, so a failure while files are replaced loses nothing.
    Returns the number of rows.
    """
    table = scan_state_table(spark, root)
    (
        _in_pieces(table, max_rows_per_file)
        .drop("_piece")
        .write.mode("errorifexists")
        .option("parquet.block.size", _WHOLE_FILE_BYTES)
        .partitionBy(*YMDH)
        .parquet(staging)
    )
    compacted = scan_state_table(spark, staging)
    before, after = _contents(table), _contents(compacted)
    if before != after:
        raise RuntimeError(f"compaction of {root} changed its rows: {before} -> {after}")
    # Each staged file is read whole by one task and written as it is, without another shuffle.
    (
        compacted.write.mode("overwrite")
        .option("maxRecordsPerFile", max_rows_per_file)
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*YMDH)
        .parquet(root)
    )
    spark.catalog.refreshByPath(root)
    return after[0]


def _contents(table: DataFrame) -> tuple:
    """Number of rows and a sum of row hashes, the same for equal rows in any order."""
    row_hash = F.xxhash64(*[F.col(c) for c in STATE_COLUMNS]).cast("decimal(38,0)")
    return tuple(table.agg(F.count(F.lit(1)), F.sum(row_hash)).first())


def split_invalid(states: DataFrame, clean_root: str, quarantine_root: str) -> tuple[DataFrame, DataFrame]:
    """Write rows that keep every value rule as a state table and the others,
    with their ``problems``, to a quarantine; returns both, read back."""
    spark, checked = states.sparkSession, with_problems(states)
    write_partitioned(checked.where(F.size("problems") == 0), clean_root)
    checked.where(F.size("problems") > 0).write.mode("errorifexists").parquet(quarantine_root)
    return scan_state_table(spark, clean_root), spark.read.parquet(quarantine_root)


def upsert_latest(spark: SparkSession, current: DataFrame, batch: DataFrame, root: str) -> DataFrame:
    """Merge decoded rows into a latest-position table keyed by icao24.

    The table is written as ``root/base`` and the merged result as
    ``root/merged``: per address the newest row by (time_position,
    fetch_time) wins, new addresses are inserted and none is deleted, so
    merging the same batch twice changes nothing.
    """
    from airstate.operators.aircraft import LATEST_COLUMNS

    current.repartition("icao24").write.mode("errorifexists").parquet(f"{root}/base")
    base = spark.read.parquet(f"{root}/base")
    rows = batch.where(
        F.col("icao24").isNotNull()
        & F.col("longitude").isNotNull()
        & F.col("latitude").isNotNull()
        & F.col("time_position").isNotNull()
    ).select(*LATEST_COLUMNS)
    merged = newest_per_address(base.unionByName(newest_per_address(rows)))
    merged.write.mode("errorifexists").parquet(f"{root}/merged")
    return spark.read.parquet(f"{root}/merged")
