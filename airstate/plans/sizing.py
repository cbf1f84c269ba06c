"""Size checks guarding broadcasts, and shuffles sized by their rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Rows that one task sorts in memory, on average, where ``in_pieces`` deals them out.
ROWS_PER_TASK = 1_000_000


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """Broadcast ``df`` only when it holds at most ``max_rows`` rows.

    The count runs on the small side only, and the counted side is cached so
    that repeated use (every micro-batch of a stream-static join) does not
    derive it again.  Above the bound the cache is dropped, the DataFrame is
    returned unchanged and Spark plans a shuffle join (with AQE skew
    handling) instead.
    """
    df = df.cache()
    n = df.count()
    if n <= max_rows:
        return F.broadcast(df)
    df.unpersist()
    return df


def in_pieces(rows: DataFrame, keys: list[str], spread_by: list[str], max_rows: int) -> DataFrame:
    """One shuffle that keeps the rows of each group of ``keys`` in one task, and
    those of a group with more than ``max_rows`` rows in as many as it needs.

    Adds the number ``_piece`` of the row's part of its group, which depends on
    ``spread_by`` alone: rows equal in these columns stay together.
    """
    sizes = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    tasks = (sizes.agg(F.sum("_n")).first()[0] or 0) // ROWS_PER_TASK
    large = sizes.where(F.col("_n") > max_rows).select(
        *[F.col(c).alias(f"_large_{c}") for c in keys], F.ceil(F.col("_n") / max_rows).alias("_pieces")
    )
    same_group = [F.col(c).eqNullSafe(F.col(f"_large_{c}")) for c in keys]
    piece = F.coalesce(F.pmod(F.xxhash64(*spread_by), F.col("_pieces")), F.lit(0))
    # At most one row for each max_rows rows, so it is always small enough to broadcast.
    placed = rows.join(F.broadcast(large), same_group, "left").select(*rows.columns, piece.alias("_piece"))
    if tasks > int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")):
        return placed.repartition(tasks, *keys, "_piece")
    return placed.repartition(*keys, "_piece")
