"""Removal of boilerplate lines that many sites share.

How many distinct sites hold a line is estimated by one HyperLogLog sketch
per line hash, merged by aggregation.  Lines whose estimate is too close to
the threshold to decide are counted exactly.  Everything runs as DataFrame
operations inside the JVM; only line hashes are shuffled until the documents
that lose lines are known.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airstate.sources.workspace import new_work_dir

#: Distinct sites from which on a line is boilerplate.
MIN_SITES = 10
#: Binary logarithm of a sketch's size; its standard error is about 1.04 / sqrt(2 ** SKETCH_BITS).
SKETCH_BITS = 10


def shared_lines(lines: DataFrame, min_sites: int = MIN_SITES) -> DataFrame:
    """The hashes (``line``) that at least ``min_sites`` distinct values of ``site`` hold."""
    error = 4 * 1.04 / 2 ** (SKETCH_BITS / 2)
    spread = lines.groupBy("line").agg(F.hll_sketch_estimate(F.hll_sketch_agg("site", F.lit(SKETCH_BITS))).alias("sites")).checkpoint()
    low, high = min_sites * (1 - error) - 1, min_sites * (1 + error) + 1
    close = spread.where(F.col("sites").between(low, high)).select("line")
    exact = lines.join(close, "line", "left_semi").distinct().groupBy("line").agg(F.count("site").alias("sites"))
    return spread.where(F.col("sites") > high).select("line").unionByName(exact.where(F.col("sites") >= min_sites).select("line"))


def remove_shared_lines(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", site_col: str = "source", min_sites: int = MIN_SITES
) -> DataFrame:
    """One row per row of ``docs``: its id, the ``text`` without lines that
    ``min_sites`` or more sites hold, ``n_lines`` before and ``n_removed``.

    Lines are compared without the blanks around them; blank lines stay.  A
    null text stays null and has no lines; a null site is none.  Rows that
    repeat id and text lose the same lines.  Other columns are not read.
    """
    spark = docs.sparkSession
    work = new_work_dir(spark, "line-dedup")
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(site_col).cast("string").alias("site"))
    rows = rows.withColumn("version", F.xxhash64("text"))
    trimmed = F.trim(F.col("one"))
    each = rows.select("id", "version", "site", F.posexplode(F.split("text", "\n", -1)).alias("place", "one")).where(trimmed != "")
    each = each.select("id", "version", "site", "place", F.xxhash64(trimmed).alias("line"))
    shared_lines(each.select("line", "site"), min_sites).write.parquet(f"{work}/shared-lines")
    shared = spark.read.parquet(f"{work}/shared-lines")

    hit = each.join(shared, "line").groupBy("id", "version").agg(F.array_sort(F.collect_set("place")).alias("places"))
    hit = hit.select(F.col("id").alias("hit_id"), F.col("version").alias("hit_version"), "places")
    joined = rows.join(hit, F.col("id").eqNullSafe(F.col("hit_id")) & (F.col("version") == F.col("hit_version")), "left")
    lines = F.split("text", "\n", -1)
    # what lies between removed lines, in one pass over the text
    ends = F.concat("places", F.array(F.size("lines")))
    start = lambda i: F.when(i == 0, 0).otherwise(F.get("ends", i - 1) + 1)
    left = F.flatten(F.transform("ends", lambda end, i: F.slice("lines", start(i) + 1, end - start(i))))
    cut = joined.withColumn("lines", lines).withColumn("ends", ends)
    return cut.select(
        F.col("id").alias(id_col),
        F.when(F.col("places").isNull(), F.col("text")).otherwise(F.array_join(left, "\n")).alias("text"),
        F.coalesce(F.size("lines"), F.lit(0)).cast("long").alias("n_lines"),
        F.coalesce(F.size("places"), F.lit(0)).cast("long").alias("n_removed"),
    ).withColumns({c: F.greatest(F.col(c), F.lit(0)) for c in ("n_lines", "n_removed")})


def document_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents without the lines that many sources share."""
    return remove_shared_lines(spark.read.parquet(f"{tables_dir}/documents.parquet"))
