"""Exact deduplication of texts with keyed streaming state.

A stream aggregates text digests into RocksDB state that never expires.  Per
digest the state holds how many rows carried it, and the id and the content
locator (file and row in it) of the row to keep.  Texts themselves never
enter the state.  Rows that hit a digest seen before are then compared byte
for byte with the kept row's text, found by its locator.  Started again on
the same state folder, the stream reads only feed files that it has not seen.

Everything runs as DataFrame operations inside the JVM.
"""

from __future__ import annotations

from collections.abc import Callable
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airstate.sources.workspace import new_work_dir

#: Digests that occur twice are marked in at most this many hash buckets; the
#: marks are broadcast, so that texts without a copy are not shuffled.
MARKS = 1 << 20

_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.maxMemoryUsageMB": "256",
}
_FEED = "_dd_digest binary, _dd_id {id_type}, _dd_file string, _dd_row long"


def sha256(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))


@contextmanager
def _settings(spark: SparkSession, values: dict[str, str]):
    before = {k: spark.conf.get(k, None) for k in values}
    for k, v in values.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def _located(docs: DataFrame, work: str) -> DataFrame:
    """``docs`` with each row's file and place in it; rows that don't come
    straight from Parquet files are written to some first."""
    place = [F.col("_metadata.file_path").alias("_dd_file"), F.col("_metadata.row_index").alias("_dd_row")]
    try:
        return docs.select("*", *place)
    except AnalysisException:
        docs.write.parquet(f"{work}/rows")
        return docs.sparkSession.read.parquet(f"{work}/rows").select("*", *place)


def update_state(spark: SparkSession, feed: str, id_type: str, state: str) -> DataFrame:
    """Take all unseen files of ``feed`` into the state kept at ``state`` and
    return it: one row per digest with its number of rows and the row to keep."""
    rows = spark.readStream.schema(_FEED.format(id_type=id_type)).parquet(feed)
    seen = rows.groupBy("_dd_digest").agg(
        F.count(F.lit(1)).alias("_dd_size"), F.max(F.struct("_dd_id", "_dd_file", "_dd_row")).alias("_dd_keep")
    )

    def store(changed: DataFrame, batch: int) -> None:
        changed.write.mode("overwrite").parquet(f"{state}/digests/batch={batch}")

    with _settings(spark, _STATE_CONF):
        query = (
            seen.writeStream.outputMode("update")
            .option("checkpointLocation", f"{state}/checkpoint")
            .trigger(availableNow=True)
            .foreachBatch(store)
            .start()
        )
        query.awaitTermination()
    # a digest's size and kept row only ever grow, so the latest entry is the largest
    return (
        spark.read.parquet(f"{state}/digests")
        .groupBy("_dd_digest")
        .agg(F.max(F.struct("_dd_size", "_dd_keep")).alias("_dd_last"))
        .select("_dd_digest", "_dd_last.*")
    )


def _resolve(
    docs: DataFrame, id_col: str, text_col: str, digest: Callable[[Column], Column]
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The located rows with their digests; the rows that may have a copy; and
    of each row in a group of equal texts, the row to keep and the group's size."""
    spark = docs.sparkSession
    work = new_work_dir(spark, "exact-dedup")
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = _located(docs, work).withColumns({"_dd_digest": digest(text), "_dd_id": F.col(id_col)})
    rows.select("_dd_digest", "_dd_id", "_dd_file", "_dd_row").write.parquet(f"{work}/feed")
    state = update_state(spark, f"{work}/feed", docs.schema[id_col].dataType.simpleString(), f"{work}/state")
    state.where("_dd_size > 1").write.parquet(f"{work}/shared")
    shared = spark.read.parquet(f"{work}/shared")

    bucket = F.pmod(F.xxhash64("_dd_digest"), F.lit(MARKS))
    marks = shared.select(bucket.alias("_dd_mark")).distinct()
    hits = rows.join(F.broadcast(marks), bucket == F.col("_dd_mark"), "left_semi")

    at = ["_dd_digest", "_dd_file", "_dd_row"]
    keepers = shared.select("_dd_digest", "_dd_keep._dd_file", "_dd_keep._dd_row")
    hits.join(keepers, at).select("_dd_digest", text.alias("_dd_kept_text")).write.parquet(f"{work}/kept-texts")
    kept_texts = spark.read.parquet(f"{work}/kept-texts")
    other = hits.select(*at, "_dd_id", text.alias("_dd_text")).join(kept_texts, "_dd_digest")
    other.where("_dd_text <> _dd_kept_text").drop("_dd_kept_text").write.parquet(f"{work}/other-texts")

    groups = shared.select("_dd_digest", "_dd_size", "_dd_keep")
    others = spark.read.parquet(f"{work}/other-texts")
    if others.isEmpty():
        return rows, hits, groups.withColumn("_dd_text", F.lit(None).cast("string"))
    # different texts behind one digest: they form groups of their own, told apart by the text itself
    split = others.groupBy("_dd_digest", "_dd_text").agg(
        F.count(F.lit(1)).alias("_dd_size"), F.max(F.struct("_dd_id", "_dd_file", "_dd_row")).alias("_dd_keep")
    )
    less = split.groupBy("_dd_digest").agg(F.sum("_dd_size").alias("_dd_less"))
    main = (
        groups.join(less, "_dd_digest", "left")
        .join(kept_texts, "_dd_digest")
        .select("_dd_digest", (F.col("_dd_size") - F.coalesce("_dd_less", F.lit(0))).alias("_dd_size"), "_dd_keep",
                F.when(F.col("_dd_less").isNotNull(), F.col("_dd_kept_text")).alias("_dd_text"))
    )
    return rows, hits, main.unionByName(split.select("_dd_digest", "_dd_size", "_dd_keep", "_dd_text"))


def _grouped(rows: DataFrame, groups: DataFrame, text_col: str) -> DataFrame:
    """Give rows their group's columns; ``_dd_text`` is set only where texts share a digest."""
    g = groups.withColumnsRenamed({"_dd_digest": "_dd_key", "_dd_text": "_dd_only"})
    same = F.col("_dd_only").isNull()
    if text_col:
        same = same | (F.col("_dd_only") == F.coalesce(F.col(text_col), F.lit("")))
    return rows.join(g, (F.col("_dd_digest") == F.col("_dd_key")) & same, "left")


_KEPT = "_dd_keep IS NULL OR (_dd_keep._dd_file = _dd_file AND _dd_keep._dd_row = _dd_row)"


def exact_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", digest=sha256) -> DataFrame:
    """One row per row of ``docs``: its id, ``keep_id`` (largest id among rows
    of equal text), ``group_size``, ``kept`` and ``text_sha256``.

    A null text counts as empty; empty texts equal one another.  Of rows that
    repeat both text and id exactly one is kept, the last in file order.  A
    null id is smaller than any other.  An empty table gives no rows.
    """
    rows, _, groups = _resolve(docs, id_col, text_col, digest)
    columns = {"_dd_sha": F.sha2(F.coalesce(F.col(text_col), F.lit("")), 256)} if digest is not sha256 else {}
    sha = F.col("_dd_sha") if columns else F.lower(F.hex("_dd_digest"))
    thin = rows.withColumns(columns).select(
        "_dd_id", "_dd_digest", "_dd_file", "_dd_row", *columns, *([F.col(text_col).alias("_dd_own")] if columns else [])
    )
    return _grouped(thin, groups, "_dd_own" if columns else "").select(
        F.col("_dd_id").alias(id_col),
        F.when(F.col("_dd_keep").isNull(), F.col("_dd_id")).otherwise(F.col("_dd_keep._dd_id")).alias("keep_id"),
        F.coalesce("_dd_size", F.lit(1)).cast("long").alias("group_size"),
        F.expr(_KEPT).alias("kept"),
        sha.alias("text_sha256"),
    )


def drop_exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", digest=sha256) -> DataFrame:
    """``docs`` with one row of each group of equal texts, chosen as in
    :func:`exact_groups`.  Only texts that may have a copy are shuffled."""
    rows, hits, groups = _resolve(docs, id_col, text_col, digest)
    bucket = F.pmod(F.xxhash64("_dd_digest"), F.lit(MARKS))
    marks = groups.select(bucket.alias("_dd_mark")).distinct()
    alone = rows.join(F.broadcast(marks), bucket == F.col("_dd_mark"), "left_anti")
    kept = _grouped(hits, groups, text_col).where(_KEPT)
    return alone.select(*docs.columns).unionByName(kept.select(*docs.columns))


def document_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact copies among all documents."""
    return exact_groups(spark.read.parquet(f"{tables_dir}/documents.parquet"))
