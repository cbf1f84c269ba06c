"""Exact k-means clustering of small-integer vectors with packed bit planes.

A vector of 64 integers is kept as bit planes: one 64-bit word holds bit j of
all components, the last word their sign (two's complement).  The dot product
of two vectors is then a weighted sum of the bits that their planes share,
counted by AND and popcount, so distances are exact and a vector takes a few
words instead of 64 numbers.

Vectors stay where Spark reads them.  A round sends the driver one row of sums
per cluster, whatever the number of vectors.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airstate.sources.workspace import new_work_dir

COMPONENTS = 64
#: Components are held within plus and minus this, so that squared distances fit 64 bits.
LARGEST = (1 << 27) - 1


class Clusters(NamedTuple):
    """``members``: id, ``cluster`` and squared ``distance`` of every vector;
    ``centroids``: ``cluster`` and its ``centroid``, one row per cluster."""

    members: DataFrame
    centroids: DataFrame


def to_planes(values: np.ndarray) -> np.ndarray:
    """Bit planes (rows x planes) of integer vectors (rows x 64), as few as the largest value needs."""
    width = int(np.maximum(values, ~values).max(initial=0)).bit_length() + 1
    bits = (values[:, None, :] >> np.arange(width)[:, None]) & 1
    return np.packbits(bits.astype(np.uint8), axis=2).view(np.uint64)[:, :, 0]


def plane_weights(width: int) -> np.ndarray:
    weights = np.left_shift(1, np.arange(width, dtype=np.int64))
    weights[-1] *= -1
    return weights


def dot_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Dot products of all vectors of ``left`` with all of ``right``, both as planes."""
    total = np.zeros((len(left), len(right)), np.int64)
    for i, x in enumerate(plane_weights(left.shape[1])):
        for j, y in enumerate(plane_weights(right.shape[1])):
            total += x * y * np.bitwise_count(left[:, i, None] & right[None, :, j]).astype(np.int64)
    return total


def _squares(planes: np.ndarray) -> np.ndarray:
    total, weights = np.zeros(len(planes), np.int64), plane_weights(planes.shape[1])
    for i, x in enumerate(weights):
        for j, y in enumerate(weights):
            total += x * y * np.bitwise_count(planes[:, i] & planes[:, j]).astype(np.int64)
    return total


def nearest(planes: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroid of each vector (the first of equally near ones) and its squared distance."""
    targets = to_planes(centroids)
    distances = _squares(planes)[:, None] - 2 * dot_products(planes, targets) + _squares(targets)
    cluster = distances.argmin(axis=1)
    return cluster, distances[np.arange(len(planes)), cluster]


def _stored_planes(column: pa.Array) -> np.ndarray:
    """Planes of stored rows.  Where rows have fewer than others, the sign plane is repeated, which keeps the value."""
    widths = pc.list_value_length(column).to_numpy()
    ends = np.cumsum(widths, dtype=np.int64)
    steps = np.minimum(np.arange(widths.max(initial=1)), widths[:, None] - 1)
    return column.flatten().to_numpy().view(np.uint64)[(ends - widths)[:, None] + steps]


def _packed(vectors: DataFrame, id_col: str, vector_col: str, scale: int) -> DataFrame:
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pc.equal(pc.list_value_length(batch.column(1)), COMPONENTS))
            values = batch.column(1).flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, COMPONENTS)
            finite = np.isfinite(values).all(axis=1)
            values = np.clip(np.floor(values[finite] * scale), -LARGEST, LARGEST).astype(np.int64)
            planes = to_planes(values)
            offsets = np.arange(len(planes) + 1, dtype=np.int32) * planes.shape[1]
            lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(planes.ravel().view(np.int64)))
            yield pa.record_batch({"id": batch.column(0).filter(pa.array(finite)), "planes": lists})

    kind = vectors.schema[id_col].dataType.simpleString()
    return vectors.select(id_col, vector_col).mapInArrow(pack, f"id {kind}, planes array<long>")


def _sums(packed: DataFrame, centroids: np.ndarray) -> dict[int, tuple[int, list[int]]]:
    """Number of vectors and sum of each component, by cluster."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count, total = np.zeros(len(centroids), np.int64), np.zeros((len(centroids), COMPONENTS), np.int64)
        for batch in batches:
            planes = _stored_planes(batch.column(0))
            cluster, _ = nearest(planes, centroids)
            count += np.bincount(cluster, minlength=len(centroids))
            bits = np.unpackbits(planes.view(np.uint8), axis=1).reshape(len(planes), -1, COMPONENTS)
            for own in np.unique(cluster):
                total[own] += plane_weights(planes.shape[1]) @ bits[cluster == own].sum(axis=0, dtype=np.int64)
        yield pa.record_batch({"cluster": pa.array(range(len(centroids)), pa.int32()), "n": pa.array(count), "total": pa.array(total.tolist())})

    parts = packed.select("planes").mapInArrow(add, "cluster int, n long, total array<long>").where("n > 0")
    totals = [F.sum(F.col("total")[i].cast("decimal(38,0)")) for i in range(COMPONENTS)]
    rows = parts.groupBy("cluster").agg(F.sum("n").alias("n"), F.array(*totals).alias("total")).collect()
    return {row.cluster: (row.n, [int(x) for x in row.total]) for row in rows}


def cluster_vectors(
    vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", clusters: int = 16, rounds: int = 3, scale: int = 64
) -> Clusters:
    """Group the vectors of 64 finite components by k-means on floor(scale * component).

    Clusters start at the vectors with the smallest SHA-256 of ``1:<id>``.  A
    round assigns every vector to the nearest centroid (the first of equally
    near ones) and moves each centroid to the floor of its vectors' mean; one
    without vectors stays.  At the end all vectors are assigned once more.

    Vectors that are null, of another length or with a null or non-finite
    component are left out.  Repeated rows count each time, rows without an id
    are clustered too, but start no cluster while others can.  With fewer
    vectors than ``clusters`` there are as many clusters as vectors, and none
    for an empty table.  Other columns are not read.  The driver holds the
    centroids only.
    """
    spark, work = vectors.sparkSession, new_work_dir(vectors.sparkSession, "clusters")
    _packed(vectors, id_col, vector_col, scale).write.parquet(f"{work}/planes")
    packed = spark.read.parquet(f"{work}/planes")
    order = F.sha2(F.concat(F.lit("1:"), F.col("id").cast("string")), 256)
    seeds = packed.select(order.alias("place"), "planes").orderBy(F.asc_nulls_last("place"), "planes").limit(clusters).collect()
    centroids = np.zeros((len(seeds), COMPONENTS), np.int64)
    for i, seed in enumerate(seeds):
        bits = np.unpackbits(np.array(seed.planes, np.int64).view(np.uint8)).reshape(-1, COMPONENTS)
        centroids[i] = plane_weights(len(seed.planes)) @ bits.astype(np.int64)
    for _ in range(rounds if seeds else 0):
        for own, (n, total) in _sums(packed, centroids).items():
            centroids[own] = [x // n for x in total]

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                cluster, distance = nearest(_stored_planes(batch.column(1)), centroids)
                yield pa.record_batch({"id": batch.column(0), "cluster": pa.array(cluster, pa.int32()), "distance": pa.array(distance)})

    kind = packed.schema["id"].dataType.simpleString()
    members = packed.mapInArrow(assign, f"id {kind}, cluster int, distance long").withColumnRenamed("id", id_col)
    found = spark.createDataFrame([(i, c.tolist()) for i, c in enumerate(centroids)], "cluster int, centroid array<long>")
    return Clusters(members, found)


def embedding_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every usable embedding with its cluster, that cluster's centroid digest and the spread of its vectors."""
    found = cluster_vectors(spark.read.parquet(f"{tables_dir}/embeddings.parquet"))
    work = new_work_dir(spark, "embedding-clusters")
    found.members.write.parquet(work)
    members = spark.read.parquet(work)
    spread = {row.cluster: int(row.spread) for row in members.groupBy("cluster").agg(F.sum("distance").alias("spread")).collect()}
    rows = [
        (row.cluster, spread.get(row.cluster, 0), sum(spread.values()), hashlib.sha256(",".join(map(str, row.centroid)).encode()).hexdigest())
        for row in found.centroids.collect()
    ]
    clusters = spark.createDataFrame(rows, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return members.join(F.broadcast(clusters), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
