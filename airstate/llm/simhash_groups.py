"""Groups of near copies by SimHash fingerprints that differ in at most two bits.

Fingerprints are searched in an index of masked bit patterns.  The 64 bits are
cut into six blocks.  Two fingerprints with two different bits agree on at
least four blocks, so every choice of four blocks makes a set of upper nodes:
fingerprints below the same node share its pattern, and every link lies below
some node.  A node has at most 22 free bits, which bounds its size.

Below a node, fingerprints stand in Gray order, in which neighbours differ in
few bits and equal leading bits stand together.  These are factored out once
more; the differences between two such patterns are counted once, and whole
groups are skipped when they already differ too much.  A node hands on only as
many links as connect its members, so a group of copies costs time in
proportion to its size.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airstate.operators.graph import connected_components
from airstate.sources.workspace import new_work_dir

#: Fingerprints that differ in more bits are not linked.
DIFFERENT_BITS = 2
#: Width of each block, from the highest bit down.
BLOCKS = (11, 11, 11, 11, 10, 10)
_SEED = 42
#: Shingles hashed at once, which bounds the memory for long texts.
_CHUNK = 1 << 16


def fingerprint(text: bytes, words: int = 3) -> int:
    """Each bit is 1 if more than half the hashes of the word shingles (repeats included) have it."""
    found = text.lower().split()
    joined = b" ".join(found)
    ends = np.cumsum(np.fromiter(map(len, found), np.int64, len(found)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1)).tolist()
    spans = list(zip(starts, ends[words - 1 :].tolist())) if len(found) >= words else [(0, len(joined))] if found else []
    ones = np.zeros(64, np.int64)
    for at in range(0, len(spans), _CHUNK):
        hashes = b"".join([xxhash.xxh64_digest(joined[a:b], _SEED) for a, b in spans[at : at + _CHUNK]])
        ones += np.unpackbits(np.frombuffer(hashes, np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(spans)).tobytes(), "big")


def fingerprints(docs: DataFrame, id_col: str, text_col: str, words: int = 3) -> DataFrame:
    """``id`` and ``fingerprint`` (as a signed number) of every row."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = np.fromiter((fingerprint((t.as_py() or "").encode(), words) for t in batch.column(1)), np.uint64, len(batch))
            yield pa.record_batch({"id": batch.column(0), "fingerprint": pa.array(own.view(np.int64))})

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(read, f"id {kind}, fingerprint long")


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Place of each 64-bit code in the sequence in which neighbours differ in one bit."""
    rank = codes.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


def _masks() -> list[tuple[int, int]]:
    """The fixed bits of each set of upper nodes, and its higher free block."""
    ends = np.cumsum(BLOCKS).tolist()
    blocks = [((1 << size) - 1) << (64 - end) for size, end in zip(BLOCKS, ends)]
    return [((1 << 64) - 1 - blocks[i] - blocks[j], blocks[i]) for i, j in combinations(range(len(blocks)), DIFFERENT_BITS)]


def _signed(x: int) -> int:
    return x - (1 << 64) if x >> 63 else x


def links_below(codes: np.ndarray, high: int) -> list[tuple[int, int]]:
    """Links (by position) that connect all codes which differ in at most two
    bits, directly or through others.  ``high`` marks the leading free bits."""
    order = np.argsort(gray_rank(codes))
    codes, root, links = codes[order], np.arange(len(codes)), []

    def find(i: int) -> int:
        while root[i] != i:
            root[i] = root[root[i]]
            i = root[i]
        return i

    def connect(left, right) -> None:
        for i, j in zip(left.tolist(), right.tolist()):
            a, b = find(i), find(j)
            if a != b:
                root[max(a, b)] = min(a, b)
                links.append((int(order[i]), int(order[j])))

    near = np.flatnonzero(np.bitwise_count(codes[1:] ^ codes[:-1]) <= DIFFERENT_BITS)
    connect(near, near + 1)
    leading = codes & np.uint64(high)
    starts = np.flatnonzero(np.concatenate(([True], leading[1:] != leading[:-1])))
    ends, patterns = np.append(starts[1:], len(codes)), leading[starts]
    for k in range(len(starts)):
        own = slice(starts[k], ends[k])
        so_far = np.bitwise_count(patterns[k:] ^ patterns[k])
        for m in np.flatnonzero(so_far <= DIFFERENT_BITS) + k:
            other = slice(starts[m], ends[m])
            mine, theirs = [np.array([find(i) for i in range(s.start, s.stop)]) for s in (own, other)]
            if mine.min() == mine.max() == theirs.min() == theirs.max():
                continue  # already connected
            close = np.bitwise_count(codes[own, None] ^ codes[None, other]) <= DIFFERENT_BITS
            left, right = np.nonzero(close & (mine[:, None] != theirs))
            connect(left + own.start, right + other.start)
    return links


def fingerprint_links(codes: DataFrame) -> DataFrame:
    """Links ``src``, ``dst`` that connect all of the distinct fingerprints ``codes`` within two bits."""
    masks = _masks()

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for mask, members in zip(batch.column(0).to_pylist(), batch.column(1)):
                own = members.values.to_numpy().view(np.uint64)
                found += [(own[i], own[j]) for i, j in links_below(own, masks[mask][1])]
            ends = np.array(found, np.uint64).reshape(-1, 2).view(np.int64)
            yield pa.record_batch({"src": pa.array(ends[:, 0]), "dst": pa.array(ends[:, 1])})

    def node(i: int, fixed: int) -> Column:
        return F.struct(F.lit(i).alias("mask"), F.col("fingerprint").bitwiseAND(F.lit(_signed(fixed))).alias("pattern"))

    below = codes.select("fingerprint", F.explode(F.array(*[node(i, fixed) for i, (fixed, _) in enumerate(masks)])).alias("node"))
    nodes = below.groupBy("node").agg(F.collect_list("fingerprint").alias("members")).where("size(members) > 1")
    return nodes.select("node.mask", "members").mapInArrow(solve, "src long, dst long").distinct()


def near_copy_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 3) -> DataFrame:
    """One row per row of ``docs``: its id, ``fingerprint`` (16 hexadecimal
    digits) and ``component_id``, the smallest id reachable by links.

    Rows link if their fingerprints differ in at most two bits.  A text of
    fewer than ``words`` words has its whole word sequence as one shingle.  A
    null or blank text has fingerprint zero and is linked like any other.
    Repeated rows link with each other; a null id counts as a group's smallest
    only where there is no other.  No other column of ``docs`` is read.
    """
    spark, work = docs.sparkSession, new_work_dir(docs.sparkSession, "simhash")

    def keep(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{work}/{name}")
        return spark.read.parquet(f"{work}/{name}")

    documents = keep(fingerprints(docs, id_col, text_col, words), "documents")
    codes = keep(documents.groupBy("fingerprint").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("n")), "codes")
    label = connected_components(fingerprint_links(codes), []).withColumnRenamed("node", "fingerprint")
    joined = keep(codes.join(label, "fingerprint", "left").where("n > 1 OR label IS NOT NULL"), "joined")
    smallest = joined.groupBy(F.coalesce("label", "fingerprint").alias("label")).agg(F.min("first").alias("component"))
    group = joined.select("fingerprint", F.coalesce("label", "fingerprint").alias("label")).join(smallest, "label").drop("label")
    return documents.join(group, "fingerprint", "left").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), F.coalesce("component", "id").alias("component_id")
    )


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint groups of all documents."""
    return near_copy_groups(spark.read.parquet(f"{tables_dir}/documents.parquet"))
