"""Similarity join of documents on the Jaccard index of their word shingles.

If two sets are similar enough, then in any order of all shingles the leading
part of one (its prefix) shares a shingle with that of the other.  Several
orders are used:

1. Four orders by hash, each beginning elsewhere.  Sets with the same first
   shingle are compared with one of them.  This joins nearly all groups of near
   copies, at a cost in proportion to the number of sets.
2. An order by frequency, rarest first, finds all pairs that may still link two
   groups.  A shingle's place in both sets bounds what they can share from there
   on, so sets that merely hold the same common passage make no pair.
3. These pairs must also share enough of their prefixes under two orders by
   hash, from below and from above, before whole sets are fetched and compared.

Documents with equal sets form one class and are compared once.  No link is
lost: shingles are 64-bit hashes, and all filters are exact.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airstate.llm.bit_maps import bit_map, marked
from airstate.llm.text_hashing import mix, shingle_sets, slices
from airstate.operators.graph import connected_components
from airstate.sources.workspace import new_work_dir

#: Shingle frequencies are counted in this many cells, by hash.  Any counts give
#: right results; more cells give sharper ones, and so fewer candidates.
CELLS = 1 << 22
_PARTS = 32
#: Where the orders by hash begin.
_BEGINNINGS = np.arange(4, dtype=np.uint64) << np.uint64(62)


def _cells(tokens: np.ndarray) -> np.ndarray:
    return (tokens & np.uint64(CELLS - 1)).astype(np.int64)


def _frequencies(docs: DataFrame, text_col: str, words: int) -> np.ndarray:
    """Levels (logarithms) of how many distinct shingle sets hold a shingle of each cell."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, seen = np.zeros(CELLS, np.uint32), set()
        for batch in batches:
            for _, texts in slices(batch, 0):
                found = []
                for tokens in shingle_sets(texts, words):
                    own = int(mix(tokens).sum())
                    if own not in seen:
                        seen.add(own)
                        found.append(tokens)
                if found:
                    total += np.bincount(_cells(np.concatenate(found)), minlength=CELLS).astype(np.uint32)
        if seen:
            parts = [zlib.compress(np.minimum(p, 65_535).astype(np.uint16).tobytes(), 1) for p in np.split(total, _PARTS)]
            yield pa.record_batch({"part": pa.array(range(_PARTS), pa.int32()), "counts": pa.array(parts, pa.binary())})

    def add(key: tuple, tables: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(CELLS // _PARTS, np.uint64)
        for table in tables:
            for counts in table.column("counts"):
                total += np.frombuffer(zlib.decompress(counts.as_py()), np.uint16)
        levels = np.log2(total + 1.0).astype(np.uint8)
        yield pa.record_batch({"part": pa.array([key[0].as_py()], pa.int32()), "levels": pa.array([levels.tobytes()], pa.binary())})

    counted = docs.select(text_col).mapInArrow(count, "part int, counts binary")
    levels = np.zeros((_PARTS, CELLS // _PARTS), np.uint8)
    for row in counted.groupBy("part").applyInArrow(add, "part int, levels binary").collect():
        levels[row.part] = np.frombuffer(row.levels, np.uint8)
    return levels.ravel()


def _class_id(tokens: np.ndarray, levels: np.ndarray) -> int:
    """An id that equal sets share; sets of more frequent shingles, typical of their group, get smaller ones."""
    typical = min(127, int(levels.mean() * 6))
    return (127 - typical) << 56 | int(mix(tokens).sum()) & ((1 << 56) - 1)


def _prefix(size: int, percent: int) -> int:
    """Length of the leading part in which two similar sets must meet."""
    return size - -(-size * percent // 100) + 1


def _ends(tokens: np.ndarray, percent: int) -> np.ndarray:
    """The prefixes of a set from below and from above, by the leading half of each hash."""
    end, short = _prefix(len(tokens), percent), (tokens >> np.uint64(32)).astype(np.uint32)
    return np.concatenate((short[:end], ~short[-end:][::-1]))


def _most_in_common(a: np.ndarray, b: np.ndarray, size_a: int, size_b: int) -> int:
    """Two sets share no more shingles than this, by the ``_ends`` of both; nothing if either order has none in common."""
    most, rest_a, rest_b = 0, size_a, size_b
    for x, y in zip(np.split(a, 2), np.split(b, 2)):
        shared = np.intersect1d(x, y, assume_unique=True)
        if not shared.size:
            return 0
        last = min(x[-1], y[-1])  # both prefixes hold all of their set below this
        most += int((shared < last).sum())
        rest_a, rest_b = rest_a - int(np.searchsorted(x, last)), rest_b - int(np.searchsorted(y, last))
    return most + max(0, min(rest_a, rest_b))


class _Corpus:
    """Passes over the texts of one table.  Sets are made anew in each pass:
    that is quicker than to store them, as they take more room than the texts."""

    def __init__(self, docs: DataFrame, id_col: str, text_col: str, words: int, percent: int, work: str):
        self.docs, self.id_col, self.text_col, self.words, self.percent, self.work = docs, id_col, text_col, words, percent, work
        self.context = docs.sparkSession.sparkContext
        self.levels = self.context.broadcast(_frequencies(docs, text_col, words))

    def keep(self, rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{self.work}/{name}")
        return rows.sparkSession.read.parquet(f"{self.work}/{name}")

    def documents(self) -> DataFrame:
        """Per row its id, class and set size, and the class' first shingle in each order by hash, this once per task and class."""
        words, levels = self.words, self.levels

        def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            seen = set()
            for batch in batches:
                for rows, texts in slices(batch):
                    classes, sizes, firsts = [], [], []
                    for tokens in shingle_sets(texts, words):
                        own = _class_id(tokens, levels.value[_cells(tokens)]) if len(tokens) else None
                        sizes.append(len(tokens))
                        classes.append(own)
                        new = own is not None and own not in seen
                        firsts.append(tokens[np.searchsorted(tokens, _BEGINNINGS) % len(tokens)].view(np.int64) if new else None)
                        seen.add(own)
                    yield pa.record_batch({
                        "id": rows.column(0), "class": pa.array(classes, pa.int64()),
                        "size": pa.array(sizes, pa.int64()), "firsts": pa.array(firsts, pa.list_(pa.int64())),
                    })

        kind = self.docs.schema[self.id_col].dataType.simpleString()
        return self.docs.select(self.id_col, self.text_col).mapInArrow(read, f"id {kind}, class long, size long, firsts array<long>")

    def prefixes(self, wanted=None) -> DataFrame:
        """Each class' prefix shingles (``token``), rarest first, with its ``size``
        and the number of its shingles from there on (``rest``); only those marked
        in ``wanted``, if given."""
        words, percent, levels = self.words, self.percent, self.levels

        def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            seen = set()
            for batch in batches:
                for _, texts in slices(batch, 0):
                    found = []
                    for tokens in shingle_sets(texts, words):
                        if len(tokens):
                            level = levels.value[_cells(tokens)]
                            own = _class_id(tokens, level)
                            if own not in seen:
                                seen.add(own)
                                first = tokens[np.argsort(level, kind="stable")[: _prefix(len(tokens), percent)]].view(np.int64)
                                place = np.arange(len(first)) if wanted is None else np.flatnonzero(marked(wanted.value, first))
                                found.append((own, first[place], len(tokens) - place, len(tokens)))
                    if found:
                        owners, sizes = (np.repeat(np.array([f[i] for f in found], np.int64), [len(f[1]) for f in found]) for i in (0, 3))
                        tokens, rest = (np.concatenate([f[i] for f in found]) for i in (1, 2))
                        yield pa.record_batch({"token": pa.array(tokens), "class": pa.array(owners), "rest": pa.array(rest), "size": pa.array(sizes)})

        return self.docs.select(self.text_col).mapInArrow(read, "token long, class long, rest long, size long")

    def contents(self, pairs: DataFrame, ends_only: bool = False) -> DataFrame:
        """``pairs`` (``a``, ``b``) with the ``sets`` of both, in any order: the number
        of shingles and their hashes, or with ``ends_only`` the ``_ends`` of these."""
        words, percent, levels = self.words, self.percent, self.levels
        needed = pairs.select("a", "b", F.explode(F.array("a", "b")).alias("class"))
        wanted = self.context.broadcast(bit_map(needed.select("class").distinct(), "class"))

        def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            seen = set()
            for batch in batches:
                for _, texts in slices(batch, 0):
                    found = {}
                    for tokens in shingle_sets(texts, words):
                        if len(tokens):
                            own = _class_id(tokens, levels.value[_cells(tokens)])
                            if own not in seen and marked(wanted.value, np.array([own]))[0]:
                                seen.add(own)
                                found[own] = (len(tokens), (_ends(tokens, percent) if ends_only else tokens).tobytes())
                    sizes, tokens = zip(*found.values()) if found else ((), ())
                    yield pa.record_batch({"class": pa.array(found, pa.int64()), "size": pa.array(sizes, pa.int64()), "tokens": pa.array(tokens, pa.binary())})

        rows = self.docs.select(self.text_col).mapInArrow(read, "class long, size long, tokens binary")
        once = rows.groupBy("class").agg(F.first(F.struct("size", "tokens")).alias("set"))
        return once.join(needed, "class").groupBy("a", "b").agg(F.collect_list("set").alias("sets"))


def _sharing_prefixes(pairs: DataFrame, corpus: _Corpus) -> DataFrame:
    """The pairs that share enough of their prefixes under both orders by hash."""
    percent = corpus.percent

    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = []
            for both in batch.column(2):
                (m, a), (n, b) = ((s["size"].as_py(), np.frombuffer(s["tokens"].as_buffer(), np.uint32)) for s in both)
                most = _most_in_common(a, b, m, n)
                kept.append(100 * most >= percent * (m + n - most))
            yield batch.select([0, 1]).filter(pa.array(kept, pa.bool_()))

    return corpus.contents(pairs, True).mapInArrow(look, "a long, b long")


def _links(pairs: DataFrame, corpus: _Corpus, name: str) -> DataFrame:
    """The pairs (``src``, ``dst``) whose whole sets are similar."""
    percent = corpus.percent

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked = []
            for both in batch.column(2):
                a, b = (np.frombuffer(s["tokens"].as_buffer(), np.uint64) for s in both)
                shared = np.intersect1d(a, b, assume_unique=True).size
                linked.append(100 * shared >= percent * (len(a) + len(b) - shared))
            ends = pa.record_batch(batch.select([0, 1]).columns, names=["src", "dst"])
            yield ends.filter(pa.array(linked, pa.bool_()))

    return corpus.keep(corpus.contents(pairs).mapInArrow(compare, "src long, dst long"), f"{name}-links")


def _same_first(documents: DataFrame, percent: int) -> DataFrame:
    """Each class with one class that has the same first shingle in one of the orders by hash."""
    firsts = documents.select("class", "size", F.posexplode("firsts").alias("order", "token")).distinct()
    pivots = firsts.groupBy("order", "token").agg(F.min(F.struct("class", "size")).alias("pivot"), F.count(F.lit(1)).alias("n")).where("n > 1")
    pairs = firsts.join(pivots, ["order", "token"]).where((F.col("class") != F.col("pivot.class")) & _sizes_allow("size", "pivot.size", percent))
    return pairs.select(F.col("class").alias("a"), F.col("pivot.class").alias("b")).distinct()


def _sizes_allow(x: str, y: str, percent: int) -> Column:
    """Whether sets of these sizes can be similar at all."""
    return 100 * F.least(x, y) >= percent * F.greatest(x, y)


def _between_groups(corpus: _Corpus, label: DataFrame) -> DataFrame:
    """Pairs of classes from different groups that meet in their prefixes, rarest
    shingles first.  One of two similar sets must meet the other ``early``."""
    percent = corpus.percent
    early = (100 + percent) * F.col("rest") >= 2 * percent * F.col("size")
    part = F.col("class").bitwiseAND(F.lit(0x7FFFFFFF)).cast("int")  # tells two classes apart as well, in half the room
    shared = corpus.prefixes().groupBy("token").agg(F.min(part).alias("low"), F.max(part).alias("high"), F.max(early).alias("early"))
    wanted = corpus.context.broadcast(bit_map(shared.where("early AND low <> high"), "token"))
    rows = corpus.prefixes(wanted).distinct().join(label.withColumnRenamed("node", "class"), "class", "left")
    rows = corpus.keep(rows.withColumn("label", F.coalesce("label", "class")), "shared")
    # Of shingles that the same classes share, the first stands for all.
    members = rows.groupBy("token").agg(
        F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64("class")).alias("all"), F.sum("rest").alias("rest"),
        F.min("label").alias("low"), F.max("label").alias("high"), F.max(early).alias("early"),
    )
    bridges = members.where("early AND low <> high").groupBy("n", "all").agg(F.max_by("token", "rest").alias("token"))
    placed = corpus.keep(rows.join(bridges.select("token"), "token"), "bridges")
    x, y = placed.where(early).alias("x"), placed.alias("y")
    can_share = (100 + percent) * F.least("x.rest", "y.rest") >= percent * (F.col("x.size") + F.col("y.size"))
    met = x.join(y, (F.col("x.token") == F.col("y.token")) & (F.col("x.label") != F.col("y.label")) & can_share)
    return met.select(F.least("x.class", "y.class").alias("a"), F.greatest("x.class", "y.class").alias("b")).distinct()


def similar_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5, percent: int = 75) -> DataFrame:
    """One row per row of ``docs``: its id, ``n_shingles`` (distinct ``words``-word
    shingles) and ``component_id``, the smallest id reachable by links.

    Two texts link if 100 * |intersection| >= percent * |union|.  A text of
    fewer words has its whole word sequence as one shingle.  A null or blank
    text has none, is linked with nothing and is its own component.  Repeated
    rows link with each other; of a group, null ids don't count unless there
    is no other.  No other column of ``docs`` is read.
    """
    corpus = _Corpus(docs, id_col, text_col, words, percent, new_work_dir(docs.sparkSession, "shingle-join"))
    keep = corpus.keep
    documents = keep(corpus.documents(), "documents")

    links = _links(keep(_same_first(documents.where("firsts IS NOT NULL"), percent), "first-pairs"), corpus, "first")
    label = keep(connected_components(links, []), "first-groups")
    pairs = keep(_between_groups(corpus, label), "other-pairs")
    more = _links(keep(_sharing_prefixes(pairs, corpus), "close-pairs"), corpus, "other")
    stars = label.select(F.col("node").alias("src"), F.col("label").alias("dst"))
    label = keep(connected_components(stars.unionByName(more), []), "groups")

    own = documents.select("id", "size", "class").join(label.withColumnRenamed("node", "class"), "class", "left")
    own = own.select("id", "size", F.coalesce("label", "class").alias("label"))
    smallest = keep(own.where("label IS NOT NULL").groupBy("label").agg(F.min("id").alias("component"), F.count(F.lit(1)).alias("n")).where("n > 1"), "components")
    return own.join(smallest, "label", "left").select(
        F.col("id").alias(id_col), F.col("size").alias("n_shingles"), F.coalesce("component", "id").alias("component_id")
    )


def drop_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one document, that of the smallest id, of each group of similar texts.
    Rows without an id stay."""
    groups = similar_groups(docs, id_col, text_col)
    dropped = groups.where(F.col(id_col) != F.col("component_id")).select(F.col(id_col).alias("_dropped_id"))
    return docs.join(dropped, docs[id_col] == dropped["_dropped_id"], "left_anti")


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of near copies among all documents."""
    return similar_groups(spark.read.parquet(f"{tables_dir}/documents.parquet"))
