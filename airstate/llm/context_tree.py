"""Scores of texts under a context-tree-weighting model of bytes.

A byte is eight binary choices.  Each choice has a Krichevsky-Trofimov
estimate in the context of the 0 to ``DEPTH`` bytes before, and context-tree
weighting mixes the estimates of all depths by how well each has coded the
training texts.  Contexts without training data leave the choice to shorter
ones.  As estimates only need counts, the model is fitted by aggregation: the
evidence is summed from each depth to the one above, keyed by context, and the
mixed probabilities are handed down again.

Texts are dealt into blocks.  A block asks for the counts or probabilities of
its own distinct words and byte sequences only, so no worker ever needs the
whole model, which grows with the corpus.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator
from math import ceil, log, pi

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airstate.llm.text_hashing import mix, slices, utf8, word_hashes
from airstate.sources.workspace import new_work_dir

#: Bytes of context.  A packed sequence has room for 6 and the byte behind them.
DEPTH = 5
BLOCK_BYTES = 12 << 20
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_END = 255  # no byte of UTF-8
_WORDS, _BYTES = 0, 1


def log_gamma(x: Column) -> Column:
    """Stirling's series, after moving small arguments up."""
    y = x + 7
    shift = F.log(x * (x + 1) * (x + 2) * (x + 3) * (x + 4) * (x + 5) * (x + 6))
    return (y - 0.5) * F.log(y) - y + 0.5 * log(2 * pi) + 1 / (12 * y) - 1 / (360 * y * y * y) + 1 / (1260 * y * y * y * y * y) - shift


def _choices(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The eight choices that make up each sequence's last byte: which choice, and how it fell."""
    last, at = (keys & 255)[:, None], np.arange(8)
    return (1 << at) | (last >> (8 - at)), last >> (7 - at) & 1


def _sequences(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Every byte of the lower-cased texts and an end after each, packed behind
    its context, and each text's first entry (one entry more than texts)."""
    data, bounds = utf8(texts)
    data = _LOWER[data]
    gap = DEPTH + 1
    padded = np.zeros(len(data) + gap * len(texts), np.uint32)
    real = np.ones(len(padded), bool)
    for i, (low, high) in enumerate(zip(bounds[:-1].tolist(), bounds[1:].tolist())):
        at = low + i * gap
        real[at : at + DEPTH] = False
        padded[at + DEPTH : high + i * gap + DEPTH] = data[low:high]
        padded[high + i * gap + DEPTH] = _END
    packed = padded.astype(np.int64)
    for k in range(1, DEPTH + 1):
        packed[k:] |= padded[:-k].astype(np.int64) << 8 * k
    return packed[real], bounds + np.arange(len(bounds))


def _merge(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    own, at = np.unique(np.concatenate(keys), return_inverse=True)
    return own, np.bincount(at, np.concatenate(counts), len(own)).astype(np.int64)


def _pack(numbers: np.ndarray) -> bytes:
    """Numbers of 8 bytes, compressed: first all their lowest bytes, then all the next."""
    return zlib.compress(np.ascontiguousarray(numbers.view(np.uint8).reshape(-1, 8).T), 1)


def _read(packed: pa.BinaryScalar, kind: type = np.int64) -> np.ndarray:
    planes = np.frombuffer(zlib.decompress(packed.as_buffer()), np.uint8).reshape(8, -1)
    return np.ascontiguousarray(planes.T).view(kind).ravel()


def _part(keys: np.ndarray, parts: int) -> np.ndarray:
    return (mix(keys.view(np.uint64)) % np.uint64(parts)).astype(np.int64)


_REQUEST = "block long, kind int, part long, keys binary, counts binary"


def _requests(blocks: DataFrame, parts: int) -> DataFrame:
    """Each block's distinct words and byte sequences with their counts in its training texts."""

    def count(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, counts = ([], []), ([], [])
        for batch in batches:
            for rows, texts in slices(batch, 1):
                learn = ~rows.column(2).to_numpy(zero_copy_only=False)
                words, first = word_hashes(texts)
                for kind, (all_, begins) in enumerate(((words.view(np.int64), first), _sequences(texts))):
                    own, n = _merge([all_], [np.repeat(learn, np.diff(begins))])
                    keys[kind].append(own)
                    counts[kind].append(n)
        for kind in (_WORDS, _BYTES):
            own, n = _merge(keys[kind], counts[kind])
            part = _part(own >> 8 if kind == _BYTES else own, parts)  # sequences with one context stay together
            chosen = [(p, part == p) for p in np.unique(part).tolist()]
            yield pa.record_batch({
                "block": pa.array([key[0].as_py()] * len(chosen), pa.int64()), "kind": pa.array([kind] * len(chosen), pa.int32()),
                "part": pa.array([p for p, _ in chosen], pa.int64()), "keys": pa.array([_pack(own[c]) for _, c in chosen], pa.binary()),
                "counts": pa.array([_pack(n[c]) for _, c in chosen], pa.binary()),
            })

    return blocks.groupBy("block").applyInArrow(count, _REQUEST)


def _unpack(table: pa.Table) -> tuple[list[np.ndarray], list[np.ndarray]]:
    return [_read(k) for k in table.column("keys")], [_read(c) for c in table.column("counts")]


_ANSWER = "block long, kind int, part long, keys binary, values binary"


def _answer(asked: pa.Table, keys: np.ndarray, values: np.ndarray) -> pa.Table:
    own = [_pack(values[np.searchsorted(keys, _read(k))].astype(np.float64)) for k in asked.column("keys")]
    return asked.select(["block", "kind", "part", "keys"]).append_column("values", pa.array(own, pa.binary()))


def _word_counts(asked: pa.Table) -> pa.Table:
    return _answer(asked, *_merge(*_unpack(asked)))


def _byte_choices(asked: pa.Table) -> pa.Table:
    """How often each choice fell to 0 and 1 in each context of full depth (``node``: context and choice, packed)."""
    keys, counts = _merge(*_unpack(asked))
    choice, fell = _choices(keys)
    nodes, at = np.unique((keys >> 8 << 8)[:, None] | choice, return_inverse=True)
    n = np.repeat(counts, 8)
    ones = np.bincount(at.ravel(), n * fell.ravel(), len(nodes)).astype(np.int64)
    zeros = np.bincount(at.ravel(), n, len(nodes)).astype(np.int64) - ones
    return pa.table({"part": np.full(len(nodes), asked.column("part")[0].as_py()), "node": nodes, "zeros": zeros, "ones": ones})


def _chances(deepest: DataFrame, keep: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """The probability that a choice falls to 1 (``one``), for each node of full depth."""
    zeros, ones = F.col("zeros"), F.col("ones")
    evidence = log_gamma(zeros + 0.5) + log_gamma(ones + 0.5) - log_gamma(zeros + ones + 1.0) - log(pi)
    above = lambda depth: F.col("node").bitwiseAND(F.lit((1 << 8 * depth) - 1))  # the same choice, in a context of one byte less
    levels, below = [], deepest.withColumn("weighted", evidence)
    for depth in range(DEPTH, 0, -1):
        sums = below.groupBy(above(depth).alias("node")).agg(F.sum("zeros").alias("zeros"), F.sum("ones").alias("ones"), F.sum("weighted").alias("deeper"))
        more = F.col("deeper") - F.col("own")
        weighted = F.greatest("own", "deeper") + F.log1p(F.exp(-F.abs(more))) - log(2)
        below = keep(sums.withColumn("own", evidence).select("node", "zeros", "ones", weighted.alias("weighted"), (1 / (1 + F.exp(more))).alias("stop")), f"depth-{depth - 1}")
        levels.append(below)

    # ``sure`` is what the contexts so far add to the probability, ``rest`` the weight left to longer ones.
    estimate, known = (ones + 0.5) / (zeros + ones + 1), zeros + ones > 0
    chances = levels.pop().select("node", estimate.alias("one"), (F.col("stop") * estimate).alias("sure"), (1 - F.col("stop")).alias("rest"))
    for depth in range(1, DEPTH + 1):
        upper = chances.select(F.col("node").alias("upper"), F.col("one").alias("upper_one"), F.col("sure").alias("upper_sure"), F.col("rest").alias("upper_rest"))
        level = levels.pop() if levels else deepest.withColumn("stop", F.lit(1.0))
        own = F.col("upper_rest") * estimate
        chances = level.join(upper, above(depth) == F.col("upper")).select(
            *(["part"] if depth == DEPTH else []), "node",
            F.when(known, F.col("upper_sure") + own).otherwise(F.col("upper_one")).alias("one"),
            F.when(known, F.col("upper_sure") + own * F.col("stop")).otherwise(F.col("upper_one")).alias("sure"),
            F.when(known, F.col("upper_rest") * (1 - F.col("stop"))).otherwise(0.0).alias("rest"),
        )
    return chances.select("part", "node", "one")


def score_texts(docs: DataFrame, held_out: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``, scored by what the rows that are not ``held_out`` teach.

    ``score`` is the log10 probability of the lower-cased text (A-Z) and its
    end, ``code_length`` the bits per byte that this means.  For comparison,
    ``base_score`` is that of its ``n_tokens`` tokens (words, and one end)
    under smoothed word frequencies; ``n_known`` of them occur among the
    ``train_tokens`` training tokens.

    A null text counts as empty, a null ``held_out`` as false.  Repeated rows
    count each time.  Without training rows every choice has probability 1/2.
    """
    spark = docs.sparkSession
    work = new_work_dir(spark, "context-tree")

    def keep(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{work}/{name}")
        return spark.read.parquet(f"{work}/{name}")

    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"), F.coalesce(held_out, F.lit(False)).alias("held_out"))
    size, learned = texts.agg(F.sum(F.octet_length("text")), F.count_if(~F.col("held_out"))).first()
    parts = ceil((size or 1) / BLOCK_BYTES)
    blocks = texts.withColumn("block", F.pmod(F.xxhash64("id", "text"), F.lit(parts)))
    asked = keep(_requests(blocks, parts), "requests")

    words = keep(asked.where(F.col("kind") == _WORDS).groupBy("part").applyInArrow(_word_counts, _ANSWER), "word-counts")

    def vocabulary(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch({"n": pa.array([int(_read(c).sum()) for c in batch.column(0)], pa.int64())})

    def distinct(table: pa.Table) -> pa.Table:
        return pa.table({"known": [int((_merge(*_unpack(table))[1] > 0).sum())]})

    asked_words = asked.where(F.col("kind") == _WORDS)
    total = (asked_words.select("counts").mapInArrow(vocabulary, "n long").agg(F.sum("n")).first()[0] or 0) + learned
    known_words = asked_words.groupBy("part").applyInArrow(distinct, "known long").agg(F.sum("known")).first()[0] or 0
    room = total + known_words + (learned > 0) + 1

    asked_bytes = asked.where(F.col("kind") == _BYTES)
    choices = keep(asked_bytes.groupBy("part").applyInArrow(_byte_choices, "part long, node long, zeros long, ones long"), "byte-choices")
    model = keep(_chances(choices, keep), "byte-chances")

    def look_up(asked: pa.Table, model: pa.Table) -> pa.Table:
        order = np.argsort(nodes := model.column("node").to_numpy())
        nodes, one = nodes[order], model.column("one").to_numpy()[order]
        keys = _merge(*_unpack(asked))[0]
        choice, fell = _choices(keys)
        chance = one[np.searchsorted(nodes, (keys >> 8 << 8)[:, None] | choice)]
        return _answer(asked, keys, np.log10(np.where(fell, chance, 1 - chance)).sum(axis=1))

    answers = asked_bytes.groupBy("part").cogroup(model.groupBy("part")).applyInArrow(look_up, _ANSWER)
    answers = words.unionByName(keep(answers, "byte-answers"))

    def score(rows: pa.Table, answers: pa.Table) -> pa.Table:
        tables = []
        for kind in (_WORDS, _BYTES):
            own = answers.filter(pa.compute.equal(answers.column("kind"), kind))
            keys = np.concatenate([_read(k) for k in own.column("keys")] or [np.zeros(0, np.int64)])
            values = np.concatenate([_read(v, np.float64) for v in own.column("values")] or [np.zeros(0)])
            order = np.argsort(keys)
            tables.append((keys[order], values[order]))
        out = []
        for batch in rows.combine_chunks().to_batches():
            for part, texts in slices(batch, 1):
                hashes, first = word_hashes(texts)
                count = tables[_WORDS][1][np.searchsorted(tables[_WORDS][0], hashes.view(np.int64))] if len(hashes) else np.zeros(0)
                packed, begins = _sequences(texts)
                chance = tables[_BYTES][1][np.searchsorted(tables[_BYTES][0], packed)]
                sums = lambda x, at: np.diff(np.concatenate(([0], np.cumsum(x)))[at])
                length = np.diff(begins)
                total_chance = np.add.reduceat(chance, begins[:-1])
                out.append(pa.table({
                    id_col: part.column(0), "held_out": part.column(2), "n_tokens": np.diff(first) + 1,
                    "n_known": sums(count > 0, first).astype(np.int64) + int(learned > 0), "train_tokens": np.full(len(part), total, np.int64),
                    "base_score": sums(np.log10((count + 1) / room), first) + np.log10((learned + 1) / room),
                    "score": total_chance, "code_length": -total_chance / np.log10(2) / length,
                }))
        return pa.concat_tables(out)

    kind = docs.schema[id_col].dataType.simpleString()
    result = f"`{id_col}` {kind}, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double, code_length double"
    return blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(score, result)


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores of all documents; one in seven, by the checksum of its id, is held out from training."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return score_texts(docs, F.crc32(F.col("doc_id").cast("string")) % 7 == 2)
