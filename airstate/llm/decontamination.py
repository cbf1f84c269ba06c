"""Find benchmark items in training texts, also edited or paraphrased ones.

Word n-grams of the items are seeds.  Where a text holds one, the words
around it are aligned with the item by the Smith-Waterman method, so that
changed, left out and added words lower the score instead of hiding the copy.
Seeds count however many texts hold them: a passage may be frequent because
it is copied often.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airstate.llm.bit_maps import bit_map, marked
from airstate.llm.text_hashing import ngram_hashes, slices, word_hashes
from airstate.sources.workspace import new_work_dir

#: Words of a seed, and of those of items shorter than ``SHORT_ITEM``: an edit now and then leaves these few longer runs.
SEED_WORDS, SHORT_SEED_WORDS = 4, 3
SHORT_ITEM = 30
#: Items of fewer words can't be told from common phrases.  They match only a text that holds nothing else.
LEAST_WORDS = 4
#: Points of an alignment for an equal word, and against a different, missing or added one.
EQUAL, AGAINST = 2, 1
#: Share of an item's highest possible points from which on a text contains it.
LEAST_SCORE = 0.4


def align(item: np.ndarray, words: np.ndarray) -> tuple[int, int]:
    """Points of the best local alignment, and the position in ``words`` behind its end."""
    steps = AGAINST * np.arange(1, len(words) + 1)
    row, best, end = np.zeros(len(words) + 1, np.int64), 0, 0
    for word in item:
        fresh = np.maximum(row[:-1] + np.where(words == word, EQUAL, -AGAINST), row[1:] - AGAINST)
        np.maximum(fresh, 0, out=fresh)
        fresh = np.maximum.accumulate(fresh + steps) - steps  # words added to the text
        row = np.concatenate(([0], fresh))
        at = int(row.argmax())
        if row[at] > best:
            best, end = int(row[at]), at
    return best, end


def _seeds(words: np.ndarray) -> np.ndarray:
    """What a text must share with an item for the two to be aligned."""
    if len(words) < LEAST_WORDS:
        return _whole(words)
    return ngram_hashes(words, SHORT_SEED_WORDS if len(words) < SHORT_ITEM else SEED_WORDS).view(np.int64)


def _whole(words: np.ndarray) -> np.ndarray:
    """One seed that stands for a whole text of a few words, not for these words within others."""
    return ~ngram_hashes(words, len(words)).view(np.int64) if len(words) else np.zeros(0, np.int64)


def _items(items: DataFrame, id_col: str, text_col: str) -> DataFrame:
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in slices(batch):
                words, first = word_hashes(texts)
                each = [words[a:b].view(np.int64) for a, b in zip(first[:-1], first[1:])]
                seeds = [_seeds(w.view(np.uint64)) for w in each]
                yield pa.record_batch({"item": rows.column(0), "item_words": pa.array(each, pa.list_(pa.int64())), "seeds": pa.array(seeds, pa.list_(pa.int64()))})

    kind = items.schema[id_col].dataType.simpleString()
    return items.select(id_col, text_col).mapInArrow(read, f"item {kind}, item_words array<long>, seeds array<long>")


def _hits(texts: pa.Array, bits: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Words of all texts and each text's first, and where marked seeds begin and what they are."""
    words, first = word_hashes(texts)
    length = np.diff(first)
    brief = [(first[t], _whole(words[first[t] : first[t + 1]])[0]) for t in np.flatnonzero((length > 0) & (length < LEAST_WORDS))]
    places, seeds = [np.array([p for p, _ in brief], np.int64)], [np.array([s for _, s in brief], np.int64)]
    known = marked(bits, seeds[0])
    places[0], seeds[0] = places[0][known], seeds[0][known]
    for width in (SHORT_SEED_WORDS, SEED_WORDS):
        grams = ngram_hashes(words, width).view(np.int64)
        at = np.flatnonzero(marked(bits, grams))
        at = at[at + width <= first[np.searchsorted(first, at, side="right")]]
        places.append(at)
        seeds.append(grams[at])
    at = np.concatenate(places)
    order = np.argsort(at, kind="stable")
    return words, first, at[order], np.concatenate(seeds)[order]


def benchmark_matches(
    docs: DataFrame, items: DataFrame, id_col: str = "doc_id", item_col: str = "item_id", text_col: str = "text", least: float = LEAST_SCORE
) -> DataFrame:
    """One row per text and item that it contains: both ids, the alignment's
    ``score`` (1: the whole item word for word) and ``end_word``, the number of
    words up to the end of the match.

    Case (A-Z) and white space don't matter.  Null and empty texts and items
    match nothing, items under ``LEAST_WORDS`` words only texts that hold nothing else.  Rows that repeat an id are taken together: the best match
    counts.  Other columns are not read.
    """
    spark = docs.sparkSession
    work = new_work_dir(spark, "decontamination")
    _items(items, item_col, text_col).write.parquet(f"{work}/items")
    known = spark.read.parquet(f"{work}/items")
    seeds = known.select("item", F.explode("seeds").alias("seed")).distinct()
    reach = known.agg(F.max(F.size("item_words"))).first()[0] or 0
    bits = spark.sparkContext.broadcast(bit_map(seeds, "seed"))

    def passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Runs of seeds, with as many words on either side as the longest item has.
        Where these would overlap, the run goes on, so no word is handed on twice."""
        for batch in batches:
            for rows, texts in slices(batch):
                words, first, at, grams = _hits(texts, bits.value)
                text = np.searchsorted(first, at, side="right") - 1
                new = np.flatnonzero(np.concatenate(([True], (np.diff(at) > SEED_WORDS + 2 * reach) | (np.diff(text) > 0)))) if len(at) else []
                runs = [(at[a], at[b - 1], text[a], grams[a:b]) for a, b in zip(new, [*new[1:], len(at)])]
                begins = [max(first[t], low - reach) for low, _, t, _ in runs]
                yield pa.record_batch({
                    "doc": rows.column(0).take(pa.array([t for *_, t, _ in runs], pa.int64())),
                    "before": pa.array([b - first[t] for b, (*_, t, _) in zip(begins, runs)], pa.int64()),
                    "seeds": pa.array([g for *_, g in runs], pa.list_(pa.int64())),
                    "words": pa.array([words[b : min(first[t + 1], high + SEED_WORDS + reach)].view(np.int64) for b, (_, high, t, _) in zip(begins, runs)], pa.list_(pa.int64())),
                })

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = [(i.values.to_numpy(), w.values.to_numpy()) for i, w in zip(batch.column(3), batch.column(4))]
            # An alignment has no more equal words than the item shares with the text, which common phrases alone seldom make enough.
            found = [(len(i), *(align(i, w) if np.isin(i, w).mean() >= least else (0, 0))) for i, w in pairs]
            ends = np.array([e for *_, e in found], np.int64) + batch.column(2).to_numpy()
            yield pa.record_batch({"doc": batch.column(0), "item": batch.column(1), "score": pa.array([p / (EQUAL * n) for n, p, _ in found], pa.float64()), "end_word": pa.array(ends)})

    kinds = docs.schema[id_col].dataType.simpleString(), items.schema[item_col].dataType.simpleString()
    found = docs.select(id_col, text_col).mapInArrow(passages, f"doc {kinds[0]}, before long, seeds array<long>, words array<long>")
    found.withColumn("passage", F.monotonically_increasing_id()).write.parquet(f"{work}/passages")
    found = spark.read.parquet(f"{work}/passages")
    pairs = found.select("passage", F.explode("seeds").alias("seed")).join(seeds, "seed").select("passage", "item").distinct()
    aligned = (
        pairs.join(found, "passage").join(known, pairs["item"].eqNullSafe(known["item"]))
        .select("doc", pairs["item"], "before", "item_words", "words")
        .mapInArrow(score, f"doc {kinds[0]}, item {kinds[1]}, score double, end_word long")
    )
    best = aligned.where(F.col("score") >= least).groupBy("doc", "item").agg(F.max(F.struct("score", "end_word")).alias("best"))
    return best.select(F.col("doc").alias(id_col), F.col("item").alias(item_col), "best.score", "best.end_word")


def drop_contaminated(docs: DataFrame, items: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """``docs`` without those that contain an item."""
    found = benchmark_matches(docs, items, id_col).select(F.col(id_col).alias("_found_id")).distinct()
    return docs.join(found, docs[id_col].eqNullSafe(found["_found_id"]), "left_anti")


def document_benchmark_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items that documents contain."""
    return benchmark_matches(spark.read.parquet(f"{tables_dir}/documents.parquet"), spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
