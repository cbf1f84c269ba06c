"""Periodic runs of words in texts, such as a paragraph pasted again and again.

A run is a longest stretch of words in which words one period apart are equal
and which holds at least two periods.  Periods are searched by scale: each
doubles the one before.  A run of the periods of a scale covers one of the
marks that stand one scale apart, together with the word one period later, so
only stretches around marks need a look.

1. Each text is cut into overlapping tiles per scale.  Marks around which too
   few words recur within the scale can't lie in a run and give no tile.
2. Tiles are dealt over the cluster and solved on their own: Z-functions from
   each mark, forward and backward, tell for all periods of the scale at once
   how far words agree.
3. The pieces are gathered by text and period and stitched to whole runs.

The time is n log n for a text of n words, and no task needs more than one
tile or one text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airstate.llm.text_hashing import slices
from airstate.sources.workspace import new_work_dir

#: A run has at least this many words.
LEAST_LENGTH = 12
#: Words of a text whose marks share a tile, unless the scale asks for more.
TILE_WORDS = 1 << 15
#: Bytes of tiles that a task solves, at four bytes a word.
TASK_BYTES = 4 << 20
_SMALLEST = 8  # periods below this form the first scale
_TILES = "array<struct<low:int,at:long,words:binary>>"


def _scale(low: int) -> tuple[int, int]:
    """End of the scale's periods and distance of its marks."""
    return max(_SMALLEST, 2 * low), max(low, _SMALLEST // 2)


def _scales(n: int) -> Iterator[tuple[int, int, int]]:
    """Lowest period, end of periods and distance of marks of each scale that a text of n words needs."""
    low = 1
    while 2 * low <= n:
        yield low, *_scale(low)
        low = _scale(low)[0]


def _fours(words: np.ndarray) -> np.ndarray:
    """A number for the four words from each place on, followed by zeros."""
    fours, mixed = np.zeros(3 * len(words) + 2 * _SMALLEST, np.uint64), words.astype(np.uint64) + np.uint64(1)
    last = max(0, len(words) - 3)
    for k in range(4):
        fours[:last] = fours[:last] * np.uint64(0x9E3779B97F4A7C15) + mixed[k : last + k]
    return fours


def _marks(n: int, fours: np.ndarray, low: int, high: int, step: int) -> np.ndarray:
    """Marks that may lie in a run: of its words at least half a scale ahead of
    the mark, or half a scale before it, recur after a period.  Four words at
    either end of that stretch are looked at."""
    k, half = len(range(0, n - low, step)), low // 2

    def recur(*places: int) -> np.ndarray:
        if low < _SMALLEST:
            at = places[0]
            return np.logical_or.reduce([fours[at + p : at + p + k * step : step] == fours[at : at + k * step : step] for p in range(low, high)])
        same = [fours[at + low : at + low + k * step].reshape(k, step) == fours[at : at + k * step : step, None] for at in places]
        return np.logical_and(*same).any(axis=1)

    found = recur(0, half - 4)
    found[max(0, -(-(n - 3) // step)) :] = False  # fewer than four words are left
    found[1:] |= recur(step - 3, step - half)[: k - 1]
    return np.flatnonzero(found) * step


def tiles(words: np.ndarray) -> Iterator[tuple[int, int, np.ndarray]]:
    """Overlapping tiles of a text: lowest period, place of its first word, words.

    Marks stand at multiples of the scale's step within the text.  A tile has
    one step before its first mark and the longest period and a step after its last."""
    if len(words) < LEAST_LENGTH:
        return
    fours = _fours(words)
    known = np.sort(fours[: len(words) - 3])
    if not (known[1:] == known[:-1]).any():
        return
    for low, high, step in _scales(len(words)):
        marks = _marks(len(words), fours, low, high, step)
        block = marks // max(TILE_WORDS, 4 * high)
        for own in np.unique(block):
            inside = marks[block == own]
            cuts = np.flatnonzero(np.diff(inside) > 2 * high + step) + 1  # nothing of interest in between
            for part in np.split(inside, cuts):
                begin = max(0, int(part[0]) - step)
                yield low, begin, words[begin : int(part[-1]) + high + step]


def z_function(values: list[int]) -> list[int]:
    """For each place, how many values from there on equal those from the beginning on."""
    z, left, right = [len(values)] + [0] * (len(values) - 1), 0, 0
    for i in range(1, len(values)):
        same = min(right - i, z[i - left]) if i < right else 0
        while i + same < len(values) and values[same] == values[i + same]:
            same += 1
        if i + same > right:
            left, right = i, i + same
        z[i] = same
    return z


def pieces(low: int, at: int, words: np.ndarray) -> dict[int, list[tuple[int, int]]]:
    """By period, the spans of a tile in which each word equals that one period later."""
    high, step = _scale(low)
    found: dict[int, list[tuple[int, int]]] = {}
    for mark in _marks(len(words), _fours(words), low, high, step).tolist():
        ahead = words[mark : mark + high + step].tolist()
        forward = z_function(ahead)
        before = words[max(0, mark - step) : mark][::-1].tolist()
        backward = z_function(before + [-1] + ahead[: high - 1][::-1] + before[: max(0, step - low)])
        for period in range(low, min(high, len(ahead))):
            after = min(step, forward[period])
            if not after:
                continue
            place = len(before) + 1 + min(high - 1, len(ahead)) - period
            start, end = mark - min(step, backward[place]), mark + after
            if end - start >= step:
                spans = found.setdefault(period, [])
                if spans and spans[-1][1] >= start:
                    spans[-1] = (spans[-1][0], end)
                else:
                    spans.append((start, end))
    return {period: [(at + s, at + e) for s, e in spans] for period, spans in found.items()}


def _numbered(words: list[bytes]) -> np.ndarray:
    """Words as numbers that are equal where the words are."""
    numbers: dict[bytes, int] = {}
    return np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), np.int32, len(words))


def _cut(docs: DataFrame, id_col: str, text_col: str, repeating: bool) -> DataFrame:
    """Texts with tiles (if ``repeating``), or those without any."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, whole in slices(batch):
                kept, texts, sizes, cut = [], [], [], []
                for i, text in enumerate(whole):
                    words = text.as_py().encode().split()
                    own = [{"low": low, "at": at, "words": part.tobytes()} for low, at, part in tiles(_numbered(words))]
                    if bool(own) == repeating:
                        kept.append(i)
                        texts.append(b" ".join(words).decode())
                        sizes.append(len(words))
                        cut.append(own)
                columns = {"id": rows.column(0).take(pa.array(kept, pa.int32())), "text": pa.array(texts, pa.string()), "n_words": pa.array(sizes, pa.int64())}
                if repeating:
                    kind = pa.list_(pa.struct([("low", pa.int32()), ("at", pa.int64()), ("words", pa.binary())]))
                    columns["tiles"] = pa.array(cut, kind)
                yield pa.record_batch(columns)

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(read, f"id {kind}, text string, n_words long" + (f", tiles {_TILES}" if repeating else ""))


def _solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for row, low, at, words in zip(*(batch.column(i).to_pylist() for i in range(4))):
            for period, spans in pieces(low, at, np.frombuffer(words, np.int32)).items():
                rows += [(row, period, start, end) for start, end in spans]
        columns = zip(*rows) if rows else [()] * 4
        yield pa.record_batch([pa.array(c, pa.int64()) for c in columns], names=["row", "period", "begin", "finish"])


def _stitch(spans: DataFrame) -> DataFrame:
    """Runs (``row``, ``start``, ``length``, ``period``) from the pieces of each text and period."""
    before = Window.partitionBy("row", "period").orderBy("begin", "finish").rowsBetween(Window.unboundedPreceding, -1)
    so_far = Window.partitionBy("row", "period").orderBy("begin", "finish").rowsBetween(Window.unboundedPreceding, 0)
    opens = F.coalesce(F.col("begin") > F.max("finish").over(before), F.lit(True)).cast("long")
    whole = spans.withColumn("opens", opens).withColumn("run", F.sum("opens").over(so_far))
    whole = whole.groupBy("row", "period", "run").agg(F.min("begin").alias("start"), F.max("finish").alias("end"))
    length = F.col("end") - F.col("start") + F.col("period")
    runs = whole.select("row", "start", length.alias("length"), "period").where((F.col("length") >= LEAST_LENGTH) & (F.col("length") >= 2 * F.col("period")))
    # A stretch shows up once for each multiple of its smallest period.
    return runs.groupBy("row", "start", "length").agg(F.min("period").alias("period"))


def _collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keep only the first period of each run in the text."""
    for batch in batches:
        texts = []
        for text, runs in zip(batch.column(1), batch.column(3)):
            words = text.as_py().split(" ")
            change = np.zeros(len(words) + 1, np.int64)
            for run in runs.as_py() or ():
                change[run["start"] + run["period"]] += 1
                change[run["start"] + run["length"]] -= 1
            dropped = np.cumsum(change[:-1]) > 0
            texts.append(" ".join([w for w, d in zip(words, dropped.tolist()) if not d]))
        yield pa.record_batch({"id": batch.column(0), "text": pa.array(texts, pa.string()), "n_words": batch.column(2), "runs": batch.column(3)})


def collapse_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: its id, ``n_words``, its ``runs`` (start,
    length and smallest period, in words from 0, sorted by start and period)
    and its text (under ``text_col``) with each run cut down to its first period.

    A run has at least 12 words and two periods, and can't be made longer.
    Words are runs of characters other than space, ``\\t``, ``\\n``, ``\\v``,
    ``\\f`` and ``\\r``, and are joined by one space.  A null or blank text has
    no runs and becomes empty.  Repeated rows and null ids each give a row of
    their own.  No other column of ``docs`` is read.
    """
    spark, work = docs.sparkSession, new_work_dir(docs.sparkSession, "runs")
    runs_type = "array<struct<start:bigint,length:bigint,period:bigint>>"
    # Written rows keep their number, also if a lost task runs again.
    _cut(docs, id_col, text_col, True).withColumn("row", F.monotonically_increasing_id()).write.option("compression", "zstd").parquet(f"{work}/texts")
    texts = spark.read.parquet(f"{work}/texts")
    cut = texts.select("row", F.explode("tiles").alias("tile")).select("row", "tile.*")
    tasks = 1 + (cut.agg(F.sum(F.length("words"))).first()[0] or 0) // TASK_BYTES
    dealt = cut.repartition(tasks, "row", "low", "at")
    runs = _stitch(dealt.mapInArrow(_solve, "row long, period long, begin long, finish long"))
    in_order = F.array_sort(F.collect_list(F.struct("start", "period", "length")))
    per_text = runs.groupBy("row").agg(F.transform(in_order, lambda r: F.struct(r["start"], r["length"], r["period"])).cast(runs_type).alias("runs"))
    kind = docs.schema[id_col].dataType.simpleString()
    collapsed = (
        texts.select("row", "id", "text", "n_words").join(per_text, "row", "left").select("id", "text", "n_words", "runs")
        .mapInArrow(_collapse, f"id {kind}, text string, n_words long, runs {runs_type}")
    )
    others = _cut(docs, id_col, text_col, False).withColumn("runs", F.lit(None).cast(runs_type))
    return collapsed.unionByName(others).select(
        F.col("id").alias(id_col), "n_words", F.coalesce("runs", F.array().cast(runs_type)).alias("runs"), F.col("text").alias(text_col)
    )


def run_digests(found: DataFrame) -> DataFrame:
    """Per document of ``collapse_runs``: how many runs it has, its longest
    (first of equally long ones), and digests of all runs and of the collapsed text."""
    longest = F.expr(
        "reduce(runs, cast(null as struct<start:bigint,length:bigint,period:bigint>),"
        " (best, run) -> if(best is null or run.length > best.length, run, best))"
    )
    lines = F.concat_ws("", F.transform("runs", lambda r: F.concat(r["start"], F.lit(","), r["length"], F.lit(","), r["period"], F.lit("\n"))))
    return found.withColumn("longest", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "longest.start", "longest.length", "longest.period",
        F.expr("1000 * longest.length div longest.period").alias("exponent_milli"),
        F.sha2(lines, 256).alias("runs_sha256"), F.sha2("text", 256).alias("collapsed_sha256"),
    )
