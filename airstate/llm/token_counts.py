"""Token counts of whole texts by two lookups on the map side.

The lengths of the corpus' most frequent words (each with the space before
it) go to every worker in one bounded table.  Other words are encoded by the
tokenizer library and remembered in the worker.  No word is shuffled, but for
each task's own short list of frequent ones.
"""

from __future__ import annotations

import json
import os
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from airstate.llm.byte_pair import split_words

#: Words in the shared table of frequent words.
TABLE_WORDS = 1 << 15
#: A task reports words that make up at least this share of its own.
FREQUENT_SHARE = 1e-5
#: Further words that a worker counts or remembers at a time.
WORKER_WORDS = 500_000


def _frequent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts, total, dropped = Counter(), 0, 0
    for batch in batches:
        for text in batch.column(0):
            words = split_words(text.as_py() or "")[1:]
            total += len(words)
            counts.update(words)
            while len(counts) > WORKER_WORDS:  # lossy counting: rare words make room
                dropped += 1
                counts = Counter({w: n for w, n in counts.items() if n > dropped})
    often = {w: n for w, n in counts.items() if n >= max(2, total * FREQUENT_SHARE)}
    yield pa.record_batch({"word": pa.array(often, pa.string()), "n": pa.array(often.values(), pa.int64())})


def frequent_words(docs: DataFrame, text_col: str = "text", size: int = TABLE_WORDS) -> list[str]:
    """The ``size`` most frequent words over all texts, as each task's frequent words tell."""
    found = docs.select(text_col).mapInArrow(_frequent, "word string, n long")
    top = found.groupBy("word").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "word").limit(size)
    return [r.word for r in top.collect()]


class _Lengths(dict):
    """Tokens of each word with the space before it: the shared table, then what this worker met."""

    def __init__(self, config: str, table: dict[str, int]):
        super().__init__(table)
        self.table, self.tokenizer = table, Tokenizer.from_str(config)
        settings = json.loads(config)
        before = settings.get("pre_tokenizer") or {}
        self.specials = [t["content"] for t in settings.get("added_tokens", [])]
        self.by_word = (
            before.get("type") == "ByteLevel" and before.get("use_regex", True)
            and not before.get("add_prefix_space") and not settings.get("normalizer")
        )

    def encode(self, texts: list[str]) -> list[int]:
        return [len(e.ids) for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def count(self, texts: list[str]) -> list[int]:
        """Tokens of each text.  Texts that hold a special string are encoded whole."""
        if not self.by_word:
            return self.encode(texts)
        whole = [any(s in t for s in self.specials) for t in texts]
        split = [[""] if w else split_words(t) for t, w in zip(texts, whole)]
        new = list(set().union(*(words[1:] for words in split)).difference(self))
        self.update(zip(new, self.encode([" " + word for word in new])))
        firsts = self.encode([t if w else s[0] for t, w, s in zip(texts, whole, split)])
        counts = [n + sum(map(self.__getitem__, s[1:])) for n, s in zip(firsts, split)]
        if len(self) > WORKER_WORDS + len(self.table):
            self.clear()
            self.update(self.table)
        return counts


@lru_cache(maxsize=2)
def _worker(config: str, words: tuple[str, ...], lengths: bytes) -> _Lengths:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark gives each task one core
    return _Lengths(config, dict(zip(words, lengths)))


def token_counter(docs: DataFrame, tokenizer_file: str, text_col: str = "text") -> Column:
    """A column with the number of tokens of ``text_col``, its table fitted to ``docs``."""
    with open(tokenizer_file, encoding="utf-8") as f:
        config = f.read()
    known = _Lengths(config, {})
    words = frequent_words(docs, text_col) if known.by_word else []
    sized = [(w, n) for w, n in zip(words, known.encode([" " + w for w in words])) if n < 256]
    shared = docs.sparkSession.sparkContext.broadcast((config, tuple(w for w, _ in sized), bytes(n for _, n in sized)))

    @F.arrow_udf("long")
    def count(texts: pa.Array) -> pa.Array:
        lengths = _worker(*shared.value)
        texts = pc.fill_null(texts, "")
        return pa.array((n for k in range(0, len(texts), 500) for n in lengths.count(texts[k : k + 500].to_pylist())), pa.int64())

    return count(F.col(text_col))


def token_counts(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text", limit: int = 512) -> DataFrame:
    """Each row's id, ``n_bytes`` (UTF-8), ``n_tokens`` and whether these are ``over_limit``.

    A null text counts as empty, with no tokens.  Repeated rows are each
    counted; no other column of ``docs`` is read.
    """
    counted = docs.select(
        id_col, F.octet_length(F.coalesce(text_col, F.lit(""))).cast("long").alias("n_bytes"),
        token_counter(docs, tokenizer_file, text_col).alias("n_tokens"),
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def document_token_counts(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts of all documents."""
    file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return token_counts(spark.read.parquet(f"{tables_dir}/documents.parquet"), file)
