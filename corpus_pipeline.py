"""From raw documents to token ids for training.

Each stage is written as Parquet and read back as the next one's documents,
so a failed run loses one stage at most:

1. toxicity: documents graded as toxic go
2. exact_dedup: one row of each group of equal texts stays
3. near_dedup: one document of each group of similar texts stays
4. decontamination: documents that contain a benchmark item go
5. encoding: the rest as token ids, with the text that these decode to

``python corpus_pipeline.py TABLES_DIR`` runs all and prints the number of tokens.
"""

from __future__ import annotations

import os
import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airstate.llm import byte_pair, decontamination, exact_dedup, shingle_join, toxicity
from airstate.sources.workspace import new_work_dir


#: Texts handed to a Python worker at once.  Spark counts rows, not bytes, and its
#: usual 10,000 whole texts take much of an executor's memory.
ROWS_AT_ONCE = 1_000


def _small_batches(spark: SparkSession) -> None:
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", ROWS_AT_ONCE)


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    _small_batches(spark)
    return toxicity.drop_toxic(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))


def remove_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return exact_dedup.drop_exact_copies(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    _small_batches(spark)
    return shingle_join.drop_near_copies(docs)


def remove_benchmark_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    _small_batches(spark)
    return decontamination.drop_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """``doc_id``, ``n_tokens``, ``ids`` (packed 32-bit) and the ``text`` that they decode to."""
    _small_batches(spark)
    encoded = byte_pair.encoded_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    return encoded.withColumn("text", F.decode("decoded", "UTF-8")).drop("decoded")


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_copies),
    ("near_dedup", remove_near_copies),
    ("decontamination", remove_benchmark_texts),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir`` and return the last one's rows."""
    work = new_work_dir(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{work}/{name}")
        docs = spark.read.parquet(f"{work}/{name}")
    return docs


if __name__ == "__main__":
    session = SparkSession.builder.getOrCreate()
    print(run(session, sys.argv[1]).agg(F.sum("n_tokens")).first()[0])
