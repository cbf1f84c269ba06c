"""Toxicity grades of texts by cumulative-link ordinal regression.

Grades 0 (clean), 1, 2 ... are ordered.  One weight vector over sparse features,
words and beginnings of words, is shared by all thresholds: P(grade > k) = sigmoid(w.x - t_k).  The
output is the expected grade, the sum of those probabilities.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Labelled texts that the model is fitted on, at most, chosen by their hash.
SAMPLE_ROWS = 6_000
#: An occurrence of a word counts less the more there are: log(1 + n), up to this n.
MOST_COUNTED = 20
#: A text whose expected grade is above this counts as toxic.
TOXIC_ABOVE = 0.4

#: Lengths of the word beginnings that are features beside whole words: compounds share them.
BEGINNINGS = (3, 4, 5, 6)
#: Words of which a worker remembers the features.
WORKER_WORDS = 500_000

_words = re.compile(r"[^\W\d_]+").findall


def _features_of(word: str) -> set[str]:
    return {word[:k] for k in BEGINNINGS if len(word) > k} | {word + "."}


def _all_features(text: str) -> set[str]:
    return set().union(*map(_features_of, set(_words(text.lower()))))


class _Known(dict):
    """The features with a weight that a word has."""

    def __init__(self, features: set[str]):
        self.features = features

    def __missing__(self, word: str) -> set[str]:
        if len(self) > WORKER_WORDS:
            self.clear()
        self[word] = known = self.features & _features_of(word)
        return known

    def values_of(self, text: str) -> dict[str, float]:
        """What each known feature in a text counts."""
        words = _words(text.lower())
        telling = {w for w in set(words) if self[w]}
        counts = Counter()
        for word, n in Counter(filter(telling.__contains__, words)).items() if telling else ():
            for feature in self[word]:
                counts[feature] += n
        return {f: float(np.log1p(min(n, MOST_COUNTED))) for f, n in counts.items()}


@dataclass
class SeverityModel:
    weights: dict[str, float]
    thresholds: list[float]

    def scores(self, texts: list[str | None]) -> np.ndarray:
        """Expected grade of each text; of one without any known word, that of an empty text."""
        known = _Known(set(self.weights))
        link = np.array([sum(self.weights[f] * x for f, x in known.values_of(t or "").items()) for t in texts])
        return _above(link, np.array(self.thresholds)).sum(axis=1)


def _above(link: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(link[:, None] - thresholds, -30, 30)))


def _features(texts: list[str], toxic: np.ndarray) -> tuple[list[str], list[dict[int, float]]]:
    """Features that toxic texts hold clearly more often than others do, and each text's."""
    texts_with, toxic_with = Counter(), Counter()
    for text, bad in zip(texts, toxic):
        found = _all_features(text)
        texts_with.update(found)
        if bad:
            toxic_with.update(found)
    share, least = toxic.sum() / max(1, len(toxic)), 3 + len(texts) // 500
    telling = sorted(
        f for f, k in toxic_with.items()
        if (n := texts_with[f]) >= least and k - n * share > 5 * np.sqrt(n * share * (1 - share)) and k > n * (1 + share) / 2
    )
    index, known = {f: k for k, f in enumerate(telling)}, _Known(set(telling))
    return telling, [{index[f]: x for f, x in known.values_of(t).items()} for t in texts]


def fit_severity(texts: list[str], grades: np.ndarray, steps: int = 400, penalty: float = 1e-4) -> SeverityModel:
    """Fit by gradient ascent of the likelihood, with adaptive steps.

    With a single grade there is nothing to tell apart: every text is
    expected to have that grade.
    """
    top = int(grades.max(initial=0))
    if not len(grades) or grades.min() == top:
        return SeverityModel({}, [-30.0] * top)
    words, rows = _features(texts, grades > 0)
    text_of = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
    word_of = np.array([k for r in rows for k in r], int)
    value = np.array([v for r in rows for v in r.values()])
    beyond = grades[:, None] > np.arange(top)  # whether a text is above each threshold
    shares = np.clip(beyond.mean(axis=0), 1e-4, 1 - 1e-4)
    gaps = np.diff(np.log(1 / shares - 1), prepend=0)
    x = np.concatenate((np.zeros(len(words)), gaps))  # weights, first threshold, distances of the others
    m, v = np.zeros_like(x), np.zeros_like(x)
    for step in range(1, steps + 1):
        thresholds = np.cumsum(np.concatenate((x[len(words) : len(words) + 1], np.maximum(x[len(words) + 1 :], 1e-3))))
        link = np.bincount(text_of, value * x[word_of], len(rows))
        p = np.hstack((np.ones((len(rows), 1)), _above(link, thresholds), np.zeros((len(rows), 1))))
        at = np.arange(len(rows))
        own = np.maximum(p[at, grades] - p[at, grades + 1], 1e-12)  # P(grade) as a difference of neighbours
        slope = p * (1 - p)
        by_link = (slope[at, grades] - slope[at, grades + 1]) / own
        by_threshold = np.zeros((len(rows), top + 2))
        by_threshold[at, grades] = -slope[at, grades] / own
        by_threshold[at, grades + 1] += slope[at, grades + 1] / own
        t = by_threshold.sum(axis=0)[1:-1]
        gradient = np.concatenate((np.bincount(word_of, value * by_link[text_of], len(words)), np.cumsum(t[::-1])[::-1])) / len(rows)
        gradient[: len(words)] -= penalty * x[: len(words)]
        m, v = 0.9 * m + 0.1 * gradient, 0.99 * v + 0.01 * gradient**2
        x += 0.1 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
    return SeverityModel({w: float(x[k]) for k, w in enumerate(words) if abs(x[k]) > 1e-3}, thresholds.tolist())


def grade_toxic_texts(texts: list[str], toxic: np.ndarray) -> np.ndarray:
    """Grades from yes-or-no labels: 0 for clean texts, 1 for toxic ones, and 2
    for toxic ones with more than the usual number of words that point to toxic texts.
    """
    telling, _ = _features(texts, toxic)
    known = _Known(set(telling))
    held = np.array([sum(map(bool, map(known.__getitem__, set(_words(t.lower()))))) if bad else 0 for t, bad in zip(texts, toxic)])
    usual = np.median(held[toxic]) if toxic.any() else 0
    return toxic.astype(int) + (toxic & (held > usual))


def labelled_sample(docs: DataFrame, labels: DataFrame, id_col: str, text_col: str, label: str, rows: int) -> tuple[list[str], np.ndarray]:
    """Up to ``rows`` distinct labelled texts, chosen by hash so that every run takes the same."""
    known = labels.select(F.col(id_col).alias("_label_of"), F.col(label).cast("int").alias("_label")).dropna()
    share = min(1.0, 1.2 * rows / max(1, known.count()))
    known = known.where(F.pmod(F.xxhash64("_label_of"), F.lit(1_000_000)) < share * 1_000_000).limit(rows)
    texts = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text")).where(F.col("_text").isNotNull())
    found = texts.join(F.broadcast(known), F.col("_id") == F.col("_label_of")).select("_text", "_label")
    sample = dict(sorted((r._text, r._label) for r in found.toLocalIterator()))
    return list(sample), np.array(list(sample.values()), int)


def fit_from_labels(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label: str = "toxic", rows: int = SAMPLE_ROWS
) -> SeverityModel:
    """Fit to texts with yes-or-no labels, graded by :func:`grade_toxic_texts`."""
    texts, toxic = labelled_sample(docs, labels, id_col, text_col, label, rows)
    return fit_severity(texts, grade_toxic_texts(texts, toxic > 0))


def expected_severity(text: Column, model: SeverityModel) -> Column:
    """The expected grade of a text; a null or empty text has that of no known words."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.scores(texts.to_pylist()), pa.float64())

    return score(text)


def grade_documents(docs: DataFrame, model: SeverityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each row's id, expected ``severity`` and whether it is ``toxic``.  Repeated
    rows get equal grades; other columns of ``docs`` are not read."""
    graded = docs.select(id_col, expected_severity(F.col(text_col), model).alias("severity"))
    return graded.withColumn("toxic", F.col("severity") > TOXIC_ABOVE)


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without the toxic ones."""
    return docs.where(expected_severity(F.col("text"), fit_from_labels(docs, labels)) <= TOXIC_ABOVE)


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Severity of all documents, learned from those with labels."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return grade_documents(docs, fit_from_labels(docs, spark.read.parquet(f"{tables_dir}/labels.parquet")))
