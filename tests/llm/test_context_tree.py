import math
import random
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from airstate.llm import context_tree as ct


def kt(a, b):
    return math.lgamma(a + 0.5) + math.lgamma(b + 0.5) - math.lgamma(a + b + 1) - math.log(math.pi)


def plain_scores(train, texts):
    """The model by its definition: recursion over the context tree, one choice at a time."""
    counts, children = Counter(), {}
    prepare = lambda t: bytes(ct.DEPTH) + re.sub("[A-Z]", lambda m: m[0].lower(), t).encode() + b"\xff"
    bits = lambda byte: [((1 << j) | byte >> (8 - j), byte >> (7 - j) & 1) for j in range(8)]
    for t in train:
        s = prepare(t)
        for i in range(ct.DEPTH, len(s)):
            for node, bit in bits(s[i]):
                for d in range(ct.DEPTH + 1):
                    counts[s[i - d : i], node, bit] += 1
                    if d:
                        children.setdefault((s[i - d + 1 : i], node), set()).add(s[i - d : i])
    memo = {}

    def weighted(context, node):
        if (context, node) not in memo:
            own = kt(counts[context, node, 0], counts[context, node, 1])
            deeper = sum(weighted(c, node)[0] for c in children.get((context, node), ()))
            memo[context, node] = (own, 1) if len(context) == ct.DEPTH else (np.logaddexp(own, deeper) - math.log(2), 1 / (1 + math.exp(deeper - own)))
        return memo[context, node]

    def chance(s, i, d, node, bit):
        context = s[i - d : i]
        a, b = counts[context, node, 0], counts[context, node, 1]
        own = ((b if bit else a) + 0.5) / (a + b + 1)
        longer = s[i - d - 1 : i]
        if d == ct.DEPTH or not counts[longer, node, 0] + counts[longer, node, 1]:
            return own
        stop = weighted(context, node)[1]
        return stop * own + (1 - stop) * chance(s, i, d + 1, node, bit)

    return [sum(math.log10(chance(s, i, 0, *x)) for i in range(ct.DEPTH, len(s)) for x in bits(s[i])) for s in map(prepare, texts)]


def test_scores_match_the_definition(spark, monkeypatch):
    monkeypatch.setattr(ct, "BLOCK_BYTES", 400)
    rnd = random.Random(2)
    rows = [(i, " ".join(rnd.choices(["the", "Ant", "ran", "été", "x\n", "banana"], k=rnd.randrange(12)))) for i in range(60)]
    rows += [(60, None), (61, ""), (62, " \t"), (3, rows[3][1]), (None, "no id"), (63, "unseen: QZJ 😀")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 AS block", "2 AS score", "'x' AS id")
    got = ct.score_texts(docs, F.col("doc_id") % 3 == 0).collect()
    train = [t or "" for i, t in rows if i is None or i % 3]
    words = lambda t: re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")) + [None]
    seen = Counter(w for t in train for w in words(t))
    room = seen.total() + len(seen) + 1
    want = [
        (i, i is not None and i % 3 == 0, len(words(t)), sum(seen[w] > 0 for w in words(t)), seen.total(), sum(math.log10((seen[w] + 1) / room) for w in words(t)), s)
        for (i, t), s in zip(rows, plain_scores(train, [t or "" for _, t in rows]))
    ]
    assert len(got) == len(want)
    for a, b in zip(sorted(got, key=lambda r: str(tuple(r)[:4]) + f"{r.score:.5f}"), sorted(want, key=lambda r: str(r[:4]) + f"{r[6]:.5f}")):
        assert tuple(a)[:5] == b[:5] and np.allclose(tuple(a)[5:7], b[5:], atol=1e-6)


def test_without_rows_or_training(spark):
    docs = spark.createDataFrame([(1, "ab")], "doc_id long, text string")
    assert ct.score_texts(docs.limit(0), F.lit(False)).count() == 0
    row = ct.score_texts(docs, F.lit(True)).first()
    assert (row.n_known, row.train_tokens, row.base_score) == (0, 0, 0) and math.isclose(row.code_length, 8)


def test_bytes_five_places_back_count(spark):
    rnd = random.Random(4)
    texts = ["".join(rnd.choice(["1aaaa1", "2aaaa2"]) for _ in range(50)) for _ in range(40)]  # only each second digit can be foretold
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    lengths = [r.code_length for r in ct.score_texts(docs, F.col("doc_id") >= 30).collect() if r.held_out]
    assert len(lengths) == 10 and max(lengths) < 1.4 / 6  # bits per byte; 1 / 6 at best
