import random

import numpy as np

from airstate.llm import toxicity as tox

PLAIN = [f"word{chr(97 + k)}{chr(97 + j)}" for k in range(20) for j in range(20)]
PLAIN = [w.replace("word", "lu") for w in PLAIN]
MILD, HARSH = ["naff", "daft"], ["vile", "foul"]  # stand in for insults


def made_up(n, seed):
    """Texts made up for the test: grade 1 holds mild words, grade 2 harsh ones."""
    rnd = random.Random(seed)
    grades = np.array([rnd.choice([0, 0, 0, 1, 2]) for _ in range(n)])
    texts = [" ".join(rnd.choices(PLAIN, k=rnd.randrange(5, 400)) + rnd.choices([[], MILD, HARSH][g] or PLAIN, k=3)) for g in grades]
    return texts, grades


def test_held_out_grades_are_told_apart_in_order():
    model = tox.fit_severity(*made_up(1500, 1))
    texts, grades = made_up(500, 2)
    scores = model.scores(texts)
    assert model.thresholds == sorted(model.thresholds)
    assert np.mean((scores > tox.TOXIC_ABOVE) == (grades > 0)) > 0.98
    means = [scores[grades == g].mean() for g in range(3)]
    assert means[0] < 0.2 and 0.7 < means[1] < 1.4 and means[2] > 1.6


def test_wrong_labels_do_not_spoil_the_model():
    texts, grades = made_up(3000, 3)
    noisy = np.where(np.random.default_rng(1).random(3000) < 0.03, 1, grades)
    scores = tox.fit_severity(texts, noisy).scores(texts)
    assert np.mean((scores > tox.TOXIC_ABOVE) == (grades > 0)) > 0.98


def test_documents_with_odd_rows(spark):
    texts, grades = made_up(600, 4)
    rows = [(i, t) for i, t in enumerate(texts)] + [(None, "vile " * 3), (900, None), (901, ""), (902, "lu " * 50_000 + "vile vile"), (0, texts[0])]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "7 AS severity", "true AS toxic", "'a' AS _text")
    labels = spark.createDataFrame([(i, int(g > 0)) for i, g in enumerate(grades)] + [(None, 1), (5, None)], "doc_id long, toxic int")
    model = tox.fit_from_labels(docs, labels)
    got = {r.doc_id: r.toxic for r in tox.grade_documents(docs, model).collect()}
    assert np.mean([got[i] == (g > 0) for i, g in enumerate(grades)]) > 0.97
    assert got[None] and got[902] and not got[900] and not got[901]
    kept = tox.drop_toxic(docs, labels)
    assert kept.columns == docs.columns and {900, 901} <= {r.doc_id for r in kept.collect()}
    assert tox.drop_toxic(docs.limit(0), labels.limit(0)).count() == 0
    assert tox.grade_documents(docs, tox.fit_from_labels(docs, labels.where("toxic = 0"))).where("toxic").count() == 0
