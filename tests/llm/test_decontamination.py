import random

import numpy as np

from airstate.llm.decontamination import AGAINST, EQUAL, align, benchmark_matches, drop_contaminated

WORDS = ["the", "of", "and", "is"] * 300 + [f"w{i}" for i in range(3000)]


def slow_align(a, b):
    h = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
    for i, x in enumerate(a, 1):
        for j, y in enumerate(b, 1):
            h[i][j] = max(0, h[i - 1][j - 1] + (EQUAL if x == y else -AGAINST), h[i - 1][j] - AGAINST, h[i][j - 1] - AGAINST)
    return max(map(max, h))


def test_alignment_equals_the_plain_recurrence():
    rng = np.random.default_rng(5)
    for _ in range(200):
        a, b = rng.integers(0, 4, rng.integers(1, 12)), rng.integers(0, 4, rng.integers(1, 20))
        assert align(a, b)[0] == slow_align(a, b)


def test_edited_copies_are_found_and_clean_texts_are_not(spark):
    rnd = random.Random(7)
    text = lambda n: rnd.choices(WORDS, k=n)
    items = [(i, text(rnd.randrange(15, 60))) for i in range(30)]
    docs, want = [], set()
    for d in range(400):
        words = text(rnd.randrange(1, 500))
        if d % 4 == 0:  # made-up leaks, every other one with a tenth of its words changed, dropped or doubled
            i, copy = items[0 if d % 8 else d % 30]
            copy = list(copy)
            for _ in range(len(copy) // 10 if d % 8 == 0 else 0):
                k = rnd.randrange(len(copy))
                copy[k : k + 1] = rnd.choice([[], ["changed"], [copy[k]] * 2])
            at = rnd.randrange(len(words))
            words[at:at] = copy
            want.add((d, i))
        docs.append((d, (" \n".join(words)).upper() if d % 3 else " ".join(words)))
    docs += [(900, None), (901, ""), (902, "one two three"), (0, docs[0][1])]
    table = spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "1 AS item", "2 AS seed", "3 AS score")
    bench = spark.createDataFrame([(i, " ".join(w)) for i, w in items] + [(90, None), (91, "of the"), (None, "")], "item_id long, text string")
    got = benchmark_matches(table, bench).collect()
    assert sorted((r.doc_id, r.item_id) for r in got) == sorted(want)
    assert all(r.score == 1 for r in got if r.doc_id % 8)
    left = drop_contaminated(table, bench)
    assert left.columns == table.columns
    assert {r.doc_id for r in left.collect()} == {d for d, _ in docs} - {d for d, _ in want}
    assert benchmark_matches(table.limit(0), bench).count() == 0
    assert benchmark_matches(table, bench.limit(0)).count() == 0


def test_an_edited_copy_is_found_however_many_texts_hold_it(spark):
    item = [f"q{i}" for i in range(15)]
    copy = " ".join(item[:7] + ["changed"] + item[8:])  # made-up leak, the same in every fifth text
    docs = spark.createDataFrame([(d, f"w{d} of the {copy if d % 5 == 0 else 'rest'} and w{d + 1}") for d in range(100)], "doc_id long, text string")
    got = benchmark_matches(docs, spark.createDataFrame([(1, " ".join(item))], "item_id long, text string")).collect()
    assert sorted(r.doc_id for r in got) == list(range(0, 100, 5))
    assert {(r.score, r.end_word) for r in got} == {(27 / 30, 18)}


def test_short_items(spark):
    """Made-up leaks of an item of 12 words, a change after every third, and of one of two words."""
    item = [f"s{i}" for i in range(12)]
    edited = [w for i, x in enumerate(item) for w in ((x, "new") if i % 3 == 2 else (x,))]
    texts = ["a b " + " ".join(edited) + " c d", "Forty\tTwo ", "it is forty two", "forty", "s0 s1 s2 and nothing more of it"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    bench = spark.createDataFrame([(1, " ".join(item)), (2, "forty two")], "item_id long, text string")
    got = {(r.doc_id, r.item_id): (r.score, r.end_word) for r in benchmark_matches(docs, bench).collect()}
    assert got == {(0, 1): ((24 - 3) / 24, 17), (1, 2): (1, 2)}
