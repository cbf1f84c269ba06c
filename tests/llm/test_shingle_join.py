import random
import re
from itertools import combinations

from airstate.llm.shingle_join import drop_near_copies, similar_groups


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute_force(rows):
    sets, root = [shingles(t) for _, t in rows], list(range(len(rows)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, j in combinations(range(len(rows)), 2):
        both = len(sets[i] & sets[j])
        if both and 100 * both >= 75 * len(sets[i] | sets[j]):
            root[find(i)] = find(j)
    ids = {}
    for i, (own, _) in enumerate(rows):
        ids.setdefault(find(i), []).append(own)
    return sorted(((own, len(sets[i]), min((x for x in ids[find(i)] if x is not None), default=None)) for i, (own, _) in enumerate(rows)), key=str)


def made_up(seed):
    """Chains of edited copies around the threshold, and a passage that many texts share."""
    rnd = random.Random(seed)
    word = lambda: "w%d" % rnd.randrange(3000)
    passage, texts = [word() for _ in range(30)], []
    for _ in range(25):
        base = [word() for _ in range(rnd.choice([3, 6, 20, 60, 150]))]
        for _ in range(rnd.choice([1, 2, 8])):
            base = list(base)
            for _ in range(rnd.choice([0, 1, 1, 2])):
                base[rnd.randrange(len(base))] = word()
            texts.append(" ".join(base))
    texts += [" ".join([word() for _ in range(k)] + passage + [word() for _ in range(k)]) for k in (0, 1, 2, 3, 4, 5, 8, 30) for _ in range(5)]
    texts += ["Same  words", "same words", "same\twords again", None, "", " \n", texts[0].upper(), "ab " * 30_000, "é É"]
    order = list(range(len(texts)))
    rnd.shuffle(order)
    return list(zip(order, texts)) + [(None, texts[0]), (order[1], texts[1])]


def test_groups_match_brute_force(spark):
    for seed in (1, 2):
        rows = made_up(seed)
        docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 AS id", "2 AS class", "3 AS token").repartition(3)
        assert sorted(map(tuple, similar_groups(docs).collect()), key=str) == brute_force(rows)
    left = drop_near_copies(docs)
    assert left.columns == docs.columns
    assert {r.doc_id for r in left.collect()} - {None} == {c for _, _, c in brute_force(rows)}


def test_empty_table_gives_no_rows(spark):
    assert similar_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0
