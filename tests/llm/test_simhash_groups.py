import random
import re
from itertools import combinations

import numpy as np
import xxhash

from airstate.llm.simhash_groups import _masks, fingerprint_links, links_below, near_copy_groups


def slow_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    grams = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(codes):
    """Smallest position reachable from each by steps of at most two bits."""
    own = list(range(len(codes)))

    def find(i):
        while own[i] != i:
            i = own[i]
        return i

    for i, j in combinations(range(len(codes)), 2):
        if (codes[i] ^ codes[j]).bit_count() <= 2:
            a, b = find(i), find(j)
            own[max(a, b)] = min(a, b)
    return [find(i) for i in range(len(codes))]


def made_up(seed):
    rnd = random.Random(seed)
    texts = []
    for _ in range(30):
        base = ["w%d" % rnd.randrange(500) for _ in range(rnd.choice([1, 2, 3, 5, 80, 400]))]
        for _ in range(rnd.choice([1, 3, 9])):
            base = list(base)
            base[rnd.randrange(len(base))] = "x%d" % rnd.randrange(500)
            texts.append(" ".join(base))
    texts += [None, "", " \t", "Ab cD", "ab\n\ncd", "é É", "long " * 90_000, texts[0], texts[0].upper()]
    order = list(range(len(texts)))
    rnd.shuffle(order)
    return list(zip(order, texts))


def test_groups_match_brute_force(spark):
    rows = made_up(1)
    codes = [slow_fingerprint(t) for _, t in rows]
    groups = components(codes)
    smallest = {g: min(rows[i][0] for i in range(len(rows)) if groups[i] == g) for g in set(groups)}
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 AS id", "2 AS fingerprint").repartition(3)
    expected = sorted((own, f"{c:016x}", smallest[g]) for (own, _), c, g in zip(rows, codes, groups))
    assert sorted(map(tuple, near_copy_groups(docs).collect())) == expected


def test_index_connects_all_close_codes(spark):
    rnd = random.Random(2)
    codes = set()
    for _ in range(40):
        code = rnd.getrandbits(64)
        for _ in range(rnd.choice([1, 5, 40])):
            codes.add(code)
            code ^= sum(1 << rnd.randrange(64) for _ in range(rnd.choice([1, 2, 3]))) & (1 << 64) - 1
    codes = sorted(codes)
    signed = np.array(codes, np.uint64).view(np.int64).tolist()
    links = fingerprint_links(spark.createDataFrame([(c,) for c in signed], "fingerprint long")).collect()
    place = {c: i for i, c in enumerate(signed)}
    own = list(range(len(codes)))
    for _ in codes:
        for r in links:
            own[place[r.src]] = own[place[r.dst]] = min(own[place[r.src]], own[place[r.dst]])
    assert own == components(codes)


def test_dense_node_yields_a_spanning_forest():
    high = _masks()[0][1]
    low = 1 << 42  # the second free block of the first mask begins here
    codes = np.array([(i << 53) | (j * low) for i in range(40) for j in range(40)], np.uint64)
    assert len(links_below(codes, high)) == len(codes) - 1


def test_empty_table_and_repeated_rows(spark):
    kind = "doc_id long, text string"
    assert near_copy_groups(spark.createDataFrame([], kind)).count() == 0
    rows = near_copy_groups(spark.createDataFrame([(None, "a b c d"), (5, "a b c d"), (5, "a b c d"), (None, "q")], kind)).collect()
    assert sorted(str(r.component_id) for r in rows) == ["5", "5", "5", "None"]
