import hashlib
import random

import numpy as np
import pytest

from airstate.llm import periodic_runs
from airstate.llm.periodic_runs import collapse_runs, run_digests, z_function


def brute_force(words):
    """All runs by comparing the words at every distance."""
    runs = {}
    for period in range(1, len(words) // 2 + 1):
        start = None
        for i in range(len(words) - period + 1):
            same = i + period < len(words) and words[i] == words[i + period]
            if same and start is None:
                start = i
            if not same and start is not None:
                length = i - start + period
                if length >= max(12, 2 * period):
                    runs.setdefault((start, length), period)
                start = None
    return sorted(((s, n, p) for (s, n), p in runs.items()), key=lambda r: (r[0], r[2]))


def collapsed(words, runs):
    dropped = {i for s, n, p in runs for i in range(s + p, s + n)}
    return " ".join(w for i, w in enumerate(words) if i not in dropped)


def made_up(seed):
    rnd = random.Random(seed)
    texts = [None, "", " \n\t", "a", "a " * 11, "a " * 12, "a " * 700, "a b " * 6, "x " + "a b c d e f " * 2 + "a", "A a " * 20, "é É " * 9]
    for _ in range(60):
        letters = rnd.choice([1, 2, 3, 40, 5000])
        words = []
        for _ in range(rnd.choice([1, 2, 4])):
            passage = ["w%d" % rnd.randrange(letters) for _ in range(rnd.choice([1, 3, 7, 8, 9, 16, 31, 64, 150]))]
            whole = passage * rnd.choice([1, 2, 3, 7])
            words += whole[: len(whole) - rnd.randrange(len(passage))] + ["w%d" % rnd.randrange(letters) for _ in range(rnd.choice([0, 1, 20]))]
        texts.append(rnd.choice([" ", "\n", "  \t"]).join(words))
    return [(i, t) for i, t in enumerate(texts)]


@pytest.mark.parametrize("tile", [1 << 15, 64])
def test_runs_match_brute_force(spark, monkeypatch, tile):
    monkeypatch.setattr(periodic_runs, "TILE_WORDS", tile)
    rows = made_up(tile) + [(None, "b " * 30), (3, "c d " * 30), (3, "c d " * 30)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 AS id", "2 AS row", "3 AS period").repartition(3)
    found = collapse_runs(docs)
    expected = []
    for own, text in rows:
        words = [w.decode() for w in (text or "").encode().split()]
        runs = brute_force(words)
        expected.append((own, len(words), runs, collapsed(words, runs)))
    assert sorted(((r.doc_id, r.n_words, [tuple(x) for x in r.runs], r.text) for r in found.collect()), key=str) == sorted(expected, key=str)


def test_tiles_cover_a_long_text_wherever_it_is_cut(monkeypatch):
    monkeypatch.setattr(periodic_runs, "TILE_WORDS", 32)
    rnd = np.random.default_rng(3)
    words = np.concatenate([rnd.integers(0, 900, 333), np.tile(rnd.integers(0, 900, 45), 20), rnd.integers(0, 900, 70)]).astype(np.int32)
    spans = [s for low, at, part in periodic_runs.tiles(words) for s in periodic_runs.pieces(low, at, part).get(45, [])]
    assert {i for a, b in spans for i in range(a, b)} >= set(range(333, 333 + 45 * 19))


def test_z_function():
    assert z_function([1, 2, 1, 1, 2, 1, 2]) == [7, 0, 1, 3, 0, 2, 0]


def test_digests_and_empty_table(spark):
    docs = spark.createDataFrame([(1, "x " + "a b " * 8), (2, "none"), (3, None)], "doc_id long, text string")
    sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
    assert sorted(map(tuple, run_digests(collapse_runs(docs)).collect())) == [
        (1, 1, 1, 16, 2, 8000, sha("1,16,2\n"), sha("x a b")),
        (2, 0, None, None, None, None, sha(""), sha("none")),
        (3, 0, None, None, None, None, sha(""), sha("")),
    ]
    assert collapse_runs(docs.limit(0)).count() == 0
