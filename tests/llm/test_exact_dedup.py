import hashlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from airstate.llm.exact_dedup import drop_exact_copies, exact_groups

ROWS = [
    (1, "a b"), (2, "a b"), (3, "a  b"), (4, None), (5, ""), (6, "x" * 70_000), (7, "x" * 70_000),
    (7, "x" * 70_000), (8, "A b"), (9, "only"), (None, "a b"), (None, "lone"),
]


def expected(rows):
    groups = defaultdict(list)
    for i, t in rows:
        groups[t or ""].append(i)
    out = []
    for i, t in rows:
        ids = groups[t or ""]
        keep = max((x for x in ids if x is not None), default=None)
        out.append((i, keep, len(ids), hashlib.sha256((t or "").encode()).hexdigest()))
    return sorted(out, key=str)


@pytest.mark.parametrize("weak", [False, True])
def test_groups_match_brute_force_even_when_digests_collide(spark, weak):
    docs = spark.createDataFrame(ROWS, "doc_id long, text string").withColumn("digest", F.lit(1)).withColumn("file", F.lit("f"))
    digest = {"digest": lambda t: F.unhex(F.substring(F.sha2(t, 256), 1, 0))} if weak else {}
    got = exact_groups(docs, **digest).collect()
    assert sorted(((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in got), key=str) == expected(ROWS)
    assert sum(r.kept for r in got) == len({t or "" for _, t in ROWS})
    assert all(r.keep_id == r.doc_id for r in got if r.kept)
    left = drop_exact_copies(docs, **digest)
    assert left.columns == docs.columns
    assert sorted((r.text or "") for r in left.collect()) == sorted({t or "" for _, t in ROWS})


def test_empty_table_gives_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert exact_groups(docs).count() == 0
    assert drop_exact_copies(docs).count() == 0
