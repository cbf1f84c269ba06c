import hashlib
import math
import random

from airstate.llm.centroid_clustering import cluster_vectors


def brute_force(rows, clusters=16, rounds=3):
    kept = {i: [math.floor(64 * x) for x in v] for i, v in rows if v and len(v) == 64 and all(x is not None and math.isfinite(x) for x in v)}
    centroids = [kept[i] for i in sorted(kept, key=lambda i: hashlib.sha256(f"1:{i}".encode()).hexdigest())[:clusters]]

    def assign():
        return {i: min((sum((a - b) ** 2 for a, b in zip(v, c)), k) for k, c in enumerate(centroids)) for i, v in kept.items()}

    for _ in range(rounds):
        own = assign()
        for k in range(len(centroids)):
            members = [kept[i] for i in kept if own[i][1] == k]
            if members:
                centroids[k] = [sum(column) // len(members) for column in zip(*members)]
    return {i: (k, d) for i, (d, k) in assign().items()}, centroids


def made_up(seed, n):
    rnd = random.Random(seed)
    centres = [[rnd.gauss(0, 0.4) for _ in range(64)] for _ in range(5)]
    rows = [(i, [x + rnd.gauss(0, 0.2) for x in rnd.choice(centres)]) for i in range(n)]
    rows += [(n + 1 + i, rows[0][1]) for i in range(30)]
    odd = [None, [], [0.5] * 63, [0.5] * 65, [0.5] * 63 + [None], [0.5] * 63 + [float("nan")], [float("inf")] + [0.5] * 63, [0.0] * 64, [1000.25, -77.5] * 32]
    return rows + [(n + 100 + i, v) for i, v in enumerate(odd)]


def test_clusters_match_brute_force(spark):
    for seed, n in ((1, 300), (2, 4)):
        rows = made_up(seed, n)
        vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>").selectExpr("*", "1 AS id", "2 AS cluster", "3 AS planes")
        found = cluster_vectors(vectors.repartition(3))
        members, centroids = brute_force(rows)
        assert {r.vec_id: (r.cluster, r.distance) for r in found.members.collect()} == members
        assert [r.centroid for r in found.centroids.orderBy("cluster").collect()] == centroids


def test_huge_components_and_empty_tables(spark):
    kind = "vec_id long, embedding array<double>"
    found = cluster_vectors(spark.createDataFrame([(1, [1e300] * 64), (2, [-1e300] * 64), (None, [0.0] * 64)], kind), clusters=2, rounds=1)
    assert sorted((r.cluster for r in found.members.collect())) in ([0, 0, 1], [0, 1, 1])
    assert cluster_vectors(spark.createDataFrame([], kind)).members.count() == 0
