"""Clusters against a plain computation over all vectors and centroids."""

from __future__ import annotations

import hashlib
import math
import random

from riskframe.llm import clustering


def plain(rows: list[tuple], clusters: int = 8, rounds: int = 10) -> tuple[list[list[int]], dict[int, tuple[int, int]]]:
    """Final centroids, and cluster and distance of each vector."""
    usable = [(i, [math.floor(1024 * x) for x in v]) for i, v in rows if v and len(v) == 64 and all(x is not None and math.isfinite(x) for x in v)]
    centroids = [v for _, v in sorted(usable, key=lambda r: hashlib.sha256(f"3:{r[0]}".encode()).hexdigest())[:clusters]]
    for k in range(rounds + 1):
        near = [min((sum((a - b) ** 2 for a, b in zip(v, c, strict=True)), n) for n, c in enumerate(centroids)) for _, v in usable]
        if k < rounds:
            for n in range(len(centroids)):
                own = [v for (_, v), (_, m) in zip(usable, near, strict=True) if m == n]
                centroids[n] = [sum(column) // len(own) for column in zip(*own, strict=True)] if own else centroids[n]
    return centroids, {i: (n, d) for (i, _), (d, n) in zip(usable, near, strict=True)}


def table(spark, rows, path):
    spark.createDataFrame(rows, "vec_id long, embedding array<float>").selectExpr("*", "'x' AS cluster").write.parquet(str(path / "embeddings.parquet"))
    return {r["vec_id"]: r for r in clustering.cluster_report(spark, str(path)).collect()}


def test_clusters_match_a_plain_computation(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(clustering, "BLOCK", 37)
    draw = random.Random(2)
    # Components are multiples of 1/8, so that float columns hold them exactly and distances tie.
    rows = [(i, [draw.randrange(-8, 8) / 8 + i % 5 for _ in range(64)]) for i in range(200)]
    rows += [(200 + i, rows[7][1]) for i in range(60)]
    rows += [(300, None), (301, []), (302, [0.5] * 63), (303, [math.nan] * 64), (304, [None] * 64), (305, [math.inf] + [0.0] * 63)]
    found, (centroids, near) = table(spark, rows, tmp_path), plain(rows)
    assert {i: (r["cluster"], r["distance"]) for i, r in found.items()} == near
    for r in found.values():
        assert r["inertia"] == sum(d for _, d in near.values())
        assert r["cluster_inertia"] == sum(d for n, d in near.values() if n == r["cluster"])
        assert r["centroid_sha256"] == hashlib.sha256(",".join(map(str, centroids[r["cluster"]])).encode()).hexdigest()


def test_few_equal_and_no_vectors(spark, tmp_path):
    rows = [(i, [0.25] * 64) for i in range(3)]
    assert {r["cluster"] for r in table(spark, rows, tmp_path / "few").values()} == {0}
    assert table(spark, [(1, None)], tmp_path / "none") == {}
