"""Queued requests on rides share the rides, and each gets what it would get alone."""

from __future__ import annotations

from farcover.operators import farthest_first
from farcover.plans import kcenter
from farcover.queries import batch


def test_requests_do_not_copy_the_points(spark, monkeypatch):
    seen = []
    real = farthest_first.farthest_first_picks
    monkeypatch.setattr("farcover.operators.coreset.farthest_first_picks", lambda points, *rest: seen.append(points.count()) or real(points, *rest))
    # Made-up points and requests; the last two ask for the same.
    points = spark.createDataFrame([(i, [float(i % 13), float(i * i % 17)]) for i in range(200)], "id long, features array<double>").checkpoint()
    asked = [(1, 2, 3, 2, 0.0, 42), (2, 3, 3, 2, 2.0, 7), (3, 3, 3, 2, 2.0, 7)]
    requests = spark.createDataFrame(asked, "request_id long, k int, z int, num_shards int, alpha double, seed long")
    found = {r["request_id"]: r for r in batch._run_together(points, requests).collect()}
    assert seen == [200, 200] and len(found) == 3
    for request, k, z, shards, alpha, seed in asked:
        alone = kcenter.cluster_summary(points, k, z, shards, alpha, seed).first()
        assert all(found[request][name] == alone[name] for name in kcenter.SUMMARY_FIELDS)
