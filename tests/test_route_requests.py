"""Requesting distances for routes that lack a stored reply, through a caller's client."""

import json

import pandas as pd
from pyspark.sql import functions as F

from pedalstat.plans import routes


def fake_client(batch: pd.DataFrame) -> pd.Series:
    # made up for the test: a reply shaped like a routing service's answer
    replies = []
    for _, r in batch.iterrows():
        metres = 1000 + int(abs(r.origin_lat - r.dest_lat) * 1e5)
        replies.append(json.dumps({"rows": [{"elements": [{"distance": {"value": metres}, "status": "OK"}]}],
                                   "status": "OK"}))
    return pd.Series(replies)


def test_requests_cover_pending_routes(spark, small_dir):
    pending = routes.pending_route_lookups(spark, small_dir)
    new = routes.fetch_missing_route_distances(spark, small_dir, client=fake_client,
                                               requested_at="2019-03-01 00:00:00")
    rows = new.collect()
    assert len(rows) == pending.count()
    top = routes.read_route_lookups(spark, small_dir).agg(F.max("lookup_id")).first()[0]
    ids = sorted(r.lookup_id for r in rows)
    assert ids == list(range(top + 1, top + 1 + len(rows)))
    parsed = routes.lookup_distances(new)
    assert parsed.where(F.col("distance_m").isNull()).count() == 0
    # once appended, the routes are no longer pending
    merged = routes.best_route_distance(routes.read_route_lookups(spark, small_dir).unionByName(new))
    still = routes.null_safe_join(pending, merged, routes.ROUTE_KEYS, "left_anti")
    assert still.count() == 0


def test_without_client_lists_requests(spark, small_dir):
    new = routes.fetch_missing_route_distances(spark, small_dir)
    assert new.where(F.col("response").isNotNull()).count() == 0
    assert new.count() == routes.pending_route_lookups(spark, small_dir).count()
