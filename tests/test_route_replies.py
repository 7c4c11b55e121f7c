"""Delivered routing replies reach the stored lookups once, and only where a distance is missing."""

from pedalstat.plans.route_replies import complete_route_lookups, needed_replies
from pedalstat.plans.routes import ROUTE_KEYS, best_route_distance, pending_route_lookups
from pedalstat.sources.tables import read_route_lookups, read_table


def test_replies_complete_the_lookups(spark, small_dir):
    stored, replies = read_route_lookups(spark, small_dir), read_table(spark, small_dir, "route_replies")
    pending = pending_route_lookups(spark, small_dir)
    whole = complete_route_lookups(spark, small_dir)
    old, new = whole.where("not added").drop("added"), whole.where("added").drop("added")
    assert old.exceptAll(stored).isEmpty() and old.count() == stored.count()
    assert new.exceptAll(replies).isEmpty()

    key = lambda row: tuple(row[k] for k in ROUTE_KEYS)
    known = {r.lookup_id for r in stored.select("lookup_id").collect()}
    with_distance = {key(r) for r in best_route_distance(replies.where(~replies.lookup_id.isin(known))).collect()}
    assert sorted(map(key, new.collect())) == sorted({key(r) for r in pending.collect()} & with_distance)
    latest = {}
    for r in replies.where(~replies.lookup_id.isin(known)).collect():
        latest.setdefault(key(r), []).append((r.requested_at, r.lookup_id))
    assert all((r.requested_at, r.lookup_id) in latest[key(r)] for r in new.collect())

    still = pending.join(new.select(*ROUTE_KEYS), ROUTE_KEYS, "left_anti")
    assert needed_replies(replies, whole.drop("added"), still).isEmpty()
