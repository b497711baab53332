import datetime as dt

from triplewise.operators.lookup import RecordedService
from triplewise.operators.refresh import graph_changes, refresh_lookups

UTC = dt.timezone.utc
NOW = dt.datetime(2025, 6, 13, tzinfo=UTC)
AGE = dt.timedelta(days=180)


# Made-up kept answers and exchanges for the test.
def test_only_missing_and_old_answers_are_requested(spark, scratch):
    edge = NOW - AGE
    kept = spark.createDataFrame([
        (1, "edge", "ok", 1, edge, "{}"),
        (2, "old", "ok", 1, edge - dt.timedelta(microseconds=1), "{}"),
        (3, "tie", "ok", 2, NOW, "{}"),
        (4, "tie", "not_found", 3, NOW, None),
        (5, "other", "ok", 1, NOW, "{}"),
    ], "answer_id long, inchikey string, status string, attempts int, answered_at timestamp, body string")
    exchanges = spark.createDataFrame([
        (1, "old", 1, NOW, 404, "gone"), (2, "fresh", 1, NOW, 503, None), (3, "fresh", 2, NOW, 200, "[]"),
        (4, "edge", 1, NOW, 404, "gone"),
    ], "exchange_id long, inchikey string, attempt int, requested_at timestamp, http_status int, body string")
    keys = spark.createDataFrame([(k,) for k in ("edge", "old", "tie", "fresh", "fresh", "OLD")], "inchikey string")
    got = refresh_lookups(keys, kept, RecordedService(exchanges), NOW, AGE, keep_at=f"{scratch}/answers")
    assert {tuple(r) for r in got.collect()} == {
        ("edge", "kept", "ok", 1, "{}"), ("old", "stale", "not_found", 1, None), ("tie", "kept", "not_found", 3, None),
        ("fresh", "new", "ok", 2, "[]"), ("OLD", "new", "failed", 11, None),
    }
    assert got.count() == 5
    written = {r.inchikey for r in spark.read.parquet(f"{scratch}/answers").collect()}
    assert written == {"old", "fresh", "OLD"}


def test_changes_turn_the_old_graph_into_the_new_one(spark):
    schema = "graph string, s string, p string, o string"
    old = [("g", "a", "p", "1"), ("g", "a", "p", "1"), ("g", "b", "p", "1"), ("h", "a", "p", "1")]
    new = [("g", "a", "p", "1"), ("g", "c", "p", "1"), ("g", "c", "p", "1"), ("h", "a", "p", "1")]
    patch = graph_changes(spark.createDataFrame(old, schema), spark.createDataFrame(new, schema)).collect()
    assert sorted(tuple(r) for r in patch) == [("g", "b", "p", "1", "remove"), ("g", "c", "p", "1", "add")]
    same = spark.createDataFrame(old, schema)
    assert graph_changes(same, same).count() == 0
