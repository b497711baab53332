import datetime as dt
from collections import Counter

import pytest

from tests import brute
from pyspark.sql import functions as F

from triplewise.functions.json_fields import json_alternative_parents, json_direct_parent, with_json_validity
from triplewise.operators import lookup as L
from triplewise.plans import jobs
from triplewise.plans import pipeline as P


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_outcomes_match_a_replay_of_the_exchanges(spark, which, request):
    folder = request.getfixturevalue(which)
    t = P.Tables(spark, folder)
    keys = [r.inchikey for r in P.extract_pairs(t, "2025-05", "2025-06").select("inchikey").distinct().collect()]
    exchanges = [tuple(r) for r in t.lookup_responses.select(
        "exchange_id", "inchikey", "attempt", "requested_at", "http_status", "body").collect()]
    expected = brute.lookup(keys, exchanges)
    got = {r.inchikey: (r.status, r.attempts, r.body) for r in jobs.lookup_entities(spark, folder).collect()}
    assert got == expected
    rounds = {r.inchikey: (r.status, r.attempts, r.body, r.settled_round)
              for r in jobs.lookup_in_rounds(spark, folder).collect()}
    assert {k: v[:3] for k, v in rounds.items()} == expected
    assert all(v[1] == v[3] for v in rounds.values())


def test_attempt_log_and_cost(spark, sf001):
    outcomes = jobs.lookup_entities(spark, sf001).collect()
    log = jobs.lookup_retry(spark, sf001).collect()
    assert len(log) == sum(r.attempts for r in outcomes)
    final = {(r.inchikey, r.attempt): r.outcome for r in log}
    for r in outcomes:
        last = final[(r.inchikey, r.attempts)]
        assert last == {"ok": "ok", "not_found": "not_found", "failed": "gave_up"}[r.status]
    cost = {r.status: r for r in jobs.lookup_cost(spark, sf001).collect()}
    assert set(cost) == {"ok", "not_found", "failed"}
    assert sum(c.keys for c in cost.values()) == len(outcomes)
    assert sum(c.pause_seconds for c in cost.values()) == 10 * sum(r.attempts - 1 for r in outcomes)


# Made-up service answers for the tests.
BODIES = [
    '{"direct_parent": {"chemont_id": "CHEMONTID:0000001"}, "alternative_parents": [{"chemont_id": "A"}, {"chemont_id": "A"}]}',
    '{"direct_parent": null, "alternative_parents": []}',
    '{"direct_parent": "CHEMONTID:1", "alternative_parents": [{"chemont_id": "A"}, {"name": "no id"}]}',
    '{"direct_parent": {"chemont_id": 1234}, "alternative_parents": {"chemont_id": "A"}}',
    "{}",
    "[]",
    '{"direct_parent": {"chemont_id": "x"}, "direct_parent": {"chemont_id": "y"}}',
    '{"direct_parent": {"chemont_id": "x"}, "direct_parent": 5}',
    '{"direct_parent": {"chemont_id": "x"}, "direct_parent": null, "alternative_parents": [{"chemont_id": "A"}], "alternative_parents": 5}',
    '{"direct_parent": 5, "direct_parent": {"chemont_id": "x"}, "alternative_parents": 5, "alternative_parents": [{"chemont_id": "A"}]}',
    '{"alternative_parents": [{"chemont_id": "A"}], "alternative_parents": null}',
    '{"direct_parent": {"chemont_id": "x"}, "size": ' + "1" * 5000 + "}",
    '{"direct_parent": {"chemont_id": "caf\\u00e9"}, "alternative_parents": [{"chemont_id": null}]}',
    '{"direct_parent": {"chemont_id": "cut',
    "<html>not json</html>",
    '{"a": 1} trailing',
    "NaN",
]


def test_json_fields_match_brute_force(spark):
    df = with_json_validity(spark.createDataFrame([(b,) for b in BODIES], "body string"), out="v")
    rows = df.select("body", "v", json_direct_parent(df.body).alias("d"),
                     json_alternative_parents(df.body).alias("a")).collect()
    for r in rows:
        assert r.v == brute.valid_json(r.body), r.body
        if r.v:
            assert r.d == brute.direct_parent(r.body), r.body
            assert (None if r.a is None else list(r.a)) == brute.alternative_parents(r.body), r.body


def test_http_service_with_fake_transport(spark):
    sleeps = []

    # Made-up answers: k1 succeeds after two server errors, k2 is unknown, k3 never answers.
    def transport(key, attempt):
        if key == "k1":
            return (500, "oops") if attempt < 3 else (200, '{"direct_parent": {"chemont_id": "C"}}')
        if key == "k2":
            return 404, "<!-- public/404.html -->"
        raise TimeoutError("no answer")

    service = L.HttpService(transport=transport, concurrency=2, sleep=sleeps.append)
    keys = spark.createDataFrame([("k1",), ("k2",), ("k3",)], "inchikey string")
    policy = L.RetryPolicy(retries=3, pause_seconds=0.5)
    got = {r.inchikey: (r.status, r.attempts) for r in L.lookup_entities(keys, service, policy).collect()}
    assert got == {"k1": ("ok", 3), "k2": ("not_found", 1), "k3": ("failed", 4)}
    assert sleeps == [0.5, 0.5, 0.5]


def test_validate_responses_kinds(spark, sf001):
    kinds = {r.kind for r in jobs.validate_responses(spark, sf001).collect()}
    assert kinds <= {"no_response", "not_found", "http_error", "not_json", "empty", "partial", "full"}
    assert "full" in kinds


def test_each_attempt_is_sent_once_and_kept(spark, tmp_path):
    # Made-up answers: a key fails on its first call and succeeds on its second, whichever attempt that is.
    calls = tmp_path / "calls"
    calls.mkdir()

    def transport(key, attempt):
        made = len([p for p in calls.iterdir() if p.name.startswith(f"{key}-")])
        (calls / f"{key}-{made}-{attempt}").touch()
        return (500, "oops") if key != "k1" and made == 0 else (200, "{}")

    keys = spark.createDataFrame([("k1",), ("k2",), ("k3",)], "inchikey string")
    service = L.HttpService(transport=transport, concurrency=2, sleep=lambda s: None)
    for _ in range(2):  # the second run finds every answer kept
        got = {r.inchikey: (r.status, r.attempts) for r in L.lookup_entities(keys, service, L.RetryPolicy(), str(tmp_path / "state")).collect()}
        assert got == {"k1": ("ok", 1), "k2": ("ok", 2), "k3": ("ok", 2)}
        assert sorted(p.name for p in calls.iterdir()) == ["k1-0-1", "k2-0-1", "k2-1-2", "k3-0-1", "k3-1-2"]


def test_numeric_ids_stay_as_written(spark):
    body = '{"direct_parent": {"chemont_id": 1.50}, "alternative_parents": [{"chemont_id": 1e3}, {"chemont_id": "a"}, {"chemont_id": -7}]}'
    row = spark.createDataFrame([(body,)], "body string").selectExpr("body").select(json_direct_parent(F.col("body")), json_alternative_parents(F.col("body"))).first()
    assert tuple(row) == ("1.50", ["1e3", "a", "-7"])


KILLED_TASK = """
import os, sys
from pyspark.sql import SparkSession
from triplewise.operators.lookup import HttpService, RetryPolicy, lookup_entities

folder = sys.argv[1]
spark = (SparkSession.builder.master("local[2,4]").config("spark.ui.enabled", "false").config("spark.checkpoint.dir", folder + "/kept")
         .config("spark.sql.shuffle.partitions", "4").getOrCreate())

def transport(key, attempt):
    # Made-up answers; the worker dies at the 151st request of key "k150", once.
    with open(folder + "/sent", "a") as log:
        log.write(key + "\\n")
    if key == "k150" and not os.path.exists(folder + "/died"):
        open(folder + "/died", "w").close()
        os._exit(1)
    return 200, "{}"

keys = spark.createDataFrame([("k%d" % i,) for i in range(400)], "inchikey string")
service = HttpService(transport=transport, concurrency=2, unit_keys=20)
assert lookup_entities(keys, service, RetryPolicy(retries=2, pause_seconds=0)).where("status = 'ok'").count() == 400
"""


def test_a_killed_task_repeats_at_most_its_unit(tmp_path):
    import os
    import subprocess
    import sys
    from pathlib import Path

    env = os.environ | {"PYTHONPATH": str(Path(L.__file__).parents[2])}
    subprocess.run([sys.executable, "-c", KILLED_TASK, str(tmp_path)], env=env, check=True, timeout=300, capture_output=True)
    sent = (tmp_path / "sent").read_text().split()
    assert (tmp_path / "died").exists() and len(set(sent)) == 400 and 400 < len(sent) <= 400 + 40
