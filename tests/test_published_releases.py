import os
from collections import Counter

import pytest

from triplewise.operators.lookup import RecordedService
from triplewise.plans import pipeline as P
from triplewise.session import add_version, current_version, publish_folder
from triplewise.sources.catalog import MissingReleaseError


def _write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w") as out:
        out.write(text)


def _read(path):
    with open(path) as found:
        return found.read()


def test_files_of_others_stay_in_a_replaced_folder(spark, scratch):
    target = os.path.join(scratch, "out", "2025-05")
    for k in "12":
        _write(f"{scratch}/staged{k}/graph.ttl/part", k)
        if k == "2":
            _write(f"{target}/notes/by_hand.txt", "kept")
        publish_folder(spark, f"{scratch}/staged{k}", target, f"{scratch}/replaced{k}")
    assert sorted(os.listdir(target)) == ["graph.ttl", "notes"]
    assert (_read(f"{target}/graph.ttl/part"), _read(f"{target}/notes/by_hand.txt")) == ("2", "kept")
    assert _read(f"{scratch}/replaced2/graph.ttl/part") == "1"


def test_the_last_version_is_current(spark, scratch):
    folder = os.path.join(scratch, "versions")
    assert current_version(spark, folder) is None
    for k in range(11):
        add_version(spark, folder, f"run.{k}")
        assert current_version(spark, folder) == f"run.{k}"


def test_readers_always_find_one_whole_release(spark, sf001, scratch):
    root = os.path.join(scratch, "rdf")
    with pytest.raises(MissingReleaseError):
        P.current_graphs(spark, root, "2025-05")
    t = P.Tables(spark, sf001)
    first = P.build_release(t, root, run_id="nightly.1")
    rows = lambda graphs: Counter(tuple(r) for r in graphs.collect())
    reader = P.current_graphs(spark, root, "2025-05")
    assert rows(reader) == rows(first.graphs) != Counter()
    # The moment in which a new build has moved the old folder away and not yet put its own there.
    os.rename(first.output_dir, first.output_dir + "-moved")
    assert rows(P.current_graphs(spark, root, "2025-05")) == rows(first.graphs)
    # A service that answers nothing gives a release without classes.
    P.build_release(t, root, service=RecordedService(t.lookup_responses.limit(0)))
    assert rows(P.current_graphs(spark, root, "2025-05")) == Counter()
    assert rows(reader) == rows(first.graphs)
