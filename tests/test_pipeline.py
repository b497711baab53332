import datetime as dt
import os
from collections import Counter

import pytest

from tests import brute
from triplewise import vocab
from triplewise.plans import jobs
from triplewise.plans import pipeline as P
from triplewise.sources import catalog as K


def _expected_pairs(spark, folder):
    t = P.Tables(spark, folder)
    links = [r.line for r in t.link_lines.where("file_path like '/rdf/forum/DiseaseChem/PMID_CID/2025-05/%'").collect()]
    interest = set()
    for line in links:
        parsed = brute.parse_nt_line(line)
        if parsed not in (None, "blank"):
            interest.add(parsed[2])
    listed = set(P.listed_shards(t, "2025-06"))
    rows = [(r.file_path, r.line_no, r.line) for r in t.key_shard_lines.collect() if r.file_path in listed]
    triples, _ = brute.scan_turtle(rows)
    pairs = Counter()
    for (_, s, p, o, *_rest) in triples:
        if p == brute.SIO_000011 and o in interest:
            pairs[(o.replace(brute.COMPOUND_NS, ""), s.replace(brute.INCHIKEY_NS, ""))] += 1
    return pairs


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_extract_pairs_and_classification(spark, which, request):
    folder = request.getfixturevalue(which)
    expected = _expected_pairs(spark, folder)
    assert Counter(tuple(r) for r in jobs.extract_pairs(spark, folder).collect()) == expected
    t = P.Tables(spark, folder)
    exchanges = [tuple(r) for r in t.lookup_responses.select(
        "exchange_id", "inchikey", "attempt", "requested_at", "http_status", "body").collect()]
    outcome = brute.lookup({k for _, k in expected}, exchanges)
    want = {}
    for cid, key in expected:
        status, _, body = outcome[key]
        if status == "ok":
            alt = brute.alternative_parents(body)
            want[(cid, key)] = (brute.direct_parent(body), None if alt is None else tuple(alt))
    got = {(r.cid, r.inchikey): (r.direct_parent, None if r.alternative_parents is None else tuple(r.alternative_parents))
           for r in jobs.classify_pairs(spark, folder).collect()}
    assert got == want
    rejects = {(r.cid, r.inchikey) for r in jobs.lookup_rejects(spark, folder).collect()}
    assert rejects | set(got) == set(expected) and not (rejects & set(got))


def test_build_release_publishes_and_reruns(spark, sf001, scratch):
    root = os.path.join(scratch, "rdf")
    t = P.Tables(spark, sf001)
    start = dt.datetime(2025, 7, 1)
    build = P.build_release(t, root, started_at=start)
    assert (build.release, build.key_release) == ("2025-05", "2025-06")
    graphs = Counter(tuple(r) for r in build.graphs.collect())
    from_files = Counter(tuple(r) for r in P.read_graph_files(spark, build.output_dir).collect())
    assert graphs == from_files
    classified = jobs.classify_pairs(spark, sf001).collect()
    direct = sum(1 for r in classified if r.direct_parent is not None)
    alt = sum(len(r.alternative_parents) for r in classified if r.alternative_parents is not None)
    assert sum(v for (g, *_), v in graphs.items() if g == vocab.DIRECT_GRAPH) == direct
    assert sum(v for (g, *_), v in graphs.items() if g == vocab.ALTERNATIVE_GRAPH) == alt
    assert os.path.isdir(os.path.join(root, "prov", f"{vocab.JOB_NAME}-2025-05.ttl"))
    again = P.build_release(t, root, started_at=start)
    assert Counter(tuple(r) for r in P.read_graph_files(spark, again.output_dir).collect()) == from_files


def test_resume_reuses_settled_lookups(spark, sf001, scratch):
    root = os.path.join(scratch, "rdf")
    t = P.Tables(spark, sf001)
    first = P.build_release(t, root, run_id="r1", started_at=dt.datetime(2025, 7, 1))
    calls = []

    class CountingService(P.RecordedService):
        def attempt(self, keys, n):
            calls.append(n)
            return super().attempt(keys, n)

    service = CountingService(t.lookup_responses)
    again = P.build_release(t, root, run_id="r1", service=service, started_at=dt.datetime(2025, 7, 1))
    assert Counter(tuple(r) for r in again.graphs.collect()) == Counter(tuple(r) for r in first.graphs.collect())
    state = os.path.join(root, "_runs/ClassyFire/2025-05/r1/lookups")
    batches = [d for d in os.listdir(state) if d.startswith("batch-")]
    assert len(batches) == 2
    second = [b for b in batches if os.path.exists(os.path.join(state, b, "_SUCCESS"))]
    sizes = sorted(spark.read.parquet(os.path.join(state, b)).count() for b in second)
    assert sizes[0] == 0


def test_build_fails_before_writing_without_shards(spark, sf001, scratch):
    t = P.Tables(spark, sf001)
    t.memo[("shards", "2025-06")] = []
    root = os.path.join(scratch, "rdf")
    with pytest.raises(Exception, match="lists no key shard"):
        P.build_release(t, root, release="2025-05", pv="2025-06")
    assert not os.path.exists(root)


def test_latest_release_rules(spark, sf001):
    files = P.Tables(spark, sf001).release_files
    rows = files.toPandas()
    got = {r.dataset: r.release for r in K.latest_release(files).collect()}
    for ds, rel in got.items():
        data = rows[rows.path.str.startswith(ds + "/" + rel + "/") & (rows.size_bytes > 0)]
        data = data[~data.path.str.split("/").str[-1].str.match(r"[_.]")]
        assert len(data) > 0
    assert got[vocab.VOID_DATASET] == "2025-06"
    assert got[vocab.LINKS_DATASET] == "2025-05"
    pinned = {r.dataset: r.release for r in K.latest_release(files, explicit={vocab.LINKS_DATASET: "2024-11"}).collect()}
    assert pinned[vocab.LINKS_DATASET] == "2024-11"
    with pytest.raises(K.MissingReleaseError):
        K.latest_release(files, explicit={vocab.LINKS_DATASET: "no-such"})


def test_list_release_files_needs_a_whole_match(spark, sf001):
    files = P.Tables(spark, sf001).release_files
    whole = K.list_release_files(files, vocab.INCHIKEY_DATASET, "2025-06", r".*pc_inchikey2compound_00000[12]\.ttl").collect()
    assert len(whole) == 2
    part = K.list_release_files(files, vocab.INCHIKEY_DATASET, "2025-06", r"pc_inchikey2compound").collect()
    assert part == []


def test_provenance_document_carries_graph_counts(spark, sf001, scratch):
    from triplewise.sources.lines import read_text_lines
    from triplewise.sources.ntriples import scan_ntriples

    root = os.path.join(scratch, "rdf")
    rows = {r.graph: r for r in jobs.write_provenance(spark, sf001, root=root).collect()}
    counts = {r.graph: r for r in jobs.graph_counts(spark, sf001).collect()}
    assert {g: (r.triples, r.subjects) for g, r in rows.items()} == {g: (r.triples, r.subjects) for g, r in counts.items()}
    doc = scan_ntriples(read_text_lines(spark, os.path.join(root, "prov", f"{vocab.JOB_NAME}-2025-05.ttl")))
    triples = {(r.s.rsplit("/", 1)[-1], r.o) for r in doc.where(doc.p == vocab.VOID_NS + "triples").collect()}
    assert triples == {(f"{g}.ttl", str(r.triples)) for g, r in rows.items()}
