from collections import Counter, defaultdict

import pytest

from tests import brute
from triplewise import vocab
from triplewise.plans import jobs
from triplewise.plans import pipeline as P

LINKS = "/rdf/forum/DiseaseChem/PMID_CID/"


def _links(spark, folder, release=None):
    rows = P.Tables(spark, folder).link_lines.collect()
    out = []
    for r in rows:
        if not r.file_path.startswith(LINKS + (release + "/" if release else "")):
            continue
        parsed = brute.parse_nt_line(r.line)
        if parsed not in (None, "blank"):
            out.append((r.file_path,) + parsed)
    return out


def _shard_pairs(spark, folder):
    t = P.Tables(spark, folder)
    listed = set(P.listed_shards(t, "2025-06"))
    rows = [(r.file_path, r.line_no, r.line) for r in t.key_shard_lines.collect() if r.file_path in listed]
    triples, _ = brute.scan_turtle(rows)
    return [(f, o, s) for (f, s, p, o, *_r) in triples if p == brute.SIO_000011]


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_link_reports(spark, which, request):
    folder = request.getfixturevalue(which)
    new = _links(spark, folder, "2025-05")
    old_objects = {t[3] for t in _links(spark, folder, "2024-11")}
    articles = defaultdict(set)
    for t in new:
        articles[t[3]].add(t[1])
    want = {o: len(s) for o, s in articles.items() if o not in old_objects}
    got = {r.cid: r.articles for r in jobs.new_compounds_since_release(spark, folder).collect()}
    assert got == want
    paired = {cid for _, cid, _ in _shard_pairs(spark, folder)}
    want = {o: len(s) for o, s in articles.items() if o not in paired}
    got = {r.cid: r.articles for r in jobs.discussed_compounds_without_key(spark, folder).collect()}
    assert got == want
    every = _links(spark, folder)
    per_release = defaultdict(set)
    count = Counter()
    for t in every:
        rel = t[0][len(LINKS):].split("/")[0]
        per_release[rel].add(t[3])
        count[rel] += 1
    for r in jobs.approx_distinct_compounds(spark, folder).collect():
        assert r.triples == count[r.release]
        assert abs(r.compounds - len(per_release[r.release])) <= 0.05 * len(per_release[r.release])


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_pair_reports(spark, which, request):
    folder = request.getfixturevalue(which)
    pairs = {(r.cid, r.inchikey) for r in jobs.distinct_pairs(spark, folder).collect()}
    by_key, by_cid = defaultdict(set), defaultdict(set)
    for cid, key in pairs:
        by_key[key].add(cid)
        by_cid[cid].add(key)
    got = {r.inchikey: (r.compounds, list(r.cids)) for r in jobs.pairs_sharing_key(spark, folder).collect()}
    assert got == {k: (len(v), sorted(v)) for k, v in by_key.items() if len(v) > 1}
    got = {r.cid: (r.keys, list(r.inchikeys)) for r in jobs.compounds_with_several_keys(spark, folder).collect()}
    assert got == {c: (len(v), sorted(v)) for c, v in by_cid.items() if len(v) > 1}
    got = {r.inchikey: r.compounds for r in jobs.keys_to_lookup(spark, folder).collect()}
    assert got == {k: len(v) for k, v in by_key.items()}


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_shard_reports(spark, which, request):
    folder = request.getfixturevalue(which)
    shard = _shard_pairs(spark, folder)
    files, occ = defaultdict(set), Counter()
    for f, cid, key in shard:
        k = (cid.replace(brute.COMPOUND_NS, ""), key.replace(brute.INCHIKEY_NS, ""))
        files[k].add(f)
        occ[k] += 1
    got = {(r.cid, r.inchikey): (r.shards, r.occurrences) for r in jobs.duplicate_pairs_across_shards(spark, folder).collect()}
    assert got == {k: (len(v), occ[k]) for k, v in files.items() if len(v) > 1}
    stats = {r.file_path: r for r in jobs.shard_statistics(spark, folder).collect()}
    for f in {f for f, _, _ in shard}:
        rows = [x for x in shard if x[0] == f]
        assert stats[f].pair_triples == len(rows)
        assert stats[f].keys == len({x[2] for x in rows})
        assert stats[f].compounds == len({x[1] for x in rows})


def test_graph_reports(spark, sf001):
    classified = jobs.classify_pairs(spark, sf001).collect()
    direct = [(brute.COMPOUND_NS + r.cid, r.direct_parent.replace("CHEMONTID:", vocab.CHEMONT_OBO_PREFIX))
              for r in classified if r.direct_parent is not None]
    alt = [(brute.COMPOUND_NS + r.cid, a.replace("CHEMONTID:", vocab.CHEMONT_OBO_PREFIX))
           for r in classified if r.alternative_parents is not None for a in r.alternative_parents]
    counts = {r.graph: (r.triples, r.subjects, r.classes) for r in jobs.graph_counts(spark, sf001).collect()}
    assert counts["direct_parent"] == (len(direct), len({s for s, _ in direct}), len({o for _, o in direct}))
    assert counts["alternative_parents"] == (len(alt), len({s for s, _ in alt}), len({o for _, o in alt}))
    freq = {r.class_iri: (r.direct_compounds, r.alternative_compounds) for r in jobs.class_frequencies(spark, sf001).collect()}
    classes = {o for _, o in direct} | {o for _, o in alt}
    assert set(freq) == classes
    for c in classes:
        assert freq[c] == (len({s for s, o in direct if o == c}), len({s for s, o in alt if o == c}))
