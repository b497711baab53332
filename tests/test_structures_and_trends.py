import random
import re
from collections import Counter, defaultdict

import pytest

from tests import brute
from triplewise import vocab
from triplewise.operators.structures import same_structure_groups
from triplewise.plans import jobs, report_jobs


def plain_groups(pairs):
    """Compounds reached from each other over shared keys, one after the other."""
    keys, compounds = defaultdict(set), defaultdict(set)
    for c, k in pairs:
        keys[c].add(k)
        compounds[k].add(c)
    done, rows = set(), []
    for c in keys:
        if c in done:
            continue
        group, todo = {c}, [c]
        while todo:
            for other in {o for k in keys[todo.pop()] for o in compounds[k]} - group:
                group.add(other)
                todo.append(other)
        done |= group
        rows += [(g, min(group), len(group), len(set().union(*(keys[m] for m in group)))) for g in group]
    return sorted(rows)


def test_structures_equal_groups_followed_one_by_one(spark):
    rng = random.Random(4)
    # Made-up pairs: a long chain in mixed order, a key of many compounds, repeats, lone compounds, a key named like a compound.
    chain = rng.sample(range(1000), 60)
    pairs = [(f"CID{c}", f"K{i + d}") for i, c in enumerate(chain) for d in (0, 1)] + [(f"X{i}", "hot") for i in range(300)]
    pairs += [("A", "A"), ("B", "C"), ("C", "D"), ("X5", "E"), ("F", "E"), ("F", "E")]
    rng.shuffle(pairs)
    got = same_structure_groups(spark.createDataFrame(pairs, "cid string, inchikey string")).collect()
    assert sorted(map(tuple, got)) == plain_groups(pairs)


@pytest.fixture(scope="module")
def links(spark, odd):
    return [tuple(r) for r in jobs.scan_ntriples(spark, odd, "2025-05").select("s", "p", "o", "o_datatype").collect()]


def test_every_discussed_compound_is_classified_or_lost_at_one_step(spark, odd, links):
    articles, keys = defaultdict(set), defaultdict(set)
    for s, p, o, _ in links:
        if p == vocab.CITO_DISCUSSES:
            articles[o].add(s)
    for r in jobs.semi_join_interest(spark, odd).collect():
        keys[r.cid].add(r.inchikey.replace(vocab.INCHIKEY_NS, ""))
    status = {r.inchikey: r.status for r in jobs.lookup_entities(spark, odd).collect()}
    classified = {r.s for r in jobs.build_release(spark, odd).select("s").distinct().collect()}

    def outcome(c):
        ended = {status[k] for k in keys[c]}
        if c in classified:
            return "classified"
        return next((name for name, s in (("no_class", "ok"), ("failed", "failed"), ("not_found", "not_found")) if s in ended), "no_key")

    got = report_jobs.release_coverage(spark, odd).collect()
    assert sorted(map(tuple, got)) == sorted((c, len(a), len(keys[c]), outcome(c)) for c, a in articles.items())


def test_trends_equal_a_plain_count(spark, odd, links):
    discussed, years = defaultdict(set), defaultdict(set)
    for s, p, o, datatype in links:
        if p == vocab.CITO_DISCUSSES:
            discussed[s].add(o)
        elif p == report_jobs.PUBLICATION_YEAR and datatype == vocab.XSD_NS + "gYear":
            if found := re.fullmatch(r"(-?(?:[1-9]\d{3,}|0\d{3}))(Z|[+-](0\d|1[0-3]):[0-5]\d|[+-]14:00)?", o, re.ASCII):
                years[s].add(int(found[1]))
    of_key = {r.inchikey: brute.class_id(r.body, "superclass") for r in jobs.lookup_entities(spark, odd).where("status = 'ok'").collect()}
    classes = defaultdict(set)
    for r in jobs.semi_join_interest(spark, odd).collect():
        if found := of_key.get(r.inchikey.replace(vocab.INCHIKEY_NS, "")):
            classes[r.cid].add(found.replace(vocab.CHEMONT_ID_PREFIX, vocab.CHEMONT_OBO_PREFIX))
    totals = Counter(y for a in discussed for y in years[a])
    counts = Counter((k, y) for a, cs in discussed.items() for k in set().union(*(classes[c] for c in cs)) for y in years[a])
    got = report_jobs.superclass_trends(spark, odd).collect()
    assert sorted(map(tuple, got)) == sorted((k, y, n, totals[y], n / totals[y]) for (k, y), n in counts.items()) and got
