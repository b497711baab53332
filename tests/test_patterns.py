import random
from itertools import product

import pytest

from triplewise import vocab
from triplewise.operators.patterns import Literal, is_variable, match_patterns
from triplewise.plans import jobs

COLUMNS = "file_path string, s string, p string, o string, o_kind string, o_datatype string, o_lang string"


def plain_match(triples, patterns, returned):
    """Every choice of one triple for each pattern that binds its variables alike."""
    def bind(known, pattern, triple):
        known = dict(known)
        for term, value in zip(pattern, triple):
            want = (term.text, "literal", term.datatype, term.lang, "") if isinstance(term, Literal) else (term, "iri", "", "", "")
            if (known.setdefault(term, value) if is_variable(term) else want) != value:
                return None
        return known

    file = lambda f, v: f if v.startswith("_:") else ""
    whole = {((s, "bnode" if s.startswith("_:") else "iri", "", "", file(f, s)), (p, "iri", "", "", ""),
              (o, k, d or "", g or "", f if k == "bnode" else "")) for f, s, p, o, k, d, g in triples}
    found = [{}]
    for pattern in patterns:
        found = [b for known, t in product(found, whole) if (b := bind(known, pattern, t)) is not None]
    return {tuple(b[v][0] for v in returned) for b in found}


QUERIES = [
    ([("?x", "a", "?y"), ("?y", "b", "?z")], ["?x", "?z"]),
    ([("?x", "a", "?y"), ("?x", "b", "?z"), ("?x", "c", "n1")], ["?x", "?y", "?z"]),
    ([("?x", "a", "?y"), ("?x", "b", "?w")], ["?y"]),
    ([("?x", "a", "?x")], ["?x"]),
    ([("?x", "?p", Literal("1", lang="en")), ("?x", "?p", "?o")], ["?p", "?o"]),
    ([("?x", "a", "n1"), ("?y", "b", "n2")], ["?x", "?y"]),
    ([("?x", "a", "?y"), ("n1", "b", "n2")], ["?x"]),
    ([("?x", "a", "?y"), ("?y", "a", "?z"), ("?z", "a", "?x")], ["?x", "?y", "?z"]),
]


@pytest.fixture(scope="module")
def graph(spark):
    # A made-up graph of few nodes, with literals that differ in language only, blank nodes of two files and repeats.
    rng = random.Random(3)
    objects = [*((f"n{i}", "iri", None, None) for i in range(6)), ("_:b", "bnode", None, None), ("1", "literal", None, "en"),
               ("1", "literal", None, None), ("n1", "literal", None, None)]
    rows = [(rng.choice("fg"), rng.choice(["n0", "n1", "n2", "n3", "_:b"]), rng.choice("abc"), *rng.choice(objects)) for _ in range(80)]
    return rows, spark.createDataFrame(rows, COLUMNS)


@pytest.mark.parametrize(("patterns", "returned"), QUERIES)
def test_patterns_match_as_tried_one_by_one(graph, patterns, returned):
    rows, table = graph
    want = plain_match(rows, patterns, returned)
    for order in (patterns, patterns[::-1]):
        got = [tuple(r) for r in match_patterns(table, order, returned).collect()]
        assert len(got) == len(want) and set(got) == want


def test_variables_must_occur(graph):
    with pytest.raises(ValueError, match=r"\?z"):
        match_patterns(graph[1], [("?x", "a", "?y")], ["?z"])


def test_query_over_all_sources(spark, odd):
    got = jobs.query_triple_patterns(spark, odd).collect()
    links = jobs.scan_ntriples(spark, odd, "2025-05").where(f"p = '{vocab.CITO_DISCUSSES}'").select("s", "o").distinct().collect()
    keys, types = {}, {}
    for r in jobs.filter_predicate(spark, odd).collect():
        keys.setdefault(r.o, set()).add(r.s)
    for r in jobs.article_types(spark, odd).collect():
        types.setdefault(vocab.REFERENCE_NS + r.pmid, set()).add(vocab.FABIO_NS + r.type)
    for r in jobs.scan_ntriples(spark, odd, "2025-05").where(f"p = '{vocab.RDF_TYPE}'").collect():  # links state some types too
        types.setdefault(r.s, set()).add(r.o)
    want = {(a, c, k, t) for a, c in links for k in keys.get(c, ()) for t in types.get(a, ())}
    assert len(got) == len(want) > 0 and {tuple(r) for r in got} == want
