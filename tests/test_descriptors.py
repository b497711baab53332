from collections import defaultdict
from itertools import combinations

from triplewise.plans.descriptor_jobs import cooccurrence, descriptor_values
from triplewise.sources.lines import LINE_SCHEMA
from triplewise.sources.turtle import scan_turtle

# Made-up descriptor files: measured values stated either way round, without a kind, and twice.
HEAD = [
    "@prefix c: <http://rdf.ncbi.nlm.nih.gov/pubchem/compound/> . @prefix s: <http://semanticscience.org/resource/> .",
]
FIRST = HEAD + [
    'c:CID1 s:SIO_000008 [ a s:A , s:B ; s:SIO_000300 1.50 ] , [ s:SIO_000300 "x"@en ] , [ a s:A ] .',
    '[ a s:A ; s:SIO_000300 "2" ] s:SIO_000011 c:CID2 .',
    "_:n s:SIO_000011 c:CID3 .",
]
SECOND = HEAD + ['_:n s:SIO_000300 "of another file" .', "c:CID1 s:SIO_000008 [ a s:A ; s:SIO_000300 1.50 ] ."]


def test_values_of_nested_descriptors(spark):
    rows = [(i * 10 + n, f"/{i}.ttl", n, line) for i, doc in enumerate((FIRST, SECOND)) for n, line in enumerate(doc, 1)]
    got = descriptor_values(scan_turtle(spark.createDataFrame(rows, LINE_SCHEMA))).collect()
    sio, decimal = "http://semanticscience.org/resource/", "http://www.w3.org/2001/XMLSchema#decimal"
    assert sorted((tuple(r) for r in got), key=str) == sorted([
        ("CID1", sio + "A", "1.50", decimal), ("CID1", sio + "B", "1.50", decimal), ("CID1", None, "x", None),
        ("CID2", sio + "A", "2", None),
    ], key=str)


def test_cooccurrence_counts_each_article_once(spark):
    articles = {"a": "xyz", "b": "xyz", "c": "xy", "d": "z", "e": "w"}
    rows = [(a, c) for a, classes in articles.items() for c in classes * 2]
    got = {(r.class_a, r.class_b): tuple(r)[2:] for r in cooccurrence(spark.createDataFrame(rows, "article string, class_iri string")).collect()}
    having, both = defaultdict(int), defaultdict(int)
    for classes in articles.values():
        for c in classes:
            having[c] += 1
        for pair in combinations(sorted(classes), 2):
            both[pair] += 1
    assert got == {(a, b): (n, having[a], having[b], n * 5 / (having[a] * having[b])) for (a, b), n in both.items()}
