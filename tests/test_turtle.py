import re
from collections import Counter

import pytest

from tests import brute
from triplewise import vocab
from triplewise.functions.key_filter import build_key_filter
from triplewise.sources import turtle as TT
from triplewise.sources.lines import LINE_SCHEMA


def _file(spark, files):
    rows, i = [], 0
    for path, lines in files.items():
        for no, line in enumerate(lines, start=1):
            i += 1
            rows.append((i, path, no, line))
    return spark.createDataFrame(rows, LINE_SCHEMA)


def _bag(df):
    """The triples, with blank nodes under the labels that their file gives them."""
    def as_written(v):
        return re.sub(r"^_:b[0-9a-f]{32}_", "_:", v) if v else v

    rows = df.select("file_path", "s", "p", "o", "o_kind", "o_datatype", "o_lang").collect()
    return Counter(tuple(map(as_written, r)) for r in rows)


@pytest.mark.parametrize("which", ["sf001", "odd"])
@pytest.mark.parametrize("table", ["key_shard_lines", "reference_type_lines", "manifest_lines"])
def test_scan_matches_brute_force(spark, which, table, request):
    folder = request.getfixturevalue(which)
    lines = spark.read.parquet(f"{folder}/{table}.parquet")
    rows = [(r.file_path, r.line_no, r.line) for r in lines.select("file_path", "line_no", "line").collect()]
    expected, bad = brute.scan_turtle(rows)
    triples, errors = TT.scan_turtle_with_errors(lines)
    assert _bag(triples) == Counter(expected)
    assert sorted(r.file_path for r in errors.collect()) == sorted(bad)


# Made-up Turtle documents for the tests.
DOC = [
    "@prefix ik: <http://k/> .",
    "PREFIX c: <http://c/>",
    "# comment",
    "ik:A\t<http://p/x>\tc:1 ,",
    "\t\tc:2 ,",
    "\t\tc:3 .",
    "ik:B <http://p/x> c:4 ;",
    "\t<http://p/y> \"lit \\u00e9\"@fr ;",
    "\ta <http://t/T> .",
    "",
    "@prefix c: <http://c2/> .",
    "ik:C <http://p/x> c:5 , 7 , true .",
    "_:n1 <http://p/x> _:n2 .",
]


def test_lists_prefix_scope_and_redeclaration(spark):
    got = _bag(TT.scan_turtle(_file(spark, {"/f.ttl": DOC})))
    expected = Counter(("/f.ttl",) + t for t in brute.parse_turtle_file(DOC))
    assert got == expected
    objs = {(s, o) for (_, s, p, o, *_rest) in got}
    assert ("http://k/C", "http://c2/5") in objs
    assert ("http://k/A", "http://c/3") in objs
    assert any(p == brute.RDF_TYPE for (_, s, p, *_r) in got)


# A made-up statement spread one term per line.
SPREAD = ["<http://s>", "<http://p>", "<http://o> ;", "<http://p2>", "<http://o2> ,", "<http://o3> .",
          "<http://s2>", "a", "<http://T> ."]


def test_chunk_boundaries_do_not_change_results(spark, monkeypatch):
    lines = _file(spark, {"/f.ttl": DOC, "/g.ttl": DOC[:9], "/h.ttl": SPREAD})
    whole = _bag(TT.scan_turtle(lines))
    expected = Counter(("/h.ttl",) + t for t in brute.parse_turtle_file(SPREAD))
    assert Counter({k: v for k, v in whole.items() if k[0] == "/h.ttl"}) == expected
    bad = _file(spark, {
        "/b1.ttl": ["<http://s> <http://p>", "<http://o> ,", "."],
        "/b2.ttl": ["<http://s>", "<http://p> <http://o> ;", "<http://p2> ."],
        "/b3.ttl": ["<http://s> <http://p> <http://o> ;", "<http://p2> <http://o2>"],
        "/ok.ttl": SPREAD,
    })
    bad_whole = sorted(tuple(r) for r in TT.quarantine_turtle_files(bad).collect())
    assert bad_whole == [("/b1.ttl", 3), ("/b2.ttl", 3), ("/b3.ttl", 2)]
    for size in (1, 2, 3, 5):
        monkeypatch.setattr(TT, "CHUNK_LINES", size)
        assert _bag(TT.scan_turtle(lines)) == whole
        assert sorted(tuple(r) for r in TT.quarantine_turtle_files(bad).collect()) == bad_whole


def test_prefixes_do_not_cross_files(spark):
    files = {"/a.ttl": ["@prefix x: <http://x/> .", "x:s x:p x:o ."], "/b.ttl": ["x:s x:p x:o ."]}
    triples, errors = TT.scan_turtle_with_errors(_file(spark, files))
    assert {r.file_path for r in triples.collect()} == {"/a.ttl"}
    assert [(r.file_path, r.line_no) for r in errors.collect()] == [("/b.ttl", 1)]


@pytest.mark.parametrize(
    "lines,bad_line",
    [
        (["<http://s> <http://p> \"open ."], 1),
        (["<http://s> <http://p> <http://o> ,", "."], 2),
        (["<http://s> <http://p> <http://o> ;", "<http://p2> ."], 2),
        (["<http://s> <http://p> <http://o>"], 1),
        (["<http://s> <http://p> <http://o> .", "<http://s> <http://p> [ <http://q> <http://r> ."], 2),
        (["<http://s> <http://p> ( <http://o>", "."], 2),
        (["<http://s> <http://p> \"\"\"open .", "", "x"], 1),
        (["<http://s> <http://p> \"\\uD83D\" ."], 1),
    ],
)
def test_invalid_files_are_reported(spark, lines, bad_line):
    errors = TT.quarantine_turtle_files(_file(spark, {"/bad.ttl": lines})).collect()
    assert [(r.file_path, r.line_no) for r in errors] == [("/bad.ttl", bad_line)]
    assert TT.scan_turtle(_file(spark, {"/bad.ttl": lines})).count() == 0


def test_file_prefixes_keep_redeclarations(spark):
    got = TT.file_prefixes(_file(spark, {"/f.ttl": DOC})).orderBy("line_no").collect()
    assert [(r.prefix, r.namespace, r.line_no) for r in got] == [
        ("ik", "http://k/", 1), ("c", "http://c/", 2), ("c", "http://c2/", 11)
    ]


def test_regular_dump_matches_general_scan(spark, sf001):
    lines = spark.read.parquet(f"{sf001}/reference_type_lines.parquet")
    fast = Counter(tuple(r) for r in TT.scan_regular_dump(lines).collect())
    general = Counter(tuple(r) for r in TT.scan_turtle(lines).select("file_path", "s", "p", "o").collect())
    assert fast == general


def test_regular_dump_refuses_irregular_files(spark):
    files = {"/ok.ttl": ["@prefix x: <http://x/> .", "x:s a x:T ."], "/lit.ttl": ["<http://s> <http://p> \"v\" ."]}
    with pytest.raises(TT.IrregularDumpError, match="/lit.ttl"):
        TT.scan_regular_dump(_file(spark, files))


# A made-up document with every construct that nests or runs over lines.
NESTED = [
    "@base <http://r/d/> . @prefix : <c#> . PREFIX",
    "  x:",
    "  <../x/> # declared over three lines",
    ":a x:p \"\"\"one \\\"two\\\" [ ( .",
    "  @prefix x: <none> .",
    "\"\"\"@en-GB , '''it's''' ; ;",
    "  a x:T .",
    "[ x:p 1 , -2.50 , 3e3 , true ] .",
    "<s\\u0031> x:list ( :a [ x:q ( ) ] ) ; x:a\\,b x:%20b.c.",
    "BASE <http://other/> <o> x:p <#f> .",
]
X = "http://r/x/"
RDF = "http://www.w3.org/1999/02/22-rdf-syntax-ns#"
XSD = "http://www.w3.org/2001/XMLSchema#"


def _nested_triples(n):
    """The triples of NESTED, with ``n`` naming its new nodes."""
    text = "one \"two\" [ ( .\n  @prefix x: <none> .\n"
    return {
        ("http://r/d/c#a", X + "p", text, "literal", None, "en-GB"),
        ("http://r/d/c#a", X + "p", "it's", "literal", None, None),
        ("http://r/d/c#a", RDF + "type", X + "T", "iri", None, None),
        (n["list"], X + "p", "1", "literal", XSD + "integer", None),
        (n["list"], X + "p", "-2.50", "literal", XSD + "decimal", None),
        (n["list"], X + "p", "3e3", "literal", XSD + "double", None),
        (n["list"], X + "p", "true", "literal", XSD + "boolean", None),
        ("http://r/d/s1", X + "list", n["first"], "bnode", None, None),
        (n["first"], RDF + "first", "http://r/d/c#a", "iri", None, None),
        (n["first"], RDF + "rest", n["second"], "bnode", None, None),
        (n["second"], RDF + "first", n["item"], "bnode", None, None),
        (n["second"], RDF + "rest", RDF + "nil", "iri", None, None),
        (n["item"], X + "q", RDF + "nil", "iri", None, None),
        ("http://r/d/s1", X + "a,b", X + "%20b.c", "iri", None, None),
        ("http://other/o", X + "p", "http://other/#f", "iri", None, None),
    }


@pytest.mark.parametrize("size", [1 << 15, 1, 2, 3])
def test_nested_constructs_in_any_chunks(spark, monkeypatch, size):
    monkeypatch.setattr(TT, "CHUNK_LINES", size)
    triples, errors = TT.scan_turtle_with_errors(_file(spark, {"/n.ttl": NESTED, "/m.ttl": NESTED}))
    assert errors.count() == 0
    nodes = set()
    for path in ("/n.ttl", "/m.ttl"):
        got = [tuple(r)[1:] for r in triples.where(triples.file_path == path).collect()]
        by = {(s, p): o for s, p, o, *_ in got}
        first = by["http://r/d/s1", X + "list"]
        second = by[first, RDF + "rest"]
        n = {"first": first, "second": second, "item": by[second, RDF + "first"],
             "list": next(s for s, p, o, *_ in got if o == "-2.50")}
        assert len(set(n.values())) == 4
        assert len(got) == 15 and set(got) == _nested_triples(n)
        nodes |= set(n.values())
    assert len(nodes) == 8
    prefixes = TT.file_prefixes(_file(spark, {"/n.ttl": NESTED})).orderBy("line_no", "prefix").collect()
    assert [tuple(r)[1:] for r in prefixes] == [("", "c#", 1), ("x", "../x/", 1)]


def test_regular_dump_allows_comments_and_continued_lists(spark):
    doc = ["@prefix x: <http://x/> .", "", "x:s a x:T , # more", "  x:U .  # done", "<http://s> x:p x:o ."]
    lines = _file(spark, {"/r.ttl": doc})
    want = Counter(tuple(r) for r in TT.scan_turtle(lines).select("file_path", "s", "p", "o").collect())
    assert sum(want.values()) == 3
    assert Counter(tuple(r) for r in TT.scan_regular_dump(lines).collect()) == want


# Made-up files that a reader of regular dumps could misread.
@pytest.mark.parametrize("doc", [
    ["@prefix x: <http://x/> .", "x:s x:p x:o ,"],
    ["@prefix x: <http://x/> .", "x:s x:p x:o .", "  x:o2 ."],
    ["@prefix x: <http://x/> .", "x:s x:p x:o ,", "x:s x:p x:o ."],
    ["@prefix x: <http://x/> .", "@prefix x: <http://y/> .", "x:s x:p x:o ."],
    ["x:s x:p x:o .", "@prefix x: <http://x/> ."],
    ["<http://s> <http://p> _:b ."],
    ["<http://s> <http://p> y:o ."],
])
def test_regular_dump_refuses_what_it_could_misread(spark, doc):
    with pytest.raises(TT.IrregularDumpError, match="/r.ttl"):
        TT.scan_regular_dump(_file(spark, {"/r.ttl": doc}))


def test_filters_in_the_reader_keep_what_the_join_keeps(spark, sf001):
    lines = spark.read.parquet(f"{sf001}/key_shard_lines.parquet")
    everything, errors = TT.scan_turtle_with_errors(lines)
    wanted = everything.where("p like '%SIO_000011'").select("o").distinct().where("hash(o) % 3 = 0")
    some = TT.Wanted(frozenset([vocab.SIO_IS_ATTRIBUTE_OF]), build_key_filter(wanted))
    filtered, same_errors = TT.scan_turtle_with_errors(lines, wanted=some)
    exact = everything.where(everything.p == vocab.SIO_IS_ATTRIBUTE_OF).join(wanted, "o", "left_semi")
    assert _bag(filtered.join(wanted, "o", "left_semi")) == _bag(exact)
    assert exact.count() <= filtered.count() < exact.count() * 1.1
    assert sorted(errors.collect()) == sorted(same_errors.collect())


@pytest.mark.parametrize("size", [3, 10, 1000])
def test_one_long_list_is_read_by_many_tasks(spark, monkeypatch, size):
    monkeypatch.setattr(TT, "CHUNK_LINES", size)
    # A made-up file with lists of 100 objects: plain, after a nested node, and within one.
    items = [",".join([f" k:o{i}", f' "a.b;[{i}"@en', "_:n"]) + " ," for i in range(100)]
    lines = ["@prefix k: <http://k/> .", "k:s k:p", *items, " k:last .", "k:s k:q [ k:r 1 ] ; k:p", *items, " 2 .", "k:s k:q [ k:p", *items, " 3 ] ."]
    read = _bag(TT.scan_turtle(_file(spark, {"/long.ttl": lines})))
    listed = Counter((o, kind) for (_, _, p, o, kind, _, _), n in read.items() if p == "http://k/p" for _ in range(n))
    assert sum(listed.values()) == 903 and listed["_:n", "bnode"] == 300 and listed["a.b;[7", "literal"] == 3
    assert {s[:8] for (_, s, p, *_), _ in read.items() if p == "http://k/p"} == {"http://k", "_:b" + TT._node_scope("/long.ttl")[3:8]}
    broken = [*lines[:50], " k:o k:o ,", *lines[50:]]
    errors = TT.quarantine_turtle_files(_file(spark, {"/long.ttl": broken})).collect()
    assert [tuple(e) for e in errors] == [("/long.ttl", 51)]
    only = TT.scan_turtle(_file(spark, {"/long.ttl": lines}), predicates=["http://k/q"])
    assert only.count() == 2


def test_a_task_sees_little_of_a_long_list():
    lines = ["k:s k:p"] + [f" k:o{i} ," for i in range(5000)]
    text = "\n".join(lines)
    rows, objects = TT._part_rows("/f", text, TT.tokenize(text)[0], 0, len(text), {"k": "http://k/"}, "0-b", list(range(1, 5002)))
    assert len(objects) == 4999 and sum(len(r["text"]) for r in rows) < 100
