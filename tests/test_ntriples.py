from collections import Counter

import pandas as pd
import pytest

from tests import brute
from triplewise.sources.lines import LINE_SCHEMA, release_lines
from triplewise.sources.ntriples import quarantine_lines, scan_ntriples


def _lines(spark, rows):
    return spark.createDataFrame(
        [(i, "/rdf/x/part-00000", i, line) for i, line in enumerate(rows, start=1)], LINE_SCHEMA
    )


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_scan_matches_brute_force(spark, which, request):
    folder = request.getfixturevalue(which)
    lines = spark.read.parquet(f"{folder}/link_lines.parquet")
    pdf = lines.toPandas()
    expected, rejected = Counter(), set()
    for r in pdf.itertuples():
        parsed = brute.parse_nt_line(r.line)
        if parsed is None:
            rejected.add(r.line_id)
        elif parsed != "blank":
            expected[(r.line_id,) + parsed] += 1
    got = Counter(
        tuple(x) for x in scan_ntriples(lines).select("line_id", "s", "p", "o", "o_kind", "o_datatype", "o_lang").collect()
    )
    assert got == expected
    assert {r.line_id for r in quarantine_lines(lines).select("line_id").collect()} == rejected


def test_edge_cases(spark):
    rows = [
        '<http://a/s> <http://a/p> "tab\\there \\"q\\" \\\\ \\u00E9 \\U0001F600"@en-GB .',
        "<http://a/s>\t<http://a/p>\t<http://a/o>\t.",
        "<http://a/s> <http://a/p> <http://a/o>.",
        "<http://a/s> <http://a/p> <http://a/o> .\r",
        '_:b1 <http://a/p> "1997"^^<http://www.w3.org/2001/XMLSchema#gYear> .',
        "   ",
        "# a comment",
        "",
        '<http://a/s> <http://a/p> "unterminated .',
        "<http://a/s> <http://a/p> .",
        "<http://a/s> <http://a/p> <http://a/o",
        "<http://a/s> <http://a/p> <http://a/o> . # trailing comment",
    ]
    got = scan_ntriples(_lines(spark, rows)).orderBy("line_id").collect()
    assert [r.line_id for r in got] == [1, 2, 3, 4, 5, 12]
    assert got[0].o == 'tab\there "q" \\ \u00e9 \U0001F600'
    assert got[0].o_lang == "en-GB" and got[0].o_datatype is None
    assert got[4].s == "_:b1" and got[4].o_datatype.endswith("#gYear") and got[4].o_kind == "literal"
    assert got[1].o == "http://a/o" and got[1].o_kind == "iri"
    bad = [r.line_no for r in quarantine_lines(_lines(spark, rows)).orderBy("line_no").collect()]
    assert bad == [9, 10, 11]


def test_repeated_lines_each_give_a_row(spark):
    rows = ["<http://a/s> <http://a/p> <http://a/o> ."] * 3
    assert scan_ntriples(_lines(spark, rows)).count() == 3


def test_impossible_characters_are_quarantined(spark):
    # Made-up lines: a lone surrogate, a code point beyond Unicode, a pair, and a colon in a blank-node label.
    good = [r'<http://x/s> <http://x/p> "\uD83D\uDE00" .', "_:a:b <http://x/p> _:c .", r'<http://x/s> <http://x/p> "\U0001F600" .']
    bad = [r'<http://x/s> <http://x/p> "\uD83D" .', r'<http://x/s> <http://x/p> "\UFFFFFFFF" .']
    lines = spark.createDataFrame([(i, "/elsewhere/f.nt", i, t) for i, t in enumerate(good + bad)], "line_id long, file_path string, line_no long, line string")
    lines = release_lines(lines, "/rdf/links", None)
    assert [r.o for r in scan_ntriples(lines).orderBy("line_id").collect()] == ["\U0001F600", "_:c", "\U0001F600"]
    assert sorted(r.line for r in quarantine_lines(lines).collect()) == sorted(bad)
