import os
from collections import Counter

from hypothesis import Phase, given, settings
from hypothesis import strategies as st

from triplewise.sinks import writers as W
from triplewise.sources import turtle as TT
from triplewise.sources.lines import read_text_lines
from triplewise.sources.ntriples import scan_ntriples

TRIPLE = "s string, p string, o string, o_kind string, o_datatype string, o_lang string"

_text = st.text(alphabet=st.characters(blacklist_categories=("Cs",)), max_size=30)
_literal = st.tuples(
    _text,
    st.sampled_from([None, "http://www.w3.org/2001/XMLSchema#string", "http://x/dt"]),
    st.sampled_from([None, "en", "en-GB", "fr"]),
).map(lambda t: (t[0], "literal", None if t[2] else t[1], t[2]))
_iri = st.from_regex(r"http://x/[a-z0-9]{1,6}", fullmatch=True).map(lambda v: (v, "iri", None, None))
_bnode = st.from_regex(r"_:b[0-9]{1,4}", fullmatch=True).map(lambda v: (v, "bnode", None, None))


@settings(max_examples=5, deadline=None, phases=[Phase.explicit, Phase.generate])
@given(st.lists(st.tuples(st.one_of(_iri, _bnode), _iri, st.one_of(_iri, _bnode, _literal)), min_size=1, max_size=20))
def test_ntriples_round_trip(spark, tmp_path_factory, rows):
    target = str(tmp_path_factory.mktemp("nt"))
    data = [(s[0], p[0]) + o for s, p, o in rows]
    df = spark.createDataFrame(data, TRIPLE)
    W.write_ntriples(df, target)
    W.write_ntriples(df, target)
    back = scan_ntriples(read_text_lines(spark, target)).select("s", "p", "o", "o_kind", "o_datatype", "o_lang")
    assert Counter(tuple(r) for r in back.collect()) == Counter(data)


def test_ntriples_round_trip_of_line_separators(spark, tmp_path):
    data = [("http://x/s", "http://x/p", "a\u2028b\x85c\x0bd\re\nf\"g\\h", "literal", None, None)]
    df = spark.createDataFrame(data, TRIPLE)
    W.write_ntriples(df, str(tmp_path / "nt"))
    back = scan_ntriples(read_text_lines(spark, str(tmp_path / "nt"))).select("s", "p", "o", "o_kind", "o_datatype", "o_lang")
    assert [tuple(r) for r in back.collect()] == data


def _plan(rows):
    return rows._jdf.queryExecution().executedPlan().toString()


def test_lines_are_numbered_where_they_are_read(spark, tmp_path):
    for name, count in (("a b+c.txt", 3000), ("d.txt", 1), ("e.txt", 700)):
        (tmp_path / name).write_text("".join(f"{name} {i}\n" for i in range(1, count + 1)))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "5000")
    try:
        lines = read_text_lines(spark, str(tmp_path))
        found = [(r["file_path"], r["line_no"], r["line"]) for r in lines.collect()]
        one = lines.where(lines.file_path.endswith("/e.txt")).select("line_no", "line").collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert len(found) == 3701 and all(line == f"{os.path.basename(path)} {n}" for path, n, line in found)
    assert sorted(tuple(r) for r in one) == [(i, f"e.txt {i}") for i in range(1, 701)]
    plan = _plan(lines.select("*"))
    assert "FileScan text [value" not in plan[plan.index("Window"):]  # only counts are ordered, not the lines


def test_long_or_varied_rows_are_dealt_out_before_they_are_compared(spark, tmp_path):
    from triplewise.operators.graph import distinct_rows
    from triplewise.operators.lookup import RecordedService
    from triplewise.operators.refresh import latest_kept

    recorded = spark.range(5).selectExpr("id as exchange_id", "id as answer_id", "'k' as inchikey", "id % 2 as attempt", "id as requested_at",
                                         "id as answered_at", "200 as http_status", "'ok' as status", "1 as attempts", "string(id) as body")
    for rows, want in ((RecordedService(recorded).answers(), {("k", 0, 200, "4"), ("k", 1, 200, "3")}),
                       (latest_kept(recorded), {("k", "ok", 1, "4", 4)}),
                       (distinct_rows(recorded.select("inchikey", "attempt")), {("k", 0), ("k", 1)})):
        assert sorted(tuple(r) for r in rows.collect()) == sorted(want)
        plan = _plan(rows.select("*"))
        before = plan[plan.rindex("Exchange"):]
        assert "Aggregate" not in before and "Sort" not in before


def test_write_text_keeps_values(spark, tmp_path):
    values = ["plain", "ends with cr\r", "  spaced  ", "é 性"]
    df = spark.createDataFrame([(v,) for v in values], "line string")
    W.write_text(df, str(tmp_path / "t"))
    back = spark.read.option("lineSep", "\n").text(str(tmp_path / "t")).collect()
    assert Counter(r.value for r in back) == Counter(values)


def test_turtle_round_trip_per_graph(spark, tmp_path):
    rows = [("g1", "http://x/s1", "http://x/p", f"http://x/o{i}") for i in range(5)]
    rows += [("g1", "http://x/s1", "http://x/p", "http://x/o1"), ("g2", "http://x/s2", "http://x/q", "http://x/o")]
    df = spark.createDataFrame(rows, "graph string, s string, p string, o string")
    target = str(tmp_path / "ttl")
    W.write_turtle(df, target, graph_col="graph")
    lines = read_text_lines(spark, target)
    assert TT.quarantine_turtle_files(lines).count() == 0
    back = TT.scan_turtle(lines).selectExpr("regexp_extract(file_path, '/graph=([^/]+)/', 1) as graph", "s", "p", "o")
    assert Counter(tuple(r) for r in back.collect()) == Counter(rows)
    assert {"graph=g1", "graph=g2"} <= set(os.listdir(target))


def test_a_statement_holds_any_number_of_objects(spark, tmp_path):
    rows = [("http://x/s", "http://x/p", f"http://x/o{i}") for i in range(5000)] + [("http://x/s2", "http://x/p", "http://x/o1")] * 2
    W.write_turtle(spark.createDataFrame(rows, "s string, p string, o string"), str(tmp_path / "ttl"))
    lines = read_text_lines(spark, str(tmp_path / "ttl"))
    assert lines.where("line like '% .'").count() == 2
    back = TT.scan_turtle(lines).select("s", "p", "o")
    assert Counter(tuple(r) for r in back.collect()) == Counter(rows)


def test_published_folder_replaces_the_old_one_whole(spark, tmp_path):
    from triplewise.session import publish_folder

    for name in ("first", "second"):
        (tmp_path / name).mkdir()
        (tmp_path / name / f"{name}.txt").write_text(name)
        publish_folder(spark, str(tmp_path / name), str(tmp_path / "out" / "release"), str(tmp_path / "replaced"))
    assert [f.name for f in (tmp_path / "out" / "release").iterdir()] == ["second.txt"]
    assert [f.name for f in (tmp_path / "replaced").iterdir()] == ["first.txt"]


def test_a_very_long_statement_is_written_by_several_tasks(spark, tmp_path):
    rows = [("s", "p", f"http://x/o{i}") for i in range(4000)] + [("s", "p", "http://x/o1")] * 2 + [("s2", "p", "http://x/o1")]
    lines = W.turtle_lines(spark.createDataFrame(rows, "s string, p string, o string").repartition(3), most_objects=500)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # such small tasks would be joined
    lines.write.text(str(tmp_path / "ttl"))
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    written = [f.read_text() for f in (tmp_path / "ttl").glob("part-*")]
    sizes = [text.count("<http://x/o") for text in written]
    assert sum(sizes) == 4003 and max(sizes) < 3000 and sum(text.count("<s> <p>") for text in written) == 9
    for i, text in enumerate(t for t in written if t):  # each file can be read alone
        (tmp_path / f"alone-{i}.ttl").write_text(text)
        assert TT.scan_turtle(read_text_lines(spark, str(tmp_path / f"alone-{i}.ttl"))).count() == text.count("<http://x/o")
