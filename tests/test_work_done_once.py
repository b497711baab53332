"""Costly steps are done once, and tasks hold a bounded share of the rows."""

import tracemalloc

import pyarrow as pa
import pytest

from triplewise.functions.json_fields import with_json_validity
from triplewise.plans import jobs, topic_jobs
from triplewise.plans import pipeline as P
from triplewise.sources import turtle as TT
from triplewise.sources.ntriples import scan_ntriples

OBO = "http://purl.obolibrary.org/obo/CHEMONTID_"


@pytest.fixture
def classified(spark, monkeypatch):
    """Makes jobs use three classified pairs; counts the rows of them that are worked out."""
    schema = "cid string, inchikey string, direct_parent string, alternative_parents array<string>"
    rows = [("CID1", "A", "CHEMONTID:1", ["CHEMONTID:2", "CHEMONTID:2"]), ("CID1", "B", "CHEMONTID:1", ["CHEMONTID:2"]),
            ("CID2", "C", None, ["CHEMONTID:1"])]
    worked_out = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            worked_out.add(batch.num_rows)
            yield batch

    table = spark.createDataFrame(rows, schema).mapInArrow(counted, schema)
    monkeypatch.setattr(P, "classify_release", lambda *_: (None, None, table))
    return worked_out


def test_class_ids_take_answers_read_once(spark, classified):
    got = jobs.class_id_to_iri_job(spark, "").collect()
    assert sorted(map(tuple, got)) == [("CHEMONTID:1", OBO + "1"), ("CHEMONTID:2", OBO + "2")]
    assert classified.value == 3


def test_class_frequencies_deal_rows_out_before_comparing_them(spark, classified):
    counts = jobs.class_frequencies(spark, "")
    assert sorted(map(tuple, counts.collect())) == [(OBO + "1", 1, 1), (OBO + "2", 0, 1)]
    assert classified.value == 3
    assert "REPARTITION_BY_NUM" in counts._jdf.queryExecution().executedPlan().toString()


def test_topics_scan_the_links_once(spark, sf001, monkeypatch):
    scans = []
    monkeypatch.setattr(P, "scan_ntriples", lambda lines: scans.append(lines) or scan_ntriples(lines))
    topic_jobs.class_topics(spark, sf001)
    assert len(scans) == 1


def test_statements_are_taken_apart_in_compiled_code(spark):
    lines = spark.createDataFrame([(1, "f", "<a:s> <a:p> \"x\x01y\" ."), (2, "f", "no statement"), (3, "f", None)], "line_id long, file_path string, line string")
    triples = scan_ntriples(lines)
    assert [(r.s, r.p, r.o) for r in triples.select("s", "p", "o").collect()] == [("a:s", "a:p", "x\x01y")]
    assert "lambda" not in triples.select("p")._jdf.queryExecution().optimizedPlan().toString()


def test_json_check_leaves_other_columns_alone(spark):
    rows = [((1 << 53) + 1, "{}"), (None, "{"), (3, None)]
    got = with_json_validity(spark.createDataFrame(rows, "id long, body string").coalesce(1), "body", "valid").collect()
    assert sorted(map(tuple, got), key=str) == sorted([(*rows[0], True), (*rows[1], False), (*rows[2], False)], key=str)


def test_a_chunk_of_turtle_takes_little_memory():
    lines = [f"<http://example.org/inchikey/{i:027d}> <http://example.org/p> <http://example.org/compound/CID{i}> ." for i in range(TT.CHUNK_LINES)]
    table = pa.table({"line_no": range(len(lines)), "line": lines})
    entry = pa.table({"quotes": [""], "names": ["{}"], "declaration": [""], "since": pa.array([None], pa.int64())})
    tracemalloc.start()
    read = TT._chunk_reader(TT.Wanted())((pa.scalar("f"), pa.scalar(0)), table, entry)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert read.num_rows == len(lines)
    assert peak < 25e6
