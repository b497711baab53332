from collections import Counter

from triplewise.plans import jobs
from triplewise.sources import catalog as K
from triplewise.streaming import jobs as S


def test_stream_pairs_equal_batch_pairs_and_restart_adds_nothing(spark, sf001, tmp_path):
    work = str(tmp_path / "w")
    first = Counter(tuple(r) for r in S.stream_extract_pairs(spark, sf001, work_dir=work).collect())
    assert first == Counter(tuple(r) for r in jobs.distinct_pairs(spark, sf001).collect())
    again = Counter(tuple(r) for r in S.stream_extract_pairs(spark, sf001, work_dir=work).collect())
    assert again == first


def test_stream_classification_equals_batch(spark, sf001, tmp_path):
    got = {(r.cid, r.inchikey): (r.direct_parent, r.alternative_parents)
           for r in S.stream_classify_pairs(spark, sf001, work_dir=str(tmp_path / "c")).collect()}
    want = {(r.cid, r.inchikey): (r.direct_parent, r.alternative_parents)
            for r in jobs.classify_pairs(spark, sf001).collect()}
    assert got == want


def test_release_watch_equals_latest_release(spark, sf001, tmp_path):
    got = {tuple(r) for r in S.stream_new_releases(spark, sf001, work_dir=str(tmp_path / "r")).collect()}
    want = {tuple(r) for r in K.latest_release(spark.read.parquet(f"{sf001}/release_files.parquet")).collect()}
    assert got == want


def test_pairs_stream_over_arriving_files_with_restart(spark, sf001, tmp_path):
    from pyspark.sql import functions as F

    from triplewise.plans import pipeline as P
    from triplewise.streaming import pairs as SP

    lines = spark.read.parquet(f"{sf001}/link_lines.parquet")
    incoming = tmp_path / "incoming"
    parts = [lines.where(F.pmod(F.col("line_id"), F.lit(3)) == i) for i in range(3)]
    key_pairs = P.shard_pairs(P.Tables(spark, sf001), "2025-06").select("cid", "inchikey")
    sink, ckpt = str(tmp_path / "sink"), str(tmp_path / "ckpt")

    def drain():
        stream = SP.link_line_stream(spark, str(incoming), max_files_per_trigger=1)
        SP.run_pair_stream(SP.new_pairs(stream, key_pairs, "2025-05"), sink, ckpt)

    for i in (2, 0):
        parts[i].coalesce(1).write.mode("append").parquet(str(incoming))
    drain()
    parts[1].coalesce(1).write.mode("append").parquet(str(incoming))
    drain()
    emitted = [tuple(r) for r in spark.read.parquet(sink).select("cid", "inchikey").collect()]
    assert len(emitted) == len(set(emitted))
    assert set(emitted) == {tuple(r) for r in jobs.distinct_pairs(spark, sf001).collect()}


def test_streams_read_tables_stored_as_part_files(spark, sf001, tmp_path):
    from triplewise.sources.lines import LINE_SCHEMA
    from triplewise.streaming import pairs as SP

    lines = spark.read.parquet(f"{sf001}/link_lines.parquet").limit(300)
    lines.repartition(3).write.parquet(str(tmp_path / "link_lines.parquet"))
    stream = SP.link_line_stream(spark, f"{tmp_path}/link_lines*.parquet")
    query = stream.writeStream.format("memory").queryName("part_files").trigger(availableNow=True).start()
    query.awaitTermination()
    assert spark.table("part_files").count() == 300 and stream.schema == LINE_SCHEMA


def test_settled_keys_are_read_by_bucket_and_merged(spark, tmp_path, monkeypatch):
    from triplewise.streaming import settled as kept
    from triplewise.streaming.settled import SettledKeys

    monkeypatch.setattr(kept, "MERGE_AFTER", 4)
    folder, schema = str(tmp_path / "outcomes"), "inchikey string, status string, attempts int, body string"
    row = lambda i: (f"K{i}", "ok", 1, f"{i}")  # made-up outcomes
    for batch in range(7):
        SettledKeys(spark, folder, batch).add(spark.createDataFrame([row(batch), row(batch + 1000)], schema))
    settled = SettledKeys(spark, folder, 7)
    assert len(settled.paths) == 4  # the merged one and three later ones
    everything = settled.of(spark.createDataFrame([(f"K{i}",) for i in range(2000)], "inchikey string"))
    assert sorted(map(tuple, everything.collect())) == sorted(row(i + d) for i in range(7) for d in (0, 1000))
    one = settled.of(spark.createDataFrame([("K6",)], "inchikey string"))
    assert one.where("inchikey = 'K6'").count() == 1 and one.count() < everything.count() / 4
