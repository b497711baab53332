import glob
import os

from triplewise.plans import jobs


def test_quarantined_lines_are_kept(spark, odd, scratch):
    target = os.path.join(scratch, "quarantine")
    found = jobs.quarantine_link_lines(spark, odd, target=target)
    assert sorted(spark.read.parquet(target).collect()) == sorted(found.collect()) != []


def test_every_key_is_classified_or_kept_as_a_reject(spark, sf001, scratch):
    target = os.path.join(scratch, "rejects")
    classified = [(r.cid, r.inchikey) for r in jobs.classify_all_keys(spark, sf001, rejects=target).collect()]
    kept = spark.read.parquet(target)
    rejects = [(r.cid, r.inchikey) for r in kept.collect()]
    assert {r.status for r in kept.select("status").distinct().collect()} <= {"failed", "not_found"}
    pairs = {tuple(r) for r in jobs.strip_namespace_pairs(spark, sf001).select("cid", "inchikey").collect()}
    assert len(classified) + len(rejects) == len({*classified, *rejects})
    assert rejects and pairs <= {*classified, *rejects}


def test_a_stopped_build_is_resumed_without_naming_its_folder(spark, sf001):
    first = sorted(jobs.resume_build_after_stop(spark, sf001).collect())
    assert sorted(jobs.resume_build_after_stop(spark, sf001).collect()) == first != []
    root = jobs.checkpoint_root(spark).removeprefix("file:")
    runs = glob.glob(os.path.join(root, "rdf-*/_runs/ClassyFire/2025-05/resumable"))
    assert [sum(name.startswith("attempt-") for name in os.listdir(run)) for run in runs] == [2]
