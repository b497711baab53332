"""Results written out in full, for operators whose other tests only compare the library with itself."""

from pyspark.sql import functions as F

from triplewise.functions.terms import class_id_to_iri, dump_url_to_name, mint_compound_iri
from triplewise.operators import graph as G
from triplewise.sources import manifest as M
from triplewise.sources.lines import LINE_SCHEMA

# A made-up manifest with odd dump addresses.
MANIFEST = """@prefix : <http://rdf.ncbi.nlm.nih.gov/pubchem/void.ttl#> .
@prefix void: <http://rdfs.org/ns/void#> .
:inchikey void:dataDump <ftp://x/pc_inchikey2compound_1.ttl.gz> , <ftp://x/pc_inchikey2compound_2.gz.ttl.gz/> ,
  <ftp://x/pc_inchikey_type_1.ttl.gz> , <ftp://x/pc_inchikey2compound_1.ttl.gz> ; void:triples 7 .
:reference void:dataDump <ftp://x/pc_reference_type_1.ttl.gz> , <ftp://x/pc_reference_date_1.ttl.gz> .
:inchikey void:dataDump "ftp://x/pc_inchikey2compound_3.ttl.gz" .
""".splitlines()


def manifest(spark):
    path = "/rdf/pubchem/void/v1/void.ttl"
    lines = spark.createDataFrame([(i, path, i, line) for i, line in enumerate(MANIFEST, 1)], LINE_SCHEMA)
    return M.scan_manifest(lines, "v1")


def test_shards_of_a_manifest(spark):
    triples = manifest(spark)
    assert sorted(map(tuple, M.manifest_key_shards(triples, "v1").collect())) == [
        ("ftp://x/pc_inchikey2compound_1.ttl.gz", "/rdf/pubchem/inchikey/v1/pc_inchikey2compound_1.ttl"),
        ("ftp://x/pc_inchikey2compound_2.gz.ttl.gz/", "/rdf/pubchem/inchikey/v1/pc_inchikey2compound_2.ttl"),
    ]
    assert [tuple(r) for r in M.manifest_reference_shards(triples, "v1").collect()] == [
        ("ftp://x/pc_reference_type_1.ttl.gz", "/rdf/pubchem/reference/v1/pc_reference_type_1.ttl")]


def test_objects_of_one_pattern(spark):
    found = M.match_pattern(manifest(spark), "http://rdf.ncbi.nlm.nih.gov/pubchem/void.ttl#inchikey", "http://rdfs.org/ns/void#triples")
    assert [tuple(r) for r in found.collect()] == [("7", "literal")]


def test_names_and_iris(spark):
    rows = spark.createDataFrame([("https://h/a/b.ttl.gz", "CID2244", "CHEMONTID:0000129"), ("b.gz.x//", "cid7", "other:1")], "u string, c string, k string")
    assert [tuple(r) for r in rows.select(dump_url_to_name(F.col("u")), mint_compound_iri(F.col("c")), class_id_to_iri(F.col("k"))).collect()] == [
        ("b.ttl", "http://rdf.ncbi.nlm.nih.gov/pubchem/compound/CID2244", "http://purl.obolibrary.org/obo/CHEMONTID_0000129"),
        ("b.x", "http://rdf.ncbi.nlm.nih.gov/pubchem/compound/cid7", "other:1"),
    ]


def test_type_triples(spark):
    subject, kind = "http://rdf.ncbi.nlm.nih.gov/pubchem/compound/CID1", "http://www.w3.org/1999/02/22-rdf-syntax-ns#type"
    a, b = "http://purl.obolibrary.org/obo/CHEMONTID_1", "http://purl.obolibrary.org/obo/CHEMONTID_2"
    direct = G.type_triples(spark.createDataFrame([("CID1", "CHEMONTID:1")], "cid string, class_id string"))
    assert [tuple(r) for r in direct.collect()] == [(subject, kind, a)]
    lists = spark.createDataFrame([("CID1", ["CHEMONTID:2", "CHEMONTID:1", "CHEMONTID:2"]), ("CID2", [])], "cid string, class_ids array<string>")
    assert sorted(map(tuple, G.explode_type_triples(lists).collect())) == [(subject, kind, a), (subject, kind, b), (subject, kind, b)]


def test_union_of_shards(spark):
    shards = [spark.createDataFrame(rows, "inchikey string, cid string") for rows in ([("k", "c"), ("k", "c")], [("k", "c"), ("l", "d")])]
    assert sorted(map(tuple, G.union_shards(spark, shards).collect())) == [("c", "k")] * 3 + [("d", "l")]
    nothing = G.union_shards(spark, [])
    assert nothing.columns == ["cid", "inchikey"] and nothing.count() == 0
