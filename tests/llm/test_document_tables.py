"""The text jobs over whole tables, against plain versions of what they promise."""

import os
import re
import zlib

import pyarrow.parquet as pq
import pytest
import xxhash

from triplewise.llm import language_id, quality_rules, simhash, toxicity


@pytest.fixture(scope="module")
def texts(sf001):
    table = pq.read_table(os.path.join(sf001, "documents.parquet"), columns=["doc_id", "text", "lang"])
    return {r["doc_id"]: r for r in table.to_pylist()}


def in_fold(doc_id, folds, fold):
    return zlib.crc32(str(doc_id).encode()) % folds == fold


def test_languages_of_all_documents(spark, sf001, texts):
    rows = language_id.document_languages(spark, sf001).collect()
    assert sorted(r.doc_id for r in rows) == sorted(texts)
    assert all(r.held_out == in_fold(r.doc_id, 5, 0) and 0 <= r.score <= 1 for r in rows)
    assert {r.lang_pred for r in rows} <= {t["lang"] for t in texts.values()} | {"und"}
    told = [r.lang_pred == texts[r.doc_id]["lang"] for r in rows if r.held_out and texts[r.doc_id]["lang"] and r.lang_pred != "und"]
    assert sum(told) >= 0.9 * len(told) > 0


def test_toxicity_of_all_documents(spark, sf001, texts):
    rows = toxicity.document_toxicity(spark, sf001).collect()
    assert sorted(r.doc_id for r in rows) == sorted(texts)
    assert all(r.held_out == in_fold(r.doc_id, 4, 2) and 0 <= r.score <= 1 for r in rows)
    assert all(r.predicted == (r.score >= 0.3) for r in rows)


def test_quality_of_all_documents(spark, sf001, texts):
    rows = quality_rules.document_quality(spark, sf001).collect()
    assert sorted(r.doc_id for r in rows) == sorted(texts)
    for r in rows:
        text = texts[r.doc_id]["text"] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        repeated = {w for w in windows if windows.count(w) > 1} if len(set(windows)) < len(windows) else set()
        inside = {i + k for i, w in enumerate(windows) if w in repeated for k in range(3)}
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(inside))
        assert r.base_failed == (len(words) < 50 or 100 * len(inside) > 50 * len(words))
        assert not (r.base_failed and r.kept)


def test_near_duplicates_of_all_documents(spark, sf001, texts):
    def fingerprint(text):
        words = re.findall(rb"[^\x20\x09-\x0D]+", re.sub(rb"[A-Z]", lambda m: m[0].lower(), (text or "").encode()))
        shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = {i: fingerprint(r["text"]) for i, r in texts.items()}
    group = {}
    for start in sorted(prints):
        todo = [start] if start not in group else []
        while todo:
            one = todo.pop()
            group[one] = start
            todo += [i for i in prints if i not in group and i not in todo and (prints[i] ^ prints[one]).bit_count() <= 3]
    found = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.document_near_duplicates(spark, sf001).collect()}
    assert found == {i: (f"{p:016x}", group[i]) for i, p in prints.items()}
