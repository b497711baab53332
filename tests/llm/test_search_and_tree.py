"""Ranked search, the tree of conversations and personal data, each against a plain version over small rows."""

import hashlib
import math
import re
from collections import Counter, defaultdict

import pytest

from triplewise.llm import personal_data, ranked_search, turn_tree
from triplewise.session import kept_table, scratch_path

WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def plain_ranking(documents, queries, k=10):
    """Every document scored for every query."""
    lower = str.maketrans({c: c + 32 for c in range(65, 91)})
    terms = [(i, Counter(WORD.findall((t or "").translate(lower)))) for i, t in documents]
    terms = [(i, c) for i, c in terms if c]
    n, words = len(terms), sum(sum(c.values()) for _, c in terms)
    held = Counter(w for _, c in terms for w in c)
    found = []
    for query, text in queries:
        scores = []
        for i, c in terms:
            length = 25 + 75 * sum(c.values()) * n // words
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * held[w] + 1))) * (10**9 * c[w] // (1000 * c[w] + 8 * length))
                        for w in WORD.findall((text or "").translate(lower)) if c[w])
            if score > 0:
                scores.append((-score, i is not None, i))
        found += [(query, rank, i, -score) for rank, (score, _, i) in enumerate(sorted(scores)[:k], 1)]
    return sorted(found, key=str)


@pytest.mark.parametrize("most_documents", [1 << 16, 150, 7])
def test_search_equals_plain_ranking(spark, most_documents):
    # Invented texts: common and rare words, repeats, ties, nulls, one long text, and more than one part of the index.
    texts = [" ".join(f"W{j * j % (i % 13 + 2)}" for j in range(i % 29)) + " rare" * (i % 31 == 0) for i in range(900)]
    documents = [*enumerate(texts), (None, "W1 rare"), (1500, None), (1501, "É! é w1"), (1502, "w1 " * 3000), (3, "w1 w2"), (3, "w1 w2")]
    queries = [(0, "w1 W2 rare"), (1, "w0 w0 w3"), (2, None), (3, "nowhere"), (4, "é É"), (5, "w1")]
    table = spark.createDataFrame([(i, t, "x") for i, t in documents], "doc_id long, text string, score string").repartition(3)
    index = kept_table(ranked_search.build_index(table, most_documents), scratch_path(spark, "index"))
    asked = spark.createDataFrame([(q, None if t is None else bytearray(t.encode())) for q, t in queries], "query long, text binary")
    got = sorted(map(tuple, ranked_search.search(index, asked).collect()), key=str)
    assert got == plain_ranking(documents, queries)


def test_search_of_nothing(spark):
    none = ranked_search.build_index(spark.createDataFrame([], "doc_id long, text string"))
    assert ranked_search.search(none, spark.createDataFrame([(1, bytearray(b"a"))], "query long, text binary")).count() == 0
    assert ranked_search.search(none, spark.createDataFrame([], "query long, text binary")).count() == 0


def plain_tree(conversations):
    """Every beginning of every conversation, from {conv_id: [(role, text)]}."""
    members = defaultdict(list)
    for c, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(c)
    rows = []
    for start, ids in members.items():
        below = [s for s in members if s[: len(start)] == start]
        children = {s for s in below if len(s) == len(start) + 1}
        leaves = sum(not any(len(o) == len(s) + 1 and o[: len(s)] == s for o in below) for s in below)
        saved = sum((len(members[s]) - 1) * len(s[-1][1].split()) for s in below if s)
        ends = ",".join(str(c) for c in sorted(ids) if len(conversations[c]) == len(start))
        parent = min(members[start[:-1]]) if start else None
        rows.append((min(ids), len(start), parent, len(ids), len(children), leaves, saved, hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=str)


@pytest.mark.parametrize("most", [1, 5, 4096])
def test_tree_equals_all_beginnings(spark, most):
    # Invented chats: copies, shared beginnings, a chain in which each goes on one turn further, one without turns.
    chats = {c: [("ab"[d % 2], f"t{c % (d + 2)} x") for d in range(c % 7)] for c in range(60)}
    chats |= {100 + n: [("a", "same words here")] * n for n in range(12)} | {-5: [("a", ""), ("", "b")]}
    rows = [(c, d, r or None, t or None, 1) for c, turns in chats.items() for d, (r, t) in enumerate(turns)]
    turns = spark.createDataFrame([*rows, (None, 0, "a", "no conversation", 1)], "conv_id long, turn long, role string, text string, n int")
    ids = spark.createDataFrame([(c,) for c in chats], "conv_id long")
    got = sorted(map(tuple, turn_tree.conversation_tree(turns.repartition(5), ids, most).collect()), key=str)
    assert got == plain_tree(chats)


def test_tree_orders_turns_and_keeps_repeats(spark):
    # An invented chat with a null turn, a tie and a repeated row.
    rows = [(1, 2, "b", "z"), (1, 2, "a", "y"), (1, None, "a", "x"), (1, 2, "b", "z")]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    copy = spark.createDataFrame([(2, i, r, t) for i, (r, t) in enumerate([("a", "x"), ("a", "y"), ("b", "z"), ("b", "z")])], table.schema)
    nodes = turn_tree.conversation_tree(table.union(copy)).collect()
    assert len(nodes) == 5 and {r.n_convs for r in nodes} == {2}
    assert turn_tree.conversation_tree(table.limit(0)).count() == 0


# Made-up addresses and numbers; the card numbers only pass the checksum.
PLAIN = {
    "Mail a.b+c@mail7.example.com, or x@y.z.": "email:5:28,email:33:38",
    "a@b.c_d@e.f @ no@dot": "email:0:5,email:5:11",
    "1.2.3.4.5 and 300.1.1.1 and 007.0.0.255": "ip:0:7,ip:28:39",
    "4463724487863232 4463724487863233": "",
    "card 4463 7244-8786 3232.": "card:5:24",
    "call +1 (017) 555-7713 or +123": "phone:5:22",
    "": "",
}
DISGUISED = {
    "mail jane.doe (at) mail7 [dot] example dot com now": ("email", "jane.doe (at) mail7 [dot] example dot com"),
    "anna at web dot de": ("email", "anna at web dot de"),
    "аnna@mail.com": ("email", "аnna@mail.com"),
    "host one nine two dot 1 dot one dot nine!": ("ip", "one nine two dot 1 dot one dot nine"),
    "４４６３ 7244 8786 3232": ("card", "４４６３ 7244 8786 3232"),
    "ring plus one 017 fünf fünf five 7713.": ("phone", "plus one 017 fünf fünf five 7713"),
    "a​b@c​.de": ("email", "a​b@c​.de"),
}


def test_plain_personal_data():
    for text, spans in PLAIN.items():
        found = personal_data.find(text)
        assert found["spans"] == spans and found["n_disguised"] == 0, text
        assert found["base_sha256"] == hashlib.sha256(spans.encode()).hexdigest()


def test_disguised_personal_data_is_found_in_place():
    for text, (kind, value) in DISGUISED.items():
        found = personal_data.find(text)
        places = [s.split(":") for s in found["spans"].split(",")]
        assert (kind, value) in [(k, text[int(a) : int(b)]) for k, a, b in places] and found["n_disguised"] == 1, text


def test_ordinary_prose_has_no_personal_data():
    for text in ("We met at noon, one dot two of them. Look at example.com (at home).", "The dot product of two vectors; seven of nine."):
        assert personal_data.find(text)["spans"] == ""


def test_personal_data_equals_plain_patterns(spark):
    """Random marks, digits and letters, against the patterns searched as they are."""
    import random

    rng = random.Random(5)
    texts = ["".join(rng.choice("aB1200--  ..@+()_é") for _ in range(rng.randrange(60))) for _ in range(3000)]

    def luhn(digits):
        return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0

    def spans(text):
        digits = lambda m: re.sub("[^0-9]", "", m[0])
        tests = {
            "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
            "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m[0].split("."))),
            "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 14 <= len(digits(m)) <= 19 and luhn(digits(m))),
            "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 10 <= len(digits(m)) <= 15),
        }
        found = [(m.start(), i, m.end(), k) for i, (k, (p, ok)) in enumerate(tests.items()) for m in re.finditer(p, text) if ok(m)]
        return ",".join(f"{k}:{s}:{e}" for s, _, e, k in sorted(found))

    table = spark.createDataFrame([(i, t) for i, t in enumerate([*texts, None])], "doc_id long, text string")
    rows = table.select("doc_id", personal_data.personal_data(table.text).alias("f")).select("doc_id", "f.*").collect()
    assert len(rows) == 3001
    for r in rows:
        assert r.base_sha256 == hashlib.sha256(spans(texts[r.doc_id] if r.doc_id < 3000 else "").encode()).hexdigest()
