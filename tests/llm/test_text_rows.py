"""Operators that judge or rewrite one text at a time, on small invented rows."""

import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from triplewise.llm import byte_bpe, html_text, language_id, licence_notices, license_scan, quality_rules, toxicity

# Invented texts: none, empty, white space only, one word, symbols, repeated lines and a very long one.
ODD_TEXTS = [None, "", " \n\t ", "word", "### $$$", "a b c a b c\na b c a b c\n\nlast", "Ünï çödé ß", "x" * 50_000, "one two three " * 9_000]


@pytest.fixture(scope="module")
def odd_rows(spark):
    """The texts twice, with null and repeated ids and columns named like results."""
    rows = [(None if i == 3 else i // 2, t, "en", "x", 1) for i, t in enumerate(ODD_TEXTS * 2)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, score string, fp int")


def empty(spark):
    return spark.createDataFrame([], "doc_id long, text string, lang string, quality int, toxic int")


def test_licence_phrases_match_plain_search(spark, odd_rows):
    texts = ["All rights reserved. CC-BY 4.0, cc by", "the General public License, version 3", "all rights", *ODD_TEXTS]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    for r in license_scan.scan(rows).select("doc_id", "licence.*").collect():
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (texts[r.doc_id] or "").lower())
        places = [(i, label) for phrase, label in license_scan.PHRASES.items() for i in range(len(words))
                  if words[i : i + len(phrase.split())] == phrase.split()]
        assert (r.n_words, r.n_base) == (len(words), len(places))
        assert r.base_labels == ",".join(sorted({label for _, label in places}))
        assert (r.first_word, r.last_word) == ((min(places)[0], max(places)[0]) if places else (None, None))
        assert 0 <= r.score <= 1
    assert license_scan.scan(odd_rows).count() == odd_rows.count()
    assert license_scan.scan(empty(spark)).count() == 0


def test_licence_notices_need_their_key_phrase(spark):
    texts = ["x licensed under the Apache License, Version 2.0. y", "licensed under the Apache terms, version 2.0", "Released under the MIT License."]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    found = {r.doc_id: r.labels for r in license_scan.scan(rows).select("doc_id", "licence.labels").collect()}
    assert found == {0: "apache-2.0", 1: "", 2: "mit"}


def test_licence_labels_do_not_depend_on_other_texts(spark):
    texts = ["Licensed under the Mozilla Public License.", "MIT License", *["of the license, under the terms, public, MIT, Mozilla"] * 40]
    for rows in (texts[:2], texts, [*texts[:2], *["subject terms released"] * 3]):
        table = spark.createDataFrame([(i, t) for i, t in enumerate(rows)], "doc_id long, text string")
        found = {r.doc_id: r.labels for r in license_scan.scan(table).select("doc_id", "licence.labels").collect()}
        assert (found[0], found[1]) == ("mpl-2.0", "mit") and {found[i] for i in range(2, len(rows))} <= {""}


MIT_TEXT = next(text for label, text in licence_notices.NOTICES if label == "mit").replace("[", "").replace("]", "")
BSD_TEXT = next(text for label, text in licence_notices.NOTICES if label == "bsd-3-clause").replace("[", "").replace("]", "")


@pytest.mark.parametrize(("text", "labels"), [
    ("GPLv3 or later", "gpl-3.0"),
    ("GNU GPL version 3", "gpl-3.0"),
    ("Apache License 2.0", "apache-2.0"),
    ("BSD 3-Clause License", "bsd-3-clause"),
    ("// SPDX-License-Identifier: Apache-2.0", "apache-2.0"),
    ("under the GNU Affero General Public License, version 3", "agpl-3.0"),
    ("This is not under the MIT License", ""),
    ("It isn't released under the terms of the MIT License.", ""),
    ("No longer under the MIT License but under the ISC License", "isc"),
    ("Not free of bugs. Released under the MIT License.", "mit"),
    ("Copyright 2020 A. Writer\n" + MIT_TEXT, "mit"),
    (BSD_TEXT.replace("the copyright holder", "A. Writer"), "bsd,bsd-3-clause"),
    (BSD_TEXT.replace("endorse or promote", "praise"), "bsd"),
    ("endorse or promote products derived from this software. " + BSD_TEXT[:400], "bsd"),
])
def test_licence_names_and_whole_notices(text, labels):
    words = license_scan.plain_words(text.encode())
    postings = license_scan.rare_word_index({})
    rare = frozenset(w for found in postings.values() for phrase, _ in found for w in phrase)
    places = license_scan.phrase_places(words, postings, rare)
    found = {n.label for n in license_scan.notices() if list(license_scan.notice_places(n, words, places))}
    assert ",".join(sorted(found)) == labels


def test_licence_score_is_the_share_of_the_notice(spark):
    texts = [MIT_TEXT, MIT_TEXT[: len(MIT_TEXT) // 2], "x " * 30 + MIT_TEXT.replace("without restriction", "as they like"), "no notice"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    scores = [r.score for r in license_scan.scan(rows).orderBy("doc_id").select("licence.score").collect()]
    assert scores[0] == 1 and 0.3 < scores[1] < 0.7 and 0.9 < scores[2] < 1 and scores[3] == 0


PAGE = """<html><head><title>T</title><style>p{}</style></head><body><header>Site of the day and the week</header>
<nav><a href=x>Home of the site</a></nav><div class="cookie-notice">We use cookies and the like for you to be happy with us all of the time.</div>
<article><h1>A&nbsp;title</h1><p>The first part of the story is told in a line<br>that is long enough &amp; has the common words.
<p>Short.</p><p>x &lt; y</p><div class=ad>Buy the best of the best for the rest of you and your friends, now and here!</div>
<section id="comments"><p>I liked the story and the way in which it was told to all of us here today.</p></section></article>
<script>if (a < b) "</p>"</script><footer>The end of the page and of the site, with all that was said on it.</footer>"""


def test_page_text():
    want = "A title\nThe first part of the story is told in a line that is long enough & has the common words.\nShort.\nx < y"
    assert html_text.main_text(PAGE) == want
    assert [html_text.main_text(h) for h in ("", "<p", "<!-- open", "<script>x", "plain words", "<nav>a</nav>")] == [""] * 6
    long = "<article>" + "<p>It is one of the many parts that make up the whole of a very long page, as it seems.</p>" * 5000
    assert len(html_text.main_text(long).split("\n")) == 5000


def test_page_text_of_named_and_wrapped_parts():
    # Invented pages whose main part, or what holds it, is named like furniture.
    story = "The first part of the story is told in a line that is long enough and has the common words."
    said = "I liked the story and the way in which it was told to all of us here today, as it was."
    comments = f'<ol class="comments"><li class="comment"><article class="comment-body"><p>{said}</p></article></li></ol>'
    menu = "<nav><a href=x>Home of the site</a></nav>"
    for page in (
        f'<main class="has-sidebar"><p>{story}</p></main>',
        f'<article class="post no-comments"><p>{story}</p></article>',
        f'<div class="has-sidebar"><article class="post no-comments"><p>{story}</p></article></div>{comments}',
        f'<main><div class="with-sidebar"><article><p>{story}</p>{comments}</article></div></main>',
        f"<div><p>{story}</p></div>{comments}",
        f"<form action=x>{menu}<div><p>{story}</p></div></form>",
        f"<form action=x>{menu}<article><p>{story}</p></article></form>",
    ):
        assert html_text.main_text(f"<body>{page}<footer>{said}</footer>") == story


STORY = "The first part of the story is told in a line that is long enough and has the common words."


@pytest.mark.parametrize(("page", "want"), [
    # Invented pages with odd markup.
    (f"<article><p>{STORY}<img alt=Don't src=x></p><p>{STORY}</p></article>", f"{STORY}\n{STORY}"),
    (f'<article><p class="x"">{STORY}</p></article>', STORY),
    (f'<article><p title="a > b">{STORY}</p></article>', STORY),
    (f"<article><p>{STORY}</p><p><a href=x>A whole linked line</a></p><ul><li><a href=y>A source</a></ul></article>",
     f"{STORY}\nA whole linked line\nA source"),
    (f'<div class="share-price-table"><p>{STORY}</p></div><div class="cookie-box"><p>{STORY} No.</p></div>', STORY),
    (f'<div id="search-result-page"><p>{STORY}</p></div><div class="ad ad-300x250"><p>{STORY} No.</p></div>', STORY),
    ("<div><p>Short one.</p><p>Short two.</p><p>Three short lines here.</p><p>And this is the last of them all.</p></div><footer>Imprint of the site</footer>",
     "Short one.\nShort two.\nThree short lines here.\nAnd this is the last of them all."),
])
def test_page_text_with_odd_markup(page, want):
    assert html_text.main_text(f"<body><nav><a href=x>Home</a></nav>{page}</body>") == want


def test_page_time_grows_with_length_only():
    import time

    for piece, end in (("<b ", '"'), ("<b ='", ""), ("<div>", ""), (f"<article><p>{STORY}</p></article>", ""), ("<a href=\"", ">"), ("</p ", "")):
        begun = time.process_time()
        html_text.main_text(piece * 8000 + end)
        assert time.process_time() - begun < 4, piece


def test_page_text_in_other_languages():
    polish = "Wszyscy ludzie rodzą się wolni i równi pod względem swej godności i swych praw, są oni obdarzeni rozumem."
    assert html_text.main_text(f"<body><nav><a href=x>Strona</a></nav><div><p>{polish}</p><p>{polish}</p></div>") == f"{polish}\n{polish}"


def test_page_text_column(spark):
    pages = spark.createDataFrame([(1, PAGE), (2, None), (2, "")], "page_id long, html string")
    assert sorted(len(r.main_text) > 0 for r in html_text.extract_text(pages).collect()) == [False, False, True]


def test_language_of_new_texts(spark, odd_rows):
    # Invented sentences that only share typical words.
    words = {"en": "the of and that with this from have", "de": "der die und nicht mit sich auch eine", "fr": "les des est pas une dans pour avec"}
    rng = np.random.default_rng(1)
    rows = [(i, lang, " ".join(rng.choice(w.split(), 30))) for i in range(40) for lang, w in words.items()]
    train = spark.createDataFrame([*rows, (None, None, "zz"), (1, "en", None)], "doc_id long, lang string, text string")
    model = language_id.train(train)
    assert model.languages == ["de", "en", "fr"] and model.codes.shape == (3, 3)
    tests = spark.createDataFrame([("that of the",), ("nicht der",), ("dans les",), (None,), ("12 %",), ("",)], "text string")
    assert [r.x.language for r in tests.select(language_id.identify(F.col("text"), model).alias("x")).collect()] == ["en", "de", "fr", "und", "und", "und"]
    assert odd_rows.select(language_id.identify(F.col("text"), model)).count() == len(ODD_TEXTS) * 2
    untrained = language_id.train(empty(spark))
    assert {r.x.language for r in tests.select(language_id.identify(F.col("text"), untrained).alias("x")).collect()} == {"und"}


def test_codewords_differ_in_several_bits():
    for n in (2, 4, 7, 30):
        codes = language_id.codewords(n)
        distance = [(a != b).sum() for i, a in enumerate(codes) for b in codes[:i]]
        assert min(distance) >= (1 if n == 2 else 4)


def test_toxicity_learns_pairs(spark):
    # Invented words: "bad" is toxic only beside "group"; neither is alone.
    rng = np.random.default_rng(2)
    filler = [f"w{k}" for k in range(30)]
    rows, labels = [], []
    for i in range(400):
        bad, group = i % 2, i // 2 % 2
        words = [*rng.choice(filler, 6), *["bad"] * bad, *["group"] * group]
        rows.append((i, " ".join(words)))
        labels.append((i, bad & group))
    docs, marks = spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame([*labels, (None, 1), (3, None)], "doc_id long, toxic int")
    model = toxicity.train(docs, marks)
    score = lambda t: model.score(toxicity.term_hashes(t))
    assert score(b"w1 bad group") > 0.8 > 0.2 > max(score(b"w1 bad"), score(b"group w2"), score(b""), score(None))
    nothing = toxicity.train(empty(spark), empty(spark))
    assert 0 <= nothing.score(toxicity.term_hashes(b"bad")) <= 1


def test_toxicity_learns_pairs_of_common_words(spark):
    # Invented words: "many" and "people" are common and toxic only together, in 50 of 20,000 texts; "worse" always is.
    rng = np.random.default_rng(8)
    rows, toxic = [], np.zeros(20_000)
    for i in range(len(toxic)):
        words = [f"w{k}" for k in rng.integers(0, 30, 5)]
        words += ["many"] * (i < 2000) + ["people"] * (1950 <= i < 3950) + ["worse"] * (i % 10 == 0)
        toxic[i] = 1950 <= i < 2000 or i % 10 == 0
        rows.append((i, " ".join(words)))
    marks = spark.createDataFrame([(i, int(t)) for i, t in enumerate(toxic)], "doc_id long, toxic int")
    model = toxicity.train(spark.createDataFrame(rows, "doc_id long, text string"), marks)
    score = lambda t: model.score(toxicity.term_hashes(t))
    assert score(b"w1 many people") > 0.5 > 0.2 > max(score(b"w1 many"), score(b"people w2"), score(b"w3"))


def test_quality_counts_match_plain_count(odd_rows, spark):
    for text in ODD_TEXTS[:7]:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        covered = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
        lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        want = (len(words), len("".join(words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered))
        assert quality_rules.measure(None if text is None else text.encode())[:5] == want
    labels = spark.createDataFrame([(0, 1), (None, 0)], "doc_id long, quality int")
    judged = quality_rules.judge(spark, odd_rows, labels)
    assert judged.count() == odd_rows.count() and judged.where("kept and base_failed").count() == 0
    assert quality_rules.judge(spark, empty(spark), empty(spark)).count() == 0


def test_cutoffs_keep_the_tolerated_risk(spark):
    # Invented signals: good texts stay below 0.12, but for one in a thousand.
    n = 4000
    zeros = {s: 0.0 for s in quality_rules.SIGNALS}
    rows = [(i, 300, *{**zeros, "symbol_share": 0.9 if i % 1000 == 0 else 0.12 * i / n}.values()) for i in range(n)]
    measured = spark.createDataFrame(rows, ["doc_id", "n_words", *quality_rules.SIGNALS])
    labels = measured.select("doc_id", F.lit(1).alias("quality"))
    assert quality_rules.choose_cutoffs(measured, labels)[1, "symbol_share"] == 0.15
    assert quality_rules.choose_cutoffs(measured.limit(50), labels) == {}
    assert quality_rules.chance_of_at_most(1, 3, 0.5) == pytest.approx(0.5)


def test_all_signals_together_keep_the_tolerated_risk(spark):
    # Invented signals: each of the six is high for other 0.5% of the good texts.
    signals = [F.when(F.col("id") % 200 == k, 0.9).otherwise(0.0).alias(s) for k, s in enumerate(quality_rules.SIGNALS)]
    measured = spark.range(40_000).select(F.col("id").alias("doc_id"), F.lit(300).alias("n_words"), *signals)
    cutoffs = quality_rules.choose_cutoffs(measured, measured.select("doc_id", F.lit(1).alias("quality")))
    passed = measured.where(quality_rules.verdict(F.struct("*"), cutoffs)).count()
    assert 0.99 * 40_000 <= passed


@pytest.fixture(scope="module")
def small_ranks():
    """An invented vocabulary: all bytes and some merges that compete with each other."""
    tokens = [bytes([b]) for b in range(256)] + [b"ab", b"bc", b"abc", b"ca", b"aa", b"aaaa", b"bca", " é".encode(), b"aaa"]
    return {t: i for i, t in enumerate(tokens)}


def merged_one_by_one(ranks, piece):
    parts = [bytes([b]) for b in piece]
    while True:
        pairs = [(ranks[a + b], i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in ranks]
        if not pairs:
            return [ranks[p] for p in parts]
        _, i = min(pairs)
        parts[i : i + 2] = [parts[i] + parts[i + 1]]


def test_byte_pairs_merge_as_one_by_one(small_ranks):
    rng = np.random.default_rng(3)
    pieces = [bytes(rng.choice(list(b"abc"), rng.integers(1, 40))) for _ in range(300)] + [b"", b"a" * 33, " é".encode() * 5]
    for widest in (256, 8):  # the second sends most pieces through the path for long ones
        bpe = byte_bpe.BytePairEncoder(small_ranks, widest)
        for piece, ids in zip(pieces, bpe.encode(pieces)):
            assert ids.tolist() == merged_one_by_one(small_ranks, piece)
            assert bpe.decode(ids) == piece


def test_token_digests_match_the_library(spark):
    import base64
    import hashlib
    import os

    import tiktoken

    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as f:
        content = f.read()
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, content.splitlines())}
    want = tiktoken.Encoding("own", pat_str=byte_bpe.PIECES.pattern, mergeable_ranks=ranks, special_tokens={})
    texts = [*ODD_TEXTS, "  two  blanks\n\n and it's 123 <|endoftext|> 漢字 🎉"]
    rows = spark.createDataFrame([(t,) for t in texts], "text string").coalesce(1)
    for text, r in zip(texts, rows.select(byte_bpe.token_digests(F.col("text"), content).alias("t")).select("t.*").collect()):
        ids = want.encode_ordinary(text or "")
        assert (r.n_tokens, r.ids_sha256) == (len(ids), hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest())
        assert r.decoded_sha256 == hashlib.sha256((text or "").encode()).hexdigest()
