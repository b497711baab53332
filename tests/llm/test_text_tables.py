"""Operators that relate rows to each other: conversations, packing, near duplicates, fingerprints, the pipeline."""

import hashlib
import os
import zlib
from collections import defaultdict

import numpy as np
import pytest

import corpus_pipeline
from triplewise.llm import chat_format, order_minhash, packing, simhash
from triplewise.llm.components import connected_components
from triplewise.session import kept_table, scratch_path


def documents(spark, texts, ids=None):
    rows = [(i, t, None, "s", 0, 7) for i, t in zip(ids or range(len(texts)), texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, fp int")


def test_every_speaker_becomes_the_assistant(spark):
    # An invented chat of three speakers, with a repeated row, a null text and a turn without a speaker.
    turns = [(1, 0, "system", "Be kind."), (1, 1, "Ann", "Hi"), (1, 2, "Bob", None), (1, 2, "Bob", None), (1, 3, "Ann", "Bye"), (2, None, None, "?")]
    rows = chat_format.rotate_speakers(spark.createDataFrame(turns, "conv_id long, turn int, role string, text string")).collect()
    views = {r.speaker: r for r in rows}
    assert set(views) == {"Ann", "Bob"} and len(rows) == 2
    assert views["Ann"].text == (
        "<|start|>system\nBe kind.<|end|>\n<|start|>assistant\nHi<|end|>\n<|start|>user name=Bob\n<|end|>\n<|start|>assistant\nBye<|end|>\n"
    )
    assert [views["Ann"].text[s.start : s.end] for s in views["Ann"].learned] == ["Hi<|end|>", "Bye<|end|>"]
    assert [views["Bob"].text[s.start : s.end] for s in views["Bob"].learned] == ["<|end|>"]


CHAT = "conv_id long, turn int, role string, text string"


def test_repeated_rows_do_not_change_a_conversation(spark):
    # An invented chat of six turns.
    turns = [(1, i, "ab"[i % 2], f"t{i}") for i in range(6)]
    once, often = (sorted(chat_format.rotate_speakers(spark.createDataFrame(turns * n, CHAT)).collect()) for n in (1, 100))
    assert once == often and [r.n_turns for r in once] == [6, 6]


@pytest.mark.parametrize("block_turns", [1, 7, 1024])
def test_blocks_joined_in_order_are_the_whole_conversation(spark, block_turns):
    # Invented chats: one of 600 turns with numbers far apart, one without id whose turns all have one number, a short one.
    chats = {1: [(i * 5000, "ab"[i % 2] if i else "system", f"t{i}.") for i in range(600)], None: [(5, "a", f"same {i:03}") for i in range(90)],
             0: [(0, "b", "hi"), (None, "a", "last")]}
    table = spark.createDataFrame([(c, *t) for c, turns in chats.items() for t in turns], CHAT).repartition(4)
    rows = chat_format.rotate_speakers(table, block_turns).collect()
    assert len({(r.conv_id, r.speaker, r.block) for r in rows}) == len(rows) and max(r.n_turns for r in rows) <= block_turns
    for c, turns in chats.items():
        for speaker in {r for _, r, _ in turns} - {"system"}:
            own = sorted((r for r in rows if (r.conv_id, r.speaker) == (c, speaker)), key=lambda r: r.block)
            name = lambda role: role if role == "system" else "assistant" if role == speaker else f"user name={role}"
            assert "".join(r.text for r in own) == "".join(f"<|start|>{name(r)}\n{t}<|end|>\n" for _, r, t in turns)
            assert [r.text[s.start : s.end] for r in own for s in r.learned] == [f"{t}<|end|>" for _, r, t in turns if r == speaker]
    assert chat_format.rotate_speakers(table.limit(0)).count() == 0


def test_word_cache_stays_small():
    from triplewise.llm.text import PieceCache

    encode = lambda words: (np.array([len(w) for w in words], np.uint32), np.ones(len(words), np.int64))
    cache, sizes = PieceCache(encode, most_bytes=10_000), []
    for i in range(300):  # invented words of 1 to 999 bytes
        words = [b"x" * (i * k % 999 + 1) + b"%d" % i for k in range(9)]
        assert cache([words, [], words[:1]])[0].tolist() == [len(w) for w in words]
        sizes.append(sum(map(len, cache.codes)))
    assert max(sizes) < 20_000


def test_packing_covers_every_token_once(spark):
    from tokenizers import Tokenizer

    texts = [None, "", "Hello there", "It's 12 o'clock now ÀÉ", "word " * 9001, *[f"text number {i} " * (i * 7 % 400) for i in range(150)]]
    rows = packing.pack_rows(documents(spark, texts).repartition(3)).collect()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append(r)
    for i, text in enumerate(texts):
        ids, at = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4"), 0
        for r in sorted(pieces[i], key=lambda r: r.start):
            assert (r.start, r.doc_tokens, r.ids_crc32) == (at, len(ids), zlib.crc32(ids[at : at + r.length].tobytes()))
            at += r.length
        assert at == len(ids)
    for held in sequences.values():
        at = 0
        for r in sorted(held, key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at <= 4096
    assert packing.pack_rows(documents(spark, [])).count() == 0


def test_length_classes_fill_their_sequences():
    rng = np.random.default_rng(4)
    packer, full, lengths = packing.Packer(1000), [], []
    for n in rng.integers(1, 5000, 3000):
        for piece in packing.cut(int(n), 1000, 60):
            lengths.append(piece)
            if done := packer.add((piece,)):
                full.append(done)
    full += packer.close()
    assert sorted(p[0] for s in full for p in s) == sorted(lengths)
    assert max(sum(p[0] for p in s) for s in full) <= 1000
    assert sum(lengths) / (1000 * len(full)) > 0.98


def test_components(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(5, k) for k in range(6, 40)] + [(39, 160), (7, 7), (1000, 900)]
    found = {r.node: r.root for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{k: 5 for k in [*range(6, 40), *range(100, 161)]}, 1000: 900}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


@pytest.mark.parametrize("group_size", [4096, 16])
def test_close_fingerprints_are_all_connected(spark, group_size):
    # Invented fingerprints: chains of small changes, one dense cluster and far ones.
    rng = np.random.default_rng(5)
    values = [0, -1]
    for _ in range(40):
        v = int(rng.integers(-(2**63), 2**63))
        for _ in range(4):
            values.append(v)
            for b in rng.choice(64, rng.integers(1, 6), replace=False):
                v ^= (1 << int(b)) if b < 63 else -(1 << 63)
    values += [12345 ^ (1 << int(a)) ^ (1 << int(b)) for a, b in rng.integers(0, 60, (150, 2))]
    values = sorted(set(values))
    table = kept_table(spark.createDataFrame([(v,) for v in values], "fp long"), scratch_path(spark, "test"))
    found = {r.node: r.root for r in connected_components(simhash.near_links(table, 3, group_size)).collect()}
    mask = (1 << 64) - 1
    root = {v: v for v in values}
    changed = True
    while changed:
        changed = False
        for a in values:
            low = min(root[b] for b in values if ((a ^ b) & mask).bit_count() <= 3)
            changed |= low < root[a]
            root[a] = low
    assert {v: found.get(v, v) for v in values} == root


def test_search_plan_meets_the_pigeonhole_bound():
    both = np.full((64, 64), 250.0) + np.diag([250.0] * 64)
    for n in (1000, 10**7, 10**10):
        plan = simhash.plan_search(n, both * n / 1000, 3)
        assert sorted(b for p in plan for b in p.bits) == list(range(64))
        assert sum(p.threshold + 1 for p in plan) == 4


def test_near_duplicate_rows(spark):
    texts = [None, "", " ", "one two", "ONE two", "a b c d e f g", "x y z"]
    found = {r.doc_id: r for r in simhash.near_duplicates(spark, documents(spark, texts, [6, 5, 4, 3, None, 1, 0])).collect()}
    assert [found[i].component_id for i in (6, 5, 4, 3, 1, 0)] == [4, 4, 4, 3, 1, 0] and found[None].component_id == 3
    assert found[6].fp == 0
    kept = simhash.keep_one_of_each_group(spark, documents(spark, [*texts, "x y z"], [6, 5, 4, 3, None, 1, 0, 0]))
    assert sorted(r.doc_id for r in kept.collect()) == [0, 1, 3, 4] and kept.columns == documents(spark, []).columns
    assert simhash.near_duplicates(spark, documents(spark, [])).count() == 0


def test_fingerprints_follow_order(spark):
    rng = np.random.default_rng(6)
    words = ["".join(rng.choice(list("abcdefgh"), 6)) for _ in range(900)]
    parts = [" ".join(words[k : k + 30]) for k in range(0, 900, 30)]
    mark = lambda parts: order_minhash.fingerprint(" ".join(parts).encode())
    same, moved, other = mark(parts), mark(parts[::-1]), mark(p[::-1] for p in parts)
    small_edit = mark([*parts[:-1], "changed"])
    assert order_minhash.likeness(same, mark(parts)) == 1
    assert order_minhash.likeness(same, small_edit) > 0.8 > 0.7 > order_minhash.likeness(same, moved) > order_minhash.likeness(same, other)


def test_fingerprints_do_not_depend_on_length():
    rng = np.random.default_rng(7)
    text = rng.choice(list(b"abcdefgh "), 5000).astype(np.uint8).tobytes()
    for size in (1024, 1024 + order_minhash.K - 1, 4096):
        short, long = (order_minhash.fingerprint(text[: size + k]) for k in (-4, 4))
        assert order_minhash.likeness(short, long) > 0.8


def test_edited_texts(spark):
    texts = ["abcdefghi" * 30, None, "", "é", "xyz" * 40, "xyz" * 40, *[f"row {i} " * 9 for i in range(900)]]
    rows = order_minhash.compare_with_edits(documents(spark, texts)).collect()
    assert len(rows) == len(texts)
    for r in rows:
        text, following = texts[r.doc_id] or "", texts[r.doc_id - 1] or ""
        want = text[: len(text) - len(text) // 3] + following[: len(text) // 3]
        assert (r.n_chars, r.edited_sha256) == (len(text), hashlib.sha256(want.encode()).hexdigest())
        assert 0 <= r.near_edited <= 1 and (r.near_next == 1) == (r.fingerprint == {x.doc_id: x for x in rows}[(r.doc_id - 1) % len(texts)].fingerprint)
    assert order_minhash.compare_with_edits(documents(spark, [])).count() == 0
    assert order_minhash.compare_with_edits(documents(spark, ["a", "b", "c"], [None, 1, 1])).count() == 3


def test_repeated_ids_are_compared_in_one_order(spark):
    texts = [f"text {i * 7919 % 1000} " * 8 for i in range(600)]
    rows = documents(spark, texts, [None if i % 50 == 0 else i // 3 for i in range(600)])
    results = [sorted(map(str, order_minhash.compare_with_edits(r).collect())) for r in (rows, rows.repartition(7, "text"), rows.orderBy("text").coalesce(1))]
    assert results[0] == results[1] == results[2]


def test_which_of_two_rows_with_one_id_stays_does_not_depend_on_their_order(spark):
    # Texts of under three words that differ only in letter case have one fingerprint.
    texts = [t for i in range(30) for t in (f"word {i}", f"Word {i}", f"WORD {i}")]
    rows = documents(spark, texts, [i // 3 for i in range(90)])
    kept = [sorted(map(str, simhash.keep_one_of_each_group(spark, r).collect())) for r in (rows, rows.orderBy("text"), rows.orderBy(rows.text.desc()).coalesce(1))]
    assert kept[0] == kept[1] == kept[2] and kept[0]


def test_pipeline_runs_and_keeps_columns(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES:
        result = kept_table(stage(spark, docs, sf001), scratch_path(spark, name))
        assert result.count() > 0
        if name != corpus_pipeline.STAGES[-1][0]:
            assert result.columns == docs.columns and result.count() <= docs.count()
        docs = result
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, documents(spark, []), sf001).count() == 0
