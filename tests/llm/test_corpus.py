"""Corpus operators against brute-force versions, on invented texts.

The texts are random words made up here, with copies, near copies, shared
passages, and null, empty, very short and very long ones."""

import hashlib
import json
import os
import random
import re

import numpy as np
import pandas as pd
import pytest
from evflow.llm import (byte_bpe, fingerprints, language_crf, near_duplicates, ordinal_quality, quality_rules,
                        repeated_passages, source_mixing, suffix_arrays, tool_chats, trie_counts)

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, kept string, n_words int, size string"


def invented_texts():
    pick = random.Random(4)
    word = lambda: "".join(pick.choice(["ka", "lo", "mé", "ri", "tu", "Zen", "ö"]) for _ in range(pick.randint(1, 4)))
    prose = lambda n: " ".join(word() for _ in range(n))
    passage, base = prose(60), prose(150).split()
    texts = [prose(pick.randint(5, 200)) for _ in range(25)]
    texts += [texts[3], texts[3], texts[5] + "!", prose(30) + "\n" + passage + "\n" + prose(20), passage + prose(9)]
    for i in range(12):
        near = list(base)
        near[10 * i + 3] = "changed"
        texts.append(" ".join(near))
    return texts + [None, "", " \n\t", "one", "One", "one two", "ab " * 400, "é" * 300, prose(4000), "x" * 99, "y" * 250]


TEXTS = invented_texts()


def table(spark, texts=TEXTS):
    rows = [(i * 3, t, ["en", None, "fr"][i % 3], [None, "a", "b", "é"][i % 4], len(t or ""), "no", -1, "big") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


def shingles(text, lower=False):
    text = text or ""
    if lower:
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text)
    words = WORD.findall(text)
    return {tuple(words[i:i + 5]) for i in range(len(words) - 4)} if len(words) > 4 else {tuple(words)} - {()}


def test_quality_measures(spark):
    got = by_id(quality_rules.measure_documents(table(spark)))
    for i, text in enumerate(TEXTS):
        words, covered, seen = WORD.findall(text or ""), set(), {}
        for k in range(len(words) - 7):
            seen.setdefault(tuple(words[k:k + 8]), []).append(k)
        for at in seen.values():
            if len(at) > 1:
                covered.update(x for k in at for x in range(k, k + 8))
        lines = [x for x in (text or "").split("\n") if WORD.search(x)]
        row = got[i * 3]
        assert (row.n_words, row.word_chars, row.n_repeat_words, row.n_dup_lines) == (
            len(words), sum(map(len, words)), len(covered), len(lines) - len(set(lines)))


def test_binomial_bound_and_cutoff():
    from math import comb
    assert quality_rules.binomial_tail(3, 50, 0.1) == pytest.approx(sum(comb(50, k) * 0.1 ** k * 0.9 ** (50 - k) for k in range(4)))
    grid = len(quality_rules.CUTOFFS)
    good, bad = np.zeros(grid + 1, int), np.zeros(grid + 1, int)
    good[0], bad[grid - 5] = 500, 40
    assert quality_rules.certified_cutoff(good, bad, 0.02, 0.01) == quality_rules.CUTOFFS[5]
    good[0] = 100  # too few labels to certify anything
    assert quality_rules.certified_cutoff(good, bad, 0.02, 0.01) is None


def assert_near_duplicates(spark, texts):
    got = by_id(near_duplicates.near_duplicates(table(spark, texts)))
    sets = {i * 3: shingles(t, lower=True) for i, t in enumerate(texts)}
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            common = len(sets[a] & sets[b])
            if a < b and common and 100 * common >= 75 * len(sets[a] | sets[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {i: new if g == old else g for i, g in group.items()}
    assert {i: (r.n_shingles, r.component_id, r.kept) for i, r in got.items()} == {
        i: (len(s), group[i], group[i] == i) for i, s in sets.items()}


def test_near_duplicates(spark):
    assert_near_duplicates(spark, TEXTS)


def numbered(first, count):
    return [f"w{i}" for i in range(first, first + count)]


def test_near_copies_of_other_lengths(spark):
    """A lengthened and a truncated copy beside 17 near copies of a text."""
    texts = []
    for first, size, other in ((0, 159, 201), (1000, 200, 157)):
        words = numbered(first, max(size, other))
        texts += [" ".join(words[:size]), " ".join(words[:other])]
        texts += [" ".join(words[:i] + [f"new{copy}"] + words[i + 1:size]) for i in (0, 1) for copy in range(8)]
    assert_near_duplicates(spark, texts)


def test_near_copies_far_from_their_original(spark):
    """Copies with up to a fifth of their words replaced, many of them like a few others only."""
    pick, texts = random.Random(1), []
    for k in range(10):
        base = numbered(1000 * k, 159)
        for copy in range(60):
            size = pick.randint(0, 31)
            start = pick.randrange(159 - size)
            texts.append(" ".join(base[:start] + [f"c{copy}x{i}" for i in range(size)] + base[start + size:]))
    assert_near_duplicates(spark, texts)


def test_short_near_duplicates(spark):
    """Texts of 31 shingles inside texts of 41."""
    texts = [" ".join(numbered(1000 * k, size)) for k in range(60) for size in (35, 45)]
    assert_near_duplicates(spark, texts)


@pytest.mark.parametrize("shard, filter_bits, copies", [(1000, 1 << 28, 1000), (2, 1 << 16, 1), (2, 64, 1)])
def test_repeated_bytes(spark, monkeypatch, shard, filter_bits, copies):
    """Also with anchors dealt to several shards, and with a filter that is too small."""
    monkeypatch.setattr(repeated_passages, "SHARD_DOCUMENTS", shard)
    monkeypatch.setattr(repeated_passages, "FILTER_BITS", filter_bits)
    monkeypatch.setattr(repeated_passages, "KNOWN_COPIES", copies)
    got, seen = by_id(repeated_passages.removed_bytes(table(spark))), set()
    for i, text in enumerate(TEXTS):
        raw = (text or "").encode()
        gone = bytearray(len(raw))
        for k in range(len(raw) - 99):
            if raw[k:k + 100] in seen:
                gone[k:k + 100] = b"\1" * 100
            seen.add(raw[k:k + 100])
        left = bytes(x for x, g in zip(raw, gone) if not g)
        row = got[i * 3]
        assert (row.n_bytes, row.n_removed, row.n_spans, row.kept_sha256) == (
            len(raw), sum(gone), len(re.findall(b"\1+", gone)), hashlib.sha256(left).hexdigest())


def test_repeated_rows_and_rows_without_ids(spark):
    """A row given twice keeps its text, and of two texts without an id one loses what they share."""
    text, other, shared = (" ".join(numbered(first, 60)) for first in (0, 100, 200))
    docs = spark.createDataFrame([(1, text), (1, text), (2, text + "!"), (None, shared + "?" + other), (None, shared)], "doc_id long, text string")
    left = sorted((r.doc_id or 0, r.n_bytes - r.n_removed) for r in repeated_passages.removed_bytes(docs).collect())
    size = len(text)
    assert left[2:] == [(1, size), (1, size), (2, 1)]
    assert left[:2] in ([(0, 0), (0, len(shared + other) + 1)], sorted([(0, len(other) + 1), (0, len(shared))]))


def test_suffix_array_is_sorted():
    pick = random.Random(2)
    for alphabet in (b"a", b"ab", b"abc\xff\0"):
        for _ in range(60):
            text = bytes(pick.choice(alphabet) for _ in range(pick.randint(1, 70)))
            order = suffix_arrays.suffix_array(np.frombuffer(text, np.uint8)).tolist()
            assert order == sorted(range(len(text)), key=lambda i: text[i:])


def test_mixing_meets_targets(spark):
    docs = table(spark)
    sizes = source_mixing.document_sizes(docs)
    plan = source_mixing.mixing_plan(sizes)
    rows = source_mixing.with_copies(sizes, plan).select("doc_id", "source", "size", "mix.*").collect()
    assert len(rows) == len(TEXTS)
    assert sum({r.source: r.target for r in rows}.values()) == pytest.approx(1.5 * sum(r["size"] for r in rows))
    assert max(len(r.shards) for r in rows) <= 2
    mixed = source_mixing.mix_documents(docs)
    assert mixed.columns == docs.columns
    assert sorted(r.doc_id for r in mixed.collect()) == sorted(r.doc_id for r in rows for _ in r.shards)


def test_last_block_is_filled_around_a_long_document():
    for place in range(0, 500, 20):
        sizes = np.full(500, 200)
        sizes[place] = 100_000
        part = pd.DataFrame({"source": "a", "size": sizes, "lot": np.arange(500), "need": 90_000.0})
        row = source_mixing._fill_last_block(part).iloc[0]
        last = -1 if row.last_lot is None else row.last_lot
        assert sizes[[i for i in range(500) if i <= last and i not in row.skipped or i in row.picks]].sum() == 90_000


def test_fingerprints(spark):
    docs = fingerprints.with_sketch(table(spark), "text", "sketch")
    got = by_id(fingerprints.with_next(docs, ["doc_id", "sketch"]).select(
        "doc_id", "sketch", "next", fingerprints.resemblance(docs["sketch"], fingerprints.F.col("next.sketch")).alias("near")))
    for i, text in enumerate(TEXTS):
        row, after = got[i * 3], (i + 1) % len(TEXTS)
        a, b = shingles(text), shingles(TEXTS[after])
        assert row.next.doc_id == after * 3
        assert len(row.sketch) == min(len(a), fingerprints.SKETCH_SIZE)
        assert row.near == pytest.approx(len(a & b) / len(a | b) if a | b else 1.0, abs=0.2)


def test_languages_of_unseen_texts(spark):
    pick = random.Random(1)
    kinds = {"xx": ["ka", "lo", "mi"], "yy": ["str", "ung", "ach"]}
    text = lambda lang, n: " ".join("".join(pick.choices(kinds[lang], k=3)) for _ in range(n))
    model = language_crf.train([(lang, text(lang, 40)) for _ in range(100) for lang in kinds])
    texts = [text("xx", 200), text("yy", 3), "12 34", None, "", text("xx", 10) + " " + text("yy", 90)]
    got = by_id(language_crf.label_documents(table(spark, texts), model))
    assert [got[3 * i].lang_pred for i in range(6)] == ["xx", "yy", "und", "und", "und", "yy"]
    assert 0.8 < got[15].score < 1
    assert [[r.lang for r in got[3 * i].runs] for i in range(6)] == [["xx"], ["yy"], [], [], [], ["xx", "yy"]]
    first, second = got[15].runs
    assert first.start == 0 and abs(first.end - 10) <= 1 and second.start == first.end and second.end == 100
    assert min(first.probability, second.probability) > 0.8


def test_word_probabilities_equal_the_whole_chain():
    """Texts longer than a stretch, against messages over all words and against all paths."""
    random = np.random.default_rng(3)
    row = np.repeat([0, 1, 2, 3], [200, 1, 64, 129])
    scores, transitions = random.normal(size=(len(row), 3)), random.normal(size=(3, 3)) * 2
    found, _ = language_crf.forward_backward(scores, transitions, row)
    for text in range(4):
        score, move = np.exp(scores[row == text]), np.exp(transitions)
        forward, backward = [score[0]], [np.ones(3)]
        for word in score[1:]:
            forward.append((forward[-1] / forward[-1].sum()) @ move * word)
        for word in score[:0:-1]:
            backward.append(move @ (backward[-1] / backward[-1].sum() * word))
        whole = np.array(forward) * backward[::-1]
        assert np.allclose(found[row == text], whole / whole.sum(axis=1, keepdims=True), atol=1e-4)
    paths = np.array(np.meshgrid(*[range(3)] * 5)).reshape(5, -1)
    weight = np.exp(scores[np.arange(5)[:, None], paths].sum(0) + transitions[paths[:-1], paths[1:]].sum(0))
    found, _ = language_crf.forward_backward(scores[:5], transitions, np.zeros(5, int))
    assert np.allclose(found, [[weight[paths[t] == k].sum() / weight.sum() for k in range(3)] for t in range(5)], atol=1e-4)


def test_a_rare_middle_grade_leaves_good_documents(spark):
    pick = random.Random(1)
    grade = lambda i: 1 if i % 100 == 50 else i % 2 * 2
    text = lambda grade: " ".join(pick.choices(["all", "of", "this"], k=30) + [["junk", "rude", "fine"][grade]] * 3)
    docs = table(spark, [text(grade(i)) for i in range(500)])
    grades = spark.createDataFrame([(3 * i, grade(i)) for i in range(400)], "doc_id long, grade int")
    model = ordinal_quality.fit(ordinal_quality.training_samples(docs, grades), passes=60)
    assert 0 < np.diff(model["thresholds"])[0] and np.abs(model["thresholds"]).max() < 100
    got = by_id(ordinal_quality.grade_documents(docs, model))
    assert all(got[3 * i].kept == (grade(i) == 2) for i in range(400, 500) if grade(i) != 1)


def test_cut_balances_both_errors():
    good = np.array([True] * 5 + [False] * 5)
    assert ordinal_quality.equal_error_cut(np.array([.9, .8, .7, .6, .5, .1, .1, .2, .2, .3]), good) == pytest.approx(.4)
    cut = ordinal_quality.equal_error_cut(np.array([.9, .8, .7, .6, .3, .1, .1, .2, .2, .5]), good)
    assert .3 < cut < .5
    assert ordinal_quality.equal_error_cut(np.array([.9, .8]), np.array([True, True])) == .5


def test_grades_of_unseen_texts(spark):
    pick = random.Random(1)
    text = lambda grade: " ".join(pick.choices(["all", "of", "this"], k=30) + [["junk", "rude", "fine"][grade]] * 3)
    docs = table(spark, [text(i % 3) for i in range(120)] + [None, ""])
    grades = spark.createDataFrame([(3 * i, i % 3) for i in range(90)], "doc_id long, grade int")
    got = by_id(ordinal_quality.grade_documents(docs, ordinal_quality.fit(ordinal_quality.training_samples(docs, grades), passes=60)))
    assert all(got[3 * i].kept == (i % 3 == 2) for i in range(90, 120))
    assert not got[360].kept and not got[363].kept


def test_encoding_equals_merging_by_rank(spark):
    import base64

    import tiktoken
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, file)}
    plain = tiktoken.Encoding("plain", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    codec = byte_bpe.load_codec()
    ids, digests = by_id(byte_bpe.encode_documents(table(spark), codec)), by_id(byte_bpe.round_trip(table(spark), codec))
    for i, text in enumerate(TEXTS):
        want = plain.encode_ordinary(text or "")
        assert ids[3 * i].ids == want and digests[3 * i].n_tokens == len(want)
        assert digests[3 * i].ids_sha256 == hashlib.sha256(" ".join(map(str, want)).encode()).hexdigest()
        assert digests[3 * i].decoded_sha256 == hashlib.sha256((text or "").encode()).hexdigest()


def test_encoding_replaces_columns_of_its_own_names(spark):
    docs = table(spark, ["one two", None]).withColumnsRenamed({"kept": "n_tokens", "size": "Ids"})
    encoded = byte_bpe.encode_documents(docs, byte_bpe.load_codec())
    assert encoded.columns == ["doc_id", "text", "lang", "source", "n_chars", "n_words", "ids", "n_tokens", "ids_sha256", "decoded_sha256"]
    assert {len(r.ids) == r.n_tokens for r in encoded.collect()} == {True}


def test_trie_counts(spark):
    counter = trie_counts.load_counter()

    def best(piece):
        raw, states = piece.encode(), [(0.0, 0)]
        for end in range(1, len(raw) + 1):
            states.append(max((states[s][0] + counter.scores[raw[s:end]], states[s][1] - 1) for s in range(end) if raw[s:end] in counter.scores))
        return -states[-1][1]

    got = by_id(trie_counts.count_tokens(table(spark), counter))
    for i, text in enumerate(TEXTS):
        assert got[3 * i].n_tokens == sum(map(best, counter.split(text or "")))


def test_tool_calls(spark):
    # Invented chat turns: b waits for a, c and d wait for each other.
    call = lambda i, after, n: {"id": i, "name": "add", "arguments": {"n": n}, "after": after}
    asked = tool_chats.canonical({"text": "go", "tool_calls": [call("b", ["a"], 2), call("a", [], "x"), call("c", ["d"], 1), call("d", ["c"], 1)]})
    turns = [(1, 0, "user", None), (1, 1, "assistant", asked), (1, 2, "tool", '{"tool_call_id":"b","result":"3"}'),
             (1, 3, "tool", '{"tool_call_id":"z","result":"?"}')]
    tools = {"add": {"type": "object", "required": ["n"], "properties": {"n": {"type": "integer"}}}}
    rows = tool_chats.linked_chats(spark.createDataFrame(turns + turns[:2], "conv_id long, turn int, role string, text string"), tools).collect()
    got = {r.call_id: (r.step, r.status) for r in rows if r.call_id}
    assert got == {"a": (1, "arguments.n: not of type integer"), "b": (2, "ok"), "c": (1, "no order"), "d": (1, "no order"), "z": (1, "no call")}
    assert '{"call":{"arguments":{"n":2},"id":"b","name":"add"},"result":"3"}' in [r.json for r in rows]


def test_no_tool_call_is_lost(spark):
    # Invented calls with null and repeated ids, and a control character.
    pick = random.Random(8)
    turns, asked = [], []
    for turn in range(30):
        calls = [{"id": pick.choice([None, "a", "b", f"c{turn}"]), "name": "add", "arguments": {"n": f"{turn}.{i}\x1f\\u001f"}, "after": []} for i in range(3)]
        asked += [(turn % 4, turn, i, c["id"], c["arguments"]["n"]) for i, c in enumerate(calls)]
        turns.append((turn % 4, turn, "assistant", json.dumps({"text": "\x1f", "tool_calls": calls})))
    rows = tool_chats.linked_chats(spark.createDataFrame(turns, "conv_id long, turn int, role string, text string"), {"add": {}}).collect()
    used, expected = set(), []
    for conv, turn, _, call, n in sorted(asked, key=lambda x: x[:3]):
        expected.append((conv, turn, n, "no id" if call is None else "repeated id" if (conv, call) in used else "no result"))
        used.add((conv, call))
    found = [(r.conv_id, r.turn, json.loads(r.json)["call"]["arguments"]["n"], r.status) for r in rows if r.status != "message"]
    assert sorted(found) == sorted(expected)
    assert all("\\u001F" in r.json and json.loads(r.json) for r in rows)


@pytest.mark.parametrize("job", [near_duplicates.near_duplicates, repeated_passages.removed_bytes, quality_rules.measure_documents,
                                 near_duplicates.keep_one_of_each, repeated_passages.without_repeats, source_mixing.mix_documents])
def test_empty_tables(spark, job):
    assert job(spark.createDataFrame([], SCHEMA)).count() == 0
