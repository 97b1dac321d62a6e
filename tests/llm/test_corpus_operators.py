"""Each corpus operator against a plain calculation on small made-up rows, and on odd rows."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
import xxhash
from sentencepiece import sentencepiece_model_pb2

from paramjoin.llm import (boosted_trees, fingerprints, language_id, license_scan, line_dedup, mixing, quality,
                           secret_scan, sentence_pieces, simhash_dedup, substring_dedup)
from paramjoin.llm import suffix_array as suffix_array_module
from paramjoin.llm.components import components
from paramjoin.llm.groups import with_smallest
from paramjoin.llm.suffix_array import common_prefixes, suffix_array

WORDS = "the of and river stone light water paper house green walks under over quiet early seven".split()


def prose(seed: int, n: int) -> str:
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS) + str(pick.randrange(30)) for _ in range(n))


def by_id(df, column):
    return {r["doc_id"]: r[column] for r in df.collect()}


# Secrets: the credentials below are invented for these tests.

def test_strong_secrets_follow_the_plain_patterns():
    pick = random.Random(1)
    parts = ['token: ', 'PASSWORD="', 'api_key=', 'abc', 'AKIA', 'A1B2C3D4E5F6G7H8', '0123456789abcdef', ' ', '"', '\n', 'é']
    for _ in range(300):
        text = "".join(pick.choice(parts) for _ in range(14))
        want = [("assign", *m.span()) for m in re.finditer(
            r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", text)
            if len(m[2]) >= 6]
        want += [("access", *m.span()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
        want += [("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
        got = [f for f in secret_scan.find_secrets(text) if f[0] in ("assign", "access", "hex")]
        assert sorted(got) == sorted(want)


def test_weak_parts_need_a_partner_in_their_scope():
    loose = "Zx9" * 12
    kinds = lambda text: [k for k, _, _ in secret_scan.find_secrets(text)]
    assert kinds(f"user = maria\nkey {loose}\nhttps://db.example.com/x") == ["identifier", "loose_secret", "endpoint"]
    assert kinds(f"user = maria\n\nkey {loose}") == []
    assert kinds(f"user = maria {'far ' * 100} {loose}") == []
    assert kinds("see https://example.com/page") == [] and kinds(f"only {loose}") == [] and kinds("login: bob") == []


@pytest.mark.parametrize("name", ["AWS_SECRET_ACCESS_KEY=", "AccountKey="])
def test_a_secret_right_after_its_name_is_found(name):
    loose = "Zx9/" * 10
    text = f"AKIA{'A1B2' * 4}\n{name}{loose}"
    assert ("loose_secret", len(text) - 40, len(text)) in secret_scan.find_secrets(text)


def test_an_endpoint_beside_a_hex_secret_is_found():
    kinds = lambda text: [k for k, _, _ in secret_scan.find_secrets(text)]
    assert kinds(f"https://db.example.com/x {'0a1b' * 8}") == ["endpoint", "hex"]
    assert kinds(f"https://example.com/{'0a1b' * 8} and https://example.com/y") == ["hex"]


# Lines

def shared_lines_dropped(rows):
    strip = " \t\n\x0b\x0c\r"
    key = lambda line: re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(strip))
    first = {}
    for doc, text in rows:
        for line in (text or "").split("\n"):
            if len(key(line)) >= 10:
                first[key(line)] = min(first.get(key(line), doc), doc)
    return {doc: "\n".join(x for x in (text or "").split("\n") if first.get(key(x), doc) == doc) for doc, text in rows}


def test_shared_lines_stay_in_the_first_document(documents):
    pick = random.Random(2)
    lines = [prose(i, 3) for i in range(30)] + ["short", "", "Ünïcödé x", "ÄÖÜäöüß123"]
    rows = [(i, "\n".join(pick.choice([str.upper, str, " {}\t".format])(pick.choice(lines)) for _ in range(pick.randrange(9))))
            for i in range(60)]
    rows = [(i, t.replace("ÜNÏCÖDÉ", "Ünïcödé")) for i, t in rows]
    # A filter of few bits raises many false alarms, which must not change the result.
    for bits in (20, 29):
        got = line_dedup.dedup_lines(documents(rows), filter_bits=bits).select("row.doc_id", "lines.kept")
        assert by_id(got, "kept") == shared_lines_dropped(rows)


# Mixing

def test_targets_stop_at_twice_the_source_and_reshare_the_rest(spark):
    sizes = {None: 400, "a": 10, "b": 1000, "c": 300, "d": 500}
    rows = spark.createDataFrame([(s, n) for s, n in sizes.items()], "source string, size bigint")
    got = {r.source: r.target for r in mixing.source_targets(rows).collect()}
    weight = {"a": 3, "b": 1, "c": 2, "d": 3, None: 1}
    want, free = {}, set(sizes)
    while True:
        left = 1.5 * sum(sizes.values()) - sum(want.values())
        over = {s for s in free if left * weight[s] / sum(weight[x] for x in free) > 2 * sizes[s]}
        if not over:
            break
        want |= {s: 2 * sizes[s] for s in over}
        free -= over
    want |= {s: left * weight[s] / sum(weight[x] for x in free) for s in free}
    assert got == pytest.approx(want)


def test_mix_meets_targets_and_repeats(documents):
    docs = documents([(i, prose(i, 1 + i % 40)) for i in range(900)])
    run = lambda: mixing.mix_sources(docs, mixing.word_count(), ["doc_id"]).select(
        "row.doc_id", "row.source", "size", "target", "copies").toPandas().sort_values("doc_id", ignore_index=True)
    got = run()
    assert got.equals(run()) and got.copies.between(0, 2).all()
    for _, own in got.groupby("source"):
        assert abs((own["size"] * own.copies).sum() - own.target.iloc[0]) <= 2 * own["size"].max()


def test_mix_is_the_same_with_too_many_sources_to_broadcast(documents, monkeypatch):
    docs = documents([(i, prose(i, 1 + i % 9)) for i in range(200)] + [(None, "no source"), (None, None)])
    run = lambda: sorted(mixing.mix_sources(docs, mixing.word_count(), ["doc_id", "text"])
                         .selectExpr("coalesce(row.doc_id, -1)", "size", "target", "copies").collect())
    want = run()
    monkeypatch.setattr(mixing, "MOST_BROADCAST", 1)
    monkeypatch.setattr(mixing, "BLOCK", 7)
    assert len(want) == 202 and run() == want


def test_smallest_value_of_a_large_group(spark):
    rows = spark.range(2000).selectExpr("if(id % 3 = 0, 'hot', concat('k', id % 500)) as k", "5000 - id as v")
    want = {}
    for k, v in rows.collect():
        want[k] = min(want.get(k, v), v)
    got = with_smallest(rows, "k", "v", "least").collect()
    assert len(got) == 2000 and all(r.least == want[r.k] for r in got)


# Repeated byte strings

@pytest.mark.parametrize("whole_buckets", [suffix_array_module.MOST_WHOLE_BUCKETS, 3, 0])
def test_suffix_array_and_common_prefixes(monkeypatch, whole_buckets):
    monkeypatch.setattr(suffix_array_module, "MOST_WHOLE_BUCKETS", whole_buckets)
    pick = np.random.default_rng(3)
    for _ in range(200):
        text = pick.integers(1, pick.integers(2, 6), pick.integers(1, 70))
        plain = text.tolist()
        order = sorted(range(len(plain)), key=lambda i: plain[i:])
        assert suffix_array(text).tolist() == order
        shared = common_prefixes(text, np.array(order))
        for a, b in zip(order, order[1:]):
            assert shared[b] == len(os.path.commonprefix([plain[a:], plain[b:]]))


def without_repeats(rows, length):
    seen, out = set(), {}
    for doc, text in sorted(rows):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - length + 1):
            part = data[i:i + length]
            if part in seen:
                gone[i:i + length] = b"\1" * length
            seen.add(part)
        out[doc] = bytes(b for b, g in zip(data, gone) if not g)
    return out


@pytest.mark.parametrize("length,gram", [(100, 24), (12, 5)])
def test_repeated_strings_go(documents, length, gram):
    pick = random.Random(length)
    passages = [prose(i, 14 if length == 100 else 3) for i in range(12)]
    rows = []
    for i in range(80):
        parts = [pick.choice(passages) if pick.random() < 0.5 else prose(1000 + 10 * i + k, 6) for k in range(5)]
        text = pick.choice([" ", ""]).join(parts)
        at = pick.randrange(len(text))
        rows.append((i, text[:at] + pick.choice(["", "é"]) + text[at + 1:]))
    rows += [(90, "ab" * 300), (91, "a" * 350), (92, "b" + "a" * 150), (93, rows[3][1]), (94, rows[3][1]), (95, None)]
    got = substring_dedup.dedup_substrings(documents(rows), length=length, gram=gram)
    assert {k: bytes(v) for k, v in by_id(got.select("row.doc_id", "bytes.kept"), "kept").items()} \
        == without_repeats(rows, length)


def test_no_task_sorts_a_large_group_of_sections(documents, monkeypatch):
    most, shards = 2000, substring_dedup._shards

    def watched(length):
        def run(batches):
            sizes = Counter()

            def seen():
                for batch in batches:
                    for part in batch.to_pylist():
                        sizes[part["least"]] += len(part["bytes"])
                        assert sizes[part["least"]] <= most
                    yield batch
            yield from shards(length)(seen())
        return run

    monkeypatch.setattr(substring_dedup, "SHARD_BYTES", most)
    monkeypatch.setattr(substring_dedup, "_shards", watched)
    passage = prose(1, 30)
    rows = [(i, prose(100 + i, 20) + passage + prose(200 + i, 20 + i % 5)) for i in range(60)]
    rows += [(60, "ab" * 3000), (61, rows[5][1]), (62, "b" * 150 + "ab" * 90), (63, None)]
    got = substring_dedup.dedup_substrings(documents(rows + rows[:3]).repartition(5)).select("row.doc_id", "bytes.kept")
    assert {k: bytes(v) for k, v in by_id(got, "kept").items()} == without_repeats(rows, 100)


@pytest.mark.parametrize("parts", [1, 3])
def test_repeated_rows_are_one_document(documents, parts):
    own, other = prose(1, 40), prose(2, 40)
    rows = [(1, own), (None, other), (2, own)] * 3
    got = substring_dedup.dedup_substrings(documents(rows).coalesce(1) if parts == 1 else documents(rows).repartition(parts))
    kept = sorted((r.doc_id or 0, bytes(r.kept).decode()) for r in got.select("row.doc_id", "bytes.kept").collect())
    assert kept == [(0, other)] * 3 + [(1, own)] * 3 + [(2, "")] * 3


def test_sections_settle_alike_in_batches_of_any_size():
    pick = np.random.default_rng(11)
    rows = sorted({tuple(r) for r in pick.integers(0, 4, (300, 6)).tolist()})
    table = pa.table({n: pa.array([r[i] for r in rows], pa.int64()) for i, n in enumerate(
        ["least", "digest", "id", "tie", "start", "stop"])}).append_column("inner", pa.array([r[0] == 3 for r in rows]))
    settle = lambda size: [r for b in substring_dedup._classes(table.to_batches(size)) for r in b.to_pylist()]
    key = lambda r: sorted(map(str, r))
    assert len(settle(1000)) > 100 and all(key(settle(n)) == key(settle(1000)) for n in (1, 2, 7, 50))


# Language

def test_language_of_held_out_texts(spark):
    letters = {"aa": "abcdeiou nrst", "bb": "éàçbcdeiou lmnp", "cc": "xyzwkvqu aei"}
    pick = random.Random(4)
    rows = [(i, "".join(pick.choices(letters[lang], k=120)), lang) for i, lang in enumerate(list(letters) * 40)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    model = language_id.train(docs.where("doc_id % 4 != 0"))
    got = language_id.predict_language(docs.where("doc_id % 4 = 0"), model).select("row.lang", "lang_pred", "score").collect()
    assert all(r.lang == r.lang_pred and 0 <= r.score <= 1 for r in got)


def test_code_lengths_are_those_of_one_tree():
    text = "abracadabra abracad"
    keys, n = np.unique(language_id.grams([next(language_id.pieces([text]))[1]])[0][language_id.ORDER:], return_counts=True)
    levels = language_id._levels({"x": (keys, n)})
    data = b"\n" * language_id.ORDER + text.encode()
    follow = defaultdict(Counter)
    for at in range(language_id.ORDER, len(data)):
        for order in range(language_id.ORDER + 1):
            follow[data[at - order:at]][data[at]] += 1

    def bits(context, symbol):
        own = follow.get(context)
        rest = lambda: bits(context[1:], symbol) if context else 8.0
        if own is None:
            return rest()
        total = sum(own.values()) + len(own)
        return np.log2(total / own[symbol]) if own[symbol] else np.log2(total / len(own)) + rest()

    other = "cadabra braz!"
    data = b"\n" * language_id.ORDER + other.encode()
    want = [bits(data[at - language_id.ORDER:at], data[at]) for at in range(language_id.ORDER, len(data))]
    got = language_id.code_lengths(levels, language_id.grams([next(language_id.pieces([other]))[1]])[0][language_id.ORDER:])[:, 0]
    assert got == pytest.approx(want, rel=1e-4)


def test_long_texts_score_the_same_in_blocks(spark, monkeypatch):
    model = (["aa", "bb"], language_id._levels(
        {lang: np.unique(language_id.grams([next(language_id.pieces([text]))[1]])[0][language_id.ORDER:], return_counts=True)
         for lang, text in (("aa", prose(1, 3000)), ("bb", prose(2, 3000)[::-1]))}))
    texts = pa.array([prose(3, 2000), None, "é" * 301, "", prose(4, 900)[::-1], "x"])

    whole = language_id._score(*model, texts)
    monkeypatch.setattr(language_id, "BLOCK_BYTES", 97)
    cut = language_id._score(*model, texts)
    assert cut.field("lang") == whole.field("lang")
    assert cut.field("score").to_pylist() == pytest.approx(whole.field("score").to_pylist())
    assert max(len(b"".join(data)) for _, data in language_id.blocks(texts.to_pylist()[:1])) <= 97 + language_id.ORDER


# Quality

def test_statistics_of_a_text():
    text = "a b c\nx # é\na b c\n \n \nx # é q a b c"
    n = dict(zip(quality.COUNTS, quality.statistics(text.encode())))
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = Counter(zip(words, words[1:], words[2:]))
    again = {i + k for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1 for k in range(3)}
    assert n == {"n_words": len(words), "word_chars": sum(map(len, words)), "n_symbols": 2, "n_dup_lines": 1,
                 "n_repeat_words": len(again)}


def test_trees_learn_and_keep_their_signs():
    pick = np.random.default_rng(6)
    rows = pick.random((1500, 3))
    labels = ((rows[:, 0] - rows[:, 1] + 0.3 * np.sin(9 * rows[:, 2]) + 0.2 * pick.normal(size=1500)) > 0).astype(int)
    trees = boosted_trees.fit(rows, labels, [1, -1, 0])
    assert ((boosted_trees.predict(trees, rows) > 0) == labels).mean() > 0.85
    for feature, sign in ((0, 1), (1, -1)):
        grid = np.repeat(pick.random((50, 3)), 40, axis=0)
        grid[:, feature] = np.tile(np.linspace(0, 1, 40), 50)
        assert (sign * np.diff(boosted_trees.predict(trees, grid).reshape(50, 40), axis=1) >= -1e-9).all()


# Near-duplicates

def test_keys_meet_for_up_to_four_errors():
    pick = np.random.default_rng(7)
    a = pick.integers(0, 1 << 63, 400, dtype=np.uint64)
    b = a.copy()
    for i in range(400):
        for bit in pick.choice(64, i % 5, replace=False):
            b[i] ^= np.uint64(1) << np.uint64(bit)
    errors = simhash_dedup.golay_errors()
    met = []
    for prints in (a, b):
        keys = defaultdict(set)
        for row, key in zip(*(x.tolist() for x in simhash_dedup.golay_keys(prints, errors))):
            keys[row].add(key)
        met.append(keys)
    assert all(met[0][i] & met[1][i] for i in range(400))


def test_groups_are_components_of_near_fingerprints(documents):
    rows, pick = [], random.Random(8)
    for i in range(40):
        words = prose(i, 200).split()
        for _ in range(pick.randrange(1, 8)):
            changed = list(words)
            for _ in range(pick.randrange(3)):
                changed[pick.randrange(200)] = "changed"
            rows.append((len(rows), " ".join(changed)))
    rows += [(500, None), (501, " "), (502, "One two"), (503, "one  TWO")]

    def plain(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        if not words:
            return 0
        h = [xxhash.xxh64_intdigest(" ".join(words[i:i + 4]), 42) for i in range(max(1, len(words) - 3))]
        return sum(1 << b for b in range(64) if 2 * sum(x >> b & 1 for x in h) > len(h))

    prints = {i: plain(t) for i, t in rows}
    name = {i: i for i in prints}
    for _ in range(len(rows)):
        new = {i: min(name[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 4) for i in prints}
        if new == name:
            break
        name = new
    got = simhash_dedup.near_duplicates(documents(rows))
    assert {r.doc_id: (r.fingerprint % (1 << 64), r.component_id) for r in got.collect()} == {
        i: (prints[i], name[i]) for i in prints}


def test_long_chains_are_one_component(spark):
    links = [(i + 1, i) for i in range(0, 200)] + [(i, 300) for i in range(301, 340)]
    got = {r.node: r.component for r in components(spark.createDataFrame(links, "high bigint, low bigint")).collect()}
    assert got == {i: 0 for i in range(1, 201)} | {i: 300 for i in range(301, 340)}


# Pieces

def model_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], sentence_pieces.MODEL_FILE)


def test_pieces_equal_the_library_and_tile_the_text(documents, odd_rows):
    library = sentencepiece.SentencePieceProcessor(model_file=model_file())
    rows = list({i: (i, t) for i, t in odd_rows if i is not None}.values())
    for r in sentence_pieces.encode_pieces(documents(rows), model_file()).collect():
        text = dict(rows)[r.doc_id] or ""
        assert r.ids == library.encode(text, add_eos=True) and r.decoded == library.decode(r.ids)
        data = text.encode()
        assert b"".join(data[a:b] for a, b in zip(r.begins, r.ends)) == data


def test_encoded_texts_leave_in_small_batches():
    texts = [prose(i, 4_000) for i in range(30)] + [None, ""]
    library = sentencepiece.SentencePieceProcessor(model_file=model_file())
    given = pa.record_batch([pa.array(range(32)), pa.array(texts)], names=["doc_id", "text"])
    got = list(sentence_pieces.encoded_batches(sentence_pieces.Encoder(model_file()), iter([given])))
    assert max(sum(len(t) for t in b.column("decoded").to_pylist()) for b in got) < 400_000
    rows = [r for b in got for r in b.to_pylist()]
    assert [r["doc_id"] for r in rows] == list(range(32))
    assert [r["ids"] for r in rows] == [library.encode(t or "", add_eos=True) for t in texts]


def test_character_map_leads_back_to_the_source():
    rules = sentencepiece_model_pb2.ModelProto.FromString(
        sentencepiece.SentencePieceNormalizer(rule_name="nmt_nfkc").serialized_model_proto()).normalizer_spec
    model = sentencepiece_model_pb2.ModelProto.FromString(open(model_file(), "rb").read())
    model.normalizer_spec.CopyFrom(rules)
    model.normalizer_spec.add_dummy_prefix = True
    encoder = sentence_pieces.Encoder("", model.SerializeToString())
    text = " ﬁne  Ａ　x ½ "
    ids, begins, ends = encoder.encode(text)
    parts = [(encoder.processor.id_to_piece(i), text.encode()[a:b].decode()) for i, a, b in zip(ids, begins, ends)]
    assert parts[0][1].strip() == "ﬁne" and parts[1][1].strip() == "Ａ" and ("2", "½") in parts


# Licences

def test_phrases_are_found_wherever_they_stand():
    automaton = license_scan.LicenceAutomaton()
    pick = random.Random(9)
    pool = "under the mit license apache version 2 cc by nc software is of permission granted".split()
    phrases = {tuple(p.split()): label for p, label in license_scan.PHRASES.items()}
    for _ in range(300):
        text = [pick.choice(pool) for _ in range(60)]
        text[20:24] = ["under", "the", "mit", "license"]
        want = sorted((i, label) for i in range(60) for p, label in phrases.items() if tuple(text[i:i + len(p)]) == p)
        assert sorted(automaton.scan([w.encode() for w in text])[0]) == want


def test_reworded_notices_are_found(documents):
    notice = license_scan.NOTICES["mit"].replace("free of charge", "at no cost")
    rows = [(1, f"{prose(1, 50)}\n{notice}\n{prose(2, 50)}"), (2, "permission to use the software"), (3, None)]
    got = by_id(license_scan.find_licences(documents(rows)), "found")
    assert [n.label for n in got[1].notices] == ["mit"] and 45 <= got[1].notices[0].start <= 60
    assert got[2].notices == [] and got[3].n_words == 0


def test_a_notice_that_repeats_its_own_words_and_names_an_organisation():
    two = """Redistribution and use in source and binary forms, with or without modification, are permitted provided
        that the following conditions are met: 1. Redistributions of source code must retain the above copyright notice,
        this list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above
        copyright notice, this list of conditions and the following disclaimer in the documentation and/or other
        materials provided with the distribution."""
    three = two + """ 3. Neither the name of Example Inc. nor the names of its contributors may be used to endorse or
        promote products derived from this software without specific prior written permission."""
    automaton = license_scan.LicenceAutomaton()
    found = lambda text: [(m.label, m.start) for m in automaton.scan(license_scan.words(text.encode()))[1]]
    size = len(license_scan.words(three.encode()))
    assert found(three) == [("bsd-3", 0)] and found(two) == [("bsd-2", 0)]
    assert found(f"{three}\n{three}") == [("bsd-3", 0), ("bsd-3", size)]
    assert found(f"the above copyright notice, this list of conditions\n{three}") == [("bsd-3", 8)]
    assert found(f"{license_scan.NOTICES['mit']} " * 3) == [
        ("mit", i * automaton.sizes["mit"]) for i in range(3)]


# Fingerprints

def test_collision_rate_is_the_weighted_jaccard_similarity():
    pick = random.Random(10)
    sampler = fingerprints.Sampler(3000)
    for k in range(4):
        a = {b"%d %d" % (k, i): pick.randrange(1, 6) for i in range(40)}
        b = {b"%d %d" % (k, i): pick.randrange(1, 6) if i % 2 else a.get(b"%d %d" % (k, i), 3) for i in range(10, 50)}
        alike = sum(min(a.get(t, 0), b.get(t, 0)) for t in a | b) / sum(max(a.get(t, 0), b.get(t, 0)) for t in a | b)
        assert np.mean(np.equal(*sampler.signatures([a, b]))) == pytest.approx(alike, abs=0.04)


def test_each_document_meets_the_next(documents):
    rows = [(3 * i, prose(i, 5 + i % 30)) for i in range(100)]
    order = sorted(rows, reverse=True)
    want = {}
    for (doc, text), (_, after) in zip(order, order[1:] + order[:1]):
        text = text[:len(text) - len(text) // 2] + after[:len(text) // 2]
        want[doc] = hashlib.sha256(text.encode()).hexdigest()
    assert by_id(fingerprints.edit_response(documents(rows)), "edited_sha256") == want


# All operators

OPERATORS = {
    "secrets": secret_scan.secret_findings,
    "lines": line_dedup.dedup_lines,
    "strings": substring_dedup.dedup_substrings,
    "mix": lambda docs: mixing.mix_sources(docs, mixing.word_count(), ["doc_id", "text"]),
    "language": lambda docs: language_id.predict_language(docs, language_id.train(docs)),
    "quality": lambda docs: quality.judge(docs, quality.train(docs, docs.selectExpr("doc_id", "doc_id % 2 as quality"))),
    "near-duplicates": simhash_dedup.near_duplicates,
    "pieces": lambda docs: sentence_pieces.encode_pieces(docs, model_file()),
    "licences": license_scan.find_licences,
    "fingerprints": fingerprints.document_fingerprints,
    "edits": fingerprints.edit_response,
}


@pytest.mark.parametrize("name", OPERATORS)
def test_odd_and_empty_tables(documents, odd_rows, name):
    assert OPERATORS[name](documents(odd_rows)).count() == len(odd_rows)
    assert OPERATORS[name](documents([])).collect() == []


# Made-up secrets and public licence notices

def test_a_part_is_not_its_own_partner():
    token = "Zx9" * 12
    kinds = lambda text: [k for k, _, _ in secret_scan.find_secrets(text)]
    assert kinds(f"client_id={token}") == []
    assert kinds(f"client_id={token} and {token[::-1]}") == ["identifier", "loose_secret"]
    assert kinds(f"user: maria\nhttps://example.com/{token}") == []


@pytest.mark.parametrize("label", sorted(license_scan.NOTICES))
def test_each_notice_has_its_own_label(label):
    text = "// some code\n" + license_scan.NOTICES[label] + "\nint main() { return 0; }"
    _, found = license_scan.LicenceAutomaton().scan(license_scan.words(text.encode()))
    assert [m.label for m in found] == [label] and found[0].cover == 1


def test_near_duplicates_of_a_table_with_id_as_its_key(spark):
    docs = spark.createDataFrame([(1, prose(1, 60)), (2, prose(1, 60)), (3, prose(2, 60))], "id long, text string")
    assert {r.id: r.component_id for r in simhash_dedup.near_duplicates(docs, id_col="id").collect()} == {1: 1, 2: 1, 3: 3}
