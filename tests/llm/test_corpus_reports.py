"""Each corpus report, column by column, against a plain calculation over a folder of small tables.

All texts, credentials and languages in them are made up for these tests.
"""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from collections import Counter

import pytest
import sentencepiece
import xxhash

from paramjoin.llm import (fingerprints, language_id, license_scan, line_dedup, mixing, quality, secret_scan,
                           sentence_pieces, simhash_dedup, substring_dedup)

SPACE = "\x20\x09-\x0D"
LANGUAGES = {"aa": "tolu remi sako vanu peli moru kati", "bb": "schrunk bleft gwind thrack plosh drumf",
             "cc": "ñéa çouè üxi àlié êtu oñis"}


def sha(text: str | bytes) -> str:
    return hashlib.sha256(text.encode() if isinstance(text, str) else text).hexdigest()


def words(text: str) -> list[str]:
    return re.findall(f"[^{SPACE}]+", text)


def made_up_texts() -> dict[int, str | None]:
    pick = random.Random(11)
    tongues = list(LANGUAGES.values())

    def prose(n: int) -> str:
        known = tongues[pick.randrange(3)].split()
        return " ".join(pick.choice(known) + (str(pick.randrange(99)) if i % 2 else "") for i in range(n))
    texts: dict[int, str | None] = {i: prose(pick.randrange(40, 120)) for i in range(20, 90)}
    passage, line = prose(40), "One line that Many documents share"
    for i in range(20, 32):
        texts[i] = f"{texts[i]}\n  {line if i % 2 else line.upper()}\t\n{passage}\n{line}"
    for i in range(32, 40):
        texts[i] += pick.choice([" password: hunter22", " AKIA" + "A1B2C3D4" * 3, " " + "0123abcd" * 4, ' api_key="a.b=c/d+e"'])
        texts[i] += pick.choice([" Under the MIT License", " apache license, version 2", " CC-BY-NC and cc by nc"])
    for i in range(40, 46):
        texts[i] = "buy now $$$ " * 60
    texts |= {90: texts[50], 91: texts[50] + " end", 92: texts[60], -4: "ñ𝟙 é\x00▁ x", 0: "", 1: None, 2: " \n\t\n ", 3: "one",
              4: "1234 5678", 5: prose(3000), 6: "ab" * 300, 7: "short\nshort\nshort"}
    return texts


@pytest.fixture(scope="module")
def texts():
    return made_up_texts()


@pytest.fixture(scope="module")
def folder(spark, texts, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    lang = lambda t: next((k for k, w in LANGUAGES.items() if t and t.split(" ")[0].strip("0123456789") in w.split()), None)
    rows = [(i, t, lang(t), None if i % 7 == 0 else f"s{i % 4}", len(t or "")) for i, t in texts.items()]
    spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint") \
        .repartition(5).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(i, int("$$$" not in (t or ""))) for i, t in texts.items()], "doc_id bigint, quality int") \
        .write.parquet(f"{path}/labels.parquet")
    return path


def report(frame, columns: str) -> dict[int, tuple]:
    """The named columns by doc_id; they come first, in this order, and each document has one row."""
    names = columns.split()
    assert frame.columns[:len(names) + 1] == ["doc_id", *names]
    rows = frame.collect()
    got = {r["doc_id"]: tuple(r[1:len(names) + 1]) for r in rows}
    assert len(got) == len(rows)
    return got


def test_secret_report(spark, folder, texts):
    def want(text):
        spans = [("assign", m) for m in re.finditer(
            r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", text) if len(m[2]) >= 6]
        spans += [("access", m) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
        spans += [("hex", m) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
        counts = Counter(kind for kind, _ in spans)
        spans.sort(key=lambda s: s[1].start())
        return *(counts[k] for k in ("assign", "access", "hex")), sha(",".join(f"{k}:{m.start()}:{m.end()}" for k, m in spans))
    got = report(secret_scan.secret_report(spark, folder), "n_assign n_access n_hex base_sha256")
    assert got == {i: want(t or "") for i, t in texts.items()}
    assert sum(sum(row[:3]) for row in got.values()) >= 8


def test_line_dedup_report(spark, folder, texts):
    key = lambda line: re.sub("[A-Z]", lambda m: m[0].lower(), line.strip("\x20\x09\x0a\x0b\x0c\x0d"))
    first, holders = {}, Counter()
    for i in sorted(texts):
        for k in {key(line) for line in (texts[i] or "").split("\n")}:
            first.setdefault(k, i)
            holders[k] += 1
    want = {}
    for i, text in texts.items():
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 10 or holders[key(x)] < 2 or first[key(x)] == i]
        want[i] = len(lines), len(lines) - len(kept), sha("\n".join(kept))
    assert report(line_dedup.line_dedup_report(spark, folder), "n_lines n_dropped kept_sha256") == want


def test_mixing_report(spark, folder, texts):
    got = report(mixing.mixing_report(spark, folder), "size source_size target taken")
    source = {i: "none" if i % 7 == 0 else f"s{i % 4}" for i in texts}
    held, taken = Counter(), Counter()
    for i, text in texts.items():
        held[source[i]] += len(words(text or ""))
        taken[source[i]] += got[i][3]
    names = ["s0", "s1", "s2", "s3", "none"]
    weight = dict(zip(names, [3, 1, 2, 3, 1], strict=True))
    target, full = {}, set()
    while True:  # sources above twice their size stop there; the others share what is left
        left = 1.5 * sum(held.values()) - sum(2 * held[s] for s in full)
        total = sum(weight[s] for s in names if s not in full)
        target = {s: 2 * held[s] if s in full else left * weight[s] / total for s in names}
        above = {s for s in names if target[s] > 2 * held[s]}
        if not above:
            break
        full |= above
    for i, (size, source_size, goal, words_taken) in got.items():
        assert (size, source_size) == (len(words(texts[i] or "")), held[source[i]])
        assert goal == pytest.approx(target[source[i]], rel=1e-9)
        rate = goal / source_size
        assert words_taken in {size * int(rate), size * min(2, int(rate) + 1)}
    for s in names:
        assert abs(taken[s] - target[s]) <= max(len(words(t or "")) for i, t in texts.items() if source[i] == s)
    assert got == report(mixing.mixing_report(spark, folder), "size source_size target taken")


def test_substring_dedup_report(spark, folder, texts):
    seen, want = set(), {}
    for i in sorted(texts):
        data = (texts[i] or "").encode()
        gone = bytearray(len(data))
        for at in range(len(data) - 99):
            if data[at:at + 100] in seen:
                gone[at:at + 100] = b"\1" * 100
            seen.add(data[at:at + 100])
        want[i] = len(data), sum(gone), len(re.findall(b"\1+", gone)), sha(bytes(b for b, g in zip(data, gone, strict=True) if not g))
    assert report(substring_dedup.substring_dedup_report(spark, folder), "n_bytes n_removed n_spans kept_sha256") == want


def test_language_report(spark, folder, texts):
    got = report(language_id.language_report(spark, folder), "held_out lang_pred score")
    for i, (held_out, lang, score) in got.items():
        text = texts[i] or ""
        assert held_out == (zlib.crc32(str(i).encode()) % 4 == 2) and 0 <= score <= 1
        assert (lang == "und") == (not re.search(r"[^\W\d_]", text))
        own = [k for k, w in LANGUAGES.items() if text.split(" ")[0].strip("0123456789") in w.split()]
        assert not own or len(text) < 200 or lang == own[0]


def test_quality_report(spark, folder, texts):
    got = report(quality.quality_report(spark, folder),
                 "n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed kept")
    for i, row in got.items():
        text = texts[i] or ""
        own = words(text)
        windows = Counter(zip(own, own[1:], own[2:]))
        repeated = {j + k for j, w in enumerate(zip(own, own[1:], own[2:])) if windows[w] > 1 for k in range(3)}
        lines = [x for x in text.split("\n") if words(x)]
        failed = len(own) < 50 or 100 * len(repeated) > 50 * len(own)
        assert row[:6] == (len(own), sum(map(len, own)), len(re.findall("[#*$%&|<>]", text)),
                           len(lines) - len(set(lines)), len(repeated), failed), i
        assert not (failed and row[6])
    assert any(row[6] for row in got.values())


def test_near_duplicate_report(spark, folder, texts):
    prints = {}
    for i, text in texts.items():
        own = words(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        shingles = [" ".join(own[j:j + 4]) for j in range(max(1, len(own) - 3))] if own else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
        prints[i] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    group = {i: i for i in prints}
    for a in sorted(prints):
        for b in prints:
            if (prints[a] ^ prints[b]).bit_count() <= 4 and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    assert report(simhash_dedup.near_duplicate_report(spark, folder), "fingerprint component_id") == \
        {i: (f"{prints[i]:016x}", group[i]) for i in prints}


def test_piece_report(spark, folder, texts):
    model = sentencepiece.SentencePieceProcessor(
        model_file=os.path.join(os.environ["TOKENIZER_DIR"], sentence_pieces.MODEL_FILE))
    ids = {i: model.encode(t or "", add_bos=False, add_eos=True) for i, t in texts.items()}
    assert report(sentence_pieces.piece_report(spark, folder), "n_tokens ids_sha256 decoded_sha256") == \
        {i: (len(x), sha(" ".join(map(str, x))), sha(model.decode(x))) for i, x in ids.items()}


def test_licence_report(spark, folder, texts):
    phrases = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}
    got = report(license_scan.licence_report(spark, folder), "n_words n_base first_word last_word base_labels labels score")
    for i, row in got.items():
        own = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), texts[i] or ""))
        found = [(j, label) for p, label in phrases.items() for j in range(len(own)) if own[j:j + len(p.split())] == p.split()]
        places, labels = [j for j, _ in found], {label for _, label in found}
        assert row[:5] == (len(own), len(found), min(places, default=None), max(places, default=None), ",".join(sorted(labels))), i
        more = row[5].split(",") if row[5] else []
        assert labels <= set(more) and more == sorted(set(more)) and 0 <= row[6] <= 1


def test_fingerprint_report(spark, folder, texts):
    got = report(fingerprints.fingerprint_report(spark, folder),
                 "n_chars edited_sha256 fingerprint edited_fingerprint near_edited near_next")
    order = sorted(texts, reverse=True)
    prints: dict[str, str] = {}
    for i, following in zip(order, [*order[1:], order[0]], strict=True):
        text, other = texts[i] or "", texts[following] or ""
        half = len(text) // 2
        edited = text[:len(text) - half] + other[:half]
        n_chars, digest, own, changed, near_edited, near_next = got[i]
        assert (n_chars, digest) == (len(text), sha(edited)), i
        assert prints.setdefault(text, own) == own and prints.setdefault(edited, changed) == changed
        assert 0 <= near_edited <= 1 and 0 <= near_next <= 1
        assert near_edited == 1 or own != changed
        assert near_next == 1 or own != got[following][2]
