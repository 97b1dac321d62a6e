"""Token files against the tokenizer itself, on odd rows and damaged files."""

from __future__ import annotations

import io
import os
import random
import zlib

import numpy as np
import pytest
import zstandard
from tokenizers import Tokenizer

from paramjoin.llm import token_files

FILE = os.path.join(os.environ["TOKENIZER_DIR"], token_files.TOKENIZER_FILE)


def ids_of(text):
    ids = Tokenizer.from_file(FILE).encode(text or "", add_special_tokens=False).ids
    return np.array([*ids, token_files.END_ID], "<u4").tobytes()


@pytest.mark.parametrize("known", [400_000, 10])
def test_words_encoded_once_give_the_same_ids(monkeypatch, known):
    monkeypatch.setattr(token_files, "KNOWN_WORDS", known)
    with open(FILE, "rb") as f:
        encoder = token_files.Encoder(f.read())
    parts = ["a", "é", " ", "  ", "\n", "\x1c", "\x85", "'s", "1", "²", "中", "!", "_", "<|endoftext|>", "\xa0", "word", "𝟙"]
    pick = random.Random(1)
    texts = ["".join(pick.choices(parts, k=pick.randrange(14))) for _ in range(20_000)]
    got = encoder.encode(texts[:9000]) + encoder.encode(texts[9000:])
    assert encoder.by_word and got == encoder._ids(texts) and len(encoder.known) <= known


def test_single_documents_are_read_alone():
    out = token_files.TokenFileWriter(7)
    tokens = [np.arange(n, dtype="<u4").tobytes() for n in (3, 1, 5000, 2)]
    for doc_id, data in zip((4, 9, 9, None), tokens):
        out.add(doc_id, data)
    blob = out.body() + token_files.LAST_BYTES
    file = token_files.TokenFile(io.BytesIO(blob))
    assert (len(file), file.number, list(file.find(9)), list(file.find(5)), file.doc_id(3)) == (4, 7, [1, 2], [], None)
    assert [file.tokens(i) for i in range(4)] == tokens and file.starts.tolist() == [0, 3, 4, 5004, 5006]
    assert zstandard.ZstdDecompressor().stream_reader(io.BytesIO(blob), read_across_frames=True).read() == b"".join(tokens)
    broken = bytearray(blob)
    broken[int(file.places[0]) + 12] ^= 1  # damaged on purpose
    other = token_files.TokenFile(io.BytesIO(bytes(broken)))
    assert other.tokens(1) == tokens[1]
    with pytest.raises((ValueError, zstandard.ZstdError)):
        other.tokens(0)
    with pytest.raises(ValueError):
        token_files.TokenFile(io.BytesIO(b"not a token file, but long enough"))


def test_odd_documents_come_back_in_order(spark, documents, odd_rows, tmp_path):
    path = str(tmp_path / "tokens")
    token_files.write_tokens(documents(odd_rows), path, FILE, file_bytes=500)
    read = token_files.read_tokens(spark, path)
    got = sorted(read.collect(), key=lambda r: (r.file, r.start))
    assert len({r.file for r in got}) > 2
    assert sorted(((r.doc_id, bytes(r.tokens)) for r in got), key=str) == sorted(((i, ids_of(t)) for i, t in odd_rows), key=str)
    ids = [r.doc_id for r in got]
    assert ids == sorted(ids, key=lambda i: (i is None, i or 0))
    places = sorted(token_files.token_places(read).collect(), key=lambda r: r.start)
    before = 0
    for row, place in zip(got, places, strict=True):
        assert tuple(place) == (row.doc_id, before, len(row.tokens) // 4, zlib.crc32(row.tokens))
        before += place.n_tokens
    asked = token_files.read_tokens(spark, path, [4, 9, 77]).select("doc_id").collect()
    assert sorted(r.doc_id for r in asked) == [4, 4, 9]


def test_no_documents_give_no_tokens(spark, documents, tmp_path):
    path = str(tmp_path / "tokens")
    token_files.write_tokens(documents([]), path, FILE)
    assert token_files.token_places(token_files.read_tokens(spark, path)).count() == 0
