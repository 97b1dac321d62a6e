"""Token ids of documents in seekable zstandard files.

Each document's ids, as little-endian unsigned 32-bit numbers, are an
independent zstandard frame with its own checksum. The ids of a file's
documents follow in a skippable frame, and the file ends with the seek table of
the public seekable format: compressed size, size and checksum of every frame.
A reader finds a document in the table and decompresses that frame alone; any
zstandard tool decompresses the whole file.

Documents stand in ascending order of their id, within each file and from file
to file; those without an id come last. Spark writes each file as one record
of raw bytes, so a lost task leaves no half-written file behind and every
storage that Spark writes to will do. A file closes at about FILE_BYTES.
"""

from __future__ import annotations

import io
import json
import os
import re
import struct
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, pairwise
from typing import BinaryIO

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from paramjoin.llm.documents import read_documents
from paramjoin.session import checkpoint_root, job_dir

TOKENIZER_FILE = "byte_bpe_50k.json"
END_ID = 0
FILE_BYTES = 32 << 20
#: Texts are encoded together up to this many characters at a time.
BATCH_CHARS = 2 << 20
#: A tokenizer remembers the ids of so many words: the first it meets, so mostly the common ones.
KNOWN_WORDS = 400_000

# Magic numbers of the seekable format: its skippable frame for the table, one for other data, and the last four bytes.
TABLE_FRAME, INDEX_FRAME, LAST_BYTES = 0x184D2A5E, 0x184D2A5D, b"\xb1\xea\x92\x8f"
CHECKSUMS = 1 << 7

#: A byte-level tokenizer always starts a new word at a space before one of these characters.
_WORD_START = re.compile("""\x20(?=[!-~À-ÖØ-öø-ɏ])""")
_BYTE_LEVEL = {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}


class Encoder:
    """A tokenizer that encodes each distinct word once, where words don't influence one another."""

    def __init__(self, blob: bytes):
        self.tokenizer = Tokenizer.from_buffer(blob)
        rules = json.loads(blob)
        before = rules["pre_tokenizer"] or {}
        self.by_word = not (rules["normalizer"] or rules["truncation"] or rules["padding"] or rules["post_processor"]) \
            and all(before.get(k) == v for k, v in _BYTE_LEVEL.items())
        vocabulary = self.tokenizer.get_vocab()
        #: Whether an id begins with a space, by id; the vocabulary writes a space as Ġ.
        self.spaced = np.zeros(max(vocabulary.values(), default=0) + 1, bool)
        self.spaced[[i for token, i in vocabulary.items() if token[:1] == "Ġ"]] = True
        self.known: dict[str, bytes] = {}

    def _ids(self, texts: list[str]) -> list[bytes]:
        return [np.array(e.ids, "<u4").tobytes() for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _words(self, words: list[str]) -> Iterator[tuple[str, bytes]]:
        """Each word with its ids after a space. Words without a space inside are encoded as one text."""
        inside = [w for w in words if " " in w]
        yield from zip(inside, self._ids([" " + w for w in inside]), strict=True)
        plain = [w for w in words if " " not in w]
        if plain:
            ids = self._ids([" " + " ".join(plain)])[0]
            cuts = [*(4 * np.flatnonzero(self.spaced[np.frombuffer(ids, "<u4")])).tolist(), len(ids)]
            yield from zip(plain, (ids[a:b] for a, b in pairwise(cuts)), strict=True)

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as bytes."""
        if not self.by_word:
            return self._ids(texts)
        cut = [_WORD_START.split(t) for t in texts]
        firsts = self._ids([words.pop(0) for words in cut])
        words = pa.array(list(chain.from_iterable(cut)), pa.string()).dictionary_encode()
        if not len(words):
            return firsts
        distinct = words.dictionary.to_pylist()
        new = [w for w in distinct if w not in self.known]
        self.known.update(self._words(new))
        ids = pa.array([self.known[w] for w in distinct], pa.large_binary()).take(words.indices)
        for word in new[:max(0, len(self.known) - KNOWN_WORDS)]:
            del self.known[word]
        _, starts, data = ids.buffers()
        cuts = np.frombuffer(starts, np.int64)[np.cumsum([0, *map(len, cut)])].tolist()
        data = memoryview(data)
        return [b"".join((first, data[a:b])) for first, (a, b) in zip(firsts, pairwise(cuts), strict=True)]


@lru_cache(maxsize=1)
def _encoder(blob: bytes) -> Encoder:
    """The tokenizer that a worker process keeps from task to task."""
    return Encoder(blob)


def _frame(magic: int, data: bytes) -> bytes:
    return struct.pack("<II", magic, len(data)) + data


class TokenFileWriter:
    """Collects the frames of one file. `number` orders the files of one corpus."""

    def __init__(self, number: int):
        self.number, self.frames, self.table, self.ids, self.size = number, [], [], [], 0
        self.zstd = zstandard.ZstdCompressor(write_checksum=True)

    def _add(self, frame: bytes, data: bytes) -> None:
        self.frames.append(frame)
        self.table.append((len(frame), len(data), xxhash.xxh64_intdigest(data) & 0xFFFFFFFF))
        self.size += len(frame)

    def add(self, doc_id: int | None, tokens: bytes) -> None:
        """Append one document; ids ascend, missing ones come last."""
        self._add(self.zstd.compress(tokens), tokens)
        self.ids.append(doc_id)

    def body(self) -> bytes:
        """The whole file but for LAST_BYTES."""
        known = [i for i in self.ids if i is not None]
        self._add(_frame(INDEX_FRAME, struct.pack("<Q", self.number) + np.array(known, "<i8").tobytes()), b"")
        table = np.array(self.table, "<u4").tobytes() + struct.pack("<IB", len(self.table), CHECKSUMS)
        return b"".join([*self.frames, _frame(TABLE_FRAME, table + LAST_BYTES)[:-len(LAST_BYTES)]])


class TokenFile:
    """Reads single documents from an open token file: anything with seek and read."""

    def __init__(self, file: BinaryIO):
        self.file = file
        file.seek(-9, os.SEEK_END)
        n, flags, last = struct.unpack("<IB4s", file.read(9))
        if last != LAST_BYTES or flags != CHECKSUMS:
            raise ValueError("not a token file")
        file.seek(-9 - 12 * n, os.SEEK_END)
        self.table = np.frombuffer(file.read(12 * n), "<u4").reshape(-1, 3)
        self.places = np.cumsum(self.table[:, 0], dtype=np.int64) - self.table[:, 0]
        #: Number of ids of all documents before each one, and of all.
        self.starts = np.r_[0, np.cumsum(self.table[:-1, 1], dtype=np.int64)] // 4
        file.seek(self.places[-1] + 8)
        index = file.read(int(self.table[-1, 0]) - 8)
        self.number = struct.unpack_from("<Q", index)[0]
        self.ids = np.frombuffer(index, "<i8", offset=8)

    def __len__(self) -> int:
        return len(self.table) - 1

    def doc_id(self, i: int) -> int | None:
        return int(self.ids[i]) if i < len(self.ids) else None

    def find(self, doc_id: int) -> range:
        """Places of the documents with this id."""
        return range(*(int(np.searchsorted(self.ids, doc_id, side)) for side in ("left", "right")))

    def tokens(self, i: int) -> bytes:
        """The ids of the document at a place, checked against the table."""
        self.file.seek(self.places[i])
        data = zstandard.ZstdDecompressor().decompress(self.file.read(int(self.table[i, 0])))
        if xxhash.xxh64_intdigest(data) & 0xFFFFFFFF != self.table[i, 2]:
            raise ValueError(f"document {i} of a token file is damaged")
        return data


def _encoded(encoder: Encoder, batch: pa.RecordBatch) -> Iterator[tuple[int | None, bytes]]:
    """Each document's id and token ids, a bounded number of characters at a time."""
    ids, texts, size = [], [], 0
    for doc_id, text in zip(batch.column(0), batch.column(1)):
        ids.append(doc_id.as_py())
        texts.append(text.as_py() or "")
        size += len(texts[-1])
        if size >= BATCH_CHARS:
            yield from zip(ids, encoder.encode(texts), strict=True)
            ids, texts, size = [], [], 0
    yield from zip(ids, encoder.encode(texts), strict=True)


def write_tokens(docs: DataFrame, path: str, tokenizer_file: str, end_id: int = END_ID,
                 file_bytes: int = FILE_BYTES, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode every whole text and write its ids, then `end_id`, as token files in the folder `path`.

    A missing or empty text gives the end id alone. Documents that share an id
    stand in an order of their texts' hash; repeated rows are all written. An
    empty table gives no file. The tokenizer file is read here and sent to the
    tasks with the code.
    """
    with open(tokenizer_file, "rb") as f:
        shared = docs.sparkSession.sparkContext.broadcast(f.read())
    last = struct.pack("<I", end_id)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, out = _encoder(shared.value), TokenFileWriter(TaskContext.get().partitionId() << 32)
        for batch in batches:
            for doc_id, tokens in _encoded(encoder, batch):
                out.add(doc_id, tokens + last)
                if out.size >= file_bytes:
                    yield pa.record_batch([pa.array([out.body()])], names=["file"])
                    out = TokenFileWriter(out.number + 1)
        if out.ids:
            yield pa.record_batch([pa.array([out.body()])], names=["file"])

    order = [F.col("id").isNull(), F.col("id"), F.xxhash64("content")]
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("content"))
    files = rows.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(run, "file binary")
    # One record a file: the writer's line separator is what the format puts at a file's end.
    files.select(F.col("file").cast("string")).write \
        .option("maxRecordsPerFile", 1).option("encoding", "ISO-8859-1") \
        .option("lineSep", LAST_BYTES.decode("latin-1")).text(path)


def read_tokens(spark: SparkSession, path: str, doc_ids: list[int] | None = None) -> DataFrame:
    """(doc_id, file, start, tokens) of all documents in the token files of a folder, or of those asked for.

    `file` numbers the files in the documents' order, with gaps; `start` counts
    the ids before the document in its file; `tokens` holds its ids as bytes.
    Only the documents asked for are decompressed.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                file = TokenFile(io.BytesIO(content.as_buffer()))
                places = range(len(file)) if doc_ids is None else [i for d in sorted(set(doc_ids)) for i in file.find(d)]
                rows, size = [], 0
                for i in places:
                    rows.append((file.doc_id(i), file.number, int(file.starts[i]), file.tokens(i)))
                    size += len(rows[-1][3])
                    if size >= BATCH_CHARS:
                        yield _batch(rows)
                        rows, size = [], 0
                yield _batch(rows)

    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(
        run, "doc_id bigint, file bigint, start bigint, tokens binary")


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = {"doc_id": pa.int64(), "file": pa.int64(), "start": pa.int64(), "tokens": pa.binary()}
    return pa.record_batch([pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds.values())], names=list(kinds))


def token_places(tokens: DataFrame) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) of documents read from token files: `start` counts
    the ids of all documents before, in this file and in earlier ones."""
    checkpoint_root(tokens.sparkSession)
    rows = tokens.select("doc_id", "file", "start", (F.length("tokens") / 4).cast("long").alias("n_tokens"),
                         F.crc32("tokens").alias("ids_crc32")).checkpoint()
    files = rows.groupBy("file").agg(F.sum("n_tokens").alias("size"))
    before = F.sum("size").over(Window.orderBy("file")) - F.col("size")
    return rows.join(files.select("file", before.alias("before")), "file").select(
        "doc_id", (F.col("start") + F.col("before")).alias("start"), "n_tokens", "ids_crc32")


def token_file_report(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Write the ids of all documents as token files and report each one's place, length and checksum from the files.

    `tokenizers` is the folder of the tokenizer file, by default the one that
    the environment variable TOKENIZER_DIR names.
    """
    path = job_dir(spark, "token_files")
    write_tokens(read_documents(spark, folder), path, os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
    return token_places(read_tokens(spark, path))
