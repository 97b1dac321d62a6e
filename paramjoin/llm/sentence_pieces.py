"""SentencePiece encoding that keeps each piece's place in the original text, and decoding.

A SentencePiece model first normalises a text: a compiled character map
replaces the longest known prefix at each position, and spaces become marks.
The normaliser here does the same and records, for every byte it writes, which
original bytes it came from. The library cuts the text into pieces; their
lengths in normalised bytes then lead each piece back to its original bytes.
"""

from __future__ import annotations

import os
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

from paramjoin.llm.documents import read_documents

MODEL_FILE = "piece_bpe_32k.model"
MARK = "▁".encode()
#: Encoded texts leave a task in batches of about this many characters of text, which bounds its memory.
BATCH_CHARS = 1 << 18


class CharacterMap:
    """The compiled map: a double-array trie of byte strings and their replacements."""

    def __init__(self, blob: bytes):
        size = struct.unpack("<I", blob[:4])[0] if blob else 0
        self.units = struct.unpack(f"<{size // 4}I", blob[4:4 + size])
        self.replacements = blob[4 + size:]

    def longest(self, text: bytes, at: int) -> tuple[int, bytes] | None:
        """Length and replacement of the longest known prefix of text[at:]."""
        found, node = None, 0
        node ^= self._offset(self.units[0])
        for end in range(at, len(text)):
            node ^= text[end]
            unit = self.units[node]
            if unit & 0x800000FF != text[end]:
                break
            node ^= self._offset(unit)
            if unit >> 8 & 1:
                found = end + 1 - at, self.units[node] & 0x7FFFFFFF
        if found is None:
            return None
        return found[0], self.replacements[found[1]:self.replacements.index(b"\0", found[1])]

    @staticmethod
    def _offset(unit: int) -> int:
        return unit >> 10 << ((unit & 1 << 9) >> 6)


class Encoder:
    """One model file: its pieces, its normaliser's rules and the library's processor."""

    def __init__(self, path: str, blob: bytes | None = None):
        self.processor = sentencepiece.SentencePieceProcessor(**({"model_proto": blob} if blob else {"model_file": path}))
        model = sentencepiece_model_pb2.ModelProto.FromString(self.processor.serialized_model_proto())
        self.rules = model.normalizer_spec
        self.mark_after = model.trainer_spec.treat_whitespace_as_suffix
        self.map = CharacterMap(self.rules.precompiled_charsmap) if self.rules.precompiled_charsmap else None
        kind = sentencepiece_model_pb2.ModelProto.SentencePiece
        self.lengths = np.array([{kind.BYTE: 1, kind.CONTROL: 0}.get(p.type, len(p.piece.encode()))
                                 for p in model.pieces], np.int64)
        marks = np.array([p.piece.count("▁") for p in model.pieces], np.int64)
        self.source_lengths = self.lengths - (len(MARK) - 1) * marks
        self.plain = not (self.map or self.rules.remove_extra_whitespaces or self.mark_after) \
            and model.trainer_spec.byte_fallback

    def _mapped(self, text: bytes) -> Iterator[tuple[int, int, bytes]]:
        """Begin, end and replacement of each stretch of the text: the longest known prefix, or one character."""
        at = 0
        while at < len(text):
            known = self.map.longest(text, at) if self.map else None
            size = 1 + (text[at] >= 0xC0) + (text[at] >= 0xE0) + (text[at] >= 0xF0)
            size, new = known or (size, text[at:at + size])
            yield at, at + size, new
            at += size

    def align(self, text: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Where the source of each byte of the normalised text begins and ends."""
        squeeze = self.rules.remove_extra_whitespaces
        if self.map or squeeze:
            spaced, out = squeeze, []
            for begin, end, new in self._mapped(text):
                for byte in new:
                    if byte != 32 or not spaced:
                        out.append((begin, end, len(MARK) if byte == 32 else 1))
                    spaced = squeeze and byte == 32
            if squeeze and out and out[-1][2] > 1:
                out.pop()
            begin, end, width = np.array(out, np.int64).reshape(-1, 3).T
        else:
            begin = np.arange(len(text))
            end, width = begin + 1, np.where(np.frombuffer(text, np.uint8) == 32, len(MARK), 1)
        begin, end = np.repeat(begin, width), np.repeat(end, width)
        if self.rules.add_dummy_prefix and len(begin):
            extra = np.full(len(MARK), end[-1] if self.mark_after else begin[0])
            begin, end = (np.r_[x, extra] if self.mark_after else np.r_[extra, x] for x in (begin, end))
        return begin, end

    def encode(self, text: str) -> tuple[list[int], np.ndarray, np.ndarray]:
        """Ids with an end id, and where each piece begins and ends in the UTF-8 text."""
        ids = self.processor.encode(text, add_eos=True)
        each = np.array(ids, np.int32)
        if self.plain and "▁" not in text:
            # Nothing is replaced but spaces, so a piece's own bytes tell how far it reaches.
            end = np.cumsum(self.source_lengths[each])
            begin = end - self.source_lengths[each]
            if text and self.rules.add_dummy_prefix:
                begin, end = np.maximum(begin - 1, 0), end - 1
            return ids, begin, end
        width = self.lengths[each]
        if (each == self.processor.unk_id()).any():
            pieces = self.processor.encode(text, out_type=str)
            width[:-1] = [n if i != self.processor.unk_id() else len(p.encode())
                          for i, n, p in zip(ids, width.tolist(), pieces, strict=False)]
        source = text.encode()
        begin, end = self.align(source)
        upto = np.cumsum(width)
        if upto[-1] != len(begin):
            raise ValueError("the pieces don't add up to the normalised text")
        return ids, np.r_[begin, len(source)][upto - width], np.r_[end, len(source)][upto - (width > 0)]


def encoded_batches(encoder: Encoder, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of :func:`encode_pieces` for batches of ids and texts, a bounded number of characters at a time."""
    for batch in batches:
        rows, decoded, size, at = [], [], 0, 0
        for i, value in enumerate(batch.column(1)):
            text = value.as_py() or ""
            ids, *places = encoder.encode(text)
            rows.append((np.array(ids, np.int32), *(p.astype(np.int32) for p in places)))
            decoded.append(encoder.processor.decode(ids))
            size += len(text)
            if size >= BATCH_CHARS or i == batch.num_rows - 1:
                cuts = pa.array(np.cumsum([0, *(len(r[0]) for r in rows)]), pa.int32())
                lists = [pa.ListArray.from_arrays(cuts, np.concatenate([r[k] for r in rows])) for k in range(3)]
                yield pa.record_batch([batch.column(0)[at:i + 1], *lists, pa.array(decoded, pa.string())],
                                      names=[batch.schema.names[0], "ids", "begins", "ends", "decoded"])
                rows, decoded, size, at = [], [], 0, i + 1


def encode_pieces(docs: DataFrame, model_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: its id, `ids` (with an end id), `begins` and `ends`
    (each piece's bytes in the original UTF-8 text, the end excluded; the end
    id has an empty place at the end) and `decoded`, the text decoded from the ids.

    A missing or empty text gives the end id alone and decodes to an empty text.
    The model file is read here and sent to the tasks with the code.
    """
    with open(model_file, "rb") as f:
        shared = docs.sparkSession.sparkContext.broadcast(f.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from encoded_batches(Encoder("", shared.value), batches)

    kind = docs.select(id_col).schema[0].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(
        run, f"`{id_col}` {kind}, ids array<int>, begins array<int>, ends array<int>, decoded string")


def piece_report(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Number of ids and digests of the ids, of the decoded text and of each piece's bytes in the text, per document.

    `tokenizers` is the folder of the model file, by default the one that the
    environment variable TOKENIZER_DIR names.
    """
    model = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], MODEL_FILE)
    return encode_pieces(read_documents(spark, folder), model).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        F.sha2(F.array_join(F.concat("begins", "ends").cast("array<string>"), " "), 256).alias("places_sha256"))
