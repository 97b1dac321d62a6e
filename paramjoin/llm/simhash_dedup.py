"""Near-duplicate groups by SimHash fingerprints and Golay-code keys.

A 64-bit fingerprint is cut into three segments of 22, 21 and 21 bits. The
binary Golay code covers all 23-bit words with balls of radius 3, so a segment
decodes to the index of a nearby codeword. Two segments up to 2 bits apart have
a word one bit from each; decoding each segment and all its neighbours
therefore gives both the index of one codeword (at most 6 indices a segment).

Of 4 errors in all, either no segment has more than 2, and the fingerprints
share a key of three indices, or two segments have at most one error
together, and they share a key of one exact segment and one index. Distinct
fingerprints meet by key, are verified by their differing bits, and the links
join into components. Equal fingerprints are combined first, and a key's group
yields a tree of links, not all its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paramjoin.llm.components import components
from paramjoin.llm.documents import order_id, read_documents, text_bytes
from paramjoin.llm.groups import with_smallest

SHINGLE_WORDS = 4
MAX_BITS = 4
SEED = 42
SEGMENTS = ((0, 22), (22, 21), (43, 21))
#: The Golay code's generator polynomial, x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
_GENERATOR = 0b110001110101


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Bit i is set if it is set in over half the hashes of the text's word shingles; 0 without words."""
    words = text.lower().split()
    if not words:
        return 0
    n = max(1, len(words) - shingle_words + 1)
    hashes = np.array([xxhash.xxh64_intdigest(b" ".join(words[i:i + shingle_words]), SEED) for i in range(n)], "<u8")
    bits = np.zeros(64, np.int64)
    for at in range(0, n, 1 << 16):
        bits += np.unpackbits(hashes[at:at + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little") \
            .sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * bits > n, bitorder="little").view("<u8")[0])


def _remainders(words: np.ndarray) -> np.ndarray:
    """Remainders of 23-bit words by the generator: equal for words that differ by a codeword."""
    words = words.copy()
    for bit in range(22, 10, -1):
        words ^= np.where(words >> bit & 1, _GENERATOR << (bit - 11), 0)
    return words


def golay_errors() -> np.ndarray:
    """For each remainder, the patterns that lead a word to its nearby codewords (padded by repeats to 6)."""
    bits = 1 << np.arange(23)
    one, two = bits, np.array([a | b for i, a in enumerate(bits) for b in bits[:i]])
    three = np.array([a | b for i, a in enumerate(bits) for b in two if b < a and not a & b])
    patterns = np.concatenate([[0], one, two, three])
    leader = np.zeros(2048, np.int64)
    leader[_remainders(patterns)] = patterns
    rest = np.arange(2048)
    near = np.stack([leader[rest], *(leader[rest ^ _remainders(np.array([b]))[0]] ^ b for b in bits)], axis=1)
    out = np.empty((2048, 6), np.int64)
    for r, row in enumerate(near):
        found = np.unique(row)
        out[r] = found[np.minimum(np.arange(6), len(found) - 1)]
    return out


def golay_keys(prints: np.ndarray, errors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All (row, key) of an array of fingerprints."""
    parts = [(prints >> np.uint64(at) & np.uint64((1 << width) - 1)).astype(np.int64) for at, width in SEGMENTS]
    index = [(p[:, None] ^ errors[_remainders(p)]) >> 11 for p in parts]
    fresh = [np.c_[np.ones(len(p), bool), i[:, 1:] != i[:, :-1]] for p, i in zip(parts, index, strict=True)]
    three = index[0][:, :, None, None] << 24 | index[1][:, None, :, None] << 12 | index[2][:, None, None, :]
    use = fresh[0][:, :, None, None] & fresh[1][:, None, :, None] & fresh[2][:, None, None, :]
    keys, rows = [three[use]], [np.nonzero(use)[0]]
    for exact in range(3):
        for near in range(3):
            if exact != near:
                own = parts[exact][:, None] << 12 | index[near] | (1 + 3 * exact + near) << 40
                keys.append(own[fresh[near]])
                rows.append(np.nonzero(fresh[near])[0])
    return np.concatenate(rows), np.concatenate(keys)


def _keyed(errors: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = batch.column(0).to_numpy()
            for at in range(0, len(prints), 2000):
                rows, keys = golay_keys(prints[at:at + 2000].view(np.uint64), errors)
                yield pa.record_batch([pa.array(keys), pa.array(prints[at:at + 2000][rows])], names=["key", "print"])
    return run


def linked(prints: np.ndarray, most: int) -> tuple[list[int], list[int]]:
    """A tree of links over each cluster of fingerprints that differ in at most `most` bits."""
    high, low = [], []
    left = np.arange(len(prints))
    while len(left):
        queue, left = [left[0]], left[1:]
        while queue and len(left):
            at = queue.pop()
            near = np.bitwise_count(prints[left] ^ prints[at]) <= most
            found = left[near]
            high += found.tolist()
            low += [int(at)] * len(found)
            queue += found.tolist()
            left = left[~near]
    return high, low


def _links(most: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Input sorted by key. The last key of a batch waits for the next batch."""
        def verified(keys, prints):
            cuts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1], True])
            size = np.diff(cuts)
            pair = cuts[:-1][size == 2]
            pair = pair[np.bitwise_count(prints[pair] ^ prints[pair + 1]) <= most]
            a, b = [prints[pair]], [prints[pair + 1]]
            for at, n in zip(cuts[:-1][size > 2].tolist(), size[size > 2].tolist(), strict=True):
                own = prints[at:at + n]
                high, low = linked(own, most)
                a.append(own[high])
                b.append(own[low])
            a, b = np.concatenate(a).view(np.int64), np.concatenate(b).view(np.int64)
            both = np.unique(np.stack([np.minimum(a, b), np.maximum(a, b)], axis=1), axis=0)
            return pa.record_batch([pa.array(both[:, 0]), pa.array(both[:, 1])], names=["a", "b"])

        waiting = [(np.empty(0, np.int64), np.empty(0, np.uint64))]
        for batch in batches:
            keys, prints = batch.column(0).to_numpy(), batch.column(1).to_numpy().view(np.uint64)
            if not len(keys):
                continue
            last = int(np.searchsorted(keys, keys[-1]))
            if last or (len(waiting[-1][0]) and waiting[-1][0][-1] != keys[0]):
                done = [*waiting, (keys[:last], prints[:last])]
                yield verified(*(np.concatenate(x) for x in zip(*done, strict=True)))
                waiting = []
            waiting.append((keys[last:], prints[last:]))
        yield verified(*(np.concatenate(x) for x in zip(*waiting, strict=True)))
    return run


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS, carried: tuple[str, ...] = ()) -> DataFrame:
    """One row per input row: its id, the `carried` columns, `fingerprint` (a
    whole number), `component_id`, the smallest document id reachable over
    fingerprints that differ in at most `max_bits` (4 or fewer) bits, and
    `component`, which tells groups apart even if their smallest ids are equal
    or missing.

    Texts without words, missing ones included, share fingerprint 0. Rows with
    one id stay separate rows; missing ids come last and are never a
    component's name unless it has no other.
    """
    if not 0 <= max_bits <= 4:
        raise ValueError("the keys find fingerprints up to 4 bits apart")

    def printed(texts: pa.Array) -> pa.Array:
        return pa.array(np.array([fingerprint(t, shingle_words) for t in texts.to_pylist()], np.uint64).view(np.int64))

    prints = docs.select(F.struct(id_col, *carried).alias("kept"), order_id(id_col).alias("id"),
                         F.arrow_udf(printed, "bigint")(text_bytes(text_col)).alias("fingerprint")).checkpoint()
    firsts = prints.groupBy("fingerprint").agg(F.min("id").alias("first"))
    # A fingerprint has about 180 keys, so they are made in as many tasks as a large shuffle has. The rows are few
    # but already dealt by fingerprint, maybe to few tasks; dealing by its hash keeps Spark from leaving them there.
    spread = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    links = firsts.select("fingerprint").repartition(spread, F.xxhash64("fingerprint")).mapInArrow(_keyed(golay_errors()), "key bigint, print bigint") \
        .repartition("key").sortWithinPartitions("key").mapInArrow(_links(max_bits), "a bigint, b bigint").distinct()
    groups = components(links.select(F.col("b").alias("high"), F.col("a").alias("low")))
    groups = firsts.join(groups, firsts["fingerprint"] == groups["node"], "left") \
        .select("fingerprint", "first", F.coalesce("component", "fingerprint").alias("component"))
    names = with_smallest(groups, "component", "first", "component_id")
    return prints.join(names.select("fingerprint", "component_id", "component"), "fingerprint") \
        .select("kept.*", "fingerprint", "component_id", "component")


def near_duplicate_report(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and group of near-duplicates, per document."""
    return near_duplicates(read_documents(spark, folder)).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
