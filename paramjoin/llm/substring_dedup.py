"""Removal of byte strings that already stand earlier in the corpus, by suffix arrays.

A byte goes if some string of LENGTH bytes that covers it also starts earlier:
in a row with a smaller document id, or further left in the same one. Matches
never cross documents and are judged on the text as it came.

1. Equal strings share their smallest hash of GRAM consecutive bytes, so each
   text is cut into sections: runs of string starts with one smallest hash.
   Two Bloom filters keep the sections whose hash may occur again.
2. Sections with equal bytes are combined before the shuffle. The first keeps
   its text; the others are repeats as a whole and need no sorting.
3. First sections that share a hash but differ in bytes, or hold it twice, go to one shard.
   A suffix array of the shard (see suffix_array) puts equal strings side by
   side, and permuted common prefixes tell where they agree for LENGTH bytes:
   of each such group all but the earliest are repeats.
4. A hash with more sections than a shard holds, as at the edges of a passage
   that many documents share, is settled string by string: each string's
   digest is a key of its own, so the group spreads over all tasks.
5. The repeats' ranges meet their documents, which lose the bytes they cover.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paramjoin.llm.documents import order_id, read_documents, text_bytes
from paramjoin.llm.repeat_filter import FILTER_BITS, maybe_repeated, repeat_filter
from paramjoin.llm.suffix_array import common_prefixes, suffix_array
from paramjoin.session import job_dir

LENGTH = 100
GRAM = 24
#: Sections are gathered into shards of about this many bytes before they are sorted.
SHARD_BYTES = 2 << 20
#: Texts are hashed together up to this many bytes at a time.
BLOCK_BYTES = 4 << 20
#: So many strings are compared by their digests at a time.
BLOCK_STRINGS = 1 << 18

_SECTION = "least bigint, digest bigint, id bigint, tie bigint, start int, stop int, " \
           "inner boolean, copy boolean"


def _gram_hashes(data: np.ndarray, gram: int) -> np.ndarray:
    """A mixed 64-bit hash of the `gram` bytes from each position, by doubling."""
    out, done, power, step = None, 0, data.astype(np.uint64) + np.uint64(1), 1
    factor = 0x9E3779B97F4A7C15
    while True:
        if gram & step:
            out = power if out is None else out[:len(out) - step] * np.uint64(factor) + power[done:done + len(out) - step]
            done += step
        if done == gram:
            break
        power = power[:-step] * np.uint64(factor) + power[step:]
        factor = factor * factor % (1 << 64)
        step *= 2
    out = (out ^ (out >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return out ^ (out >> np.uint64(29))


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of the `width` values from each position."""
    step = 1
    while 2 * step <= width:
        values = np.minimum(values[:-step], values[step:])
        step *= 2
    rest = width - step
    return np.minimum(values[:len(values) - rest], values[rest:]) if rest else values


def sections(texts: list[bytes], length: int, gram: int) -> tuple[np.ndarray, ...]:
    """Text number, first start, last start and smallest hash of all sections of several texts,
    and whether the hash occurs in the section twice, so that the section may repeat itself."""
    texts = [(i, t) for i, t in enumerate(texts) if len(t) >= length]
    if not texts:
        return (np.empty(0, np.int64),) * 3 + (np.empty(0, np.uint64), np.empty(0, bool))
    numbers = np.array([i for i, _ in texts])
    ends = np.cumsum([len(t) for _, t in texts])
    begins = np.r_[0, ends[:-1]]
    hashes = _gram_hashes(np.frombuffer(b"".join(t for _, t in texts), np.uint8), gram)
    least = _least(hashes, length - gram + 1)
    new = np.r_[True, least[1:] != least[:-1]]
    new[begins] = True
    past = ends[:-1] - length + 1
    new[past] = True
    first = np.flatnonzero(new)
    last = np.r_[first[1:], len(least)] - 1
    of = np.searchsorted(ends, first, side="right")
    inside = first <= ends[of] - length
    first, last, of = first[inside], last[inside], of[inside]
    value, windows = least[first], np.lib.stride_tricks.sliding_window_view(hashes, length - gram + 1)
    inner = np.concatenate([np.empty(0, bool), *(
        first[k] + (windows[first[k]] == value[k, None]).argmax(axis=1)
        != last[k] + length - gram - (windows[last[k]][:, ::-1] == value[k, None]).argmax(axis=1)
        for k in np.split(np.arange(len(first)), range(4096, len(first), 4096)))])
    return numbers[of], first - begins[of], last - begins[of], value, inner


def _blocks(texts: list[bytes]) -> Iterator[slice]:
    at = size = 0
    for i, text in enumerate(texts):
        size += len(text)
        if size >= BLOCK_BYTES:
            yield slice(at, i + 1)
            at, size = i + 1, 0
    if at < len(texts):
        yield slice(at, len(texts))


def _hashes_of(length: int, gram: int):
    def run(batch: pa.RecordBatch) -> np.ndarray:
        texts = batch.column(0).to_pylist()
        found = [sections(texts[b], length, gram)[3:] for b in _blocks(texts)]
        return np.concatenate([np.empty(0, np.uint64), *(x for value, inner in found for x in (value, value[inner]))])
    return run


def _suspects(shared, length: int, gram: int):
    """Sections whose hash may occur again. Of equal ones in a batch all but the first are known copies."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, ties, texts = batch.column(0).to_numpy(), batch.column(1).to_numpy(), batch.column(2).to_pylist()
            # A repeated row is the same document, not a copy of it.
            fresh = np.unique(np.stack([ids, ties]), axis=1, return_index=True)[1]
            for again in np.delete(np.arange(len(ids)), fresh).tolist():
                texts[again] = b""
            found = []
            for block in _blocks(texts):
                number, start, stop, least, inner = sections(texts[block], length, gram)
                keep = maybe_repeated(shared.value, least)
                number, start, stop = number[keep] + block.start, start[keep], stop[keep]
                digest = np.array([xxhash.xxh3_64_intdigest(texts[n][a:b + length]) for n, a, b in zip(
                    number.tolist(), start.tolist(), stop.tolist(), strict=True)], np.uint64)
                found.append((least[keep].view(np.int64), digest.view(np.int64), number, start, stop, inner[keep]))
            if not sum(len(x[0]) for x in found):
                continue
            least, digest, number, start, stop, inner = (np.concatenate(x) for x in zip(*found, strict=True))
            order = np.lexsort((start, ties[number], ids[number], digest, least))
            copy = np.zeros(len(order), bool)
            copy[order[1:]] = (least[order][1:] == least[order][:-1]) & (digest[order][1:] == digest[order][:-1])
            # Copies that follow one another in a text become one range.
            goes_on = copy[1:] & copy[:-1] & (number[1:] == number[:-1]) & (start[1:] == stop[:-1] + 1)
            head = np.flatnonzero(np.r_[True, ~goes_on][:len(copy)])
            last = np.r_[head[1:], len(copy)] - 1
            yield pa.record_batch([least[head], digest[head], ids[number[head]], ties[number[head]],
                                   start[head].astype(np.int32), stop[last].astype(np.int32),
                                   pa.array(inner[head]), pa.array(copy[head])],
                                  names=["least", "digest", "id", "tie", "start", "stop", "inner", "copy"])
    return run


def _classes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Input sorted by hash, bytes and place. Copies come out as such; first sections only if
    another one shares their hash or they may repeat themselves. One first section waits for the next batch."""
    names = ["least", "id", "tie", "start", "stop", "copy"]
    last = None
    for batch in batches:
        rows = pa.Table.from_batches([batch]).append_column("done", pa.array(np.zeros(batch.num_rows, bool)))
        rows = (pa.concat_tables([last, rows]) if last else rows).combine_chunks()
        least, digest = rows["least"].to_numpy(), rows["digest"].to_numpy()
        if not len(least):
            continue
        first = np.r_[True, (least[1:] != least[:-1]) | (digest[1:] != digest[:-1])]
        firsts = np.flatnonzero(first)
        near = least[firsts][1:] == least[firsts][:-1]
        contested = rows["inner"].to_numpy()[firsts] | np.r_[False, near] | np.r_[near, False]
        done = rows["done"].to_numpy()
        # A repeated row brings its first sections again, at the same place: they are no copies.
        own = firsts[np.cumsum(first) - 1]
        out = np.any([rows[c].to_numpy() != rows[c].to_numpy()[own] for c in ("id", "tie", "start")], axis=0)
        out[firsts[contested]] = True
        out &= ~done
        yield from rows.append_column("copy", pa.array(~first)).filter(pa.array(out)).select(names).to_batches()
        at = int(firsts[-1])
        last = rows.slice(at, 1).drop_columns(["done"]).append_column("done", pa.array([bool(done[at] or contested[-1])]))


def _texts(column: pa.Array) -> list[bytes]:
    return [t or b"" for t in column.cast(pa.binary()).to_pylist()]


def _cut(texts: list[bytes], starts: pa.Array, stops: pa.Array) -> pa.Array:
    return pa.array([[t[a:b] for a, b in zip(s.as_py(), e.as_py(), strict=True)]
                     for t, s, e in zip(texts, starts, stops, strict=True)], pa.list_(pa.binary()))


def repeated_starts(parts: list[tuple], length: int) -> Iterator[tuple]:
    """Ranges (id, tie, start, stop) of string starts that also stand earlier, among sections (id, tie, start, bytes)."""
    parts = sorted(parts, key=lambda p: p[:3])
    symbols = np.frombuffer(b"\0".join(p[3] for p in parts), np.uint8).astype(np.uint16) + 2
    sizes = np.array([len(p[3]) for p in parts])
    begins = np.cumsum(sizes + 1) - sizes - 1
    symbols[begins[1:] - 1] = 1
    order = suffix_array(symbols)
    shared = common_prefixes(symbols, order)
    of = np.searchsorted(begins, order, side="right") - 1
    whole = order + length <= begins[of] + sizes[of]
    # A start too near its section's end agrees with no neighbour for the full length.
    group = np.cumsum(~(whole & (shared[order] >= length)))
    order, group = order[whole], group[whole]
    if not len(order):
        return
    heads = np.flatnonzero(np.r_[True, group[1:] != group[:-1]])
    earliest = np.repeat(np.minimum.reduceat(order, heads), np.diff(np.r_[heads, len(order)]))
    later = np.sort(order[order != earliest])
    if len(later):
        of = np.searchsorted(begins, later, side="right") - 1
        cuts = np.flatnonzero((np.diff(later) != 1) | (np.diff(of) != 0)) + 1
        for run in np.split(np.arange(len(later)), cuts):
            part, offset = parts[of[run[0]]], begins[of[run[0]]]
            yield (*part[:2], int(part[2] + later[run[0]] - offset), int(part[2] + later[run[-1]] - offset))


def _shards(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def sorted_out(parts):
            found = list(zip(*repeated_starts(parts, length), strict=True)) or [[]] * 4
            return pa.record_batch([pa.array(found[0], pa.int64()), pa.array(found[1], pa.int64()),
                                    pa.array(found[2], pa.int32()), pa.array(found[3], pa.int32())],
                                   names=["id", "tie", "start", "stop"])

        parts, size, last = [], 0, None
        for batch in batches:
            for least, *part in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if size >= SHARD_BYTES and least != last:
                    yield sorted_out(parts)
                    parts, size = [], 0
                parts.append(tuple(part))
                size += len(part[3])
                last = least
        if parts:
            yield sorted_out(parts)
    return run


def _strings(text_col: str, length: int):
    """Ranges of string starts in the cut sections of (id, tie, row, cut). The earliest start of each string in a
    block comes with the string's digest; the others are known copies, keyed by their place."""
    def settled(ids, ties, starts, digests):
        ids, ties, starts = np.concatenate(ids), np.concatenate(ties), np.concatenate(starts)
        high, low = np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2).T
        order = np.lexsort((starts, ties, ids, low, high))
        copy = np.zeros(len(order), bool)
        copy[order[1:]] = (high[order][1:] == high[order][:-1]) & (low[order][1:] == low[order][:-1])
        goes_on = copy[1:] & copy[:-1] & (ids[1:] == ids[:-1]) & (ties[1:] == ties[:-1]) & (starts[1:] == starts[:-1] + 1)
        head = np.flatnonzero(np.r_[True, ~goes_on])
        last = np.r_[head[1:], len(copy)] - 1
        copy = copy[head]
        return pa.record_batch([np.where(copy, ties[head], high[head]), np.where(copy, starts[head], low[head]),
                                ids[head], ties[head], starts[head].astype(np.int32), starts[last].astype(np.int32),
                                pa.array(copy)], names=["high", "low", "id", "tie", "start", "stop", "copy"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, ties, starts, digests = [], [], [], []
        for batch in batches:
            texts = _texts(batch.column(2).field(text_col))
            for doc, tie, text, cut in zip(*(c.to_pylist() for c in batch.columns[:2]), texts, batch.column(3), strict=True):
                for part in cut.as_py():
                    for at in range(part["start"], part["stop"] - length + 1, BLOCK_STRINGS):
                        own = np.arange(at, min(at + BLOCK_STRINGS, part["stop"] - length + 1))
                        ids.append(np.full(len(own), doc))
                        ties.append(np.full(len(own), tie))
                        starts.append(own)
                        digests += [xxhash.xxh3_128_digest(text[a:a + length]) for a in own.tolist()]
                        if len(digests) >= BLOCK_STRINGS:
                            yield settled(ids, ties, starts, digests)
                            ids, ties, starts, digests = [], [], [], []
        if digests:
            yield settled(ids, ties, starts, digests)
    return run


def _later_strings(strings: DataFrame) -> DataFrame:
    """Ranges of all string starts but the earliest of each digest; starts in a row become one range."""
    place = ["id", "tie", "start"]
    nth = F.row_number().over(Window.partitionBy("high", "low").orderBy(*place))
    run = F.col("start") - F.row_number().over(Window.partitionBy("id", "tie").orderBy("start"))
    return strings.withColumn("nth", nth).where("copy or nth > 1").withColumn("run", run) \
        .groupBy("id", "tie", "run").agg(F.min("start").alias("start"), F.max("stop").alias("stop")).drop("run")


def _without(texts: list[bytes], starts: pa.Array, stops: pa.Array) -> pa.Array:
    kept, removed, spans = [], [], []
    for text, start, stop in zip(texts, starts, stops, strict=True):
        start, out, at, n = start.as_py(), [], 0, 0
        for a, b in sorted(zip(start, stop.as_py(), strict=True)) if start else ():
            if a > at or not n:
                n += 1
                out.append(text[at:a])
            at = max(at, b)
        out.append(text[at:])
        kept.append(b"".join(out))
        removed.append(len(text) - len(kept[-1]))
        spans.append(n)
    return pa.StructArray.from_arrays([pa.array(kept, pa.binary()), pa.array(removed, pa.int64()),
                                       pa.array(spans, pa.int64())], ["kept", "n_removed", "n_spans"])


def dedup_substrings(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = LENGTH,
                     gram: int = GRAM, filter_bits: int = FILTER_BITS) -> DataFrame:
    """One row per input row: `row` (the input row) and `bytes`, a struct of the
    bytes kept, the number removed and the number of removed spans.

    A missing text is empty. Rows with one document id are ordered by a hash of
    their text; rows equal in both count as one document. Rows without an id
    come last.
    """
    spark = docs.sparkSession
    text = text_bytes(text_col)
    rows = docs.select(order_id(id_col).alias("id"), F.xxhash64(text).alias("tie"), text.alias("text"))
    shared = spark.sparkContext.broadcast(repeat_filter(rows.select("text"), _hashes_of(length, gram), filter_bits))
    path = job_dir(spark, "substring-sections")
    rows.mapInArrow(_suspects(shared, length, gram), _SECTION).write.parquet(path)
    found = spark.read.parquet(path)

    span = ["id", "tie", "start", "stop"]
    firsts = found.where("not copy").drop("copy")
    # At most one hash for every SHARD_BYTES of sections, so the list is small.
    large = F.broadcast(firsts.groupBy("least").agg(F.sum(F.col("stop") - F.col("start") + length).alias("size"))
                        .where(F.col("size") > SHARD_BYTES).select("least").checkpoint())
    classes = firsts.join(large, "least", "left_anti").repartition("least") \
        .sortWithinPartitions("least", "digest", *span).mapInArrow(
            _classes, "least bigint, id bigint, tie bigint, start int, stop int, copy boolean")

    def per_document(sections: DataFrame, *more: str) -> DataFrame:
        return sections.groupBy("id", "tie").agg(
            F.collect_list(F.struct(*more, "start", (F.col("stop") + length).alias("stop"))).alias("cut"))

    # The joins below take whole rows, so that Spark shuffles the documents once and reads that shuffle again.
    def cut(row: pa.Array, starts: pa.Array, stops: pa.Array) -> pa.Array:
        return _cut(_texts(row.field(text_col)), starts, stops)

    def without(row: pa.Array, starts: pa.Array, stops: pa.Array) -> pa.Array:
        return _without(_texts(row.field(text_col)), starts, stops)

    whole = docs.select(F.struct("*").alias("row"), order_id(id_col).alias("id"), F.xxhash64(text).alias("tie"))
    contested = per_document(classes.where("not copy"), "least")
    parts = whole.join(contested, ["id", "tie"]).dropDuplicates(["id", "tie"]).select("id", "tie", F.explode(F.arrays_zip(
        F.col("cut.least").alias("least"), F.col("cut.start").alias("start"),
        F.arrow_udf(cut, "array<binary>")("row", "cut.start", "cut.stop").alias("bytes"))).alias("part")) \
        .select("part.least", "id", "tie", "part.start", "part.bytes")
    overlaps = parts.repartition("least").sortWithinPartitions("least").mapInArrow(
        _shards(length), "id bigint, tie bigint, start int, stop int")
    crowded = per_document(firsts.join(large, "least", "left_semi").select(span).distinct())
    strings = whole.join(crowded, ["id", "tie"]).dropDuplicates(["id", "tie"]).select("id", "tie", "row", "cut").mapInArrow(
        _strings(text_col, length), "high bigint, low bigint, id bigint, tie bigint, start int, stop int, copy boolean")
    ranges = per_document(found.where("copy").select(span).unionAll(classes.where("copy").select(span))
                          .unionAll(overlaps).unionAll(_later_strings(strings).select(span)))
    return whole.join(ranges, ["id", "tie"], "left").select("row", F.arrow_udf(
        without, "struct<kept:binary,n_removed:bigint,n_spans:bigint>")("row", "cut.start", "cut.stop").alias("bytes"))


def substring_dedup_report(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes before, bytes and spans removed and a digest of the bytes that stay, per document."""
    docs = read_documents(spark, folder).select("doc_id", "text")
    return dedup_substrings(docs).select(
        "row.doc_id", F.octet_length(F.coalesce("row.text", F.lit(""))).cast("long").alias("n_bytes"),
        "bytes.n_removed", "bytes.n_spans", F.sha2("bytes.kept", 256).alias("kept_sha256"))
