"""A pair of Bloom filters that finds values seen at least twice in a data set.

The first filter holds every hash seen once, the second every hash met again.
Only the second one is needed to ask "may this value be a repeat?"; it never
misses a repeat, and a false alarm costs one extra row in the exact step after.

Each task sends the bit positions it set, sorted by segment of the filter; a
segment is merged on one executor: bits set twice are those already met
twice, or once on both sides. The finished filter has a fixed number of bits,
so its broadcast size is bounded whatever the size of the data; a fuller
filter only raises false alarms.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

#: 2^29 bits are 64 MB: about 3 % false alarms at 10^8 distinct values.
FILTER_BITS = 29
SEGMENT_BITS = 20
_PARTS = "segment int, once binary, again binary"


def positions(hashes: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The two filter positions of each 64-bit hash."""
    shift = np.uint64(64 - bits)
    return hashes >> shift, (hashes * np.uint64(0x9E3779B97F4A7C15)) >> shift


def _local_bits(hashes_of: Callable[[pa.RecordBatch], np.ndarray], bits: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values, counts = np.unique(hashes_of(batch), return_counts=True)
            once = np.unique(np.concatenate(positions(values, bits)))
            again = np.unique(np.concatenate(positions(values[counts > 1], bits)))
            low = np.uint64((1 << SEGMENT_BITS) - 1)
            segments = np.unique(once >> np.uint64(SEGMENT_BITS))
            cut = lambda a: [(x & low).astype(np.uint32).tobytes() for x in np.split(
                a, np.searchsorted(a, segments[1:] << np.uint64(SEGMENT_BITS)))] if len(segments) else []
            yield pa.record_batch([pa.array(segments.astype(np.int32)), pa.array(cut(once), pa.binary()),
                                   pa.array(cut(again), pa.binary())], names=["segment", "once", "again"])
    return run


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Input sorted by segment; one packed bitmap of repeated bits per segment comes out."""
    at, once, again = None, None, None

    def done():
        return pa.record_batch([pa.array([at], pa.int32()), pa.array([np.packbits(again).tobytes()])],
                               names=["segment", "bitmap"])

    for batch in batches:
        for segment, seen, twice in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if segment != at:
                if at is not None:
                    yield done()
                at, once, again = segment, np.zeros(1 << SEGMENT_BITS, bool), np.zeros(1 << SEGMENT_BITS, bool)
            seen, twice = np.frombuffer(seen, np.uint32), np.frombuffer(twice, np.uint32)
            again[twice] = True
            again[seen[once[seen]]] = True
            once[seen] = True
    if at is not None:
        yield done()


def repeat_filter(rows: DataFrame, hashes_of: Callable[[pa.RecordBatch], np.ndarray],
                  bits: int = FILTER_BITS) -> np.ndarray:
    """Packed bits of the twice-seen filter over the hashes of all rows.

    `hashes_of` gives the 64-bit hashes of an Arrow batch; a hash counts as
    repeated if it occurs twice in a batch or in two batches.
    """
    merged = (rows.mapInArrow(_local_bits(hashes_of, bits), _PARTS)
              .repartition("segment").sortWithinPartitions("segment")
              .mapInArrow(_merge, "segment int, bitmap binary"))
    packed = np.zeros(1 << (bits - 3), np.uint8)
    width = 1 << (SEGMENT_BITS - 3)
    for row in merged.toLocalIterator():
        packed[row.segment * width:(row.segment + 1) * width] = np.frombuffer(row.bitmap, np.uint8)
    return packed


def maybe_repeated(packed: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether each hash may have been seen twice."""
    out = np.ones(len(hashes), bool)
    for at in positions(hashes, len(packed).bit_length() + 2):
        out &= (packed[at >> np.uint64(3)] >> (np.uint64(7) - (at & np.uint64(7))).astype(np.uint8)) & 1 > 0
    return out
