"""Near duplicates by SimHash, with Golay-code keys to find fingerprints a few bits apart.

A fingerprint's 64 bits are cut into three segments, each hashed to the Golay
codewords near it. Of at most four differing bits, either every segment has
two at most, and the segments share a key each; or one has three or more, and
then the other two differ in one bit at most, so that one of them is equal and
the other shares a key. Fingerprints that meet in such a key are compared, and
links join into components. Equal fingerprints are one node, so groups of
copies cost no pairs, and of a large group only links that connect it are kept.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import permutations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.components import component_labels
from ..workspace import reliable_checkpoint
from .golay import NO_KEY, GolayHash
from .texts import map_texts

#: Lowest bit and width of each segment.
SEGMENTS = ((0, 22), (22, 21), (43, 21))
#: Differing bits that the keys are sure to bridge.
MOST_BITS = 4
#: Fingerprints sharing a key up to which all are compared with each other.
SMALL = 8


def shingle_hashes(text: str, words: int) -> np.ndarray:
    """XXH64 (seed 42) of each run of ``words`` words; A-Z are lowered, white space is ASCII's."""
    joined = b" ".join(text.encode().lower().split())
    if not joined:
        return np.zeros(0, np.uint64)
    spaces = np.flatnonzero(np.frombuffer(joined, np.uint8) == 32).tolist()
    starts, ends = [0, *(s + 1 for s in spaces)], [*spaces, len(joined)]
    digest = xxhash.xxh64_intdigest
    return np.array([digest(joined[a:b], 42) for a, b in zip(starts, ends[words - 1 :] or ends[-1:])], np.uint64)


def simhash(hashes: np.ndarray) -> int:
    """The bits set in over half of the hashes; zero for none."""
    counts = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(counts * 2 > len(hashes), bitorder="little").view(np.uint64)[0])


@lru_cache(maxsize=1)
def _golay() -> GolayHash:
    return GolayHash()


def segment_keys(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All keys of 64-bit fingerprints, and the row each belongs to."""
    parts = [(prints >> np.uint64(at) & np.uint64((1 << width) - 1)).astype(np.int64) for at, width in SEGMENTS]
    near = [_golay().keys(p) for p in parts]
    a, b, c = near[0][:, :, None, None], near[1][:, None, :, None], near[2][:, None, None, :]
    made = [(np.where((a < NO_KEY) & (b < NO_KEY) & (c < NO_KEY), a << 24 | b << 12 | c, -1)).reshape(len(prints), -1)]
    for n, (i, j) in enumerate(permutations(range(3), 2), 1):
        made.append(np.where(near[j] < NO_KEY, n << 40 | parts[i][:, None] << 12 | near[j], -1))
    keys = np.concatenate(made, axis=1)
    rows, _ = np.nonzero(keys >= 0)
    return keys[keys >= 0], rows


def linked(prints: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect what is connected among fingerprints of one key: fewer than there are fingerprints."""
    left, right, rest = [], [], prints
    while len(rest) > 1:
        queue, rest = [rest[0]], rest[1:]
        while queue and len(rest):
            at = queue.pop()
            near = np.bitwise_count(rest ^ at) <= bits
            right += rest[near].tolist()
            left += [int(at)] * int(near.sum())
            queue += list(rest[near])
            rest = rest[~near]
    return np.array(left, np.uint64), np.array(right, np.uint64)


def compare(keys: np.ndarray, prints: np.ndarray, bits: int) -> np.ndarray:
    """Distinct links (two columns) within runs of equal keys."""
    starts = np.flatnonzero(np.diff(keys, prepend=-1))
    sizes = np.diff(starts, append=len(keys))
    found = [np.zeros((0, 2), np.uint64)]
    small = np.repeat(sizes <= SMALL, sizes)
    for shift in range(1, min(SMALL, int(sizes.max(initial=1)))):
        same = (keys[shift:] == keys[:-shift]) & small[shift:]
        a, b = prints[:-shift][same], prints[shift:][same]
        near = np.bitwise_count(a ^ b) <= bits
        found.append(np.stack([a[near], b[near]], axis=1))
    for at, size in zip(starts[sizes > SMALL].tolist(), sizes[sizes > SMALL].tolist()):
        found.append(np.stack(linked(prints[at : at + size], bits), axis=1))
    pairs = np.concatenate(found)
    pairs = np.sort(pairs[pairs[:, 0] != pairs[:, 1]], axis=1)
    return np.unique(pairs, axis=0) if len(pairs) else pairs


def fingerprint_links(prints: DataFrame, bits: int) -> DataFrame:
    """Links (a, b) between distinct ``print`` values (long) of at most ``bits`` differing bits."""

    def keyed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column(0).to_numpy().view(np.uint64)
            for i in range(0, len(values), 2000):
                part = values[i : i + 2000]
                keys, rows = segment_keys(part)
                yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(part[rows].view(np.int64))], names=["key", "print"])

    def paired(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, values = np.zeros(0, np.int64), np.zeros(0, np.uint64)
        for batch in batches:
            keys = np.concatenate([keys, batch.column(0).to_numpy()])
            values = np.concatenate([values, batch.column(1).to_numpy().view(np.uint64)])
            if len(keys):
                whole = int(np.searchsorted(keys, keys[-1]))
                yield links(compare(keys[:whole], values[:whole], bits))
                keys, values = keys[whole:], values[whole:]
        if len(keys):
            yield links(compare(keys, values, bits))

    def links(pairs: np.ndarray) -> pa.RecordBatch:
        a, b = np.ascontiguousarray(pairs.T).view(np.int64)
        return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])

    if bits > MOST_BITS:
        raise ValueError(f"the keys bridge {MOST_BITS} differing bits at most")
    dealt = prints.select("print").distinct().mapInArrow(keyed, "key long, print long")
    return dealt.repartition("key").sortWithinPartitions("key").mapInArrow(paired, "a long, b long").distinct()


def near_duplicates(docs: DataFrame, words: int = 4, bits: int = 4, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row: the id, ``fingerprint`` (long) and ``component_id``, the smallest id that links lead to.

    Texts without a word (and nulls) have fingerprint zero and are linked like
    any other. Rows with a null id get a component like others; an id counts
    as the smallest only if it isn't null.
    """

    def make():
        def function(texts):
            known = {t: simhash(shingle_hashes(t, words)) for t in set(texts)}
            return [np.array([known[t] for t in texts], np.uint64).view(np.int64)]

        return function

    printed = reliable_checkpoint(map_texts(docs, [id], text, make, "fingerprint long"))
    first = printed.groupBy("fingerprint").agg(F.min(id).alias("first"))
    labels = component_labels(fingerprint_links(first.select(F.col("fingerprint").alias("print")), bits))
    named = first.join(labels, F.col("fingerprint") == F.col("node"), "left").select("fingerprint", "first", F.coalesce("component", "fingerprint").alias("component"))
    lowest = named.groupBy("component").agg(F.min("first").alias("component_id"))
    return printed.join(named.join(lowest, "component").select("fingerprint", "component_id"), "fingerprint").select(id, "fingerprint", "component_id")
