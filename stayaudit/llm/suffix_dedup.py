"""Repeated passages across documents, by blockwise sorting of suffixes.

Every ``length``-byte string of every document is a suffix cut to that length.
Suffixes are dealt into buckets by the smallest hash of their inner k-mers, so
equal ones meet, and neighbours mostly stay together: a bucket receives
stretches of text rather than single suffixes. Where a common k-mer would fill
a bucket, as a sample of the text tells, its suffixes are dealt by longer
k-mers instead, in the end by the whole suffix. Buckets are sorted one at a
time. A stretch that an earlier document holds as a whole needs no sorting. The
others' suffixes are sorted by their first and last bytes, and long ties are resolved by ranks worked out before for
a difference cover of the positions: any two suffixes have a covered position
at a common distance, so equal ranks there mean equal suffixes.

Copies within a task are settled before the shuffle, so a passage that many
documents share reaches its bucket once a task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..workspace import new_run_dir
from .syncmers import joined_hash, over
from .texts import pieces

#: Any difference modulo PERIOD is one of two members of the cover.
PERIOD, COVER = 13, (0, 1, 3, 9)
#: Bytes of the k-mers that choose a bucket; each next size is for suffixes whose k-mer of the size before is too common.
SIZES = (8, 16, 32)
#: Bytes of text settled together, most bytes of the sample that shows common k-mers, and characters of each of its cuts.
PART, SAMPLE, CUT = 1 << 22, 1 << 24, 1 << 12
_LAST = np.iinfo(np.int64).max


def stretches(raw: np.ndarray, begins: np.ndarray, sizes: np.ndarray, length: int, common: np.ndarray, level: int = 0) -> tuple[np.ndarray, ...]:
    """Runs of suffixes with one smallest k-mer: document number, first and last + 1 suffix, and that k-mer's hash.

    Runs whose hash is among the ``common`` ones are cut further by longer k-mers.
    """
    k = next((k for k in SIZES[level:] if k < length), length)
    codes = np.concatenate([raw, np.zeros(length, np.uint8)]).astype(np.uint64) + np.uint64(1)
    lowest = (over(over(codes, k, joined_hash), length - k + 1, np.minimum) >> np.uint64(20)).astype(np.uint32)[: len(raw)]
    doc = np.repeat(np.arange(len(sizes)), sizes)
    whole = np.arange(len(raw)) + length <= np.repeat(begins + sizes, sizes)
    change = np.ones(len(raw), bool)
    change[1:] = (lowest[1:] != lowest[:-1]) | (doc[1:] != doc[:-1]) | (whole[1:] != whole[:-1])
    first = np.flatnonzero(change)
    last = np.append(first[1:], len(raw))
    keep = whole[first]
    made = doc[first][keep], first[keep], last[keep], lowest[first][keep]
    full = np.isin(made[3], common)
    if k == length or not full.any():
        return made
    doc, first, last, _ = (c[full] for c in made)
    sizes = last - first + length - 1
    begins = np.cumsum(sizes) - sizes
    text = raw[np.arange(sizes.sum()) + np.repeat(first - begins, sizes)]
    run, start, end, hashes = stretches(text, begins, sizes, length, common, level + 1)
    moved = (first - begins)[run]
    return tuple(np.concatenate([c[~full], d]) for c, d in zip(made, (doc[run], start + moved, end + moved, hashes)))


def common_hashes(texts: list[bytes], length: int, most: float) -> np.ndarray:
    """Hashes of k-mers, of any size but the last, that bring more than ``most`` bytes of distinct stretches together."""
    common = np.zeros(0, np.uint32)
    for _ in SIZES:
        hashes, weights = [], []
        for part in pieces(texts, PART):
            raw = b"".join(texts[part])
            sizes = np.fromiter(map(len, texts[part]), np.int64, len(texts[part]))
            _, first, last, own = stretches(np.frombuffer(raw, np.uint8), np.cumsum(sizes) - sizes, sizes, length, common)
            once = {raw[a:b]: i for i, (a, b) in enumerate(zip(first.tolist(), (last + length - 1).tolist()))}
            kept = np.fromiter(once.values(), np.int64, len(once))
            hashes.append(own[kept])
            weights.append((last - first + length - 1)[kept])
        if not hashes:
            break
        values, which = np.unique(np.concatenate(hashes), return_inverse=True)
        more = np.setdiff1d(values[np.bincount(which, np.concatenate(weights), len(values)) > most], common)
        if not len(more):
            break
        common = np.union1d(common, more)
    return common


def sampled_cuts(rows: DataFrame, share: int) -> list[bytes]:
    """One in ``share`` of all cuts of the texts, chosen by hash."""
    cuts = F.sequence(F.lit(0), F.floor(F.length("text") / CUT).cast("int"))
    chosen = F.filter(cuts, lambda i: F.pmod(F.xxhash64("doc", i), F.lit(share)) == 0)
    found = rows.where("text is not null").select("text", F.explode(chosen).alias("i")).select(F.substring("text", F.col("i") * CUT + 1, F.lit(CUT)).alias("cut"))
    return [r.cut.encode() for r in found.collect()]


def settle(texts: list[bytes], docs: list[int]) -> np.ndarray:
    """Whether each text, in order of document, is one that a smaller document has as well."""
    first: dict[bytes, int] = {}
    return np.fromiter((first.setdefault(t, d) < d for t, d in zip(texts, docs)), bool, len(texts))


def _ranks(words: np.ndarray, at: np.ndarray, offsets: tuple[int, ...]) -> np.ndarray:
    """Ranks of the strings made of the 8-byte words at ``offsets`` from each position."""
    rank = np.zeros(len(at), np.int64)
    for offset in offsets:
        order = np.lexsort((words[at + offset], rank))
        value, before = words[at + offset][order], rank[order]
        new = np.ones(len(at), bool)
        new[1:] = (value[1:] != value[:-1]) | (before[1:] != before[:-1])
        rank = np.empty(len(at), np.int64)
        rank[order] = np.cumsum(new)
    return rank


def _may_tie(words: np.ndarray, at: np.ndarray, offsets: tuple[int, ...]) -> np.ndarray:
    """All positions whose words at ``offsets`` some other has as well, and a few more: those that meet another in a hash slot."""
    mixed = words[at + offsets[0]]
    for offset in offsets[1:]:
        mixed = joined_hash(mixed, words[at + offset])
    slot = (mixed >> np.uint64(41)).astype(np.int64)
    owner, shared = np.zeros(1 << 23, np.int32), np.zeros(1 << 23, bool)
    number = np.arange(len(at), dtype=np.int32)
    owner[slot] = number
    shared[slot[owner[slot] != number]] = True
    return np.flatnonzero(shared[slot])


def _reach(size: int) -> tuple[int, ...]:
    """Offsets of 8-byte words that cover ``size`` bytes; the last may overlap."""
    return (*range(0, size - 8, 8), size - 8)


def earliest(text: np.ndarray, at: np.ndarray, docs: np.ndarray, length: int) -> np.ndarray:
    """For the suffix at each position, the smallest document that has the same ``length`` bytes.

    ``text`` goes on for 8 bytes after the last suffix. ``length`` is 2 * PERIOD or more.
    """
    wide = text.astype(np.uint64)
    words = np.zeros(len(text) - 7, np.uint64)
    for i in range(8):
        words <<= np.uint64(8)
        words |= wide[i : len(wide) - 7 + i]
    del wide
    found = docs.copy()
    offsets = (*_reach(PERIOD), *(length - PERIOD + o for o in _reach(PERIOD)))
    tied = _may_tie(words, at, offsets)
    ends = _ranks(words, at[tied], offsets)
    more = np.bincount(ends, minlength=1)[ends] > 1
    tied, ends = tied[more], ends[more]
    if not len(tied):
        return found
    at, docs = at[tied], docs[tied]
    covered = np.zeros(len(text), bool)
    for d in range(PERIOD):
        covered[at + d] = True
    covered &= np.isin(np.arange(len(text)) % PERIOD, COVER)
    sample = np.flatnonzero(covered)
    rank = np.zeros(len(text), np.int64)
    rank[sample] = _ranks(words, sample, _reach(length - PERIOD + 1))
    best = docs.copy()
    for d in range(PERIOD):
        own = np.flatnonzero(np.isin((at + d) % PERIOD, COVER))
        order = own[np.lexsort((docs[own], rank[at[own] + d], ends[own]))]
        new = np.ones(len(order), bool)
        new[1:] = (ends[order][1:] != ends[order][:-1]) | (rank[at[order] + d][1:] != rank[at[order] + d][:-1])
        lead = np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))
        best[order] = np.minimum(best[order], docs[order][lead])
    found[tied] = best
    return found


def sort_bucket(docs: np.ndarray, starts: np.ndarray, texts: list[bytes], length: int) -> tuple[np.ndarray, ...]:
    """Repeated runs among a bucket's stretches: document, start and end in its bytes."""
    order = np.argsort(docs, kind="stable")
    docs, starts, texts = docs[order], starts[order], [texts[i] for i in order.tolist()]
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    known = settle(texts, docs.tolist())
    made = [(docs[known], starts[known], starts[known] + sizes[known])]
    left = np.flatnonzero(~known)
    if len(left):
        text = np.frombuffer(b"".join([*(texts[i] for i in left.tolist()), bytes(8)]), np.uint8)
        suffixes = sizes[left] - length + 1
        begin = np.cumsum(sizes[left]) - sizes[left]
        within = np.arange(suffixes.sum()) - np.repeat(np.cumsum(suffixes) - suffixes, suffixes)
        owner = np.repeat(docs[left], suffixes)
        gone = earliest(text, np.repeat(begin, suffixes) + within, owner, length) < owner
        place, stretch = np.repeat(starts[left], suffixes) + within, np.repeat(left, suffixes)
        edge = np.ones(len(gone), bool)
        edge[1:] = (gone[1:] != gone[:-1]) | (stretch[1:] != stretch[:-1])
        first = np.flatnonzero(edge)
        last = np.append(first[1:], len(gone)) - 1
        first, last = first[gone[first]], last[gone[first]]
        made.append((owner[first], place[first], place[last] + length))
    return tuple(np.concatenate(c) for c in zip(*made))


def repeated_runs(docs: DataFrame, id: str, text: str, length: int, bucket_bytes: int = 1 << 22) -> DataFrame:
    """Byte runs (doc, start, end) that begin in a document of smaller id as well; they may overlap.

    A null id counts as the largest. Buckets hold about ``bucket_bytes`` of text,
    however common a k-mer is.
    """
    rows = docs.select(F.coalesce(F.col(id).cast("long"), F.lit(_LAST)).alias("doc"), F.col(text).alias("text"))
    total = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    count = int(4 * total // bucket_bytes) + 1
    sample = sampled_cuts(rows, max(32, total // SAMPLE)) if 4 * total > bucket_bytes else []
    common = common_hashes(sample, length, bucket_bytes / 2 * sum(map(len, sample)) / max(total, 1))

    def deal(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pack = zstandard.ZstdCompressor(level=3).compress
        for batch in batches:
            batch = batch.take(pa.compute.sort_indices(batch.column(0)))
            ids, texts = batch.column(0).to_numpy(), batch.column(1).fill_null("").to_pylist()
            for part in pieces(texts, PART):
                raws = [t.encode() for t in texts[part]]
                sizes = np.fromiter(map(len, raws), np.int64, len(raws))
                begins, raw = np.cumsum(sizes) - sizes, b"".join(raws)
                if not raw:
                    continue
                number, first, last, anchors = stretches(np.frombuffer(raw, np.uint8), begins, sizes, length, common)
                found = [raw[a:b] for a, b in zip(first.tolist(), (last + length - 1).tolist())]
                own = ids[part][number]
                known = settle(found, own.tolist())
                starts, lengths = first - begins[number], last - first + length - 1
                new = np.flatnonzero(~known)
                new = new[np.argsort(anchors[new] % count, kind="stable")]
                buckets, cuts = np.unique(anchors[new] % count, return_index=True)
                # Settled runs need no meeting; any bucket can pass them on.
                groups = [(int(ids[part][0]) % count, np.flatnonzero(known)), *zip(buckets.tolist(), np.split(new, cuts[1:]))]
                made = []
                for bucket, at in groups:
                    if len(at):
                        text = b"" if known[at[0]] else b"".join([found[i] for i in at.tolist()])
                        made.append((bucket, *(pack(x[at].tobytes()) for x in (own, starts.astype(np.int32), lengths.astype(np.int32), known)), pack(text)))
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*made)], names=names) if made else empty

    def sort(table: pa.Table) -> pa.Table:
        unpack = zstandard.ZstdDecompressor().decompress
        parts, sure = [], []
        for row in table.to_pylist():
            own, starts, sizes, known = (np.frombuffer(unpack(row[n]), t) for n, t in (("doc", np.int64), ("start", np.int32), ("size", np.int32), ("known", bool)))
            sure.append((own[known], starts[known].astype(np.int64), starts[known].astype(np.int64) + sizes[known]))
            text, ends = unpack(row["text"]) if not known.all() else b"", np.cumsum(sizes[~known]).tolist()
            parts.append((own[~known], starts[~known].astype(np.int64), [text[a:b] for a, b in zip([0, *ends], ends)]))
        columns = list(zip(*parts))
        found = sort_bucket(*map(np.concatenate, columns[:2]), [t for texts in columns[2] for t in texts], length)
        return pa.table([pa.array(np.concatenate(c)) for c in zip(found, *sure)], names=["doc", "start", "end"])

    names = ["bucket", "doc", "start", "size", "known", "text"]
    empty = pa.RecordBatch.from_pylist([], pa.schema([("bucket", pa.int64()), *((n, pa.binary()) for n in names[1:])]))
    dealt = rows.mapInArrow(deal, "bucket long, doc binary, start binary, size binary, known binary, text binary")
    return dealt.groupBy("bucket").applyInArrow(sort, "doc long, start long, end long")


def remove_repeats(docs: DataFrame, length: int = 50, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Remove every byte that lies in a ``length``-byte string which also begins in a document of smaller id.

    Strings are judged on the texts as given. Returns the id, ``n_bytes``,
    ``n_removed``, ``n_spans`` (maximal removed runs), ``kept_sha256`` and
    ``spans`` (start and end in bytes). Null texts are read as empty. Ids are
    taken as distinct: rows that share one are one document, and lose the
    places found in any of its texts.
    """
    spark, folder = docs.sparkSession, new_run_dir(docs.sparkSession, "repeats")
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(setting, "false")
    spark.conf.set(setting, "true")  # the buckets' text is not needed once their runs are written
    try:
        repeated_runs(docs, id, text, length).write.parquet(folder)
    finally:
        spark.conf.set(setting, before)
    runs = spark.read.parquet(folder).groupBy("doc").agg(F.collect_list(F.struct("start", "end")).alias("_runs"))
    rows = docs.select(id, F.coalesce(F.col(text), F.lit("")).alias("_text"), F.coalesce(F.col(id).cast("long"), F.lit(_LAST)).alias("doc"))
    joined = rows.join(runs, "doc", "left").select(id, "_text", "_runs.start", "_runs.end")

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = []
            for text, starts, ends in zip(*(c.to_pylist() for c in batch.columns[1:])):
                raw, kept, spans, at = text.encode(), [], [], 0
                for start, end in sorted(zip(starts or [], ends or [])):
                    if spans and start <= spans[-1]["end"]:
                        spans[-1]["end"] = max(spans[-1]["end"], end)
                    else:
                        spans.append({"start": start, "end": end})
                for span in spans:
                    kept.append(raw[at : span["start"]])
                    at = span["end"]
                left = b"".join([*kept, raw[at:]])
                made.append((len(raw), len(raw) - len(left), len(spans), hashlib.sha256(left).hexdigest(), spans))
            if made:
                yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, list(zip(*made))[:4]), pa.array([m[4] for m in made], pa.list_(kind))], names=out)

    out = [id, "n_bytes", "n_removed", "n_spans", "kept_sha256", "spans"]
    kind = pa.struct([("start", pa.int64()), ("end", pa.int64())])
    return joined.mapInArrow(cut, f"`{id}` {docs.schema[id].dataType.simpleString()}, n_bytes long, n_removed long, n_spans long, kept_sha256 string, spans array<struct<start: long, end: long>>")
