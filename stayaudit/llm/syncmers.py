"""Document fingerprints from closed syncmers, compared with the text that follows.

A k-mer is a closed syncmer when the smallest of its inner s-mers (by hash)
lies at its start or its end. Whether it is one depends on the k-mer alone, so
an edit changes only the anchors it touches. A fingerprint holds the ``size``
anchors of smallest hash, in the order of the text; two fingerprints are alike
by the anchors they share in the same order.

Texts are padded at both ends, so short and empty texts have anchors as well.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .texts import pieces

K, S, SIZE = 16, 8, 64
_MIX = np.uint64(0x9E3779B97F4A7C15)


def joined_hash(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Hash of two neighbouring stretches from their hashes."""
    z = (a * _MIX + b) * np.uint64(0xBF58476D1CE4E5B9)
    return z ^ (z >> np.uint64(32))


def over(values: np.ndarray, width: int, combine: Callable) -> np.ndarray:
    """Combine each run of ``width`` values, by doubling; the last two runs may overlap."""
    span = 1
    while 2 * span <= width:
        values = combine(values[:-span], values[span:])
        span *= 2
    return combine(values[: span - width], values[width - span :]) if span < width else values


def fingerprints(texts: list[str], k: int = K, s: int = S, size: int = SIZE) -> list[np.ndarray]:
    """The anchors kept of each text: up to ``size`` distinct 32-bit hashes in text order."""
    pad = "\0" * (k // 2), "\0" * (k - k // 2)
    codes = np.frombuffer("".join(pad[0] + t + pad[1] for t in texts).encode("utf-32-le", "surrogatepass"), np.uint32)
    letters = codes.astype(np.uint64) + np.uint64(1)
    inner = over(letters, s, joined_hash) * _MIX
    lowest = over(inner, k - s + 1, np.minimum)
    anchor = (inner[: len(lowest)] == lowest) | (inner[k - s :] == lowest)
    hashes = (over(letters, k, joined_hash) * _MIX >> np.uint64(32)).astype(np.uint32)
    made, start = [], 0
    for text in texts:
        end = start + len(text) + 1
        own = hashes[start:end]
        chosen = own[anchor[start:end]]
        if not len(chosen):
            chosen = own.min(keepdims=True)
        values, first = np.unique(chosen, return_index=True)
        made.append(values[:size][np.argsort(first[:size])])
        start = end + k - 1
    return made


def likeness(a: np.ndarray, b: np.ndarray, size: int = SIZE) -> float:
    """Share of anchors that two fingerprints have in common in the same order, 0 to 1.

    Of a full fingerprint, anchors are known up to its largest hash only, so
    both are compared up to the smaller of these bounds.
    """
    bound = min([int(x.max()) for x in (a, b) if len(x) == size], default=1 << 32)
    one, two = a[a <= bound].tolist(), b[b <= bound].tolist()
    place = {h: i for i, h in enumerate(two)}
    ends: list[int] = []
    for i in (place[h] for h in one if h in place):
        at = bisect_left(ends, i)
        ends[at : at + 1] = [i]
    return 2 * len(ends) / (len(one) + len(two))


def with_next(df: DataFrame, order: str, text: str) -> DataFrame:
    """Deal rows out in blocks of descending ``order``, each followed by the row after it.

    Returns ``_block, _extra, order, text``, sorted within partitions: a
    block's last row (``_extra`` true) is the first of the next block, and of
    the first block after the last. Only one order value a block reaches the
    driver. Equal order values are ordered by text; nulls come last.
    """
    spark = df.sparkSession
    rows = df.select(F.col(order).alias("_order"), F.coalesce(F.col(text), F.lit("")).alias("_text"))
    place = F.coalesce(-F.col("_order").cast("double"), F.lit(float("inf")))
    count = int(spark.conf.get("spark.sql.shuffle.partitions"))
    cuts = rows.select(place.alias("_place")).where(F.col("_place") < float("inf")).approxQuantile("_place", [i / count for i in range(1, count)], 0.2 / count)
    bounds = [float("-inf"), *sorted(set(cuts)), float("inf")]
    rows = rows.withColumn("_place", place)
    rows = Bucketizer(splits=bounds, inputCol="_place", outputCol="_block").transform(rows) if cuts else rows.withColumn("_block", F.lit(0.0))
    rows = rows.withColumn("_block", F.col("_block").cast("int"))
    heads = sorted(rows.groupBy("_block").agg(F.min("_place").alias("first")).collect())
    lead = {head.first: last._block for head, last in zip(heads, [*heads[-1:], *heads[:-1]])}
    table = F.create_map(*[F.lit(x) for pair in (lead or {0.0: 0}).items() for x in pair])
    before = F.when(F.col("_place").isin([*lead]), table[F.col("_place")])
    copies = F.array_compact(F.array(
        F.struct("_block", F.lit(False).alias("_extra")),
        F.when(before.isNotNull(), F.struct(before.alias("_block"), F.lit(True).alias("_extra"))),
    ))
    dealt = rows.select("_order", "_text", F.explode(copies).alias("_at")).select("_at.*", "_order", "_text")
    return dealt.repartition(count, "_block").sortWithinPartitions("_block", "_extra", F.desc_nulls_last("_order"), "_text")


def fingerprint_edits(docs: DataFrame, share: int = 3, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Fingerprint every text and an edited copy of it, and compare both with the next text.

    The edited copy's last ``1 / share`` of code points are replaced by the
    first as many (or all) of the next text in descending id, the first text
    following the last. Returns the id, ``n_chars``, ``edited_sha256``,
    ``fingerprint``, ``edited_fingerprint`` (hex), ``near_edited`` and
    ``near_next`` (0 to 1). Nulls are read as empty texts; rows of one id are
    ordered by text, and a null id comes last.
    """
    kind = docs.schema[id].dataType.simpleString()

    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each batch with the row after it, as far as there is one."""
        held = None
        for batch in batches:
            if batch.num_rows:
                table = pa.Table.from_batches([b for b in (held, batch) if b is not None]).combine_chunks().to_batches()[0]
                yield table
                held = table.slice(table.num_rows - 1)

    def run(batches):
        for batch in rows(batches):
            blocks, extra, texts = (batch.column(i).to_pylist() for i in (0, 1, 3))
            own = [i for i in range(len(texts) - 1) if not extra[i] and blocks[i] == blocks[i + 1]]
            for part in pieces([texts[i] for i in own], 1 << 18):
                at = own[part]
                plain, following = [texts[i] for i in at], [texts[i + 1] for i in at]
                edited = [t[: len(t) - len(t) // share] + n[: len(t) // share] for t, n in zip(plain, following)]
                once = list(dict.fromkeys([*plain, *following]))
                known = dict(zip(once, fingerprints(once)))
                prints, changed = [known[t] for t in plain], fingerprints(edited)
                yield pa.RecordBatch.from_arrays([
                    batch.column(2).take(pa.array(at)),
                    pa.array([len(t) for t in plain], pa.int64()),
                    pa.array([hashlib.sha256(t.encode()).hexdigest() for t in edited]),
                    pa.array([_hex(p) for p in prints]),
                    pa.array([_hex(p) for p in changed]),
                    pa.array([likeness(p, q) for p, q in zip(prints, changed)], pa.float64()),
                    pa.array([likeness(p, known[n]) for p, n in zip(prints, following)], pa.float64()),
                ], names=names)

    names = [id, "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
    schema = f"`{id}` {kind}, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
    return with_next(docs, id, text).mapInArrow(run, schema)


def _hex(anchors: np.ndarray) -> str:
    return anchors.astype(">u4").tobytes().hex()
