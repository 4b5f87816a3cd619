"""Hard negatives for contrastive training, by shared candidate lists for clusters of anchors.

An anchor's positives are the rows of its own label with the highest inner
product; its hard negatives are rows of other labels that score nearly, but not
quite, as high as a positive. Both searches are exact.

Anchors are grouped by direction. For each group, candidates are sorted once by
an upper bound on their inner product with any member: a candidate at angle p
from the group's centre is at least p minus the group's radius away from all
members. Every member walks down that one list, and stops when the bound shows
that nothing further on can enter its results.

Vectors travel as blocks of one batch each and anchors as packs of bounded size,
so a task holds one block and one pack at a time. Each block meets each pack;
only the best rows of each meeting are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..workspace import reliable_checkpoint

#: Anchors from which cluster centres are learned, and anchors that share a centre on average.
FITTED, TOGETHER = 4096, 64
#: Anchors that a task holds at once.
PACK = 4096
#: Candidates scored at a time while walking a list.
STEP = 2048
_BLOCK = "ids binary, labels binary, vectors binary"


def usable_rows(vectors: DataFrame, id: str, label: str, vector: str, scale: int) -> DataFrame:
    """Rows that can take part, as ``id``, ``label`` and ``vector``, whose components are ``floor(scale * x)``."""
    parts = F.transform(vector, lambda x: x.cast("double"))
    sound = F.forall(parts, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    rows = vectors.select(F.col(id).cast("long").alias("id"), F.col(label).cast("long").alias("label"), parts.alias("vector"), sound.alias("sound"))
    return rows.where("sound and id is not null and label is not null").select("id", "label", F.transform("vector", lambda x: F.floor(x * scale)).alias("vector"))


def _matrix(column: pa.Array, size: int, fill: float = 0) -> np.ndarray:
    """Lists as rows of a matrix; short ones are filled up."""
    sizes = column.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    made = np.full((len(sizes), size), float(fill))
    place = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    made[np.repeat(np.arange(len(sizes)), sizes), place] = column.flatten().to_numpy()
    return made


def _directions(vectors: np.ndarray) -> np.ndarray:
    length = np.linalg.norm(vectors, axis=1, keepdims=True)
    return vectors / np.where(length > 0, length, 1)


def cluster_centres(vectors: np.ndarray, count: int, rounds: int = 6) -> np.ndarray:
    """Directions that groups of vectors share, by spherical k-means from evenly spaced rows."""
    own = _directions(vectors)
    centres = own[np.linspace(0, len(own) - 1, count).astype(int)]
    for _ in range(rounds):
        nearest = np.argmax(own @ centres.T, axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, own)
        centres = np.where(np.abs(sums).sum(1, keepdims=True) > 0, _directions(sums), centres)
    return centres


def _best(rows: np.ndarray, scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the first ``k`` entries of every row: higher scores first, ties by smaller id."""
    order = np.lexsort((ids, -scores, rows))
    own = rows[order]
    start = np.flatnonzero(np.diff(own, prepend=-1))
    return order[np.arange(len(own)) - np.repeat(start, np.diff(start, append=len(own))) < k]


def walk_list(anchors: dict, block: dict, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The best ``k`` candidates of a block for every window of every member of a cluster.

    ``anchors`` has ids, labels, vectors, and ``low`` and ``high``: one column
    of score limits a window. A single window without limits seeks rows of the
    anchor's label, others rows of other labels. Returns the window (counted
    through all anchors), the candidate's place in the block and its score.
    """
    vectors, low, high = anchors["vectors"], anchors["low"], anchors["high"]
    windows, alike = low.shape[1], anchors["alike"]
    own = _directions(vectors)
    centre = _directions(own.sum(0, keepdims=True))[0]
    radius = np.arccos(np.clip(own @ centre, -1, 1)).max()
    lengths, reach = np.linalg.norm(block["vectors"], axis=1), np.linalg.norm(vectors, axis=1)
    angle = np.arccos(np.clip(_directions(block["vectors"]) @ centre, -1, 1))
    bound = lengths * np.cos(np.maximum(angle - radius, 0))
    order = np.argsort(-bound)
    bound = bound[order]
    need = low.astype(float)  # what a further candidate must score to matter to a window
    rows = place = np.zeros(0, np.int64)
    scores = np.zeros(0)
    for start in range(0, len(order), STEP):
        # Rounding must not end a walk early, hence the margin.
        active = np.flatnonzero(reach * bound[start] * (1 + np.sign(bound[start]) * 1e-9) + 1e-3 >= need.min(1))
        if not len(active):
            break
        step = order[start : start + STEP]
        score = vectors[active] @ block["vectors"][step].T
        fits = (anchors["labels"][active, None] == block["labels"][step]) == alike
        if alike:
            fits &= anchors["ids"][active, None] != block["ids"][step]
        for w in range(windows):
            i, j = np.nonzero(fits & (score >= need[active, w, None]) & (score <= high[active, w, None]))
            rows, place, scores = np.append(rows, active[i] * windows + w), np.append(place, step[j]), np.append(scores, score[i, j])
        kept = _best(rows, scores, block["ids"][place], k)
        rows, place, scores = rows[kept], place[kept], scores[kept]
        filled, count = np.unique(rows, return_counts=True)
        last = np.cumsum(count)[count == k] - 1
        need.reshape(-1)[filled[count == k]] = scores[last]
    return rows, place, scores


def _blocks(rows: DataFrame, size: int) -> DataFrame:
    """Each batch of rows as one row of matrices."""

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                made = *(batch.column(i).to_numpy() for i in (0, 1)), _matrix(batch.column(2), size)
                yield pa.RecordBatch.from_arrays([pa.array([m.tobytes()]) for m in made], names=["ids", "labels", "vectors"])

    return rows.mapInArrow(pack, _BLOCK)


def _packs(anchors: DataFrame, size: int, centres: np.ndarray) -> DataFrame:
    """Anchors as rows of matrices, about ``PACK`` anchors or fewer each, with clusters together.

    The sizes of the clusters, of which there are few, decide how they share packs.
    """

    def assign(batches):
        for batch in batches:
            nearest = np.argmax(_directions(_matrix(batch.column(2), size)) @ centres.T, axis=1)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(nearest, pa.int32())], names=[*batch.schema.names, "cluster"])

    placed = anchors.select("id", "label", "vector", "limits").mapInArrow(assign, "id long, label long, vector array<bigint>, limits array<bigint>, cluster int")
    first, parts, number, used = [0] * len(centres), [1] * len(centres), 0, 0
    for cluster, count in sorted(placed.groupBy("cluster").count().collect()):
        if used + count > PACK:
            number, used = number + 1, 0
        first[cluster], parts[cluster], used = number, -(-count // PACK), used + count
        number += parts[cluster] - 1
    of_cluster = lambda values: F.get(F.array(*map(F.lit, values)), F.col("cluster"))
    pack = of_cluster(first) + F.pmod(F.xxhash64("id"), of_cluster(parts)).cast("int")

    def join(table: pa.Table) -> pa.Table:
        table = table.sort_by([("cluster", "ascending"), ("id", "ascending")]).combine_chunks()
        windows = max(table["limits"].combine_chunks().value_lengths().to_pylist())
        made = *(table[c].to_numpy() for c in ("id", "label", "cluster")), _matrix(table["vector"].combine_chunks(), size), _matrix(table["limits"].combine_chunks(), windows, np.nan)
        return pa.table([pa.array([m.tobytes()]) for m in made], names=["a_ids", "a_labels", "a_clusters", "a_vectors", "a_limits"])

    return placed.groupBy(pack.alias("pack")).applyInArrow(join, "a_ids binary, a_labels binary, a_clusters binary, a_vectors binary, a_limits binary")


def _search(blocks: DataFrame, packs: DataFrame, size: int, k: int, share: tuple[int, int] | None) -> DataFrame:
    """The best ``k`` rows (``anchor``, ``window``, ``found``, ``score``) of every window of every anchor.

    ``share`` gives a window's limits in percent of an anchor's own limits;
    without it, each anchor has one window, of all other rows of its label.
    Packs are copied to a few places for each core, and each block goes to one
    of these. The copies are shuffled, never broadcast: Spark would judge them
    by their size before copying, and gather them all on the driver.
    """
    spark = blocks.sparkSession
    places = min(int(spark.conf.get("spark.sql.shuffle.partitions")), 4 * spark.sparkContext.defaultParallelism)
    copies = packs.withColumn("place", F.explode(F.sequence(F.lit(0), F.lit(places - 1)))).hint("merge")
    met = blocks.withColumn("place", F.pmod(F.crc32("ids"), F.lit(places)).cast("int")).join(copies, "place").drop("place")

    def run(batches):
        for batch in batches:
            for row in batch.to_pylist():
                block = {"ids": np.frombuffer(row["ids"], np.int64), "labels": np.frombuffer(row["labels"], np.int64), "vectors": np.frombuffer(row["vectors"]).reshape(-1, size)}
                ids, labels, clusters = (np.frombuffer(row[c], t) for c, t in (("a_ids", np.int64), ("a_labels", np.int64), ("a_clusters", np.int32)))
                vectors = np.frombuffer(row["a_vectors"]).reshape(-1, size)
                if share:
                    limits = np.frombuffer(row["a_limits"]).reshape(len(ids), -1)
                    low, high = np.ceil(limits * share[0] / 100), np.floor(limits * share[1] / 100)
                    low[np.isnan(low) | (low > high)] = np.inf
                else:
                    low, high = np.full((len(ids), 1), -np.inf), np.full((len(ids), 1), np.inf)
                for own in np.split(np.arange(len(ids)), np.flatnonzero(np.diff(clusters)) + 1):
                    members = {"ids": ids[own], "labels": labels[own], "vectors": vectors[own], "low": low[own], "high": high[own], "alike": not share}
                    rows, place, scores = walk_list(members, block, k)
                    yield pa.RecordBatch.from_arrays([
                        pa.array(members["ids"][rows // low.shape[1]]), pa.array((rows % low.shape[1]).astype(np.int32)),
                        pa.array(block["ids"][place]), pa.array(scores.astype(np.int64)),
                    ], names=["anchor", "window", "found", "score"])

    found = met.mapInArrow(run, "anchor long, window int, found long, score long")
    rank = F.row_number().over(Window.partitionBy("anchor", "window").orderBy(F.desc("score"), "found"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k)


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10, share: tuple[int, int] = (30, 90),
                        scale: int = 256, id: str = "vec_id", label: str = "label", vector: str = "embedding") -> DataFrame:
    """For every anchor and each of its positives, the rows of other labels that score within ``share`` percent of it.

    ``is_anchor`` is a condition on the id column. Components are read as
    ``floor(scale * x)``, and scores are inner products of these, exact up to
    2 ** 53. Higher scores come first, ties by smaller id. Returns
    ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``,
    ``positive_score`` and ``negative_score``.

    Rows take no part if the id, label, vector or a component is null or not
    finite. A shorter vector counts as filled up with zeros. Repeated rows of
    an anchor's id are one anchor, of the smallest label and vector; other
    repeated rows take a place each. An empty table gives no rows.
    """
    rows = usable_rows(vectors, id, label, vector, scale)
    size = rows.agg(F.max(F.size("vector"))).first()[0] or 1
    anchors = rows.where(is_anchor).groupBy("id").agg(F.min(F.struct("label", "vector")).alias("r")).select("id", "r.*")
    sample = anchors.select("vector").orderBy(F.xxhash64("id")).limit(FITTED).toArrow()["vector"].combine_chunks()
    centres = cluster_centres(_matrix(sample, size), -(-len(sample) // TOGETHER)) if len(sample) else np.zeros((1, size))
    blocks = _blocks(rows, size)
    near = reliable_checkpoint(_search(blocks, _packs(anchors.withColumn("limits", F.array(F.lit(0).cast("long"))), size, centres), size, positives, None))
    limits = near.groupBy("anchor").agg(F.transform(F.sort_array(F.collect_list(F.struct("rank", "score"))), lambda p: p["score"]).alias("limits"))
    packs = _packs(anchors.join(limits, anchors["id"] == limits["anchor"]), size, centres)
    hard = _search(blocks, packs, size, negatives, share)
    own = near.select("anchor", (F.col("rank") - 1).alias("window"), F.col("found").alias("positive_id"), F.col("score").alias("positive_score"))
    return hard.join(own, ["anchor", "window"]).select(
        F.col("anchor").alias("anchor_id"), "positive_id", F.col("rank").cast("int").alias("rank"),
        F.col("found").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
