"""The trie of conversation prefixes: what conversations share from their first turn on.

A node stands for one sequence of turns that some conversation begins with, so
a trainer can encode a shared beginning once. Totals over subtrees are worked
out by time-forward processing: nodes are sorted by reverse level order, and each
passes its totals to its parent through a priority queue ordered the same way,
so they are there when the parent's turn comes.

A shard is a set of whole subtrees of which none has more than a set number of
conversations. Nodes with more are few, as many as conversations' turns divided by
that number at most. The shards' roots hand their totals to these, and a last
pass over them finishes the trie.
"""

from __future__ import annotations

import hashlib
import pickle
import tempfile
from collections.abc import Iterable, Iterator, Sequence
from heapq import heappop, heappush
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..workspace import reliable_checkpoint

#: Nodes that may lie above the shards, and conversations that a subtree within a shard may always have.
ABOVE, SMALL = 100_000, 1000
#: Messages that a queue holds in memory, and messages read back from a spilled run at a time.
HELD, CHUNK = 1 << 20, 1 << 12
_ROOT = bytes(16)


class Messages:
    """A priority queue of tuples that writes sorted runs to disk when it holds too many.

    Like those of Spark's own sorts, the runs lie in the executor's scratch
    space. They have no name, so they end with the task.
    """

    def __init__(self, held: int = HELD):
        self.held, self.heap, self.runs, self.made = held, [], [], 0

    def push(self, message: tuple) -> None:
        if len(self.heap) >= self.held:
            run = self._spilled(sorted(self.heap))
            heappush(self.runs, (next(run), self.made, run))
            self.heap, self.made = [], self.made + 1
        heappush(self.heap, message)

    @staticmethod
    def _spilled(messages: list[tuple]) -> Iterator[tuple]:
        with tempfile.TemporaryFile() as file:
            starts = range(0, len(messages), CHUNK)
            for start in starts:
                pickle.dump(messages[start : start + CHUNK], file)
            del messages
            file.seek(0)
            for _ in starts:
                yield from pickle.load(file)

    def take(self, place: tuple) -> Iterator[tuple]:
        """Remove and give all messages that begin with ``place``, the lowest there is."""
        while self.heap and self.heap[0][: len(place)] == place:
            yield heappop(self.heap)
        while self.runs and self.runs[0][0][: len(place)] == place:
            message, number, run = heappop(self.runs)
            if (following := next(run, None)) is not None:
                heappush(self.runs, (following, number, run))
            yield message


def _prefixes(turns: DataFrame, order: Sequence[str]) -> DataFrame:
    """Every conversation's prefixes: conv, depth, key (a hash of all turns so far), parent, size and whether it is the last."""
    ordered = turns.repartition("conv").sortWithinPartitions("conv", F.desc("start"), *[F.asc_nulls_first(c) for c in order], "turn_hash")
    names = ["conv", "depth", "key", "parent", "size", "last"]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None  # the row before, of which only the next one tells whether it is a last one
        for batch in batches:
            rows = []
            for conv, turn, size in zip(*(c.to_pylist() for c in batch.columns)):
                same = held is not None and held[0] == conv
                if held is not None:
                    rows.append((*held, not same))
                held = (conv, held[1] + 1, hashlib.blake2b(held[2] + turn, digest_size=16).digest(), held[2], size) if same else (conv, 0, _ROOT, None, 0)
            if rows:
                yield made(rows)
        if held is not None:
            yield made([(*held, True)])

    def made(rows: list[tuple]) -> pa.RecordBatch:
        types = pa.int64(), pa.int64(), pa.binary(), pa.binary(), pa.int64(), pa.bool_()
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)

    return ordered.select("conv", "turn_hash", "size").mapInArrow(run, "conv long, depth long, key binary, parent binary, size long, last boolean")


def _pass_up(nodes: DataFrame) -> DataFrame:
    """Subtree totals of nodes whose subtrees lie whole in a partition, but for what is already counted in ``children``, ``leaves`` and ``saved``."""
    ordered = nodes.select("key", "parent", "depth", "conv_id", "n_convs", "size", "top", "children", "leaves", "saved").sortWithinPartitions(F.desc("depth"), "key")
    schema = "key binary, parent binary, depth long, conv_id long, n_convs long, size long, top boolean, children long, leaves long, saved long"

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queue = Messages()
        for batch in batches:
            totals = []
            for key, parent, depth, _, n_convs, size, top, children, leaves, saved in zip(*(c.to_pylist() for c in batch.columns)):
                saved += (n_convs - 1) * size
                for _, _, more_leaves, more_saved in queue.take((-depth, key)):
                    children, leaves, saved = children + 1, leaves + more_leaves, saved + more_saved
                leaves = leaves if children else 1
                totals.append((children, leaves, saved))
                if not top:
                    queue.push((1 - depth, parent, leaves, saved))
            columns = [pa.array(c, pa.int64()) for c in zip(*totals)] if totals else batch.columns[-3:]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-3], *columns], names=batch.schema.names)

    return ordered.mapInArrow(run, schema)


def _ends(prefixes: DataFrame) -> DataFrame:
    """For each node where conversations end, a digest of their ids in order.

    Ids are joined in stretches first, so the task that digests a node reads few rows.
    """
    listed = F.array_join(F.transform(F.sort_array(F.collect_list("conv")), lambda c: c.cast("string")), ",")
    stretches = prefixes.where("last").groupBy("key", F.shiftright("conv", 12).alias("stretch")).agg(listed.alias("ids"))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for b in batches for row in zip(b.column(0).to_pylist(), b.column(1).to_pylist()))
        made = []
        for key, own in groupby(rows, lambda row: row[0]):
            digest = hashlib.sha256(next(own)[1].encode())
            for _, ids in own:
                digest.update(b"," + ids.encode())
            made.append((key, digest.hexdigest()))
            if len(made) == CHUNK:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*made)], names=["key", "ends_sha256"])
                made = []
        if made:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*made)], names=["key", "ends_sha256"])

    return stretches.repartition("key").sortWithinPartitions("key", "stretch").select("key", "ids").mapInArrow(run, "key binary, ends_sha256 string")


def prefix_trie(turns: DataFrame, order: Sequence[str] = ("turn",), ids: DataFrame | None = None, id: str = "conv_id", role: str = "role", text: str = "text") -> DataFrame:
    """The nodes of the trie that conversations' turns (role and text) form.

    ``order`` names the columns that order a conversation's turns, nulls first;
    turns equal in these are ordered by hash. ``ids``, a table of one column,
    may add conversations without turns. Returns for each node:

    - ``conv_id``, the smallest conversation that begins with it, and ``depth``,
      its number of turns, which together name it; ``parent_conv_id`` (null for the root)
    - ``n_convs`` that begin with it, its ``n_children``, and ``n_leaves``, the
      childless nodes of its subtree, itself included
    - ``saved_tokens``: the characters of last turns that conversations share
      with an earlier one, over its subtree
    - ``ends_sha256`` of the ids, in order and joined by commas, that end there

    Null roles and texts are read as empty, repeated rows are turns each, and rows
    without an id are passed over. An empty table has no nodes.
    """
    said, spoke = F.coalesce(F.col(text), F.lit("")), F.coalesce(F.col(role), F.lit(""))
    turn = F.unhex(F.md5(F.concat(F.length(spoke).cast("string"), F.lit(":"), spoke, said).cast("binary")))
    rows = turns.where(F.col(id).isNotNull()).select(F.col(id).cast("long").alias("conv"), *order, turn.alias("turn_hash"), F.length(said).cast("long").alias("size"), F.lit(False).alias("start"))
    convs = rows.select("conv")
    if ids is not None:
        convs = convs.union(ids.select(F.col(ids.columns[0]).cast("long")).dropna())
    starts = convs.distinct().withColumn("start", F.lit(True))
    prefixes = reliable_checkpoint(_prefixes(rows.unionByName(starts, allowMissingColumns=True), order))

    nodes = reliable_checkpoint(prefixes.groupBy("key").agg(
        F.min("conv").alias("conv_id"), F.min("depth").alias("depth"), F.min("parent").alias("parent"), F.count("*").alias("n_convs"), F.min("size").alias("size")))
    most = max(SMALL, (nodes.agg(F.sum("n_convs")).first()[0] or 0) // ABOVE)
    large = (F.col("n_convs") > most) | (F.col("depth") == 0)
    above = nodes.where(large)
    counted = {c: F.lit(0).cast("long") for c in ("children", "leaves", "saved")}

    # A subtree's top is where a conversation's nodes stop being large; it names the shard.
    tops = prefixes.join(F.broadcast(above.select("key")), "key", "left_anti").groupBy("conv").agg(F.min_by("key", "depth").alias("shard"))
    below = nodes.where(~large).join(tops, F.col("conv_id") == F.col("conv")).withColumns(counted).withColumn("top", F.col("key") == F.col("shard"))
    below = reliable_checkpoint(_pass_up(below.repartition("shard")))
    given = below.where("top").groupBy(F.col("parent").alias("key")).agg(F.count("*").alias("children"), F.sum("leaves").alias("leaves"), F.sum("saved").alias("saved"))
    above = above.join(given, "key", "left").fillna(0, [*counted]).withColumn("top", F.col("depth") == 0)
    above = reliable_checkpoint(_pass_up(above.repartition(1)))

    named = lambda parents: parents.select(F.col("key").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    high = above.unionByName(below.where("top")).join(F.broadcast(named(above)), "parent", "left")
    low = below.where("not top").join(named(below), "parent")
    return high.unionByName(low).join(_ends(prefixes), "key", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", F.col("children").alias("n_children"), F.col("leaves").alias("n_leaves"), F.col("saved").alias("saved_tokens"),
        F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"))
