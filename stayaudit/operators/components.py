"""Connected components of a graph of links, for graphs of any size and shape.

Rounds of two steps turn every component into a star around its smallest node:
the first hangs a node's larger neighbours under its smallest neighbour, the
second does so with the node and its smaller neighbours. Rounds grow with the
logarithm of a component's length, and go on until nothing changes. Each round
is checkpointed to the shared checkpoint folder, which cuts the lineage and
keeps finished rounds safe from lost executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..workspace import reliable_checkpoint


def _stars(links: DataFrame) -> DataFrame:
    """One round over (a, b) links with a > b."""
    both = links.union(links.select("b", "a"))
    lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
    links = both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    links = links.union(both.where("a > b").groupBy("a").agg(F.min("b").alias("b"))).distinct()
    lowest = links.groupBy("a").agg(F.min("b").alias("low"))
    return links.join(lowest, "a").select(F.explode(F.array(F.struct("a", F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("l")).select("l.*").where("a > b").distinct()


def component_labels(links: DataFrame) -> DataFrame:
    """Label the nodes of (a, b) links with their component's smallest node.

    Returns ``node`` and ``component`` for every node that has a link to
    another and isn't its component's smallest. Links with a null are ignored.
    """
    a, b = (F.col(c) for c in links.columns)
    links = reliable_checkpoint(links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"), (a != b).alias("_two")).where("_two").drop("_two").distinct())
    state = None
    while (now := links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38)"))).first()) != state:
        links, state = reliable_checkpoint(_stars(links)), now
    return links.select(F.col("a").alias("node"), F.col("b").alias("component"))


def connected_components(edges: DataFrame, entity: str, key: str) -> DataFrame:
    """Label each entity of (entity, key) pairs with the smallest entity of its component.

    Entities sharing a key are linked. Returns ``entity``, ``component`` and
    ``component_size``. An entity whose key is null is a component alone.
    """
    pairs = edges.select(F.col(entity).alias("e"), F.col(key).alias("k")).distinct()
    linked = pairs.where(F.col("k").isNotNull())
    lowest = linked.groupBy("k").agg(F.min("e").alias("low"))
    labels = component_labels(linked.join(lowest, "k").select("e", "low"))
    named = pairs.select("e").distinct().join(labels, F.col("e") == F.col("node"), "left").select("e", F.coalesce("component", "e").alias("label"))
    sizes = named.groupBy("label").agg(F.count(F.lit(1)).alias("component_size"))
    return named.join(sizes, "label").select(F.col("e").alias(entity), F.col("label").alias("component"), "component_size")
