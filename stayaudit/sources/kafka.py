"""The hotel-weather topic through Spark's Kafka connector.

These are thin calls to the connector (package
``org.apache.spark:spark-sql-kafka-0-10``), which deployments add to the
classpath. Every transform in this library works on DataFrames in the
connector's row shape, so the same code runs on a live topic or on a table
holding a copy of one.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

TOPIC_COLUMNS = ["key", "value", "topic", "partition", "offset", "timestamp", "timestampType"]
EARLIEST, LATEST = -2, -1


def offsets_option(offsets: str | dict[str, dict[int, int]], topic: str) -> str:
    """Render 'earliest'/'latest' or a per-partition offset map as the connector expects."""
    if isinstance(offsets, str):
        return offsets
    return json.dumps({t: {str(p): int(o) for p, o in parts.items()} for t, parts in offsets.items()})


def read_topic(
    spark: SparkSession,
    servers: str,
    topic: str,
    starting: str | dict = "earliest",
    ending: str | dict = "latest",
) -> DataFrame:
    """Read the topic as a bounded batch between starting and ending offsets.

    A per-trigger offset limit has no effect on a batch read and is not set.
    ``minPartitions`` splits each topic partition's offset range over several
    tasks: a topic written with one constant key has a single partition.
    """
    return (
        spark.read.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", offsets_option(starting, topic))
        .option("endingOffsets", offsets_option(ending, topic))
        .option("minPartitions", str(spark.sparkContext.defaultParallelism))
        .option("failOnDataLoss", "true")
        .load()
    )


def read_topic_stream(
    spark: SparkSession, servers: str, topic: str, starting: str | dict = "earliest",
    max_offsets_per_trigger: int | None = None,
) -> DataFrame:
    """Read the topic as a stream; progress is kept by the query's checkpoint."""
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", offsets_option(starting, topic))
    )
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    return reader.load()


# Producer settings of the loader: acknowledgement from all in-sync replicas,
# five retries, 16 KiB batches, a 1 ms linger and the largest send buffer.
PRODUCER_OPTIONS = {
    "kafka.acks": "all",
    "kafka.retries": "5",
    "kafka.batch.size": "16384",
    "kafka.linger.ms": "1",
    "kafka.buffer.memory": "2147483647",
}


def write_topic(records: DataFrame, servers: str) -> None:
    """Send (topic, key, value) rows to Kafka; a failed send fails the task, which retries."""
    writer = records.select("topic", "key", "value").write.format("kafka")
    writer = writer.option("kafka.bootstrap.servers", servers)
    for k, v in PRODUCER_OPTIONS.items():
        writer = writer.option(k, v)
    writer.save()


def _bound(offsets: str | dict, topic: Column, partition: Column, default: int) -> Column:
    """Per-row offset bound from a per-partition map; default where none is given."""
    if isinstance(offsets, str) or not offsets:
        return F.lit(default).cast("long")
    pairs = []
    for t, parts in offsets.items():
        for p, o in parts.items():
            pairs += [F.lit(f"{t}\u0000{int(p)}"), F.lit(int(o)).cast("long")]
    lookup = F.create_map(*pairs)[F.concat_ws("\u0000", topic, partition.cast("string"))]
    return F.coalesce(lookup, F.lit(default).cast("long"))


def offset_slice(records: DataFrame, starting: str | dict = "earliest", ending: str | dict = "latest") -> DataFrame:
    """Records of a connector-shaped table between per-partition offsets.

    ``starting`` is inclusive, ``ending`` exclusive; -2 means earliest and -1
    latest, as in the connector, and partitions without a given offset use
    'earliest' / 'latest'. The bounds are a literal map, so the filter needs no
    join and no pass over the data to find each partition's range.
    """
    start = _bound(starting, F.col("topic"), F.col("partition"), EARLIEST)
    end = _bound(ending, F.col("topic"), F.col("partition"), LATEST)
    lower_ok = (start == EARLIEST) | (F.col("offset") >= start)
    upper_ok = (end == LATEST) | (F.col("offset") < end)
    return records.where(lower_ok & upper_ok).select(*TOPIC_COLUMNS)
