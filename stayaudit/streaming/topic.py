"""Streaming jobs over the hotel-weather topic.

Each function takes a streaming DataFrame in the Kafka connector's row shape
(``sources.kafka.read_topic_stream`` or a file stream of such rows), a table
path and a checkpoint folder, and starts a query. Progress lives in the
checkpoint: a restarted query resumes after the last committed batch, and the
file sinks record committed files in their own log, so every record reaches
the table exactly once.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from ..functions.dates import utc_midnight_after, weather_date
from ..functions.hotel_records import decode_records, value_text
from ..operators.buckets import read_rows, replace_partitions
from ..operators.versions import latest, versions, write_version
from ..plans.hotels import message_quarantine
from ..plans.publish import topic_records

RECORD_KEYS = ["topic", "partition", "offset", "timestamp"]


def _start(df: DataFrame, path: str, checkpoint: str, trigger: dict | None, mode: str = "append") -> StreamingQuery:
    writer = df.writeStream.format("parquet").outputMode(mode).option("checkpointLocation", checkpoint)
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    return writer.start(path)


def ingest_hotel_weather(records: DataFrame, table: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Append every record, decoded, with its topic, partition, offset and timestamp."""
    return _start(decode_records(records, "value", keep=RECORD_KEYS), table, checkpoint, trigger)


def quarantine_messages(records: DataFrame, table: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Append every record that fails to decode, with its reason, to a quarantine table."""
    return _start(message_quarantine(records), table, checkpoint, trigger)


def publish_lines(lines: DataFrame, checkpoint: str, servers: str | None = None, folder: str | None = None,
                  topic: str = "hotel-weather", trigger: dict | None = None) -> StreamingQuery:
    """Send each line of newly arriving text files to the topic as a record keyed '0'.

    To Kafka when ``servers`` is given (acknowledged by all replicas, five
    retries), else to a folder of Parquet files. Files are committed to the
    checkpoint once their batch is sent; a batch cut short by a stop is sent
    again on restart, so delivery is at least once.
    """
    from ..sources.kafka import PRODUCER_OPTIONS

    records = topic_records(lines, topic)
    if servers:
        writer = records.writeStream.format("kafka").option("kafka.bootstrap.servers", servers)
        for k, v in PRODUCER_OPTIONS.items():
            writer = writer.option(k, v)
        writer = writer.option("checkpointLocation", checkpoint).trigger(**(trigger or {"availableNow": True}))
        return writer.start()
    if not folder:
        raise ValueError("give Kafka servers or a folder to publish to")
    return _start(records, folder, checkpoint, trigger)


# Message deduplication -------------------------------------------------------
#
# A record is kept when it is its value's first record or comes more than the
# limit after the value's last kept record, in the order of their timestamps. So
# a record is decided only once the stream has gone on for a while after it, when
# no older one is expected. The state holds the records that still wait and, for
# each value, the time of its last kept record while that can still drop another.

_RECORD = ["topic", "partition", "offset", "timestamp", "value"]
_DEDUP_STATE = "topic string, partition int, offset long, timestamp timestamp, value binary, digest string, time long, decided boolean"


def _keep_first(rows: DataFrame, limit_us: int) -> DataFrame:
    """The undecided rows to keep, given the decided ones.

    Rows pass in order of value and time, so a value repeated without end takes no
    more memory than one that comes once.
    """
    order = ["digest", "time", F.desc("decided"), "partition", "offset"]

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digest = last = None
        for batch in batches:
            keep = []
            for own, time, decided in zip(*(batch.column(c).to_pylist() for c in ("digest", "time", "decided"))):
                if own != digest:
                    digest, last = own, None
                keep.append(not decided and (last is None or time - last > limit_us))
                if decided or keep[-1]:
                    last = time
            yield batch.filter(pa.array(keep, pa.bool_()))

    return rows.repartition("digest").sortWithinPartitions(*order).mapInArrow(walk, rows.schema)


def dedup_batch(batch: DataFrame, batch_id: int, state_table: str, out_table: str,
                limit_seconds: int = 3600, wait_seconds: int = 3600) -> None:
    """Keep or drop the records that are due; write the kept ones and the next state version."""
    spark = batch.sparkSession
    limit_us, value = limit_seconds * 1_000_000, F.col("value").cast("binary")
    rows = batch.where(F.col("value").isNotNull()).select(
        *_RECORD[:-1], value.alias("value"), F.sha2(value, 256).alias("digest"), F.unix_micros("timestamp").alias("time"), F.lit(False).alias("decided"))
    state = latest(spark, state_table, before=batch_id)
    rows = rows.to(StructType.fromDDL(_DEDUP_STATE)) if state is None else state.unionByName(rows)
    rows = rows.persist()
    try:
        due_until = (rows.agg(F.max("time")).first()[0] or 0) - wait_seconds * 1_000_000
        due = F.col("decided") | (F.col("time") <= due_until)
        kept = _keep_first(rows.where(due), limit_us).persist()
        try:
            replace_partitions(kept.select(*_RECORD, F.lit(batch_id).cast("long").alias("batch")), out_table, "batch", [batch_id])
            marks = rows.where("decided").union(kept).groupBy("digest").agg(F.max("time").alias("time")).where(F.col("time") >= due_until - limit_us)
            write_version(rows.where(~due).unionByName(marks.withColumn("decided", F.lit(True)), allowMissingColumns=True), state_table, batch_id)
        finally:
            kept.unpersist()
    finally:
        rows.unpersist()


def dedup_messages_to(records: DataFrame, table: str, checkpoint: str, limit_seconds: int = 3600,
                      wait_seconds: int = 3600, trigger: dict | None = None) -> StreamingQuery:
    """Start the deduplicating stream; kept records land in ``table``, one partition per batch.

    Records may be read up to ``wait_seconds`` later than newer ones. One that is
    later still is judged by the records kept before it only.
    """
    return (
        records.writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(lambda df, bid: dedup_batch(df, bid, f"{table}_state", table, limit_seconds, wait_seconds))
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def finish_dedup(spark: SparkSession, table: str, limit_seconds: int = 3600) -> None:
    """Decide the records that still wait, once the input has ended.

    This takes the place of the next batch. If the stream goes on after all, that
    batch starts from the state before and replaces what is written here.
    """
    if past := versions(spark, f"{table}_state"):
        nothing = spark.createDataFrame([], _DEDUP_STATE)
        dedup_batch(nothing, past[-1] + 1, f"{table}_state", table, limit_seconds, wait_seconds=0)


def kept_messages(spark: SparkSession, table: str) -> DataFrame:
    """The kept records of a dedup table, with the value as text."""
    return read_rows(spark, table).select(
        "topic", "partition", "offset", "timestamp", value_text("value").alias("value")
    )


# Daily temperature ------------------------------------------------------------

def on_time_weather(records: DataFrame, late_days: int = 2) -> DataFrame:
    """Decoded records with a temperature and a real day that arrived in time.

    A record is late when its timestamp is after the end of its day (UTC
    midnight) plus ``late_days``.
    """
    h = decode_records(records, "value", keep=["timestamp"])
    wd = weather_date("year", "month", "day")
    dated = h.select("timestamp", "Country", "avg_tmpr_c", wd.alias("weather_date")).where(
        F.col("avg_tmpr_c").isNotNull() & F.col("weather_date").isNotNull()
    )
    dated = dated.withColumn("day_end", utc_midnight_after("weather_date"))
    deadline = F.col("day_end") + F.expr(f"INTERVAL {int(late_days)} DAYS")
    return dated.where(F.col("timestamp") <= deadline)


def daily_temperature_to(records: DataFrame, table: str, checkpoint: str, late_days: int = 2,
                         trigger: dict | None = None) -> StreamingQuery:
    """Add up on-time records by country and day; a day's row comes out once its lateness limit has passed.

    Whether a record is late depends on its own timestamp and day alone, so
    neither the order of records nor one for a far-off day changes any result. The
    stream's time is its newest timestamp. A record read after its day has come
    out, but in time by its timestamp, revises that day's row.

    Each batch writes a version of all days so far to ``<table>_days``, which is
    small, and one of the finished days to ``table``; a replayed batch writes the
    same ones again.
    """
    days_table = f"{table}_days"

    def add(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        past = latest(spark, days_table, before=batch_id)
        sums = on_time_weather(batch, late_days).groupBy("Country", "weather_date").agg(
            F.count(F.lit(1)).alias("records"), F.sum("avg_tmpr_c").alias("tmpr_sum"))
        times = [batch.agg(F.max("timestamp")).first()[0]]
        if past is not None:
            sums = past.drop("seen_until").unionByName(sums).groupBy("Country", "weather_date").agg(
                F.sum("records").alias("records"), F.sum("tmpr_sum").alias("tmpr_sum"))
            times.append(past.agg(F.max("seen_until")).first()[0])
        seen_until = max((t for t in times if t), default=None)
        write_version(sums.withColumn("seen_until", F.lit(seen_until).cast("timestamp")), days_table, batch_id)
        limit = utc_midnight_after("weather_date") + F.expr(f"INTERVAL {int(late_days)} DAYS")
        write_version(latest(spark, days_table).where(limit < F.col("seen_until")), table, batch_id)

    writer = records.writeStream.option("checkpointLocation", checkpoint).foreachBatch(add)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def finish_days(spark: SparkSession, table: str) -> None:
    """Let the remaining days come out, once the input has ended; a later batch replaces this."""
    if past := versions(spark, f"{table}_days"):
        write_version(latest(spark, f"{table}_days"), table, past[-1] + 1)


def daily_temperature_result(table_df: DataFrame) -> DataFrame:
    """The per-day rows from a version of the table."""
    return table_df.select(
        "Country", "weather_date", F.col("records").cast("long").alias("records"),
        (F.col("tmpr_sum") / F.col("records")).alias("mean_tmpr_c"),
    )
