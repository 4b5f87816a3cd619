"""Publishing the loader's text lines to the hotel-weather topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from ..functions.hotel_records import HOTEL_FIELDS, decode_failure, decode_records, line_text
from ..operators.spread import spread
from ..sources.kafka import write_topic

DEFAULT_TOPIC = "hotel-weather"
DEFAULT_KEY = "0"


def topic_records(lines: DataFrame, topic: str = DEFAULT_TOPIC, key: str | None = DEFAULT_KEY,
                  key_col: str | None = None) -> DataFrame:
    """One (topic, key, value) record per line, the line's UTF-8 bytes unchanged.

    Blank, junk and repeated lines are all sent. The constant key sends every
    record to one topic partition, as the loader does; pass ``key_col`` to
    key records by a column instead and spread them over partitions.
    """
    key_expr = F.col(key_col).cast("string") if key_col else F.lit(key)
    return lines.select(
        F.lit(topic).alias("topic"),
        F.encode(key_expr, "UTF-8").alias("key"),
        F.col("value").cast("binary").alias("value"),
    )


def new_records(lines: DataFrame, records: DataFrame, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Topic records for the hotel records among ``lines`` that the topic doesn't hold yet.

    Records are the same when all their fields are, however their text is written.
    Of several lines with one record, the text that sorts first is sent. Lines that
    hold no record are left out. Running it again after sending gives nothing.

    Both sides are grouped by their fields, so nulls match and repeats are
    combined before anything is shuffled.
    """
    text = spread(lines).select(line_text("value").alias("value")).where("value != ''").distinct()
    sound = text.where(decode_failure("value").isNull())
    ours = decode_records(sound.withColumn("text", F.col("value")), "value", keep=["text"])
    held = records.where(F.col("value").isNotNull())
    held = decode_records(spread(held.where(decode_failure("value").isNull())), "value").withColumn("text", F.lit(None).cast("string"))
    per_record = ours.unionByName(held).groupBy(*HOTEL_FIELDS).agg(F.min("text").alias("value"), F.count_if(F.col("text").isNull()).alias("_held"))
    return topic_records(per_record.where("_held = 0"), topic)


def publish(records: DataFrame, servers: str | None = None, folder: str | None = None) -> int:
    """Send records to Kafka (``servers``) or to a folder of Parquet files; return the count sent.

    The count is observed on the write itself, so the records are read once.
    """
    obs = Observation("published")
    observed = records.observe(obs, F.count(F.lit(1)).alias("records"))
    if servers:
        write_topic(observed, servers)
    elif folder:
        observed.write.mode("overwrite").parquet(folder)
    else:
        raise ValueError("give Kafka servers or a folder to publish to")
    return int(obs.get["records"])
