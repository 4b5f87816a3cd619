"""Streaming merges of topic records into tables keyed by hotel.

Records are decoded on arrival and added to a table that is merged when read
(``operators.merged``). So later arrivals replace earlier ones, a batch reads no
earlier record, and a replayed batch leaves the tables unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ..functions.hotel_records import decode_records
from ..operators.merged import add_batch, read_merged
from ..plans.hotels import ARRIVAL_ORDER, current_hotel_dimension, hotel_sightings, latest_weather_per_day, merge_sightings


def _merge_stream(rows: DataFrame, table: str, checkpoint: str, combine, trigger: dict | None) -> StreamingQuery:
    return (
        rows.writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(lambda batch, batch_id: add_batch(batch, batch_id, table, combine))
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def keep_weather_current(records: DataFrame, table: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """One current weather record per hotel and day; later arrivals replace earlier ones."""
    return _merge_stream(decode_records(records, "value", keep=ARRIVAL_ORDER), table, checkpoint, latest_weather_per_day, trigger)


def current_weather(spark: SparkSession, table: str) -> DataFrame:
    return read_merged(spark, table, latest_weather_per_day)


def keep_hotel_dimension_current(records: DataFrame, table: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Upsert each hotel's latest attributes and sightings into a table keyed by Id."""
    sightings = hotel_sightings(decode_records(records, "value", keep=ARRIVAL_ORDER))
    return _merge_stream(sightings, table, checkpoint, merge_sightings, trigger)


def current_dimension(spark: SparkSession, table: str) -> DataFrame:
    return current_hotel_dimension(read_merged(spark, table, merge_sightings))
