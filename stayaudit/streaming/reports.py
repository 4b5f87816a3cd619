"""Reports kept current while bookings and topic records stream in.

Each report is a join of two per-hotel summaries, and each summary is kept by
its own query.

- Country counts: valid bookings per hotel, and records per (hotel key, Country).
- Idle alerts: distinct (hotel, invalid gap) pairs and distinct attribute rows.

A booking can change the gap of one seen before, so a batch of bookings joins their
history and the summary of its hash buckets is worked out anew (``operators.buckets``).
Records only add to their summary, so a batch of them reads no earlier record
(``operators.merged``).

After every batch of either side the report is recomputed from the two
summary tables, which hold about one row per hotel (and attribute variant),
not one per booking or record, and written as a new version of a small
report table. Late bookings that move rows between the valid and invalid
sets, and late records that add joined pairs or attribute versions, are in
the report as soon as their batch commits.
"""

from __future__ import annotations

import time
from collections.abc import Callable
from threading import Lock

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..functions.hotel_records import decode_records
from ..operators.buckets import read_result, refresh_buckets
from ..operators.merged import add_batch, read_merged
from ..operators.versions import latest, write_version
from ..plans.bookings import booking_gaps, invalid_bookings, valid_bookings
from ..plans.reports import (
    add_record_counts,
    attribute_rows,
    bookings_per_hotel,
    idle_from_parts,
    invalid_gap_pairs,
    pairs_from_parts,
    records_per_hotel,
)


def _side(stream: DataFrame, checkpoint: str, add: Callable[[DataFrame, int], object], refresh, writing: Lock, trigger) -> StreamingQuery:
    def handle(batch: DataFrame, batch_id: int) -> None:
        with writing:  # the report reads both summaries, so neither may change meanwhile
            add(batch, batch_id)
            refresh()

    return (
        stream.writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(handle)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def _keep_report(spark: SparkSession, bookings: DataFrame, records: DataFrame, work: str,
                 booking_summary, record_summary, add_records, combine, trigger) -> tuple[StreamingQuery, StreamingQuery, str]:
    booking_table, record_table, report_table = f"{work}/booking_summary", f"{work}/record_summary", f"{work}/report"
    writing = Lock()

    def refresh() -> None:
        try:
            n, m = read_result(spark, booking_table), read_merged(spark, record_table, add_records)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return  # one side has not committed a batch yet
        write_version(combine(n, m), report_table, time.time_ns() // 1000)

    def add_record_batch(batch: DataFrame, batch_id: int) -> None:
        add_batch(record_summary(batch), batch_id, record_table, add_records)

    def add_booking_batch(batch: DataFrame, batch_id: int) -> None:
        refresh_buckets(batch, batch_id, F.col("hotel_id"), f"{work}/booking_history", booking_table,
                        lambda rows: booking_summary(booking_gaps(rows)))

    q_records = _side(decode_records(records, "value"), f"{work}/_ck_records", add_record_batch, refresh, writing, trigger)
    q_bookings = _side(bookings, f"{work}/_ck_bookings", add_booking_batch, refresh, writing, trigger)
    return q_records, q_bookings, report_table


def keep_country_counts(spark: SparkSession, bookings: DataFrame, records: DataFrame, work: str,
                        trigger: dict | None = None):
    """Start the two queries that keep per-country joined-pair counts; returns them and the report path."""
    return _keep_report(
        spark, bookings, records, work,
        booking_summary=lambda gaps: bookings_per_hotel(valid_bookings(gaps)),
        record_summary=lambda hotels: records_per_hotel(hotels, ["Country"]),
        add_records=add_record_counts,
        combine=lambda n, m: pairs_from_parts(n, m, ["Country"]),
        trigger=trigger,
    )


def keep_idle_alerts(spark: SparkSession, bookings: DataFrame, records: DataFrame, work: str,
                     trigger: dict | None = None):
    """Start the two queries that keep the idle-hotel alert table current."""
    return _keep_report(
        spark, bookings, records, work,
        booking_summary=lambda gaps: invalid_gap_pairs(invalid_bookings(gaps)),
        record_summary=attribute_rows,
        add_records=DataFrame.distinct,
        combine=idle_from_parts,
        trigger=trigger,
    )


def current_report(spark: SparkSession, report_table: str) -> DataFrame | None:
    return latest(spark, report_table)
