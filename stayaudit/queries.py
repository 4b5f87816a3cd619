"""Batch entry points: each takes ``(spark, inputs_dir)`` and returns a DataFrame.

``inputs_dir`` is a folder laid out as ``stayaudit.sources.inputs`` describes.
Queries that write tables write them under a fresh folder of the session's
checkpoint folder (``stayaudit.workspace``) and return what they read back.
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession

from .plans import areas as A
from .plans import bookings as B
from .plans import hotels as H
from .plans import occupancy as O
from .plans import properties as P
from .plans import reports as R
from .plans import sketches as K
from .plans.audit import result_row_counts as _result_row_counts
from .plans.audit import publish_and_audit, run_audit
from .plans.export import changes_of_file, export_valid
from .plans.publish import new_records, publish, topic_records
from .sources.avro import avro_rows, is_avro_file
from .sources.inputs import BOOKINGS, LINES, TOPIC, booking_table, line_table, table_stream, topic_table
from .sources.kafka import offset_slice
from .operators.versions import latest as latest_version
from .streaming import bookings as SB
from .streaming import hotels as SH
from .streaming import reports as SR
from .streaming import topic as ST
from .workspace import new_run_dir, written


# Inputs -------------------------------------------------------------------

def avro_booking_scan(spark: SparkSession, inputs_dir: str) -> DataFrame:
    """Booking rows of the files whose names end in .avro, unchanged."""
    return avro_rows(booking_table(spark, inputs_dir))


def hotel_weather_load(spark: SparkSession, inputs_dir: str) -> DataFrame:
    """The topic from its earliest offset, decoded into the fifteen-field table."""
    return H.hotel_weather(offset_slice(topic_table(spark, inputs_dir), "earliest", "latest"))


def topic_offset_read(spark: SparkSession, inputs_dir: str, starting="earliest", ending="latest") -> DataFrame:
    """A bounded slice of the topic between starting and (exclusive) ending offsets."""
    return offset_slice(topic_table(spark, inputs_dir), starting, ending)


def _gaps(spark, inputs_dir):
    return B.booking_gaps(avro_booking_scan(spark, inputs_dir))


def _hotels(spark, inputs_dir):
    return hotel_weather_load(spark, inputs_dir)


def _arrived_hotels(spark, inputs_dir):
    """Decoded topic records with the columns that tell when they arrived."""
    return H.hotel_weather(topic_table(spark, inputs_dir), keep=H.RECORD_ORDER)


# Gaps and the split -------------------------------------------------------

def booking_gaps(spark: SparkSession, inputs_dir: str) -> DataFrame:
    return _gaps(spark, inputs_dir)


def booking_split(spark: SparkSession, inputs_dir: str) -> DataFrame:
    return B.booking_split(_gaps(spark, inputs_dir))


def ungapped_bookings(spark: SparkSession, inputs_dir: str) -> DataFrame:
    return B.ungapped_bookings(avro_booking_scan(spark, inputs_dir))


def gap_histogram(spark: SparkSession, inputs_dir: str) -> DataFrame:
    return B.gap_histogram(_gaps(spark, inputs_dir))


def hotel_gap_summary(spark: SparkSession, inputs_dir: str) -> DataFrame:
    return B.hotel_gap_summary(_gaps(spark, inputs_dir))


def top_idle_hotels(spark: SparkSession, inputs_dir: str, k: int = 10) -> DataFrame:
    return B.top_idle_hotels(_gaps(spark, inputs_dir), k)


def longest_idle_run(spark: SparkSession, inputs_dir: str) -> DataFrame:
    return B.longest_idle_run(avro_booking_scan(spark, inputs_dir))


# Booking audits -----------------------------------------------------------

def booking_quarantine(spark: SparkSession, inputs_dir: str) -> DataFrame:
    """Quarantined rows, written to their own table and read back."""
    path = new_run_dir(spark, "booking-quarantine")
    B.booking_quarantine(avro_booking_scan(spark, inputs_dir)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def booking_dedup(spark: SparkSession, inputs_dir: str) -> DataFrame:
    return B.booking_dedup(avro_booking_scan(spark, inputs_dir))


def stay_length_stats(spark: SparkSession, inputs_dir: str) -> DataFrame:
    return B.stay_length_stats(avro_booking_scan(spark, inputs_dir))


def booking_lead_time_by_channel(spark: SparkSession, inputs_dir: str) -> DataFrame:
    return B.booking_lead_time_by_channel(avro_booking_scan(spark, inputs_dir))


def input_file_audit(spark: SparkSession, inputs_dir: str) -> DataFrame:
    return B.input_file_audit(booking_table(spark, inputs_dir))


# Topic audits ---------------------------------------------------------------

def message_quarantine(spark: SparkSession, inputs_dir: str) -> DataFrame:
    """Undecodable records, written to a quarantine table and read back."""
    path = new_run_dir(spark, "message-quarantine")
    H.message_quarantine(topic_table(spark, inputs_dir)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def repeated_messages(spark: SparkSession, inputs_dir: str) -> DataFrame:
    return H.repeated_messages(topic_table(spark, inputs_dir))


def topic_offset_summary(spark: SparkSession, inputs_dir: str) -> DataFrame:
    return H.topic_offset_summary(topic_table(spark, inputs_dir))


def late_weather_messages(spark: SparkSession, inputs_dir: str) -> DataFrame:
    return H.late_weather_messages(topic_table(spark, inputs_dir))


def hotel_attribute_variants(spark: SparkSession, inputs_dir: str) -> DataFrame:
    return H.hotel_attribute_variants(_hotels(spark, inputs_dir))


def coordinate_mismatch(spark: SparkSession, inputs_dir: str) -> DataFrame:
    return H.coordinate_mismatch(_hotels(spark, inputs_dir))


def geohash_mismatch(spark: SparkSession, inputs_dir: str) -> DataFrame:
    return H.geohash_mismatch(_hotels(spark, inputs_dir))


def weather_field_null_profile(spark: SparkSession, inputs_dir: str) -> DataFrame:
    return H.weather_field_null_profile(_hotels(spark, inputs_dir))


def daily_temperature_by_city(spark: SparkSession, inputs_dir: str) -> DataFrame:
    return H.daily_temperature_by_city(_hotels(spark, inputs_dir))


def hotel_dimension_history(spark: SparkSession, inputs_dir: str) -> DataFrame:
    return H.hotel_dimension_history(topic_table(spark, inputs_dir))


def line_quality_summary(spark: SparkSession, inputs_dir: str) -> DataFrame:
    return H.line_quality_summary(line_table(spark, inputs_dir))


# Joined reports -------------------------------------------------------------

def idle_hotel_report(spark: SparkSession, inputs_dir: str) -> DataFrame:
    return R.idle_hotel_report(B.invalid_bookings(_gaps(spark, inputs_dir)), _hotels(spark, inputs_dir))


def idle_report_for_period(spark: SparkSession, inputs_dir: str, start: str = "2016-01-01",
                           end: str = "2016-12-31") -> DataFrame:
    return R.idle_report_for_period(_gaps(spark, inputs_dir), _hotels(spark, inputs_dir), start, end)


def count_by_country(spark: SparkSession, inputs_dir: str) -> DataFrame:
    return R.count_by_country(B.valid_bookings(_gaps(spark, inputs_dir)), _hotels(spark, inputs_dir))


def count_by_city(spark: SparkSession, inputs_dir: str) -> DataFrame:
    return R.count_by_city(B.valid_bookings(_gaps(spark, inputs_dir)), _hotels(spark, inputs_dir))


def count_by_country_and_city(spark: SparkSession, inputs_dir: str) -> DataFrame:
    return R.count_by_country_and_city(B.valid_bookings(_gaps(spark, inputs_dir)), _hotels(spark, inputs_dir))


def valid_row_rollup(spark: SparkSession, inputs_dir: str) -> DataFrame:
    return R.valid_row_rollup(B.valid_bookings(_gaps(spark, inputs_dir)), _hotels(spark, inputs_dir))


def valid_booking_count_by_country(spark: SparkSession, inputs_dir: str) -> DataFrame:
    return R.valid_booking_count_by_country(B.valid_bookings(_gaps(spark, inputs_dir)), _hotels(spark, inputs_dir))


def monthly_invalid_share_by_country(spark: SparkSession, inputs_dir: str) -> DataFrame:
    return R.monthly_invalid_share_by_country(B.booking_split(_gaps(spark, inputs_dir)), _hotels(spark, inputs_dir))


def unknown_hotel_bookings(spark: SparkSession, inputs_dir: str) -> DataFrame:
    return R.unknown_hotel_bookings(B.valid_bookings(_gaps(spark, inputs_dir)), _hotels(spark, inputs_dir))


def valid_bookings_with_hotel(spark: SparkSession, inputs_dir: str) -> DataFrame:
    """Each valid booking with its hotel's attributes as known at check-in."""
    return R.valid_bookings_with_hotel(B.valid_bookings(_gaps(spark, inputs_dir)), _arrived_hotels(spark, inputs_dir))


def invalid_gap_runs_by_country(spark: SparkSession, inputs_dir: str) -> DataFrame:
    return R.invalid_gap_runs_by_country(B.idle_runs(avro_booking_scan(spark, inputs_dir)), _hotels(spark, inputs_dir))


def hotels_without_bookings(spark: SparkSession, inputs_dir: str) -> DataFrame:
    return R.hotels_without_bookings(avro_booking_scan(spark, inputs_dir), _hotels(spark, inputs_dir))


def weather_at_checkin(spark: SparkSession, inputs_dir: str) -> DataFrame:
    return R.weather_at_checkin(avro_booking_scan(spark, inputs_dir), _hotels(spark, inputs_dir))


def invalid_share_by_checkin_temperature(spark: SparkSession, inputs_dir: str) -> DataFrame:
    return R.invalid_share_by_checkin_temperature(B.booking_split(_gaps(spark, inputs_dir)), _hotels(spark, inputs_dir))


def checkin_weather_by_area(spark: SparkSession, inputs_dir: str) -> DataFrame:
    """The temperature at or near each booked hotel on each of its check-in days."""
    return A.checkin_weather_by_area(avro_booking_scan(spark, inputs_dir), _arrived_hotels(spark, inputs_dir))


def idle_gap_evidence(spark: SparkSession, inputs_dir: str) -> DataFrame:
    """What happened at and around each hotel during its invalid gaps."""
    table = booking_table(spark, inputs_dir)
    scan = avro_rows(table)
    return A.idle_gap_evidence(B.booking_gaps(scan), scan, table.where(~is_avro_file("source_file")), _arrived_hotels(spark, inputs_dir))


def result_row_counts(spark: SparkSession, inputs_dir: str) -> DataFrame:
    return _result_row_counts(_gaps(spark, inputs_dir), _hotels(spark, inputs_dir))


# Jobs -----------------------------------------------------------------------

def partitioned_export(spark: SparkSession, inputs_dir: str) -> DataFrame:
    """Write the valid bookings as yearly Avro folders and return them as read back."""
    return export_valid(spark, B.valid_bookings(_gaps(spark, inputs_dir)), new_run_dir(spark, "valid-export"))


def audit_job(spark: SparkSession, inputs_dir: str) -> DataFrame:
    """The whole audit over one snapshot of each input; reports are printed to stderr."""
    run = new_run_dir(spark, "audit")
    return run_audit(
        spark,
        avro_booking_scan(spark, inputs_dir),
        topic_table(spark, inputs_dir),
        export_path=f"{run}/valid",
        reports_path=f"{run}/reports",
        out=sys.stderr,
    )


def export_changes(spark: SparkSession, inputs_dir: str, newest: str | None = None) -> DataFrame:
    """What the newest booking file withdraws from the yearly export and adds to it."""
    return changes_of_file(avro_booking_scan(spark, inputs_dir), newest)


def load_and_audit(spark: SparkSession, inputs_dir: str) -> DataFrame:
    """Publish the loader's lines and audit the bookings against the topic as it is then.

    With no broker at hand, the topic is the table of its records and a folder that
    new ones are sent to; ``jobs.load_and_audit`` does the same with Kafka.
    """
    run = new_run_dir(spark, "load")
    return publish_and_audit(
        spark,
        line_table(spark, inputs_dir),
        avro_booking_scan(spark, inputs_dir),
        send=lambda records: publish(records, folder=f"{run}/sent"),
        read=lambda: topic_table(spark, inputs_dir).select("value").unionByName(spark.read.parquet(f"{run}/sent").select("value")),
        export_path=f"{run}/valid",
        reports_path=f"{run}/reports",
        out=sys.stderr,
    )


def publish_new_records(spark: SparkSession, inputs_dir: str) -> DataFrame:
    """Send only the loader's records that the topic lacks; the records sent are returned."""
    folder = new_run_dir(spark, "published-new")
    publish(new_records(line_table(spark, inputs_dir), topic_table(spark, inputs_dir)), folder=folder)
    return spark.read.parquet(folder).select("topic", "key", "value")


def file_to_topic(spark: SparkSession, inputs_dir: str) -> DataFrame:
    """Publish every loader line as a topic record; the records sent are returned.

    With no broker at hand the records go to a folder in the connector's write
    shape; ``stayaudit.plans.publish.publish`` sends to Kafka given servers.
    """
    folder = new_run_dir(spark, "published")
    publish(topic_records(line_table(spark, inputs_dir)), folder=folder)
    return spark.read.parquet(folder).select("topic", "key", "value")




# Approximate aggregates -----------------------------------------------------

def approx_distinct_hotels_by_city(spark: SparkSession, inputs_dir: str) -> DataFrame:
    return K.approx_distinct_hotels_by_city(_hotels(spark, inputs_dir))


def approx_distinct_users_by_hotel(spark: SparkSession, inputs_dir: str) -> DataFrame:
    return K.approx_distinct_users_by_hotel(avro_booking_scan(spark, inputs_dir))


def approx_gap_quantiles_by_hotel(spark: SparkSession, inputs_dir: str) -> DataFrame:
    return K.approx_gap_quantiles_by_hotel(_gaps(spark, inputs_dir))


def approx_lead_time_quantiles(spark: SparkSession, inputs_dir: str) -> DataFrame:
    return K.approx_lead_time_quantiles(B.lead_days(avro_booking_scan(spark, inputs_dir)))


def approx_heavy_hitter_hotels(spark: SparkSession, inputs_dir: str) -> DataFrame:
    return K.heavy_hitter_hotels(avro_booking_scan(spark, inputs_dir))


# Occupancy and property matching -------------------------------------------

def daily_occupancy(spark: SparkSession, inputs_dir: str) -> DataFrame:
    return O.daily_occupancy(avro_booking_scan(spark, inputs_dir))


def vacant_periods(spark: SparkSession, inputs_dir: str) -> DataFrame:
    return O.vacant_periods(O.daily_occupancy(avro_booking_scan(spark, inputs_dir)))


def hotel_record_components(spark: SparkSession, inputs_dir: str) -> DataFrame:
    return H.hotel_record_components(_hotels(spark, inputs_dir))


def property_gap_corrections(spark: SparkSession, inputs_dir: str) -> DataFrame:
    """Bookings whose verdict changes when a property listed under several Ids is audited as one hotel."""
    return P.property_gap_corrections(avro_booking_scan(spark, inputs_dir), _hotels(spark, inputs_dir))


def property_master(spark: SparkSession, inputs_dir: str) -> DataFrame:
    """One clean record per property, whatever its Ids and spellings."""
    return P.property_master(_hotels(spark, inputs_dir))


# Streams and merges -----------------------------------------------------------
#
# Each of these streams the input tables through a query with its own
# checkpoint until everything available is processed, then returns the table
# the query keeps. Deployments start the same jobs on the live sources
# (``sources.kafka.read_topic_stream``, an Avro booking folder) with a
# processing-time trigger.

def _booking_stream(spark, inputs_dir):
    return avro_rows(table_stream(spark, inputs_dir, BOOKINGS))


def _topic_stream(spark, inputs_dir):
    return table_stream(spark, inputs_dir, TOPIC)


def _buckets(spark) -> int:
    """Buckets of a table that starts in this session: one for each shuffle partition."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def _await(*queries_) -> None:
    for q in queries_:
        q.awaitTermination()


def hotel_weather_stream_ingest(spark: SparkSession, inputs_dir: str) -> DataFrame:
    """Decode the topic as a stream into an appended table, resuming from its checkpoint."""
    run = new_run_dir(spark, "weather-ingest")
    _await(ST.ingest_hotel_weather(_topic_stream(spark, inputs_dir), f"{run}/table", f"{run}/_checkpoint"))
    return spark.read.parquet(f"{run}/table")


def streaming_message_quarantine(spark: SparkSession, inputs_dir: str) -> DataFrame:
    run = new_run_dir(spark, "quarantine-stream")
    _await(ST.quarantine_messages(_topic_stream(spark, inputs_dir), f"{run}/table", f"{run}/_checkpoint"))
    return spark.read.parquet(f"{run}/table")


def streaming_message_dedup(spark: SparkSession, inputs_dir: str) -> DataFrame:
    run = new_run_dir(spark, "dedup-stream")
    _await(ST.dedup_messages_to(_topic_stream(spark, inputs_dir), f"{run}/table", f"{run}/_checkpoint"))
    ST.finish_dedup(spark, f"{run}/table")
    return ST.kept_messages(spark, f"{run}/table")


def streaming_daily_temperature(spark: SparkSession, inputs_dir: str) -> DataFrame:
    run = new_run_dir(spark, "daily-temperature")
    _await(ST.daily_temperature_to(_topic_stream(spark, inputs_dir), f"{run}/table", f"{run}/_checkpoint"))
    ST.finish_days(spark, f"{run}/table")
    return ST.daily_temperature_result(latest_version(spark, f"{run}/table"))


def text_stream_publish(spark: SparkSession, inputs_dir: str) -> DataFrame:
    """Publish each line of arriving text files; with no broker, to a folder of records."""
    run = new_run_dir(spark, "publish-stream")
    lines = table_stream(spark, inputs_dir, LINES)
    _await(ST.publish_lines(lines, f"{run}/_checkpoint", folder=f"{run}/records"))
    return spark.read.parquet(f"{run}/records").select("topic", "key", "value")


def streaming_booking_gaps(spark: SparkSession, inputs_dir: str) -> DataFrame:
    run = new_run_dir(spark, "gaps-stream")
    _await(SB.keep_gaps_current(_booking_stream(spark, inputs_dir), f"{run}/history", f"{run}/gaps",
                                f"{run}/_checkpoint"))
    return SB.current_gaps(spark, f"{run}/gaps")


def booking_merge_upsert(spark: SparkSession, inputs_dir: str) -> DataFrame:
    """Merge the booking files batch by batch into a current-bookings table keyed by id."""
    run = new_run_dir(spark, "booking-merge")
    scan = _booking_stream(spark, inputs_dir)
    _await(SB.keep_current_bookings(scan, f"{run}/current", f"{run}/_checkpoint"))
    return SB.current_bookings(spark, f"{run}/current").select(*booking_table(spark, inputs_dir).columns)


def hotel_weather_upsert(spark: SparkSession, inputs_dir: str) -> DataFrame:
    """Merge topic records into one current weather record per hotel and day."""
    run = new_run_dir(spark, "weather-upsert")
    _await(SH.keep_weather_current(_topic_stream(spark, inputs_dir), f"{run}/current", f"{run}/_checkpoint"))
    return SH.current_weather(spark, f"{run}/current")


def hotel_dimension_current(spark: SparkSession, inputs_dir: str) -> DataFrame:
    """Upsert each hotel's latest attributes into a table keyed by Id."""
    run = new_run_dir(spark, "hotel-dimension")
    _await(SH.keep_hotel_dimension_current(_topic_stream(spark, inputs_dir), f"{run}/current", f"{run}/_checkpoint"))
    return SH.current_dimension(spark, f"{run}/current")


def streaming_country_counts(spark: SparkSession, inputs_dir: str) -> DataFrame:
    run = new_run_dir(spark, "country-counts")
    q1, q2, report = SR.keep_country_counts(spark, _booking_stream(spark, inputs_dir),
                                            _topic_stream(spark, inputs_dir), run)
    _await(q1, q2)
    return latest_version(spark, report)


def streaming_idle_alerts(spark: SparkSession, inputs_dir: str) -> DataFrame:
    run = new_run_dir(spark, "idle-alerts")
    q1, q2, report = SR.keep_idle_alerts(spark, _booking_stream(spark, inputs_dir),
                                         _topic_stream(spark, inputs_dir), run)
    _await(q1, q2)
    return latest_version(spark, report)


# Models -------------------------------------------------------------------------


def streaming_valid_export(spark: SparkSession, inputs_dir: str) -> DataFrame:
    """Append what arriving booking files change in the yearly export; return the export they add up to."""
    run = new_run_dir(spark, "valid-export-stream")
    _await(SB.export_valid_stream(_booking_stream(spark, inputs_dir), f"{run}/history", f"{run}/export", f"{run}/_checkpoint", _buckets(spark)))
    return SB.current_export(spark, f"{run}/export")
