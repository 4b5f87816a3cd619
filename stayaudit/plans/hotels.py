"""Hotel-and-weather plans: decoding the topic and auditing its records.

Inputs are DataFrames in the Kafka connector's row shape (key, value, topic,
partition, offset, timestamp, timestampType), from a live topic or a table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.dates import strip_ws, utc_date, weather_date
from ..functions.geohash import geohash
from ..operators.spread import spread
from ..functions.hotel_records import (
    ATTRIBUTE_FIELDS,
    HOTEL_FIELDS,
    decode_failure,
    decode_records,
    line_text,
    value_text,
)

# Keys that order a hotel's records in arrival order.
ARRIVAL_ORDER = ["timestamp", "partition", "offset"]
# The same over several topics.
RECORD_ORDER = [*ARRIVAL_ORDER, "topic"]


def hotel_weather(records: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Decode every record's value into the fifteen-field hotel-and-weather table.

    One row per record, repeats included; an unreadable record is an all-null
    row. ``keep`` names connector columns to carry alongside the fields.
    """
    return decode_records(spread(records), "value", keep)


def message_quarantine(records: DataFrame) -> DataFrame:
    """Records whose value fails to decode, with the reason and the value as text."""
    return (
        spread(records).select(
            "topic", "partition", "offset", "timestamp",
            value_text("value").alias("value"),
            decode_failure("value").alias("reason"),
        )
        .where(F.col("reason").isNotNull())
    )


def repeated_messages(records: DataFrame) -> DataFrame:
    """Values delivered more than once, grouped by their exact bytes.

    Values are counted by their SHA-256 digest, so the shuffle carries 32
    bytes per record rather than the message; only the few repeated values
    are fetched back, by a join on the digest.
    """
    digest = F.sha2(F.col("value").cast("binary"), 256)
    with_digest = records.where(F.col("value").isNotNull()).select(
        digest.alias("_d"), F.col("value").cast("binary").alias("_v"), "timestamp")
    repeats = (
        with_digest.groupBy("_d")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.min("timestamp").alias("first_timestamp"),
            F.max("timestamp").alias("last_timestamp"),
        )
        .where(F.col("copies") >= 2)
    )
    values = with_digest.join(repeats.select("_d"), "_d", "left_semi").groupBy("_d").agg(F.first("_v").alias("_v"))
    return repeats.join(values, "_d").select(
        value_text("_v").alias("value"), "copies", "first_timestamp", "last_timestamp")


def topic_offset_summary(records: DataFrame) -> DataFrame:
    """Per topic partition: offset range, records, offset holes and null values.

    Distinct offsets come from a first aggregation on (topic, partition,
    offset), so no partition's offsets are ever gathered into one set.
    """
    per_offset = records.groupBy("topic", "partition", "offset").agg(
        F.count(F.lit(1)).alias("_n"),
        F.count_if(F.col("value").isNull()).alias("_nulls"),
        F.min("timestamp").alias("_tmin"),
        F.max("timestamp").alias("_tmax"),
    )
    return per_offset.groupBy("topic", "partition").agg(
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
        F.sum("_n").cast("long").alias("records"),
        (F.max("offset") - F.min("offset") + 1 - F.count(F.lit(1))).alias("missing_offsets"),
        F.sum("_nulls").cast("long").alias("null_values"),
        F.min("_tmin").alias("min_timestamp"),
        F.max("_tmax").alias("max_timestamp"),
    )


def late_weather_messages(records: DataFrame, max_days: int = 1) -> DataFrame:
    """Records that reached the topic more than ``max_days`` after the day they describe."""
    h = hotel_weather(records, keep=["topic", "partition", "offset", "timestamp"])
    wd = weather_date("year", "month", "day")
    arrival = utc_date("timestamp")
    out = h.select(
        "topic", "partition", "offset", "Id",
        wd.alias("weather_date"), arrival.alias("arrival_date"),
        F.datediff(arrival, wd).alias("days_late"),
    )
    return out.where(F.col("days_late") > max_days)


def hotel_attribute_variants(hotels: DataFrame) -> DataFrame:
    """Ids whose records disagree on name, place, address or coordinates.

    Distinct combinations are counted by grouping on (Id, attributes) first,
    which keeps nulls as values and avoids a per-Id distinct set.
    """
    per_combo = (
        hotels.where(F.col("Id").isNotNull())
        .groupBy("Id", *ATTRIBUTE_FIELDS)
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    return (
        per_combo.groupBy("Id")
        .agg(F.count(F.lit(1)).alias("variants"), F.sum("_n").cast("long").alias("records"))
        .where(F.col("variants") > 1)
    )


def _text_agrees(text_col: str, num_col: str):
    t = F.col(text_col)
    n = F.col(num_col)
    stripped = strip_ws(t)
    is_decimal = stripped.rlike(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$")
    as_num = F.when(is_decimal, stripped.try_cast("double"))
    return (t.isNull() & n.isNull()) | (as_num.isNotNull() & n.isNotNull() & (as_num == n))


def coordinate_mismatch(hotels: DataFrame) -> DataFrame:
    """Records whose text coordinates disagree with their numeric coordinates."""
    bad = ~_text_agrees("Latitude", "lat") | ~_text_agrees("Longitude", "lng")
    return hotels.where(bad).select("Id", "year", "month", "day", "Latitude", "Longitude", "lat", "lng")


def geohash_mismatch(hotels: DataFrame) -> DataFrame:
    """Records whose GeoHash is not the geohash of their coordinates at their precision."""
    rows = hotels.where(
        F.col("lat").isNotNull() & F.col("lng").isNotNull() & F.col("GeoHash").isNotNull()
        & F.col("Precision").between(1, 12)
    ).withColumn("expected_geohash", geohash("lat", "lng", "Precision"))
    return rows.where(F.col("GeoHash") != F.col("expected_geohash")).select(
        "Id", "year", "month", "day", "lat", "lng", "Precision", "GeoHash", "expected_geohash"
    )


def weather_field_null_profile(hotels: DataFrame) -> DataFrame:
    """Per declared field: total rows and rows holding null, in one pass."""
    counts = hotels.agg(
        F.count(F.lit(1)).alias("total_rows"),
        *[F.count_if(F.col(n).isNull()).alias(n) for n in HOTEL_FIELDS],
    )
    stack = ", ".join(f"'{n}', `{n}`" for n in HOTEL_FIELDS)
    return counts.selectExpr("total_rows", f"stack({len(HOTEL_FIELDS)}, {stack}) as (field, nulls)").select(
        "field", "total_rows", F.col("nulls").cast("long").alias("nulls")
    )


def daily_temperature_by_city(hotels: DataFrame) -> DataFrame:
    """Daily mean, minimum and maximum temperature per country and city, over distinct records."""
    distinct = hotels.where(F.col("avg_tmpr_c").isNotNull()).select(*HOTEL_FIELDS).distinct()
    dated = distinct.withColumn("weather_date", weather_date("year", "month", "day")).where(
        F.col("weather_date").isNotNull()
    )
    return dated.groupBy("Country", "City", "weather_date").agg(
        F.count_distinct("Id").alias("hotels"),
        F.avg("avg_tmpr_c").alias("mean_tmpr_c"),
        F.min("avg_tmpr_c").alias("min_tmpr_c"),
        F.max("avg_tmpr_c").alias("max_tmpr_c"),
    )


def _arrival_struct():
    return F.struct(*[F.col(c) for c in ARRIVAL_ORDER])


def hotel_sightings(decoded: DataFrame) -> DataFrame:
    """Each decoded record that names a hotel, as the dimension row of that record alone."""
    h = decoded.where(F.col("Id").isNotNull())
    return h.select("Id", *ATTRIBUTE_FIELDS, *ARRIVAL_ORDER, F.col("timestamp").alias("first_seen"), F.lit(1).cast("long").alias("records"))


def merge_sightings(rows: DataFrame) -> DataFrame:
    """One row per Id from several: the latest attributes, the first arrival and the number of records.

    ``max_by`` over the arrival order is a partial aggregation: each task
    keeps one candidate per Id, so a hotel with many records is never
    gathered in one place.
    """
    latest = F.max_by(F.struct(*ATTRIBUTE_FIELDS, *ARRIVAL_ORDER), _arrival_struct())
    merged = rows.groupBy("Id").agg(latest.alias("_a"), F.min("first_seen").alias("first_seen"), F.sum("records").alias("records"))
    return merged.select("Id", "_a.*", "first_seen", "records")


def current_hotel_dimension(merged: DataFrame) -> DataFrame:
    """The hotel dimension from merged sightings."""
    return merged.select("Id", *ATTRIBUTE_FIELDS, "first_seen", F.col("timestamp").alias("last_seen"), "records")


def hotel_dimension_history(records: DataFrame) -> DataFrame:
    """Version history of each hotel's attributes: one row per unchanged stretch.

    A version starts at an Id's first record and wherever the attributes
    differ from the previous record's. Records are windowed per (Id, UTC day)
    rather than per Id, so a hotel with a very long feed is spread over its
    days: each day block finds its changes locally, and a small window over
    the day blocks of an Id supplies the record before each block and the
    number of versions begun before it.
    """
    h = hotel_weather(records, keep=ARRIVAL_ORDER).where(F.col("Id").isNotNull())
    attrs = F.struct(*ATTRIBUTE_FIELDS)
    rows = h.withColumn("_attrs", attrs).withColumn("_day", utc_date("timestamp"))
    in_day = Window.partitionBy("Id", "_day").orderBy(*ARRIVAL_ORDER)
    prev_in_day = F.lag("_attrs").over(in_day)
    rows = rows.withColumn("_rank", F.row_number().over(in_day)).withColumn(
        "_inner_change", (prev_in_day.isNotNull() & ~prev_in_day.eqNullSafe(F.col("_attrs"))).cast("int"))

    days = rows.groupBy("Id", "_day").agg(
        F.min_by("_attrs", _arrival_struct()).alias("_first"),
        F.max_by("_attrs", _arrival_struct()).alias("_last"),
        F.sum("_inner_change").alias("_inner"),
    )
    by_day = Window.partitionBy("Id").orderBy("_day")
    prev_last = F.lag("_last").over(by_day)
    days = days.withColumn(
        "_opens", (prev_last.isNull() | ~prev_last.eqNullSafe(F.col("_first"))).cast("int")
    ).withColumn("_before", F.coalesce(
        F.sum(F.col("_opens") + F.col("_inner")).over(by_day.rowsBetween(Window.unboundedPreceding, -1)),
        F.lit(0)))

    rows = rows.join(days.select("Id", "_day", "_opens", "_before"), ["Id", "_day"])
    change = F.when(F.col("_rank") == 1, F.col("_opens")).otherwise(F.col("_inner_change"))
    versioned = rows.withColumn("_change", change).withColumn(
        "version",
        (F.col("_before") + F.sum("_change").over(in_day.rowsBetween(Window.unboundedPreceding, 0))).cast("int"),
    )
    per_version = versioned.groupBy("Id", "version").agg(
        F.min_by("_attrs", _arrival_struct()).alias("_a"),
        F.min("timestamp").alias("valid_from"),
        F.count(F.lit(1)).alias("records"),
    )
    # Each version ends where the next one starts: a join on (Id, version),
    # which spreads a hotel with many versions instead of windowing them.
    following = per_version.select(
        "Id", (F.col("version") - 1).alias("version"), F.col("valid_from").alias("valid_to"))
    return per_version.join(following, ["Id", "version"], "left").select(
        "Id", "version", *[F.col("_a")[n].alias(n) for n in ATTRIBUTE_FIELDS],
        "valid_from", "valid_to", "records",
    )


def latest_weather_per_day(decoded: DataFrame) -> DataFrame:
    """The latest decoded record per hotel and day, by timestamp, partition, offset."""
    h = decoded.where(
        F.col("Id").isNotNull() & F.col("year").isNotNull() & F.col("month").isNotNull() & F.col("day").isNotNull()
    )
    row = F.struct(*HOTEL_FIELDS, *ARRIVAL_ORDER)
    best = h.groupBy("Id", "year", "month", "day").agg(F.max_by(row, _arrival_struct()).alias("_r"))
    return best.select(*[F.col("_r")[n].alias(n) for n in HOTEL_FIELDS], "_r.partition", "_r.offset", "_r.timestamp")


def line_quality_summary(lines: DataFrame) -> DataFrame:
    """Classify loader lines as blank, decodable record or invalid, with counts.

    A line is a record when, after one leading byte-order mark and
    surrounding white space are removed, it decodes as a topic value would.
    Lines are grouped by their text first, so each distinct line is
    classified once.
    """
    v = F.col("value")
    cls = (
        F.when(v.rlike(r"^\s*$"), F.lit("blank"))
        .when(decode_failure(line_text(v)).isNull(), F.lit("record"))
        .otherwise(F.lit("invalid"))
    )
    per_value = lines.groupBy("value").agg(F.count(F.lit(1)).alias("_n")).withColumn("line_class", cls)
    return per_value.groupBy("line_class").agg(
        F.sum("_n").cast("long").alias("lines"), F.count(F.lit(1)).alias("distinct_lines")
    )


def hotel_record_components(hotels: DataFrame) -> DataFrame:
    """Group hotel Ids that look like one property: same GeoHash and normalized Name, transitively.

    Names are compared with surrounding white space removed and lower-cased.
    """
    from ..operators.components import connected_components

    rows = hotels.where(F.col("Id").isNotNull() & F.col("Name").isNotNull() & F.col("GeoHash").isNotNull())
    link = F.struct(F.col("GeoHash"), F.lower(strip_ws(F.col("Name"))))
    return connected_components(rows.select("Id", link.alias("_link")), "Id", "_link")
