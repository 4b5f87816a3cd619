"""Reports that join bookings to hotel-and-weather records.

A booking at hotel ``h`` matches every record whose Id names ``h``
(``functions.hotel_records.hotel_key``). The counts measure joined pairs: a
hotel with ``n`` valid bookings and ``m`` matching records adds ``n * m``.

Neither side is joined row by row. Bookings are first counted per hotel (or
per hotel and gap, or per hotel and day) and records per hotel and attribute,
so the join sees at most one row per hotel and key on each side, whatever the
skew of the bookings, and the ``n * m`` product is summed rather than built.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.dates import read_date, utc_date, weather_date
from ..functions.hotel_records import ATTRIBUTE_FIELDS, hotel_key
from ..workspace import written
from .bookings import GAP_COLUMNS, is_invalid_gap
from .hotels import RECORD_ORDER

IDLE_COLUMNS = ["Id", "Name", "Country", "City", "Address", "Longitude", "Latitude", "GeoHash", "date_diff_col"]
_K = "_hotel_key"


def keyed_hotels(hotels: DataFrame) -> DataFrame:
    """Decoded records whose Id names a hotel, with that hotel's key."""
    return hotels.withColumn(_K, hotel_key("Id")).where(F.col(_K).isNotNull())


def invalid_gap_pairs(invalid: DataFrame) -> DataFrame:
    """Distinct (hotel_id, date_diff_col) pairs of the invalid rows."""
    return invalid.where(F.col("hotel_id").isNotNull()).select("hotel_id", "date_diff_col").distinct()


def attribute_rows(hotels: DataFrame) -> DataFrame:
    """Distinct report attributes of the records that name a hotel, with the hotel key."""
    return keyed_hotels(hotels).select(_K, *IDLE_COLUMNS[:-1]).distinct()


def idle_from_parts(gap_pairs: DataFrame, attrs: DataFrame) -> DataFrame:
    """The idle report from its two deduplicated sides.

    An Id text names exactly one hotel key, so the joined rows are already
    distinct in the nine report columns.
    """
    joined = gap_pairs.join(attrs, gap_pairs["hotel_id"] == attrs[_K], "inner")
    return joined.select(*IDLE_COLUMNS).distinct()


def idle_hotel_report(invalid: DataFrame, hotels: DataFrame) -> DataFrame:
    """Distinct hotel attributes with each distinct invalid gap length.

    Both sides are deduplicated before the join: distinct (hotel, gap) pairs
    and distinct attribute rows.
    """
    gaps = invalid_gap_pairs(invalid)
    attrs = attribute_rows(hotels)
    joined = gaps.join(attrs, gaps["hotel_id"] == attrs[_K], "inner")
    return joined.select(*IDLE_COLUMNS)


def idle_report_for_period(gaps: DataFrame, hotels: DataFrame, start: str, end: str,
                           lo: int = 2, hi: int = 30) -> DataFrame:
    """The idle report over invalid rows whose check-in lies in [start, end].

    Gaps come from the full history, so a gap may reach back before ``start``.
    """
    ci = read_date("srch_ci")
    invalid = gaps.where(
        is_invalid_gap(F.col("date_diff_col"), lo, hi)
        & ci.between(F.lit(start).cast("date"), F.lit(end).cast("date"))
    )
    return idle_hotel_report(invalid, hotels)


def bookings_per_hotel(valid: DataFrame) -> DataFrame:
    """Valid rows per non-null hotel: (hotel_id, _n)."""
    return valid.where(F.col("hotel_id").isNotNull()).groupBy("hotel_id").agg(F.count(F.lit(1)).alias("_n"))


def records_per_hotel(hotels: DataFrame, dims: list[str]) -> DataFrame:
    """Records per hotel key and attributes ``dims``: (_hotel_key, *dims, _m)."""
    return keyed_hotels(hotels).groupBy(_K, *dims).agg(F.count(F.lit(1)).alias("_m"))


def add_record_counts(counts: DataFrame) -> DataFrame:
    """One row per hotel key and attributes from the counts of several sets of records."""
    return counts.groupBy(*[c for c in counts.columns if c != "_m"]).agg(F.sum("_m").alias("_m"))


def pairs_from_parts(n: DataFrame, m: DataFrame, dims: list[str]) -> DataFrame:
    """Joined pairs per ``dims`` from per-hotel booking counts and per-key record counts.

    Record counts may come in several rows per key and value of ``dims``
    (they add up), so this also combines partial summaries.
    """
    joined = n.join(m, n["hotel_id"] == m[_K], "inner")
    return joined.groupBy(*dims).agg(F.sum(F.col("_n") * F.col("_m")).cast("long").alias("row_count"))


def weighted_pairs(valid: DataFrame, hotels: DataFrame, dims: list[str]) -> DataFrame:
    """Per hotel and record attributes ``dims``: the number of joined pairs, ``_pairs``."""
    n = bookings_per_hotel(valid)
    m = records_per_hotel(hotels, dims)
    joined = n.join(m, n["hotel_id"] == m[_K], "inner")
    return joined.select(*dims, (F.col("_n") * F.col("_m")).alias("_pairs"))


def joined_pair_counts(valid: DataFrame, hotels: DataFrame, dims: list[str]) -> DataFrame:
    """Joined valid-booking and record pairs per distinct value of ``dims``."""
    return weighted_pairs(valid, hotels, dims).groupBy(*dims).agg(
        F.sum("_pairs").cast("long").alias("row_count")
    )


def count_by_country(valid: DataFrame, hotels: DataFrame) -> DataFrame:
    return joined_pair_counts(valid, hotels, ["Country"])


def count_by_city(valid: DataFrame, hotels: DataFrame) -> DataFrame:
    return joined_pair_counts(valid, hotels, ["City"])


def count_by_country_and_city(valid: DataFrame, hotels: DataFrame) -> DataFrame:
    return joined_pair_counts(valid, hotels, ["Country", "City"])


def valid_row_rollup(valid: DataFrame, hotels: DataFrame) -> DataFrame:
    """Joined pair counts by (country, city), by country and in total, labelled by level."""
    pairs = weighted_pairs(valid, hotels, ["Country", "City"])
    rolled = pairs.rollup("Country", "City").agg(
        F.sum("_pairs").cast("long").alias("row_count"), F.grouping_id().alias("_gid")
    )
    level = F.when(F.col("_gid") == 0, "city").when(F.col("_gid") == 1, "country").otherwise("total")
    return rolled.select(level.alias("rollup_level"), "Country", "City", "row_count")


def valid_booking_count_by_country(valid: DataFrame, hotels: DataFrame) -> DataFrame:
    """Valid bookings per hotel country, each booking once per country it belongs to."""
    n = bookings_per_hotel(valid)
    countries = keyed_hotels(hotels).select(_K, "Country").distinct()
    joined = n.join(countries, n["hotel_id"] == countries[_K], "inner")
    return joined.groupBy("Country").agg(
        F.sum("_n").cast("long").alias("bookings"), F.count(F.lit(1)).alias("hotels")
    )


def monthly_invalid_share_by_country(split: DataFrame, hotels: DataFrame, lo: int = 2, hi: int = 30) -> DataFrame:
    """Per country and check-in month, the share of gapped bookings that are invalid."""
    month = F.trunc(read_date("srch_ci"), "month")
    per_hotel = (
        split.where(F.col("hotel_id").isNotNull())
        .groupBy("hotel_id", month.alias("month"))
        .agg(
            F.count(F.lit(1)).alias("_g"),
            F.count_if(is_invalid_gap(F.col("date_diff_col"), lo, hi)).alias("_i"),
        )
    )
    countries = keyed_hotels(hotels).select(_K, "Country").distinct()
    joined = per_hotel.join(countries, per_hotel["hotel_id"] == countries[_K], "inner")
    out = joined.groupBy("Country", "month").agg(
        F.sum("_g").cast("long").alias("gapped"), F.sum("_i").cast("long").alias("invalid")
    )
    return out.withColumn("invalid_share", F.col("invalid") / F.col("gapped"))


def unknown_hotel_bookings(valid: DataFrame, hotels: DataFrame) -> DataFrame:
    """Valid rows whose hotel is null or named by no record."""
    known = keyed_hotels(hotels).select(F.col(_K).alias("hotel_id")).distinct()
    return valid.join(known, "hotel_id", "left_anti").select(*GAP_COLUMNS)


def valid_bookings_with_hotel(valid: DataFrame, decoded: DataFrame) -> DataFrame:
    """Each valid row once, with its hotel's attributes as they were known at check-in.

    That is the hotel's last record before the check-in day ends, or else its
    first record, with ``known_at_checkin`` false. ``decoded`` holds topic records
    with their arrival columns. Rows whose hotel has no record are left out
    (``unknown_hotel_bookings`` has these).

    A record counts for a check-in by its day alone, so the last record of each
    hotel and day is picked first, by partial aggregation. Bookings then meet only
    the days on which their hotel has records, and the one record that they need.
    """
    record, order = F.struct(*ATTRIBUTE_FIELDS), F.struct(*RECORD_ORDER)
    named = keyed_hotels(decoded).select(F.col(_K).alias("hotel_id"), utc_date("timestamp").alias("_known"), record.alias("_record"), order.alias("_order"))
    daily = written(named.groupBy("hotel_id", "_known").agg(
        F.max_by("_record", "_order").alias("_last"), F.min_by("_record", "_order").alias("_first"), F.min("_order").alias("_began")), "daily-records")
    # The first record of all stands under no day.
    first = daily.groupBy("hotel_id").agg(F.min_by("_first", "_began").alias("_record")).withColumn("_known", F.lit(None).cast("date"))
    records = daily.where(F.col("_known").isNotNull()).select("hotel_id", "_known", F.col("_last").alias("_record")).unionByName(first)
    records = records.select(F.col("hotel_id").alias("_hotel"), F.col("_known").alias("_day"), "_record")

    days = daily.groupBy("hotel_id").agg(F.collect_list("_known").alias("_days"))
    rows = valid.withColumn("_checkin", read_date("srch_ci")).join(days, "hotel_id").select(
        *GAP_COLUMNS, F.array_max(F.filter("_days", lambda day: day <= F.col("_checkin"))).alias("_known"))
    same = (F.col("hotel_id") == F.col("_hotel")) & F.col("_known").eqNullSafe(F.col("_day"))
    return rows.join(records, same).select(*GAP_COLUMNS, "_record.*", F.col("_known").isNotNull().alias("known_at_checkin"))


def invalid_gap_runs_by_country(runs: DataFrame, hotels: DataFrame) -> DataFrame:
    """Countries ranked by the days that their hotels spent in runs of invalid gaps.

    A hotel whose records name several countries counts in each. Runs are summed up
    by hotel before they meet countries, and the ranking sees one row a country.
    """
    per_hotel = runs.groupBy("hotel_id").agg(F.count(F.lit(1)).alias("runs"), F.sum("run_days").alias("run_days"))
    countries = keyed_hotels(hotels).select(F.col(_K).alias("hotel_id"), "Country").distinct()
    summed = per_hotel.join(countries, "hotel_id").groupBy("Country").agg(
        F.count(F.lit(1)).alias("hotels"), F.sum("runs").cast("long").alias("runs"), F.sum("run_days").cast("long").alias("run_days"))
    rank = F.row_number().over(Window.partitionBy(F.lit(0)).orderBy(F.desc("run_days"), F.asc_nulls_last("Country")))
    return summed.select(rank.alias("country_rank"), "Country", "hotels", "runs", "run_days")


def hotels_without_bookings(bookings: DataFrame, hotels: DataFrame) -> DataFrame:
    """Hotel keys of the records that no booking row names, with their record counts."""
    records = keyed_hotels(hotels).groupBy(F.col(_K).alias("hotel_id")).agg(F.count(F.lit(1)).alias("records"))
    booked = bookings.where(F.col("hotel_id").isNotNull()).select("hotel_id").distinct()
    return records.join(booked, "hotel_id", "left_anti")


def weather_by_hotel_day(hotels: DataFrame) -> DataFrame:
    return (
        keyed_hotels(hotels)
        .withColumn("_wd", weather_date("year", "month", "day"))
        .where(F.col("_wd").isNotNull())
        .groupBy(F.col(_K).alias("_wk"), "_wd")
        .agg(F.count(F.lit(1)).alias("weather_records"), F.avg("avg_tmpr_c").alias("checkin_tmpr_c"))
    )


def with_checkin_weather(rows: DataFrame, hotels: DataFrame) -> DataFrame:
    """Add checkin_tmpr_c and weather_records for each row's hotel and check-in day.

    The weather side is one row per hotel and day, so the left join keeps the
    row count; the join key includes the day, which spreads a busy hotel.
    """
    w = weather_by_hotel_day(hotels)
    ci = read_date("srch_ci")
    joined = rows.join(w, (rows["hotel_id"] == w["_wk"]) & (ci == w["_wd"]), "left")
    return joined.drop("_wk", "_wd").withColumn(
        "weather_records", F.coalesce(F.col("weather_records"), F.lit(0).cast("long"))
    )


def weather_at_checkin(bookings: DataFrame, hotels: DataFrame) -> DataFrame:
    """Each booking row with its hotel's average temperature on the check-in day."""
    rows = bookings.select("id", "hotel_id", "srch_ci")
    return with_checkin_weather(rows, hotels).select(
        "id", "hotel_id", "srch_ci", "checkin_tmpr_c", "weather_records"
    )


def invalid_share_by_checkin_temperature(split: DataFrame, hotels: DataFrame, band: int = 5,
                                         lo: int = 2, hi: int = 30) -> DataFrame:
    """Share of gapped bookings that are invalid per five-degree band of check-in temperature."""
    rows = with_checkin_weather(split.select("hotel_id", "srch_ci", "date_diff_col"), hotels)
    banded = rows.where(F.col("checkin_tmpr_c").isNotNull()).withColumn(
        "band_c", (F.floor(F.col("checkin_tmpr_c") / band) * band).cast("int")
    )
    out = banded.groupBy("band_c").agg(
        F.count(F.lit(1)).alias("gapped"),
        F.count_if(is_invalid_gap(F.col("date_diff_col"), lo, hi)).alias("invalid"),
    )
    return out.withColumn("invalid_share", F.col("invalid") / F.col("gapped"))
