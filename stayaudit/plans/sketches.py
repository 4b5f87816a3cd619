"""Approximate aggregates: distinct counts, quantiles and heavy hitters.

Spark's sketches merge partially on each task before the shuffle (HyperLogLog++
for distinct counts, Greenwald-Khanna for quantiles), so a hot key never
holds more than one sketch per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Relative standard deviation of the distinct-count sketches (1%).
DISTINCT_RSD = 0.01
# Accuracy of the quantile sketches: relative rank error about 1 / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_distinct_hotels_by_city(hotels: DataFrame) -> DataFrame:
    """Estimated distinct hotel Ids per (Country, City) in the weather feed."""
    return (
        hotels.where(F.col("Id").isNotNull())
        .groupBy("Country", "City")
        .agg(F.approx_count_distinct("Id", DISTINCT_RSD).cast("long").alias("hotels_estimate"))
    )


def approx_distinct_users_by_hotel(bookings: DataFrame) -> DataFrame:
    """Per hotel: exact bookings and the number of distinct users.

    Most hotels have few users, for whom a sketch in every task takes more room
    than the users themselves. So distinct (hotel, user) pairs are counted, which
    also spreads a busy hotel; the estimate is exact.
    """
    pairs = bookings.where(F.col("hotel_id").isNotNull()).groupBy("hotel_id", "user_id").agg(F.count(F.lit(1)).alias("n"))
    return pairs.groupBy("hotel_id").agg(F.sum("n").alias("bookings"), F.count("user_id").alias("users_estimate"))


def approx_gap_quantiles_by_hotel(gaps: DataFrame) -> DataFrame:
    """Per hotel: the number of gaps and approximate median and 90th percentile gap."""
    q = F.percentile_approx("date_diff_col", [0.5, 0.9], QUANTILE_ACCURACY)
    return (
        gaps.where(F.col("hotel_id").isNotNull() & F.col("date_diff_col").isNotNull())
        .groupBy("hotel_id")
        .agg(F.count(F.lit(1)).alias("gaps"), q.alias("_q"))
        .select("hotel_id", "gaps", F.col("_q")[0].cast("int").alias("p50_gap"),
                F.col("_q")[1].cast("int").alias("p90_gap"))
    )


def approx_lead_time_quantiles(lead_rows: DataFrame) -> DataFrame:
    """Per channel: bookings and approximate 50th, 90th and 99th percentile lead days."""
    q = F.percentile_approx("lead_days", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return lead_rows.groupBy("channel").agg(F.count(F.lit(1)).alias("bookings"), q.alias("_q")).select(
        "channel", "bookings",
        F.col("_q")[0].cast("int").alias("p50_lead_days"),
        F.col("_q")[1].cast("int").alias("p90_lead_days"),
        F.col("_q")[2].cast("int").alias("p99_lead_days"),
    )


def heavy_hitter_hotels(bookings: DataFrame, share: float = 0.01) -> DataFrame:
    """Hotels holding more than ``share`` of all bookings, with their booking counts.

    The per-hotel counts are a partial aggregation (one row per hotel per
    task before the shuffle), so they are exact at the cost of a sketch; the
    total is a scalar subquery, not a join.
    """
    rows = bookings.where(F.col("hotel_id").isNotNull())
    total = rows.agg(F.count(F.lit(1))).scalar()
    per_hotel = rows.groupBy("hotel_id").agg(F.count(F.lit(1)).alias("bookings_estimate"))
    return per_hotel.where(F.col("bookings_estimate") > total * F.lit(share))
