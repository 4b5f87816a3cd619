"""Nights in house per hotel and the vacant stretches between them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.dates import read_date


def daily_occupancy(bookings: DataFrame) -> DataFrame:
    """Per hotel and night: bookings in house and rooms taken.

    Each booking is expanded into its nights before the shuffle and the
    counts are combined per task, so a busy hotel sends one row per night
    and task rather than one per booking.
    """
    ci, co = read_date("srch_ci"), read_date("srch_co")
    stays = bookings.where(F.col("hotel_id").isNotNull() & ci.isNotNull() & co.isNotNull() & (co > ci))
    nights = stays.select(
        "hotel_id", "srch_rm_cnt",
        F.explode(F.sequence(ci, F.date_sub(co, 1))).alias("night"),
    )
    return nights.groupBy("hotel_id", "night").agg(
        F.count(F.lit(1)).alias("in_house"), F.sum("srch_rm_cnt").cast("long").alias("rooms")
    )


def vacant_periods(occupancy: DataFrame) -> DataFrame:
    """Runs of empty nights strictly between a hotel's first and last occupied nights.

    The window runs over occupied nights, at most one row per hotel and
    calendar day, so it stays small however many bookings a hotel has.
    """
    w = Window.partitionBy("hotel_id").orderBy("night")
    prev = F.lag("night").over(w)
    gaps = occupancy.select("hotel_id", "night", prev.alias("prev_night"))
    return gaps.where(F.datediff("night", "prev_night") > 1).select(
        "hotel_id",
        F.date_add("prev_night", 1).alias("vacant_from"),
        F.date_sub("night", 1).alias("vacant_to"),
        (F.datediff("night", "prev_night") - 1).alias("nights"),
    )
