"""Weather and bookings around a hotel, by location.

Places are compared by geohash: a shorter geohash names a larger cell that holds
all cells whose geohash begins with it. So neighbours are found by equal keys, and
a wider search is a join on a shorter key, never a comparison of all pairs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.dates import read_date, weather_date
from ..functions.geohash import geohash
from ..functions.hotel_records import HOTEL_FIELDS
from ..workspace import written
from .bookings import DEFAULT_HI, DEFAULT_LO, is_invalid_gap
from .hotels import RECORD_ORDER
from .occupancy import daily_occupancy
from .reports import keyed_hotels

#: Geohash lengths at which nearby weather is sought, nearest first.
PRECISIONS = (5, 4, 3)


def weather_points(decoded: DataFrame) -> DataFrame:
    """Records with a temperature, coordinates on the globe and a real day, as ``weather_date``."""
    dated = decoded.withColumn("weather_date", weather_date("year", "month", "day"))
    return dated.where(
        F.col("avg_tmpr_c").isNotNull() & F.col("lat").between(-90, 90) & F.col("lng").between(-180, 180) & F.col("weather_date").isNotNull()
    )


def hotel_cells(points: DataFrame, precision: int) -> DataFrame:
    """Each hotel's geohash of ``precision`` characters, from its latest point: (hotel_id, cell)."""
    latest = F.max_by(F.struct("lat", "lng"), F.struct(*RECORD_ORDER)).alias("_at")
    return keyed_hotels(points).groupBy(F.col("_hotel_key").alias("hotel_id")).agg(latest).select(
        "hotel_id", geohash("_at.lat", "_at.lng", precision).alias("cell"))


def checkin_weather_by_area(bookings: DataFrame, decoded: DataFrame) -> DataFrame:
    """The mean temperature at or near each booked hotel on each of its check-in days.

    All points of the day in the hotel's cell count, its own included; where the
    smallest cell has none, the next larger one is taken. ``decoded`` holds topic
    records with their arrival columns. Repeated records count once. Hotels
    without a point of their own have no location and no rows.

    Points are summed up by day and smallest cell first, so larger cells add up
    few rows however many records a busy area has. These sums and the hotels' days
    are then brought together by day and largest cell, which holds all smaller ones.
    """
    points = weather_points(decoded)
    # Most of a record is text, which only tells whether records are equal: its digest does as well.
    numbers = ["lat", "lng", "avg_tmpr_c"]
    others = F.unhex(F.sha2(F.to_json(F.struct(*[c for c in HOTEL_FIELDS if c not in numbers])), 256)).alias("_others")
    smallest = points.select("weather_date", *numbers, others).distinct().groupBy(
        "weather_date", geohash("lat", "lng", PRECISIONS[0]).alias("cell")
    ).agg(F.sum("avg_tmpr_c").alias("_sum"), F.count(F.lit(1)).alias("_n"))

    days = bookings.select("hotel_id", read_date("srch_ci").alias("weather_date")).dropna().distinct()
    sought = days.join(hotel_cells(points, PRECISIONS[0]), "hotel_id")
    cells = {f"_cell{p}": F.substring("cell", 1, p) for p in sorted(PRECISIONS)}
    # One shuffle and one sort serve the cells of every size.
    rows = sought.unionByName(smallest, allowMissingColumns=True).repartition("weather_date", cells[f"_cell{min(PRECISIONS)}"])
    rows = rows.withColumns(cells).sortWithinPartitions("weather_date", *cells)

    def near(precision: int) -> Column:
        """The points of a row's day in its cell of this size, or null."""
        within = Window.partitionBy("weather_date", *[f"_cell{p}" for p in sorted(PRECISIONS) if p <= precision])
        total = F.struct(F.lit(precision).alias("precision"), F.sum("_sum").over(within).alias("_sum"), F.sum("_n").over(within).alias("_n"))
        return F.when(total["_n"].isNotNull(), total)

    return rows.withColumn("_near", F.coalesce(*[near(p) for p in PRECISIONS])).where(F.col("hotel_id").isNotNull()).select(
        "hotel_id", "weather_date",
        F.col("_near.precision").alias("matched_precision"),
        (F.col("_near._sum") / F.col("_near._n")).alias("avg_tmpr_c"),
        F.coalesce("_near._n", F.lit(0)).cast("long").alias("points"),
    )


def _arrivals(bookings: DataFrame) -> DataFrame:
    """Rows per hotel and check-in day: (hotel_id, day, arrivals)."""
    days = bookings.select("hotel_id", read_date("srch_ci").alias("day")).dropna()
    return days.groupBy("hotel_id", "day").agg(F.count(F.lit(1)).alias("arrivals"))


def idle_gap_evidence(gaps: DataFrame, scan: DataFrame, skipped: DataFrame, decoded: DataFrame, lo: int = DEFAULT_LO, hi: int = DEFAULT_HI) -> DataFrame:
    """What happened on the idle days of each invalid gap, at the hotel and around it.

    ``scan`` holds the rows that the gaps come from, ``skipped`` those of files that
    were left out. A gap has fewer than ``hi`` idle days, so it is laid out by day
    and meets counts per hotel, or per area, and day. An area is a cell of three
    characters; a hotel without a location has none.
    """
    ends = gaps.where(is_invalid_gap(F.col("date_diff_col"), lo, hi) & F.col("hotel_id").isNotNull())
    end = read_date("srch_ci")
    found = ends.select("hotel_id", F.date_sub(end, F.col("date_diff_col")).alias("gap_start"), end.alias("gap_end")).distinct()
    # Each is read three times below, and far smaller than what it comes from.
    cells = written(hotel_cells(weather_points(decoded), 3), "hotel-cells")
    own = written(_arrivals(scan), "arrivals")
    booked = scan.select("hotel_id").dropna().distinct().join(cells, "hotel_id")
    hotels = booked.groupBy("cell").agg((F.count(F.lit(1)) - 1).alias("area_hotels"))
    around = own.join(cells, "hotel_id").groupBy("cell", "day").agg(F.sum("arrivals").alias("area_arrivals"))

    between = F.when(F.datediff("gap_end", "gap_start") > 1, F.sequence(F.date_add("gap_start", 1), F.date_sub("gap_end", 1)))
    idle = found.join(cells, "hotel_id", "left").withColumn("day", F.explode_outer(between))
    seen = (
        idle.join(own.withColumnRenamed("arrivals", "own_arrivals"), ["hotel_id", "day"], "left")
        .join(_arrivals(skipped).withColumnRenamed("arrivals", "skipped_arrivals"), ["hotel_id", "day"], "left")
        .join(daily_occupancy(scan).select("hotel_id", F.col("night").alias("day"), F.lit(1).alias("occupied_nights")), ["hotel_id", "day"], "left")
        .join(around, ["cell", "day"], "left")
    )
    total = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast("long")
    summed = seen.groupBy("hotel_id", "gap_start", "gap_end", "cell").agg(
        *[total(c).alias(c) for c in ("own_arrivals", "skipped_arrivals", "occupied_nights")],
        (total("area_arrivals") - total("own_arrivals")).alias("area_arrivals"),
    )
    return summed.join(hotels, "cell", "left").select(
        "hotel_id", "gap_start", "gap_end", "own_arrivals", "skipped_arrivals", "occupied_nights", "area_hotels",
        F.when(F.col("cell").isNotNull(), F.col("area_arrivals")).alias("area_arrivals"))
