"""Standard geohash encoding as a Spark expression (no Python UDF).

Bits alternate starting with longitude; each bit halves the current interval
and a value on or above the midpoint takes the upper half. Midpoints of
intervals that start at +-90 / +-180 are exact in binary floating point, so
the halving here matches the textbook algorithm bit for bit.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The geohash base-32 alphabet, in digit order.
GEOHASH_ALPHABET = "0123456789bcdefghjkmnpqrstuvwxyz"
MAX_PRECISION = 12


def geohash(lat: Column | str, lng: Column | str, precision: Column | str | int) -> Column:
    """The geohash of (lat, lng) with ``precision`` characters (1 to 12), else null."""
    lat = F.col(lat) if isinstance(lat, str) else lat
    lng = F.col(lng) if isinstance(lng, str) else lng
    p = F.lit(precision) if isinstance(precision, int) else (
        F.col(precision) if isinstance(precision, str) else precision
    )
    start = F.struct(
        F.lit(-90.0).alias("lat_lo"), F.lit(90.0).alias("lat_hi"),
        F.lit(-180.0).alias("lng_lo"), F.lit(180.0).alias("lng_hi"),
        F.lit(0).cast("long").alias("code"),
    )

    def step(acc: Column, i: Column) -> Column:
        lng_mid = (acc["lng_lo"] + acc["lng_hi"]) / 2
        lat_mid = (acc["lat_lo"] + acc["lat_hi"]) / 2
        even = (i % 2) == 0
        lng_up = even & (lng >= lng_mid)
        lat_up = ~even & (lat >= lat_mid)
        bit = F.when(lng_up | lat_up, F.lit(1)).otherwise(F.lit(0)).cast("long")
        return F.struct(
            F.when(~even & lat_up, lat_mid).otherwise(acc["lat_lo"]).alias("lat_lo"),
            F.when(~even & ~lat_up, lat_mid).otherwise(acc["lat_hi"]).alias("lat_hi"),
            F.when(lng_up, lng_mid).otherwise(acc["lng_lo"]).alias("lng_lo"),
            F.when(even & ~lng_up, lng_mid).otherwise(acc["lng_hi"]).alias("lng_hi"),
            (acc["code"] * 2 + bit).alias("code"),
        )

    valid = p.between(1, MAX_PRECISION) & lat.isNotNull() & lng.isNotNull()
    safe_p = F.when(valid, p).otherwise(F.lit(1))

    def finish(acc: Column) -> Column:
        chars = F.transform(
            F.sequence(F.lit(0), safe_p - 1),
            lambda j: F.substr(
                F.lit(GEOHASH_ALPHABET),
                F.call_function("shiftright", acc["code"], (safe_p - 1 - j) * 5).bitwiseAND(F.lit(31)).cast("int") + 1,
                F.lit(1),
            ),
        )
        return F.array_join(chars, "")

    return F.when(valid, F.aggregate(F.sequence(F.lit(0), safe_p * 5 - 1), start, step, finish))
