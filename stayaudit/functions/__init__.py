"""Column expressions: date readings, record decoding, Id matching, geohashes."""

from .dates import read_date, utc_date, weather_date
from .geohash import geohash
from .hotel_records import (
    ATTRIBUTE_FIELDS,
    HOTEL_FIELDS,
    HOTEL_SCHEMA,
    decode_failure,
    decode_hotel_value,
    hotel_key,
)

__all__ = [
    "ATTRIBUTE_FIELDS",
    "HOTEL_FIELDS",
    "HOTEL_SCHEMA",
    "decode_failure",
    "decode_hotel_value",
    "geohash",
    "hotel_key",
    "read_date",
    "utc_date",
    "weather_date",
]
