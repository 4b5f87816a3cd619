import random

from stayaudit.functions.geohash import GEOHASH_ALPHABET, geohash


def _python_geohash(lat, lng, precision):
    lat_lo, lat_hi, lng_lo, lng_hi = -90.0, 90.0, -180.0, 180.0
    bits = []
    for i in range(precision * 5):
        if i % 2 == 0:
            mid = (lng_lo + lng_hi) / 2
            bits.append(1 if lng >= mid else 0)
            lng_lo, lng_hi = (mid, lng_hi) if lng >= mid else (lng_lo, mid)
        else:
            mid = (lat_lo + lat_hi) / 2
            bits.append(1 if lat >= mid else 0)
            lat_lo, lat_hi = (mid, lat_hi) if lat >= mid else (lat_lo, mid)
    out = ""
    for j in range(precision):
        v = 0
        for b in bits[j * 5:(j + 1) * 5]:
            v = v * 2 + b
        out += GEOHASH_ALPHABET[v]
    return out


def test_geohash_matches_the_textbook_algorithm(spark):
    rnd = random.Random(7)
    rows = [(rnd.uniform(-90, 90), rnd.uniform(-180, 180), rnd.randint(1, 12)) for _ in range(300)]
    rows += [(0.0, 0.0, 5), (90.0, 180.0, 12), (-90.0, -180.0, 12), (48.85, 2.35, 4), (57.64911, 10.40744, 11)]
    df = spark.createDataFrame(rows, "lat double, lng double, p int")
    got = [r.g for r in df.select(geohash("lat", "lng", "p").alias("g")).collect()]
    assert got == [_python_geohash(*r) for r in rows]
    assert _python_geohash(57.64911, 10.40744, 11) == "u4pruydqqvj"


def test_geohash_out_of_range_precision_is_null(spark):
    df = spark.createDataFrame([(1.0, 1.0, 0), (1.0, 1.0, 13), (None, 1.0, 4)], "lat double, lng double, p int")
    assert [r.g for r in df.select(geohash("lat", "lng", "p").alias("g")).collect()] == [None, None, None]
