"""A small booking and topic fixture covering the band edges, null gaps, ties,
fan-out and broken JSON. All rows are made up for the tests."""

BOOKINGS = [
    # id, hotel_id, srch_ci, srch_co
    (1, 1, "2016-12-30", "2016-12-31"),
    (2, 1, "2016-12-30", "2017-01-03"),
    (3, 1, "2016-12-31", "2017-01-01"),
    (4, 1, "2017-01-02", "2017-01-05"),
    (5, 1, "2017-02-01", "2017-02-02"),
    (6, 1, "2017-03-04", "2017-03-06"),
    (7, 2, None, None),
    (8, 2, "2017-05-01", "2017-05-02"),
    (9, 2, "2017-05-02", "2017-05-03"),
    (10, 2, "2017-05-07", "2017-05-08"),
    (11, 2, "2017-05-12", "2017-05-13"),
    (12, 3, "2017-06-01", "2017-06-02"),
    (13, 3, "2017-06-02", "2017-06-03"),
    (14, 4, "2017-07-01", "2017-07-02"),
    (15, 4, "2017-07-05", "2017-07-06"),
    (16, 4, "2017-07-05", "2017-07-06"),
]

EXPECTED_GAPS = {1: None, 2: 0, 3: 1, 4: 2, 5: 30, 6: 31, 7: None, 8: None, 9: 1, 10: 5, 11: 5,
                 12: None, 13: 1, 14: None, 15: 4, 16: 0}

TOPIC_VALUES = [
    '{"Id":"1","Name":"Alpha","Country":"FR","City":"Paris","Address":"1 Rue A","Latitude":"48.85",'
    '"Longitude":"2.35","GeoHash":"u09t","year":2017,"month":1,"day":1,"avg_tmpr_c":3.5,"lng":2.35,'
    '"lat":48.85,"Precision":4}',
    '{"Id":"1","Name":"Alpha","Country":"FR","City":"Paris","Address":"1 Rue A","Latitude":"48.85",'
    '"Longitude":"2.35","GeoHash":"u09t","year":2017,"month":1,"day":2,"avg_tmpr_c":4.0,"lng":2.35,'
    '"lat":48.85,"Precision":4}',
    '{"Id":2,"Name":"Beta","Country":"US","City":"Paris","unknown_field":true}',
    '{"Id":"4","Name":"Delta","Country":"GB"}',
    '{"Id":"5","Name":"No bookings","Country":"IT","City":"Milan"}',
    '{"Id":"abc","Name":"Non-numeric id","Country":"ES","City":"Madrid"}',
    '{"id":"3","Name":"Wrong key case","Country":"NL","City":"Delft"}',
    "not json",
]

BOOKING_SCHEMA = "id bigint, hotel_id bigint, srch_ci string, srch_co string"


def booking_df(spark, rows=None):
    from pyspark.sql import functions as F

    df = spark.createDataFrame(rows or BOOKINGS, BOOKING_SCHEMA)
    return df.withColumn("source_file", F.lit("bookings/part-0.avro"))


def topic_df(spark, values=None, copies=1):
    import datetime

    rows = []
    offset = 0
    for _ in range(copies):
        for v in values or TOPIC_VALUES:
            rows.append((b"0", None if v is None else v.encode("utf-8"), "hotel-weather", 0, offset,
                         datetime.datetime(2017, 1, 1) + datetime.timedelta(minutes=offset), 0))
            offset += 1
    return spark.createDataFrame(
        rows,
        "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, timestampType int",
    )
