import collections
import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stayaudit.functions.dates import read_date
from stayaudit.plans import bookings as B
from stayaudit.plans import hotels as H

import bruteforce
from golden import booking_df, topic_df

DATE_TEXTS = ["2016-03-05", "2016-3-5", " 2016-04-01", "2016-04-01 ", "\t2016-04-01\r", "2017", "2017-03",
              "2016-02-30", "n/a", "", "2016/03/05", "31.12.2016", "0000-00-00", "2016-13-01", "20160305",
              "2016-03-05T10:00", "2016-03-05 x", "+2016-03-05", "12016-03-05", None]


def test_read_date_matches_the_rule(spark):
    df = spark.createDataFrame([(t,) for t in DATE_TEXTS], "t string")
    got = [r.d for r in df.select(read_date("t").alias("d")).collect()]
    assert got == [bruteforce.read_date(t) for t in DATE_TEXTS]


EDGE_VALUES = [
    '{"Id":"1","year":2016}', "{}{", '{"Id":"1"} x', '{"year":"2016"}', '{"day":[3]}', '{"avg_tmpr_c":"n/a"}',
    '{"avg_tmpr_c":"NaN"}', '{"avg_tmpr_c":NaN}', "{'Id':'1'}", '{"Id":123}', '[{"Id":"1"}]', "", "not json",
    None, ' {"Id":"1"} ', "1", "null", '"str"', '{"a":1}]', '{"a":1},{"b":2}', '{"Name":"x', '{"Name":"x\\',
    '{"Id":"1","year":2016}\r\n', "\ufeff{}", '{"year":true}', '{"year":99999999999}', '{"Id":"1","lat":5}',
    '{"Id":"a\\u00e9","City":"lékga  "}', "{}", '{"x":1}', '{"Id":null,"year":null}',
]


def _compare_decoding(spark, records):
    got = {}
    for r in H.message_quarantine(records).collect():
        got[r.offset] = r.reason
    decoded = H.hotel_weather(records, keep=["offset"]).collect()
    raw = {r.offset: r.value for r in records.select("offset", "value").collect()}
    for row in decoded:
        reason, fields = bruteforce.decode(raw[row.offset])
        assert got.get(row.offset) == reason, (raw[row.offset], got.get(row.offset), reason)
        assert {f: row[f] for f in bruteforce.ALL_FIELDS} == fields, raw[row.offset]


def test_decoding_edge_values(spark):
    _compare_decoding(spark, topic_df(spark, EDGE_VALUES))


def test_decoding_the_topic_table(spark, data_dir):
    records = spark.read.parquet(os.path.join(data_dir, "odd", "hotel_weather_topic.parquet"))
    _compare_decoding(spark, records)


def test_gaps_match_bruteforce_on_odd_bookings(spark, data_dir):
    scan = spark.read.parquet(os.path.join(data_dir, "odd", "bookings.parquet")).where("source_file LIKE '%.avro'")
    rows = [(r.id, r.hotel_id, r.srch_ci, r.srch_co) for r in scan.select("id", "hotel_id", "srch_ci", "srch_co").collect()]
    got = collections.Counter(tuple(r) for r in B.booking_gaps(scan).collect())
    assert got == collections.Counter(bruteforce.gaps(rows))


_ci = st.one_of(st.none(), st.sampled_from(["2016-01-01", "2016-01-02", "2016-01-04", "2016-02-01", "2016-1-5",
                                            "n/a", " 2016-01-03", "2016-01-31"]))
_rows = st.lists(st.tuples(st.integers(1, 6), st.one_of(st.none(), st.integers(1, 3)), _ci, _ci), max_size=25)


@settings(max_examples=25, deadline=None)
@given(_rows)
def test_gaps_property(spark, rows):
    got = collections.Counter(tuple(r) for r in B.booking_gaps(booking_df(spark, rows or [(1, 1, None, None)])).collect())
    assert got == collections.Counter(bruteforce.gaps(rows or [(1, 1, None, None)]))


def test_gaps_do_not_depend_on_input_order(spark, data_dir):
    scan = spark.read.parquet(os.path.join(data_dir, "sf0.001", "bookings.parquet")).where("source_file LIKE '%.avro'")
    a = collections.Counter(tuple(r) for r in B.booking_gaps(scan).collect())
    b = collections.Counter(tuple(r) for r in B.booking_gaps(scan.orderBy("id", ascending=False).repartition(7)).collect())
    assert a == b


def test_split_partitions_the_gaps(spark, data_dir):
    scan = spark.read.parquet(os.path.join(data_dir, "odd", "bookings.parquet")).where("source_file LIKE '%.avro'")
    gaps = B.booking_gaps(scan)
    valid, invalid = B.split_sets(gaps)
    ungapped = B.ungapped_bookings(scan)
    assert valid.count() + invalid.count() + ungapped.count() == gaps.count() == scan.count()


def _dedup_laws(scan_rows, got_rows):
    by_id = collections.defaultdict(list)
    for r in scan_rows:
        by_id[r.id].append(tuple(r))
    assert len(got_rows) == len({r.id for r in got_rows}) == len(by_id)
    for r in got_rows:
        versions = by_id[r.id]
        assert tuple(r) in versions
        newest = max((v[1], v[-1]) for v in versions)
        assert (r.date_time, r.source_file) == newest


def test_booking_dedup_laws_on_odd_bookings(spark, data_dir):
    scan = spark.read.parquet(os.path.join(data_dir, "odd", "bookings.parquet")).where("source_file LIKE '%.avro'")
    got = B.booking_dedup(scan).collect()
    _dedup_laws(scan.collect(), got)
    again = B.booking_dedup(scan.repartition(5)).collect()
    assert sorted(map(tuple, got)) == sorted(map(tuple, again))


def test_merge_upsert_equals_dedup(spark, data_dir):
    from stayaudit import queries as Q

    folder = os.path.join(data_dir, "odd")
    merged = sorted(map(tuple, Q.booking_merge_upsert(spark, folder).collect()))
    assert merged == sorted(map(tuple, Q.booking_dedup(spark, folder).collect()))


def test_gaps_accept_date_typed_checkins(spark):
    from pyspark.sql import functions as F

    text = booking_df(spark)
    dated = text.withColumn("srch_ci", F.col("srch_ci").cast("date")).withColumn("srch_co", F.col("srch_co").cast("date"))
    as_text = sorted((r.expedia_id, r.date_diff_col) for r in B.booking_gaps(text).collect())
    as_dates = sorted((r.expedia_id, r.date_diff_col) for r in B.booking_gaps(dated).collect())
    assert as_text == as_dates
