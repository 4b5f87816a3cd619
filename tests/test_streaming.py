"""Streams over files that arrive in several batches, with stops and restarts."""

import collections
import datetime
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from stayaudit.operators.versions import latest
from stayaudit.plans import bookings as B
from stayaudit.plans import hotels as H
from stayaudit.streaming import bookings as SB
from stayaudit.streaming import hotels as SH
from stayaudit.streaming import topic as ST

from golden import BOOKING_SCHEMA, booking_df, topic_df

TOPIC_SCHEMA = ("key binary, value binary, topic string, partition int, offset bigint, "
                "timestamp timestamp, timestampType int")


def _drop(df, folder, name):
    """Write ``df`` as one Parquet file named ``name`` into the watched folder."""
    tmp = tempfile.mkdtemp(prefix="drop-", dir="/tmp")
    df.coalesce(1).write.mode("overwrite").parquet(tmp)
    part = [f for f in os.listdir(tmp) if f.endswith(".parquet")][0]
    os.rename(os.path.join(tmp, part), os.path.join(folder, name))


def _run(start):
    q = start()
    q.awaitTermination()


def _booking_stream(spark, folder):
    schema = booking_df(spark).schema
    return spark.readStream.schema(schema).option("pathGlobFilter", "*.parquet").parquet(folder)


def test_gap_stream_revises_gaps_and_resumes(spark):
    watched = tempfile.mkdtemp(prefix="bookings-in-", dir="/tmp")
    work = tempfile.mkdtemp(prefix="gaps-", dir="/tmp")
    rows = booking_df(spark)
    early = rows.where("id IN (1, 2, 3, 5, 6, 7, 8, 10, 11, 12)")
    late = rows.where("id IN (4, 9, 13, 14, 15, 16)")   # 4 and 9 sort before rows already seen
    _drop(early, watched, "a.parquet")

    def start():
        return SB.keep_gaps_current(_booking_stream(spark, watched), f"{work}/h", f"{work}/g", f"{work}/ck")

    _run(start)
    first = {r.expedia_id: r.date_diff_col for r in SB.current_gaps(spark, f"{work}/g").collect()}
    assert first[5] == 32  # 2016-12-31 -> 2017-02-01 while booking 4 is unseen
    _drop(late, watched, "b.parquet")
    _run(start)  # a restart resumes after file a and picks up file b only
    got = collections.Counter(tuple(r) for r in SB.current_gaps(spark, f"{work}/g").select(*B.GAP_COLUMNS).collect())
    expected = collections.Counter(tuple(r) for r in B.booking_gaps(rows).collect())
    assert got == expected
    assert dict((k[1], k[4]) for k in got)[5] == 30
    history = spark.read.parquet(f"{work}/h")
    assert history.count() == 16  # no file was read twice


def test_replaying_a_batch_changes_nothing(spark):
    work = tempfile.mkdtemp(prefix="replay-", dir="/tmp")
    rows = booking_df(spark).withColumn("date_time", F.lit(datetime.datetime(2017, 1, 1)))
    from stayaudit.operators.buckets import read_result, refresh_buckets

    refresh_buckets(rows.where("id <= 8"), 0, F.col("id"), f"{work}/h", f"{work}/t", B.booking_dedup, 8)
    refresh_buckets(rows.where("id > 8"), 1, F.col("id"), f"{work}/h", f"{work}/t", B.booking_dedup, 8)
    before = sorted(read_result(spark, f"{work}/t").collect())
    refresh_buckets(rows.where("id > 8"), 1, F.col("id"), f"{work}/h", f"{work}/t", B.booking_dedup, 8)
    assert sorted(read_result(spark, f"{work}/t").collect()) == before
    assert len(before) == 16


def test_merge_order_does_not_matter(spark):
    rows = booking_df(spark).withColumn("date_time", F.lit(datetime.datetime(2017, 1, 1)))
    # A newer version of booking 3 with another stay, made up for the test.
    newer = rows.where("id = 3").withColumn("date_time", F.lit(datetime.datetime(2017, 2, 1))) \
        .withColumn("srch_ci", F.lit("2017-02-10"))
    from stayaudit.operators.buckets import read_result, refresh_buckets

    results = []
    for order in ([rows, newer], [newer, rows]):
        work = tempfile.mkdtemp(prefix="merge-", dir="/tmp")
        for i, batch in enumerate(order):
            refresh_buckets(batch, i, F.col("id"), f"{work}/h", f"{work}/t", B.booking_dedup, 4)
        results.append(sorted(read_result(spark, f"{work}/t").select(*rows.columns).collect()))
    assert results[0] == results[1]
    assert [r.srch_ci for r in results[0] if r.id == 3] == ["2017-02-10"]


def test_merged_table_ignores_order_and_replays(spark):
    from stayaudit.operators.merged import add_batch, read_merged

    rows = booking_df(spark).withColumn("date_time", F.lit(datetime.datetime(2017, 1, 1)))
    # A newer version of booking 3 with another stay, made up for the test.
    newer = rows.where("id = 3").withColumn("date_time", F.lit(datetime.datetime(2017, 2, 1))) \
        .withColumn("srch_ci", F.lit("2017-02-10"))
    results = []
    for order in ([rows, newer], [newer, rows]):
        work = tempfile.mkdtemp(prefix="merge-", dir="/tmp")
        for i, batch in [*enumerate(order), (1, order[1])]:
            add_batch(batch, i, work, B.booking_dedup)
            results.append(sorted(read_merged(spark, work, B.booking_dedup).collect(), key=lambda r: r.id))
    assert results[1] == results[2] == results[4] == results[5]
    assert len(results[1]) == 16
    assert [r.srch_ci for r in results[1] if r.id == 3] == ["2017-02-10"]


def test_topic_merges_across_batches_equal_one_pass(spark):
    topic = topic_df(spark)
    watched = tempfile.mkdtemp(prefix="topic-in-", dir="/tmp")
    work = tempfile.mkdtemp(prefix="topic-merge-", dir="/tmp")
    # The newer half arrives first.
    for name, part in (("a.parquet", "offset >= 4"), ("b.parquet", "offset < 4")):
        _drop(topic.where(part), watched, name)
        stream = spark.readStream.schema(topic.schema).option("pathGlobFilter", "*.parquet").parquet(watched)
        _run(lambda: SH.keep_weather_current(stream, f"{work}/w", f"{work}/ck_w"))
        _run(lambda: SH.keep_hotel_dimension_current(stream, f"{work}/d", f"{work}/ck_d"))
    decoded = H.hotel_weather(topic, keep=H.ARRIVAL_ORDER)
    same = lambda a, b: collections.Counter(map(tuple, a.collect())) == collections.Counter(map(tuple, b.collect()))
    assert same(SH.current_weather(spark, f"{work}/w"), H.latest_weather_per_day(decoded))
    assert same(SH.current_dimension(spark, f"{work}/d"), H.current_hotel_dimension(H.merge_sightings(H.hotel_sightings(decoded))))


def _topic_rows(spark, items):
    rows = [(b"0", v.encode(), "t", 0, i, ts, 0) for i, (v, ts) in enumerate(items)]
    return spark.createDataFrame(rows, TOPIC_SCHEMA)


def _bruteforce_dedup(items, limit):
    last = {}
    kept = []
    for i, (v, ts) in sorted(enumerate(items), key=lambda x: (x[1][1], x[0])):
        if v not in last or (ts - last[v]).total_seconds() > limit:
            kept.append(i)
            last[v] = ts
    return sorted(kept)


def test_dedup_stream_across_batches(spark):
    base = datetime.datetime(2017, 3, 1, 12, 0)
    m = datetime.timedelta(minutes=1)
    # Made-up messages: repeats at 0, 30, 59, 61 and 125 minutes, and a second value.
    items = [("A", base), ("B", base + m), ("A", base + 30 * m), ("A", base + 59 * m), ("A", base + 61 * m),
             ("B", base + 90 * m), ("A", base + 125 * m), ("B", base + 200 * m), ("A", base + 200 * m)]
    watched = tempfile.mkdtemp(prefix="topic-in-", dir="/tmp")
    work = tempfile.mkdtemp(prefix="dedup-", dir="/tmp")
    df = _topic_rows(spark, items)
    _drop(df.where("offset < 4"), watched, "a.parquet")

    def start():
        stream = spark.readStream.schema(df.schema).option("pathGlobFilter", "*.parquet").parquet(watched)
        return ST.dedup_messages_to(stream, f"{work}/t", f"{work}/ck", limit_seconds=3600)

    _run(start)
    ST.finish_dedup(spark, f"{work}/t")  # the input seems to end here, but goes on
    _drop(df.where("offset >= 4"), watched, "b.parquet")
    _run(start)
    ST.finish_dedup(spark, f"{work}/t")
    got = sorted(r.offset for r in ST.kept_messages(spark, f"{work}/t").collect())
    assert got == _bruteforce_dedup(items, 3600)


def test_dedup_follows_timestamps_not_arrival(spark):
    work = tempfile.mkdtemp(prefix="dedup-", dir="/tmp")
    noon, m = datetime.datetime(2017, 3, 1, 12, 0), datetime.timedelta(minutes=1)
    # Made-up messages; each value's older record arrives after a newer one.
    items = [("A", noon + 120 * m), ("B", noon + 100 * m), ("A", noon), ("B", noon + 70 * m)]
    df = _topic_rows(spark, items)
    for i in range(4):
        ST.dedup_batch(df.where(f"offset = {i}"), i, f"{work}/t_state", f"{work}/t")
    ST.finish_dedup(spark, f"{work}/t")
    assert sorted(r.offset for r in ST.kept_messages(spark, f"{work}/t").collect()) == _bruteforce_dedup(items, 3600) == [0, 2, 3]


def test_dedup_matches_bruteforce_on_the_topic(spark, data_dir):
    from stayaudit import queries as Q

    folder = os.path.join(data_dir, "sf0.001")
    t = spark.read.parquet(os.path.join(folder, "hotel_weather_topic.parquet")).where("value IS NOT NULL")
    items = [(bytes(r.value), r.timestamp) for r in t.orderBy("offset").collect()]
    offsets = [r.offset for r in t.orderBy("offset").collect()]
    expected = sorted(offsets[i] for i in _bruteforce_dedup(items, 3600))
    got = sorted(r.offset for r in Q.streaming_message_dedup(spark, folder).collect())
    assert got == expected


def test_ingest_is_exactly_once_across_restarts(spark):
    watched = tempfile.mkdtemp(prefix="topic-in-", dir="/tmp")
    work = tempfile.mkdtemp(prefix="ingest-", dir="/tmp")
    df = topic_df(spark)
    _drop(df.where("offset < 3"), watched, "a.parquet")

    def start():
        stream = spark.readStream.schema(df.schema).option("pathGlobFilter", "*.parquet").parquet(watched)
        return ST.ingest_hotel_weather(stream, f"{work}/t", f"{work}/ck")

    _run(start)
    _run(start)
    _drop(df.where("offset >= 3"), watched, "b.parquet")
    _run(start)
    out = spark.read.parquet(f"{work}/t")
    assert sorted(r.offset for r in out.collect()) == list(range(8))
    assert out.where("Id IS NOT NULL").count() == 6


def test_daily_temperature_stream_drops_late_records(spark):
    day = datetime.datetime(2017, 3, 1)
    v = '{"Id":"1","Country":"FR","year":2017,"month":3,"day":1,"avg_tmpr_c":%s}'
    items = [(v % 2.0, day + datetime.timedelta(hours=30)),            # next day: on time
             (v % 4.0, day + datetime.timedelta(days=2, hours=23)),    # within two days after the day ends
             (v % 100.0, day + datetime.timedelta(days=3, hours=1))]   # late: ignored
    watched = tempfile.mkdtemp(prefix="topic-in-", dir="/tmp")
    work = tempfile.mkdtemp(prefix="daily-", dir="/tmp")
    df = _topic_rows(spark, items)
    _drop(df, watched, "a.parquet")
    stream = spark.readStream.schema(df.schema).option("pathGlobFilter", "*.parquet").parquet(watched)
    _run(lambda: ST.daily_temperature_to(stream, f"{work}/t", f"{work}/ck"))
    rows = ST.daily_temperature_result(latest(spark, f"{work}/t")).collect()
    assert [(r.Country, r.records, r.mean_tmpr_c) for r in rows] == [("FR", 2, 3.0)]


def test_days_come_out_after_their_limit_whatever_the_order(spark):
    v = '{"Country":"FR","year":%s,"month":3,"day":%s,"avg_tmpr_c":%s}'
    items = [(v % (2071, 1, 9.0), datetime.datetime(2017, 3, 2)),  # a made-up record for a far-off day
             (v % (2017, 1, 2.0), datetime.datetime(2017, 3, 2)),
             (v % (2017, 4, 5.0), datetime.datetime(2017, 3, 5)),
             (v % (2017, 1, 4.0), datetime.datetime(2017, 3, 3))]  # in time, but read last
    watched = tempfile.mkdtemp(prefix="topic-in-", dir="/tmp")
    work = tempfile.mkdtemp(prefix="daily-", dir="/tmp")
    df = _topic_rows(spark, items)
    days = lambda: {(str(r.weather_date), r.records, r.mean_tmpr_c) for r in ST.daily_temperature_result(latest(spark, f"{work}/t")).collect()}
    seen = []
    for i in range(4):
        _drop(df.where(f"offset = {i}"), watched, f"{i}.parquet")
        stream = spark.readStream.schema(df.schema).option("pathGlobFilter", "*.parquet").parquet(watched)
        _run(lambda: ST.daily_temperature_to(stream, f"{work}/t", f"{work}/ck"))
        seen.append(days())
    first = "2017-03-01"
    assert seen == [set(), set(), {(first, 1, 2.0)}, {(first, 2, 3.0)}]
    ST.finish_days(spark, f"{work}/t")
    assert days() == {(first, 2, 3.0), ("2017-03-04", 1, 5.0), ("2071-03-01", 1, 9.0)}


def test_valid_export_stream_revises_earlier_rows(spark):
    from stayaudit.plans.export import export_rows

    watched = tempfile.mkdtemp(prefix="bookings-in-", dir="/tmp")
    work = tempfile.mkdtemp(prefix="export-stream-", dir="/tmp")
    rows = booking_df(spark)

    def start():
        return SB.export_valid_stream(_booking_stream(spark, watched), f"{work}/h", f"{work}/out", f"{work}/ck", buckets=4)

    # Booking 4 arrives late: with it, booking 5 comes 30 days after another one and is no longer valid.
    for name, part in (("a", "id <> 4 and id <= 10"), ("b", "id = 4 or id > 10")):
        _drop(rows.where(part), watched, f"{name}.parquet")
        _run(start)
        seen = rows if name == "b" else rows.where(part)
        expected = collections.Counter(map(tuple, export_rows(B.valid_bookings(B.booking_gaps(seen))).collect()))
        found = collections.Counter(map(tuple, SB.current_export(spark, f"{work}/out").collect()))
        assert found == expected
        assert (5 in {r[1] for r in found}) == (name == "a")
    assert {f for f in os.listdir(f"{work}/out") if "=" in f} == {"srch_ci_year=2016", "srch_ci_year=2017"}


def test_valid_export_stream_works_through_hotels_in_groups(spark, monkeypatch):
    from stayaudit.plans.export import export_rows

    watched = tempfile.mkdtemp(prefix="bookings-in-", dir="/tmp")
    work = tempfile.mkdtemp(prefix="export-stream-", dir="/tmp")
    rows = spark.range(120).selectExpr("id", "id % 30 AS hotel_id", "date_format(date_add(date'2016-12-01', int(id * 7 % 90)), 'yyyy-MM-dd') AS srch_ci", "'2017-03-09' AS srch_co")
    held = []

    def seen_changes(known, arrived, whole=SB.export_changes):
        held.append((known.count(), known.select("bucket").distinct().count()))
        return whole(known, arrived)

    monkeypatch.setattr(SB, "export_changes", seen_changes)
    monkeypatch.setattr(SB, "TASK_ROWS", 10, raising=False)
    most = 10 * spark.sparkContext.defaultParallelism
    for name, part in (("a", "id < 0"), ("b", "id % 4 > 0"), ("c", "id % 4 = 0")):  # the first file has no rows
        _drop(rows.where(part), watched, f"{name}.parquet")
        stream = spark.readStream.schema(rows.schema).option("pathGlobFilter", "*.parquet").parquet(watched)
        _run(lambda: SB.export_valid_stream(stream, f"{work}/h", f"{work}/out", f"{work}/ck", buckets=16))
        seen = rows.where({"a": "id < 0", "b": "id % 4 > 0", "c": "true"}[name])
        expected = collections.Counter(map(tuple, export_rows(B.valid_bookings(B.booking_gaps(seen))).collect()))
        assert collections.Counter(map(tuple, SB.current_export(spark, f"{work}/out").collect())) == expected
    assert len(held) > 3 and all(n <= most or buckets == 1 for n, buckets in held)


def test_live_reports_follow_late_bookings_and_records(spark):
    from stayaudit.plans import reports as R
    from stayaudit.streaming import reports as SR

    books_in = tempfile.mkdtemp(prefix="bookings-in-", dir="/tmp")
    topic_in = tempfile.mkdtemp(prefix="topic-in-", dir="/tmp")
    rows = booking_df(spark)
    topic = topic_df(spark)
    _drop(rows.where("id NOT IN (4, 9)"), books_in, "a.parquet")
    _drop(topic.where("offset < 4"), topic_in, "a.parquet")

    def run(kind):
        work = os.path.join(base, kind)
        bookings = _booking_stream(spark, books_in)
        records = spark.readStream.schema(topic.schema).option("pathGlobFilter", "*.parquet").parquet(topic_in)
        start = SR.keep_country_counts if kind == "counts" else SR.keep_idle_alerts
        q1, q2, report = start(spark, bookings, records, work)
        q1.awaitTermination()
        q2.awaitTermination()
        return SR.current_report(spark, report)

    base = tempfile.mkdtemp(prefix="live-", dir="/tmp")
    run("counts")
    run("alerts")
    _drop(rows.where("id IN (4, 9)"), books_in, "b.parquet")   # late bookings revise gaps at hotels 1 and 2
    _drop(topic.where("offset >= 4"), topic_in, "b.parquet")  # late records for hotel 4 and others
    counts = {r.Country: r.row_count for r in run("counts").collect()}
    alerts = sorted(tuple(r) for r in run("alerts").collect())
    hotels = H.hotel_weather(topic)
    valid, invalid = B.split_sets(B.booking_gaps(rows))
    assert counts == {r.Country: r.row_count for r in R.count_by_country(valid, hotels).collect()}
    assert alerts == sorted(tuple(r) for r in R.idle_hotel_report(invalid, hotels).collect())


def test_gap_stream_rewrites_only_affected_months(spark):
    watched = tempfile.mkdtemp(prefix="bookings-in-", dir="/tmp")
    work = tempfile.mkdtemp(prefix="gaps-", dir="/tmp")
    rows = booking_df(spark)
    _drop(rows.where("id <> 4"), watched, "a.parquet")

    def start():
        return SB.keep_gaps_current(_booking_stream(spark, watched), f"{work}/h", f"{work}/g", f"{work}/ck")

    def files():
        out = set()
        for root, _, names in os.walk(f"{work}/g"):
            out |= {os.path.join(root, n) for n in names if n.endswith(".parquet")}
        return out

    _run(start)
    before = files()
    _drop(rows.where("id = 4"), watched, "b.parquet")  # 2017-01-02 at hotel 1: its block and the next change
    _run(start)
    after = files()
    rewritten = {os.path.dirname(f) for f in after - before}
    assert len(rewritten) <= 2
    assert all("month=m2017-01" in d or "month=m2017-02" in d for d in rewritten)
    got = collections.Counter(tuple(r) for r in SB.current_gaps(spark, f"{work}/g").select(*B.GAP_COLUMNS).collect())
    assert got == collections.Counter(tuple(r) for r in B.booking_gaps(rows).collect())


def test_gap_stream_has_as_many_folders_as_months(spark):
    watched = tempfile.mkdtemp(prefix="bookings-in-", dir="/tmp")
    work = tempfile.mkdtemp(prefix="gaps-", dir="/tmp")
    # Made-up bookings: each hotel is booked once in each of two months.
    hotels = booking_df(spark).where("id = 1").drop("hotel_id").crossJoin(spark.range(100).select(F.col("id").alias("hotel_id")))
    rows = hotels.withColumn("srch_ci", F.explode(F.array(F.lit("2017-01-02"), F.lit("2017-02-01")))).select(booking_df(spark).columns)
    _drop(rows, watched, "a.parquet")
    _run(lambda: SB.keep_gaps_current(_booking_stream(spark, watched), f"{work}/h", f"{work}/g", f"{work}/ck"))
    for table in ("h", "g"):
        assert len({root for root, _, names in os.walk(f"{work}/{table}") if any(n.endswith(".parquet") for n in names)}) == 2
    assert sorted(r.date_diff_col or 0 for r in SB.current_gaps(spark, f"{work}/g").collect()) == [0] * 100 + [30] * 100


def test_a_table_of_one_part_is_not_combined_again(spark):
    from stayaudit.operators.merged import add_batch, read_merged

    work = tempfile.mkdtemp(prefix="merge-", dir="/tmp")
    rows = booking_df(spark).withColumn("date_time", F.lit(datetime.datetime(2017, 1, 1)))
    add_batch(rows.unionByName(rows), 0, work, B.booking_dedup)
    combined = []
    found = read_merged(spark, work, lambda df: combined.append(df) or B.booking_dedup(df))
    assert not combined
    assert sorted(found.collect(), key=lambda r: r.id) == sorted(rows.collect(), key=lambda r: r.id)


def test_dedup_deals_rows_out_before_sorting_them(spark):
    rows = booking_df(spark).withColumn("date_time", F.lit(datetime.datetime(2017, 1, 1)))
    plan = B.booking_dedup(rows)._jdf.queryExecution().executedPlan().toString()
    # Inputs stand below what reads them.
    assert "Aggregate" not in plan[plan.index("REBALANCE_PARTITIONS_BY_COL"):]
