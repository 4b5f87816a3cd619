import datetime
import os
import tempfile

from pyspark.sql import functions as F

from stayaudit.plans import bookings as B
from stayaudit.plans.export import export_valid
from stayaudit.plans.publish import publish, topic_records
from stayaudit.sources.avro import AVRO, avro_rows, read_booking_folder
from stayaudit.sources.kafka import PRODUCER_OPTIONS, offset_slice, offsets_option
from stayaudit.sources.text import read_lines

from golden import booking_df, topic_df


def _write_avro_file(df, folder, name):
    tmp = tempfile.mkdtemp(prefix="avro-part-", dir="/tmp")
    df.coalesce(1).write.format(AVRO).mode("overwrite").save(tmp)
    part = [f for f in os.listdir(tmp) if f.endswith(".avro")][0]
    os.rename(os.path.join(tmp, part), os.path.join(folder, name))


def test_folder_scan_skips_stray_files(spark):
    folder = tempfile.mkdtemp(prefix="bookings-", dir="/tmp")
    rows = booking_df(spark).drop("source_file")
    _write_avro_file(rows.where("id <= 8"), folder, "part-0.avro")
    _write_avro_file(rows.where("id > 8"), folder, "part-1.avro")
    _write_avro_file(rows, folder, "part-1.avro.tmp")
    _write_avro_file(rows, folder, "part-2.AVRO")
    scan = read_booking_folder(spark, folder)
    assert scan.count() == 16
    assert {r.source_file.rsplit("/", 1)[-1] for r in scan.select("source_file").distinct().collect()} == {
        "part-0.avro", "part-1.avro"}
    # The table form of the same folder keeps the same rows.
    table = scan.unionByName(rows.withColumn("source_file", F.lit("x/part-1.avro.tmp")))
    assert avro_rows(table).count() == 16


def _year_folders(path):
    return sorted(f for f in os.listdir(path) if f.startswith("srch_ci_year="))


def test_export_replaces_the_folder(spark):
    out = tempfile.mkdtemp(prefix="export-", dir="/tmp")
    gaps = B.booking_gaps(booking_df(spark))
    valid, _ = B.split_sets(gaps)
    first = export_valid(spark, valid, out)
    assert _year_folders(out) == ["srch_ci_year=2016", "srch_ci_year=2017"]
    by_year = {}
    for r in first.collect():
        by_year.setdefault(r.srch_ci_year, set()).add(r.expedia_id)
    assert by_year == {2016: {2, 3}, 2017: {6, 9, 13, 16}}
    # A second run with only 2017 rows leaves no 2016 folder.
    again = export_valid(spark, valid.where("srch_ci >= '2017'"), out)
    assert _year_folders(out) == ["srch_ci_year=2017"]
    assert again.count() == 4


def test_export_rerun_is_stable(spark):
    out = tempfile.mkdtemp(prefix="export-", dir="/tmp")
    valid, _ = B.split_sets(B.booking_gaps(booking_df(spark)))
    a = sorted(export_valid(spark, valid, out).collect())
    b = sorted(export_valid(spark, valid, out).collect())
    assert a == b


def test_text_lines_keep_carriage_returns_and_blanks(spark):
    folder = tempfile.mkdtemp(prefix="lines-", dir="/tmp")
    with open(os.path.join(folder, "a.txt"), "wb") as f:
        f.write(b'{"Id":"1"}\r\n\n  \n{"Id":"2"}\t\n')
    lines = read_lines(spark, folder)
    assert sorted(r.value for r in lines.collect()) == sorted(['{"Id":"1"}\r', "", "  ", '{"Id":"2"}\t'])


def test_topic_records_and_publish_count(spark):
    lines = spark.createDataFrame([("a",), ("",), ("a",), ("﻿{}\r",)], "value string")
    records = topic_records(lines)
    rows = records.collect()
    assert [r.key for r in rows] == [b"0"] * 4
    assert sorted(r.value for r in rows) == sorted([b"a", b"", b"a", "﻿{}\r".encode("utf-8")])
    assert {r.topic for r in rows} == {"hotel-weather"}
    folder = os.path.join(tempfile.mkdtemp(prefix="pub-", dir="/tmp"), "out")
    assert publish(records, folder=folder) == 4


def test_offset_slice(spark):
    t = topic_df(spark)
    assert offset_slice(t).count() == 8
    assert offset_slice(t, {"hotel-weather": {0: 2}}, {"hotel-weather": {0: 5}}).count() == 3
    assert offset_slice(t, {"other": {0: 6}}, "latest").count() == 8
    assert offset_slice(t, {"hotel-weather": {0: -2}}, {"hotel-weather": {0: -1}}).count() == 8


def test_kafka_options():
    assert offsets_option("earliest", "t") == "earliest"
    assert offsets_option({"t": {0: 5, 1: -2}}, "t") == '{"t": {"0": 5, "1": -2}}'
    assert PRODUCER_OPTIONS["kafka.acks"] == "all" and PRODUCER_OPTIONS["kafka.retries"] == "5"
