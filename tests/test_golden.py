from pyspark.sql import functions as F

from stayaudit.plans import bookings as B
from stayaudit.plans import hotels as H
from stayaudit.plans import reports as R
from stayaudit.plans.audit import result_row_counts

from golden import EXPECTED_GAPS, booking_df, topic_df


def _gaps(spark):
    return B.booking_gaps(booking_df(spark))


def test_gaps_match_the_fixture(spark):
    got = {r.expedia_id: r.date_diff_col for r in _gaps(spark).collect()}
    assert got == EXPECTED_GAPS


def test_split_sets(spark):
    valid, invalid = B.split_sets(_gaps(spark))
    assert sorted(r.expedia_id for r in valid.collect()) == [2, 3, 6, 9, 13, 16]
    assert sorted(r.expedia_id for r in invalid.collect()) == [4, 5, 10, 11, 15]
    split = B.booking_split(_gaps(spark))
    assert split.count() == 11
    assert {r.validity for r in split.collect()} == {"valid", "invalid"}


def test_ungapped_reasons(spark):
    got = {r.expedia_id: r.reason for r in B.ungapped_bookings(booking_df(spark)).collect()}
    assert got == {1: "first_at_hotel", 7: "checkin_unreadable", 8: "previous_unreadable",
                   12: "first_at_hotel", 14: "first_at_hotel"}


def test_decoded_topic(spark):
    h = H.hotel_weather(topic_df(spark))
    assert h.count() == 8
    assert h.where(F.col("Id").isNull()).count() == 2
    assert {r.Id for r in h.collect()} == {"1", "2", "4", "5", "abc", None}


def test_idle_report(spark):
    _, invalid = B.split_sets(_gaps(spark))
    rows = R.idle_hotel_report(invalid, H.hotel_weather(topic_df(spark))).collect()
    assert sorted((r.Id, r.date_diff_col) for r in rows) == [("1", 2), ("1", 30), ("2", 5), ("4", 4)]
    assert list(rows[0].asDict()) == ["Id", "Name", "Country", "City", "Address", "Longitude", "Latitude",
                                     "GeoHash", "date_diff_col"]


def test_counts_measure_joined_pairs(spark):
    valid, _ = B.split_sets(_gaps(spark))
    hotels = H.hotel_weather(topic_df(spark))
    country = {r.Country: r.row_count for r in R.count_by_country(valid, hotels).collect()}
    city = {r.City: r.row_count for r in R.count_by_city(valid, hotels).collect()}
    assert country == {"FR": 6, "US": 1, "GB": 1}
    assert city == {"Paris": 7, None: 1}


def test_doubling_the_topic_doubles_counts_not_the_report(spark):
    valid, invalid = B.split_sets(_gaps(spark))
    once, twice = H.hotel_weather(topic_df(spark)), H.hotel_weather(topic_df(spark, copies=2))
    c1 = {r.Country: r.row_count for r in R.count_by_country(valid, once).collect()}
    c2 = {r.Country: r.row_count for r in R.count_by_country(valid, twice).collect()}
    assert c2 == {k: 2 * v for k, v in c1.items()}
    assert sorted(R.idle_hotel_report(invalid, once).collect()) == sorted(R.idle_hotel_report(invalid, twice).collect())


def test_result_row_counts(spark):
    row = result_row_counts(_gaps(spark), H.hotel_weather(topic_df(spark))).collect()[0]
    assert (row.invalid_count, row.country_groups, row.city_groups) == (5, 3, 2)


def test_result_row_counts_without_records_or_bookings(spark):
    none = H.hotel_weather(topic_df(spark)).limit(0)
    assert result_row_counts(_gaps(spark), none).collect() == [(5, 0, 0)]
    assert result_row_counts(_gaps(spark).limit(0), H.hotel_weather(topic_df(spark))).collect() == [(0, 0, 0)]


def test_records_without_names_are_one_group_each(spark):
    gaps = spark.createDataFrame([(1, 0), (1, 3), (1, 3), (2, 5), (None, 4), (None, 0), (3, None)], "hotel_id long, date_diff_col int")
    records = [f'{{"Id":"{i}"{names}}}' for i, names in ((1, ""), (1, ""), (1, ',"City":"A"'), (2, ',"City":"B"'), (3, ',"City":"C"'))]
    assert result_row_counts(gaps, H.hotel_weather(topic_df(spark, records))).collect() == [(4, 1, 2)]


def test_mistyped_field_voids_the_record_even_when_unused(spark):
    # Made-up message whose year has the wrong JSON type.
    bad = '{"Id":"1","Country":"FR","year":"x"}'
    valid, _ = B.split_sets(_gaps(spark))
    hotels = H.hotel_weather(topic_df(spark, [bad]))
    assert R.count_by_country(valid, hotels).count() == 0
    assert hotels.select("Country").collect()[0].Country is None


def test_audit_job_prints_every_row_in_full(spark):
    import io
    import os
    import tempfile

    from stayaudit.plans.audit import run_audit
    from golden import TOPIC_VALUES

    # A made-up hotel record with a very long address.
    long_address = "1 Rue A " + "x" * 3000
    values = TOPIC_VALUES + [TOPIC_VALUES[0].replace('"1 Rue A"', f'"{long_address}"')]
    work = tempfile.mkdtemp(prefix="audit-", dir="/tmp")
    out = io.StringIO()
    reports = run_audit(spark, booking_df(spark), topic_df(spark, values), f"{work}/valid", f"{work}/reports", out=out)
    text = out.getvalue()
    assert long_address in text
    assert text.count("\n") == 3 * 2 + reports.count()
    by_label = {r.report for r in reports.collect()}
    assert by_label == {"idle", "country", "city"}
    assert sorted(f for f in os.listdir(f"{work}/valid") if f.startswith("srch_ci_year=")) == [
        "srch_ci_year=2016", "srch_ci_year=2017"]
    hotels = H.hotel_weather(topic_df(spark, values))
    valid, invalid = B.split_sets(_gaps(spark))
    idle = sorted(tuple(r) for r in R.idle_hotel_report(invalid, hotels).collect())
    got_idle = sorted(tuple(r)[1:10] for r in reports.where("report = 'idle'").collect())
    assert got_idle == idle


def test_printing_sends_texts_that_rows_share_once(spark, monkeypatch):
    import io

    from pyspark.sql import functions as F

    from stayaudit.plans.audit import print_report

    df = spark.range(20).select(F.lit("1 Rue A").alias("Address"), F.lit(None).cast("string").alias("City"), F.expr("nullif(id, 19)").alias("gap"))
    sent, iterate = [], type(df).toLocalIterator
    monkeypatch.setattr(type(df), "toLocalIterator", lambda self: (sent.append(r) or r for r in iterate(self)))
    out = io.StringIO()
    print_report(df, "Gaps", out)
    expected = [f"1 Rue A | null | {gap}" for gap in [*range(19), "null"]]
    assert sorted(out.getvalue().splitlines()[2:]) == sorted(expected) and len(sent) == 1


def test_printed_lines_are_packed_before_they_are_sent(spark, monkeypatch):
    import io
    import pickle

    from pyspark.sql import functions as F

    from stayaudit.plans.audit import print_report

    df = spark.range(2000).select(F.concat(F.lit("Hôtel\r de la Gare, Rue du Marché "), F.col("id")).alias("Address"), F.lit(3).alias("gap"))
    sent, iterate = [], type(df).toLocalIterator
    monkeypatch.setattr(type(df), "toLocalIterator", lambda self: (sent.append(len(pickle.dumps(tuple(r)))) or r for r in iterate(self)))
    out = io.StringIO(newline="")
    print_report(df, "Gaps", out)
    assert sorted(out.getvalue().split("\n")[2:-1]) == sorted(f"Hôtel\r de la Gare, Rue du Marché {i} | 3" for i in range(2000))
    assert sum(sent) < len(out.getvalue()) / 4


def test_dimension_history_with_changes_inside_a_day(spark):
    import datetime

    base = datetime.datetime(2017, 3, 1, 8, 0)
    h = datetime.timedelta(hours=5)
    # Made-up records of one hotel: two changes on one day, a name that returns, a repeat.
    names = ["A", "A", "B", "A", "A", "C", "C", None, None, "A"]
    values = ['{"Id":"7","Name":%s,"Country":"FR"}' % ("null" if n is None else f'"{n}"') for n in names]
    rows = [(b"0", v.encode(), "t", 0, i, base + i * h, 0) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "key binary, value binary, topic string, partition int, offset bigint, "
                                     "timestamp timestamp, timestampType int")
    got = [(r.version, r.Name, r.records, r.valid_from, r.valid_to)
           for r in H.hotel_dimension_history(df).orderBy("version").collect()]
    expected, start = [], 0
    for i in range(1, len(names) + 1):
        if i == len(names) or names[i] != names[start]:
            expected.append((len(expected) + 1, names[start], i - start, base + start * h,
                             base + i * h if i < len(names) else None))
            start = i
    assert got == expected
