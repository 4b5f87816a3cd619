"""The physical plans have the shape the scale design relies on."""

import os

from stayaudit import queries as Q
from stayaudit.functions.dates import read_date
from stayaudit.plans.bookings import booking_dedup, invalid_bookings


def _formatted(df):
    import contextlib
    import io

    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_gap_scan_reads_only_the_needed_columns(spark, data_dir):
    plan = _formatted(Q.booking_gaps(spark, os.path.join(data_dir, "sf0.001")))
    read_schemas = [line for line in plan.splitlines() if "ReadSchema" in line]
    assert read_schemas
    for line in read_schemas:
        assert "date_time" not in line and "user_id" not in line
        assert "srch_ci" in line and "hotel_id" in line


def test_no_task_gathers_the_bookings_of_a_hotel_and_day(spark, data_dir):
    plan = _formatted(Q.booking_gaps(spark, os.path.join(data_dir, "sf0.001")))
    windows = [line for line in plan.splitlines() if line.startswith("Arguments: [lag(")]
    # The only window runs over the days of a hotel, after its bookings are aggregated by day;
    # the bookings themselves are dealt out by all their columns.
    assert len(windows) == 1 and plan.count(") Window") == 1
    assert plan.index("SortAggregate") < plan.index(") Window")
    assert "BroadcastNestedLoopJoin" not in plan and "CartesianProduct" not in plan


def test_no_python_in_the_hot_paths(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    for q in (Q.booking_gaps, Q.idle_hotel_report, Q.count_by_country, Q.hotel_weather_load, Q.geohash_mismatch):
        plan = _formatted(q(spark, folder))
        assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_reports_aggregate_before_joining(spark, data_dir):
    plan = _formatted(Q.count_by_country(spark, os.path.join(data_dir, "sf0.001")))
    assert "CartesianProduct" not in plan
    # Both join inputs are aggregates: partial and final aggregation on each side.
    assert plan.count("HashAggregate") >= 4


def test_dates_laid_out_as_usual_are_still_checked(spark):
    texts = {"2016-02-29": "2016-02-29", "2016-02-30": None, "2016-12-3T": None, "2016-12-3 ": "2016-12-03", " 2016-12-3": "2016-12-03", "2016-12- 3": None,
             "+016-12-03": None, "-016-12-03": None, "2016-1-03T": None, "2016-1x-03": None, "2016-12-0x": None, "2016-12-٠٣": None, "0001-01-01": "0001-01-01", "2016-12-031": None}
    rows = spark.createDataFrame([(t,) for t in texts], "text string").select("text", read_date("text").cast("string").alias("day"))
    assert {r.text: r.day for r in rows.collect()} == texts


def test_versions_are_compared_with_each_column_once(spark):
    """Tasks sort what is compared, so a column that stands in it twice takes memory twice."""
    bookings = spark.createDataFrame([(1, "a", "f", "x"), (1, "b", "e", "y"), (1, "b", "f", "w"), (1, "b", "f", "z")], "id long, date_time string, source_file string, srch_ci string")
    current = booking_dedup(bookings)
    assert [tuple(r) for r in current.collect()] == [(1, "b", "f", "z")]
    plan = current._jdf.queryExecution().analyzed().toString()
    assert plan.count("date_time, date_time#") == 1 and plan.count("source_file, source_file#") == 1


def test_gaps_are_worked_out_once_for_bookings_with_their_hotel(spark, data_dir):
    plan = _formatted(Q.valid_bookings_with_hotel(spark, os.path.join(data_dir, "sf0.001")))
    assert plan.count(") Window") == 1


def test_gap_evidence_decodes_the_topic_once(spark, data_dir):
    """The topic is read for the hotels' cells, which are then kept; joins only read these."""
    evidence = Q.idle_gap_evidence(spark, os.path.join(data_dir, "sf0.001"))
    assert not [f for f in evidence.inputFiles() if "hotel_weather_topic" in f]


def test_weather_by_area_shuffles_no_texts_of_records(spark, data_dir):
    plan = _formatted(Q.checkin_weather_by_area(spark, os.path.join(data_dir, "sf0.001")))
    dealt = [line for line in plan.splitlines() if line.startswith("Arguments: hashpartitioning")]
    assert not [line for line in dealt if "Address" in line]
    # Hotels' days meet the cells of all sizes at once.
    assert sum("substring(cell" in line for line in dealt) == 1 and plan.count(") Window") == 3


def test_gaps_are_worked_out_once_for_the_sizes_of_printouts(spark, data_dir):
    sizes = Q.result_row_counts(spark, os.path.join(data_dir, "sf0.001"))
    assert not [f for f in sizes.inputFiles() if "bookings.parquet" in f]
