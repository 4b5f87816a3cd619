"""The audit job: gaps and split, topic decode, three reports and the yearly export.

The job reads each input once. The decoded topic is checkpointed as the run's
snapshot, so every report sees the same records even if the topic grows
while the job runs; the gaps are persisted and feed both the reports and the
export. Reports are written as one table in the run folder, printed from
there in full, and returned.
"""

from __future__ import annotations

import gzip
import io
import shutil
import sys
from collections.abc import Callable, Iterator
from typing import TextIO

import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..workspace import reliable_checkpoint, written
from .bookings import DEFAULT_HI, DEFAULT_LO, booking_gaps, is_invalid_gap, split_sets
from .export import export_valid
from .hotels import hotel_weather
from .publish import topic_records
from .reports import IDLE_COLUMNS, count_by_city, count_by_country, idle_hotel_report, keyed_hotels

REPORT_COLUMNS = ["report"] + IDLE_COLUMNS[:-1] + ["date_diff_col", "row_count"]


def combine_reports(idle: DataFrame, by_country: DataFrame, by_city: DataFrame) -> DataFrame:
    """The three reports as one table with a ``report`` label."""
    def shaped(df: DataFrame, label: str) -> DataFrame:
        cols = []
        for c in REPORT_COLUMNS[1:]:
            if c in df.columns:
                cols.append(F.col(c))
            else:
                kind = "int" if c == "date_diff_col" else ("bigint" if c == "row_count" else "string")
                cols.append(F.lit(None).cast(kind).alias(c))
        return df.select(F.lit(label).alias("report"), *cols)

    return shaped(idle, "idle").unionByName(shaped(by_country, "country")).unionByName(shaped(by_city, "city"))


def print_report(df: DataFrame, title: str, out: TextIO, max_rows: int | None = None) -> None:
    """Print the rows with untruncated cells, streaming one partition at a time.

    Unlike ``show(n)``, rows are never gathered on the driver all at once;
    ``max_rows`` caps the printout, and by default every row is printed.
    Tasks lay out the lines and compress them. Rows that differ in their last
    column alone stand together, so a hotel's long texts hardly count again.
    """
    print(f"== {title}", file=out)
    print(" | ".join(df.columns), file=out)
    rows = df.limit(max_rows) if max_rows is not None else df
    *shared, last = df.columns
    together = rows.groupBy(*shared).agg(F.collect_list(F.struct(last)).alias("_last"))
    for packed in together.mapInArrow(_packed_lines, "lines binary").toLocalIterator():
        with gzip.open(io.BytesIO(packed.lines), "rt", encoding="utf-8", newline="") as lines:
            shutil.copyfileobj(lines, out)


def _packed_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The printed lines of each batch, compressed; a row's last column lists the values that end its lines."""
    for batch in batches:
        packed = io.BytesIO()
        with gzip.open(packed, "wt", encoding="utf-8", newline="") as lines:
            for *shared, last in zip(*[column.to_pylist() for column in batch.columns]):
                for value in last:
                    print(" | ".join("null" if v is None else str(v) for v in (*shared, *value.values())), file=lines)
        yield pa.RecordBatch.from_pydict({"lines": [packed.getvalue()]})


# Printed reports: label in the reports table, title, and printed columns.
PRINTOUTS = [
    ("idle", "Hotels with 2 to 30 days between arrivals", IDLE_COLUMNS),
    ("country", "Joined valid rows by country", ["Country", "row_count"]),
    ("city", "Joined valid rows by city", ["City", "row_count"]),
]


def run_audit(
    spark: SparkSession,
    bookings: DataFrame,
    records: DataFrame,
    export_path: str,
    reports_path: str,
    out: TextIO | None = sys.stdout,
    lo: int = DEFAULT_LO,
    hi: int = DEFAULT_HI,
    max_rows: int | None = None,
) -> DataFrame:
    """Run the whole audit; return the three reports as one labelled table."""
    hotels = reliable_checkpoint(hotel_weather(records))
    gaps = booking_gaps(bookings).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        valid, invalid = split_sets(gaps, lo, hi)
        idle = idle_hotel_report(invalid, hotels)
        by_country = count_by_country(valid, hotels)
        by_city = count_by_city(valid, hotels)
        combine_reports(idle, by_country, by_city).write.mode("overwrite").parquet(reports_path)
        export_valid(spark, valid, export_path)
    finally:
        gaps.unpersist()
    reports = spark.read.parquet(reports_path)
    if out is not None:
        for label, title, cols in PRINTOUTS:
            print_report(reports.where(F.col("report") == label).select(*cols), title, out, max_rows)
    return reports


def publish_and_audit(
    spark: SparkSession,
    lines: DataFrame,
    bookings: DataFrame,
    send: Callable[[DataFrame], int],
    read: Callable[[], DataFrame],
    export_path: str,
    reports_path: str,
    **settings,
) -> DataFrame:
    """Publish the loader's lines, then audit the bookings against all that the topic holds.

    ``send`` sends topic records and returns their number; ``read`` opens the topic
    once they are sent, so the snapshot that the audit takes has them. Returns the
    audit's reports and one row 'published' with that number.
    """
    sent = send(topic_records(lines))
    reports = run_audit(spark, bookings, read(), export_path, reports_path, **settings)
    published = spark.range(1).select(F.lit("published").alias("report"), F.lit(sent).cast("long").alias("row_count"))
    return reports.unionByName(published, allowMissingColumns=True)


def result_row_counts(gaps: DataFrame, hotels: DataFrame, lo: int = DEFAULT_LO, hi: int = DEFAULT_HI) -> DataFrame:
    """Sizes of the printouts: invalid bookings, country groups and city groups.

    All three come from one count of gaps per hotel. It is far smaller than the
    bookings and kept, so these are shuffled once however many sizes are asked for.
    """
    gap = F.col("date_diff_col")
    invalid = is_invalid_gap(gap, lo, hi)
    per_hotel = written(gaps.groupBy("hotel_id").agg(
        F.count_if(invalid).alias("_invalid"), F.count_if(gap.isNotNull() & ~invalid).alias("_valid")
    ), "hotel-gap-counts")
    with_valid = per_hotel.where(F.col("hotel_id").isNotNull() & (F.col("_valid") > 0)).select("hotel_id")
    places = keyed_hotels(hotels).select(F.col("_hotel_key").alias("hotel_id"), "Country", "City").distinct()
    # Structs are counted, as these aren't null where a name is.
    groups = with_valid.join(places, "hotel_id").agg(
        F.count_distinct(F.struct("Country")).alias("country_groups"), F.count_distinct(F.struct("City")).alias("city_groups"))
    return per_hotel.agg(F.coalesce(F.sum("_invalid"), F.lit(0)).cast("long").alias("invalid_count")).crossJoin(groups)
