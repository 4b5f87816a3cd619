"""The yearly export of valid bookings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.dates import read_date
from ..sources.avro import read_yearly, write_yearly
from .bookings import booking_gaps, valid_bookings

EXPORT_SCHEMA = T.StructType(
    [
        T.StructField("hotel_id", T.LongType()),
        T.StructField("expedia_id", T.LongType()),
        T.StructField("srch_co", T.StringType()),
        T.StructField("date_diff_col", T.IntegerType()),
        T.StructField("srch_ci_month", T.IntegerType()),
        T.StructField("srch_ci_day", T.IntegerType()),
        T.StructField("srch_ci_year", T.IntegerType()),
    ]
)
EXPORT_COLUMNS = [f.name for f in EXPORT_SCHEMA.fields]


def export_rows(valid: DataFrame) -> DataFrame:
    """Valid rows with check-in month, day and year; srch_ci itself is dropped."""
    ci = read_date("srch_ci")
    return valid.select(
        "hotel_id", "expedia_id", "srch_co", "date_diff_col",
        F.month(ci).alias("srch_ci_month"),
        F.dayofmonth(ci).alias("srch_ci_day"),
        F.year(ci).alias("srch_ci_year"),
    )


def export_valid(spark: SparkSession, valid: DataFrame, path: str) -> DataFrame:
    """Replace ``path`` with the valid rows as Avro, one folder per check-in year.

    Returns the rows as read back. Rerunning on the same input leaves the same
    folder content, since the write replaces the folder as a whole.
    """
    write_yearly(export_rows(valid), path, "srch_ci_year")
    return read_yearly(spark, path, EXPORT_SCHEMA).select(*EXPORT_COLUMNS)


def export_changes(bookings: DataFrame, arrived: Column) -> DataFrame:
    """What a reader of the export without the ``arrived`` rows has to withdraw and to add.

    Returns the distinct export rows whose number of copies differs, with ``change``
    ('added' or 'withdrawn') and ``copies``.

    A hotel's gaps depend on its own bookings only. So both exports are worked out
    for the hotels of the new rows alone, and the difference is a signed count.
    """
    touched = bookings.where(arrived).select(F.col("hotel_id").alias("_hotel")).distinct()
    rows = bookings.join(touched, F.col("hotel_id").eqNullSafe(F.col("_hotel")), "left_semi")
    signed = lambda part, sign: export_rows(valid_bookings(booking_gaps(part))).withColumn("_copies", F.lit(sign))
    counts = signed(rows, 1).unionByName(signed(rows.where(~arrived), -1)).groupBy(*EXPORT_COLUMNS).agg(F.sum("_copies").alias("_copies"))
    return counts.where("_copies != 0").select(
        *EXPORT_COLUMNS, F.when(F.col("_copies") > 0, "added").otherwise("withdrawn").alias("change"), F.abs("_copies").alias("copies"))


def changes_of_file(bookings: DataFrame, newest: str | None = None) -> DataFrame:
    """The export changes that one booking file brings, by default the file that sorts last by name."""
    if newest is None:
        newest = bookings.agg(F.max("source_file")).first()[0]
    return export_changes(bookings, F.col("source_file") == F.lit(newest))


def apply_changes(changes: DataFrame) -> DataFrame:
    """The export that all changes so far add up to, with as many copies of each row as it has."""
    signed = F.when(F.col("change") == "added", F.col("copies")).otherwise(-F.col("copies"))
    held = changes.groupBy(*EXPORT_COLUMNS).agg(F.sum(signed).alias("_copies")).where("_copies > 0")
    return held.select(*EXPORT_COLUMNS, F.explode(F.sequence(F.lit(1), "_copies")).alias("_copy")).drop("_copy")
