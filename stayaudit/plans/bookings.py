"""Booking plans: check-in gaps, the valid/invalid split and booking-level audits.

All functions take the booking rows of the Avro scan (``sources.avro.avro_rows``
or ``sources.avro.read_booking_folder``) and return lazy DataFrames.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.dates import is_standard_date_text, read_date, utc_date
from ..operators.previous import order_within_groups

GAP_COLUMNS = ["hotel_id", "expedia_id", "srch_ci", "srch_co", "date_diff_col"]
# An invalid gap is one of 2 to 30 days between consecutive check-ins.
DEFAULT_LO, DEFAULT_HI = 2, 30


def is_invalid_gap(gap: Column, lo: int = DEFAULT_LO, hi: int = DEFAULT_HI) -> Column:
    return gap.between(lo, hi)


def validity(gap: Column, lo: int = DEFAULT_LO, hi: int = DEFAULT_HI) -> Column:
    """'invalid' for lo..hi, 'valid' for any other non-null gap, null for no gap."""
    return F.when(gap.isNull(), F.lit(None).cast("string")).when(
        is_invalid_gap(gap, lo, hi), F.lit("invalid")
    ).otherwise(F.lit("valid"))


def _ordered_bookings(bookings: DataFrame, carry: list[str] | None = None, blocks: DataFrame | None = None):
    rows = bookings.select("hotel_id", F.col("id").alias("expedia_id"), "srch_ci", "srch_co", *(carry or []))
    return order_within_groups(rows, "hotel_id", "srch_ci", ["srch_co", "expedia_id"], blocks)


def booking_gaps(bookings: DataFrame, carry: list[str] | None = None, blocks: DataFrame | None = None) -> DataFrame:
    """Days since the previous check-in at the same hotel, for every booking row.

    Within each hotel (null hotel_ids together) rows are ordered by srch_ci,
    srch_co (stored text, nulls first) and id. The gap is null on a hotel's
    first row and when either check-in does not read as a date; unpadded
    dates sort as text, so a gap can be negative. ``carry`` names input
    columns to keep alongside. ``blocks`` (hotel_id, srch_ci, block_rows) of a
    larger history lets ``bookings`` hold only some whole (hotel, check-in)
    blocks of that history; see ``operators.previous``.
    """
    ordered = _ordered_bookings(bookings, carry, blocks).rows
    gap = F.datediff(read_date("srch_ci"), read_date("prev_order"))
    return ordered.select("hotel_id", "expedia_id", "srch_ci", "srch_co", gap.alias("date_diff_col"), *(carry or []))


def booking_split(gaps: DataFrame, lo: int = DEFAULT_LO, hi: int = DEFAULT_HI) -> DataFrame:
    """Gapped rows with ``validity``: 'invalid' for lo..hi days, 'valid' otherwise.

    Rows without a gap are in neither set; valid is not "all but invalid".
    """
    return gaps.where(F.col("date_diff_col").isNotNull()).withColumn(
        "validity", validity(F.col("date_diff_col"), lo, hi)
    )


def valid_bookings(gaps: DataFrame, lo: int = DEFAULT_LO, hi: int = DEFAULT_HI) -> DataFrame:
    gap = F.col("date_diff_col")
    return gaps.where((gap < lo) | (gap > hi)).select(*GAP_COLUMNS)


def invalid_bookings(gaps: DataFrame, lo: int = DEFAULT_LO, hi: int = DEFAULT_HI) -> DataFrame:
    return gaps.where(is_invalid_gap(F.col("date_diff_col"), lo, hi)).select(*GAP_COLUMNS)


def split_sets(gaps: DataFrame, lo: int = DEFAULT_LO, hi: int = DEFAULT_HI) -> tuple[DataFrame, DataFrame]:
    """The valid and the invalid set as two DataFrames, valid first."""
    return valid_bookings(gaps, lo, hi), invalid_bookings(gaps, lo, hi)


def ungapped_bookings(bookings: DataFrame) -> DataFrame:
    """Rows in neither set, with why the gap is missing.

    Reasons, first that applies: checkin_unreadable, first_at_hotel,
    previous_unreadable.
    """
    rows = _ordered_bookings(bookings).rows
    own = read_date("srch_ci")
    prev = read_date("prev_order")
    reason = (
        F.when(own.isNull(), F.lit("checkin_unreadable"))
        .when(~F.col("has_previous"), F.lit("first_at_hotel"))
        .when(prev.isNull(), F.lit("previous_unreadable"))
    )
    return rows.select("hotel_id", "expedia_id", "srch_ci", "srch_co", reason.alias("reason")).where(
        F.col("reason").isNotNull()
    )


def gap_histogram(gaps: DataFrame) -> DataFrame:
    """Bookings per gap length in days, the missing gap included."""
    return gaps.groupBy("date_diff_col").agg(F.count(F.lit(1)).alias("bookings")).withColumn(
        "validity", validity(F.col("date_diff_col"))
    )


def hotel_gap_summary(gaps: DataFrame, lo: int = DEFAULT_LO, hi: int = DEFAULT_HI) -> DataFrame:
    """Per hotel: bookings, valid, invalid and ungapped counts and gap statistics."""
    gap = F.col("date_diff_col")
    inv = is_invalid_gap(gap, lo, hi)
    return gaps.groupBy("hotel_id").agg(
        F.count(F.lit(1)).alias("bookings"),
        F.count_if(gap.isNotNull() & ~inv).alias("valid"),
        F.count_if(inv).alias("invalid"),
        F.count_if(gap.isNull()).alias("ungapped"),
        F.min(gap).alias("min_gap"),
        F.max(gap).alias("max_gap"),
        F.avg(gap).cast("double").alias("mean_gap"),
    )


def top_idle_hotels(gaps: DataFrame, k: int = 10, lo: int = DEFAULT_LO, hi: int = DEFAULT_HI) -> DataFrame:
    """The k hotels with the most bookings that follow an invalid gap.

    The per-hotel counts are one partial aggregation; the ranking keeps only
    the top k per partition before the single-partition merge, so the final
    step sees at most k rows per partition.
    """
    per_hotel = (
        gaps.where(F.col("hotel_id").isNotNull())
        .groupBy("hotel_id")
        .agg(
            F.count_if(is_invalid_gap(F.col("date_diff_col"), lo, hi)).alias("invalid_bookings"),
            F.count(F.lit(1)).alias("total_bookings"),
        )
        .where(F.col("invalid_bookings") > 0)
    )
    top = per_hotel.orderBy(F.col("invalid_bookings").desc(), F.col("hotel_id").asc()).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("invalid_bookings").desc(), F.col("hotel_id").asc()))
    return top.select(rank.cast("int").alias("hotel_rank"), "hotel_id", "invalid_bookings", "total_bookings")


def idle_runs(bookings: DataFrame, lo: int = DEFAULT_LO, hi: int = DEFAULT_HI) -> DataFrame:
    """Every streak of a hotel's consecutive bookings that each follow an invalid gap.

    Only the first row of a (hotel, check-in text) block can have a non-zero
    gap, and a run can only pass through a block of exactly one row. So runs
    are found on the small block table: a block extends the run of the block
    before it when both open with an invalid gap and the one before holds a
    single row.
    """
    blocks = _ordered_bookings(bookings).blocks.where(F.col("hotel_id").isNotNull())
    gap = F.datediff(read_date("srch_ci"), read_date("prev_order"))
    blocks = blocks.withColumn("gap", gap).withColumn("inv", F.coalesce(is_invalid_gap(F.col("gap"), lo, hi), F.lit(False)))
    w = Window.partitionBy("hotel_id").orderBy("block_index")
    prev_inv = F.lag("inv").over(w)
    prev_rows = F.lag("block_rows").over(w)
    continues = F.col("inv") & F.coalesce(prev_inv, F.lit(False)) & (F.coalesce(prev_rows, F.lit(0)) == 1)
    starts = F.col("inv") & ~continues
    runs = (
        blocks.withColumn("_starts", starts.cast("int"))
        .withColumn("run_id", F.sum("_starts").over(w.rowsBetween(Window.unboundedPreceding, 0)))
        .where("inv")
    )
    return runs.groupBy("hotel_id", "run_id").agg(
        F.count(F.lit(1)).alias("longest_run"),
        F.sum("gap").cast("long").alias("run_days"),
        F.min_by("srch_ci", "block_index").alias("run_start"),
        F.max_by("srch_ci", "block_index").alias("run_end"),
    )


def longest_idle_run(bookings: DataFrame, lo: int = DEFAULT_LO, hi: int = DEFAULT_HI) -> DataFrame:
    """Per hotel, its longest streak of bookings that each follow an invalid gap; the first of equally long ones."""
    best = Window.partitionBy("hotel_id").orderBy(F.col("longest_run").desc(), F.col("run_id").asc())
    return (
        idle_runs(bookings, lo, hi).withColumn("_r", F.row_number().over(best))
        .where(F.col("_r") == 1)
        .select("hotel_id", "longest_run", "run_days", "run_start", "run_end")
    )


def booking_quarantine(bookings: DataFrame) -> DataFrame:
    """Rows whose keys or dates cannot be audited, each with its first reason."""
    ci, co = read_date("srch_ci"), read_date("srch_co")
    reason = (
        F.when(F.col("hotel_id").isNull(), F.lit("null_hotel_id"))
        .when(F.col("srch_ci").isNull(), F.lit("null_checkin"))
        .when(ci.isNull(), F.lit("unreadable_checkin"))
        .when(~is_standard_date_text("srch_ci"), F.lit("nonstandard_checkin"))
        .when(co.isNull(), F.lit("bad_checkout"))
        .when(co < ci, F.lit("checkout_before_checkin"))
    )
    return bookings.select("id", "hotel_id", "srch_ci", "srch_co", "source_file", reason.alias("reason")).where(
        F.col("reason").isNotNull()
    )


def booking_dedup(bookings: DataFrame) -> DataFrame:
    """One row per booking id: the version with the latest date_time, then source_file.

    Versions that tie on both are told apart by the whole row, so the choice
    is the same on every run. ``max`` over a struct is a two-phase
    aggregation: each task keeps one candidate per id before the shuffle, so
    an id with many versions never gathers all of them in one place. Tasks sort
    whole rows for that, so these are first dealt out in parts of even size,
    however large the pieces are that the input is read in.
    """
    # The id is the group's, and each other column stands once in what is compared: tasks sort by id what they hold.
    order = ["date_time", "source_file"]
    others = [c for c in bookings.columns if c not in ("id", *order)]
    dealt = bookings.hint("rebalance", F.col("id"), F.col("date_time"))
    best = dealt.groupBy("id").agg(F.max(F.struct(*order, *others)).alias("_best"))
    return best.select("id", "_best.*").select(*bookings.columns)


def stay_length_stats(bookings: DataFrame) -> DataFrame:
    """Per hotel: stay lengths in nights, with unreadable, zero and negative stays counted."""
    nights = F.datediff(read_date("srch_co"), read_date("srch_ci"))
    return (
        bookings.where(F.col("hotel_id").isNotNull())
        .withColumn("nights", nights)
        .groupBy("hotel_id")
        .agg(
            F.count(F.lit(1)).alias("bookings"),
            F.count("nights").alias("readable"),
            F.count_if(F.col("nights") == 0).alias("zero"),
            F.count_if(F.col("nights") < 0).alias("negative"),
            F.avg("nights").cast("double").alias("mean_nights"),
            F.max("nights").alias("max_nights"),
        )
    )


def lead_days(bookings: DataFrame) -> DataFrame:
    """Rows whose check-in reads, with lead_days from the UTC booking date to check-in."""
    ci = read_date("srch_ci")
    return bookings.withColumn("lead_days", F.datediff(ci, utc_date("date_time"))).where(ci.isNotNull())


def booking_lead_time_by_channel(bookings: DataFrame) -> DataFrame:
    """Days from booking to check-in per marketing channel."""
    return lead_days(bookings).groupBy("channel").agg(
        F.count(F.lit(1)).alias("bookings"),
        F.avg("lead_days").cast("double").alias("mean_lead_days"),
        F.min("lead_days").alias("min_lead_days"),
        F.max("lead_days").alias("max_lead_days"),
        F.count_if(F.col("lead_days") < 0).alias("negative"),
    )


def input_file_audit(booking_table: DataFrame) -> DataFrame:
    """Per file of the booking folder: rows, whether the scan reads it, ids, repeats, time range.

    Whole rows are compared by a SHA-256 digest of their JSON form (nulls
    included), so the shuffle that finds distinct rows carries 32 bytes per
    row instead of the row; counts are two partial aggregations (per distinct
    row, then per file and id), so a large file is never held by one task.
    """
    from ..sources.avro import is_avro_file

    digest = F.sha2(F.to_json(F.struct(*[F.col(c) for c in booking_table.columns]), {"ignoreNullFields": "false"}), 256)
    per_row = booking_table.groupBy("source_file", "id", "date_time", digest.alias("_row")).agg(
        F.count(F.lit(1)).alias("_copies"))
    per_id = per_row.groupBy("source_file", "id").agg(
        F.sum("_copies").alias("_rows"),
        F.count(F.lit(1)).alias("_distinct_rows"),
        F.min("date_time").alias("_min"),
        F.max("date_time").alias("_max"),
    )
    return per_id.groupBy("source_file").agg(
        F.sum("_rows").cast("long").alias("total_rows"),
        F.first(is_avro_file(F.col("source_file"))).alias("is_read"),
        F.count("id").alias("distinct_ids"),
        (F.sum("_rows") - F.sum("_distinct_rows")).cast("long").alias("repeated_rows"),
        F.min("_min").alias("min_date_time"),
        F.max("_max").alias("max_date_time"),
    )
