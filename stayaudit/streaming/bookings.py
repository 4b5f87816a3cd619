"""Streaming jobs over arriving booking files.

Gaps depend on a hotel's whole history: a late booking whose check-in sorts
before rows already seen changes the gap of the row after it. Each micro-batch
therefore appends to a history partitioned by check-in month and rewrites only
the months whose gaps it can have changed. The blocks themselves are counted in
a table beside the history. The current bookings keyed by id are merged when
read (``operators.merged``).
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ..operators.buckets import DEFAULT_BUCKETS, key_bucket, overwrite_partitions
from ..operators.merged import add_batch, read_merged
from ..plans.bookings import booking_dedup, booking_gaps
from ..plans.export import EXPORT_COLUMNS, EXPORT_SCHEMA, apply_changes, export_changes
from ..sources.avro import AVRO

#: Booking rows that a task of the export stream should hold, about 100 MB when sorted.
TASK_ROWS = 400_000


def _run(stream: DataFrame, checkpoint: str, handler, trigger: dict | None) -> StreamingQuery:
    return (
        stream.writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(handler)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def _month(srch_ci):
    """The month partition of a check-in: its first seven characters, behind a letter.

    Every row of a (hotel, check-in) block lands in the same partition. The
    letter keeps the value non-empty (an empty value would share the null
    partition) and textual when the folder is read back.
    """
    return F.concat(F.lit("m"), F.coalesce(F.substring(srch_ci.cast("string"), 1, 7), F.lit("")))


def _add_block_rows(blocks: DataFrame) -> DataFrame:
    return blocks.groupBy("hotel_id", "srch_ci").agg(F.sum("block_rows").alias("block_rows"))


def _months_to_refresh(new: DataFrame, blocks: DataFrame) -> list[str]:
    """Months of the blocks that the ``new`` rows are in, and of the next block after each."""
    hotels = new.select(F.col("hotel_id").alias("_hotel")).distinct()
    booked = blocks.join(hotels, F.col("hotel_id").eqNullSafe(F.col("_hotel")), "left_semi").select("hotel_id", "srch_ci")
    # Grouping matches null keys, which a join would not.
    marked = booked.unionByName(new.select("hotel_id", "srch_ci", F.lit(True).alias("_new")), allowMissingColumns=True)
    marked = marked.groupBy("hotel_id", "srch_ci").agg(F.max("_new").alias("_new"))
    by_hotel = Window.partitionBy("hotel_id").orderBy(F.col("srch_ci").asc_nulls_first())
    hit = marked.withColumn("_follows", F.lag("_new").over(by_hotel)).where("_new OR _follows")
    return [r.month for r in hit.select(_month(F.col("srch_ci")).alias("month")).distinct().collect()]


def update_gaps(batch: DataFrame, batch_id: int, history: str, gaps_table: str) -> None:
    """Merge one batch of booking rows and refresh only the gaps it can have changed.

    A new row at (hotel, check-in c) can change the gaps in the block of c and
    in the next block after c, nothing else. History and gaps are partitioned
    by check-in month, so the batch rewrites only the months holding those
    blocks, and reads no other part of the history. Their number doesn't grow
    with the hotels or bookings; large months are written as several files.
    Each block's predecessor comes from the block table, which is merged when
    read (``operators.merged``), so each batch only adds its own blocks.
    Replaying a batch leaves all tables as they were.
    """
    spark = batch.sparkSession
    rows = batch.select("hotel_id", "id", "srch_ci", "srch_co", _month(F.col("srch_ci")).alias("month"),
                        F.lit(batch_id).cast("long").alias("batch"))
    overwrite_partitions(rows, history, ["month", "batch"])
    seen = spark.read.schema(rows.schema).parquet(history)
    arrived = F.col("batch") == batch_id
    new = seen.where(arrived)
    add_batch(new.select("hotel_id", "srch_ci", F.lit(1).cast("long").alias("block_rows")), batch_id, f"{history}_blocks", _add_block_rows)
    if new.isEmpty():
        return
    blocks = None  # the first rows are a history of their own
    if not seen.where(~arrived).isEmpty():
        blocks = read_merged(spark, f"{history}_blocks", _add_block_rows)
        seen = seen.where(F.col("month").isin(_months_to_refresh(new, blocks)))
    gaps = booking_gaps(seen, blocks=blocks).withColumn("month", _month(F.col("srch_ci")))
    overwrite_partitions(gaps, gaps_table, ["month"])


def keep_gaps_current(bookings: DataFrame, history: str, gaps_table: str, checkpoint: str,
                      trigger: dict | None = None, after_batch=None) -> StreamingQuery:
    """Keep ``gaps_table`` equal to the gaps over every booking row seen so far.

    ``after_batch(batch_id)`` runs once a batch's gaps are written, for
    reports that derive from them.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        update_gaps(batch, batch_id, history, gaps_table)
        if after_batch:
            after_batch(batch_id)

    return _run(bookings, checkpoint, handle, trigger)


def keep_current_bookings(bookings: DataFrame, table: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Merge each batch of booking rows into a table with one current version per id."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        add_batch(batch, batch_id, table, booking_dedup)

    return _run(bookings, checkpoint, handle, trigger)


def current_bookings(spark, table: str) -> DataFrame:
    """The latest version of every booking seen so far."""
    return read_merged(spark, table, booking_dedup)


def current_gaps(spark, gaps_table: str) -> DataFrame:
    """The rows of a gaps table, without its partition columns."""
    from ..plans.bookings import GAP_COLUMNS

    return spark.read.parquet(gaps_table).select(*GAP_COLUMNS)


def _parts(rows: DataFrame) -> int:
    """How many parts of at most ``TASK_ROWS`` rows, if even, ``rows`` make."""
    return max(1, math.ceil(rows.count() / TASK_ROWS))


def _bucket_groups(sizes: dict[int, int], most: int) -> list[list[int]]:
    """Buckets, given with their rows, in groups of at most ``most`` rows; a larger bucket is a group of its own.

    Without buckets there is one empty group.
    """
    groups, held = [[]], 0
    for bucket, rows in sorted(sizes.items()):
        if groups[-1] and held + rows > most:
            groups.append([])
            held = 0
        groups[-1].append(bucket)
        held += rows
    return groups


def export_valid_stream(bookings: DataFrame, history: str, export_path: str, checkpoint: str,
                        buckets: int = DEFAULT_BUCKETS, trigger: dict | None = None) -> StreamingQuery:
    """Append what each batch of bookings changes in the yearly export to its folders.

    A late booking can change the gap, and so the verdict, of a row exported before.
    So a batch adds rows and withdraws others (``plans.export.export_changes``), and
    the changes so far add up to the export (``current_export``). They are worked out
    from the history up to the batch and go to ``srch_ci_year=Y/batch=K/bucket=B``
    folders replaced as a whole, so a replayed batch writes the same rows.

    Hotels don't depend on each other, so their buckets are worked through in groups
    of ``TASK_ROWS`` bookings for each task that runs at a time. What a task sorts
    then stays level while the history grows, unless a single bucket is larger than
    that. A batch's changes appear group by group, each hotel's all at once.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = batch.select("hotel_id", "id", "srch_ci", "srch_co", key_bucket(F.col("hotel_id"), buckets).alias("bucket"), F.lit(batch_id).cast("long").alias("batch"))
        # In ranges, tasks write to few folders each, and a large bucket is split.
        dealt = rows.repartitionByRange(_parts(rows), "bucket", "hotel_id", "srch_ci", "id")
        dealt.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("bucket", "batch").parquet(history)
        arrived = F.col("batch") == batch_id
        known = spark.read.schema(rows.schema).parquet(history).where(F.col("batch") <= batch_id)
        sizes = known.groupBy("bucket").agg(F.count(F.lit(1)).alias("rows"), F.max(arrived).alias("touched")).where("touched").collect()
        at_once = min(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
        for group in _bucket_groups({r.bucket: r.rows for r in sizes}, TASK_ROWS * at_once):
            changes = export_changes(known.where(F.col("bucket").isin(group)), arrived).select(
                "*", F.lit(batch_id).cast("long").alias("batch"), key_bucket(F.col("hotel_id"), buckets).alias("bucket"))
            writer = changes.hint("rebalance", "srch_ci_year", "bucket").write.format(AVRO).mode("overwrite")
            writer.option("partitionOverwriteMode", "dynamic").partitionBy("srch_ci_year", "batch", "bucket").save(export_path)

    return _run(bookings, checkpoint, handle, trigger)


def current_export(spark, export_path: str) -> DataFrame:
    """The valid bookings that the export's changes add up to."""
    extra = [T.StructField("change", T.StringType()), T.StructField("copies", T.LongType()), T.StructField("batch", T.LongType()), T.StructField("bucket", T.IntegerType())]
    changes = spark.read.format(AVRO).schema(T.StructType(EXPORT_SCHEMA.fields + extra)).load(export_path)
    # A batch has each row once at most, so these parts are even.
    return apply_changes(changes.repartition(_parts(changes), *EXPORT_COLUMNS))
