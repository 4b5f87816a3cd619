"""A keyed table that is merged when read, so a batch reads nothing of what came before it.

Sums, latest records and distinct rows can be worked out in parts: ``combine``
sums up a batch, and combines such summaries in the same way. Each batch
therefore only adds a part of its own, as large as the batch, and a reader
combines the parts.

To keep these few, every 16 parts of a size are also written as one of the next
size. A table of n batches is then read from at most 15 parts of each size
(1, 16, 256, ...), and a row is rewritten once for each size. Every part has a
folder named for its batches. A batch that runs again replaces its own parts
with equal ones, which changes nothing.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Parts of a size that make up one of the next size.
FOLD = 16


def parts(batches: int, fold: int = FOLD) -> list[tuple[int, int]]:
    """First and last batch of the parts that hold batches 0 to ``batches`` - 1, the newest first."""
    found, size = [], 1
    while batches:
        while batches % (size * fold):
            found.append((batches - size, batches - 1))
            batches -= size
        size *= fold
    return found


def _folder(path: str, part: tuple[int, int]) -> str:
    return f"{path}/batches-{part[0]}-to-{part[1]}"


def add_batch(rows: DataFrame, batch_id: int, path: str, combine: Callable[[DataFrame], DataFrame], fold: int = FOLD) -> None:
    """Add the rows of batch ``batch_id`` (0, 1, 2, ...) to the table at ``path``.

    ``combine`` returns rows that it can take again, and
    combine(combine(a) + b) must equal combine(a + b).
    """
    spark, size = rows.sparkSession, 1
    combine(rows).write.mode("overwrite").parquet(_folder(path, (batch_id, batch_id)))
    while (batch_id + 1) % (size * fold) == 0:
        end = batch_id + 1
        smaller = [_folder(path, (last - size, last - 1)) for last in range(end, end - size * fold, -size)]
        size *= fold
        combine(spark.read.parquet(*smaller)).write.mode("overwrite").parquet(_folder(path, (end - size, batch_id)))
    # Written last, so that readers never look for a part that isn't there yet.
    spark.range(1).select(F.lit(batch_id + 1).alias("batches")).write.mode("overwrite").parquet(f"{path}/seen")


def read_merged(spark: SparkSession, path: str, combine: Callable[[DataFrame], DataFrame], fold: int = FOLD) -> DataFrame:
    """The table's rows over all batches so far; a table without a batch is a path that isn't found."""
    batches = spark.read.parquet(f"{path}/seen").first().batches
    held = parts(batches, fold)
    rows = spark.read.parquet(*[_folder(path, p) for p in held])
    return rows if len(held) == 1 else combine(rows)  # a single part was combined when it was written
