"""Previous value in a per-group order, without putting a whole group in one task.

The question "what is the previous row's order value within my group?" is
normally a ``lag`` over a window partitioned by the group. That sends every row
of a group to one task, so a hotel holding a third of all bookings would become
a single task holding a third of the data.

The rows are ordered by an order column first and tie columns after it. So the
previous row of a row that is not the first of its (group, order value) block
has the same order value, and the previous row of a block's first row is the
last row of the block before it, whose order value is the previous *distinct*
order value of the group. The ``lag`` therefore only needs one row per block.

That row is the block's smallest, so a partial aggregation finds it: each task
passes on one candidate a block, and no task ever sorts or holds a block, however
many rows share a group and an order value. All other rows are what is left once
the first rows are taken away, copy for copy.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Ordered:
    """Rows annotated with their position relative to the previous row.

    rows: the input columns plus ``prev_order`` (the previous row's order
        value, or null), ``has_previous`` (false for the group's first row) and
        ``opens_block`` (true for the first row of its (group, order value) block).
    blocks: one row per (group, order value) with ``block_rows``,
        ``prev_order``, ``has_previous`` and ``block_index`` (1, 2, ... in order).
    """

    rows: DataFrame
    blocks: DataFrame


def order_within_groups(
    df: DataFrame,
    group_col: str,
    order_col: str,
    tie_cols: list[str],
    blocks: DataFrame | None = None,
) -> Ordered:
    """Place each row after its predecessor in (order_col, *tie_cols) within group_col.

    Nulls sort first in every key and all null groups form one group. Rows
    equal in every key are ordered by their other columns, and repeated rows
    keep their multiplicity: exactly one row opens each block.

    ``blocks`` (group_col, order_col, block_rows) may give the block table of
    a larger history than ``df``: then ``df`` may hold only some whole blocks
    of a group, and each block's predecessor is still found in the history.
    """
    block = [group_col, order_col]
    others = [c for c in df.columns if c not in (*block, *tie_cols)]
    found = df.groupBy(*block).agg(F.count(F.lit(1)).alias("block_rows"), F.min(F.struct(*tie_cols, *others)).alias("_first"))
    if blocks is not None:
        # Grouping matches null keys, which a join would not.
        history = blocks.select(*block, "block_rows")
        found = history.unionByName(found.drop("block_rows"), allowMissingColumns=True).groupBy(*block).agg(
            F.max("block_rows").alias("block_rows"), F.max("_first").alias("_first"))
    by_group = Window.partitionBy(group_col).orderBy(F.col(order_col).asc_nulls_first())
    found = (
        found.withColumn("prev_order", F.lag(order_col).over(by_group))
        .withColumn("block_index", F.row_number().over(by_group))
        .withColumn("has_previous", F.col("block_index") > 1)
    )
    first = found.where(F.col("_first").isNotNull()).select(*block, "_first.*", "prev_order", "has_previous", F.lit(True).alias("opens_block"))
    later = df.exceptAll(first.select(*df.columns)).select(
        "*", F.col(order_col).alias("prev_order"), F.lit(True).alias("has_previous"), F.lit(False).alias("opens_block"))
    return Ordered(rows=first.select(*later.columns).unionByName(later), blocks=found.drop("_first"))
