"""Properties that are listed under several hotel Ids, audited and described as one."""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.dates import read_date, strip_ws
from ..functions.hotel_records import HOTEL_FIELDS, hotel_key
from ..operators.components import connected_components
from ..operators.previous import order_within_groups
from .bookings import GAP_COLUMNS, DEFAULT_HI, DEFAULT_LO, validity
from .hotels import hotel_record_components

#: The attributes that a property's clean record has.
DESCRIBED = ["Name", "Country", "City", "Address"]


def booked_properties(bookings: DataFrame, hotels: DataFrame) -> DataFrame:
    """The booked hotels that share a property with another booked one: (hotel_id, property_id).

    Ids are linked when their records have the same geohash and name, or when they
    read as the same hotel; Ids that name no hotel can link others. The smallest
    booked hotel_id names the property.
    """
    key = hotel_key("Id")
    rows = hotels.where(F.col("Name").isNotNull() & F.col("GeoHash").isNotNull() & F.col("Id").isNotNull())
    # One node for all Ids that name a hotel, so these need no link of their own.
    node = F.struct(key.alias("hotel_id"), F.when(key.isNull(), F.col("Id")).alias("other"))
    found = connected_components(rows.select(node.alias("node"), F.struct("GeoHash", F.lower(strip_ws(F.col("Name")))).alias("_link")), "node", "_link")
    grouped = found.where("component_size > 1 and node.hotel_id is not null").select("node.hotel_id", "component")
    booked = grouped.join(bookings.select("hotel_id").distinct(), "hotel_id")
    named = booked.groupBy("component").agg(F.min("hotel_id").alias("property_id"), F.count(F.lit(1)).alias("_hotels")).where("_hotels > 1")
    return booked.join(named, "component").select("hotel_id", "property_id")


def property_gap_corrections(bookings: DataFrame, hotels: DataFrame, lo: int = DEFAULT_LO, hi: int = DEFAULT_HI) -> DataFrame:
    """Bookings whose verdict changes when a property's hotels are audited as one.

    Only bookings of such properties are read into the gaps; others keep theirs.
    Rows of several hotels that are alike in check-in, check-out and id follow each
    other by hotel_id, and a hotel's own rows keep their order.
    """
    shared = bookings.select("hotel_id", F.col("id").alias("expedia_id"), "srch_ci", "srch_co").join(booked_properties(bookings, hotels), "hotel_id")
    gap = F.datediff(read_date("srch_ci"), read_date("prev_order"))
    own = order_within_groups(shared, "hotel_id", "srch_ci", ["srch_co", "expedia_id"]).rows
    own = own.select(*shared.columns, gap.alias("date_diff_col"), (~F.col("opens_block")).alias("_later"))
    joint = order_within_groups(own, "property_id", "srch_ci", ["srch_co", "expedia_id", "hotel_id", "_later"]).rows
    judged = joint.withColumn("property_date_diff_col", gap).select(
        *GAP_COLUMNS, validity(F.col("date_diff_col"), lo, hi).alias("validity"),
        "property_id", "property_date_diff_col", validity(F.col("property_date_diff_col"), lo, hi).alias("property_validity"))
    return judged.where(~F.col("validity").eqNullSafe(F.col("property_validity")))


def composed(values: DataFrame, column: str) -> DataFrame:
    """``values`` with the non-null text ``column`` in Unicode's composed form (NFC), for which Spark has no function."""
    at = values.columns.index(column)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [unicodedata.normalize("NFC", text) for text in batch.column(at).to_pylist()]
            yield batch.set_column(at, column, pa.array(texts, pa.string()))

    return values.mapInArrow(run, values.schema)


def property_master(hotels: DataFrame) -> DataFrame:
    """One clean record per property: its smallest Id, its number of Ids and its most common attributes.

    Spellings that differ in case, surrounding white space or Unicode form are one
    value, written as most records of the whole table write it. Repeated records
    count once. Counts are taken per distinct value first, so Python sees each
    spelling once and no property's records are gathered.
    """
    rows = hotels.where(F.col("Id").isNotNull()).select(*HOTEL_FIELDS).distinct()
    labels = hotel_record_components(rows).select("Id", F.col("component").alias("_label"))
    members = rows.select("Id").distinct().join(labels, "Id", "left").select("Id", F.coalesce("_label", "Id").alias("property_id"))
    ids = members.groupBy("property_id").agg(F.count(F.lit(1)).alias("ids"))

    pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("attribute"), F.col(c).alias("value")) for c in DESCRIBED]))
    counts = rows.select("Id", pairs.alias("_p")).select("Id", "_p.*").dropna().groupBy("Id", "attribute", "value").agg(F.count(F.lit(1)).alias("n"))
    seen = counts.groupBy("attribute", "value").agg(F.sum("n").alias("n")).withColumn("spelled", F.col("value"))
    trimmed = composed(seen, "spelled").withColumn("spelled", strip_ws(F.col("spelled"))).where("spelled != ''").withColumn("same", F.lower("spelled"))
    often = trimmed.groupBy("attribute", "same", "spelled").agg(F.sum("n").alias("n"))
    written = often.groupBy("attribute", "same").agg(F.min(F.struct(-F.col("n"), "spelled")).getField("spelled").alias("written"))
    clean = trimmed.select("attribute", "value", "same").join(written, ["attribute", "same"]).select("attribute", "value", "written")

    held = counts.join(clean, ["attribute", "value"]).join(members, "Id").groupBy("property_id", "attribute", "written").agg(F.sum("n").alias("n"))
    best = held.groupBy("property_id").agg(*[
        F.min(F.when(F.col("attribute") == c, F.struct(-F.col("n"), "written"))).getField("written").alias(c) for c in DESCRIBED])
    return ids.join(best, "property_id", "left").select("property_id", "ids", *DESCRIBED)
