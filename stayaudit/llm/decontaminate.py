"""Benchmark items inside documents, by size-partitioned MinHash containment search.

Texts become sets of hashed five-word shingles. A document's sketch keeps the
smallest hash of each of a number of equal ranges (one-permutation MinHash).
The number follows the document's size class, one to two ranges a
shingle, so that a short item leaves its mark in a document of any length. An item
has a sketch for every class. Documents that share a hash with an item's sketch are
then compared with it by exact shingle containment.

A sketch can miss an item of few shingles. So items are partitioned by size as well:
those below ``SKETCHED`` shingles are sought among all shingles, and those of fewer
than five words among all runs of as many words. Documents are read again for
such a partition only if there are items in it.

Everything runs as DataFrame expressions. Sketches are exploded with
``explode_outer``: a plain ``explode`` implies a filter on its array, which the
optimizer would move below the shingles and compute them again for each one. Words are runs of letters and digits
in lower case; a text without words has no shingles. Nulls are read as empty texts.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..workspace import reliable_checkpoint

WORDS = 5
#: Distinct shingles from which an item is sought by sketch.
SKETCHED = 9
#: Rows up to which a side of a join is broadcast; more are joined by shuffling.
BROADCAST_ROWS = 1_000_000
#: Size classes: documents of up to 2 ** class shingles.
CLASSES = range(0, 31)


def words_of(text: str) -> Column:
    return F.array_remove(F.split(F.lower(F.coalesce(F.col(text), F.lit(""))), r"[^\p{L}\p{N}]+"), "")


def with_shingles(df: DataFrame, text: str, to: str, words: int = WORDS) -> DataFrame:
    """Add the sorted distinct hashes of the text's runs of ``words`` words as column ``to``."""
    hashed = df.withColumn("_w", F.transform(words_of(text), lambda w: F.xxhash64(w)))
    count = F.size("_w")
    runs = F.transform(F.sequence(F.lit(0), count - words), lambda i: F.xxhash64(*[F.get("_w", i + n) for n in range(words)]))
    made = F.when(count >= words, runs).otherwise(F.array().cast("array<bigint>"))
    return hashed.withColumn(to, F.sort_array(F.array_distinct(made))).drop("_w")


def size_class(shingles: str) -> Column:
    """The class of a set: the exponent of the power of two that its size reaches."""
    return F.coalesce(F.ceil(F.log2(F.greatest(F.size(shingles), F.lit(1)))).cast("int"), F.lit(0))


def sketch(shingles: str, group: Column) -> Column:
    """The smallest hash of each of 2 ** class equal ranges, two at least; ``shingles`` is sorted."""
    range_of = lambda h: F.call_function("shiftright", h, 64 - F.greatest(group, F.lit(1)))
    return F.filter(shingles, lambda h, i: (i == 0) | (range_of(h) != range_of(F.get(shingles, i - 1))))


def _small(df: DataFrame) -> DataFrame:
    """``df``, to be broadcast if it has few rows."""
    return F.broadcast(df) if df.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS else df


def _search(own: DataFrame, items: DataFrame, words: int, sketched: bool, containment: float) -> DataFrame:
    """Pairs (_doc, _item, shared, shingles) for items of one partition."""
    sought = with_shingles(items, "_text", "_i", words).select("_item", "_i")
    signed = with_shingles(own, "_text", "_s", words).drop("_text")
    if sketched:
        marks = sought.select("_item", "_i", F.explode(F.array(*map(F.lit, CLASSES))).alias("_class"))
        marks = marks.select("_item", "_class", F.explode_outer(sketch("_i", F.col("_class"))).alias("_mark"))
        signed = signed.withColumn("_class", size_class("_s")).select("_doc", "_class", F.explode_outer(sketch("_s", F.col("_class"))).alias("_mark"))
    else:
        marks = sought.select("_item", F.lit(0).alias("_class"), F.explode_outer("_i").alias("_mark"))
        signed = signed.select("_doc", F.lit(0).alias("_class"), F.explode_outer("_s").alias("_mark"))
    found = reliable_checkpoint(signed.join(_small(marks), ["_class", "_mark"]).select("_doc", "_item").distinct())

    # What was found is written and counted, so that texts stay where they are unless very many documents are met.
    met = own.join(_small(found.groupBy("_doc").agg(F.collect_set("_item").alias("_items"))), "_doc")
    held = with_shingles(met, "_text", "_s", words).select("_doc", "_s", F.explode("_items").alias("_item"))
    both = held.join(_small(sought), "_item").select("_doc", "_item", F.size(F.array_intersect("_s", "_i")).alias("shared"), F.size("_i").alias("shingles"))
    return both.where(F.col("shared") >= F.lit(containment) * F.col("shingles"))


def find_items(docs: DataFrame, items: DataFrame, containment: float = 0.8, id: str = "doc_id", text: str = "text",
               item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """Pairs of a document and an item of whose shingles it holds the share ``containment`` or more.

    Returns the ids (null ids are passed over), ``shared`` and ``shingles``
    (the item's) and ``containment``. Repeated rows of an id count once. Items
    without words are found nowhere. An empty table gives no pairs.
    """
    own = docs.select(F.col(id).alias("_doc"), F.col(text).alias("_text")).where(F.col("_doc").isNotNull())
    sought = with_shingles(items.select(F.col(item_id).alias("_item"), F.col(item_text).alias("_text")).dropna(), "_text", "_i")
    sought = sought.select("_item", "_text", F.least(F.size(words_of("_text")), F.lit(WORDS)).alias("_words"), (F.size("_i") >= SKETCHED).alias("_sketched"))
    parts = sought.where("_words > 0").select("_words", "_sketched").distinct().collect() or [(WORDS, True)]
    found = [_search(own, sought.where((F.col("_words") == words) & (F.col("_sketched") == sketched)), words, sketched, containment) for words, sketched in parts]
    return reduce(DataFrame.union, found).groupBy("_doc", "_item", "shingles").agg(F.max("shared").alias("shared")).select(
        F.col("_doc").alias(id), F.col("_item").alias(item_id), "shared", "shingles", (F.col("shared") / F.col("shingles")).alias("containment"))
