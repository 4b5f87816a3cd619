import tempfile

import pytest
from pyspark.sql import functions as F

from stayaudit.operators.components import connected_components
from stayaudit.operators.merged import add_batch, parts, read_merged
from stayaudit.operators.spread import spread
from stayaudit.operators.versions import latest, versions, write_version
from stayaudit.sources.inputs import table_stream


def test_spread_only_touches_thin_inputs(spark):
    thin = spark.range(100).coalesce(1)
    assert spread(thin).rdd.getNumPartitions() == spark.sparkContext.defaultParallelism
    wide = spark.range(100).repartition(spark.sparkContext.defaultParallelism + 3)
    assert spread(wide) is wide
    assert sorted(r.id for r in spread(thin).collect()) == list(range(100))


def test_versions_replace_and_order(spark):
    path = tempfile.mkdtemp(prefix="versions-", dir="/tmp") + "/t"
    assert versions(spark, path) == [] and latest(spark, path) is None
    write_version(spark.createDataFrame([(1,)], "x int"), path, 3)
    write_version(spark.createDataFrame([(2,)], "x int"), path, 5)
    write_version(spark.createDataFrame([(9,)], "x int"), path, 3)  # rewriting a version replaces it
    assert versions(spark, path) == [3, 5]
    assert [r.x for r in latest(spark, path).collect()] == [2]
    assert [r.x for r in latest(spark, path, before=5).collect()] == [9]


def test_a_failed_read_is_not_taken_for_an_empty_table(spark):
    path = tempfile.mkdtemp(prefix="versions-", dir="/tmp") + "/t"
    with open(path, "w") as file:
        file.write("not a table")
    with pytest.raises(Exception):
        versions(spark, path)


def test_a_long_chain_is_one_component(spark):
    links = spark.createDataFrame([(f"h{i:03}", f"k{j}") for i in range(300) for j in (i, i + 1)] + [("alone", None)], "e string, k string")
    found = {r.e: (r.component, r.component_size) for r in connected_components(links, "e", "k").collect()}
    assert found.pop("alone") == ("alone", 1)
    assert len(found) == 300 and set(found.values()) == {("h000", 300)}


def test_streams_read_a_table_of_one_file_or_many(spark):
    folder = tempfile.mkdtemp(prefix="inputs-", dir="/tmp")
    spark.range(30).repartition(3).write.parquet(f"{folder}/many.parquet")
    spark.range(5).write.parquet(f"{folder}/other.parquet")
    seen = []
    stream = table_stream(spark, folder, "many.parquet").writeStream.trigger(availableNow=True)
    stream.foreachBatch(lambda df, _: seen.extend(r.id for r in df.collect())).option("checkpointLocation", f"{folder}/state").start().awaitTermination()
    assert sorted(seen) == list(range(30))


def test_buckets_and_versions_can_become_empty(spark):
    """A bucket whose last result row goes is empty afterwards, and so is a version without rows."""
    from stayaudit.operators.buckets import read_result, refresh_buckets

    folder = tempfile.mkdtemp(prefix="emptied-", dir="/tmp")
    once = lambda rows: rows.groupBy("k").count().where("count = 1")
    for n, expected in enumerate(([("a", 1)], [])):
        refresh_buckets(spark.createDataFrame([("a",)], "k string"), n, F.col("k"), f"{folder}/h", f"{folder}/t", once)
        assert [tuple(r) for r in read_result(spark, f"{folder}/t").collect()] == expected
        write_version(read_result(spark, f"{folder}/t"), f"{folder}/v", n)
        assert [tuple(r) for r in latest(spark, f"{folder}/v").collect()] == expected


def test_parts_cover_each_batch_once():
    for n in range(300):
        found = parts(n, 4)
        assert sorted(b for first, last in found for b in range(first, last + 1)) == list(range(n))
        assert len(found) <= 3 * 5


def test_merged_table_folds_parts_and_reads_only_the_newest(spark):
    folder = tempfile.mkdtemp(prefix="merged-", dir="/tmp")
    total = lambda rows: rows.groupBy("k").agg(F.sum("n").alias("n"))
    for i in [0, 1, 2, 3, 3, 4]:  # batch 3 runs twice; batch 2 has no rows
        rows = spark.createDataFrame([(k, 10**i) for k in ("a", None)], "k string, n long")
        add_batch(rows.where(F.lit(i != 2)), i, folder, total, fold=2)
    read = read_merged(spark, folder, total, fold=2)
    assert {r.k: r.n for r in read.collect()} == {"a": 11011, None: 11011}
    assert {f.split("/")[-2] for f in read.inputFiles()} == {"batches-0-to-3", "batches-4-to-4"}
