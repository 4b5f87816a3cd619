"""Every stage of the corpus pipeline on a small made-up folder of tables."""

import random

import pytest

import corpus_pipeline

PROSE = [a + b for a in ("ba", "lo", "mi", "ter", "sun", "ka", "ve") for b in ("na", "rel", "to", "shi", "dum", "fa", "", "x")]
FIELDS = "doc_id long, text string, lang string, source string, n_chars long, row string, score double, pieces string"


def prose(seed, words):
    return " ".join(random.Random(seed).choices(PROSE, k=words))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Documents 0-79 are clean and 80-119 hold made-up insults; the rest are odd."""
    path = str(tmp_path_factory.mktemp("corpus"))
    size = lambda i: (60, 60, 60, 3000)[i % 4]  # length tells nothing of toxicity
    texts = {i: prose(i, size(i)) for i in range(80)}
    texts |= {i: f"{prose(i, 29)} {'zorkface grumbler ' * (size(i) // 60)}{prose(-i, size(i) - 31)}" for i in range(80, 120)}
    item = prose(-500, 30)
    texts |= {200: None, 201: "", 202: prose(202, 30_000), 203: texts[7], 204: f"{prose(204, 30)} {item} {prose(205, 30)}", 206: f"{prose(206, 30)} password = hunter{'42' * 6} end"}
    rows = [(i, t, None, "x", len(t or ""), "r", 0.5, "p") for i, t in texts.items()] + [(300, prose(300, 50), None, "x", 1, "r", 0.5, "p")] * 2
    spark.createDataFrame(rows, FIELDS).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(i, 1, int(i >= 80)) for i in range(120)], "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def test_each_stage_does_its_work_on_what_is_left(spark, folder):
    docs = corpus_pipeline.documents(spark, folder)
    left = sorted(r.doc_id for r in docs.collect())
    gone = {"toxicity": set(range(80, 120)), "near_duplicates": {201, 203}, "decontamination": {204}, "secrets": set(), "encoding": set()}
    for name, stage in corpus_pipeline.STAGES:
        after = stage(spark, docs, folder)
        assert after.columns[: len(docs.columns) - 1] == docs.columns[:-1]
        rows = after.collect()
        left = [i for i in left if i not in gone[name]]
        assert sorted(r.doc_id for r in rows) == left, name
        docs = spark.createDataFrame(rows, after.schema)
    text = {r.doc_id: r for r in rows}
    assert text[206].text.endswith("[SECRET] end") and text[206].n_chars == len(text[206].text)
    assert text[200].text is None and text[200].pieces == [] and text[5].n_pieces == len(text[5].pieces) > 60


def test_every_stage_takes_an_empty_table(spark, folder):
    none = corpus_pipeline.documents(spark, folder).limit(0)
    assert [stage(spark, none, folder).count() for _, stage in corpus_pipeline.STAGES] == [0] * 5
