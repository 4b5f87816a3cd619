"""Hard negatives, page text and the prefix trie on small rows made up for these tests, against plain statements of what they do."""

import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from stayaudit.llm import hard_negatives, page_text, prefix_trie
from stayaudit.llm.hard_negatives import mine_hard_negatives
from stayaudit.llm.neighbours import with_neighbours
from stayaudit.llm.page_text import extract_main_text, main_text, page_lines, shared_places
from stayaudit.llm.prefix_trie import Messages
from stayaudit.llm.prefix_trie import prefix_trie as trie


def test_neighbours_follow_the_whole_order(spark):
    values = [None, *random.Random(1).sample(range(1000), 300)]
    found = with_neighbours(spark.createDataFrame([(v, "x") for v in values], "v int, before_ string").repartition(7), ["v"]).collect()
    order = sorted(values, key=lambda v: -1 if v is None else v)
    expected = {v: (order[i - 1] if i else "end", order[i + 1] if i + 1 < len(order) else "end") for i, v in enumerate(order)}
    assert {r.v: (r.before.v if r.before else "end", r.after.v if r.after else "end") for r in found} == expected


# Hard negatives ---------------------------------------------------------------


def expected_negatives(rows, positives=5, negatives=10):
    usable = [(i, l, [int(np.floor(256 * x)) for x in v]) for i, l, v, *_ in rows if None not in (i, l, v) and all(x is not None and np.isfinite(x) for x in v)]
    made = []
    for a, label, own in usable:
        if a % 10:
            continue
        scored = sorted((-sum(x * y for x, y in zip(own, v)), i, l) for i, l, v in usable)
        for p, p_id, _ in [s for s in scored if s[2] == label and s[1] != a][:positives]:
            hard = [s for s in scored if s[2] != label and -30 * p <= -100 * s[0] <= -90 * p][:negatives]
            made += [(a, p_id, n + 1, i, -p, -s) for n, (s, i, _) in enumerate(hard)]
    return sorted(made)


def test_hard_negatives_equal_a_full_search(spark):
    rng = random.Random(5)
    vector = lambda: [rng.gauss(0.3, 0.5) for _ in range(6)]
    same = vector()
    rows = [(i, rng.randrange(3), same if i % 9 == 0 else vector(), "x") for i in range(240)]
    rows += [(None, 1, vector(), "x"), (400, None, vector(), "x"), (410, 1, None, "x"), (420, 1, [float("nan")] * 6, "x"), (430, 2, [None] * 6, "x"), (440, 0, [0.0] * 6, "x")]
    df = spark.createDataFrame(rows, "vec_id long, label int, embedding array<float>, score string").repartition(5)
    given = [(r.vec_id, r.label, r.embedding) for r in df.collect()]
    found = sorted(map(tuple, mine_hard_negatives(df, F.col("id") % 10 == 0).collect()))
    assert found == expected_negatives(given) and len(found) > 500


def test_hard_negatives_of_no_rows(spark):
    assert mine_hard_negatives(spark.createDataFrame([], "vec_id long, label int, embedding array<float>"), F.col("id") % 10 == 0).collect() == []


def test_copied_anchors_do_not_pass_through_the_driver(spark):
    rows = spark.range(60).select("id", (F.col("id") % 2).alias("label"), F.array(F.col("id"), F.lit(3).cast("long")).alias("vector"))
    anchors = rows.where("id % 10 = 0").withColumn("limits", F.array(F.lit(0).cast("long")))
    found = hard_negatives._search(hard_negatives._blocks(rows, 2), hard_negatives._packs(anchors, 2, np.eye(2)), 2, 3, None)
    assert found.count() == 18
    found.collect()
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()


# Page text --------------------------------------------------------------------


def common_length(a, b):
    best = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
    for i, x in enumerate(a):
        for j, y in enumerate(b):
            best[i + 1][j + 1] = best[i][j] + 1 if x == y else max(best[i][j + 1], best[i + 1][j])
    return best[-1][-1]


@pytest.mark.parametrize("table", [page_text.TABLE, 20])
def test_alignments_are_longest_common_subsequences(monkeypatch, table):
    monkeypatch.setattr(page_text, "TABLE", table)
    rng = random.Random(2)
    for _ in range(300):
        a, b = ([rng.randrange(6) for _ in range(rng.randrange(20))] for _ in range(2))
        places, rest = shared_places(a, b), iter(b)
        assert places == sorted(set(places)) and len(places) == common_length(a, b) and all(any(a[i] == x for x in rest) for i in places)


def test_markup_decides_where_it_is_plain():
    html = """<head><title>No</title></head><body><div class="cookie-notice">No</div><nav><ul><li>No<li>No</ul></nav>
        <article><header><h1>A &amp; B</h1></header><p><b>one
          two<br>three<p>four &lt;p&gt;<form>No<input></form><div id=comments><div>No</div>No</div><script>var t="</p>No"</script></article>
        <p>No</p><footer>&copy; No</footer>"""
    assert main_text(html, ())[0] == "A & B\n\none two three\n\nfour <p>"
    assert page_lines("") == [] and main_text("plain <b>text", ())[0] == "plain text"


def test_lines_shared_with_the_nearest_page_go(spark):
    page = lambda own: f"<div>Home</div><div>All about stays</div><p>{own}</p><div>Terms apply</div>"
    rows = [
        (1, "https://a.example/x/1", page("one"), 1), (2, "https://A.example/x/2?y=1", page("two"), 1), (3, "http://b.example/", page("alone"), 1), (4, None, page("lost"), 1),
        (5, "https://a.example/x/3", None, 1), (6, "https://c.example/1", "<article>quoted</article>Menu", 1), (7, "https://c.example/2", "<article><p>quoted<p>more</article>Menu", 1),
        (8, "https://d.example/1", page("twice"), 1), (8, "https://d.example/1", page("twice"), 1),
    ]
    found = extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string, text int")).collect()
    whole = lambda own: f"Home\n\nAll about stays\n\n{own}\n\nTerms apply"
    assert sorted((r.page_id, r.text) for r in found) == [
        (1, "one"), (2, "two"), (3, whole("alone")), (4, whole("lost")), (5, ""), (6, "quoted"), (7, "quoted\n\nmore"), (8, whole("twice")), (8, whole("twice"))]
    assert all(r.n_chars == len(r.text) for r in found)
    assert extract_main_text(spark.createDataFrame([], "page_id long, url string, html string")).collect() == []


# Prefix trie ------------------------------------------------------------------


def expected_trie(rows, ids):
    convs = {i: [] for i in ids} | {r[0]: [] for r in rows if r[0] is not None}
    for conv, turn, role, text in sorted((r for r in rows if r[0] is not None), key=lambda r: -1 if r[1] is None else r[1]):
        convs[conv].append((role or "", text or ""))
    nodes = {}
    for conv in sorted(convs):
        for depth in range(len(convs[conv]) + 1):
            node = nodes.setdefault(tuple(convs[conv][:depth]), {"convs": [], "ends": [], "children": 0, "leaves": 0, "saved": 0})
            node["convs"].append(conv)
        node["ends"].append(str(conv))
    made = []
    for turns in sorted(nodes, key=len, reverse=True):
        node, above = nodes[turns], nodes[turns[:-1]] if turns else None
        node["saved"] += (len(node["convs"]) - 1) * len(turns[-1][1]) if turns else 0
        node["leaves"] = node["leaves"] or 1
        if turns:
            above["children"], above["leaves"], above["saved"] = above["children"] + 1, above["leaves"] + node["leaves"], above["saved"] + node["saved"]
        made.append((node["convs"][0], len(turns), above and above["convs"][0], len(node["convs"]), node["children"], node["leaves"], node["saved"], hashlib.sha256(",".join(node["ends"]).encode()).hexdigest()))
    return sorted(made, key=str)


@pytest.mark.parametrize("small", [1000, 4])
def test_the_trie_equals_a_plain_one(spark, monkeypatch, small):
    monkeypatch.setattr(prefix_trie, "SMALL", small)
    rng = random.Random(8)
    rows = [(conv, turn or None, rng.choice(["user", None]), rng.choice(["", "ab", "ab", "c" * 9, None])) for conv in range(-40, 5000, 60) for turn in range(rng.randrange(1, 7))]
    rows += [(9001, turn, "user", "ab") for turn in range(300)] + [(None, 1, "user", "x")]
    found = trie(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string"), ids=spark.createDataFrame([(7,), (7,), (None,)], "c int")).collect()
    assert sorted(map(tuple, found), key=str) == expected_trie(rows, [7])


def test_a_trie_of_no_rows(spark):
    assert trie(spark.createDataFrame([], "conv_id long, turn int, role string, text string")).collect() == []


def test_messages_come_in_order_through_spilled_runs():
    rng, queue = random.Random(4), Messages(held=50)
    sent = [(rng.randrange(40), rng.randrange(5), n) for n in range(1000)]
    for message in sent:
        queue.push(message)
    assert len(queue.runs) > 10
    assert [sorted(queue.take((a, b))) for a in range(40) for b in range(5)] == [sorted(m for m in sent if m[:2] == (a, b)) for a in range(40) for b in range(5)]
