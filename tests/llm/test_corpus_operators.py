"""Corpus operators on small rows made up for these tests, against plain statements of what they do."""

import hashlib
import os
import random
import re

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from stayaudit.llm import chat_windows, crf, language_id, merge_dropout, secret_scan, simhash, syncmers, token_counts, toxicity
from stayaudit.llm.decontaminate import find_items
from stayaudit.llm.queries import sampled_labels
from stayaudit.llm.suffix_dedup import common_hashes, remove_repeats, repeated_runs, stretches

LETTERS = [chr(c) for c in [*range(1, 0x250), 0x2581, 0x3000, 0x4E00, 0x1F600]] + [" "] * 60
PROSE = "the quick brown fox jumps over the lazy dog while seven wizards quietly box my jug of liquid lamps".split()


def prose(seed, words):
    return " ".join(random.Random(seed).choices(PROSE, k=words))


@pytest.fixture(scope="module")
def odd_texts():
    rng = random.Random(3)
    return ["", " ", "a" * 900, "<|endoftext|> x  y", *("".join(rng.choices(LETTERS, k=rng.randint(1, 50))) for _ in range(300))]


@pytest.fixture(scope="module")
def docs(spark):
    shared = prose(1, 40)
    texts = [None, "", "short", shared, shared, prose(2, 30) + " " + shared + " " + prose(3, 20), prose(4, 3000), "ß" * 70, "ß" * 70 + "é"]
    return spark.createDataFrame([(i, t, "x", i) for i, t in enumerate(texts)], "doc_id long, text string, score string, doc int")


def vocabulary(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_token_counts_equal_the_librarys(odd_texts):
    path = vocabulary("byte_bpe_50k.json")
    expected = [len(e.ids) for e in Tokenizer.from_file(path).encode_batch(odd_texts, add_special_tokens=False)]
    assert token_counts.TokenCounter(path).counts(odd_texts) == expected


def test_pieces_equal_the_models_without_dropout_and_decode_with_it(odd_texts):
    path = vocabulary("piece_bpe_32k.model")
    plain, sampled = merge_dropout.Segmenter(path, 0.0), merge_dropout.Segmenter(path, 0.3, seed=5)
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    for text, ids, varied in zip(odd_texts, plain.encode_all(odd_texts), sampled.encode_all(odd_texts)):
        assert plain.decode(ids) == sampled.decode(varied) == text
        if "▁" not in text:
            assert ids.tolist() == model.encode(text)
    word = " understanding"
    keys = np.arange(4, dtype=np.uint64)
    ids, sizes = sampled.segmented([word] * 4, keys)
    ways = [own.tolist() for own in np.split(ids, np.cumsum(sizes)[:-1])]
    assert ways == [sampled.agenda(word, key).tolist() for key in keys]
    assert len(set(map(tuple, ways))) > 1


def test_every_occurrence_of_a_word_is_sampled_anew():
    sampled = merge_dropout.Segmenter(vocabulary("piece_bpe_32k.model"), 0.1, seed=5)
    ids = sampled.encode_all([" ".join(["understanding"] * 500)])[0]
    starts = [i for i, piece in enumerate(ids.tolist()) if sampled.raw[piece].startswith(b" ")]
    assert len(starts) == 500
    assert len({tuple(part) for part in np.split(ids, starts)[1:]}) > 10


def test_repeats_are_removed_as_by_brute_force(docs):
    rows = sorted((r.doc_id, (r.text or "").encode()) for r in docs.collect())
    first, expected = {}, {}
    for i, raw in rows:
        gone = bytearray(len(raw))
        for p in range(len(raw) - 49):
            if first.setdefault(raw[p : p + 50], i) < i:
                gone[p : p + 50] = b"\1" * 50
        kept = bytes(c for c, g in zip(raw, gone) if not g)
        expected[i] = (len(raw), sum(gone), hashlib.sha256(kept).hexdigest())
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.kept_sha256) for r in remove_repeats(docs).collect()} == expected
    assert remove_repeats(docs.limit(0)).collect() == []


def test_a_common_phrase_does_not_fill_a_bucket(spark):
    rng = random.Random(8)
    texts = ["".join("".join(rng.choices("abcdefghijklmnop", k=12)) + " of the same " for _ in range(400)) for _ in range(20)]
    texts += [t[500:2500] for t in texts[:5]]
    raws = [t.encode() for t in texts]
    sizes = np.array([len(r) for r in raws])

    def largest(common):
        _, first, last, hashes = stretches(np.frombuffer(b"".join(raws), np.uint8), np.cumsum(sizes) - sizes, sizes, 50, common)
        assert (last - first).sum() == (sizes - 49).sum()
        return np.bincount(np.unique(hashes, return_inverse=True)[1], last - first + 49).max()

    most = 4000
    assert largest(np.zeros(0, np.uint32)) > 10 * most
    assert largest(common_hashes(raws, 50, most)) <= 2 * most

    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    covered = [set(), set()]
    for found, size in zip(covered, (1 << 14, 1 << 23)):
        for r in repeated_runs(docs, "doc_id", "text", 50, size).collect():
            found.update((r.doc, i) for i in range(r.start, r.end))
    assert covered[0] == covered[1] == {(20 + n, i) for n in range(5) for i in range(2000)}


def test_near_duplicates_equal_all_pairs(docs):
    found = {r.doc_id: r for r in simhash.near_duplicates(docs).collect()}
    prints = {i: r.fingerprint & (1 << 64) - 1 for i, r in found.items()}
    label = {i: i for i in prints}
    for _ in label:
        label = {i: min(label[j] for j in label if (prints[i] ^ prints[j]).bit_count() <= 4) for i in label}
    assert {i: r.component_id for i, r in found.items()} == label
    assert prints[0] == prints[1] == 0


def test_fingerprint_keys_bridge_four_bits():
    rng = np.random.default_rng(1)
    one = rng.integers(0, 1 << 63, 200, dtype=np.uint64)
    two = one.copy()
    for _ in range(4):
        two ^= np.uint64(1) << rng.integers(0, 64, 200).astype(np.uint64)
    keys = [[set() for _ in one] for _ in range(2)]
    for prints, own in zip((one, two), keys):
        for key, row in zip(*(x.tolist() for x in simhash.segment_keys(prints))):
            own[row].add(key)
    assert all(a & b for a, b in zip(*keys))


def test_fingerprints_follow_an_edit(docs):
    rows = {r.doc_id: r for r in syncmers.fingerprint_edits(docs).collect()}
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    for i, r in rows.items():
        n, following = len(texts[i]) // 3, texts[(i - 1) % len(texts)]
        assert r.edited_sha256 == hashlib.sha256((texts[i][: len(texts[i]) - n] + following[:n]).encode()).hexdigest()
    assert rows[4].near_next == 1 and rows[3].fingerprint == rows[4].fingerprint
    assert rows[6].near_edited > 0.4 > rows[6].near_next


def test_benchmark_items_are_found_in_long_texts(spark, docs):
    items = spark.createDataFrame([(1, prose(1, 40).upper()), (2, prose(99, 40)), (3, None), (4, "")], "item_id int, text string")
    found = {(r.doc_id, r.item_id) for r in find_items(docs, items).collect()}
    assert found == {(3, 1), (4, 1), (5, 1)}
    assert find_items(docs.limit(0), items).count() == 0


def test_secrets_by_pattern_and_by_format(spark):
    # Credentials made up for this test.
    rng = random.Random(1)
    keys = ["AKIA" + "".join(rng.choices("ABCDEFGHIJKLMNOPQRSTUVWXYZ234567", k=16)) for _ in range(90)]
    text = f'Token: "{"a1" * 8}", {keys[0]} and password=short'
    spans = secret_scan.pattern_spans(text)
    assert [(k, text[a:b]) for a, b, k, _ in spans] == [("assign", 'Token: "' + "a1" * 8), ("access", keys[0])]
    formats = secret_scan.Formats({"access": keys[:60]})
    assert sum(map(formats.like, keys[60:])) >= 24
    assert not formats.like("0123456789012345678901") and not formats.like("thisisaverylongword1")
    assert secret_scan.redact("abcdefgh", [(1, 3), (2, 4), (6, 7)], "*") == "a*ef*h"


def test_chats_read_back_as_they_were(spark):
    # A conversation made up for this test; texts imitate the template.
    said = [("system", "be [SYS] kind"), *((("user", "assistant")[i % 2], f"</s>[INST] {i} <\\s> " + prose(i, 60)) for i in range(30)), ("tool", None), (None, "x")]
    turns = spark.createDataFrame([(7, i, r, t) for i, (r, t) in enumerate(said)], "conv_id long, turn int, role string, text string")
    windows = chat_windows.format_conversations(turns, vocabulary("byte_bpe_50k.json"), budget=400, history=100)
    assert windows.count() > 3
    got = chat_windows.digest_windows(windows).first()
    assert got.turns_sha256 == hashlib.sha256("".join(f"{r or ''}\n{t or ''}\n" for r, t in said).encode()).hexdigest()
    learned = "".join(t for r, t in said if r == "assistant")
    assert (got.n_turns, got.loss_chars, got.loss_sha256) == (len(said), len(learned), hashlib.sha256(learned.encode()).hexdigest())


def test_marks_and_empty_turns_count_towards_the_budget(spark):
    # A conversation made up for this test, of short and empty turns.
    said = [(7, i, ("user", "assistant", "a:b")[i % 3], "" if i < 200 else "<s> ok") for i in range(400)]
    path = vocabulary("byte_bpe_50k.json")
    windows = chat_windows.format_conversations(spark.createDataFrame(said, "conv_id long, turn int, role string, text string"), path, budget=200, history=50)
    assert max(token_counts.TokenCounter(path).counts([r.formatted for r in windows.collect()])) <= 200


def test_languages_by_compression():
    samples = {"en": prose(1, 3000).encode(), "xx": " ".join(w[::-1] for w in prose(2, 3000).split()).encode()}
    languages = language_id.Languages(samples)
    assert languages.closest(prose(5, 30).upper())[0] == "en"
    assert languages.closest("xof nworb kciuq eht revo spmuj")[0] == "xx"
    assert languages.closest("123 !!") == languages.closest("") == (language_id.UNKNOWN, 0.0)


def test_marginals_equal_a_sum_over_all_taggings():
    rng = np.random.default_rng(2)
    lengths, moves = np.array([4, 1, 3]), np.array([0.5, -0.7, 1.1])
    evidence = rng.normal(size=8)
    expected = []
    for a, n in zip((0, 4, 5), lengths):
        weights = np.zeros((n, 2))
        for tags in np.ndindex(*[2] * n):
            score = sum(evidence[a + i] * t for i, t in enumerate(tags)) + sum((0, *moves)[{(0, 0): 0, (0, 1): 1, (1, 0): 2, (1, 1): 3}[p]] for p in zip(tags, tags[1:]))
            for i, t in enumerate(tags):
                weights[i, t] += np.exp(score)
        expected += (weights[:, 1] / weights.sum(axis=1)).tolist()
    assert np.allclose(crf.likely(sum(crf.messages(evidence, lengths, moves))), expected)


def test_toxic_texts_are_told_from_held_out_ones(spark):
    rows = [(prose(i, 60) + (" you zworp fool " if i % 4 == 0 else " ") + prose(-i, 20), int(i % 4 == 0)) for i in range(400)]
    model = toxicity.learn_toxicity(spark.createDataFrame(rows, "text string, toxic int"))
    fresh = spark.createDataFrame([(0, prose(1001, 80)), (1, prose(1002, 50) + " zworp fool"), (2, None)], "doc_id int, text string")
    got = {r.doc_id: r for r in toxicity.score_toxicity(fresh, model).collect()}
    assert got[1].score > 0.5 > max(got[0].score, got[2].score) and got[1].spans and not got[2].spans


def test_toxicity_scores_are_chances_among_all_rows_not_the_sampled_ones(spark):
    # One text in ten is toxic; half of these show it by a word, the others look like clean ones.
    rows = [(prose(i, 60) + (" zworp fool" if i % 20 == 0 else ""), int(i % 10 == 0)) for i in range(1000)]
    model = toxicity.learn_toxicity(spark.createDataFrame(rows, "text string, toxic int"), rows=100)
    scores = model.scores(*model.tagged([t for t, _ in rows]))
    assert abs(scores.mean() - 0.1) < 0.03


def test_labels_are_sampled_without_sorting_all_rows_of_one_in_a_task(spark):
    labels = spark.range(5000).selectExpr("id as doc_id", "cast(id % 10 = 0 as int) as toxic")
    picked = sampled_labels(labels, 1500)
    plan = picked._jdf.queryExecution().executedPlan().toString()
    assert "Window" not in plan and plan.count("TakeOrderedAndProject") >= 2
    rows = labels.selectExpr("doc_id", "toxic", "xxhash64(doc_id) as h").collect()
    expected = {r.doc_id for y in (0, 1) for r in sorted((r for r in rows if r.toxic == y), key=lambda r: (r.h, r.doc_id))[:1500]}
    assert {r.doc_id for r in picked.collect()} == expected


def test_words_beside_a_cut_are_tagged_as_in_the_whole_text():
    model = toxicity.ToxicityModel(np.random.default_rng(4).normal(size=toxicity.SLOTS), np.array([-1.0, -0.5, 1.0]))
    texts = [prose(1, 300), "", prose(2, 25), "fox"]
    found, lengths = model.tagged(texts)
    evidence = np.array([model.known[w] for t in texts for w in t.split()])
    assert np.abs(found - crf.likely(sum(crf.messages(evidence, lengths, model.moves)))).max() < 1e-3


def test_toxic_words_late_in_a_long_text_are_learned(spark):
    rows = [(prose(i, 4500) + (" zworp fool" if i % 4 == 0 else ""), int(i % 4 == 0)) for i in range(80)]
    model = toxicity.learn_toxicity(spark.createDataFrame(rows, "text string, toxic int"))
    assert model.tagged(["lazy dog zworp fool"])[0][2] > 0.5


def test_a_long_system_turn_gives_way_to_new_turns(spark):
    # A made-up conversation whose system turn nearly fills the budget.
    path = vocabulary("byte_bpe_50k.json")
    said = [(7, 0, "system", prose(1, 150)), *((7, i, ("user", "assistant")[i % 2], prose(i, 50)) for i in range(1, 9))]
    windows = chat_windows.format_conversations(spark.createDataFrame(said, "conv_id long, turn int, role string, text string"), path, budget=200, history=50)
    assert max(token_counts.TokenCounter(path).counts([r.formatted for r in windows.collect()])) <= 200


def shingles(text, words=5):
    said = "".join(c if c.isalnum() else " " for c in (text or "").lower()).split()
    return {tuple(said[i : i + words]) for i in range(len(said) - words + 1)}, len(said)


def test_benchmark_items_of_any_length_equal_a_full_search(spark):
    rng = random.Random(7)
    vocabulary_ = ["".join(rng.choices("abcdefgh", k=6)) for _ in range(3000)]
    words = lambda n: rng.choices(vocabulary_, k=n)
    items = [(n, words(1 + n % 60)) for n in range(240)]
    docs = []
    for n, (item, own) in enumerate(items):
        held = own if n % 3 else own[: len(own) * 9 // 10 + 1]  # every third one is cut short
        docs.append((n, " ".join(words(rng.randrange(300)) + held + words(rng.randrange(300))), n))
    docs += [(900, None, 0), (901, "", 0), (5, docs[5][1], 0)]
    items = [(i, " ".join(own)) for i, own in items] + [(990, "...")]
    found = {(r.doc_id, r.item_id) for r in find_items(spark.createDataFrame(docs, "doc_id int, text string, item_id int"), spark.createDataFrame(items, "item_id int, text string")).collect()}
    expected = set()
    for i, text in items:
        size = min(5, shingles(text)[1])
        own = shingles(text, size)[0] if size else set()
        expected |= {(d, i) for d, t, _ in docs if own and len(own & shingles(t, size)[0]) >= 0.8 * len(own)}
    assert len(expected) > 200 and found <= expected and len(found) >= 0.98 * len(expected)


def test_secrets_through_spark(spark):
    # Credentials made up for this test.
    rng = random.Random(3)
    key = lambda: "".join(rng.choices("0123456789abcdef", k=40))
    loose = key()[:24] + "-" + key()[:20]
    rows = [(i, f"say token={key()} {prose(i, 20)}", "x") for i in range(60)]
    odd = [(100, None, "x"), (101, "", "x"), (102, prose(5, 40_000) + " secret: " + "q1" * 6, "x"), (103, f"{'a' * 33}-{'b2' * 8}", "x"), (103, f"{'a' * 33}-{'b2' * 8}", "x")]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string, secrets string")
    labelled = secret_scan.label_credentials(docs)
    found = [(r.doc_id, [(s.kind, s.start, s.end) for s in r.secrets]) for r in secret_scan.find_secrets(docs, labelled).collect()]
    texts = dict(r[:2] for r in rows + odd)
    assert len(found) == 65
    for doc, spans in found:
        text = texts[doc] or ""
        expected = [("assign", *m.span()) for m in re.finditer(r"(?:token|secret)[:=] ?[0-9a-zq]{8,}", text)] + [("hex", *m.span()) for m in re.finditer("[0-9a-f]{32,}", text)]
        assert sorted(s for s in spans if s[0] != "format") == sorted(expected)
    formats = secret_scan.Formats({"hex": [key() for _ in range(200)]})
    assert [formats.like(m[0]) for m in formats.candidates(f"{prose(1, 50)} {key()}{key()} {'z' * 50}")] == [True, False]
    assert secret_scan.find_secrets(docs.limit(0), secret_scan.label_credentials(docs.limit(0))).collect() == []


def test_languages_through_spark(spark):
    reverse = lambda text: " ".join(w[::-1] for w in text.split())
    rows = [(i, reverse(prose(i, 30)) if i % 2 else prose(i, 30), ("en", "xx")[i % 2], "x") for i in range(80)]
    odd = [(100, None, None, "x"), (101, "", "en", "x"), (102, "½ ² 77 ?", "en", "x"), (103, prose(9, 30_000), None, "x"), (104, "ZEBRA", None, "x"), (0, rows[0][1], "en", "x")]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string, lang string, nearest string")
    samples = language_id.language_samples(docs.where("doc_id % 3 != 0"), "text", "lang", rows=20)
    found = [(r.doc_id, r.nearest) for r in language_id.identify_languages(docs, samples).collect()]
    assert len(found) == 86 and {n for i, n in found if i in (100, 101, 102)} == {"und"}
    right = [n == ("en", "xx")[i % 2] for i, n in found if i < 80]
    assert sum(right) >= 0.95 * len(right) and dict(found)[103] == "en"
    nothing = docs.limit(0)
    assert language_id.identify_languages(nothing, language_id.language_samples(nothing, "text", "lang")).collect() == []


def test_pieces_and_tokens_through_spark(spark, odd_texts):
    texts = [None, prose(3, 30_000), *odd_texts, odd_texts[3]]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, pieces string")
    path = vocabulary("piece_bpe_32k.model")
    encoded = merge_dropout.encode_texts(docs, path, dropout=0.2, seed=3)
    assert {r.doc_id: r.text for r in merge_dropout.decode_pieces(encoded, path).collect()} == {i: t or "" for i, t in enumerate(texts)}
    assert encoded.where("size(pieces) != n_pieces").count() == 0
    again = merge_dropout.encode_texts(docs.repartition(7), path, dropout=0.2, seed=3)
    assert {r.doc_id: r.pieces for r in again.collect()} == {r.doc_id: r.pieces for r in encoded.collect()}

    path = vocabulary("byte_bpe_50k.json")
    library = Tokenizer.from_file(path).encode_batch([t or "" for t in texts], add_special_tokens=False)
    assert {r.doc_id: r.n_tokens for r in token_counts.count_tokens(docs, path).collect()} == {i: len(e.ids) for i, e in enumerate(library)}
    assert token_counts.count_tokens(docs.limit(0), path).collect() == encoded.limit(0).collect() == []


def test_language_samples_take_the_first_different_texts_by_hash(spark):
    # Made-up texts: many different ones, and one that fills half of the rows.
    texts = [f"text number {'abcdefghij'[i % 10] * (i // 10 + 1)}" for i in range(400)] + ["the same again"] * 400
    docs = spark.createDataFrame([(t, "en") for t in texts] + [(None, "en"), ("no label", None)], "text string, lang string")
    hashes = docs.where("lang is not null and text is not null").selectExpr("xxhash64(text) AS h", "text").distinct().orderBy("h")
    first = "".join(language_id.plain_words(r.text) + "\n" for r in hashes.limit(10).collect())
    assert language_id.language_samples(docs, "text", "lang", rows=10) == {"en": first.encode()}
