"""Toxic spans and document scores from a conditional random field.

Document labels first tell which words (or beginnings of words) occur in toxic
documents far more often than chance allows; these label the tokens of a
training sample. The field learns from the labelled tokens, and the marginals
of its forward-backward pass give offending offsets. A document's score is a
calibrated function of the number of toxic tokens it is expected to hold.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass, field
from itertools import chain

import numpy as np
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .crf import likely, messages, train
from .texts import map_texts, pieces

_WORD = re.compile(r"[^\W\d_]+")
SLOTS = 1 << 17
#: Words remembered in a worker before it starts afresh.
REMEMBERED = 1_000_000
#: Most words of a sequence in training, and most that a sequence tells of in scoring; longer texts are cut into several.
STRETCH = 24
#: Words that a sequence also reads on either side in scoring, so that a cut hides no neighbours.
BESIDE = 12


def traits(word: str) -> tuple[str, ...]:
    """What is known of a word: itself, how it begins and how it ends."""
    word = word.lower()
    return word, word[:5] + "-", word[:4] + "-", "-" + word[-3:]


class Evidence(dict):
    """The evidence of each word met so far; a new word's is the sum of its traits' weights."""

    def __init__(self, weights: np.ndarray):
        super().__init__()
        self.weights = weights

    def __missing__(self, word: str) -> float:
        self[word] = found = float(sum(map(self.weights.item, slots(word))))
        return found


@dataclass
class ToxicityModel:
    weights: np.ndarray
    moves: np.ndarray
    scale: np.ndarray = field(default_factory=lambda: np.array([-3.0, 1.0, 0.0]))

    def __post_init__(self):
        self.known = Evidence(self.weights)

    def tagged(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """How likely each word of all texts is toxic, and how many words each text has."""
        cut = [_WORD.findall(t) for t in texts]
        lengths = np.fromiter(map(len, cut), np.int64, len(cut))
        if len(self.known) > REMEMBERED:
            self.known.clear()
        evidence = np.fromiter(map(self.known.__getitem__, chain.from_iterable(cut)), float, int(lengths.sum()))
        at, sizes, inner = overlapping(lengths)
        return likely(sum(messages(evidence[at], sizes, self.moves))[inner]), lengths

    def scores(self, toxic: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        return likely(_summary(toxic, lengths) @ self.scale)


def stretches(lengths: np.ndarray) -> np.ndarray:
    """Lengths of the sequences that texts of ``lengths`` words are cut into."""
    counts = -(-lengths // STRETCH)
    made = np.full(int(counts.sum()), STRETCH)
    some = lengths > 0
    made[np.cumsum(counts)[some] - 1] = (lengths - (counts - 1) * STRETCH)[some]
    return made


def overlapping(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The words of all sequences with those beside them, each sequence's length, and which words are its own."""
    own, ends = stretches(lengths), np.cumsum(lengths)
    text = np.repeat(np.arange(len(lengths)), -(-lengths // STRETCH))
    stop = np.cumsum(own)
    start = stop - own
    first, last = np.maximum(start - BESIDE, (ends - lengths)[text]), np.minimum(stop + BESIDE, ends[text])
    sizes = last - first
    at = np.arange(int(sizes.sum())) + np.repeat(first - np.cumsum(sizes) + sizes, sizes)
    return at, sizes, (at >= np.repeat(start, sizes)) & (at < np.repeat(stop, sizes))


def slots(word: str) -> list[int]:
    return [0, *(1 + xxhash.xxh32_intdigest(t) % (SLOTS - 1) for t in traits(word))]


def _summary(toxic: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Of each text: one, the log of its expected toxic words, the log of its length."""
    sums = np.concatenate([[0.0], np.cumsum(toxic)])
    ends = np.cumsum(lengths)
    return np.stack([np.ones(len(lengths)), np.log(sums[ends] - sums[ends - lengths] + 1e-2), np.log1p(lengths)], axis=1)


def telling_words(texts: list[list[str]], toxic: list[int]) -> set[str]:
    """Words with a trait that toxic texts show far more often than chance allows, given how many traits there are."""
    starts = {w: traits(w)[:3] for w in set().union(*texts)}
    share = sum(toxic) / max(len(toxic), 1)
    shown: Counter[str] = Counter()
    for words in (w for w, label in zip(texts, toxic) if label):
        shown.update({t for w in set(words) for t in starts[w]})
    bound = np.log(len(shown) + 1) + 3
    frequent = {t: p for t, p in shown.items() if p * np.log(1 / share) > bound}
    clean: Counter[str] = Counter()
    for words in (w for w, label in zip(texts, toxic) if not label):
        clean.update({t for w in set(words) for t in starts[w] if t in frequent})
    found = set()
    for trait, p in frequent.items():
        n = clean[trait]
        gain = p * np.log(p / (p + n) / share) + (n * np.log(n / (p + n) / (1 - share)) if n else 0)
        if p > 9 * n * share / (1 - share) and gain > bound:
            found.add(trait)
    return {w for w, own in starts.items() if found.intersection(own)}


def learn_toxicity(labelled: DataFrame, rows: int = 3000, chars: int = 20_000, text: str = "text", label: str = "toxic", totals: dict[int, int] | None = None) -> ToxicityModel:
    """Fit the field on up to ``rows`` distinct whole texts of each label, spread evenly by hash.

    These are fewer where they would have more than ``chars`` characters on
    average over ``rows``, so the sample that reaches the driver is bounded.
    ``totals`` tells how many rows have each label where ``labelled`` is itself
    a sample; scores are chances among that many. With no toxic or no clean
    text, every score is low.
    """
    known = labelled.select(F.col(text).alias("text"), F.col(label).cast("int").alias("label")).dropna().withColumn("hash", F.xxhash64("text"))
    totals = totals or dict(known.groupBy("label").count().collect())
    ranked = known.withColumn("n", F.row_number().over(Window.partitionBy("label").orderBy("hash")))
    chosen = ranked.where((F.col("n") <= rows) & F.col("label").isin(0, 1))
    so_far = F.sum(F.length("text").cast("long")).over(Window.partitionBy("label").orderBy("n"))
    sample = chosen.withColumn("so_far", so_far).where(F.col("so_far") <= rows * chars).select("label", "text").collect()
    sample = sorted({(r.text, r.label) for r in sample})
    once: dict[str, str] = {}  # each word is held in memory once
    texts, toxic = [[once.setdefault(w, w) for w in _WORD.findall(t)] for t, _ in sample], [y for _, y in sample]
    if len(set(toxic)) < 2:
        return ToxicityModel(np.zeros(SLOTS), np.zeros(3), np.array([-5.0, 0.0, 0.0]))
    telling = telling_words(texts, toxic)
    marked = [[int(y and w in telling) for w in words] for words, y in zip(texts, toxic)]
    parts = [(words[i : i + STRETCH], tags[i : i + STRETCH]) for words, tags in zip(texts, marked) for i in range(0, len(words), STRETCH)]
    hot = [s for s in parts if any(s[1])]
    cold = [s for s in parts if not any(s[1])]
    chosen = hot + cold[:: max(1, len(cold) // (len(hot) + 100))]
    lengths = np.array([len(words) for words, _ in chosen])
    number = {w: i for i, w in enumerate(dict.fromkeys(w for words, _ in chosen for w in words))}
    features = np.array([slots(w) for w in number], np.int32)[[number[w] for words, _ in chosen for w in words]]
    weights, moves = train(features, np.array([t for _, tags in chosen for t in tags]), lengths, SLOTS)
    model = ToxicityModel(weights, moves)
    summary = [_summary(*model.tagged([t for t, _ in sample[part]])) for part in pieces([t for t, _ in sample])]
    model.scale = _calibrated(np.concatenate(summary), np.array(toxic), totals[1] / (totals[0] + totals[1]))
    model.known.clear()
    return model


def _calibrated(x: np.ndarray, y: np.ndarray, share: float, rounds: int = 30, ridge: float = 1e-2) -> np.ndarray:
    """Logistic regression by Newton's method, lightly held back; rows are weighted so that ``share`` of them is toxic."""
    w = np.zeros(x.shape[1])
    weight = np.where(y == 1, share / y.mean(), (1 - share) / (1 - y.mean()))
    for _ in range(rounds):
        p = likely(x @ w)
        bent = (x * (weight * p * (1 - p))[:, None]).T @ x + ridge * len(y) / 100 * np.eye(len(w))
        w += np.linalg.solve(bent, x.T @ (weight * (y - p)) - ridge * len(y) / 100 * w)
    return w


def score_toxicity(docs: DataFrame, model: ToxicityModel, keep: Sequence[str] = ("doc_id",), text: str = "text") -> DataFrame:
    """Per row: the ``keep`` columns, ``score`` (0 to 1) and ``spans``, the start, end and likelihood of each toxic word.

    Null and empty texts have no words and a low score.
    """
    weights, moves, scale = model.weights.astype(np.float32), model.moves, model.scale

    def make():
        own = ToxicityModel(weights, moves, scale)

        def function(texts):
            toxic, lengths = own.tagged(texts)
            spans, at = [], 0
            for text, n in zip(texts, lengths.tolist()):
                part, at = toxic[at : at + n], at + n
                found = [*_WORD.finditer(text)] if (part >= 0.5).any() else []
                spans.append([{"start": found[i].start(), "end": found[i].end(), "likelihood": float(part[i])} for i in np.flatnonzero(part >= 0.5)])
            return own.scores(toxic, lengths), spans

        return function

    return map_texts(docs, keep, text, make, "score double, spans array<struct<start: int, end: int, likelihood: double>>")
