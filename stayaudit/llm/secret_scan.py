"""Secret scans: fixed patterns, and automata learned from what these patterns label.

Patterns find assigned passwords and tokens, access keys and long hex strings.
The values they label train one probabilistic automaton for each kind. Every
run of credential characters that isn't part of a match is then a candidate, and
one whose format is as likely under an automaton as the labelled values' is
reported as ``format``. So is a longer run that a match is only a part of.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .automata import Automaton
from .texts import map_texts

KINDS = ("assign", "access", "hex", "format")
#: Words that an assignment starts with; a text without any of them has none.
_NAMES = ("passw", "secret", "token", "apikey", "api_key")
_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
_HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{32,}")
#: Scored runs that a worker remembers before it starts afresh.
REMEMBERED = 100_000

Span = tuple[int, int, str, str]  # start, end, kind, value


def pattern_spans(text: str) -> list[Span]:
    """Matches of the fixed patterns, leftmost and non-overlapping within each kind."""
    found = []
    low = text.lower()
    if any(name in low for name in _NAMES):
        found += [(*m.span(), "assign", m[2]) for m in _ASSIGN.finditer(text) if len(m[2]) >= 8]
    found += [(*m.span(), "access", m[0]) for m in _ACCESS.finditer(text)]
    found += [(*m.span(), "hex", m[0]) for m in _HEX.finditer(text)]
    return in_order(found)


def in_order(spans: Iterable[Span]) -> list[Span]:
    return sorted(spans, key=lambda s: (s[0], KINDS.index(s[2])))


class Formats:
    """One automaton a kind, and the likelihood that labelled values of the kind reach."""

    def __init__(self, labelled: dict[str, list[str]], share: float = 0.05):
        self.models = []
        for kind, values in sorted(labelled.items()):
            model = Automaton(values)
            scores = sorted(map(model.likelihood, values))
            self.models.append((model, scores[int(share * len(scores))], min(map(len, values))))
        self.runs = re.compile(r"[A-Za-z0-9+/_=-]{%d,}" % min((least for *_, least in self.models), default=1))
        self.known: dict[str, bool] = {}

    def candidates(self, text: str) -> Iterable[re.Match]:
        """Whole runs of credential characters, no shorter than all labelled values."""
        return self.runs.finditer(text) if self.models else ()

    def like(self, value: str) -> bool:
        if value not in self.known:
            if len(self.known) >= REMEMBERED:
                self.known.clear()
            self.known[value] = any(len(value) >= least and model.likelihood(value) >= bound for model, bound, least in self.models)
        return self.known[value]


def label_credentials(docs: DataFrame, rows: int = 50_000, values: int = 1000, text: str = "text") -> dict[str, list[str]]:
    """Values that the fixed patterns label in a sample of about ``rows`` texts, spread evenly by hash.

    At most ``values`` distinct values of each kind reach the driver.
    """
    share = rows / max(docs.count(), rows)
    sample = docs.where(F.pmod(F.xxhash64(text), F.lit(1 << 50)) < int(share * (1 << 50)))

    def make():
        return lambda texts: [[[(k, v) for _, _, k, v in pattern_spans(t)] for t in texts]]

    found = map_texts(sample, [], text, make, "found array<struct<kind: string, value: string>>")
    once = found.select(F.explode("found").alias("f")).select("f.*").distinct()
    ranked = once.withColumn("n", F.row_number().over(Window.partitionBy("kind").orderBy(F.xxhash64("value"), "value")))
    labelled: dict[str, list[str]] = {}
    for row in ranked.where(F.col("n") <= values).orderBy("kind", "n").collect():
        labelled.setdefault(row.kind, []).append(row.value)
    return labelled


def _finder(labelled: dict[str, list[str]]) -> Callable[[str], list[Span]]:
    """A function that finds all spans of a text, by pattern and by format."""
    formats = Formats(labelled)

    def spans(text: str) -> list[Span]:
        sure = pattern_spans(text)
        more = [(*m.span(), "format", m[0]) for m in formats.candidates(text) if formats.like(m[0]) and not any(s <= m.start() and m.end() <= e for s, e, *_ in sure)]
        return in_order(sure + more) if more else sure

    return spans


def find_secrets(docs: DataFrame, labelled: dict[str, list[str]], keep: Sequence[str] = ("doc_id",), text: str = "text") -> DataFrame:
    """Per row: the ``keep`` columns and ``secrets``, an array of (start, end, kind, value) in code points, by start and kind.

    Kinds are ``assign``, ``access`` and ``hex`` by pattern, and ``format``
    for runs that aren't within these and that an automaton takes for a credential.
    Null and empty texts have none. Repeated rows each get a result.
    """

    def make():
        spans = _finder(labelled)
        return lambda texts: [[spans(t) for t in texts]]

    return map_texts(docs, keep, text, make, "secrets array<struct<start: int, end: int, kind: string, value: string>>")


def redact_secrets(docs: DataFrame, labelled: dict[str, list[str]], keep: Sequence[str] = ("doc_id",), text: str = "text", mark: str = "[SECRET]") -> DataFrame:
    """Per row: the ``keep`` columns and ``redacted``, the text with a mark in place of each run of secrets."""

    def make():
        spans = _finder(labelled)
        return lambda texts: [[redact(t, [s[:2] for s in spans(t)], mark) for t in texts]]

    return map_texts(docs, keep, text, make, "redacted string")


def redact(text: str, spans: Iterable[tuple[int, int]], mark: str = "[SECRET]") -> str:
    """``text`` with each run of covered code points replaced by ``mark``."""
    kept, at = [], 0
    for start, end in sorted(spans):
        if start >= at:
            kept += [text[at:start], mark]
        at = max(at, end)
    return "".join([*kept, text[at:]])
