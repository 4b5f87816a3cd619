"""Token counts of a byte-level BPE vocabulary, by merging many pre-tokens at once.

A text is cut into pre-tokens by the vocabulary's split pattern. The bytes of
all pre-tokens not seen before lie in one ragged numpy array, and every step
applies each sequence's lowest-rank pair, at all its places, to all sequences
together, until none has a pair left. The symbols that survive are the tokens.

Applying a pair everywhere at once equals merging one place at a time, as a
merge only makes pairs of higher rank: a pair's symbols are made before it.

Nulls and empty texts have no tokens. Strings of the vocabulary's added tokens
count as one token each, as its own library reads them by default.
"""

from __future__ import annotations

import json
from functools import lru_cache

import numpy as np
import regex
from pyspark.sql import DataFrame

from .pairs import NO_MERGE, PairTable
from .texts import map_texts

#: The split pattern of byte-level BPE vocabularies.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"""
#: Pre-tokens remembered in a worker before it starts afresh.
REMEMBERED = 1_000_000


def byte_characters() -> list[str]:
    """The character that stands for each byte in a byte-level vocabulary."""
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = iter(range(256, 512))
    return [chr(b) if b in shown else chr(next(hidden)) for b in range(256)]


class TokenCounter:
    """Counts tokens with the vocabulary and merges of a tokenizer's JSON file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        vocab = spec["model"]["vocab"]
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in spec["model"]["merges"]]
        self.byte_ids = np.array([vocab[c] for c in byte_characters()], np.int64)
        left, right, made = np.array([(vocab[a], vocab[b], vocab[a + b]) for a, b in merges], np.int64).T
        self.pairs = PairTable(left, right, np.arange(len(merges)), made)
        added = [t["content"] for t in spec.get("added_tokens", [])]
        self.added = regex.compile("|".join(map(regex.escape, sorted(added, key=len, reverse=True)))) if added else None
        self.split = regex.compile(SPLIT)
        self.known: dict[str, int] = {}

    def counts(self, texts: list[str]) -> list[int]:
        """Tokens of each text.

        Without two spaces in a row, no pre-token reaches over a space, so the
        stretches between spaces (each with the space before it) are counted
        once each and remembered. Other texts are one stretch.
        """
        if len(self.known) > REMEMBERED:
            self.known.clear()
        extra, cut = [0] * len(texts), []
        for i, text in enumerate(texts):
            parts = self.added.split(text) if self.added else [text]
            extra[i] = len(parts) - 1
            words: list[str] = []
            for part in parts:
                words += part.replace(" ", "   ").split("  ") if "  " not in part else [part]
            cut.append(words)
        if new := list(set().union(*cut).difference(self.known)):
            found = [self.split.findall(w) for w in new]
            once = list(set().union(*found))
            tokens = dict(zip(once, self.merged([w.encode() for w in once]).tolist()))
            self.known.update((w, sum(map(tokens.__getitem__, f))) for w, f in zip(new, found))
        return [sum(map(self.known.__getitem__, words)) + more for words, more in zip(cut, extra)]

    def merged(self, words: list[bytes]) -> np.ndarray:
        """Symbols left of each non-empty word after all merges."""
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        symbols = self.byte_ids[np.frombuffer(b"".join(words), np.uint8)]
        result, which = lengths.copy(), np.arange(len(words))
        while len(which):
            starts = np.cumsum(lengths) - lengths
            ranks, made = self.pairs.find(symbols, starts)
            lowest = np.minimum.reduceat(ranks, starts)
            hit = (ranks == np.repeat(lowest, lengths)) & (ranks != NO_MERGE)
            hit = _from_the_left(hit)
            symbols = np.where(hit, made, symbols)
            gone = np.zeros(len(hit), bool)
            gone[1:] = hit[:-1]
            lengths = lengths - np.add.reduceat(hit, starts, dtype=np.int64)
            result[which] = lengths
            alive = (lowest != NO_MERGE) & (lengths > 1)
            stay = ~gone
            symbols = symbols[stay][np.repeat(alive, lengths)]
            which, lengths = which[alive], lengths[alive]
        return result


def _from_the_left(hit: np.ndarray) -> np.ndarray:
    """Of places in a row (as in ``aaaa``), every other one from the first."""
    if not (hit[1:] & hit[:-1]).any():
        return hit
    place = np.arange(len(hit))
    before = np.maximum.accumulate(np.where(hit, -1, place))
    return hit & ((place - before) % 2 == 1)


@lru_cache(maxsize=2)
def counter(path: str) -> TokenCounter:
    """The counter of a vocabulary file, kept by the worker between tasks."""
    return TokenCounter(path)


def count_tokens(docs: DataFrame, vocabulary: str, limit: int = 512, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row: the id, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` (more tokens than ``limit``).

    ``vocabulary`` is the path of a tokenizer's JSON file, readable by every
    worker. Repeated rows give repeated results; an empty table gives none.
    """

    def make():
        tokens = counter(vocabulary)

        def function(texts):
            n = tokens.counts(texts)
            return [len(t.encode()) for t in texts], n, [x > limit for x in n]

        return function

    return map_texts(docs, [id], text, make, "n_bytes long, n_tokens long, over_limit boolean")
