"""SentencePiece segmentation with seeded merge-dropout, and its decoding.

A text is cut into words at spaces. Each word starts as single characters; an
agenda (a heap ordered by the pieces' rank, then place) proposes merges of
neighbours, and a hash keyed by the seed, the text and the word's place in it
decides for each whether it is skipped, so every occurrence of a word is
sampled anew. Occurrences of a frequent word that skip the same of its possible
merges come out alike, and are segmented only once for the texts at hand. The agendas
of all words run in step, as numpy arrays. Without dropout this is the vocabulary's own
segmentation.

Characters outside the vocabulary, and the character that stands for a space,
become byte pieces, so any text decodes to itself. A null text is read as an
empty one, which has no pieces.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from functools import lru_cache
from heapq import heappop, heappush
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
import sentencepiece
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .pairs import NO_MERGE, PairTable
from .syncmers import joined_hash
from .texts import map_texts

SPACE = "▁"
#: Frequent words whose possible merges a worker remembers before it starts afresh.
REMEMBERED = 100_000
#: Characters encoded at once, which bounds the arrays that this takes.
AT_HAND = 1 << 19
#: Characters from which a word gets an agenda of its own.
LONG = 200
#: Occurrences among the texts at hand from which it pays to list a word's possible merges.
OFTEN = 8
#: Word occurrences whose skipped merges are worked out at once.
AT_ONCE = 1 << 16


class Segmenter:
    """Encodes with the pieces of a SentencePiece model of merge type, and decodes."""

    def __init__(self, path: str, dropout: float = 0.1, seed: int = 0):
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        size = model.get_piece_size()
        self.raw = [b""] * size
        ids, self.byte_ids = {}, np.zeros(256, np.int64)
        for i in range(size):
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                self.raw[i] = bytes([int(piece[1:-1], 16)])
                self.byte_ids[self.raw[i][0]] = i
            elif not (model.is_control(i) or model.is_unknown(i)):
                self.raw[i] = piece.replace(SPACE, " ").encode()
                ids[piece] = i
        order = {i: rank for rank, i in enumerate(sorted(ids.values(), key=lambda i: -model.get_score(i)))}
        splits = [(ids[p[:n]], ids[p[n:]], order[i], i) for p, i in ids.items() for n in range(1, len(p)) if p[:n] in ids and p[n:] in ids]
        self.pairs = PairTable(*np.array(splits, np.int64).T)
        self.merges = {(a, b): (rank, made) for a, b, rank, made in splits}
        self.letters = np.full(0x110000, -1, np.int64)
        for piece, i in ids.items():
            if len(piece) == 1 and piece != SPACE:
                self.letters[ord(piece)] = i
        self.letters[ord(" ")] = ids[SPACE]
        self.keys = np.array([xxhash.xxh64_intdigest(str(i), seed) for i in range(size)], np.uint64)
        self.spelled = {p.replace(SPACE, " "): i for p, i in ids.items()}
        self.longest = max(map(len, ids))
        self.skipped, self.seed = np.uint64(int(dropout * (1 << 32))), seed
        self.possible: dict[str, bytes] = {}

    def _symbols(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Symbols of all words in a row, and how many each has: a piece a character, or its bytes."""
        codes = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
        symbols = self.letters[codes]
        sizes = np.where(symbols >= 0, 1, 1 + (codes > 0x7F) + (codes > 0x7FF) + (codes > 0xFFFF).astype(np.int64))
        ends = np.cumsum(sizes)
        made = np.repeat(symbols, sizes)
        for code in np.unique(codes[symbols < 0]).tolist():
            for n, byte in enumerate(chr(code).encode()):
                made[(ends - sizes)[codes == code] + n] = self.byte_ids[byte]
        last = np.cumsum(np.fromiter(map(len, words), np.int64, len(words))) - 1
        return made, np.diff(ends[last], prepend=0)

    def _skips(self, made: np.ndarray, place: np.ndarray, key: np.ndarray) -> np.ndarray:
        """Whether the keyed hash of a merge and its place in the word drops it."""
        mixed = (self.keys[made] ^ (place.astype(np.uint64) * np.uint64(8191) + key)) * np.uint64(0x9E3779B97F4A7C15)
        return (mixed ^ mixed >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9) >> np.uint64(32) < self.skipped

    def _merges(self, word: str) -> bytes:
        """All merges that can come up in a word, whatever is skipped: the piece each makes, and its place (32-bit)."""
        places = [0, *accumulate(1 if c in self.spelled else len(c.encode()) for c in word)]
        ends = range(2, self.longest + 1)
        found = [(self.spelled[p], places[i]) for i in range(len(word) - 1) for n in ends if i + n <= len(word) and (p := word[i : i + n]) in self.spelled]
        return np.array(found, np.int32).tobytes()

    def _skipped_sets(self, words: list[str], which: np.ndarray, keys: np.ndarray) -> np.ndarray:
        """For each occurrence of one of ``words``, a hash of the set of merges that its key skips; 0 for none.

        Rare and long words have no listed merges; the key itself stands for their set.
        """
        if len(self.possible) > REMEMBERED:
            self.possible.clear()
        often = np.flatnonzero(np.bincount(which) >= OFTEN).tolist()
        self.possible.update((w, self._merges(w)) for w in map(words.__getitem__, often) if len(w) <= LONG and w not in self.possible)
        merges = [self.possible.get(w, b"") for w in words]
        made, place = np.frombuffer(b"".join(merges), np.int32).reshape(-1, 2).T
        sizes = np.fromiter(map(len, merges), np.int64, len(merges)) // 8
        begins = np.cumsum(sizes) - sizes
        sets = np.where(np.fromiter((w in self.possible for w in words), bool, len(words))[which], np.uint64(0), keys)
        for start in range(0, len(which), AT_ONCE):
            own, key = which[start : start + AT_ONCE], keys[start : start + AT_ONCE]
            count = sizes[own]
            owner = np.repeat(np.arange(len(own)), count)
            at = np.arange(len(owner)) + np.repeat(begins[own] - np.cumsum(count) + count, count)
            skips = np.flatnonzero(self._skips(made[at], place[at], key[owner]))
            at, owner = at[skips], owner[skips]
            if len(at):
                first = np.flatnonzero(np.diff(owner, prepend=-1))
                sets[start + owner[first]] = np.add.reduceat(joined_hash(self.keys[made[at]], place[at].astype(np.uint64)), first)
        return sets

    def segmented(self, words: list[str], keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Piece ids of non-empty words, each with its key, in a row, and how many each word has.

        The agendas of all words run in step, each doing its best merge.
        """
        symbols, lengths = self._symbols(words)
        key = np.repeat(keys, lengths)
        place = np.arange(len(symbols)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        which, finished = np.arange(len(words)), []
        while len(which):
            starts = np.cumsum(lengths) - lengths
            ranks, made = self.pairs.find(symbols, starts)
            some = np.flatnonzero(ranks != NO_MERGE)
            ranks[some[self._skips(made[some], place[some], key[some])]] = NO_MERGE
            best = np.minimum.reduceat(ranks, starts)
            done = best == NO_MERGE
            if done.any():
                own = np.repeat(done, lengths)
                finished.append((symbols[own].astype(np.int32), which[done], lengths[done]))
                symbols, place, key, ranks, made = symbols[~own], place[~own], key[~own], ranks[~own], made[~own]
                which, lengths, best = which[~done], lengths[~done], best[~done]
            word = np.repeat(np.arange(len(which)), lengths)
            at = np.flatnonzero(ranks == best[word])
            at = at[np.diff(word[at], prepend=-1) > 0]
            symbols[at] = made[at]
            left = np.ones(len(symbols), bool)
            left[at + 1] = False
            symbols, place, key = symbols[left], place[left], key[left]
            lengths = lengths - 1
        if not finished:
            return np.zeros(0, np.int32), np.zeros(0, np.int64)
        ids, which, sizes = (np.concatenate(c) for c in zip(*finished))
        order = np.argsort(which)
        return _runs(ids, (np.cumsum(sizes) - sizes)[order], sizes[order]), sizes[order]

    def agenda(self, word: str, key: np.uint64) -> np.ndarray:
        """The same for one word of any length, with a heap for its agenda."""
        ids = self._symbols([word])[0].tolist()
        before, after = list(range(-1, len(ids) - 1)), list(range(1, len(ids) + 1))
        agenda: list[tuple[int, int, int, int, int]] = []

        def propose(i: int, j: int) -> None:
            if merge := self.merges.get((ids[i], ids[j])):
                if not self._skips(np.array([merge[1]]), np.array([i]), key)[0]:
                    heappush(agenda, (merge[0], i, ids[i], ids[j], merge[1]))

        for i in range(len(ids) - 1):
            propose(i, i + 1)
        while agenda:
            _, i, left, right, made = heappop(agenda)
            j = after[i]
            if ids[i] != left or j >= len(ids) or ids[j] != right:
                continue
            ids[i], ids[j], after[i] = made, -1, after[j]
            if after[i] < len(ids):
                before[after[i]] = i
                propose(i, after[i])
            if before[i] >= 0:
                propose(before[i], i)
        return np.array([i for i in ids if i >= 0], np.int32)

    def encode_all(self, texts: list[str]) -> list[np.ndarray]:
        """Piece ids of each text; a space is put before it, as the vocabulary expects."""
        cut = [_words(t) for t in texts]
        words, counts = list(chain.from_iterable(cut)), np.fromiter(map(len, cut), np.int64, len(cut))
        if not words:
            return [np.zeros(0, np.int32) for _ in texts]
        ends = np.cumsum(counts)
        own = np.fromiter((xxhash.xxh64_intdigest(t, self.seed) for t in texts), np.uint64, len(texts))
        keys = joined_hash(np.repeat(own, counts), (np.arange(len(words)) - np.repeat(ends - counts, counts)).astype(np.uint64))
        number = {w: i for i, w in enumerate(dict.fromkeys(words))}
        which = np.fromiter(map(number.__getitem__, words), np.int64, len(words))
        sets = self._skipped_sets(list(number), which, keys) if self.skipped else np.zeros(len(words), np.uint64)
        order = np.lexsort((sets, which))
        new = np.ones(len(order), bool)
        new[1:] = (which[order][1:] != which[order][:-1]) | (sets[order][1:] != sets[order][:-1])
        alike = np.empty(len(order), np.int64)
        alike[order] = np.cumsum(new) - 1
        lead = order[new]
        cases = [words[i] for i in lead.tolist()]
        long = np.fromiter(map(len, cases), np.int64, len(cases)) > LONG
        ids, sizes = self.segmented([w for w in cases if len(w) <= LONG], keys[lead[~long]])
        alone = [self.agenda(cases[i], keys[lead[i]]) for i in np.flatnonzero(long).tolist()]
        size = np.empty(len(cases), np.int64)
        size[~long], size[long] = sizes, [len(a) for a in alone]
        start = np.empty(len(cases), np.int64)
        start[~long] = np.cumsum(sizes) - sizes
        start[long] = len(ids) + np.cumsum(size[long]) - size[long]
        made = _runs(np.concatenate([ids, *alone]), start[alike], size[alike])
        return np.split(made, np.append(0, np.cumsum(size[alike]))[ends[:-1]])

    def decode(self, ids: np.ndarray) -> str:
        """The text that was encoded."""
        return b"".join(map(self.raw.__getitem__, ids.tolist())).decode()[1:]


def _runs(values: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The stretches of ``values`` with these starts and sizes, in a row."""
    return values[np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)]


def _words(text: str) -> list[str]:
    """The text after one space, cut before each word: every item is spaces and what follows them. An empty text has none."""
    if not text:
        return []
    words = (" " + text).split(" ")[1:]
    if "" not in words:
        return [" " + w for w in words]
    made, lead = [], ""
    for word in words:
        lead += " "
        if word:
            made.append(lead + word)
            lead = ""
    return made + [lead] if lead else made


@lru_cache(maxsize=2)
def segmenter(path: str, dropout: float, seed: int) -> Segmenter:
    return Segmenter(path, dropout, seed)


def encode_texts(docs: DataFrame, model: str, dropout: float = 0.1, seed: int = 0, keep: Sequence[str] = ("doc_id",), text: str = "text") -> DataFrame:
    """Per row: the ``keep`` columns, ``pieces`` (array of piece ids) and ``n_pieces``.

    ``model`` is the path of a SentencePiece model of merge type, readable by
    every worker. One seed gives one result, whatever the partitions.
    """

    def make():
        own = segmenter(model, dropout, seed)

        def function(texts):
            made = own.encode_all(texts)
            ends = np.cumsum([0, *map(len, made)], dtype=np.int32)
            flat = np.concatenate(made) if made else np.zeros(0, np.int32)
            return pa.ListArray.from_arrays(pa.array(ends), pa.array(flat)), np.diff(ends)

        return function

    return map_texts(docs, keep, text, make, "pieces array<int>, n_pieces int", AT_HAND)


def decode_pieces(encoded: DataFrame, model: str, keep: Sequence[str] = ("doc_id",), pieces: str = "pieces") -> DataFrame:
    """Per row: the ``keep`` columns and the decoded ``text`` (null pieces: empty)."""
    kept = encoded.select(*keep)
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema), "text string"])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = segmenter(model, 0.0, 0)
        for batch in batches:
            arrays = batch.column(len(keep))
            ids, ends = arrays.flatten().to_numpy(), np.cumsum(arrays.value_lengths().fill_null(0).to_numpy()).tolist()
            texts = pa.array([own.decode(ids[a:b]) for a, b in zip([0, *ends], ends)], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns[: len(keep)], texts], names=[*keep, "text"])

    return encoded.select(*keep, F.col(pieces).alias("_pieces")).mapInArrow(run, schema)
