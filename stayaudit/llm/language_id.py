"""Language identification by compression with one zstandard dictionary per language.

Each language's dictionary is raw text of that language. A text is compressed
with each of them, in blocks so that a long text leans on the dictionary
throughout, and belongs to the language that gives the fewest bytes. A narrow
margin to the second language is a rejection.
"""

from __future__ import annotations

import re

import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .texts import map_texts

UNKNOWN = "und"
_NO_LETTERS = re.compile(r"[\W\d_]+")


def plain_words(text: str) -> str:
    """Lower-case words with one space between; punctuation and digits tell little of a language."""
    return _NO_LETTERS.sub(" ", text.lower()).strip()


def language_samples(labelled: DataFrame, text: str, label: str, rows: int = 400, size: int = 1 << 17) -> dict[str, bytes]:
    """Raw text of each language: ``size`` bytes at most, from the beginnings of ``rows`` texts spread evenly by hash.

    A beginning has 4 * ``size`` / ``rows`` characters at most. The bound makes
    this the only data that reaches the driver. Rows with a null text or label
    are passed over; repeated texts of a language count once.

    Hashes are spread evenly, so the first ``rows`` of n different texts lie in
    about the first ``rows`` / n of the hashes' range. Only twice that share is
    ranked, which keeps the ranking small however many texts a language has.
    """
    begun = F.substring(text, 1, 4 * size // rows)
    known = labelled.select(F.col(label).alias("label"), F.xxhash64(text).alias("hash"), begun.alias("text")).dropna()
    different = known.groupBy("label").agg(F.approx_count_distinct("hash").alias("texts"))
    early = F.col("hash") / 2.0**64 + 0.5 <= (2 * rows + 100) / F.col("texts")
    ranked = known.join(F.broadcast(different), "label").where(early).groupBy("label", "hash").agg(F.min("text").alias("text"))
    place = F.row_number().over(Window.partitionBy("label").orderBy("hash"))
    picked = ranked.withColumn("place", place).where(F.col("place") <= rows)
    samples: dict[str, bytes] = {}
    for row in picked.orderBy("label", "hash").toLocalIterator():
        samples[row.label] = (samples.get(row.label, b"") + plain_words(row.text).encode() + b"\n")[:size]
    return dict(sorted(samples.items()))


class Languages:
    """Compressors for a set of language samples."""

    def __init__(self, samples: dict[str, bytes], level: int = 3, block: int = 4096):
        self.names, self.block = list(samples), block
        self.compressors = []
        for sample in samples.values():
            content = zstandard.ZstdCompressionDict(sample, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            content.precompute_compress(level=level)
            self.compressors.append(zstandard.ZstdCompressor(level=level, dict_data=content, write_content_size=False))

    def closest(self, text: str) -> tuple[str, float]:
        """The language of fewest bytes, the first by name of equal ones, and by what share it beats the second."""
        raw = plain_words(text).encode()
        # Fractions and raised digits pass for word characters, but aren't letters.
        if not self.names or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0
        blocks = [raw[i : i + self.block] for i in range(0, len(raw), self.block)]
        sizes = sorted((sum(len(c.compress(b)) for b in blocks), name) for c, name in zip(self.compressors, self.names))
        return sizes[0][1], 1 - sizes[0][0] / sizes[1][0] if len(sizes) > 1 else 1.0


def identify_languages(docs: DataFrame, samples: dict[str, bytes], min_margin: float = 0.02, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row: the id, ``nearest`` language, ``margin`` (0 to 1) and ``language``.

    ``language`` is ``nearest``, or ``und`` where the margin is below
    ``min_margin``. Texts that are null or have no letter are ``und`` in both,
    as are all texts when there is no sample. Repeated rows each get a result, and
    an empty table gives none.
    """

    def make():
        languages = Languages(samples)

        def function(texts):
            found = [languages.closest(t) for t in texts]
            return [n for n, _ in found], [m for _, m in found], [n if m >= min_margin else UNKNOWN for n, m in found]

        return function

    return map_texts(docs, [id], text, make, "nearest string, margin double, language string")
