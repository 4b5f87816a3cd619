"""Shared plumbing: run a function over every text of a table, in bounded pieces."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

#: Characters handed to a text function at once (a longer text is handed over alone).
PIECE_CHARS = 1 << 21


def documents(spark: SparkSession, inputs_dir: str) -> DataFrame:
    """The corpus table of an inputs folder: doc_id, text, lang, source, n_chars."""
    return spark.read.parquet(f"{inputs_dir}/documents.parquet")


def pieces(texts: Sequence[str], max_chars: int = PIECE_CHARS) -> Iterator[slice]:
    """Slices of ``texts`` with at most ``max_chars`` characters, or one text, each."""
    start = total = 0
    for i, text in enumerate(texts):
        if i > start and total + len(text) > max_chars:
            yield slice(start, i)
            start, total = i, 0
        total += len(text)
    if start < len(texts):
        yield slice(start, len(texts))


def map_texts(
    df: DataFrame,
    keep: Sequence[str],
    text: str,
    make: Callable[[], Callable[[list[str]], Sequence]],
    fields: str,
    max_chars: int = PIECE_CHARS,
) -> DataFrame:
    """Apply a text function to every row; a null text is read as an empty one.

    ``make`` builds the function once per task. It takes a list of texts and
    returns one sequence (list, numpy or Arrow array) per column of the DDL
    string ``fields``. The ``keep`` columns pass through untouched. ``text`` may be
    a field of one of them, as in "row.text"; it then travels only once. Texts are
    handed over in lists of up to ``max_chars`` characters, a longer one alone.
    """
    schema = StructType([*df.select(*keep).schema, *StructType.fromDDL(fields)])
    names, types = schema.names, to_arrow_schema(schema).types[len(keep) :]
    kept, _, field = text.rpartition(".")
    inside = keep.index(kept) if kept in keep else None
    sent = [] if inside is not None else [F.col(text).cast("string").alias("_text")]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        function = make()
        for batch in batches:
            column = batch.column(len(keep)) if inside is None else pc.struct_field(batch.column(inside), field)
            texts = column.fill_null("").to_pylist()
            for part in pieces(texts, max_chars):
                same = [c.slice(part.start, part.stop - part.start) for c in batch.columns[: len(keep)]]
                made = [_column(v, t) for v, t in zip(function(texts[part]), types)]
                yield pa.RecordBatch.from_arrays(same + made, names=names)

    return df.select(*keep, *sent).mapInArrow(run, schema)


def whole_rows(df: DataFrame) -> DataFrame:
    """Each row as one column ``row``, to keep with a function's results whatever the columns' names."""
    return df.select(F.struct("*").alias("row"))


def _column(values, kind: pa.DataType) -> pa.Array:
    return values if isinstance(values, pa.Array) else pa.array(values, type=kind)
