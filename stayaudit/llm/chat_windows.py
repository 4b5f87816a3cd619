"""Chat formatting into windows of a token budget, with a loss mask.

Each turn is rendered between marks of its role. Control strings inside a text
get a backslash after their first character (one more where there are some),
so marks can't be forged and texts can be read back as they were. Prefix sums
of the rendered turns' tokens, marks and backslashes included, cut a conversation into windows of whole turns. A later
window repeats the system turn and the last turns within the history budget;
its loss mask covers new assistant texts only, so each is learned once.

Tokens are counted before turns are brought together, and each conversation
streams through its task a window at a time, so a very long one needs no more
memory than others. Turns are taken in order of (turn, role, text), nulls
first; null roles and texts are read as empty. A turn that is over the budget
alone makes a window of its own, which is then over the budget.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from itertools import accumulate, groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .texts import map_texts
from .token_counts import counter

#: Marks before and after the text of each role; other roles are written out between ROLE marks.
MARKS = {"system": ("[SYS]", "[/SYS]"), "user": ("[INST]", "[/INST]"), "assistant": ("<s>", "</s>")}
_PLAIN = re.compile(r"([<\[])(\\*/?(?:s>|(?:SYS|INST|ROLE|TURN)\]))")
_ESCAPED = re.compile(r"([<\[])\\(\\*/?(?:s>|(?:SYS|INST|ROLE|TURN)\]))")
_TURN = re.compile(r"\[SYS\](.*?)\[/SYS\]|\[INST\](.*?)\[/INST\]|<s>(.*?)</s>|\[ROLE\](.*?)\[/ROLE\](.*?)\[/TURN\]", re.DOTALL)


def escape(text: str) -> str:
    return _PLAIN.sub(r"\1\\\2", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1\2", text)


def render(role: str, text: str) -> str:
    before, after = MARKS.get(role) or (f"[ROLE]{escape(role)}[/ROLE]", "[/TURN]")
    return before + escape(text) + after


def _parted(said: str) -> tuple[str, str]:
    """Role and text from the role's length, a colon, and both in a row."""
    size, _, both = said.partition(":")
    return both[: int(size)], both[int(size) :]


def read_turns(formatted: str) -> Iterator[tuple[str, str]]:
    """Role and text of each turn of a formatted stretch, as they were."""
    for m in _TURN.finditer(formatted):
        yield ((*MARKS, unescape(m[4] or ""))[min(m.lastindex, 4) - 1], unescape(m[m.lastindex]))


def _window(first: list, turns: list) -> tuple[str, int, list[dict]]:
    """Text of a window, where its new turns start, and the spans of new assistant texts."""
    text = "".join(t for _, t, _ in first)
    new_from, spans = len(text), []
    for role, rendered, _ in turns:
        if role == "assistant":
            before, after = map(len, MARKS[role])
            spans.append({"start": new_from + before, "end": new_from + len(rendered) - after})
        new_from += len(rendered)
    return text + "".join(t for _, t, _ in turns), len(text), spans


def cut_windows(turns: Iterable[tuple[str, str, int]], budget: int, history: int) -> Iterator[tuple[str, int, list[dict]]]:
    """Windows of one conversation from its (role, rendered text, tokens) in order."""
    system, repeated, new = [], [], []
    used = 0  # tokens of the window so far
    for turn in turns:
        if new and used + turn[2] > budget:
            yield _window(repeated, new)
            seen = [t for t in (repeated + new) if not system or t is not system[0]]
            kept = system if turn[2] + sum(t[2] for t in system) <= budget else []
            room = min(history, budget - turn[2] - sum(t[2] for t in kept))
            sums = [0, *accumulate(t[2] for t in seen)]
            repeated = kept + seen[bisect_left(sums, sums[-1] - max(room, 0)) :]
            used, new = sum(t[2] for t in repeated), []
        elif not new and not repeated and turn[0] == "system":
            system = [turn]
        new.append(turn)
        used += turn[2]
    if new:
        yield _window(repeated, new)


def format_conversations(turns: DataFrame, vocabulary: str, budget: int = 2048, history: int = 512) -> DataFrame:
    """Windows of (conv_id, turn, role, text) rows.

    Returns conv_id, ``window`` (0, 1, ...), ``formatted``, ``new_from`` (code
    points of repeated turns before the new ones) and ``loss`` (array of start
    and end of the texts to learn). Rows of a conversation come out together
    and in order within a partition. An empty table gives no rows.
    """
    both = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))

    def make():
        tokens = counter(vocabulary)
        return lambda said: [tokens.counts([render(*_parted(s)) for s in said])]

    said = both.withColumn("said", F.concat(F.length("role").cast("string"), F.lit(":"), "role", "text"))
    counted = map_texts(said, ["conv_id", "turn", "role", "text"], "said", make, "tokens long")
    ordered = counted.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    key = both.schema["conv_id"].dataType.simpleString()
    names = ["conv_id", "window", "formatted", "new_from", "loss"]
    types = [pa.int64(), pa.string(), pa.int64(), pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))]

    def run(batches):
        rows = (r for b in batches for r in zip(*(b.column(i).to_pylist() for i in (0, 2, 3, 4))))
        held, size = [], 0
        for conv, own in groupby(rows, lambda r: r[0]):
            windows = cut_windows(((role, render(role, text), n) for _, role, text, n in own), budget, history)
            for i, (text, new_from, loss) in enumerate(windows):
                held.append((conv, i, text, new_from, loss))
                size += len(text)
                if size > 1 << 20:
                    yield batch(held)
                    held, size = [], 0
        if held:
            yield batch(held)

    def batch(rows):
        columns = list(zip(*rows))
        return pa.RecordBatch.from_arrays([pa.array(columns[0]).cast(kind), *map(pa.array, columns[1:], types)], names=names)

    from pyspark.sql.pandas.types import to_arrow_type

    kind = to_arrow_type(both.schema["conv_id"].dataType)
    return ordered.mapInArrow(run, f"conv_id {key}, window long, formatted string, new_from long, loss array<struct<start: long, end: long>>")


def digest_windows(windows: DataFrame) -> DataFrame:
    """Read formatted windows back: a digest per conversation of its turns and of what its loss masks cover.

    ``windows`` is the result of :func:`format_conversations`, as it comes.
    Texts pass through the digests one window at a time.
    """

    def run(batches):
        rows = (r for b in batches for r in zip(*(c.to_pylist() for c in b.columns)))
        made = []
        for conv, own in groupby(rows, lambda r: r[0]):
            turns, loss, n, learned, size = hashlib.sha256(), hashlib.sha256(), 0, 0, 0
            for _, _, text, new_from, spans in own:
                size += len(text)
                for role, said in read_turns(text[new_from:]):
                    turns.update(f"{role}\n{said}\n".encode())
                    n += 1
                for span in spans:
                    said = unescape(text[span["start"] : span["end"]])
                    loss.update(said.encode())
                    learned += len(said)
            made.append((conv, n, turns.hexdigest(), learned, loss.hexdigest(), size))
        if made:
            columns = list(zip(*made))
            yield pa.RecordBatch.from_arrays([pa.array(c) if i else pa.array(c).cast(kind) for i, c in enumerate(columns)], names=names)

    from pyspark.sql.pandas.types import to_arrow_type

    kind = to_arrow_type(windows.schema["conv_id"].dataType)
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    key = windows.schema["conv_id"].dataType.simpleString()
    return windows.mapInArrow(run, f"conv_id {key}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
