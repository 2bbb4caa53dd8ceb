"""Fill-in-middle rearrangement: teaching a model to fill gaps.

A text is cut twice between lines into a prefix, a middle and a suffix, which are put in
another order behind sentinels, so that a model trained on the result learns to write
the middle from what surrounds it.

The cuts are chosen by line, but texts are cut by code point. An indexable skip list
finds the code point at which a line starts: its links carry the number of lines and of
code points that they pass over, and a search goes down from the longest links to the
shortest, adding up both widths until it has passed exactly the lines asked for.
"""

from __future__ import annotations

from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logwarden.llm.batches import in_small_batches

PLAIN, PREFIX_FIRST, SUFFIX_FIRST = "plain", "psm", "spm"
#: Links of one lane that a link of the next lane passes over.
_FANOUT = 8


@dataclass(frozen=True)
class Sentinels:
    """The markers before the parts; a text that contains one is never rearranged."""

    prefix: str = "<P>"
    suffix: str = "<S>"
    middle: str = "<M>"

    def within(self, text: str) -> bool:
        return self.prefix in text or self.suffix in text or self.middle in text


class LineSkipList:
    """The lines of a text as an indexable skip list.

    A line ends behind its line feed; text behind the last line feed is a line too.
    ``lanes`` holds the links of each lane in order, the lowest first, as pairs of the lines and
    the code points that a link passes over.
    """

    def __init__(self, text: str):
        widths = [len(line) + 1 for line in text.split("\n")]
        widths[-1] -= 1
        if not widths[-1]:
            widths.pop()
        self.n_lines = len(widths)
        self.lanes = [[(1, width) for width in widths]]
        while len(self.lanes[-1]) > _FANOUT:
            below = self.lanes[-1]
            groups = (below[at : at + _FANOUT] for at in range(0, len(below), _FANOUT))
            self.lanes.append([(sum(n for n, _ in group), sum(width for _, width in group)) for group in groups])

    def start_of(self, line: int) -> int:
        """The code point at which line number ``line`` starts; the text's length for the line behind the last."""
        passed = start = at = 0
        for lane in reversed(self.lanes):
            while at < len(lane) and passed + lane[at][0] <= line:
                passed, start, at = passed + lane[at][0], start + lane[at][1], at + 1
            at *= _FANOUT
        return start


def _arrange(text: str, draws: tuple[int, int, int, int], rate: int, suffix_first_rate: int, marks: Sentinels) -> tuple:
    """Lines, form, code points of prefix and middle, and the rearranged text."""
    lines = LineSkipList(text)
    if not text or marks.within(text) or draws[2] % 100 >= rate:
        return lines.n_lines, PLAIN, None, None, text
    first, last = sorted(lines.start_of(draw % (lines.n_lines + 1)) for draw in draws[:2])
    prefix, middle, suffix = text[:first], text[first:last], text[last:]
    if draws[3] % 100 < suffix_first_rate:
        form, parts = SUFFIX_FIRST, (marks.suffix, suffix, marks.prefix, prefix, marks.middle, middle)
    else:
        form, parts = PREFIX_FIRST, (marks.prefix, prefix, marks.suffix, suffix, marks.middle, middle)
    return lines.n_lines, form, len(prefix), len(middle), "".join(parts)


def original_text(arranged: str, form: str, marks: Sentinels = Sentinels()) -> str:
    """The text that was rearranged into ``arranged``."""
    if form == PLAIN:
        return arranged
    outer, middle = arranged.split(marks.middle, 1)
    if form == PREFIX_FIRST:
        prefix, suffix = outer.removeprefix(marks.prefix).split(marks.suffix, 1)
    else:
        suffix, prefix = outer.removeprefix(marks.suffix).split(marks.prefix, 1)
    return prefix + middle + suffix


def _draws(key: Column, seed: int) -> list[Column]:
    """Four numbers below 2**32 for each document, from the hash of the seed and its id."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, 1 + 8 * k, 8), 16, 10).cast("long") for k in range(4)]


def rearrange(
    docs: DataFrame, seed: int = 7, rate: int = 100, suffix_first_rate: int = 50, marks: Sentinels = Sentinels()
) -> DataFrame:
    """Every document's text rearranged for fill-in-middle training.

    Reads ``doc_id`` and ``text``. ``rate`` percent of the documents are rearranged,
    ``suffix_first_rate`` percent of them with the suffix before the prefix. All choices hang on
    ``seed`` and ``doc_id`` alone, so rows that repeat an id are cut by the same draws.

    Returns one row per row of ``docs``: ``doc_id``, ``n_lines``, ``form``, ``prefix_chars`` and
    ``middle_chars`` (code points) and ``arranged``, the new text. Texts that are null (read as
    empty), empty or contain a sentinel keep their text in the form ``plain``, without
    widths. :func:`restore` gives the texts back.
    """

    @F.pandas_udf("n_lines long, form string, prefix_chars long, middle_chars long, arranged string")
    def arrange(texts: pd.Series, a: pd.Series, b: pd.Series, c: pd.Series, d: pd.Series) -> pd.DataFrame:
        rows = [_arrange(t or "", draws, rate, suffix_first_rate, marks) for t, *draws in zip(texts, a, b, c, d)]
        made = pd.DataFrame(rows, columns=["n_lines", "form", "prefix_chars", "middle_chars", "arranged"])
        return made.astype({"prefix_chars": "Int64", "middle_chars": "Int64"})

    made = arrange("text", *_draws(F.col("doc_id"), seed))
    return in_small_batches(docs).select("doc_id", made.alias("made")).select("doc_id", "made.*")


def restore(arranged: DataFrame, marks: Sentinels = Sentinels()) -> DataFrame:
    """``arranged`` (rows with ``arranged`` and ``form``) with ``restored``, the text before rearrangement."""

    @F.pandas_udf("string")
    def original(texts: pd.Series, forms: pd.Series) -> pd.Series:
        return pd.Series([original_text(t, form, marks) for t, form in zip(texts, forms)], dtype="object")

    return in_small_batches(arranged).withColumn("restored", original("arranged", "form"))
