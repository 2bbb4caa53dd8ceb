"""Removing passages that an earlier document, or an earlier part of the same one, holds already.

A word is removed if it lies in a window of ``window_words`` consecutive words that also
starts earlier in the corpus. Comparing every window of every document would move
several times the corpus, so windows are first filtered by anchors: of the short word
runs in a window, the one with the smallest hash. Equal windows have equal anchors, so
a window whose anchor occurs once in the corpus is unique. Only windows around repeated
anchors are compared, by the hash of their words; their first occurrence is kept.

Later exact copies of a whole text need no comparison: all their windows start earlier.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logwarden.llm.batches import in_small_batches
from logwarden.operators.materialize import materialize

_ANCHOR_WORDS = 8
_BASE = 0x9E3779B97F4A7C15


def split_words(text: str | None) -> list[bytes]:
    """Runs of characters other than ASCII white space, as UTF-8; none for a null text."""
    return (text or "").encode("utf-8", "surrogatepass").split()


def _word_hashes(words: list[bytes]) -> np.ndarray:
    from xxhash import xxh64_intdigest

    return np.fromiter(map(xxh64_intdigest, words), dtype=np.uint64, count=len(words))


def _run_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash of each run of ``size`` words: a polynomial of their hashes, with its bits mixed."""
    total = np.zeros(max(0, len(hashes) - size + 1), dtype=np.uint64)
    for k in range(size):
        total = total * np.uint64(_BASE) + hashes[k : k + len(total)]
    total ^= total >> np.uint64(32)
    return total * np.uint64(_BASE)


def _anchor_positions(runs: np.ndarray, window_words: int) -> np.ndarray:
    """For each window, where its anchor starts: the first of its smallest runs."""
    spread = window_words - _ANCHOR_WORDS + 1
    if len(runs) < spread:
        return np.zeros(0, dtype=np.int64)
    return np.lib.stride_tricks.sliding_window_view(runs, spread).argmin(axis=1) + np.arange(len(runs) - spread + 1)


def _table(doc_ids: list, columns: dict[str, list[np.ndarray]]) -> pd.DataFrame:
    """One row per array element, with the id of the document that the element came from."""
    arrays = {name: np.concatenate(parts) if parts else np.zeros(0, np.int64) for name, parts in columns.items()}
    lengths = [len(part) for part in next(iter(columns.values()))]
    return pd.DataFrame({"doc_id": np.repeat(np.array(doc_ids, dtype=np.int64), lengths), **arrays})


def _anchors(docs: DataFrame, window_words: int) -> DataFrame:
    def anchors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found: dict[str, list] = {"anchor": [], "position": []}
            for text in batch["text"]:
                runs = _run_hashes(_word_hashes(split_words(text)), _ANCHOR_WORDS)
                at = np.unique(_anchor_positions(runs, window_words))
                found["anchor"].append(runs[at].view(np.int64))
                found["position"].append(at)
            yield _table(batch["doc_id"], found)

    return docs.mapInPandas(anchors, "anchor long, doc_id long, position int")


def _windows(docs: DataFrame, window_words: int) -> DataFrame:
    """Hash and start of the windows whose anchor is among ``positions``."""

    def windows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found: dict[str, list] = {"window": [], "start": []}
            for text, positions in zip(batch["text"], batch["positions"]):
                hashes = _word_hashes(split_words(text))
                at = _anchor_positions(_run_hashes(hashes, _ANCHOR_WORDS), window_words)
                repeated = np.zeros(len(hashes) + 1, dtype=bool)
                repeated[[p for p in positions if p < len(hashes)]] = True
                start = np.flatnonzero(repeated[at])
                found["window"].append(_run_hashes(hashes, window_words)[start].view(np.int64))
                found["start"].append(start)
            yield _table(batch["doc_id"], found)

    return docs.mapInPandas(windows, "window long, doc_id long, start int")


def repeated_windows(docs: DataFrame, window_words: int = 20) -> DataFrame:
    """``doc_id`` and ``starts``, the windows that also start earlier; only documents with any.

    For later copies of a whole text ``starts`` is null: all their windows do.
    """
    docs = in_small_batches(docs).select("doc_id", "text").where("doc_id is not null and text is not null")
    # two hashes of different seeds, as one would collide in a very large corpus
    text_key = [F.xxhash64("text").alias("h1"), F.xxhash64(F.lit(1), "text").alias("h2")]
    texts = materialize(docs.select("doc_id", *text_key), "text-hashes")
    shared = texts.groupBy("h1", "h2").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("n")).where("n > 1")
    copies = materialize(
        texts.join(shared, ["h1", "h2"]).where("doc_id > first_id").select("doc_id").distinct(), "text-copies"
    )

    anchors = materialize(_anchors(docs, window_words), "passage-anchors")
    repeated = anchors.groupBy("anchor").count().where("count > 1").select("anchor")
    positions = anchors.join(repeated, "anchor").groupBy("doc_id").agg(F.collect_set("position").alias("positions"))
    positions = materialize(positions.join(copies, "doc_id", "left_anti"), "passage-positions")
    suspects = docs.join(positions.select("doc_id"), "doc_id", "left_semi").join(positions, "doc_id")
    windows = materialize(_windows(suspects, window_words), "passage-windows")
    first = windows.groupBy("window").agg(F.min(F.struct("doc_id", "start")).alias("first"), F.count("*").alias("n"))
    later = windows.join(first.where("n > 1").select("window", "first"), "window").where(
        F.struct("doc_id", "start") > F.col("first")
    )
    starts = later.groupBy("doc_id").agg(F.collect_set("start").alias("starts"))
    return starts.union(copies.select("doc_id", F.lit(None).cast("array<int>").alias("starts")))


def remove_repeated_passages(docs: DataFrame, window_words: int = 20) -> DataFrame:
    """Every document without the passages that start earlier in the corpus.

    Documents are ordered by ``doc_id``. Returns one row per row of ``docs``: ``doc_id``,
    ``n_words``, ``n_removed`` and ``kept_text``, the words left, joined by one space (empty for
    null texts). Rows repeating both ``doc_id`` and text are treated alike, as one
    document; a row without a ``doc_id`` has no place in the order and stays whole.
    """
    found = materialize(repeated_windows(docs, window_words), "repeated-windows")
    marked = docs.select("doc_id", "text").join(found.withColumn("found", F.lit(True)), "doc_id", "left")

    @F.pandas_udf("n_words long, n_removed long, kept_text string")
    def clean(texts: pd.Series, found: pd.Series, starts: pd.Series) -> pd.DataFrame:
        rows = []
        for text, any_found, own in zip(texts, found, starts):
            words = split_words(text)
            n = len(words)
            if any_found is True and n >= window_words:
                covered = np.zeros(n + 1, dtype=np.int64)
                begins = np.arange(n - window_words + 1) if own is None else np.asarray(own)
                covered[begins] += 1
                covered[begins + window_words] -= 1
                words = [w for w, c in zip(words, np.cumsum(covered)) if c == 0]
            rows.append((n, n - len(words), b" ".join(words).decode("utf-8", "surrogatepass")))
        return pd.DataFrame(rows, columns=["n_words", "n_removed", "kept_text"])

    return marked.select("doc_id", clean("text", "found", "starts").alias("c")).select("doc_id", "c.*")
