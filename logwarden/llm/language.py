"""Language identification for documents that may mix languages.

Every word gets a likelihood in each language from its byte trigrams. A document is
taken as a mixture: expectation-maximisation estimates which share of its words each
language wrote. Languages are dropped, rarest first, as long as the penalised
likelihood (Bayesian information criterion) does not suffer, so a single borrowed
word does not make a text bilingual. All documents of a batch are estimated together.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logwarden.llm.batches import in_small_batches
from logwarden.llm.sampling import bounded_sample

BUCKETS = 1 << 16
UNDETERMINED = "und"
#: Bytes of text estimated at a time, which bounds the memory of a task.
_CHUNK_BYTES = 1 << 21
_ROUNDS = 6
_SPACE = ord(" ")
_LETTER = np.array([chr(b).isalpha() if b < 128 else True for b in range(256)])


def _trigrams(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Bucket of the trigram around each letter byte, and where among them each word starts."""
    raw = np.frombuffer(b" " + text + b" ", dtype=np.uint8)
    letter = _LETTER[raw]
    clean = np.where(letter, raw, _SPACE).astype(np.uint32)
    mixed = (clean[:-2] * 65599 + clean[1:-1]) * 65599 + clean[2:]
    inner = letter[1:-1]
    buckets = ((mixed * np.uint32(2654435761)) >> np.uint32(16))[inner]
    starts = np.flatnonzero((inner & ~letter[:-2])[inner])
    return buckets, starts


@dataclass(frozen=True)
class LanguageModel:
    """``log_likelihood[bucket, language]`` for each of ``languages``."""

    languages: list[str]
    log_likelihood: np.ndarray


def train(labelled: DataFrame, max_documents: int = 20_000) -> LanguageModel:
    """Trigram frequencies per language from at most about ``max_documents`` labelled rows.

    Reads ``doc_id``, ``text`` and ``lang``; rows without text or language are left out.
    """
    sample = bounded_sample(labelled.where("text is not null and lang is not null"), "doc_id", max_documents)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, text in zip(batch["lang"], batch["text"]):
                buckets, _ = _trigrams(text.lower().encode("utf-8", "replace"))
                total = totals.setdefault(lang, np.zeros(BUCKETS, dtype=np.int64))
                total += np.bincount(buckets, minlength=BUCKETS)
        for lang, total in totals.items():
            seen = np.flatnonzero(total)
            yield pd.DataFrame({"lang": lang, "bucket": seen, "n": total[seen]})

    counted = in_small_batches(sample).select("lang", "text").mapInPandas(count, "lang string, bucket int, n long")
    table = counted.groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(table["lang"].unique())
    counts = np.full((BUCKETS, len(languages)), 0.5)
    np.add.at(counts, (table["bucket"].to_numpy(), np.searchsorted(languages, table["lang"])), table["n"].to_numpy())
    return LanguageModel(languages, np.log(counts / counts.sum(axis=0)).astype(np.float32))


def _shares(words: np.ndarray, starts: np.ndarray, active: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Language shares and log-likelihood per document by expectation-maximisation.

    ``words`` holds likelihoods relative to each word's best language; ``starts`` are
    the first words of the documents; ``active`` marks the languages each may use.
    """
    lengths = np.diff(np.append(starts, len(words)))
    shares = active / active.sum(axis=1, keepdims=True)
    for _ in range(_ROUNDS):
        joint = words * np.repeat(shares, lengths, axis=0)
        total = joint.sum(axis=1, keepdims=True)
        shares = np.add.reduceat(joint / total, starts, axis=0) / lengths[:, None]
    return shares, np.add.reduceat(np.log(total[:, 0]), starts)


def _mixtures(words: np.ndarray, starts: np.ndarray, penalty: float) -> np.ndarray:
    """Shares of the languages kept for each document, given log-likelihoods of words."""
    relative = np.exp(np.maximum(words - words.max(axis=1, keepdims=True), -60))
    lengths = np.diff(np.append(starts, len(words)))
    active = np.ones((len(starts), words.shape[1]), dtype=np.float32)
    shares, fit = _shares(relative, starts, active)
    cost = penalty * np.log(lengths + 1)
    open_docs = np.arange(len(starts))
    while len(open_docs) and words.shape[1] > 1:
        rarest = np.where(active[open_docs] > 0, shares[open_docs], np.inf).argmin(axis=1)
        fewer = active[open_docs].copy()
        fewer[np.arange(len(open_docs)), rarest] = 0
        member = np.zeros(len(starts), dtype=bool)
        member[open_docs] = True
        own = relative[np.repeat(member, lengths)]
        own_starts = np.concatenate([[0], np.cumsum(lengths[open_docs])[:-1]])
        new_shares, new_fit = _shares(own, own_starts, fewer)
        better = fit[open_docs] - new_fit < cost[open_docs]
        kept = open_docs[better]
        active[kept], shares[kept], fit[kept] = fewer[better], new_shares[better], new_fit[better]
        open_docs = kept[active[kept].sum(axis=1) > 1]
    return shares


def _word_scores(model: LanguageModel, text: str) -> np.ndarray:
    """Log-likelihoods of a text's words; long texts are read in chunks cut at spaces."""
    raw = text.lower().encode("utf-8", "replace")
    parts, at = [], 0
    while at < len(raw):
        end = at + _CHUNK_BYTES
        end = len(raw) if end >= len(raw) else (raw.rfind(b" ", at + 1, end) + 1 or end)
        buckets, starts = _trigrams(raw[at:end])
        if len(starts):
            parts.append(np.add.reduceat(model.log_likelihood[buckets], starts, axis=0))
        at = end
    return np.concatenate(parts) if parts else np.zeros((0, len(model.languages)), dtype=np.float32)


def identify(docs: DataFrame, model: LanguageModel, penalty: float = 1.0) -> DataFrame:
    """The main language of every whole text.

    Returns one row per row of ``docs``: ``doc_id``, ``lang_pred``, ``score`` (the
    language's share of the words, 0 to 1) and ``languages`` (every language kept, with
    its share). Texts that are null or hold no letter get ``und`` and score 0, as do all
    texts if the model knows no language. Ties go to the language first in the alphabet.
    """
    names = np.array(model.languages)

    def estimate(scores: list[np.ndarray]) -> np.ndarray:
        starts = np.concatenate([[0], np.cumsum([len(s) for s in scores])[:-1]]).astype(np.int64)
        return _mixtures(np.concatenate(scores), starts, penalty)

    def predict(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            shares = np.zeros((len(batch), len(names)))
            waiting, rows, held = [], [], 0
            for row, text in enumerate(batch["text"]):
                if len(names) and text and any(map(str.isalpha, text)):
                    waiting.append(_word_scores(model, text))
                    rows.append(row)
                    held += len(text)
                if waiting and (held > _CHUNK_BYTES or row == len(batch) - 1):
                    shares[rows] = estimate(waiting)
                    waiting, rows, held = [], [], 0
            if waiting:
                shares[rows] = estimate(waiting)
            known = shares.sum(axis=1) > 0
            best = shares.argmax(axis=1) if len(names) else np.zeros(len(batch), dtype=int)
            yield pd.DataFrame(
                {
                    "doc_id": batch["doc_id"],
                    "lang_pred": [names[b] if k else UNDETERMINED for b, k in zip(best, known)],
                    "score": np.clip(shares.max(axis=1, initial=0.0), 0.0, 1.0),
                    "languages": [{names[j]: float(s[j]) for j in np.flatnonzero(s > 0)} for s in shares],
                }
            )

    schema = "doc_id long, lang_pred string, score double, languages map<string,double>"
    return in_small_batches(docs).select("doc_id", "text").mapInPandas(predict, schema)
