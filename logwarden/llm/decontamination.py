"""Finding benchmark items inside training documents.

A test item leaks into a document when at least ``threshold`` of its distinct word
shingles occur there, however long the document is. Signatures are MinHash minima:
an item of ``q`` shingles is represented by its ``q - ceil(threshold * q) + 1``
smallest shingle hashes, so items are partitioned by size and each size has its own
signature length. A document that holds enough of the item misses fewer shingles than
that, hence holds at least one of the minima: the search has no false negatives, and
documents far longer than the item cost no more than a look-up per shingle. Candidates
are then verified by exact containment of the shingles' words.

Everything is built-in column functions, from word splitting to verification.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logwarden.operators.materialize import materialize

_SEPARATORS = r"[^\p{L}\p{N}\p{M}]+"


def _words(text: str) -> Column:
    """Lower-case words of letters and digits; an empty array for a null text."""
    split = F.split(F.lower(F.coalesce(text, F.lit(""))), _SEPARATORS)
    return F.filter(split, lambda w: w != "")


def _each_shingle(words: str, size: int, make) -> Column:
    """``make(list of word columns)`` for each run of ``size`` words.

    A shorter text has one shingle, all its words; a text without words has none.
    """
    n = F.size(words)
    runs = F.transform(
        F.sequence(F.lit(0), n - size),
        lambda i: make([F.get(F.col(words), i + k) for k in range(size)]),
    )
    whole = F.array(make([F.get(F.col(words), F.lit(k)) for k in range(size)]))
    return F.when(n >= size, runs).when(n > 0, whole).otherwise(F.slice(whole, 1, 0))


def _hash(words: list[Column]) -> Column:
    return F.xxhash64(*words)


def _text(words: list[Column]) -> Column:
    return F.concat_ws(" ", *words)


def _text_and_hash(words: list[Column]) -> Column:
    return F.struct(_text(words).alias("shingle"), _hash(words).alias("hash"))


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
) -> DataFrame:
    """Pairs of document and benchmark item where the item is contained in the document.

    Reads ``doc_id`` and ``text`` of ``docs``, ``item_id`` and ``text`` of ``benchmark``.
    Returns ``doc_id``, ``item_id``, ``n_shingles`` (distinct in the item), ``n_found``
    and ``containment``. Case and punctuation are ignored. Texts without words, null
    ones included, match nothing. An item shorter than a shingle is one shingle of its own
    length, so documents are also searched for runs of each such length. Rows repeating a ``doc_id`` or ``item_id`` count as one
    document or item with all their shingles. Either table may be empty.
    """
    items = benchmark.select("item_id", _words("text").alias("words"))
    n_words = F.size("words")
    short = items.where((n_words > 0) & (n_words < shingle_words)).select(n_words.alias("n")).distinct().collect()
    lengths = [shingle_words, *sorted(r["n"] for r in short)]

    def document_shingles(make) -> Column:
        return F.concat(*[_each_shingle("words", n, make) for n in lengths])

    item_shingles = materialize(
        items.select("item_id", F.inline(_each_shingle("words", shingle_words, _text_and_hash))).distinct(),
        "benchmark-shingles",
    )
    sizes = item_shingles.groupBy("item_id").agg(
        F.count("*").alias("n_shingles"), F.sort_array(F.collect_list("hash")).alias("hashes")
    )
    signature_length = F.col("n_shingles") - F.ceil(F.col("n_shingles") * F.lit(threshold)) + 1
    minima = materialize(
        sizes.select("item_id", F.explode(F.slice("hashes", F.lit(1), signature_length.cast("int"))).alias("hash")),
        "benchmark-minima",
    )
    split = docs.select("doc_id", _words("text").alias("words"))
    hashed = split.select("doc_id", F.explode(document_shingles(_hash)).alias("hash"))
    candidates = materialize(hashed.join(minima, "hash").select("doc_id", "item_id").distinct(), "leak-candidates")

    suspects = docs.select("doc_id", "text").join(candidates.select("doc_id").distinct(), "doc_id")
    found = (
        suspects.select("doc_id", _words("text").alias("words"))
        .select("doc_id", F.explode(F.array_distinct(document_shingles(_text))).alias("shingle"))
        .join(item_shingles, "shingle")
        .groupBy("doc_id", "item_id")
        .agg(F.count_distinct("shingle").alias("n_found"))
    )
    containment = F.col("n_found") / F.col("n_shingles")
    return (
        found.join(sizes.select("item_id", "n_shingles"), "item_id")
        .select("doc_id", "item_id", "n_shingles", "n_found", containment.alias("containment"))
        .where(F.col("n_found") >= F.ceil(F.col("n_shingles") * F.lit(threshold)))
    )

