"""Token counts of documents without their token ids.

Every distinct word of the corpus is encoded once, for its number of pieces. A document's
count is the sum of its words' numbers, so word frequencies are joined to that table:
words that make up a stated share of the corpus are few, whatever its size, and are
broadcast; only the frequencies of rarer words are shuffled, and none of those words can
be frequent enough to overload a task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructType

from logwarden.llm.batches import in_small_batches
from logwarden.llm.tokenizing import NOT_WHITE_SPACE, WordEncoder
from logwarden.operators.materialize import materialize

#: Words at least this frequent are broadcast: a million at most, some 60,000 in natural text.
BROADCAST_SHARE = 1e-6
#: Longer words are encoded where they stand, so that broadcast and shuffled rows stay small.
LONGEST_SHARED_WORD = 64


def _split(texts: pa.Array, by_word: bool) -> tuple[pa.ListArray, pa.Array]:
    """The words of every text, none for those to encode whole, and which texts those are."""
    texts = pc.fill_null(texts, "")
    whole = pc.match_substring_regex(texts, NOT_WHITE_SPACE) if by_word else pc.not_equal(texts, "")
    return pc.utf8_split_whitespace(pc.if_else(whole, "", texts)), whole


def _is_long(words: pa.Array) -> pa.Array:
    return pc.greater(pc.utf8_length(words), LONGEST_SHARED_WORD)


def pieces_per_word(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """``word``, ``n`` (occurrences) and ``pieces`` (tokens) of every distinct word of ``text``.

    Leaves out words of more than ``LONGEST_SHARED_WORD`` characters and texts that the
    tokenizer cannot encode word by word.
    """
    by_word = WordEncoder(tokenizer_file, len).by_word

    def frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pc.value_counts(_split(batch["text"], by_word)[0].flatten())
            words, n = found.field("values"), found.field("counts")
            short = pc.invert(_is_long(words))
            yield pa.RecordBatch.from_arrays([words.filter(short), n.filter(short)], ["word", "n"])

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = WordEncoder(tokenizer_file, len)
        for batch in filter(len, batches):
            yield batch.assign(pieces=batch["word"].map(encoder.learn(set(batch["word"]))))

    words = docs.select("text").mapInArrow(frequencies, "word string, n long")
    return words.groupBy("word").agg(F.sum("n").alias("n")).mapInPandas(encode, "word string, n long, pieces long")


def count_tokens(
    docs: DataFrame, tokenizer_file: str, token_limit: int = 2048, broadcast_share: float = BROADCAST_SHARE
) -> DataFrame:
    """Bytes and tokens of every whole text.

    Returns one row per row of ``docs``: ``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens``
    and ``over_limit`` (more than ``token_limit`` tokens). A null text counts as empty.
    Only the columns ``doc_id`` and ``text`` are read. Repeated rows are counted alike.
    ``tokenizer_file`` must be readable on every node.
    """
    docs = in_small_batches(docs)
    by_word = WordEncoder(tokenizer_file, len).by_word
    pieces = materialize(pieces_per_word(docs, tokenizer_file), "pieces-per-word")
    least = (pieces.agg(F.sum("n")).first()[0] or 0) * broadcast_share
    frequent = pieces.where(F.col("n") >= least).select("word", "pieces").toPandas()
    shared = docs.sparkSession.sparkContext.broadcast((frequent["word"].tolist(), frequent["pieces"].to_numpy("int64")))

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, known_pieces = pa.array(shared.value[0], pa.string()), np.append(shared.value[1], 0)
        encoder = None
        for batch in batches:
            texts = batch["text"]
            lists, whole = _split(texts, by_word)
            words, ends = lists.flatten(), np.cumsum(pc.list_value_length(lists).to_numpy(zero_copy_only=False))
            place = pc.fill_null(pc.index_in(words, known), len(known)).to_numpy(zero_copy_only=False)
            tokens = known_pieces[place]
            rare = place == len(known)
            long = rare & _is_long(words).to_numpy(zero_copy_only=False)
            whole = np.flatnonzero(whole.to_numpy(zero_copy_only=False))
            if encoder is None and (long.any() or len(whole)):
                encoder = WordEncoder(tokenizer_file, len)
            for i in np.flatnonzero(long):
                tokens[i] = encoder.whole(words[i].as_py())
            rare &= ~long
            total = np.diff(np.append(0, np.cumsum(tokens))[np.append(0, ends)])
            for i in whole:
                total[i] = encoder.whole(texts[i].as_py())
            offsets = np.append(0, np.cumsum(rare))[np.append(0, ends)]
            others = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), words.filter(pa.array(rare)))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["n_bytes"], pa.array(total, pa.int64()), others],
                ["doc_id", "n_bytes", "frequent", "rare"],
            )

    schema = StructType().add("doc_id", docs.schema["doc_id"].dataType).add("n_bytes", LongType())
    schema = schema.add("frequent", LongType()).add("rare", ArrayType(StringType()))
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes")
    looked_up = docs.select("doc_id", n_bytes, "text").mapInArrow(look_up, schema)
    looked_up = materialize(looked_up.withColumn("row", F.monotonically_increasing_id()), "tokens-of-frequent-words")
    rare = looked_up.select("row", F.explode("rare").alias("word")).join(pieces.where(F.col("n") < least), "word")
    rest = rare.groupBy("row").agg(F.sum("pieces").alias("others"))
    n_tokens = F.col("frequent") + F.coalesce("others", F.lit(0))
    return looked_up.join(rest, "row", "left").select(
        "doc_id", "n_bytes", n_tokens.alias("n_tokens"), (n_tokens > token_limit).alias("over_limit")
    )
