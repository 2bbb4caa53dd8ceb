"""The document operators applied to a folder of tables with their production settings.

Each function takes a session and a folder holding ``documents``, ``labels``,
``benchmark``, ``pages`` and ``embeddings``, reads its whole tables and returns its whole
result.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logwarden.llm import (
    decontamination,
    infilling,
    language,
    near_duplicates,
    neighbours,
    packing,
    passages,
    pseudonyms,
    set_similarity,
    token_counts,
    toxicity,
    warc,
)
from logwarden.operators.materialize import materialize
from logwarden.session import new_work_dir
from logwarden.sources.tables import read_table

TOKENIZER = "word_bpe_49k.json"


def tokenizer_path(name: str = TOKENIZER) -> str:
    """A vocabulary file in the folder that ``TOKENIZER_DIR`` names on every node."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def pseudonym_key() -> str:
    """The secret key of pseudonyms, from ``PSEUDONYM_KEY``; sample tables need no secret."""
    return os.environ.get("PSEUDONYM_KEY", "sample tables")


def _held_out(parts: int, part: int) -> Column:
    """Whether a document is kept from training: its id's CRC-32 leaves ``part`` when divided by ``parts``."""
    return F.crc32(F.col("doc_id").cast("string")) % parts == part


def benchmark_leaks(spark: SparkSession, tables: str) -> DataFrame:
    """Documents that contain a benchmark item."""
    return decontamination.find_leaks(read_table(spark, tables, "documents"), read_table(spark, tables, "benchmark"))


def document_toxicity(spark: SparkSession, tables: str) -> DataFrame:
    """Toxicity of every document, learned from the labelled ones outside the held-out quarter."""
    docs, labels = read_table(spark, tables, "documents"), read_table(spark, tables, "labels")
    held_out = _held_out(4, 2)
    model = toxicity.train(docs, labels.where(~held_out))
    return toxicity.score(docs, model).select("doc_id", held_out.alias("held_out"), "score", "predicted")


def page_archive(spark: SparkSession, tables: str) -> DataFrame:
    """Archive every page and report on the records read back.

    Length and digest of responses are taken from their decoded payloads; revisits are
    read by their headers alone.
    """
    path = new_work_dir(spark, "page-archive")
    warc.archive_pages(read_table(spark, tables, "pages"), path)
    responses = warc.read_archive(spark, path).where("record_type = 'response'")
    revisits = warc.read_archive(spark, path, payload=False).where("record_type = 'revisit'")
    measured = responses.withColumns(
        {"payload_bytes": F.octet_length("payload").cast("long"), "payload_digest": F.sha2("payload", 256)}
    )
    return measured.drop("payload").union(revisits.drop("payload")).select(
        warc.page_of("record_id").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        warc.page_of("refers_to").alias("refers_to"),
    )


def packed_sequences(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's token pieces with their places in training sequences of 2048 tokens."""
    return pack_documents(read_table(spark, tables, "documents"))


def pack_documents(docs: DataFrame) -> DataFrame:
    return packing.pack(materialize(packing.cut_into_pieces(docs, tokenizer_path()), "token-pieces"))


def pseudonymized_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Every document with its personal data replaced by pseudonyms."""
    return pseudonyms.pseudonymize(read_table(spark, tables, "documents"), pseudonym_key())


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """Main language of every document, learned from the labelled ones outside the held-out third."""
    docs = read_table(spark, tables, "documents")
    held_out = _held_out(3, 1)
    model = language.train(docs.where(~held_out))
    return language.identify(docs, model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "languages"
    )


def nearest_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """The five nearest neighbours of every fiftieth vector among all others."""
    vectors = read_table(spark, tables, "embeddings")
    return neighbours.nearest_neighbours(vectors.where("vec_id % 50 = 0"), vectors)


def near_duplicates_by_simhash(spark: SparkSession, tables: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = near_duplicates.near_duplicate_groups(read_table(spark, tables, "documents"))
    hexadecimal = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return found.select("doc_id", hexadecimal.alias("fingerprint"), "component_id")


def document_token_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Bytes and tokens of every document."""
    return token_counts.count_tokens(read_table(spark, tables, "documents"), tokenizer_path())


def documents_without_repeats(spark: SparkSession, tables: str) -> DataFrame:
    """What is left of every document without passages that start earlier in the corpus."""
    cleaned = passages.remove_repeated_passages(read_table(spark, tables, "documents"))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept_text"), 256).alias("kept_sha256"))


def infilling_examples(spark: SparkSession, tables: str) -> DataFrame:
    """Every document rearranged for fill-in-middle training, with digests of the new and the restored text."""
    made = infilling.restore(infilling.rearrange(read_table(spark, tables, "documents")))
    return made.select(
        "doc_id",
        F.col("n_lines").alias("n"),
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("arranged", 256).alias("output_sha256"),
        F.sha2("restored", 256).alias("restored_sha256"),
    )


def similar_documents_by_shingles(spark: SparkSession, tables: str) -> DataFrame:
    """Shingles and group of similar documents of every document."""
    return set_similarity.similar_documents(read_table(spark, tables, "documents"))
