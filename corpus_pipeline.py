"""From raw documents to packed training sequences.

Each stage is a function of a session, the documents that the stage before it kept and
the folder of tables. Its result is written as a table, which the next stage reads. All
stages but the last return documents with their columns unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logwarden.llm import decontamination, language, near_duplicates, pseudonyms, queries
from logwarden.operators.materialize import materialize
from logwarden.sources.tables import read_table


def _without(docs: DataFrame, rejected: DataFrame, name: str) -> DataFrame:
    """``docs`` except those whose ``doc_id`` is in ``rejected``; rows without an id stay."""
    return docs.join(materialize(rejected.select("doc_id").distinct(), name), "doc_id", "left_anti").select(docs.columns)


def keep_identified_languages(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents in no language: null texts and texts without a letter."""
    found = language.identify(docs, language.train(docs))
    return _without(docs, found.where(found.lang_pred == language.UNDETERMINED), "documents-without-language")


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep one row of each group of near duplicates, one with the smallest id.

    Ids may repeat or be missing, so the rows are numbered and written before they are compared.
    """
    numbered = materialize(docs.withColumn("_row", F.monotonically_increasing_id()), "numbered-documents")
    surplus = materialize(near_duplicates.surplus_rows(numbered, "_row"), "near-duplicate-documents")
    return numbered.join(surplus, "_row", "left_anti").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return _without(docs, decontamination.find_leaks(docs, read_table(spark, tables, "benchmark")), "leaking-documents")


def replace_personal_data(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Replace personal data by pseudonyms."""
    return pseudonyms.pseudonymize(docs, queries.pseudonym_key(), count_col=None)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Cut documents into token pieces and pack them into training sequences."""
    return queries.pack_documents(docs)


STAGES = [
    ("language identification", keep_identified_languages),
    ("near-duplicate removal", keep_one_of_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("pseudonyms", replace_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in the folder ``tables``."""
    docs = read_table(spark, tables, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, tables), name.replace(" ", "-"))
    return docs
