"""Preparing documents as training data for language models.

Each module holds one Spark operator over a table of documents (or web pages, or
embedding vectors); :mod:`logwarden.llm.queries` applies them to a folder of
tables. Nothing else in the package depends on this subpackage.
"""
