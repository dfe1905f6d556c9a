"""Preparing language-model training data: filtering, de-duplication, mixing, packing, search.

Each module holds one operator on DataFrames of documents, messages or vectors
and a job of (spark, data folder) that applies it to whole tables. Documents have
an id column ``doc_id`` and a text column ``text``; other columns pass through.
"""
