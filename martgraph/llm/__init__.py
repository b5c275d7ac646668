"""Preparation of text corpora for language-model training: filtering, deduplication, packing.

Every operator is a function of DataFrames. Documents are rows with an integer ``doc_id`` and a
``text``; other columns pass through untouched or are ignored. Nothing outside this subpackage
imports it.
"""
