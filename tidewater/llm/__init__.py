"""Preparation of text corpora for language-model training.

Every operator takes a DataFrame of documents and keeps its text whole. Nothing
outside this package depends on it.
"""
