"""Preparation of text corpora for language-model training.

Each module holds one operator that works on whole columns of texts and is split by
Spark; ``queries`` applies every operator to the tables of a corpus folder.
"""
