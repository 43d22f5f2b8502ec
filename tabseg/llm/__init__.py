"""Preparation of text corpora for training language models.

Each module holds one operation on a table of documents (or embeddings) and
works on any DataFrame; :mod:`tabseg.llm.queries` applies each one, with
production parameters, to the tables of a folder.
"""
