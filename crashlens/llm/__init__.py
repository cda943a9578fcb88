"""Preparing text corpora for language-model training.

Each module holds one operator over a table of documents (`doc_id`, `text` and
any further columns); `queries` applies them to the tables of a folder.
"""
