"""Operators that prepare text for training language models.

Each module holds one operator over a table of documents and the ready-made
job that applies it to a folder of tables. Documents have a unique integer
``doc_id`` and a ``text``; null texts count as empty everywhere.
"""
