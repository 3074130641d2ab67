"""Operators that prepare text for training language models.

Each module holds one operator over a table of documents or conversations;
``jobs`` applies them to a folder of tables.
"""
