"""Preparing text corpora for language-model training.

Each module holds one operator over a table of documents (or records) with its
own general interface; ``jobs`` applies them to a folder of standard tables.
Nothing else in the library imports this subpackage.
"""
