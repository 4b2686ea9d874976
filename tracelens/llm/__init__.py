"""Preparing text corpora for language-model training.

Each module holds one operation on a table of documents, pages or
conversations; ``jobs`` applies them to the named tables of a data folder.
"""
