"""Preparation of text corpora for language-model training.

Each module holds one operator over a table of documents (or vectors): secret
scanning, toxic passages, licence notices, repeated passages, benchmark leaks,
sequence packing, nearest neighbours, near-duplicates, repeated line chunks
and language identification.  ``jobs`` holds one runnable job per operator.
"""
