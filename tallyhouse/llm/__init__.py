"""Preparing text corpora for language-model training: cleaning, deduplication, mixing, packing.

Each module holds one operator as a function of DataFrames, and a small job that applies it to
the tables of a source folder (``documents``, ``pages``, ``labels`` or ``conversations``).
"""
