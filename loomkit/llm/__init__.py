"""Preparing text corpora for language-model training.

Each module holds one operator with a general interface on data frames and,
at its end, a job that applies it to the tables of a folder.
"""
