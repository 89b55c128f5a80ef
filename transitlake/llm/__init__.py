"""Preparing a text corpus for language-model training, as Spark jobs.

Each module holds one operation on DataFrames; ``queries`` applies them to
whole tables of a data folder.
"""
