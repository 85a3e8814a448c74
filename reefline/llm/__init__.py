"""Preparing text corpora for language-model training, as Spark jobs.

Each module holds one operator on DataFrames; ``jobs`` applies them to the tables
of a folder. Work that needs a tokenizer or numpy runs in Arrow batches inside
tasks; everything between (grouping, joins, links, ranks) is Spark's.
"""
