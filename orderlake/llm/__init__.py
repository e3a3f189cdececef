"""Operators that prepare text corpora for language-model training.

Each module holds one operator over a table of documents or web pages: quality
scoring and rules, near-duplicate and repeated-passage removal, benchmark
decontamination, source mixing, sharding, HTML extraction, pseudonyms for
personal data, licence lookup, language identification, ranked search and
conversation repair. ``jobs`` applies them to a folder of tables.
"""
