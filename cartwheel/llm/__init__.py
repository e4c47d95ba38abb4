"""Operators that prepare text corpora for language-model training.

Deduplication, decontamination, secret and toxicity scans, quality scores,
chat formatting, source mixing and token counts. ``jobs`` applies each to a
folder of tables; the other modules hold the operators, which take any
DataFrame with an id and a text column.
"""
