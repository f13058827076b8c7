"""Corpus preprocessing for language model training: filtering, deduplication, mixing, formatting and tokenization.

Operators take DataFrames and read only the columns they name, so extra columns have no effect. A word is a sequence
of characters other than space, tab, line feed, vertical tab, form feed and carriage return. Texts of any length are
processed without truncation, and empty input produces empty output. Each operator documents how it handles nulls,
ties and duplicate rows. Nothing else in the library depends on this package.
"""
