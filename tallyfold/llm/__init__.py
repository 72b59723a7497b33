"""Operators that turn a text corpus into training data for language models.

Nothing else in the library depends on this package. Operators that add columns preserve the input columns, but
overwrite any that have the same name as an added column.
"""
