"""Operators that turn a raw text corpus into training data for language models.

Nothing else in the library depends on this package. Throughout the package, a *word* is a run of characters other
than ASCII whitespace, and null text is treated as an empty string. Per-document operators are column-to-column
functions. Operators that compare documents read only the specified columns, so other columns may have
any name.
"""
